"""Preparation of text and embedding collections for training language models.

Near-duplicate removal, toxicity and secret scans, licence detection, main-text extraction, token
counts, source mixing, sequence packing, and exact and approximate vector search. Each operator
takes and returns Spark DataFrames; ``queries`` applies them to the standard tables.
"""
