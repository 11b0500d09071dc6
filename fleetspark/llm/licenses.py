"""Licence detection by diagonal voting.

All rolling word k-grams of a text are joined, by hash, to their positions in known licence phrases and
notices. A copied passage keeps the distance between its position in the text and in the template, so
its hits lie on one diagonal. Words added or left out move the rest of a passage to a nearby diagonal;
neighbouring diagonals are therefore merged. A merged span counts if it holds enough of the template, and
the words that tell the licence from its relatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.common import slices

PHRASE_GRAM, NOTICE_GRAM = 2, 5
# Diagonals at most this many words apart belong to one passage.
NEIGHBOURS = 4
# Share of a notice's k-grams that a span must hold.
LEAST_COVERAGE = 0.5
BYTES_AT_ONCE = 1 << 20

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening or identifying sentences of widely used licences.
NOTICES = {
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the Software), to deal in the Software without restriction",
    "apache-text": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
    "compliance with the License. You may obtain a copy of the License at",
    "gpl-text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "agpl-text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "Affero General Public License as published by the Free Software Foundation",
    "lgpl-text": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
    "Lesser General Public License as published by the Free Software Foundation",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
}
# Words that must stand together in a span of these notices, as related licences differ in nothing else.
DECIDING = {"gpl-text": "GNU General Public", "agpl-text": "GNU Affero General Public", "lgpl-text": "GNU Lesser General Public"}
CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    gram: int
    phrase: bool
    deciding: str = ""


def templates() -> list[Template]:
    phrases = [Template(label, text, PHRASE_GRAM, True) for text, label in PHRASES.items()]
    notices = [Template(label, text, NOTICE_GRAM, False, DECIDING.get(label, "")) for label, text in NOTICES.items()]
    commons = [
        Template(label, f"This work is licensed under a Creative Commons {name} 4.0 International License", NOTICE_GRAM, False, f"Commons {name} 4")
        for label, name in CREATIVE_COMMONS.items()
    ]
    return phrases + notices + commons


# Multipliers of the hashes: odd 64-bit constants. The powers hash a word by its bytes' places.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
# Digits, lower-case ASCII letters and every byte of a character beyond ASCII belong to words.
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_powers: list[np.ndarray] = []


def _power_tables(length: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < length:
        size = max(length, BYTES_AT_ONCE + 1)
        _powers[:] = [np.cumprod(np.full(size, base, dtype=np.uint64)) for base in (_BASE, _INVERSE)]
    return _powers


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of a text; ASCII letters are lower-cased first."""
    data = text.encode().lower()
    found, start = [], 0
    while start < len(data):
        stop = min(len(data), start + BYTES_AT_ONCE)
        while stop < len(data) and _IN_WORD[data[stop]]:
            stop += 1
        codes = np.frombuffer(data, dtype=np.uint8, count=stop - start, offset=start)
        inside = np.zeros(len(codes) + 2, dtype=np.int8)
        inside[1:-1] = _IN_WORD[codes]
        edges = np.flatnonzero(np.diff(inside))
        first, last = edges[::2], edges[1::2]
        up, down = _power_tables(len(codes) + 1)
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)], out=sums[1:])
        found.append(_mixed((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64)))
        start = stop
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def gram_hashes(words: np.ndarray, gram: int) -> np.ndarray:
    """A hash of every run of ``gram`` words, in order, as signed numbers."""
    if len(words) < gram:
        return np.zeros(0, dtype=np.int64)
    count = len(words) - gram + 1
    total = np.full(count, gram, dtype=np.uint64)
    for i in range(gram):
        total = _mixed(total * _BASE + words[i : i + count])
    return total.view(np.int64)


def _template_table(docs: DataFrame, known: list[Template]) -> DataFrame:
    """Places of all k-grams, and whether each holds all the deciding words of its template."""
    rows = []
    for i, template in enumerate(known):
        words, deciding = word_hashes(template.text), word_hashes(template.deciding)
        starts = [at for at in range(len(words)) if np.array_equal(words[at : at + len(deciding)], deciding)] if len(deciding) else []
        for place, value in enumerate(gram_hashes(words, template.gram)):
            decides = not len(deciding) or any(place <= at and at + len(deciding) <= place + template.gram for at in starts)
            rows.append((int(value), i, place, decides))
    # The one row that every document meets, so that documents without a hit stay in the result.
    rows.append((0, -1, 0, False))
    return docs.sparkSession.createDataFrame(rows, "hash bigint, template int, place int, decides boolean")


def _labels(condition: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")


def detect_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", known: list[Template] | None = None) -> DataFrame:
    """Licence phrases and notices of every row of ``docs``.

    Words are runs of ASCII letters, digits and characters beyond ASCII, numbered from 0. Columns: id,
    n_words; n_base, first_word and last_word (number, smallest and largest start of the places
    where a phrase stands; null starts if none); base_labels and labels (sorted and comma-joined, of the
    phrases and of phrases and notices together); score (largest covered share of a template, 1 for a
    phrase); spans (start, stop, label and covered share of every place found, in words, the stop exclusive). A null
    text has no words. Repeated rows are reported one by one.
    """
    known = known or templates()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, grams = [], []
            for text in batch.column(2).to_pylist():
                words = word_hashes(text or "")
                counts.append(len(words))
                # Two-word grams, five-word grams, and the mark that every document has.
                grams.append(np.concatenate([gram_hashes(words, PHRASE_GRAM), gram_hashes(words, NOTICE_GRAM), [0]]).astype(np.int64))
            ends = np.cumsum([0, *map(len, grams)]).astype(np.int64)
            lists = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(grams) if grams else np.zeros(0, np.int64)))
            columns = [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), lists.cast(pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "id", "n_words", "grams"])

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    hashed = source.mapInArrow(run, f"row bigint, id {kind}, n_words bigint, grams array<bigint>")
    pairs = F.greatest(F.col("n_words") - PHRASE_GRAM + 1, F.lit(0))
    hits = (
        hashed.select("row", "id", "n_words", F.posexplode("grams").alias("at", "hash"))
        # The template table holds one row per word of the templates, whatever the input.
        .join(F.broadcast(_template_table(docs, known)), "hash")
        .select("row", "id", "n_words", "template", "place", "decides", F.when(F.col("at") < pairs, F.col("at")).otherwise(F.col("at") - pairs).alias("word"))
        .repartition("row")
    )
    votes = hits.groupBy("row", "template", (F.col("word") - F.col("place")).alias("diagonal")).agg(
        F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.count("*").alias("votes"), F.max("decides").alias("decides"), F.max("word").alias("last")
    )
    info = [(i, t.label, t.phrase, t.gram, len(gram_hashes(word_hashes(t.text), t.gram))) for i, t in enumerate(known)]
    labelled = votes.join(
        F.broadcast(docs.sparkSession.createDataFrame(info, "template int, label string, phrase boolean, gram int, grams bigint")), "template", "left"
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    # A phrase stands on a single diagonal; only notices may shift within a passage.
    apart = F.when(F.col("phrase"), F.lit(0)).otherwise(F.lit(NEIGHBOURS))
    begins = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > apart, F.lit(True)).cast("int")
    spans = (
        labelled.withColumn("begins", begins)
        .withColumn("span", F.sum("begins").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("row", "template", "span")
        .agg(
            F.first("id").alias("id"),
            F.first("n_words").alias("n_words"),
            F.first("label").alias("label"),
            F.first("phrase").alias("phrase"),
            F.max("decides").alias("decided"),
            F.min("diagonal").alias("start"),
            F.max(F.col("last") + F.col("gram")).alias("stop"),
            F.least(F.sum("votes") / F.first("grams"), F.lit(1.0)).alias("coverage"),
        )
    )
    base = F.col("phrase") & (F.col("coverage") >= 1)
    found = base | (~F.col("phrase") & (F.col("coverage") >= LEAST_COVERAGE) & F.col("decided"))
    place = F.struct(F.greatest("start", F.lit(0)).alias("start"), "stop", "label", "coverage")
    return spans.groupBy("row").agg(
        F.first("id").alias(id_col),
        F.first("n_words").alias("n_words"),
        F.count_if(F.coalesce(base, F.lit(False))).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        _labels(base).alias("base_labels"),
        _labels(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("coverage"))), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(found, place))).alias("spans"),
    ).drop("row")
