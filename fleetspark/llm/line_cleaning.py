"""Quality rules that judge a text line by line before they judge the document.

Each line is held against rules for punctuation, navigation and boilerplate, and lines that fail are
removed. A document that loses too much of its text this way was mostly not prose, and is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.common import slices

WHITE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?…。！？।؟:;\"'”’»)")
SEPARATORS = tuple(mark.encode() for mark in "|>»•·/-")
BOILERPLATE = re.compile(
    rb"cookies?\b|privacy policy|terms (of|and) (use|service|conditions)|all rights reserved|javascript|lorem ipsum"
    rb"|click here|read more|sign (in|up)\b|log ?in\b|subscribe|newsletter|share (this|on)|powered by",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class LineRules:
    """When a line fails, and when a document has lost too much.

    A line fails if it ends without a sentence mark (a line of more than ``short_line`` words may end
    so if it has such a mark inside), if menu separators make up ``separators`` of its words, if it has
    ``clutter`` symbols and repeated exclamation or question marks per word, if it is short and has a
    phrase of site notices, or if it repeats an earlier line.
    """

    short_line: int = 25
    separators: float = 0.2
    clutter: float = 0.3
    most_lost: float = 0.5
    fewest_words: int = 50
    most_repeated: float = 0.5

    def fails(self, line: bytes, words: list[bytes]) -> bool:
        """Whether a line with words breaks a rule by itself."""
        short = len(words) <= self.short_line
        clutter = len(line) - len(line.translate(None, SYMBOLS)) + line.count(b"!!") + line.count(b"??")
        return (
            not (words[-1].endswith(SENTENCE_ENDS) or (not short and any(word.endswith(SENTENCE_ENDS) for word in words)))
            or sum(map(words.count, SEPARATORS)) >= self.separators * len(words)
            or clutter >= self.clutter * len(words)
            or (short and BOILERPLATE.search(line) is not None)
        )


def repeated_words(texts: list[list[bytes]], window: int = 3) -> np.ndarray:
    """Per text, how many words stand in a window of words that occurs at least twice in that text."""
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    if sizes.sum() < window:
        return np.zeros(len(texts), dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    words = pd.factorize(np.array([word for words in texts for word in words], dtype=object))[0].astype(np.int64)
    count = len(words) - window + 1
    # Numbering the distinct prefixes anew at every step keeps each key exact and within 64 bits.
    key = owner[:count]
    for step in range(window):
        key = pd.factorize(key * (words.max() + 1) + words[step : step + count])[0].astype(np.int64)
    inside = owner[:count] == owner[window - 1 :]
    again = np.zeros(count, dtype=bool)
    again[inside] = pd.Series(key[inside]).duplicated(keep=False).to_numpy()
    covered = np.zeros(len(words), dtype=bool)
    for step in range(window):
        covered[step : step + count] |= again
    return np.bincount(owner[covered], minlength=len(texts))


def clean_lines(
    docs: DataFrame, rules: LineRules | None = None, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True
) -> DataFrame:
    """One row per document: its measures, whether it is kept, and the text of the lines that pass.

    Columns: the id, n_words, word_chars, n_symbols, n_dup_lines (lines equal to an earlier one),
    n_repeat_words (words in repeated three-word windows), base_failed (too few words or too many
    repeated ones), kept, lost_words, and ``text`` unless ``with_text`` is false.

    Words are separated by ASCII white space. A null or empty text has no words and fails. Lines without a
    word neither fail nor count. Repeated rows and ids, null ones too, are each judged alone.
    """
    rules = rules or LineRules()

    def judged(text: bytes) -> tuple[list[bytes], int, int, bytes]:
        """All words, repeated lines, words lost, and the text left."""
        everything, seen, left = [], set(), []
        repeats = lost = 0
        for line in text.split(b"\n"):
            words = line.split()
            if not words:
                left.append(line)
                continue
            everything += words
            again = line in seen
            seen.add(line)
            repeats += again
            if again or rules.fails(line, words):
                lost += len(words)
            else:
                left.append(line)
        return everything, repeats, lost, b"\n".join(left) if with_text else b""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text or b"" for text in batch.column(1).cast(pa.binary()).to_pylist()]
            words, repeats, lost, left = zip(*map(judged, texts), strict=True)
            columns = {
                "id": batch.column(0),
                "n_words": [len(found) for found in words],
                "word_chars": [len(text.translate(None, WHITE + CONTINUATION)) for text in texts],
                "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
                "n_dup_lines": repeats,
                "n_repeat_words": repeated_words(words),
                "lost_words": lost,
            } | ({"left": pa.array(left, pa.binary()).cast(pa.string())} if with_text else {})
            yield pa.RecordBatch.from_pydict(columns)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, lost_words bigint"
    found = source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, {counts}" + (", left string" if with_text else ""))
    failed = (F.col("n_words") < rules.fewest_words) | (F.col("n_repeat_words") > rules.most_repeated * F.col("n_words"))
    kept = ~failed & (F.col("lost_words") <= rules.most_lost * F.col("n_words"))
    text = [F.col("left").alias(text_col)] if with_text else []
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return found.select(F.col("id").alias(id_col), *measures, failed.alias("base_failed"), kept.alias("kept"), "lost_words", *text)
