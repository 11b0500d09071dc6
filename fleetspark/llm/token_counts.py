"""Token counts of whole documents.

A huge document is encoded in chunks. Its first chunk reaches into the next by an overlap, the
overlap is also encoded alone, and the two encodings are spliced at a position where both start a
token after white space: from there on, a tokenizer sees the same text either way. An overlap
without such a position is widened until one is found or the text ends.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetspark.llm.common import slices
from fleetspark.llm.tokenizing import encoder

HUGE_CHARS = 65_536
OVERLAP_CHARS = 512


def _starts(tokenizer: Tokenizer, text: str, first: int) -> list[int]:
    return [first + begin for begin, _ in tokenizer.encode(text, add_special_tokens=False).offsets]


def count_in_chunks(tokenizer: Tokenizer, text: str, chunk: int = HUGE_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of ``text``, never encoding more than a chunk and its overlap at once
    unless the text has no white space there."""
    total, begin = 0, 0
    while len(text) - begin > chunk + overlap:
        cut, width, splice = begin + chunk, overlap, None
        while splice is None:
            end = min(len(text), cut + width)
            left = _starts(tokenizer, text[begin:end], begin)
            right = set(_starts(tokenizer, text[cut:end], cut))
            # The last token before the end may be cut short, so it proves nothing.
            shared = left[bisect_left(left, cut + 1) : bisect_left(left, left[-1]) if left else 0]
            splice = next((at for at in shared if at in right and text[at - 1].isspace()), None)
            if splice is None and end == len(text):
                return total + len(left)
            width *= 2
        total += bisect_left(left, splice)
        begin = splice
    return total + len(_starts(tokenizer, text[begin:], begin))


def token_counts(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 2048, huge_chars: int = HUGE_CHARS
) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) for every row of ``docs``, null texts counting as empty.

    Counts hold no added special tokens and ignore any truncation set in the vocabulary file.
    Special strings inside a text are read as the tokenizer reads them by default.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_to_ids = encoder(vocabulary)
        for batch in slices(batches):
            counts = [
                count_in_chunks(texts_to_ids.tokenizer, text, huge_chars)
                if text and len(text) > huge_chars
                else len(texts_to_ids.ids(text)) // 4
                for text in batch.column(2).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
