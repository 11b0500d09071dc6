"""Best-fit packing of documents into training sequences of a fixed token capacity.

Packing depends only on how many pieces of each length there are, so it is planned on the length
histogram, which never has more entries than the capacity. The plan comes from the configuration
linear program: each configuration is a set of lengths that fits one sequence, and as few sequences
as possible must cover all pieces. Multiplicative weights solve it, pricing configurations by
knapsack dynamic programming. The solution is rounded down, and pieces left over go to the tightest
gap that holds them. Spark cuts, counts and places the pieces themselves.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.common import slices, written
from fleetspark.llm.tokenizing import REMEMBERED_WORDS, encoder

CLASSES = 256
ROUNDS = 1200
STEP = 0.1


def _best_configuration(prices: np.ndarray) -> np.ndarray:
    """The most valuable multiset of length classes of total size ``len(prices)`` or less."""
    size = len(prices)
    best, choice = np.zeros(size + 1), np.zeros(size + 1, dtype=np.int64)
    for room in range(1, size + 1):
        values = prices[:room] + best[room - 1 :: -1]
        choice[room] = values.argmax()
        best[room] = values[choice[room]]
    found, room = np.zeros(size, dtype=np.int64), size
    while room > 0 and best[room] > 0:
        found[choice[room]] += 1
        room -= choice[room] + 1
    return found


def solve_configurations(demand: np.ndarray, rounds: int = ROUNDS, step: float = STEP) -> list[tuple[np.ndarray, float]]:
    """Configurations and how often to use each, covering ``demand`` pieces of each length class.

    Class ``i`` takes ``i + 1`` of ``len(demand)`` units. Each round buys the configuration that is
    worth most at current prices; prices of classes fall as they are covered.
    """
    wanted = demand > 0
    need = np.where(wanted, demand, 1).astype(float)
    sizes = np.arange(1, len(demand) + 1)
    covered, used = np.zeros(len(demand)), defaultdict(float)
    least = max(1.0, float((demand * sizes).sum()) / len(demand))
    for _ in range(rounds):
        # Exponents are taken relative to the least covered class, so they cannot overflow.
        progress = covered / need
        prices = np.where(wanted, sizes * np.exp(-(progress - progress[wanted].min()) / step), 0.0)
        found = _best_configuration(prices)
        if not found.any():
            break
        amount = min(least * 4 / rounds, float((need[found > 0] / found[found > 0]).min()))
        used[tuple(found)] += amount
        covered += found * amount
        if progress[wanted].min() >= 1:
            break
    return [(np.array(config), amount) for config, amount in sorted(used.items(), key=lambda item: -item[1])]


def plan_sequences(histogram: dict[int, int], capacity: int, rounds: int = ROUNDS) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, count): ``count`` sequences that each hold pieces of these lengths.

    Uses every piece of ``histogram`` exactly once. The number of entries depends on the capacity
    and not on the number of pieces.
    """
    left = Counter({length: count for length, count in histogram.items() if count > 0 and length < capacity})
    plan: list[tuple[tuple[int, ...], int]] = []
    if histogram.get(capacity):
        plan.append(((capacity,), histogram[capacity]))
    # Short pieces are kept back: they fill gaps best.
    units = min(CLASSES, capacity)
    unit = -(-capacity // units)
    units = capacity // unit
    groups: dict[int, list[int]] = defaultdict(list)
    for length in sorted(left):
        if length >= capacity // 16 and -(-length // unit) <= units:
            groups[-(-length // unit) - 1].append(length)
    demand = np.array([sum(left[length] for length in groups.get(i, ())) for i in range(units)])
    opened: list[tuple[tuple[int, ...], int]] = []
    for config, amount in solve_configurations(demand, rounds) if demand.any() else ():
        wanted = {int(i): int(config[i]) for i in np.flatnonzero(config)}
        times = min(int(amount), *(sum(left[x] for x in groups[i]) // n for i, n in wanted.items()))
        while times > 0:
            # The longest pieces of each class first; a run lasts until one of its lengths is used up.
            chosen: list[int] = []
            for i, n in wanted.items():
                for length in reversed(groups[i]):
                    take = min(n, left[length])
                    chosen += [length] * take
                    n -= take
                    if not n:
                        break
            each = Counter(chosen)
            run = min(times, *(left[length] // n for length, n in each.items()))
            for length, n in each.items():
                left[length] -= n * run
            opened.append((tuple(chosen), run))
            times -= run
    return plan + _fill_gaps(opened, left, capacity)


def _fill_gaps(opened: list[tuple[tuple[int, ...], int]], left: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Place the pieces of ``left``, longest first, in the tightest gap; open sequences for the rest."""
    by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    gaps: list[int] = []

    def add(lengths: tuple[int, ...], count: int) -> None:
        gap = capacity - sum(lengths)
        if count and not by_gap[gap]:
            insort(gaps, gap)
        if count:
            by_gap[gap].append((lengths, count))

    for lengths, count in opened:
        add(lengths, count)
    for length in sorted(left, reverse=True):
        count = left[length]
        while count > 0:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                fit = capacity // length
                add((length,) * fit, count // fit)
                add((length,) * (count % fit), 1 if count % fit else 0)
                break
            gap = gaps[at]
            lengths, there = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps.pop(at)
            # As many copies as fit go to each sequence of the group.
            fit = min(gap // length, max(1, count // there))
            filled = min(there, count // fit)
            add(lengths, there - filled)
            add(lengths + (length,) * fit, filled)
            count -= fit * filled
    return [group for groups in by_gap.values() for group in groups]


def cut_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
    remembered_words: int = REMEMBERED_WORDS,
) -> DataFrame:
    """Token pieces of every document, each at most ``capacity`` long.

    Columns: id, piece, start, length, ids_crc32, the ids themselves on request, and ``part`` and
    ``rank``, which number the pieces of each length within the task that cut them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_to_ids = encoder(vocabulary, remembered_words)
        end = end_id.to_bytes(4, "little")
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in slices(batches):
            row, piece, start, length, crc, rank, ids = [], [], [], [], [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                encoded = texts_to_ids.ids(text) + end
                for k, at in enumerate(range(0, len(encoded), 4 * capacity)):
                    data = encoded[at : at + 4 * capacity]
                    row.append(i)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(data) // 4)
                    crc.append(zlib.crc32(data))
                    rank.append(seen[length[-1]])
                    seen[length[-1]] += 1
                    if with_ids:
                        ids.append(data)
            columns = {
                "id": batch.column(0).take(pa.array(row, pa.int64())),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(crc, pa.int64()),
                "part": pa.array([part] * len(row), pa.int64()),
                "rank": pa.array(rank, pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(ids, pa.binary())} if with_ids else {}))

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, part bigint, rank bigint"
    return source.mapInArrow(run, schema + ", ids binary" * with_ids)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
    remembered_words: int = REMEMBERED_WORDS,
) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    A document is its token ids followed by ``end_id``; null and empty texts are that one id. Only
    documents longer than ``capacity`` are cut. Pieces of a sequence lie without gaps from offset 0.
    Repeated rows are packed as often as they occur, and an empty table packs into nothing. Fewer
    ``remembered_words`` take less memory in each Python worker and more time; the result is the same.
    """
    spark = docs.sparkSession
    pieces = written(cut_documents(docs, vocabulary, capacity, end_id, id_col, text_col, with_ids, remembered_words), "pieces")
    counts = written(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    # One entry per length: at most ``capacity`` rows reach the driver.
    histogram = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots, sequence, taken = [], 0, Counter()
    for lengths, count in plan_sequences(histogram, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], taken[length] + count, sequence - taken[length], offset))
            taken[length] += count
            offset += length
        sequence += count
    schema = "slot_length bigint, first bigint, last bigint, shift bigint, offset bigint"
    slot_table = spark.createDataFrame(slots, schema)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(written(shifts, "piece-shifts"), ["length", "part"]).withColumn("place", F.col("rank") + F.col("earlier"))
    # The slot table is bounded by the capacity, whatever the number of documents.
    at = (F.col("length") == F.col("slot_length")) & (F.col("place") >= F.col("first")) & (F.col("place") < F.col("last"))
    return ranked.join(F.broadcast(slot_table), at).select(
        F.col("id").alias(id_col),
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("place") + F.col("shift")).alias("sequence_id"),
        "offset",
        *(["ids"] if with_ids else []),
    )
