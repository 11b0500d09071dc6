"""Compression of vectors to a few bytes: each part of a vector becomes the number of a codebook entry.

Codebooks are fitted by rounds of assignment and averaging over all vectors, in whole numbers, so the
result is exact and repeatable. Blocks of vectors keep one metric tree per part, built from the middle
out: anchors claim the points nearest to them, are merged pairwise up to a root, and are divided again
where they hold many. A ball knows its radius and the count and sum of its points. Going down the tree,
entries that cannot own any point of a ball leave its list; once one is left, the ball counts as a whole.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.common import written
from fleetspark.llm.vectors import usable

SCALE = 1024
ROWS_PER_BLOCK = 16_384
LEAF_POINTS = 128
EXACT = 2.0**52  # doubles hold whole numbers up to here exactly
LARGEST = 2**62  # components beyond are held at this bound
LONGEST = 2**63 - 1


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """floor(1024 x) of every component, as 64-bit whole numbers."""
    scaled = np.floor(values * SCALE)
    return np.where(np.abs(scaled) < LARGEST, scaled, 0).astype(np.int64) + np.where(scaled >= LARGEST, LARGEST, np.where(scaled <= -LARGEST, -LARGEST, 0))


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points from all entries, both in whole numbers."""
    reach = max((float(max(abs(int(x.min())), abs(int(x.max())))) for x in (points, entries) if x.size), default=0.0)
    kind = np.float64 if 4 * reach * reach * max(1, points.shape[1]) < EXACT else object
    a, b = points.astype(kind), entries.astype(kind)
    return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)[None, :]


@dataclass
class Balls:
    """A metric tree over the points of one block, root last; ``order`` keeps the points of a ball together."""

    points: np.ndarray  # in the order of the tree
    order: np.ndarray  # place of each of them in the block
    span: np.ndarray  # first and last place of each ball's points
    children: np.ndarray  # two balls, or -1
    centre: np.ndarray
    radius: np.ndarray
    total: np.ndarray  # sum of each ball's points


def anchors(points: np.ndarray, count: int) -> list[np.ndarray]:
    """Places of the points that each of up to ``count`` anchors owns; an anchor owns the points nearest to it."""
    distance = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    owner, chosen = np.zeros(len(points), dtype=np.int64), [0]
    while len(chosen) < count and distance.max() > 0:
        # The point farthest from its anchor becomes the next one. Points much nearer to their own stay there.
        new = int(distance.argmax())
        apart = np.sqrt(((points[chosen] - points[new]) ** 2).sum(axis=1))
        near = np.flatnonzero(2 * distance >= apart[owner])
        theirs = np.sqrt(((points[near] - points[new]) ** 2).sum(axis=1))
        won = near[theirs < distance[near]]
        distance[won] = theirs[theirs < distance[near]]
        owner[won] = len(chosen)
        chosen.append(new)
    order = np.argsort(owner, kind="stable")
    return [part for part in np.split(order, np.searchsorted(owner[order], np.arange(1, len(chosen)))) if len(part)]


def build_balls(points: np.ndarray, leaf: int = LEAF_POINTS) -> Balls:
    """The tree of one block. Equal points stay in one leaf, however many there are."""
    measured = points.astype(np.float64)
    leaves: list[np.ndarray] = []
    children: list[tuple[int, int]] = []
    members: list[list[int]] = []  # leaves below each ball, from left to right

    def add(pair: tuple[int, int], below: list[int]) -> int:
        children.append(pair)
        members.append(below)
        return len(children) - 1

    def grow(places: np.ndarray) -> int:
        parts = anchors(measured[places], int(np.sqrt(len(places))) + 1) if len(places) > leaf else [places]
        if len(parts) == 1:
            leaves.append(places)
            return add((-1, -1), [len(leaves) - 1])
        tops = [grow(places[part]) for part in parts]
        middle = np.array([measured[places[part]].mean(axis=0) for part in parts])
        weight = np.array([len(part) for part in parts], dtype=np.float64)
        reach = np.array([np.sqrt(((measured[places[part]] - middle[i]) ** 2).sum(axis=1).max()) for i, part in enumerate(parts)])

        def cost(i: int) -> np.ndarray:
            """Radius of a ball around ball ``i`` and each other one."""
            return (np.sqrt(((middle - middle[i]) ** 2).sum(axis=1)) + reach + reach[i]) / 2

        costs = np.array([cost(i) for i in range(len(parts))])
        np.fill_diagonal(costs, np.inf)
        for _ in range(len(parts) - 1):
            i, j = divmod(int(costs.argmin()), len(parts))
            tops[i] = add((tops[i], tops[j]), members[tops[i]] + members[tops[j]])
            reach[i], middle[i] = costs[i, j], (weight[i] * middle[i] + weight[j] * middle[j]) / (weight[i] + weight[j])
            weight[i] += weight[j]
            gone = np.isinf(costs[i])
            fresh = np.where(gone, np.inf, cost(i))
            costs[i, :] = costs[:, i] = fresh
            costs[j, :] = costs[:, j] = np.inf
            costs[i, i] = np.inf
        return tops[int(weight.argmax())]

    top = grow(np.arange(len(points)))
    place, order = {}, []
    for leaf_number in members[top]:
        place[leaf_number] = len(order)
        order.extend(leaves[leaf_number].tolist())
    order = np.array(order, dtype=np.int64)
    spans = np.array([(place[below[0]], place[below[-1]] + len(leaves[below[-1]])) for below in members])
    sorted_points = points[order]
    kind = object if too_large(points) else np.int64
    sums = np.concatenate([np.zeros((1, points.shape[1]), dtype=kind), np.cumsum(sorted_points.astype(kind), axis=0)])
    total = sums[spans[:, 1]] - sums[spans[:, 0]]
    centre = total.astype(np.float64) / (spans[:, 1] - spans[:, 0])[:, None]
    radius = np.array([np.sqrt(((measured[order[a:b]] - centre[i]) ** 2).sum(axis=1).max()) for i, (a, b) in enumerate(spans)])
    smallest = next(size for size in (np.int16, np.int32, np.int64) if points.min() >= np.iinfo(size).min and points.max() <= np.iinfo(size).max)
    return Balls(sorted_points.astype(smallest), order, spans, np.array(children), centre, radius, total)


def too_large(points: np.ndarray) -> bool:
    """Whether sums of these points could leave 64 bits."""
    return float(np.abs(points.astype(np.float64)).max(initial=0)) * max(1, len(points)) >= EXACT


def owned_balls(balls: Balls, entries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Balls that together hold every point once, each with the entries that may own its points, in order."""
    centres, books = balls.centre, entries.astype(np.float64)
    apart = np.sqrt(np.maximum(0, (books**2).sum(1)[:, None] - 2 * books @ books.T + (books**2).sum(1)[None, :]))
    to_centre = ((centres[:, None, :] - books[None, :, :]) ** 2).sum(axis=2)
    # Room for rounding, so that no entry leaves that ties or wins.
    slack = 1e-6 + 1e-9 * (np.abs(books).max(initial=0) + np.abs(centres).max(initial=0)) ** 2 * max(1, books.shape[1])
    waiting = [(len(balls.span) - 1, np.arange(len(entries)))]
    while waiting:
        ball, listed = waiting.pop()
        squares = to_centre[ball, listed]
        nearest = int(squares.argmin())
        # An entry is out if all of the ball lies nearer to the entry nearest to its centre.
        beyond = squares - squares[nearest] - 2 * balls.radius[ball] * apart[listed, listed[nearest]]
        listed = listed[beyond <= slack]
        left, right = balls.children[ball]
        if len(listed) == 1 or left < 0:
            yield ball, listed
        else:
            waiting += [(left, listed), (right, listed)]


def owners(points: np.ndarray, entries: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """The nearest of the ``listed`` entries for each point; ties go to the first."""
    return listed[squared_distances(points, entries[listed]).argmin(axis=1)]


def entry_sums(balls: Balls, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points that each entry owns, and their sum."""
    counts, totals = np.zeros(len(entries), dtype=np.int64), np.zeros(entries.shape, dtype=balls.total.dtype)
    for ball, listed in owned_balls(balls, entries):
        first, last = balls.span[ball]
        if len(listed) == 1:
            counts[listed[0]] += last - first
            totals[listed[0]] += balls.total[ball]
        else:
            own = owners(balls.points[first:last], entries, listed)
            np.add.at(counts, own, 1)
            np.add.at(totals, own, balls.points[first:last].astype(totals.dtype))
    return counts, totals


def block_codes(balls: Balls, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner of each point of a block, in the block's own order, and its squared distance."""
    own = np.zeros(len(balls.points), dtype=np.int64)
    for ball, listed in owned_balls(balls, entries):
        first, last = balls.span[ball]
        own[first:last] = listed[0] if len(listed) == 1 else owners(balls.points[first:last], entries, listed)
    away = balls.points.astype(object) - entries[own].astype(object) if too_large(balls.points) or too_large(entries) else balls.points - entries[own]
    codes, errors = np.zeros_like(own), np.zeros(len(own), dtype=away.dtype)
    codes[balls.order], errors[balls.order] = own, (away * away).sum(axis=1)
    return codes, errors


def tree_blocks(rows: DataFrame, width: int, parts: int) -> DataFrame:
    """``rows(id, tag, vector)`` in blocks: ids and tags in order, and the pickled tree of each part."""
    schema = pa.schema([("ids", pa.list_(pa.int64())), ("tags", pa.list_(pa.string())), ("trees", pa.list_(pa.binary()))])

    def block(ids: list, tags: list, vectors: list[np.ndarray]) -> pa.RecordBatch:
        data = np.zeros((len(ids), width))
        for i, vector in enumerate(vectors):
            data[i, : len(vector)] = vector
        numbers = whole_numbers(data)
        trees = [pickle.dumps(build_balls(part)) for part in np.split(numbers, parts, axis=1)]
        return pa.RecordBatch.from_pylist([{"ids": ids, "tags": tags, "trees": trees}], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, tags, vectors = [], [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            tags += batch.column(1).to_pylist()
            values = batch.column(2)
            flat, ends = values.flatten().to_numpy(zero_copy_only=False), values.offsets.to_numpy()
            vectors += np.split(flat, (ends - ends[0])[1:-1])
            while len(ids) >= ROWS_PER_BLOCK:
                yield block(ids[:ROWS_PER_BLOCK], tags[:ROWS_PER_BLOCK], vectors[:ROWS_PER_BLOCK])
                ids, tags, vectors = ids[ROWS_PER_BLOCK:], tags[ROWS_PER_BLOCK:], vectors[ROWS_PER_BLOCK:]
        if ids:
            yield block(ids, tags, vectors)

    return rows.mapInArrow(run, "ids array<bigint>, tags array<string>, trees array<binary>")


def next_codebooks(blocks: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry replaced by the mean, rounded down, of the points it owns; unused entries stay.

    Every task adds up its blocks first, so only one set of sums per task is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(book), dtype=np.int64) for book in codebooks]
        totals = [np.zeros(book.shape, dtype=object) for book in codebooks]
        for batch in batches:
            for trees in batch.column(0):
                for part, tree in enumerate(trees):
                    found, total = entry_sums(pickle.loads(tree.as_py()), codebooks[part])
                    counts[part] += found
                    totals[part] += total
        rows = [(part, entry, counts[part][entry], totals[part][entry]) for part in range(len(codebooks)) for entry in np.flatnonzero(counts[part])]
        for part in range(len(codebooks)):
            mine = [row for row in rows if row[0] == part]
            sums = [[Decimal(int(x)) for x in row[3]] for row in mine]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in mine], kind) for i, kind in enumerate((pa.int32(), pa.int32(), pa.int64()))]
                + [pa.array(sums, pa.list_(pa.decimal128(38, 0)))],
                ["part", "entry", "rows", "total"],
            )

    sums = blocks.select("trees").mapInArrow(run, "part int, entry int, rows bigint, total array<decimal(38,0)>")
    each = sums.select("part", "entry", "rows", F.posexplode("total").alias("place", "total"))
    # One row for each component of each codebook, whatever the input.
    summed = each.groupBy("part", "entry", "place").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
    books = [book.copy() for book in codebooks]
    for row in summed.collect():
        books[row.part][row.entry, row.place] = int(row.total) // row.rows
    return books


def fit_codebooks(blocks: DataFrame, first: list[np.ndarray], rounds: int = 4) -> list[np.ndarray]:
    """Codebooks after ``rounds`` of assigning all vectors and averaging."""
    books = first
    for _ in range(rounds):
        books = next_codebooks(blocks, books)
    return books


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", tag: Column | None = None, parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, list[np.ndarray]]:
    """(id, tag, code, error) of every vector, and the codebooks: one array of entries for each part.

    ``code`` has one entry number per part and ``error`` is the squared distance between the whole numbers
    floor(1024 x) and the chosen entries. Codebooks start as the vectors with the ``entries`` smallest ids,
    and end after ``rounds``. ``tag`` is any value that the caller wants beside the code, as text.

    Vectors that are null or hold a null or non-finite component are left out, as are rows without an id.
    Shorter vectors, empty ones too, count as ending in zeros. Repeated rows each get their code. An error too
    large for a long is given as the largest long. Without vectors there are no codes, and the codebooks are empty.
    """
    tag = F.lit(None) if tag is None else tag
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), tag.cast("string").alias("tag"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-size // parts)) * parts
    chosen = rows.orderBy("id", "vector").limit(entries).select("vector").collect()
    start = np.zeros((len(chosen), width))
    for i, row in enumerate(chosen):
        start[i, : len(row.vector)] = row.vector
    blocks = written(tree_blocks(rows, width, parts), "vector-trees")
    books = fit_codebooks(blocks, np.split(whole_numbers(start), parts, axis=1), rounds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, tags, trees in zip(*(batch.column(name) for name in ("ids", "tags", "trees")), strict=True):
                found = [block_codes(pickle.loads(tree.as_py()), books[part]) for part, tree in enumerate(trees)]
                errors = [min(int(error), LONGEST) for error in sum(error.astype(object) for _, error in found)]
                codes = pa.array(np.column_stack([codes for codes, _ in found]).tolist(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([ids.values, tags.values, codes, pa.array(errors, pa.int64())], ["id", "tag", "code", "error"])

    codes = blocks.mapInArrow(run, "id bigint, tag string, code array<int>, error bigint")
    return codes.withColumnRenamed("id", id_col), books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and place, written in decimals and joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
