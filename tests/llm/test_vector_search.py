"""Vector searches against all pairs, on vectors made up for these tests."""

import numpy as np
from pyspark.sql import functions as F

from fleetspark.llm.neighbours import nearest_neighbours
from fleetspark.llm.topk import exact_top_k


def vectors(spark, count=600, width=24):
    random = np.random.default_rng(5)
    rows = [(i, [float(x) for x in random.standard_normal(width)]) for i in range(count)]
    rows[7:60] = [(i, rows[7][1]) for i in range(7, 60)]
    odd = [(9001, None), (9002, [1.0, None]), (9003, [float("nan")] * width), (9004, [float("inf")] * width), (None, rows[0][1]), rows[3]]
    return rows, spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")


def test_top_products_equal_brute_force(spark):
    rows, table = vectors(spark)
    whole = {i: [int(np.floor(1024 * x)) for x in vector] for i, vector in rows}
    found = exact_top_k(table, F.col("vec_id") % 50 == 0).collect()
    for query in range(0, 600, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], other)), i) for i, other in whole.items() if i != query)[:10]
        mine = sorted((row for row in found if row.query_id == query), key=lambda row: row["rank"])
        assert [(-row.score, row.vec_id) for row in mine] == scores


def test_neighbours_reach_recall(spark):
    rows, table = vectors(spark)
    data = np.array([vector for _, vector in rows])
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    hits = 0
    for query in range(0, 600, 50):
        distances = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(600), distances)) if i != query][:10]
        mine = [row for row in found if row.query_id == query]
        assert len(mine) == 10 and all(abs(distances[row.vec_id] - row.score) < 1e-12 for row in mine)
        hits += len(set(best) & {row.vec_id for row in mine})
    assert hits >= 0.9 * 120


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.0, 0.0]), (2, [3.0, 1.0])], "vec_id bigint, embedding array<double>")
    assert sorted((r["rank"], r.vec_id, r.score) for r in exact_top_k(table, F.col("vec_id") == 0).collect()) == [(1, 2, 5 * 1024**2), (2, 1, 0)]
    assert [r.vec_id for r in nearest_neighbours(table, F.col("vec_id") == 0).collect()] == [2]
    assert exact_top_k(table.limit(0), F.col("vec_id") == 0).count() == nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0
