"""TreeSHAP against brute-force Shapley values, and tree scoring laws."""

import itertools
import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetspark.models.trees import Node, ShapPlan, TreeModel, leaf_attributions, shap_leaders, shap_long, shap_sizes, shap_steps


def random_tree(rng, depth, features):
    nodes = {}
    counter = [0]

    def rec(d):
        i = counter[0]
        counter[0] += 1
        if d == 0 or rng.random() < 0.2:
            nodes[i] = Node(None, None, -1, -1, float(rng.integers(1, 50)), float(rng.random()))
            return i
        nodes[i] = Node(str(rng.choice(features)), float(rng.random()), 0, 0, 0.0, None)
        left, right = rec(d - 1), rec(d - 1)
        nodes[i].left, nodes[i].right = left, right
        nodes[i].cover = nodes[left].cover + nodes[right].cover
        return i

    rec(depth)
    return nodes


def expected(tree, x, known, names, nid=0):
    n = tree[nid]
    if n.left < 0:
        return n.value
    j = names.index(n.feature)
    if j in known:
        return expected(tree, x, known, names, n.left if x[j] <= n.threshold else n.right)
    return (tree[n.left].cover * expected(tree, x, known, names, n.left)
            + tree[n.right].cover * expected(tree, x, known, names, n.right)) / n.cover


def test_matches_brute_force_shapley():
    rng = np.random.default_rng(11)
    names = ["a", "b", "c", "d", "e"]
    trees = {k: random_tree(rng, 5, names[:4]) for k in range(3)}  # 'e' is never used
    model = TreeModel(1, "boosted_trees", trees, {0: 0.1, 1: 0.1, 2: 0.1})
    plan = ShapPlan.build(model, names)
    x = rng.random((6, 5))
    x[0, 1] = np.nan  # a missing value follows the right branch

    def f(row, known):
        return sum(model.weights[k] * expected(t, row, known, names) for k, t in trees.items())

    phi = plan.explain(x)
    m = len(names)
    for r in range(x.shape[0]):
        ref = np.zeros(m)
        for i in range(m):
            others = [j for j in range(m) if j != i]
            for k in range(m):
                for s in itertools.combinations(others, k):
                    w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                    ref[i] += w * (f(x[r], set(s) | {i}) - f(x[r], set(s)))
        np.testing.assert_allclose(phi[r], ref, atol=1e-12)
        assert abs(plan.base + phi[r].sum() - f(x[r], set(range(m)))) < 1e-12
        assert phi[r][4] == 0.0


def test_reports_of_each_row_follow_from_its_shapley_values(spark):
    rng = np.random.default_rng(5)
    names = [f"f{i}" for i in range(12)]
    plan = ShapPlan.build(TreeModel(1, "boosted_trees", {k: random_tree(rng, 5, names) for k in range(4)}, dict.fromkeys(range(4), 0.5)), names)
    rows = [(i, *map(float, rng.random(12))) for i in range(9)]
    table = spark.createDataFrame(rows, "id int, " + ", ".join(f"{name} double" for name in names))
    values = {}
    for row in shap_long(table, plan, ["id"]).collect():
        values.setdefault(row.id, []).append((-abs(row.shap), row.feature_index, row.feature, row.shap))
    leaders = {row.id: (row.feature, row.shap) for row in shap_leaders(table, plan, ["id"]).collect()}
    steps = shap_steps(table, plan, ["id"], max_display=5).collect()
    assert len(steps) == 9 * 5 and len(shap_steps(table, plan, ["id"], max_display=12).collect()) == 9 * 12
    for i, found in values.items():
        found.sort()
        assert leaders[i] == found[0][2:]
        mine = sorted((row for row in steps if row.id == i), key=lambda row: row.step)
        assert [(row.feature, row.shap) for row in mine[:4]] == [x[2:] for x in found[:4]]
        assert mine[4].feature == "other features" and math.isclose(mine[4].shap, sum(x[3] for x in found[4:]), abs_tol=1e-12)
        assert mine[0].start_value == plan.base and all(a.end_value == b.start_value for a, b in zip(mine, mine[1:]))
        assert math.isclose(mine[4].end_value, plan.base + sum(x[3] for x in found), abs_tol=1e-12)


def test_long_paths_are_explained_exactly():
    rng = np.random.default_rng(6)
    shares = [Fraction(int(x), 64) for x in rng.integers(1, 64, 30)]
    followed = rng.random((5, 30)) < 0.8
    followed[0] = True
    found = leaf_attributions(2.0, np.array(shares, dtype=float), followed)
    for row, got in zip(followed, found, strict=True):
        for i in range(30):
            sums = [Fraction(1)]  # over coalitions of each size, of what the other features let through
            for j in range(30):
                if j != i:
                    sums = [a * shares[j] + b * int(row[j]) for a, b in zip([*sums, 0], [0, *sums], strict=True)]
            weights = [Fraction(math.factorial(k) * math.factorial(29 - k), math.factorial(30)) for k in range(30)]
            want = 2 * (int(row[i]) - shares[i]) * sum(w * s for w, s in zip(weights, sums, strict=True))
            assert math.isclose(got[i], float(want), rel_tol=1e-9, abs_tol=1e-15)


def test_mean_sizes_are_added_up_inside_tasks(spark):
    rng = np.random.default_rng(7)
    names = [f"f{i}" for i in range(4)]
    plan = ShapPlan.build(TreeModel(1, "boosted_trees", {k: random_tree(rng, 3, names) for k in range(3)}, dict.fromkeys(range(3), 1.0)), names)
    x = rng.random((50, 4))
    table = spark.createDataFrame([(*map(float, row),) for row in x], ", ".join(f"{name} double" for name in names)).repartition(3)
    table = table.withColumn("f3", F.when(F.col("f3") > 0.2, F.col("f3")))
    x[x[:, 3] <= 0.2, 3] = np.nan
    found = {row.feature: (row.feature_index, row.mean_abs_shap) for row in shap_sizes(table, plan).collect()}
    wanted = np.abs(plan.explain(x)).mean(axis=0)
    assert found.keys() == set(names) and all(found[name] == (i, pytest.approx(wanted[i])) for i, name in enumerate(names))
