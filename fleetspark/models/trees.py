"""Stored tree models (node tables): scoring and exact path-dependent TreeSHAP.

A model is a set of binary trees given as node rows (tree_id, node_id, feature, threshold,
children, cover, leaf value, tree weight). A row goes left when its feature value is <= the
threshold (a null value goes right). The output is the weighted sum of the reached leaves; boosted
models pass it through the logistic function.

Scoring walks node arrays and SHAP values add up what each leaf gives; both run in Arrow batches. Models trained
here become node tables too, see ``saved_nodes``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark import schema as S

TABULATED = 8  # longest path whose patterns are all worked out in advance


@dataclass
class Node:
    feature: str | None
    threshold: float | None
    left: int
    right: int
    cover: float
    value: float | None


@dataclass
class TreeModel:
    model_id: int
    kind: str
    trees: dict[int, dict[int, Node]]
    weights: dict[int, float]
    _paths: list | None = field(default=None, repr=False)

    @property
    def logistic(self) -> bool:
        return self.kind == "boosted_trees"

    @property
    def features(self) -> list[str]:
        return sorted({n.feature for t in self.trees.values() for n in t.values() if n.feature is not None})

    @property
    def rolled_sensors(self) -> list[str]:
        """Sensors whose rolling features the model uses."""
        used = self.features
        return [s for s in S.SENSORS if S.roll_mean(s) in used or S.roll_std(s) in used]

    def check_features(self, available: list[str]) -> None:
        missing = [f for f in self.features if f not in available]
        if missing:
            raise ValueError(f"model {self.model_id} splits on features absent from the rows: {missing}")

    def lenient(self, relative: float = 1e-9) -> TreeModel:
        """This model with thresholds that forgive rounding; a split without feature or threshold gives no value."""

        def mended(node: Node) -> Node:
            if node.left < 0:
                return node
            if node.feature is None or node.threshold is None:
                return Node(None, None, -1, -1, node.cover, None)
            return replace(node, threshold=node.threshold + relative * abs(node.threshold))

        trees = {tree_id: {node_id: mended(node) for node_id, node in tree.items()} for tree_id, tree in self.trees.items()}
        return TreeModel(self.model_id, self.kind, trees, self.weights)

    # ------------------------------------------------------------------ scoring in Arrow batches

    def _node_arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[tuple[int, float]]]:
        """Feature, threshold, children and value of every node, and the root and weight of every tree."""
        place = {name: i for i, name in enumerate(self.features)}
        feature, threshold, children, value, roots = [], [], [], [], []
        for tree_id, tree in sorted(self.trees.items()):
            at = {node_id: len(feature) + i for i, node_id in enumerate(tree)}
            roots.append((at[0], self.weights[tree_id]))
            for node in tree.values():
                inner = node.left >= 0
                feature.append(place[node.feature] if inner else 0)
                threshold.append(node.threshold if inner else np.nan)
                children.append((at[node.right], at[node.left]) if inner else (-1, -1))
                value.append(np.nan if node.value is None else node.value)
        return np.array(feature), np.array(threshold, dtype=float), np.array(children), np.array(value, dtype=float), roots

    def margin(self, value_of=F.col) -> Column:
        """Weighted sum of reached leaf values (log-odds for boosted models). A missing value goes right."""
        feature, threshold, children, value, roots = self._node_arrays()

        @F.pandas_udf("double")
        def total(*columns: pd.Series) -> pd.Series:
            x = np.column_stack([column.to_numpy(dtype=float) for column in columns])
            rows, result = np.arange(len(x)), np.zeros(len(x))
            for root, weight in roots:
                node = np.full(len(x), root)
                while (inner := children[node, 0] >= 0).any():
                    left = x[rows, feature[node]] <= threshold[node]
                    node = np.where(inner, children[node, left.astype(int)], node)
                result += value[node] * weight
            return pd.Series(result)

        return total(*[value_of(name).cast("double") for name in self.features] or [F.lit(0.0)])

    def staged(self, x: np.ndarray, features: list[str], depths: list[int], sizes: list[int]) -> np.ndarray:
        """Outputs of the smaller models within this one, as rows x depths x sizes.

        A tree cut at a depth gives the output of the node reached there. The first trees of a forest or a
        boosted model are a smaller one; ``sizes`` must ascend.
        """
        feature, threshold, children, value, roots = self._node_arrays()
        x = x[:, [features.index(name) for name in self.features]] if self.features else np.zeros((len(x), 1))
        rows, total = np.arange(len(x)), np.zeros((len(x), len(depths)))
        result = np.zeros((len(x), len(depths), len(sizes)))
        for number, (root, weight) in enumerate(roots, 1):
            node = np.full(len(x), root)
            for depth in range(max(depths) + 1):
                for place in np.flatnonzero(np.array(depths) == depth):
                    total[:, place] += value[node] * weight
                inner = children[node, 0] >= 0
                if inner.any():
                    left = x[rows, feature[node]] <= threshold[node]
                    node = np.where(inner, children[node, left.astype(int)], node)
            for place in np.flatnonzero(np.array(sizes) == number):
                result[:, :, place] = total if self.logistic else total * len(roots) / number
        return result

    def probability(self, value_of=F.col) -> Column:
        m = self.margin(value_of)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-m)) if self.logistic else m

    def known_probability(self) -> Column:
        """Probability of rows that have every feature of the model, null for others; thresholds forgive rounding."""
        values = F.array(F.lit(0.0), *[F.col(name).cast("double") for name in self.features])
        return F.when(F.forall(values, lambda x: x.isNotNull()), self.lenient().probability())

    # ------------------------------------------------------------------ TreeSHAP

    def base_value(self) -> float:
        """Expected output with no feature known: cover-weighted mean leaf value, summed over trees."""
        total = 0.0
        for tid, t in self.trees.items():
            root = t[0].cover
            total += self.weights[tid] * sum(n.value * n.cover / root for n in t.values() if n.left < 0)
        return total

    def leaf_paths(self) -> list[tuple[float, list[str], np.ndarray, list[list[tuple[float, bool]]]]]:
        """Per leaf: weighted value, distinct path features, their cover fractions and split tests.

        Repeated splits on one feature merge: the fraction multiplies and every test must hold.
        """
        if self._paths is not None:
            return self._paths
        out = []
        for tid, t in self.trees.items():
            w = self.weights[tid]

            def walk(node_id, feats, fracs, tests):
                n = t[node_id]
                if n.left < 0:
                    out.append((w * n.value, list(feats), np.array(fracs, dtype=float), [list(x) for x in tests]))
                    return
                for child, is_left in ((n.left, True), (n.right, False)):
                    frac = t[child].cover / n.cover if n.cover > 0 else 0.0
                    if n.feature in feats:
                        k = feats.index(n.feature)
                        f2, t2 = list(fracs), [list(x) for x in tests]
                        f2[k] *= frac
                        t2[k].append((n.threshold, is_left))
                        walk(child, feats, f2, t2)
                    else:
                        walk(child, feats + [n.feature], fracs + [frac], tests + [[(n.threshold, is_left)]])

            walk(0, [], [], [])
        self._paths = out
        return out


def leaf_attributions(value: float, z: np.ndarray, followed: np.ndarray) -> np.ndarray:
    """A leaf's share in each path feature's Shapley value, one line per row of ``followed``.

    ``followed`` says which path features keep a row on the way to the leaf, and ``z`` is the share of
    training rows that each lets through. With o = 1 or 0 for followed, the share of feature i is
    v (o_i - z_i) sum_S w(|S|) prod_{j in S} o_j prod_{j not in S, j != i} z_j. Since w(k) is the integral
    of t^k (1 - t)^(d - 1 - k), the sum is the integral of prod_{j != i} (o_j t + z_j (1 - t)), a polynomial
    that Gauss-Legendre quadrature integrates exactly with half as many points as features.
    """
    d = len(z)
    points, weights = np.polynomial.legendre.leggauss(-(-d // 2))
    t = (points + 1) / 2
    factors = np.where(followed[:, :, None], t + z[:, None] * (1 - t), z[:, None] * (1 - t))  # rows x features x points
    before, after = np.ones_like(factors), np.ones_like(factors)
    np.cumprod(factors[:, :-1], axis=1, out=before[:, 1:])
    after[:, :-1] = np.cumprod(factors[:, :0:-1], axis=1)[:, ::-1]
    return value * (followed - z) * ((before * after) @ (weights / 2))


def distinct_patterns(followed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of a boolean matrix, and the number of each row's pattern."""
    if followed.shape[1] > 62:
        patterns, number = np.unique(followed, axis=0, return_inverse=True)
        return patterns, number.ravel()
    codes = np.zeros(len(followed), dtype=np.int64)
    for j in range(followed.shape[1]):
        codes |= followed[:, j].astype(np.int64) << j
    _, first, number = np.unique(codes, return_index=True, return_inverse=True)
    return followed[first], number


def all_patterns(d: int) -> np.ndarray:
    """Every row of d booleans; bit j of a row's number is its entry j."""
    return (np.arange(2**d)[:, None] >> np.arange(d)) & 1 == 1


@dataclass
class Leaf:
    """A leaf's value and path: the features on it, the share each lets through, and the range of values that follow it."""

    value: float
    features: np.ndarray
    z: np.ndarray
    low: np.ndarray  # values must not be at or below
    high: np.ndarray  # values must be at or below, unless it is infinite


@dataclass
class ShapPlan:
    """The leaves of a model for one order of features (small, shipped to executors)."""

    features: list[str]
    base: float
    leaves: list[Leaf]
    _shares: list | None = field(default=None, repr=False)

    @classmethod
    def build(cls, model: TreeModel, features: list[str]) -> "ShapPlan":
        model.check_features(features)
        index = {f: i for i, f in enumerate(features)}
        leaves = []
        for value, feats, z, tests in model.leaf_paths():
            if feats and value:
                low = [max((threshold for threshold, left in on if not left), default=-np.inf) for on in tests]
                high = [min((threshold for threshold, left in on if left), default=np.inf) for on in tests]
                leaves.append(Leaf(value, np.array([index[f] for f in feats]), z, np.array(low), np.array(high)))
        return cls(features, model.base_value(), leaves)

    def shares(self) -> list[np.ndarray | None]:
        """Per leaf, what it adds to each path feature for every pattern of followed features; none for long paths."""
        if self._shares is None:
            self._shares = [
                leaf_attributions(leaf.value, leaf.z, all_patterns(len(leaf.z))).T.copy() if len(leaf.z) <= TABULATED else None for leaf in self.leaves
            ]
        return self._shares

    def explain(self, x: np.ndarray) -> np.ndarray:
        """SHAP values (rows x features) for a matrix of unscaled feature values (NaN = missing)."""
        columns = np.ascontiguousarray(x.T, dtype=float)
        phi = np.zeros_like(columns)
        with np.errstate(invalid="ignore"):
            for leaf, shares in zip(self.leaves, self.shares(), strict=True):
                # A missing value goes right, so it fails only where the path turns left.
                followed = [
                    ~(columns[i] <= low) if np.isinf(high) else columns[i] <= high if np.isinf(low) else (columns[i] <= high) & ~(columns[i] <= low)
                    for i, low, high in zip(leaf.features, leaf.low, leaf.high)
                ]
                if shares is None:
                    patterns, number = distinct_patterns(np.column_stack(followed))
                    shares = leaf_attributions(leaf.value, leaf.z, patterns).T
                else:
                    number = np.zeros(len(x), dtype=np.intp)
                    for j, on in enumerate(followed):
                        number += on.astype(np.intp) << j
                for i, share in zip(leaf.features, shares):
                    phi[i] += share[number]
        return phi.T


def saved_nodes(
    spark: SparkSession, path: str, kind: str, features: list[str], means: list[float] | None = None, scales: list[float] | None = None, model_id: int = 0
) -> DataFrame:
    """The node table of a tree model that Spark's own library saved at ``path``.

    It has the columns of every stored model, so whatever scores or explains those takes this one as well.
    ``features`` names the vector's places. With the ``means`` and ``scales`` that standardised them for training,
    thresholds are those of unscaled features. Inner nodes keep the output that they would give as leaves. A boosted
    model's output is its log-odds.
    """
    data = spark.read.parquet(f"{path}/data")
    if kind == "decision_tree":
        data = data.select(F.lit(0).alias("treeID"), F.struct("*").alias("nodeData")).withColumn("tree_weight", F.lit(1.0))
    else:
        trees = spark.read.parquet(f"{path}/treesMetadata").toDF("treeID", "metadata", "weight")
        # The library boosts half log-odds.
        weight = 2 * F.col("weight") if kind == "boosted_trees" else F.col("weight") / trees.count()
        data = data.join(trees.select("treeID", weight.alias("tree_weight")), "treeID")
    place, inner = F.col("nodeData.split.featureIndex"), F.col("nodeData.leftChild") >= 0
    mean = F.array(*[F.lit(float(x)) for x in means or [0.0] * len(features)])
    scale = F.array(*[F.lit(float(x)) for x in scales or [1.0] * len(features)])
    threshold = F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0))
    return data.select(
        F.lit(model_id).cast("bigint").alias("model_id"), F.lit(kind).alias("model_kind"), F.col("treeID").alias("tree_id"),
        F.col("nodeData.id").alias("node_id"), F.when(inner, F.get(F.array(*map(F.lit, features)), place)).alias("feature"),
        F.when(inner, threshold * F.get(scale, place) + F.get(mean, place)).alias("threshold"),
        F.col("nodeData.leftChild").alias("left_child"), F.col("nodeData.rightChild").alias("right_child"),
        F.col("nodeData.rawCount").cast("double").alias("cover"), F.col("nodeData.prediction").alias("value"),
        F.when(inner, F.col("nodeData.gain") * F.col("nodeData.rawCount")).alias("gain"), "tree_weight",
    )


def load_model(spark: SparkSession, nodes: DataFrame, model_id: int) -> TreeModel:
    """Collects one model's node rows (a fixed-size artefact, checked) into a TreeModel."""
    rows = nodes.filter(F.col("model_id") == F.lit(model_id)).dropDuplicates(["model_id", "tree_id", "node_id"])
    n = rows.count()
    if n == 0:
        raise ValueError(f"no stored model with id {model_id}")
    trees: dict[int, dict[int, Node]] = {}
    weights: dict[int, float] = {}
    kind = None
    for r in rows.collect():
        kind = r["model_kind"]
        trees.setdefault(r["tree_id"], {})[r["node_id"]] = Node(
            r["feature"], r["threshold"], r["left_child"], r["right_child"], float(r["cover"]),
            None if r["value"] is None or (isinstance(r["value"], float) and math.isnan(r["value"])) else float(r["value"]))
        weights[r["tree_id"]] = float(r["tree_weight"])
    return TreeModel(model_id, kind, trees, weights)


def shap_table(df: DataFrame, plan: ShapPlan, keys: list[str], fields: str, report) -> DataFrame:
    """A table made from each row's SHAP values: the keys, then ``fields`` (a schema string).

    ``report`` gets the feature values and the SHAP values of a batch, one line per row, and returns the
    columns with equally many entries for each row. It all happens within the Arrow batch, so
    nothing is shuffled or collected.
    """
    added = T.StructType.fromDDL(fields)
    schema = T.StructType([df.schema[k] for k in keys] + added.fields)
    renamed = [f"_f{i}" for i in range(len(plan.features))]
    src = df.select(*keys, *[F.col(c).cast("double").alias(r) for c, r in zip(plan.features, renamed)])
    names = added.names

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = pdf[renamed].to_numpy(dtype=float, na_value=np.nan)
            columns = report(x, plan.explain(x))
            each = len(columns[0]) // len(pdf)
            yield pd.DataFrame({key: np.repeat(pdf[key].to_numpy(), each) for key in keys} | dict(zip(names, columns)))

    return src.mapInPandas(run, schema)


def shap_long(df: DataFrame, plan: ShapPlan, keys: list[str]) -> DataFrame:
    """One row per input row and feature: keys, feature, feature_index, value, shap, base_value."""
    features, base = np.array(plan.features, dtype=object), plan.base

    def report(x, phi):
        n, k = x.shape
        return np.tile(features, n), np.tile(np.arange(k, dtype=np.int32), n), x.ravel(), phi.ravel(), np.full(n * k, base)

    return shap_table(df, plan, keys, "feature string, feature_index int, value double, shap double, base_value double", report)


def shap_sizes(df: DataFrame, plan: ShapPlan) -> DataFrame:
    """Mean size of each feature's SHAP values over all rows: feature, feature_index, mean_abs_shap.

    Sizes are added up within the Arrow batches, so only one row per task and feature leaves the tasks.
    """
    values = df.select(F.array(*[F.col(c).cast("double") for c in plan.features]).alias("x"))

    def run(batches):
        total, rows = np.zeros(len(plan.features)), 0
        for pdf in batches:
            if len(pdf):
                x = np.concatenate(pdf["x"].to_numpy()).reshape(len(pdf), -1)
                total, rows = total + np.abs(plan.explain(x.astype(float))).sum(axis=0), rows + len(pdf)
        if rows:
            yield pd.DataFrame({"feature": plan.features, "feature_index": np.arange(len(total)), "total": total, "rows": rows})

    sums = values.mapInPandas(run, "feature string, feature_index int, total double, rows bigint")
    return sums.groupBy("feature", "feature_index").agg((F.sum("total") / F.sum("rows")).alias("mean_abs_shap"))


def shap_steps(df: DataFrame, plan: ShapPlan, keys: list[str], max_display: int = 10) -> DataFrame:
    """Waterfall steps of each row, from the base value to the output: step, feature, shap, start_value, end_value.

    Features come by descending size of their value, ties by position. With more than ``max_display``
    of them, the last step sums up the rest as 'other features'.
    """
    features, base = np.array(plan.features, dtype=object), plan.base

    def report(x, phi):
        n, k = phi.shape
        order = np.argsort(-np.abs(phi), axis=1, kind="stable")
        names, steps = features[order], np.take_along_axis(phi, order, axis=1)
        if k > max_display:
            rest = steps[:, max_display - 1 :].sum(axis=1, keepdims=True)
            steps = np.hstack([steps[:, : max_display - 1], rest])
            names = np.hstack([names[:, : max_display - 1], np.full((n, 1), "other features", dtype=object)])
        levels = np.cumsum(np.hstack([np.full((n, 1), base), steps]), axis=1)
        number = np.tile(np.arange(1, steps.shape[1] + 1, dtype=np.int32), n)
        return number, names.ravel(), steps.ravel(), levels[:, :-1].ravel(), levels[:, 1:].ravel()

    return shap_table(df, plan, keys, "step int, feature string, shap double, start_value double, end_value double", report)


def shap_leaders(df: DataFrame, plan: ShapPlan, keys: list[str]) -> DataFrame:
    """The feature with the largest SHAP value by size in each row, and that value; ties go to the earlier feature."""
    features = np.array(plan.features, dtype=object)

    def report(x, phi):
        first = np.abs(phi).argmax(axis=1)
        return features[first], phi[np.arange(len(phi)), first]

    return shap_table(df, plan, keys, "feature string, shap double", report)
