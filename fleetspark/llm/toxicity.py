"""Toxicity scores from boosted trees over a few dense features, with isotonic calibration.

The features are densities of toxic words, how close they stand to a second person, capitals,
punctuation and obfuscated spelling. The words come from a short general list and from a lexicon
learned from labelled texts. The lexicon also holds word beginnings, so it finds inflected forms.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from fleetspark.llm.common import slices, written

# Labelled texts used for the fit; they bound the lexicon too.
LABELLED_TEXTS = 20_000
LEAST_TEXTS = 3
LEAST_WEIGHT = 2.0
FIFTHS = 5
# Lengths of the word beginnings, in bytes of UTF-8 like all words here.
BEGINNINGS = (4, 5, 6, 7, 8)

INSULTS = frozenset(
    "bastard bitch clown coward crap creep cretin damn degenerate disgusting dumb dumbass failure fool freak garbage hate idiot imbecile "
    "jerk loser lunatic moron parasite pathetic pig psycho rat repulsive scum shit slut stupid trash ugly vermin whore worthless wretch".encode().split()
)
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta tes vous votre vos ti tú tus usted ustedes vosotros".encode().split()
)
NEAR_WORDS = 4
# Symbols put inside or after words to disguise them are dropped; digits that stand for letters are read as those.
_DROPPED = b"*#$%&!?.,;:'\"^~`|"
_READ_AS = bytes.maketrans(b"013457@", b"oieasta")
_DISGUISE = re.compile(rb"[*#$%@^~|]+(?=[A-Za-z])")
FEATURES = 10


@dataclass(frozen=True)
class Lexicon:
    """In how many toxic and other labelled texts each word or beginning (marked by *) occurs."""

    entries: dict[bytes, tuple[int, int]]
    toxic: int
    other: int

    def weight(self, entry: bytes, label: int | None = None) -> float:
        """Cautious log odds of an entry. A labelled text's own count is left out, so it cannot vouch for itself."""
        toxic, other = self.entries.get(entry, (0, 0))
        toxic, other = toxic - (label == 1), other - (label == 0)
        if toxic < LEAST_TEXTS:
            return 0.0
        odds = (toxic + 0.5) / (self.toxic + 1) * (self.other + 1) / (max(other, 0) + 0.5)
        return max(0.0, math.log(odds) - 2 / math.sqrt(toxic))


class FeatureReader:
    """Computes the dense features of whole texts with one lexicon."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.heads = frozenset(entry.rstrip(b"*")[:4] for entry in lexicon.entries)
        self.weights = {None: {entry: lexicon.weight(entry) for entry in lexicon.entries}}
        for label in (0, 1):
            self.weights[label] = {entry: lexicon.weight(entry, label) for entry in lexicon.entries}

    def features(self, text: str | None, label: int | None = None) -> list[float]:
        """All zero for a text without words."""
        data = (text or "").encode()
        words = plain_words(text or "")
        if not words:
            return [0.0] * FEATURES
        distinct, known = set(words), self.weights[label].get
        weights = {word: 5.0 for word in INSULTS & distinct}
        for word in [word for word in distinct if word[:4] in self.heads]:
            weight = max([known(entry, 0.0) for entry in _entries(word)])
            if weight > 0:
                weights[word] = max(weight, weights.get(word, 0.0))
        hits = [i for i, word in enumerate(words) if word in weights] if weights else []
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in hits)
        strengths = sorted((weights[words[i]] for i in hits), reverse=True)
        insults = sum(words[i] in INSULTS for i in hits)
        codes = np.frombuffer(data, dtype=np.uint8)
        return [
            insults / len(words),
            math.log1p(insults),
            sum(strengths) / len(words),
            sum(strengths[:5]),
            strengths[0] if strengths else 0.0,
            near / len(words),
            np.count_nonzero((codes >= ord("A")) & (codes <= ord("Z"))) / len(data),
            (data.count(b"!") + data.count(b"?")) / len(data),
            len(_DISGUISE.findall(data)) / len(words),
            math.log1p(len(words)),
        ]


def plain_words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_READ_AS, _DROPPED).split()


def _entries(word: bytes) -> list[bytes]:
    return [word, *[word[:size] + b"*" for size in BEGINNINGS if len(word) >= size]]


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for batch in slices(batches):
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            counts[label].update({entry for word in set(plain_words(text or "")) for entry in _entries(word)})
    entries = list(counts[1])
    yield pa.RecordBatch.from_pydict({"entry": entries, "toxic": [counts[1][x] for x in entries], "other": [0] * len(entries)}, _COUNTS)
    entries = list(counts[0])
    yield pa.RecordBatch.from_pydict({"entry": entries, "toxic": [0] * len(entries), "other": [counts[0][x] for x in entries]}, _COUNTS)


_COUNTS = pa.schema([("entry", pa.binary()), ("toxic", pa.int64()), ("other", pa.int64())])


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """The telling entries of ``labelled(text, label)``. Those texts are few, and so are the entries that several toxic ones share."""
    totals = {row.label: row.n for row in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    counts = labelled.select("text", "label").mapInArrow(_count_entries, "entry binary, toxic bigint, other bigint")
    summed = counts.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(F.col("toxic") >= LEAST_TEXTS)
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1) * (other + 1) / (F.col("other") + 0.5)) - 2 / F.sqrt("toxic")
    best = summed.where(odds >= LEAST_WEIGHT)
    return Lexicon({bytes(row.entry): (row.toxic, row.other) for row in best.collect()}, toxic, other)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer.

    Without trees, for want of examples of both labels, it cannot tell texts apart and gives every one the same
    ``share``. Without a calibration the score is the trees' own probability.
    """

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """The columns of ``docs`` but the text, and ``score``: the probability from 0 to 1 of label 1.

        Null and empty texts have no words, and are scored as such. A column named score is replaced.
        """
        others = [name for name in docs.columns if name not in (text_col, "score")]
        if self.trees is None:
            return docs.select(*others, F.lit(self.share).alias("score"))
        raw = _raw_scores(self.trees, with_features(docs.select(*others, text_col), self.lexicon, text_col))
        if self.calibration is None:
            return raw.select(*others, F.col("raw_").alias("score"))
        # Calibration has steps; a trace of the raw probability keeps the order within them.
        score = F.col("calibrated_") * 0.998 + F.col("raw_") * 0.002
        return self.calibration.transform(raw).select(*others, F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)).alias("score"))

    def rejects(self, score: Column, threshold: float = 0.5) -> Column:
        """Whether a text with this score counts as toxic; never without trees, as the score then says nothing about the text."""
        return score >= threshold if self.trees is not None else F.lit(False)


def with_features(docs: DataFrame, lexicon: Lexicon, text_col: str, label_col: str | None = None) -> DataFrame:
    """``docs`` with the text, its last column, replaced by its features."""
    others = [name for name in docs.columns if name != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FeatureReader(lexicon)
        for batch in slices(batches):
            labels = batch.column(others.index(label_col)).to_pylist() if label_col else [None] * batch.num_rows
            found = [reader.features(text, label) for text, label in zip(batch.column(len(others)).to_pylist(), labels, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(others)], pa.array(found, pa.list_(pa.float64()))], [*others, "features_"])

    source = docs.select(*others, text_col)
    schema = StructType([*source.schema.fields[:-1], StructField("features_", ArrayType(DoubleType()))])
    return source.mapInArrow(run, schema).withColumn("features_", array_to_vector("features_"))


def _raw_scores(trees: GBTClassificationModel, features: DataFrame) -> DataFrame:
    return trees.transform(features).withColumn("raw_", vector_to_array("probability_")[1])


def calibrating_fifth(sizes: list[int]) -> int | None:
    """Which of the fifths of a label's texts calibrates: the first that leaves texts on both sides; None if the texts are too few."""
    return next((i for i, size in enumerate(sizes) if 0 < size < sum(sizes)), None) if sum(sizes) >= FIFTHS else None


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    labelled_texts: int = LABELLED_TEXTS,
) -> ToxicityModel:
    """Fit lexicon, trees and calibration on at most ``labelled_texts`` labelled texts, chosen by hash.

    ``labels`` gives the label by id. Rows without a text or a label of 0 or 1 are left out. A fifth of the texts of each label is kept
    from the trees and calibrates their probability; with fewer than five texts of a label, all teach the trees and nothing is calibrated.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("draw"), F.col(text_col).alias("text"))
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    # Equal texts count once, so that a group of copies cannot make its own words look toxic.
    # Only ids and hashes are shuffled; the chosen few then fetch their texts.
    drawn = texts.select("id", "draw").join(known, "id").groupBy("draw").agg(F.max("label").alias("label"), F.min("id").alias("id"))
    chosen = written(drawn.orderBy("draw").limit(labelled_texts), "labelled-draw")
    sample = texts.join(F.broadcast(chosen), ["id", "draw"]).dropDuplicates(["draw"])
    sample = written(sample.select("draw", "label", "text"), "labelled-texts")
    lexicon = learn_lexicon(sample)
    share = (lexicon.toxic + 1) / (lexicon.toxic + lexicon.other + 2)
    features = written(with_features(sample, lexicon, "text", "label"), "labelled-features")
    if not lexicon.toxic or not lexicon.other:
        return ToxicityModel(lexicon, None, None, share)
    fifth = F.pmod("draw", F.lit(FIFTHS))
    sizes = {(row.label, row.fifth): row.n for row in features.groupBy("label", fifth.alias("fifth")).agg(F.count("*").alias("n")).collect()}
    kept = [calibrating_fifth([sizes.get((label, i), 0) for i in range(FIFTHS)]) for label in (0, 1)]
    calibrates = None not in kept
    to_trees = F.when(F.col("label") == 0, fifth != kept[0]).otherwise(fifth != kept[1]) if calibrates else F.lit(True)
    parts = [features.where(to_trees), features.where(~to_trees)]
    leaf = min(5, lexicon.toxic, lexicon.other)
    learner = GBTClassifier(featuresCol="features_", labelCol="label", maxIter=20, maxDepth=4, stepSize=0.3, minInstancesPerNode=leaf, seed=7)
    trees = learner.fit(parts[0]).setPredictionCol("predicted_").setProbabilityCol("probability_").setRawPredictionCol("margin_")
    if not calibrates:
        return ToxicityModel(lexicon, trees, None, share)
    calibration = IsotonicRegression(featuresCol="raw_", labelCol="label", predictionCol="calibrated_").fit(_raw_scores(trees, parts[1]))
    return ToxicityModel(lexicon, trees, calibration, share)


def held_out(id_column: Column, folds: int = 5) -> Column:
    """Whether a row is kept from every fit: the CRC-32 of its id, as text, is divisible by ``folds``."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds == 0, F.lit(False))


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns; every row if the model cannot tell texts apart."""
    scored = model.score(docs.select(F.struct("*").alias("row_"), F.col(text_col).alias("text_")), "text_")
    return scored.where(~model.rejects(F.col("score"), threshold)).select("row_.*")
