"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Only rows marked toxic count as known; every other text is unlabelled, toxic
or not.  A linear model over the words of a text and the beginnings of its
words is trained with the non-negative positive-unlabelled risk: the loss of
unlabelled texts as negatives, less the share that the class prior attributes
to hidden positives, kept from falling below zero.

Training reads a bounded sample (``POSITIVES`` toxic and ``UNLABELLED`` other
texts, picked by a hash of the id); scoring reads every whole text.  Null and
empty texts get the model's score of a text without features.  Without any
toxic row to learn from, every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.tables import SLICE_BYTES, settle, text_slices
from logweave.llm.text_arrays import LOWER, mix, shingles, span_hashes, split_words, text_bytes
from logweave.llm.training import Adam, SparseRows, fold, sample_rows, sigmoid
from logweave.sources.tables import read_table

POSITIVES = 6_000
UNLABELLED = 12_000
#: Features that the model may use: the most enriched among toxic texts.
FEATURES = 20_000
#: Standard errors by which a feature must be commoner in toxic texts.
STANDARD_ERRORS = 4.5
#: Bytes at the start of a word that make a feature of their own.
WORD_STARTS = (4, 5, 6)
TOXIC_FROM = 0.7
FOLDS, HELD_OUT = 3, 1


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the number of the text that each is from.

    Letters A-Z count as lower case, and ASCII punctuation around a word is not part of it.
    """
    data, offsets = text_bytes(texts)
    words = split_words(_PLAIN[data], offsets)
    parts = [words.hashes()]
    owners = [words.text]
    for size in WORD_STARTS:
        longer = words.ends - words.starts > size
        starts = words.starts[longer]
        parts.append(mix(span_hashes(words.data, starts, starts + size) + np.uint64(size)))
        owners.append(words.text[longer])
    return np.concatenate(parts), np.concatenate(owners)


#: Lower case, and white space for every other ASCII character that is no letter or digit.
_PLAIN = LOWER.copy()
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 0x20


@dataclass
class ToxicityModel:
    """Weights of the kept feature hashes (sorted) and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.features & np.uint64(0xFFFFF)] = True

    def find(self, hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct known features: their numbers and texts, ordered by text."""
        likely = np.flatnonzero(self.seen[hashes & np.uint64(0xFFFFF)])
        hashes, owners = hashes[likely], owners[likely]
        at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        known = self.features[at] == hashes
        pairs = np.unique(owners[known] * len(self.features) + at[known])
        return pairs % len(self.features), pairs // len(self.features)

    def score(self, texts: pa.Array) -> np.ndarray:
        if not len(self.features):
            return np.full(len(texts), float(sigmoid(np.array(self.bias))))
        index, owners = self.find(*text_features(texts))
        return sigmoid(self.bias + np.bincount(owners, weights=self.weights[index], minlength=len(texts)))


def nonnegative_pu_fit(positives: SparseRows, unlabelled: SparseRows, prior: float,
                       rounds: int = 400, rate: float = 0.05, shrink: float = 2e-4) -> tuple[np.ndarray, float]:
    """Minimise the non-negative positive-unlabelled risk of the logistic loss.

    Where the estimated risk of the negatives falls below zero the model has
    begun to fit hidden positives; such a step goes the other way.  Small
    weights are shrunk to zero, which keeps chance words out of long texts.
    """
    width = positives.width
    weights, bias = np.zeros(width), 0.0
    adam = Adam(width + 1, rate)
    for _ in range(rounds):
        of_positives = positives.times(weights) + bias
        of_unlabelled = unlabelled.times(weights) + bias
        as_negative = np.logaddexp(0, of_unlabelled).mean() - prior * np.logaddexp(0, of_positives).mean()
        for_positives = -prior * sigmoid(-of_positives) / positives.rows
        hidden = -prior * sigmoid(of_positives) / positives.rows
        negatives = sigmoid(of_unlabelled) / unlabelled.rows
        if as_negative < 0:
            from_positives, from_unlabelled = -hidden, -negatives
        else:
            from_positives, from_unlabelled = for_positives + hidden, negatives
        slope = np.append(positives.gradient(from_positives) + unlabelled.gradient(from_unlabelled),
                          from_positives.sum() + from_unlabelled.sum())
        step = adam.step(slope)
        weights -= step[:-1]
        bias -= step[-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * shrink, 0)
    return weights, bias


def _one_of_each_copy(sample: DataFrame) -> DataFrame:
    """Drop repeated and nearly repeated texts of the sample: the words of one text copied often would look toxic.

    Texts that share the smallest hash of their three-word shingles, in either
    of two orders, count as copies of each other.
    """

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            data, offsets = text_bytes(part.column("text"))
            words = split_words(data, offsets)
            hashes, owners = shingles(words.hashes(), words.text, 3)
            whole = span_hashes(data, offsets[:-1], offsets[1:])
            signs = []
            for order in (1, 2):
                least = whole.copy()
                has = np.unique(owners)
                if len(has):
                    least[has] = np.minimum.reduceat(mix(hashes + np.uint64(order)), np.searchsorted(owners, has))
                signs.append(pa.array(least.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("positive"), part.column("text"), *signs], ["positive", "text", "one", "two"])

    signed = sample.select("positive", "text").mapInArrow(sign, "positive int, text string, one long, two long")
    return signed.dropDuplicates(["positive", "one"]).dropDuplicates(["positive", "two"]).select("positive", "text")


def _feature_counts(sample: DataFrame) -> DataFrame:
    """How many toxic and how many unlabelled texts of the sample hold each feature."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            hashes, owners = text_features(part.column("text"))
            order = np.lexsort((hashes, owners))
            hashes, owners = hashes[order], owners[order]
            first = np.append(True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1]))[:len(hashes)]
            toxic = np.asarray(part.column("positive"))[owners[first]]
            found, at = np.unique(hashes[first], return_inverse=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(found.view(np.int64)), pa.array(np.bincount(at, weights=toxic, minlength=len(found)).astype(np.int64)),
                pa.array(np.bincount(at, weights=1 - toxic, minlength=len(found)).astype(np.int64))],
                ["feature", "toxic", "unlabelled"])

    counted = sample.select("positive", "text").mapInArrow(count, "feature long, toxic long, unlabelled long")
    return counted.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled"))


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the documents of ``labels`` marked toxic and on unlabelled ``documents``.

    The class prior is the share of toxic rows in ``labels``.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    positives = sample_rows(known.where("toxic = 1").select("doc_id").distinct(), "doc_id", POSITIVES)
    others = sample_rows(documents.select("doc_id"), "doc_id", UNLABELLED)
    picked = positives.select("doc_id", F.lit(1).alias("positive")).unionAll(others.select("doc_id", F.lit(0).alias("positive")))
    # The sample has at most POSITIVES + UNLABELLED ids.
    sample = settle(_one_of_each_copy(documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")), "toxicity-sample")
    sizes = {r["positive"]: r["count"] for r in sample.groupBy("positive").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    # How far the share of toxic texts with a feature lies above the overall share, in standard errors; one text less guards rare features.
    overall = (F.col("toxic") + F.col("unlabelled")) / (sizes[1] + sizes[0])
    excess = (F.col("toxic") - 1) / sizes[1] - F.col("unlabelled") / sizes[0]
    errors = excess / F.sqrt(overall * (1.0001 - overall) * (1 / sizes[1] + 1 / sizes[0]))
    kept = (_feature_counts(sample).where((F.col("toxic") > 2) & (errors > STANDARD_ERRORS))
            .orderBy(F.desc(errors), "feature").limit(FEATURES).select("feature").collect())
    features = np.sort(np.array([r[0] for r in kept], np.int64).view(np.uint64))
    model = ToxicityModel(features, np.zeros(len(features)), 0.0)
    if not len(features):
        return ToxicityModel(features, model.weights, float(np.log(prior / (1 - prior))) if prior < 1 else 0.0)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            index, owners = model.find(*text_features(part.column("text")))
            ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(part)))])
            yield pa.RecordBatch.from_arrays([part.column("positive"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(index, pa.int32()))],
                                             ["positive", "features"])

    found = sample.select("positive", "text").mapInArrow(rows, "positive int, features array<int>").toArrow()
    sides = [SparseRows.read(found.filter(pc.equal(found["positive"], side))["features"], None, len(features)) for side in (1, 0)]
    model.weights, model.bias = nonnegative_pu_fit(*sides, min(max(prior, 1e-3), 0.9))
    return model


def score_texts(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with the column ``toxicity``: 0 to 1, higher where a text is likelier toxic."""
    # At most FEATURES weights.
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = documents.columns

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.score(part.column("text")))], [*names, "toxicity"])

    return documents.mapInArrow(score, documents.select("*", F.lit(0.0).alias("toxicity")).schema)


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that never saw the labels of the held-out third.

    Columns: doc_id, held_out, score, predicted (1 from ``TOXIC_FROM`` on).
    """
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT
    model = train(documents.where(~held_out), labels.where(~held_out))
    return score_texts(documents.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from ``labels``."""
    return toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
