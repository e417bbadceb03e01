"""Quality rules: counts that every text must pass, then a classifier trained on labelled rows.

The counts (words, symbols, repeated lines, repeated phrases) are exact and
cover the whole text.  A text that passes them is judged by a logistic
regression over hashed word and character n-grams, fitted on at most
``SAMPLE`` labelled texts and calibrated on a fifth of them that it was not
fitted on, so that its output is a probability of good quality.

A null or empty text has no words and fails the counts.  Without labels of
both kinds the classifier calls every text good; with too few to keep some of
both kinds apart, all of them serve for the fit and for the calibration.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.tables import SLICE_BYTES, text_slices
from logweave.llm.text_arrays import SPACE, Words, mix, per_text, shingles, span_hashes, split_words, text_bytes
from logweave.llm.training import Adam, SparseRows, sample_rows, sigmoid
from logweave.sources.tables import read_table

#: Labelled texts of each kind in the training sample.
SAMPLE = 2_500
CHARACTER_GRAMS, WORD_GRAMS = 1 << 14, 1 << 14
WIDTH = CHARACTER_GRAMS + WORD_GRAMS
#: Rules: fewest words, most percent of words inside repeated phrases, least probability of good quality.
FEWEST_WORDS, MOST_REPEATED, LEAST_GOOD = 50, 50, 0.3
SYMBOL = np.zeros(256, bool)
SYMBOL[[*b"#*$%&|<>"]] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_lines(words: Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    data, offsets = words.data, words.offsets
    starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    starts = starts[np.searchsorted(offsets, starts, side="right") < len(offsets)]
    # The line of each word; lines without one never appear.
    held = starts[np.unique(np.searchsorted(starts, words.starts, side="right") - 1)] if len(words.starts) else starts[:0]
    text = np.searchsorted(offsets, held, side="right") - 1
    breaks = np.append(np.flatnonzero(data == 10), len(data))
    ends = np.minimum(breaks[np.searchsorted(breaks, held)], offsets[text + 1])
    keys = mix(span_hashes(data, held, ends) + text.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    repeated = np.ones(len(keys), bool)
    repeated[first] = False
    return np.bincount(text[repeated], minlength=len(offsets) - 1)


def repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Words of each text inside a three-word phrase that the text holds more than once."""
    phrases, text = shingles(hashes, words.text, 3)
    first = np.flatnonzero(words.text[:-2] == words.text[2:]) if len(hashes) > 2 else np.zeros(0, np.int64)
    keys = mix(phrases ^ (text.astype(np.uint64) << np.uint64(40)))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    inside = np.zeros(len(hashes), bool)
    if len(twice):
        found = first[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
        for k in range(3):
            inside[found + k] = True
    return np.bincount(words.text[inside], minlength=len(words.offsets) - 1)


def text_counts(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """The counts that the first rules use, one value per text."""
    data, offsets = words.data, words.offsets
    return {"n_words": words.counts,
            "word_chars": per_text(~SPACE[data] & ((data & 0xC0) != 0x80), offsets),
            "n_symbols": per_text(SYMBOL[data], offsets),
            "n_dup_lines": repeated_lines(words),
            "n_repeat_words": repeated_words(words, hashes)}


def fails_counts(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < FEWEST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])


def character_grams(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes from each position on."""
    wide = np.zeros(len(data) + 2, np.uint32)
    wide[:-2] = data
    grams = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
    return (grams * np.uint32(2654435761)) >> np.uint32(18)


def word_grams(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of words and word pairs, and their texts.  All pairs of equal words share one bucket."""
    pairs = np.flatnonzero(words.text[:-1] == words.text[1:])
    left, right = hashes[pairs], hashes[pairs + 1]
    joined = np.where(left == right, np.uint64(0), mix(left + right * np.uint64(3)))
    buckets = np.concatenate([hashes, joined]) & np.uint64(WORD_GRAMS - 1)
    return buckets.astype(np.int64), np.concatenate([words.text, words.text[pairs]])


@dataclass
class QualityModel:
    """Weights of the n-gram buckets, applied to their shares of a text, and the calibrated slope and bias."""

    weights: np.ndarray
    slope: float
    bias: float

    def probability(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """The probability that each text is of good quality."""
        sizes = np.diff(words.offsets)
        of_characters = per_text(self.weights[:CHARACTER_GRAMS][character_grams(words.data)], words.offsets) / np.maximum(sizes, 1)
        buckets, text = word_grams(words, hashes)
        grams = np.bincount(text, minlength=len(sizes))
        of_words = np.bincount(text, weights=self.weights[CHARACTER_GRAMS:][buckets], minlength=len(sizes)) / np.maximum(grams, 1)
        return sigmoid(self.slope * (of_characters + of_words) + self.bias)


def _gram_shares(sample: DataFrame) -> DataFrame:
    """For each text of the sample its n-gram buckets and their shares."""

    def shares(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            data, offsets = text_bytes(part.column("text"))
            words = split_words(data, offsets)
            buckets, text = word_grams(words, words.hashes())
            owners = np.repeat(np.arange(len(part)), np.diff(offsets))
            keys, counts = np.unique(np.concatenate([owners * WIDTH + character_grams(data), text * WIDTH + CHARACTER_GRAMS + buckets]), return_counts=True)
            owner, index = keys // WIDTH, keys % WIDTH
            totals = np.where(index < CHARACTER_GRAMS, np.diff(offsets)[owner], np.bincount(text, minlength=len(part))[owner])
            ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(part)))]), pa.int32())
            yield pa.RecordBatch.from_arrays([
                part.column("good"), pa.ListArray.from_arrays(ends, pa.array(index, pa.int32())),
                pa.ListArray.from_arrays(ends, pa.array(counts / totals, pa.float32()))], ["good", "grams", "shares"])

    return sample.select("good", "text").mapInArrow(shares, "good int, grams array<int>, shares array<float>")


def fit_logistic(rows: SparseRows, good: np.ndarray, passes: int = 20, rate: float = 1.0, ridge: float = 1e-5) -> np.ndarray:
    """The weights of a logistic regression, both classes weighted alike.

    Every pass takes one gradient step for each few hundred rows, in a fixed
    random order; the steps shrink towards the last pass.
    """
    order = np.random.default_rng(0).permutation(rows.rows)
    rows, good = rows.take(order), good[order]
    share = np.where(good == 1, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    weights, bias, adam = np.zeros(rows.width), 0.0, Adam(rows.width + 1, rate)
    for done in range(passes):
        adam.rate = rate * (1 - done / passes)
        for first, row, index, value in rows.parts():
            part = slice(first, first + 256)
            margin = np.bincount(row, weights=weights[index] * value, minlength=len(good[part])) + bias
            error = (sigmoid(margin) - good[part]) * share[part] / len(margin)
            step = adam.step(np.append(np.bincount(index, weights=error[row] * value, minlength=rows.width) + ridge * weights, error.sum()))
            weights -= step[:-1]
            bias -= step[-1]
    return weights


def calibrate(scores: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and bias that turn scores into probabilities, by Newton steps on softened targets."""
    target = np.where(good == 1, (good.sum() + 1) / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    spread = max(float(scores.std()), 1e-9)
    x = np.stack([scores / spread, np.ones(len(scores))])
    found = np.zeros(2)
    for _ in range(50):
        p = sigmoid(found @ x)
        found -= np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (p - target) + 1e-3 * found)
    return float(found[0] / spread), float(found[1])


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit and calibrate the classifier on ``sample`` texts of each kind that ``labels`` (doc_id, quality) names."""
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("good"))
    picked = sample_rows(known.where("good = 1"), "doc_id", sample).unionAll(sample_rows(known.where("good = 0"), "doc_id", sample))
    # At most two times ``sample`` ids.
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    found = _gram_shares(texts).toArrow()
    good = found["good"].to_numpy()
    if len(set(good)) < 2:
        return QualityModel(np.zeros(WIDTH), 0.0, 20.0)
    rows = SparseRows.read(found["grams"], found["shares"], WIDTH)
    held_back = np.arange(len(good)) % 5 == 4
    fitted = ~held_back
    if len(set(good[held_back])) < 2 or len(set(good[fitted])) < 2:
        fitted[:] = held_back[:] = True
    weights = fit_logistic(rows.take(np.flatnonzero(fitted)), good[fitted])
    return QualityModel(weights, *calibrate(rows.times(weights)[held_back], good[held_back]))


def judge_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with the counts, ``base_failed``, ``good_probability`` and ``kept``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = [n for n in documents.columns if n not in (*COUNTS, "base_failed", "good_probability", "kept")]
    rows = documents.select(*(F.col(f"`{n}`") for n in names))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            words = split_words(*text_bytes(part.column("text")))
            hashes = words.hashes()
            counts = text_counts(words, hashes)
            failed = fails_counts(counts)
            good = shared.value.probability(words, hashes)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *(pa.array(counts[c], pa.int64()) for c in COUNTS), pa.array(failed), pa.array(good), pa.array(~failed & (good >= LEAST_GOOD))],
                [*names, *COUNTS, "base_failed", "good_probability", "kept"])

    added = [*(F.lit(0).cast("long").alias(c) for c in COUNTS), F.lit(True).alias("base_failed"), F.lit(0.0).alias("good_probability"), F.lit(True).alias("kept")]
    return rows.mapInArrow(judge, rows.select("*", *added).schema)


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the ``documents`` table with a classifier trained on ``labels``."""
    documents = read_table(spark, folder, "documents")
    return judge_quality(documents.select("doc_id", "text"), train(documents, read_table(spark, folder, "labels"))).drop("text")
