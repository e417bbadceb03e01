r"""Draw the documents of a corpus that resemble a target set of texts.

Texts become bags of features, runs of 1 to ``longest`` consecutive words, that
are hashed into buckets.  A bucket gains by how much more common it is in the
target texts than in the corpus; a document weighs the mean gain of its
features.  Adding Gumbel noise to the weights and taking the highest scores
draws documents without replacement in proportion to their weights.

Newlines separate words, so a text is the sum of its lines and of the features
that run across them.  Corpora repeat many lines (menus, notices, quotations):
the features of each distinct line are counted once, times its occurrences, and
only those across lines are counted text by text.

Words are runs of ASCII letters, digits and all characters beyond ASCII; A-Z
count as a-z.  A text that is null or has no words has no features and weighs
0.  Repeated rows are documents of their own.  A null doc_id draws its noise as
an empty one does.  An empty table gives no rows, and other columns are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.tables import settle, text_slices
from logweave.llm.text_arrays import runs, span_hashes, split_words, text_bytes
from logweave.operators.ranking import global_rank
from logweave.sources.tables import read_table

BUCKETS = 10_000
LONGEST = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
SLICE_BYTES = 4_000_000

NEWLINE, BLANK = 0x0A, 0x20
#: Lower case for A-Z, a blank for every ASCII character that no word holds.
FOLDED = np.array([b if chr(b).isalnum() or b >= 0x80 else BLANK for b in bytes(range(256)).lower()], np.uint8)


def count_features(texts: pa.Array, longest: int, buckets: int, across_lines: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1 to ``longest``: the buckets of all features, and the number of the text of each.

    With ``across_lines`` only features that hold a newline between their words count.
    """
    data, offsets = text_bytes(texts)
    words = split_words(FOLDED[data], offsets)
    lengths = words.ends - words.starts
    line = np.searchsorted(np.flatnonzero(data == NEWLINE), words.starts)
    # The words again, each followed by one blank, so that every feature is one span of bytes.
    ends = np.cumsum(lengths + 1) - 1
    joined = np.append(words.data, np.uint8(BLANK))[runs(words.starts, lengths + 1)]
    joined[ends] = BLANK
    raw = joined.tobytes()
    for size in range(1, longest + 1):
        last = np.arange(size - 1, len(lengths))
        first = last - size + 1
        kept = words.text[first] == words.text[last]
        if across_lines:
            kept &= line[first] != line[last]
        begin, end = (ends - lengths)[first[kept]], ends[last[kept]]
        codes, _ = pd.factorize(span_hashes(joined, begin, end))
        new = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
        crc = np.fromiter((zlib.crc32(raw[a:b]) for a, b in zip(begin[new].tolist(), end[new].tolist())), np.int64, len(new))
        yield (crc % buckets)[codes], words.text[first[kept]]


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``text`` rows lie in each bucket.

    Spark groups equal lines before any feature is counted, combining them on
    both sides of the shuffle, so one line may repeat any number of times.
    """
    def total(batches: Iterable[pa.RecordBatch], column: str, across_lines: bool) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for part in text_slices(batches, column, SLICE_BYTES):
            times = part.column("times").to_numpy()
            for bucket, text in count_features(part.column(column), longest, buckets, across_lines):
                held += np.bincount(bucket, times[text], buckets).astype(np.int64)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(held[used])], ["bucket", "n"])

    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("times"))
    counts = lines.mapInArrow(lambda batches: total(batches, "line", False), "bucket long, n long")
    if longest > 1:
        whole = texts.select("text", F.lit(1).cast("long").alias("times"))
        counts = counts.unionAll(whole.mapInArrow(lambda batches: total(batches, "text", True), "bucket long, n long"))
    out = np.zeros(buckets, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row per bucket
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target texts to its share in the corpus."""
    more = len(corpus)
    wanted, held = int(target.sum()) + more, int(corpus.sum()) + more
    return np.array([math.floor(1000 * math.log((t + 1) * held / ((s + 1) * wanted)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh_texts(documents: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """doc_id, n_words, n_features and weight (the floored mean gain) of every document."""
    def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            texts = part.column("text")
            split = pc.split_pattern(texts, "\n")
            lines = split.flatten().dictionary_encode()
            held = np.zeros((3, len(lines.dictionary)), np.int64)  # words, features and gains of each distinct line
            for size, (bucket, line) in enumerate(count_features(lines.dictionary, longest, len(gains)), 1):
                number = np.bincount(line, minlength=held.shape[1])
                held[0] += number * (size == 1)
                held[1] += number
                held[2] += np.bincount(line, gains[bucket], held.shape[1]).astype(np.int64)
            offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
            words, features, gain = (sums(row[lines.indices.to_numpy()], offsets) for row in held)
            if longest > 1:
                for bucket, text in count_features(texts, longest, len(gains), across_lines=True):
                    features += np.bincount(text, minlength=len(texts))
                    gain += np.bincount(text, gains[bucket], len(texts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words), pa.array(features), pa.array(gain // np.maximum(features, 1))],
                ["doc_id", "n_words", "n_features", "weight"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             longest: int = LONGEST, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Score every document and draw ``percent`` of those with ``least_words`` words or more.

    Returns doc_id, n_features, weight, score and rank, which counts the drawn
    documents from the highest score on (ties: smaller doc_id first) and is
    null for all others.  The noise depends only on ``seed`` and doc_id.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = settle(weigh_texts(documents, gains, longest).withColumn("score", F.col("weight") + noise), "resampling-scores")
    ranked = global_rank(scored.where(F.col("n_words") >= least_words), [F.desc("score"), F.asc("doc_id")])
    drawn = percent * ranked.count() // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")


def run_resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the ``documents`` table towards the texts of ``benchmark``."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
