"""Exact top-k inner products: blocks of vectors pruned by the bounds of their dimensions.

Vectors become whole numbers.  They are dealt into ranges of documents, and a
range is cut into blocks that keep the largest and smallest value of every
dimension and a forward index: the vectors themselves, as a matrix.  For a query the best possible score
in a block is the sum over its dimensions of the larger of the two products.
Each query visits the blocks of a range in the order of that bound and stops
when the bound falls below its k-th best score.  The best of all ranges are
then merged.

Queries meet every range in fixed blocks of ``QUERIES`` and ``VECTORS`` rows.
Vectors that are null or hold null or non-finite components take no part.
Products are exact whatever the size of the components; a score beyond the range
of a 64-bit number counts as the end of that range, and such scores tie there.
Shorter vectors count as padded with
zeros, and an empty one scores 0 with everything.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.tables import settle
from logweave.sources.tables import read_table

BEST = 10
SCALE = 1024
#: Rows of one task's share: queries, vectors of a range and vectors of a block in it.
QUERIES, VECTORS, BLOCK = 512, 16_384, 128
LIMITS = np.iinfo(np.int64)


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers floor(x * SCALE), which doubles hold exactly."""
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector
    return np.nan_to_num(np.floor(out * SCALE))


def exact_in_doubles(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether no product of a row of each can pass 2**53, up to where doubles hold all whole numbers."""
    with np.errstate(all="ignore"):
        return bool(left.shape[1] * np.abs(left).max(initial=0) * np.abs(right).max(initial=0) < 2**53)


def products(left: np.ndarray, right: np.ndarray, small: bool) -> np.ndarray:
    """The exact matrix product of whole numbers, kept within the range of 64 bits; ``small`` as :func:`exact_in_doubles` says."""
    if small:
        return left @ right
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(left) @ whole(right), int(LIMITS.min), int(LIMITS.max)).astype(np.int64)


def best_in_range(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, best: int) -> list[tuple[int, int, int]]:
    """The ``best`` rows (query, vector, score) of each query, without the query's own vector."""
    # Vectors with the same strongest dimension and sign lie together, which makes the blocks' bounds tighter.
    strongest = np.abs(vectors).argmax(axis=1) if vectors.shape[1] else np.zeros(len(ids), np.int64)
    signed = vectors[np.arange(len(ids)), strongest] if vectors.shape[1] else strongest
    order = np.lexsort((ids, signed, strongest))
    ids, vectors = ids[order], vectors[order]
    starts = np.arange(0, len(ids), BLOCK)
    highest, lowest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    small = exact_in_doubles(vectors, queries)
    bounds = products(np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]), np.hstack([highest, lowest]).T, small)
    found = []
    for row, (query_id, query) in enumerate(zip(query_ids, queries)):
        top_scores, top_ids = np.zeros(0, np.float64 if small else np.int64), np.zeros(0, np.int64)
        for block in np.argsort(-bounds[row], kind="stable"):
            if len(top_scores) == best and bounds[row, block] < top_scores[-1]:
                break
            at = slice(starts[block], starts[block] + BLOCK)
            other = ids[at] != query_id
            scores = np.concatenate([top_scores, products(vectors[at], query, small)[other]])
            near = np.concatenate([top_ids, ids[at][other]])
            kept = np.lexsort((near, -scores))[:best]
            top_scores, top_ids = scores[kept], near[kept]
        found.extend((int(query_id), int(i), int(s)) for i, s in zip(top_ids, top_scores))
    return found


def whole_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, v) of the usable rows of (vec_id, embedding)."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & usable).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))


def _numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def top_vectors(vectors: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """For each row of ``queries`` its ``best`` rows of ``vectors``; both are (vec_id, embedding).

    Columns: query_id, rank (from 1), vec_id, score.  Equal scores rank by vec_id.
    """

    vectors, queries = settle(whole_vectors(vectors), "whole-vectors"), settle(whole_vectors(queries), "whole-queries")
    ranges = -(-vectors.count() // VECTORS) or 1
    groups = -(-queries.count() // QUERIES) or 1
    dealt = vectors.withColumn("range", F.pmod(F.xxhash64("vec_id"), F.lit(ranges)))
    left = queries.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups))).withColumn("range", F.explode(_numbers(ranges)))
    right = dealt.withColumn("group", F.explode(_numbers(groups)))

    def search(some_queries: pd.DataFrame, some_vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(some_queries) or not len(some_vectors):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(some_queries["v"].map(len).max(), some_vectors["v"].map(len).max())
        found = best_in_range(some_vectors["vec_id"].to_numpy(), as_matrix(some_vectors["v"], width),
                              some_queries["vec_id"].to_numpy(), as_matrix(some_queries["v"], width), best)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    found = left.groupBy("range", "group").cogroup(right.groupBy("range", "group")).applyInPandas(search, "query_id long, vec_id long, score long")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")


def run_top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest rows of ``embeddings`` to every row whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return top_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))
