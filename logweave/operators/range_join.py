"""Range lookup join: find the rule whose closed range [lo, hi] holds a number.

A plain ``x BETWEEN lo AND hi`` join plans as a nested-loop join that costs
points x rules.  Here every rule is exploded over the buckets ``n >> bits`` it
touches, points are joined on their own bucket, and ``BETWEEN`` stays as a
residual condition, so the join is a hash join.  A number falls in exactly one
bucket, so bucketing adds no duplicates.

For disjoint rules over 32-bit numbers the bucket table has at most
``2**(32 - bits) + 2 * rules`` rows.  Spark broadcasts it when its bytes are
under the session's broadcast limit; beyond it the join shuffles on the bucket
(AQE splits a hot bucket on the probe side).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BITS = 16


class OverlappingRulesError(ValueError):
    """Raised when two distinct rules share a number, which would double-count."""


def _bucketed(rules: DataFrame, lo: str, hi: str, bits: int) -> DataFrame:
    span = F.sequence(F.shiftright(F.col(lo), bits), F.shiftright(F.col(hi), bits))
    return rules.withColumn("_rj_bucket", F.explode(span))


def flag_overlaps(rules: DataFrame, lo: str, hi: str, tie_cols: Sequence[str], bits: int = DEFAULT_BITS) -> DataFrame:
    """Bucket rows of distinct, non-reversed rules with an ``_rj_overlap`` flag.

    Two rules that share a number x both appear in bucket ``x >> bits``.
    Sorted by ``lo`` inside that bucket, the earlier one sees a next start
    within its range and the later one sees an earlier end reaching its start,
    so both are flagged; a flagged rule always has a real overlap.  Each
    window partition is one bucket, so no group holds more rules than touch
    one bucket, and no pairs are built.
    """
    w = Window.partitionBy("_rj_bucket").orderBy(F.col(lo), F.col(hi), *[F.col(c) for c in tie_cols])
    prev_end = F.max(F.col(hi)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead(F.col(lo)).over(w)
    overlap = F.coalesce(prev_end >= F.col(lo), F.lit(False)) | F.coalesce(next_start <= F.col(hi), F.lit(False))
    return _bucketed(rules, lo, hi, bits).withColumn("_rj_overlap", overlap)


@dataclass(frozen=True)
class RangeIndex:
    """Bucketed rules ready to join, with their measured size."""

    buckets: DataFrame
    lo: str
    hi: str
    payload: tuple[str, ...]
    bits: int
    rules: int
    bucket_rows: int

    def locate(self, points: DataFrame, point: Column, how: str = "left",
               found_col: str | None = None) -> DataFrame:
        """Attach the payload of the rule holding ``point`` to each row of ``points``.

        With ``how='left'`` every input row is kept once (rules are checked to
        be disjoint) and rows with no rule get NULL payload; ``found_col``
        names an optional boolean column telling whether a rule matched.
        """
        left = points.withColumn("_rj_point", point).withColumn(
            "_rj_pbucket", F.shiftright(F.col("_rj_point"), self.bits))
        cond = ((F.col("_rj_pbucket") == F.col("_rj_bucket"))
                & (F.col("_rj_point") >= F.col("_rj_lo"))
                & (F.col("_rj_point") <= F.col("_rj_hi")))
        out = left.join(self.buckets, cond, how)
        if found_col:
            out = out.withColumn(found_col, F.col("_rj_lo").isNotNull())
        return (out
                .drop("_rj_point", "_rj_pbucket", "_rj_bucket", "_rj_lo", "_rj_hi"))


def build_range_index(rules: DataFrame, lo: str, hi: str, payload: Sequence[str],
                      bits: int = DEFAULT_BITS) -> RangeIndex:
    """Deduplicate, validate and bucket rules for :meth:`RangeIndex.locate`.

    Identical rule rows count once.  Reversed or incomplete rules hold no
    number and are left out.  Overlapping rules raise
    :class:`OverlappingRulesError`.  One aggregate job measures the rules, the
    bucket rows and the overlaps together.
    """
    cols = list(rules.columns)
    distinct = (rules.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
                .dropDuplicates(cols))
    others = [c for c in cols if c not in (lo, hi)]
    flagged = flag_overlaps(distinct, lo, hi, others, bits)
    stats = flagged.agg(
        F.count_if(F.col("_rj_bucket") == F.shiftright(F.col(lo), bits)).alias("rules"),
        F.count(F.lit(1)).alias("bucket_rows"),
        F.count_if("_rj_overlap").alias("overlaps"),
    ).first()
    if stats["overlaps"]:
        raise OverlappingRulesError(
            f"{stats['overlaps']} bucket rows of the address rules overlap another rule; "
            "fix the rules (see the rule check) before locating requests")
    buckets = (_bucketed(distinct, lo, hi, bits)
               .select(F.col("_rj_bucket"), F.col(lo).alias("_rj_lo"), F.col(hi).alias("_rj_hi"),
                       *[F.col(c) for c in payload]))
    return RangeIndex(buckets, lo, hi, tuple(payload), bits, int(stats["rules"]),
                      int(stats["bucket_rows"]))
