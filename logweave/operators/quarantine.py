"""Split parsed rows into good rows and a quarantine with a reason."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def parse_once(parsed: DataFrame, raw: Sequence[str]) -> DataFrame:
    """Re-emit parsed rows through a one-row generator so each row is parsed once.

    Without it, a filter on ``reason`` is pushed below the projection and
    the parse expressions run in both the filter and the projection.  Filters
    on generator output stay above the generator.  The ``raw`` input columns
    pass beside it, so the scan leaves out those that no one reads.
    """
    fields = [F.col(c) for c in parsed.columns if c not in raw]
    return parsed.select(*raw, F.inline(F.array(F.struct(*fields))))


@dataclass(frozen=True)
class Parsed:
    """A parse result: ``rows`` is every input row with a nullable ``reason``.

    ``good`` and ``bad`` are filters of the same plan; persist ``rows`` first
    when both are written from one read.
    """

    rows: DataFrame
    good_cols: tuple[str, ...]
    bad_cols: tuple[str, ...]

    @property
    def good(self) -> DataFrame:
        return self.rows.where(F.col("reason").isNull()).select(*self.good_cols)

    @property
    def bad(self) -> DataFrame:
        return self.rows.where(F.col("reason").isNotNull()).select(*self.bad_cols, "reason")

    def require_clean(self) -> DataFrame:
        """Strict mode: the good rows, after failing the job if any row was quarantined."""
        bad = self.rows.where(F.col("reason").isNotNull()).limit(1).count()
        if bad:
            example = self.bad.first()
            raise ValueError(f"malformed input rows, for example {example.asDict()}")
        return self.good

    def counts(self) -> DataFrame:
        """Rows read, kept and quarantined, in one aggregate pass."""
        return self.rows.agg(
            F.count(F.lit(1)).alias("read"),
            F.count_if(F.col("reason").isNull()).alias("kept"),
            F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
        )


def keep_rejects(parsed: Parsed, folder: str) -> dict[str, int]:
    """Write the quarantined rows to ``folder/rows`` and return the row counts, also kept in ``folder/counts``.

    The counts (read, kept, quarantined) are gathered by the same pass that
    writes the rows.  Good rows are not stored: reading the log twice is
    cheaper than writing all of it once more.
    """
    seen = Observation()
    counted = parsed.rows.observe(
        seen, F.count(F.lit(1)).alias("read"), F.count_if(F.col("reason").isNull()).alias("kept"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"))
    Parsed(counted, parsed.good_cols, parsed.bad_cols).bad.write.mode("errorifexists").parquet(f"{folder}/rows")
    counts = {name: seen.get.get(name, 0) for name in ("read", "kept", "quarantined")}
    (parsed.rows.sparkSession.createDataFrame([tuple(counts.values())], "read long, kept long, quarantined long")
     .write.mode("errorifexists").json(f"{folder}/counts"))
    return counts
