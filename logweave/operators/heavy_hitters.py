"""Heavy hitters with bounded memory: mergeable Misra-Gries summaries.

Each partition streams its values through a summary of at most ``k``
counters: every Arrow batch is counted exactly (vectorized), added to the
summary, and when more than ``k`` counters remain the (k+1)-th largest count
is subtracted from all of them and non-positive ones are dropped.  Such a
summary undercounts any value by at most n/(k+1) for n rows seen, and
summaries add up: summing the partitions' counters per value undercounts by
at most N/(k+1) overall.  Only the k counters per partition are shuffled.

With ``k >= 1/eps`` every estimate lies in [true - eps*N, true].  Reporting
values whose summed estimate is at least (phi - eps)*N therefore reports
every value with at least phi*N occurrences and none with fewer than
(phi - eps)*N.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _summarize(column: str, capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            seen = pdf[column].value_counts(dropna=False)
            counts = seen if counts.empty else counts.add(seen, fill_value=0)
            if len(counts) > capacity:
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({column: counts.index.astype(object), "estimate": counts.to_numpy(dtype="int64")})
    return run


def heavy_hitters(df: DataFrame, column: str, phi: float, eps: float) -> DataFrame:
    """Values of ``column`` with at least ``phi`` of all rows: (column, estimate).

    Estimates undercount by at most ``eps`` x rows; see the module notes.
    """
    if not 0 < eps <= phi <= 1:
        raise ValueError("need 0 < eps <= phi <= 1")
    capacity = math.ceil(1 / eps)
    values = df.select(column)
    schema = f"{column} {dict(values.dtypes)[column]}, estimate bigint"
    summaries = values.mapInPandas(_summarize(column, capacity), schema)
    estimates = summaries.groupBy(column).agg(F.sum("estimate").alias("estimate"))
    total = values.select(F.count(F.lit(1))).scalar()
    return estimates.where(F.col("estimate") >= F.lit(phi - eps) * total)
