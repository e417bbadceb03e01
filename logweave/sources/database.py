"""Database reads and writes over JDBC.

Connection details always come from the caller.  Writes append and let any
database error stop the job; an append is not idempotent, so a rerun appends
the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_id_range(spark: SparkSession, url: str, table: str, id_col: str, lo: int, hi: int,
                  num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read rows with ``lo <= id <= hi`` in ``num_partitions`` parallel id ranges.

    Spark's partitioned JDBC read only uses the bounds to split the id range
    into strides; the explicit filter keeps rows outside the range out.
    """
    df = spark.read.jdbc(url, table, column=id_col, lowerBound=lo, upperBound=hi + 1,
                         numPartitions=num_partitions, properties=properties or {})
    return df.where(F.col(id_col).between(lo, hi))


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to a database table; errors propagate."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})
