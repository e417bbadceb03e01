"""Ranking operators: top n per group, global top k and a distributed global rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep at most ``n`` rows per group, numbered 1..n in ``order``.

    ``order`` must be a total order within a group (end it with a unique key)
    so ranks are deterministic.  ``row_number() <= n`` lets Spark insert a
    WindowGroupLimit on both sides of the shuffle, so even a hot group sends
    only ``n`` rows per map task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of a global order, numbered 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps k
    rows, and only those reach the final merge.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number every row by its position in a global order, without one-task windows.

    The rows are range-partitioned and sorted, tagged with their index inside
    the partition, and checkpointed so the partitioning is fixed.  One small
    job counts rows per partition (one number per partition reaches the
    driver); a rank is then the partition's offset plus the local index.
    ``order`` must be a total order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_lw_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_lw_pos"), _ROW_BITS)
    sizes = dict(tagged.groupBy(part.alias("p")).count().collect())
    offsets, total = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(p, 0)
    local = F.col("_lw_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    if offsets:
        offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), (part + 1).cast("int"))
    else:
        offset = F.lit(0).cast("long")
    return tagged.withColumn(rank_col, offset + local + 1).drop("_lw_pos")
