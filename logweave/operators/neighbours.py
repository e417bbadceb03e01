"""Look at the next or the latest row of a group, for groups too large for one task.

A plain ``lead`` sorts all rows of a key in one task.  Here a group is cut into
slices, for example days: rows find their successor inside their slice, and the
last row of a slice takes the first row of the group's next one.  Only the
first row of each slice is compared across slices.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_by: str, into: str = "next") -> DataFrame:
    """Add the ``order`` columns of the following row of the same ``keys`` as the struct ``into`` (NULL for the last).

    Rows are ordered by the ``order`` columns, ascending with NULLs first;
    ``slice_by`` must never decrease along that order.  Rows with a NULL key or slice are left out.
    """
    row = F.struct(*order)
    slices = [*keys, slice_by]
    df = df.where(functools.reduce(Column.__and__, (F.col(c).isNotNull() for c in slices)))
    in_slice = Window.partitionBy(*slices).orderBy(*order)
    # Found by the same sort as the next rows, so both share one shuffle.
    firsts = df.select(*slices, row.alias("_first"), F.lag(F.lit(True)).over(in_slice).alias("_before")).where("_before IS NULL")
    later = firsts.select(*slices, F.lead("_first").over(Window.partitionBy(*keys).orderBy(slice_by)).alias("_later"))
    inside = df.withColumn(into, F.lead(row).over(in_slice))
    return inside.join(later, slices, "left").withColumn(into, F.coalesce(into, "_later")).drop("_later")


def with_latest(df: DataFrame, keys: Sequence[str], at: str, value: str, slice_by: str, into: str = "latest") -> DataFrame:
    """Add the newest non-NULL ``value`` of the same ``keys`` at or before each row, as the column ``into``.

    ``keys`` and ``at`` together must be unique and not NULL; ``slice_by`` must never decrease as ``at`` grows.
    """
    slices = [*keys, slice_by]
    newest = df.groupBy(*slices).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(at))).alias("_newest"))
    before = Window.partitionBy(*keys).orderBy(slice_by).rowsBetween(Window.unboundedPreceding, -1)
    earlier = newest.select(*slices, F.last("_newest", ignorenulls=True).over(before).alias("_earlier"))
    inside = df.withColumn(into, F.last(value, ignorenulls=True).over(Window.partitionBy(*slices).orderBy(at)))
    return inside.join(earlier, slices, "left").withColumn(into, F.coalesce(into, "_earlier")).drop("_earlier")


def paired_spans(events: DataFrame, keys: Sequence[str], at: str, opens: str, slice_by: str) -> DataFrame:
    """Pair each opening event with the closing event right after it: (keys, ``at``, ``until``).

    ``opens`` is true for opening and false for closing events.  Within one
    moment closing comes before opening, and several equal events count once.
    Opening events that are followed by another one or by nothing give no row.
    """
    once = events.select(*keys, slice_by, at, opens).distinct()
    ahead = with_next(once, keys, [at, opens], slice_by)
    return (ahead.where(F.col(opens) & ~F.col(f"next.{opens}"))
            .select(*keys, at, F.col(f"next.{at}").alias("until")))
