"""K-means for every group at once, with DataFrame operations only.

Each group (for example a month) gets its own k centres.  The points are
checkpointed once, so the steps read them instead of recomputing them.
Every Lloyd step
is one distributed job: points join their group's centres (one small row per
group holding an array of k centres), take the nearest one with array
functions, and the new centres are the means per (group, cluster); a centre
that lost all its points stays where it was.  Centres are checkpointed after
every step, so the plan never grows with the number of iterations, and the
loop stops when no centre of any group moved by more than rounding noise.  Nothing is collected except
one number per step (how many centres moved).

Groups with fewer than k distinct points get one cluster per distinct point.
Labels are renumbered per group by ascending centre ``y`` (then ``x``).  Rows
with a NULL group are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _initial_centres(points: DataFrame, group: str, k: int) -> DataFrame:
    """k distinct points per group spread evenly in (y, x) order (all of them when fewer)."""
    distinct = points.select(group, "x", "y").distinct()
    order = Window.partitionBy(group).orderBy("y", "x")
    ranked = (distinct.withColumn("r", F.row_number().over(order) - 1)
              .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(group))))
    picks = [F.round(F.lit(i) * (F.col("n") - 1) / F.lit(max(k - 1, 1))) for i in range(k)]
    chosen = ranked.where((F.col("n") <= k) | F.array_contains(F.array(*picks), F.col("r").cast("double")))
    return chosen.select(group, (F.row_number().over(order) - 1).alias("c"), F.col("x").alias("cx"),
                         F.col("y").alias("cy"))


def _nearest(centres: Column) -> Column:
    """Index of the nearest centre (ties to the lower index) for the row's x and y."""
    dists = F.transform(centres, lambda s: F.struct(
        ((F.col("x") - s["cx"]) * (F.col("x") - s["cx"]) + (F.col("y") - s["cy"]) * (F.col("y") - s["cy"])).alias("d"),
        s["c"].alias("c")))
    return F.array_min(dists)["c"]


def _shifted(new: Column, old: str) -> Column:
    """Whether a coordinate moved by more than rounding noise (sums in another order)."""
    return F.abs(new - F.col(old)) > F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(F.col(old)))


def _assign(points: DataFrame, centres: DataFrame, group: str) -> DataFrame:
    packed = centres.groupBy(group).agg(F.collect_list(F.struct("c", "cx", "cy")).alias("cs"))
    return points.join(packed, group).withColumn("cluster", _nearest(F.col("cs"))).drop("cs")


def grouped_kmeans(points: DataFrame, group: str, x: str, y: str, k: int = 3, max_iter: int = 20) -> DataFrame:
    """Add a ``cluster`` column (0..k-1 per group) to ``points`` by k-means within each group."""
    pts = (points.where(F.col(group).isNotNull())
           .withColumn("x", F.col(x).cast("double")).withColumn("y", F.col(y).cast("double"))
           .checkpoint(eager=True))
    centres = _initial_centres(pts, group, k).checkpoint(eager=True)
    for _ in range(max_iter):
        means = (_assign(pts, centres, group).groupBy(group, F.col("cluster").alias("c"))
                 .agg(F.avg("x").alias("nx"), F.avg("y").alias("ny")))
        nx, ny = F.coalesce("nx", "cx"), F.coalesce("ny", "cy")
        step = centres.join(means, [group, "c"], "left").select(
            group, "c", nx.alias("cx"), ny.alias("cy"), (_shifted(nx, "cx") | _shifted(ny, "cy")).alias("moved"))
        step = step.checkpoint(eager=True)
        centres = step.drop("moved")
        if step.where("moved").limit(1).count() == 0:
            break
    order = Window.partitionBy(group).orderBy("cy", "cx", "c")
    labels = centres.select(group, F.col("c").alias("cluster"),
                            (F.row_number().over(order) - 1).cast("int").alias("label"))
    assigned = _assign(pts, centres, group).join(labels, [group, "cluster"])
    return assigned.select(*[c for c in points.columns], F.col("label").alias("cluster"))
