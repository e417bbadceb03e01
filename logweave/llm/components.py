"""Connected components of a link table, by alternating star steps on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.tables import settle


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of each node's component, as (node, component).

    ``links`` has the columns ``a`` and ``b``; only linked nodes are returned.
    Every round first hangs each node's larger neighbours on its smallest one,
    then each node with its smaller neighbours; chains shrink by half at least
    every few rounds.  Each round is a written table, so lineage stays short.
    """
    edges = links.where("a is not null and b is not null and a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        hung = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        small = hung.join(least, "u")
        edges = settle(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionAll(least.select("u", F.col("m").alias("v"))).distinct(), "component-links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)
        before = now
