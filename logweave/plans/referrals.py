"""Which hosts send visitors to which: hosts ranked by the traffic referred to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.network import url_host
from logweave.sources.tables import WEB_ACCESS, read_table

#: Share of a host's weight that follows its referrals; the rest is spread over all hosts.
FOLLOWED = 0.85
STEPS_PER_ROUND = 4
TOLERANCE = 1e-8


def host_referrals(access: DataFrame) -> DataFrame:
    """Requests per pair of hosts: (source, host, n), repeats included; a missing host is NULL."""
    pairs = access.groupBy("referrer", "url").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy(url_host(F.col("referrer")).alias("source"), url_host(F.col("url")).alias("host")).agg(F.sum("n").alias("n"))


def host_importance(access: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Every host with its incoming referrals and its score: (host, referrals, score); scores add up to 1.

    A host passes 85 % of its score on to the hosts it refers to, by their
    shares of its referrals.  What hosts without referrals would pass on, and
    the remaining 15 %, go to all hosts alike.  As both are the same for every
    host, scores are proportional to weights w = 1 + 0.85 x (weights passed
    on), which need no totals while they are worked out.

    Each round takes several steps over the host pairs, far fewer than
    requests, then scales all weights so that their sum fits that equation.
    The last round is the one in which no weight changes by more than
    ``tolerance`` of it.
    """
    pairs = host_referrals(access).checkpoint()
    links = pairs.where("source <> host")
    totals = links.groupBy("source").agg(F.sum("n").alias("total"))
    passed = links.join(totals, "source").select("source", "host", (FOLLOWED * F.col("n") / F.col("total")).alias("share")).checkpoint()
    hosts = pairs.select(F.explode(F.array_compact(F.array("source", "host"))).alias("host")).distinct().checkpoint()
    own = hosts.join(totals.select(F.col("source").alias("host"), F.lit(True).alias("refers")), "host", "left").select(
        "host", F.lit(1.0).alias("weight"), "refers").checkpoint()
    weights, change = own, 1.0
    while change > tolerance:
        before = weights
        for _ in range(STEPS_PER_ROUND):
            held = weights.withColumnRenamed("host", "source")
            received = passed.join(held, "source").select("host", (F.col("share") * F.col("weight")).alias("weight"), F.lit(None).cast("boolean").alias("refers"))
            weights = received.unionByName(own).groupBy("host").agg(F.sum("weight").alias("weight"), F.bool_or("refers").alias("refers"))
        weights = weights.checkpoint()
        seen = weights.join(before.select("host", F.col("weight").alias("old")), "host").agg(
            F.max(F.abs(F.col("weight") - F.col("old")) / F.col("weight")).alias("change"), F.count(F.lit(1)).alias("hosts"),
            F.sum(F.col("weight") * F.when(F.col("refers"), 1 - FOLLOWED).otherwise(1.0)).alias("kept")).first()
        change = seen.change or 0.0
        weights = weights.withColumn("weight", F.col("weight") * (seen.hosts / (seen.kept or 1.0)))
    referrals = links.groupBy("host").agg(F.sum("n").alias("referrals"))
    total = weights.agg(F.sum("weight")).scalar()
    return weights.join(referrals, "host", "left").select(
        "host", F.coalesce("referrals", F.lit(0)).alias("referrals"), (F.col("weight") / total).alias("score"))


def run_host_importance(spark: SparkSession, folder: str) -> DataFrame:
    return host_importance(read_table(spark, folder, WEB_ACCESS))
