"""How well the message topics are delivered: gaps, redeliveries and delays per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.plans.clicks import GOOD_CLICKS_SQL, parse_clicks
from logweave.plans.items import parse_item_messages
from logweave.sources.tables import CLICK_MESSAGES, ITEM_MESSAGES, read_table

SHARE = 99


def timed_messages(items: DataFrame, clicks: DataFrame) -> DataFrame:
    """All messages with the time of their event, NULL where it can't be read: (topic, partition, offset, value, arrival_ts, event_ts)."""
    columns = ("topic", "partition", "offset", "value", "arrival_ts")

    def timed(parsed, event_ts: str) -> DataFrame:
        return parsed.rows.select(*columns, F.when(F.col("reason").isNull(), F.col(event_ts)).alias("event_ts"))

    return timed(parse_item_messages(items), "use_ts").unionByName(timed(parse_clicks(clicks), "event_ts"))


def topic_delivery_report(messages: DataFrame) -> DataFrame:
    """Per topic and partition: messages, missing_offsets, redelivered, untimed, p99_delay_ms and max_delay_ms.

    The 99th percentile is exact: messages are counted per delay first, and the
    counts are added up in order, so a partition passes as one row per
    millisecond of delay.  A message is redelivered if the topic has the same
    value earlier, in any partition.
    """
    keys = ["topic", "partition"]
    delay = F.floor((F.unix_micros("arrival_ts") - F.unix_micros("event_ts")) / 1000)
    per_delay = messages.groupBy(*keys, delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    timed = F.col("delay").isNotNull()
    so_far = F.sum("n").over(Window.partitionBy(*keys, timed).orderBy("delay"))
    total = F.sum("n").over(Window.partitionBy(*keys, timed))
    reached = per_delay.withColumn("reached", timed & (so_far * 100 >= total * SHARE))
    delays = reached.groupBy(*keys).agg(
        F.sum("n").alias("messages"), F.coalesce(F.sum(F.when(~timed, F.col("n"))), F.lit(0)).alias("untimed"),
        F.min(F.when(F.col("reached"), F.col("delay"))).alias("p99_delay_ms"), F.max("delay").alias("max_delay_ms"))

    offsets = messages.groupBy(*keys).agg(
        (F.max("offset") - F.min("offset") + 1 - F.count_distinct("offset")).alias("missing_offsets"))
    first = F.min(F.struct("arrival_ts", "partition", "offset"))
    firsts = (messages.groupBy("topic", "value").agg(first.alias("first"))
              .groupBy("topic", F.col("first.partition").alias("partition")).agg(F.count(F.lit(1)).alias("firsts")))
    return delays.join(offsets, keys).join(firsts, keys, "left").select(
        *keys, "messages", "missing_offsets", (F.col("messages") - F.coalesce("firsts", F.lit(0))).alias("redelivered"),
        "untimed", "p99_delay_ms", "max_delay_ms")


def run_topic_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return topic_delivery_report(timed_messages(read_table(spark, folder, ITEM_MESSAGES), read_table(spark, folder, CLICK_MESSAGES)))


# --- reference SQL (DuckDB) over the raw tables -------------------------------

TOPIC_DELIVERY_REPORT_SQL = f"""
WITH i AS (SELECT topic, partition, "offset", value, arrival_ts, string_split(value, chr(9)) AS f FROM item_messages),
m AS (SELECT topic, partition, "offset", value, arrival_ts,
             CASE WHEN len(f) >= 13 AND regexp_full_match(f[13], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                  THEN epoch_us(TRY_STRPTIME(f[13], '%Y-%m-%d %H:%M:%S')) END AS event_us FROM i
      UNION ALL
      SELECT c.topic, c.partition, c."offset", c.value, c.arrival_ts, epoch_us(g.event_ts)
      FROM click_messages c LEFT JOIN ({GOOD_CLICKS_SQL}) g ON g.partition = c.partition AND g."offset" = c."offset"),
d AS (SELECT *, CAST(floor((epoch_us(arrival_ts) - event_us) / 1000) AS BIGINT) AS delay,
             row_number() OVER (PARTITION BY topic, value ORDER BY arrival_ts, partition, "offset") AS delivery FROM m)
SELECT topic, partition, count(*) AS messages, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) FILTER (WHERE delivery > 1) AS redelivered, count(*) - count(delay) AS untimed,
       list_sort(list(delay) FILTER (WHERE delay IS NOT NULL))[CAST((count(delay) * 99 + 99) // 100 AS BIGINT)] AS p99_delay_ms,
       max(delay) AS max_delay_ms
FROM d GROUP BY topic, partition
"""
