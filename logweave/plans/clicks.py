"""Click messages: JSON parsing, per-batch click sums and JSON encoding.

Values are JSON objects with ``uid``, ``event_time`` (epoch milliseconds,
usually as a string), ``os_type`` and ``click_count`` (usually written
``6.0``).  Parsing runs JVM-side through a VARIANT so field types are checked
exactly; unreadable messages go to a quarantine.  Batches are fixed intervals
of arrival time aligned to the epoch, so they can be recomputed exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.events import click_fields, click_json
from logweave.functions.times import utc_day
from logweave.functions.windows import interval_start
from logweave.operators.quarantine import Parsed, keep_rejects, parse_once
from logweave.session import fresh_folder
from logweave.sources.tables import CLICK_MESSAGES, read_table

RAW_COLS = ("topic", "partition", "offset", "arrival_ts", "value")
GOOD_COLS = ("partition", "offset", "uid", "event_ts", "os_type", "click_count")


def parse_clicks(messages: DataFrame) -> Parsed:
    """Typed click events; messages that are not readable go to the quarantine ('unreadable')."""
    f = click_fields(F.col("value"))
    rows = messages.select(
        "partition", "offset", f["uid"].alias("uid"), f["event_ts"].alias("event_ts"),
        f["os_type"].alias("os_type"), f["click_count"].alias("click_count"), "arrival_ts", "topic", "value",
        F.when(~f["good"], F.lit("unreadable")).alias("reason"))
    return Parsed(parse_once(rows, RAW_COLS), GOOD_COLS + ("arrival_ts",), ("topic", "partition", "offset", "value"))


def click_totals_by_batch(good: DataFrame, seconds: int = 5) -> DataFrame:
    """Clicks per uid in each arrival interval: (batch_start, uid, clicks), truncated to an integer."""
    return (good.groupBy(interval_start(F.col("arrival_ts"), seconds).alias("batch_start"), "uid")
            .agg(F.sum("click_count").try_cast("long").alias("clicks")))


def user_click_totals(good: DataFrame) -> DataFrame:
    """Total clicks per uid, truncated to an integer: (uid, clicks)."""
    return good.groupBy("uid").agg(F.sum("click_count").try_cast("long").alias("clicks"))


def click_os_share(good: DataFrame) -> DataFrame:
    """Clicks per UTC day of the event and os_type (NULL as its own group), with the day's share.

    (day, os_type, clicks, share): clicks are summed per (day, os_type)
    first, so the share window only sees one row per operating system a day.
    """
    per_os = (good.groupBy(utc_day(F.col("event_ts")).alias("day"), "os_type")
              .agg(F.sum("click_count").alias("clicks")))
    day_total = F.sum("clicks").over(Window.partitionBy("day"))
    return per_os.select("day", "os_type", "clicks",
                         F.when(day_total > 0, F.col("clicks") / day_total).alias("share"))


def encode_clicks(good: DataFrame) -> DataFrame:
    """Click events as key-less JSON messages: (msg_key, value)."""
    value = click_json(F.col("uid"), F.col("event_ts"), F.col("os_type"), F.col("click_count"))
    return good.select(F.lit(None).cast("string").alias("msg_key"), value.alias("value"))


def publish_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish each (msg_key, value) row as one message to a Kafka topic."""
    (messages.select(F.col("msg_key").alias("key"), "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def publish_files(messages: DataFrame, path: str) -> None:
    """Land each message value as one text line under ``path`` (for file-based topics)."""
    messages.select("value").write.mode("append").text(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The messages landed by :func:`publish_files`: (msg_key, value)."""
    return spark.read.text(path).select(F.lit(None).cast("string").alias("msg_key"), "value")


# --- jobs over a log folder -------------------------------------------------

def _good(spark: SparkSession, folder: str) -> DataFrame:
    return parse_clicks(read_table(spark, folder, CLICK_MESSAGES)).good


def run_click_event_parse(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parse_clicks(read_table(spark, folder, CLICK_MESSAGES))
    keep_rejects(parsed, fresh_folder(spark, "click_rejects"))
    return parsed.good.select(*GOOD_COLS)


def run_click_totals_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    return click_totals_by_batch(_good(spark, folder))


def run_click_os_share(spark: SparkSession, folder: str) -> DataFrame:
    return click_os_share(_good(spark, folder))


def run_click_event_encode(spark: SparkSession, folder: str) -> DataFrame:
    topic = fresh_folder(spark, "click_topic")
    publish_files(encode_clicks(_good(spark, folder)), topic)
    return read_published(spark, topic)


# --- reference SQL (DuckDB) over the raw tables -------------------------------

GOOD_CLICKS_SQL = r"""
WITH j AS (SELECT * FROM click_messages WHERE json_valid(value)),
o AS (SELECT * FROM j WHERE json_type(value) = 'OBJECT'),
t AS (
  SELECT partition, "offset", arrival_ts, value,
         json_type(value, '$.uid') AS uid_t, json_type(value, '$.event_time') AS et_t,
         json_type(value, '$.click_count') AS cc_t, json_type(value, '$.os_type') AS os_t
  FROM o),
v AS (
  SELECT partition, "offset", arrival_ts,
         CASE WHEN uid_t = 'VARCHAR' THEN json_extract_string(value, '$.uid') END AS uid,
         CASE WHEN et_t = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.event_time'), '-?[0-9]{1,18}')
                   THEN CAST(json_extract_string(value, '$.event_time') AS BIGINT)
              WHEN et_t IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(value, '$.event_time') AS BIGINT)
              WHEN et_t = 'DOUBLE' AND CAST(json_extract_string(value, '$.event_time') AS DOUBLE)
                   = floor(CAST(json_extract_string(value, '$.event_time') AS DOUBLE))
                   THEN CAST(CAST(json_extract_string(value, '$.event_time') AS DOUBLE) AS BIGINT) END AS et,
         CASE WHEN cc_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(value, '$.click_count') AS DOUBLE)
              WHEN cc_t = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(value, '$.click_count')) AS DOUBLE) END AS cc,
         CASE WHEN os_t = 'VARCHAR' THEN json_extract_string(value, '$.os_type') END AS os_type
  FROM t)
SELECT partition, "offset", uid, epoch_ms(et) AS event_ts, os_type, cc AS click_count, arrival_ts
FROM v WHERE uid IS NOT NULL AND uid <> '' AND et IS NOT NULL AND cc IS NOT NULL
"""

CLICK_EVENT_PARSE_SQL = f"""
SELECT partition, "offset", uid, event_ts, os_type, click_count FROM ({GOOD_CLICKS_SQL})
"""

CLICK_TOTALS_BY_BATCH_SQL = f"""
SELECT make_timestamp((epoch_us(arrival_ts) // 5000000) * 5000000) AS batch_start, uid,
       CAST(trunc(sum(click_count)) AS BIGINT) AS clicks
FROM ({GOOD_CLICKS_SQL}) GROUP BY 1, 2
"""

USER_CLICK_TOTALS_SQL = f"""
SELECT uid, CAST(trunc(sum(click_count)) AS BIGINT) AS clicks FROM ({GOOD_CLICKS_SQL}) GROUP BY uid
"""

CLICK_OS_SHARE_SQL = f"""
SELECT day, os_type, clicks, CASE WHEN sum(clicks) OVER (PARTITION BY day) > 0
                                  THEN clicks / sum(clicks) OVER (PARTITION BY day) END AS share
FROM (SELECT CAST(event_ts AS DATE) AS day, os_type, sum(click_count) AS clicks
      FROM ({GOOD_CLICKS_SQL}) GROUP BY 1, 2)
"""
