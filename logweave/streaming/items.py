"""Streaming jobs over the item topic: bounded ingest and live burst alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from logweave.plans.items import (ALERT_LENGTH_S, ALERT_MAX_SPAN_MS, ALERT_MIN_USES, ALERT_SLIDE_S,
                                  item_uses, window_stats)
from logweave.session import fresh_folder
from logweave.sinks.keyed import compact, fold_all, read_batches, write_batch
from logweave.sources.streams import bounded_stream, messages_per_trigger, table_stream
from logweave.sources.tables import ITEM_MESSAGES, read_table
from logweave.streaming.runner import JobFolder, for_each_batch, run_available

#: Time between two batches of the ingest, for which a batch takes 100 messages a second from each partition.
TRIGGER_SECONDS = 60

MESSAGE_COLS = ("topic", "partition", "offset", "value", "arrival_ts")
ALERTS = StructType([StructField("window_end", TimestampType()), StructField("account", StringType()),
                     StructField("n", LongType()), StructField("span_per_event_ms", DoubleType())])


def ingest_messages(messages: DataFrame, table_path: str, folder: JobFolder,
                    processing_time: str | None = None):
    """Copy messages unchanged into a Parquet table, each committed batch exactly once.

    The source bounds the batches: ``maxOffsetsPerTrigger`` for a live topic,
    :func:`~logweave.sources.streams.bounded_stream` for a stored one.  The
    bound never changes the result.
    """
    writer = (messages.select(*MESSAGE_COLS).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", folder.checkpoint).option("path", table_path))
    return run_available(writer, processing_time)


def stream_burst_alerts(messages: DataFrame, folder: JobFolder, delay: str = "2 minutes",
                        length_s: int = ALERT_LENGTH_S, slide_s: int = ALERT_SLIDE_S,
                        min_uses: int = ALERT_MIN_USES, max_span_ms: float = ALERT_MAX_SPAN_MS,
                        max_ahead: str = "1 hour", processing_time: str | None = None):
    """Evaluate windows of use time only once the watermark closes them; later uses are dropped.

    A use dated more than ``max_ahead`` after its arrival is left out: it would
    move the watermark to its date, and all later uses would count as late.

    Append mode emits each window once, so an account can never be alerted
    on a partial window; the alert rows of each batch go to its own folder.
    """
    uses = item_uses(messages).where(F.col("use_ts") <= F.col("arrival_ts") + F.expr(f"INTERVAL {max_ahead}"))
    uses = uses.withWatermark("use_ts", delay)
    stats = window_stats(uses, "use_ts", length_s, slide_s)
    span = ((F.col("last_ms") - F.col("first_ms")).cast("double") / F.col("n")).alias("span_per_event_ms")
    alerts = (stats.select("window_end", "account", "n", span)
              .where((F.col("n") >= min_uses) & (F.col("span_per_event_ms") < max_span_ms)))
    out = folder.output("alerts")
    return for_each_batch(alerts, folder, lambda df, bid: write_batch(df, out, bid),
                          output_mode="append", processing_time=processing_time)


def read_alerts(spark: SparkSession, folder: JobFolder) -> DataFrame:
    return read_batches(spark, folder.output("alerts"), ALERTS).drop("batch_id")


def compact_alerts(spark: SparkSession, folder: JobFolder) -> None:
    compact(spark, folder.output("alerts"), ALERTS, fold_all())


# --- jobs over a log folder -------------------------------------------------

def run_item_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    job = JobFolder(fresh_folder(spark, "item_log_ingest"))
    messages = read_table(spark, folder, ITEM_MESSAGES)
    partitions = messages.select("topic", "partition").distinct().count()
    stream = bounded_stream(messages, job.output("landing"), messages_per_trigger(max(partitions, 1), TRIGGER_SECONDS))
    ingest_messages(stream, job.output("table"), job)
    schema = StructType([f for f in stream.schema.fields if f.name in MESSAGE_COLS])
    return spark.read.schema(schema).parquet(job.output("table")).select(*MESSAGE_COLS)


def run_burst_alerts_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    job = JobFolder(fresh_folder(spark, "burst_alerts_watermarked"))
    stream_burst_alerts(table_stream(spark, folder, ITEM_MESSAGES), job)
    return read_alerts(spark, job)
