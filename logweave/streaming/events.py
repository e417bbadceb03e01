"""Streaming jobs over game, click and station logs.

Each micro-batch is parsed once and persisted for the batch; its quarantine
rows and its aggregated increments are written to that batch's own folders,
and the checkpoint commits the batch only after both writes return.  A
replayed batch finds its committed output and writes nothing, so results
never double.  Current
values are the sums of increments per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, LongType, StringType, StructField, StructType

from logweave.plans.clicks import parse_clicks
from logweave.plans.game import REGISTER, parse_game_log
from logweave.plans.mobility import ENTER, parse_station_log
from logweave.session import fresh_folder
from logweave.sinks.keyed import Fold, compact, fold_all, fold_sum, read_batches, write_batch
from logweave.sources.streams import table_stream
from logweave.sources.tables import CELL_VISITS, CLICK_MESSAGES, GAME_LOG
from logweave.streaming.runner import JobFolder, for_each_batch

CLICK_INCREMENTS = StructType([StructField("uid", StringType()), StructField("clicks", DoubleType())])
DAY_INCREMENTS = StructType([StructField("day", DateType()), StructField("dnu", LongType())])
PAIR_INCREMENTS = StructType([
    StructField("phone", StringType()), StructField("station_id", StringType()),
    StructField("enters", LongType()), StructField("leaves", LongType()),
    StructField("raw_delta", DecimalType(38, 0)), StructField("signed_seconds", LongType()),
])
FOLD_CLICKS, FOLD_DAYS = fold_sum(["uid"], ["clicks"]), fold_sum(["day"], ["dnu"])
FOLD_PAIRS = fold_sum(["phone", "station_id"], ["enters", "leaves", "raw_delta", "signed_seconds"])


def _write_parsed(parsed, increments: DataFrame, folder: JobFolder, bid: int, fold: Fold) -> None:
    """Write one batch's quarantine and increments from a single cached parse."""
    parsed.rows.persist()
    try:
        write_batch(parsed.bad, folder.output("quarantine"), bid)
        write_batch(increments, folder.output("increments"), bid, fold)
    finally:
        parsed.rows.unpersist()


# --- clicks -----------------------------------------------------------------

def stream_click_totals(messages: DataFrame, folder: JobFolder, processing_time: str | None = None):
    """Add each micro-batch's clicks per uid as an increment; unreadable messages are quarantined."""
    def handle(df: DataFrame, bid: int) -> None:
        parsed = parse_clicks(df)
        inc = parsed.good.groupBy("uid").agg(F.sum("click_count").alias("clicks"))
        _write_parsed(parsed, inc, folder, bid, FOLD_CLICKS)

    return for_each_batch(messages, folder, handle, processing_time=processing_time)


def read_click_totals(spark: SparkSession, folder: JobFolder) -> DataFrame:
    """(uid, clicks): summed increments, truncated to an integer."""
    inc = read_batches(spark, folder.output("increments"), CLICK_INCREMENTS)
    return inc.groupBy("uid").agg(F.sum("clicks").try_cast("long").alias("clicks"))


# --- game log ---------------------------------------------------------------

def stream_daily_new_users(lines: DataFrame, folder: JobFolder, tz: str = "UTC",
                           processing_time: str | None = None):
    """Registration rows per day, as per-batch increments; malformed lines are quarantined."""
    def handle(df: DataFrame, bid: int) -> None:
        parsed = parse_game_log(df, tz)
        inc = parsed.good.groupBy("day").agg(F.count_if(F.col("event_type") == REGISTER).alias("dnu"))
        _write_parsed(parsed, inc, folder, bid, FOLD_DAYS)

    return for_each_batch(lines, folder, handle, processing_time=processing_time)


def read_daily_new_users(spark: SparkSession, folder: JobFolder) -> DataFrame:
    inc = read_batches(spark, folder.output("increments"), DAY_INCREMENTS)
    return inc.groupBy("day").agg(F.sum("dnu").cast("long").alias("dnu"))


# --- station log ------------------------------------------------------------

def stream_dwell_totals(visits: DataFrame, folder: JobFolder, tz: str = "UTC",
                        processing_time: str | None = None):
    """Per-batch sums per (phone, station): enters, leaves, raw digits and signed seconds."""
    def handle(df: DataFrame, bid: int) -> None:
        parsed = parse_station_log(df, tz)
        enter = F.col("flag") == ENTER
        sign = F.when(enter, F.lit(-1)).otherwise(F.lit(1))
        inc = parsed.good.groupBy("phone", "station_id").agg(
            F.count_if(enter).alias("enters"), F.count_if(~enter).alias("leaves"),
            F.sum(sign * F.col("event_time").cast("decimal(14,0)")).cast("decimal(38,0)").alias("raw_delta"),
            F.sum(sign * F.unix_seconds(F.col("event_ts"))).alias("signed_seconds"))
        _write_parsed(parsed, inc, folder, bid, FOLD_PAIRS)

    return for_each_batch(visits, folder, handle, processing_time=processing_time)


def read_dwell_totals(spark: SparkSession, folder: JobFolder) -> DataFrame:
    """(phone, station_id, enters, leaves, raw_delta, dwell_seconds), dwell NULL unless paired."""
    inc = read_batches(spark, folder.output("increments"), PAIR_INCREMENTS)
    sums = inc.groupBy("phone", "station_id").agg(
        F.sum("enters").cast("long").alias("enters"), F.sum("leaves").cast("long").alias("leaves"),
        F.sum("raw_delta").try_cast("long").alias("raw_delta"), F.sum("signed_seconds").cast("long").alias("s"))
    return sums.select("phone", "station_id", "enters", "leaves", "raw_delta",
                       F.when(F.col("enters") == F.col("leaves"), F.col("s")).alias("dwell_seconds"))


def compact_click_totals(spark: SparkSession, folder: JobFolder) -> None:
    compact(spark, folder.output("increments"), CLICK_INCREMENTS, FOLD_CLICKS)


def compact_daily_new_users(spark: SparkSession, folder: JobFolder) -> None:
    compact(spark, folder.output("increments"), DAY_INCREMENTS, FOLD_DAYS)


def compact_dwell_totals(spark: SparkSession, folder: JobFolder) -> None:
    compact(spark, folder.output("increments"), PAIR_INCREMENTS, FOLD_PAIRS)


def compact_quarantine(spark: SparkSession, folder: JobFolder, schema: StructType) -> None:
    """Snapshot the quarantined rows (schema of the job's bad rows plus ``reason``)."""
    compact(spark, folder.output("quarantine"), schema, fold_all())


# --- jobs over a log folder -------------------------------------------------

def run_user_click_totals(spark: SparkSession, folder: str) -> DataFrame:
    job = JobFolder(fresh_folder(spark, "user_click_totals"))
    stream_click_totals(table_stream(spark, folder, CLICK_MESSAGES), job)
    return read_click_totals(spark, job)


def run_stream_daily_new_users(spark: SparkSession, folder: str) -> DataFrame:
    job = JobFolder(fresh_folder(spark, "stream_daily_new_users"))
    stream_daily_new_users(table_stream(spark, folder, GAME_LOG), job)
    return read_daily_new_users(spark, job)


def run_stream_dwell_totals(spark: SparkSession, folder: str) -> DataFrame:
    job = JobFolder(fresh_folder(spark, "stream_dwell_totals"))
    stream_dwell_totals(table_stream(spark, folder, CELL_VISITS), job)
    return read_dwell_totals(spark, job)
