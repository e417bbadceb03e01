"""Item-use messages: parsing, redelivery removal and burst detection.

Message values are tab-delimited: 3 event type ('11' item use), 7 account,
8 item name, 12 use time ``yyyy-MM-dd HH:mm:ss``.  Bursts are counted in
sliding windows ``[e - length, e)`` whose ends ``e`` are multiples of the
slide from the epoch, either over the use time (replayable) or the arrival
time (what a live consumer sees).  Each window keeps only a count, a
minimum and a maximum per account, so state is constant per window and key,
and the partial aggregate absorbs hot accounts before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType, TimestampType

from logweave.functions.times import parse_iso_time
from logweave.functions.windows import sliding_window
from logweave.operators.quarantine import Parsed, keep_rejects, parse_once
from logweave.session import fresh_folder
from logweave.sinks.keyed import fold_latest, latest_per_key, read_batches, write_batch
from logweave.sources.tables import ITEM_MESSAGES, read_table

# The watched event: type '11' (item use) of the potion 烈阳药剂.
USE_EVENT = "11"
WATCHED_ITEM = "烈阳药剂"

ALERT_LENGTH_S, ALERT_SLIDE_S, ALERT_MIN_USES, ALERT_MAX_SPAN_MS = 30, 20, 5, 10_000.0
FLAG_LENGTH_S, FLAG_SLIDE_S, FLAG_MIN_USES, FLAG_MAX_SPAN_MS = 30, 10, 3, 1_000

ALERT_SCHEMA = (StructType().add("window_end", TimestampType()).add("account", StringType()).add("n", LongType())
                .add("span_per_event_ms", DoubleType()))
FLAG_SCHEMA = (StructType().add("account", StringType()).add("first_window_end", TimestampType())
               .add("flagged_windows", LongType()))
PROGRESS_SCHEMA = StructType().add("topic", StringType()).add("partition", IntegerType()).add("next_offset", LongType())


def parse_item_messages(messages: DataFrame, tz: str = "UTC") -> Parsed:
    """Split values on tabs; quarantine values with < 13 fields ('short') or a bad time ('bad_time')."""
    f = F.split(F.col("value"), "\t", -1)
    use_ts = parse_iso_time(F.get(f, 12), tz)
    reason = F.when(F.size(f) < 13, F.lit("short")).when(use_ts.isNull(), F.lit("bad_time"))
    rows = messages.select(
        "partition", "offset", F.get(f, 3).alias("event_type"), F.get(f, 7).alias("account"),
        F.get(f, 8).alias("item"), use_ts.alias("use_ts"), "arrival_ts", "topic", "value",
        reason.alias("reason"))
    return Parsed(parse_once(rows, ["topic", "partition", "offset", "arrival_ts", "value"]),
                  ("partition", "offset", "event_type", "account", "item", "use_ts", "arrival_ts"),
                  ("topic", "partition", "offset", "value"))


def item_uses(messages: DataFrame, event_type: str = USE_EVENT, item: str = WATCHED_ITEM,
              tz: str = "UTC") -> DataFrame:
    """Uses of the watched item, redeliveries included: (partition, offset, account, use_ts, arrival_ts)."""
    return watched_uses(parse_item_messages(messages, tz).good, event_type, item)


def watched_uses(good: DataFrame, event_type: str = USE_EVENT, item: str = WATCHED_ITEM) -> DataFrame:
    """The rows of parsed messages that use the watched item."""
    return (good.where((F.col("event_type") == event_type) & (F.col("item") == item))
            .select("partition", "offset", "account", "use_ts", "arrival_ts"))


def window_stats(uses: DataFrame, by: str, length_s: int, slide_s: int) -> DataFrame:
    """Per window (on column ``by``) and account: window_end, n, earliest and latest use in ms."""
    ms = F.unix_millis(F.col("use_ts"))
    return (uses.groupBy(sliding_window(F.col(by), length_s, slide_s).alias("w"), "account")
            .agg(F.count(F.lit(1)).alias("n"), F.min(ms).alias("first_ms"), F.max(ms).alias("last_ms"))
            .select(F.col("w.end").alias("window_end"), "account", "n", "first_ms", "last_ms"))


def burst_alerts(uses: DataFrame, by: str = "use_ts", length_s: int = ALERT_LENGTH_S,
                 slide_s: int = ALERT_SLIDE_S, min_uses: int = ALERT_MIN_USES,
                 max_span_ms: float = ALERT_MAX_SPAN_MS) -> DataFrame:
    """Alerts: (window_end, account, n, span_per_event_ms) with n >= min_uses and span/n < max_span_ms.

    span_per_event_ms is (latest - earliest use in ms) / n as a double.
    """
    stats = window_stats(uses, by, length_s, slide_s)
    span = ((F.col("last_ms") - F.col("first_ms")).cast("double") / F.col("n")).alias("span_per_event_ms")
    return (stats.select("window_end", "account", "n", span)
            .where((F.col("n") >= min_uses) & (F.col("span_per_event_ms") < max_span_ms)))


def burst_flagged_accounts(uses: DataFrame, length_s: int = FLAG_LENGTH_S, slide_s: int = FLAG_SLIDE_S,
                           min_uses: int = FLAG_MIN_USES, max_span_ms: int = FLAG_MAX_SPAN_MS) -> DataFrame:
    """Accounts flagged in at least one window: (account, first_window_end, flagged_windows).

    A window flags when n >= min_uses and (latest - earliest ms) div n < max_span_ms.
    """
    stats = window_stats(uses, "use_ts", length_s, slide_s)
    s = F.floor((F.col("last_ms") - F.col("first_ms")) / F.col("n"))
    flagged = stats.where((F.col("n") >= min_uses) & (s < max_span_ms))
    return flagged.groupBy("account").agg(F.min("window_end").alias("first_window_end"),
                                          F.count(F.lit(1)).alias("flagged_windows"))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per distinct (topic, value): the earliest delivery (ties: lower partition, offset)."""
    first = F.min(F.struct("arrival_ts", "partition", "offset")).alias("f")
    return (messages.groupBy("topic", "value").agg(first)
            .select(F.col("f.partition").alias("partition"), F.col("f.offset").alias("offset"), "value",
                    F.col("f.arrival_ts").alias("arrival_ts")))


def store_alerts(alerts: DataFrame, store: str, batch_id: int) -> None:
    """Upsert alerts by account and window end; a batch that was stored before changes nothing."""
    write_batch(alerts, store, batch_id, fold_latest(["window_end", "account"], ["n", "span_per_event_ms"]))


def stored_alerts(spark: SparkSession, store: str) -> DataFrame:
    """The alerts of all batches, one row per account and window end."""
    return latest_per_key(read_batches(spark, store, ALERT_SCHEMA), ["window_end", "account"],
                          ["n", "span_per_event_ms"])


def store_flags(flags: DataFrame, messages: DataFrame, store: str, batch_id: int) -> None:
    """Upsert one flag per account, then commit how far ``messages`` were read.

    The progress follows the flags, so a job stopped in between runs the
    batch again, which changes no flag that is already stored.
    """
    write_batch(flags, f"{store}/flags", batch_id, fold_latest(["account"], ["first_window_end", "flagged_windows"]))
    progress = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).cast("long").alias("next_offset"))
    write_batch(progress, f"{store}/progress", batch_id, fold_latest(["topic", "partition"], ["next_offset"]))


def stored_flags(spark: SparkSession, store: str) -> DataFrame:
    """Each account's newest flag: (account, first_window_end, flagged_windows)."""
    return latest_per_key(read_batches(spark, f"{store}/flags", FLAG_SCHEMA), ["account"],
                          ["first_window_end", "flagged_windows"])


def stored_progress(spark: SparkSession, store: str) -> DataFrame:
    """The next offset to read of each topic partition: (topic, partition, next_offset)."""
    return latest_per_key(read_batches(spark, f"{store}/progress", PROGRESS_SCHEMA), ["topic", "partition"],
                          ["next_offset"])


# --- jobs over a log folder -------------------------------------------------

def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ITEM_MESSAGES)


def run_item_use_events(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parse_item_messages(_messages(spark, folder))
    keep_rejects(parsed, fresh_folder(spark, "item_message_rejects"))
    return watched_uses(parsed.good)


def run_burst_alerts(spark: SparkSession, folder: str) -> DataFrame:
    store = fresh_folder(spark, "burst_alerts")
    store_alerts(burst_alerts(item_uses(_messages(spark, folder))), store, 0)
    return stored_alerts(spark, store)


def run_burst_alerts_arrival(spark: SparkSession, folder: str) -> DataFrame:
    return burst_alerts(item_uses(_messages(spark, folder)), by="arrival_ts")


def run_burst_flagged_accounts(spark: SparkSession, folder: str) -> DataFrame:
    store, messages = fresh_folder(spark, "burst_flags"), _messages(spark, folder)
    store_flags(burst_flagged_accounts(item_uses(messages)), messages, store, 0)
    return stored_flags(spark, store)


def run_item_message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return first_deliveries(_messages(spark, folder))


# --- reference SQL (DuckDB) over the raw tables -------------------------------

ITEM_USE_EVENTS_SQL = r"""
SELECT partition, "offset", f[8] AS account, ts AS use_ts, arrival_ts FROM (
  SELECT partition, "offset", arrival_ts, f,
         CASE WHEN regexp_full_match(f[13], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN TRY_STRPTIME(f[13], '%Y-%m-%d %H:%M:%S') END AS ts
  FROM (SELECT *, string_split(value, chr(9)) AS f FROM item_messages) WHERE len(f) >= 13)
WHERE ts IS NOT NULL AND f[4] = '11' AND f[9] = '烈阳药剂'
"""


def _windows_sql(by: str, length_s: int, slide_s: int) -> str:
    length_us, slide_us = length_s * 1_000_000, slide_s * 1_000_000
    t = f"epoch_us({by})"
    return f"""
SELECT make_timestamp(e) AS window_end, account, count(*) AS n,
       max(epoch_ms(use_ts)) - min(epoch_ms(use_ts)) AS span_ms
FROM (SELECT *, unnest(generate_series(({t} // {slide_us} + 1) * {slide_us},
                                       (({t} + {length_us}) // {slide_us}) * {slide_us}, {slide_us})) AS e
      FROM ({ITEM_USE_EVENTS_SQL}))
GROUP BY e, account
"""


BURST_ALERTS_SQL = f"""
SELECT window_end, account, n, span_ms / n AS span_per_event_ms FROM ({_windows_sql('use_ts', 30, 20)})
WHERE n >= 5 AND span_ms / n < 10000
"""

BURST_ALERTS_ARRIVAL_SQL = f"""
SELECT window_end, account, n, span_ms / n AS span_per_event_ms FROM ({_windows_sql('arrival_ts', 30, 20)})
WHERE n >= 5 AND span_ms / n < 10000
"""

BURST_FLAGGED_ACCOUNTS_SQL = f"""
SELECT account, min(window_end) AS first_window_end, count(*) AS flagged_windows
FROM ({_windows_sql('use_ts', 30, 10)}) WHERE n >= 3 AND span_ms // n < 1000 GROUP BY account
"""

ITEM_MESSAGE_DEDUP_SQL = """
SELECT partition, "offset", value, arrival_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, value ORDER BY arrival_ts, partition, "offset") AS r
  FROM item_messages) WHERE r = 1
"""

ITEM_LOG_INGEST_SQL = 'SELECT topic, partition, "offset", value, arrival_ts FROM item_messages'
