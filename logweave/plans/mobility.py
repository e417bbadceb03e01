"""Cell-station log jobs: time each phone spends at each station.

The log is comma-delimited ``phone, event_time, station_id, flag`` with
``event_time`` as ``yyyyMMddHHmmss`` and flag '1' for entering (sign -1) and
anything else for leaving (sign +1).  Per phone and station the signed sum of
epoch seconds is the dwell time, trusted only when enters and leaves pair up;
the signed sum of the raw 14-digit numbers (``raw_delta``) is reported next to
it for reports that subtract the digits as decimals; it is not a duration.

Every job starts from one map-side-combined aggregate per (phone, station),
so hot phones and the hot station shrink to one row per task before any
shuffle; rankings keep two rows per phone on both sides of their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logweave.functions.times import parse_compact_time
from logweave.operators.quarantine import Parsed, keep_rejects, parse_once
from logweave.operators.ranking import top_n_per_group
from logweave.session import fresh_folder
from logweave.sinks.files import write_text_lines
from logweave.sources.tables import CELL_SITES, CELL_VISITS, read_delimited, read_table

ENTER = "1"

STATION_LOG_SCHEMA = StructType([
    StructField("phone", StringType()),
    StructField("event_time", StringType()),
    StructField("station_id", StringType()),
    StructField("flag", StringType()),
])


def read_station_log(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless, unquoted comma-delimited station log files with the declared schema."""
    return read_delimited(spark, path, STATION_LOG_SCHEMA, ",")


def parse_station_log(visits: DataFrame, tz: str = "UTC") -> Parsed:
    """Type the times and quarantine rows with a bad time ('bad_time') or no flag ('no_flag').

    Good rows: (phone, event_ts, station_id, flag), text unchanged; ``rows``
    also keeps ``event_time`` for the raw-digit sums.
    """
    ts = parse_compact_time(F.col("event_time"), tz)
    reason = F.when(ts.isNull(), F.lit("bad_time")).when(F.col("flag").isNull(), F.lit("no_flag"))
    rows = visits.select("phone", "event_time", ts.alias("event_ts"), "station_id", "flag",
                         reason.alias("reason"))
    return Parsed(parse_once(rows, STATION_LOG_SCHEMA.names), ("phone", "event_ts", "station_id", "flag", "event_time"),
                  ("phone", "event_time", "station_id", "flag"))


def visit_pairs(good: DataFrame) -> DataFrame:
    """Per (phone, station_id): enters, leaves, raw_delta and dwell_seconds (NULL unless paired)."""
    enter = F.col("flag") == ENTER
    sign = F.when(enter, F.lit(-1)).otherwise(F.lit(1))
    agg = good.groupBy("phone", "station_id").agg(
        F.count_if(enter).alias("enters"),
        F.count_if(~enter).alias("leaves"),
        F.sum(sign * F.col("event_time").cast("decimal(14,0)")).try_cast("long").alias("raw_delta"),
        F.sum(sign * F.unix_seconds(F.col("event_ts"))).alias("signed_seconds"),
    )
    dwell = F.when(F.col("enters") == F.col("leaves"), F.col("signed_seconds"))
    return agg.select("phone", "station_id", "enters", "leaves", "raw_delta", dwell.alias("dwell_seconds"))


def _dwell_order(rank_by: str = "dwell_seconds"):
    if rank_by not in ("dwell_seconds", "raw_delta"):
        raise ValueError("rank_by must be 'dwell_seconds' or 'raw_delta'")
    return (F.col(rank_by).desc_nulls_last(), F.col("station_id").asc())


def top_dwell(good: DataFrame, n: int = 2, rank_by: str = "dwell_seconds") -> DataFrame:
    """Each phone's ``n`` longest-dwell stations: (phone, station_id, dwell_seconds, raw_delta, rank).

    Ranked by parsed seconds by default; ``rank_by='raw_delta'`` ranks by the
    signed digit sums instead, whose order can differ.
    """
    ranked = top_n_per_group(visit_pairs(good), ["phone"], _dwell_order(rank_by), n)
    return ranked.select("phone", "station_id", "dwell_seconds", "raw_delta", "rank")


def known_sites(sites: DataFrame) -> DataFrame:
    """One row per station with coordinates (repeated rows are whole-row copies)."""
    return sites.select("station_id", "lon", "lat").dropDuplicates(["station_id"])


def top_dwell_geo(good: DataFrame, sites: DataFrame, n: int = 2, rank_by: str = "dwell_seconds") -> DataFrame:
    """:func:`top_dwell` among stations with coordinates, joined before ranking."""
    located = visit_pairs(good).join(known_sites(sites), "station_id", "inner")
    ranked = top_n_per_group(located, ["phone"], _dwell_order(rank_by), n)
    return ranked.select("phone", "station_id", "lon", "lat", "dwell_seconds", "raw_delta", "rank")


def dwell_station_lists(good: DataFrame) -> DataFrame:
    """Each phone's stations as an ordered list of (station_id, dwell_seconds).

    Ordered by dwell descending with NULLs last, then station_id.  The list is
    built from the per-station aggregate, so its length is the number of
    stations the phone visited, not its number of log rows.
    """
    pairs = visit_pairs(good)
    key = F.struct(
        F.col("dwell_seconds").isNull().alias("k0"),
        (-F.coalesce(F.col("dwell_seconds"), F.lit(0))).alias("k1"),
        F.col("station_id").alias("k2"),
        F.struct("station_id", "dwell_seconds").alias("v"),
    )
    lists = pairs.groupBy("phone").agg(F.sort_array(F.collect_list(key)).alias("_l"))
    return lists.select("phone", F.transform("_l", lambda e: e["v"]).alias("stations"))


def station_dwell_totals(good: DataFrame) -> DataFrame:
    """Per station: phones with a paired dwell, unpaired phones, and the dwell sum."""
    pairs = visit_pairs(good)
    return pairs.groupBy("station_id").agg(
        F.count("dwell_seconds").alias("phones"),
        F.count_if(F.col("dwell_seconds").isNull()).alias("unpaired_phones"),
        F.coalesce(F.sum("dwell_seconds"), F.lit(0)).cast("long").alias("dwell_seconds"),
    )


def unpaired_visits(good: DataFrame) -> DataFrame:
    """(phone, station_id, enters, leaves) where enter and leave counts differ."""
    return (visit_pairs(good).where(F.col("enters") != F.col("leaves"))
            .select("phone", "station_id", "enters", "leaves"))


def unknown_station_visits(visits: DataFrame, sites: DataFrame) -> DataFrame:
    """Stations in the log (any row) without coordinates: (station_id, log_rows, phones)."""
    ids = sites.select("station_id").distinct()
    per_phone = visits.groupBy("station_id", "phone").agg(F.count(F.lit(1)).alias("rows"))
    unknown = per_phone.join(ids, "station_id", "left_anti")
    return unknown.groupBy("station_id").agg(F.sum("rows").cast("long").alias("log_rows"),
                                             F.count(F.lit(1)).alias("phones"))


def write_dwell_lines(ranked: DataFrame, path: str) -> None:
    """Write a ranking as text lines ``(phone,station_id,...,rank)``."""
    write_text_lines(ranked, path, ranked.columns)


def store_ranking(ranked: DataFrame, folder: str) -> DataFrame:
    """Write a ranking to ``folder/rows`` and as text lines to ``folder/lines``; return the written rows."""
    ranked.write.mode("errorifexists").parquet(f"{folder}/rows")
    rows = ranked.sparkSession.read.parquet(f"{folder}/rows")
    write_dwell_lines(rows, f"{folder}/lines")
    return rows


# --- jobs over a log folder -------------------------------------------------

def _good(spark: SparkSession, folder: str) -> DataFrame:
    return parse_station_log(read_table(spark, folder, CELL_VISITS)).good


def run_station_log_parse(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parse_station_log(read_table(spark, folder, CELL_VISITS))
    keep_rejects(parsed, fresh_folder(spark, "station_log_rejects"))
    return parsed.good.select("phone", "event_ts", "station_id", "flag")


def run_top_dwell(spark: SparkSession, folder: str) -> DataFrame:
    return store_ranking(top_dwell(_good(spark, folder)), fresh_folder(spark, "top_dwell"))


def run_top_dwell_geo(spark: SparkSession, folder: str) -> DataFrame:
    ranked = top_dwell_geo(_good(spark, folder), read_table(spark, folder, CELL_SITES))
    return store_ranking(ranked, fresh_folder(spark, "top_dwell_geo"))


def run_dwell_station_lists(spark: SparkSession, folder: str) -> DataFrame:
    return dwell_station_lists(_good(spark, folder))


def run_station_dwell_totals(spark: SparkSession, folder: str) -> DataFrame:
    return station_dwell_totals(_good(spark, folder))


def run_unpaired_visits(spark: SparkSession, folder: str) -> DataFrame:
    return unpaired_visits(_good(spark, folder))


def run_unknown_station_visits(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_station_visits(read_table(spark, folder, CELL_VISITS), read_table(spark, folder, CELL_SITES))


# --- reference SQL (DuckDB) over the raw tables -------------------------------

GOOD_VISITS_SQL = """
SELECT phone, event_time, ts AS event_ts, station_id, flag FROM (
  SELECT *, CASE WHEN regexp_matches(event_time, '^[0-9]{14}$')
                 THEN TRY_STRPTIME(event_time, '%Y%m%d%H%M%S') END AS ts
  FROM cell_visits) WHERE ts IS NOT NULL AND flag IS NOT NULL
"""

STATION_LOG_PARSE_SQL = f"SELECT phone, event_ts, station_id, flag FROM ({GOOD_VISITS_SQL})"

VISIT_PAIRS_SQL = f"""
SELECT phone, station_id,
       count(*) FILTER (WHERE flag = '1') AS enters,
       count(*) FILTER (WHERE flag <> '1') AS leaves,
       CAST(sum(CASE WHEN flag = '1' THEN -1 ELSE 1 END * CAST(event_time AS BIGINT)) AS BIGINT) AS raw_delta,
       CASE WHEN count(*) FILTER (WHERE flag = '1') = count(*) FILTER (WHERE flag <> '1')
            THEN CAST(sum(CASE WHEN flag = '1' THEN -1 ELSE 1 END * CAST(epoch(event_ts) AS BIGINT)) AS BIGINT)
       END AS dwell_seconds
FROM ({GOOD_VISITS_SQL}) GROUP BY phone, station_id
"""

TOP_DWELL_SQL = f"""
SELECT phone, station_id, dwell_seconds, raw_delta, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY phone ORDER BY dwell_seconds DESC NULLS LAST, station_id)
                 AS INTEGER) AS rank
  FROM ({VISIT_PAIRS_SQL})) WHERE rank <= 2
"""

TOP_DWELL_GEO_SQL = f"""
SELECT phone, station_id, lon, lat, dwell_seconds, raw_delta, rank FROM (
  SELECT p.*, s.lon, s.lat,
         CAST(row_number() OVER (PARTITION BY p.phone ORDER BY p.dwell_seconds DESC NULLS LAST, p.station_id)
              AS INTEGER) AS rank
  FROM ({VISIT_PAIRS_SQL}) p JOIN (SELECT DISTINCT station_id, lon, lat FROM cell_sites) s
    ON p.station_id = s.station_id) WHERE rank <= 2
"""

DWELL_STATION_LISTS_SQL = f"""
SELECT phone, list({{'station_id': station_id, 'dwell_seconds': dwell_seconds}}
                   ORDER BY dwell_seconds DESC NULLS LAST, station_id) AS stations
FROM ({VISIT_PAIRS_SQL}) GROUP BY phone
"""

STATION_DWELL_TOTALS_SQL = f"""
SELECT station_id, count(dwell_seconds) AS phones, count(*) FILTER (WHERE dwell_seconds IS NULL) AS unpaired_phones,
       CAST(coalesce(sum(dwell_seconds), 0) AS BIGINT) AS dwell_seconds
FROM ({VISIT_PAIRS_SQL}) GROUP BY station_id
"""

UNPAIRED_VISITS_SQL = f"SELECT phone, station_id, enters, leaves FROM ({VISIT_PAIRS_SQL}) WHERE enters <> leaves"

UNKNOWN_STATION_VISITS_SQL = """
SELECT station_id, count(*) AS log_rows, count(DISTINCT phone) AS phones FROM cell_visits
WHERE station_id NOT IN (SELECT station_id FROM cell_sites) GROUP BY station_id
"""

STREAM_DWELL_TOTALS_SQL = f"""
SELECT phone, station_id, enters, leaves, raw_delta, dwell_seconds FROM ({VISIT_PAIRS_SQL})
"""
