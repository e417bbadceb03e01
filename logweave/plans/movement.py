"""Single visits and moves between cell stations, from the good rows of the station log.

Unlike the dwell sums of :mod:`logweave.plans.mobility`, these jobs follow each
phone row by row.  Repeated rows and input order don't matter.  A phone's rows
are compared day by day, so one busy phone spreads over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.times import utc_day
from logweave.operators.neighbours import paired_spans, with_next
from logweave.plans.mobility import ENTER, GOOD_VISITS_SQL, parse_station_log
from logweave.sources.tables import CELL_VISITS, read_table


def session_dwell_by_station(good: DataFrame) -> DataFrame:
    """Each visit: (phone, station_id, enter_ts, leave_ts, dwell_seconds).

    An enter row makes a visit with the row right after it, if that is a leave
    row of the same phone and station; all others give no row.
    """
    rows = good.select("phone", "station_id", "event_ts", (F.col("flag") == ENTER).alias("enter"), utc_day(F.col("event_ts")).alias("day"))
    visits = paired_spans(rows, ["phone", "station_id"], "event_ts", "enter", "day")
    return visits.select("phone", "station_id", F.col("event_ts").alias("enter_ts"), F.col("until").alias("leave_ts"),
                         (F.unix_seconds("until") - F.unix_seconds("event_ts")).alias("dwell_seconds"))


def station_flows(good: DataFrame) -> DataFrame:
    """Moves between stations: (from_station, to_station, moves, phones).

    A move is an enter row followed by one of the same phone at another
    station, however much later; rows of one moment follow their station_id.
    Moves are counted per phone first, so a busy route is combined early.
    """
    enters = good.where(F.col("flag") == ENTER).select("phone", "event_ts", "station_id", utc_day(F.col("event_ts")).alias("day")).distinct()
    moves = with_next(enters, ["phone"], ["event_ts", "station_id"], "day").select(
        "phone", F.col("station_id").alias("from_station"), F.col("next.station_id").alias("to_station"))
    per_phone = moves.where("from_station <> to_station").groupBy("from_station", "to_station", "phone").agg(F.count(F.lit(1)).alias("n"))
    return per_phone.groupBy("from_station", "to_station").agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("phones"))


# --- jobs over a log folder -------------------------------------------------

def run_session_dwell_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return session_dwell_by_station(parse_station_log(read_table(spark, folder, CELL_VISITS)).good)


def run_station_flows(spark: SparkSession, folder: str) -> DataFrame:
    return station_flows(parse_station_log(read_table(spark, folder, CELL_VISITS)).good)


# --- reference SQL (DuckDB) over the raw tables -------------------------------

SESSION_DWELL_BY_STATION_SQL = f"""
WITH moves AS (SELECT DISTINCT phone, station_id, event_ts, flag = '1' AS enter FROM ({GOOD_VISITS_SQL})),
pairs AS (SELECT *, lead(event_ts) OVER w AS leave_ts, lead(enter) OVER w AS again
          FROM moves WINDOW w AS (PARTITION BY phone, station_id ORDER BY event_ts, enter))
SELECT phone, station_id, event_ts AS enter_ts, leave_ts, CAST(epoch(leave_ts) - epoch(event_ts) AS BIGINT) AS dwell_seconds
FROM pairs WHERE enter AND NOT again
"""

STATION_FLOWS_SQL = f"""
WITH enters AS (SELECT DISTINCT phone, event_ts, station_id FROM ({GOOD_VISITS_SQL}) WHERE flag = '1'),
moves AS (SELECT phone, station_id AS from_station,
                 lead(station_id) OVER (PARTITION BY phone ORDER BY event_ts, station_id) AS to_station FROM enters)
SELECT from_station, to_station, count(*) AS moves, count(DISTINCT phone) AS phones
FROM moves WHERE from_station <> to_station GROUP BY from_station, to_station
"""
