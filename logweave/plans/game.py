"""Game server log jobs: parsing, daily new and active users, next-day retention.

Lines are pipe-delimited: 0 event type ('1' register, '2' login, '3' logout,
'4' upgrade), 1 local time ``yyyy年M月d日,星期X,HH:mm:ss``, 2 client IP,
3 character name, then fields the jobs do not read.

Registrations are counted as rows (a player registering twice counts twice),
logins as distinct players.  Every daily figure is computed for all days in
one plan and one read of the log: it is first reduced to one row per (day,
player) with a map-side combine, which also absorbs any hot player, and
next-day retention looks one day ahead within each player's days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.times import local_day, parse_cn_log_time, utc_hour
from logweave.operators.quarantine import Parsed, keep_rejects, parse_once
from logweave.session import fresh_folder
from logweave.sources.tables import GAME_LOG, read_table

REGISTER, LOGIN, LOGOUT, UPGRADE = "1", "2", "3", "4"

GOOD_COLS = ("event_type", "event_ts", "ip", "player")


def parse_game_log(game_log: DataFrame, tz: str = "UTC") -> Parsed:
    """Split lines into (event_type, event_ts, ip, player) and quarantine bad ones.

    A line needs at least 4 fields ('short' otherwise) and a real time in
    field 1 ('bad_time' otherwise); empty lines are short.  Text is kept
    exactly.  ``rows`` also carries ``day``, the local calendar date.
    """
    f = F.split(F.col("line"), r"\|", -1)
    ts = parse_cn_log_time(F.get(f, 1), tz)
    reason = F.when(F.size(f) < 4, F.lit("short")).when(ts.isNull(), F.lit("bad_time"))
    rows = game_log.select(
        F.col("line"),
        F.get(f, 0).alias("event_type"),
        ts.alias("event_ts"),
        F.get(f, 2).alias("ip"),
        F.get(f, 3).alias("player"),
        reason.alias("reason"),
    ).withColumn("day", local_day(F.col("event_ts"), tz))
    return Parsed(parse_once(rows, ["line"]), GOOD_COLS + ("day",), ("line",))


def _good(game_log: DataFrame, tz: str) -> DataFrame:
    return parse_game_log(game_log, tz).good


def daily_new_users(good: DataFrame) -> DataFrame:
    """Registration rows per day, for every day with a good line: (day, dnu)."""
    return good.groupBy("day").agg(F.count_if(F.col("event_type") == REGISTER).alias("dnu"))


def daily_active_users(good: DataFrame) -> DataFrame:
    """Distinct players registering or logging in per day: (day, dau)."""
    active = F.when(F.col("event_type").isin(REGISTER, LOGIN), F.col("player"))
    return good.groupBy("day").agg(F.count_distinct(active).alias("dau"))


def approx_daily_active_users(good: DataFrame, rsd: float = 0.01) -> DataFrame:
    """:func:`daily_active_users` estimated with HyperLogLog++ (~1% error)."""
    active = F.when(F.col("event_type").isin(REGISTER, LOGIN), F.col("player"))
    return good.groupBy("day").agg(F.approx_count_distinct(active, rsd).alias("dau"))


def hourly_active_users(good: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct players registering or logging in per local hour: (day, hour, active_players)."""
    active = good.where(F.col("event_type").isin(REGISTER, LOGIN))
    hour = utc_hour(F.from_utc_timestamp(F.col("event_ts"), tz) if tz != "UTC" else F.col("event_ts"))
    return (active.groupBy("day", hour.alias("hour"))
            .agg(F.count_distinct("player").alias("active_players")))


def player_days(good: DataFrame) -> DataFrame:
    """One row per (day, player): registration rows, whether they logged in, whether active."""
    t = F.col("event_type")
    return good.groupBy("day", "player").agg(
        F.count_if(t == REGISTER).alias("reg_rows"),
        F.bool_or(t == LOGIN).alias("logged_in"),
        F.bool_or(t.isin(REGISTER, LOGIN)).alias("active"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den)


def daily_report(good: DataFrame) -> DataFrame:
    """dnu, dau, cohort_size, retained and retention for every day with a good line, in one pass.

    The log is parsed once and reduced to one row per (day, player).  A
    ``lead`` over each player's days (one row per day, so no player can be a
    hot partition) tells whether a registration day is followed by a login on
    the next day.  Each (day, player) row then contributes its own day's
    figures and, shifted to the next day, its cohort and retained rows; one
    aggregate per day adds them up.
    """
    pd = player_days(good)
    nxt = Window.partitionBy("player").orderBy("day")
    next_day = F.lead("day").over(nxt)
    next_login = F.lead("logged_in").over(nxt)
    retained = F.when((next_day == F.date_add("day", 1)) & next_login, F.col("reg_rows")).otherwise(F.lit(0))
    marked = pd.select("day", "reg_rows", "active", retained.alias("kept"))
    own = F.struct(F.col("day").alias("day"), F.lit(True).alias("seen"), F.col("reg_rows").alias("dnu"),
                   F.col("active").cast("long").alias("dau"), F.lit(0).cast("long").alias("cohort"),
                   F.lit(0).cast("long").alias("kept"))
    shifted = F.struct(F.date_add("day", 1).alias("day"), F.lit(False).alias("seen"), F.lit(0).cast("long").alias("dnu"),
                       F.lit(0).cast("long").alias("dau"), F.col("reg_rows").alias("cohort"),
                       F.col("kept").cast("long").alias("kept"))
    parts = marked.select(F.inline(F.array(own, shifted)))
    per_day = parts.groupBy("day").agg(
        F.bool_or("seen").alias("seen"), F.sum("dnu").cast("long").alias("dnu"), F.sum("dau").cast("long").alias("dau"),
        F.sum("cohort").cast("long").alias("cohort_size"), F.sum("kept").cast("long").alias("retained"))
    return per_day.where("seen").select(
        "day", "dnu", "dau", "cohort_size", "retained",
        _ratio(F.col("retained"), F.col("cohort_size")).alias("retention"))


def next_day_retention(good: DataFrame) -> DataFrame:
    """(day, cohort_size, retained, retention) for every day with a good line."""
    return daily_report(good).select("day", "cohort_size", "retained", "retention")


def daily_game_kpis(good: DataFrame, day: date | str | None = None) -> DataFrame:
    """The daily report: dnu, dau, cohort_size, retained and retention per day.

    With ``day`` given only that day's row is returned, still computed from
    the whole log: the report is computed for every day and then filtered.
    """
    out = daily_report(good)
    if day is not None:
        out = out.where(F.col("day") == F.lit(day).cast("date"))
    return out


def events_in_range(good: DataFrame, start: datetime | str = "2026-03-09 00:00:00",
                    end: datetime | str = "2026-03-10 00:00:00",
                    types: Sequence[str] = (REGISTER, LOGIN), tz: str = "UTC") -> DataFrame:
    """Events of the listed types with start <= event_ts < end: (event_type, events, players).

    Bounds given as text or naive datetimes are read in zone ``tz``; an empty
    type list selects nothing.
    """
    def bound(v):
        if isinstance(v, str):
            v = datetime.fromisoformat(v)
        if v.tzinfo is None:
            v = v.replace(tzinfo=ZoneInfo(tz))
        return F.lit(v)

    if not types:
        return good.where(F.lit(False)).groupBy("event_type").agg(
            F.count(F.lit(1)).alias("events"), F.count_distinct("player").alias("players"))
    ts = F.col("event_ts")
    kept = good.where((ts >= bound(start)) & (ts < bound(end)) & F.col("event_type").isin(list(types)))
    return kept.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"),
                                          F.count_distinct("player").alias("players"))


# --- jobs over a log folder -------------------------------------------------

def run_game_log_parse(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parse_game_log(read_table(spark, folder, GAME_LOG))
    keep_rejects(parsed, fresh_folder(spark, "game_log_rejects"))
    return parsed.good.drop("day")


def run_daily_new_users(spark: SparkSession, folder: str) -> DataFrame:
    return daily_new_users(_good(read_table(spark, folder, GAME_LOG), "UTC"))


def run_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return daily_active_users(_good(read_table(spark, folder, GAME_LOG), "UTC"))


def run_approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return approx_daily_active_users(_good(read_table(spark, folder, GAME_LOG), "UTC"))


def run_next_day_retention(spark: SparkSession, folder: str) -> DataFrame:
    return next_day_retention(_good(read_table(spark, folder, GAME_LOG), "UTC"))


def run_daily_game_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return daily_game_kpis(_good(read_table(spark, folder, GAME_LOG), "UTC"))


def run_hourly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_active_users(_good(read_table(spark, folder, GAME_LOG), "UTC"))


def run_game_events_in_range(spark: SparkSession, folder: str) -> DataFrame:
    return events_in_range(_good(read_table(spark, folder, GAME_LOG), "UTC"))


# --- reference SQL (DuckDB) over the raw tables -------------------------------

GOOD_GAME_EVENTS_SQL = r"""
WITH s AS (SELECT string_split(line, '|') AS f FROM game_log),
g AS (
  SELECT f[1] AS event_type, f[3] AS ip, f[4] AS player,
         regexp_extract(f[2], '^([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日,[^,]*,([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$',
                        ['y', 'mo', 'd', 'h', 'mi', 's']) AS t
  FROM s WHERE len(f) >= 4),
good AS (
  SELECT event_type, ip, player,
         TRY_CAST(t.y || '-' || lpad(t.mo, 2, '0') || '-' || lpad(t.d, 2, '0') || ' '
                  || t.h || ':' || t.mi || ':' || t.s AS TIMESTAMP) AS event_ts
  FROM g WHERE t.y <> '')
SELECT event_type, event_ts, ip, player, CAST(event_ts AS DATE) AS day FROM good WHERE event_ts IS NOT NULL
"""

GAME_LOG_PARSE_SQL = f"SELECT event_type, event_ts, ip, player FROM ({GOOD_GAME_EVENTS_SQL})"

DAILY_NEW_USERS_SQL = f"""
SELECT day, count(*) FILTER (WHERE event_type = '1') AS dnu FROM ({GOOD_GAME_EVENTS_SQL}) GROUP BY day
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT day, count(DISTINCT CASE WHEN event_type IN ('1', '2') THEN player END) AS dau
FROM ({GOOD_GAME_EVENTS_SQL}) GROUP BY day
"""

NEXT_DAY_RETENTION_SQL = f"""
WITH e AS ({GOOD_GAME_EVENTS_SQL}),
days AS (SELECT DISTINCT day FROM e),
regs AS (SELECT day + 1 AS day, player FROM e WHERE event_type = '1'),
logins AS (SELECT DISTINCT day, player FROM e WHERE event_type = '2'),
r AS (SELECT r.day, count(*) AS cohort_size, count(l.player) AS retained
      FROM regs r LEFT JOIN logins l ON r.day = l.day AND r.player = l.player GROUP BY r.day)
SELECT d.day, coalesce(r.cohort_size, 0) AS cohort_size, coalesce(r.retained, 0) AS retained,
       CASE WHEN coalesce(r.cohort_size, 0) > 0 THEN r.retained / r.cohort_size END AS retention
FROM days d LEFT JOIN r ON d.day = r.day
"""

DAILY_GAME_KPIS_SQL = f"""
WITH k AS ({NEXT_DAY_RETENTION_SQL}),
n AS ({DAILY_NEW_USERS_SQL}),
a AS ({DAILY_ACTIVE_USERS_SQL})
SELECT k.day, n.dnu, a.dau, k.cohort_size, k.retained, k.retention
FROM k JOIN n ON k.day = n.day JOIN a ON k.day = a.day
"""

GAME_EVENTS_IN_RANGE_SQL = f"""
SELECT event_type, count(*) AS events, count(DISTINCT player) AS players
FROM ({GOOD_GAME_EVENTS_SQL})
WHERE event_ts >= TIMESTAMP '2026-03-09 00:00:00' AND event_ts < TIMESTAMP '2026-03-10 00:00:00'
  AND event_type IN ('1', '2')
GROUP BY event_type
"""

HOURLY_ACTIVE_USERS_SQL = f"""
SELECT day, CAST(hour(event_ts) AS INTEGER) AS hour, count(DISTINCT player) AS active_players
FROM ({GOOD_GAME_EVENTS_SQL}) WHERE event_type IN ('1', '2') GROUP BY 1, 2
"""
