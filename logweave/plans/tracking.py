"""Search-index tracking documents: visits, launcher opens and visitors.

Documents carry a nested ``track`` struct (type 1 visit, 2 opened the
launcher; time in epoch seconds).  Filters on the nested fields are written
as plain column predicates so Spark pushes them into the Parquet scan (and a
document-store connector pushes them into its query).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.times import epoch_seconds_day
from logweave.operators.neighbours import with_latest
from logweave.sources.tables import TRACK_DOCS, read_table

VISIT, LAUNCH = 1, 2
DEFAULT_START, DEFAULT_END = 1772409600, 1772495999
WEEK_END = 1773014399
SESSION_GAP = 1800
CREDIT_SECONDS = 604_800


def read_documents(spark: SparkSession, path: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> DataFrame:
    """Read nested tracking documents from files or a document-store connector."""
    return spark.read.format(fmt).options(**(options or {})).load(path)


def in_range(track_type: int, start: int, end: int) -> Column:
    """track.type equals the type and start <= track.time <= end (NULLs never match)."""
    t = F.col("track.time")
    return (F.col("track.type") == track_type) & (t >= start) & (t <= end)


def tracked_visit_count(docs: DataFrame, track_type: int = VISIT, start: int = DEFAULT_START,
                        end: int = DEFAULT_END) -> DataFrame:
    """Number of documents of one type in a closed time range: one row (n)."""
    return docs.where(in_range(track_type, start, end)).agg(F.count(F.lit(1)).alias("n"))


def tracked_docs_in_range(docs: DataFrame, track_type: int = VISIT, start: int = DEFAULT_START,
                          end: int = DEFAULT_END) -> DataFrame:
    """The documents of one type in a closed time range: (doc_id, visitor, time)."""
    return docs.where(in_range(track_type, start, end)).select(
        "doc_id", "visitor", F.col("track.time").alias("time"))


def valid_visitors(docs: DataFrame, start: int = DEFAULT_START, end: int = WEEK_END) -> DataFrame:
    """Visitors with both a visit and a launcher open in range: (visitor, visits, launches)."""
    t = F.col("track.time")
    kept = docs.where((t >= start) & (t <= end) & F.col("track.type").isin(VISIT, LAUNCH))
    per = kept.groupBy("visitor").agg(
        F.count_if(F.col("track.type") == VISIT).alias("visits"),
        F.count_if(F.col("track.type") == LAUNCH).alias("launches"))
    return per.where((F.col("visits") > 0) & (F.col("launches") > 0))


def daily_tracked_visits(docs: DataFrame) -> DataFrame:
    """Visit documents and distinct visitors per UTC day: (day, visits, visitors)."""
    kept = docs.where((F.col("track.type") == VISIT) & F.col("track.time").isNotNull())
    return (kept.groupBy(epoch_seconds_day(F.col("track.time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("visitor").alias("visitors")))


def visitor_sessions(docs: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessions of each visitor: (visitor, start_time, end_time, docs, valid).

    A session goes on as long as the next document comes at most ``gap``
    seconds after the one before.  It is valid if it holds a visit and a
    launcher open, in any order; documents of no type only count in ``docs``.

    Documents are first summed over fixed stretches of ``gap`` + 1 seconds,
    which can't hold a break.  A visitor then has one row per stretch, however
    many documents they made, and only those rows are put in order.
    """
    t = F.col("track.time")
    stretches = (docs.where(t.isNotNull())
                 .groupBy("visitor", F.floor(t / (gap + 1)).alias("stretch"))
                 .agg(F.min(t).alias("first"), F.max(t).alias("last"), F.count(F.lit(1)).alias("docs"),
                      F.coalesce(F.bool_or(F.col("track.type") == VISIT), F.lit(False)).alias("visited"),
                      F.coalesce(F.bool_or(F.col("track.type") == LAUNCH), F.lit(False)).alias("launched")))
    in_time = Window.partitionBy("visitor").orderBy("stretch")
    breaks = (F.col("first") - F.lag("last").over(in_time) > gap).cast("int")
    numbered = stretches.withColumn("breaks", breaks).withColumn("session", F.coalesce(F.sum("breaks").over(in_time), F.lit(0)))
    return numbered.groupBy("visitor", "session").agg(
        F.min("first").alias("start_time"), F.max("last").alias("end_time"), F.sum("docs").alias("docs"),
        (F.bool_or("visited") & F.bool_or("launched")).alias("valid")).drop("session")


def launch_attribution(docs: DataFrame, window: int = CREDIT_SECONDS) -> DataFrame:
    """Launcher opens credited to the page seen last before them: (page, visits, openings, visitors).

    An open counts for the visitor's latest visit to a page that is 0 to
    ``window`` seconds earlier; of visits in one second, for the one with the
    smallest doc_id.  Opens without such a visit are counted in one row whose
    page is NULL.

    A visitor's documents are combined per second first, and seconds are then
    compared day by day, so a very busy visitor spreads over several tasks.
    """
    time, kind = F.col("track.time"), F.col("track.type")
    visit = (kind == VISIT) & F.col("page").isNotNull()
    used = docs.where(time.isNotNull() & (visit | (kind == LAUNCH)))
    seconds = used.groupBy("visitor", time.alias("time")).agg(
        F.min(F.when(visit, F.struct("doc_id", "page"))).alias("first"), F.count_if(kind == LAUNCH).alias("opens"))
    seen = F.when(F.col("first").isNotNull(), F.struct("time", F.col("first.page").alias("page")))
    seconds = seconds.select("visitor", "time", "opens", seen.alias("seen"), epoch_seconds_day(F.col("time")).alias("day"))
    opens = with_latest(seconds, ["visitor"], "time", "seen", "day").where("opens > 0")
    page = F.when(F.col("time") - F.col("latest.time") <= window, F.col("latest.page"))
    credited = (opens.groupBy(page.alias("page"), "visitor").agg(F.sum("opens").alias("opens"))
                .groupBy("page").agg(F.sum("opens").alias("openings"), F.count(F.lit(1)).alias("visitors")))
    visits = docs.where(time.isNotNull() & visit).groupBy("page").agg(F.count(F.lit(1)).alias("visits"))
    return visits.join(credited, "page", "full").select(
        "page", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("visits", "openings", "visitors")))


# --- jobs over a log folder -------------------------------------------------

def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRACK_DOCS)


def run_tracked_visit_count(spark: SparkSession, folder: str) -> DataFrame:
    return tracked_visit_count(_docs(spark, folder))


def run_tracked_docs_in_range(spark: SparkSession, folder: str) -> DataFrame:
    return tracked_docs_in_range(_docs(spark, folder))


def run_valid_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return valid_visitors(_docs(spark, folder))


def run_daily_tracked_visits(spark: SparkSession, folder: str) -> DataFrame:
    return daily_tracked_visits(_docs(spark, folder))


def run_visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return visitor_sessions(_docs(spark, folder))


def run_launch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return launch_attribution(_docs(spark, folder))


# --- reference SQL (DuckDB) over the raw tables -------------------------------

TRACKED_VISIT_COUNT_SQL = """
SELECT count(*) AS n FROM track_docs
WHERE track.type = 1 AND track.time BETWEEN 1772409600 AND 1772495999
"""

TRACKED_DOCS_IN_RANGE_SQL = """
SELECT doc_id, visitor, track.time AS time FROM track_docs
WHERE track.type = 1 AND track.time BETWEEN 1772409600 AND 1772495999
"""

VALID_VISITORS_SQL = """
SELECT visitor, count(*) FILTER (WHERE track.type = 1) AS visits, count(*) FILTER (WHERE track.type = 2) AS launches
FROM track_docs WHERE track.time BETWEEN 1772409600 AND 1773014399
GROUP BY visitor HAVING visits > 0 AND launches > 0
"""

DAILY_TRACKED_VISITS_SQL = """
SELECT CAST(to_timestamp(track.time) AS DATE) AS day, count(*) AS visits, count(DISTINCT visitor) AS visitors
FROM track_docs WHERE track.type = 1 AND track.time IS NOT NULL GROUP BY 1
"""

VISITOR_SESSIONS_SQL = """
WITH d AS (SELECT visitor, track.type AS type, track.time AS time FROM track_docs WHERE track.time IS NOT NULL),
b AS (SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY visitor ORDER BY time) <= 1800 THEN 0 ELSE 1 END AS opens FROM d),
s AS (SELECT *, sum(opens) OVER (PARTITION BY visitor ORDER BY time) AS session FROM b)
SELECT visitor, min(time) AS start_time, max(time) AS end_time, count(*) AS docs,
       coalesce(bool_or(type = 1), false) AND coalesce(bool_or(type = 2), false) AS valid
FROM s GROUP BY visitor, session
"""

LAUNCH_ATTRIBUTION_SQL = """
WITH v AS (SELECT visitor, track.time AS time, min_by(page, doc_id) AS page
           FROM track_docs WHERE track.type = 1 AND track.time IS NOT NULL AND page IS NOT NULL GROUP BY ALL),
o AS (SELECT visitor, track.time AS time FROM track_docs WHERE track.type = 2 AND track.time IS NOT NULL),
c AS (SELECT CASE WHEN o.time - v.time <= 604800 THEN v.page END AS page, o.visitor
      FROM o ASOF LEFT JOIN v ON o.visitor = v.visitor AND o.time >= v.time),
n AS (SELECT page, count(*) AS openings, count(DISTINCT visitor) AS visitors FROM c GROUP BY page),
p AS (SELECT page, count(*) AS visits FROM track_docs
      WHERE track.type = 1 AND track.time IS NOT NULL AND page IS NOT NULL GROUP BY page)
SELECT coalesce(p.page, n.page) AS page, coalesce(visits, 0) AS visits, coalesce(openings, 0) AS openings, coalesce(visitors, 0) AS visitors
FROM p FULL JOIN n ON p.page = n.page
"""
