"""Locate web requests by client address: provinces, cities and rule checks.

Addresses become 32-bit numbers (:func:`ip_to_number`) and are looked up in
the address rules (``start_num <= ip_num <= end_num``) through the bucketed
range join of :mod:`logweave.operators.range_join`.  Counting jobs first
reduce the log to one row per distinct address with a map-side combine, so
only distinct addresses go through the lookup; the per-request job joins
every row.  Identical rule rows count once, and overlapping rules stop every
location job before it counts anything twice.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.network import ip_to_number
from logweave.functions.times import utc_day
from logweave.operators.range_join import (DEFAULT_BITS, RangeIndex, build_range_index,
                                           flag_overlaps)
from logweave.sources.database import append_rows
from logweave.sources.tables import IP_RANGES, WEB_ACCESS, read_table


def rule_index(rules: DataFrame, bits: int = DEFAULT_BITS) -> RangeIndex:
    """Validated, bucketed address rules carrying province and city."""
    return build_range_index(rules, "start_num", "end_num", ["province", "city"], bits=bits)


def ip_numbers(access: DataFrame) -> DataFrame:
    """Every distinct client_ip string with its number, NULL when invalid."""
    return access.select("client_ip").distinct().withColumn("ip_num", ip_to_number(F.col("client_ip")))


def request_locations(access: DataFrame, rules: DataFrame) -> DataFrame:
    """Every request with its address number, province and city (NULL when unlocated)."""
    rows = access.select("req_time", "client_ip", ip_to_number(F.col("client_ip")).alias("ip_num"))
    return rule_index(rules).locate(rows, F.col("ip_num")).select(
        "req_time", "client_ip", "ip_num", "province", "city")


def _located_addresses(access: DataFrame, rules: DataFrame, *keys: Column | str) -> DataFrame:
    """Request counts per distinct address (and keys), located: keys, client_ip, ip_num, n, province, found."""
    per_ip = access.groupBy(*keys, "client_ip").agg(F.count(F.lit(1)).alias("n"))
    per_ip = per_ip.withColumn("ip_num", ip_to_number(F.col("client_ip")))
    return rule_index(rules).locate(per_ip, F.col("ip_num"), found_col="found")


def requests_by_province(access: DataFrame, rules: DataFrame) -> DataFrame:
    """Requests per province, plus a NULL row for invalid or uncovered addresses: (province, n)."""
    located = _located_addresses(access, rules)
    return located.groupBy("province").agg(F.sum("n").cast("long").alias("n"))


def daily_requests_by_province(access: DataFrame, rules: DataFrame) -> DataFrame:
    """Requests per UTC day of req_time and province: (day, province, n)."""
    located = _located_addresses(access, rules, utc_day(F.col("req_time")).alias("day"))
    return located.groupBy("day", "province").agg(F.sum("n").cast("long").alias("n"))


def province_counts(access: DataFrame, rules: DataFrame, run_date: date | str | None = None) -> DataFrame:
    """Rows to store: (location, counts, access_date) per province, dated with the run day."""
    stamp = F.current_date() if run_date is None else F.lit(run_date).cast("date")
    return (requests_by_province(access, rules).where(F.col("province").isNotNull())
            .select(F.col("province").alias("location"), F.col("n").alias("counts"),
                    stamp.alias("access_date")))


def store_province_counts(access: DataFrame, rules: DataFrame, url: str, table: str,
                          properties: dict[str, str] | None = None,
                          run_date: date | str | None = None) -> None:
    """Append the dated province counts to a database table; errors stop the job."""
    append_rows(province_counts(access, rules, run_date), url, table, properties)


def unmatched_requests(access: DataFrame, rules: DataFrame) -> DataFrame:
    """Unlocated requests by reason ('invalid' or 'no_rule'): (reason, requests, addresses)."""
    located = _located_addresses(access, rules)
    reason = (F.when(F.col("ip_num").isNull(), F.lit("invalid"))
              .when(~F.col("found"), F.lit("no_rule")))
    return (located.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.sum("n").cast("long").alias("requests"),
                                   F.count(F.lit(1)).alias("addresses")))


def distinct_ips_by_province(access: DataFrame, rules: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct valid addresses per located province (HyperLogLog++).

    Requests are located as they are read and sketched per province in the
    same task, so that only the sketches are shuffled.
    """
    rows = access.select(ip_to_number(F.col("client_ip")).alias("ip_num")).where(F.col("ip_num").isNotNull())
    located = rule_index(rules).locate(rows, F.col("ip_num"), how="inner").where(F.col("province").isNotNull())
    return located.groupBy("province").agg(F.approx_count_distinct("ip_num", rsd).alias("addresses"))


def rule_problems(rules: DataFrame, bits: int = DEFAULT_BITS) -> DataFrame:
    """Problems of each distinct rule: repeated, reversed, overlap, text_mismatch.

    One row per distinct rule (identical rows merged, ``copies`` counting
    them) with at least one problem: (start_num, end_num, province, copies,
    problems) with problem names sorted.
    """
    cols = list(rules.columns)
    distinct = rules.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    ordered = F.col("start_num") <= F.col("end_num")
    others = [c for c in cols if c not in ("start_num", "end_num")] + ["copies"]
    flagged = (flag_overlaps(distinct.where(ordered), "start_num", "end_num", others, bits)
               .groupBy(*cols, "copies").agg(F.bool_or("_rj_overlap").alias("overlap")))
    reversed_rules = distinct.where(~F.coalesce(ordered, F.lit(False))).withColumn("overlap", F.lit(False))
    checked = flagged.unionByName(reversed_rules)
    mismatch = ~(F.coalesce(ip_to_number(F.col("start_ip")) == F.col("start_num"), F.lit(False))
                 & F.coalesce(ip_to_number(F.col("end_ip")) == F.col("end_num"), F.lit(False)))
    problems = F.array_compact(F.array(
        F.when(F.coalesce(F.col("overlap"), F.lit(False)), F.lit("overlap")),
        F.when(F.col("copies") > 1, F.lit("repeated")),
        F.when(F.col("start_num") > F.col("end_num"), F.lit("reversed")),
        F.when(mismatch, F.lit("text_mismatch")),
    ))
    return (checked.withColumn("problems", problems).where(F.size("problems") > 0)
            .select("start_num", "end_num", "province", "copies", "problems"))


# --- jobs over a log folder -------------------------------------------------

def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, WEB_ACCESS), read_table(spark, folder, IP_RANGES)


def run_ip_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return ip_numbers(read_table(spark, folder, WEB_ACCESS))


def run_request_locations(spark: SparkSession, folder: str) -> DataFrame:
    return request_locations(*_tables(spark, folder))


def run_requests_by_province(spark: SparkSession, folder: str) -> DataFrame:
    return requests_by_province(*_tables(spark, folder))


def run_daily_requests_by_province(spark: SparkSession, folder: str) -> DataFrame:
    return daily_requests_by_province(*_tables(spark, folder))


def run_province_counts_store(spark: SparkSession, folder: str) -> DataFrame:
    return province_counts(*_tables(spark, folder))


def run_unmatched_ip_requests(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_requests(*_tables(spark, folder))


def run_approx_distinct_ips_by_province(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_ips_by_province(*_tables(spark, folder))


def run_ip_rule_check(spark: SparkSession, folder: str) -> DataFrame:
    return rule_problems(read_table(spark, folder, IP_RANGES))


# --- reference SQL (DuckDB) over the raw tables -------------------------------

def _ip_num_sql(col: str) -> str:
    p = f"string_split({col}, '.')"
    parts = [f"TRY_CAST({p}[{i}] AS BIGINT)" for i in range(1, 5)]
    valid = " AND ".join(f"{x} <= 255" for x in parts)
    return (f"CASE WHEN regexp_matches({col}, '^[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}$') "
            f"AND {valid} THEN {parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]} END")


IP_NUMBERS_SQL = f"SELECT client_ip, {_ip_num_sql('client_ip')} AS ip_num FROM (SELECT DISTINCT client_ip FROM web_access)"

_LOCATED_SQL = f"""
WITH a AS (SELECT req_time, client_ip, {_ip_num_sql('client_ip')} AS ip_num FROM web_access),
r AS (SELECT DISTINCT * FROM ip_ranges)
SELECT a.req_time, a.client_ip, a.ip_num, r.province, r.city, r.start_num IS NOT NULL AS found
FROM a LEFT JOIN r ON a.ip_num BETWEEN r.start_num AND r.end_num
"""

REQUEST_LOCATIONS_SQL = f"SELECT req_time, client_ip, ip_num, province, city FROM ({_LOCATED_SQL})"

REQUESTS_BY_PROVINCE_SQL = f"SELECT province, count(*) AS n FROM ({_LOCATED_SQL}) GROUP BY province"

DAILY_REQUESTS_BY_PROVINCE_SQL = f"""
SELECT CAST(req_time AS DATE) AS day, province, count(*) AS n FROM ({_LOCATED_SQL}) GROUP BY 1, 2
"""

PROVINCE_COUNTS_SQL = f"""
SELECT province AS location, count(*) AS counts, current_date AS access_date
FROM ({_LOCATED_SQL}) WHERE province IS NOT NULL GROUP BY province
"""

UNMATCHED_IP_REQUESTS_SQL = f"""
SELECT reason, count(*) AS requests, count(DISTINCT client_ip) AS addresses FROM (
  SELECT client_ip, CASE WHEN ip_num IS NULL THEN 'invalid' WHEN NOT found THEN 'no_rule' END AS reason
  FROM ({_LOCATED_SQL})) WHERE reason IS NOT NULL GROUP BY reason
"""

IP_RULE_CHECK_SQL = f"""
WITH d AS (SELECT start_ip, end_ip, start_num, end_num, continent, country, province, city, isp,
                  count(*) AS copies
           FROM ip_ranges GROUP BY ALL),
o AS (SELECT a.start_ip, a.end_ip, a.start_num, a.end_num, a.continent, a.country, a.province, a.city, a.isp
      FROM d a JOIN d b
        ON a.start_num <= a.end_num AND b.start_num <= b.end_num
       AND a.start_num <= b.end_num AND b.start_num <= a.end_num
       AND NOT (a.start_ip IS NOT DISTINCT FROM b.start_ip AND a.end_ip IS NOT DISTINCT FROM b.end_ip
                AND a.start_num = b.start_num AND a.end_num = b.end_num
                AND a.continent IS NOT DISTINCT FROM b.continent AND a.country IS NOT DISTINCT FROM b.country
                AND a.province IS NOT DISTINCT FROM b.province AND a.city IS NOT DISTINCT FROM b.city
                AND a.isp IS NOT DISTINCT FROM b.isp)
      GROUP BY ALL),
p AS (
  SELECT d.start_num, d.end_num, d.province, d.copies,
         list_filter([
           CASE WHEN o.start_num IS NOT NULL THEN 'overlap' END,
           CASE WHEN d.copies > 1 THEN 'repeated' END,
           CASE WHEN d.start_num > d.end_num THEN 'reversed' END,
           CASE WHEN NOT (coalesce(({_ip_num_sql('d.start_ip')}) = d.start_num, false)
                          AND coalesce(({_ip_num_sql('d.end_ip')}) = d.end_num, false))
                THEN 'text_mismatch' END], lambda x: x IS NOT NULL) AS problems
  FROM d LEFT JOIN o ON d.start_ip IS NOT DISTINCT FROM o.start_ip AND d.end_ip IS NOT DISTINCT FROM o.end_ip
       AND d.start_num = o.start_num AND d.end_num = o.end_num
       AND d.continent IS NOT DISTINCT FROM o.continent AND d.country IS NOT DISTINCT FROM o.country
       AND d.province IS NOT DISTINCT FROM o.province AND d.city IS NOT DISTINCT FROM o.city
       AND d.isp IS NOT DISTINCT FROM o.isp)
SELECT start_num, end_num, province, copies, problems FROM p WHERE len(problems) > 0
"""
