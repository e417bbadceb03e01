"""Game accounts used from several places at once, from the item topic and the address rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.network import ip_to_number
from logweave.functions.times import utc_day
from logweave.operators.neighbours import with_next
from logweave.plans.geo import rule_index
from logweave.plans.items import parse_item_messages
from logweave.sources.tables import IP_RANGES, ITEM_MESSAGES, read_table

ADDRESS_FIELD = 11
JUMP_SECONDS = 600


def account_places(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct times and provinces of each account: (account, day, use_ts, province); unlocated messages are left out."""
    rows = parse_item_messages(messages).rows.where(F.col("reason").isNull())
    seen = rows.select("account", "use_ts", F.get(F.split("value", "\t", -1), ADDRESS_FIELD).alias("ip"))
    located = rule_index(rules).locate(seen, ip_to_number(F.col("ip")), how="inner").where(F.col("province").isNotNull())
    return located.select("account", utc_day(F.col("use_ts")).alias("day"), "use_ts", "province").distinct()


def shared_account_alerts(messages: DataFrame, rules: DataFrame, gap: int = JUMP_SECONDS) -> DataFrame:
    """Accounts that jump between provinces: (account, jumps, provinces, first_jump_ts, shortest_seconds).

    A jump is two neighbouring places of an account in different provinces, at
    most ``gap`` seconds apart; it happens at the later time.
    """
    places = with_next(account_places(messages, rules), ["account"], ["use_ts", "province"], "day")
    seconds = F.unix_seconds("next.use_ts") - F.unix_seconds("use_ts")
    jumps = places.select("account", "province", F.col("next.province").alias("to"), F.col("next.use_ts").alias("ts"), seconds.alias("seconds"))
    return jumps.where((F.col("province") != F.col("to")) & (F.col("seconds") <= gap)).groupBy("account").agg(
        F.count(F.lit(1)).alias("jumps"),
        F.size(F.array_distinct(F.flatten(F.collect_set(F.array("province", "to"))))).cast("long").alias("provinces"),
        F.min("ts").alias("first_jump_ts"), F.min("seconds").alias("shortest_seconds"))


def run_shared_account_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return shared_account_alerts(read_table(spark, folder, ITEM_MESSAGES), read_table(spark, folder, IP_RANGES))


# --- reference SQL (DuckDB) over the raw tables -------------------------------

SHARED_ACCOUNT_ALERTS_SQL = r"""
WITH m AS (SELECT f[8] AS account, string_split(f[12], '.') AS ip,
                  CASE WHEN regexp_full_match(f[13], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                       THEN TRY_STRPTIME(f[13], '%Y-%m-%d %H:%M:%S') END AS ts
           FROM (SELECT string_split(value, chr(9)) AS f FROM item_messages)
           WHERE len(f) >= 13 AND regexp_full_match(f[12], '[0-9]{1,3}(\.[0-9]{1,3}){3}')),
a AS (SELECT DISTINCT account, ts, r.province
      FROM (SELECT account, ts, CAST(ip[1] AS BIGINT) * 16777216 + CAST(ip[2] AS BIGINT) * 65536 + CAST(ip[3] AS BIGINT) * 256 + CAST(ip[4] AS BIGINT) AS num
            FROM m WHERE ts IS NOT NULL AND greatest(CAST(ip[1] AS INT), CAST(ip[2] AS INT), CAST(ip[3] AS INT), CAST(ip[4] AS INT)) <= 255)
      JOIN ip_ranges r ON num BETWEEN r.start_num AND r.end_num WHERE r.province IS NOT NULL),
n AS (SELECT account, province, ts, lead(province) OVER w AS next_province, lead(ts) OVER w AS next_ts
      FROM a WINDOW w AS (PARTITION BY account ORDER BY ts, province)),
j AS (SELECT *, CAST(epoch(next_ts) - epoch(ts) AS BIGINT) AS s FROM n WHERE province <> next_province AND epoch(next_ts) - epoch(ts) <= 600)
SELECT account, count(*) AS jumps,
       (SELECT count(DISTINCT p) FROM (SELECT province AS p FROM j k WHERE k.account = j.account UNION ALL SELECT next_province FROM j k WHERE k.account = j.account)) AS provinces,
       min(next_ts) AS first_jump_ts, min(s) AS shortest_seconds
FROM j GROUP BY account
"""
