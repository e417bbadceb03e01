from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logweave.functions.network import ip_to_number
from logweave.operators.range_join import OverlappingRulesError, build_range_index
from logweave.plans import geo
from tests.conftest import assert_same_rows, data_dir, odd_dir


@pytest.mark.parametrize("name,sql", [
    ("run_ip_numbers", geo.IP_NUMBERS_SQL),
    ("run_request_locations", geo.REQUEST_LOCATIONS_SQL),
    ("run_requests_by_province", geo.REQUESTS_BY_PROVINCE_SQL),
    ("run_daily_requests_by_province", geo.DAILY_REQUESTS_BY_PROVINCE_SQL),
    ("run_province_counts_store", geo.PROVINCE_COUNTS_SQL),
    ("run_unmatched_ip_requests", geo.UNMATCHED_IP_REQUESTS_SQL),
    ("run_ip_rule_check", geo.IP_RULE_CHECK_SQL),
])
@pytest.mark.parametrize("folder", [data_dir("sf0.01"), odd_dir()])
def test_matches_reference_sql(spark, name, sql, folder):
    assert_same_rows(getattr(geo, name)(spark, folder), sql, folder)


def test_ip_to_number_cases(spark):
    texts = ["1.2.3.4", "192.0.2.0", "255.255.255.255", "1.2.3.256", "1.2.3", "-", " 203.0.113.9",
             "::1", "01.2.3.4", "1.2.3.4.5", "1..3.4"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(ip_to_number(F.col("t")).alias("n")).collect()]
    assert got == [16909060, 3221225984, 4294967295, None, None, None, None, None, 16909060, None, None]


def _rules(spark, rows):
    return spark.createDataFrame(rows, "start_num long, end_num long, province string")


def test_bucketed_join_equals_plain_range_join(spark):
    rules = _rules(spark, [(0, 70000, "a"), (70001, 70001, "b"), (200000, 4294967295, "c"),
                           (70002, 131071, "d"), (0, 70000, "a")])
    pts = spark.range(0, 300000, 997).union(spark.createDataFrame([(4294967295,), (150000,)], "id long"))
    idx = build_range_index(rules, "start_num", "end_num", ["province"], bits=12)
    got = sorted((r.id, r.province) for r in idx.locate(pts, F.col("id")).collect())
    r = rules.distinct()
    want = sorted((x.id, x.province) for x in pts.join(
        r, (pts.id >= r.start_num) & (pts.id <= r.end_num), "left").collect())
    assert got == want
    plan = idx.locate(pts, F.col("id"))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


def test_overlapping_rules_stop_location(spark):
    rules = _rules(spark, [(0, 10, "a"), (10, 20, "b")])
    with pytest.raises(OverlappingRulesError):
        build_range_index(rules, "start_num", "end_num", ["province"])


def test_fixture_rule(spark):
    rules = spark.createDataFrame([("192.0.2.0", "192.0.2.127", 3221225984, 3221226111, "x", "y", "north", None, None)],
                                  "start_ip string, end_ip string, start_num long, end_num long, continent string, "
                                  "country string, province string, city string, isp string")
    access = spark.createDataFrame([(ip,) for ip in ["192.0.2.0", "192.0.2.127", "192.0.2.128", "1.2.3.256"]],
                                   "client_ip string")
    got = sorted((r.province or "", r.n) for r in geo.requests_by_province(access, rules).collect())
    assert got == [("", 2), ("north", 2)]


def test_distinct_ips_close_to_exact(spark):
    folder = data_dir("sf0.01")
    access = spark.read.parquet(f"{folder}/web_access.parquet")
    rules = spark.read.parquet(f"{folder}/ip_ranges.parquet")
    est = {r.province: r.addresses for r in geo.distinct_ips_by_province(access, rules).collect()}
    located = geo.request_locations(access, rules).where("province is not null")
    exact = {r.province: r.n for r in located.groupBy("province").agg(F.count_distinct("ip_num").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for p, n in exact.items():
        assert abs(est[p] - n) <= 0.05 * n


def test_trailing_newline_is_not_a_valid_address(spark):
    df = spark.createDataFrame([("1.2.3.4\n",), ("1.2.3.4",)], "t string")
    assert [r.n for r in df.select(ip_to_number(F.col("t")).alias("n")).collect()] == [None, 16909060]
