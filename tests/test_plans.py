"""Physical-plan checks: the plans the jobs rely on at scale."""

from __future__ import annotations

import pytest

from logweave.plans import (clicks, game, geo, items, members, mobility, players,
                            referrals, web)
from tests.conftest import data_dir

FOLDER = data_dir("sf0.001")


def final_plan(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_rankings_limit_groups_before_the_shuffle(spark):
    visits = mobility.parse_station_log(spark.read.parquet(f"{FOLDER}/cell_visits.parquet")).good
    for df in (web.run_top_urls_per_host(spark, FOLDER), mobility.top_dwell(visits)):
        assert "WindowGroupLimit" in final_plan(df)


def test_global_top_k_is_take_ordered(spark):
    assert "TakeOrderedAndProject" in final_plan(web.run_top_urls_global(spark, FOLDER))


def test_ip_lookup_is_a_broadcast_hash_join(spark):
    plan = final_plan(geo.run_request_locations(spark, FOLDER))
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = final_plan(game.run_daily_new_users(spark, FOLDER))
    assert "ReadSchema: struct<line:string>" in plan
    plan = final_plan(geo.run_requests_by_province(spark, FOLDER))
    assert "ReadSchema: struct<client_ip:string>" in plan


def test_member_range_filter_reaches_scan(spark):
    plan = final_plan(members.run_member_id_range_scan(spark, FOLDER))
    assert "PushedFilters: [IsNotNull(id), GreaterThanOrEqual(id,1), LessThanOrEqual(id,4)]" in plan
