from __future__ import annotations

from datetime import date, datetime

import pytest

from logweave.plans import game
from tests.conftest import assert_same_rows, data_dir, odd_dir


@pytest.mark.parametrize("name,sql", [
    ("run_game_log_parse", game.GAME_LOG_PARSE_SQL),
    ("run_daily_new_users", game.DAILY_NEW_USERS_SQL),
    ("run_daily_active_users", game.DAILY_ACTIVE_USERS_SQL),
    ("run_next_day_retention", game.NEXT_DAY_RETENTION_SQL),
    ("run_daily_game_kpis", game.DAILY_GAME_KPIS_SQL),
    ("run_game_events_in_range", game.GAME_EVENTS_IN_RANGE_SQL),
    ("run_hourly_active_users", game.HOURLY_ACTIVE_USERS_SQL),
])
@pytest.mark.parametrize("folder", [data_dir("sf0.01"), odd_dir()])
def test_matches_reference_sql(spark, name, sql, folder):
    assert_same_rows(getattr(game, name)(spark, folder), sql, folder)


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_parse_quarantines_with_reasons(spark):
    df = _lines(spark, [
        "1|2016年2月1日,星期一,10:01:08|1.1.1.1|甲",
        "2|2026年2月30日,星期一,10:00:00|1.1.1.1|甲",
        "2|2026年3月2日,星期一|1.1.1.1",
        "",
        "4|2026年03月02日,x,23:59:59|ip|乙|extra",
    ])
    parsed = game.parse_game_log(df)
    good = [(r.event_type, r.event_ts, r.player) for r in parsed.good.orderBy("event_ts").collect()]
    assert good == [("1", datetime(2016, 2, 1, 10, 1, 8), "甲"), ("4", datetime(2026, 3, 2, 23, 59, 59), "乙")]
    reasons = sorted((r.line, r.reason) for r in parsed.bad.collect())
    assert reasons == [("", "short"), ("2|2026年2月30日,星期一,10:00:00|1.1.1.1|甲", "bad_time"),
                       ("2|2026年3月2日,星期一|1.1.1.1", "short")]
    c = parsed.counts().first()
    assert (c.read, c.kept, c.quarantined) == (5, 2, 3)


def test_retention_counts_registration_rows(spark):
    t1, t2, t3 = "2016年2月1日,星期一,", "2016年2月2日,星期二,", "2016年2月3日,星期三,"
    df = _lines(spark, [
        f"1|{t1}09:00:00|ip|a", f"1|{t1}09:05:00|ip|a", f"1|{t1}10:00:00|ip|b", f"1|{t1}11:00:00|ip|c",
        f"1|{t2}00:00:00|ip|d", f"2|{t2}08:00:00|ip|a", f"2|{t2}09:00:00|ip|a", f"3|{t2}10:00:00|ip|b",
        f"2|{t3}00:00:00|ip|c",
    ])
    good = game.parse_game_log(df).good
    kpis = {r.day: r for r in game.daily_game_kpis(good).collect()}
    d2 = kpis[date(2016, 2, 2)]
    assert (d2.dnu, d2.dau, d2.cohort_size, d2.retained, d2.retention) == (1, 2, 4, 2, 0.5)
    assert kpis[date(2016, 2, 1)].retention is None
    one = game.daily_game_kpis(good, day="2016-02-02").collect()
    assert len(one) == 1 and one[0].cohort_size == d2.cohort_size


def test_empty_type_list_selects_nothing(spark):
    df = _lines(spark, ["1|2026年3月9日,星期一,10:00:00|ip|a"])
    assert game.events_in_range(game.parse_game_log(df).good, types=[]).count() == 0
    assert game.events_in_range(game.parse_game_log(df).good).count() == 1


def test_approx_dau_within_five_percent(spark):
    g = spark.read.parquet(f"{data_dir('sf0.01')}/game_log.parquet")
    good = game.parse_game_log(g).good
    exact = {r.day: r.dau for r in game.daily_active_users(good).collect()}
    est = {r.day: r.dau for r in game.approx_daily_active_users(good).collect()}
    assert exact.keys() == est.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n


def test_range_bounds_do_not_depend_on_session_zone(spark):
    df = _lines(spark, ["1|2026年3月9日,星期一,00:00:00|ip|a", "1|2026年3月9日,星期一,23:59:59|ip|b",
                        "2|2026年3月10日,星期二,00:00:00|ip|c"])
    good = game.parse_game_log(df).good
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = {r.event_type: (r.events, r.players) for r in game.events_in_range(good).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {"1": (2, 2)}
