"""Jobs that follow rows in time order, and the sales reports: against SQL and worked examples."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest

from logweave.operators.neighbours import with_next
from logweave.plans import game, mobility, movement, players, sales, tracking
from tests.conftest import assert_same_rows, data_dir, odd_dir


@pytest.mark.parametrize("run,sql", [
    (tracking.run_visitor_sessions, tracking.VISITOR_SESSIONS_SQL),
    (players.run_daily_peak_players, players.DAILY_PEAK_PLAYERS_SQL),
    (movement.run_session_dwell_by_station, movement.SESSION_DWELL_BY_STATION_SQL),
    (movement.run_station_flows, movement.STATION_FLOWS_SQL),
    (sales.run_daily_sales_report, sales.DAILY_SALES_REPORT_SQL),
    (sales.run_items_bought_together, sales.ITEMS_BOUGHT_TOGETHER_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("folder", [data_dir("sf0.01"), odd_dir()])
def test_matches_reference_sql(spark, run, sql, folder):
    assert_same_rows(run(spark, folder), sql, folder)


def test_next_row_across_slices(spark):
    rows = [("a", 0, 1), ("a", 0, 3), ("a", 2, 21), ("a", 5, 50), ("b", 1, 12)]
    got = with_next(spark.createDataFrame(rows, "k string, ten int, at int"), ["k"], ["at"], "ten").collect()
    assert sorted((r.k, r.at, r.next and r.next.at) for r in got) == [("a", 1, 3), ("a", 3, 21), ("a", 21, 50), ("a", 50, None), ("b", 12, None)]


def _docs(spark, rows):
    return spark.createDataFrame([(str(i), v, (k, t), None) for i, (v, k, t) in enumerate(rows)],
                                 "doc_id string, visitor string, track struct<type int, time long>, page string")


def test_sessions_break_after_the_gap(spark):
    docs = _docs(spark, [("v", 1, 0), ("v", 2, 1800), ("v", 1, 3601), ("w", None, 5), ("w", 2, None), ("W", 3, 5), ("v", 4, 1800)])
    got = sorted(tuple(r) for r in tracking.visitor_sessions(docs).collect())
    assert got == [("W", 5, 5, 1, False), ("v", 0, 1800, 3, True), ("v", 3601, 3601, 1, False), ("w", 5, 5, 1, False)]
    assert [r.docs for r in tracking.visitor_sessions(docs.where("visitor = 'v'"), gap=0).orderBy("start_time").collect()] == [1, 2, 1]


def _game(spark, rows):
    return game.parse_game_log(spark.createDataFrame(
        [(f"{kind}|2026年3月{day}日,x,{time}|ip|{player}",) for kind, day, time, player in rows], "line string")).good


def test_peak_counts_players_online_together(spark):
    rows = [("2", 2, "10:00:00", "a"), ("3", 2, "11:00:00", "a"), ("2", 2, "11:00:00", "b"), ("3", 2, "11:30:00", "b"),
            ("2", 2, "11:00:00", "a"), ("2", 2, "11:00:00", "a"), ("3", 2, "11:10:00", "a"),  # logs in again in the second of the logout
            ("2", 2, "23:59:00", "c"), ("3", 4, "00:00:00", "c"),  # over two midnights, gone at the second one
            ("2", 3, "08:00:00", "d"), ("2", 3, "09:00:00", "d"), ("4", 4, "09:00:00", "d"), ("3", 3, "07:00:00", "e")]
    got = {r.day: tuple(r)[1:] for r in players.daily_peak_players(_game(spark, rows)).collect()}
    assert got == {date(2026, 3, 2): (2, datetime(2026, 3, 2, 11), 3600 + 1800 + 600 + 60),
                   date(2026, 3, 3): (1, datetime(2026, 3, 3), 86_400), date(2026, 3, 4): (0, None, 0)}


def _fitted(away: np.ndarray, active: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """The same regression by Newton's method: mean log loss + 0.005 x squared weights."""
    x, w = np.column_stack([np.ones(len(away)), away, active]), np.zeros(3)
    ridge = np.diag([0, 0.01, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + ridge, x.T @ (p - gone) / len(x) + ridge @ w)
    return w


def test_churn_scores_follow_the_penalised_regression(spark):
    good = game.parse_game_log(spark.read.parquet(f"{data_dir('sf0.01')}/game_log.parquet")).good
    seen: dict[str, set] = {}
    for r in good.where("event_type in ('1', '2')").select("player", "day").distinct().collect():
        seen.setdefault(r.player, set()).add((r.day - date(2026, 3, 30)).days)

    def features(days: set, before: int) -> tuple | None:
        held = [d for d in days if before - 14 <= d < before]
        return (before - max(held), len(held)) if held else None

    train = [(*f, not any(-7 <= d < 0 for d in days)) for days in seen.values() if (f := features(days, -7))]
    w = _fitted(*np.array(train, float).T)
    want = {p: (*f, 1 / (1 + np.exp(-(w[0] + w[1] * f[0] + w[2] * f[1])))) for p, days in seen.items() if (f := features(days, 0))}
    got = {r.player: tuple(r)[1:] for r in players.player_churn_scores(good).collect()}
    assert got.keys() == want.keys() and len(got) > 50
    for player, row in got.items():
        assert row == pytest.approx(want[player], abs=1e-7)


def test_churn_scores_without_two_outcomes(spark):
    one = [("2", 20, "10:00:00", "a"), ("2", 24, "10:00:00", "b")]
    assert {r.player: r.churn_probability for r in players.player_churn_scores(_game(spark, one)).collect()} == {"a": 1.0, "b": 1.0}
    new = players.player_churn_scores(_game(spark, [("1", 29, "10:00:00", "n"), ("1", 30, "10:00:00", "late")])).collect()
    assert [tuple(r) for r in new] == [("n", 1, 1, None)]


def _visits(spark, rows):
    return mobility.parse_station_log(spark.createDataFrame(
        [(p, f"202603{t}00", s, f) for p, t, s, f in rows], mobility.STATION_LOG_SCHEMA)).good


def test_visits_pair_an_enter_with_the_leave_right_after(spark):
    rows = [("p", "020800", "S", "1"), ("p", "020900", "S", "1"), ("p", "020930", "S", "0"), ("p", "021000", "S", "0"),
            ("p", "022350", "T", "1"), ("p", "040010", "T", "2"), ("p", "020930", "S", "0")]
    got = sorted(tuple(r) for r in movement.session_dwell_by_station(_visits(spark, rows)).collect())
    assert got == [("p", "S", datetime(2026, 3, 2, 9), datetime(2026, 3, 2, 9, 30), 1800),
                   ("p", "T", datetime(2026, 3, 2, 23, 50), datetime(2026, 3, 4, 0, 10), 87_600)]


def test_flows_count_moves_between_different_stations(spark):
    rows = [("p", "020800", "A", "1"), ("p", "020900", "B", "1"), ("p", "021000", "B", "1"), ("p", "030900", "A", "1"),
            ("p", "050900", "B", "1"), ("p", "020830", "C", "0"), ("q", "020800", "B", "1"), ("q", "020800", "A", "1")]
    got = sorted(tuple(r) for r in movement.station_flows(_visits(spark, rows)).collect())
    assert got == [("A", "B", 3, 2), ("B", "A", 1, 1)]


def _sales(spark, orders, lines):
    return (spark.createDataFrame(orders, "orderid string, orderlocation string, dateid string"),
            spark.createDataFrame(lines, "orderid string, itmenum string, itemid string, itemqty int, itemprice int, itemamout int"))


def test_sales_report_picks_top_order_and_item(spark):
    orders = [("o2", "x", "2026-3-2"), ("o1", "x", "2026-03-02"), ("o1", "x", "2026-03-02"), ("o3", None, "2026-2-30"), ("o4", "x", "2026-3-5")]
    lines = [("o1", "1", "b", 1, 5, 5), ("o1", "1", "b", 1, 5, 5), ("o1", "2", "a", 1, 5, 5), ("o2", "1", "c", 1, 4, 4), ("o2", "2", "b", 1, 6, 6),
             ("o3", "1", "a", 1, None, None), ("o9", "1", "a", 1, 99, 99)]
    got = {r.day: tuple(r)[1:] for r in sales.daily_sales_report(*_sales(spark, orders, lines)).collect()}
    assert got == {date(2026, 3, 2): (2, 20, "o1", 10, "b", 11), None: (1, None, None, None, None, None),
                   date(2026, 3, 5): (1, None, None, None, None, None)}


def _baskets(spark, baskets):
    return _sales(spark, [], [(str(i), str(j), item, 1, 1, 1) for i, basket in enumerate(baskets) for j, item in enumerate(basket)])[1]


def test_items_bought_together(spark):
    got = {tuple(r)[:3]: (round(r.confidence, 4), round(r.lift, 4)) for r in sales.items_bought_together(_baskets(spark, ["ab", "aba", "a", "c"])).collect()}
    assert got == {("a", "b", 2): (0.6667, 1.3333), ("b", "a", 2): (1.0, 1.3333)}


@pytest.mark.parametrize("least", [1, 2, 3])
def test_large_orders_count_in_pairs(spark, least):
    baskets = ["abcdefgh", "abcdefg", "abc", "bc", "ah", "z"]
    want = {(a, b): n for a in "abcdefghz" for b in "abcdefghz" if a != b and (n := sum(a in o and b in o for o in baskets)) >= least}
    got = {(r.item, r.other_item): r.orders for r in sales.items_bought_together(_baskets(spark, baskets), least).collect()}
    assert got == want
