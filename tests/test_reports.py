"""Attribution, alerts, forecasts, trends and rankings: against SQL, worked examples and exact solutions."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from math import log

import numpy as np
import pytest

from logweave.operators.neighbours import with_latest
from logweave.plans import accounts, delivery, referrals, sales, tracking
from tests.conftest import assert_same_rows, data_dir, odd_dir


@pytest.mark.parametrize("run,sql", [
    (tracking.run_launch_attribution, tracking.LAUNCH_ATTRIBUTION_SQL),
    (accounts.run_shared_account_alerts, accounts.SHARED_ACCOUNT_ALERTS_SQL),
    (delivery.run_topic_delivery_report, delivery.TOPIC_DELIVERY_REPORT_SQL),
    (sales.run_item_demand_forecast, sales.ITEM_DEMAND_FORECAST_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("folder", [data_dir("sf0.01"), odd_dir()])
def test_matches_reference_sql(spark, run, sql, folder):
    assert_same_rows(run(spark, folder), sql, folder)


def test_latest_value_across_slices(spark):
    rows = [("a", 0, 1, None), ("a", 0, 3, "x"), ("a", 0, 5, None), ("a", 2, 20, None), ("a", 5, 50, None), ("a", 5, 51, "y"), ("b", 5, 52, None)]
    got = with_latest(spark.createDataFrame(rows, "k string, ten int, at int, v string"), ["k"], "at", "v", "ten").collect()
    assert {r["at"]: r.latest for r in got} == {1: None, 3: "x", 5: "x", 20: "x", 50: "x", 51: "y", 52: None}


def test_opens_are_credited_to_the_last_page(spark):
    week = 604_800
    rows = [("d2", "v", 1, 100, "late id"), ("d1", "v", 1, 100, "home"), ("d3", "v", 2, 100, None), ("d4", "v", 2, 100 + week, "x"),
            ("d5", "v", 2, 101 + week, "x"), ("d6", "w", 2, 50, None), ("d7", "w", 1, 60, None), ("d8", "w", 1, None, "untimed")]
    docs = spark.createDataFrame([(i, v, (k, t), p) for i, v, k, t, p in rows], "doc_id string, visitor string, track struct<type int, time long>, page string")
    assert {r.page: tuple(r)[1:] for r in tracking.launch_attribution(docs).collect()} == {
        "late id": (1, 0, 0), "home": (1, 2, 1), None: (0, 2, 2)}


def test_jumps_between_provinces(spark):
    rules = spark.createDataFrame([(f"{n}.0.0.0", f"{n}.0.0.9", n << 24, (n << 24) + 9, p, "c") for n, p in ((1, "Baihe"), (2, "Dalu"))],
                                  "start_ip string, end_ip string, start_num long, end_num long, province string, city string")
    # messages with only the fields that the alert reads, made up for the test
    rows = [("a", "1.0.0.1", "10:00:00"), ("a", "2.0.0.1", "10:05:00"), ("a", "2.0.0.1", "10:05:00"), ("a", "1.0.0.2", "10:20:00"),
            ("b", "1.0.0.1", "10:00:00"), ("b", "9.0.0.1", "10:01:00"), ("b", "1.0.0.3", "10:02:00")]
    values = ["\t".join(["", "", "", "11", "", "", "", account, "", "", "", ip, f"2026-03-02 {time}"]) for account, ip, time in rows]
    messages = spark.createDataFrame([("t", 0, i, None, v, datetime(2026, 3, 2)) for i, v in enumerate(values)],
                                     "topic string, partition int, offset long, msg_key string, value string, arrival_ts timestamp")
    assert [tuple(r) for r in accounts.shared_account_alerts(messages, rules).collect()] == [("a", 1, 2, datetime(2026, 3, 2, 10, 5), 300)]


def test_forecasts_of_a_day_add_up_to_its_factor(spark):
    got = sales.run_item_demand_forecast(spark, data_dir("sf0.01")).groupBy("day").sum("expected_qty").collect()
    assert len(got) == 7 and min(r.day for r in got) == date(2026, 3, 30)
    orders = spark.createDataFrame([("o", "s", "2026-3-29"), ("p", "s", "2026-3-1")], "orderid string, orderlocation string, dateid string")
    lines = spark.createDataFrame([("o", "1", "i", 8, 1, 8), ("p", "1", "j", 8, 1, 8), ("o", "2", "k", 0, 1, 0)],
                                  "orderid string, itmenum string, itemid string, itemqty int, itemprice int, itemamout int")
    sums = {r.day: r.expected_qty for r in sales.item_demand_forecast(orders, lines).collect() if r["item"] == "i"}
    weights = [0.95 ** n for n in (1, 8, 15, 22)]
    assert sums.pop(date(2026, 4, 5)) == pytest.approx(8 * weights[0] / sum(weights)) and set(sums.values()) == {0.0} and len(sums) == 6


def _lines(spark, counts):
    start = datetime(2026, 3, 10)
    return spark.createDataFrame([(start + timedelta(days=d), c, " ".join([w] * n)) for c, d, w, n in counts], "arrival_ts timestamp, channel string, line string")


def _importance(links: Counter, hosts: list) -> np.ndarray:
    """The exact solution of the scores' linear equations."""
    n, at = len(hosts), {h: i for i, h in enumerate(hosts)}
    out = Counter()
    for (source, _), k in links.items():
        out[source] += k
    follow = np.zeros((n, n))
    for (source, host), k in links.items():
        follow[at[host], at[source]] = k / out[source]
    follow[:, [at[h] for h in hosts if not out[h]]] = 1 / n
    return np.linalg.solve(np.eye(n) - 0.85 * follow, np.full(n, 0.15 / n))


def _access(spark, rows):
    return spark.createDataFrame([(f"http://{u}/x", r and f"https://{r}/y?z") for r, u in rows], "url string, referrer string")


def test_host_importance_of_few_hosts(spark):
    got = {r.host: (r.referrals, round(r.score, 6)) for r in referrals.host_importance(_access(spark, [("a", "b")])).collect()}
    assert got == {"a": (0, 0.350877), "b": (1, 0.649123)}
    chain = [("a", "b"), ("b", "a"), ("b", "c"), ("b", "c"), ("c", "c"), (None, "d"), ("e", "a"), ("A", "a")]
    links = Counter((r, u) for r, u in chain if r and r != u)
    hosts = sorted({h for pair in chain for h in pair if h})
    got = {r.host: r.score for r in referrals.host_importance(_access(spark, chain)).collect()}
    assert got == pytest.approx(dict(zip(hosts, _importance(links, hosts))), rel=1e-6)


def test_host_importance_of_the_log(spark):
    access = spark.read.parquet(f"{data_dir('sf0.01')}/web_access.parquet")
    pairs = referrals.host_referrals(access).collect()
    links = Counter({(r.source, r.host): r.n for r in pairs if r.source and r.host and r.source != r.host})
    hosts = sorted({h for r in pairs for h in (r.source, r.host) if h})
    got = {r.host: r for r in referrals.host_importance(access).collect()}
    assert {h: r.score for h, r in got.items()} == pytest.approx(dict(zip(hosts, _importance(links, hosts))), rel=1e-6)
    assert sum(r.referrals for r in got.values()) == links.total() and sum(r.score for r in got.values()) == pytest.approx(1)
