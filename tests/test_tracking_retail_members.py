from __future__ import annotations

import json
import os

import pytest

from logweave.plans import members, retail, tracking
from tests.conftest import assert_same_rows, data_dir, odd_dir


@pytest.mark.parametrize("module,name,sql", [
    (tracking, "run_tracked_visit_count", tracking.TRACKED_VISIT_COUNT_SQL),
    (tracking, "run_tracked_docs_in_range", tracking.TRACKED_DOCS_IN_RANGE_SQL),
    (tracking, "run_valid_visitors", tracking.VALID_VISITORS_SQL),
    (tracking, "run_daily_tracked_visits", tracking.DAILY_TRACKED_VISITS_SQL),
    (retail, "run_stock_table_load", retail.STOCK_TABLE_LOAD_SQL),
    (retail, "run_store_totals", retail.STORE_TOTALS_SQL),
    (retail, "run_orphan_order_lines", retail.ORPHAN_ORDER_LINES_SQL),
    (members, "run_members_append_load", members.MEMBERS_APPEND_LOAD_SQL),
    (members, "run_member_id_range_scan", members.MEMBER_ID_RANGE_SCAN_SQL),
    (members, "run_members_custom_sort", members.MEMBERS_CUSTOM_SORT_SQL),
    (members, "run_oldest_members", members.OLDEST_MEMBERS_SQL),
])
@pytest.mark.parametrize("folder", [data_dir("sf0.01"), odd_dir()])
def test_matches_reference_sql(spark, module, name, sql, folder):
    assert_same_rows(getattr(module, name)(spark, folder), sql, folder)


def test_visit_count_filter_reaches_scan(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/track_docs.parquet")
    plan = tracking.tracked_visit_count(docs)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(track.type), IsNotNull(track.time), EqualTo(track.type,1)" in plan


def test_closed_range_counts_both_ends(spark):
    rows = [("a", "v", (1, 100), None), ("b", "v", (1, 200), None), ("c", "v", (1, 201), None),
            ("d", "v", (2, 100), None), ("e", "v", None, None), ("f", "v", (1, None), None)]
    docs = spark.createDataFrame(rows, "doc_id string, visitor string, track struct<type:int,time:bigint>, page string")
    assert tracking.tracked_visit_count(docs, 1, 100, 200).first().n == 2


def test_store_tables_round_trip_and_append(spark, scratch):
    orders = spark.createDataFrame([("o1", "Outlet 1 ", "2026-3-2"), ("o2", None, "2026-3-3"),
                                    ("o3", 'a,"b"', "2026-3-3"), ("o4", "", "2026-3-4")],
                                   retail.ORDERS_DDL.lower())
    o, lines_t = retail.declare_store_tables(spark, "store_rt", f"{scratch}/wh")
    retail.load_rows(orders, o)
    assert sorted(spark.table(o).collect(), key=str) == sorted(orders.collect(), key=str)
    retail.load_rows(orders, o)
    counts = {r.table_name: r.row_count for r in retail.table_row_counts(spark, "store_rt").collect()}
    assert counts == {"orders": 8, "order_lines": 0}


def test_segments_laws(spark):
    totals = retail.store_totals(*[spark.read.parquet(f"{data_dir('sf0.01')}/{t}.parquet")
                                   for t in ("stock_orders", "stock_order_lines")])
    seg = retail.segment_stores(totals)
    rows = seg.collect()
    cent = {r.cluster: r for r in retail.segment_centroids(seg).collect()}
    assert sorted(cent) == [0, 1, 2]
    amounts = [cent[c].center_amount for c in (0, 1, 2)]
    assert amounts == sorted(amounts)
    assert sum(c.size for c in cent.values()) == len(rows)
    for r in rows:
        d = {c: (r.total_qty - v.center_qty) ** 2 + (r.total_amount - v.center_amount) ** 2 for c, v in cent.items()}
        assert d[r.cluster] <= min(d.values()) * (1 + 1e-6) + 1e-9


def test_segments_fixture_and_few_points(spark):
    pts = [(3, 30), (4, 40), (100, 1000), (110, 1100), (1000, 10000), (1010, 10100)]
    totals = spark.createDataFrame([(f"s{i}", q, a) for i, (q, a) in enumerate(pts)],
                                   "location string, total_qty bigint, total_amount bigint")
    seg = retail.segment_stores(totals)
    got = {r.location: r.cluster for r in seg.collect()}
    assert got == {"s0": 0, "s1": 0, "s2": 1, "s3": 1, "s4": 2, "s5": 2}
    assert abs(sum(r.cost for r in retail.segment_centroids(seg).collect()) - 10150.5) < 1e-6
    two = retail.segment_stores(totals.where("location in ('s0', 's5')"))
    assert sorted((r.location, r.cluster) for r in two.collect()) == [("s0", 0), ("s5", 1)]


def test_custom_sort_fixture(spark):
    df = spark.createDataFrame([(1, "a", 90, 28, "c"), (2, "b", 90, 27, "c"), (3, "c", 95, 22, "c"),
                                (4, "d", None, 20, "c"), (5, "e", 90, None, "c")],
                               "id long, name string, score int, age int, code string")
    got = [(r.rank, r.id) for r in members.custom_sort(df).orderBy("rank").collect()]
    assert got == [(1, 3), (2, 2), (3, 1), (4, 5), (5, 4)]


def test_oldest_members_writes_json_once(spark, scratch):
    df = spark.createDataFrame([(3, "x", 5), (4, "y", 3), (5, "z", 6)], "id long, name string, age int")
    out = f"{scratch}/oldest"
    members.write_oldest_members(spark, df, out)
    got = sorted(json.loads(line)["id"] for f in os.listdir(out) if f.endswith(".json")
                 for line in open(f"{out}/{f}"))
    assert got == [3, 5]
    with pytest.raises(Exception):
        members.write_oldest_members(spark, df, out)


def test_id_range_keeps_only_range(spark):
    df = spark.createDataFrame([(i, f"c{i}") for i in range(7)], "id long, code string")
    got = members.member_id_range(df, 1, 4, 2)
    assert sorted(r.id for r in got.collect()) == [1, 2, 3, 4]
    assert got.rdd.getNumPartitions() == 2


def test_monthly_segments_laws(spark):
    orders, lines = [spark.read.parquet(f"{data_dir('sf0.01')}/{t}.parquet") for t in ("stock_orders", "stock_order_lines")]
    seg = retail.segment_stores_by_month(orders, lines).collect()
    totals = {(r.month, r.location): r for r in retail.store_month_totals(orders, lines).collect()
              if r.total_qty is not None and r.total_amount is not None and r.month is not None}
    assert {(r.month, r.location) for r in seg} == set(totals)
    by_month = {}
    for r in seg:
        by_month.setdefault(r.month, []).append(r)
    for month, rows in by_month.items():
        groups = {}
        for r in rows:
            groups.setdefault(r.cluster, []).append((r.total_qty, r.total_amount))
        distinct = {(q, a) for q, a in ((r.total_qty, r.total_amount) for r in rows)}
        assert sorted(groups) == list(range(min(3, len(distinct))))
        centres = {c: (sum(p[0] for p in ps) / len(ps), sum(p[1] for p in ps) / len(ps)) for c, ps in groups.items()}
        amounts = [centres[c][1] for c in sorted(centres)]
        assert amounts == sorted(amounts)
        for c, ps in groups.items():
            for q, a in ps:
                d = {o: (q - cx) ** 2 + (a - cy) ** 2 for o, (cx, cy) in centres.items()}
                assert d[c] <= min(d.values()) * (1 + 1e-6) + 1e-9, month


def test_monthly_segments_fixture(spark):
    from logweave.operators.grouped_kmeans import grouped_kmeans
    pts = [(3, 30), (4, 40), (100, 1000), (110, 1100), (1000, 10000), (1010, 10100)]
    rows = [("m1", f"s{i}", q, a) for i, (q, a) in enumerate(pts)] + [("m2", "t0", 5, 5), ("m2", "t1", 9, 9),
                                                                        (None, "u", 1, 1)]
    df = spark.createDataFrame(rows, "month string, location string, total_qty long, total_amount long")
    got = {(r.month, r.location): r.cluster for r in grouped_kmeans(df, "month", "total_qty", "total_amount").collect()}
    assert got == {("m1", "s0"): 0, ("m1", "s1"): 0, ("m1", "s2"): 1, ("m1", "s3"): 1, ("m1", "s4"): 2,
                   ("m1", "s5"): 2, ("m2", "t0"): 0, ("m2", "t1"): 1}
