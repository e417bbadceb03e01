"""What the jobs leave behind: quarantines, keyed alerts and flags, ranking lines and published clicks."""

from __future__ import annotations

from datetime import datetime

from logweave.operators.quarantine import keep_rejects
from logweave.plans import clicks, items, mobility

MESSAGE = "topic string, partition int, offset long, msg_key string, value string, arrival_ts timestamp"


def _use(account, second):
    # a use of the watched item, made up for the test
    fields = [""] * 13
    fields[3], fields[7], fields[8] = items.USE_EVENT, account, items.WATCHED_ITEM
    fields[12] = f"2026-03-02 00:00:{second:02d}"
    return "\t".join(fields)


def _messages(spark, values):
    return spark.createDataFrame([("t", 0, i, None, v, datetime(2026, 3, 2)) for i, v in enumerate(values)], MESSAGE)


def test_rejected_rows_and_counts_are_kept(spark, scratch):
    visits = spark.createDataFrame(
        [("p1", "20260302000000", "s1", "1"), ("p1", "20260399000000", "s1", "0"), ("p2", "20260302000000", "s1", None)],
        mobility.STATION_LOG_SCHEMA)
    counts = keep_rejects(mobility.parse_station_log(visits), f"{scratch}/rejects")
    assert counts == {"read": 3, "kept": 1, "quarantined": 2}
    assert [r.asDict() for r in spark.read.json(f"{scratch}/rejects/counts").collect()] == [counts]
    assert {(r.phone, r.reason) for r in spark.read.parquet(f"{scratch}/rejects/rows").collect()} == {
        ("p1", "bad_time"), ("p2", "no_flag")}


def test_an_empty_log_has_no_rejects(spark, scratch):
    path = f"{scratch}/visits"
    spark.createDataFrame([], mobility.STATION_LOG_SCHEMA).write.parquet(path)
    counts = keep_rejects(mobility.parse_station_log(spark.read.parquet(path)), f"{scratch}/rejects")
    assert counts == {"read": 0, "kept": 0, "quarantined": 0}


def test_replayed_alerts_change_nothing(spark, scratch):
    alerts = items.burst_alerts(items.item_uses(_messages(spark, [_use("a", s) for s in (0, 0, 1, 1, 2)])))
    items.store_alerts(alerts, scratch, 0)
    first = items.stored_alerts(spark, scratch).collect()
    items.store_alerts(alerts, scratch, 0)
    items.store_alerts(alerts, scratch, 1)
    assert items.stored_alerts(spark, scratch).collect() == first
    assert [(r.account, r.n, r.span_per_event_ms) for r in first] == [("a", 5, 400.0)] * len(first) and first


def test_flags_are_upserted_with_progress(spark, scratch):
    early = _messages(spark, [_use("a", s) for s in (0, 1, 2)])
    later = _messages(spark, [_use("a", s) for s in (0, 1, 2)] + [_use("b", s) for s in (30, 31, 32)])
    for batch, log in enumerate((early, later, later)):
        items.store_flags(items.burst_flagged_accounts(items.item_uses(log)), log, scratch, batch)
    assert sorted(r.account for r in items.stored_flags(spark, scratch).collect()) == ["a", "b"]
    assert [tuple(r) for r in items.stored_progress(spark, scratch).collect()] == [("t", 0, 6)]


def test_ranking_is_stored_as_text_lines(spark, scratch):
    visits = spark.createDataFrame(
        [("p1", "20260302000000", "s1", "1"), ("p1", "20260302000010", "s1", "0")], mobility.STATION_LOG_SCHEMA)
    rows = mobility.store_ranking(mobility.top_dwell(mobility.parse_station_log(visits).good), f"{scratch}/top")
    assert [tuple(r) for r in rows.collect()] == [("p1", "s1", 10, 10, 1)]
    assert [r.value for r in spark.read.text(f"{scratch}/top/lines").collect()] == ["(p1,s1,10,10,1)"]


def test_published_clicks_read_back_as_one_message_each(spark, scratch):
    # a click with a line break in its user id, made up for the test
    value = '{"uid":"u\\n1","event_time":"1772409600000","os_type":null,"click_count":6.0}'
    good = clicks.parse_clicks(_messages(spark, [value])).good
    clicks.publish_files(clicks.encode_clicks(good), f"{scratch}/topic")
    back = clicks.read_published(spark, f"{scratch}/topic")
    again = clicks.parse_clicks(_messages(spark, [r.value for r in back.collect()])).good
    assert again.select("uid", "event_ts", "click_count").collect() == good.select("uid", "event_ts", "click_count").collect()


def test_click_share_reads_only_the_message_text(spark, scratch):
    _messages(spark, ["{}"]).write.parquet(f"{scratch}/click_messages.parquet")
    plan = clicks.run_click_os_share(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan
