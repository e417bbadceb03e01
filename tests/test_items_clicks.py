from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from logweave.plans import clicks, items
from tests.conftest import assert_same_rows, data_dir, odd_dir


@pytest.mark.parametrize("module,name,sql", [
    (items, "run_item_use_events", items.ITEM_USE_EVENTS_SQL),
    (items, "run_burst_alerts", items.BURST_ALERTS_SQL),
    (items, "run_burst_alerts_arrival", items.BURST_ALERTS_ARRIVAL_SQL),
    (items, "run_burst_flagged_accounts", items.BURST_FLAGGED_ACCOUNTS_SQL),
    (items, "run_item_message_dedup", items.ITEM_MESSAGE_DEDUP_SQL),
    (clicks, "run_click_event_parse", clicks.CLICK_EVENT_PARSE_SQL),
    (clicks, "run_click_totals_by_batch", clicks.CLICK_TOTALS_BY_BATCH_SQL),
    (clicks, "run_click_os_share", clicks.CLICK_OS_SHARE_SQL),
])
@pytest.mark.parametrize("folder", [data_dir("sf0.01"), odd_dir()])
def test_matches_reference_sql(spark, module, name, sql, folder):
    assert_same_rows(getattr(module, name)(spark, folder), sql, folder)


def _uses(spark, rows):
    ts = [(a, datetime.fromtimestamp(t, tz=timezone.utc).replace(tzinfo=None)) for a, t in rows]
    return spark.createDataFrame([(0, i, a, t, t) for i, (a, t) in enumerate(ts)],
                                 "partition int, offset long, account string, use_ts timestamp, arrival_ts timestamp")


BURSTS = [("fast", t) for t in (0, 0, 1, 1, 2)] + [("steady", t) for t in (0, 5, 10, 15, 19)] + \
    [("three", t) for t in (0, 1, 2)] + [("edge", t) for t in (0, 1, 3)] + [("pair", t) for t in (0, 0)]


def test_burst_fixture(spark):
    uses = _uses(spark, BURSTS)
    alerts = {(r.account, r.window_end.timestamp() if r.window_end.tzinfo else
               r.window_end.replace(tzinfo=timezone.utc).timestamp()): r.span_per_event_ms
              for r in items.burst_alerts(uses).collect()}
    assert alerts == {("fast", 20.0): 400.0, ("steady", 20.0): 3800.0}
    flagged = {r.account for r in items.burst_flagged_accounts(uses).collect()}
    assert flagged == {"fast", "three"}


def test_parse_click_variants(spark):
    # made-up click messages in the shapes the topic carries
    vals = ['{"uid":"u1","event_time":"1772500000123","os_type":"Android","click_count":6.0}',
            '{"click_count": 6, "uid": "u1", "event_time": "1772500000123"}',
            '{"uid":"u1","event_time":"1772500000123","os_type":null,"click_count":"6"}',
            '{"event_time":"1","click_count":1.0}', '{"uid":"u1","event_time":"17724', '{"uid":"","event_time":"1","click_count":1}']
    df = spark.createDataFrame([("t", 0, i, None, v, datetime(2026, 3, 2)) for i, v in enumerate(vals)],
                               "topic string, partition int, offset long, msg_key string, value string, arrival_ts timestamp")
    parsed = clicks.parse_clicks(df)
    good = parsed.good.orderBy("offset").collect()
    assert [r.click_count for r in good] == [6.0, 6.0, 6.0]
    assert [r.os_type for r in good] == ["Android", None, None]
    assert parsed.bad.count() == 3


def test_encode_round_trip(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/click_messages.parquet")
    good = clicks.parse_clicks(df).good
    enc = clicks.encode_clicks(good)
    sample = enc.first().value
    assert set(json.loads(sample)) == {"uid", "event_time", "os_type", "click_count"}
    back = clicks.parse_clicks(enc.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                                          F.lit(0).cast("long").alias("offset"), "value",
                                          F.current_timestamp().alias("arrival_ts")))
    assert back.bad.count() == 0
    cols = ["uid", "event_ts", "os_type", "click_count"]
    assert sorted(back.good.select(*cols).collect()) == sorted(good.select(*cols).collect())
