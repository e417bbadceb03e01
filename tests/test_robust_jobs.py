"""Jobs stay right when tables grow between runs, and with extreme or damaged input."""

from __future__ import annotations

import os
import time
from datetime import datetime

import pytest

from logweave.plans import clicks, mobility

MESSAGE = "topic string, partition int, offset long, msg_key string, value string, arrival_ts timestamp"


def _messages(spark, values, first=0):
    # message values made up for the test
    return spark.createDataFrame([("t", 0, first + i, None, v, datetime(2026, 3, 2)) for i, v in enumerate(values)], MESSAGE)


@pytest.mark.parametrize("field", ['"event_time":"17725000001234567","click_count":1', '"event_time":"177250000012345678","click_count":1',
                                   '"event_time":"1772500000123","click_count":"NaN"', '"event_time":"1772500000123","click_count":"Infinity"',
                                   '"event_time":"1772500000123","click_count":"6d"', '"event_time":"1772500000123","click_count":"0x1p3"',
                                   '"event_time":"1772500000123","click_count":"1e400"', '"event_time":"1772500000123","click_count":1e400'])
def test_damaged_clicks_are_quarantined(spark, field):
    parsed = clicks.parse_clicks(_messages(spark, ['{"uid":"u",%s}' % field, '{"uid":"v","event_time":"1772500000123","click_count":"2"}']))
    assert parsed.bad.count() == 1
    assert [(r.uid, r.clicks) for r in clicks.user_click_totals(parsed.good).collect()] == [("v", 2)]


def test_busy_pair_does_not_overflow(spark):
    rows = spark.range(1_000_000).selectExpr("'p' AS phone", "if(id % 2 = 0, '20260302100000', '20260302100001') AS event_time",
                                             "'s' AS station_id", "if(id % 2 = 0, '1', '0') AS flag")
    got = mobility.visit_pairs(mobility.parse_station_log(rows.orderBy("flag")).good).first()
    assert (got.enters, got.leaves, got.raw_delta, got.dwell_seconds) == (500_000, 500_000, 500_000, 500_000)
