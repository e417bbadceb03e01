from __future__ import annotations

import pytest

from logweave.plans import mobility
from tests.conftest import assert_same_rows, data_dir, odd_dir


@pytest.mark.parametrize("name,sql", [
    ("run_station_log_parse", mobility.STATION_LOG_PARSE_SQL),
    ("run_top_dwell", mobility.TOP_DWELL_SQL),
    ("run_top_dwell_geo", mobility.TOP_DWELL_GEO_SQL),
    ("run_dwell_station_lists", mobility.DWELL_STATION_LISTS_SQL),
    ("run_station_dwell_totals", mobility.STATION_DWELL_TOTALS_SQL),
    ("run_unpaired_visits", mobility.UNPAIRED_VISITS_SQL),
    ("run_unknown_station_visits", mobility.UNKNOWN_STATION_VISITS_SQL),
])
@pytest.mark.parametrize("folder", [data_dir("sf0.01"), odd_dir()])
def test_matches_reference_sql(spark, name, sql, folder):
    assert_same_rows(getattr(mobility, name)(spark, folder), sql, folder)


def _visits(spark, rows):
    return spark.createDataFrame(rows, "phone string, event_time string, station_id string, flag string")


# Visits made up for the test: enter and leave times of two phones at three stations on one day.
SAMPLE = [
    ("u1", "st1", "090000", "163000"), ("u1", "st2", "071000", "084000"), ("u1", "st2", "170000", "201500"),
    ("u1", "st3", "084500", "085000"), ("u1", "st3", "163500", "164500"),
    ("u2", "st1", "082000", "175000"), ("u2", "st2", "065500", "080500"), ("u2", "st2", "181000", "214000"),
    ("u2", "st3", "081000", "081500"), ("u2", "st3", "175500", "180500"),
]


def _sample_rows():
    rows = []
    for phone, st, a, b in SAMPLE:
        rows.append((phone, f"20260304{a}", st, "1"))
        rows.append((phone, f"20260304{b}", st, "0"))
    return rows


def test_dwell_sums_worked_out_by_hand(spark):
    good = mobility.parse_station_log(_visits(spark, _sample_rows())).good
    got = sorted((r.phone, r.station_id, r.raw_delta, r.dwell_seconds, r.rank)
                 for r in mobility.top_dwell(good).collect())
    assert got == [("u1", "st1", 73000, 27000, 1), ("u1", "st2", 44500, 17100, 2),
                   ("u2", "st1", 93000, 34200, 1), ("u2", "st2", 48000, 16800, 2)]


def test_geo_ranks_only_known_stations(spark):
    good = mobility.parse_station_log(_visits(spark, _sample_rows())).good
    sites = spark.createDataFrame([("st2", 1.0, 2.0, "a"), ("st3", 3.0, 4.0, "b"), ("st3", 3.0, 4.0, "b")],
                                  "station_id string, lon double, lat double, area_code string")
    got = sorted((r.phone, r.station_id, r.rank) for r in mobility.top_dwell_geo(good, sites).collect())
    assert got == [("u1", "st2", 1), ("u1", "st3", 2), ("u2", "st2", 1), ("u2", "st3", 2)]


def test_unpaired_enter_gives_null_dwell_and_measures_can_disagree(spark):
    rows = [("p", "20260304085900", "a", "1"), ("p", "20260304090100", "a", "0"),
            ("p", "20260304080000", "b", "1"), ("p", "20260304083000", "b", "0"),
            ("p", "20260304100000", "c", "1")]
    good = mobility.parse_station_log(_visits(spark, rows)).good
    pairs = {r.station_id: r for r in mobility.visit_pairs(good).collect()}
    assert (pairs["a"].raw_delta, pairs["a"].dwell_seconds) == (4200, 120)
    assert (pairs["b"].raw_delta, pairs["b"].dwell_seconds) == (3000, 1800)
    assert pairs["c"].dwell_seconds is None
    ranked = [r.station_id for r in mobility.top_dwell(good, n=3).orderBy("rank").collect()]
    assert ranked == ["b", "a", "c"]
    by_digits = [r.station_id for r in mobility.top_dwell(good, n=3, rank_by="raw_delta").orderBy("rank").collect()]
    assert by_digits[:2] == ["a", "b"]


def test_quarantine_reasons(spark):
    rows = [("p", "202603021000", "a", "1"), ("p", "20260230100000", "a", "1"),
            ("p", "20260302100000", "a", None), ("p", "20260302100000", "a", "2")]
    parsed = mobility.parse_station_log(_visits(spark, rows))
    assert sorted(r.reason for r in parsed.bad.collect()) == ["bad_time", "bad_time", "no_flag"]
    assert [r.flag for r in parsed.good.collect()] == ["2"]
    with pytest.raises(ValueError):
        parsed.require_clean()
    clean = mobility.parse_station_log(_visits(spark, rows[3:]))
    assert clean.require_clean().count() == 1


def test_text_lines_round_trip(spark, scratch):
    good = mobility.parse_station_log(_visits(spark, _sample_rows())).good
    ranked = mobility.top_dwell(good)
    mobility.write_dwell_lines(ranked, f"{scratch}/lines")
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/lines").collect())
    assert "(u2,st2,16800,48000,2)" in lines and len(lines) == 4


def test_read_delimited_station_log(spark, scratch):
    path = f"{scratch}/log.csv"
    # phone numbers and station ids below are made up for the test
    with open(path, "w") as f:
        f.write("10000000001,20260304091500,AAAA0000AAAA0000AAAA0000AAAA0000,1\n")
        f.write("10000000002,20260304101500,BBBB0000BBBB0000BBBB0000BBBB0000,0\n")
    df = mobility.read_station_log(spark, path)
    assert df.count() == 2 and df.columns == ["phone", "event_time", "station_id", "flag"]
    assert mobility.parse_station_log(df).good.count() == 2


def test_time_with_trailing_newline_is_bad(spark):
    rows = [("p", "20260302100000\n", "a", "1"), ("p", "20260302100000", "a", "0")]
    parsed = mobility.parse_station_log(_visits(spark, rows))
    assert [r.reason for r in parsed.bad.collect()] == ["bad_time"]
