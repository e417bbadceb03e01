"""Property tests: the range join against brute force, and results that ignore input partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.operators.range_join import build_range_index
from logweave.operators.ranking import global_rank, top_n_per_group
from logweave.plans import game, geo, mobility, web
from tests.conftest import data_dir

MAX_IP = 2**32 - 1


@st.composite
def disjoint_rules(draw):
    """Random disjoint [lo, hi] ranges over 32-bit numbers, some repeated, in random order."""
    cuts = sorted(set(draw(st.lists(st.integers(0, MAX_IP), min_size=2, max_size=24))))
    rules = []
    for i in range(0, len(cuts) - 1, 2):
        lo, hi = cuts[i], cuts[i + 1]
        if draw(st.booleans()):
            rules.append((lo, hi, f"p{i % 5}"))
    repeats = [r for r in rules if draw(st.booleans())]
    return draw(st.permutations(rules + repeats))


@settings(max_examples=15, deadline=None)
@given(rules=disjoint_rules(),
       points=st.lists(st.one_of(st.integers(0, MAX_IP), st.none()), min_size=1, max_size=40),
       bits=st.sampled_from([16, 20, 24]))
def test_bucketed_join_equals_brute_force(spark, rules, points, bits):
    rules_df = spark.createDataFrame(rules, "start_num long, end_num long, province string")
    pts = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "id long, ip long")
    idx = build_range_index(rules_df, "start_num", "end_num", ["province"], bits=bits)
    got = sorted(((r.id, r.province) for r in idx.locate(pts, F.col("ip")).collect()), key=lambda x: x[0])
    distinct = set(rules)
    want = []
    for i, p in enumerate(points):
        hits = [prov for lo, hi, prov in distinct if p is not None and lo <= p <= hi]
        assert len(hits) <= 1
        want.append((i, hits[0] if hits else None))
    assert got == want


def test_repartitioned_input_changes_no_result(spark):
    folder = data_dir("sf0.01")

    def table(name, parts=None):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        return df.repartition(parts) if parts else df

    for parts in (None, 7):
        access, rules = table("web_access", parts), table("ip_ranges", parts)
        result = [
            sorted(web.top_urls_per_host(access).collect()),
            sorted(geo.requests_by_province(access, rules).collect(), key=str),
            sorted(game.daily_game_kpis(game.parse_game_log(table("game_log", parts)).good).collect()),
            sorted(mobility.top_dwell(mobility.parse_station_log(table("cell_visits", parts)).good).collect(),
                   key=str),
        ]
        if parts is None:
            baseline = result
        else:
            assert result == baseline


rows_with_ties = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(0, 4)),
              st.one_of(st.none(), st.integers(0, 3))),
    min_size=0, max_size=60)


def _py_key(score, age, rid):
    return (score is None, -(score or 0), age is None, age or 0, rid)


@settings(max_examples=10, deadline=None)
@given(rows=rows_with_ties, parts=st.integers(1, 5))
def test_global_rank_equals_python_sort(spark, rows, parts):
    data = [(i, g, s, a) for i, (g, s, a) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g string, score int, age int")
    order = [F.col("score").desc_nulls_last(), F.col("age").asc_nulls_last(), F.col("id").asc()]
    got = [(r.rank, r.id) for r in global_rank(df, order, partitions=parts).orderBy("rank").collect()]
    want = [(i + 1, rid) for i, (rid, _, s, a) in enumerate(sorted(data, key=lambda t: _py_key(t[2], t[3], t[0])))]
    assert got == want


@settings(max_examples=10, deadline=None)
@given(rows=rows_with_ties, n=st.integers(1, 3))
def test_top_n_per_group_equals_python(spark, rows, n):
    data = [(i, g, s, a) for i, (g, s, a) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g string, score int, age int")
    order = [F.col("score").desc_nulls_last(), F.col("age").asc_nulls_last(), F.col("id").asc()]
    got = sorted((r.g, r.rank, r.id) for r in top_n_per_group(df, ["g"], order, n).collect())
    want = []
    for g in {t[1] for t in data}:
        ranked = sorted((t for t in data if t[1] == g), key=lambda t: _py_key(t[2], t[3], t[0]))[:n]
        want += [(g, i + 1, t[0]) for i, t in enumerate(ranked)]
    assert got == sorted(want)
