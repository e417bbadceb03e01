from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logweave.functions.network import url_host
from logweave.plans import web
from tests.conftest import assert_same_rows, data_dir, odd_dir


@pytest.mark.parametrize("name,sql", [
    ("run_url_hosts", web.URL_HOSTS_SQL),
    ("run_top_urls_per_host", web.TOP_URLS_PER_HOST_SQL),
    ("run_top_urls_allowlist", web.TOP_URLS_ALLOWLIST_SQL),
    ("run_top_urls_global", web.TOP_URLS_GLOBAL_SQL),
    ("run_host_hits", web.HOST_HITS_SQL),
    ("run_host_status_summary", web.HOST_STATUS_SUMMARY_SQL),
])
@pytest.mark.parametrize("folder", [data_dir("sf0.01"), odd_dir()])
def test_matches_reference_sql(spark, name, sql, folder):
    assert_same_rows(getattr(web, name)(spark, folder), sql, folder)


def test_url_host_cases(spark):
    urls = ["http://A.example.com:80/x", "http://a_b.example.com/x", "a.example.com/x", "-",
            "https://user:pw@Shop.example/p?q=1", "http://h.example?x", "http:///path",
            "ftp+x://h#frag", "http://a b.example/x y"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r.host for r in df.select(url_host(F.col("url")).alias("host")).collect()]
    assert got == ["A.example.com", "a_b.example.com", None, None, "Shop.example", "h.example",
                   None, "h", "a b.example"]


def test_top_urls_tie_break_and_limit(spark):
    rows = [("http://h/a",)] * 3 + [("http://h/b",)] * 2 + [("http://h/d",), ("http://h/c",)]
    df = spark.createDataFrame(rows, "url string")
    got = [(r.url, r.hits, r.rank) for r in web.top_urls_per_host(df).orderBy("rank").collect()]
    assert got == [("http://h/a", 3, 1), ("http://h/b", 2, 2), ("http://h/c", 1, 3)]


def test_allowlist_empty_gives_nothing(spark):
    df = spark.createDataFrame([("http://h/a",)], "url string")
    assert web.top_urls_allowlist(df, hosts=[]).count() == 0


def test_export_round_trip(spark, scratch):
    access = spark.read.parquet(f"{data_dir('sf0.01')}/web_access.parquet")
    out = f"{scratch}/export"
    web.export_top_urls(access, out)
    web.export_top_urls(access, out)  # a rerun replaces the output
    back = web.read_exported_top_urls(spark, out)
    want = web.top_urls_per_host(access)
    assert sorted(back.collect()) == sorted(want.collect())


def test_distinct_clients_close_to_exact(spark):
    access = spark.read.parquet(f"{data_dir('sf0.01')}/web_access.parquet")
    est = {r.host: r.clients for r in web.distinct_clients_per_host(access).collect()}
    exact = {r.host: r.n for r in access.select(url_host(F.col("url")).alias("host"), "client_ip")
             .where("host is not null").groupBy("host").agg(F.count_distinct("client_ip").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for h, n in exact.items():
        assert abs(est[h] - n) <= 0.05 * n


def _check_heavy_laws(got, exact, n, phi, eps):
    must = {u for u, h in exact.items() if h >= phi * n}
    assert must <= set(got)
    for u, est in got.items():
        assert exact[u] >= (phi - eps) * n
        assert exact[u] - eps * n <= est <= exact[u] + eps * n


def test_heavy_urls_laws_on_the_log(spark):
    for folder in (data_dir("sf0.01"), odd_dir()):
        access = spark.read.parquet(f"{folder}/web_access.parquet")
        n = access.count()
        exact = {r.url: r.hits for r in web.url_hits(access).collect()}
        got = {r.url: r.hits_estimate for r in web.heavy_urls(access).collect()}
        _check_heavy_laws(got, exact, n, 0.001, 0.0002)


def test_heavy_urls_laws_when_summaries_overflow(spark):
    # a skewed column with many rare values, so small summaries must shed counters
    rows = [("hot",)] * 3000 + [("warm",)] * 700 + [(f"rare-{i}",) for i in range(4000)] + [("",)] * 50
    df = spark.createDataFrame(rows, "url string").repartition(6)
    n = len(rows)
    exact = {}
    for (u,) in rows:
        exact[u] = exact.get(u, 0) + 1
    for phi, eps in ((0.1, 0.05), (0.05, 0.02), (0.3, 0.1)):
        got = {r.url: r.hits_estimate for r in web.heavy_urls(df, phi, eps).collect()}
        _check_heavy_laws(got, exact, n, phi, eps)
