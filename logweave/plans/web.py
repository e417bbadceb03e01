"""Web access log jobs: URL hosts, top URLs per host and host summaries.

URLs are counted as exact strings first (a partial aggregate on every map
task), and the host is derived once per distinct URL afterwards, so the
regular expression never runs per request and the shuffle carries one row per
URL and task.  Rankings keep ``n`` rows per host with ``row_number``, which
Spark limits on both sides of the shuffle, so a hot host costs no more than
any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.network import url_host
from logweave.operators.heavy_hitters import heavy_hitters
from logweave.operators.ranking import top_k, top_n_per_group
from logweave.sinks.files import latest_run, write_per_key
from logweave.sources.tables import WEB_ACCESS, read_table
from logweave.session import fresh_folder

DEFAULT_ALLOWLIST = ("www.shopfront.example", "img_cdn.shopfront.example")

def _rank_order():
    return (F.col("hits").desc(), F.col("url").asc())


def url_hits(access: DataFrame) -> DataFrame:
    """Requests per exact URL string, repeats included: (url, hits)."""
    return access.groupBy("url").agg(F.count(F.lit(1)).alias("hits"))


def url_hosts(access: DataFrame) -> DataFrame:
    """Every distinct URL with its host (case kept, NULL without a scheme)."""
    return access.select("url").distinct().select("url", url_host(F.col("url")).alias("host"))


def _ranked(hits: DataFrame, n: int) -> DataFrame:
    ranked = top_n_per_group(hits, ["host"], _rank_order(), n)
    return ranked.select("host", "url", "hits", "rank")


def top_urls_per_host(access: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most requested URLs of each host: (host, url, hits, rank).

    Ties in hits go to the smaller URL in code-point order.  URLs without a
    host are left out; hosts differing only in case are different hosts.
    """
    hits = url_hits(access).withColumn("host", url_host(F.col("url"))).where(F.col("host").isNotNull())
    return _ranked(hits, n)


def top_urls_allowlist(access: DataFrame, hosts: Sequence[str] = DEFAULT_ALLOWLIST, n: int = 3) -> DataFrame:
    """:func:`top_urls_per_host` for the listed hosts only (exact, case included)."""
    hits = url_hits(access).withColumn("host", url_host(F.col("url")))
    keep = F.col("host").isin(list(hosts)) if hosts else F.lit(False)
    return _ranked(hits.where(keep), n)


def export_top_urls(access: DataFrame, path: str, n: int = 3) -> str:
    """Write each host's top URLs to its own folder in a new run under ``path``; return the run.

    The newest run replaces earlier ones for readers; nothing is deleted.
    """
    return write_per_key(top_urls_per_host(access, n), path, "host", sort_cols=[F.col("rank")])


def read_exported_top_urls(spark: SparkSession, path: str) -> DataFrame:
    """Read back every host folder of the latest export run under ``path``."""
    schema = "url string, hits bigint, rank int, host string"
    run = latest_run(spark, path)
    if run is None:
        return spark.createDataFrame([], schema).select("host", "url", "hits", "rank")
    return spark.read.schema(schema).parquet(run).select("host", "url", "hits", "rank")


def top_urls_global(access: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested URLs over all hosts: (rank, url, hits)."""
    return top_k(url_hits(access), _rank_order(), k).select("rank", "url", "hits")


def host_hits(access: DataFrame) -> DataFrame:
    """Per host (NULL for URLs without one): request rows, distinct URLs and bytes."""
    per_url = access.groupBy("url").agg(F.count(F.lit(1)).alias("hits"), F.sum("bytes").alias("bytes"))
    return (per_url.withColumn("host", url_host(F.col("url")))
            .groupBy("host")
            .agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("urls"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes")))


def heavy_urls(access: DataFrame, phi: float = 0.001, eps: float = 0.0002) -> DataFrame:
    """URLs with at least ``phi`` of all requests, with bounded memory: (url, hits_estimate).

    Each partition keeps at most ceil(1/eps) counters (a Misra-Gries summary,
    :mod:`logweave.operators.heavy_hitters`) and only those are shuffled.
    Every URL with at least phi x N requests is reported, none with fewer
    than (phi - eps) x N, and each estimate is at most eps x N below the
    true count.
    """
    hits = heavy_hitters(access, "url", phi, eps)
    return hits.select("url", F.col("estimate").alias("hits_estimate"))


def distinct_clients_per_host(access: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct client_ip strings per host (HyperLogLog++, ~1% error)."""
    return (access.select(url_host(F.col("url")).alias("host"), "client_ip")
            .where(F.col("host").isNotNull())
            .groupBy("host").agg(F.approx_count_distinct("client_ip", rsd).alias("clients")))


def host_status_summary(access: DataFrame) -> DataFrame:
    """Requests per host (NULL for URLs without one) and status class ('2xx' ... '5xx', 'other').

    (host, status_class, requests, bytes): counted per (url, status) first,
    so the host is derived once per distinct URL and status.
    """
    status = F.col("status")
    klass = (F.when((status >= 100) & (status < 600), F.concat((status / 100).cast("int").cast("string"), F.lit("xx")))
             .otherwise(F.lit("other")))
    per_url = access.groupBy("url", klass.alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"))
    return (per_url.withColumn("host", url_host(F.col("url")))
            .groupBy("host", "status_class")
            .agg(F.sum("requests").cast("long").alias("requests"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes")))


# --- jobs over a log folder -------------------------------------------------

def _access(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WEB_ACCESS)


def run_url_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return url_hosts(_access(spark, folder))


def run_top_urls_per_host(spark: SparkSession, folder: str) -> DataFrame:
    return top_urls_per_host(_access(spark, folder))


def run_top_urls_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    return top_urls_allowlist(_access(spark, folder))


def run_top_urls_global(spark: SparkSession, folder: str) -> DataFrame:
    return top_urls_global(_access(spark, folder))


def run_host_hits(spark: SparkSession, folder: str) -> DataFrame:
    return host_hits(_access(spark, folder))


def run_approx_top_urls(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_urls(_access(spark, folder))


def run_approx_distinct_clients_per_host(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_clients_per_host(_access(spark, folder))


def run_host_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return host_status_summary(_access(spark, folder))


def run_top_urls_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the per-host folders and return the rows written.

    The ranking (n rows per host) is written as one table first, so the
    returned rows are exactly the exported ones without listing every host
    folder again; ``read_exported_top_urls`` reads the folders back.
    """
    out = fresh_folder(spark, "top_urls_export")
    top_urls_per_host(_access(spark, folder)).write.parquet(f"{out}/ranking")
    top = spark.read.parquet(f"{out}/ranking")
    write_per_key(top, f"{out}/hosts", "host", sort_cols=[F.col("rank")])
    return top


# --- reference SQL (DuckDB) over the raw tables -------------------------------

_HOST_SQL = r"NULLIF(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)', 1), '')"

URL_HOSTS_SQL = f"SELECT url, {_HOST_SQL} AS host FROM (SELECT DISTINCT url FROM web_access)"

TOP_URLS_PER_HOST_SQL = f"""
WITH h AS (SELECT url, count(*) AS hits FROM web_access GROUP BY url),
k AS (SELECT {_HOST_SQL} AS host, url, hits FROM h)
SELECT host, url, hits, rank FROM (
  SELECT host, url, hits,
         CAST(row_number() OVER (PARTITION BY host ORDER BY hits DESC, url ASC) AS INTEGER) AS rank
  FROM k WHERE host IS NOT NULL) WHERE rank <= 3
"""

TOP_URLS_ALLOWLIST_SQL = f"""
WITH h AS (SELECT url, count(*) AS hits FROM web_access GROUP BY url),
k AS (SELECT {_HOST_SQL} AS host, url, hits FROM h)
SELECT host, url, hits, rank FROM (
  SELECT host, url, hits,
         CAST(row_number() OVER (PARTITION BY host ORDER BY hits DESC, url ASC) AS INTEGER) AS rank
  FROM k WHERE host IN ('www.shopfront.example', 'img_cdn.shopfront.example')) WHERE rank <= 3
"""

TOP_URLS_GLOBAL_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, url, hits FROM (
  SELECT url, hits, row_number() OVER (ORDER BY hits DESC, url ASC) AS rank
  FROM (SELECT url, count(*) AS hits FROM web_access GROUP BY url)) WHERE rank <= 10
"""

HOST_HITS_SQL = f"""
SELECT {_HOST_SQL} AS host, CAST(sum(hits) AS BIGINT) AS hits,
       count(*) AS urls, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM (SELECT url, count(*) AS hits, sum(bytes) AS bytes FROM web_access GROUP BY url) u
GROUP BY 1
"""

ACCESS_LOG_INGEST_SQL = """
SELECT req_time, client_ip, method, url, status, bytes, referrer, agent, CAST(req_time AS DATE) AS day
FROM web_access
"""

HOST_STATUS_SUMMARY_SQL = f"""
SELECT {_HOST_SQL} AS host,
       CASE WHEN status >= 100 AND status < 600 THEN CAST(status // 100 AS VARCHAR) || 'xx' ELSE 'other' END
         AS status_class,
       count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM web_access GROUP BY 1, 2
"""
