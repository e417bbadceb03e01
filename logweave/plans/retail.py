"""Store order jobs: table loads, totals per store and k-means store segments.

Order lines are first summed per order (a map-side combine), so the join to
order headers carries one row per order instead of one per line; a repeated
header row still counts its order's lines twice, as an inner join of the raw
rows would.  Segments are k-means clusters of (total quantity, total amount)
fitted with ``pyspark.ml`` on the checkpointed per-store table.
"""

from __future__ import annotations

import uuid

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.operators.grouped_kmeans import grouped_kmeans
from logweave.sources.tables import STOCK_ORDER_LINES, STOCK_ORDERS, read_table
from logweave.session import fresh_folder

ORDERS_DDL = "orderid STRING, orderlocation STRING, dateid STRING"
ORDER_LINES_DDL = ("orderid STRING, itmenum STRING, itemid STRING, itemqty INT, itemprice INT, "
                   "itemamout INT")

# CSV storage that keeps text exactly: no trimming on write or read, NULL
# written as \N (the delimited-text convention) so empty strings stay empty.
_CSV_OPTIONS = ("sep ',', header 'false', ignoreLeadingWhiteSpace 'false', "
                "ignoreTrailingWhiteSpace 'false', nullValue '\\\\N'")


def declare_store_tables(spark: SparkSession, database: str, location: str) -> tuple[str, str]:
    """Create ``orders`` and ``order_lines`` as comma-delimited text tables under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    names = []
    for name, ddl in (("orders", ORDERS_DDL), ("order_lines", ORDER_LINES_DDL)):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({ddl}) USING csv "
                  f"OPTIONS ({_CSV_OPTIONS}) LOCATION '{location}/{name}'")
        names.append(f"{database}.{name}")
    return names[0], names[1]


def load_rows(rows: DataFrame, table: str) -> None:
    """Append rows to a declared table, by position, unchanged."""
    rows.write.insertInto(table, overwrite=False)


def table_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """(table_name, row_count) of the two store tables."""
    counts = [spark.table(f"{database}.{t}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in ("orders", "order_lines")]
    return counts[0].unionByName(counts[1])


def store_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Total quantity and amount per store location over joined order lines."""
    per_order = lines.groupBy("orderid").agg(F.sum("itemqty").alias("q"), F.sum("itemamout").alias("a"))
    joined = orders.select("orderid", "orderlocation").join(per_order, "orderid", "inner")
    return joined.groupBy(F.col("orderlocation").alias("location")).agg(
        F.sum("q").cast("long").alias("total_qty"), F.sum("a").cast("long").alias("total_amount"))


def orphan_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order lines whose order header is missing: (orderid, lines, total_qty, total_amount).

    An outer join keeps the join above the sums: Spark would move an anti join
    below them, to every single line.
    """
    per_order = lines.groupBy("orderid").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("itemqty").cast("long").alias("total_qty"),
        F.sum("itemamout").cast("long").alias("total_amount"))
    headers = orders.select("orderid", F.lit(True).alias("has_header"))
    return per_order.join(headers, "orderid", "left").where("has_header IS NULL").drop("has_header")


def segment_stores(totals: DataFrame, k: int = 3, max_iter: int = 20, seed: int = 42) -> DataFrame:
    """Cluster stores by unscaled (total_qty, total_amount); label 0..k-1 by centre amount.

    With fewer than ``k`` distinct points each distinct point is its own
    cluster.  Otherwise k-means runs with zero
    tolerance, so it stops only at a fixed point (or ``max_iter``) where each
    centre is the mean of its points.

    The totals, one row per store, are checkpointed: the fit and the result
    read them instead of joining the order tables again.
    """
    points = totals.where(F.col("total_qty").isNotNull() & F.col("total_amount").isNotNull())
    points = points.select("location", "total_qty", "total_amount").checkpoint()
    distinct = points.select("total_qty", "total_amount").distinct().count()
    if distinct < k:
        order = Window.orderBy("total_amount", "total_qty")
        labels = (points.select("total_qty", "total_amount").distinct()
                  .withColumn("cluster", (F.row_number().over(order) - 1).cast("int")))
        return points.join(labels, ["total_qty", "total_amount"]).select(
            "location", "total_qty", "total_amount", "cluster")
    features = VectorAssembler(inputCols=["total_qty", "total_amount"], outputCol="features").transform(
        points.withColumn("total_qty", F.col("total_qty").cast("double"))
        .withColumn("total_amount", F.col("total_amount").cast("double")))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, tol=0.0, featuresCol="features",
                   predictionCol="raw_cluster").fit(features)
    centers = sorted(enumerate(model.clusterCenters()), key=lambda c: (c[1][1], c[1][0], c[0]))
    relabel = F.create_map(*[x for new, (old, _) in enumerate(centers) for x in (F.lit(old), F.lit(new))])
    labelled = model.transform(features).withColumn("cluster", relabel[F.col("raw_cluster")].cast("int"))
    return labelled.select("location", F.col("total_qty").cast("long"), F.col("total_amount").cast("long"),
                           "cluster")


def store_month_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Total quantity and amount per month of ``dateid`` (``yyyy-MM``) and store location."""
    parts = F.split(F.col("dateid"), "-")
    year, month = F.get(parts, 0).try_cast("int"), F.get(parts, 1).try_cast("int")
    label = F.when(year.isNotNull() & month.between(1, 12), F.format_string("%04d-%02d", year, month))
    per_order = lines.groupBy("orderid").agg(F.sum("itemqty").alias("q"), F.sum("itemamout").alias("a"))
    joined = orders.select("orderid", "orderlocation", label.alias("month")).join(per_order, "orderid", "inner")
    return joined.groupBy("month", F.col("orderlocation").alias("location")).agg(
        F.sum("q").cast("long").alias("total_qty"), F.sum("a").cast("long").alias("total_amount"))


def segment_stores_by_month(orders: DataFrame, lines: DataFrame, k: int = 3, max_iter: int = 20) -> DataFrame:
    """Store segments fitted separately for every month: (month, location, total_qty, total_amount, cluster).

    All months are clustered together by :func:`grouped_kmeans`, one job per
    Lloyd step for every month at once, with labels numbered per month by
    ascending centre amount.
    """
    totals = store_month_totals(orders, lines).where(
        F.col("total_qty").isNotNull() & F.col("total_amount").isNotNull())
    return grouped_kmeans(totals, "month", "total_qty", "total_amount", k, max_iter)


def segment_centroids(segments: DataFrame) -> DataFrame:
    """Per cluster: centre (mean of its points), size and sum of squared distances."""
    centres = segments.groupBy("cluster").agg(
        F.avg("total_qty").alias("center_qty"), F.avg("total_amount").alias("center_amount"),
        F.count(F.lit(1)).alias("size"))
    sq = ((F.col("total_qty") - F.col("center_qty")) ** 2
          + (F.col("total_amount") - F.col("center_amount")) ** 2)
    cost = segments.join(centres, "cluster").groupBy("cluster").agg(F.sum(sq).alias("cost"))
    return centres.join(cost, "cluster").select("cluster", "center_qty", "center_amount", "size", "cost")


# --- jobs over a log folder -------------------------------------------------

def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, STOCK_ORDERS), read_table(spark, folder, STOCK_ORDER_LINES)


def run_stock_table_load(spark: SparkSession, folder: str) -> DataFrame:
    orders, lines = _tables(spark, folder)
    database = f"store_{uuid.uuid4().hex[:10]}"
    orders_t, lines_t = declare_store_tables(spark, database, fresh_folder(spark, database))
    load_rows(orders, orders_t)
    load_rows(lines, lines_t)
    return table_row_counts(spark, database)


def run_store_totals(spark: SparkSession, folder: str) -> DataFrame:
    return store_totals(*_tables(spark, folder))


def run_orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_order_lines(*_tables(spark, folder))


def run_store_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segment_stores(store_totals(*_tables(spark, folder)))


def run_store_segments_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return segment_stores_by_month(*_tables(spark, folder))


def run_store_segment_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return segment_centroids(segment_stores(store_totals(*_tables(spark, folder))))


# --- reference SQL (DuckDB) over the raw tables -------------------------------

STOCK_TABLE_LOAD_SQL = """
SELECT 'orders' AS table_name, count(*) AS row_count FROM stock_orders
UNION ALL SELECT 'order_lines', count(*) FROM stock_order_lines
"""

STORE_TOTALS_SQL = """
SELECT o.orderlocation AS location, CAST(sum(l.itemqty) AS BIGINT) AS total_qty,
       CAST(sum(l.itemamout) AS BIGINT) AS total_amount
FROM stock_orders o JOIN stock_order_lines l ON o.orderid = l.orderid GROUP BY o.orderlocation
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT orderid, count(*) AS lines, CAST(sum(itemqty) AS BIGINT) AS total_qty,
       CAST(sum(itemamout) AS BIGINT) AS total_amount
FROM stock_order_lines WHERE orderid NOT IN (SELECT orderid FROM stock_orders) GROUP BY orderid
"""
