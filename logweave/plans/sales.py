"""Store sales reports: each day's best orders and items, and items bought together."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.tables import STOCK_ORDER_LINES, STOCK_ORDERS, read_table

FORECAST_DAY = date(2026, 3, 30)
FORECAST_FROM_DAYS = 28
DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def order_day(dateid: Column) -> Column:
    """The date written as ``yyyy-M-d``, NULL unless it is a real one."""
    year, month, day = (F.regexp_extract(dateid, DATE, i) for i in (1, 2, 3))
    return F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")).try_cast("date")


def daily_sales_report(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per day: orders, amount, top_order, top_order_amount, top_item and top_item_amount.

    Repeated rows count once, in both tables, and lines without an order don't
    count.  Orders without a real date share the row whose day is NULL.  Ties
    go to the smaller id; orders and items without any amount are never top.

    Lines are summed per order and item before they meet their order.  One
    aggregate then gives the sums per order and per item of each day, and
    the last one picks the top of both.
    """
    sold = lines.distinct().groupBy("orderid", "itemid").agg(F.sum("itemamout").alias("amount"))
    dated = orders.distinct().select("orderid", order_day(F.col("dateid")).alias("day")).join(sold, "orderid", "left")
    sums = dated.groupingSets([["day", "orderid"], ["day", "itemid"]], "day", "orderid", "itemid").agg(
        F.grouping("itemid").alias("is_order"), F.sum("amount").alias("amount"))

    def top(is_order: int, name: str) -> Column:
        """The highest amount, negated so that the smallest struct also has the smallest id."""
        return F.min(F.when((F.col("is_order") == is_order) & F.col("amount").isNotNull(),
                            F.struct((-F.col("amount")).alias("less"), F.col(name).alias("id"))))

    days = sums.groupBy("day").agg(
        F.count_if(F.col("is_order") == 1).alias("orders"), F.sum(F.when(F.col("is_order") == 1, F.col("amount"))).alias("amount"),
        top(1, "orderid").alias("o"), top(0, "itemid").alias("i"))
    return days.select("day", "orders", "amount", F.col("o.id").alias("top_order"), (-F.col("o.less")).alias("top_order_amount"),
                       F.col("i.id").alias("top_item"), (-F.col("i.less")).alias("top_item_amount"))


def items_bought_together(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of items that at least ``min_orders`` orders hold: (item, other_item, orders, confidence, lift).

    Items in fewer orders can't be part of such a pair and are left out before
    pairs are formed.  A pair in ``min_orders`` orders is also in an order
    other than the ``min_orders - 1`` largest, so those never form pairs: they
    are only looked up for the pairs that the other orders hold.  One huge
    order therefore costs no more than its rows.
    """
    held = lines.select("orderid", F.col("itemid").alias("item")).distinct()
    frequent = held.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    baskets = held.join(frequent, "item")
    largest = (baskets.groupBy("orderid").agg(F.count(F.lit(1)).alias("items"))
               .orderBy(F.desc("items"), "orderid").limit(max(min_orders - 1, 0)).select("orderid"))

    small = baskets.join(largest, "orderid", "left_anti")
    a = small.select("orderid", F.col("item").alias("a"), F.col("n").alias("n_a"))
    b = small.select("orderid", F.col("item").alias("b"), F.col("n").alias("n_b"))
    pairs = a.join(b, "orderid").where("a < b").groupBy("a", "b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("orders"))

    large = baskets.join(largest, "orderid", "left_semi")
    with_a = pairs.drop("orders").join(large.select("orderid", F.col("item").alias("a")), "a")
    with_both = with_a.join(large.select("orderid", F.col("item").alias("b")), ["orderid", "b"]).groupBy("a", "b", "n_a", "n_b").agg(
        F.count(F.lit(1)).alias("orders"))
    total = held.agg(F.count_distinct("orderid")).scalar()
    counted = pairs.unionByName(with_both).groupBy("a", "b", "n_a", "n_b").agg(F.sum("orders").alias("orders")).where(F.col("orders") >= min_orders)

    def row(item: str, other: str) -> Column:
        confidence = F.col("orders") / F.col(f"n_{item}")
        return F.struct(F.col(item).alias("item"), F.col(other).alias("other_item"), "orders", confidence.alias("confidence"),
                        (F.col("orders") * F.col("total") / (F.col("n_a") * F.col("n_b"))).alias("lift"))

    return counted.withColumn("total", total).select(F.inline(F.array(row("a", "b"), row("b", "a"))))


def item_demand_forecast(orders: DataFrame, lines: DataFrame, day: date = FORECAST_DAY, decay: float = 0.95) -> DataFrame:
    """Expected sales of each item on ``day`` and the six days after it: (item, day, expected_qty).

    Only the 28 days before ``day`` count, and a day n days earlier weighs
    ``decay`` ** n.  A weekday's factor is its weighted mean quantity over all
    items; an item's level is its share of all weighted quantities.  Their
    product is the forecast, so a day's forecasts add up to its factor.

    Sales are summed per item and weekday first: seven numbers for each item.
    """
    ago = F.date_diff(F.lit(day), "day")
    bought = orders.distinct().select("orderid", order_day(F.col("dateid")).alias("day")).where(ago.between(1, FORECAST_FROM_DAYS))
    sold = lines.distinct().where("itemqty >= 1").groupBy("orderid", "itemid").agg(F.sum("itemqty").alias("qty"))
    weighted = sold.join(bought, "orderid").groupBy(F.col("itemid").alias("item"), (ago % 7).alias("weekday")).agg(
        F.sum(F.pow(F.lit(decay), ago) * F.col("qty")).alias("qty"))
    means = F.create_map(*(F.lit(x) for w in range(7) for x in (w, sum(decay ** n for n in range(1, FORECAST_FROM_DAYS + 1) if n % 7 == w))))
    factors = weighted.groupBy("weekday").agg((F.sum("qty") / F.first(means[F.col("weekday")])).alias("factor"))
    total = weighted.agg(F.sum("qty")).scalar()
    levels = weighted.groupBy("item").agg(F.sum("qty").alias("qty")).withColumn("level", F.col("qty") / total)
    ahead = levels.select("item", "level", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("ahead"))
    return ahead.withColumn("weekday", (7 - F.col("ahead")) % 7).join(factors, "weekday", "left").select(
        "item", F.date_add(F.lit(day), F.col("ahead")).alias("day"), (F.col("level") * F.coalesce("factor", F.lit(0.0))).alias("expected_qty"))


# --- jobs over a log folder -------------------------------------------------

def run_daily_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    return daily_sales_report(read_table(spark, folder, STOCK_ORDERS), read_table(spark, folder, STOCK_ORDER_LINES))


def run_items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return items_bought_together(read_table(spark, folder, STOCK_ORDER_LINES))


def run_item_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return item_demand_forecast(read_table(spark, folder, STOCK_ORDERS), read_table(spark, folder, STOCK_ORDER_LINES))


# --- reference SQL (DuckDB) over the raw tables -------------------------------

DAILY_SALES_REPORT_SQL = """
WITH o AS (SELECT DISTINCT * FROM stock_orders),
d AS (SELECT orderid, CASE WHEN regexp_full_match(dateid, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(dateid AS DATE) END AS day FROM o),
l AS (SELECT d.day, l.* FROM (SELECT DISTINCT * FROM stock_order_lines) l JOIN d ON d.orderid = l.orderid),
per_order AS (SELECT day, orderid, sum(itemamout) AS amount FROM l GROUP BY ALL),
per_item AS (SELECT day, itemid, sum(itemamout) AS amount FROM l GROUP BY ALL),
top_order AS (SELECT * FROM per_order WHERE amount IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY day ORDER BY amount DESC, orderid) = 1),
top_item AS (SELECT * FROM per_item WHERE amount IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY day ORDER BY amount DESC, itemid) = 1)
SELECT n.day, n.orders, CAST(a.amount AS BIGINT) AS amount, t.orderid AS top_order, CAST(t.amount AS BIGINT) AS top_order_amount,
       i.itemid AS top_item, CAST(i.amount AS BIGINT) AS top_item_amount
FROM (SELECT day, count(*) AS orders FROM d GROUP BY day) n
LEFT JOIN (SELECT day, sum(amount) AS amount FROM per_order GROUP BY day) a ON a.day IS NOT DISTINCT FROM n.day
LEFT JOIN top_order t ON t.day IS NOT DISTINCT FROM n.day
LEFT JOIN top_item i ON i.day IS NOT DISTINCT FROM n.day
"""

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT orderid, itemid FROM stock_order_lines),
n AS (SELECT itemid, count(*) AS n FROM h GROUP BY itemid),
p AS (SELECT a.itemid AS item, b.itemid AS other_item, count(*) AS orders
      FROM h a JOIN h b ON a.orderid = b.orderid AND a.itemid <> b.itemid GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT item, other_item, orders, orders / a.n AS confidence,
       orders / a.n / (b.n / (SELECT count(DISTINCT orderid) FROM h)) AS lift
FROM p JOIN n a ON a.itemid = item JOIN n b ON b.itemid = other_item
"""

ITEM_DEMAND_FORECAST_SQL = """
WITH o AS (SELECT orderid, CASE WHEN regexp_full_match(dateid, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(dateid AS DATE) END AS day
           FROM (SELECT DISTINCT * FROM stock_orders)),
s AS (SELECT itemid AS item, day, itemqty AS qty FROM (SELECT DISTINCT * FROM stock_order_lines) JOIN o USING (orderid)
      WHERE itemqty >= 1 AND day BETWEEN DATE '2026-03-02' AND DATE '2026-03-29'),
d AS (SELECT CAST(range AS DATE) AS day, pow(0.95, DATE '2026-03-30' - CAST(range AS DATE)) AS w
      FROM range(TIMESTAMP '2026-03-02', TIMESTAMP '2026-03-30', INTERVAL 1 DAY)),
q AS (SELECT d.day, w, coalesce(sum(qty), 0) AS qty FROM d LEFT JOIN s ON s.day = d.day GROUP BY ALL),
f AS (SELECT dayofweek(day) AS weekday, sum(w * qty) / sum(w) AS factor FROM q GROUP BY ALL),
base AS (SELECT sum(w * factor) AS x FROM d JOIN f ON weekday = dayofweek(day)),
levels AS (SELECT item, sum(w * qty) / (SELECT x FROM base) AS level FROM s JOIN d USING (day) GROUP BY item)
SELECT item, CAST(t.range AS DATE) AS day, level * factor AS expected_qty
FROM levels, range(TIMESTAMP '2026-03-30', TIMESTAMP '2026-04-06', INTERVAL 1 DAY) t JOIN f ON weekday = dayofweek(t.range)
"""
