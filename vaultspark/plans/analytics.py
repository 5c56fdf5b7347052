"""Business analytics jobs: customer ordering, sales by category, totals, vault traversals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark import retail
from vaultspark.model import LoadContext
from vaultspark.operators import analytics as ops
from vaultspark.functions.hashing import hash_key
from vaultspark.operators import marts, vault
from vaultspark.operators.latest import current_lines, latest_distinct
from vaultspark.sources import feeds


def _per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = feeds.orders(spark, data_dir).select("customer_id", "order_id").distinct()
    return ops.orders_per_customer(pairs)


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer from the customer-order link, largest first."""
    return _per_customer(spark, data_dir)


def top_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten customers with the most orders, with their position."""
    return ops.top_customers(_per_customer(spark, data_dir), n)


def customer_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers ordered, and their mean order count."""
    return ops.customer_order_stats(_per_customer(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: sales per product category over the placeholder sales fact."""
    pairs = marts.link_pairs(feeds.order_items(spark, data_dir))
    fact = marts.fact_sales(pairs, LoadContext.new())
    return ops.sales_by_category(fact, marts.product_categories(feeds.products(spark, data_dir)))


def measured_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order lines (latest state of each line id)."""
    return current_lines(feeds.order_items(spark, data_dir))


def sales_fact_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured sales fact rows: link measures with customer and date keys."""
    measures = vault.link_measures(measured_lines(spark, data_dir))
    return marts.fact_sales_measured(measures, marts.latest_orders(feeds.orders(spark, data_dir)))


def sales_by_category_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, quantity and mean unit price per category from real order-line measures."""
    measures = vault.link_measures(measured_lines(spark, data_dir))
    fact = measures.withColumn("line_total", F.col("total_price"))
    result = ops.sales_by_category(fact, marts.product_categories(feeds.products(spark, data_dir)), round_avg=4)
    return result.select("category", F.col("total_sales").cast("decimal(38,2)").alias("total_sales"),
                         "total_quantity", "avg_price")


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue and quantity over the placeholder sales fact."""
    pairs = marts.link_pairs(feeds.order_items(spark, data_dir))
    return ops.sales_totals(marts.fact_sales(pairs, LoadContext.new()))


def sales_totals_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue and quantity over current order lines."""
    totals = ops.sales_totals(measured_lines(spark, data_dir), revenue="total_price")
    return totals.select(F.col("total_revenue").cast("decimal(38,2)").alias("total_revenue"), "total_quantity")


def vault_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer to order through hub_customer, link_customer_order and hub_order."""
    customers = feeds.customers(spark, data_dir)
    orders = feeds.orders(spark, data_dir)
    hub_c = vault.hub(customers, "customer_id", "customer_key")
    hub_o = vault.hub(orders, "order_id", "order_key")
    link = vault.link(orders, ("customer_id", "order_id"), retail.LINK_DELIMITER, with_hub_hashes=True)
    return ops.vault_customer_orders(hub_c, link, hub_o, marts.latest_orders(orders))


def vault_product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product to order through the hubs and the measured order-product link."""
    products = feeds.products(spark, data_dir)
    orders = feeds.orders(spark, data_dir)
    measures = vault.link_measures(measured_lines(spark, data_dir))
    link = measures.select("order_id", "product_id", "quantity",
                           *[hash_key(k).alias(vault.hub_hash_column(k)) for k in ("order_id", "product_id")])
    hub_p = vault.hub(products, "product_id", "product_key")
    hub_o = vault.hub(orders, "order_id", "order_key")
    names = latest_distinct(products, "product_id", ["product_id", "product_name"])
    dates = latest_distinct(orders, "order_id", ["order_id", "order_date"])
    return ops.vault_product_orders(hub_p, link, hub_o, names, dates)


def monthly_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured sales, quantity and order count per month and category."""
    fact = sales_fact_measured(spark, data_dir)
    return ops.monthly_sales_by_category(fact, marts.product_categories(feeds.products(spark, data_dir)))


def weekend_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured revenue split between weekend and weekday order dates."""
    return ops.weekend_sales_share(sales_fact_measured(spark, data_dir))


def product_margin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost of goods and margin per product at its latest cost."""
    return ops.product_margin_report(measured_lines(spark, data_dir), marts.dim_product(feeds.products(spark, data_dir)))


def customer_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ranked by measured revenue."""
    return ops.customer_revenue_ranking(sales_fact_measured(spark, data_dir))


# DuckDB statements of what the jobs above return, used by the tests.
PRODUCT_CATEGORIES_CTE = """
prod_latest AS (
  SELECT DISTINCT product_id, category FROM (
    SELECT *, rank() OVER (PARTITION BY product_id ORDER BY extract_ts DESC) AS r
    FROM product_feed WHERE product_id IS NOT NULL AND extract_ts IS NOT NULL) WHERE r = 1)"""

CURRENT_LINES_CTE = """
cur AS (
  SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price, total_price, created_date,
         source_file, extract_ts, landed_ts FROM (
    SELECT *, rank() OVER (PARTITION BY order_item_id ORDER BY extract_ts DESC) AS r
    FROM order_item_feed WHERE order_item_id IS NOT NULL AND extract_ts IS NOT NULL) WHERE r = 1),
lm AS (
  SELECT order_id, product_id, sum(quantity) AS quantity, max(unit_price) AS unit_price,
         sum(total_price) AS total_price FROM cur GROUP BY order_id, product_id)"""

LATEST_ORDERS_CTE = """
lo AS (
  SELECT DISTINCT order_id, customer_id, order_date, total_amount, status, created_date, source_file,
         extract_ts, landed_ts FROM (
    SELECT *, rank() OVER (PARTITION BY order_id ORDER BY extract_ts DESC) AS r
    FROM order_feed WHERE order_id IS NOT NULL AND extract_ts IS NOT NULL) WHERE r = 1)"""

FACT_SALES_MEASURED_CTE = CURRENT_LINES_CTE + "," + LATEST_ORDERS_CTE + """,
fsm AS (
  SELECT lm.order_id, lm.product_id, k.customer_id, k.order_date AS date_key, lm.quantity, lm.unit_price,
         lm.total_price, lm.total_price AS line_total
  FROM lm LEFT JOIN (SELECT DISTINCT order_id, customer_id, order_date FROM lo) k ON lm.order_id = k.order_id)"""

ORDERS_PER_CUSTOMER_SQL = """
SELECT customer_id, count(order_id) AS order_count
FROM (SELECT DISTINCT customer_id, order_id FROM order_feed)
WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY order_count DESC, customer_id"""

TOP_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY order_count DESC, customer_id) AS INTEGER) AS rank, customer_id, order_count
FROM (""" + ORDERS_PER_CUSTOMER_SQL + """) ORDER BY rank LIMIT 10"""

CUSTOMER_ORDER_STATS_SQL = """
SELECT count(*) AS customers_with_orders, avg(order_count) AS avg_orders FROM (""" + ORDERS_PER_CUSTOMER_SQL + ")"

SALES_BY_CATEGORY_SQL = "WITH " + PRODUCT_CATEGORIES_CTE + """,
pairs AS (SELECT DISTINCT order_id, product_id FROM order_item_feed)
SELECT p.category, 10.0 * count(*) AS total_sales, count(*) AS total_quantity, CAST(10.0 AS DOUBLE) AS avg_price
FROM pairs JOIN prod_latest p ON pairs.product_id = p.product_id
GROUP BY p.category ORDER BY total_sales DESC, p.category"""

SALES_BY_CATEGORY_MEASURED_SQL = "WITH " + PRODUCT_CATEGORIES_CTE + "," + CURRENT_LINES_CTE + """
SELECT p.category, CAST(sum(lm.total_price) AS DECIMAL(38,2)) AS total_sales,
       CAST(sum(lm.quantity) AS BIGINT) AS total_quantity, round(avg(lm.unit_price), 4) AS avg_price
FROM lm JOIN prod_latest p ON lm.product_id = p.product_id
GROUP BY p.category ORDER BY total_sales DESC, p.category"""

SALES_TOTALS_SQL = """
SELECT sum(CAST(10.0 AS DOUBLE)) AS total_revenue, CAST(sum(1) AS BIGINT) AS total_quantity
FROM (SELECT DISTINCT order_id, product_id FROM order_item_feed)"""

SALES_TOTALS_MEASURED_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT CAST(sum(total_price) AS DECIMAL(38,2)) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM cur"""

VAULT_CUSTOMER_ORDERS_SQL = "WITH " + LATEST_ORDERS_CTE + """
SELECT DISTINCT l.customer_id AS customer_key, l.order_id AS order_key, d.order_date
FROM (SELECT DISTINCT customer_id, order_id FROM order_feed) l
JOIN (SELECT DISTINCT customer_id FROM customer_feed WHERE customer_id IS NOT NULL) c ON l.customer_id = c.customer_id
JOIN (SELECT DISTINCT order_id, order_date FROM lo) d ON l.order_id = d.order_id"""

VAULT_PRODUCT_ORDERS_SQL = "WITH " + CURRENT_LINES_CTE + "," + LATEST_ORDERS_CTE + """,
pn AS (SELECT DISTINCT product_id, product_name FROM (
    SELECT *, rank() OVER (PARTITION BY product_id ORDER BY extract_ts DESC) AS r
    FROM product_feed WHERE product_id IS NOT NULL AND extract_ts IS NOT NULL) WHERE r = 1)
SELECT lm.product_id AS product_key, lm.order_id AS order_key, pn.product_name, d.order_date,
       CAST(lm.quantity AS BIGINT) AS quantity
FROM lm JOIN pn ON lm.product_id = pn.product_id
JOIN (SELECT DISTINCT order_id, order_date FROM lo) d ON lm.order_id = d.order_id"""

MONTHLY_SALES_BY_CATEGORY_SQL = "WITH " + PRODUCT_CATEGORIES_CTE + "," + FACT_SALES_MEASURED_CTE + """
SELECT CAST(date_trunc('month', f.date_key) AS DATE) AS month, p.category,
       CAST(sum(f.line_total) AS DECIMAL(38,2)) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT f.order_id) AS orders
FROM fsm f JOIN prod_latest p ON f.product_id = p.product_id
GROUP BY 1, 2"""

WEEKEND_SALES_SHARE_SQL = "WITH " + FACT_SALES_MEASURED_CTE + """,
g AS (SELECT CASE WHEN date_key IS NULL THEN NULL ELSE dayofweek(date_key) IN (0, 6) END AS is_weekend,
             CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue, count(*) AS lines FROM fsm GROUP BY 1)
SELECT is_weekend, revenue, CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS share, lines FROM g"""

PRODUCT_MARGIN_REPORT_SQL = "WITH " + CURRENT_LINES_CTE + """,
dp AS (SELECT DISTINCT product_id, product_name, category, price, cost FROM (
    SELECT *, rank() OVER (PARTITION BY product_id ORDER BY extract_ts DESC) AS r
    FROM product_feed WHERE product_id IS NOT NULL AND extract_ts IS NOT NULL) WHERE r = 1),
pp AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue
       FROM cur WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT pp.product_id, dp.category, pp.quantity, pp.revenue,
       CAST(pp.quantity * dp.cost AS DECIMAL(38,2)) AS cost_of_goods,
       CAST(pp.revenue - pp.quantity * dp.cost AS DECIMAL(38,2)) AS margin
FROM pp JOIN dp ON pp.product_id = dp.product_id"""

CUSTOMER_REVENUE_RANKING_SQL = "WITH " + FACT_SALES_MEASURED_CTE + """,
c AS (SELECT customer_id, CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue, count(DISTINCT order_id) AS orders
      FROM fsm WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, revenue, orders,
       CAST(dense_rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank FROM c"""
