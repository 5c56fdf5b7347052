"""Star-schema jobs: dimensions, facts, the star build and the end-to-end warehouse run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark import retail
from vaultspark.model import LoadContext
from vaultspark.operators import analytics as ops
from vaultspark.operators import history, marts, vault
from vaultspark.operators.latest import current_lines, latest_rows
from vaultspark.plans.analytics import sales_fact_measured
from vaultspark.plans.silver import SAT_END_DATING_SQL, customer_versions_end_dated
from vaultspark.plans.warehouse import Warehouse
from vaultspark.sources import feeds


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of every observed order date."""
    return marts.dim_date(feeds.orders(spark, data_dir))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order row at its order's latest extract time, ties included."""
    return latest_rows(feeds.orders(spark, data_dir), "order_id")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension from each customer's latest attributes."""
    return marts.dim_customer(feeds.customers(spark, data_dir), LoadContext.new())


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension from each product's latest attributes, with profit margin."""
    return marts.dim_product(feeds.products(spark, data_dir), LoadContext.new())


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder sales fact: one row per order-product link row."""
    return marts.fact_sales(marts.link_pairs(feeds.order_items(spark, data_dir)), LoadContext.new())


def order_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows per order with the placeholder estimates."""
    return marts.order_item_rollup(marts.link_pairs(feeds.order_items(spark, data_dir)))


def fact_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest order attributes joined to the placeholder item rollup."""
    rollup = marts.order_item_rollup(marts.link_pairs(feeds.order_items(spark, data_dir)))
    return marts.fact_order_summary(marts.latest_orders(feeds.orders(spark, data_dir)), rollup, LoadContext.new())


def fact_sales_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact with real measures plus customer and date keys."""
    return sales_fact_measured(spark, data_dir)


def fact_order_summary_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order summary fact with real counts, quantities and amounts."""
    lines = current_lines(feeds.order_items(spark, data_dir))
    return marts.fact_order_summary_measured(lines, marts.latest_orders(feeds.orders(spark, data_dir)))


def dim_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 customer dimension: one row per attribute version with its interval."""
    return marts.dim_customer_scd2(customer_versions_end_dated(spark, data_dir))


def dim_product_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 product dimension: one row per attribute version with its validity interval."""
    versions = history.sat_versions(feeds.products(spark, data_dir), "product_id", retail.PRODUCT_ATTRIBUTES)
    return marts.dim_product_scd2(history.end_dated(versions, key="product_id"))


def fact_sales_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured sales lines with the customer attributes valid when the order was first extracted."""
    orders = feeds.orders(spark, data_dir)
    first_seen = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("extract_ts").alias("order_time"))
    lines = sales_fact_measured(spark, data_dir).join(first_seen, "order_id", "left")
    newest = orders.agg(F.max("extract_ts")).first()[0]
    joined = marts.point_in_time(lines, customer_versions_end_dated(spark, data_dir), until=newest)
    return joined.select("order_id", "product_id", "customer_id", "line_total", "state", "zip_code", "email")


def _counts_frame(spark: SparkSession, counts: dict[str, int], kinds: dict[str, str]) -> DataFrame:
    rows = [(name, kinds[name], counts[name]) for name in kinds]
    return spark.createDataFrame(rows, "table_name string, table_kind string, row_count bigint")


STAR_KINDS = {name: "dimension" for name in retail.DIMENSIONS} | {name: "fact" for name in retail.FACTS}


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze and vault, write the star schema from the vault, report rows per table."""
    wh = Warehouse.fresh(spark, "star-build")
    wh.ingest(data_dir)
    wh.build_vault()
    return _counts_frame(spark, wh.build_star(), STAR_KINDS)


def warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feeds -> bronze -> vault -> star, every table written, then the flagship answer."""
    wh = Warehouse.fresh(spark, "end-to-end")
    failed = [t for t, status, _ in wh.ingest(data_dir) if status != "success"]
    if failed:
        raise RuntimeError(f"bronze ingestion failed for {failed}")
    wh.build_vault()
    wh.build_star()
    return ops.sales_by_category(wh.gold.read("fact_sales"), wh.gold.read("dim_product"))


LATEST_ORDERS_SQL = """
SELECT DISTINCT order_id, customer_id, order_date, total_amount, status, created_date, source_file, extract_ts,
       landed_ts FROM (
  SELECT *, rank() OVER (PARTITION BY order_id ORDER BY extract_ts DESC) AS r
  FROM order_feed WHERE order_id IS NOT NULL AND extract_ts IS NOT NULL) WHERE r = 1"""

DIM_DATE_SQL = """
SELECT order_date, order_date AS date_key, CAST(day(order_date) AS INTEGER) AS day,
       CAST(month(order_date) AS INTEGER) AS month, CAST(year(order_date) AS INTEGER) AS year,
       CAST(quarter(order_date) AS INTEGER) AS quarter, CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_of_week,
       dayname(order_date) AS day_name, monthname(order_date) AS month_name,
       coalesce(dayofweek(order_date) IN (0, 6), false) AS is_weekend,
       CAST(weekofyear(order_date) AS INTEGER) AS week_of_year
FROM (SELECT DISTINCT order_date FROM order_feed)"""

LATEST_PER_KEY_SQL = """
SELECT order_id, customer_id, order_date, total_amount, status, created_date, source_file, extract_ts, landed_ts
FROM (SELECT *, rank() OVER (PARTITION BY order_id ORDER BY extract_ts DESC) AS r
      FROM order_feed WHERE order_id IS NOT NULL AND extract_ts IS NOT NULL) WHERE r = 1"""

ORDER_ITEM_ROLLUP_SQL = """
SELECT order_id, count(product_id) AS number_of_items, CAST(1 AS INTEGER) AS total_quantity,
       CAST(50.0 * count(product_id) AS DOUBLE) AS total_order_amount, CAST(50.0 AS DOUBLE) AS avg_item_price
FROM (SELECT DISTINCT order_id, product_id FROM order_item_feed) GROUP BY order_id"""

FACT_SALES_MEASURED_SQL = """
WITH cur AS (
  SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price, total_price, created_date,
         source_file, extract_ts, landed_ts FROM (
    SELECT *, rank() OVER (PARTITION BY order_item_id ORDER BY extract_ts DESC) AS r
    FROM order_item_feed WHERE order_item_id IS NOT NULL AND extract_ts IS NOT NULL) WHERE r = 1),
lm AS (SELECT order_id, product_id, CAST(sum(quantity) AS BIGINT) AS quantity, max(unit_price) AS unit_price,
              CAST(sum(total_price) AS DECIMAL(38,2)) AS total_price FROM cur GROUP BY order_id, product_id),
lo AS (""" + LATEST_ORDERS_SQL + """)
SELECT lm.order_id, lm.product_id, k.customer_id, k.order_date AS date_key, lm.quantity, lm.unit_price,
       lm.total_price, lm.total_price AS line_total
FROM lm LEFT JOIN (SELECT DISTINCT order_id, customer_id, order_date FROM lo) k ON lm.order_id = k.order_id"""

FACT_ORDER_SUMMARY_MEASURED_SQL = """
WITH cur AS (
  SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price, total_price, created_date,
         source_file, extract_ts, landed_ts FROM (
    SELECT *, rank() OVER (PARTITION BY order_item_id ORDER BY extract_ts DESC) AS r
    FROM order_item_feed WHERE order_item_id IS NOT NULL AND extract_ts IS NOT NULL) WHERE r = 1),
po AS (SELECT order_id, count(DISTINCT product_id) AS number_of_items, CAST(sum(quantity) AS BIGINT) AS total_quantity,
              CAST(sum(total_price) AS DECIMAL(38,2)) AS total_order_amount, avg(unit_price) AS avg_item_price
       FROM cur WHERE order_id IS NOT NULL GROUP BY order_id),
lo AS (""" + LATEST_ORDERS_SQL + """)
SELECT lo.order_id, lo.customer_id, lo.order_date AS date_key, lo.total_amount, po.total_quantity,
       po.total_order_amount, po.number_of_items, po.avg_item_price, lo.status
FROM lo JOIN po ON lo.order_id = po.order_id"""

DIM_PRODUCT_SCD2_SQL = """
WITH obs AS (SELECT DISTINCT product_id, extract_ts, product_name, category, price, cost, created_date, updated_date
             FROM product_feed WHERE product_id IS NOT NULL),
per_ts AS (SELECT product_id, extract_ts, count(*) AS n,
                  min(md5(CAST(row(product_name, category, price, cost, created_date, updated_date) AS VARCHAR))) AS h
           FROM obs GROUP BY product_id, extract_ts),
prev AS (SELECT product_id, extract_ts, lag(n) OVER (PARTITION BY product_id ORDER BY extract_ts) AS pn,
                lag(h) OVER (PARTITION BY product_id ORDER BY extract_ts) AS ph FROM per_ts),
v AS (SELECT o.* FROM obs o JOIN prev p USING (product_id, extract_ts)
      WHERE NOT coalesce(p.pn = 1 AND p.ph = md5(CAST(row(o.product_name, o.category, o.price, o.cost, o.created_date,
                                                          o.updated_date) AS VARCHAR)), false)),
t AS (SELECT DISTINCT product_id, extract_ts FROM v),
nx AS (SELECT product_id, extract_ts, lead(extract_ts) OVER (PARTITION BY product_id ORDER BY extract_ts) AS end_date FROM t)
SELECT v.product_id, v.product_name, v.category, v.price, v.cost, v.price - v.cost AS profit_margin,
       v.extract_ts AS effective_date, nx.end_date, nx.end_date IS NULL AS is_current
FROM v JOIN nx USING (product_id, extract_ts)"""

DIM_CUSTOMER_SCD2_SQL = f"""
SELECT customer_id, first_name, last_name, email, phone, address, city, state, zip_code,
       first_name || ' ' || last_name AS full_name, effective_date, end_date, is_current
FROM ({SAT_END_DATING_SQL})"""
