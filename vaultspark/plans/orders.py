"""Jobs on orders over time: lifecycles, daily status counts, repeat customers and joint purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultspark.operators import orders as ops
from vaultspark.sources import feeds


def fact_order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each order first reached each status, and the hours until it closed."""
    return ops.order_lifecycle(feeds.orders(spark, data_dir))


def fact_order_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in each status at the end of every day."""
    return ops.order_status_daily(feeds.orders(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers, by month of first order, who order again in each later month."""
    return ops.cohort_retention(feeds.orders(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought in the same order, how often, and how much more often than by chance."""
    return ops.bought_together(feeds.order_items(spark, data_dir))


# DuckDB statements of what the jobs above return, used by the tests.
FACT_ORDER_LIFECYCLE_SQL = """
WITH o AS (SELECT order_id, extract_ts, upper(trim(status)) AS s FROM order_feed WHERE order_id IS NOT NULL),
t AS (SELECT order_id, min(extract_ts) AS first_seen,
             min(extract_ts) FILTER (WHERE s = 'PENDING') AS pending_at,
             min(extract_ts) FILTER (WHERE s = 'PROCESSING') AS processing_at,
             min(extract_ts) FILTER (WHERE s = 'COMPLETED') AS completed_at,
             min(extract_ts) FILTER (WHERE s = 'CANCELLED') AS cancelled_at FROM o GROUP BY order_id)
SELECT *, (epoch_us(least(completed_at, cancelled_at)) - epoch_us(first_seen)) / 3600000000.0 AS hours_to_close FROM t"""

FACT_ORDER_STATUS_DAILY_SQL = """
WITH o AS (SELECT DISTINCT order_id, extract_ts, upper(trim(status)) AS status FROM order_feed WHERE order_id IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(min(CAST(extract_ts AS DATE)), max(CAST(extract_ts AS DATE)), INTERVAL 1 DAY)) AS DATE)
             AS snapshot_date FROM o),
t AS (SELECT order_id, extract_ts, lead(extract_ts) OVER (PARTITION BY order_id ORDER BY extract_ts) AS next_ts
      FROM (SELECT DISTINCT order_id, extract_ts FROM o))
SELECT d.snapshot_date, o.status, count(DISTINCT o.order_id) AS orders
FROM d JOIN t ON CAST(t.extract_ts AS DATE) <= d.snapshot_date
     AND (t.next_ts IS NULL OR CAST(t.next_ts AS DATE) > d.snapshot_date)
JOIN o ON o.order_id = t.order_id AND o.extract_ts = t.extract_ts
GROUP BY 1, 2"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM (
             SELECT *, rank() OVER (PARTITION BY order_id ORDER BY extract_ts DESC) AS r
             FROM order_feed WHERE order_id IS NOT NULL) WHERE r = 1 AND customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, date_trunc('month', min(order_date)) AS cohort_month FROM o GROUP BY customer_id),
n AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT CAST(cohort_month AS DATE), CAST(date_diff('month', cohort_month, date_trunc('month', order_date)) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS customers, cohort_size, count(DISTINCT customer_id) / cohort_size AS retention
FROM o JOIN c USING (customer_id) JOIN n USING (cohort_month) GROUP BY 1, 2, cohort_size"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH p AS (SELECT DISTINCT order_id, product_id FROM order_item_feed WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM p GROUP BY product_id),
t AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
      FROM p a JOIN p b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM p) / (a.n * b.n) AS lift
FROM t JOIN n a ON product_a = a.product_id JOIN n b ON product_b = b.product_id"""
