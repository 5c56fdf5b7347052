"""Jobs that watch the feeds over time: load quality, drifting values and price changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark import retail
from vaultspark.operators import drift, load_checks, prices
from vaultspark.plans.gold import FACT_SALES_MEASURED_SQL, fact_sales_measured
from vaultspark.session import new_run_dir
from vaultspark.sources import feeds
from vaultspark.sources.store import TableStore

# Number columns whose distribution is watched.
WATCHED = {"product_feed": ("price", "cost"), "order_feed": ("total_amount",), "order_item_feed": ("quantity", "unit_price", "total_price")}
# Keys that must exist in another feed by the time they are loaded.
PARENTS = {"orders": {"customer_id": "customers"}, "order_items": {"order_id": "orders", "product_id": "products"}}


def dq_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which prices, amounts and quantities are distributed differently from the month before.

    Summaries of all months but the last are stored first; the last month is
    then added from its own rows alone, as each new month would be.
    """
    store = TableStore(spark, new_run_dir(spark, "drift"))
    tables = {name: feeds.read_table(spark, data_dir, name) for name in WATCHED}
    newest = reduce(DataFrame.union, (t.agg(F.max("extract_ts").alias("t")) for t in tables.values())).agg(
        F.date_trunc("month", F.max("t"))).first()[0]
    for part in (F.col("extract_ts") < F.lit(newest), F.col("extract_ts") >= F.lit(newest)):
        drift.add_summaries(store, reduce(DataFrame.union, (
            drift.value_summaries(name, rows.where(part), WATCHED[name]) for name, rows in tables.items())))
    return drift.value_drift(store.read(drift.SUMMARIES))


def dq_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL keys, repeated keys and unknown parents per load, with an alert where a load is clearly worse than usual."""
    tables = feeds.all_feeds(spark, data_dir)
    return load_checks.with_alerts(reduce(DataFrame.union, (
        load_checks.load_failures(s.table, tables[s.table], s.keys, {
            key: load_checks.first_seen(tables[parent], key) for key, parent in PARENTS.get(s.table, {}).items()})
        for s in retail.SOURCES)))


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each product sold in the 30 days before and after every change of its price."""
    return prices.sales_around(prices.price_changes(feeds.products(spark, data_dir)), fact_sales_measured(spark, data_dir))


# DuckDB statements of what the jobs above return, used by the tests.
def _load_sql(entity: str, feed: str, keys: tuple[str, ...], unknown: str | None) -> str:
    checks = {"null_keys": " OR ".join(f"{k} IS NULL" for k in keys), "repeated_keys": "copies > 1"}
    if unknown:
        checks["unknown_parents"] = unknown
    rows = f"(SELECT *, CAST(extract_ts AS DATE) AS d, count(*) OVER (PARTITION BY CAST(extract_ts AS DATE), {', '.join(keys)}) AS copies FROM {feed})"
    return " UNION ALL ".join(
        f"SELECT '{entity}' AS entity, d AS load_date, '{name}' AS check_name, count(*) AS n, count(*) FILTER (WHERE {bad}) AS f FROM {rows} r GROUP BY d"
        for name, bad in checks.items())


def _unknown(key: str, parent: str) -> str:
    return f"({key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = r.{key} AND CAST(p.extract_ts AS DATE) <= r.d))"


DQ_LOAD_MONITOR_SQL = f"""
WITH t AS ({_load_sql("customers", "customer_feed", ("customer_id", "email"), None)}
 UNION ALL {_load_sql("products", "product_feed", ("product_id", "price"), None)}
 UNION ALL {_load_sql("orders", "order_feed", ("order_id", "customer_id"), _unknown("customer_id", "customer_feed"))}
 UNION ALL {_load_sql("order_items", "order_item_feed", ("order_item_id", "order_id", "product_id"),
                      _unknown("order_id", "order_feed") + " OR " + _unknown("product_id", "product_feed"))}),
u AS (SELECT *, sum(n) OVER w AS pn, sum(f) OVER w AS pf FROM t
      WINDOW w AS (PARTITION BY entity, check_name ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT entity, load_date, check_name, n, f, f / n, CAST(pf AS DOUBLE) / pn, coalesce(f * pn > 2 * pf * n, false) FROM u"""

PRICE_CHANGE_EFFECT_SQL = f"""
WITH sales AS ({FACT_SALES_MEASURED_SQL}),
p AS (SELECT product_id, extract_ts, max(price) AS price FROM product_feed WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2),
c AS (SELECT product_id, extract_ts AS changed_at, lag(price) OVER (PARTITION BY product_id ORDER BY extract_ts) AS old_price, price AS new_price FROM p),
s AS (SELECT c.*, date_key - CAST(changed_at AS DATE) AS days, quantity, line_total
      FROM c LEFT JOIN sales ON sales.product_id = c.product_id AND date_key - CAST(changed_at AS DATE) BETWEEN -30 AND 29
      WHERE old_price != new_price)
SELECT product_id, changed_at, old_price, new_price,
       coalesce(sum(quantity) FILTER (WHERE days < 0), 0), coalesce(sum(quantity) FILTER (WHERE days >= 0), 0),
       coalesce(sum(line_total) FILTER (WHERE days < 0), 0), coalesce(sum(line_total) FILTER (WHERE days >= 0), 0)
FROM s GROUP BY ALL"""
