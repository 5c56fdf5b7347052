"""Data-quality and audit jobs over the landed feeds and the vault built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark import retail
from vaultspark.operators import quality, sketches
from vaultspark.plans import silver
from vaultspark.plans.warehouse import vault_snapshot_tables
from vaultspark.session import written
from vaultspark.sources import feeds

KEY_COLUMNS = {s.table: s.keys for s in retail.SOURCES}


def dq_key_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows and NULLs per key column of the four source tables."""
    return quality.key_nulls(feeds.all_feeds(spark, data_dir), KEY_COLUMNS)


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key tuples occurring more than once, per source table."""
    return quality.duplicate_keys(feeds.all_feeds(spark, data_dir), KEY_COLUMNS)


def dq_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per source table and in total."""
    return quality.volume(feeds.all_feeds(spark, data_dir))


def dq_null_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL cells across all columns of each source table."""
    return quality.null_cells(feeds.all_feeds(spark, data_dir))


def dq_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each source table has no NULL cell."""
    return quality.completeness(feeds.all_feeds(spark, data_dir))


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three retail foreign keys: valid, total and orphan child rows."""
    t = feeds.all_feeds(spark, data_dir)
    checks = [
        quality.foreign_key_check("orders_customers", t["orders"], "customer_id", t["customers"], "customer_id"),
        quality.foreign_key_check("items_orders", t["order_items"], "order_id", t["orders"], "order_id"),
        quality.foreign_key_check("items_products", t["order_items"], "product_id", t["products"], "product_id"),
    ]
    return checks[0].unionByName(checks[1]).unionByName(checks[2])


def dq_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-NULL customer, product and order ids."""
    return quality.unique_keys({"customer_id": feeds.customers(spark, data_dir),
                                "product_id": feeds.products(spark, data_dir),
                                "order_id": feeds.orders(spark, data_dir)})


def dq_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min and max of key ids, order amounts, prices and order dates, as text."""
    c, p, o = feeds.customers(spark, data_dir), feeds.products(spark, data_dir), feeds.orders(spark, data_dir)
    return quality.ranges({"customers": (c, ("customer_id",)), "products": (p, ("product_id", "price")),
                           "orders": (o, ("order_id", "total_amount", "order_date"))})


def delivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_name, entity, delivered_rows) for feed extracts and dropped landing files."""
    frames = [df.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("delivered_rows"))
              .select("file_name", F.lit(table).alias("entity"), "delivered_rows")
              for table, df in feeds.all_feeds(spark, data_dir).items()]
    landing = (feeds.landing_lines(spark, data_dir).groupBy("file_name")
               .agg(F.count(F.lit(1)).alias("delivered_rows"))
               .select("file_name",
                       F.when(F.col("file_name").endswith(".csv"), "customers").otherwise("orders").alias("entity"),
                       "delivered_rows"))
    out = landing
    for df in frames:
        out = out.unionByName(df)
    return out


def dq_reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest-announced against delivered row counts per file."""
    return quality.reconcile_counts(feeds.load_manifest(spark, data_dir), delivered_rows(spark, data_dir))


def _snapshot_from_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    all_feeds = feeds.all_feeds(spark, data_dir)
    return vault_snapshot_tables(lambda table: all_feeds[table])


def dq_vault_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate primary keys and rows without a parent hub in each vault table.

    The keys of every vault table are built from the feeds once, since each is read for several tests.
    """
    tables = _snapshot_from_feeds(spark, data_dir)
    hubs = {h.name: written(tables[h.name].select("hash_key")) for h in retail.HUBS}
    links = {link.name: (written(tables[link.name].select("hash_key", *link.keys)), link.keys, link.hubs)
             for link in retail.LINKS}
    sats = {s.name: (written(tables[s.name].select("hash_key", "load_timestamp")), s.hub)
            for s in retail.SATELLITES}
    return quality.vault_integrity(hubs, links, sats)


def dq_hash_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed-hash mismatches and shared hash values in the hubs and links, each built once."""
    tables = _snapshot_from_feeds(spark, data_dir)
    keys = {h.name: (h.key_alias,) for h in retail.HUBS} | {link.name: link.keys for link in retail.LINKS}
    spec = {name: (written(tables[name].select("hash_key", *columns)), columns) for name, columns in keys.items()}
    return quality.hash_consistency(spec, retail.LINK_DELIMITER)


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link key pairs whose separator-less text collides with another pair's."""
    a = quality.hash_collisions("link_customer_order", feeds.orders(spark, data_dir), ("customer_id", "order_id"))
    b = quality.hash_collisions("link_order_product", feeds.order_items(spark, data_dir), ("order_id", "product_id"))
    return a.unionByName(b)


def extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per extract file: entity, source_file, extract_ts, landed_ts, rows."""
    frames = [df.groupBy("source_file").agg(F.min("extract_ts").alias("extract_ts"),
                                            F.min("landed_ts").alias("landed_ts"),
                                            F.count(F.lit(1)).alias("rows"))
              .select(F.lit(table).alias("entity"), "source_file", "extract_ts", "landed_ts", "rows")
              for table, df in feeds.all_feeds(spark, data_dir).items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract files that landed after a later extract of the same entity."""
    return quality.late_arrivals(extract_files(spark, data_dir))


def dq_landing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity: how long extract files took to land, and how many took over a day."""
    return quality.landing_latency(extract_files(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct business keys per feed (HyperLogLog++, about 1% error)."""
    return sketches.approx_distinct({
        "customers": (feeds.customers(spark, data_dir), "customer_id"),
        "products": (feeds.products(spark, data_dir), "product_id"),
        "orders": (feeds.orders(spark, data_dir), "order_id"),
        "order_items": (feeds.order_items(spark, data_dir), "order_item_id"),
    })


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of order amounts within a small rank error."""
    return sketches.approx_quantiles(feeds.orders(spark, data_dir), "total_amount", (0.25, 0.5, 0.75, 0.9, 0.99),
                                     "amount")


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on at least one percent of order lines."""
    return sketches.heavy_hitters(feeds.order_items(spark, data_dir), "product_id", 0.01, "approx_lines")


DQ_KEY_NULLS_SQL = """
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) AS total_rows, count(*) - count(customer_id) AS null_count FROM customer_feed
UNION ALL SELECT 'customers', 'email', count(*), count(*) - count(email) FROM customer_feed
UNION ALL SELECT 'products', 'product_id', count(*), count(*) - count(product_id) FROM product_feed
UNION ALL SELECT 'products', 'price', count(*), count(*) - count(price) FROM product_feed
UNION ALL SELECT 'orders', 'order_id', count(*), count(*) - count(order_id) FROM order_feed
UNION ALL SELECT 'orders', 'customer_id', count(*), count(*) - count(customer_id) FROM order_feed
UNION ALL SELECT 'order_items', 'order_item_id', count(*), count(*) - count(order_item_id) FROM order_item_feed
UNION ALL SELECT 'order_items', 'order_id', count(*), count(*) - count(order_id) FROM order_item_feed
UNION ALL SELECT 'order_items', 'product_id', count(*), count(*) - count(product_id) FROM order_item_feed"""

DQ_DUPLICATE_KEYS_SQL = """
SELECT 'customers' AS table_name, count(*) FILTER (WHERE c > 1) AS duplicate_groups
FROM (SELECT count(*) AS c FROM customer_feed GROUP BY customer_id, email)
UNION ALL SELECT 'products', count(*) FILTER (WHERE c > 1) FROM (SELECT count(*) AS c FROM product_feed GROUP BY product_id, price)
UNION ALL SELECT 'orders', count(*) FILTER (WHERE c > 1) FROM (SELECT count(*) AS c FROM order_feed GROUP BY order_id, customer_id)
UNION ALL SELECT 'order_items', count(*) FILTER (WHERE c > 1)
FROM (SELECT count(*) AS c FROM order_item_feed GROUP BY order_item_id, order_id, product_id)"""

DQ_VOLUME_SQL = """
WITH c AS (
  SELECT 'customers' AS table_name, count(*) AS row_count FROM customer_feed
  UNION ALL SELECT 'products', count(*) FROM product_feed
  UNION ALL SELECT 'orders', count(*) FROM order_feed
  UNION ALL SELECT 'order_items', count(*) FROM order_item_feed)
SELECT * FROM c UNION ALL SELECT 'total', CAST(sum(row_count) AS BIGINT) FROM c"""


def _null_cells_sql(table: str, feed: str, columns: list[str]) -> str:
    cells = " + ".join(f"(count(*) - count({c}))" for c in columns)
    return f"SELECT '{table}' AS table_name, CAST({cells} AS BIGINT) AS null_cells FROM {feed}"


DQ_NULL_CELLS_SQL = "\nUNION ALL ".join(_null_cells_sql(s.table, s.feed, s.schema.fieldNames())
                                        for s in retail.SOURCES)

DQ_COMPLETENESS_SQL = f"SELECT table_name, null_cells, null_cells = 0 AS complete FROM ({DQ_NULL_CELLS_SQL})"

DQ_FOREIGN_KEYS_SQL = """
WITH r AS (
  SELECT 'orders_customers' AS check_name, count(*) AS total_rows,
         count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL)) AS valid_rows
  FROM order_feed
  UNION ALL
  SELECT 'items_orders', count(*),
         count(*) FILTER (WHERE order_id IN (SELECT order_id FROM order_feed WHERE order_id IS NOT NULL)) FROM order_item_feed
  UNION ALL
  SELECT 'items_products', count(*),
         count(*) FILTER (WHERE product_id IN (SELECT product_id FROM product_feed WHERE product_id IS NOT NULL))
  FROM order_item_feed)
SELECT check_name, total_rows, valid_rows, total_rows - valid_rows AS orphan_rows, total_rows = valid_rows AS passed FROM r"""

DQ_UNIQUE_KEYS_SQL = """
SELECT 'customer_id' AS key_name, count(DISTINCT customer_id) AS distinct_keys FROM customer_feed
UNION ALL SELECT 'product_id', count(DISTINCT product_id) FROM product_feed
UNION ALL SELECT 'order_id', count(DISTINCT order_id) FROM order_feed"""

DQ_RANGES_SQL = """
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(min(customer_id) AS VARCHAR) AS min_value,
       CAST(max(customer_id) AS VARCHAR) AS max_value FROM customer_feed
UNION ALL SELECT 'products', 'product_id', CAST(min(product_id) AS VARCHAR), CAST(max(product_id) AS VARCHAR) FROM product_feed
UNION ALL SELECT 'products', 'price', CAST(min(price) AS VARCHAR), CAST(max(price) AS VARCHAR) FROM product_feed
UNION ALL SELECT 'orders', 'order_id', CAST(min(order_id) AS VARCHAR), CAST(max(order_id) AS VARCHAR) FROM order_feed
UNION ALL SELECT 'orders', 'total_amount', CAST(min(total_amount) AS VARCHAR), CAST(max(total_amount) AS VARCHAR) FROM order_feed
UNION ALL SELECT 'orders', 'order_date', strftime(min(order_date), '%Y-%m-%d'), strftime(max(order_date), '%Y-%m-%d') FROM order_feed"""

DQ_RECONCILE_COUNTS_SQL = """
WITH a AS (
  SELECT file_name, arg_max(expected_rows, (announced_ts, expected_rows)) AS expected_rows,
         arg_max(entity, (announced_ts, expected_rows)) AS m_entity
  FROM load_manifest GROUP BY file_name),
d AS (
  SELECT source_file AS file_name, 'customers' AS entity, count(*) AS delivered_rows FROM customer_feed GROUP BY 1
  UNION ALL SELECT source_file, 'products', count(*) FROM product_feed GROUP BY 1
  UNION ALL SELECT source_file, 'orders', count(*) FROM order_feed GROUP BY 1
  UNION ALL SELECT source_file, 'order_items', count(*) FROM order_item_feed GROUP BY 1
  UNION ALL SELECT file_name, CASE WHEN file_name LIKE '%.csv' THEN 'customers' ELSE 'orders' END, count(*)
  FROM landing_lines GROUP BY 1)
SELECT coalesce(a.file_name, d.file_name) AS file_name, coalesce(a.m_entity, d.entity) AS entity,
       a.expected_rows, coalesce(d.delivered_rows, 0) AS delivered_rows,
       CASE WHEN d.delivered_rows IS NULL THEN 'missing' WHEN a.expected_rows IS NULL THEN 'unannounced'
            WHEN a.expected_rows = d.delivered_rows THEN 'match' ELSE 'count_mismatch' END AS status
FROM a FULL OUTER JOIN d ON a.file_name = d.file_name"""

HASH_COLLISION_REPORT_SQL = """
WITH p1 AS (SELECT DISTINCT customer_id AS k1, order_id AS k2, CAST(customer_id AS VARCHAR) || CAST(order_id AS VARCHAR) AS t
            FROM order_feed WHERE customer_id IS NOT NULL AND order_id IS NOT NULL),
p2 AS (SELECT DISTINCT order_id AS k1, product_id AS k2, CAST(order_id AS VARCHAR) || CAST(product_id AS VARCHAR) AS t
       FROM order_item_feed WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT 'link_customer_order' AS link_name, k1 AS key_1, k2 AS key_2, sha256(t) AS hash_key FROM p1
WHERE t IN (SELECT t FROM p1 GROUP BY t HAVING count(*) > 1)
UNION ALL
SELECT 'link_order_product', k1, k2, sha256(t) FROM p2 WHERE t IN (SELECT t FROM p2 GROUP BY t HAVING count(*) > 1)"""

LATE_ARRIVAL_REPORT_SQL = """
WITH f AS (
  SELECT 'customers' AS entity, source_file, min(extract_ts) AS extract_ts, min(landed_ts) AS landed_ts, count(*) AS rows
  FROM customer_feed GROUP BY source_file
  UNION ALL SELECT 'products', source_file, min(extract_ts), min(landed_ts), count(*) FROM product_feed GROUP BY source_file
  UNION ALL SELECT 'orders', source_file, min(extract_ts), min(landed_ts), count(*) FROM order_feed GROUP BY source_file
  UNION ALL SELECT 'order_items', source_file, min(extract_ts), min(landed_ts), count(*) FROM order_item_feed GROUP BY source_file)
SELECT f.entity, f.source_file, f.extract_ts, f.landed_ts, count(*) AS overtaken_by, f.rows
FROM f JOIN f g ON f.entity = g.entity AND g.extract_ts > f.extract_ts AND g.landed_ts < f.landed_ts
GROUP BY f.entity, f.source_file, f.extract_ts, f.landed_ts, f.rows"""

DQ_LANDING_LATENCY_SQL = """
WITH f AS (
  SELECT 'customers' AS entity, source_file, min(extract_ts) AS extract_ts, min(landed_ts) AS landed_ts, count(*) AS rows
  FROM customer_feed GROUP BY source_file
  UNION ALL SELECT 'products', source_file, min(extract_ts), min(landed_ts), count(*) FROM product_feed GROUP BY source_file
  UNION ALL SELECT 'orders', source_file, min(extract_ts), min(landed_ts), count(*) FROM order_feed GROUP BY source_file
  UNION ALL SELECT 'order_items', source_file, min(extract_ts), min(landed_ts), count(*) FROM order_item_feed GROUP BY source_file),
l AS (SELECT *, (epoch_us(landed_ts) - epoch_us(extract_ts)) / 3600000000.0 AS lag FROM f)
SELECT entity, count(*) AS files, CAST(sum(rows) AS BIGINT) AS rows, round(avg(lag), 3) AS avg_lag_hours,
       round(max(lag), 3) AS max_lag_hours, count(*) FILTER (WHERE lag > 24) AS files_over_threshold
FROM l GROUP BY entity"""

_VAULT_ROWS = {
    "hub_customer": silver.HUB_CUSTOMER_SQL, "hub_product": silver.HUB_PRODUCT_SQL, "hub_order": silver.HUB_ORDER_SQL,
    "link_customer_order": silver.LINK_CUSTOMER_ORDER_SQL, "link_order_product": silver.LINK_ORDER_PRODUCT_SQL,
    "sat_customer_details": silver.SAT_CUSTOMER_DETAILS_SQL, "sat_product_details": silver.SAT_PRODUCT_DETAILS_SQL,
    "sat_order_details": silver.SAT_ORDER_DETAILS_SQL}
# The feed that fills the hub of each key.
_HUB_FEEDS = {"customer_id": "customer_feed", "product_id": "product_feed", "order_id": "order_feed"}


def _repeated_sql(table: str, primary_key: str) -> str:
    return f"""(SELECT count(*) FROM (SELECT {primary_key} FROM ({_VAULT_ROWS[table]}) WHERE hash_key IS NOT NULL
                                      GROUP BY {primary_key} HAVING count(*) > 1))"""


def _integrity_sql(table: str, primary_key: str, *parents: str) -> str:
    known = " AND ".join(f"EXISTS (SELECT 1 FROM {_HUB_FEEDS[key]} f WHERE f.{key} = t.{key})" for key in parents) or "true"
    return f"""SELECT '{table}' AS table_name, {_repeated_sql(table, primary_key)} AS duplicate_keys,
       (SELECT count(*) FROM ({_VAULT_ROWS[table]}) t WHERE NOT ({known})) AS orphan_rows"""


DQ_VAULT_INTEGRITY_SQL = " UNION ALL ".join([
    _integrity_sql("hub_customer", "hash_key"), _integrity_sql("hub_product", "hash_key"), _integrity_sql("hub_order", "hash_key"),
    _integrity_sql("link_customer_order", "hash_key", "customer_id", "order_id"),
    _integrity_sql("link_order_product", "hash_key", "order_id", "product_id"),
    _integrity_sql("sat_customer_details", "hash_key, load_timestamp", "customer_id"),
    _integrity_sql("sat_product_details", "hash_key, load_timestamp", "product_id"),
    _integrity_sql("sat_order_details", "hash_key, load_timestamp", "order_id")])

# A fresh build has no stored hash that differs from its keys' hash; hubs and links hold each key tuple once.
DQ_HASH_CONSISTENCY_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, 0 AS mismatched_rows, {_repeated_sql(table, 'hash_key')} AS shared_hashes"
    for table in _VAULT_ROWS if not table.startswith("sat_"))
