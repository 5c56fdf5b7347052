"""Vault jobs: hash keys, hubs, links, satellites, history and the vault build."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark import retail
from vaultspark.functions.hashing import composite_hash_key as composite_hash_expr
from vaultspark.functions.hashing import hash_key as hash_expr
from vaultspark.model import RECORD_SOURCE
from vaultspark.operators import history, vault
from vaultspark.operators.latest import current_lines
from vaultspark.plans.warehouse import Warehouse
from vaultspark.session import new_run_dir
from vaultspark.sources import feeds
from vaultspark.sources.store import TableStore


def hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash key of every distinct customer business key (NULL kept)."""
    keys = feeds.customers(spark, data_dir).select("customer_id").distinct()
    return keys.select("customer_id", hash_expr("customer_id").alias("hash_key"))


def composite_hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link hash of every distinct customer-order pair, keys joined with no separator."""
    pairs = feeds.orders(spark, data_dir).select("customer_id", "order_id").distinct()
    return pairs.select("customer_id", "order_id",
                        composite_hash_expr(["customer_id", "order_id"], retail.LINK_DELIMITER).alias("hash_key"))


def _hub(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    spec = retail.HUB_BY_NAME[name]
    src = feeds.read_table(spark, data_dir, retail.SOURCE_BY_TABLE[spec.source].feed,
                           retail.SOURCE_BY_TABLE[spec.source].schema)
    return vault.hub(src, spec.key, spec.key_alias)


def hub_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer hub: distinct keys, hash, first load time, record source."""
    return _hub(spark, data_dir, "hub_customer")


def hub_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product hub: distinct keys, hash, first load time, record source."""
    return _hub(spark, data_dir, "hub_product")


def hub_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order hub: distinct keys, hash, first load time, record source."""
    return _hub(spark, data_dir, "hub_order")


def _link(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    spec = retail.LINK_BY_NAME[name]
    src_spec = retail.SOURCE_BY_TABLE[spec.source]
    return vault.link(feeds.read_table(spark, data_dir, src_spec.feed, src_spec.schema), spec.keys,
                      retail.LINK_DELIMITER)


def link_customer_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-order link: distinct pairs with link hash and first load time."""
    return _link(spark, data_dir, "link_customer_order")


def link_order_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-product link: distinct pairs with link hash and first load time."""
    return _link(spark, data_dir, "link_order_product")


def _sat(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    spec = retail.SAT_BY_NAME[name]
    src_spec = retail.SOURCE_BY_TABLE[spec.source]
    return vault.satellite(feeds.read_table(spark, data_dir, src_spec.feed, src_spec.schema), spec.key,
                           spec.attributes)


def sat_customer_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer satellite snapshot: every feed row with parent hash and load metadata."""
    return _sat(spark, data_dir, "sat_customer_details")


def sat_product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product satellite snapshot: every feed row with parent hash and load metadata."""
    return _sat(spark, data_dir, "sat_product_details")


def sat_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order satellite snapshot: every feed row with parent hash and load metadata."""
    return _sat(spark, data_dir, "sat_order_details")


def link_hub_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-product link rows with the hash keys of both parent hubs."""
    return vault.link_hub_hash_keys(feeds.order_items(spark, data_dir), ("order_id", "product_id"),
                                    retail.LINK_DELIMITER)


def link_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real quantity and price measures per order-product pair of current lines."""
    return vault.link_measures(current_lines(feeds.order_items(spark, data_dir)))


DEFAULT_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def vault_incremental_keys(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """New customer hub keys of the extracts from ``cutoff`` on, appended to the hub built before it.

    The hub of earlier extracts is written first; the new keys are staged
    (which also fixes them against the append) and then appended.  The
    staged rows are returned.
    """
    store = TableStore(spark, new_run_dir(spark, "incremental-keys"))
    customers = feeds.customers(spark, data_dir)
    before = customers.where(F.col("extract_ts") < F.lit(cutoff))
    incoming = customers.where(F.col("extract_ts") >= F.lit(cutoff))
    store.write(vault.hub(before.where(F.col("customer_id").isNotNull()), "customer_id", "customer_key"),
                "hub_customer")
    new_keys = vault.new_hub_keys(store.read("hub_customer"), incoming, "customer_id", "customer_key")
    store.write(new_keys, "staged_new_keys")
    staged = store.read("staged_new_keys")
    store.write(store.read("hub_customer").unionByName(staged), "hub_customer")
    return staged


def _history(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    spec = retail.SAT_BY_NAME[name]
    src_spec = retail.SOURCE_BY_TABLE[spec.source]
    return history.sat_versions(feeds.read_table(spark, data_dir, src_spec.feed, src_spec.schema), spec.key,
                                spec.attributes)


def sat_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer satellite versions: a new row only when attributes change."""
    return _history(spark, data_dir, "sat_customer_details")


def sat_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product satellite versions: a new row only when attributes change."""
    return _history(spark, data_dir, "sat_product_details")


def sat_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order satellite versions: a new row only when attributes change."""
    return _history(spark, data_dir, "sat_order_details")


def customer_versions_end_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.end_dated(_history(spark, data_dir, "sat_customer_details"), key="customer_id")


def sat_end_dating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer satellite versions with validity interval and current flag."""
    return customer_versions_end_dated(spark, data_dir).select(
        "customer_id", "hash_key", *retail.CUSTOMER_ATTRIBUTES, "effective_date", "end_date", "is_current")


def silver_vault_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feeds to bronze, build and write the whole vault, report rows per table."""
    wh = Warehouse.fresh(spark, "vault-build")
    wh.ingest(data_dir)
    counts = wh.build_vault()
    kinds = {h.name: "hub" for h in retail.HUBS} | {link.name: "link" for link in retail.LINKS} | \
        {s.name: "satellite" for s in retail.SATELLITES}
    rows = [(name, kinds[name], counts[name]) for name in kinds]
    return spark.createDataFrame(rows, "table_name string, table_kind string, row_count bigint")


def vault_load_date_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vault partitioned by load date; rows per table and date, as written."""
    wh = Warehouse.fresh(spark, "vault-by-date")
    wh.ingest(data_dir)
    counts = [wh.silver.read(name).groupBy("load_date").agg(F.count("*").alias("row_count")).select(
        F.lit(name).alias("table_name"), F.col("load_date").cast("date").alias("load_date"), "row_count")
        for name in wh.build_vault(by_load_date=True)]
    return reduce(DataFrame.union, counts)


SAFE_DELIMITER = "||"


def vault_hash_delimiter_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite both links with a delimiter in their hash; the written map from old to new hashes.

    Links hold the pairs of the extracts and of the ``orders`` and ``lineitem`` tables.
    """
    order, item = (feeds.read_table(spark, data_dir, name) for name in ("orders", "lineitem"))
    never = F.lit(None).cast("timestamp")
    pairs = {
        "link_customer_order": feeds.orders(spark, data_dir).select("customer_id", "order_id", "extract_ts").union(
            order.select(F.col("o_custkey").cast("long"), F.col("o_orderkey").cast("long"), never)),
        "link_order_product": feeds.order_items(spark, data_dir).select("order_id", "product_id", "extract_ts").union(
            item.select(F.col("l_orderkey").cast("long"), F.col("l_partkey").cast("long"), never)),
    }
    store, maps = TableStore(spark, new_run_dir(spark, "link-hashes")), []
    for name, rows in pairs.items():
        keys = retail.LINK_BY_NAME[name].keys
        store.write(vault.link(rows, keys, SAFE_DELIMITER), name)
        maps.append(vault.hash_map(store.read(name), keys, retail.LINK_DELIMITER).select(F.lit(name).alias("link_name"), "*"))
    store.write(reduce(DataFrame.union, maps), "link_hash_map")
    return store.read("link_hash_map")


RECORD_SOURCE_SQL = f"'{RECORD_SOURCE}'"

HASH_KEY_SQL = """
SELECT customer_id, sha256(CAST(customer_id AS VARCHAR)) AS hash_key
FROM (SELECT DISTINCT customer_id FROM customer_feed)"""

COMPOSITE_HASH_KEY_SQL = """
SELECT customer_id, order_id, sha256(CAST(customer_id AS VARCHAR) || CAST(order_id AS VARCHAR)) AS hash_key
FROM (SELECT DISTINCT customer_id, order_id FROM order_feed)"""


def _hub_sql(feed: str, key: str, alias: str) -> str:
    return f"""
SELECT {key} AS {alias}, sha256(CAST({key} AS VARCHAR)) AS hash_key, min(extract_ts) AS load_timestamp,
       {RECORD_SOURCE_SQL} AS record_source
FROM {feed} GROUP BY {key}"""


def _link_sql(feed: str, k1: str, k2: str) -> str:
    return f"""
SELECT {k1}, {k2}, sha256(CAST({k1} AS VARCHAR) || CAST({k2} AS VARCHAR)) AS hash_key,
       min(extract_ts) AS load_timestamp, {RECORD_SOURCE_SQL} AS record_source
FROM {feed} GROUP BY {k1}, {k2}"""


def _sat_sql(feed: str, key: str, attrs: tuple[str, ...]) -> str:
    return f"""
SELECT {key}, {', '.join(attrs)}, sha256(CAST({key} AS VARCHAR)) AS hash_key, extract_ts AS load_timestamp,
       {RECORD_SOURCE_SQL} AS record_source, extract_ts AS effective_date
FROM {feed}"""


HUB_CUSTOMER_SQL = _hub_sql("customer_feed", "customer_id", "customer_key")
HUB_PRODUCT_SQL = _hub_sql("product_feed", "product_id", "product_key")
HUB_ORDER_SQL = _hub_sql("order_feed", "order_id", "order_key")
LINK_CUSTOMER_ORDER_SQL = _link_sql("order_feed", "customer_id", "order_id")
LINK_ORDER_PRODUCT_SQL = _link_sql("order_item_feed", "order_id", "product_id")
SAT_CUSTOMER_DETAILS_SQL = _sat_sql("customer_feed", "customer_id", retail.CUSTOMER_ATTRIBUTES)
SAT_PRODUCT_DETAILS_SQL = _sat_sql("product_feed", "product_id", retail.PRODUCT_ATTRIBUTES)
SAT_ORDER_DETAILS_SQL = _sat_sql("order_feed", "order_id", retail.ORDER_ATTRIBUTES)

LINK_HUB_HASH_KEYS_SQL = """
SELECT order_id, product_id, sha256(CAST(order_id AS VARCHAR) || CAST(product_id AS VARCHAR)) AS hash_key,
       sha256(CAST(order_id AS VARCHAR)) AS order_hash_key, sha256(CAST(product_id AS VARCHAR)) AS product_hash_key
FROM (SELECT DISTINCT order_id, product_id FROM order_item_feed)"""

LINK_MEASURES_SQL = """
WITH cur AS (
  SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price, total_price, created_date,
         source_file, extract_ts, landed_ts FROM (
    SELECT *, rank() OVER (PARTITION BY order_item_id ORDER BY extract_ts DESC) AS r
    FROM order_item_feed WHERE order_item_id IS NOT NULL AND extract_ts IS NOT NULL) WHERE r = 1)
SELECT order_id, product_id, CAST(sum(quantity) AS BIGINT) AS quantity, max(unit_price) AS unit_price,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS total_price
FROM cur GROUP BY order_id, product_id"""

VAULT_INCREMENTAL_KEYS_SQL = f"""
SELECT customer_id AS customer_key, sha256(CAST(customer_id AS VARCHAR)) AS hash_key,
       min(extract_ts) AS load_timestamp, {RECORD_SOURCE_SQL} AS record_source
FROM customer_feed
WHERE extract_ts >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customer_feed
                          WHERE extract_ts < TIMESTAMPTZ '2025-07-01 00:00:00+00' AND customer_id IS NOT NULL)
GROUP BY customer_id"""


def _history_sql(feed: str, key: str, attrs: tuple[str, ...]) -> str:
    a = ", ".join(attrs)
    tup = "(" + ", ".join(attrs) + ")"
    return f"""
WITH obs AS (SELECT DISTINCT {key}, extract_ts, {a} FROM {feed} WHERE {key} IS NOT NULL),
per_ts AS (SELECT {key}, extract_ts, count(*) AS n, min(md5(CAST(row{tup} AS VARCHAR))) AS h
           FROM obs GROUP BY {key}, extract_ts),
prev AS (SELECT {key}, extract_ts, lag(n) OVER (PARTITION BY {key} ORDER BY extract_ts) AS pn,
                lag(h) OVER (PARTITION BY {key} ORDER BY extract_ts) AS ph FROM per_ts)
SELECT o.{key}, sha256(CAST(o.{key} AS VARCHAR)) AS hash_key, o.extract_ts AS load_timestamp, {', '.join('o.' + x for x in attrs)},
       {RECORD_SOURCE_SQL} AS record_source
FROM obs o JOIN prev p ON o.{key} = p.{key} AND o.extract_ts = p.extract_ts
WHERE NOT coalesce(p.pn = 1 AND p.ph = md5(CAST(row{tup} AS VARCHAR)), false)"""


SAT_CUSTOMER_HISTORY_SQL = _history_sql("customer_feed", "customer_id", retail.CUSTOMER_ATTRIBUTES)
SAT_PRODUCT_HISTORY_SQL = _history_sql("product_feed", "product_id", retail.PRODUCT_ATTRIBUTES)
SAT_ORDER_HISTORY_SQL = _history_sql("order_feed", "order_id", retail.ORDER_ATTRIBUTES)

SAT_END_DATING_SQL = f"""
WITH v AS ({SAT_CUSTOMER_HISTORY_SQL}),
t AS (SELECT DISTINCT customer_id, load_timestamp FROM v),
n AS (SELECT customer_id, load_timestamp,
             lead(load_timestamp) OVER (PARTITION BY customer_id ORDER BY load_timestamp) AS end_date FROM t)
SELECT v.customer_id, v.hash_key, {', '.join('v.' + x for x in retail.CUSTOMER_ATTRIBUTES)},
       v.load_timestamp AS effective_date, n.end_date, n.end_date IS NULL AS is_current
FROM v JOIN n ON v.customer_id = n.customer_id AND v.load_timestamp = n.load_timestamp"""


def _load_dates_sql(table: str, sql: str) -> str:
    return f"SELECT '{table}', CAST(load_timestamp AS DATE), count(*) FROM ({sql}) GROUP BY 2"


VAULT_LOAD_DATE_PARTITIONS_SQL = " UNION ALL ".join(_load_dates_sql(table, sql) for table, sql in {
    "hub_customer": HUB_CUSTOMER_SQL, "hub_product": HUB_PRODUCT_SQL, "hub_order": HUB_ORDER_SQL,
    "link_customer_order": LINK_CUSTOMER_ORDER_SQL, "link_order_product": LINK_ORDER_PRODUCT_SQL,
    "sat_customer_details": SAT_CUSTOMER_DETAILS_SQL, "sat_product_details": SAT_PRODUCT_DETAILS_SQL,
    "sat_order_details": SAT_ORDER_DETAILS_SQL}.items())

VAULT_HASH_DELIMITER_MIGRATION_SQL = """
WITH p AS (
  SELECT 'link_customer_order' AS link_name, customer_id AS key_1, order_id AS key_2 FROM order_feed
  UNION SELECT 'link_customer_order', o_custkey, o_orderkey FROM orders
  UNION SELECT 'link_order_product', order_id, product_id FROM order_item_feed
  UNION SELECT 'link_order_product', l_orderkey, l_partkey FROM lineitem),
h AS (SELECT *, sha256(CAST(key_1 AS VARCHAR) || CAST(key_2 AS VARCHAR)) AS old_hash_key,
             sha256(CAST(key_1 AS VARCHAR) || '||' || CAST(key_2 AS VARCHAR)) AS new_hash_key FROM p)
SELECT *, old_hash_key IS NOT NULL AND count(*) OVER (PARTITION BY link_name, old_hash_key) > 1 AS old_hash_shared FROM h"""
