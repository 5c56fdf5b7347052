"""Bronze jobs: lineage, full ingestion, and the layer audit reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vaultspark import retail
from vaultspark.model import LoadContext
from vaultspark.operators import reports
from vaultspark.plans.warehouse import LINEAGE_COLUMNS, Warehouse, add_lineage, ingest_succeeded
from vaultspark.sources import feeds
from vaultspark.sources.layout import read_csv

BRONZE_TABLES = tuple(s.table for s in retail.SOURCES)
VAULT_KINDS = ({h.name: "hub" for h in retail.HUBS} | {link.name: "link" for link in retail.LINKS}
               | {s.name: "satellite" for s in retail.SATELLITES})
STAR_KINDS = {name: "dimension" for name in retail.DIMENSIONS} | {name: "fact" for name in retail.FACTS}


def bronze_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with the run's ingestion time, source system and load id."""
    return add_lineage(feeds.order_items(spark, data_dir), LoadContext.new())


def bronze_ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four feeds to bronze; status and rows written per table."""
    wh = Warehouse.fresh(spark, "bronze")
    rows = wh.ingest(data_dir)
    return spark.createDataFrame(rows, "table_name string, status string, rows_written bigint")


def bronze_from_csv(spark: SparkSession, landing: str) -> Warehouse:
    """Load landed CSV folders, one per source table under ``landing``, to bronze with their declared types."""
    wh, loaded = _csv_loaded(spark, landing)
    if not ingest_succeeded(loaded):
        raise RuntimeError(f"not every table was loaded: {loaded}")
    return wh


def _csv_loaded(spark: SparkSession, landing: str) -> tuple[Warehouse, list[tuple[str, str, int]]]:
    wh = Warehouse.fresh(spark, "bronze-csv")
    return wh, wh.ingest(landing, reader=lambda spec: read_csv(spark, f"{landing}/{spec.table}", spec.schema))


def csv_control_totals(spark: SparkSession, landing: str) -> DataFrame:
    """Load landed CSV folders to bronze; status, rows, NULL cells and characters of text per table, as written.

    Lineage columns aren't counted.  A folder that can't be read is reported
    failed, with zero totals, and the others still load.
    """
    wh, loaded = _csv_loaded(spark, landing)
    totals = []
    for table, status, _ in loaded:
        if status == "success":
            schema = retail.SOURCE_BY_TABLE[table].schema
            null_cells = sum((F.count_if(F.col(c).isNull()) for c in schema.names), F.lit(0))
            characters = sum((F.coalesce(F.sum(F.length(f.name)), F.lit(0)) for f in schema if f.dataType == StringType()), F.lit(0))
            measured = wh.bronze.read(table).agg(F.count("*"), null_cells.cast("long"), characters.cast("long"))
        else:
            measured = spark.range(1).select(*[F.lit(0).cast("long")] * 3)
        totals.append(measured.toDF("row_count", "null_cells", "text_characters").select(
            F.lit(table).alias("table_name"), F.lit(status).alias("status"), "*"))
    return reduce(DataFrame.union, totals)


def bronze_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then report rows, columns and lineage presence of each bronze table."""
    wh = Warehouse.fresh(spark, "bronze-verify")
    wh.ingest(data_dir)
    return reports.table_shapes(wh.bronze, BRONZE_TABLES, LINEAGE_COLUMNS)


def bronze_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then rows per bronze table and the grand total."""
    wh = Warehouse.fresh(spark, "bronze-summary")
    wh.ingest(data_dir)
    counts = reports.table_status(wh.bronze, BRONZE_TABLES).select("table_name", "row_count")
    return reports.with_total(counts)


def _vault_built(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    wh = Warehouse.fresh(spark, label)
    wh.ingest(data_dir)
    wh.build_vault()
    return wh


def vault_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vault, then report readability and rows of its eight tables."""
    wh = _vault_built(spark, data_dir, "vault-verify")
    return reports.table_status(wh.silver, tuple(VAULT_KINDS))


def vault_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vault, then rows per table with hub, link and satellite subtotals."""
    wh = _vault_built(spark, data_dir, "vault-summary")
    status = reports.table_status(wh.silver, tuple(VAULT_KINDS))
    kinds = spark.createDataFrame(list(VAULT_KINDS.items()), "table_name string, table_kind string")
    return reports.with_subtotals(status.join(kinds, "table_name").select("table_kind", "table_name", "row_count"))


def _star_built(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    wh = _vault_built(spark, data_dir, label)
    wh.build_star()
    return wh


def star_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, then report readability and rows of its five tables."""
    wh = _star_built(spark, data_dir, "star-verify")
    return reports.table_status(wh.gold, tuple(STAR_KINDS))


def gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, then rows per table with dimension and fact subtotals."""
    wh = _star_built(spark, data_dir, "gold-summary")
    status = reports.table_status(wh.gold, tuple(STAR_KINDS))
    kinds = spark.createDataFrame(list(STAR_KINDS.items()), "table_name string, table_kind string")
    return reports.with_subtotals(status.join(kinds, "table_name").select("table_kind", "table_name", "row_count"))


BRONZE_SUMMARY_SQL = """
WITH c AS (
  SELECT 'customers' AS table_name, count(*) AS row_count FROM customer_feed
  UNION ALL SELECT 'products', count(*) FROM product_feed
  UNION ALL SELECT 'orders', count(*) FROM order_feed
  UNION ALL SELECT 'order_items', count(*) FROM order_item_feed)
SELECT * FROM c UNION ALL SELECT NULL, CAST(sum(row_count) AS BIGINT) FROM c"""

BRONZE_VERIFY_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count, 17 AS column_count, true AS has_lineage FROM customer_feed
UNION ALL SELECT 'products', count(*), 13, true FROM product_feed
UNION ALL SELECT 'orders', count(*), 12, true FROM order_feed
UNION ALL SELECT 'order_items', count(*), 13, true FROM order_item_feed"""

_VAULT_COUNTS = """
  SELECT 'hub' AS table_kind, 'hub_customer' AS table_name, count(DISTINCT coalesce(CAST(customer_id AS VARCHAR), '<null>')) AS row_count FROM customer_feed
  UNION ALL SELECT 'hub', 'hub_product', count(DISTINCT coalesce(CAST(product_id AS VARCHAR), '<null>')) FROM product_feed
  UNION ALL SELECT 'hub', 'hub_order', count(DISTINCT coalesce(CAST(order_id AS VARCHAR), '<null>')) FROM order_feed
  UNION ALL SELECT 'link', 'link_customer_order', (SELECT count(*) FROM (SELECT DISTINCT customer_id, order_id FROM order_feed))
  UNION ALL SELECT 'link', 'link_order_product', (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id FROM order_item_feed))
  UNION ALL SELECT 'satellite', 'sat_customer_details', count(*) FROM customer_feed
  UNION ALL SELECT 'satellite', 'sat_product_details', count(*) FROM product_feed
  UNION ALL SELECT 'satellite', 'sat_order_details', count(*) FROM order_feed"""

VAULT_VERIFY_SQL = f"SELECT table_name, true AS readable, row_count FROM ({_VAULT_COUNTS})"

VAULT_SUMMARY_SQL = f"""
WITH c AS ({_VAULT_COUNTS})
SELECT table_kind, table_name, row_count FROM c
UNION ALL SELECT table_kind, NULL, CAST(sum(row_count) AS BIGINT) FROM c GROUP BY table_kind
UNION ALL SELECT NULL, NULL, CAST(sum(row_count) AS BIGINT) FROM c"""


def _latest_count_sql(feed: str, key: str, columns: str) -> str:
    return f"""(SELECT count(*) FROM (SELECT DISTINCT {key}, {columns} FROM (
    SELECT *, rank() OVER (PARTITION BY {key} ORDER BY extract_ts DESC) AS r FROM {feed} WHERE {key} IS NOT NULL) WHERE r = 1))"""


_STAR_COUNTS = f"""
  SELECT 'dimension' AS table_kind, 'dim_date' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT order_date FROM order_feed)) AS row_count
  UNION ALL SELECT 'dimension', 'dim_customer', {_latest_count_sql(
      "customer_feed", "customer_id", "first_name, last_name, email, phone, address, city, state, zip_code")}
  UNION ALL SELECT 'dimension', 'dim_product', {_latest_count_sql("product_feed", "product_id", "product_name, category, price, cost")}
  UNION ALL SELECT 'fact', 'fact_sales', (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id FROM order_item_feed))
  UNION ALL SELECT 'fact', 'fact_order_summary', {_latest_count_sql(
      "(SELECT * FROM order_feed WHERE order_id IN (SELECT order_id FROM order_item_feed))", "order_id",
      "customer_id, order_date, total_amount, status, created_date")}"""

STAR_VERIFY_SQL = f"SELECT table_name, true AS readable, row_count FROM ({_STAR_COUNTS})"

GOLD_SUMMARY_SQL = f"""
WITH c AS ({_STAR_COUNTS})
SELECT table_kind, table_name, row_count FROM c
UNION ALL SELECT table_kind, NULL, CAST(sum(row_count) AS BIGINT) FROM c GROUP BY table_kind
UNION ALL SELECT NULL, NULL, CAST(sum(row_count) AS BIGINT) FROM c"""


def _csv_totals_sql(table: str) -> str:
    spec = retail.SOURCE_BY_TABLE[table]
    nulls = " + ".join(f"count(*) - count({c})" for c in spec.schema.names)
    characters = " + ".join(f"coalesce(sum(length({f.name})), 0)" for f in spec.schema if f.dataType == StringType())
    return f"SELECT '{table}', 'success', count(*), {nulls}, CAST({characters} AS BIGINT) FROM {spec.feed}"


CSV_CONTROL_TOTALS_SQL = " UNION ALL ".join(map(_csv_totals_sql, BRONZE_TABLES))
