"""Read the landed extract feeds with their declared schemas.

Declared schemas (not inference) keep zip codes with leading zeros as text
and money as DECIMAL(10,2); a file whose columns drift fails at read time
instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vaultspark import retail


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read a landed table, with its declared schema where one is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(feed_path(data_dir, name))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_feed", retail.CUSTOMER_SCHEMA)


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_feed", retail.PRODUCT_SCHEMA)


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_feed", retail.ORDER_SCHEMA)


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_item_feed", retail.ORDER_ITEM_SCHEMA)


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines", retail.LANDING_LINES_SCHEMA)


def load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_manifest", retail.LOAD_MANIFEST_SCHEMA)


def all_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four entity feeds keyed by bronze table name."""
    return {s.table: read_table(spark, data_dir, s.feed, s.schema) for s in retail.SOURCES}
