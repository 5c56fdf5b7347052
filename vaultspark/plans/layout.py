"""Layout jobs over the feeds: CSV export round trip, date-partitioned bronze, Z-order clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from vaultspark import retail
from vaultspark.session import new_run_dir
from vaultspark.sources import feeds, layout


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order_feed as landing CSV files and read them back with the declared schema."""
    path = new_run_dir(spark, "csv-export")
    layout.write_csv(feeds.orders(spark, data_dir), path)
    return layout.read_csv(spark, path, retail.ORDER_SCHEMA)


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order lines partitioned by the UTC date of their extract and read them back."""
    path = new_run_dir(spark, "partitioned")
    layout.write_partitioned_by_date(feeds.order_items(spark, data_dir), path)
    schema = StructType(retail.ORDER_ITEM_SCHEMA.fields + [StructField("load_date", DateType())])
    return layout.read_partitioned(spark, path, schema)


def zorder_table(spark: SparkSession, data_dir: str, n_files: int = 16) -> DataFrame:
    """Cluster orders on (customer_id, order_date) along a Z-order curve into n_files files."""
    path = new_run_dir(spark, "zorder")
    return layout.zorder(spark, feeds.orders(spark, data_dir), ["customer_id", "order_date"], path, n_files)
