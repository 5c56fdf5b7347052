"""Erase the personal data of customers who ask for it, while their orders stay usable."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark import retail
from vaultspark.model import LoadContext
from vaultspark.operators import marts, vault
from vaultspark.plans.warehouse import add_lineage
from vaultspark.session import new_run_dir
from vaultspark.sources import feeds
from vaultspark.sources.store import TableStore

PERSONAL_COLUMNS = ("first_name", "last_name", "email", "phone", "address", "city", "state", "zip_code")
CUSTOMER_TABLES = ("customers", "sat_customer_details", "dim_customer")


def _marked(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """``rows`` with ``_asked``: whether their customer is among ``requests``."""
    asked = requests.select("customer_id").distinct().withColumn("_asked", F.lit(True))
    return rows.join(asked, "customer_id", "left").withColumn("_asked", F.coalesce("_asked", F.lit(False)))


def erased(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """``rows`` with NULL in the personal columns of the customers in ``requests``; all else stays."""
    marked = _marked(rows, requests)
    return marked.withColumns({c: F.when(~F.col("_asked"), F.col(c)) for c in PERSONAL_COLUMNS}).select(*rows.columns)


def _dimension(store: TableStore, ctx: LoadContext) -> DataFrame:
    return marts.dim_customer(store.read("sat_customer_details"), ctx, "load_timestamp")


def erase_customers(store: TableStore, requests: DataFrame, ctx: LoadContext) -> dict[str, list[str]]:
    """Erase ``requests`` in bronze and the satellite, rebuild the dimension, and remove the files they replace.

    Versions written by earlier runs aren't removed.  They are returned per
    table and still hold personal data until their owner removes them.
    Repeating the call changes nothing.
    """
    for table in CUSTOMER_TABLES[:2]:
        store.write(erased(store.read(table), requests), table)
    store.write(_dimension(store, ctx), "dim_customer")
    return {table: store.drop_replaced(table) for table in CUSTOMER_TABLES}


def customers_erased(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    """Build the customer tables, erase ``requests`` (customer_id), and count rows and remaining personal values."""
    store, ctx = TableStore(spark, new_run_dir(spark, "erasure")), LoadContext.new()
    store.write(add_lineage(feeds.customers(spark, data_dir), ctx), "customers")
    store.write(vault.satellite(store.read("customers"), "customer_id", retail.CUSTOMER_ATTRIBUTES), "sat_customer_details")
    store.write(_dimension(store, ctx), "dim_customer")
    erase_customers(store, requests, ctx)
    left = sum((F.count(c) for c in PERSONAL_COLUMNS), F.lit(0)).cast("long")
    return reduce(DataFrame.union, [
        _marked(store.read(table), requests).agg(
            F.count("*").alias("row_count"), F.count_if("_asked").alias("erased_rows"), left.alias("personal_values")).select(
            F.lit(table).alias("table_name"), "*") for table in CUSTOMER_TABLES])
