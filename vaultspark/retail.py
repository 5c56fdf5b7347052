"""The retail warehouse model: four entity feeds, three hubs, two links,
three satellites, and the star schema published from them."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from vaultspark.model import HubSpec, LinkSpec, SatSpec, SourceSpec

MONEY = DecimalType(10, 2)

# Load metadata every extract row carries.
FILE_COLUMNS = ("source_file", "extract_ts", "landed_ts")


def _schema(*fields: tuple[str, object]) -> StructType:
    cols = list(fields) + [("source_file", StringType()), ("extract_ts", TimestampType()),
                           ("landed_ts", TimestampType())]
    return StructType([StructField(n, t, True) for n, t in cols])


CUSTOMER_ATTRIBUTES = ("first_name", "last_name", "email", "phone", "address", "city", "state",
                       "zip_code", "created_date", "updated_date")
PRODUCT_ATTRIBUTES = ("product_name", "category", "price", "cost", "created_date", "updated_date")
ORDER_ATTRIBUTES = ("customer_id", "order_date", "total_amount", "status", "created_date")

CUSTOMER_SCHEMA = _schema(
    ("customer_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
    ("email", StringType()), ("phone", StringType()), ("address", StringType()), ("city", StringType()),
    ("state", StringType()), ("zip_code", StringType()), ("created_date", DateType()),
    ("updated_date", DateType()))
PRODUCT_SCHEMA = _schema(
    ("product_id", LongType()), ("product_name", StringType()), ("category", StringType()),
    ("price", MONEY), ("cost", MONEY), ("created_date", DateType()), ("updated_date", DateType()))
ORDER_SCHEMA = _schema(
    ("order_id", LongType()), ("customer_id", LongType()), ("order_date", DateType()),
    ("total_amount", MONEY), ("status", StringType()), ("created_date", DateType()))
ORDER_ITEM_SCHEMA = _schema(
    ("order_item_id", LongType()), ("order_id", LongType()), ("product_id", LongType()),
    ("quantity", IntegerType()), ("unit_price", MONEY), ("total_price", MONEY),
    ("created_date", DateType()))

LANDING_LINES_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("line_no", LongType()),
    StructField("line", StringType())])
LOAD_MANIFEST_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("entity", StringType()),
    StructField("extract_ts", TimestampType()), StructField("expected_rows", LongType()),
    StructField("announced_ts", TimestampType())])

# Source tables in load order, each with the key columns its quality checks use.
SOURCES = (
    SourceSpec("customers", "customer_feed", CUSTOMER_SCHEMA, ("customer_id", "email")),
    SourceSpec("products", "product_feed", PRODUCT_SCHEMA, ("product_id", "price")),
    SourceSpec("orders", "order_feed", ORDER_SCHEMA, ("order_id", "customer_id")),
    SourceSpec("order_items", "order_item_feed", ORDER_ITEM_SCHEMA, ("order_item_id", "order_id", "product_id")),
)
SOURCE_BY_TABLE = {s.table: s for s in SOURCES}

HUBS = (
    HubSpec("hub_customer", "customers", "customer_id", "customer_key"),
    HubSpec("hub_product", "products", "product_id", "product_key"),
    HubSpec("hub_order", "orders", "order_id", "order_key"),
)
LINKS = (
    LinkSpec("link_customer_order", "orders", ("customer_id", "order_id"), ("hub_customer", "hub_order")),
    LinkSpec("link_order_product", "order_items", ("order_id", "product_id"), ("hub_order", "hub_product")),
)
SATELLITES = (
    SatSpec("sat_customer_details", "customers", "customer_id", "hub_customer", CUSTOMER_ATTRIBUTES),
    SatSpec("sat_product_details", "products", "product_id", "hub_product", PRODUCT_ATTRIBUTES),
    SatSpec("sat_order_details", "orders", "order_id", "hub_order", ORDER_ATTRIBUTES),
)
HUB_BY_NAME = {h.name: h for h in HUBS}
LINK_BY_NAME = {link.name: link for link in LINKS}
SAT_BY_NAME = {s.name: s for s in SATELLITES}

# The retail model's link hash joins the key texts with no separator; pass
# another delimiter to the builders to avoid the collisions that allows.
LINK_DELIMITER = ""

DIMENSIONS = ("dim_date", "dim_customer", "dim_product")
FACTS = ("fact_sales", "fact_order_summary")

# Placeholder measures of the published star schema (documented defaults).
PLACEHOLDER_UNIT_PRICE = 10.0
PLACEHOLDER_ITEM_PRICE = 50.0
