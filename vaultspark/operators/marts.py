"""Star-schema builders: dimensions and facts published from the vault.

Facts come in two forms.  The placeholder forms use the retail model's
documented default measures (every link row is one unit at 10.0, an order
item is estimated at 50.0); the measured forms carry the real order line
quantities and prices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultspark import retail
from vaultspark.functions.calendar import calendar_columns
from vaultspark.model import LoadContext
from vaultspark.operators.latest import latest_distinct, latest_rows

CUSTOMER_DIM_COLUMNS = ("customer_id", "first_name", "last_name", "email", "phone", "address", "city",
                        "state", "zip_code")
PRODUCT_DIM_COLUMNS = ("product_id", "product_name", "category", "price", "cost")


def full_name() -> F.Column:
    """First name, one space, last name, exactly as stored; NULL if either is NULL."""
    return F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))


def dim_date(orders: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Calendar attributes of every distinct observed order date (NULL row kept)."""
    return orders.select(date_col).distinct().select(F.col(date_col), *calendar_columns(date_col))


def dim_customer(customers: DataFrame, ctx: LoadContext, ts: str = "extract_ts") -> DataFrame:
    """Latest attributes per customer, deduplicated, with full_name."""
    latest = latest_rows(customers, "customer_id", ts)
    return (latest.select(*CUSTOMER_DIM_COLUMNS, full_name().alias("full_name")).distinct()
            .withColumn("dim_load_time", F.lit(ctx.load_ts).cast("timestamp")))


def dim_product(products: DataFrame, ctx: LoadContext | None = None, ts: str = "extract_ts") -> DataFrame:
    """Latest attributes per product, deduplicated, with profit_margin = price - cost."""
    latest = latest_rows(products, "product_id", ts)
    dim = latest.select(*PRODUCT_DIM_COLUMNS, (F.col("price") - F.col("cost")).alias("profit_margin")).distinct()
    if ctx is not None:
        dim = dim.withColumn("dim_load_time", F.lit(ctx.load_ts).cast("timestamp"))
    return dim


def product_categories(products: DataFrame, ts: str = "extract_ts") -> DataFrame:
    """Distinct (product_id, category) among each product's latest rows."""
    return latest_distinct(products, "product_id", ["product_id", "category"], ts)


def link_pairs(items: DataFrame, keys: tuple[str, str] = ("order_id", "product_id")) -> DataFrame:
    """Distinct order-product pairs, NULLs kept as values."""
    return items.select(*keys).distinct()


def fact_sales(pairs: DataFrame, ctx: LoadContext,
               unit_price: float = retail.PLACEHOLDER_UNIT_PRICE, quantity: int = 1) -> DataFrame:
    """Placeholder sales fact: one row per link pair at a constant quantity and price."""
    total = float(quantity) * unit_price
    return pairs.select(
        "order_id", "product_id",
        F.lit(quantity).cast("int").alias("quantity"),
        F.lit(unit_price).cast("double").alias("unit_price"),
        F.lit(total).cast("double").alias("total_price"),
        F.lit(ctx.run_date).cast("date").alias("created_date"),
        F.lit(total).cast("double").alias("line_total"),
        F.lit(ctx.load_ts).cast("timestamp").alias("load_timestamp"),
        F.lit(unit_price).cast("double").alias("avg_price_per_unit"),
    )


def order_item_rollup(pairs: DataFrame, item_price: float = retail.PLACEHOLDER_ITEM_PRICE) -> DataFrame:
    """Per order: link rows with a product, and the placeholder estimates."""
    counted = pairs.groupBy("order_id").agg(F.count("product_id").alias("number_of_items"))
    return counted.select(
        "order_id", "number_of_items",
        F.lit(1).cast("int").alias("total_quantity"),
        (F.lit(item_price) * F.col("number_of_items")).cast("double").alias("total_order_amount"),
        F.lit(item_price).cast("double").alias("avg_item_price"),
    )


def latest_orders(orders: DataFrame, ts: str = "extract_ts") -> DataFrame:
    """Distinct order rows at each order's latest extract."""
    return latest_distinct(orders, "order_id", None, ts)


def fact_order_summary(latest: DataFrame, rollup: DataFrame, ctx: LoadContext) -> DataFrame:
    """Latest order attributes joined to the placeholder item rollup (inner)."""
    return latest.join(rollup, "order_id").select(
        "order_id", "customer_id", F.col("order_date").alias("date_key"), "total_amount",
        "total_quantity", "total_order_amount", "number_of_items", "avg_item_price", "status",
        F.lit(ctx.load_ts).cast("timestamp").alias("load_timestamp"))


def order_keys(latest: DataFrame) -> DataFrame:
    """Distinct (order_id, customer_id, order_date) of latest order rows."""
    return latest.select("order_id", "customer_id", "order_date").distinct()


def fact_sales_measured(measures: DataFrame, latest: DataFrame) -> DataFrame:
    """Link measures with the order's customer and date keys (left join on order_id)."""
    keys = order_keys(latest)
    return measures.join(keys, "order_id", "left").select(
        "order_id", "product_id", "customer_id", F.col("order_date").alias("date_key"),
        "quantity", "unit_price", "total_price", F.col("total_price").alias("line_total"))


def fact_order_summary_measured(lines: DataFrame, latest: DataFrame) -> DataFrame:
    """Real per-order measures joined to the latest order rows (inner).

    Lines are first reduced per (order, product) so the distinct product
    count needs no separate aggregation pass.
    """
    per_pair = (lines.where(F.col("order_id").isNotNull())
                .groupBy("order_id", "product_id")
                .agg(F.sum("quantity").alias("_q"), F.sum("total_price").alias("_t"),
                     F.sum("unit_price").alias("_u"), F.count("unit_price").alias("_n")))
    per_order = per_pair.groupBy("order_id").agg(
        F.count("product_id").alias("number_of_items"),
        F.sum("_q").cast("bigint").alias("total_quantity"),
        F.sum("_t").cast("decimal(38,2)").alias("total_order_amount"),
        (F.sum("_u").cast("double") / F.sum("_n")).alias("avg_item_price"))
    return latest.join(per_order, "order_id").select(
        "order_id", "customer_id", F.col("order_date").alias("date_key"), "total_amount",
        "total_quantity", "total_order_amount", "number_of_items", "avg_item_price", "status")


def dim_customer_scd2(end_dated_versions: DataFrame) -> DataFrame:
    """Type 2 customer dimension: one row per version with its validity interval."""
    return end_dated_versions.select(
        *CUSTOMER_DIM_COLUMNS, full_name().alias("full_name"), "effective_date", "end_date", "is_current")


def dim_product_scd2(end_dated_versions: DataFrame) -> DataFrame:
    """Type 2 product dimension: one row per price / cost / naming version with its interval."""
    return end_dated_versions.select(
        *PRODUCT_DIM_COLUMNS, (F.col("price") - F.col("cost")).alias("profit_margin"),
        "effective_date", "end_date", "is_current")


def point_in_time(lines: DataFrame, versions: DataFrame, at: str = "order_time",
                  key: str = "customer_id", attributes: tuple[str, ...] = ("state", "zip_code", "email"),
                  until: dt.datetime | None = None) -> DataFrame:
    """Attach the attributes of the version of ``key`` valid at each line's ``at`` time.

    Each version is repeated for the months it is valid in, so a line meets
    only its key's versions of its own month, and a key with many lines is
    spread over months.  ``until`` is a time that no line comes after; without
    it the latest line is looked up first.  Lines without a matching version
    keep NULL attributes.
    """
    if until is None:
        until = lines.agg(F.max(at)).first()[0]
    first = F.trunc("effective_date", "month")
    last = F.greatest(first, F.trunc(F.least("end_date", F.lit(until).cast("timestamp")), "month"))
    v = versions.select(F.col(key).alias("_vkey"), F.col("effective_date").alias("_from"),
                        F.col("end_date").alias("_to"), *attributes,
                        F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("_month"))
    cond = ((lines[key] == v["_vkey"]) & (F.trunc(lines[at], "month") == v["_month"]) & (lines[at] >= v["_from"])
            & (v["_to"].isNull() | (lines[at] < v["_to"])))
    return lines.join(v, cond, "left").drop("_vkey", "_from", "_to", "_month")
