"""Business questions over the vault and the star schema.

Fact-to-dimension queries aggregate the fact per join key before joining,
so the join sees one row per product (however skewed the product mix) and
the final group-by is tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultspark.functions.calendar import is_weekend
from vaultspark.operators.ranking import dense_rank_desc
from vaultspark.operators.spread import spread_join


def orders_per_customer(link_customer_order: DataFrame) -> DataFrame:
    """(customer_id, order_count) from the customer-order link, largest first."""
    return (link_customer_order.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count("order_id").alias("order_count"))
            .orderBy(F.desc("order_count"), F.asc("customer_id")))


def top_customers(per_customer: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` customers by order count, ties broken by customer_id.

    The ranking window runs over at most ``n`` rows, after the limit.
    """
    top = per_customer.orderBy(F.desc("order_count"), F.asc("customer_id")).limit(n)
    w = Window.orderBy(F.desc("order_count"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "order_count")


def customer_order_stats(per_customer: DataFrame) -> DataFrame:
    """Customers with orders and their mean order count (NULL when none)."""
    return per_customer.agg(F.count(F.lit(1)).alias("customers_with_orders"),
                            F.avg("order_count").cast("double").alias("avg_orders"))


def sales_by_category(fact: DataFrame, categories: DataFrame, round_avg: int | None = None) -> DataFrame:
    """total_sales, total_quantity and mean unit_price per category, highest sales first.

    ``fact`` has product_id, line_total, quantity, unit_price; ``categories``
    has product_id, category (one row per dimension row).  The fact is
    reduced per product before the join; sums and the mean are linear, so
    the result equals joining every fact row.
    """
    per_product = (fact.where(F.col("product_id").isNotNull()).groupBy("product_id")
                   .agg(F.sum("line_total").alias("_sales"), F.sum("quantity").alias("_qty"),
                        F.sum("unit_price").alias("_price_sum"), F.count("unit_price").alias("_price_n")))
    joined = per_product.join(categories.select("product_id", "category"), "product_id")
    avg = F.sum("_price_sum").cast("double") / F.sum("_price_n")
    if round_avg is not None:
        avg = F.round(avg, round_avg)
    return (joined.groupBy("category")
            .agg(F.sum("_sales").alias("total_sales"), F.sum("_qty").cast("bigint").alias("total_quantity"),
                 avg.alias("avg_price"))
            .orderBy(F.desc("total_sales"), F.asc("category")))


def sales_totals(fact: DataFrame, revenue: str = "line_total") -> DataFrame:
    """Total revenue and quantity (both NULL over no rows)."""
    return fact.agg(F.sum(revenue).alias("total_revenue"), F.sum("quantity").cast("bigint").alias("total_quantity"))


def vault_customer_orders(hub_customer: DataFrame, link: DataFrame, hub_order: DataFrame,
                          latest_orders: DataFrame) -> DataFrame:
    """(customer_key, order_key, order_date) through hub, link, hub on hash keys.

    ``link`` carries customer_hash_key and order_hash_key; the order date
    comes from the order's latest satellite rows.
    """
    joined = (link.select("customer_hash_key", "order_hash_key")
              .join(hub_customer.select(F.col("hash_key").alias("customer_hash_key"), "customer_key"),
                    "customer_hash_key")
              .join(hub_order.select(F.col("hash_key").alias("order_hash_key"), "order_key"), "order_hash_key"))
    dates = latest_orders.select(F.col("order_id").alias("order_key"), "order_date").distinct()
    return joined.join(dates, "order_key").select("customer_key", "order_key", "order_date")


def vault_product_orders(hub_product: DataFrame, link: DataFrame, hub_order: DataFrame,
                         product_names: DataFrame, order_dates: DataFrame) -> DataFrame:
    """(product_key, order_key, product_name, order_date, quantity) through the vault.

    ``link`` is the measured order-product link with its hub hashes;
    ``product_names`` is (product_id, product_name) and ``order_dates`` is
    (order_id, order_date), both distinct latest values.
    """
    names = product_names.select(F.col("product_id").alias("product_key"), "product_name")
    dates = order_dates.select(F.col("order_id").alias("order_key"), "order_date")
    products = hub_product.select(F.col("hash_key").alias("product_hash_key"), "product_key").join(names, "product_key")
    orders = hub_order.select(F.col("hash_key").alias("order_hash_key"), "order_key").join(dates, "order_key")
    # One product can be on a large share of all lines.
    sold = spread_join(link.select("order_hash_key", "product_hash_key", "quantity"), products, "product_hash_key",
                       ["order_hash_key"])
    return (sold.join(orders, "order_hash_key")
            .select("product_key", "order_key", "product_name", "order_date", "quantity"))


def monthly_sales_by_category(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Measured sales, quantity and distinct orders per (month, category)."""
    monthly = (fact.withColumn("month", F.trunc("date_key", "month").cast("date"))
               .groupBy("product_id", "month", "order_id")
               .agg(F.sum("line_total").alias("_sales"), F.sum("quantity").alias("_qty")))
    joined = spread_join(monthly, categories.select("product_id", "category"), "product_id", ["order_id"])
    return joined.groupBy("month", "category").agg(
        F.sum("_sales").cast("decimal(38,2)").alias("total_sales"),
        F.sum("_qty").cast("bigint").alias("total_quantity"),
        F.countDistinct("order_id").alias("orders"))


def weekend_sales_share(fact: DataFrame) -> DataFrame:
    """Revenue, share of all revenue and line count for weekend, weekday and unknown dates."""
    grouped = (fact.withColumn("is_weekend", is_weekend("date_key")).groupBy("is_weekend")
               .agg(F.sum("line_total").cast("decimal(38,2)").alias("revenue"), F.count(F.lit(1)).alias("lines")))
    # At most three groups, so a window over all of them is trivially small.
    total = F.sum("revenue").over(Window.partitionBy())
    return grouped.select("is_weekend", "revenue",
                          F.try_divide(F.col("revenue").cast("double"), total.cast("double")).alias("share"),
                          "lines")


def product_margin_report(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Measured revenue, cost of goods at the latest cost, and margin per product."""
    per_product = (lines.where(F.col("product_id").isNotNull()).groupBy("product_id")
                   .agg(F.sum("quantity").cast("bigint").alias("quantity"),
                        F.sum("total_price").cast("decimal(38,2)").alias("revenue")))
    joined = per_product.join(dim_product.select("product_id", "category", "cost"), "product_id")
    cogs = (F.col("quantity").cast("decimal(20,0)") * F.col("cost")).cast("decimal(38,2)")
    return joined.select("product_id", "category", "quantity", "revenue", cogs.alias("cost_of_goods"),
                         (F.col("revenue") - cogs).cast("decimal(38,2)").alias("margin"))


def customer_revenue_ranking(fact: DataFrame) -> DataFrame:
    """Revenue, distinct orders and dense revenue rank per customer."""
    per_customer = (fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(F.sum("line_total").cast("decimal(38,2)").alias("revenue"),
                         F.countDistinct("order_id").alias("orders")))
    return dense_rank_desc(per_customer, "revenue", "revenue_rank").select(
        "customer_id", "revenue", "orders", "revenue_rank")
