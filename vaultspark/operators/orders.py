"""What order extracts tell over time: lifecycles, daily status counts, repeat customers and joint purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultspark.operators.latest import latest_distinct
from vaultspark.sources.layout import utc_date

STATUSES = ("PENDING", "PROCESSING", "COMPLETED", "CANCELLED")

MICROS_PER_HOUR = 3_600_000_000


def clean_status(status: str | Column = "status") -> Column:
    """A status without surrounding spaces, in upper case."""
    return F.upper(F.trim(status))


def order_lifecycle(orders: DataFrame) -> DataFrame:
    """One row per order: when it was first seen, when it first had each status, and the hours until it closed.

    An order closes when it is first completed or cancelled.  NULL and unknown
    statuses count for ``first_seen`` only.
    """
    reached = {s: F.min(F.when(clean_status() == s, F.col("extract_ts"))).alias(f"{s.lower()}_at") for s in STATUSES}
    per_order = orders.where("order_id is not null").groupBy("order_id").agg(
        F.min("extract_ts").alias("first_seen"), *reached.values())
    closed = F.least("completed_at", "cancelled_at")
    hours = (F.unix_micros(closed) - F.unix_micros("first_seen")) / F.lit(MICROS_PER_HOUR)
    return per_order.withColumn("hours_to_close", hours.cast("double"))


def order_status_daily(orders: DataFrame) -> DataFrame:
    """How many orders stood in each status at the end of every UTC day between the first and the last extract.

    Each order adds one to its status on the day it is extracted and takes it
    back on the day of its next extract, so no order is repeated for the days
    between.  Only the daily changes per status are summed up over time.
    Different statuses at an order's latest extract of a day count once each.
    """
    seen = orders.where("order_id is not null").select(
        "order_id", clean_status().alias("status"), utc_date("extract_ts").alias("day"), "extract_ts")
    per_day = seen.groupBy("order_id", "day", "status").agg(F.max("extract_ts").alias("at")).withColumn(
        "_day", F.unix_date("day"))
    timeline = Window.partitionBy("order_id").orderBy("_day")
    states = (per_day.withColumn("_newest", F.max("at").over(timeline.rangeBetween(0, 0)))
              .withColumn("_until", F.min("day").over(timeline.rangeBetween(1, Window.unboundedFollowing)))
              .where("at = _newest"))
    changes = states.select("status", F.explode(F.array(
        F.struct(F.col("day"), F.lit(1).alias("n")), F.struct(F.col("_until").alias("day"), F.lit(-1).alias("n")))).alias("change"))
    daily = changes.where("change.day is not null").groupBy("status", F.col("change.day").alias("day")).agg(
        F.sum("change.n").alias("n"))
    # From here on there is one row per status and day with a change.
    over_time = Window.partitionBy("status").orderBy("day")
    standing = daily.select(
        "status", "day", F.sum("n").over(over_time.rowsBetween(Window.unboundedPreceding, 0)).alias("orders"),
        F.date_sub(F.lead("day").over(over_time), 1).alias("until"), F.max("day").over(Window.partitionBy()).alias("last"))
    days = F.explode(F.sequence("day", F.coalesce("until", "last")))
    return standing.where("orders > 0").select(days.alias("snapshot_date"), "status", "orders")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers by month of first order, and the share of them who order in each later month.

    An order's customer and date are those of its latest extract; orders that
    lack either drop out.  Orders are reduced to months per customer first, so
    a customer with very many orders is a few rows.
    """
    latest = latest_distinct(orders, "order_id", ["order_id", "customer_id", "order_date"])
    months = latest.where("customer_id is not null and order_date is not null").select(
        "customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    cohorts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    number = lambda day: F.year(day) * 12 + F.month(day)
    active = cohorts.groupBy("cohort_month", (number("month") - number("cohort_month")).cast("int").alias("months_since")).agg(
        F.count("*").alias("customers"))
    # Every customer orders in month 0, so that month has the size of the cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


def bought_together(items: DataFrame) -> DataFrame:
    """Products that share an order: in how many orders, and how much more often than by chance (``lift``).

    Lines without an order or product are left out; repeated lines count once.
    """
    pairs = items.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    a, b = (pairs.withColumnRenamed("product_id", f"product_{side}") for side in "ab")
    together = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders_together"))
    sold = pairs.groupBy("product_id").agg(F.count("*").alias("n"))
    for side in "ab":
        together = together.join(sold.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")),
                                 f"product_{side}")
    all_orders = pairs.agg(F.count_distinct("order_id")).scalar()
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                           (F.col("orders_together").cast("double") * all_orders / chance).alias("lift"))
