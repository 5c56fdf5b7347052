"""Price changes of products and what they did to sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultspark.sources.layout import utc_date


def price_changes(products: DataFrame) -> DataFrame:
    """product_id, changed_at, old_price and new_price; a first price is no change, nor is one that is sent again.

    Of several prices in one extract the largest counts; extracts without a price are skipped.
    """
    prices = (products.where("product_id is not null and price is not null").groupBy("product_id", "extract_ts")
              .agg(F.max("price").alias("new_price")))
    before = F.lag("new_price").over(Window.partitionBy("product_id").orderBy("extract_ts"))
    return prices.withColumn("old_price", before).where("old_price != new_price").select(
        "product_id", F.col("extract_ts").alias("changed_at"), "old_price", "new_price")


def sales_around(changes: DataFrame, sales: DataFrame, days: int = 30) -> DataFrame:
    """``changes`` with quantity and revenue of the ``days`` before the change and of those from its date on.

    Sales are summed per product and day first.  Each change then looks up its
    days by equality, so a product with most sales or many changes stays cheap.
    """
    daily = sales.where("date_key is not null").groupBy("product_id", F.col("date_key").alias("_day")).agg(
        F.sum("quantity").alias("_quantity"), F.sum("line_total").alias("_revenue"))
    at = F.explode(F.sequence(F.lit(-days), F.lit(days - 1)))
    looked_up = changes.withColumn("_from_change", at).withColumn(
        "_day", F.date_add(utc_date("changed_at"), F.col("_from_change"))).join(daily, ["product_id", "_day"], "left")

    def total(column: str, when, kind: str):
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0)).cast(kind)

    before, after = F.col("_from_change") < 0, F.col("_from_change") >= 0
    return looked_up.groupBy(*changes.columns).agg(
        total("_quantity", before, "bigint").alias("quantity_before"), total("_quantity", after, "bigint").alias("quantity_after"),
        total("_revenue", before, "decimal(38,2)").alias("revenue_before"), total("_revenue", after, "decimal(38,2)").alias("revenue_after"))
