"""Orders whose lines never arrive, reported while both streams run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultspark.session import path_exists

DAY_MICROS = 86_400_000_000
LANDED = "order_id long, landed long, is_order boolean, batch long"
REPORT = "order_id long, first_landed_ts timestamp"


def certain_until(landed: DataFrame, days: int = 30) -> int | None:
    """First landings before this time (microseconds) are certain: both streams have moved more than ``days`` past them."""
    times = [row[0] for row in landed.groupBy("is_order").agg(F.max("landed")).select("max(landed)").collect()]
    return min(times) - days * DAY_MICROS if len(times) == 2 and None not in times else None


def orders_without_lines(landed: DataFrame, since: int | None, until: int, days: int = 30) -> DataFrame:
    """order_id and first_landed_ts of each order first landed from ``since`` to before ``until`` that has no line near.

    ``landed`` holds the order_id and landing time (microseconds) of orders
    and of lines.  A line is near if it landed within ``days`` of the order's
    first landing, both ends included.
    """
    reach, time = days * DAY_MICROS, F.col("landed")
    rows = landed.where(F.col("order_id").isNotNull())
    first = rows.where(F.col("is_order") & (time < until)).groupBy("order_id").agg(F.min("landed").alias("first"))
    lines = rows.where(~F.col("is_order") & (time < until + reach))
    if since is not None:
        first, lines = first.where(F.col("first") >= since), lines.where(time >= since - reach)
    lines = lines.select(F.col("order_id").alias("line_order_id"), "landed")
    near = (F.col("order_id") == F.col("line_order_id")) & F.col("landed").between(F.col("first") - reach, F.col("first") + reach)
    return first.join(lines, near, "left_anti").select("order_id", F.timestamp_micros("first").alias("first_landed_ts"))


def missing_lines_stream(orders: DataFrame, lines: DataFrame, sink: str, checkpoint: str, days: int = 30) -> StreamingQuery:
    """Append each order without a line within ``days`` of its first landing to ``sink``, once.

    Takes two streams with ``order_id`` and ``landed_ts``, each in landing
    order.  An order is reported by the first micro-batch after which both have
    moved more than ``days`` past its first landing, and never again, however
    often it is sent.  One stream may run ahead of the other.  Rows without an
    order_id only move time on.

    Order ids and landing times are kept in a table beside the checkpoint, not
    in memory.  A micro-batch judges the orders that have become certain since
    the one before.  If it is repeated after a failure, its rows are stored
    again, which changes nothing, and only reports that ``sink`` lacks are added.
    """
    spark, seen = orders.sparkSession, f"{checkpoint.rstrip('/')}-landed"

    def landed(rows: DataFrame, is_order: bool) -> DataFrame:
        return rows.select("order_id", F.unix_micros("landed_ts").alias("landed"), F.lit(is_order).alias("is_order"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(seen)
        known = spark.read.schema(LANDED).parquet(seen)
        since, until = certain_until(known.where(F.col("batch") < batch_id), days), certain_until(known, days)
        if until is None or until == since:
            found = spark.createDataFrame([], REPORT)
        else:
            found = orders_without_lines(known, since, until, days)
        if path_exists(spark, sink):
            found = found.join(spark.read.schema(REPORT).parquet(sink).select("order_id"), "order_id", "left_anti")
        found.write.mode("append").parquet(sink)

    return (landed(orders, True).union(landed(lines, False)).writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
