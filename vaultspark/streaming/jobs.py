"""The streaming jobs: bronze appends, hub maintenance, status history and daily sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vaultspark.functions.hashing import hash_key
from vaultspark.model import RECORD_SOURCE, SOURCE_SYSTEM
from vaultspark.operators import history, vault


def landing_stream(spark: SparkSession, landing: str, schema: StructType, max_files_per_trigger: int = 64) -> DataFrame:
    """New files of ``landing`` in arrival order, a bounded number per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing))


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def bronze_stream(spark: SparkSession, landing: str, schema: StructType, sink: str, checkpoint: str,
                  max_files_per_trigger: int = 64) -> StreamingQuery:
    """Append landed rows with lineage to bronze, exactly once (file sink with a commit log).

    Every row of a micro-batch shares its ingestion time and load id.
    """
    rows = landing_stream(spark, landing, schema, max_files_per_trigger)
    now = F.current_timestamp()
    out = rows.select("*", now.alias("ingestion_timestamp"), F.lit(SOURCE_SYSTEM).alias("source_system"),
                      F.concat(F.lit("stream-"), F.unix_micros(now).cast("string")).alias("load_id"))
    return (out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def _append_updates(rows: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append the groups that each micro-batch changed, tagged with its batch id.

    A micro-batch replayed after a failure appends the same rows again; the
    readers below collapse them, so nothing is overwritten.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(sink)

    return (rows.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def hub_stream(spark: SparkSession, landing: str, schema: StructType, key: str, key_alias: str, sink: str,
               checkpoint: str, max_files_per_trigger: int = 64) -> StreamingQuery:
    """Maintain the earliest landing time of each non-NULL key; ``hub_keys`` reads the hub.

    The state is one time per key, and each micro-batch touches its own keys
    only.  The order of arrival doesn't matter.
    """
    rows = landing_stream(spark, landing, schema, max_files_per_trigger)
    first = (rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(key_alias))
             .agg(F.min("landed_ts").alias("first_landed")))
    return _append_updates(first, sink, checkpoint)


def hub_keys(spark: SparkSession, sink: str, key_alias: str) -> DataFrame:
    """The hub kept by ``hub_stream``: one row per key with its hash and first landing time."""
    first = spark.read.parquet(sink).groupBy(key_alias).agg(F.min("first_landed").alias("first_landed"))
    return first.select(key_alias, hash_key(key_alias).alias("hash_key"), "first_landed",
                        F.lit(RECORD_SOURCE).alias("record_source"))


def link_stream(spark: SparkSession, landing: str, schema: StructType, keys: tuple[str, ...], sink: str, checkpoint: str,
                max_files_per_trigger: int = 64) -> StreamingQuery:
    """Maintain the earliest extract time of each key tuple; ``link_pairs`` reads the link.

    Each micro-batch appends its own distinct tuples and nothing is kept in
    memory between them.  A batch that is replayed after a failure appends the
    same rows again, which changes no minimum.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(*keys).agg(F.min("extract_ts").alias("extract_ts")).write.mode("append").parquet(sink)

    return (landing_stream(spark, landing, schema, max_files_per_trigger).writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def link_pairs(spark: SparkSession, sink: str, keys: tuple[str, ...], delimiter: str = "") -> DataFrame:
    """The link kept by ``link_stream``: one row per key tuple, NULLs as values, with its hash and first extract time."""
    return vault.link(spark.read.parquet(sink), keys, delimiter)


def observation_stream(spark: SparkSession, landing: str, schema: StructType, key: str, attributes: tuple[str, ...],
                       sink: str, checkpoint: str, max_files_per_trigger: int = 64) -> StreamingQuery:
    """Append (key, extract time, attributes) of every landed row, exactly once and without state.

    Repeats are dropped where the history is read (see ``status_history``),
    so memory doesn't grow with the stream, and a late file that lands after
    newer extracts still takes its place in the history.
    """
    rows = landing_stream(spark, landing, schema, max_files_per_trigger)
    seen = rows.where(F.col(key).isNotNull()).select(key, "extract_ts", *attributes)
    return (seen.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def status_history(observations: DataFrame, key: str = "order_id", value: str = "status") -> DataFrame:
    """Versions of ``value`` per key by extract time with their validity (valid_from, valid_to)."""
    dated = history.end_dated(history.sat_versions(observations, key, (value,)), key=key)
    return dated.select(key, value, F.col("effective_date").alias("valid_from"), F.col("end_date").alias("valid_to"))


def daily_sales_stream(spark: SparkSession, landing: str, schema: StructType, sink: str, checkpoint: str,
                       late_after_days: int = 3, max_files_per_trigger: int = 64) -> StreamingQuery:
    """Daily line revenue counting lines that land within ``late_after_days`` of their date.

    Lateness is decided per row (landed before created_date + N days at
    00:00 UTC), so late rows are tallied instead of dropped; the state is
    one row per day.  ``latest_daily_sales`` reads the newest row per day.
    """
    rows = landing_stream(spark, landing, schema, max_files_per_trigger)
    cutoff = F.timestamp_seconds(F.unix_date(F.date_add(F.col("created_date"), late_after_days)).cast("long") * 86400)
    on_time = F.col("landed_ts") < cutoff
    daily = rows.groupBy("created_date").agg(
        F.count_if(on_time).cast("bigint").alias("lines"),
        F.sum(F.when(on_time, F.col("total_price"))).cast("decimal(38,2)").alias("revenue"),
        F.count_if(~on_time | on_time.isNull()).cast("bigint").alias("late_lines"))

    return _append_updates(daily, sink, checkpoint)


def latest_daily_sales(spark: SparkSession, sink: str) -> DataFrame:
    """The newest row of each day written by ``daily_sales_stream``."""
    rows = spark.read.parquet(sink)
    newest = rows.groupBy("created_date").agg(F.max("_batch").alias("_newest"))
    latest = rows.join(newest, rows["created_date"].eqNullSafe(newest["created_date"])
                       & (rows["_batch"] == newest["_newest"])).select(rows["*"])
    return latest.drop("_batch").distinct()
