"""Global ordering without funnelling all rows into one task.

A window with no partition key sorts every row in a single task.  Instead
the rows are range-partitioned and sorted across the cluster, each
partition reports one small count row (collected: one row per partition),
and a partition's positions start after the counts of the partitions before
it.  The sorted frame is checkpointed first so that the partition a row is
counted in is the partition it is numbered in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultspark.session import checkpointed


def _sorted_with_offsets(df: DataFrame, order: list[Column], count: Column) -> tuple[DataFrame, DataFrame]:
    """Range-sort ``df``, checkpoint it with its partition id, and build per-partition offsets of ``count``."""
    spark = df.sparkSession
    sorted_df = checkpointed(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()))
    counts = sorted_df.groupBy("_pid").agg(count.alias("_count")).collect()  # one row per partition
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["_count"]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    return sorted_df, offset_df


def row_index(df: DataFrame, order: list[Column], index_col: str = "index") -> DataFrame:
    """Add ``index_col`` = 1-based position of each row in ``order``."""
    sorted_df, offsets = _sorted_with_offsets(df, order, F.count(F.lit(1)))
    w = Window.partitionBy("_pid").orderBy(*order)
    return (sorted_df.join(offsets, "_pid")
            .withColumn(index_col, F.col("_offset") + F.row_number().over(w))
            .drop("_pid", "_offset"))


def dense_rank_desc(df: DataFrame, value: str, rank_col: str = "rank", nulls_last: bool = True) -> DataFrame:
    """Add ``rank_col`` = dense rank of ``value`` descending (equal values share a rank).

    Range partitioning sends equal values to the same partition, so the
    distinct values per partition give each partition's rank offset.  NULL
    values rank after every non-NULL value when ``nulls_last``.
    """
    col = F.col(value)
    order = [col.desc_nulls_last() if nulls_last else col.desc_nulls_first()]
    distinct_values = F.count_distinct(col) + F.max(col.isNull().cast("int"))
    sorted_df, offsets = _sorted_with_offsets(df, order, distinct_values)
    w = Window.partitionBy("_pid").orderBy(*order)
    return (sorted_df.join(offsets, "_pid")
            .withColumn(rank_col, (F.col("_offset") + F.dense_rank().over(w)).cast("int"))
            .drop("_pid", "_offset"))
