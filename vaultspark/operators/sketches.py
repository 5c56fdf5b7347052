"""Fixed-memory estimates: distinct counts, quantiles and frequent items.

Each runs in one distributed pass with a bounded-size sketch per task,
merged on the way to the driver: HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles, and the
Karp-Papadimitriou-Shenker counters behind ``freqItems`` for frequent items.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(columns: dict[str, tuple[DataFrame, str]], rsd: float = 0.01) -> DataFrame:
    """(table_name, key_name, approx_distinct) with relative standard error ``rsd``."""
    frames = [df.agg(F.approx_count_distinct(key, rsd).cast("bigint").alias("approx_distinct"))
              .select(F.lit(table).alias("table_name"), F.lit(key).alias("key_name"), "approx_distinct")
              for table, (df, key) in columns.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def approx_quantiles(df: DataFrame, column: str, probabilities: tuple[float, ...], alias: str = "value",
                     accuracy: int = 10_000) -> DataFrame:
    """One row per probability with a value of the column whose rank is within
    ``1 / accuracy`` of the requested rank (values come from the input)."""
    data_type = df.schema[column].dataType
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    agg = df.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, probs, accuracy).alias("_values"))
    return agg.select(F.inline(F.arrays_zip(probs.alias("p"), F.col("_values").alias("v")))).select(
        F.col("p").cast("double").alias("p"), F.col("v").cast(data_type).alias(alias))


def heavy_hitters(df: DataFrame, column: str, support: float, count_alias: str = "count",
                  slack: float = 0.9) -> DataFrame:
    """Values occurring on at least ``support`` of all rows, with their exact counts.

    ``freqItems`` at ``slack * support`` returns every value above that
    frequency (plus false positives) using at most ``1 / (slack * support)``
    counters per task, so the candidate list is bounded by the parameter, not
    by the data.  A second pass counts only the candidates exactly and keeps
    those at or above the threshold.  NULL values count in the total only.
    """
    spark = df.sparkSession
    data_type = df.schema[column].dataType
    candidates = df.select(column).freqItems([column], support * slack).collect()[0][0]
    candidates = [c for c in candidates if c is not None]
    if not candidates:
        return spark.createDataFrame([], f"{column} {data_type.simpleString()}, {count_alias} bigint")
    # One pass: a group per candidate, and one group of all other rows, which counts in the total only.
    candidate = F.when(F.col(column).isin(candidates), F.col(column))
    counted = df.groupBy(candidate.alias(column)).agg(F.count(F.lit(1)).alias(count_alias))
    total = F.sum(count_alias).over(Window.partitionBy())
    return (counted.withColumn("_n", total)
            .where(F.col(column).isNotNull() & (F.col(count_alias) >= F.lit(support) * F.col("_n")))
            .select(column, F.col(count_alias).cast("bigint").alias(count_alias)))
