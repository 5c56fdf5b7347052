"""Find the rows that differ between two tables, looking at rows only where checksums disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultspark.session import checkpointed

# Parts that each part of a table is cut into, and how often; two levels make about a million parts.
FANOUT = 1024
LEVELS = 2


def _digest(columns: list[str]) -> Column:
    """A number for all values of a row. The hash skips NULLs, so it is told where they are."""
    return F.xxhash64(*(part for c in columns for part in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())))


def _part(level: int) -> Column:
    return F.pmod("_place", F.lit(FANOUT**level))


def differing_parts(source: DataFrame, copy: DataFrame, columns: list[str], levels: int = LEVELS) -> DataFrame:
    """The lowest parts (``part``) of a tree of checksums in which two tables, dealt by ``_place``, disagree.

    The tree is compared from the top.  Only parts that disagree are cut
    further, so equal tables cost one pass that shuffles FANOUT rows a task.
    """
    parts = None
    for level in range(1, levels + 1):
        def checksums(df: DataFrame, side: str) -> DataFrame:
            rows = df if parts is None else df.join(parts, _part(level - 1) == parts["part"], "left_semi")
            return rows.groupBy(_part(level).alias("part")).agg(
                F.count("*").alias(f"{side}_rows"), F.sum(_digest(columns).cast("decimal(38,0)")).alias(f"{side}_sum"))

        both = checksums(source, "source").join(checksums(copy, "copy"), "part", "full")
        same = F.col("source_rows").eqNullSafe(F.col("copy_rows")) & F.col("source_sum").eqNullSafe(F.col("copy_sum"))
        parts = checkpointed(both.where(~same).select("part"))
    return parts


def row_differences(source: DataFrame, copy: DataFrame, key: list[str], levels: int = LEVELS) -> DataFrame:
    """Each distinct row that occurs a different number of times in two tables, with ``source_count`` and ``copy_count``.

    Rows are equal if all columns are; NULL equals NULL.  Rows are dealt by
    ``key``, so the versions of a changed row meet.  Tables with the same
    columns in another order can be compared.
    """
    columns = source.columns
    source, copy = (df.select(*columns).withColumn("_place", _digest(key)) for df in (source, copy))
    parts = differing_parts(source, copy, columns, levels)
    sides = [df.join(parts, _part(levels) == parts["part"], "left_semi").select(*columns, F.lit(s).alias("_s"), F.lit(c).alias("_c"))
             for df, s, c in ((source, 1, 0), (copy, 0, 1))]
    counted = reduce(DataFrame.union, sides).groupBy(*columns).agg(
        F.sum("_s").cast("bigint").alias("source_count"), F.sum("_c").cast("bigint").alias("copy_count"))
    return counted.where("source_count != copy_count")
