"""Quality of each load compared with the loads before it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultspark.sources.layout import utc_date


def first_seen(parent: DataFrame, key: str) -> DataFrame:
    """(key, first_date): the first load date that holds each key of ``parent``."""
    return parent.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(utc_date("extract_ts")).alias("first_date"))


def load_failures(entity: str, rows: DataFrame, keys: tuple[str, ...], parents: dict[str, DataFrame]) -> DataFrame:
    """entity, load_date, check_name, rows_checked and rows_failed of every load (UTC date of extract_ts).

    null_keys fails rows with a NULL key column, repeated_keys all rows whose
    keys occur more than once in the load, and unknown_parents, for entities
    with ``parents`` (key column to ``first_seen``), rows whose parent hadn't
    been loaded by then.

    Rows are counted per load and keys first.  Parents are looked up once per
    load and key, and only unknown ones, normally few, meet the rows again.
    """
    counted = rows.groupBy(utc_date("extract_ts").alias("load_date"), *keys).agg(F.count("*").alias("rows"))
    unknown = F.lit(False)
    for key, seen in parents.items():
        mark = f"_no_{key}"
        missing = (rows.where(F.col(key).isNotNull()).select(utc_date("extract_ts").alias("load_date"), key).distinct()
                   .join(seen, key, "left").where("first_date is null or first_date > load_date")
                   .select("load_date", key, F.lit(True).alias(mark)))
        counted = counted.join(missing, ["load_date", key], "left")
        unknown = unknown | F.coalesce(F.col(mark), F.lit(False))
    failed = {"null_keys": reduce(lambda a, b: a | b, (F.col(k).isNull() for k in keys)), "repeated_keys": F.col("rows") > 1}
    if parents:
        failed["unknown_parents"] = unknown
    totals = counted.groupBy("load_date").agg(
        F.sum("rows").alias("rows_checked"), *(F.sum(F.when(bad, F.col("rows")).otherwise(0)).alias(name) for name, bad in failed.items()))
    checks = F.array(*(F.struct(F.lit(name).alias("check_name"), F.col("rows_checked"), F.col(name).alias("rows_failed")) for name in failed))
    return totals.select(F.lit(entity).alias("entity"), "load_date", F.inline(checks))


def with_alerts(failures: DataFrame, times_worse: int = 2) -> DataFrame:
    """Add each load's failed_share, the usual_share of all earlier loads together, and an alert.

    The alert compares exact products of counts, so a share of just
    ``times_worse`` times the usual one raises none.
    """
    earlier = Window.partitionBy("entity", "check_name").orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    usual = failures.withColumns({"_checked": F.sum("rows_checked").over(earlier), "_failed": F.sum("rows_failed").over(earlier)})
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("rows_checked", "rows_failed", "_checked", "_failed")}
    worse = exact["rows_failed"] * exact["_checked"] > exact["_failed"] * exact["rows_checked"] * times_worse
    return usual.select("entity", "load_date", "check_name", "rows_checked", "rows_failed",
                        (F.col("rows_failed") / F.col("rows_checked")).alias("failed_share"),
                        (F.col("_failed") / F.col("_checked")).alias("usual_share"), F.coalesce(worse, F.lit(False)).alias("alert"))
