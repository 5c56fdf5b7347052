"""Value distributions kept as small summaries per month, and how far each month is from the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultspark.sources.layout import utc_date
from vaultspark.sources.store import TableStore

# Size of a KLL summary: the share of values up to any point is off by about 0.0025.
SUMMARY_SIZE = 2_000
# Months are compared by the values that cut them into this many equal parts, which adds at most 1 / CUTS.
CUTS = 1_000
SUMMARIES = "value_summaries"
KEYS = ("table_name", "column_name", "load_month")


def value_summaries(table: str, rows: DataFrame, columns: tuple[str, ...], time: str = "extract_ts") -> DataFrame:
    """One row per number column and month (UTC) of ``time``: table_name, column_name, load_month, summary.

    One pass with partial summaries per task, so a month may hold any share of the rows.
    """
    month = F.trunc(utc_date(time), "month").alias("load_month")
    kept = rows.groupBy(month).agg(*(F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(SUMMARY_SIZE)).alias(c) for c in columns))
    named = F.array(*(F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("summary")) for c in columns))
    return kept.select("load_month", F.inline(named)).select(*KEYS, "summary").where(F.kll_sketch_get_n_double("summary") > 0)


def add_summaries(store: TableStore, new: DataFrame) -> None:
    """Merge ``new`` summaries into those that ``store`` keeps; rows summarised before aren't read again."""
    if store.versions(SUMMARIES):
        new = store.read(SUMMARIES).union(new).groupBy(*KEYS).agg(F.kll_merge_agg_double("summary").alias("summary"))
    store.write(new, SUMMARIES)


def value_drift(summaries: DataFrame, moved_above: float = 0.1) -> DataFrame:
    """Per column and month: value_count, ``drift`` from the latest earlier month with values, and whether it moved.

    Drift is the largest difference between the shares of values up to any
    point: 0 for equal distributions, 1 for ranges that don't overlap.  It is
    NULL for a column's first month.
    """
    shares = F.lit([i / CUTS for i in range(1, CUTS + 1)])
    months = Window.partitionBy("table_name", "column_name").orderBy("load_month")
    cut = summaries.select(*KEYS, F.kll_sketch_get_n_double("summary").alias("value_count"),
                           F.kll_sketch_get_quantile_double("summary", shares).alias("now")).withColumn("then", F.lag("now").over(months))

    # Going up through the values of both months, count how many cuts of one month lie below without one of the other.
    steps = cut.where("then is not null").select(*KEYS, F.explode(F.concat(
        F.transform("now", lambda v: F.struct(v.alias("value"), F.lit(1).alias("step"))),
        F.transform("then", lambda v: F.struct(v.alias("value"), F.lit(-1).alias("step"))))).alias("at"))
    upwards = Window.partitionBy(*KEYS).orderBy("value")
    drift = steps.groupBy(*KEYS, F.col("at.value").alias("value")).agg(F.sum("at.step").alias("step")).withColumn(
        "apart", F.abs(F.sum("step").over(upwards))).groupBy(*KEYS).agg((F.max("apart") / CUTS).alias("drift"))
    return cut.join(drift, list(KEYS), "left").select(
        *KEYS, "value_count", "drift", F.coalesce(F.col("drift") > moved_above, F.lit(False)).alias("moved"))
