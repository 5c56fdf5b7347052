"""Latest state per key.

``rank() == 1`` over (key, time descending) keeps every row tied at a key's
latest time.  Spark plans it as a partial WindowGroupLimit before the
shuffle, so each map task already drops the rows older than its local
maximum; only the surviving rows cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str, ts: str = "extract_ts") -> DataFrame:
    """Rows at their key's highest ``ts``, ties and exact repeats kept; NULL keys
    and NULL times dropped."""
    w = Window.partitionBy(key).orderBy(F.col(ts).desc())
    return (df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
            .withColumn("_rank", F.rank().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def latest_distinct(df: DataFrame, key: str, columns: list[str] | tuple | None = None,
                    ts: str = "extract_ts") -> DataFrame:
    """Distinct rows of ``columns`` (default: all) among a key's latest rows."""
    latest = latest_rows(df, key, ts)
    if columns is not None:
        latest = latest.select(*columns)
    return latest.distinct()


def current_lines(items: DataFrame, line_key: str = "order_item_id", ts: str = "extract_ts") -> DataFrame:
    """Current order lines: per line id the distinct rows at its latest extract.

    Re-sends and corrections of a line collapse to the latest version and
    exact repeats count once.
    """
    return latest_distinct(items, line_key, None, ts)
