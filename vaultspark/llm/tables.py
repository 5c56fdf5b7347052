"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultspark.session import written

__all__ = ["WORD", "carried", "map_texts", "read", "salted_join", "written"]

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

# Rows per Arrow batch for whole documents, whose sizes differ by orders of magnitude.
TEXT_ROWS_PER_BATCH = 500


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def map_texts(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with batches small enough that long documents fit in memory.

    The batch size is a session setting that Spark reads when the job runs.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_ROWS_PER_BATCH))
    return df.mapInArrow(function, schema)


def salted_join(left: DataFrame, right: DataFrame, key: str, spread: Column, how: str = "inner",
                salts: int = 8) -> DataFrame:
    """Equi-join on ``key`` where one key may hold a large share of ``left``.

    Left rows of a key are dealt over ``salts`` tasks by ``spread``; the right
    side, with one narrow row per key, is repeated for each of them.  The
    repeated rows are shuffled, never broadcast: Spark would judge them by the
    size of the rows before they were repeated, and the driver has to hold them.
    """
    dealt = left.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    repeated = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(repeated.hint("merge"), [key, "_salt"], how).drop("_salt")


def carried(df: DataFrame, *new: str) -> list[Column]:
    """The columns of the struct column ``row``, without those that ``new`` ones replace."""
    taken = {name.lower() for name in new}
    return [F.col("row").getField(name).alias(name) for name in df.schema["row"].dataType.names
            if name.lower() not in taken]
