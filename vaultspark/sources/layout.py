"""Physical layout jobs: CSV export, date partitioning, compaction and Z-order clustering.

Every job writes a new path and reads it back, so the source is never
overwritten while it is being read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}

# A file whose fields may hold line breaks is read by one task, so files are kept small.
ROWS_PER_CSV_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Landing CSV files with a header: ISO dates and UTC timestamps, NULL as an empty field.

    Leading and trailing spaces are kept, and an empty string is written as
    a quoted empty field so it reads back as empty, not NULL.
    """
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_CSV_FILE).csv(path)


# Reading: an unquoted empty field stands for NULL and a quoted one for the
# empty string, so NULL is mapped from a marker no text field contains.
_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read landing CSV files with a declared schema (empty field NULL, quoted empty field '')."""
    return (spark.read.options(**CSV_OPTIONS).option("nullValue", _NULL_MARKER).option("emptyValue", "")
            .option("mode", "FAILFAST").schema(schema).csv(path))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def write_partitioned_by_date(df: DataFrame, path: str, ts_col: str = "extract_ts",
                              part_col: str = "load_date") -> None:
    """Write ``df`` partitioned by the UTC date of ``ts_col``.

    The rebalance hint lets adaptive execution split a date that holds a
    large share of the rows across several writers and merge small dates,
    so neither one huge task nor thousands of tiny files result.
    """
    (df.withColumn(part_col, utc_date(ts_col)).hint("rebalance", part_col)
     .write.mode("errorifexists").partitionBy(part_col).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def compact(spark: SparkSession, src: str, dst: str, n_files: int = 8) -> DataFrame:
    """Rewrite the table at ``src`` as at most ``n_files`` evenly sized files at ``dst``."""
    spark.read.parquet(src).repartition(n_files).write.mode("errorifexists").parquet(dst)
    return spark.read.parquet(dst)


def _scaled(col: Column, lo: Column, hi: Column, bits: int) -> Column:
    """Map a numeric column onto integers 0 .. 2**bits - 1 by its range (NULL -> 0)."""
    top = (1 << bits) - 1
    span = F.greatest(hi - lo, F.lit(1)).cast("double")
    return F.coalesce(F.least(F.floor((col - lo).cast("double") / span * top), F.lit(top)), F.lit(0)).cast("long")


def z_value(cols: list[Column], bits: int = 16) -> Column:
    """Interleave the low ``bits`` bits of each integer column into one Z-order value."""
    terms = []
    k = len(cols)
    for bit in range(bits):
        for j, c in enumerate(cols):
            terms.append(F.shiftleft(F.shiftright(c, bit).bitwiseAND(F.lit(1)), bit * k + j))
    return reduce(lambda a, b: a.bitwiseOR(b), terms)


def _numeric(df: DataFrame, name: str) -> Column:
    data_type = df.schema[name].dataType.simpleString()
    if data_type == "date":
        return F.unix_date(F.col(name)).cast("long")
    if data_type.startswith("timestamp"):
        return F.unix_micros(F.col(name))
    return F.col(name).cast("long")


def zorder(spark: SparkSession, df: DataFrame, columns: list[str], dst: str, n_files: int = 16,
           bits: int = 16) -> DataFrame:
    """Write ``df`` clustered along a Z-order curve of ``columns`` into ``n_files`` files.

    Each column is scaled by its range (one small aggregate), the scaled
    values are bit-interleaved, and range partitioning on the Z value puts
    neighbouring values in the same file, so file-level min/max statistics
    let filters on any of the columns skip most files.
    """
    numeric = df.select("*", *[_numeric(df, c).alias(f"_z{i}") for i, c in enumerate(columns)])
    bounds = numeric.agg(*[F.min(f"_z{i}").alias(f"_lo{i}") for i in range(len(columns))],
                         *[F.max(f"_z{i}").alias(f"_hi{i}") for i in range(len(columns))]).first()
    scaled = [_scaled(F.col(f"_z{i}"), F.lit(bounds[f"_lo{i}"] or 0), F.lit(bounds[f"_hi{i}"] or 0), bits)
              for i in range(len(columns))]
    clustered = (numeric.withColumn("_zvalue", z_value(scaled, bits))
                 .repartitionByRange(n_files, "_zvalue").sortWithinPartitions("_zvalue")
                 .drop("_zvalue", *[f"_z{i}" for i in range(len(columns))]))
    clustered.write.mode("errorifexists").parquet(dst)
    return spark.read.schema(df.schema).parquet(dst)
