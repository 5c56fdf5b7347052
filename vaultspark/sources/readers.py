"""Readers for landed sources other than Parquet: CSV, JSON and relational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv_source(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Landed CSV files with a header.

    With a declared schema values keep their declared types (zip codes stay
    text with leading zeros, money stays decimal); without one the types are
    inferred, which costs an extra pass and turns '00501' into 501.
    """
    reader = spark.read.option("header", "true").option("escape", '"').option("dateFormat", "yyyy-MM-dd")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_json_source(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Landed JSON-lines files with a declared schema; malformed lines become NULL rows
    that the caller can route to quarantine through ``_corrupt_record`` if it declares it."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, num_partitions: int,
              properties: dict[str, str] | None = None, lower: int | None = None,
              upper: int | None = None) -> DataFrame:
    """A relational table read in ``num_partitions`` parallel key ranges.

    Without explicit bounds, one pushed-down query asks the database for the
    key's minimum and maximum.  Rows outside the bounds are still read (the
    first and last ranges are open), so bounds only affect balance.
    """
    props = dict(properties or {})
    if lower is None or upper is None:
        bounds = spark.read.jdbc(url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                      f"FROM {table}) b", properties=props).first()
        lower = int(bounds["lo"]) if bounds["lo"] is not None else 0
        upper = int(bounds["hi"]) if bounds["hi"] is not None else 0
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=max(upper, lower + 1),
                           numPartitions=num_partitions, properties=props)
