"""Jobs over raw dropped files: CSV and JSON-lines parsing with quarantine, type conformance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark.session import new_run_dir
from vaultspark.sources import feeds, landing
from vaultspark.sources.store import TableStore


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.landing_lines(spark, data_dir).where(F.col("file_name").endswith(".csv"))


def json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.landing_lines(spark, data_dir).where(F.col("file_name").endswith(".json"))


def ingested(spark: SparkSession, parsed: landing.Parsed, root: str, table: str) -> landing.Parsed:
    """Write parsed lines under ``root`` and read them back.

    Lines are parsed once: valid rows go to one partition of the table and
    quarantined lines to another, and a reader of one skips the files of the other.
    """
    store = TableStore(spark, root)
    store.write(parsed.rows, table, ("outcome",))
    return landing.Parsed(store.read(table), parsed.columns)


def landing_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dropped customer CSV files; write valid rows to bronze and bad lines to quarantine."""
    return ingested(spark, landing.parse_csv_lines(csv_lines(spark, data_dir)), new_run_dir(spark, "landing-csv"), "customers_csv").valid


def landing_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dropped order JSON-lines files; write valid orders and quarantine the rest."""
    return ingested(spark, landing.parse_json_lines(json_lines(spark, data_dir)), new_run_dir(spark, "landing-json"), "orders_json").valid


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer CSV fields cast to the declared types, NULL where a value does not fit."""
    return landing.conform_csv_lines(csv_lines(spark, data_dir))


def dq_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared customer CSV column: non-empty values and those that do not fit the type."""
    return landing.type_failures(csv_lines(spark, data_dir))
