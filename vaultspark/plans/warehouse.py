"""The layered warehouse run: feeds -> bronze -> vault (silver) -> star (gold).

One ``Warehouse`` is one load: a single LoadContext (one timestamp and load
id for every table), and one folder per layer.  Independent table writes of
a layer are submitted concurrently so small tables do not leave the cluster
idle while a large one finishes.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark import retail
from vaultspark.model import LoadContext, SourceSpec
from vaultspark.operators import marts, vault
from vaultspark.operators.latest import latest_distinct
from vaultspark.session import new_run_dir
from vaultspark.sources import feeds
from vaultspark.sources.layout import utc_date
from vaultspark.sources.store import TableStore

LINEAGE_COLUMNS = ("ingestion_timestamp", "source_system", "source_file", "load_id")

log = logging.getLogger(__name__)


def add_lineage(df: DataFrame, ctx: LoadContext, source_file: str | None = None) -> DataFrame:
    """Bronze lineage: ingestion time, source system and load id of the run.

    A feed that already carries ``source_file`` keeps it; otherwise the
    given name (or the file each row was read from) is added.
    """
    cols = {
        "ingestion_timestamp": F.lit(ctx.load_ts).cast("timestamp"),
        "source_system": F.lit(ctx.source_system),
        "load_id": F.lit(ctx.load_id),
    }
    if "source_file" not in df.columns:
        cols["source_file"] = F.lit(source_file) if source_file else F.col("_metadata.file_name")
    return df.withColumns(cols)


def run_concurrently(tasks: dict[str, Callable[[], object]], max_workers: int = 8) -> dict[str, object]:
    """Run independent Spark actions from several threads; exceptions are returned as values."""
    def guarded(fn):
        try:
            return fn()
        except Exception as exc:  # reported per table by the callers
            return exc
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(tasks)))) as pool:
        futures = {name: pool.submit(guarded, fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def vault_snapshot_tables(source: Callable[[str], DataFrame], delimiter: str = retail.LINK_DELIMITER,
                          names: tuple[str, ...] | None = None, by_load_date: bool = False) -> dict[str, DataFrame]:
    """The snapshot vault tables (all eight, or ``names``) built lazily from ``source(bronze_table_name)``.

    With ``by_load_date`` rows are dealt by the UTC date of their
    load_timestamp, large dates to several tasks.
    """
    def arrange(rows: DataFrame) -> DataFrame:
        return rows.withColumn("load_date", utc_date("load_timestamp")).hint("rebalance", "load_date") if by_load_date else rows

    wanted = lambda spec: names is None or spec.name in names
    out: dict[str, DataFrame] = {}
    for h in filter(wanted, retail.HUBS):
        out[h.name] = vault.hub(source(h.source), h.key, h.key_alias, arrange=arrange)
    for link_spec in filter(wanted, retail.LINKS):
        out[link_spec.name] = vault.link(source(link_spec.source), link_spec.keys, delimiter, arrange=arrange)
    for s in filter(wanted, retail.SATELLITES):
        out[s.name] = vault.satellite(source(s.source), s.key, s.attributes, arrange=arrange)
    return out


def ingest_succeeded(results: list[tuple[str, str, int]]) -> bool:
    """Overall status of an ingestion: true only when every table loaded."""
    return all(status == "success" for _, status, _ in results)


@dataclass
class Warehouse:
    """One load of the retail warehouse under ``root``."""

    spark: SparkSession
    root: str
    ctx: LoadContext = field(default_factory=LoadContext.new)
    fmt: str = "parquet"
    delimiter: str = retail.LINK_DELIMITER

    @staticmethod
    def fresh(spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        return Warehouse(spark, new_run_dir(spark, label))

    @property
    def bronze(self) -> TableStore:
        return TableStore(self.spark, f"{self.root}/bronze", self.fmt)

    @property
    def silver(self) -> TableStore:
        return TableStore(self.spark, f"{self.root}/silver", self.fmt)

    @property
    def gold(self) -> TableStore:
        return TableStore(self.spark, f"{self.root}/gold", self.fmt)

    # -- bronze -------------------------------------------------------------
    def ingest(self, data_dir: str, tables: tuple[str, ...] | None = None,
               reader: Callable[[SourceSpec], DataFrame] | None = None) -> list[tuple[str, str, int]]:
        """Load each feed unchanged plus lineage into its bronze table.

        ``reader`` reads one source (default: the Parquet feed under
        ``data_dir`` with its declared schema; ``sources.readers`` has CSV
        and JSON readers).  A feed that cannot be read or written is
        reported 'failed', with its error in the log, and the others still load.  Returns
        (table_name, status, rows_written).
        """
        specs = [s for s in retail.SOURCES if tables is None or s.table in tables]
        if reader is None:
            def reader(spec: SourceSpec) -> DataFrame:
                return feeds.read_table(self.spark, data_dir, spec.feed, spec.schema)

        def task(spec):
            return lambda: self.bronze.write(add_lineage(reader(spec), self.ctx), spec.table)
        results = run_concurrently({s.table: task(s) for s in specs})
        out = []
        for s in specs:
            r = results[s.table]
            if isinstance(r, Exception):
                log.error("bronze table %s was not loaded: %s", s.table, r)
            out.append((s.table, "failed", 0) if isinstance(r, Exception) else (s.table, "success", int(r)))
        return out

    def bronze_table(self, table: str) -> DataFrame:
        return self.bronze.read(table)

    # -- silver -------------------------------------------------------------
    def vault_tables(self, source: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
        """The eight snapshot vault tables built lazily from ``source(table)``."""
        return vault_snapshot_tables(source, self.delimiter)

    def build_vault(self, by_load_date: bool = False) -> dict[str, int]:
        """Read bronze, write the three hubs, two links and three satellites.

        Tables whose bronze source is missing are left out; a failed write is
        raised.  With ``by_load_date`` each table is partitioned by
        ``load_date``, the UTC date of its rows' load_timestamp; large dates
        are split over several writers.
        """
        present = {s.table for s in retail.SOURCES if self.bronze.exists(s.table)}
        specs = [*retail.HUBS, *retail.LINKS, *retail.SATELLITES]
        some = {table: self.bronze_table(table) for table in present}
        tables = vault_snapshot_tables(some.__getitem__, self.delimiter, tuple(s.name for s in specs if s.source in present), by_load_date)
        partition_by = ()
        if by_load_date:
            partition_by = ("load_date",)
            tables = {name: df.withColumn("load_date", utc_date("load_timestamp")) for name, df in tables.items()}
        results = run_concurrently({name: (lambda n=name, df=df: self.silver.write(df, n, partition_by))
                                    for name, df in tables.items()})
        for name, r in results.items():
            if isinstance(r, Exception):
                raise r
        return {name: int(r) for name, r in results.items()}

    # -- gold ---------------------------------------------------------------
    def star_tables(self) -> dict[str, DataFrame]:
        """Dimensions and placeholder facts built lazily from the written vault."""
        silver = self.silver
        customers = silver.read("sat_customer_details").withColumnRenamed("load_timestamp", "extract_ts")
        products = silver.read("sat_product_details").withColumnRenamed("load_timestamp", "extract_ts")
        orders = silver.read("sat_order_details").withColumnRenamed("load_timestamp", "extract_ts")
        pairs = silver.read("link_order_product").select("order_id", "product_id")
        latest = latest_distinct(orders, "order_id", ["order_id", *retail.ORDER_ATTRIBUTES])
        return {
            "dim_date": marts.dim_date(orders),
            "dim_customer": marts.dim_customer(customers, self.ctx),
            "dim_product": marts.dim_product(products, self.ctx),
            "fact_sales": marts.fact_sales(pairs, self.ctx),
            "fact_order_summary": marts.fact_order_summary(latest, marts.order_item_rollup(pairs), self.ctx),
        }

    def build_star(self) -> dict[str, int]:
        tables = self.star_tables()
        results = run_concurrently({name: (lambda n=name, df=df: self.gold.write(df, n))
                                    for name, df in tables.items()})
        for name, r in results.items():
            if isinstance(r, Exception):
                raise r
        return {name: int(r) for name, r in results.items()}
