"""Warehouse tables addressed as a root folder plus a table name.

Every write of a table makes a new version folder, and readers take the newest
complete one.  So a rerun at the same root replaces each table without
removing anything, and readers never see half a write.  The row count of a
write is observed while writing, so no second scan is needed.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vaultspark.session import COMPRESSION


@dataclass(frozen=True)
class TableStore:
    """Tables of one layer (bronze, silver or gold) under ``root``."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    written: dict[str, list[str]] = field(default_factory=dict, compare=False)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def versions(self, name: str) -> list[str]:
        """Complete versions of a table, oldest first."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.path(name))
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        done = files.globStatus(jvm.org.apache.hadoop.fs.Path(folder, "version-*/_SUCCESS")) or []
        return sorted(status.getPath().getParent().getName() for status in done)

    def newest(self, name: str) -> str:
        """Folder of the newest complete version; of an absent table, one that doesn't exist."""
        return f"{self.path(name)}/{(self.versions(name) or ['version-none'])[-1]}"

    def read(self, name: str) -> DataFrame:
        """The newest complete version; an absent table raises, as an absent path does."""
        return self.spark.read.format(self.fmt).load(self.newest(name))

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = (), options: dict[str, str] | None = None) -> int:
        """Write ``df`` as the new version of table ``name`` and return the rows written."""
        obs = Observation(f"rows_{name}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(self.fmt).options(**({"compression": COMPRESSION} if self.fmt in ("parquet", "orc") else {}) | (options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        version = f"version-{time.time_ns():020d}"
        writer.save(f"{self.path(name)}/{version}")
        self.written.setdefault(name, []).append(version)
        return int(obs.get["rows"])

    def drop_replaced(self, name: str) -> list[str]:
        """Remove the versions of ``name`` that this object wrote and has since replaced.

        Versions that other runs wrote are left alone and returned, so that
        their owner can remove them.
        """
        jvm, mine = self.spark.sparkContext._jvm, self.written.get(name, [])
        while len(mine) > 1:
            folder = jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/{mine[0]}")
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
            mine.pop(0)
        return [v for v in self.versions(name) if v not in mine]

    def exists(self, name: str) -> bool:
        try:
            self.read(name).schema
            return True
        except Exception:  # an absent or unreadable table
            return False
