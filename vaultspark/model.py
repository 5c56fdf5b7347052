"""Model specifications and the per-run load context.

A warehouse model is a handful of frozen specs: which source feeds exist,
which business keys form hubs, which key tuples form links and which
descriptive columns hang off a hub as a satellite.  Builders in
``vaultspark.operators`` take these specs, so the same code serves any
model; ``vaultspark.retail`` writes the retail model with them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

# Literal lineage values of the retail warehouse.
RECORD_SOURCE = "bronze_layer"
SOURCE_SYSTEM = "sample_data"


@dataclass(frozen=True)
class LoadContext:
    """One load: a single timestamp and load id shared by every table it writes."""

    load_ts: dt.datetime
    load_id: str
    record_source: str = RECORD_SOURCE
    source_system: str = SOURCE_SYSTEM

    @property
    def run_date(self) -> dt.date:
        return self.load_ts.date()

    @staticmethod
    def new() -> "LoadContext":
        now = dt.datetime.now(dt.timezone.utc)
        return LoadContext(load_ts=now, load_id=f"load-{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}")


@dataclass(frozen=True)
class SourceSpec:
    """A landed feed: its bronze table name and declared schema."""

    table: str
    feed: str
    schema: StructType
    keys: tuple[str, ...] = ()


@dataclass(frozen=True)
class HubSpec:
    """A hub: distinct values of one business key of one source."""

    name: str
    source: str
    key: str
    key_alias: str


@dataclass(frozen=True)
class LinkSpec:
    """A link: distinct tuples of business keys that occur together in one source."""

    name: str
    source: str
    keys: tuple[str, ...]
    hubs: tuple[str, ...]


@dataclass(frozen=True)
class SatSpec:
    """A satellite: descriptive attributes of a hub's key."""

    name: str
    source: str
    key: str
    hub: str
    attributes: tuple[str, ...] = field(default_factory=tuple)
