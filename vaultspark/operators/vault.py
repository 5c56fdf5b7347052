"""Data Vault builders: hubs, links, satellites and their incremental forms.

Every builder is a single aggregation or projection, so Spark runs it with
map-side partial aggregation and one shuffle on the business key; hashing
uses the native ``sha2`` and stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultspark.functions.hashing import composite_hash_key, composite_key_text, hash_key
from vaultspark.model import RECORD_SOURCE
from vaultspark.session import written


# Deals out the rows of a table before their hashes are added: hashes are long and hardly compress.
Arrange = Callable[[DataFrame], DataFrame]


def _as_they_are(rows: DataFrame) -> DataFrame:
    return rows


def _load_time(ts_col: str | None, load_ts: dt.datetime | None) -> Column:
    if ts_col is not None:
        return F.min(ts_col)
    return F.lit(load_ts).cast("timestamp")


def hub(df: DataFrame, key: str, key_alias: str | None = None, ts_col: str | None = "extract_ts",
        load_ts: dt.datetime | None = None, record_source: str = RECORD_SOURCE, arrange: Arrange = _as_they_are) -> DataFrame:
    """One row per distinct business key (NULL kept as one row).

    load_timestamp is the key's first ``ts_col`` value, or the load's time
    when ``ts_col`` is None.
    """
    alias = key_alias or key
    grouped = arrange(df.groupBy(key).agg(_load_time(ts_col, load_ts).alias("load_timestamp")))
    return grouped.select(
        F.col(key).alias(alias),
        hash_key(key).alias("hash_key"),
        F.col("load_timestamp").cast("timestamp").alias("load_timestamp"),
        F.lit(record_source).alias("record_source"),
    )


def hub_hash_column(key: str) -> str:
    """Name of a link's reference to the hub of ``key`` (order_id -> order_hash_key)."""
    base = key[:-3] if key.endswith("_id") else key
    return f"{base}_hash_key"


def link(df: DataFrame, keys: tuple[str, ...] | list[str], delimiter: str = "", ts_col: str | None = "extract_ts",
         load_ts: dt.datetime | None = None, record_source: str = RECORD_SOURCE,
         with_hub_hashes: bool = False, arrange: Arrange = _as_they_are) -> DataFrame:
    """One row per distinct key tuple (NULLs are values), with the link hash.

    Measures are not carried; repeated tuples collapse.  With
    ``with_hub_hashes`` each parent hub's hash is added as ``<entity>_hash_key``.
    """
    keys = list(keys)
    grouped = arrange(df.groupBy(*keys).agg(_load_time(ts_col, load_ts).alias("load_timestamp")))
    cols = [F.col(k) for k in keys] + [composite_hash_key(keys, delimiter).alias("hash_key")]
    if with_hub_hashes:
        cols += [hash_key(k).alias(hub_hash_column(k)) for k in keys]
    cols += [F.col("load_timestamp").cast("timestamp").alias("load_timestamp"),
             F.lit(record_source).alias("record_source")]
    return grouped.select(*cols)


def link_hub_hash_keys(df: DataFrame, keys: tuple[str, ...] | list[str], delimiter: str = "") -> DataFrame:
    """Distinct key tuples with the link hash and each parent hub's hash key."""
    keys = list(keys)
    return df.select(*keys).distinct().select(
        *keys, composite_hash_key(keys, delimiter).alias("hash_key"),
        *[hash_key(k).alias(hub_hash_column(k)) for k in keys])


def hash_map(link_rows: DataFrame, keys: tuple[str, ...] | list[str], old_delimiter: str = "") -> DataFrame:
    """For each pair of a link: its hash under ``old_delimiter``, its present one, and whether another pair shares the old one.

    Returns key_1, key_2, old_hash_key, new_hash_key and old_hash_shared.
    Pairs share an old hash if their joined keys read the same.  Only short
    codes of these texts are shuffled to find candidates; the few texts that
    do occur twice are then looked up.
    """
    first, second = keys
    pairs = link_rows.select(F.col(first).alias("key_1"), F.col(second).alias("key_2"), F.col("hash_key").alias("new_hash_key"),
                             composite_key_text(keys, old_delimiter).alias("_text"))
    texts = pairs.where(F.col("_text").isNotNull()).select("_text", F.xxhash64("_text").alias("_code"))
    codes = written(texts.groupBy("_code").count().where("count > 1").select("_code"))
    shared = written(texts.join(codes, "_code", "left_semi").groupBy("_text").count().where("count > 1").select(
        "_text", F.lit(True).alias("_shared")))
    return pairs.join(shared, "_text", "left").select(
        "key_1", "key_2", F.sha2("_text", 256).alias("old_hash_key"), "new_hash_key", F.coalesce("_shared", F.lit(False)).alias("old_hash_shared"))


def link_measures(lines: DataFrame, keys: tuple[str, ...] | list[str] = ("order_id", "product_id")) -> DataFrame:
    """Measures carried on the order-product link, one row per distinct pair.

    quantity and total_price are summed and unit_price is the largest, NULLs
    skipped, so two lines of one order with the same product merge.
    """
    return lines.groupBy(*keys).agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.max("unit_price").alias("unit_price"),
        F.sum("total_price").cast("decimal(38,2)").alias("total_price"),
    )


def satellite(df: DataFrame, key: str, attributes: tuple[str, ...] | list[str], ts_col: str | None = "extract_ts",
              load_ts: dt.datetime | None = None, record_source: str = RECORD_SOURCE, arrange: Arrange = _as_they_are) -> DataFrame:
    """Snapshot satellite: one row per input row, no dedup or change detection.

    load_timestamp is the row's ``ts_col`` (or the load's time) and
    effective_date equals it.
    """
    load_time = F.col(ts_col) if ts_col is not None else F.lit(load_ts).cast("timestamp")
    rows = arrange(df.select(F.col(key), *[F.col(a) for a in attributes], load_time.cast("timestamp").alias("load_timestamp")))
    return rows.select(
        F.col(key), *[F.col(a) for a in attributes],
        hash_key(key).alias("hash_key"),
        "load_timestamp",
        F.lit(record_source).alias("record_source"),
        F.col("load_timestamp").alias("effective_date"),
    )


def new_hub_keys(existing: DataFrame, incoming: DataFrame, key: str, key_alias: str,
                 ts_col: str = "extract_ts", record_source: str = RECORD_SOURCE) -> DataFrame:
    """Hub rows for non-NULL keys of ``incoming`` that ``existing`` lacks.

    ``existing`` is a hub (keyed by ``key_alias``).  The anti-join runs on the
    hub's hash key; each new key keeps its first incoming time.  Applying the
    same batch again to the appended hub yields nothing.
    """
    candidates = hub(incoming.where(F.col(key).isNotNull()), key, key_alias, ts_col,
                     record_source=record_source)
    return candidates.join(existing.select("hash_key"), "hash_key", "left_anti").select(
        key_alias, "hash_key", "load_timestamp", "record_source")


def new_link_pairs(existing: DataFrame, incoming: DataFrame, keys: tuple[str, ...] | list[str],
                   delimiter: str = "", ts_col: str = "extract_ts",
                   record_source: str = RECORD_SOURCE) -> DataFrame:
    """Link rows for key tuples of ``incoming`` not yet in ``existing``.

    Tuples are compared on the keys themselves, NULL equal to NULL, because
    separator-less hashes can collide and NULL parts give NULL hashes.
    """
    keys = list(keys)
    candidates = link(incoming, keys, delimiter, ts_col, record_source=record_source)
    cond = [candidates[k].eqNullSafe(existing[k]) for k in keys]
    return candidates.join(existing.select(*keys), cond, "left_anti")
