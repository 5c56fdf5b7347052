"""Data-quality checks that return their findings as DataFrames.

Each table is scanned once per check: all column tests of a table are
folded into a single aggregate, and the per-table results are stacked with
``unionByName`` so Spark runs the scans of several tables as one job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultspark.functions.hashing import composite_hash_key, composite_key_text, hash_key
from vaultspark.session import written


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _side_by_side(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two one-row aggregates with different columns into one row (no cross join)."""
    cols_a, cols_b = a.columns, b.columns

    def nulls(df: DataFrame, cols: list[str]) -> list[Column]:
        return [F.lit(None).cast(df.schema[c].dataType).alias(c) for c in cols]
    stacked = a.select(*cols_a, *nulls(b, cols_b)).unionByName(b.select(*nulls(a, cols_a), *cols_b))
    return stacked.agg(*[F.max(c).alias(c) for c in cols_a + cols_b])


def _count_nulls(c: str) -> Column:
    return F.count_if(F.col(c).isNull())


def key_nulls(tables: dict[str, DataFrame], keys: dict[str, tuple[str, ...]]) -> DataFrame:
    """(table_name, column_name, total_rows, null_count) for each key column."""
    frames = []
    for name, df in tables.items():
        cols = keys[name]
        agg = df.agg(F.count(F.lit(1)).alias("total_rows"),
                     *[_count_nulls(c).alias(f"_n_{i}") for i, c in enumerate(cols)])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{i}").alias("null_count"))
                          for i, c in enumerate(cols)])
        frames.append(agg.select(F.lit(name).alias("table_name"), "total_rows", F.inline(pairs)))
    return _stack(frames).select("table_name", "column_name", "total_rows",
                                 F.col("null_count").cast("bigint").alias("null_count"))


def duplicate_groups(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Number of key tuples (NULL equal to NULL) occurring in more than one row."""
    return (df.groupBy(*keys).count()
            .agg(F.count_if(F.col("count") > 1).cast("bigint").alias("duplicate_groups")))


def duplicate_keys(tables: dict[str, DataFrame], keys: dict[str, tuple[str, ...]]) -> DataFrame:
    return _stack([duplicate_groups(df, keys[name]).select(F.lit(name).alias("table_name"), "duplicate_groups")
                   for name, df in tables.items()])


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) per table, computed in one job."""
    return _stack([df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in tables.items()])


def volume(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table plus a 'total' row."""
    return (row_counts(tables).rollup("table_name").agg(F.sum("row_count").cast("bigint").alias("row_count"))
            .select(F.coalesce("table_name", F.lit("total")).alias("table_name"), "row_count"))


def null_cells(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL cells over every column of each table."""
    frames = []
    for name, df in tables.items():
        total = reduce(lambda a, b: a + b, [_count_nulls(c) for c in df.columns]) if df.columns else F.lit(0)
        frames.append(df.agg(total.cast("bigint").alias("null_cells")).select(F.lit(name).alias("table_name"),
                                                                              "null_cells"))
    return _stack(frames)


def completeness(tables: dict[str, DataFrame]) -> DataFrame:
    return null_cells(tables).withColumn("complete", F.col("null_cells") == 0)


def foreign_key_check(name: str, child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Valid and total child rows for one foreign key; a NULL key is never valid.

    Child rows are counted per key first, so a key carried by a large share
    of the rows is one row in the join.
    """
    per_key = child.groupBy(child_key).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("_pk")).distinct()
    joined = per_key.join(parents, per_key[child_key] == parents["_pk"], "left")
    return joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("_pk").isNotNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("valid_rows"),
    ).select(F.lit(name).alias("check_name"), "total_rows", "valid_rows",
             (F.col("total_rows") - F.col("valid_rows")).alias("orphan_rows"),
             (F.col("total_rows") == F.col("valid_rows")).alias("passed"))


def unique_keys(columns: dict[str, DataFrame]) -> DataFrame:
    """Exact distinct non-NULL values of each named key column."""
    return _stack([df.select(key).where(F.col(key).isNotNull()).distinct()
                   .agg(F.count(F.lit(1)).alias("distinct_keys"))
                   .select(F.lit(key).alias("key_name"), "distinct_keys")
                   for key, df in columns.items()])


def ranges(tables: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Min and max of the named columns of each table over non-NULL values, written as text."""
    frames = []
    for name, (df, cols) in tables.items():
        found = df.agg(F.array(*[F.struct(F.lit(c).alias("column_name"), F.min(c).cast("string").alias("min_value"),
                                          F.max(c).cast("string").alias("max_value")) for c in cols]).alias("_ranges"))
        frames.append(found.select(F.lit(name).alias("table_name"), F.inline("_ranges")))
    return _stack(frames)


def reconcile_counts(manifest: DataFrame, delivered: DataFrame) -> DataFrame:
    """Announced against delivered rows per file.

    ``delivered`` is (file_name, entity, delivered_rows).  A file announced
    several times uses its latest announcement (the larger count on a tie).
    """
    announced = manifest.groupBy("file_name").agg(
        F.max_by(F.struct("expected_rows", "entity"), F.struct("announced_ts", "expected_rows")).alias("_a"))
    announced = announced.select("file_name", F.col("_a.expected_rows").alias("expected_rows"),
                                 F.col("_a.entity").alias("_m_entity"))
    joined = announced.join(delivered.withColumnRenamed("entity", "_d_entity"), "file_name", "full")
    status = (F.when(F.col("delivered_rows").isNull(), "missing")
              .when(F.col("expected_rows").isNull(), "unannounced")
              .when(F.col("expected_rows") == F.col("delivered_rows"), "match")
              .otherwise("count_mismatch"))
    return joined.select(
        "file_name", F.coalesce("_m_entity", "_d_entity").alias("entity"),
        F.col("expected_rows").cast("bigint").alias("expected_rows"),
        F.coalesce(F.col("delivered_rows"), F.lit(0)).cast("bigint").alias("delivered_rows"),
        status.alias("status"))


def vault_integrity(hubs: dict[str, DataFrame], links: dict[str, tuple[DataFrame, tuple[str, ...], tuple[str, ...]]],
                    sats: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Duplicate primary keys and rows without a parent hub, per vault table.

    ``links`` maps a link to (frame, keys, parent hub names); ``sats`` maps a
    satellite to (frame, parent hub name).  Hub and link keys are hash_key,
    satellite keys (hash_key, load_timestamp).

    Repeated keys are sought by short codes, and only keys whose code repeats
    are compared.  Hashes are compared as bytes, half as long as their digits.  Each key of a
    link is looked up in its hub once, however many rows hold it; the keys that
    lack a parent are written, so that Spark knows how few they are.
    """
    def packed(digest: str | Column) -> Column:
        text = F.col(digest) if isinstance(digest, str) else digest
        return F.when(text.rlike("^[0-9a-f]{64}$"), F.unhex(text)).otherwise(F.encode(text, "UTF-8"))

    def dups(df: DataFrame, pk: list[str]) -> DataFrame:
        keyed = df.where(F.col("hash_key").isNotNull()).select(*pk, F.xxhash64(*pk).alias("_code"))
        codes = written(keyed.groupBy("_code").count().where("count > 1").select("_code"))
        return (keyed.join(codes, "_code", "left_semi").groupBy(*pk).count()
                .agg(F.count_if(F.col("count") > 1).cast("bigint").alias("duplicate_keys")))

    def hub_hashes(name: str) -> DataFrame:
        return hubs[name].where(F.col("hash_key").isNotNull()).select(packed("hash_key").alias("hash_key")).distinct()

    frames = []
    for name, df in hubs.items():
        frames.append(dups(df, ["hash_key"]).select(F.lit(name).alias("table_name"), "duplicate_keys",
                                                    F.lit(0).cast("bigint").alias("orphan_rows")))
    for name, (df, keys, parents) in links.items():
        marked, orphan = df.select(*keys), F.lit(False)
        for i, (k, parent) in enumerate(zip(keys, parents, strict=True)):
            used = df.where(F.col(k).isNotNull()).select(k).distinct().withColumn("hash_key", packed(hash_key(k)))
            lost = written(used.join(hub_hashes(parent), "hash_key", "left_anti").select(k, F.lit(True).alias(f"_lost{i}")))
            marked = marked.join(lost, k, "left")
            orphan = orphan | F.col(k).isNull() | F.col(f"_lost{i}").isNotNull()
        orphans = marked.agg(F.count_if(orphan).cast("bigint").alias("orphan_rows"))
        frames.append(_side_by_side(dups(df, ["hash_key"]), orphans)
                      .select(F.lit(name).alias("table_name"), "duplicate_keys", "orphan_rows"))
    for name, (df, parent) in sats.items():
        hh = hub_hashes(parent).select(F.col("hash_key").alias("_ph"), F.lit(True).alias("_ok"))
        per_hash = df.groupBy(packed("hash_key").alias("hash_key")).agg(F.count(F.lit(1)).alias("_rows"))
        orphans = (per_hash.join(hh, per_hash["hash_key"].eqNullSafe(hh["_ph"]), "left")
                   .agg(F.coalesce(F.sum(F.when(F.col("_ok").isNull(), F.col("_rows"))), F.lit(0))
                        .cast("bigint").alias("orphan_rows")))
        frames.append(_side_by_side(dups(df, ["hash_key", "load_timestamp"]), orphans)
                      .select(F.lit(name).alias("table_name"), "duplicate_keys", "orphan_rows"))
    return _stack(frames)


def hash_consistency(tables: dict[str, tuple[DataFrame, tuple[str, ...]]], delimiter: str = "") -> DataFrame:
    """Stored hashes that differ from recomputed ones, and hashes shared by different key tuples.

    Only short codes of the hashes are grouped over all rows; hashes and keys
    are compared where a code occurs more than once.
    """
    frames = []
    for name, (df, keys) in tables.items():
        recomputed = hash_key(keys[0]) if len(keys) == 1 else composite_hash_key(list(keys), delimiter)
        wrong = df.agg(F.count_if(~F.col("hash_key").eqNullSafe(recomputed)).cast("bigint").alias("mismatched_rows"))
        hashed = df.where(F.col("hash_key").isNotNull()).select("hash_key", *keys, F.xxhash64("hash_key").alias("_code"))
        codes = written(hashed.groupBy("_code").count().where("count > 1").select("_code"))
        tuples = hashed.join(codes, "_code", "left_semi").select("hash_key", *keys).distinct()
        shared = tuples.groupBy("hash_key").count().agg(F.count_if(F.col("count") > 1).cast("bigint").alias("shared_hashes"))
        frames.append(_side_by_side(wrong, shared).select(F.lit(name).alias("table_name"), "mismatched_rows", "shared_hashes"))
    return _stack(frames)


def hash_collisions(name: str, pairs: DataFrame, keys: tuple[str, str], delimiter: str = "") -> DataFrame:
    """Distinct non-NULL key pairs whose joined text equals another pair's."""
    k1, k2 = keys
    distinct = (pairs.where(F.col(k1).isNotNull() & F.col(k2).isNotNull()).select(k1, k2).distinct()
                .withColumn("_text", composite_key_text([k1, k2], delimiter)))
    colliding = distinct.groupBy("_text").count().where(F.col("count") > 1).select("_text")
    return distinct.join(colliding, "_text", "left_semi").select(
        F.lit(name).alias("link_name"), F.col(k1).alias("key_1"), F.col(k2).alias("key_2"),
        F.sha2(F.col("_text"), 256).alias("hash_key"))


def late_arrivals(files: DataFrame) -> DataFrame:
    """Files overtaken by a later extract of the same entity that landed earlier.

    ``files`` is (entity, source_file, extract_ts, landed_ts, rows).  A file
    g overtakes f when g.extract_ts > f.extract_ts and g.landed_ts <
    f.landed_ts; since a file lands after its extract, g's extract lies in
    f's transit window (f.extract_ts, f.landed_ts).  The range join is run as
    an equi-join on (entity, extract day) over the days of that window, so
    only files extracted while f was in transit are compared.
    """
    f = files.select(
        "entity", "source_file", "extract_ts", "landed_ts", "rows",
        F.explode(F.sequence(F.to_date("extract_ts"),
                             F.greatest(F.to_date("extract_ts"), F.to_date("landed_ts")))).alias("_day"))
    g = files.select("entity", F.to_date("extract_ts").alias("_day"),
                     F.col("extract_ts").alias("_g_extract"), F.col("landed_ts").alias("_g_landed"))
    pairs = f.join(g, ["entity", "_day"]).where(
        (F.col("_g_extract") > F.col("extract_ts")) & (F.col("_g_landed") < F.col("landed_ts")))
    return (pairs.groupBy("entity", "source_file", "extract_ts", "landed_ts", "rows")
            .agg(F.count(F.lit(1)).alias("overtaken_by"))
            .select("entity", "source_file", "extract_ts", "landed_ts", "overtaken_by", "rows"))


def landing_latency(files: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per entity: files, rows, mean and largest hours from extract to landing, and files
    that took longer than ``late_after_hours``.

    ``files`` is (entity, source_file, extract_ts, landed_ts, rows); the
    per-file table is small, so this is one aggregation.
    """
    lag_hours = (F.unix_micros("landed_ts") - F.unix_micros("extract_ts")) / F.lit(3_600_000_000)
    return files.groupBy("entity").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.round(F.avg(lag_hours), 3).alias("avg_lag_hours"),
        F.round(F.max(lag_hours), 3).alias("max_lag_hours"),
        F.count_if(lag_hours > late_after_hours).alias("files_over_threshold"))
