"""Near-duplicate documents by sketches of their word shingles, banding and exact checks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark.llm.graph import components
from vaultspark.llm.tables import map_texts, read, salted_join, written
from vaultspark.llm.words import WORD_BASE, Words, mixed, runs, slices, words_of

# Coordinates of a sketch = BANDS * BAND_SIZE. At similarity 0.8 two documents
# share no band with probability (1 - 0.8**4)**20, about 0.00003.
BANDS = 20
BAND_SIZE = 4
PARTNERS_PER_TASK = 200
# Members of a band that are compared as one block, and rows that one task call holds.
BLOCK = 300
ROWS_PER_CALL = 5_000
# The same limits in shingles of 8 bytes, for very long texts.
SHINGLES_PER_BLOCK = 2_000_000
SHINGLES_PER_CALL = 8_000_000


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes per text; fewer than ``size`` words count as one shingle."""
    first, hashes = words.windows(size)
    bounds = np.searchsorted(first, words.bounds)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    for i, whole in zip(short, runs(words.hashes, WORD_BASE, words.bounds[short], words.bounds[short + 1]), strict=True):
        sets[i] = np.array([whole], np.uint64)
    return sets


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates per non-empty set; two sets agree in each with their similarity.

    In every round each element falls into one bin with a value; a bin keeps
    the smallest value of the first round that reaches it.  From round
    ``bins`` on, round r sends all elements to bin r - bins, so every bin is
    full after 2 * bins rounds at most; large sets are done after one or two.
    """
    result = np.full((len(sets), bins), np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    for step in range(2 * bins):
        if not len(items):
            break
        drawn = mixed(items + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = (drawn >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32) if step < bins else np.uint64(step - bins)
        value = np.uint64(step << 32) | (drawn & np.uint64(0xFFFFFFFF))
        np.minimum.at(result.reshape(-1), (owner * bins + np.asarray(place, np.int64)), value)
        open_rows = (result == np.iinfo(np.uint64).max).any(axis=1)
        left = open_rows[owner]
        owner, items = owner[left], items[left]
    return result


def band_keys(sketch: np.ndarray) -> np.ndarray:
    parts = sketch.reshape(len(sketch), BANDS, BAND_SIZE)
    keys = np.zeros((len(sketch), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_SIZE):
        keys = mixed(keys * np.uint64(WORD_BASE) + parts[:, :, i])
    return keys.view(np.int64)


def _fingerprint(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                sets = shingle_sets(words_of(batch.column("text"), lower=True), size)
                some = [s for s in sets if len(s)]
                keys = iter(band_keys(sketches(some, BANDS * BAND_SIZE)).tolist())
                node = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True)
                        if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), batch.column("row_key"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(node, pa.int64()),
                    pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                    names=["doc_id", "row_key", "n_shingles", "node", "bands"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 1_000_000):
                sets = shingle_sets(words_of(batch.column("text"), lower=True), size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    names=["node", "shingles"])
    return run


def common_elements(sets: list[np.ndarray], width: int = 20_000) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = times > 1
    column = (np.cumsum(shared) - 1)[element]
    owner, column = owner[shared[element]], column[shared[element]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for begin in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [begin, begin + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - begin] = 1
        common += part @ part.T
    return common


def _tile_links(percent: int):
    def links(frame: pd.DataFrame) -> pd.DataFrame:
        """For each tile, one link between any two components that a similar pair connects."""
        found = [np.zeros((0, 2), np.int64)]
        for _, tile in frame.groupby("tile"):
            sets = list(tile["shingles"])
            sizes, common = np.array([len(s) for s in sets]), common_elements(sets)
            component, block = tile["component"].to_numpy(), tile["block"].to_numpy()
            similar = 100 * common >= percent * (sizes[:, None] + sizes - common)
            wanted = component[:, None] < component
            if tile["across"].all():
                wanted &= block[:, None] != block
            a, b = np.nonzero(similar & wanted)
            _, one = np.unique(np.stack([component[a], component[b]], axis=1), axis=0, return_index=True)
            nodes = tile["node"].to_numpy()
            found.append(np.stack([nodes[a[one]], nodes[b[one]]], axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` % in common, directly or by a chain.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: doc_id, n_shingles, component_id (smallest doc_id of the
    group) and kept (doc_id = component_id).  A document without words, or
    with a null text, has no shingles and stands alone.  Rows with a null
    doc_id take part in groups but never name one unless all its ids are null.
    Repeated rows get the same answer.

    Documents with equal sets are one node.  Nodes that share a band are first
    compared with one node of that band, which is linear in the band and joins
    nearly all true groups; then only members that are still in different
    components are compared, block by block, with each other.  Every link is checked on the
    full shingle sets.
    """
    found = _groups(docs, shingle_words, percent)
    return found.drop("group", "row_key").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id, in the columns of ``docs``.

    Documents without words stay, one of each set of equal doc_id and text.
    """
    found = _groups(docs, shingle_words, percent)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).getField("row_key")
    winners = found.where("group is not null").groupBy("group").agg(first.alias("_row_key")).select("_row_key").union(
        found.where("group is null").select("row_key").distinct())
    keyed = docs.withColumn("_row_key", F.xxhash64(F.col("doc_id").cast("long"), "text"))
    return keyed.join(winners, "_row_key").dropDuplicates(["_row_key"]).select(*docs.columns)


def _groups(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """doc_id, row_key, n_shingles, group (null without words) and component_id of every row."""
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"),
                         F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_key"))
    prints = written(map_texts(source, _fingerprint(shingle_words),
                                    "doc_id long, row_key long, n_shingles long, node long, bands array<long>"))
    entries = prints.select("node", "n_shingles", F.explode("bands").alias("key")).distinct()
    shared = entries.groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot != last")
    members = written(salted_join(entries, shared.drop("last"), "key", F.col("node")))
    pairs = members.where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()

    wanted = members.select("node").distinct().join(
        prints.groupBy("node").agg(F.min(F.struct("doc_id", "row_key")).alias("of")), "node").select(
        "node", F.col("of.doc_id").alias("of_id"), F.col("of.row_key").alias("of_key"))
    texts = source.join(wanted, (F.col("row_key") == F.col("of_key")) & F.col("doc_id").eqNullSafe(F.col("of_id")))
    sets = written(map_texts(texts.select("node", "text"), _sets(shingle_words),
                                  "node long, shingles array<long>").dropDuplicates(["node"]))

    links = written(_confirmed(pairs, sets, percent))
    groups = written(components(links))
    placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                      F.count("*").alias("members"), F.sum("n_shingles").alias("shingles")).where("low != high and members > 2")
    rest = salted_join(placed, split.select("key", "members", "shingles"), "key", F.col("node")).withColumn(
        "blocks", F.ceil(F.greatest(F.col("members") / BLOCK, F.col("shingles") / SHINGLES_PER_BLOCK))).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    tiles = written(rest.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "node", "n_shingles", "component", "block", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("tile"),
        (F.col("block") != F.col("other")).alias("across")))
    held, shingles = tiles.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    calls = 1 + max(held // ROWS_PER_CALL, shingles // SHINGLES_PER_CALL)
    more = written(tiles.drop("n_shingles").join(sets, "node").withColumn("call", F.pmod("tile", F.lit(calls))).groupBy("call").applyInPandas(
        _tile_links(percent), "a long, b long"))
    if not more.isEmpty():
        groups = written(components(links.union(more)))

    named = prints.select("node", "doc_id").where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id")).join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    ids = salted_join(named, named.groupBy("component").agg(F.min("first_id").alias("component_id")),
                      "component", F.col("node")).select("node", F.col("component").alias("group"), "component_id")
    columns = ["doc_id", "row_key", "n_shingles", "group", "component_id"]
    alone = prints.where("node is null").withColumns({"group": F.lit(None).cast("long"), "component_id": F.col("doc_id")})
    return salted_join(prints.where("node is not null"), ids, "node", F.col("row_key")).select(*columns).union(alone.select(*columns))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough.

    The set of a node with many partners is repeated once for every
    PARTNERS_PER_TASK of them, so its comparisons spread over tasks.
    """
    partners = pairs.groupBy("a").agg((1 + F.floor(F.count("*") / PARTNERS_PER_TASK)).alias("deals"))
    dealt = salted_join(pairs, partners, "a", F.col("b")).withColumn("deal", F.pmod(F.xxhash64("b"), "deals"))
    with_b = dealt.drop("deals").join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
    of_a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")).join(partners, "a").withColumn(
        "deal", F.explode(F.sequence(F.lit(0).cast("long"), F.col("deals") - 1)))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return with_b.join(of_a, ["a", "deal"]).where(
        100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on shingles of two words."""
    return near_duplicates(read(spark, folder, "documents"), shingle_words=2)
