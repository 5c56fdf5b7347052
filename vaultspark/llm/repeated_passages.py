"""Remove passages that an earlier document already holds, window by window."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark.llm.tables import map_texts, read
from vaultspark.llm.words import slices, words_of

# Window hashes that one task holds at once, before it sends them on.
HELD_WINDOWS = 3_000_000
# Text bytes whose windows meet in one group; fixes the number of groups for any input size.
BYTES_PER_GROUP = 12_000_000

# Spreads neighbouring document ids over groups; any odd number below 2**32 does.
SCATTER = 73_244_475

_WIRE = "part int, lost boolean, hashes binary, ids binary, counts binary"


def _first_owners(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sort by (hash, id); tell which entries open a hash, and which belong to a larger id than its first."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    opens = np.ones(len(hashes), bool)
    opens[1:] = hashes[1:] != hashes[:-1]
    later = ids > ids[np.flatnonzero(opens)][np.cumsum(opens) - 1]
    return hashes, ids, opens, later


def _packed(place: np.ndarray, lost: bool, hashes: np.ndarray, ids: np.ndarray) -> list[dict]:
    """One row per place: its hashes ordered by document, with each document's id once."""
    order = np.lexsort((ids, place))
    place, hashes, ids = place[order], hashes[order], ids[order]
    parts, begins = np.unique(place, return_index=True)
    rows = []
    for part, begin, end in zip(parts.tolist(), begins, np.append(begins, len(place))[1:], strict=True):
        own, counts = np.unique(ids[begin:end], return_counts=True)
        rows.append({"part": part, "lost": lost, "hashes": hashes[begin:end].tobytes(), "ids": own.tobytes(),
                     "counts": counts.astype(np.int32).tobytes()})
    return rows


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    joined = {c: b"".join(rows[c]) for c in ("hashes", "ids", "counts")}
    return np.frombuffer(joined["hashes"], np.uint64), np.repeat(
        np.frombuffer(joined["ids"], np.int64), np.frombuffer(joined["counts"], np.int32))


def _place(doc_id: Column, parts: int) -> Column:
    """The group in which a document's words are removed; ``_places`` gives the same for arrays."""
    folded = doc_id.bitwiseXOR(F.shiftrightunsigned(doc_id, 32)).bitwiseAND(F.lit(0x7FFFFFFF))
    return (F.shiftright(folded * F.lit(SCATTER), 16) % F.lit(parts)).cast("int")


def _places(ids: np.ndarray, parts: int) -> np.ndarray:
    folded = (ids ^ (ids.view(np.uint64) >> np.uint64(32)).view(np.int64)) & 0x7FFFFFFF
    return (folded * SCATTER >> 16) % parts


def _window_hashes(size: int, parts: int):
    def send(hashes: list, ids: list) -> pa.RecordBatch:
        all_hashes, all_ids, opens, later = _first_owners(np.concatenate(hashes), np.concatenate(ids))
        rows = []
        for lost, chosen in ((False, opens), (True, later)):
            some = all_hashes[chosen]
            rows += _packed((some % np.uint64(parts)).astype(np.int64), lost, some, all_ids[chosen])
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("part", pa.int32()), ("lost", pa.bool_()), ("hashes", pa.binary()), ("ids", pa.binary()),
            ("counts", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids, held = [], [], 0
        for whole in batches:
            for batch in slices(whole, "text"):
                words = words_of(batch.column("text"))
                first, found = words.windows(size)
                owner = batch.column("doc_id").to_numpy(zero_copy_only=False)[
                    np.searchsorted(words.bounds, first, side="right") - 1]
                hashes.append(found)
                ids.append(owner.astype(np.int64))
                held += len(found)
                if held >= HELD_WINDOWS:
                    yield send(hashes, ids)
                    hashes, ids, held = [], [], 0
        if held:
            yield send(hashes, ids)
    return run


def _later_windows(parts: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        """The windows that a smaller doc_id holds too, packed by the place of their document."""
        hashes, ids, _, later = _first_owners(*_unpacked(group[~group["lost"]]))
        known, owners = _unpacked(group[group["lost"]])
        hashes, ids = np.concatenate([hashes[later], known]), np.concatenate([ids[later], owners])
        return pd.DataFrame(_packed(_places(ids, parts), True, hashes, ids), columns=["part", "lost", "hashes", "ids", "counts"])
    return run


def _removal(size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()),
                        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept_text", pa.string())])

    def run(docs: pa.Table, packs: pa.Table) -> pa.Table:
        hashes, ids = _unpacked(packs.to_pandas())
        order = np.argsort(ids, kind="stable")
        hashes = hashes[order]
        own, begins = np.unique(ids[order], return_index=True)
        repeated = dict(zip(own.tolist(), zip(begins, np.append(begins, len(ids))[1:], strict=True), strict=True))
        done = []
        for whole in docs.to_batches():
            for batch in slices(whole, "text"):
                words = words_of(batch.column("text"))
                first, found = words.windows(size)
                cuts = np.searchsorted(first, words.bounds)
                counts, intervals, kept = words.counts, [], []
                texts = batch.column("text").fill_null("").cast(pa.large_binary())
                for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                    tokens = texts[i].as_py().split()
                    spans = []
                    if doc_id in repeated:
                        hits = np.isin(found[cuts[i]:cuts[i + 1]], hashes[slice(*repeated[doc_id])])
                        change = np.zeros(counts[i] + 1, np.int64)
                        at = np.flatnonzero(hits)
                        np.add.at(change, at, 1)
                        np.add.at(change, at + size, -1)
                        gone = np.cumsum(change[:-1]) > 0
                        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                        spans = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
                        tokens = compress(tokens, ~gone)
                    intervals.append(spans)
                    kept.append(b" ".join(tokens))
                done.append(pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(intervals, schema.field("removed").type),
                    pa.array(kept, pa.binary()).cast(pa.string())], schema=schema))
        return pa.Table.from_batches(done, schema)
    return run


def without_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Drop every word inside a run of ``window`` words that also starts in a document with a smaller doc_id.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: doc_id, n_words, removed (maximal intervals of word
    positions, end exclusive) and kept_text (the other words, joined by single
    spaces).  A null text has no words.  Texts shorter than the window, and
    rows with a null doc_id, lose nothing and cause no removal.  Rows that
    share a doc_id don't remove each other's words.

    A task first settles repeats among the documents it reads, so a passage
    that very many documents share is sent on once per task, not once per
    document.  Repeated windows go back packed by groups of documents, and each
    group's texts are cut together.  Hashes of 64 bits stand for the windows.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // BYTES_PER_GROUP
    sent = map_texts(source.where("doc_id is not null"), _window_hashes(window, parts), _WIRE)
    repeated = sent.groupBy("part").applyInPandas(_later_windows(parts), _WIRE)
    # Rows without a doc_id are spread by their text.
    placed = source.withColumn("part", _place(F.coalesce("doc_id", F.xxhash64("text")), parts))
    return placed.groupBy("part").cogroup(repeated.groupBy("part")).applyInArrow(
        _removal(window), "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept_text string")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words of ``documents`` kept after removing passages of 13 words that an earlier document holds."""
    result = without_repeated_passages(read(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return result.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))
