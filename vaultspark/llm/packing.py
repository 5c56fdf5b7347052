"""Pack tokenized documents into as few fixed-length sequences as possible.

Documents are dealt into groups, and each group is packed by best-fit decreasing.
Dual feasible functions give a lower bound on the sequences a group needs.  Groups
that need more than their bound, and the emptiest sequence of every other group,
are dealt anew and packed again, for as long as that saves sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vaultspark.llm.tables import read, written
from vaultspark.llm.words import IS_SPACE, LOWER, slices, text_bytes

CAPACITY = 4096
END_OF_TEXT = 1
# Pieces that one task call packs.
PIECES_PER_GROUP = 50_000
# Times that open groups exchange documents at most; each must save a sequence.
EXCHANGES = 8
# Fragments of text whose ids a task remembers.
REMEMBERED = 500_000
# Thresholds of the second family of bounding functions.
STEPS = 40

# ASCII letters, digits and symbols. The rest, and the apostrophe of "it's", depend on what surrounds them.
LETTER, DIGIT, SYMBOL = 1, 2, 3
KIND = np.array([0 if IS_SPACE[i] or i > 126 or i < 32 or chr(i) == "'" else LETTER if chr(i).isalpha() else DIGIT if chr(i).isdigit() else SYMBOL
                 for i in range(256)])


def _fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Parts of texts that the tokenizer never joins, and where those of each text begin.

    Cuts lie at white space, between ASCII letters, digits and symbols, and
    between digits.  A-Z is folded, but for letters that an accent may follow.
    """
    data, offsets = text_bytes(texts)
    inside, kind = ~IS_SPACE[data], KIND[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | ((kind[1:] > 0) & (kind[:-1] > 0) & ((kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)))
    opening = offsets[offsets < len(data)]
    begins[opening] = inside[opening]
    starts = np.flatnonzero(begins)
    plain = np.append(data[1:] < 128, True)[:len(data)]
    letters = np.where(plain, LOWER[data], data)[inside]
    ends = np.append(np.cumsum(inside)[starts] - 1, len(letters)).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(letters)), np.searchsorted(starts, offsets)


class _Encoder:
    """Token ids of fragments, each encoded once as long as it is remembered."""

    def __init__(self, tokenizer_file: str):
        # Tasks already use all cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, list[int]] = {}

    def fragments(self, texts: list[str]) -> list[list[int]]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        fresh = [text for text in texts if text not in self.known]
        # Plain words are encoded together: each ends with the one token that closes a word.
        plain = [text for text in fresh if text.isascii() and text.isalpha()]
        for at in range(0, len(plain), 1000):
            some = plain[at:at + 1000]
            ids = self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids
            ends = (np.flatnonzero(self.closing[ids]) + 1).tolist()
            self.known.update((text, ids[a:b]) for text, a, b in zip(some, [0, *ends[:-1]], ends, strict=True))
        others = [text for text in fresh if text not in self.known]
        self.known.update(zip(others, (e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)), strict=True))
        return [self.known[text] for text in texts]

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, joined, and where those of each text begin."""
        fragments, bounds = _fragments(texts)
        distinct = fragments.dictionary_encode()
        known = self.fragments(distinct.dictionary.to_pylist())
        sizes = np.fromiter(map(len, known), np.int64, len(known))
        ids = np.fromiter(chain.from_iterable(known), np.uint32, int(sizes.sum()))
        codes = distinct.indices.to_numpy()
        lengths, begins = sizes[codes], (np.cumsum(sizes) - sizes)[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ids[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], lengths)], ends[bounds]


def _tokens(tokenizer_file: str, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_file)
        for whole in batches:
            for batch in slices(whole, "text", 8_000_000):
                tokens, bounds = encoder.texts(batch.column("text"))
                rows = []
                for doc_id, begin, end in zip(batch.column("doc_id").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                    document = np.append(tokens[begin:end], np.uint32(END_OF_TEXT)).astype("<u4")
                    for piece, start in enumerate(range(0, len(document), capacity)):
                        part = document[start:start + capacity]
                        rows.append((doc_id, piece, start, len(part), part.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds.values(), strict=True)], list(kinds))
    return run


def tokenized(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document, an end mark included, cut where they exceed ``capacity``.

    Takes doc_id and text; other columns are ignored.  Returns one row per
    piece: doc_id, piece (from 0), start (ids before it), length and ids
    (little-endian unsigned 32-bit numbers).  A null or empty text is its end
    mark alone.  The tokenizer must fold case and never join the parts that
    ``_fragments`` cuts.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _tokens(tokenizer_file, capacity), "doc_id long, piece int, start long, length long, ids binary")


def fewest_bins(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins for ``counts[s]`` items of each size s.

    Any function that maps sizes to shares such that no full bin exceeds 1
    gives a bound: the shares of all items, added up.  The first family drops
    items below a threshold and counts those as whole whose rest is below it.
    The second rounds down to multiples of 1/k.
    """
    sizes = np.arange(capacity + 1)
    items, filled = np.cumsum(counts), np.cumsum(counts * sizes)
    smallest = np.arange(1, capacity // 2 + 1)
    whole = items[-1] - items[capacity - smallest]
    best = int((whole - (filled[smallest - 1] - filled[capacity - smallest]) // capacity).max(initial=0))
    for k in range(1, STEPS):
        scaled = (k + 1) * sizes
        shares = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int((shares * counts).sum()) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: from the longest to the shortest, the fullest bin that has room."""
    bins, used = np.zeros(len(lengths), np.int64), 0
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Bit r is set while some bin has room for r more.
    rooms = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = capacity, used, used + 1
        if room > size:
            with_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
        bins[item] = chosen
    return bins


def _packed_group(capacity: int, exchange: int):
    def run(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        bins = best_fit(lengths, capacity)
        _, before = np.unique(group["sequence_id"].to_numpy(), return_inverse=True)
        sequence_ids = ((exchange << 38) + key[0].as_py() << 20) + bins
        if exchange and before.max() < bins.max():
            bins, sequence_ids = before, group["sequence_id"].to_numpy()
        order = np.argsort(bins, kind="stable")
        filled = np.bincount(bins, lengths).astype(np.int64)
        offsets = np.zeros(len(bins), np.int64)
        offsets[order] = np.cumsum(lengths[order]) - lengths[order] - (np.cumsum(filled) - filled)[bins[order]]
        # A group at its bound is settled, but for its emptiest sequence.
        spare = bins == filled.argmin()
        gap = len(filled) > fewest_bins(np.bincount(lengths, minlength=capacity + 1), capacity)
        for name, values in (("sequence_id", sequence_ids), ("offset", offsets), ("open", spare | gap)):
            group = group.set_column(group.column_names.index(name), name, pa.array(values))
        return group.drop(["group"])
    return run


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` they go to and their ``offset`` there, gapless from 0.

    Takes ``length`` (1 to ``capacity``) and any other columns; those with the
    new names are replaced.  Pieces stay whole.  Repeated rows are packed one by
    one, and an empty table gives one.

    The driver sees one count per length, which bounds the result of every
    exchange: when all sequences reach that bound, no packing needs fewer.
    """
    new = ("sequence_id", "offset", "open")
    left = written(pieces.drop(*new).withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long"), "open": F.lit(True)}))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in left.groupBy("length").count().collect():
        counts[length] = n
    fewest, settled, closed, needed = fewest_bins(counts, capacity), left.limit(0), 0, None
    groups = 1 + int(counts.sum()) // PIECES_PER_GROUP
    for exchange in range(EXCHANGES + 1):
        # First single pieces are dealt, then whole sequences, some to every group.
        dealt = F.xxhash64("sequence_id", F.lit(exchange)) if exchange else F.xxhash64(F.monotonically_increasing_id())
        done = written(left.withColumn("group", F.pmod(dealt, F.lit(groups))).groupBy("group").applyInArrow(
            _packed_group(capacity, exchange), left.schema))
        settled = settled.union(done.where("not open"))
        left = done.where("open")
        still_open, just_closed = done.where(F.col("offset") == 0).agg(F.count_if("open"), F.count_if(~F.col("open"))).first()
        closed += just_closed
        before, needed = needed, closed + still_open
        if needed == fewest or needed == before:
            break
        groups = max(1, min(1 + left.count() // PIECES_PER_GROUP, still_open // 4))
    return settled.union(left).drop("open")


def sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The packed sequences themselves: sequence_id, length and the ``ids`` of their pieces, joined."""
    parts = packed(pieces, capacity).groupBy("sequence_id").agg(
        F.sum("length").alias("length"), F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", "length", F.aggregate(
        "parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of ``documents`` lies in sequences of 4,096 tokens.

    ``tokenizers`` is the folder of ``word_bpe_49k.json``; by default TOKENIZER_DIR names it.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenized(read(spark, folder, "documents"), file).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packed(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
