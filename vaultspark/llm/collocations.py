"""Find words that belong together, by counting phrases of several lengths in the same cyclic scans.

This is dynamic itemset counting for phrases.  Texts are dealt into shards that
are scanned in turn, again and again, and every scan counts phrases of all
lengths that are due.  A phrase becomes a candidate after a scan in which it
reaches the shard's share of the threshold: no phrase that is frequent in all
can miss that in every shard.  From then on it is counted for one full cycle, so
its count is exact, and longer phrases are looked for once both their parts (all
words but the last, all but the first) are candidates.  Counts of other phrases
are dropped after their scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from zlib import compress, decompress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultspark.llm.tables import read, written
from vaultspark.llm.words import LOWER, WORD_BASE, mixed, runs, slices, words_of
from vaultspark.session import new_run_dir

SHARDS = 3
LONGEST = 4
# Candidates are remembered in this many slots, each by PROBES of them.
# The size is fixed; a full table only makes scans count more phrases than they need to.
SLOTS = 1 << 24
PROBES = 3
NEVER = 255
# Phrase occurrences that one task holds before it adds them up and sends them on.
HELD = 1_000_000

# Punctuation and line breaks end a piece of text; no phrase reaches over them.
FOLDED = LOWER.copy()
FOLDED[list(b".,;:!?\n\v\f\r")] = ord("\n")

# A language, a tab and the words of a phrase; no word holds a tab.
COUNTS = "phrase string, size int, exact boolean, n long"


def folded(texts: pa.Array) -> pa.Array:
    """Texts with A-Z in lower case and every end of a piece as a line break; nulls are empty."""
    column = texts.fill_null("").cast(pa.large_string())
    letters = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return pa.LargeStringArray.from_buffers(len(column), column.buffers()[1], pa.py_buffer(FOLDED[letters]), offset=column.offset)


def _salts(langs: pa.Array) -> np.ndarray:
    """A number per row that tells languages apart."""
    codes = langs.dictionary_encode()
    numbers = [int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in codes.dictionary.to_pylist()]
    return np.array(numbers, np.uint64)[codes.indices.to_numpy()]


def _slots(keys: np.ndarray) -> Iterator[np.ndarray]:
    for probe in range(PROBES):
        yield (mixed(keys + np.uint64(probe + 1)) & np.uint64(SLOTS - 1)).astype(np.int64)


def _since(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The first scan after each phrase became a candidate, or NEVER."""
    return np.max([slots[found] for found in _slots(keys)], axis=0)


def _joined(*parts: pa.Array, by: str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, pa.scalar(by, pa.large_string()))


def _occurrences(batch: pa.RecordBatch, slots: np.ndarray, scan: int, shards: int) -> Iterator[tuple[int, bool, pa.Array]]:
    """The phrases that ``scan`` counts, as often as they occur: their length, and whether they are candidates."""
    words = words_of(batch.column("text"))
    total, texts = len(words.starts), words.strings()
    row = np.repeat(np.arange(batch.num_rows), words.counts)
    salts = _salts(batch.column("lang"))[row]
    langs = batch.column("lang").cast(pa.large_string())
    # Phrases leave neither their text nor their piece of it.
    piece = np.cumsum(words.data == ord("\n"))[words.starts] + row

    def phrases(first: np.ndarray, size: int) -> pa.Array:
        rest = [texts.take(pa.array(first + i)) for i in range(1, size)]
        opening = _joined(langs.take(pa.array(row[first])), texts.take(pa.array(first)), by="\t")
        return _joined(opening, *rest, by=" ")

    if scan < shards:
        yield 0, True, _joined(langs.take(pa.array(row)), pa.scalar("", pa.large_string()), by="\t")
    # Where the parts of each phrase became candidates; single words have none.
    first, opened = np.arange(total), np.zeros(total, np.int64)
    for size in range(1, LONGEST + 1):
        own = np.maximum(opened, _since(slots, runs(words.hashes, WORD_BASE, first, first + size) ^ salts[first]))
        exact = (own <= scan) & (scan < own + shards)
        looked_for = (opened <= scan) & (scan < opened + shards) & ~exact
        yield size, True, phrases(first[exact], size)
        yield size, False, phrases(first[looked_for], size)
        begins = np.full(total + 1, NEVER, np.int64)
        begins[first] = own
        parts = np.maximum(begins[:-1], begins[1:])
        first = np.flatnonzero(parts != NEVER)
        first = first[first + size < total]
        first = first[piece[first] == piece[first + size]]
        opened = parts[first]


def _scan(known: np.ndarray, scan: int, shards: int):
    # Most slots are unset, so little is sent to the tasks.
    sent = compress(known.tobytes(), 1)

    def added_up(held: list[tuple[int, bool, pa.Array]]) -> Iterator[pa.RecordBatch]:
        for size, exact in {(size, exact) for size, exact, _ in held}:
            counts = pc.value_counts(pa.chunked_array([found for *kind, found in held if kind == [size, exact]]))
            phrases, n = counts.flatten()
            yield pa.record_batch({"phrase": phrases.cast(pa.string()), "size": pa.array(np.full(len(n), size, np.int32)),
                                   "exact": pa.array(np.full(len(n), exact)), "n": n})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, held = np.frombuffer(decompress(sent), np.uint8), []
        for whole in batches:
            clean = pa.record_batch({"lang": whole.column("lang"), "text": folded(whole.column("text"))})
            for batch in slices(clean, "text", 1_000_000):
                held += _occurrences(batch, slots, scan, shards)
                if sum(len(found) for *_, found in held) > HELD:
                    yield from added_up(held)
                    held = []
        yield from added_up(held)
    return run


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slots of the given phrases, as bits of 64-slot words."""
    for batch in batches:
        words = words_of(batch.column("phrase"))
        keys = runs(words.hashes, WORD_BASE, words.bounds[:-1], words.bounds[1:]) ^ _salts(batch.column("lang"))
        slots = np.unique(np.concatenate(list(_slots(keys))))
        yield pa.record_batch({"word": pa.array(slots >> 6), "bit": pa.array(np.left_shift(np.int64(1), slots & 63))})


def phrase_counts(docs: DataFrame, least: int = 30, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of one to four words that occur ``least`` times or more, and all words per language.

    Takes lang (null: und) and text (null: empty); other columns are ignored.
    The first result has lang, size (words), phrase (lower-case words joined by
    one space) and n; the second has lang and n.

    The driver holds only the table of slots, whose size is fixed.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "phrases")
    docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"),
                F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard")).write.partitionBy(
        "shard").parquet(f"{folder}/texts")
    texts = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/texts")

    slots, scan, changed = np.full(SLOTS, NEVER, np.uint8), 0, 0
    while scan < changed + shards:
        found = texts.where(F.col("shard") == scan % shards).select("lang", "text").mapInArrow(_scan(slots, scan, shards), COUNTS)
        found.groupBy("phrase", "size", "exact").agg(F.sum("n").alias("n")).where(
            F.col("exact") | (F.col("n") * shards >= least)).write.parquet(f"{folder}/counts/scan={scan}")
        candidates = spark.read.schema(COUNTS).parquet(f"{folder}/counts/scan={scan}").where("not exact")
        marks = _in_languages(candidates).mapInArrow(_marks, "word long, bit long").groupBy("word").agg(
            F.bit_or("bit").alias("bits")).toArrow()
        bits = np.zeros(SLOTS // 64, np.int64)
        bits[marks["word"].to_numpy()] = marks["bits"].to_numpy()
        scan += 1
        fresh = np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool) & (slots == NEVER)
        slots[fresh] = scan
        changed = scan if fresh.any() else changed
    totals = _in_languages(spark.read.schema(COUNTS).parquet(*(f"{folder}/counts/scan={i}" for i in range(scan))).where("exact").groupBy(
        "phrase", "size").agg(F.sum("n").alias("n")))
    return totals.where((F.col("size") > 0) & (F.col("n") >= least)), totals.where("size = 0").select("lang", "n")


def _in_languages(counts: DataFrame) -> DataFrame:
    return counts.selectExpr("left(phrase, length(phrase) - length(substring_index(phrase, '\t', -1)) - 1) as lang", "size",
                             "substring_index(phrase, '\t', -1) as phrase", "n")


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, covered: int = 80) -> DataFrame:
    """The ``most`` phrases of each language whose words occur together far more often than apart.

    Takes lang (null: und) and text (null: empty); other columns are ignored,
    and repeated rows count as often as they occur.  A phrase of two to four
    words that occurs ``a`` times, at least ``least``, is cut in two where the
    share of its occurrences among those of both parts (``l`` and ``r``) is
    lowest; ``score`` is that share in millionths, rounded down.  A phrase is
    left out if a longer one that holds it occurs at least ``covered`` percent
    as often.  Ties go to more frequent phrases, then by the bytes of the text.
    Returns lang, rank (from 1), phrase, a, l, r, n (words of the language) and
    score.  A language without frequent phrases has no rows.
    """
    found, totals = phrase_counts(docs, least)
    frequent = written(found)
    phrases = frequent.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).selectExpr(
        "*", "substring_index(phrase, ' ', k) as head", "substring_index(phrase, ' ', k - size) as tail")
    heads = frequent.selectExpr("lang", "phrase as head", "n as l")
    tails = frequent.selectExpr("lang", "phrase as tail", "n as r")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn(
        "score", F.expr("(cast(a as decimal(20, 0)) * 2000000) div cast(l + r as decimal(20, 0))"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where("size > 2").withColumn("words", F.split("phrase", " ")).withColumn(
        "length", F.explode(F.sequence(F.lit(2), F.col("size") - 1))).withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    holders = inner.groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase")).agg(
        F.max("a").alias("longer"))
    kept = lowest.join(holders, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * covered, F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of ``documents``."""
    return collocations(read(spark, folder, "documents"))
