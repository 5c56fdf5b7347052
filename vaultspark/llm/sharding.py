"""Uniform random shards of exact size, with one exchange of the rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark.llm.tables import carried, read
from vaultspark.session import checkpointed

# Rows of one shard that one task orders; fixes the number of pieces a shard is ordered in.
ROWS_PER_PIECE = 100_000


def drawn(draw: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` rows drawn from ``good`` + ``bad`` are good: a hypergeometric draw for any table size.

    Chances are summed outwards from near the mean, as far as they count in
    double precision (50 standard deviations).
    """
    total = good + bad
    if not sample or not good:
        return 0
    mean = sample * good / total
    reach = 50 * (mean * bad / total * (total - sample) / max(total - 1, 1)) ** 0.5 + 50
    low, high = max(0, sample - bad, int(mean - reach)), min(sample, good, int(mean + reach))
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(sample - k) - np.log(k + 1) - np.log(bad - sample + k + 1)
    chances = np.concatenate([[0.0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(chances - chances.max()))
    return low + int(np.searchsorted(sums, draw.random() * sums[-1], side="right"))


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard, as a uniform shuffle of all rows would send them.

    Shard sizes are fixed first, at most one apart.  Each partition in turn
    draws its rows' shards from the places still free, a multivariate
    hypergeometric draw.
    """
    draw = np.random.default_rng(seed)
    total = sum(rows)
    free = np.array([total // shards + (i < total % shards) for i in range(shards)], np.int64)
    matrix = np.zeros((len(rows), shards), np.int64)
    for i, n in enumerate(rows):
        left, others = n, int(free.sum())
        for shard, places in enumerate(free.tolist()):
            others -= places
            matrix[i, shard] = drawn(draw, places, others, left)
            left -= int(matrix[i, shard])
        free -= matrix[i]
    return matrix


def shuffled_into_shards(df: DataFrame, shards: int = 8, seed: int = 7) -> DataFrame:
    """``df`` with ``shard`` (0 to shards-1) and ``slot`` (gapless from 0 in its shard), a uniform shuffle.

    Shard sizes are at most one apart.  Rows are ordered at random within the
    partition they are read in, then the counts drawn for that partition cut
    this order into one run per shard, and each shard is ordered at random
    again.  Works for any columns and values, repeated rows and an empty
    table; input columns named shard or slot are replaced.

    The first order is written to the checkpoint folder, so recomputed tasks
    can't change it.  The driver sees one count per partition and shard.
    """
    position = F.monotonically_increasing_id()
    ordered = df.select(F.struct(*df.columns).alias("row"), F.rand(seed).alias("key")).sortWithinPartitions("key")
    rows = checkpointed(ordered.select("row", "key", position.alias("position"))).select(
        "row", "key", F.shiftright("position", 33).alias("part"), F.col("position").bitwiseAND((1 << 33) - 1).alias("place"))
    counts = sorted(map(tuple, rows.groupBy("part").count().collect()))
    ends = communication_matrix([n for _, n in counts], shards, seed).cumsum(axis=1)
    plan = df.sparkSession.createDataFrame(
        [(part, row) for (part, _), row in zip(counts, ends.tolist(), strict=True)], "part long, ends array<long>")
    shard = F.size(F.filter("ends", lambda end: end <= F.col("place")))
    pieces = 1 + sum(n for _, n in counts) // shards // ROWS_PER_PIECE
    second = F.xxhash64("part", "place", F.lit(seed))
    sent = rows.join(plan, "part").select("row", shard.alias("shard"), second.alias("order"), "part", "place",
                                          F.pmod(F.xxhash64("place", "part", F.lit(seed + 1)), F.lit(pieces)).alias("piece"))
    offsets = sent.groupBy("shard", "piece").count().selectExpr(
        "shard", "piece", "sum(count) over (partition by shard order by piece) - count as before")
    placed = sent.selectExpr("*", "row_number() over (partition by shard, piece order by order, part, place) - 1 as within")
    return placed.join(offsets, ["shard", "piece"]).select(
        *carried(placed, "shard", "slot"), "shard", (F.col("before") + F.col("within")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` in eight random shards whose row counts are at most one apart."""
    docs = read(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shuffled_into_shards(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                             F.lit(None).cast("int").alias("grown_shard"))
