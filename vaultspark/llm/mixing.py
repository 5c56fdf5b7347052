"""Mix sources to target weights, hitting each source's word budget by subset sums over document lengths."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark.llm.tables import WORD, carried, read, written
from vaultspark.session import checkpointed

# No document is taken more often than this.
MOST_PASSES = 2
# Words of budget that the exact subset-sum search settles; what exceeds it is filled greedily first.
SEARCHED_WORDS = 200_000
# Documents of one source and length are counted in this many pieces of their random order.
PIECES = 256


def word_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], share: float) -> dict:
    """Each source's target in words: ``share`` of all words dealt by weight, at most MOST_PASSES times its size.

    What a full source can't take is dealt again by weight among the others.
    """
    targets, left, open_sources = {}, share * sum(sizes.values()), set(sizes)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit > MOST_PASSES * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(MOST_PASSES * sizes[s]) if full else weights[s] * unit
        left -= sum(targets[s] for s in full)
        open_sources -= full or open_sources
    return targets


def fitted_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near below ``budget`` as possible.

    First nearly the same share of every length is taken, so the mix keeps the
    source's length profile.  What remains of the budget is filled
    with the longest documents that fit until SEARCHED_WORDS are left; a
    bounded knapsack over the remaining documents then reaches the best sum.
    """
    total = int((lengths * counts).sum())
    taken = np.clip((counts * (budget / total if total else 0)).astype(np.int64) - 1, 0, counts)
    left = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths):
        if left > SEARCHED_WORDS and lengths[i]:
            more = min(int(counts[i] - taken[i]), (left - SEARCHED_WORDS) // int(lengths[i]))
            taken[i] += more
            left -= more * int(lengths[i])
    left = min(left, total)
    reached = np.full(left + 1, -1, np.int64)
    reached[0] = 0
    moves: list[tuple[int, int]] = [(0, 0)]
    for i in np.argsort(-lengths):
        rest, many = int(counts[i] - taken[i]), 1
        while lengths[i] and rest and reached[left] < 0:
            many = min(many, rest)
            step = many * int(lengths[i])
            if step > left:
                break
            fresh = (reached[:-step] >= 0) & (reached[step:] < 0)
            reached[step:][fresh] = len(moves)
            moves.append((int(i), many))
            rest, many = rest - many, many * 2
    at = int(np.flatnonzero(reached >= 0)[-1])
    while at:
        i, many = moves[reached[at]]
        taken[i] += many
        at -= many * int(lengths[i])
    return taken


def _fit(group: pd.DataFrame) -> pd.DataFrame:
    lengths, counts = group["_size"].to_numpy(np.int64), group["n"].to_numpy(np.int64)
    budget = int(round(group["_target"].iloc[0])) - int(group["_passes"].iloc[0]) * int((lengths * counts).sum())
    return group[["_source", "_size"]].assign(more=fitted_counts(lengths, counts, max(0, budget)))


def mixed_sources(docs: DataFrame, weights: Mapping[str | None, float], share: float = 1.5, seed: int = 7,
                  keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``size`` (words), ``source_size``, ``target`` (of its source) and ``taken`` (words the mix takes).

    ``weights`` has one entry per value of ``source``, null included.  The mix
    takes every document of a source as often as its target allows, then once
    more those whose lengths fill the rest of the target; among documents of
    one length, ``seed`` chooses.  A null or empty text has no words and takes
    none.  Equal rows are interchangeable: of those at the edge of the choice,
    any may be taken.  Input columns with the new names are replaced.

    Only counts per source, length and piece of the random order leave the
    rows, so a source or length that holds most documents stays spread out.
    """
    new = {"size": "_size", "source_size": "_source_size", "target": "_target", "taken": "_taken"}
    mix = _decided(docs, keep or docs.columns, weights, share, seed)
    return mix.select(*carried(mix, *new), *(F.col(c).alias(name) for name, c in new.items()))


def _decided(docs: DataFrame, keep: list[str], weights: Mapping[str | None, float], share: float, seed: int) -> DataFrame:
    """The columns ``keep`` of ``docs`` in a struct ``row``, with _size, _source_size, _target, _times and _taken.

    Words are counted once and written with the rows.  Small tables are
    written too, so that Spark knows their size and chooses each join by it.
    """
    spark = docs.sparkSession
    named = dict(enumerate(weights))
    sources = written(spark.createDataFrame([(s, i) for i, s in named.items()], "_of string, _source int"))
    rows = docs.select(
        F.struct(*keep).alias("row"), F.col("source").alias("_name"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("_size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("_key")).withColumn("_piece", F.pmod("_key", F.lit(PIECES)).cast("int"))
    rows = written(rows.join(sources, F.col("_name").eqNullSafe(F.col("_of"))).drop("_name", "_of"))
    keys = checkpointed(rows.groupBy("_source", "_size", "_piece", "_key").count())

    sizes = {r[0]: int(r[1]) for r in keys.groupBy("_source").agg(F.sum(F.col("_size") * F.col("count"))).collect()}
    targets = word_targets({named[i]: n for i, n in sizes.items()}, weights, share)
    plan = written(spark.createDataFrame(
        [(i, n, targets[named[i]], min(MOST_PASSES, int(targets[named[i]] // n)) if n else 0) for i, n in sizes.items()],
        "_source int, _source_size long, _target double, _passes int"))
    lengths = keys.groupBy("_source", "_size").agg(F.sum("count").alias("n")).join(plan, "_source")
    more = lengths.groupBy("_source").applyInPandas(_fit, "_source int, _size long, more long")

    # Whole pieces are in or out; only the piece where the count is reached is looked at key by key.
    pieces = keys.groupBy("_source", "_size", "_piece").agg(F.sum("count").alias("n")).join(more, ["_source", "_size"]).selectExpr(
        "*", "sum(n) over (partition by _source, _size order by _piece) - n as before")
    cut = pieces.where("before < more and before + n > more").selectExpr("_source", "_size", "_piece", "more - before as need")
    last = keys.join(cut, ["_source", "_size", "_piece"]).selectExpr(
        "*", "sum(count) over (partition by _source, _size order by _key) - count as before").where("before < need").groupBy(
        "_source", "_size").agg(F.max("_piece").alias("_cut"), F.max(F.struct("_key", "count", F.expr("need - before").alias("need"))).alias("_last"))
    whole = pieces.groupBy("_source", "_size").agg(F.coalesce(F.max(F.expr("if(before + n <= more, _piece, null)")), F.lit(-1)).alias("_whole"))
    chosen = written(whole.join(last, ["_source", "_size"], "left").select(
        F.xxhash64("_source", "_size").alias("_group"), "_whole", "_cut", "_last"))

    placed = rows.withColumn("_group", F.xxhash64("_source", "_size"))
    # One small row per source and length, so that whole documents need no shuffle.
    decided = placed.join(chosen, "_group")
    split = F.expr("coalesce(_key = _last._key and _last.count > _last.need, false)")
    inside = F.expr("_piece <= _whole or coalesce(_piece = _cut and _key <= _last._key, false)")
    sure = decided.where(~split).withColumn("_more", inside)
    ties = decided.where(split).selectExpr("*", "row_number() over (partition by _group, _key order by _key) <= _last.need as _more")
    return sure.union(ties).join(plan, "_source").withColumn(
        "_times", F.when(F.col("_size") > 0, F.col("_passes") + F.col("_more").cast("int")).otherwise(0)).withColumn(
        "_taken", F.col("_size") * F.col("_times"))


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (3, 1, 2)) -> dict[str | None, float]:
    """Weights for all values of ``source``, repeating ``cycle`` in code-point order, null last."""
    found = [r[0] for r in docs.select("source").distinct().collect()]
    ordered = sorted((s for s in found if s is not None)) + [None] * (None in found)
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def repeated_as_taken(docs: DataFrame, weights: Mapping[str | None, float], share: float = 1.5, seed: int = 7) -> DataFrame:
    """The mix itself: each document of ``docs``, in its own columns, as often as it is taken."""
    times = F.array_repeat(F.lit(0), F.col("_times"))
    return _decided(docs, docs.columns, weights, share, seed).withColumn("_copy", F.explode(times)).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150 % of ``documents`` takes of each, sources weighing 3, 1, 2 in turn."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    return mixed_sources(docs, cycled_weights(docs), keep=["doc_id"])
