"""A Merkle manifest of a dataset: one root digest, and a proof for every record.

The tree is worked through by time-forward processing.  Nodes are labelled so
that children come before their parent.  A sweep in label order takes each
node's messages, the digests of its children, from a priority queue and sends the
node's own digest to its parent.  A sweep in reverse order sends proofs down: a
child's proof is its siblings, followed by its parent's proof.

One task call sweeps a block of neighbouring nodes with a queue in memory.
What leaves a block waits in a table of the shared storage until the next level
of blocks is swept, so neither the queue nor the tree has to fit anywhere whole.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from vaultspark.llm.tables import carried, read, salted_join, written
from vaultspark.operators.ranking import row_index

# Children of a node, and levels of the tree inside a block (2,187 nodes wide).
FANOUT = 3
LEVELS = 7

PROOF = ArrayType(StructType([StructField("left", StringType()), StructField("right", StringType())]))


def record_digest(*values: str | Column) -> Column:
    """Hex SHA-256 of the values in order, each as its UTF-8 length, a colon and its text, or a hyphen if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that follows from a leaf and its proof; it is the manifest's root only for the record as it was."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def swept_up(digests: list[str], levels: int) -> tuple[dict[tuple[int, int], list[str]], str]:
    """The children of every node over ``digests``, and the digest of the node ``levels`` levels up."""
    queue = [((1, place // FANOUT), place, digest) for place, digest in enumerate(digests)]
    children = {}
    while queue[0][0][0] <= levels:
        label, run = queue[0][0], []
        while queue and queue[0][0] == label:
            run.append(heappop(queue)[2])
        children[label] = run
        level, place = label
        heappush(queue, ((level + 1, place // FANOUT), place, sha256("".join(run).encode()).hexdigest()))
    return children, queue[0][2]


def swept_down(children: dict[tuple[int, int], list[str]], levels: int, above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The proof of every lowest node, given the ``above`` of the highest: per level, digests to its left and right."""
    queue, proofs = [((-levels, 0), above)], []
    while queue:
        (level, place), proof = heappop(queue)
        if not level:
            proofs.append(proof)
            continue
        run = children[-level, -place]
        for i in range(len(run)):
            step = "".join(run[:i]), "".join(run[i + 1:])
            heappush(queue, ((level + 1, place * FANOUT - i), [step, *proof]))
    return proofs[::-1]


def _height(width: int, most: int) -> int:
    """Levels that a block sweeps in a tree with ``width`` nodes left."""
    levels = 0
    while levels < most and FANOUT**levels < width:
        levels += 1
    return levels


def _up(levels: int):
    def run(block: pa.Table) -> pa.Table:
        """Replace a block of nodes by the one node above them."""
        block = block.sort_by("place")
        width, size = block["width"][0].as_py(), FANOUT**levels
        _, top = swept_up(block["digest"].to_pylist(), _height(width, levels))
        return pa.table({"tree": block["tree"][:1], "place": pa.array([block["place"][0].as_py() // size]),
                         "width": pa.array([-(-width // size)]), "digest": pa.array([top])})
    return run


def _down(levels: int):
    def run(block: pa.Table, top: pa.Table) -> pa.Table:
        """Give every node of a block its proof, from the one of the node above them."""
        block = block.sort_by("place")
        height = _height(block["width"][0].as_py(), levels)
        above = [(step["left"], step["right"]) for step in top["proof"][0].as_py()]
        proofs = swept_down(swept_up(block["digest"].to_pylist(), height)[0], height, above)
        ends = pa.array(np.arange(len(proofs) + 1) * (len(above) + height), pa.int32())
        sides = [pa.array([step[side] for proof in proofs for step in proof], pa.string()) for side in (0, 1)]
        return block.append_column("proof", pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["left", "right"])))
    return run


def _block(levels: int) -> Column:
    return F.expr(f"place div {FANOUT**levels}").alias("block")


def _numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` (tree, digest and others) with their place in their tree, from 0, and the tree's width."""
    placed = row_index(written(rows), [F.col("tree"), *order, F.col("digest")], "position")
    trees = placed.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("width"))
    return written(salted_join(placed, trees, "tree", F.col("position")).withColumn("place", F.col("position") - F.col("first")).drop(
        "position", "first"))


def _climbed(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the nodes above them, block by block, until every tree has one."""
    steps = [nodes]
    while len(steps) == 1 or (steps[-1].agg(F.max("width")).first()[0] or 1) > 1:
        steps.append(written(steps[-1].select("tree", "place", "width", "digest").groupBy("tree", _block(levels)).applyInArrow(
            _up(levels), "tree string, place long, width long, digest string")))
    return steps


def _descended(steps: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """The lowest nodes of ``steps`` with their proofs, given those of the highest (tree, place, proof)."""
    for nodes in reversed(steps[:-1]):
        known = tops.select("tree", "place", "proof").groupBy("tree", "place")
        tops = nodes.groupBy("tree", _block(levels)).cogroup(known).applyInArrow(
            _down(levels), StructType([*nodes.schema, StructField("proof", PROOF)]))
    return tops


def merkle_manifest(records: DataFrame, group: str, order: str, levels: int = LEVELS) -> DataFrame:
    """``records`` with the ``subroot`` of their group, the ``root`` of the dataset and their ``proof``.

    Takes a column ``leaf`` with each record's digest (``record_digest``), and
    any others.  Every FANOUT neighbouring nodes, the last run maybe fewer, have
    one parent, whose digest is that of theirs joined.  Each group's records, by
    ``order``, form a tree; the groups' roots, by the bytes of ``group``, form
    the tree above, null first.  A null ``order`` comes first; records that
    share one are ordered by their digest, so equal rows are interchangeable.
    An empty table has no root and no rows.  Input columns named subroot, root
    or proof are replaced.

    A proof has one step per level: the digests to the left and to the right,
    joined.  ``folded`` leads a leaf up to the root with it.  ``levels`` is the
    height of the blocks that one task call sweeps; it doesn't change the result.
    """
    # The mark keeps a null group apart from an empty name, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = records.select(F.struct(*(F.col(f"`{c}`") for c in records.columns)).alias("row"), tree.alias("tree"), F.col("leaf").alias("digest"))
    steps = _climbed(_numbered(rows, [F.col("row")[order]]), levels)
    subroots = steps[-1].select("tree", F.col("digest").alias("subroot"))
    forest = _climbed(_numbered(steps[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), [F.col("group")]), levels)
    root = forest[-1].first()

    above = _descended(forest, forest[-1].withColumn("proof", F.array().cast(PROOF)), levels)
    tops = above.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "proof")
    steps[0] = salted_join(steps[0], subroots, "tree", F.col("place"))
    proven = _descended(steps, tops if len(steps) == 2 else written(tops), levels)
    return proven.select(*carried(proven, "subroot", "root", "proof"), "subroot", F.lit(root and root["digest"]).alias("root"), "proof")


def document_manifest(spark: SparkSession, folder: str, levels: int = LEVELS) -> DataFrame:
    """Manifest of ``documents`` by source, and whether each record still leads to its root.

    Half of the documents, chosen by doc_id, are checked without their line
    breaks, as if a transfer had lost them.
    """
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    received = F.when(chosen, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    values = ["doc_id", "source", "lang", "n_chars"]
    records = read(spark, folder, "documents").select(
        "doc_id", "source", record_digest(*values, "text").alias("leaf"), record_digest(*values, received).alias("received"))
    proofs = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    checked = merkle_manifest(records, "source", "doc_id", levels).withColumn("folded_root", folded("received"))
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(proofs, 256).alias("proof_sha256"), "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified"))
