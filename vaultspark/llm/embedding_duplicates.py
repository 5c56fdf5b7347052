"""Near-duplicate embeddings by randomly rotated binary codes that bound each inner product."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark.llm.graph import components
from vaultspark.llm.tables import read, salted_join, written

# Vectors are padded with zeros to a power of two, at least this one, before they are rotated.
LEAST_SIDE = 64
# Sign bits that two vectors must share to meet, and the number of such bands, each with bits of its own.
# A pair at cosine 0.98 differs in a bit with probability 0.064 and meets nowhere with probability 0.0006.
BAND_BITS = 20
BANDS = 24
# Standard errors of the estimate below the threshold at which a pair is dropped unseen.
CONFIDENCE = 5.0
# Members of a band bucket that are compared as one block, and vector components that one task call holds.
BLOCK = 1500
VALUES_PER_CALL = 1 << 20
TILE = ["bucket", "low", "high"]
CODES = "node long, keys array<int>, signs binary, turned binary, step double, factor double"
PARTNERS = "bucket long, low int, high int, band int, width int, node long, place int, partners binary"


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors at length 1; the largest component is divided out first, so that squares stay finite."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotated(vectors: np.ndarray, seed: int, rotation: int) -> np.ndarray:
    """Vectors after one random rotation: three times random signs, then a Hadamard transform.

    It needs no matrix, so wide vectors cost little memory.
    """
    count, width = vectors.shape
    side = max(LEAST_SIDE, 1 << (width - 1).bit_length())
    turned = np.pad(vectors, ((0, 0), (0, side - width)))
    draw = np.random.default_rng([seed, rotation])
    for _ in range(3):
        turned = turned * draw.choice([-1.0, 1.0], side)
        half = 1
        while half < side:
            pairs = turned.reshape(count, -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            half *= 2
        turned = turned.reshape(count, side) / np.sqrt(side)
    return turned


def encoded(vectors: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What is stored of unit vectors: packed sign bits, the rotated vector in steps of a byte, the step, the factor.

    The correction factor is the inner product of the rotated vector with its
    own signs, scaled to unit length; dividing an estimate by it removes the bias.
    """
    turned = rotated(vectors, seed, 0)
    step = np.abs(turned).max(axis=1) / 127
    factor = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
    return np.packbits(turned > 0, axis=1), np.rint(turned / step[:, None]).astype(np.int8), step, factor


def estimates(signs: np.ndarray, turned: np.ndarray, step: np.ndarray, factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased inner products of each code (rows) with each rotated vector (columns), and an error for each row.

    The standard error of a pair is its row's error times the sine of the pair's angle.
    """
    side = turned.shape[1]
    codes = np.unpackbits(signs, axis=1).astype(np.float32) * 2 - 1
    codes /= (np.sqrt(side) * factor)[:, None]
    return codes @ (turned * step[:, None].astype(np.float32)).T, np.sqrt((1 / factor**2 - 1).clip(0) / (side - 1))


def _band_keys(vectors: np.ndarray, seed: int) -> np.ndarray:
    side = max(LEAST_SIDE, 1 << (vectors.shape[1] - 1).bit_length())
    turns = range(1, 1 + -(-BANDS * BAND_BITS // side))
    bits = np.concatenate([rotated(vectors, seed, turn) > 0 for turn in turns], axis=1)[:, :BANDS * BAND_BITS]
    return bits.reshape(len(vectors), BANDS, BAND_BITS) @ (1 << np.arange(BAND_BITS, dtype=np.int32))


def _coder(seed: int):
    def run(frames):
        for frame in frames:
            for width, same in frame.groupby(frame["embedding"].map(len)):
                rows = max(1, VALUES_PER_CALL // width)
                for start in range(0, len(same), rows):
                    part = same.iloc[start:start + rows]
                    vectors = unit(np.stack(part["embedding"]))
                    signs, turned, step, factor = encoded(vectors, seed)
                    yield pd.DataFrame({
                        "node": part["node"].to_numpy(), "keys": list(_band_keys(vectors, seed)), "signs": [x.tobytes() for x in signs],
                        "turned": [x.tobytes() for x in turned], "step": step, "factor": factor})
    return run


def _tiles(frame: pd.DataFrame):
    """The bucket tiles of one call, each with its rows by node."""
    frame = frame.sort_values([*TILE, "node"], kind="stable")
    cuts = np.flatnonzero((frame[TILE].diff() != 0).any(axis=1).to_numpy())
    return (frame.iloc[a:b] for a, b in zip(cuts, [*cuts[1:], len(frame)], strict=True))


def _packed(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


def _candidates(cosine: float):
    sine = np.sqrt(max(0.0, 1 - cosine**2))

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        """Members of each tile with a partner that may be near enough, and these partners as one bit per place."""
        found = [pd.DataFrame({name: [] for name in [*TILE, "band", "width", "node", "place", "partners"]})]
        for tile in _tiles(frame):
            if len(tile) < 2:
                continue
            step = tile["step"].to_numpy()
            estimate, error = estimates(_packed(tile["signs"], np.uint8), _packed(tile["turned"], np.int8), step, tile["factor"].to_numpy())
            # The second term is the most that rounding to steps can take away.
            side = 8 * len(tile["signs"].iloc[0])
            slack = CONFIDENCE * sine * error[:, None] + step * np.sqrt(side) / 2 / tile["factor"].to_numpy()[:, None]
            near = np.triu(estimate >= cosine - slack, 1)
            # Within a tile of two different blocks, pairs inside one block belong to that block's own tile.
            if tile["low"].iloc[0] != tile["high"].iloc[0]:
                block = tile["block"].to_numpy()
                near &= block[:, None] != block
            places = np.flatnonzero(near.any(axis=0) | near.any(axis=1))
            found.append(tile.iloc[places][[*TILE, "band", "width", "node"]].assign(
                place=places, partners=[x.tobytes() for x in np.packbits(near[places], axis=1)]))
        return pd.concat(found[1:] or found)
    return run


def _summed(nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Links between places of ``nodes`` as one row per linked node: node, copies linked with it, first node reachable."""
    linked, low, before = np.zeros(len(nodes), np.int64), np.arange(len(nodes)), None
    np.add.at(linked, left, copies[right])
    np.add.at(linked, right, copies[left])
    while before is None or (low != before).any():
        before = low.copy()
        np.minimum.at(low, left, low[right])
        np.minimum.at(low, right, low[left])
    some = linked > 0
    return np.stack([nodes[some], linked[some], nodes[low[some]]], axis=1)


def _exact(cosine: float):
    def links(frame: pd.DataFrame) -> pd.DataFrame:
        """Per candidate of each tile: the vectors linked with it there, and one that its links lead to.

        A link counts in the first band in which both vectors meet.
        """
        found = [np.zeros((0, 3), np.int64)]
        for tile in _tiles(frame):
            place = tile["place"].to_numpy()
            left, right = np.nonzero(np.unpackbits(_packed(tile["partners"], np.uint8), axis=1)[:, place])
            vectors = unit(np.stack(tile["embedding"]))
            keys = np.stack(tile["keys"])[:, :int(tile["band"].iloc[0])]
            some = max(1, VALUES_PER_CALL // max(vectors.shape[1], BANDS))
            linked = np.zeros(len(left), bool)
            for start in range(0, len(left), some):
                a, b = left[start:start + some], right[start:start + some]
                linked[start:start + some] = (np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine) & ~(keys[a] == keys[b]).any(axis=1)
            found.append(_summed(tile["node"].to_numpy(), tile["copies"].to_numpy(), left[linked], right[linked]))
        return pd.DataFrame(np.concatenate(found), columns=["node", "linked", "top"])
    return links


def _in_calls(tiles: DataFrame) -> DataFrame:
    """``tiles`` grouped so that a call holds whole tiles and about VALUES_PER_CALL vector components."""
    values = tiles.agg(F.sum("width")).first()[0] or 0
    return tiles.withColumn("call", F.pmod(F.xxhash64(*TILE), F.lit(1 + values // VALUES_PER_CALL)))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, seed: int = 7) -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is at least ``cosine``.

    Takes vec_id, embedding and label; other columns are ignored.  Returns one
    row per input row: vec_id, n_links (other rows linked directly),
    component_id (smallest vec_id reachable) and kept (vec_id = component_id).
    A row links with nothing if its label or vector is null, or the vector is
    empty, zero or holds a null or non-finite component.

    Equal vectors are one node with a count.  Each node is coded once.  Nodes
    that share BAND_BITS sign bits in one of BANDS bands meet; large buckets
    are cut into blocks that are compared two by two, so every pair of a
    bucket is looked at.  Codes alone decide which pairs may be near enough,
    and whole vectors are read for those only.  What is written grows with the
    vectors, not with the pairs.  Vectors of different widths never meet.
    Tables with a row per vector are shuffled, never broadcast: Spark takes
    their arrays and codes for much smaller than they are, and the driver
    would have to hold them.
    """
    good = (F.col("label").isNotNull() & (F.size("embedding") > 0)
            & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("embedding", lambda x: x != 0))
    rows = written(vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding", F.coalesce(good, F.lit(False)).alias("good")).withColumn(
        "node", F.when(F.col("good"), F.xxhash64("label", "embedding"))))
    nodes = written(rows.where("good").groupBy("node", "label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).withColumn("width", F.size("embedding")))
    codes = written(nodes.select("node", "embedding").mapInPandas(_coder(seed), CODES))
    entries = written(codes.select("node", "keys").join(nodes.select("node", "label", "width").hint("merge"), "node").select(
        "node", F.posexplode("keys").alias("band", "key"), "label", "width").select(
        "node", "band", "width", F.struct("label", "width", "band", "key").alias("met")))
    buckets = written(entries.groupBy("met").agg(F.count("*").alias("members")).where("members > 1").withColumn(
        "bucket", F.monotonically_increasing_id()))
    met = salted_join(entries, buckets, "met", F.col("node")).withColumn(
        "blocks", F.ceil(F.col("members") / BLOCK).cast("int")).withColumn("block", F.pmod(F.xxhash64("node", F.lit(seed)), "blocks").cast("int"))
    tiles = written(met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "width", "bucket", "band", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    near = written(_in_calls(tiles).join(codes.drop("keys").hint("merge"), "node").groupBy("call").applyInPandas(_candidates(cosine), PARTNERS))
    whole = nodes.select("node", "embedding", "copies").join(codes.select("node", "keys").hint("merge"), "node")
    links = written(_in_calls(near).join(whole.hint("merge"), "node").groupBy("call").applyInPandas(_exact(cosine), "node long, linked long, top long"))

    linked = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    groups = components(links.select(F.col("node").alias("a"), F.col("top").alias("b")))
    placed = nodes.drop("embedding", "label", "width").join(linked.hint("merge"), "node", "left").join(groups.hint("merge"), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    ids = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answers = salted_join(placed, ids, "component", F.col("node")).select(
        "node", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), "component_id")
    found = salted_join(rows.where("good"), answers, "node", F.col("vec_id")).select("vec_id", "n_links", "component_id")
    alone = rows.where("not good").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return found.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``embeddings`` within their labels."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"))
