"""Byte-level BPE: encode texts by a file of ranks, and decode ids to the bytes they stand for."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from vaultspark.llm.tables import map_texts, read
from vaultspark.llm.words import slices

# The pattern that splits a text before merging; \s is spelled out because libraries differ on control characters.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

# Distinct pieces whose ids a task keeps; beyond this it starts anew.
KEPT_PIECES = 400_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: merge the adjacent pair of lowest rank, leftmost first, until none has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    pairs = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, stop = heappop(pairs)
        middle = end[start]
        if not middle or middle == n or end[middle] != stop:
            continue  # one of the two tokens has been merged since
        end[start], end[middle] = stop, 0
        if stop < n:
            before[stop] = start
            if piece[start:end[stop]] in ranks:
                heappush(pairs, (ranks[piece[start:end[stop]]], start, end[stop]))
        if start and piece[before[start]:stop] in ranks:
            heappush(pairs, (ranks[piece[before[start]:stop]], before[start], stop))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return ids


class Encoded(dict):
    """Packed ids of each distinct piece, merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = array("i", merged(piece.encode(), self.ranks)).tobytes()
        return ids


def _encoder(ranks: dict[bytes, int], carried: list[int], names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, known = regex.compile(PIECES).findall, Encoded(ranks)
        for whole in batches:
            for batch in slices(whole, "text"):
                packed = [b"".join(map(known.__getitem__, split(t or ""))) for t in batch.column("text").to_pylist()]
                ends = np.cumsum([0] + [len(ids) // 4 for ids in packed]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in carried), ids], names=names)
                if len(known) > KEPT_PIECES:
                    known.clear()
    return run


def _decoder(tokens: dict[int, bytes], carried: list[int], names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            ids, ends = lists.flatten().to_numpy(), np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False))
            texts = [b"".join(map(tokens.__getitem__, ids[a:b].tolist())) for a, b in zip([0, *ends], ends, strict=False)]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in carried), pa.array(texts, pa.binary())], names=names)
    return run


def _with(df: DataFrame, name: str, kind) -> tuple[list[int], StructType]:
    kept = [i for i, f in enumerate(df.schema.fields) if f.name.lower() != name]
    return kept, StructType([df.schema.fields[i] for i in kept] + [StructField(name, kind)])


def encoded(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``token_ids`` of their whole ``text``, without special tokens.

    A null or empty text has no ids; strings that look like special tokens are
    ordinary text.  An input column named token_ids is replaced.  Each task
    merges a distinct piece once and looks it up from then on.
    """
    kept, schema = _with(docs, "token_ids", ArrayType(IntegerType()))
    return map_texts(docs, _encoder(ranks, kept, schema.names), schema)


def decoded(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``df`` with ``decoded``, the joined bytes of its ``token_ids``; null ids give no bytes."""
    kept, schema = _with(df, "decoded", BinaryType())
    return map_texts(df, _decoder({rank: token for token, rank in ranks.items()}, kept, schema.names), schema)


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document the number of tokens, and digests of the ids and of the text decoded from them."""
    return decoded(encoded(docs.select("doc_id", "text"), ranks).drop("text"), ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def default_ranks() -> dict[bytes, int]:
    """The ranks in the folder that TOKENIZER_DIR names."""
    return load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of every row of ``documents``."""
    return token_digests(read(spark, folder, "documents"), default_ranks())
