"""Turn raw documents into training tokens, in stages that each write a table the next one reads.

Quality rules, one document of each near-duplicate group, masks over live
credentials, a mix of sources to target weights, and byte-level BPE tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark.llm.byte_pairs import default_ranks, encoded
from vaultspark.llm.mixing import cycled_weights, repeated_as_taken
from vaultspark.llm.near_duplicates import without_near_duplicates
from vaultspark.llm.quality_rules import clean_documents
from vaultspark.llm.secrets import without_live_secrets
from vaultspark.session import new_run_dir


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop failing lines, and documents that fail or lose too much."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return without_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials that few sources publish."""
    return without_live_secrets(docs, F.col("source"), F.concat_ws("/", "source", "lang"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target."""
    return repeated_as_taken(docs, cycled_weights(docs))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with its id, language and source."""
    return encoded(docs, default_ranks()).select("doc_id", "lang", "source", "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("mix", mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``folder``; their tables go to a new folder in shared storage."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
