"""The corpus pipeline: from raw documents to a mixed, encoded training corpus.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is stored as Parquet and
read again as the next stage's documents.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from simledger import session
from simledger.llm.common import read_table
from simledger.llm.piece_codec import encode_documents
from simledger.llm.pii import redact_documents
from simledger.llm.quality_rules import keep_good_documents
from simledger.llm.simhash_dedup import keep_one_per_group
from simledger.llm.source_mix import mixed_documents


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the standard quality policy."""
    return keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs)


def redacted_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return redact_documents(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the numbers that the sources' weights ask for; some appear several times."""
    return mixed_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    return encode_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("personal data", redacted_documents),
    ("source mix", mixed_sources),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents, storing each stage's result under the shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = session.run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
