"""Raw documents to packed training sequences.

Each stage takes the documents that the one before it left, and its result is written before the next
one starts, so a failed run repeats one stage at most.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodgauge.llm import exact_dedup, near_dedup, packing, queries, suffix_dedup, toxicity
from moodgauge.llm.tables import documents, temporary_tables
from moodgauge.session import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't count as toxic, by a model of the labelled ones."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, docs, folder), queries.TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    return suffix_dedup.without_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in full training sequences, one row per piece of a document."""
    return packing.pack_documents(docs, queries.vocabulary("word_bpe_49k.json"), queries.PACKED_END)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_copies),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``.

    NULL texts count as empty and rows without a ``doc_id`` as documents of their own; of rows that repeat both id and text one
    stays.  Each stage's intermediate tables are deleted once its result is written.
    """
    docs = documents(spark, folder)
    for name, stage in STAGES:
        path = scratch_folder(spark, f"corpus-{name}")
        with temporary_tables(spark):
            stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
