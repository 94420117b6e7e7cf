"""The corpus queries: each applies one operator to a whole table under ``folder``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.llm import (
    bpe, exact_dedup, licenses, near_dedup, packing, phrases, quality, resampling, suffix_dedup, toxicity, url_filter, vector_search, wavelet)
from moodgauge.llm.tables import documents
from moodgauge.session import scratch_folder
from moodgauge.sources.tables import read_table

END_OF_TEXT = 0
PACKED_END = 2


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and digests of their ids and of the texts decoded from them."""
    return bpe.encode_documents(documents(spark, folder), vocabulary("byte_bpe_50k.json"), with_ids=False).drop("ids")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences: one row per piece."""
    return packing.pack_documents(documents(spark, folder), vocabulary("word_bpe_49k.json"), PACKED_END, with_ids=False).drop("ids")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to wavelet-matrix files and describe each document as read back."""
    path = scratch_folder(spark, "token-shards")
    wavelet.write_shards(documents(spark, folder), vocabulary("byte_bpe_50k.json"), END_OF_TEXT, path)
    return wavelet.read_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and licence notices in all documents; ``score`` is the largest share of a notice found."""
    found = licenses.find_licences(documents(spark, folder))
    labels = F.array_sort(F.array_distinct(F.concat("base_labels", "blocks.label")))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.contained"), F.lit(0.0))).alias("score"))


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one of its equal texts that stays."""
    return exact_dedup.text_copies(documents(spark, folder))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict for every document; its source counts as its host."""
    return quality.judge_documents(documents(spark, folder), "source").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")


#: Score from which a document counts as toxic.
TOXIC_FROM = 0.3


def held_out(doc_id):
    """A quarter of all documents, by a checksum of their id, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    return toxicity.fit_documents(docs, read_table(spark, folder, "labels"), ~held_out(F.col("doc_id")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled documents that aren't held out."""
    docs = documents(spark, folder)
    model = toxicity_model(spark, docs, folder)
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page, by rule or else by the links of its host."""
    return url_filter.judge_pages(read_table(spark, folder, "pages"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one that stays."""
    return near_dedup.near_duplicate_groups(documents(spark, folder)).drop("text_hash")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what remains."""
    return suffix_dedup.remove_repeats(documents(spark, folder), with_text=False).drop("kept")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of all documents, those like the benchmark's texts with preference."""
    return resampling.resample(documents(spark, folder), read_table(spark, folder, "benchmark"), percent=25, seed=7)


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return phrases.collocations(documents(spark, folder), least=30, covered=80, most=2000)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all vectors, for every twentieth of them."""
    return vector_search.most_similar(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)
