"""The operators over the whole tables of a data folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import byte_pairs, hamming, jaccard, licenses, main_text, mixing, personal_data, quality, repeats, token_files
from riskloom.session import scratch_dir

END_OF_DOCUMENT = 2


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A public tokenizer's file, read once on the driver; at most a few megabytes."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_file_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' ids as seekable token files, read them back and digest each document's ids."""
    files = token_files.write_token_files(
        _table(spark, sf_dir, "documents"), scratch_dir(spark, "token-files"),
        vocabulary("byte_bpe_50k.json").decode(), END_OF_DOCUMENT)
    return token_files.token_file_checksums(spark, files)


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents, decode the ids and digest both."""
    return byte_pairs.round_trip_digests(_table(spark, sf_dir, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices in all documents."""
    return licenses.scan_licenses(_table(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality measures of all documents and whether each is kept."""
    measured = quality.measure_documents(_table(spark, sf_dir, "documents"), vocabulary("piece_bpe_32k.model"))
    return quality.judge_documents(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *(F.round(name, 4).alias(name) for name in quality.MEASURES))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often the training mix takes each document."""
    return mixing.mix_sources(_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages."""
    return main_text.extract_main_text(_table(spark, sf_dir, "pages"))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest codes of every fiftieth embedding, among all embeddings."""
    return hamming.nearest_codes(_table(spark, sf_dir, "embeddings"), F.col("id") % 50 == 0)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents, by strict patterns and by boosted trees."""
    found = personal_data.find_personal_data(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by links of similar word shingles."""
    return jaccard.similar_documents(_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of all documents without the passages that earlier ones have."""
    return repeats.remove_repeats(_table(spark, sf_dir, "documents")).drop("kept")
