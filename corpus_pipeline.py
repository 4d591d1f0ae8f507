"""From raw documents to token ids: filter, de-duplicate, redact, mix and encode.

Every stage takes the documents that the one before kept and returns documents
with the same columns; the last returns their token ids. Between stages the documents are
Parquet files in the session's shared checkpoint folder, so a lost executor
costs the running stage's tasks only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import byte_pairs, jaccard, mixing, personal_data, quality
from riskloom.llm.queries import vocabulary
from riskloom.session import scratch_dir

# Words whose ids a worker keeps while it encodes; the executors' memory is already in use by earlier stages.
REMEMBERED_WORDS = 250_000


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or do not read like their language."""
    return quality.keep_good_documents(docs, vocabulary("piece_bpe_32k.model"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return jaccard.keep_one_of_each_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents until each source has its share of the words."""
    return mixing.repeat_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, with digests that show that the ids decode to them."""
    return byte_pairs.round_trip_digests(docs, vocabulary("byte_bpe_multi_50k.tiktoken"), with_ids=True, remembered=REMEMBERED_WORDS)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
