"""From raw documents to training tokens, in stages that each work on what the last one kept.

``run`` writes every stage's result as Parquet below the session's checkpoint
folder before the next one reads it, so a lost executor costs one stage's tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicrm.llm import boilerplate, byte_bpe, decontamination, near_duplicates, quality
from omnicrm.llm.queries import read
from omnicrm.storage import checkpoint_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model, learnt from ``labels``, rejects."""
    model = quality.fit_quality_model(docs, read(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(model, F.col("text")) >= 0.5)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out the lines that more than half of a source's different documents hold.

    With a smaller share a large group of near copies would lose the lines it has in common.
    """
    cleaned = boilerplate.drop_boilerplate(docs, site="source", max_ratio=0.5)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents whose fingerprints are linked, keep the one with the smallest id."""
    return near_duplicates.without_near_duplicates(docs, shingle_words=4, radius=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share ten consecutive words with a benchmark item."""
    return decontamination.without_benchmark_passages(docs, read(spark, sf_dir, "benchmark"), width=10)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ``text`` is what the token ids decode to."""
    encoded = byte_bpe.encode(docs, byte_bpe.default_ranks(), check=True)
    return encoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_common_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
