"""Prepares documents as training text in five stages, each written as Parquet before the next reads it.

Documents of poor quality go, one of each group of near copies stays, benchmark passages are cut, secrets are
masked, and what is left becomes token ids. Each stage takes ``(spark, docs, folder)`` and handles all rows it
is given; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.common import read_table, tokenizer_file
from docharvest.llm.decontaminate import remove_benchmark_passages
from docharvest.llm.near_duplicates import near_duplicates
from docharvest.llm.quality import quality_verdicts
from docharvest.llm.secrets import mask_secrets
from docharvest.llm.token_ids import encode_documents
from docharvest.session import new_work_dir, temporary_copies


# Training text needs one of two copies that differ in a passage, so copies are compared by longer shingles
# and a lower share than near_duplicates takes by itself.
COPY_PERCENT, COPY_SHINGLE_WORDS = 80, 5


def keep_ids(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is among ``kept``, and those without an id."""
    ids = kept.where("doc_id is not null").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(ids, F.col("doc_id") == F.col("kept_id"), "left").where(
        "kept_id is not null or doc_id is null"
    ).select(*docs.columns)


def with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date after a change of ``text``."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_ids(docs, quality_verdicts(docs).where("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies; rows that repeat an id and its text count as copies too."""
    return keep_ids(docs, near_duplicates(docs, COPY_PERCENT, COPY_SHINGLE_WORDS).where("kept")).dropDuplicates(["doc_id", "text"])


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that the benchmark holds too."""
    return with_length(remove_benchmark_passages(docs, read_table(spark, folder, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked."""
    return with_length(mask_secrets(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, packed as little-endian unsigned 32-bit integers."""
    return encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", cut_benchmark_passages),
    ("secret masking", hide_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the last stage's table."""
    docs = read_table(spark, folder, "documents")
    root = new_work_dir(spark, "corpus")
    for place, (name, stage) in enumerate(STAGES):
        path = os.path.join(root, f"{place}-{name.replace(' ', '-')}")
        with temporary_copies(spark):
            stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
