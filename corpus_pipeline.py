"""From raw documents to packed training sequences.

Each stage takes the documents that the one before left, and its decisions take
effect: low-quality and toxic documents go, one document of each group of near
copies stays, secrets are masked, and the rest is packed.  Stages are written to
the shared checkpoint folder as Parquet and read again, so a failure repeats one
stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import packing, quality, secrets, simhash, toxicity
from shelfspark.session import checkpoint_root


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality.keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier, learned from the table ``labels``, does not call toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.learn_toxicity(docs, toxicity.training_labels(labels)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(spark, docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(spark, docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the packing."""
    out = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
