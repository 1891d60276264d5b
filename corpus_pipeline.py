"""Prepare a text corpus for training: filter, deduplicate and pack the documents.

Each stage takes the documents that the one before kept and is written before
the next one starts, so a stage that fails can run again from its input. All stages
take null and empty texts, repeated rows and ids, and empty tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import near_duplicates, packing, quality_classifier, quality_rules, queries, repeated_passages
from cartwheel.session import output_path, remove_own

#: Documents with a lower probability of being good are dropped.
LEAST_QUALITY = 0.3


def classify(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the compression classifier takes for bad text, null and empty ones included."""
    model = quality_classifier.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= LEAST_QUALITY)


def apply_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules, taken together, find bad."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies, repeated rows included."""
    return near_duplicates.keep_one(docs, words=5)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that already occurred in an earlier document."""
    return repeated_passages.without_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack(docs, queries.tokenizer_path())


STAGES = [
    ("quality classifier", classify),
    ("quality rules", apply_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``.

    Returns where each piece of a document lies in the training sequences. The texts
    that were packed stay beside it, in ``corpus-<id>/documents`` under the output
    folder; what earlier stages stored is deleted once the next stage is done.
    """
    out = output_path(spark, f"corpus-{uuid.uuid4().hex}")
    places = [f"{out}/{name}" for name in ("classified", "good", "distinct", "documents", "sequences")]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(places[k])
        docs = spark.read.parquet(places[k])
        if 0 < k < len(STAGES) - 1:
            remove_own(spark, places[k - 1])
    return docs
