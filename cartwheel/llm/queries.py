"""Corpus jobs: each applies one operator to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import bpe, licenses, main_text, near_duplicates, neighbours, packing, quality_classifier, quality_rules, repeated_passages, warc
from cartwheel.session import output_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded documents."""
    return bpe.token_digests(_table(spark, folder, "documents"), tokenizer_path())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of at most 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_path())


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is in the fifth that quality models don't learn from."""
    return F.expr(f"crc32(cast(cast({doc_id} as string) as binary)) % 5 = 0")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compression-based quality of every document, learnt from four fifths of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality_classifier.fit(docs, labels.where(~held_out()))
    scored = quality_classifier.score_documents(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and whether weak supervision keeps it."""
    return quality_rules.judge(_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.search(vectors, vectors.where("vec_id % 100 = 0"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC archives on the shared storage and read back."""
    archive = warc.new_folder(output_path(spark))
    warc.write(_table(spark, folder, "pages"), archive)
    return warc.read(spark, archive).drop("payload", "url")


def repeated_passages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that repeat an earlier passage."""
    return repeated_passages.report(_table(spark, folder, "documents"))


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, on four-word shingles."""
    return near_duplicates.groups(_table(spark, folder, "documents"), words=4)


def main_texts_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every page."""
    return main_text.extract(_table(spark, folder, "pages"))
