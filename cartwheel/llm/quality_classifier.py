"""Text quality by compression.

Two zstandard dictionaries are built from labelled text, one from good and one
from bad documents. Text resembles the side whose dictionary compresses it
better, so the difference of the two compressed sizes, divided by their sum, is
the evidence. A logistic curve over that difference and the compressed share of
the text turns it into a calibrated probability of being good.

Texts are compressed whole, in blocks of :data:`BLOCK_BYTES`, so that the
dictionary rather than the text's own start explains each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.text import lean
from cartwheel.session import cut_lineage

BLOCK_BYTES = 512
DICTIONARY_BYTES = 112_640
#: Bound of the labelled sample that the model is fitted on, and how many blocks of
#: each text, from all over it, go into the dictionaries at most.
SAMPLE_ROWS, SAMPLE_BLOCKS = 8000, 64
_LEVEL = 3


def _blocks(text: bytes) -> list[bytes]:
    return [text[k : k + BLOCK_BYTES] for k in range(0, len(text), BLOCK_BYTES)]


def _dictionary(blocks: list[bytes]) -> bytes:
    """A trained dictionary, or plain text where there is too little to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:DICTIONARY_BYTES]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    prepared = zstandard.ZstdCompressionDict(content) if content else None
    if prepared:
        prepared.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(level=_LEVEL, dict_data=prepared, write_content_size=False, write_checksum=False, write_dict_id=False)


class _Measure:
    """Compressed sizes of a text with either dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self.good, self.bad = _compressor(good), _compressor(bad)

    def __call__(self, text: bytes) -> tuple[float, float]:
        good = bad = 0
        for block in _blocks(text):
            good += len(self.good.compress(block))
            bad += len(self.bad.compress(block))
        return ((bad - good) / (good + bad), (good + bad) / 2 / len(text)) if text else (0.0, 0.0)


def _terms(measured: np.ndarray) -> np.ndarray:
    d, r = measured[:, 0] * 10, measured[:, 1]
    return np.c_[d, d * d, r, r * r, d * r]


@dataclass
class QualityModel:
    """Dictionaries of good and bad text, and the calibration curve."""

    good: bytes
    bad: bytes
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def probability(self, measured: np.ndarray) -> np.ndarray:
        z = np.clip((_terms(measured) - self.mean) / self.spread, -4, 4)
        return 1 / (1 + np.exp(-(self.weights[0] + z @ self.weights[1:])))

    def score(self, text: Column) -> Column:
        """Probability that ``text`` is good; 0 for null and empty texts."""

        @F.arrow_udf("double")
        @lean
        def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            measure = _Measure(self.good, self.bad)
            for batch in batches:
                texts = [(t.as_py() or "").encode() for t in batch]
                values = self.probability(np.array([measure(t) for t in texts]).reshape(-1, 2))
                yield pa.array(np.where([bool(t) for t in texts], values, 0.0))

        return scored(text)


def _calibrate(terms: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ridge logistic regression by steps with a bounded curvature, which can't diverge."""
    mean, spread = terms.mean(axis=0), terms.std(axis=0) + 1e-9
    x = np.c_[np.ones(len(terms)), np.clip((terms - mean) / spread, -4, 4)]
    step = np.linalg.inv(x.T @ x / 4 + np.eye(x.shape[1]))
    w = np.zeros(x.shape[1])
    for _ in range(400):
        w += step @ (x.T @ (good - 1 / (1 + np.exp(-x @ w))) - w)
    return mean, spread, w


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled documents, drawn by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a null
    in either are ignored. Every second document of a class gives blocks for its
    dictionary, spread evenly over the text; the others are measured whole, in
    Spark tasks, and set the curve. If a class has no text, its dictionary is empty.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    own = Window.partitionBy("good")
    drawn = (
        labels.selectExpr("cast(doc_id as bigint) doc_id", "cast(quality as int) <> 0 good").dropna().dropDuplicates(["doc_id"])
        .orderBy(*order).limit(sample_rows)
        .select("doc_id", "good", F.row_number().over(own.orderBy(*order)).alias("n"), F.count("*").over(own).alias("size"))
    )
    texts = docs.selectExpr("cast(doc_id as bigint) doc_id", "encode(text, 'UTF-8') text").where("length(text) > 0")
    sample = cut_lineage(texts.join(F.broadcast(drawn), "doc_id"))
    first = lambda rows: rows.orderBy(*order, rows.columns[-1]).limit(sample_rows).collect()  # ids may be repeated
    count = f"ceil(length(text) / {BLOCK_BYTES})"
    spread = f"transform(sequence(1, least({SAMPLE_BLOCKS}, {count})), k -> substring(text, int(1 + {BLOCK_BYTES} * floor((k - 1) * {count} / least({SAMPLE_BLOCKS}, {count}))), {BLOCK_BYTES}))"
    found = first(sample.where("n % 2 = 1").selectExpr("doc_id", "good", f"{spread} as blocks"))
    bad, good = (_dictionary([bytes(b) for r in found if r.good is side for b in r.blocks]) for side in (False, True))

    @F.arrow_udf("array<double>")
    @lean
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = _Measure(good, bad)
        for batch in batches:
            yield pa.array([measure(t.as_py()) for t in batch], pa.list_(pa.float64()))

    held = first(sample.where("n % 2 = 0 or size = 1").select("doc_id", "good", measured("text").alias("m")))
    if not held:
        return QualityModel(good, bad, np.zeros(5), np.ones(5), np.zeros(6))
    return QualityModel(good, bad, *_calibrate(_terms(np.array([r.m for r in held])), np.array([float(r.good) for r in held])))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""
    return docs.select("doc_id", model.score(F.col("text")).alias("score"))
