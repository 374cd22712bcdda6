"""Text quality from compression.

Two zstandard dictionaries are built, one from good and one from bad labelled text. Text
that resembles good text compresses better with the good dictionary. The difference of the
compressed sizes per byte, with how compressible and how long the text is, is calibrated to
the probability that the text is good.

Texts are compressed whole, in blocks, so that the dictionaries count throughout a long one.
Training takes a bounded sample of labelled rows. A missing text scores as an empty one. With
labels of one class only, or none, every score is the share of good labels (1 without labels).
Repeated labels count once; a document labelled both ways counts as both.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.samples import held_out, per_class
from tablecraft.llm.tables import read, spare_name

BLOCK = 1024
DICTIONARY = 64 * 1024
SAMPLE = 2000  # labelled rows of each class that training uses
GOOD_FROM = 0.3


class QualityModel(NamedTuple):
    good: bytes  # dictionaries; empty ones compress plainly
    bad: bytes
    weights: tuple[float, ...]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=3, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]


def features(text: str | None, good: bytes, bad: bytes) -> tuple[float, ...]:
    """A constant, the normalised size difference, the compressed share and the inverse root length."""
    blocks = _blocks(text)
    n = max(1, sum(map(len, blocks)))
    sizes = [sum(len(_compressor(d).compress(b)) for b in blocks) for d in (good, bad)]
    return 1.0, (sizes[1] - sizes[0]) / n, sizes[0] / n, n**-0.5


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary from ``texts``; empty where they are too few to build one."""
    try:
        return zstandard.train_dictionary(DICTIONARY, [b for t in texts for b in _blocks(t)]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _logistic(rows: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton's method, lightly regularised."""
    scale = np.maximum(rows.std(axis=0), 1e-9)
    scale[0] = 1.0
    x, w = rows / scale, np.zeros(rows.shape[1])
    ridge = 1e-3 * np.eye(len(w))
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (counts * (labels - p)) - ridge @ w)
    return w / scale


def fit(texts: list[str], labels: list[int], totals: dict[int, int]) -> QualityModel:
    """Dictionaries from one half of the sample, calibration on the other.

    ``totals`` are the true class sizes, so that scores are probabilities over all
    documents and not over the balanced sample.
    """
    by_class = [[t for t, label in zip(texts, labels) if label == k] for k in (0, 1)]
    if min(map(len, by_class)) < 2:
        share = totals.get(1, 0) / max(1, sum(totals.values())) if totals else 1.0
        return QualityModel(b"", b"", (float(np.log((share + 1e-6) / (1 - share + 1e-6))), 0.0, 0.0, 0.0))
    bad, good = (_dictionary(c[::2]) for c in by_class)
    rest = [(features(t, good, bad), k, totals[k] / len(c)) for k, c in enumerate(by_class) for t in c[1::2]]
    rows, kinds, counts = (np.array(c, float) for c in zip(*rest))
    return QualityModel(good, bad, tuple(_logistic(rows, kinds, counts / counts.mean())))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on about ``sample`` documents of each quality in ``labels`` (doc_id, quality)."""
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality").distinct()
    chosen, totals = per_class(known, "quality", "doc_id", sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id", "quality"])
    rows = texts.orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "quality").collect()
    return fit([r["text"] for r in rows], [r["quality"] for r in rows], totals)


def score(model: QualityModel, text: str | None) -> float:
    z = float(np.dot(model.weights, features(text, model.good, model.bad)))
    return 1 / (1 + float(np.exp(-max(-30.0, min(30.0, z)))))


def with_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs`` with the score of every text in the column ``name``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of fixed size

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        return pa.array([score(shared.value, t.as_py()) for t in texts], pa.float64())

    return docs.withColumn(name, rate("text"))


def keep_good(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame, good_from: float = GOOD_FROM) -> DataFrame:
    """The rows of ``docs`` that score at least ``good_from``.

    Held-out labels stay unused here too, so they can judge what was kept.
    """
    name = spare_name(docs, "score")
    return with_quality(docs, train(labelled_docs, labels.where(~held_out(F.col("doc_id")))), name).where(F.col(name) >= good_from).drop(name)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Learn quality from four fifths of the labels of ``folder`` and score all documents."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = with_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
