"""Language identification with error-correcting output codes.

Every language has a codeword. One binary classifier per bit predicts it from hashed
character n-grams, and a text gets the language whose codeword is nearest, where a
disagreeing bit costs more the more certain its classifier is and the better it did on
that language. Texts that lie almost as near to another codeword are flagged.

Training takes a bounded sample of labelled rows; prediction reads whole texts. A text
that is missing or has no letter gets ``und`` with score 0, as does every text when there
is nothing to learn from. Repeated documents are predicted alike; columns other than
doc_id, text and lang are ignored.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.samples import held_out, per_class
from tablecraft.llm.tables import read

UNKNOWN = "und"
FEATURES = 1 << 12
CHUNK = 1 << 20  # characters hashed at once
SAMPLE = 1600  # labelled rows that training uses, over all languages
AMBIGUOUS = 0.6  # a lower score counts as ambiguous
SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngram_profile(text: str) -> np.ndarray | None:
    """Relative frequencies of the hashed n-grams of one to three characters; None without a letter.

    Everything but letters counts as a space.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letters = _letters()
    counts = np.zeros(FEATURES)
    found = False
    for start in range(0, len(codes), CHUNK):
        part = codes[start : start + CHUNK + 2]  # n-grams may end in the next chunk
        part = np.where(letters[part], part, SPACE)
        own = part[:CHUNK]
        found = found or bool((own != SPACE).any())
        mixed = own * np.uint32(0x9E3779B1)
        counts += np.bincount(mixed >> np.uint32(20), minlength=FEATURES)
        for n in (1, 2):
            following = part[n : n + CHUNK]
            mixed = (mixed[: len(following)] ^ following) * np.uint32(0x85EBCA6B)
            counts += np.bincount(mixed >> np.uint32(20), minlength=FEATURES)
    return np.sqrt(counts / counts.sum()) if found else None


def codewords(n_classes: int, seed: int = 7) -> np.ndarray:
    """A code of -1 and 1 per class: every split of the classes if they are few, else random ones."""
    if n_classes <= 5:
        splits = range(1, 1 << (n_classes - 1)) if n_classes > 1 else [0]
        return np.array([[1 if s >> k & 1 else -1 for s in splits] for k in range(n_classes)])
    bits = int(np.ceil(10 * np.log2(n_classes)))
    tries = np.random.default_rng(seed).choice([-1, 1], (50, n_classes, bits))
    nearest = [(t @ t.T - 2 * bits * np.eye(n_classes)).max() for t in tries]
    return tries[int(np.argmin(nearest))]


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits
    trust: np.ndarray  # languages x bits, each row adds up to 1
    weights: np.ndarray  # features x bits
    mean: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        profile = ngram_profile(text or "") if self.languages else None
        if profile is None:
            return UNKNOWN, 0.0
        bits = np.clip((profile - self.mean) @ self.weights, -2, 2)
        loss = (self.trust * np.exp(-2 * self.codes * bits)).sum(axis=1)
        nearness = np.exp(4 * (loss.min() - loss))
        best = int(np.argmin(loss))
        return self.languages[best], float(nearness[best] / nearness.sum())


def fit(profiles: np.ndarray, labels: list[str], penalty: float = 0.05) -> LanguageModel:
    """Ridge classifiers for all bits at once, from one row per text."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], *(np.zeros((0, 0)),) * 3, np.zeros(0))
    codes = codewords(len(languages))
    of_row = np.array([languages.index(x) for x in labels])
    mean = profiles.mean(axis=0)
    centred = profiles - mean
    target = codes[of_row].astype(float)
    weights = centred.T @ np.linalg.solve(centred @ centred.T + penalty * np.eye(len(centred)), target - target.mean(axis=0))
    bias = target.mean(axis=0)
    # a constant feature would do the same; folding it into the mean keeps the model small
    norm = (weights**2).sum(axis=0)
    mean = mean - np.linalg.pinv(weights.T) @ bias if norm.all() else mean
    right = ((profiles - mean) @ weights * target > 0).astype(float)
    trust = np.array([right[of_row == k].mean(axis=0) + 1e-6 for k in range(len(languages))])
    return LanguageModel(languages, codes, trust / trust.sum(axis=1, keepdims=True), weights, mean)


def train(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on about ``sample`` rows of ``labelled`` (doc_id, text, lang), as many of each language."""
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    n_languages = labelled.select("lang").distinct().count()
    rows, _ = per_class(labelled, "lang", "doc_id", max(1, sample // max(1, n_languages)))

    def profile(batches):
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang")):
                found = ngram_profile(text.as_py())
                if found is not None:
                    yield pa.RecordBatch.from_pydict({"lang": [lang.as_py()], "profile": [found.astype(np.float16).tobytes()]})

    got = rows.mapInArrow(profile, "lang STRING, profile BINARY").orderBy("lang", "profile").collect()
    profiles = np.frombuffer(b"".join(r["profile"] for r in got), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return fit(profiles, [r["lang"] for r in got])


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and ambiguous for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size depends on the number of languages only

    def label(batches):
        for batch in batches:
            told = [shared.value.predict(t.as_py()) for t in batch.column("text")]
            names, scores = [t[0] for t in told], [t[1] for t in told]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    done = docs.select("doc_id", "text").mapInArrow(label, "doc_id BIGINT, lang_pred STRING, score DOUBLE")
    return done.withColumn("ambiguous", F.col("score") < AMBIGUOUS)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from four fifths of the documents of ``folder`` and label them all."""
    docs = read(spark, folder, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return predict(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
