"""Small invented documents that the operator tests share."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
# Columns whose names operators could use themselves.
CLASHING = ["n", "key", "count", "node", "row", "score", "found", "found_", "gone_", "key_", "row_", "new_", "digest", "contamination"]


def sentence(rng: random.Random, words: int, letters: str = "aeioulmnrst") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Texts with copies, near copies, missing and empty ones, a very long one and repeated rows."""
    rng = random.Random(4)
    base = [sentence(rng, rng.choice([1, 3, 5, 20, 120])) for _ in range(60)]
    long = sentence(rng, 30_000)
    near = [t.replace(" ", "\n", 1) + " end" for t in base if len(t) > 500]
    texts = base + base[:10] + near + [long, long + " x", None, None, "", " \n ", "...", "ÄÖ é"]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[20], (None, base[3], None, None, None), (5, "another text under a used id", None, "s", 3)]


@pytest.fixture
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCS)


@pytest.fixture
def clashing_docs(spark, odd_rows):
    extra = ", ".join(f"`{c}` STRING" for c in CLASHING)
    return spark.createDataFrame([(*r, *CLASHING) for r in odd_rows], f"{DOCS}, {extra}")


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
