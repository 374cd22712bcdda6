from __future__ import annotations

import random
import re

from tablecraft.llm import licenses
from tablecraft.llm.notices import NOTICES, PHRASES
from tests.llm.conftest import sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_places(text: str | None) -> list[tuple[int, str]]:
    """Every place of every phrase, found by comparing at each word."""
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = WORD.findall(lowered)
    return sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())


def test_every_phrase_is_found(spark, tmp_path):
    """Texts of few words, so that phrases, parts of them and their words repeat."""
    rng = random.Random(1)
    pool = ["under", "the", "MIT", "license", "License,", "Apache", "version", "2.0", "cc", "BY-NC", "by", "é", "x"]
    texts = [" ".join(rng.choices(pool, k=rng.choice([0, 3, 40, 400]))) for _ in range(150)]
    texts += [" ".join(rng.choice([*PHRASES, *pool]) for _ in range(60)) for _ in range(40)]
    texts += [None, "", " . ", "ÉUNDER THE MIT LICENSE", "under\nthe (MIT) license", "underé the mit license", "under the mit license " * 20_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[0]], "doc_id BIGINT, text STRING, matches STRING").write.parquet(f"{tmp_path}/documents.parquet")
    found = licenses.license_report(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        places = plain_places(texts[row["doc_id"]])
        starts, labels = [p for p, _ in places], sorted({label for _, label in places})
        assert row["n_base"] == len(places)
        assert (row["first_word"], row["last_word"]) == ((min(starts), max(starts)) if starts else (None, None))
        assert row["base_labels"] == ",".join(labels) and set(labels) <= set(row["labels"].split(",")) | {""}
        assert 0 <= row["score"] <= 1 and (row["score"] == 1 if places else True)


def test_edited_notices_are_found_and_other_texts_are_not(spark):
    rng = random.Random(2)
    docs, expected = [], {}
    for i, notice in enumerate(NOTICES):
        words = notice.text.split()
        wrapped = "\n".join(" * " + " ".join(words[j : j + 7]) for j in range(0, len(words), 7))
        docs.append((i, sentence(rng, 300) + "\n" + wrapped + "\n" + sentence(rng, 50)))
        expected[i] = notice.label
    apart = " ".join(f"{w} {sentence(rng, 20)}" for n in NOTICES for w in n.text.split())
    docs += [(100, apart), (101, "The software license of the public library is free, general and open to any person."), (102, None)]
    filled = NOTICES[0].text.replace("this software", "this fine new software")
    docs.append((103, filled.replace("merge, ", "")))
    expected[103] = "mit"
    found = {r["doc_id"]: r["matches"] for r in licenses.scan_licenses(spark.createDataFrame(docs, "doc_id BIGINT, text STRING")).collect()}
    for doc_id, label in expected.items():
        assert label in {m["label"] for m in found[doc_id]}, (doc_id, label)
    assert max(m["score"] for m in found[103]) > 0.9
    assert not found[100] and not found[101] and not found[102]
    whole = next(m for m in found[0] if m["label"] == "mit")
    assert (whole["start"], whole["score"]) == (300, 1.0)


def test_no_documents(spark, no_docs):
    assert licenses.scan_licenses(no_docs).count() == 0
