from __future__ import annotations

import re
from collections import Counter

from tablecraft.llm import neardup
from tablecraft.llm.shingles import shingle_set
from tests.llm.conftest import DOCS

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_set(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(rows):
    """(doc_id, set size, smallest id reachable) by comparing every pair."""
    sets = [plain_set(r[1]) for r in rows]
    label = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            if one and two and 100 * len(one & two) >= 80 * len(one | two) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    ids = {}
    for r, x in zip(rows, label):
        if r[0] is not None:
            ids[x] = min(ids.get(x, r[0]), r[0])
    return Counter((r[0], len(s), ids.get(x) if s else r[0]) for r, s, x in zip(rows, sets, label))


def test_components_match_a_comparison_of_all_pairs(odd_docs, odd_rows):
    found = neardup.near_duplicates(odd_docs).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == plain_components(odd_rows)


def test_a_chain_of_near_copies_is_one_component(spark):
    words = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(30):
        words[5 * i] = f"changed{i}"
        rows.append((100 - i, " ".join(words), None, None, None))
    found = neardup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["component_id"] for r in found} == {71}


def test_one_row_of_each_component_stays(clashing_docs, odd_rows):
    kept = neardup.keep_one(clashing_docs)
    assert kept.columns == clashing_docs.columns
    components = plain_components(odd_rows)
    expected = {c for _, size, c in components if size}
    with_words = [r for r in kept.collect() if plain_set(r["text"])]
    # two unrelated texts share doc_id 5, so its id stands for two components
    assert len(with_words) == len(expected) + 1 and {r["doc_id"] for r in with_words} == expected
    assert kept.count() - len(with_words) == sum(1 for r in odd_rows if not plain_set(r[1]))


def test_no_documents(no_docs):
    assert neardup.near_duplicates(no_docs).count() == 0
    assert neardup.keep_one(no_docs).count() == 0


def test_shingles_depend_on_words_alone():
    assert (shingle_set("A b\tc\nd  e F") == shingle_set("a b c d e f")).all()
    assert len(shingle_set("a b c d e f")) == 2
    assert len(shingle_set("a b")) == 1 and len(shingle_set(None)) == 0
    long = "word " * 300_000 + "end"
    assert len(shingle_set(long)) == 2
