from __future__ import annotations

import re

import pytest

from tablecraft.llm import decontaminate
from tests.llm.conftest import DOCS

LOWER = str.maketrans(decontaminate.CAPITALS, decontaminate.CAPITALS.lower())
ITEM = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
BENCHMARK = [(1, ITEM), (10, ITEM.upper()), (2, "Kurz über, alles"), (2, "Kurz über, alles"), (3, None), (4, "..."), (None, "lonely item words")]


def plain_words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))


def plain_hits(text, benchmark):
    words, hit, items = plain_words(text), set(), set()
    for item, told in benchmark:
        own = plain_words(told)
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words)):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                items |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(items), bool(hit) and 20 * len(hit) >= len(words)


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK, "item_id BIGINT, text STRING")


@pytest.fixture
def texts():
    return [
        ITEM,
        f"start {ITEM.replace(' ', ', ')} end",
        ITEM.rsplit(" ", 2)[0],
        f"kurz über alles kurz über alles {ITEM} {ITEM}",
        "KURZ ÜBER alles",  # capitals outside ASCII differ
        "lonely-item words " + "x " * 100,
        None,
        "",
        "?!",
        "two " * 5000 + ITEM,
    ]


@pytest.mark.parametrize("max_entries", [decontaminate.MAX_ENTRIES, 0])
def test_hits_match_a_scan_of_every_window(spark, benchmark, texts, max_entries):
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)] + [(0, ITEM, None, None, None)]
    found = decontaminate.with_contamination(spark.createDataFrame(rows, DOCS), benchmark, "found", max_entries)
    got = [(r["text"], (r["found"]["n_words"], r["found"]["n_hit"], r["found"]["items"], r["found"]["contaminated"])) for r in found.collect()]
    assert len(got) == len(rows)
    assert all(result == plain_hits(text, BENCHMARK) for text, result in got)


def test_contaminated_documents_go_and_others_stay_whole(clashing_docs, benchmark, odd_rows):
    kept = decontaminate.remove_contaminated(clashing_docs, benchmark)
    assert kept.columns == clashing_docs.columns
    assert sorted(map(repr, (r[:5] for r in kept.collect()))) == sorted(map(repr, odd_rows))


def test_passages_are_cut_out(spark, benchmark):
    rows = [(1, f"(Before) {ITEM}; after.", None, None, None), (2, "untouched, text", None, None, None)]
    docs = decontaminate.remove_passages(spark.createDataFrame(rows, DOCS), benchmark)
    assert {r["doc_id"]: r["text"] for r in docs.collect()} == {1: "(Before) after.", 2: "untouched, text"}


def test_empty_tables(no_docs, odd_docs, benchmark):
    assert decontaminate.remove_contaminated(no_docs, benchmark).count() == 0
    assert decontaminate.remove_contaminated(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
