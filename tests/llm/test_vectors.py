from __future__ import annotations

from collections import Counter

import numpy as np

from tablecraft.llm import vectors

ROWS = "vec_id BIGINT, embedding ARRAY<FLOAT>, node STRING, raw STRING"


def plain_links(rows):
    """Links and components by comparing all pairs in double precision."""
    good = [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    units = [np.array(r[1], np.float32).astype(float) for r in good]
    units = [u / np.linalg.norm(u) for u in units]
    near = np.array([[i != j and len(a) == len(b) and a @ b >= 0.95 for j, b in enumerate(units)] for i, a in enumerate(units)])
    label, before = np.array([r[0] for r in good]), None
    while before is None or (label != before).any():
        before = label
        label = np.array([min([label[i], *label[near[i]]]) for i in range(len(good))])
    found = Counter((r[0], int(n), int(c)) for r, n, c in zip(good, near.sum(axis=1), label))
    return found + Counter((r[0], 0, r[0]) for r in rows if r not in good)


def test_links_match_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)  # so that buckets are split
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 24))
    rows = [(i, (centres[i % 40] + 0.16 * rng.standard_normal(24)).tolist(), "x", "x") for i in range(400)]
    rows += [(1000 + i, (rows[0][1] if i % 2 else [3 * x for x in rows[0][1]]), "x", "x") for i in range(60)]
    rows += [(2000, None, "x", "x"), (2001, [], "x", "x"), (2002, [0.0] * 24, "x", "x"), (2003, [1.0, None], "x", "x")]
    rows += [(2004, [float("nan")] * 24, "x", "x"), (2005, [float("inf"), 1.0], "x", "x"), (2006, [1.0, 0.0], "x", "x"), (2007, [2.0, 0.0], "x", "x")]
    found = vectors.near_duplicates(spark.createDataFrame(rows, ROWS)).collect()
    assert Counter((r["vec_id"], r["n_links"], r["component_id"]) for r in found) == plain_links(rows)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_pairs_at_the_limit_meet():
    """Of pairs with cosine 0.95 at least 99 of 100 share a bucket."""
    rng = np.random.default_rng(5)
    one, other = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.standard_normal((2, 2000, 64)))
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    sizes = vectors.hash_sizes(50_000)
    keys = [vectors.bucket_keys(v, *sizes) for v in (one, 0.95 * one + (1 - 0.95**2) ** 0.5 * other)]
    assert (keys[0] == keys[1]).any(axis=1).mean() > 0.99


def test_no_vectors(spark):
    assert vectors.near_duplicates(spark.createDataFrame([], ROWS)).count() == 0
