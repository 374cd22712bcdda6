from __future__ import annotations

import random

from tablecraft.llm.components import components


def plain(links):
    label = {n: n for link in links for n in link}
    for a, b in links:
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label = {n: new if x == old else x for n, x in label.items()}
    return label


def found(spark, links):
    rows = components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()
    assert len({r["id"] for r in rows}) == len(rows)
    return {r["id"]: r["component"] for r in rows}


def test_random_links(spark):
    rng = random.Random(1)
    links = [(rng.randint(0, 400), rng.randint(0, 400)) for _ in range(230)]
    links = [(a, b) for a, b in links if a != b]
    assert found(spark, links) == plain(links)


def test_paths_stars_and_repeats(spark):
    order = list(range(64))
    random.Random(2).shuffle(order)
    links = list(zip(order, order[1:])) + [(100, n) for n in range(101, 160)] + [(201, 200), (200, 201), (201, 200)]
    assert found(spark, links) == plain(links)


def test_no_links(spark):
    assert found(spark, []) == {}


def test_links_are_kept_in_few_files(spark):
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = components(spark.range(200).selectExpr("2 * id AS a", "2 * id + 1 AS b"))
        assert found.count() == 400
        assert len(found.inputFiles()) <= 2 * spark.sparkContext.defaultParallelism
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
