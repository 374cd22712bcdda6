"""Near-duplicate embeddings by locality-sensitive hashing for Euclidean distance.

Normalised vectors are projected on random directions; each projection is shifted and cut
into cells, and the cells of several projections together are a bucket. Near vectors share
a bucket in at least one of many tables. All pairs inside a bucket are then compared by
their exact cosine, in blocks, and a pair that meets in several tables counts in the first.

Cells per bucket grow with the logarithm of the number of vectors, so buckets stay small,
and there are as many tables as make sure that 999 of 1000 pairs at the limit meet.

Equal vectors are combined before hashing, so copies cost nothing. A bucket of many
different vectors is split into blocks of bounded size; pairs of blocks are compared apart.

Vectors that are missing, zero, or hold missing or non-finite components link with nothing;
neither do vectors of different lengths. Repeated rows of one vec_id are one vector each:
they link with each other, and both rows are returned. Rows without an id are returned
without links or a component. Columns other than vec_id and embedding are ignored.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.components import components
from tablecraft.llm.tables import read, saved

SIMILARITY = 0.95
MISSED = 0.001  # share of pairs at the limit that may meet in no table
CELL = 2.0  # width of a cell, in units of the sphere's radius
BLOCK = 1024


def meeting_chance(cosine: float) -> float:
    """Probability that one projection puts two unit vectors into one cell."""
    ratio = CELL / math.sqrt(2 - 2 * cosine)
    outside = math.erfc(ratio / math.sqrt(2))
    return 1 - outside - 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-(ratio**2) / 2))


def hash_sizes(n_vectors: int, similarity: float = SIMILARITY) -> tuple[int, int]:
    """(projections per bucket, tables) for so many vectors."""
    projections = max(4, math.ceil(math.log(max(2, n_vectors)) / -math.log(meeting_chance(0.0))))
    meet = meeting_chance(similarity) ** projections
    return projections, math.ceil(math.log(MISSED) / math.log(1 - meet))


@lru_cache(maxsize=4)
def _directions(dimensions: int, projections: int, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng([11, dimensions])
    n = projections * tables
    mixers = rng.integers(0, 1 << 62, projections, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return rng.standard_normal((dimensions, n)), rng.random(n) * CELL, mixers


def bucket_keys(units: np.ndarray, projections: int, tables: int) -> np.ndarray:
    """A 64-bit bucket key for every unit vector and table."""
    along, shift, mixers = _directions(units.shape[1], projections, tables)
    cells = np.floor((units @ along + shift) / CELL).astype(np.int64).view(np.uint64)
    mixed = (cells.reshape(len(units), tables, projections) * mixers).sum(axis=2, dtype=np.uint64)
    return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


def unit_vectors(raw: list[bytes]) -> np.ndarray:
    """Normalised rows from the stored components, all of one length."""
    rows = np.frombuffer(b"".join(raw)).reshape(len(raw), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def _usable(values: list | None) -> bytes | None:
    if not values or None in values:
        return None
    vector = np.array(values, float) + 0.0  # no negative zeros
    return vector.tobytes() if np.isfinite(vector).all() and vector.any() else None


def _components_as_bytes(batches):
    for batch in batches:
        raw = [_usable(v) for v in batch.column("embedding").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(raw, pa.binary())], ["vec_id", "raw"])


def _hash_rows(projections: int, tables: int):
    """(node, raw) batches to one row per table with the bucket key."""

    def rows(batches):
        for batch in batches:
            nodes, raw = np.array(batch.column("node")), batch.column("raw").to_pylist()
            for size in {len(r) for r in raw}:
                own = [i for i, r in enumerate(raw) if len(r) == size]
                keys = bucket_keys(unit_vectors([raw[i] for i in own]), projections, tables)
                arrays = [np.repeat(nodes[own], tables), np.tile(np.arange(tables, dtype=np.int32), len(own)), keys.ravel()]
                arrays.append(np.full(keys.size, size // 8, np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["node", "tab", "bucket", "size"])

    return rows


def _compare(projections: int, tables: int, similarity: float):
    """Sorted (tab, bucket, size, one, two, block, node, copies, raw) rows to links.

    Returns for each node the vectors linked with it that no earlier table has counted,
    and a link that keeps the linked nodes connected.
    """

    def linked(tab: int, blocks: np.ndarray, nodes: np.ndarray, copies: np.ndarray, units: np.ndarray):
        near = units @ units.T >= similarity
        np.fill_diagonal(near, False)
        if blocks.min() != blocks.max():
            near &= blocks[:, None] != blocks[None, :]
        some = near.any(axis=1)
        if not some.any():
            return None
        near, nodes, copies, units = near[np.ix_(some, some)], nodes[some], copies[some], units[some]
        root, before = np.arange(len(nodes)), None
        while before is None or (root != before).any():
            before = root
            root = np.minimum(root, np.where(near, root[None, :], len(nodes)).min(axis=1))
        keys = bucket_keys(units, projections, tables)
        for earlier in range(tab):
            near &= keys[:, earlier, None] != keys[None, :, earlier]
        return nodes, near @ copies, nodes[root]

    def links(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for task, group in groupby(rows, key=lambda r: r[:5]):
            blocks, nodes, copies, raw = zip(*(r[5:] for r in group))
            if len(nodes) > 1:
                found = linked(task[0], np.array(blocks), np.array(nodes), np.array(copies), unit_vectors(list(raw)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in found], ["a", "n_links", "b"])

    return links


def near_duplicates(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id and kept."""
    raw = saved(vectors.select("vec_id", "embedding").mapInArrow(_components_as_bytes, "vec_id BIGINT, raw BINARY"), "vectors")
    usable = raw.where("raw IS NOT NULL AND vec_id IS NOT NULL")
    classes = usable.groupBy("raw").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    classes = saved(classes.withColumn("node", F.monotonically_increasing_id()), "classes")
    projections, tables = hash_sizes(classes.count(), similarity)
    buckets = saved(
        classes.select("node", "raw").mapInArrow(_hash_rows(projections, tables), "node BIGINT, tab INT, bucket BIGINT, size INT"), "buckets"
    )
    key = ["tab", "bucket", "size"]
    shared = buckets.groupBy(*key).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    # every pair of blocks meets once; a block also meets itself
    own = buckets.join(shared, key).withColumn("block", F.pmod(F.xxhash64("node", "tab"), "blocks").cast("int"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = [*key, F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")]
    tasks = met.select(*task, "block", "node").join(classes.select("node", "copies", "raw"), "node")
    order = [*key, "one", "two"]
    compared = tasks.select(*order, "block", "node", "copies", "raw").repartition(*order).sortWithinPartitions(*order)
    links = saved(compared.mapInArrow(_compare(projections, tables, similarity), "a BIGINT, n_links BIGINT, b BIGINT"), "links")
    joined = components(links).withColumnRenamed("id", "node")
    named = classes.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("others"))
    told = named.join(smallest, "component").join(counts, "node", "left")
    told = told.select("raw", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = raw.where("raw IS NULL OR vec_id IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = usable.join(told, "raw").select("vec_id", "n_links", "component_id")
    return found.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings of ``folder``."""
    return near_duplicates(read(spark, folder, "embeddings"))
