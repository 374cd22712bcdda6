"""Near-duplicate documents: an exact Jaccard join of shingle sets with grouped prefixes.

Two documents link when their sets of five-word shingles have a similarity of 0.8 or more.
Under any fixed order of shingles, such sets share one of their first ones, the prefix, a fifth
of the set. The order puts shingles last that many documents have, the most common at the
very end, so the prefixes of different documents rarely meet.

1. Documents with equal sets are one node. Nodes with the same prefix and size are one group,
   which takes part in the join as a single record.
2. At each prefix shingle, all groups are compared with one of them, and members with one
   of their group. Then, for some rounds, what lies outside the largest component is
   compared with members of it. This joins most near copies with few comparisons.
3. What still lies in different components and shares a prefix shingle is expanded to
   members and compared in full, so no link between components is missed.

Every comparison is exact. A bitmap of each set's parities bounds the difference of two sets
from below and rules out most pairs before the sets are read.

Empty and missing texts link with nothing and are their own component. Rows without a doc_id
take part but name no component. Repeated rows get the same result each. Columns other than
doc_id and text are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.bits import key_filter, may_contain
from tablecraft.llm.components import components
from tablecraft.llm.shingles import shingle_set
from tablecraft.llm.tables import in_few_files, read, saved_in_small_batches as saved, spare_name

PERCENT = 80
COUNTED = 0.25  # share of the hash range whose shingles are counted; prefixes lie in it
AT_ONCE = 1_000_000  # shingles counted together in a task
SENT = 4 << 20  # bytes of sets that a worker hands over together
COMMON = 4  # shingles in so many documents go last in the order, the rarest of them first
MOST_COMMON = 1 << 17  # so many of them at most; the order is right with any choice
LIMIT = np.uint64(int(COUNTED * 2**64))
PAIRS = "a BIGINT, b BIGINT"
ROUNDS = 2  # of comparing with a few nodes per shingle at most; later ones save few comparisons
SEEDS = 8  # shingles choose nodes to compare with in so many ways
CENTRES = 24


def prefix_size(n: int) -> int:
    """Of ``n`` shingles in order, how many must be looked at."""
    return n - -(-PERCENT * n // 100) + 1


def _counted_shingles(batches):
    """Counts of the shingles in the counted range, and of others that occur more than once at a time."""

    def counted(sets):
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        told = (shingles < LIMIT) | (counts > 1)
        return pa.RecordBatch.from_arrays([pa.array(shingles[told].view(np.int64)), pa.array(counts[told])], ["shingle", "seen"])

    sets, size = [], 0
    for batch in batches:
        for text in batch.column("text"):
            sets.append(shingle_set(text.as_py()))
            size += len(sets[-1])
            if size > AT_ONCE:
                yield counted(sets)
                sets, size = [], 0
    if sets:
        yield counted(sets)


def _parities(own: np.ndarray) -> bytes:
    """One bit for each of as many classes as the set has shingles: whether it has an odd number of them."""
    width = max(64, 1 << (len(own) - 1).bit_length())
    counts = np.bincount((own & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return np.packbits(counts & 1).tobytes()


NODES = "doc_id BIGINT, text_key BIGINT, n BIGINT, name BINARY, grp BIGINT, parities BINARY, shingles ARRAY<BIGINT>, places ARRAY<BIGINT>"
ARROW = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]


def _ranks(own: np.ndarray, common: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The rank of each common shingle, from 1 for the rarest; 0 for the others."""
    if not len(common):
        return np.zeros(len(own), int)
    place = np.minimum(np.searchsorted(common, own), len(common) - 1)
    return np.where(common[place] == own, ranks[place], 0)


def _describe(repeated, common):
    """Each document's set, and the shingles of its prefix that other documents may have."""

    def rows(batches):
        names = [c.split(" ")[0] for c in NODES.split(", ")]
        for batch in batches:
            out = []
            for doc, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = shingle_set(text)
                n = len(own)
                if not n:
                    out.append((doc, key, 0, None, None, None, [], []))
                    continue
                prefix = own[np.argsort(_ranks(own, *common.value), kind="stable")[: prefix_size(n)]]
                places = np.flatnonzero((prefix >= LIMIT) | may_contain(repeated.value, prefix))
                group = xxhash.xxh3_64_intdigest(prefix.tobytes() + n.to_bytes(8, "little")) - (1 << 63)
                name = xxhash.xxh3_128_digest(own.tobytes())
                out.append((doc, key, n, name, group, _parities(own), prefix[places].view(np.int64), places + 1))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), ARROW)] if out else [pa.array([], t) for t in ARROW], names=names)

    return rows


def describe(docs: DataFrame) -> DataFrame:
    """One row per document with the name of its set, its group and its shared prefix shingles with their places."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    counts = texts.select("text").mapInArrow(_counted_shingles, "shingle BIGINT, seen BIGINT").groupBy("shingle").agg(F.sum("seen").alias("count"))
    repeated = saved(counts.where("count > 1"), "repeated")
    most = repeated.where(F.col("count") >= COMMON).orderBy(F.desc("count"), "shingle").limit(MOST_COMMON).select("shingle").collect()
    context = docs.sparkSession.sparkContext
    shingles = np.array([r["shingle"] for r in most], np.int64).view(np.uint64)
    order = np.argsort(shingles)
    common = context.broadcast((shingles[order], len(order) - order))
    filled = context.broadcast(key_filter(repeated, F.col("shingle")))
    nodes = saved(texts.mapInArrow(_describe(filled, common), NODES), "nodes")
    filled.unpersist()
    common.unpersist()
    return nodes


def _may_link(batches):
    """Pairs whose parities don't rule out the similarity."""
    for batch in batches:
        a, b, n_a, n_b, p_a, p_b = (batch.column(i).to_pylist() for i in range(6))
        keep = []
        for i in range(len(a)):
            one, two = sorted((np.frombuffer(p_a[i], np.uint8), np.frombuffer(p_b[i], np.uint8)), key=len)
            folded = np.bitwise_xor.reduce(two.reshape(-1, len(one)), axis=0) if len(two) > len(one) else two
            differ = int.from_bytes((one ^ folded).tobytes(), "little").bit_count()
            keep.append((100 + PERCENT) * differ <= (100 - PERCENT) * (n_a[i] + n_b[i]))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _sets(wanted):
    """The shingle sets of the documents whose id the filter lets pass."""

    def rows(batches):
        for batch in batches:
            keys = np.asarray(batch.column(0)).view(np.uint64)
            found, size = [], 0
            for i in np.flatnonzero(may_contain(wanted.value, keys)):
                own = shingle_set(batch.column(1)[int(i)].as_py()).tobytes()
                if own:
                    found.append((xxhash.xxh3_128_digest(own), own))
                    size += len(own)
                if size > SENT:
                    yield _named_sets(found)
                    found, size = [], 0
            yield _named_sets(found)

    return rows


def _named_sets(found: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.binary()) for i in (0, 1)], ["name", "own"])


def _linked(batches):
    for batch in batches:
        keep = []
        for one, two in zip(batch.column("own_a"), batch.column("own_b")):
            one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, two))
            both = len(np.intersect1d(one, two, assume_unique=True))
            keep.append(100 * both >= PERCENT * (len(one) + len(two) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def with_ends(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with what ``known`` has of their nodes, as the structs ``one`` and ``two``."""
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node")).join(known, "node")
    end = F.struct("node", *(c for c in known.columns if c != "node"))
    return ends.groupBy("a", "b").agg(F.min(end).alias("one"), F.max(end).alias("two"))


def verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar enough, by their whole sets."""
    bounded = with_ends(saved(in_few_files(pairs), "compared"), nodes.select("node", "n", "parities"))
    bounded = bounded.select("a", "b", "one.n", F.col("two.n").alias("n_b"), "one.parities", F.col("two.parities").alias("p_b"))
    left = saved(in_few_files(bounded.mapInArrow(_may_link, PAIRS)), "pairs")
    ends = left.select(F.explode(F.array("a", "b")).alias("node"))
    wanted = nodes.join(ends, "node", "left_semi").select("name", "node", F.xxhash64("doc_id", "text_key").alias("key"))
    wanted = saved(in_few_files(wanted), "wanted")
    passing = docs.sparkSession.sparkContext.broadcast(key_filter(wanted, F.col("key")))
    keyed = docs.select(F.xxhash64(F.col("doc_id"), F.xxhash64("text")).alias("key"), "text")
    sets = keyed.mapInArrow(_sets(passing), "name BINARY, own BINARY").join(wanted, "name").dropDuplicates(["node"])
    both = with_ends(left, sets.select("node", "own")).select("a", "b", F.col("one.own").alias("own_a"), F.col("two.own").alias("own_b"))
    links = saved(in_few_files(both.mapInArrow(_linked, PAIRS)), "links")
    passing.unpersist()
    return links


def _can_link(one: str, two: str) -> Column:
    """Whether sets of these sizes that meet at these places of their orders can be similar enough.

    Similar sets have ``least`` shingles in common, so they share one of the first
    ``n - least + 1`` of each.
    """
    n_one, n_two = F.col(f"{one}.n"), F.col(f"{two}.n")
    least = F.ceil(PERCENT * (n_one + n_two) / (100 + PERCENT))
    early = (F.col(f"{one}.at") <= n_one - least + 1) & (F.col(f"{two}.at") <= n_two - least + 1)
    return early & (100 * F.least(n_one, n_two) >= PERCENT * F.greatest(n_one, n_two))


def shared_keys(rows: DataFrame, members: DataFrame) -> DataFrame:
    """(key, node, n, at): the prefix shingles of ``rows``, and the groups of ``members``."""
    pairs = rows.select(F.explode(F.arrays_zip("shingles", "places")).alias("x"), "node", "n")
    inside = members.select(F.col("grp").alias("key"), "node", "n", F.lit(1).cast("long").alias("at"))
    return pairs.select(F.col("x.shingles").alias("key"), "node", "n", F.col("x.places").alias("at")).union(inside)


def open_keys(keys: DataFrame, joined: DataFrame | None) -> DataFrame:
    """``keys`` at which components meet, with each node's component and the largest one there.

    A node that ``joined`` (node, component, members) doesn't have is alone in its component.
    """
    if joined is None:
        placed = keys.withColumns({"component": F.col("node"), "members": F.lit(1).cast("long")})
    else:
        placed = keys.join(joined, "node", "left").withColumns(
            {"component": F.coalesce("component", "node"), "members": F.coalesce("members", F.lit(1))}
        )
    rank = F.struct("members", F.xxhash64("component", F.pmod("key", F.lit(SEEDS))).alias("draw"), "component")
    mains = placed.groupBy("key").agg(F.max(rank).alias("main"), F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(mains.where("low != high").select("key", F.col("main.component").alias("main")), "key").drop("members")


def star_pairs(keys: DataFrame, turn: int) -> DataFrame:
    """At each key, all nodes outside the largest component with some nodes of it, ``CENTRES`` at most."""
    draw = F.xxhash64("node", F.pmod("key", F.lit(SEEDS)), F.lit(turn))
    share = F.pmod(draw, F.lit(CENTRES)).alias("share")
    centres = keys.where("component = main").groupBy("key", share).agg(F.min(F.struct(draw.alias("draw"), "node", "n", "at")).alias("two"))
    others = keys.where("component != main").select("key", F.struct("node", "n", "at").alias("one"))
    return others.join(centres, "key").where(_can_link("one", "two")).select(F.col("one.node").alias("a"), F.col("two.node").alias("b")).distinct()


def all_pairs(keys: DataFrame) -> DataFrame:
    """All pairs of nodes that meet at a key and lie in different components.

    The largest component of a key is met by the others, but not by itself.
    """
    node = F.struct("node", "n", "at", "component")
    one = keys.where("component != main").select("key", node.alias("one"))
    two = keys.select("key", node.alias("two"), "main")
    apart = (F.col("one.component") != F.col("two.component")) & (
        (F.col("two.component") == F.col("main")) | (F.col("one.node") < F.col("two.node"))
    )
    return one.join(two, "key").where(apart & _can_link("one", "two")).select(F.col("one.node").alias("a"), F.col("two.node").alias("b")).distinct()


def link_components(nodes: DataFrame, docs: DataFrame) -> DataFrame | None:
    """(node, component, members) of all nodes that link with another; None if none does."""
    first = F.min(F.struct("node", "n", "shingles", "places")).alias("x")
    keys = shared_keys(nodes.groupBy("grp").agg(first).select("x.*"), nodes)
    joined, turn, last = None, 0, False
    while True:
        still_open = saved(open_keys(keys, joined), "keys")
        new = verified(all_pairs(still_open) if last else star_pairs(still_open, turn), nodes, docs)
        found = not new.isEmpty()
        if found:
            links = new if joined is None else new.union(joined.select("node", "component"))
            linked = components(links).withColumnRenamed("id", "node")
            sizes = linked.groupBy("component").agg(F.count("*").alias("members"))
            joined = saved(in_few_files(linked.join(sizes, "component").select("node", "component", "members")), "joined")
        if last:
            return joined
        # components only grow, so a key at which they no longer meet stays closed
        keys = still_open.select("key", "node", "n", "at") if turn else shared_keys(nodes, nodes)
        turn, last = turn + 1, not found or turn + 1 == ROUNDS

def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, n_shingles, component_id and component of every row of ``docs``.

    ``text_key`` tells rows with the same doc_id apart; it is ``xxhash64(text)``.
    ``component`` is an internal name of the component, NULL for an empty text.
    """
    described = describe(docs)
    filled = described.where("n > 0")
    parts = ("doc_id", "text_key", "n", "grp", "parities", "shingles", "places")
    named = filled.groupBy("name").agg(F.min(F.struct(*parts)).alias("x")).select("name", "x.*")
    nodes = saved(named.withColumn("node", F.monotonically_increasing_id()), "nodes")
    linked = link_components(nodes, docs)
    alone = nodes.select("name", "node", F.lit(None).cast("long").alias("component"))
    joined = alone if linked is None else alone.drop("component").join(linked, "node", "left")
    joined = joined.select("name", F.coalesce("component", "node").alias("component"))
    members = filled.select("doc_id", "text_key", "n", "name").join(joined, "name")
    smallest = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = members.join(smallest, "component").select("doc_id", "text_key", F.col("n").alias("n_shingles"), "component_id", "component")
    empty = described.where("n = 0").select("doc_id", "text_key", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return found.union(empty.withColumn("component", F.lit(None).cast("long")))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component, one with the smallest doc_id.

    Rows without a doc_id stay only where no row of their component has one. Empty texts
    are no duplicates and all stay.
    """
    rows = near_duplicates(docs).where("component IS NOT NULL").groupBy("component", "doc_id", "text_key").count()
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    best = rows.groupBy("component").agg(F.min(place).alias("best"), F.sum("count").alias("all"))
    gone, key = spare_name(docs, "gone_"), spare_name(docs, "key_")
    # most rows are alone in their component and need no mark
    marks = rows.join(best.where("all > 1"), "component").where((place != F.col("best")) | (F.col("count") > 1))
    marks = marks.select((place != F.col("best")).alias(gone), F.xxhash64("doc_id", "text_key").alias(key))
    marked = docs.withColumn(key, F.xxhash64(F.col("doc_id"), F.xxhash64("text"))).join(marks, key, "left")
    alone = marked.where(F.col(gone).isNull())
    repeated = marked.where(~F.col(gone)).dropDuplicates([key])
    return alone.union(repeated).select(docs.columns)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate components of all documents of ``folder``."""
    return near_duplicates(read(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")
