r"""Benchmark decontamination: find and remove test passages in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters; ASCII capitals are
lowered. The windows of a benchmark item are its runs of 13 words, or all its words if
it has fewer. Every word of a document inside an occurrence of a window is hit. A
document is contaminated when at least a twentieth of its words are hit.

The windows travel to every task as a hash table. Each is filed under its anchor, its
longest word, which is rare in most texts. A scan stops only at words that are anchors
and compares all words of the windows filed there, so every match is verified. Documents
are scanned row by row without a shuffle. A benchmark with more than ``max_entries``
windows is matched by a shuffled join instead.

Missing texts have no words and no hits. Items without text have no windows; items
without an id hit words but are not listed. Repeated items count once, repeated
documents give repeated rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.tables import read, spare_name

WINDOW = 13
MAX_ENTRIES = 50_000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def words(text: Column) -> Column:
    """The lowered words of a text; an empty array for NULL."""
    text = F.coalesce(text, F.lit(""))
    # lower() would also change letters outside ASCII
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, CAPITALS, CAPITALS.lower())
    )
    return F.filter(F.split(lowered, NOT_WORD + "+"), lambda w: w != "")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def windows(benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: gram (its words) and the sorted ids of its items."""
    items = benchmark.select("item_id", words(F.col("text")).alias("tokens")).where(F.size("tokens") > 0)
    size = F.least(F.size("tokens"), F.lit(length))
    starts = F.sequence(F.lit(1), F.size("tokens") - size + 1)
    grams = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("tokens", i, size))).alias("gram"))
    return grams.groupBy("gram").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))


def _scanner(grams: DataFrame, entries: int):
    """A function from the words of a text to the windows in it: array of (start, stop, items)."""
    longest = F.array_max(F.transform("gram", lambda w, i: F.struct(F.length(w).alias("n"), w.alias("word"), i.alias("at"))))
    anchored = grams.withColumn("anchor", longest)
    buckets = 2 * entries + 1
    bucket = lambda word: F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")
    filled = anchored.groupBy(bucket(F.col("anchor.word")).alias("b")).agg(
        F.collect_list(F.struct(F.col("anchor.word"), F.col("anchor.at"), "gram", "items")).alias("entries")
    )
    every = grams.sparkSession.range(buckets).select(F.col("id").cast("int").alias("b"))
    rows = every.join(filled, "b", "left").agg(F.sort_array(F.collect_list(F.struct("b", "entries"))).alias("rows"))
    told = rows.select(F.to_json(F.transform("rows", lambda r: F.coalesce(r["entries"], F.array())))).first()[0]
    table = F.from_json(F.lit(told), "array<array<struct<word:string,at:int,gram:array<string>,items:array<string>>>>")
    anchors = [r["word"] for r in anchored.select("anchor.word").distinct().collect()]

    def scan(tokens: Column) -> Column:
        places = F.filter(F.transform(tokens, lambda w, i: F.when(w.isin(anchors), i)), lambda i: i.isNotNull())

        def matches(place: Column) -> Column:
            word = F.get(tokens, place)
            filed = F.filter(F.get(table, bucket(word)), lambda e: (e["word"] == word) & (e["at"] <= place))
            same = F.filter(filed, lambda e: F.slice(tokens, place - e["at"] + 1, F.size(e["gram"])) == e["gram"])
            start = lambda e: place - e["at"] + 1
            return F.transform(
                same, lambda e: F.struct(start(e).alias("start"), (start(e) + F.size(e["gram"])).alias("stop"), e["items"].alias("items"))
            )

        return F.flatten(F.transform(places, matches))

    return scan


def _report(tokens: Column, found: Column) -> Column:
    """What the occurrences amount to: n_words, n_hit, items, contaminated and the merged spans."""
    merged = F.aggregate(
        F.array_sort(found),
        F.struct(F.lit(1).alias("upto"), F.lit(0).alias("n")),
        lambda a, h: F.struct(
            F.greatest(a["upto"], h["stop"]).alias("upto"),
            (a["n"] + F.greatest(F.lit(0), h["stop"] - F.greatest(h["start"], a["upto"]))).alias("n"),
        ),
        lambda a: a["n"].cast("long"),
    )
    n_words = F.size(tokens).cast("long")
    return _let(
        merged,
        lambda n_hit: F.struct(
            n_words.alias("n_words"),
            n_hit.alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda h: h["items"])))).alias("items"),
            ((n_hit > 0) & (20 * n_hit >= n_words)).alias("contaminated"),
            F.transform(found, lambda h: F.struct(h["start"], h["stop"])).alias("spans"),
        ),
    )


def with_contamination(docs: DataFrame, benchmark: DataFrame, name: str, max_entries: int = MAX_ENTRIES) -> DataFrame:
    """``docs`` and a column ``name``: (n_words, n_hit, items, contaminated, spans).

    ``spans`` are the occurrences as word positions from 1, end excluded.
    """
    grams = windows(benchmark)
    entries = grams.agg(F.sum(F.size("items") + 1)).first()[0] or 0
    if entries > max_entries:
        return _joined(docs, grams, name)
    scan = _scanner(grams, entries)
    return docs.withColumn(name, _let(words(F.col("text")), lambda t: _let(scan(t), lambda found: _report(t, found))))


def _joined(docs: DataFrame, grams: DataFrame, name: str) -> DataFrame:
    """``with_contamination`` for a benchmark too large to broadcast: one shuffle of all windows."""
    lengths = [r["n"] for r in grams.select(F.size("gram").alias("n")).distinct().collect()]  # 13 at most
    digest = spare_name(docs, "digest")
    texts = docs.select(F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"), words(F.col("text")).alias("tokens"))
    places = [
        texts.where(F.size("tokens") >= n)
        .select("digest", F.explode(F.sequence(F.lit(1), F.size("tokens") - n + 1)).alias("start"), "tokens")
        .select(
            "digest", "start", (F.col("start") + n).alias("stop"), F.slice("tokens", F.col("start"), n).alias("gram")
        )
        for n in lengths
    ]
    hits = reduce(DataFrame.union, places).join(grams.select("gram", "items"), "gram").select("digest", "start", "stop", "items").distinct()
    found = hits.groupBy("digest").agg(F.collect_list(F.struct("start", "stop", "items")).alias("found"))
    keyed = docs.withColumn(digest, F.sha2(F.coalesce("text", F.lit("")), 256))
    found = found.select(F.col("digest").alias(digest), F.struct("found").alias(name))
    none = F.array().cast("array<struct<start:int,stop:int,items:array<string>>>")
    report = _let(words(F.col("text")), lambda t: _report(t, F.coalesce(F.col(name)["found"], none)))
    return keyed.join(found, digest, "left").withColumn(name, report).drop(digest)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents; the others are unchanged."""
    name = spare_name(docs, "contamination")
    return with_contamination(docs, benchmark, name).where(~F.col(name)["contaminated"]).drop(name)


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every hit word cut from its text, with what follows it up to the next word."""
    name = spare_name(docs, "contamination")
    scanned = with_contamination(docs, benchmark, name)
    between = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
    lead = F.regexp_extract("text", f"^[{between}]*", 0)
    pieces = F.regexp_extract_all("text", F.lit(f"[^{between}]+[{between}]*"), 0)
    keep = F.filter(pieces, lambda p, i: ~F.exists(F.col(name)["spans"], lambda s: (s["start"] <= i + 1) & (i + 1 < s["stop"])))
    text = F.when(F.col(name)["n_hit"] > 0, F.concat(lead, F.array_join(keep, ""))).otherwise(F.col("text"))
    return scanned.withColumn("text", text).drop(name)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document of ``folder`` lies in its benchmark, and which items."""
    found = with_contamination(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"), "found")
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        "found.contaminated",
    )
