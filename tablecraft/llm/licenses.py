"""Licence scans by a positional index of rare words.

Licence wording is filed under its rarest words, those with the highest inverse document
frequency over all scanned files, each with its position in the wording. A scan looks up
only those words of a file. Every lookup says where the wording would start; where the starts of
several words agree, the file is compared there, and a notice counts only if all its key
phrases stand near their places. Short phrases must stand word for word, and each of their
places is found, since every place holds the phrase's rarest word.

Words are runs of ASCII letters, digits and non-ASCII characters; ASCII capitals are
lowered. Missing and empty texts have no words and no matches; repeated rows are returned
as often. A file that repeats a notice has a match for each place. Columns other than doc_id
and text are ignored.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.notices import NOTICES, PHRASES, Notice
from tablecraft.llm.tables import read

RARE_WORDS = 6  # words that a notice is filed under
DRIFT = 0.1  # share of a notice's length by which edits may move its words
MATCHES = "ARRAY<STRUCT<label: STRING, start: BIGINT, stop: BIGINT, score: DOUBLE, phrase: BOOLEAN>>"

# Bytes of words, lowered; all others divide words. Bytes above 127 belong to non-ASCII characters.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


@dataclass(frozen=True)
class Wording:
    label: str
    words: list[bytes]
    keys: list[tuple[int, list[bytes]]]  # (position, words) of what must be there
    drift: int
    phrase: bool


def _find(within: list[bytes], part: list[bytes], start: int, stop: int) -> int:
    """First place of ``part`` in ``within`` that starts from ``start`` up to ``stop``, else -1."""
    size = len(part)
    return next((i for i in range(max(0, start), min(stop, len(within) - size) + 1) if within[i : i + size] == part), -1)


def wordings(phrases: Mapping[str, str], notices: Sequence[Notice]) -> list[Wording]:
    """Phrases and notices cut into words, with the place of every key phrase."""
    found = []
    for phrase, label in phrases.items():
        found.append(Wording(label, words(phrase), [(0, words(phrase))], 0, True))
    for notice in notices:
        own = words(notice.text)
        keys = [(_find(own, words(k), 0, len(own)), words(k)) for k in notice.keys]
        if any(place < 0 for place, _ in keys):
            raise ValueError(f"a notice of {notice.label} lacks one of its key phrases")
        found.append(Wording(notice.label, own, keys, math.ceil(DRIFT * len(own)), False))
    return found


class RareWordIndex:
    """Postings (wording, position) of the rarest words of each wording."""

    def __init__(self, known: Sequence[Wording], files_with: Mapping[bytes, int]) -> None:
        self.known, self.postings, self.needed = known, defaultdict(list), []
        for number, wording in enumerate(known):
            rare = sorted(set(wording.words), key=lambda w: (files_with.get(w, 0), w))[: 1 if wording.phrase else RARE_WORDS]
            self.needed.append(math.ceil(len(rare) / 2))
            for place, word in enumerate(wording.words):
                if word in rare:
                    self.postings[word].append((number, place))

    def scan(self, text: list[bytes]) -> list[tuple[str, int, int, float, bool]]:
        """(label, start, stop, score, phrase) of all wording in ``text``, by place."""
        if self.postings.keys().isdisjoint(text):
            return []
        starts = defaultdict(list)
        for at, word in enumerate(text):
            for number, place in self.postings.get(word, ()):
                starts[number].append((at - place, word))
        found = []
        for number, places in starts.items():
            found += self._verified(text, self.known[number], self.needed[number], sorted(places))
        return sorted(found, key=lambda m: (m[1], m[2], m[0], m[4]))

    @staticmethod
    def _verified(text: list[bytes], wording: Wording, needed: int, places: list[tuple[int, bytes]]):
        """The places where enough rare words agree and every key phrase stands."""
        after, last_seen = -len(wording.words), {}
        for start, word in places:
            last_seen[word] = start
            agree = sum(start - wording.drift <= seen for seen in last_seen.values())
            if agree < needed or start < after:
                continue
            spots = [_find(text, key, start + at - wording.drift, start + at + wording.drift) for at, key in wording.keys]
            if min(spots) < 0:
                continue
            begin, stop = max(0, start), min(len(text), start + len(wording.words))
            present = Counter(wording.words) & Counter(text[max(0, start - wording.drift) : stop + wording.drift])
            yield wording.label, begin, stop, sum(present.values()) / len(wording.words), wording.phrase
            after = start + (1 if wording.phrase else len(wording.words))


def _count_files(vocabulary: frozenset[bytes]):
    def counts(batches):
        """How many files of one task hold each word of the vocabulary."""
        total = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                total.update(vocabulary.intersection(words(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], ["word", "files"])

    return counts


def rare_word_index(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Sequence[Notice] = NOTICES) -> RareWordIndex:
    """The index of all wording, by how many of ``docs`` hold each of its words."""
    known = wordings(phrases, notices)
    vocabulary = frozenset(w for wording in known for w in wording.words)
    counts = docs.select("text").mapInArrow(_count_files(vocabulary), "word BINARY, files BIGINT")
    # a row per word of the wording at most
    return RareWordIndex(known, {bytes(r["word"]): r["files"] for r in counts.groupBy("word").agg(F.sum("files").alias("files")).collect()})


def _scan(index: RareWordIndex):
    names = ("label", "start", "stop", "score", "phrase")

    def matches(batches):
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text").to_pylist():
                own = words(text)
                sizes.append(len(own))
                found.append([dict(zip(names, m)) for m in index.scan(own)])
            kind = pa.list_(pa.struct(list(zip(names, (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_())))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, kind)], ["doc_id", "n_words", "matches"])

    return matches


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """For each document its number of words and the licence wording in it.

    ``matches`` are ordered by place: the licence, the words from ``start`` to before
    ``stop``, the share of the wording that is there, and whether it is a short phrase.
    """
    index = rare_word_index(docs, phrases, notices)
    return docs.select("doc_id", "text").mapInArrow(_scan(index), f"doc_id BIGINT, n_words BIGINT, matches {MATCHES}")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document of ``folder`` names: by phrase, and by any wording."""
    named = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    places = F.filter("matches", lambda m: m["phrase"])
    starts = F.transform(places, lambda m: m["start"])
    return scan_licenses(read(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        named(places).alias("base_labels"),
        named(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"),
    )
