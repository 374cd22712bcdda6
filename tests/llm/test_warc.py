from __future__ import annotations

import base64
import hashlib

from pyspark.sql import functions as F

from tablecraft.llm import warc

PAGES = "page_id BIGINT, url STRING, html STRING, digest STRING"
ROWS = [
    (3, "http://a/3", "<p>same", "x"),
    (1, "http://a/1\r\nWARC-Type: forged", "<p>same", "x"),
    (1, "http://a/1\r\nWARC-Type: forged", "<p>same", "x"),
    (2, None, None, None),
    (4, "http://a/4", "", "x"),
    (None, "http://a/n", "<p>same", "x"),
    (5, "http://a/5", "é" * 100_000, "x"),
]


def archived(spark, tmp_path, rows, **options):
    path = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(rows, PAGES), path, **options)
    records = warc.read_archive(spark, path)
    field = lambda name: warc.header_field(F.col("header"), name)
    return path, records.select(
        "*", field("WARC-Record-ID").alias("id"), field("WARC-Type").alias("type"), field("WARC-Refers-To").alias("refers"),
        field("Content-Length").alias("length"), warc.record_bytes(F.col("header"), F.col("payload")).alias("record"),
    ).collect()


def test_records_are_complete_and_payloads_stored_once(spark, tmp_path):
    path, records = archived(spark, tmp_path, ROWS)
    assert len(records) == len(ROWS) and all(r["verified"] for r in records)
    assert spark.read.parquet(f"{path}/payloads").count() == len({(r[2] or "") for r in ROWS})
    payloads = {f"<urn:page:{'' if r[0] is None else r[0]}>": (r[2] or "").encode() for r in ROWS}
    for r in records:
        assert r["payload"] == payloads[r["id"]] and r["n_bytes"] == len(r["payload"])
        assert r["sha1"] == base64.b32encode(hashlib.sha1(r["payload"]).digest()).decode()
        head, body = bytes(r["record"]).split(b"\r\n\r\n", 1)
        assert body == (r["payload"] if r["type"] == "response" else b"") + b"\r\n\r\n" and int(r["length"]) == len(body) - 4
        assert (b"\r\nWARC-Profile: " + warc.REVISIT.encode() in head) == (r["type"] == "revisit")
        assert head.count(b"WARC-Type") <= 2 and head.startswith(b"WARC/1.1\r\nWARC-Type: " + r["type"].encode())
    assert sorted((r["id"], r["type"], r["refers"]) for r in records if r["payload"] == b"<p>same") == [
        ("<urn:page:1>", "response", None),
        ("<urn:page:1>", "response", None),
        ("<urn:page:3>", "revisit", "<urn:page:1>"),
        ("<urn:page:>", "revisit", "<urn:page:1>"),
    ]


def test_short_payloads_are_never_revisits(spark, tmp_path):
    _, records = archived(spark, tmp_path, ROWS, min_bytes=8)
    assert {r["type"] for r in records} == {"response"}


def test_no_pages(spark, tmp_path):
    assert archived(spark, tmp_path, [])[1] == []
