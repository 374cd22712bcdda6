"""A content-addressed web archive: every payload is stored once, records keep only headers.

An archive is a folder with two Parquet tables. ``payloads`` holds each distinct
payload under its SHA-256 digest; ``records`` holds the exact WARC header of every
page and the digest of its payload. Joining them gives back complete WARC records.

A missing html is an empty payload. The record of the smallest page_id with a given
payload is the response, the others are revisits of it. Repeated rows of that page
are all responses. Rows without a page_id come after all others. Columns besides
page_id, url and html are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.tables import read, shared_path

CRLF = "\r\n"
# How a revisit record is to be read: its payload is that of the record it refers to.
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(hexadecimal: Column, digits: int = 40) -> Column:
    """Upper-case base32 of a digest given as ``digits`` hexadecimal digits (a multiple of 5)."""
    # five hexadecimal digits are four base32 digits, which conv() writes as 0-9 and A-V
    groups = [F.lpad(F.conv(F.substring(hexadecimal, i + 1, 5), 16, 32), 4, "0") for i in range(0, digits, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))


def _page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_bytes: int = 0) -> None:
    """Archive ``pages`` under the new folder ``path``.

    Payloads shorter than ``min_bytes`` get a response record each, never a revisit;
    their bytes are still stored once. ``date`` is the capture time in the headers.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    captured = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    # the bytes of copies are combined before the shuffle
    captured.groupBy("digest").agg(F.first("payload").alias("payload")).write.option("compression", "zstd").parquet(
        f"{path}/payloads"
    )
    slim = captured.select(
        "page_id", "url", "digest", F.octet_length("payload").alias("n_bytes"), base32(F.sha1("payload")).alias("sha1")
    )
    first = slim.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    revisit = (F.col("n_bytes") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat(
        F.lit("WARC/1.1" + CRLF),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _page_urn(F.col("page_id"))),
        F.coalesce(_line("WARC-Target-URI", url), F.lit("")),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, F.concat(_line("WARC-Profile", F.lit(REVISIT)), _line("WARC-Refers-To", _page_urn(F.col("first_id"))))).otherwise(""),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.when(revisit, 0).otherwise(F.col("n_bytes")).cast("string")),
        F.lit(CRLF),
    )
    slim.join(first, "digest").select(header.alias("header"), "digest").write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: header, payload and checks of the stored bytes.

    ``verified`` says that the payload still has the digest it is stored under;
    ``n_bytes`` and ``sha1`` are computed from the stored bytes, once per payload.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest",
        "payload",
        (F.sha2("payload", 256) == F.col("digest")).alias("verified"),
        F.octet_length("payload").cast("long").alias("n_bytes"),
        base32(F.sha1("payload")).alias("sha1"),
    )
    return spark.read.parquet(f"{path}/records").join(payloads, "digest", "left")


def record_bytes(header: Column, payload: Column) -> Column:
    """The complete WARC record; a revisit has no block of its own."""
    block = F.when(header_field(header, "WARC-Type") == "revisit", F.encode(F.lit(""), "UTF-8")).otherwise(payload)
    return F.concat(F.encode(header, "UTF-8"), block, F.encode(F.lit(CRLF * 2), "UTF-8"))


def header_field(header: Column, name: str) -> Column:
    """The value of a header line, NULL when it is absent."""
    value = F.regexp_extract(header, f"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(F.contains(header, F.lit(f"{CRLF}{name}: ")), value)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages of ``folder``, read the archive back and describe each record."""
    path = shared_path(spark, "archive")
    write_archive(read(spark, folder, "pages"), path)
    page_of = lambda name: F.regexp_extract(header_field(F.col("header"), name), "<urn:page:(-?[0-9]*)>", 1).try_cast("long")
    return read_archive(spark, path).select(
        page_of("WARC-Record-ID").alias("page_id"),
        F.col("n_bytes").alias("payload_bytes"),
        F.col("sha1").alias("payload_digest"),
        header_field(F.col("header"), "WARC-Type").alias("record_type"),
        page_of("WARC-Refers-To").alias("refers_to"),
        "verified",
    )
