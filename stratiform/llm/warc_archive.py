"""Content-addressed WARC archive: payload bytes stored once, record headers apart.

An archive is a folder with two Parquet tables. ``payloads`` holds each different payload once, under its
SHA-256. ``headers`` holds every record's exact header block and the digest of its payload. Joining them
gives the original records back. Archives are written as WARC files, and made from given ones.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.sources.scratch import fresh_path
from stratiform.sources.tables import read_table

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_END = "\r\n\r\n"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
FILE_BYTES = 32 << 20
"""Payload bytes that a WARC file holds on average; a task reads a file whole."""
BATCH_BYTES = 8 << 20
REVISIT_PARTS = 16
"""Tasks among which the revisits of one record are dealt."""
BROADCAST_RECORDS = 500_000
"""Revisited records whose names are sent to all tasks; more are joined by a shuffle."""


def base32(hexadecimal: Column) -> Column:
    """Upper-case base32 of a digest given in hexadecimal, whose bits must be a multiple of 20."""
    letters = []
    for first in range(0, 40, 5):
        bits = F.conv(F.substring(hexadecimal, first + 1, 5), 16, 10).cast("int")
        for shift in (15, 10, 5, 0):
            place = F.shiftright(bits, shift).bitwiseAND(31) + 1
            letters.append(F.substring(F.lit(BASE32), place, F.lit(1)))
    return F.concat(*letters)


def _headers(records: DataFrame) -> Column:
    """The header block of a record, with the empty line that ends it."""
    revisit = F.col("first_id").isNotNull()
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:capture:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.col("date")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:capture:"), F.col("first_id").cast("string"), F.lit(">"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(RECORD_END))


def write_archive(
    captures: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    body_column: str = "html",
    date_column: str | None = None,
    revisit_bytes: int = 0,
) -> None:
    """Archive one record per row under ``path``, which must not exist.

    Of rows whose payloads (the body in UTF-8; null counts as empty) are equal and have ``revisit_bytes``
    or more, the one with the smallest id is a response and the others revisit it; smaller payloads are
    all responses. Rows that repeat the smallest id are responses too, and so are rows without an id. The
    write fails if two payloads with one SHA-256 differ in SHA-1 or length. ``date_column`` holds
    WARC dates as text; without one, records bear the start of 1970.
    """
    body = F.encode(F.coalesce(F.col(f"`{body_column}`"), F.lit("")), "UTF-8")
    rows = captures.select(
        F.col(f"`{id_column}`").cast("long").alias("id"),
        F.col(f"`{url_column}`").cast("string").alias("url"),
        (F.coalesce(F.col(f"`{date_column}`"), F.lit(UNKNOWN_DATE)) if date_column else F.lit(UNKNOWN_DATE)).alias("date"),
        body.alias("payload"),
    ).withColumns({"digest": F.sha2("payload", 256), "bytes": F.length("payload").cast("long")})
    rows = rows.withColumn("sha1", F.sha1("payload"))
    same = (F.min("sha1") == F.max("sha1")) & (F.min("bytes") == F.max("bytes"))
    (
        rows.groupBy("digest")
        .agg(F.any_value("payload").alias("payload"), F.min("id").alias("first_id"), same.alias("same"))
        .withColumn("payload", F.when(F.col("same"), F.col("payload")).otherwise(F.raise_error(F.lit("payload digests collide"))))
        .drop("same")
        .write.option("compression", "zstd")
        .parquet(f"{path}/payloads")
    )
    firsts = captures.sparkSession.read.parquet(f"{path}/payloads").select("digest", "first_id")
    records = rows.drop("payload").join(firsts, "digest").withColumn("sha1", base32(F.col("sha1")))
    later = (F.col("id") > F.col("first_id")) & (F.col("bytes") >= revisit_bytes)
    records = records.withColumn("first_id", F.when(later, F.col("first_id")))
    records.select("id", "digest", _headers(records).alias("header")).write.parquet(f"{path}/headers")


def archive_warc_files(spark: SparkSession, files: str, path: str) -> None:
    """Archive the records of given WARC files under ``path``, which must not exist, with their exact header blocks."""
    records = read_warc_files(spark, files).withColumn("digest", F.sha2("payload", 256))
    records.groupBy("digest").agg(F.any_value("payload").alias("payload")).write.option("compression", "zstd").parquet(f"{path}/payloads")
    records.select(F.lit(None).cast("long").alias("id"), "digest", "header").write.parquet(f"{path}/headers")


def header_field(name: str) -> Column:
    """A field of the header block, or null."""
    found = F.regexp_extract("header", rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1)
    return F.when(found != "", found)


def stored_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Every stored payload: (digest, payload); reading fails if its bytes don't match its digest."""
    stored = spark.read.parquet(f"{path}/payloads").select("digest", "payload")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))
    return stored.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(damaged))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The archived records: (id, header, payload), each with its full payload, revisits included."""
    headers = spark.read.parquet(f"{path}/headers")
    return headers.join(stored_payloads(spark, path), "digest").select("id", "header", "payload")


def write_warc_files(spark: SparkSession, archive: str, path: str) -> None:
    """Export an archive as gzip-compressed WARC files under ``path``, which must not exist.

    Records whose header block gives them no content, as that of a revisit does, are written without payload.
    """
    headers = spark.read.parquet(f"{archive}/headers")
    bare = F.coalesce(header_field("Content-Length"), F.lit("0")) == "0"
    full = headers.where(~bare).join(stored_payloads(spark, archive), "digest")
    # A cast keeps the bytes as they are, whatever their encoding.
    records = full.select(F.concat("header", F.col("payload").cast("string")).alias("value"))
    records = records.unionByName(headers.where(bare).select(F.col("header").alias("value")))
    size = spark.read.parquet(f"{archive}/payloads").agg(F.avg(F.length("payload"))).first()[0] or 0
    writer = records.write.option("lineSep", RECORD_END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", max(1, int(FILE_BYTES / (size + 512)))).text(path)


def warc_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Header block and content of each record of a WARC file, compressed or not."""
    raw = io.BytesIO(content)
    with gzip.open(raw) if content[:2] == b"\x1f\x8b" else raw as file:
        while line := file.readline():
            if line == b"\r\n":
                continue
            block = [line]
            while (line := file.readline()) not in (b"\r\n", b""):
                block.append(line)
            header = b"".join([*block, line])
            length = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)[ \t]*\r\n", header)
            if not header.startswith(b"WARC/") or not length:
                raise ValueError(f"not a WARC record: {header[:80]!r}")
            body = file.read(int(length[1]))
            if len(body) < int(length[1]):
                raise ValueError(f"record is cut off: {header[:200]!r}")
            yield header, body


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in ``path`` as they stand there: (header, payload)."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = lambda found: pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*found, strict=True)], ["header", "payload"])
        for batch in batches:
            for content in batch.column("content"):
                found, size = [], 0
                for record in warc_records(content.as_py()):
                    found.append(record)
                    size += len(record[0]) + len(record[1])
                    if size > BATCH_BYTES:
                        yield pack(found)
                        found, size = [], 0
                if found:
                    yield pack(found)

    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, "header binary, payload binary")
    return records.select(F.col("header").cast("string"), "payload")


def with_revisited_payloads(records: DataFrame) -> DataFrame:
    """Records (header, payload) in which each revisit has the payload of the record that it refers to.

    Records are found by their id and payload digest, as ids may repeat. A revisit whose record is missing gets a
    null payload.
    """
    named = lambda field: F.concat_ws(" ", header_field(field), header_field("WARC-Payload-Digest"))
    records = records.withColumn("target", F.when(F.lower(header_field("WARC-Type")) == "revisit", named("WARC-Refers-To")))
    part = F.pmod(F.xxhash64("header"), F.lit(REVISIT_PARTS))
    revisits = records.where("target IS NOT NULL").select("header", "target", part.alias("part"))
    wanted = revisits.groupBy("target").agg(F.collect_set("part").alias("parts"))
    if wanted.count() <= BROADCAST_RECORDS:
        wanted = F.broadcast(wanted)
    own = records.where("target IS NULL")
    visited = own.select(named("WARC-Record-ID").alias("target"), "payload").join(wanted, "target")
    visited = visited.select("target", F.explode("parts").alias("part"), "payload")
    visited = visited.groupBy("target", "part").agg(F.any_value("payload").alias("payload"))
    rebuilt = revisits.join(visited, ["target", "part"], "left")
    return own.select("header", "payload").unionByName(rebuilt.select("header", "payload"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``pages`` to WARC files, read these back and describe every record with its full payload."""
    archive, files = fresh_path(spark, "archive"), fresh_path(spark, "warc-files")
    write_archive(read_table(spark, folder, "pages"), archive)
    write_warc_files(spark, archive, files)
    number = lambda name: F.nullif(F.regexp_extract(header_field(name), r"(-?\d+)>$", 1), F.lit("")).cast("long")
    return with_revisited_payloads(read_warc_files(spark, files)).select(
        number("WARC-Record-ID").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        base32(F.sha1("payload")).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
    )
