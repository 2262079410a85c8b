"""Read and write WARC 1.1 archives of pages with deduplicated payloads."""

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    md5,
    nullif,
    regexp_replace,
    sha2,
    struct,
    when,
)

from changeloom.llm.frames import deduplicate_by_id
from changeloom.operators.skew import salted_lookup, lookup_with_auto_broadcast
from changeloom.storage import create_scratch_folder, scratch_scope, stage

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Maps each output column to the WARC header field it is read from.
_HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "page_id": "page-id",
    "declared_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
}
_READ_BATCH_BYTES = 8 * 1024 * 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    records_per_file: int = 10_000,
    written_at: datetime | None = None,
) -> None:
    """Write one record per page to ``*.warc.gz`` files in a new ``folder``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    ``page_id`` is written as a response. The others are written as revisits that refer to it and
    have no payload. Only headers are shuffled to find duplicates. Every record gets new headers,
    with its page id in the ``Page-ID`` field, and is a separate gzip member. The folder is
    published atomically.

    Null ``html`` becomes an empty payload, a null or empty ``url`` becomes ``about:blank``, and
    whitespace and control characters in a URL become ``%20``. Rows are deduplicated by id, and
    null ids are dropped.
    """
    spark = pages.sparkSession
    date = (
        (written_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    uri = regexp_replace(nullif("url", lit("")), r"[\x00-\x20\x7F]", "%20")
    captures = deduplicate_by_id(pages, "page_id").select(
        "page_id",
        coalesce(uri, lit("about:blank")).alias("uri"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )

    headers = stage(
        captures.filter(length("payload") >= min_revisit_bytes).drop("payload")
    )
    originals = (
        headers.rows.groupBy("digest")
        .agg(
            F.min(struct("page_id", "uri")).alias("original"),
            count("*").alias("n_pages"),
        )
        .filter("n_pages > 1")
    )
    revisits = salted_lookup(headers, originals, ["digest"]).filter(
        "page_id <> original.page_id"
    )
    resolved = lookup_with_auto_broadcast(
        captures, stage(revisits.select("page_id", "original")), ["page_id"]
    )

    # Spark's text writer commits files safely on any store, but appends a separator to each row.
    # Each gzip member ends in a zero byte, so strip it and let the writer add it as the separator.
    members = resolved.select(
        arrow_udf(_gzip_without_last_byte, "binary")(_build_record(date)).cast("string")
    )
    with scratch_scope():
        staging = create_scratch_folder(
            spark, "archives", folder.rstrip("/").rpartition("/")[0] or "."
        )
        writer = members.write.option("maxRecordsPerFile", records_per_file)
        writer.text(f"{staging.path}/parts", compression="none", lineSep="\0")
        staging.make_folder(f"{staging.path}/named")
        for index, part in enumerate(
            sorted(spark.read.text(f"{staging.path}/parts").inputFiles())
        ):
            filename = part.rpartition("/")[2]
            staging.publish(
                f"parts/{filename}", f"{staging.path}/named/pages-{index:07}.warc.gz"
            )
        staging.publish("named", folder)


def _build_record(date: str) -> Column:
    is_revisit = col("original").isNotNull()
    http_header = format_string(_HTTP_HEADER_TEMPLATE, length("payload")).cast("binary")
    block = when(is_revisit, http_header).otherwise(concat(http_header, "payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id(col("page_id"), date),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _build_record_id(col("original.page_id"), date)
        ),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(block).cast("string"),
    }
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines).cast("binary")
    return concat(header, lit(b"\r\n\r\n"), block, lit(b"\r\n\r\n"))


def _build_record_id(page_id: Column, date: str) -> Column:
    """Build a deterministic, name-based UUID so that retried tasks write the same ids."""
    md5_hex = md5(concat_ws(" ", lit(date), page_id, "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5_hex, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _gzip_without_last_byte(records: pa.Array) -> pa.Array:
    """Compress each record as a gzip member and strip the trailing zero byte."""
    members = (
        gzip.compress(record.as_buffer(), compresslevel=3, mtime=0)
        for record in records
    )
    # The last byte is the most significant byte of the record size, which is nonzero from 16 MB up.
    # In that case, append an empty member so the output still ends in a zero byte.
    terminated = (
        member + gzip.compress(b"", mtime=0) if member[-1] else member
        for member in members
    )
    return pa.array([member[:-1] for member in terminated], pa.binary())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files, with each HTTP body as ``payload``.

    A task loads a whole file as stored, which Spark limits to 2 GB, and decompresses it record by
    record. Missing header fields are null. A corrupt file fails the job rather than losing records.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    schema = ", ".join(
        [*(f"{name} string" for name in _HEADER_FIELDS), "payload binary"]
    )
    records = files.mapInArrow(_read_record_batches, schema)
    return records.withColumn("page_id", col("page_id").try_cast("long"))


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [*((name, pa.string()) for name in _HEADER_FIELDS), ("payload", pa.binary())]
    )
    records, batch_bytes = [], 0
    for content in (file.as_py() for batch in batches for file in batch["content"]):
        stream = io.BytesIO(content)
        for record in _parse_records(
            gzip.open(stream) if content[:2] == b"\x1f\x8b" else stream
        ):
            records.append(record)
            batch_bytes += sum(len(value) for value in record.values() if value)
            if batch_bytes >= _READ_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("a WARC record does not begin with its version")
        header = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            header[name.lower()] = value.strip(" \t")
        block = stream.read(int(header["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record does not have its declared length")
        if header.get("content-type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        yield {
            column: header.get(field) for column, field in _HEADER_FIELDS.items()
        } | {"payload": block}


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve the payload size and digest of each response and revisit from the stored bytes.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type`` and, for
    a revisit, the page it ``refers_to``. If a revisit's response is missing from ``records``, its
    ``refers_to``, size and digest are null. Payloads are never shuffled.
    """
    payload_stats = struct(
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    index = stage(
        records.withColumn("stored", payload_stats).drop("payload", "declared_digest")
    ).rows
    responses = index.filter("record_type = 'response'")
    originals = responses.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.min("page_id").alias("refers_to"), F.min("stored").alias("stored")
    )
    revisits = stage(index.filter("record_type = 'revisit'").drop("stored"))
    resolved = salted_lookup(revisits, originals, ["refers_to_record"])
    return resolved.unionByName(responses, allowMissingColumns=True).select(
        "page_id", "url", "stored.*", "record_type", "refers_to"
    )
