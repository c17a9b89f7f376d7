"""Write web pages to WARC archives with payload deduplication, and read archives back.

Each task streams its own files through Arrow's file systems (local, HDFS, S3, GCS or Azure), so
memory usage is bounded by record size rather than archive size.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha1, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from linguapath.folders import create_marker, entries
from linguapath.llm import warc_format
from linguapath.llm.frames import salted_join, workspace
from linguapath.operators.skew import join_salted

ARCHIVE_SUFFIX = ".warc.gz"
BATCH_BYTES = 4 * 1024 * 1024
# The standard WARC profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    level: int = 6,
) -> int:
    """Write one record per ``(page_id, url, html)`` row to an empty directory; return the count.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` is stored as a response and the
    others as revisits of it. Null ids sort first, and rows that tie for the largest are all
    responses. A null url is stored as ``about:blank``; spaces and control characters in a url are
    percent-encoded. Other columns are ignored, and empty input produces no archive files.

    Each partition is written to a temporary file that is renamed on completion, so task retries
    neither lose nor duplicate records.
    """
    spark = pages.sparkSession
    if next(entries(spark, output_dir), None):
        raise FileExistsError(f"{output_dir} is not empty")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    records = pages.select(
        struct(col("page_id").cast("long").alias("page_id"), "url").alias("page"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(0, batch.num_rows, 64)
            for row in batch.slice(start, 64).to_pylist()
        )
        members = (_encode_page_record(**row, date=date, level=level) for row in rows)
        yield pa.record_batch({"records": [_write_partition(output_dir, members)]})

    with workspace(spark) as stage:
        originals = stage(
            records.where(length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max("page").alias("original"), count("*").alias("n_facts"))
            .where(col("n_facts") > 1)
        )
        joined = salted_join(records, originals, ["digest"], spread="page", how="left")
        n_written = (
            joined.mapInArrow(write_batches, "records long")
            .agg(F.sum("records"))
            .first()[0]
        )
    create_marker(spark, f"{output_dir}/_SUCCESS")
    return n_written or 0


def read_archives(
    spark: SparkSession, input_dir: str, payloads: bool = True, strict: bool = True
) -> DataFrame:
    """Read every ``*.warc.gz`` under ``input_dir`` sequentially, validating each record.

    Returns one row of ``RECORD_SCHEMA`` per record, of any type, with digests in lower-case hex.
    A revisit has the digest of its original but no payload or size; see ``resolve_revisits``.
    If ``payloads`` is false, payloads are verified but not returned. A corrupt record fails the job
    if ``strict``; otherwise its row holds only the archive, offset and ``fault``, and reading
    continues.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}", recursiveFileLookup=True
    )

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            for row in _read_archive_rows(archive, strict):
                rows.append(row if payloads else row | {"payload": None})
                buffered_bytes += 500 + (row.get("payload_bytes") or 0)
                if buffered_bytes > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    paths = reader.load(input_dir).select(col("_metadata.file_path").alias("path"))
    return paths.mapInArrow(read_batches, from_arrow_schema(RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response to fill in the payload, size and ``refers_to`` page id.

    These stay null if the response is not in ``records``. The input is evaluated more than once
    and should be materialized first.
    """
    responses = (
        records.where(col("record_type") == "response")
        .select(
            col("record_id").alias("refers_to_record"),
            struct("page_id", "payload_bytes", "payload").alias("original"),
        )
        .dropDuplicates(["refers_to_record"])
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = join_salted(
        records.where(is_revisit), responses, ["refers_to_record"], "left"
    )
    resolved = revisits.withColumns(
        {
            "refers_to": col("original.page_id"),
            "payload_bytes": col("original.payload_bytes"),
            "payload": col("original.payload"),
        }
    )
    non_revisits = records.where(~is_revisit)
    return non_revisits.unionByName(resolved.drop("original"), allowMissingColumns=True)


def _encode_page_record(
    page: dict,
    payload: bytes,
    digest: bytes,
    original: dict | None,
    date: str,
    level: int,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _make_target_uri(page),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": warc_format.format_digest(digest),
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original is None or original["page_id"] == page["page_id"]:
        return warc_format.encode_record(fields, http_header + payload, level)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, digest),
        "WARC-Refers-To-Target-URI": _make_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return warc_format.encode_record(fields, http_header, level)


def _make_record_id(page: dict, digest: bytes) -> str:
    name = f"{page['page_id']} {page['url']} {digest.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _make_target_uri(page: dict) -> str:
    return re.sub(
        r"[\s\x00-\x1f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_partition(output_dir: str, members: Iterator[bytes]) -> int:
    if (first_member := next(members, None)) is None:
        return 0
    task_context = TaskContext.get()
    file_system, path = _resolve_filesystem(
        quote(output_dir, safe=":/@") if ":" in output_dir else output_dir
    )
    file_system.create_dir(path)
    temp_path = f"{path}/.attempt-{task_context.taskAttemptId()}"
    n_written = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as stream:
        for member in chain([first_member], members):
            stream.write(member)
            n_written += 1
    file_system.move(
        temp_path, f"{path}/part-{task_context.partitionId():05d}{ARCHIVE_SUFFIX}"
    )
    return n_written


def _read_archive_rows(archive: str, strict: bool) -> Iterator[dict]:
    file_system, path = _resolve_filesystem(archive)
    with file_system.open_input_file(path) as stream:
        for offset, member in warc_format.iter_gzip_members(stream):
            try:
                row = _record_to_row(warc_format.parse_record(member))
            except warc_format.WarcError as error:
                if strict:
                    raise warc_format.WarcError(
                        f"{archive} at byte {offset}: {error}"
                    ) from error
                row = {"fault": str(error)}
            yield {"archive": archive, "offset": offset, **row}


def _record_to_row(record: warc_format.WarcRecord) -> dict:
    get_field = record.fields.get
    row = {
        "record_type": get_field("warc-type"),
        "record_id": get_field("warc-record-id"),
        "refers_to_record": get_field("warc-refers-to"),
        "page_id": (
            int(get_field("page-id"))
            if re.fullmatch(r"-?\d+", get_field("page-id", ""))
            else None
        ),
        "url": get_field("warc-target-uri"),
        "captured_at": get_field("warc-date"),
    }
    if declared_digest := get_field("warc-payload-digest"):
        row["payload_digest"] = warc_format.parse_digest(declared_digest)[1].hex()
    if row["record_type"] != "revisit":
        row |= {"payload": record.payload, "payload_bytes": len(record.payload)}
        if not declared_digest:
            row["payload_digest"] = hashlib.sha1(record.payload).hexdigest()
    return row
