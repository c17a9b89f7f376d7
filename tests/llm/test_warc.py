"""Test WARC payload round trips and corruption detection."""

import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql.functions import lit, sha1

from linguapath.llm.warc import read_archives, resolve_revisits, write_archives
from linguapath.llm.warc_format import (
    WarcError,
    encode_record,
    iter_gzip_members,
    parse_record,
)
from tests.llm.corpus import sort_rows
from tests.support import create_df

PAGES_SCHEMA = "page_id long, url string, html string"


def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, as_if_large, tmp_path
):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    large_html = random.Random(0).randbytes(3_000_000).hex()
    # Synthetic page body and URL that mimic WARC record syntax.
    forged_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    cases = [
        ((1, "http://a.example/", at_threshold), "revisit", 9),
        ((None, None, at_threshold), "revisit", 9),
        *[((9, "http://b.example/ü", at_threshold), "response", None)] * 2,
        *(
            ((n, "u", html), "response", None)
            for n in (2, 3)
            for html in (below_threshold, None, "")
        ),
        (
            (4, "http://c.example/\r\nWARC-Type: revisit", forged_record),
            "response",
            None,
        ),
        ((-5, "u", large_html), "response", None),
        ((-6, "u", large_html), "revisit", -5),
    ]
    pages = create_df(spark, [page for page, *_ in cases], PAGES_SCHEMA).withColumn(
        "payload", lit(0)
    )
    output_dir = f"file:{tmp_path}/crawl 1"
    assert write_archives(pages, output_dir) == len(cases)
    with pytest.raises(FileExistsError):
        write_archives(pages, output_dir)

    records = resolve_revisits(read_archives(spark, output_dir)).select(
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        sha1("payload"),
    )
    expected = []
    for (page_id, _, html), record_type, refers_to in cases:
        payload = (html or "").encode()
        digest = hashlib.sha1(payload).hexdigest()
        expected.append((page_id, record_type, refers_to, len(payload), digest, digest))
    assert sort_rows(records.collect()) == sort_rows(expected)
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    )
    assert archive_bytes.count(large_html.encode()) == 1


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        write_archives(create_df(spark, [], PAGES_SCHEMA), str(tmp_path / "none")) == 0
    )
    assert read_archives(spark, str(tmp_path / "none")).collect() == []


def encode_resource_record(block):
    return encode_record({"WARC-Type": "resource"}, block, level=6)


@pytest.mark.parametrize(
    "old, new, fault",
    [
        (b"hello", b"jello", "block-digest"),
        (b"Length: 5", b"Length: 4", "Content-Length"),
        (b"WARC/", b"WRAC/", "version"),
        (
            b"WARC-Type: resource",
            b"WARC-Payload-Digest: md5:" + b"0" * 32,
            "payload-digest",
        ),
    ],
)
def test_corrupt_record_is_rejected(old, new, fault):
    member = gzip.decompress(encode_resource_record(b"hello"))
    assert parse_record(member).payload == b"hello"
    # Deliberately corrupted for the test.
    with pytest.raises(WarcError, match=fault):
        parse_record(member.replace(old, new))


@pytest.mark.parametrize("read_bytes", [3, 50, 4096])
def test_gzip_members_are_found_across_read_boundaries(monkeypatch, read_bytes):
    monkeypatch.setattr("linguapath.llm.warc_format.READ_BYTES", read_bytes)
    members = [encode_resource_record(bytes(size)) for size in range(0, 900, 70)]
    offsets = [sum(map(len, members[:n])) for n in range(len(members))]
    result = list(iter_gzip_members(io.BytesIO(b"".join(members))))
    assert result == list(zip(offsets, map(gzip.decompress, members)))


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    # Deliberately corrupted for the test: a bad checksum and a truncated final member.
    corrupt_member = encode_resource_record(b"second")[:-8] + bytes(8)
    members = [
        encode_resource_record(b"first"),
        corrupt_member,
        encode_resource_record(b"third"),
        encode_resource_record(b"fourth")[:-20],
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    rows = read_archives(spark, str(tmp_path), strict=False).collect()
    assert [row.payload for row in rows] == [b"first", None, b"third", None]
    assert [bool(row.fault) for row in rows] == [False, True, False, True]
    with pytest.raises(Exception, match=f"a.warc.gz at byte {len(members[0])}"):
        read_archives(spark, str(tmp_path)).collect()
