"""Tests for WARC parsing and revisit resolution. All records are synthetic."""

import gzip
import random
import zlib
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, crc32, explode, lit

from tests.support import assert_same_rows
from tomegraph.llm.warc import canonical_url, parse_records, read_warc, resolve_revisits
from tomegraph.session import temporary_settings

_NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def _make_warc_record(record_id, url, minute, status, *headers, body=b"", fields=()):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "\r\n"]).encode() + body
        if status
        else b""
    )
    date = (
        "never"
        if minute is None
        else f"{(datetime(2025, 3, 1) + timedelta(minutes=minute)).isoformat()}Z"
    )
    type_fields = (
        ["WARC-Type: revisit", _NOT_MODIFIED]
        if status in (304, None)
        else ["warc-type: response"]
    )
    id_fields = (
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
    )
    lines = ["WARC/1.1", *type_fields, *id_fields, *fields]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "\r\n"]).encode()
        + block
        + b"\r\n\r\n"
    )


def _parse_and_resolve(spark, records):
    rows = [(record, "old", "old") for record in records]
    raw_df = spark.createDataFrame(rows, "record binary, url string, Status string")
    return resolve_revisits(parse_records(raw_df.coalesce(2)))


def test_canonicalizes_url_variants(spark):
    cases = {
        " HTTP://user:secret@Site.Test:80?b=2&utm_source=x&a=1#top": "http://site.test/?a=1&b=2",
        "https://site.test:443/Path/?": "https://site.test/Path/",
        "https://site.test:80/a%20b": "https://site.test:80/a%20b",
        "dns:site.test": "dns:site.test",
        "": None,
    }
    urls = spark.range(1).select(explode(lit(list(cases))).alias("url"))
    assert_same_rows(urls.select("url", canonical_url(col("url"))), cases.items())


def test_cache_validators_header_merging_and_malformed_records(spark):
    body = b"\xff\x00\r\n\r\n" * 200_000
    cached_headers = (
        'ETag: "1"',
        "Content-Length: 7",
        "Set-Cookie: a",
        "set-cookie: b",
        "X-Note: long\r\n\tline",
        "X-Hop: old",
    )
    revisit_headers = (
        'etag: W/"1"',
        "Content-Length: 0",
        "SET-COOKIE: c",
        "Connection: close, X-Hop",
        "X-Hop: new",
    )
    last_modified = "Last-Modified: then"
    records = [
        _make_warc_record("full", "http://a.test", 0, 200, *cached_headers, body=body),
        _make_warc_record("error", "http://a.test/", 1, 500),
        _make_warc_record(
            "cut", "http://a.test/", 2, 200, fields=["WARC-Truncated: length"]
        ),
        _make_warc_record("short", "http://a.test/", 3, 200, body=b"x" * 99)[:-50],
        _make_warc_record("same tag", "HTTP://A.test/#x", 9000, 304, *revisit_headers),
        _make_warc_record("other tag", "http://a.test/", 5, 304, 'ETag: "2"'),
        *[_make_warc_record("no block", "http://a.test/", 5, None)] * 2,
        _make_warc_record("same instant", "http://a.test/", 0, 304),
        _make_warc_record("no date", "http://a.test/", None, 304),
        _make_warc_record("no url", "", 5, 304),
        *[
            _make_warc_record(
                record_id,
                "http://b.test/",
                0,
                200,
                last_modified,
                fields=["WARC-Payload-Digest: sha1:A"],
            )
            for record_id in "xyy"
        ],
        _make_warc_record("same date", "http://b.test/", 1, 304, last_modified),
        _make_warc_record(
            "other digest",
            "http://b.test/",
            1,
            304,
            last_modified,
            fields=["WARC-Payload-Digest: sha1:B"],
        ),
        *[None, b"", b"\xff junk"],
    ]
    rows = _parse_and_resolve(spark, records).collect()
    assert sorted(
        (row.record_id, row.outcome, row.response_id, row.payload) for row in rows
    ) == [
        *[("no block", "unverified", "full", body)] * 2,
        ("no date", "no_response", None, None),
        ("no url", "no_response", None, None),
        ("other digest", "mismatch", "y", None),
        ("other tag", "mismatch", "full", None),
        ("same date", "validated", "y", b""),
        ("same instant", "no_response", None, None),
        ("same tag", "validated", "full", body),
    ]
    (merged,) = (
        [": ".join(field) for field in row.headers]
        for row in rows
        if row.record_id == "same tag"
    )
    assert merged == [
        "Content-Length: 7",
        "X-Note: long line",
        "X-Hop: old",
        'etag: W/"1"',
        "SET-COOKIE: c",
    ]


def test_as_of_join_matches_brute_force_with_skewed_urls(spark, as_on_large_data):
    rng = random.Random(6)
    statuses = [200, *[304] * 6]
    fetches = [
        (
            f"{n:03d}",
            f"http://{n % 3 and rng.randrange(30)}.test/",
            20 * rng.randrange(60),
            rng.choice(statuses),
        )
        for n in range(900)
    ]

    def get_prior_response_id(url, minute):
        responses = [
            (ts, record_id)
            for record_id, fetch_url, ts, status in fetches
            if (fetch_url, status) == (url, 200)
        ]
        prior_responses = [response for response in responses if response[0] < minute]
        return max(prior_responses, default=[None])[-1]

    expected = [
        (record_id, get_prior_response_id(url, minute))
        for record_id, url, minute, status in fetches
        if status == 304
    ]
    resolved = _parse_and_resolve(
        spark, [_make_warc_record(*fetch) for fetch in fetches]
    )
    assert_same_rows(resolved.select("record_id", "response_id"), expected)


def test_resolves_revisits_across_files(spark, tmp_path):
    body = _make_warc_record("inner", "http://a.test/", 1, 200)
    responses = [
        _make_warc_record("other", "http://b.test/", 0, 200),
        _make_warc_record("outer", "http://a.test/", 0, 200, body=body),
    ]
    (tmp_path / "first.warc.gz").write_bytes(b"".join(map(gzip.compress, responses)))
    (tmp_path / "second.warc").write_bytes(
        _make_warc_record("again", "http://a.test/", 2, 304)
    )
    resolved = resolve_revisits(read_warc(spark, str(tmp_path)))
    assert_same_rows(
        resolved.select("record_id", "response_id", "payload"),
        [("again", "outer", body)],
    )


def test_empty_input_returns_no_rows(spark):
    assert _parse_and_resolve(spark, []).collect() == []


def test_streaming_gzip_read_preserves_payload_bytes(spark, tmp_path):
    rng = random.Random(4)
    parts = [
        b"\r\n",
        b"\r",
        b"\r\n\r\n",
        b"\xef\xbb\xbf",
        b"\xff\x00",
        _make_warc_record("inner", "http://a.test/", 0, 200),
    ]
    bodies = [b"".join(rng.choices(parts, k=n % 6)) for n in range(6000)] + [
        rng.randbytes(2**24),
        b"\r\n\r\n",
    ]
    records = [
        _make_warc_record(n, "http://a.test/", 0, 200, body=body)
        for n, body in enumerate(bodies)
    ]
    for filename, file_records in (
        ("a.warc.gz", records[:10]),
        ("b.warc.gz", records[10:]),
        ("empty.warc.gz", [b""]),
    ):
        (tmp_path / filename).write_bytes(
            b"".join(gzip.compress(record, 1) for record in file_records)
        )
    result = read_warc(spark, str(tmp_path)).select(
        "record_id", crc32("payload"), "is_truncated"
    )
    with temporary_settings(spark, {"spark.sql.sources.binaryFile.maxLength": 100}):
        assert_same_rows(
            result, [(str(n), zlib.crc32(body), False) for n, body in enumerate(bodies)]
        )


def test_truncated_gzip_file_raises_on_read(spark, tmp_path):
    record = _make_warc_record(
        "cut", "http://a.test/", 0, 200, body=random.Random(5).randbytes(9999)
    )
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record)[:-999])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_warc(spark, str(tmp_path)).collect()
