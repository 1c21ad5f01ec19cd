"""Parse WARC records into rows and resolve not-modified revisits to their original responses.

On a "304 Not Modified" response, a crawler stores a revisit record without a body (ISO 28500). The caching rules
of RFC 9111 determine whether an earlier response can supply the body and which headers are updated.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, takewhile
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    expr,
    floor,
    get,
    instr,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    upper,
    when,
)

from tomegraph.functions.columns import holds, let, coalesce_array
from tomegraph.llm.expressions import all_matches, nested_literal
from tomegraph.llm.frames import (
    column,
    skew_join_groups,
    materialize,
    materialize_groups,
    expand_struct,
)

# Hop-by-hop headers and headers that describe the stored payload. These are never copied from a revisit.
PROTECTED_HEADERS = (
    *(
        "connection",
        "keep-alive",
        "proxy-authenticate",
        "proxy-authentication-info",
        "proxy-authorization",
    ),
    *("proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"),
    *(
        "content-encoding",
        "content-length",
        "content-md5",
        "content-range",
        "content-type",
    ),
)

_BLANK_LINE = "\r\n\r\n"
_URL_PARTS_PATTERN = r"(?s)\A(?:([A-Za-z][A-Za-z0-9+.\-]*+://)(?:[^/?#]*@)?([^/?#]*+))?([^?#]*+)\??([^#]*+)"
_DEFAULT_PORT_PATTERN = r"(?s)\A(http://.*):80\z|\A(https://.*):443\z"
_TIME_BUCKET_SECONDS = 3600
_BATCH_BYTES = 2**23


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows with the columns of ``parse_records`` and the source ``file``.

    Files ending in ``.gz``, the usual format for published crawls, are streamed and may be of any size. Other
    files are loaded into memory as stored, subject to Spark's 2 GB limit. A corrupt file fails the read.
    """

    def split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (file_path, chunk.type, chunk.as_py())
            for batch in batches
            for file_path, chunk in zip(*batch.columns)
        )
        for (file_path, arrow_type), chunks in groupby(rows, itemgetter(0, 1)):
            for records in _iter_record_batches(
                io.BufferedReader(_ChunkedByteStream(map(itemgetter(2), chunks)))
            ):
                yield pa.record_batch(
                    [pa.repeat(file_path, len(records)), pa.array(records, arrow_type)],
                    ["file", "record"],
                )

    file_path = col("_metadata.file_path")
    # Gzip is not splittable, so a single task reads all of a file's chunks in order.
    text_chunks = spark.read.text(path, lineSep=_BLANK_LINE).filter(
        file_path.endswith(".gz")
    )
    binary_chunks = text_chunks.select(
        file_path, concat(lit(_BLANK_LINE), "value").cast("binary").alias("piece")
    )
    whole_files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(~file_path.endswith(".gz"))
        .select(file_path, "content")
    )
    return parse_records(
        binary_chunks.union(whole_files).mapInArrow(
            split_files, "file string, record binary"
        )
    ).drop("record")


def parse_records(raw_records: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse a binary column containing one uncompressed WARC record per row.

    Adds ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile``, ``payload_digest`` and
    ``is_truncated``, and the HTTP ``status``, ``headers`` (``name``, ``value``, in order) and ``payload``,
    replacing any columns of the same name. Missing or malformed fields are null. If the content block is
    not an HTTP response, the entire block becomes the payload.
    """

    def build_record_struct(warc_headers: Column, block: Column) -> Column:
        def get_field(name: str) -> Column:
            return header(warc_headers, name)

        is_http = substring(block, 1, 5) == lit(b"HTTP/")
        is_incomplete = holds(
            F.length(block) < get_field("content-length").try_cast("long")
        )
        http_header_block = when(is_http, _header_block(block))
        return struct(
            btrim(get_field("warc-record-id"), lit("<>")).alias("record_id"),
            lower(get_field("warc-type")).alias("warc_type"),
            btrim(get_field("warc-target-uri"), lit("<>")).alias("target_uri"),
            get_field("warc-date").try_cast("timestamp").alias("warc_date"),
            btrim(get_field("warc-profile"), lit("<>")).alias("profile"),
            get_field("warc-payload-digest").alias("payload_digest"),
            (get_field("warc-truncated").isNotNull() | is_incomplete).alias(
                "is_truncated"
            ),
            regexp_extract(http_header_block, r"\AHTTP/\S++ (\d{3})", 1)
            .try_cast("int")
            .alias("status"),
            _parse_headers(http_header_block).alias("headers"),
            when(is_http, _body(block, F.length(block)))
            .otherwise(block)
            .alias("payload"),
        )

    def parse_record(record: Column) -> Column:
        def parse_content_block(warc_headers: Column) -> Column:
            length = coalesce(
                header(warc_headers, "content-length").try_cast("int"), F.length(record)
            )
            return let(
                _body(record, least(length, F.length(record))),
                lambda block: build_record_struct(warc_headers, block),
            )

        return let(_parse_headers(_header_block(record)), parse_content_block)

    return expand_struct(
        raw_records, let(column(record_col).cast("binary"), parse_record)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """As-of join each not-modified revisit to the latest strictly earlier full response for its canonical URL.

    ``records`` has the columns of ``parse_records``; others are ignored. A full response has status 200 and is
    not truncated. Returns one row per revisit: ``record_id``, canonical ``url``, ``warc_date``, the matched
    ``response_id`` and ``response_date``, and an ``outcome``:

    - ``validated``: the payload digests, ETags or Last-Modified dates present on both records match;
    - ``unverified``: the records have no validator in common;
    - ``mismatch``: a validator differs, so the revisit refers to a version that is not stored;
    - ``no_response``: no earlier response exists, or the revisit has a null URL or date.

    The first two outcomes also include the response's ``status`` and ``payload``, and its ``headers`` updated from
    the revisit. Payloads of any length, including empty and null, are passed through unchanged. Timestamp ties
    between responses go to the highest record ID. Duplicate revisits are preserved; empty input gives empty output.
    """
    common_cols = (
        "record_id",
        canonical_url(col("target_uri")).alias("url"),
        "warc_date",
        "payload_digest",
        "headers",
    )
    is_not_modified = col("profile").endswith("/server-not-modified") | (
        col("status") == 304
    )
    is_revisit = holds((col("warc_type") == "revisit") & is_not_modified)
    is_full_response = holds(
        (col("warc_type") == "response") & (col("status") == 200)
    ) & ~holds(col("is_truncated"))
    visits = materialize(
        records.filter(is_revisit | is_full_response).select(
            *common_cols, is_revisit.alias("is_revisit")
        )
    ).rows

    prior_response_dates = materialize_groups(_find_latest_prior_responses(visits))
    revisits = visits.filter("is_revisit").drop("is_revisit")
    has_join_keys = expr("url IS NOT NULL AND warc_date IS NOT NULL")
    with_response_date = materialize(
        skew_join_groups(
            revisits.filter(has_join_keys), prior_response_dates, ["url", "warc_date"]
        ).drop("count")
    ).rows

    join_keys = ["url", "response_date"]
    key_counts = materialize_groups(with_response_date.groupBy(join_keys).count())
    responses = _deduplicate_responses(
        records.filter(is_full_response)
        .select(*common_cols, "status", "payload")
        .filter(has_join_keys)
    )
    joined = skew_join_groups(
        with_response_date.filter("response_date IS NOT NULL"),
        key_counts,
        join_keys,
        details=responses,
    )
    for unmatched in (
        with_response_date.filter("response_date IS NULL"),
        revisits.filter(~has_join_keys),
    ):
        joined = joined.unionByName(unmatched, allowMissingColumns=True)

    response = col("response")
    is_usable = col("outcome").isin("validated", "unverified")
    return joined.withColumn("outcome", _validation_status(response)).select(
        "record_id",
        "url",
        "warc_date",
        "outcome",
        response.record_id.alias("response_id"),
        "response_date",
        when(is_usable, response.status).alias("status"),
        when(is_usable, merge_headers(response.headers, col("headers"))).alias(
            "headers"
        ),
        when(is_usable, response.payload).alias("payload"),
    )


def canonical_url(url: Column) -> Column:
    """Lowercase scheme and host, sort the query, and drop userinfo, default port, ``utm_`` parameters and fragment."""
    scheme, host, path, query = (
        regexp_extract(trim(url), _URL_PARTS_PATTERN, group) for group in (1, 2, 3, 4)
    )
    origin = regexp_replace(lower(concat(scheme, host)), _DEFAULT_PORT_PATTERN, "$1$2")
    query_params = F.filter(
        split(query, "&"), lambda param: (param != "") & ~param.startswith("utm_")
    )
    sorted_query = regexp_replace(
        array_join(sort_array(query_params), "&"), r"(?s)\A(?=.)", "?"
    )
    return when(
        trim(url) != "",
        concat(origin, regexp_replace(path, r"\A\z", "/"), sorted_query),
    )


def header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name``, which must be lowercase."""
    return get(F.filter(headers, lambda field: lower(field["name"]) == name), 0)[
        "value"
    ]


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Append ``new_headers`` to ``stored_headers``, replacing by name. Protected and hop-by-hop updates are skipped."""
    hop_by_hop_names = split(
        lower(coalesce(header(new_headers, "connection"), lit(""))), r"\s*,\s*"
    )
    excluded_names = concat(
        nested_literal(PROTECTED_HEADERS, "array<string>"), hop_by_hop_names
    )

    def drop_headers(headers: Column, names: Column) -> Column:
        return F.filter(
            coalesce_array(headers),
            lambda field: ~array_contains(names, lower(field["name"])),
        )

    def apply_updates(updates: Column) -> Column:
        updated_names = transform(updates, lambda field: lower(field["name"]))
        return concat(
            let(updated_names, partial(drop_headers, stored_headers)), updates
        )

    return let(let(excluded_names, partial(drop_headers, new_headers)), apply_updates)


def _find_latest_prior_responses(visits: DataFrame) -> DataFrame:
    """Return the revisit ``count`` and latest prior ``response_date`` per ``url`` and ``warc_date`` with revisits.

    To avoid sending all visits for a hot URL to one task, visits are aggregated by timestamp and windowed
    within hourly buckets. One summary row per bucket forward-fills the latest response date to later buckets.
    """
    response_date = expr("max(if(is_revisit, NULL, warc_date)) AS responded")
    grouped_visits = visits.dropna(subset=["url", "warc_date"]).groupBy(
        "url", "warc_date"
    )
    visit_stats = grouped_visits.agg(
        count_if("is_revisit").alias("count"), response_date
    )
    visit_stats = visit_stats.withColumn(
        "period",
        floor(col("warc_date").cast("timestamp").cast("long") / _TIME_BUCKET_SECONDS),
    )

    def get_prior_response_date(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("responded").over(window)

    buckets = visit_stats.groupBy("url", "period").agg(
        F.max("responded").alias("responded")
    )
    forward_filled = buckets.select(
        "url", "period", get_prior_response_date("period", "url").alias("carried")
    )
    latest_date = coalesce(
        get_prior_response_date("warc_date", "url", "period"), "carried"
    ).alias("response_date")
    return (
        visit_stats.join(forward_filled, ["url", "period"])
        .select("url", "warc_date", "count", latest_date)
        .filter("count > 0")
    )


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    window = Window.partitionBy("url", "warc_date").orderBy(
        desc("record_id"), "headers", "payload_digest", "payload"
    )
    deduplicated = responses.withColumn("place", row_number().over(window)).filter(
        "place = 1"
    )
    response = struct(
        "record_id", "payload_digest", "status", "headers", "payload"
    ).alias("response")
    return deduplicated.select("url", col("warc_date").alias("response_date"), response)


def _validation_status(response: Column) -> Column:
    def header_matches(name: str) -> Column:
        # Not-modified responses use weak ETag comparison, so ignore the W/ prefix.
        header_arrays = col("headers"), response.headers
        revisit_value, stored_value = (
            regexp_replace(header(headers, name), r"\AW/", "")
            for headers in header_arrays
        )
        return revisit_value == stored_value

    digest_matches = upper("payload_digest") == upper(response.payload_digest)
    validators_match = least(
        digest_matches,
        coalesce(header_matches("etag"), header_matches("last-modified")),
    )
    return (
        when(response.isNull(), "no_response")
        .when(validators_match, "validated")
        .when(~validators_match, "mismatch")
        .otherwise("unverified")
    )


def _header_block(message: Column) -> Column:
    return substring_index(message.cast("string"), _BLANK_LINE, 1)


def _body(message: Column, length: Column) -> Column:
    return substring(
        message, octet_length(_header_block(message)) + len(_BLANK_LINE) + 1, length
    )


def _parse_headers(header_block: Column) -> Column:
    """Parse the header lines after the start line into name/value structs, unfolding continuation lines."""

    def parse_field(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(substring_index(line, ":", 1).alias("name"), value.alias("value"))

    return transform(
        all_matches(
            regexp_replace(header_block, r"\r\n[ \t]++", " "),
            r"(?<=\n)[^:\s]++:[^\r\n]*+",
        ),
        parse_field,
    )


class _ChunkedByteStream(io.RawIOBase):
    """A readable stream over byte chunks that buffers only the current chunk."""

    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = filter(None, chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if n_read := self._current.readinto(buffer):
            return n_read
        self._current = io.BytesIO(next(self._pieces, b""))
        return self._current.readinto(buffer)


def _iter_record_batches(stream: io.BufferedReader) -> Iterator[list[bytes]]:
    """Yield batches of records split by Content-Length, since payloads can contain any bytes, even other records."""
    stream = gzip.open(stream) if stream.peek(2).startswith(b"\x1f\x8b") else stream
    records, n_bytes = [], 0
    for version_line in filter(bytes.strip, stream):
        header_block = b"".join(
            [version_line, *takewhile(bytes.strip, stream), b"\r\n"]
        )
        length_match = re.search(rb"(?im)^content-length:[ \t]*(\d+)", header_block)
        if not (length_match and version_line.startswith(b"WARC/")):
            raise ValueError(
                f"This is not the start of a WARC record: {header_block[:80]!r}"
            )
        records.append(header_block + stream.read(int(length_match[1])))
        n_bytes += len(records[-1])
        if n_bytes >= _BATCH_BYTES:
            yield records
            records, n_bytes = [], 0
    yield records
