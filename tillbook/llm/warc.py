"""Read and write WARC 1.1 web archives with payload deduplication and a capture index.

Pages are written by the same tasks that read them. Only digests and index entries are shuffled,
unless there are too many duplicate payloads for a broadcast join.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing
from datetime import datetime, timezone
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.block_files import BlockReader, BlockWriter
from tillbook.llm.capture_index import CaptureIndex, escape_url_whitespace, url_key
from tillbook.llm.documents import join_lookup, sanitize_text
from tillbook.llm.workers import map_rows
from tillbook.operators.joins import get_shuffle_partitions
from tillbook.sources import files
from tillbook.sources.scratch import materialize

# Standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_RESPONSE_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
_BLANK_LINE = b"\r\n\r\n"
_LOCATION_SCHEMA = "struct<filename: string, offset: long, length: long>"
_BYTES_PER_READ_GROUP = 256 * 1024
_MAX_RECORDS_PER_FILE = 100_000


class CorruptRecordError(ValueError):
    """Raised when a WARC record is malformed or does not match its headers."""


def target_uri() -> Column:
    """Return the page's target URI: its `url`, falling back to `urn:page:<page_id>`."""
    fallback_uri = F.concat_ws("", F.lit("urn:page:"), "page_id")
    return F.coalesce(
        F.nullif(escape_url_whitespace(sanitize_text("url")), F.lit("")), fallback_uri
    )


class WebArchive:
    """A directory with gzipped WARC files in `archives/` and their capture index in `index/`."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark, self._folder = spark, base_dir
        self._archives_uri = files.full_uri(spark, files.join(base_dir, "archives"))
        self.index = CaptureIndex(spark, files.join(base_dir, "index"))

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        *,
        min_revisit_bytes: int = 100,
        max_file_bytes: int = 2**30,
        entries_per_block: int = 1000,
        compression_level: int = 3,
    ) -> None:
        """Write and index a new archive with one record per row (`page_id, url, html`).

        The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
        `min_revisit_bytes` are deduplicated: the page with the lowest ID gets a response record
        and the rest get revisit records. Null IDs sort last, and ties are broken by ascending
        URL. Duplicate rows each get a record of the same type. Other columns are ignored, and
        empty input produces an empty archive.
        """
        if files.exists(self._spark, files.join(self._folder, "index")):
            raise FileExistsError(f"{self._folder} already holds an archive")
        captured_at = (captured_at or datetime.now(timezone.utc)).astimezone(
            timezone.utc
        )
        warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
        archives_uri = self._archives_uri

        def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            captures = map(_Capture._make, rows)
            while capture := next(captures, None):
                writer, file_entries = BlockWriter(archives_uri, compression_level), []
                while capture:
                    location = writer.append(_serialize_record(capture, warc_date))
                    file_entries.append(
                        (capture.uri, capture.digest, bool(capture.original), location)
                    )
                    is_full = (
                        writer.size >= max_file_bytes
                        or len(file_entries) >= _MAX_RECORDS_PER_FILE
                    )
                    capture = None if is_full else next(captures, None)
                filename = writer.finish(".warc.gz")
                yield from (
                    (*entry, (filename, *location)) for *entry, location in file_entries
                )

        schema = (
            f"url string, digest string, revisit boolean, record {_LOCATION_SCHEMA}"
        )
        records = map_rows(
            _build_captures(pages, min_revisit_bytes), write_partition, schema
        )
        records = materialize(
            records.withColumn("key", url_key(F.col("url"))), "captures"
        )
        responses = records.filter(~F.col("revisit"))
        originals = responses.groupBy("digest").agg(F.min("record").alias("original"))
        original_location = F.when(F.col("revisit"), F.col("original")).alias(
            "original"
        )
        entries = join_lookup(records, originals, "digest").select(
            "key",
            F.lit(f"{captured_at:%Y%m%d%H%M%S}").alias("timestamp"),
            F.to_json(F.struct("url", "digest", "record", original_location)).alias(
                "details"
            ),
        )
        self.index.write(entries, entries_per_block)

    def read(self, urls: DataFrame) -> DataFrame:
        """Return one row per capture whose key matches an input `url`; see `url_key`.

        The columns are `page_id`, `url`, `record_type`, `refers_to` and `payload`. For revisits,
        `refers_to` and `payload` are the page ID and payload of the original response. Payloads
        are verified against their digests. Null and unarchived URLs produce no rows.
        """
        return self._fetch(
            self.index.look_up(urls.select(url_key(F.col("url")).alias("key")))
        )

    def read_site(self, host: str) -> DataFrame:
        """Return all captures for a host and its subdomains, with the same schema as `read`."""
        reversed_host = F.substring_index(url_key(F.lit(f"http://{host}")), ")", 1)
        prefixes = F.array(
            *(F.concat(reversed_host, F.lit(delimiter)) for delimiter in "),:")
        )
        keys = self._spark.range(1).select(F.explode(prefixes).alias("key"))
        return self._fetch(self.index.look_up(keys, prefix=True))

    def _fetch(self, entries: DataFrame) -> DataFrame:
        archives_uri = self._archives_uri

        def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            reader = BlockReader(archives_uri)

            @lru_cache(maxsize=8)
            def read_record(
                filename: str, offset: int, length: int
            ) -> tuple[dict, bytes]:
                return parse_record(reader.read(filename, offset, length))

            with closing(reader):
                for location, original in rows:
                    headers, payload = read_record(**location)
                    original_headers, payload = (
                        read_record(**original) if original else ({}, payload)
                    )
                    if (
                        headers["WARC-Payload-Digest"]
                        != f"sha256:{sha256(payload).hexdigest()}"
                    ):
                        raise CorruptRecordError(
                            f"the payload at {location} has another digest"
                        )
                    uri, record_type = headers["WARC-Target-URI"], headers["WARC-Type"]
                    yield _parse_page_id(headers), uri, record_type, _parse_page_id(
                        original_headers
                    ), payload

        details = F.from_json(
            "details", f"record {_LOCATION_SCHEMA}, original {_LOCATION_SCHEMA}"
        )
        locations = entries.select(details.alias("details")).select("details.*")
        read_group = F.floor(F.col("record.offset") / _BYTES_PER_READ_GROUP)
        # Spark would assign these small rows to only a few tasks, but each expands to a full page.
        repartitioned = locations.repartition(
            get_shuffle_partitions(entries), "record.filename", read_group
        )
        schema = "page_id long, url string, record_type string, refers_to long, payload binary"
        return map_rows(
            repartitioned.sortWithinPartitions("record"), read_partition, schema
        )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a decompressed record into its WARC headers and payload, dropping the HTTP headers."""
    header_bytes, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.partition(": ")[::2] for line in lines)
    block = rest.removesuffix(_BLANK_LINE)
    if not version.startswith("WARC/") or headers.get("Content-Length") != str(
        len(block)
    ):
        raise CorruptRecordError(f"not a whole WARC record: {record[:60]!r}")
    return headers, block.partition(_BLANK_LINE)[2]


class _Capture(NamedTuple):
    page_id: int | None
    uri: str
    digest: str
    payload: bytes | None
    payload_bytes: int
    original: Mapping | None


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build rows with the `_Capture` fields. Revisits have `original` set and a null payload."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select(
        F.col("page_id").cast("long"),
        target_uri().alias("uri"),
        F.sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
    )
    sort_key = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "uri")
    duplicates = (
        captures.filter(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    captures = join_lookup(
        captures, materialize(duplicates, "payloads"), "digest", "left"
    )
    captures = captures.withColumn(
        "original", F.when(F.col("original") != sort_key, F.col("original"))
    )
    captures = captures.withColumn(
        "payload", F.when(F.col("original").isNull(), F.col("payload"))
    )
    return captures.select(*_Capture._fields)


def _serialize_record(capture: _Capture, warc_date: str) -> bytes:
    def make_record_id(page_id: int | None, uri: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {page_id} {capture.digest} {warc_date}').urn}>"

    http_headers = f"{_HTTP_RESPONSE_HEADER}\r\nContent-Length: {capture.payload_bytes}"
    block = http_headers.encode() + _BLANK_LINE + (capture.payload or b"")
    headers = {
        "WARC-Type": "revisit" if capture.original else "response",
        "WARC-Record-ID": make_record_id(capture.page_id, capture.uri),
        "WARC-Date": warc_date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original := capture.original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE_URI,
            "WARC-Refers-To": make_record_id(original["page_id"], original["uri"]),
            "WARC-Refers-To-Target-URI": original["uri"],
            "WARC-Refers-To-Date": warc_date,
        }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _parse_page_id(headers: Mapping[str, str]) -> int | None:
    return int(headers["Page-ID"]) if "Page-ID" in headers else None
