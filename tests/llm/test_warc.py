"""Tests for WARC archives and their CDXJ capture index. All pages and URLs are synthetic."""

import gzip
import json
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpus import (
    generate_text,
    query_duckdb_rows,
    store,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, collect_sorted_rows, sample_data_dir
from tillbook.llm.block_files import BlockWriter
from tillbook.llm.capture_index import url_key
from tillbook.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from tillbook.llm.warc import CorruptRecordError, WebArchive, parse_record

PAGES_SCHEMA = "page_id long, url string, html string"
HOSTS = [
    "example.org",
    "blog.example.org",
    "example.org:8080",
    "example-shop.org",
    "a.example",
]
HOT_URL = "https://a.example/hot"
CRAWL = [(n, f"https://{HOSTS[n % 5]}/{n}", generate_text(n % 150)) for n in range(200)]
CRAWL += [(n, HOT_URL, generate_text(n % 2)) for n in range(200, 300)]


@pytest.fixture(scope="module")
def crawl(spark_as_if_large, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("crawl") / "in box é"
    archive = WebArchive(spark_as_if_large, str(archive_dir))
    pages_df = with_conflicting_columns(
        create_df(spark_as_if_large, PAGES_SCHEMA, CRAWL), "payload", "original"
    )
    captured_at = datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
    archive.write(pages_df, captured_at, max_file_bytes=5000, entries_per_block=7)
    return archive, archive_dir


def create_urls_df(spark, *urls):
    return create_df(spark, "url string", [(url,) for url in urls])


def test_url_key_canonicalizes_urls_to_surt_form(spark):
    expected_keys = {
        "https://www.Example.com/A?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://user:made-up@m.example.com.:80": "com,example,m)/",
        "http://example.com:8080/a b\r\n": "com,example:8080)/a%20b%0d%0a",
        "Not a URL": "not%20a%20url",
    }
    assert (
        dict(
            collect_sorted_rows(
                create_urls_df(spark, *expected_keys).select(
                    "url", url_key(F.col("url"))
                )
            )
        )
        == expected_keys
    )


def test_lookup_returns_all_captures_across_blocks_and_files(spark_as_if_large, crawl):
    noncanonical_url, unknown_url = "http://WWW.example.org/155#x", "https://zz.example"
    urls_df = create_urls_df(
        spark_as_if_large, HOT_URL, HOT_URL, noncanonical_url, unknown_url, None
    )
    result_df = (
        crawl[0]
        .read(urls_df)
        .select("page_id", "refers_to", F.col("payload").cast("string"))
    )
    hot_url_rows = [(n, n % 2, generate_text(n % 2)) for n in range(200, 300)]
    assert collect_sorted_rows(result_df) == [(155, 5, generate_text(5)), *hot_url_rows]


def test_read_site_includes_subdomains_and_excludes_similar_domains(crawl):
    site_df = crawl[0].read_site("example.org")
    result_df = site_df.select("page_id", "url", F.col("payload").cast("string"))
    assert collect_sorted_rows(result_df) == [
        page for page in CRAWL[:200] if page[0] % 5 < 3
    ]


def test_writes_gzipped_warc_files_and_sorted_cdxj_index(crawl):
    archives = [
        gzip.decompress(path.read_bytes())
        for path in crawl[1].glob("archives/*.warc.gz")
    ]
    version_line = b"WARC/1.1"
    records = [
        parse_record(version_line + rest)
        for rest in b"".join(archives).split(version_line)[1:]
    ]
    response_ids = {
        headers["WARC-Record-ID"]
        for headers, _ in records
        if headers["WARC-Type"] == "response"
    }
    revisits = [
        (headers, body)
        for headers, body in records
        if headers["WARC-Type"] == "revisit"
    ]
    assert len(archives) > 8 and len(response_ids) == len(revisits) == 150
    assert all(
        headers["WARC-Refers-To"] in response_ids and not body
        for headers, body in revisits
    )

    index_parts = sorted(
        gzip.decompress(path.read_bytes()) for path in crawl[1].rglob("*.cdxj.gz")
    )
    entries = [
        line.split(" ", 2)
        for part in index_parts
        for line in part.decode().splitlines()
    ]
    assert entries == sorted(entries) and {entry[1] for entry in entries} == {
        "20250102030405"
    }
    assert sum(HOT_URL.encode() in part for part in index_parts) > 1


def test_lookup_reads_only_matching_block_and_detects_corruption(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(
        create_df(spark, PAGES_SCHEMA, CRAWL[:200]).coalesce(1), entries_per_block=7
    )
    [index_file], [directory_file] = tmp_path.rglob("*.cdxj.gz"), tmp_path.rglob(
        "*.directory.gz"
    )
    last_offset = json.loads(gzip.decompress(directory_file.read_bytes()))[-1][2]
    # Deliberately corrupt every block except the last.
    index_file.write_bytes(b"x" * last_offset + index_file.read_bytes()[last_offset:])
    assert (
        archive.read(create_urls_df(spark, "https://example.org:8080/97"))
        .first()
        .page_id
        == 97
    )
    with pytest.raises(PythonException, match="gzip"):
        archive.read(create_urls_df(spark, "https://a.example/4")).collect()
    with pytest.raises(FileExistsError):
        archive.write(create_df(spark, PAGES_SCHEMA, []))


def test_rejects_truncated_record():
    with pytest.raises(CorruptRecordError):
        parse_record(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n")


def test_task_retries_commit_a_single_file(tmp_path):
    attempts = [BlockWriter(tmp_path.as_uri(), level=1) for _ in range(3)]
    for attempt in attempts:
        attempt.append(b"record")
    filenames = {attempt.finish(".gz") for attempt in attempts[1:]}
    assert (
        filenames == {path.name for path in tmp_path.glob("*.gz")}
        and len(filenames) == 1
    )


EDGE_CASE_PAGES = [
    *[(n, f"http://short.example/{n}", "é" * 49 + "x") for n in (1, 2)],
    *[(n, None, "é" * 50) for n in (4, 3, None)],
    *[(5, "http://twice.example", generate_text(5))] * 2,
    (6, "", None),
    (7, "http://a.example/\r\nWARC-Type: revisit\r\n\r\n", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (8, "http://ü.example/ ", "😀" * 1_000_000),
]


@pytest.mark.parametrize(
    "pages", [EDGE_CASE_PAGES, [], None], ids=["odd", "empty", "sample"]
)
def test_round_trip_matches_reference_sql(spark, tmp_path, pages):
    schema = {"page_id": "int64", "url": "string", "html": "string"}
    data_dir = (
        sample_data_dir("sf0.01")
        if pages is None
        else store(tmp_path, "pages", schema, pages)
    )
    expected = query_duckdb_rows(ARCHIVED_PAGES_SQL, data_dir, "pages")
    assert collect_sorted_rows(archived_pages(spark, data_dir)) == sort_rows(expected)
