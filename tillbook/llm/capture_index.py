"""A two-level index of web captures: sorted, compressed blocks and a sparse block index.

Captures are sorted by a SURT-style key that starts with the reversed host, so a site and its
subdomains are adjacent. Each task writes one key range as a CDXJ file of gzip blocks, plus a block
index (`.directory.gz`) with the first and last key of each block. A lookup searches the file key
ranges, then the block index, and reads only the blocks that may contain the key.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import lru_cache
from itertools import islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.block_files import BlockReader, BlockWriter
from tillbook.llm.workers import map_rows
from tillbook.operators.joins import get_shuffle_partitions
from tillbook.sources import files

# Capture groups: host, port, path and query.
_URL_PATTERN = (
    r"(?s)^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?([^/?#]*?)\.?(?::(\d*))?"
    r"(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"
)
_PARTS_SCHEMA = "first_key string, last_key string, blocks string, directory string, directory_bytes long"
_COMPRESSION_LEVEL = 6


def escape_url_whitespace(url: Column) -> Column:
    """Percent-encode spaces, tabs and line breaks so the URL is safe in a header or index line."""
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url


def url_key(url: Column) -> Column:
    """The sort key of a URL: `https://www.Example.com/a?y=2&x=1#top` is `com,example)/a?x=1&y=2`.

    Case, scheme, user, a leading `www`, the ports 80 and 443, the order of parameters and the
    fragment do not count. Anything that is no URL with a host is its own key, in lower case.
    """
    lower_url = F.lower(escape_url_whitespace(url))
    host, port, path, query = (
        F.regexp_extract(lower_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    labels = F.split(F.regexp_replace(host, r"^www\d*\.", ""), r"\.")
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    key = F.concat_ws(
        "",
        F.array_join(F.reverse(labels), ","),
        F.when(~port.isin("", "80", "443"), F.concat(F.lit(":"), port)),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query != "", F.concat(F.lit("?"), sorted_query)),
    )
    return F.when(host == "", lower_url).otherwise(key)


class CaptureIndex:
    """A capture index stored in a directory. Entries have a `key`, `timestamp` and JSON `details`."""

    def __init__(self, spark: SparkSession, index_dir: str):
        self._spark = spark
        self._parts = files.join(index_dir, "parts")
        self._blocks_uri = files.full_uri(spark, files.join(index_dir, "blocks"))

    def write(self, entries_df: DataFrame, entries_per_block: int = 1000) -> None:
        """Sort and write the entries. Fails if the directory already contains an index.

        The sort order includes `details` so that a hot key is spread across files. The file
        manifest is committed last, and only the files it lists are ever read.
        """
        blocks_uri = self._blocks_uri

        def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            block_writer, block_index = None, []
            while block := list(islice(rows, entries_per_block)):
                block_writer = block_writer or BlockWriter(
                    blocks_uri, _COMPRESSION_LEVEL
                )
                lines = "".join(" ".join(entry) + "\n" for entry in block)
                block_index.append(
                    (block[0][0], block[-1][0], *block_writer.append(lines.encode()))
                )
            if block_writer:
                index_writer = BlockWriter(blocks_uri, _COMPRESSION_LEVEL)
                index_writer.append(json.dumps(block_index).encode())
                filenames = block_writer.finish(".cdxj.gz"), index_writer.finish(
                    ".directory.gz"
                )
                yield block_index[0][0], block_index[-1][
                    1
                ], *filenames, index_writer.size

        sort_cols = ("key", "timestamp", "details")
        sorted_df = (
            entries_df.select(*sort_cols)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        map_rows(sorted_df, write_partition, _PARTS_SCHEMA).write.parquet(self._parts)

    def look_up(self, keys_df: DataFrame, *, prefix: bool = False) -> DataFrame:
        """Return the entries matching each distinct non-null `key`, exactly or by prefix.

        Only the file manifest is broadcast, with one key range per task that wrote the index.
        """
        manifest = sorted(
            map(
                tuple,
                self._spark.read.schema(_PARTS_SCHEMA).parquet(self._parts).collect(),
            )
        )
        manifest_bc = self._spark.sparkContext.broadcast(manifest)
        blocks_uri = self._blocks_uri

        def route_keys(rows: Iterator[tuple]) -> Iterator[tuple]:
            for (key,) in rows:
                for part in _find_matching_ranges(manifest_bc.value, key, prefix):
                    yield part, key

        def search_partition(rows: Iterator[tuple]) -> Iterator[list]:
            reader = BlockReader(blocks_uri)

            # Keys arrive sorted, so only the most recent block index and blocks need caching.
            @lru_cache(maxsize=1)
            def read_block_index(filename: str, length: int) -> list:
                return json.loads(reader.read(filename, 0, length))

            @lru_cache(maxsize=2)
            def read_block(filename: str, offset: int, length: int) -> list:
                lines = reader.read(filename, offset, length).decode().split("\n")[:-1]
                return [
                    (entry[0], entry[0], entry)
                    for entry in (x.split(" ", 2) for x in lines)
                ]

            with closing(reader):
                for part, key in rows:
                    _, _, blocks_filename, *index_location = manifest_bc.value[part]
                    block_index = read_block_index(*index_location)
                    for block_num in _find_matching_ranges(block_index, key, prefix):
                        entries = read_block(
                            blocks_filename, *block_index[block_num][2:]
                        )
                        yield from (
                            entries[i][2]
                            for i in _find_matching_ranges(entries, key, prefix)
                        )

        routed_df = map_rows(
            keys_df.select("key").dropna().distinct(),
            route_keys,
            "part int, key string",
        )
        # Distribute files by hash so that the files of a hot key or site are spread across tasks.
        partitioned_df = routed_df.repartitionByRange(
            get_shuffle_partitions(keys_df), F.xxhash64("part"), "key"
        )
        sorted_df = partitioned_df.sortWithinPartitions("part", "key")
        return map_rows(
            sorted_df, search_partition, "key string, timestamp string, details string"
        )


def _find_matching_ranges(ranges: Sequence[Sequence], key: str, prefix: bool) -> range:
    """Binary-search sorted `(first_key, last_key, ...)` ranges for those that may contain the key."""
    start = bisect_left(ranges, key, key=itemgetter(1))
    prefix_len = len(key) if prefix else None
    return range(
        start,
        bisect_right(
            ranges, key, start, key=lambda key_range: key_range[0][:prefix_len]
        ),
    )
