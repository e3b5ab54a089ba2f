"""A two-level index mapping URLs to web archive records.

Captures are sorted by a reversed-host (SURT-style) key, so that a site and its subdomains are adjacent, and
written as gzip blocks of lines. A sparse block index stores the first and last key of every block. A lookup
binary-searches the block index, reads and decompresses the block by byte range, then binary-searches its lines.

Each sorted partition is written as one part with its own block index, so no task needs the full index.
"""

import itertools
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmere.llm.kit.files import SharedFolder, create_folder, open_folder
from tillmere.llm.kit.frames import checkpoint_with_metrics
from tillmere.llm.warc import GZIP_WBITS, target_uri
from tillmere.session import get_shuffle_partitions, get_task_slots

DEFAULT_PORTS = {"http": 80, "https": 443}
SUMMARY_FILE = "index.json"
LINES_PER_PART = 2_000_000
# The list of parts is sent to every task, so cap its length and let parts grow larger instead.
MAX_PARTS = 50_000
RESULT_BATCH_ROWS = 10_000


def url_key(url: str | None) -> str:
    """Canonicalize a URL into an index key. Text that is not a valid URL is used as its own key.

    For example, `https://www.Example.com/a?y=1&x=2#top` becomes `com,example)/a?x=2&y=1`.
    """
    uri = target_uri(url)
    try:
        parts = urlsplit(uri)
        port = (
            ""
            if parts.port in (None, DEFAULT_PORTS.get(parts.scheme))
            else f":{parts.port}"
        )
    except ValueError:
        return uri
    if not parts.hostname:
        return uri
    host = ",".join(reversed(parts.hostname.removeprefix("www.").split(".")))
    query = "?" + "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return f"{host}{port}){parts.path or '/'}{query}"


def _url_key_column() -> Column:
    return F.arrow_udf(_compute_url_keys, "string")(F.make_valid_utf8("url")).alias(
        "key"
    )


def _compute_url_keys(urls: pa.Array) -> pa.Array:
    return pa.array(map(url_key, urls.to_pylist()), pa.string())


def _find_candidate_ranges(ranges: list[list], key: str) -> range:
    """Return the indices of the sorted `[first_key, last_key, ...]` ranges that may contain `key`."""
    return range(
        bisect_left(ranges, key, key=itemgetter(1)),
        bisect_right(ranges, key, key=itemgetter(0)),
    )


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _rows_to_batches(
    rows: Iterable[tuple], names: list[str]
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(zip(*chunk)), names=names)
        for chunk in itertools.batched(rows, RESULT_BATCH_ROWS)
    )


def _write_part(
    folder: SharedFolder, lines: Iterator[tuple[str, str]], block_lines: int
) -> Iterator[tuple]:
    part_name = f"index-{uuid.uuid4()}"
    block_index = []

    def compress_blocks(first_line: tuple[str, str]) -> Iterator[bytes]:
        offset = 0
        for block in itertools.batched(
            itertools.chain([first_line], lines), block_lines
        ):
            compressed = zlib.compress(
                "".join(f"{key} {capture}\n" for key, capture in block).encode(),
                3,
                GZIP_WBITS,
            )
            block_index.append((block[0][0], block[-1][0], offset, len(compressed)))
            offset += len(compressed)
            yield compressed

    if first_line := next(lines, None):
        folder.write(f"{part_name}.gz", compress_blocks(first_line))
        folder.write(f"{part_name}.json", [json.dumps(block_index).encode()])
        yield block_index[0][0], block_index[-1][1], part_name


def _search_part(
    folder: SharedFolder, part_name: str, keys: Iterable[str]
) -> Iterator[tuple[str]]:
    with folder.open(f"{part_name}.json") as index_file, folder.open(
        f"{part_name}.gz"
    ) as data_file:
        block_index = json.load(index_file)

        @lru_cache(2)
        def read_block(block_id: int) -> list[list[str]]:
            *_, offset, length = block_index[block_id]
            text = zlib.decompress(
                data_file.read_at(length, offset), GZIP_WBITS
            ).decode()
            return [line.split(" ", 1) for line in text.split("\n")[:-1]]

        for key in keys:
            for lines in map(read_block, _find_candidate_ranges(block_index, key)):
                start, end = (
                    bisect_fn(lines, key, key=itemgetter(0))
                    for bisect_fn in (bisect_left, bisect_right)
                )
                yield from ((capture,) for _, capture in lines[start:end])


@dataclass(frozen=True)
class CaptureIndex:
    """A URL index of captures. `parts` lists (first key, last key, name) per part; `schema` is the capture schema."""

    folder: SharedFolder
    parts: list[list[str]]
    schema: str

    @classmethod
    def build(
        cls, captures_df: DataFrame, path: str, block_lines: int = 1_000
    ) -> "CaptureIndex":
        """Index captures by `url` in a folder shared by all executors. One URL may span multiple parts."""
        spark = captures_df.sparkSession
        folder = create_folder(captures_df.sparkSession, path)
        lines_df = captures_df.select(
            _url_key_column(), F.to_json(F.struct("*")).alias("capture")
        )
        lines_df, metrics = checkpoint_with_metrics(lines_df, lines="count(*)")
        num_parts = min(
            max(metrics["lines"] // LINES_PER_PART, get_task_slots(spark)), MAX_PARTS
        )
        parts_df = (
            lines_df.repartitionByRange(num_parts, "key", "capture")
            .sortWithinPartitions("key", "capture")
            .mapInArrow(
                lambda batches: _rows_to_batches(
                    _write_part(folder, _batches_to_rows(batches), block_lines),
                    ["first", "last", "name"],
                ),
                "first string, last string, name string",
            )
        )
        summary = {
            "parts": sorted(map(list, parts_df.collect())),
            "schema": captures_df.schema.simpleString(),
        }
        folder.write(SUMMARY_FILE, [json.dumps(summary).encode()])
        return cls(folder, **summary)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CaptureIndex":
        folder = open_folder(spark, path)
        with folder.open(SUMMARY_FILE) as summary_file:
            return cls(folder, **json.load(summary_file))

    def look_up(self, urls: DataFrame) -> DataFrame:
        """Return each capture whose key matches any `url`, exactly once. A null `url` matches captures with no URL."""
        folder, parts = self.folder, self.parts

        def route_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lookups = (
                (parts[part_id][2], key)
                for (key,) in _batches_to_rows(batches)
                for part_id in _find_candidate_ranges(parts, key)
            )
            return _rows_to_batches(lookups, ["part", "key"])

        def search_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part_name, lookups in itertools.groupby(
                _batches_to_rows(batches), itemgetter(0)
            ):
                yield from _rows_to_batches(
                    _search_part(folder, part_name, (key for _, key in lookups)),
                    ["capture"],
                )

        lookups_df = (
            urls.select(_url_key_column())
            .distinct()
            .mapInArrow(route_keys, "part string, key string")
        )
        lookups_df = lookups_df.repartition(
            get_shuffle_partitions(urls.sparkSession), "part"
        ).sortWithinPartitions("part", "key")
        matches_df = lookups_df.mapInArrow(search_parts, "capture string")
        return matches_df.select(
            F.from_json("capture", self.schema).alias("capture")
        ).select("capture.*")
