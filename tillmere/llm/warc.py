"""Read and write web pages as WARC 1.1 archives (ISO 28500).

Each record is a separate gzip member, which allows random access by byte range. Duplicate payloads are
stored once in a response record, and the other pages get revisit records that refer to it.
Writing returns a table of *captures* with the location of each record; `capture_index` looks them up by URL.
"""

import hashlib
import itertools
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillmere.functions.columns import to_aliased_columns
from tillmere.llm.kit.files import SharedFolder, create_folder, open_folder
from tillmere.llm.kit.frames import store
from tillmere.operators.keyed import aggregate_by_key
from tillmere.session import get_shuffle_partitions

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
BLANK_LINE = b"\r\n\r\n"
URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
NO_URL = "about:blank"

GZIP_WBITS = 31
BATCH_BYTES = 4 << 20

_WRITE_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_READ_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


class CorruptRecord(ValueError):
    pass


def target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a WARC header."""
    return quote(url, URI_SAFE_CHARS) if url else NO_URL


def _record_id(page: dict, digest: str, date: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page['url']} {page['page_id']} {date} {digest}')}>"


def format_record(headers: dict, block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + BLANK_LINE
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC headers and payload, stripping the HTTP header."""
    header_bytes, _, body = record.partition(BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if not version.startswith("WARC/") or len(body) != int(
        headers["Content-Length"]
    ) + len(BLANK_LINE):
        raise CorruptRecord(f"not one whole record: {header_bytes[:200]!r}")
    return headers, body[: -len(BLANK_LINE)].partition(BLANK_LINE)[2]


def _build_page_record(page: dict, date: str) -> tuple[dict, bytes]:
    original = page["original"]
    block = HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return headers, block + page["payload"]
    return (
        headers
        | {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"], date),
            "WARC-Refers-To-Target-URI": target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        },
        block,
    )


def _write_archive(
    folder: SharedFolder, pages: Iterator[dict], date: str, max_bytes: int
) -> pa.RecordBatch:
    """Write pages to one archive until it reaches `max_bytes`. A unique file name keeps task attempts isolated."""
    archive_id, captures = uuid.uuid4(), []
    filename = f"pages-{archive_id}.warc.gz"

    def iter_gzip_members() -> Iterator[bytes]:
        info_headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<urn:uuid:{archive_id}>",
            "WARC-Date": date,
        }
        info_headers |= {
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        yield (
            member := zlib.compress(
                format_record(info_headers, b"software: tillmere\r\n"), wbits=GZIP_WBITS
            )
        )
        offset = len(member)
        for page in pages:
            headers, block = _build_page_record(page, date)
            yield (
                member := zlib.compress(format_record(headers, block), 3, GZIP_WBITS)
            )
            metadata = (
                page["page_id"],
                headers["WARC-Target-URI"],
                headers["WARC-Type"],
                page["digest"],
            )
            captures.append((*metadata, filename, offset, len(member)))
            offset += len(member)
            if offset >= max_bytes:
                return

    folder.write(filename, iter_gzip_members())
    return pa.record_batch(list(zip(*captures)), schema=_WRITE_RESULT_SCHEMA)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 128 << 20,
) -> DataFrame:
    """Write one WARC record per row (`page_id`, `url`, `html`) to a folder shared by all executors.

    Payloads of at least `min_revisit_bytes` are deduplicated, and the smallest `page_id` gets the response record.
    Return the captures: `page_id`, `url`, `record_type`, the payload `digest`, the record's location (`file`,
    `offset`, `length`), and the location of the record containing the payload (same names, prefixed `payload_`).
    Treat this result as the archive manifest, because a lost executor may leave orphan files.

    Null html is treated as empty, and a null or empty url becomes `about:blank`. Null ids sort last, and rows tied
    for the smallest id all get responses. Other columns are ignored. Empty input produces no files and no rows.
    """
    folder = create_folder(pages.sparkSession, path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr(
        "CAST(page_id AS LONG) AS page_id", "make_valid_utf8(url) AS url", "html"
    ).selectExpr(
        "page_id",
        "url",
        "CAST(coalesce(html, '') AS BINARY) AS payload",
        "sha2(coalesce(html, ''), 256) AS digest",
    )
    originals = pages.where(f"length(payload) >= {min_revisit_bytes}").groupBy("digest")
    originals = originals.agg(
        *to_aliased_columns(
            first="min(struct(page_id IS NULL AS last, page_id, url))",
            copies="count(*)",
        )
    )
    records = pages.join(
        store(originals.where("copies > 1").drop("copies")), "digest", "left"
    )
    records = records.selectExpr(
        *pages.columns, "if(page_id <=> first.page_id, NULL, first) AS original"
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for first_row in rows:
            yield _write_archive(
                folder, itertools.chain([first_row], rows), date, archive_bytes
            )

    captures = store(
        records.mapInArrow(write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA))
    )
    location_cols = ("file", "offset", "length")
    responses, revisits = (
        captures.where(f"record_type = '{record_type}'")
        for record_type in ("response", "revisit")
    )
    payload_locations = aggregate_by_key(
        responses, ["digest"], holder=f"min(struct({', '.join(location_cols)}))"
    )
    responses = responses.selectExpr(
        "*", *(f"{name} AS payload_{name}" for name in location_cols)
    )
    revisits = revisits.join(payload_locations, "digest").selectExpr(
        *captures.columns, *(f"holder.{name}" for name in location_cols)
    )
    return responses.union(revisits)


def read_records(captures: DataFrame, path: str) -> DataFrame:
    """Read each capture by byte range into `page_id`, `url`, `captured_at`, `record_type`, `refers_to`, `payload`.

    A revisit record resolves to the payload of its response record, whose page id is given in `refers_to`.
    A digest mismatch fails the job.
    """
    folder = open_folder(captures.sparkSession, path)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_cached = lru_cache(16)(folder.open)

        def read_record(
            file: str, offset: int, length: int
        ) -> tuple[dict[str, str], bytes]:
            return parse_record(
                zlib.decompress(open_cached(file).read_at(length, offset), GZIP_WBITS)
            )

        rows, buffered_bytes = [], 0
        for batch in batches:
            for location in zip(*batch.to_pydict().values()):
                record = read_record(*location[:3])
                rows.append(
                    _build_page_row(
                        record[0],
                        *(
                            record
                            if location[:3] == location[3:]
                            else read_record(*location[3:])
                        ),
                    )
                )
                buffered_bytes += location[2] + len(rows[-1][-1])
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=_READ_RESULT_SCHEMA)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_READ_RESULT_SCHEMA)

    locations = captures.select(
        "file", "offset", "length", "payload_file", "payload_offset", "payload_length"
    )
    split_start = locations["offset"] - locations["offset"] % BATCH_BYTES
    partitioned_df = locations.repartition(
        get_shuffle_partitions(captures.sparkSession), "file", split_start
    )
    return partitioned_df.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, from_arrow_schema(_READ_RESULT_SCHEMA)
    )


def _build_page_row(
    headers: dict[str, str], response_headers: dict[str, str], payload: bytes
) -> tuple:
    if (
        headers["WARC-Payload-Digest"]
        != f"sha256:{hashlib.sha256(payload).hexdigest()}"
    ):
        raise CorruptRecord(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, response_page_id = (
        int(h["Page-ID"]) if "Page-ID" in h else None
        for h in (headers, response_headers)
    )
    refers_to = response_page_id if headers["WARC-Type"] == "revisit" else None
    return (
        page_id,
        headers["WARC-Target-URI"],
        headers["WARC-Date"],
        headers["WARC-Type"],
        refers_to,
        payload,
    )
