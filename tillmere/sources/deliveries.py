"""Ingest externally delivered order and event files, skipping unrelated files and quarantining malformed data."""

import re
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillmere.functions import records
from tillmere.functions.columns import with_columns_no_pushdown, with_columns
from tillmere.functions.text import unescape_path
from tillmere.schemas import EVENT_FIELDS, ORDER_FIELDS, ORDERS, STRING, schema
from tillmere.session import get_task_slots
from tillmere.sources import csv_files, file_tasks, storage
from tillmere.sources.file_tree import list_files, run_file_task
from tillmere.sources.scratch import materialize, create_scratch_folder

Reader = DataFrameReader | DataStreamReader

# On a mounted disk Hadoop looks for a sidecar checksum file for each file, and fails if the name has a colon.
_WITHOUT_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

_LINEAGE_COLUMNS = (
    "folder_date",
    "source_file",
    "landed_at",
    "year(folder_date) AS year",
    "month(folder_date) AS month",
    "day(folder_date) AS day",
)


class ScreeningResult(NamedTuple):
    """The valid rows, plus the `source_file`, `reason` and `text` of each quarantined record or file."""

    rows: DataFrame
    set_aside: DataFrame


@dataclass(frozen=True)
class DatedFiles:
    """A zone's non-hidden files matching `<dataset>/year=YYYY/month=MM/day=DD/<name>.<extension>`."""

    dataset: str
    extensions: tuple[str, ...]

    def or_gzipped(self) -> "DatedFiles":
        return DatedFiles(
            self.dataset, (*self.extensions, *(f"{ext}.gz" for ext in self.extensions))
        )

    def among(self, files_df: DataFrame) -> DataFrame:
        """Filter to rows whose `source_file` belongs to this dataset, and add `folder_date`."""
        date_expr = records.folder_date("source_file", self.dataset)
        matched_df = files_df.filter(
            rf"source_file RLIKE r'\A{self._pattern}' AND {date_expr} IS NOT NULL"
        )
        return matched_df.selectExpr("*", f"{date_expr} AS folder_date")

    def scan(self, spark: SparkSession, zone: str, reader: Reader) -> DataFrame:
        """Load the matching files with a batch or streaming reader, and add lineage columns.

        The filter uses only file metadata, so Spark prunes other files without opening them.
        """
        folder = f"{zone}/{self.dataset}"
        if storage.exists(spark, zone) and not storage.exists(spark, folder):
            folder = create_scratch_folder(spark, "no-files")
        zone_depth = (
            urlsplit(storage.qualified_uri(spark, zone)).path.rstrip("/").count("/")
        )
        zone_regex = rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{zone_depth}}}/"
        path_expr = "substring_index(_metadata.file_path, '/', -5)"
        date_expr = records.folder_date(path_expr, self.dataset)
        file_glob = f"*.{{{','.join(self.extensions)}}}"
        df = reader.load(
            folder,
            recursiveFileLookup=True,
            pathGlobFilter=file_glob,
            **_WITHOUT_CHECKSUMS,
        )
        matched_df = df.filter(
            f"_metadata.file_path RLIKE r'{zone_regex}{self._pattern}' AND {date_expr} IS NOT NULL"
        )
        return matched_df.selectExpr(
            "*",
            f"{unescape_path(path_expr)} AS source_file",
            f"{date_expr} AS folder_date",
            "_metadata.file_modification_time AS landed_at",
            "_metadata.file_block_start AS block_start",
        )

    def lines(
        self, spark: SparkSession, zone: str, reader: Reader | None = None
    ) -> DataFrame:
        """Return the `text` and lineage columns of each non-blank line."""
        df = self.scan(spark, zone, (reader or spark.read).format("text")).filter(
            "trim(value) <> ''"
        )
        return df.selectExpr("make_valid_utf8(value) AS text", "* EXCEPT (value)")

    def checksums(self, spark: SparkSession, zone: str) -> DataFrame:
        """Return the `source_file` and `sha256` of each matching file, including empty files."""
        files_df = self.among(
            list_files(spark, zone).selectExpr("relative_path AS source_file")
        )
        task_args_df = files_df.select("source_file").repartition(
            get_task_slots(spark), "source_file"
        )
        return run_file_task(
            task_args_df,
            file_tasks.checksum,
            [zone],
            schema(source_file=STRING, sha256=STRING),
        )

    def names(self, spark: SparkSession, zone: str) -> DataFrame:
        """Return the `source_file` of each non-empty matching file."""
        return self.scan(spark, zone, spark.read.format("binaryFile")).select(
            "source_file"
        )

    @property
    def _pattern(self) -> str:
        extensions = "|".join(map(re.escape, self.extensions))
        return rf"{self.dataset}/year=\d\d\d\d/month=\d\d/day=\d\d/[^_./][^/]*\.(?:{extensions})\z"


ORDER_FILES = DatedFiles("orders", ("csv",))
EVENT_FILES = DatedFiles("web_events", ("jsonl",))
# Spark writes JSON Lines files with a `.json` extension.
ANY_EVENT_FILES = DatedFiles("web_events", ("jsonl", "json"))


def screen_order_files(spark: SparkSession, zone: str) -> ScreeningResult:
    """Parse a zone's order files once, quarantining files with an invalid header and all ragged records."""
    files_df = ORDER_FILES.names(spark, zone)
    headers_df = run_file_task(
        files_df, file_tasks.header, [zone], schema(source_file=STRING, text=STRING)
    )
    invalid_df = materialize(
        headers_df.filter(
            f"{records.classify_header('text', ORDER_FIELDS)} NOT IN ('ok', 'empty')"
        )
    )
    df = _parse_order_records(spark, zone, spark.read).join(
        invalid_df.select("source_file"), "source_file", "left_anti"
    )
    return _split_valid_and_quarantined(materialize(df), invalid_df)


def screen_order_stream(
    spark: SparkSession, zone: str, reader: DataStreamReader
) -> ScreeningResult:
    """Streaming version of `screen_order_files`. Files are not known in advance, so headers are looked up per row."""
    header_udf = F.arrow_udf(
        file_tasks.make_header_lookup(storage.qualified_uri(spark, zone)), STRING
    )
    df = _parse_order_records(spark, zone, reader).withColumn(
        "text", header_udf("source_file")
    )
    has_valid_header = f"{records.classify_header('text', ORDER_FIELDS)} = 'ok'"
    invalid_df = (
        df.filter(f"NOT {has_valid_header}")
        .select("source_file", "text")
        .dropDuplicates()
    )
    return _split_valid_and_quarantined(df.filter(has_valid_header), invalid_df)


def _parse_order_records(spark: SparkSession, zone: str, reader: Reader) -> DataFrame:
    """Parse the CSV records, keeping the raw text in `ragged` for those with too few or too many fields."""
    reader = (
        reader.format("csv")
        .schema(schema(ORDERS, ragged=STRING))
        .options(**csv_files.DIALECT)
    )
    return ORDER_FILES.scan(
        spark,
        zone,
        reader.options(columnNameOfCorruptRecord="ragged", columnPruning=False),
    )


def _split_valid_and_quarantined(
    lines: DataFrame, invalid_headers_df: DataFrame
) -> ScreeningResult:
    # Spark disallows a CSV scan that references only the corrupt-record column.
    ragged_df = lines.filter("ragged IS NOT NULL").selectExpr(
        "source_file", "'ragged_record' AS reason", "coalesce(ragged, order_id) AS text"
    )
    return ScreeningResult(
        lines.filter("ragged IS NULL").selectExpr(*ORDER_FIELDS, *_LINEAGE_COLUMNS),
        invalid_headers_df.selectExpr(
            "source_file", "'wrong_header' AS reason", "text"
        ).union(ragged_df),
    )


def screen_event_lines(lines: DataFrame, parse_once: bool = False) -> ScreeningResult:
    """Parse event lines with one schema for all event types, quarantining malformed lines.

    `parse_once` materializes the parsed lines, for callers that read both outputs.
    """
    parsed_df = with_columns_no_pushdown(
        lines, event=records.parse_json_object("text", EVENT_FIELDS)
    )
    if parse_once:
        parsed_df = materialize(
            with_columns(parsed_df, text="if(event IS NULL, text, NULL)")
        )
    return ScreeningResult(
        parsed_df.filter("event IS NOT NULL").selectExpr(
            *(f"event.{name}" for name in EVENT_FIELDS), *_LINEAGE_COLUMNS
        ),
        parsed_df.filter("event IS NULL").selectExpr(
            "source_file", "'malformed_line' AS reason", "text"
        ),
    )


def split_lines(files_df: DataFrame) -> DataFrame:
    """Explode `file_bytes` into the `position` and `text` of each non-blank line."""
    content_expr = "make_valid_utf8(CAST(file_bytes AS STRING))"
    lines = files_df.selectExpr(
        *(name for name in files_df.columns if name != "file_bytes"),
        f"posexplode(split(replace({content_expr}, '\r', '\n'), '\n')) AS (position, text)",
    )
    strip_bom_expr = "if(position = 0 AND startswith(text, '\ufeff'), substring(text, 2), text) AS text"
    return lines.selectExpr(*lines.columns[:-1], strip_bom_expr).filter(
        "trim(text) <> ''"
    )
