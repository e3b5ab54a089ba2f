"""Streaming file sources and helpers for starting queries over them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tillmere.functions.text import empty_as_null
from tillmere.lake import Lake
from tillmere.schemas import EVENT_FIELDS, ORDERS
from tillmere.session import scoped_settings
from tillmere.sources import csv_files, storage
from tillmere.sources.deliveries import (
    ANY_EVENT_FILES,
    EVENT_FILES,
    DatedFiles,
    ScreeningResult,
    screen_event_lines,
    screen_order_stream,
)
from tillmere.sources.journal import Journal
from tillmere.sources.scratch import scratch_scope
from tillmere.sources.tables import (
    PARALLEL_WRITE_SETTINGS,
    TABLE_CODEC,
    TABLE_FILE_SETTINGS,
    Table,
    gathered_by,
    listing_settings,
)

StreamStarter = Callable[..., StreamingQuery]

POLL_INTERVAL = "30 seconds"

_FILE_SOURCE = {
    # Process a backlog in bounded micro-batches, each committed separately.
    "maxBytesPerTrigger": 256 << 30,
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    "maxFileAge": "36500d",
}


def file_stream_reader(spark: SparkSession, folder: str) -> DataStreamReader:
    """Return a file stream reader, creating the source folder in case no files have landed yet."""
    storage.make_folder(spark, folder)
    return spark.readStream.options(**_FILE_SOURCE)


def screened_order_stream(spark: SparkSession, lake: Lake) -> ScreeningResult:
    return screen_order_stream(
        spark,
        lake.bronze_files,
        file_stream_reader(spark, f"{lake.bronze_files}/orders"),
    )


def order_stream(spark: SparkSession, lake: Lake) -> DataFrame:
    """Stream the bronze order files, with all fields as strings.

    Unless the lake screens its files, an invalid header fails the stream until that file is fixed.
    """
    if lake.bronze_format != "csv":
        return screened_order_stream(spark, lake).rows.selectExpr(*ORDERS.names)
    folder = f"{lake.bronze_files}/orders"
    reader = (
        file_stream_reader(spark, folder)
        .schema(ORDERS)
        .options(**csv_files.read_options(lake.gzip_files))
    )
    return reader.csv(folder, multiLine=lake.multiline_csv, recursiveFileLookup=True)


def event_line_stream(
    spark: SparkSession, lake: Lake, files: DatedFiles = EVENT_FILES
) -> DataFrame:
    reader = file_stream_reader(spark, f"{lake.bronze_files}/{files.dataset}")
    return (files.or_gzipped() if lake.gzip_files else files).lines(
        spark, lake.bronze_files, reader
    )


def event_stream(
    spark: SparkSession, lake: Lake, event_type: str | None = None
) -> DataFrame:
    """Stream the well-formed events delivered or written to bronze, converting empty strings to null.

    When filtering by `event_type`, only lines that contain it, or an escape that might encode it, are parsed.
    """
    lines = event_line_stream(spark, lake, ANY_EVENT_FILES)
    if event_type:
        lines = lines.filter(
            F.col("text").contains(event_type) | F.col("text").contains("\\")
        )
    events = screen_event_lines(lines).rows
    if event_type:
        events = events.filter(F.col("event_type") == event_type)
    return events.selectExpr(
        *(f"{empty_as_null(name)} AS {name}" for name in EVENT_FIELDS)
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    writer_with_trigger = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query captures the session's settings when it starts.
    with scoped_settings(spark, {**TABLE_FILE_SETTINGS, **PARALLEL_WRITE_SETTINGS}):
        return writer_with_trigger.start(checkpointLocation=checkpoint)


def start_append_query(
    table: Table,
    stream: DataFrame,
    checkpoint: str,
    every: str | None,
    gather: bool = True,
) -> StreamingQuery:
    """Start a query that appends each row to a table exactly once, using Spark's built-in file sink."""
    output_df = gathered_by(stream, table.partition_by if gather else ())
    writer = output_df.writeStream.format("parquet").options(
        path=table.path, compression=TABLE_CODEC
    )
    return _start_query(
        stream.sparkSession, writer.partitionBy(*table.partition_by), checkpoint, every
    )


def start_foreach_batch_query(
    lake: Lake,
    name: str,
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    every: str | None,
    *own: Journal,
) -> StreamingQuery:
    """Start a query that calls `batch_fn` on each micro-batch and periodically compacts the journals in `own`.

    After a restart Spark may replay the last micro-batch with the same batch ID, so `batch_fn` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            if batch_id and batch_id % lake.compact_every == 0:
                for journal in own:
                    journal.compact(batch_df.sparkSession, before=batch_id)
            batch_fn(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch)
    return _start_query(
        stream.sparkSession, writer, lake.stream_checkpoint(name), every
    )


def run_available_now(
    spark: SparkSession, lake: Lake, *followers: StreamStarter
) -> None:
    """Run streams sequentially, each until it has processed all available files."""
    # The file sink reads the session's current settings on each write.
    with scoped_settings(spark, {**listing_settings(spark), **PARALLEL_WRITE_SETTINGS}):
        for start_stream in followers:
            start_stream(spark, lake).awaitTermination()
