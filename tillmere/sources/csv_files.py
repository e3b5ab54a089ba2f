"""Read and write CSV files with headers, either unpartitioned or partitioned by `year=/month=/day=`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmere.schemas import INT, schema
from tillmere.sources.landing import append_dated

# Quotes are escaped by doubling and a backslash is a literal character, as in RFC 4180.
DIALECT = {"header": True, "escape": '"'}

# Fields are mapped by position, so a header that differs from the schema must fail the read to avoid bad data.
# The glob filter excludes backups and other unrelated files from both batch and streaming reads.
READ_OPTIONS = {**DIALECT, "enforceSchema": False, "pathGlobFilter": "*.csv"}

# Multiline CSV is not splittable, so keep each output file small enough for a single task.
ROWS_PER_FILE = 1_000_000
WRITE_OPTIONS = {
    **DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": ROWS_PER_FILE,
}


def read_options(gzip: bool) -> dict[str, object]:
    """Return the CSV reader options, also matching `.csv.gz` files if `gzip` is set."""
    return (
        {**READ_OPTIONS, "pathGlobFilter": "*.{csv,csv.gz}"} if gzip else READ_OPTIONS
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: StructType,
    multiline: bool = True,
    gzip: bool = False,
) -> DataFrame:
    """Read a folder's `.csv` files as strings, with null for empty fields. A header mismatch fails the read.

    Disable `multiline` for very large files without line breaks in their fields, so that Spark can
    split each file across tasks.
    """
    return (
        spark.read.schema(columns)
        .options(**read_options(gzip))
        .csv(path, multiLine=multiline)
    )


def read_dated_csv(
    spark: SparkSession,
    path: str,
    columns: StructType,
    start: date | None = None,
    end: date | None = None,
    multiline: bool = True,
    gzip: bool = False,
) -> DataFrame:
    """Read the date partitions from `start` to `end` inclusive, with their partition columns.

    Partition pruning ensures that no file outside the range is opened.
    """
    df = read_csv(
        spark, path, schema(columns, year=INT, month=INT, day=INT), multiline, gzip
    )
    for bound, comparison in ((start, ">="), (end, "<=")):
        if bound:
            df = df.filter(
                f"year * 10000 + month * 100 + day {comparison} {bound:%Y%m%d}"
            )
    return df


def replace_csv(rows: DataFrame, path: str) -> None:
    rows.write.options(**WRITE_OPTIONS).csv(path, mode="overwrite")


def append_dated_csv(
    rows: DataFrame, path: str, columns: StructType, day: str, **options: object
) -> None:
    append_dated(rows, path, columns, day, format="csv", **WRITE_OPTIONS, **options)
