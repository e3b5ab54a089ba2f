"""Data quality checks on source files before ingestion."""

from pyspark.sql import DataFrame

from tillmere.functions.columns import to_aliased_columns
from tillmere.functions.records import (
    csv_field_count,
    classify_header,
    extract_json_key_types,
    parse_json_object,
)
from tillmere.operators.keyed import aggregate_by_key
from tillmere.schemas import EVENT_FIELDS, ORDER_FIELDS
from tillmere.sources.scratch import materialize


def audit_order_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report each order file's header status, short and long record counts, and the file it duplicates, if any.

    `files` has `source_file` and `sha256`; `lines` has `source_file`, `position` and `text`.
    """
    field_counts = lines.groupBy(
        "source_file", *to_aliased_columns(width=csv_field_count("text"))
    ).agg(*to_aliased_columns(lines="count(*)", opening="min(struct(position, text))"))
    # Each file now has one row per distinct field count, which keeps the collected list small.
    file_stats = field_counts.groupBy("source_file").agg(
        *to_aliased_columns(
            header="min(struct(opening.position, opening.text, width))",
            records="sum(lines) - 1",
            widths="collect_list(struct(width, lines))",
        )
    )

    def build_record_count_expr(comparison_op: str) -> str:
        merge_expr = f"(total, kind) -> total + if(kind.width {comparison_op} header.width, kind.lines, 0)"
        return f"coalesce(aggregate(widths, 0L, {merge_expr}), 0)"

    files = materialize(files)
    canonical_files = aggregate_by_key(files, ["sha256"], original="min(source_file)")
    return (
        files.join(canonical_files, "sha256")
        .join(file_stats, "source_file", "left")
        .selectExpr(
            "source_file AS file_path",
            f"{classify_header('header.text', ORDER_FIELDS)} AS header_status",
            "coalesce(records, 0) AS record_count",
            f"{build_record_count_expr('<')} AS short_records",
            f"{build_record_count_expr('>')} AS long_records",
            "nullif(original, source_file) AS duplicate_of",
        )
    )


def event_schema_drift(lines: DataFrame) -> DataFrame:
    """Report line count, file count and partition date range per top-level key and JSON type in well-formed events."""
    key_types = lines.filter(f"{parse_json_object('text', ())} IS NOT NULL").selectExpr(
        "source_file", "folder_date", f"inline({extract_json_key_types('text')})"
    )
    counts_by_file = key_types.groupBy(
        "key_name", "json_type", "source_file", "folder_date"
    ).agg(*to_aliased_columns(lines="count(*)"))
    return counts_by_file.groupBy("key_name", "json_type").agg(
        *to_aliased_columns(
            line_count="sum(lines)",
            file_count="count(*)",
            first_folder_date="min(folder_date)",
            last_folder_date="max(folder_date)",
            declared=f"key_name IN {EVENT_FIELDS}",
        )
    )
