"""Deduplication across micro-batches using a ledger of previously seen rows."""

from pyspark.sql import DataFrame

from tillmere.functions.columns import to_aliased_columns
from tillmere.operators.keyed import null_safe_join, filter_possible_matches
from tillmere.sources.journal import Journal
from tillmere.sources.scratch import materialize_measured


def record_first_seen(
    ledger: Journal, rows: DataFrame, batch: int, rising: str, prepared: bool = False
) -> DataFrame:
    """Append the distinct rows not seen in any earlier batch to the ledger, and return them.

    Only the ledger partitions present in `rows` are read. Parquet skips most of their data using min/max statistics
    on the `rising` column, which should tend to increase over time; other non-matches are filtered during the scan.
    Set `prepared` if `rows` is already deduplicated and materialized, to avoid another shuffle and write.
    """
    columns = ledger.base.schema.names
    stat_exprs = {
        "partitions": f"collect_set({ledger.base.partition_name})",
        "least": f"min({rising})",
        "greatest": f"max({rising})",
    }
    if prepared:
        incoming = rows.select(*columns)
        stats = rows.agg(*to_aliased_columns(**stat_exprs)).first()
    else:
        incoming, stats = materialize_measured(
            rows.select(*columns).distinct(), **stat_exprs
        )
    existing = ledger.entries(rows.sparkSession, stats["partitions"], before=batch)
    existing = existing.filter(
        existing[rising].between(stats["least"], stats["greatest"])
        | existing[rising].isNull()
    )
    return ledger.append(
        null_safe_join(
            incoming,
            filter_possible_matches(existing, incoming, columns),
            columns,
            "left_anti",
        ),
        batch,
    )
