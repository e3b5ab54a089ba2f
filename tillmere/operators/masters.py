"""Deduplication and change history for the customer and product master tables."""

from pyspark.sql import DataFrame

from tillmere.functions.columns import to_aliased_columns
from tillmere.operators.keyed import deduplicate_by_key
from tillmere.operators.ordered import first_after, last_before, scan, total_before
from tillmere.session import scoped_settings
from tillmere.sources.scratch import materialize
from tillmere.sources.sizing import input_split_settings

# The latest change takes precedence; ties go to the update that arrived last.
UPDATE_ORDER = ("changed_at", "update_id")
TRACKED_FIELDS = ("country", "state", "loyalty_tier")


def deduplicate_master(master_df: DataFrame, key: str) -> DataFrame:
    """Keep the greatest row per non-null key, comparing string values column by column."""
    return deduplicate_by_key(master_df.filter(f"{key} IS NOT NULL"), [key])


def count_duplicate_keys(master_df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated key in a master table with its row count as `copies`."""
    return (
        master_df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(*to_aliased_columns(copies="count(*)"))
        .filter("copies > 1")
    )


def build_duplicate_key_placeholders(master_df: DataFrame, key: str) -> DataFrame:
    """Build a substitute master for joins that need no attributes: one null-filled row per row of a duplicated key.

    It produces the same join fan-out as the full table. Because it is materialized, Spark knows it is
    small and can broadcast it, whereas the full table would force a shuffle of all order lines.
    """
    duplicate_keys_df = count_duplicate_keys(master_df, key).selectExpr(
        f"explode(array_repeat({key}, int(copies))) AS {key}"
    )
    with scoped_settings(master_df.sparkSession, input_split_settings(master_df)):
        materialized_df = materialize(duplicate_keys_df)
    return materialized_df.selectExpr(
        *(
            name if name == key else f"CAST(NULL AS STRING) AS {name}"
            for name in master_df.columns
        )
    )


def get_latest_versions(versions_df: DataFrame, key: str) -> DataFrame:
    """Return the latest row per non-null key. Initial load rows have no `changed_at`, so any update supersedes them."""
    return deduplicate_by_key(
        versions_df.filter(f"{key} IS NOT NULL"), [key], UPDATE_ORDER
    )


def customer_history(customers_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's country, state and loyalty tier, with non-overlapping periods.

    The master row's period has no lower bound. A delete closes the current period without opening a new
    one, and an update that changes none of the tracked fields creates no new version.
    """
    profile_expr = f"struct({', '.join(TRACKED_FIELDS)})"
    initial_load_df = deduplicate_master(customers_df, "customer_id").selectExpr(
        "customer_id", f"{profile_expr} AS profile"
    )
    profile_updates_df = updates_df.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id",
        "changed_at",
        "update_id",
        f"CASE WHEN NOT removed THEN {profile_expr} END AS profile",
    )
    deduplicated_df = deduplicate_by_key(
        profile_updates_df, ["customer_id", "changed_at"], ["update_id"]
    ).drop("update_id")
    timeline_df = deduplicated_df.unionByName(initial_load_df, allowMissingColumns=True)

    lagged_df = scan(
        timeline_df,
        ["customer_id"],
        ["changed_at"],
        previous=last_before("struct(profile)"),
    )
    changes_df = lagged_df.filter("NOT profile <=> previous.profile").drop("previous")
    periods_df = scan(
        changes_df,
        ["customer_id"],
        ["changed_at"],
        earlier_versions=total_before("if(profile IS NULL, 0, 1)"),
        valid_to=first_after("changed_at"),
    )
    return periods_df.filter("profile IS NOT NULL").select(
        "customer_id",
        *to_aliased_columns(version_number="CAST(earlier_versions + 1 AS INT)"),
        "profile.*",
        *to_aliased_columns(
            valid_from="changed_at", valid_to="valid_to", is_current="valid_to IS NULL"
        ),
    )
