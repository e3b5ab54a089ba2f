"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tillmere.operators.keyed import flag_unmatched_keys, filter_possible_matches
from tillmere.operators.summary import daily_sales_summary
from tillmere.plans import silver
from tillmere.queries import reports, steps
from tillmere.queries.dataset import Dataset
from tillmere.session import scoped_settings


@pytest.fixture
def plan(spark, capsys):
    def explain(df) -> str:
        with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def sample(data_dir) -> str:
    return str(data_dir / "sf0.001")


def test_gold_summary_prunes_columns_and_partitions(spark, lake, sample, plan):
    silver.build_silver(lake, Dataset(spark, sample).bronze)
    table = lake.orders_enriched
    plan_text = plan(
        daily_sales_summary(table.read(spark).where(table.within(["2025-03-01"])))
    )
    assert re.search(r"ReadSchema: struct<(.*)>", plan_text).group(1).count(":") == 7
    assert re.search(r"PartitionFilters: \[[^]]*2025-03-01", plan_text)
    assert plan_text.count("Exchange") == 2


@pytest.mark.parametrize(
    "query",
    [
        steps.daily_sales_summary,
        reports.sales_rollup,
        reports.abandoned_carts,
        reports.daily_sales_anomalies,
        reports.last_touch_attribution,
        reports.basket_pairs,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, sample, plan, query):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", plan(query(spark, sample))
    )


def test_filter_on_parsed_columns_does_not_repeat_parsing(spark, sample, plan):
    plan_text = plan(reports.cohort_retention(spark, sample))
    assert (
        plan_text.count("as decimal(10,2))")
        == plan_text.count("regexp_replace(order_timestamp")
        == 1
    )


def test_top_products_applies_group_limit_before_shuffle(spark, sample, plan):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        plan(reports.top_products_by_category(spark, sample)),
    )


def test_price_history_is_broadcast_only_below_threshold(spark, sample, plan):
    assert "Window" not in plan(reports.orders_at_list_price(spark, sample))
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in plan(reports.orders_at_list_price(spark, sample))


def test_sales_reports_do_not_join_large_customer_master(spark, sample, plan):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        assert "raw_customers" not in plan(steps.daily_sales_summary(spark, sample))


def test_aqe_splits_skewed_partition_in_join_with_aggregated_side(spark, plan):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS customer_id"
    )
    with scoped_settings(spark, skew_join_settings):
        flagged_df = flag_unmatched_keys(
            skewed_df, spark.range(1000).toDF("customer_id"), "customer_id", "unknown"
        )
        flagged_df.collect()
        assert "skew=true" in plan(flagged_df)


def test_prefilter_by_batch_keys_does_not_shuffle_stored_rows(spark, plan):
    filtered_df = filter_possible_matches(
        spark.range(1_000_000), spark.range(0, 1_000_000, 1_000), ["id"]
    )
    assert (
        "BroadcastHashJoin" in plan(filtered_df)
        and plan(filtered_df).count("Exchange hashpartitioning") == 1
    )
    candidate_ids = {row.id for row in filtered_df.collect()}
    assert (
        candidate_ids >= set(range(0, 1_000_000, 1_000)) and len(candidate_ids) < 1_050
    )
