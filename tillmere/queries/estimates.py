"""Queries based on sketches and ML models. Results are approximate, so they are tested against error bounds."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillmere.analytics import sketches
from tillmere.analytics.quality import union_dataset_reports
from tillmere.models import categories, demand, propensity, recommendations, segments
from tillmere.queries.dataset import Dataset
from tillmere.queries.sandbox import create_sandbox

CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)


def approx_distinct_rollup(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Write daily sketches and merge them to estimate monthly distinct order and customer counts."""
    dataset, lake = create_sandbox(spark, extract_dir)
    lake.daily_sketches.replace(sketches.daily_sketches(dataset.accepted))
    return sketches.roll_up_distinct_counts(lake.daily_sketches.read(spark))


def approx_order_value_quantiles(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per channel and currency."""
    return sketches.estimate_order_value_quantiles(Dataset(spark, extract_dir).accepted)


def approx_hot_keys(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Find customer, product and session keys that account for at least 1% of rows."""
    dataset = Dataset(spark, extract_dir)
    return union_dataset_reports(
        {
            "raw_orders": sketches.find_hot_keys(
                dataset.orders, ["customer_id", "product_id"]
            ),
            "web_events": sketches.find_hot_keys(
                dataset.events, ["customer_id", "session_id"]
            ),
        }
    )


def customer_segments(
    spark: SparkSession, extract_dir: str, today: date = date(2025, 5, 1)
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(Dataset(spark, extract_dir).accepted, today)


def repeat_purchase_model(
    spark: SparkSession, extract_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the 30 days from `cutoff`."""
    return propensity.predict_repeat_purchase(
        Dataset(spark, extract_dir).accepted, cutoff
    )


def predicted_customer_value(
    spark: SparkSession, extract_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each customer's predicted and actual spend for the 30 days from `cutoff`."""
    return propensity.predict_customer_value(
        Dataset(spark, extract_dir).accepted, cutoff
    )


def product_recommendations(
    spark: SparkSession, extract_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten active products per customer, excluding those they had purchased by `cutoff`."""
    dataset = Dataset(spark, extract_dir)
    return recommendations.recommend_products(
        dataset.accepted, dataset.products, cutoff
    )


def category_demand_forecast(
    spark: SparkSession, extract_dir: str, first_day: date = date(2025, 4, 17)
) -> DataFrame:
    """Return forecast and actual daily units sold per category for the two weeks from `first_day`."""
    return demand.forecast_demand(
        Dataset(spark, extract_dir).validated_sales, first_day
    )


def product_category_model(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Predict each product's category using a model trained on the names of other products."""
    return categories.predict_categories(Dataset(spark, extract_dir).products)
