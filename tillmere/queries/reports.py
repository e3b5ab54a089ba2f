"""Reports on data quality, sales, products, customers and web analytics."""

from pyspark.sql import DataFrame, SparkSession

from tillmere.analytics import baskets, customers, products, quality, sales, web
from tillmere.operators import dashboard, summary
from tillmere.operators.masters import customer_history
from tillmere.plans import gold
from tillmere.queries.dataset import Dataset
from tillmere.queries.sandbox import write_validated_silver, create_sandbox
from tillmere.schemas import CUSTOMER_FIELDS, EVENT_FIELDS, ORDER_FIELDS, PRODUCT_FIELDS


def raw_column_profile(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Profile each raw column for nulls, padding, distinct values, length and unparseable values."""
    data = Dataset(spark, extract_dir)
    return quality.union_dataset_reports(
        {
            "raw_orders": quality.profile_columns(data.orders, ORDER_FIELDS),
            "raw_customers": quality.profile_columns(data.customers, CUSTOMER_FIELDS),
            "raw_products": quality.profile_columns(data.products, PRODUCT_FIELDS),
            "web_events": quality.profile_columns(data.events, EVENT_FIELDS),
        }
    )


def orphan_keys(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Find customer and product ids referenced by orders or events but missing from the master tables."""
    data = Dataset(spark, extract_dir)
    masters_by_key = {"customer_id": data.customers, "product_id": data.products}
    return quality.union_dataset_reports(
        {
            "raw_orders": quality.find_orphan_keys(data.orders, masters_by_key),
            "web_events": quality.find_orphan_keys(data.events, masters_by_key),
        }
    )


def duplicate_master_keys(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Find duplicate keys in the master tables and count the extra silver rows from each key's join fan-out."""
    data = Dataset(spark, extract_dir)
    return quality.union_dataset_reports(
        {
            "raw_customers": quality.find_duplicate_master_keys(
                data.customers, "customer_id", data.orders
            ),
            "raw_products": quality.find_duplicate_master_keys(
                data.products, "product_id", data.orders
            ),
        }
    )


def daily_quality_scorecard(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report data quality issues by type for each day's raw order lines."""
    return quality.build_daily_scorecard(*Dataset(spark, extract_dir).bronze)


def late_arrival_report(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report the arrival lag of orders and events, to help size the refresh lookback window."""
    data = Dataset(spark, extract_dir)
    return quality.union_dataset_reports(
        {
            "raw_orders": quality.compute_arrival_lags(data.orders, "order_timestamp"),
            "web_events": quality.compute_arrival_lags(data.events, "event_timestamp"),
        }
    )


def zone_reconciliation(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Reconcile line counts and revenue by day and currency across raw, silver and gold."""
    data, lake = create_sandbox(spark, extract_dir)
    write_validated_silver(data, lake)
    gold.build_category_revenue(spark, lake)
    stored_tables = lake.orders_validated.read(spark), lake.daily_category_revenue.read(
        spark
    )
    return quality.reconcile_zones(data.orders, *stored_tables)


def sales_totals_by_currency(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compute the dashboard totals by currency, with both distinct and summed order counts."""
    return dashboard.sales_totals_by_currency(Dataset(spark, extract_dir).silver_sales)


def local_day_sales(
    spark: SparkSession, extract_dir: str, zone: str = "Australia/Sydney"
) -> DataFrame:
    """Compute the daily summary by local date in the time zone `zone`."""
    return summary.local_day_sales(Dataset(spark, extract_dir).silver_sales, zone)


def sales_rollup(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Aggregate sales by month, channel and category, including all subtotals."""
    return sales.build_sales_rollup(Dataset(spark, extract_dir).validated_sales)


def rolling_revenue(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compute daily category revenue with trailing-week, prior-week and month-to-date figures."""
    return sales.compute_rolling_revenue(Dataset(spark, extract_dir).validated_sales)


def revenue_by_region_and_tier(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Aggregate customers, orders and revenue by country, state and loyalty tier."""
    return sales.compute_revenue_by_region_and_tier(
        Dataset(spark, extract_dir).validated
    )


def revenue_by_tier_at_purchase(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compute monthly revenue by the customer's loyalty tier as of the order time."""
    data = Dataset(spark, extract_dir)
    return sales.compute_revenue_by_tier_at_purchase(
        data.accepted, customer_history(data.customers, data.customer_updates)
    )


def payment_mix(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Break down each channel's weekly revenue by payment method."""
    return sales.compute_payment_mix(Dataset(spark, extract_dir).accepted)


def daily_sales_anomalies(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Detect spikes and drops in a channel's daily volume against its historical same-weekday baseline."""
    data = Dataset(spark, extract_dir)
    return sales.detect_daily_sales_anomalies(data.accepted, data.orders)


def top_products_by_category(
    spark: SparkSession, extract_dir: str, places: int = 10
) -> DataFrame:
    """Rank the best-selling products within each category, month and currency."""
    return products.rank_top_products(
        Dataset(spark, extract_dir).validated_sales, places
    )


def orders_at_list_price(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compare the price paid on each order line with the list price as of the order time."""
    data = Dataset(spark, extract_dir)
    return products.join_list_prices_as_of(
        data.accepted, data.products, data.product_updates
    )


def catalogue_sell_through(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Classify every catalogue product by its share of units sold, including unsold products."""
    data = Dataset(spark, extract_dir)
    return products.classify_catalogue_sales(data.accepted, data.products)


def returns_by_product(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report returns (negative order lines) by product: volume, time to return and returns with no matching sale."""
    return products.compute_returns_by_product(Dataset(spark, extract_dir).orders)


def basket_pairs(
    spark: SparkSession, extract_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find pairs of products bought in the same order, with their confidence and lift."""
    return baskets.find_frequent_pairs(
        Dataset(spark, extract_dir).accepted, min_baskets
    )


def frequent_product_sets(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Find frequent itemsets of any size among products bought together."""
    return baskets.find_frequent_itemsets(Dataset(spark, extract_dir).accepted)


def customer_rfm(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_customer_rfm(Dataset(spark, extract_dir).accepted)


def cohort_retention(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by week of first purchase."""
    return customers.compute_cohort_retention(Dataset(spark, extract_dir).accepted)


def purchase_sequence(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Sequence each customer's purchases to distinguish first from repeat purchases."""
    return customers.build_purchase_sequence(Dataset(spark, extract_dir).accepted)


def customer_overview(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Combine master data, purchases and web activity into one row per customer."""
    data = Dataset(spark, extract_dir)
    return customers.build_customer_overview(
        data.customers, data.products, data.accepted, data.clean_events
    )


def customer_identity_clusters(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Cluster customer accounts linked by shared email addresses or web sessions."""
    data = Dataset(spark, extract_dir)
    accounts = data.customers.unionByName(
        data.customer_updates, allowMissingColumns=True
    )
    return customers.resolve_customer_identities(accounts, data.events)


def web_session_summary(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Summarise each web session's timing, customer, traffic source and activity."""
    return web.summarise_sessions(Dataset(spark, extract_dir).clean_events)


def conversion_funnel(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Build the session funnel from product view to cart to order, by traffic source and device."""
    data = Dataset(spark, extract_dir)
    return web.build_conversion_funnel(data.clean_events, data.accepted)


def last_touch_attribution(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Attribute daily revenue to the source of the customer's last web event before each order line."""
    data = Dataset(spark, extract_dir)
    return web.compute_last_touch_attribution(data.accepted, data.clean_events)


def abandoned_carts(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Find add-to-cart events with no matching order within a day."""
    data = Dataset(spark, extract_dir)
    return web.find_abandoned_carts(data.clean_events, data.accepted, data.products)


def search_term_report(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report search terms and how often each leads to an add-to-cart event."""
    return web.report_search_terms(Dataset(spark, extract_dir).clean_events)


def product_engagement(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report page views, add-to-cart events and orders for each product."""
    data = Dataset(spark, extract_dir)
    return web.compute_product_engagement(
        data.clean_events, data.accepted, data.products
    )


def page_importance(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Rank pages by PageRank over the visitor navigation graph."""
    return web.compute_pagerank(Dataset(spark, extract_dir).clean_events)
