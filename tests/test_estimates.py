"""Compare sketch estimates with exact results, and models with simple baselines on a time-based holdout."""

from collections import Counter
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests.rows import collect_multiset, create_df, order
from tillmere import schemas
from tillmere.models import categories, demand, propensity, recommendations, segments
from tillmere.operators.enrichment import cast_products
from tillmere.operators.masters import deduplicate_master
from tillmere.operators.validation import get_accepted_lines, filter_timestamped_lines
from tillmere.queries import estimates
from tillmere.queries.dataset import Dataset
from tillmere.queries.estimates import CUTOFF


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def sample(spark, data_dir) -> Dataset:
    return Dataset(spark, str(data_dir / "sf0.01"))


@pytest.fixture(params=["sample", "rough"])
def data(request, spark, sample, rough_dir) -> Dataset:
    return sample if request.param == "sample" else Dataset(spark, rough_dir)


def test_distinct_counts_are_within_five_percent(spark, data):
    lines = table(
        filter_timestamped_lines(data.accepted).selectExpr(
            "*", "left(CAST(order_date AS STRING), 7) AS period"
        )
    )
    groups = (
        pd.concat([lines, lines.assign(period="all")])
        .fillna({"channel": ""})
        .groupby(["period", "channel"])
    )
    result = table(estimates.approx_distinct_rollup(spark, data.folder)).fillna(
        {"channel": ""}
    )
    result = result.set_index(["period", "channel"]).sort_index()
    assert result.line_count.to_dict() == groups.size().to_dict()
    for estimate, ids in (
        (result.approx_orders, groups.order_id),
        (result.approx_customers, groups.customer_id),
    ):
        assert (
            (estimate - ids.nunique()).abs() <= np.maximum(2, 0.05 * ids.nunique())
        ).all()


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data):
    key_defaults = {"channel": "", "order_currency": ""}
    lines = (
        table(data.accepted)
        .dropna(subset=["order_id", "line_total"])
        .fillna(key_defaults)
    )
    groups = (
        lines.groupby([*key_defaults, "order_id"])
        .line_total.sum()
        .groupby([*key_defaults])
    )
    result = (
        table(estimates.approx_order_value_quantiles(spark, data.folder))
        .fillna(key_defaults)
        .set_index([*key_defaults])
    )
    assert len(result) == len(groups)
    for key, values in groups:
        row = result.loc[key]
        assert (row.order_count, row.min_value, row.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in set(values)
            assert (values < value).mean() <= quantile + 0.005 and (
                values <= value
            ).mean() >= quantile - 0.005


def test_reports_all_hot_keys_and_no_infrequent_keys(spark, data):
    tables = {"raw_orders": table(data.orders), "web_events": table(data.events)}
    result_groups = table(estimates.approx_hot_keys(spark, data.folder)).groupby(
        ["dataset", "key_name"]
    )
    assert len(result_groups) == 4
    for (dataset, key), result in result_groups:
        counts = tables[dataset][key].value_counts()
        total = counts.sum()
        assert set(result.total_rows) == {total}
        required_keys, allowed_keys = (
            set(counts[counts >= threshold * total].index)
            for threshold in (0.01, 0.005)
        )
        assert required_keys <= set(result.key_value) <= allowed_keys
        assert (
            abs(counts[result.key_value].to_numpy() - result.approx_rows)
            <= 0.005 * total
        ).all()


def test_segments_have_low_within_cluster_variance(spark, sample):
    result = table(estimates.customer_segments(spark, sample.folder))
    features = np.log1p(result[list(segments.SEGMENT_FEATURES)].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.segment) == set(range(5))
    centroids = pd.DataFrame(features).groupby(result.segment).mean().to_numpy()
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert ((features - centroids[result.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


def test_repeat_purchase_model_beats_recency_baseline(spark, sample):
    result = table(estimates.repeat_purchase_model(spark, sample.folder))
    order_times = (
        table(filter_timestamped_lines(sample.accepted))
        .groupby(["customer_id", "order_id"])
        .order_timestamp.min()
    )
    history = order_times[order_times < CUTOFF]
    holdout = order_times[
        (order_times >= CUTOFF) & (order_times < CUTOFF + propensity.HORIZON)
    ]
    result_by_customer = result.set_index("customer_id")
    assert (
        result_by_customer.prior_purchases.to_dict()
        == history.groupby("customer_id").size().to_dict()
    )
    assert (
        result_by_customer.last_purchase_at.to_dict()
        == history.groupby("customer_id").max().to_dict()
    )
    assert (
        result_by_customer.purchased
        == result_by_customer.index.isin(holdout.index.get_level_values(0))
    ).all()

    assert (
        result.probability.rank()[result.purchased].mean()
        > result.last_purchase_at.rank()[result.purchased].mean()
    )
    assert (
        (result.probability - result.purchased) ** 2
    ).mean() <= 0.8 * result.purchased.var(ddof=0)


def test_predicted_spend_beats_previous_month_baseline(spark, sample):
    result = table(estimates.predicted_customer_value(spark, sample.folder))
    lines = table(
        filter_timestamped_lines(sample.accepted).where("line_total IS NOT NULL")
    )
    for column, start in (
        ("recent_spend", CUTOFF - propensity.HORIZON),
        ("actual_spend", CUTOFF),
    ):
        spend = Counter()
        for line in lines[
            lines.order_timestamp.between(start, start + propensity.HORIZON, "left")
        ].itertuples():
            spend[line.customer_id, line.order_currency] += line.line_total
        assert list(result[column]) == [
            max(spend[key], 0) for key in zip(result.customer_id, result.order_currency)
        ]

    log_spend = np.log1p(
        result[["predicted_spend", "recent_spend", "actual_spend"]].astype(float)
    )
    rmsle = np.sqrt((log_spend.sub(log_spend.actual_spend, axis=0) ** 2).mean())
    assert rmsle.predicted_spend <= 0.95 * rmsle.recent_spend


def test_recommendations_match_brute_force_and_beat_popularity_baseline(
    spark, data, sample
):
    lines = table(
        filter_timestamped_lines(data.accepted).where("product_id IS NOT NULL")
    )
    history = lines[lines.order_timestamp < CUTOFF].drop_duplicates(
        ["customer_id", "product_id"]
    )
    active_products = table(
        cast_products(deduplicate_master(data.products, "product_id")).where(
            "product_active"
        )
    ).fillna("")
    candidates = (
        active_products.set_index("product_id")
        .assign(buyers=history.product_id.value_counts())
        .dropna(subset="buyers")
    )
    candidates = candidates.sort_values(
        ["buyers", "product_id"], ascending=[False, True]
    )
    share_of_category = candidates.buyers / candidates.groupby(
        "category"
    ).buyers.transform("sum")
    past_purchases = history.groupby("customer_id").product_id.agg(set)
    holdout_purchases = (
        lines[lines.order_timestamp >= CUTOFF]
        .groupby("customer_id")
        .product_id.agg(set)
    )
    result = table(estimates.product_recommendations(spark, data.folder)).sort_values(
        "list_rank"
    )
    result_by_customer = dict(list(result.groupby("customer_id")))

    hits = baseline_hits = 0
    for customer_id, product_ids in past_purchases.items():
        recommended = result_by_customer.get(customer_id, result[:0])
        is_purchased = candidates.index.isin(product_ids)
        category_affinity = candidates.category.map(
            candidates.category[is_purchased].value_counts()
        ).fillna(0)
        scores = (
            category_affinity * share_of_category
            + recommendations.SMOOTHING * candidates.buyers / candidates.buyers.sum()
        )[~is_purchased]
        assert list(recommended.list_rank) == list(range(1, min(10, len(scores)) + 1))
        np.testing.assert_allclose(recommended.score, scores.nlargest(10))
        np.testing.assert_allclose(recommended.score, scores[recommended.product_id])
        relevant_ids = holdout_purchases.get(customer_id, set())
        hits += not relevant_ids.isdisjoint(recommended.product_id)
        baseline_hits += not relevant_ids.isdisjoint(islice(scores.index, 10))
    if data is sample:
        assert hits >= 1.1 * baseline_hits


def test_forecast_beats_trailing_mean_baseline(spark, data_dir):
    large_dataset = Dataset(spark, str(data_dir / "sf0.1"))
    result = table(
        estimates.category_demand_forecast(spark, large_dataset.folder)
    ).fillna({"category": ""})
    daily_totals = collect_multiset(
        filter_timestamped_lines(large_dataset.validated)
        .groupBy("category", "order_date")
        .sum("quantity")
    )
    units = Counter(
        {(category or "", day): total or 0 for category, day, total in daily_totals}
    )
    assert list(result.actual_units) == [
        units[key] for key in zip(result.category, result.forecast_date)
    ]
    lookback_dates = pd.date_range(end="2025-04-16", periods=28).date
    trailing_mean = result.category.map(
        lambda category: sum(units[category, day] for day in lookback_dates) / 28
    )
    assert (
        abs(result.forecast_units - result.actual_units).sum()
        <= 0.8 * abs(trailing_mean - result.actual_units).sum()
    )


def test_predicts_categories_from_product_names(spark, sample):
    result = table(estimates.product_category_model(spark, sample.folder))
    assert set(result.predicted_category) <= set(result.category.dropna())
    labelled = result.dropna()
    assert (labelled.predicted_category == labelled.category).mean() >= 0.8


@pytest.mark.parametrize("name", ["slim KETTLE", None])
@pytest.mark.parametrize("own", ["Garden", "Unique", None])
def test_category_prediction_has_no_label_leakage(spark, name, own):
    rows = [
        ("1", name, own),
        ("2", "Twin Kettle", "Kitchen"),
        ("3", "Pan", "Kitchen"),
        ("4", "Rake", "Garden"),
    ]
    products_df = create_df(
        spark, "product_id string, product_name string, category string", rows
    )
    assert ("1", "Kitchen") in collect_multiset(
        categories.predict_categories(products_df), "product_id", "predicted_category"
    )


PREDICTIONS = {
    "probability": lambda df: propensity.predict_repeat_purchase(df, CUTOFF),
    "predicted_spend": lambda df: propensity.predict_customer_value(df, CUTOFF),
    "forecast_units": lambda df: demand.forecast_demand(
        df.selectExpr("*", "channel AS category"), CUTOFF.date()
    ),
}


@pytest.mark.parametrize("column", PREDICTIONS)
def test_post_cutoff_data_does_not_leak_into_predictions(data, column):
    history_df = filter_timestamped_lines(data.accepted).where(
        f"order_date < '{CUTOFF.date()}'"
    )
    with_future, without_future = (
        np.sort(table(PREDICTIONS[column](df))[column])
        for df in (data.accepted, history_df)
    )
    assert np.isfinite(with_future).all() and with_future.min() >= 0
    np.testing.assert_allclose(with_future, without_future, rtol=1e-6, atol=1e-9)


@pytest.mark.parametrize(
    "times",
    [
        [],
        ["2025-03-30"],
        ["1970-01-01", "1970-01-01", "2025-03-20"],
        ["2025-01-01", "2025-02-01", "2025-03-20"],
    ],
)
def test_models_handle_empty_or_sparse_history(spark, times):
    orders = [
        order(order_id=f"O{n}", customer_id=f"C{n % 2}", order_timestamp=time)
        for n, time in enumerate(times)
    ]
    lines_df = get_accepted_lines(create_df(spark, schemas.LANDED_ORDERS, orders))
    models = {
        **PREDICTIONS,
        "segment": lambda df: segments.segment_customers(df, CUTOFF.date()),
    }
    for column, predict in models.items():
        values = table(predict(lines_df))[column]
        assert (
            bool(len(values)) == bool(times)
            and np.isfinite(values).all()
            and (values >= 0).all()
        )
