"""Predict each customer's repeat purchase probability and spend over the next 30 days.

Both models are trained on an earlier snapshot. Features are computed as of one horizon before the cutoff,
a linear model is fitted to the outcomes that followed, and it is applied to features as of the cutoff.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.functions.columns import cast_money, to_aliased_columns, with_columns
from tillmere.functions.times import timestamp_literal
from tillmere.operators.validation import aggregate_purchases, filter_timestamped_lines
from tillmere.sources.scratch import materialize_measured

HORIZON = timedelta(days=30)
# Time constants, in days, for the exponential decay applied to past activity.
DECAY_DAYS = (7, 21, 60)
_L2_REG_PARAM = 1e-3


def predict_repeat_purchase(accepted_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict each existing customer's `probability` of buying within the horizon, alongside the actual outcome."""
    purchases_df = _expand_by_cutoff(
        aggregate_purchases(accepted_df), "purchased_at", cutoff
    )
    customers_df = purchases_df.groupBy("is_example", "customer_id").agg(
        *to_aliased_columns(
            **_activity_aggregates(),
            last_purchase_at="max(purchased_at) FILTER (WHERE age > 0)",
            purchased="bool_or(age <= 0)",
        )
    )
    scored_df = _fit_and_predict(
        customers_df.filter("events > 0"),
        _ACTIVITY_FEATURES,
        "if(purchased, 1, 0)",
        "binomial",
    )
    return scored_df.selectExpr(
        "customer_id",
        "events AS prior_purchases",
        "last_purchase_at",
        "purchased",
        "prediction AS probability",
    )


def predict_customer_value(accepted_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each existing customer's `predicted_spend` within the horizon, alongside recent and actual spend.

    Spend is log-transformed so that a few very large accounts do not dominate the fit.
    """
    account_keys = ("customer_id", "order_currency")
    purchases_df = (
        filter_timestamped_lines(accepted_df)
        .groupBy(*account_keys, "order_timestamp")
        .agg(*to_aliased_columns(spend="sum(line_total)"))
    )

    def spend_expr(condition: str) -> str:
        return cast_money(f"greatest(sum(spend) FILTER (WHERE {condition}), 0)")

    accounts_df = (
        _expand_by_cutoff(purchases_df, "order_timestamp", cutoff)
        .groupBy("is_example", *account_keys)
        .agg(
            *to_aliased_columns(
                **_activity_aggregates(),
                usual_spend="avg(log1p(greatest(spend, 0))) FILTER (WHERE age > 0)",
                recent_spend=spend_expr(f"age > 0 AND age <= {HORIZON.days}"),
                actual_spend=spend_expr("age <= 0"),
            )
        )
    )
    feature_exprs = (*_ACTIVITY_FEATURES, "usual_spend", "log1p(recent_spend)")
    scored_df = _fit_and_predict(
        accounts_df.filter("events > 0"),
        feature_exprs,
        "log1p(actual_spend)",
        "gaussian",
    )
    return scored_df.selectExpr(
        *account_keys,
        "recent_spend",
        "actual_spend",
        "expm1(prediction) AS predicted_spend",
    )


def _expand_by_cutoff(df: DataFrame, time_col: str, cutoff: datetime) -> DataFrame:
    """Emit each row for both the training and scoring cutoffs, with its `age` in days (<= 0 within the horizon)."""
    cutoffs_expr = f"stack(2, true, {timestamp_literal(cutoff - HORIZON)}, false, {timestamp_literal(cutoff)}) AS (is_example, cutoff)"
    age_expr = f"(unix_micros(cutoff) - unix_micros({time_col})) / 86400e6"
    return with_columns(df.selectExpr("*", cutoffs_expr), age=age_expr).filter(
        f"age > -{HORIZON.days}"
    )


def _activity_aggregates() -> dict[str, str]:
    history_filter = "FILTER (WHERE age > 0)"
    return {
        "events": f"count(*) {history_filter}",
        "idle": f"min(age) {history_filter}",
        "tenure": f"max(age) {history_filter}",
        **{
            f"pace_{days}": f"sum(exp(-age / {days})) {history_filter}"
            for days in DECAY_DAYS
        },
    }


# Age features saturate, so an outlier such as an order dated 1970 behaves like any other old order.
_ACTIVITY_FEATURES = (
    *(f"log1p(pace_{days})" for days in DECAY_DAYS),
    *(f"exp(-idle / {days})" for days in DECAY_DAYS),
    "exp(-tenure / 30)",
    "1 / events",
    # Expected number of purchases since the last one, at the customer's historical purchase rate.
    "log1p(least(idle, 90) * (events - 1) / (least(tenure - idle, 90) + 7))",
)


def _fit_and_predict(
    df: DataFrame, feature_exprs: Sequence[str], label_expr: str, family: str
) -> DataFrame:
    """Train on the `is_example` rows and return the remaining rows with a non-negative `prediction`.

    If the training labels are constant, predict their mean. With no training rows, predict 0.
    """
    labeled_df, label_stats = materialize_measured(
        with_columns(df, label=f"CAST({label_expr} AS DOUBLE)"),
        **{
            stat: f"coalesce({stat}(if(is_example, label, NULL)), 0)"
            for stat in ("min", "avg", "max")
        },
    )
    if label_stats["min"] == label_stats["max"]:
        return with_columns(
            labeled_df.filter("NOT is_example"), prediction=f"{label_stats['avg']!r}D"
        )
    features_df = labeled_df.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    )
    model = GeneralizedLinearRegression(
        family=family, regParam=_L2_REG_PARAM, tol=1e-4
    ).fit(features_df.filter("is_example"))
    predictions_df = model.transform(features_df.filter("NOT is_example"))
    return with_columns(predictions_df, prediction="greatest(prediction, 0D)")
