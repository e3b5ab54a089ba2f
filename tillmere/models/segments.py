"""Customer segmentation by purchase frequency, volume and recency."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.functions.columns import to_aliased_columns, with_columns
from tillmere.functions.times import date_literal, utc_date
from tillmere.operators.validation import aggregate_purchases
from tillmere.sources.scratch import materialize_measured

SEGMENT_FEATURES = ("purchase_count", "units_sold", "idle_days")


def segment_customers(
    accepted_df: DataFrame, as_of_date: date, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardised features.

    K-means converges to a local optimum, so the lowest-cost model from `num_runs` seeds is used.
    """
    customers_df = (
        aggregate_purchases(accepted_df, units="sum(quantity)")
        .groupBy("customer_id")
        .agg(
            *to_aliased_columns(
                purchase_count="count(*)",
                units_sold="coalesce(sum(units), 0)",
                idle_days=f"greatest(datediff({date_literal(as_of_date)}, {utc_date('max(purchased_at)')}), 0)",
            )
        )
    )
    customers_df, feature_stats = materialize_measured(
        customers_df,
        **{f"{name}_mean": f"avg(log1p({name}))" for name in SEGMENT_FEATURES},
        **{
            f"{name}_spread": f"if(min({name}) < max({name}), stddev_pop(log1p({name})), 0)"
            for name in SEGMENT_FEATURES
        },
    )
    feature_exprs = [
        f"(log1p({name}) - {feature_stats[f'{name}_mean']!r}D) / {feature_stats[f'{name}_spread']!r}D"
        for name in SEGMENT_FEATURES
        if feature_stats[f"{name}_spread"]
    ]
    if not feature_exprs:
        return with_columns(customers_df, segment="0")
    features_df = customers_df.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    )
    # Spark's k-means fails if initialisation samples fewer distinct points than there are clusters.
    num_clusters = (
        customers_df.select(*SEGMENT_FEATURES).distinct().limit(num_segments).count()
    )
    kmeans = KMeans(
        k=num_clusters,
        initSteps=num_segments,
        maxIter=50,
        tol=0.01,
        predictionCol="segment",
    )
    models = (kmeans.setSeed(seed).fit(features_df) for seed in range(num_runs))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
