"""Product recommendations based on customer category affinity and product popularity within each category.

A product's score is proportional to the probability that it is the customer's next new product:

    P(category | customer) * P(product | category)

The first factor is the customer's category distribution, smoothed towards the global one. All customers
therefore rank products identically within a category, and likewise across the categories they never bought
from. A customer's top products are thus among the first few of each such ranking, skipping those already
purchased. Only these candidates are scored, which gives the same result as scoring the whole catalogue.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from tillmere.functions.columns import to_aliased_columns, with_columns
from tillmere.functions.times import timestamp_literal
from tillmere.operators.enrichment import cast_products
from tillmere.operators.keyed import aggregate_by_key
from tillmere.operators.masters import deduplicate_master
from tillmere.operators.ordered import scan, total_after, total_before
from tillmere.operators.validation import filter_timestamped_lines
from tillmere.sources.scratch import materialize, materialize_measured

# Weight of the global category distribution, as a pseudo-count of purchased products.
SMOOTHING = 3.0

# Sentinel `shelf` key for the global ranking. Category keys are never empty, so they cannot collide with it.
_ALL_CATEGORIES = "''"


def recommend_products(
    accepted_df: DataFrame, products_df: DataFrame, cutoff: datetime, top_n: int = 10
) -> DataFrame:
    """For each customer with order lines before `cutoff`, recommend the top active products bought only by others."""
    history_df = filter_timestamped_lines(
        accepted_df.filter("product_id IS NOT NULL")
    ).filter(f"order_timestamp < {timestamp_literal(cutoff)}")
    active_products_df = cast_products(
        deduplicate_master(products_df, "product_id")
    ).filter("product_active")
    categories_df = active_products_df.selectExpr(
        "product_id", "concat('category ', coalesce(category, '')) AS home"
    )
    purchased_df, metrics = materialize_measured(
        history_df.select("customer_id", "product_id")
        .distinct()
        .join(categories_df, "product_id", "left"),
        picks="count(home)",
    )

    affinity_df = (
        purchased_df.selectExpr(
            "customer_id",
            "home",
            f"explode(array_compact(array(home, {_ALL_CATEGORIES}))) AS shelf",
        )
        .groupBy("customer_id", "shelf")
        .agg(*to_aliased_columns(own="count(home)"))
    )
    candidate_ranks_df = affinity_df.selectExpr(
        "*", f"explode(sequence(0L, own + {top_n - 1})) AS place"
    )
    score_expr = f"buyers * (if(shelf = {_ALL_CATEGORIES}, 0, own / shelf_buyers) + {SMOOTHING / max(metrics['picks'], 1)!r}D)"
    candidates_df = (
        candidate_ranks_df.join(_rank_by_popularity(purchased_df), ["shelf", "place"])
        .groupBy("customer_id", "product_id")
        .agg(*to_aliased_columns(weight=f"max({score_expr})"))
        .join(purchased_df, ["customer_id", "product_id"], "left_anti")
    )
    # Spark keeps only the top candidates in each task before shuffling for the window.
    rank_expr = (
        "row_number() OVER (PARTITION BY customer_id ORDER BY weight DESC, product_id)"
    )
    ranked_df = candidates_df.selectExpr(
        "customer_id", f"{rank_expr} AS list_rank", "product_id", "weight AS score"
    )
    return ranked_df.filter(f"list_rank <= {top_n}")


def _rank_by_popularity(purchased_df: DataFrame) -> DataFrame:
    """Rank products by buyer count, both per category and globally. `place` is the zero-based rank."""
    popularity_df = aggregate_by_key(
        purchased_df.filter("home IS NOT NULL"),
        ["product_id", "home"],
        buyers="count(*)",
    )
    ranked_df = scan(
        popularity_df.selectExpr(
            "product_id", "buyers", f"explode(array(home, {_ALL_CATEGORIES})) AS shelf"
        ),
        ["shelf"],
        ["-buyers", "product_id"],
        place=total_before("1"),
        ahead=total_before("buyers"),
        behind=total_after("buyers"),
    )
    return materialize(
        with_columns(ranked_df, shelf_buyers="ahead + buyers + behind").drop(
            "ahead", "behind"
        )
    )
