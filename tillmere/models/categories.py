"""Predict product categories from product names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.functions.columns import to_aliased_columns, with_columns
from tillmere.operators.keyed import aggregate_by_key
from tillmere.operators.masters import deduplicate_master
from tillmere.sources.scratch import materialize

# Pseudocount added to each word's total product count, which down-weights rare words.
VOTE_SMOOTHING = 1


def predict_categories(products: DataFrame) -> DataFrame:
    """Add `predicted_category` to each product master row by a weighted vote of the words in its name.

    A word's vote for a category is the square of that category's share of the products containing the word,
    so generic words carry little weight. All counts exclude the product's own label (leave-one-out), so a
    prediction that differs from the label indicates a possibly miscategorised product. Names with no known
    words fall back to the most common category among the other products.
    """
    catalogue = materialize(
        deduplicate_master(products, "product_id").select(
            "product_id", "product_name", "category"
        )
    )
    tokens_expr = r"array_distinct(regexp_extract_all(lower(upper(product_name)), r'[\p{L}\p{N}]+', 0))"
    words = catalogue.selectExpr(
        "product_id", "category", f"explode({tokens_expr}) AS word"
    )
    labelled_words = words.filter("category IS NOT NULL").selectExpr(
        "word", "category AS vote"
    )
    word_counts = labelled_words.groupBy("word", "vote").agg(
        *to_aliased_columns(agree="count(*)")
    )
    word_counts = materialize(
        with_columns(word_counts, total="sum(agree) OVER (PARTITION BY word)")
    )

    leave_one_out_df = with_columns(
        words.join(word_counts, "word"),
        agree="agree - if(vote = category, 1, 0)",
        total="total - if(category IS NULL, 0, 1)",
    )
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    score_expr = (
        f"sum(CAST(pow(agree / (total + {VOTE_SMOOTHING}), 2) AS DECIMAL(8, 7)))"
    )
    votes = (
        leave_one_out_df.filter("agree > 0")
        .groupBy("product_id", "vote")
        .agg(*to_aliased_columns(strength=score_expr))
    )
    top_categories = aggregate_by_key(
        votes, ["product_id"], winner="min(struct(-strength, vote)).vote"
    )

    predictions = _with_most_common_category(
        catalogue.join(top_categories, "product_id", "left"), catalogue
    )
    return predictions.selectExpr(
        *catalogue.columns, "coalesce(winner, most_common) AS predicted_category"
    )


def _with_most_common_category(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the `most_common` category among all other products, which is always one of the top two overall."""
    category_counts = (
        catalogue.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(*to_aliased_columns(size="count(*)"))
    )
    top_two = (
        category_counts.orderBy(F.desc("size"), "category")
        .limit(2)
        .selectExpr("collect_list(struct(category, size))")
    )
    leave_one_out_expr = "kind -> struct(if(kind.category = category, 1, 0) - kind.size AS rank, kind.category AS name)"
    most_common_expr = f"array_min(filter(transform(largest, {leave_one_out_expr}), kind -> kind.rank < 0)).name"
    return with_columns(
        df.withColumn("largest", top_two.scalar()), most_common=most_common_expr
    )
