"""Market basket analysis. A basket is the set of distinct products in one order.

Counts are exact for baskets of any size. Three optimizations avoid quadratic work in a single task:
infrequent products are pruned first, the largest baskets are never expanded into pairs,
and the remaining large baskets are split into tiles that are counted in separate tasks.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.functions.columns import (
    hash_bucket,
    to_aliased_columns,
    safe_divide,
    with_columns,
)
from tillmere.operators.keyed import aggregate_by_key
from tillmere.session import get_shuffle_partitions
from tillmere.sources.scratch import materialize, materialize_measured

PRODUCTS_PER_TILE = 256
# Maximum number of baskets that skip pair expansion. Each uses one bit of a per-product bitmask.
MAX_SMALL_BASKET_SIZE = 63

_PREFIX_EXPR = "slice(products, 1, size(products) - 1)"
_LAST_PRODUCT_EXPR = "element_at(products, -1)"


@dataclass(frozen=True)
class Baskets:
    """Materialized `items` (order_id, product_id) and `sizes` (order_id, size), with basket count and maximum size."""

    items: DataFrame
    sizes: DataFrame
    count: int
    greatest_size: int

    @classmethod
    def of(cls, accepted_lines: DataFrame) -> "Baskets":
        items = materialize(
            accepted_lines.select("order_id", "product_id").dropna().distinct()
        )
        sizes, metrics = materialize_measured(
            items.groupBy("order_id").agg(*to_aliased_columns(size="count(*)")),
            count="count(*)",
            greatest_size="coalesce(max(size), 0)",
        )
        return cls(items, sizes, **metrics)

    def larger_than(self, size: int) -> DataFrame:
        return self.sizes.filter(
            f"size > {size}" if self.greatest_size > size else "false"
        )


def find_frequent_pairs(
    accepted_lines: DataFrame,
    min_baskets: int = 3,
    tile_products: int = PRODUCTS_PER_TILE,
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` baskets, with confidence and lift."""
    baskets = Baskets.of(accepted_lines)
    return with_columns(
        _count_frequent_pairs(baskets, min_baskets, tile_products),
        confidence=safe_divide("pair_baskets", "a_baskets"),
        lift=f"pair_baskets * {baskets.count}D / (CAST(a_baskets AS DOUBLE) * b_baskets)",
    )


def find_frequent_itemsets(
    accepted_lines: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(5, 10_000),
    tile_products: int = PRODUCTS_PER_TILE,
) -> DataFrame:
    """Return itemsets of two or more products that meet both the `min_baskets` count and `min_support` fraction.

    Itemsets are extended one product at a time, using only frequent pairs. Products are ordered by
    ascending frequency, so a best seller is added last and its many baskets are never extended.
    Small baskets generate extensions from their own products. The few large ones join to the candidates instead.
    """
    baskets = Baskets.of(accepted_lines)
    min_count = max(min_baskets, math.ceil(min_support * baskets.count))
    ordered_pair_expr = "if(a_baskets <= b_baskets, array(product_a, product_b), array(product_b, product_a))"
    pairs = _count_frequent_pairs(baskets, min_count, tile_products)
    itemsets, metrics = materialize_measured(
        pairs.selectExpr(
            f"{ordered_pair_expr} AS products", "pair_baskets AS basket_count"
        ),
        sets="count(*)",
    )
    extension_pairs = itemsets.selectExpr(
        "products[0] AS last", "products[1] AS product_id"
    )
    supporting_orders = _extend_supporting_orders(
        _init_supporting_orders(baskets, min_count, tile_products),
        _split_last_product(itemsets),
        baskets,
        tile_products,
    )

    levels = [itemsets]
    while metrics["sets"]:
        supporting_orders = materialize(
            _extend_supporting_orders(
                supporting_orders,
                _generate_candidates(itemsets, extension_pairs),
                baskets,
                tile_products,
            )
        )
        support_counts = supporting_orders.groupBy("products").agg(
            *to_aliased_columns(basket_count="count(*)")
        )
        itemsets, metrics = materialize_measured(
            support_counts.filter(f"basket_count >= {min_count}"), sets="count(*)"
        )
        levels.append(itemsets)
    return reduce(DataFrame.union, levels).selectExpr(
        "array_join(sort_array(products), ',') AS product_ids",
        "size(products) AS set_size",
        "basket_count",
        f"{safe_divide('basket_count', str(baskets.count))} AS support",
    )


def _split_last_product(itemsets: DataFrame) -> DataFrame:
    """Split each itemset into its prefix (`products`) and last item (`product_id`)."""
    return itemsets.selectExpr(
        f"{_PREFIX_EXPR} AS products", f"{_LAST_PRODUCT_EXPR} AS product_id"
    )


def _generate_candidates(itemsets: DataFrame, extension_pairs: DataFrame) -> DataFrame:
    """Pair each itemset with each candidate `product_id` that also forms a frequent itemset with its prefix."""
    return (
        itemsets.selectExpr("products", f"{_LAST_PRODUCT_EXPR} AS last")
        .join(extension_pairs, "last")
        .selectExpr(
            "products",
            "product_id",
            f"array_append({_PREFIX_EXPR}, product_id) AS sibling",
        )
        .join(itemsets.selectExpr("products AS sibling"), "sibling", "left_semi")
        .drop("sibling")
    )


def _init_supporting_orders(
    baskets: Baskets, min_count: int, tile_products: int
) -> DataFrame:
    """Return each order's frequent 1-itemsets, with its more frequent products in `rest` (null for large baskets)."""
    frequent_products = aggregate_by_key(
        baskets.items, ["product_id"], baskets="count(*)"
    ).filter(f"baskets >= {min_count}")
    items = baskets.items.join(frequent_products, "product_id")
    large_baskets = baskets.larger_than(tile_products)
    small_baskets = items.join(large_baskets, "order_id", "left_anti").groupBy(
        "order_id"
    )
    product_lists = small_baskets.agg(
        *to_aliased_columns(
            rest="sort_array(collect_list(struct(baskets, product_id))).product_id"
        )
    )
    supporting_orders = _explode_next_products(product_lists).unionByName(
        items.join(large_baskets, "order_id", "left_semi"), allowMissingColumns=True
    )
    return supporting_orders.selectExpr(
        "order_id", "array(product_id) AS products", "rest"
    )


def _explode_next_products(supporting_orders: DataFrame) -> DataFrame:
    exploded_df = supporting_orders.selectExpr(
        "*", "posexplode(rest) AS (place, product_id)"
    )
    return with_columns(exploded_df, rest="slice(rest, place + 2, size(rest))").drop(
        "place"
    )


def _extend_supporting_orders(
    supporting_orders: DataFrame,
    candidates: DataFrame,
    baskets: Baskets,
    tile_products: int,
) -> DataFrame:
    """Extend each itemset by its candidate products, keeping the orders that also contain the added product."""
    extended_df = _explode_next_products(supporting_orders).join(
        candidates, ["products", "product_id"], "left_semi"
    )
    if baskets.greatest_size > tile_products:
        large_basket_candidates = supporting_orders.filter("rest IS NULL").join(
            candidates, "products"
        )
        extended_df = extended_df.unionByName(
            large_basket_candidates.join(
                baskets.items, ["order_id", "product_id"], "left_semi"
            )
        )
    return extended_df.selectExpr(
        "order_id", "array_append(products, product_id) AS products", "rest"
    )


def _count_frequent_pairs(
    baskets: Baskets, min_count: int, tile_products: int
) -> DataFrame:
    """Return frequent pairs (`product_a` < `product_b`) with basket counts for the pair and for each product.

    A pair in `min_count` baskets must occur outside the `min_count - 1` largest, so those baskets can
    skip pair expansion. Their contribution to each pair found elsewhere is added from the product bitmasks.
    """
    large_baskets = baskets.larger_than(tile_products)
    largest_order_ids = [
        row.order_id
        for row in large_baskets.orderBy(F.desc("size"), "order_id").take(
            min(min_count - 1, MAX_SMALL_BASKET_SIZE)
        )
    ]
    bit_position = F.array_position(
        F.lit(largest_order_ids).cast("array<string>"), F.col("order_id")
    )
    items = baskets.items.withColumn("bit", F.nullifzero(bit_position))
    product_stats = aggregate_by_key(
        items,
        ["product_id"],
        baskets="count(*)",
        bits="coalesce(bit_or(shiftleft(1L, int(bit))), 0)",
    )
    product_stats = materialize(product_stats.filter(f"baskets >= {min_count}"))
    items_to_expand = items.filter("bit IS NULL").join(
        product_stats, "product_id", "left_semi"
    )

    pairs = _count_pairs(items_to_expand, large_baskets, tile_products).filter(
        f"together >= {min_count - len(largest_order_ids)}"
    )
    for side in "ab":
        side_stats = product_stats.toDF(
            f"product_{side}", f"{side}_baskets", f"{side}_bits"
        )
        pairs = pairs.join(side_stats, f"product_{side}")
    return pairs.selectExpr(
        "product_a",
        "product_b",
        "together + bit_count(a_bits & b_bits) AS pair_baskets",
        "a_baskets",
        "b_baskets",
    ).filter(f"pair_baskets >= {min_count}")


def _count_pairs(
    items: DataFrame, large_baskets: DataFrame, tile_products: int
) -> DataFrame:
    """Count co-occurrences, hashing large baskets into bounded-size blocks with one tile per pair of blocks."""
    tiled_items = (
        items.join(large_baskets, "order_id", "left")
        .selectExpr(
            "order_id",
            "product_id",
            f"CAST(ceil(coalesce(size, 1) / {tile_products}) AS INT) AS blocks",
        )
        .selectExpr("*", f"{hash_bucket('product_id', 'blocks')} AS block")
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS facing")
        .selectExpr(
            "*", "least(block, facing) AS low", "greatest(block, facing) AS high"
        )
    )
    tile_keys = ("order_id", "low", "high")
    tiles = (
        tiled_items.repartition(get_shuffle_partitions(items.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            *to_aliased_columns(
                ones="collect_list(product_id) FILTER (WHERE block = low)",
                others="collect_list(product_id) FILTER (WHERE block > low)",
            )
        )
    )
    return (
        tiles.selectExpr("*", "posexplode(ones) AS (place, one)")
        .selectExpr(
            "one", "explode(if(low = high, slice(ones, 1, place), others)) AS other"
        )
        .groupBy(
            *to_aliased_columns(
                product_a="least(one, other)", product_b="greatest(one, other)"
            )
        )
        .agg(*to_aliased_columns(together="count(*)"))
    )
