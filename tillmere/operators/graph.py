"""Graph algorithms as iterative joins. Each iteration is materialized, so executor loss recomputes at most one."""

from pyspark.sql import DataFrame

from tillmere.functions.columns import hash_bucket, to_aliased_columns
from tillmere.operators.keyed import aggregate_by_key
from tillmere.session import get_task_slots
from tillmere.sources.scratch import (
    cleanup_previous_iterations,
    materialize,
    materialize_measured,
    scratch_scope,
)

EDGES_PER_TASK = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its `component`. That smallest node gets no row of its own.

    `edges_df` has the columns `node` and `other`. This is the alternating large-star and small-star algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
    is logarithmic in the longest path length, and adjacency lists are never collected.
    """
    with scratch_scope(keep_last=True):
        directed_edges_df = materialize(_orient_edges(edges_df).distinct())
        while True:
            directed_edges_df, metrics = materialize_measured(
                _small_star(_large_star(directed_edges_df)), moved="count_if(moved)"
            )
            cleanup_previous_iterations()
            if not metrics["moved"]:
                return directed_edges_df.selectExpr("node", "other AS component")


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its target node."""
    min_neighbours_df = aggregate_by_key(
        edges_df, ["node"], smallest="min(other)"
    ).withColumnRenamed("node", "other")
    return edges_df.join(min_neighbours_df, "other", "left").selectExpr(
        "node", "coalesce(smallest, other) AS other", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all of its targets to the smallest of those targets."""
    min_neighbours_df = aggregate_by_key(edges_df, ["node"], smallest="min(other)")
    redirected_df = edges_df.join(min_neighbours_df, "node").selectExpr(
        "if(other = smallest, node, other) AS node",
        "smallest AS other",
        "moved OR other <> smallest AS moved",
    )
    return redirected_df.groupBy("node", "other").agg(
        *to_aliased_columns(moved="bool_or(moved)")
    )


def page_rank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    iterations: int,
    damping: float,
    task_edges: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add each `node`'s PageRank `score`, given `edges_df` with `source`, `target` and `weight`.

    A score is the sum of incoming contributions plus a uniform base score, which covers the random jump
    and the mass of dangling nodes. Scores sum to 1, so the base score is derived from the total
    inflow, which is observed while each iteration is written.
    """
    nodes_df, metrics = materialize_measured(nodes_df, count="count(*)")
    num_nodes = max(metrics["count"], 1)
    inflows_df = nodes_df.selectExpr("node", "1 AS parts", "0D AS inflow")
    base_score = 1 / num_nodes
    transitions_df = _partition_edge_shares(edges_df, task_edges).persist()
    try:
        with scratch_scope(keep_last=True):
            for _ in range(iterations):
                salted_inflows_df = inflows_df.selectExpr(
                    "node", "inflow", "explode(sequence(0, parts - 1)) AS part"
                )
                inflow_expr = f"{damping!r}D * sum(share * (coalesce(inflow, 0) + {base_score!r}D))"
                contributions_df = transitions_df.join(
                    salted_inflows_df, ["node", "part"], "left"
                )
                grouped_by_target = contributions_df.groupBy(
                    *to_aliased_columns(node="target", parts="target_parts")
                )
                inflows_df, metrics = materialize_measured(
                    grouped_by_target.agg(*to_aliased_columns(inflow=inflow_expr)),
                    total="sum(inflow)",
                )
                base_score = (1 - (metrics["total"] or 0)) / num_nodes
                cleanup_previous_iterations()
    finally:
        transitions_df.unpersist()
    return nodes_df.join(inflows_df, "node", "left").selectExpr(
        *nodes_df.columns, f"coalesce(inflow, 0) + {base_score!r}D AS score"
    )


def _partition_edge_shares(edges_df: DataFrame, task_edges: int) -> DataFrame:
    """Compute each edge's `share` of its source `node`'s weight, pre-partitioned so iterations never shuffle edges.

    The edges of high-degree nodes are salted into buckets. Each edge also carries its target's bucket count,
    because the target's inflow must be replicated to every bucket.
    """
    source_stats_df = aggregate_by_key(
        edges_df,
        ["source"],
        total="sum(weight)",
        parts=f"CAST(ceil(count(*) / {task_edges}) AS INT)",
    )
    hubs_df = source_stats_df.filter("parts > 1").selectExpr(
        "source AS target", "parts AS target_parts"
    )
    transitions_df = (
        edges_df.join(source_stats_df, "source")
        .join(hubs_df, "target", "left")
        .selectExpr(
            "source AS node",
            f"{hash_bucket('target', 'parts')} AS part",
            "target",
            "coalesce(target_parts, 1) AS target_parts",
            "weight / total AS share",
        )
    )
    materialized_df, metrics = materialize_measured(transitions_df, edges="count(*)")
    num_partitions = max(
        get_task_slots(edges_df.sparkSession), metrics["edges"] // task_edges
    )
    return materialized_df.repartition(
        num_partitions, "node", "part"
    ).sortWithinPartitions("node", "part")
