"""Resample a corpus to target mixture weights using token budgets by domain, language and source.

A node's capacity is its token count times `max_epochs`. Each node allocates its budget to its children by
weight, redistributing anything above a child's capacity to its siblings. An ancestor's share changes only when
its whole subtree is exhausted. Each source contributes as many full epochs as fit its budget, then fills the
remainder from a partial epoch, in that epoch's seeded order.

Only counts and hashes are shuffled, never document text. Implemented entirely in Spark SQL.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmere.functions.columns import to_aliased_columns, with_columns
from tillmere.llm.kit.frames import store, checkpoint_with_metrics, unwrap_documents
from tillmere.operators.keyed import aggregate_by_key
from tillmere.operators.ordered import scan, total_after, total_before

HIERARCHY_LEVELS = ("domain", "lang", "source")
WORD_PATTERN = r"'[^\\x20\\x09-\\x0D]+'"


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture weights and token budget. Tokens are words delimited by ASCII whitespace.

    `domains` maps sources to domains, and unmapped sources use `default_domain`. Weights are relative among
    siblings; unlisted or null names default to 1, and a weight of 0 excludes the branch. The budget is
    `total_tokens` if set, otherwise `corpus_share` times the corpus token count.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def leaf(self) -> Column:
        domain = _lookup_or_default(self.domains, "source", self.default_domain)
        return F.array(
            domain, F.col("lang").cast("string"), F.col("source").cast("string")
        )

    def weights(self) -> Column:
        """Return an array of the node weights along the path to `leaf`."""
        by_level = self.domain_weights, self.lang_weights, self.source_weights
        return F.array(
            *(
                _lookup_or_default(weights, f"leaf[{depth}]", 1.0)
                for depth, weights in enumerate(by_level)
            )
        )

    def draw(self, epoch_expr: str) -> str:
        """Return a SQL expression for a document's seeded pseudorandom sort key within an epoch."""
        return f"shiftrightunsigned(xxhash64(identity, CAST({epoch_expr} AS INT), {self.seed}L), 1)"


def _lookup_or_default(mapping: Mapping, key_expr: str, default: str | float) -> Column:
    if not mapping:
        return F.lit(default)
    map_col = F.create_map(
        *(
            F.lit(item)
            for key, value in mapping.items()
            for item in (key, type(default)(value))
        )
    )
    return F.coalesce(
        F.try_element_at(map_col, F.expr(key_expr).cast("string")), F.lit(default)
    )


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Allocate each `node` a share of its parent's `budget`, based on its `weight` and `capacity`.

    Uses weighted water-filling: every child gets the same `rate` of tokens per unit of weight, up to its
    capacity. With children sorted by capacity / weight, the rate is the maximum any child would get if all
    preceding children were saturated. Rounding the running total keeps the sum of the integer budgets exact.
    """
    order_by = ["capacity / weight", "node"]
    running_totals = scan(
        children,
        ["parent"],
        order_by,
        used=total_before("capacity"),
        later=total_after("weight"),
    )
    running_totals = store(running_totals)
    rates = aggregate_by_key(
        running_totals, ["parent"], rate="max((budget - used) / (weight + later))"
    )
    share_expr = "CAST(least(capacity, rate * weight) AS DECIMAL(28, 9))"
    shares = running_totals.join(rates, "parent").selectExpr(
        "node", "parent", f"{share_expr} AS exact"
    )
    shares = scan(shares, ["parent"], ["node"], earlier=total_before("exact"))
    return shares.selectExpr(
        "node", "CAST(round(earlier + exact) - round(earlier) AS LONG) AS budget"
    )


def plan_budgets(
    leaves: DataFrame, config: MixtureConfig, total_tokens: int
) -> DataFrame:
    """Return each positively weighted `leaf` (domain, language, source) with its `budget`, given its `tokens`."""
    weighted = store(
        leaves.withColumn("weights", config.weights()).filter("array_min(weights) > 0")
    )
    budgets = None
    for depth in range(len(HIERARCHY_LEVELS)):
        children = weighted.groupBy(
            *to_aliased_columns(
                node=f"slice(leaf, 1, {depth + 1})", parent=f"slice(leaf, 1, {depth})"
            )
        ).agg(
            *to_aliased_columns(
                weight=f"max(weights[{depth}])",
                capacity=f"sum(tokens) * {config.max_epochs}",
            )
        )
        if budgets is None:
            budgets = _allocate_child_budgets(
                with_columns(children, budget=f"{total_tokens}L")
            )
        else:
            budgets = _allocate_child_budgets(
                children.join(budgets.withColumnRenamed("node", "parent"), "parent")
            )
    return weighted.drop("weights").join(
        budgets.withColumnRenamed("node", "leaf"), "leaf"
    )


def _find_budget_cutoffs(candidates: DataFrame, order_col: str) -> DataFrame:
    """Return, per `leaf`, the `order_col` value where cumulative tokens reach `remainder`, and the budget left for it."""
    # Group by a struct: grouping by `leaf` directly would stop Spark splitting skewed partitions in the upstream join.
    sizes = candidates.groupBy(
        *to_aliased_columns(plan="struct(leaf, remainder)"), order_col
    ).agg(*to_aliased_columns(size="sum(n_tokens)"))
    remainder_expr = f"plan.remainder + size - sum(size) OVER (PARTITION BY plan ORDER BY {order_col}) AS remainder"
    return store(
        sizes.selectExpr("plan.leaf", order_col, "size", remainder_expr).filter(
            "remainder BETWEEN 1 AND size"
        )
    )


def _compute_sampling_thresholds(
    doc_sizes: DataFrame, plans: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return `last_draw` for each `leaf`: the smallest sort key at which its partial epoch fills the budget.

    Sort keys are uniform, so a leaf with n documents is split into about sqrt(n) equal-width bins. Only the
    bin totals and the bin containing the cutoff need to be sorted.
    """
    candidates = with_columns(
        doc_sizes.join(plans.filter("remainder > 0"), "leaf"),
        draw=config.draw("epochs"),
    )
    candidates = with_columns(
        candidates, bin=f"draw DIV ({2**63 - 1} DIV ceil(sqrt(documents)))"
    )
    cutoff_bins = candidates.drop("remainder").join(
        _find_budget_cutoffs(candidates, "bin"), ["leaf", "bin"]
    )
    return _find_budget_cutoffs(cutoff_bins, "draw").selectExpr(
        "leaf", "draw AS last_draw"
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one row per sampled document and epoch, with `domain`, `n_tokens`, zero-based `epoch` and sort key `draw`.

    `docs` must also have `lang` and `source` columns. Documents are never split, so a source can exceed its
    budget, but by less than its last document. If the budget exceeds capacity, documents repeat `max_epochs` times.

    A null language or source forms its own branch. Null, empty and blank texts have no tokens and are dropped.
    Rows with the same id (including null), text and source share a sort key and are sampled together.
    Other columns pass through unless they share an output name. Empty input returns no rows.
    """
    keyed_docs = docs.filter(f"text RLIKE {WORD_PATTERN}").select(
        config.leaf().alias("leaf"),
        *to_aliased_columns(identity="xxhash64(doc_id, text)", doc="struct(*)"),
    )
    n_tokens_expr = f"CAST(regexp_count(doc.text, {WORD_PATTERN}) AS LONG)"
    doc_sizes = keyed_docs.selectExpr(
        "leaf", "identity", f"{n_tokens_expr} AS n_tokens"
    )
    doc_sizes, metrics = checkpoint_with_metrics(doc_sizes, tokens="sum(n_tokens)")
    total_budget = (
        round(config.corpus_share * (metrics["tokens"] or 0))
        if config.total_tokens is None
        else config.total_tokens
    )

    leaves = doc_sizes.groupBy("leaf").agg(
        *to_aliased_columns(tokens="sum(n_tokens)", documents="count(*)")
    )
    plans = plan_budgets(leaves, config, total_budget)
    plans = store(
        with_columns(
            plans, epochs="int(budget DIV tokens)", remainder="budget % tokens"
        )
    )
    plans = store(
        plans.join(
            _compute_sampling_thresholds(doc_sizes, plans, config), "leaf", "left"
        )
    )

    n_copies_expr = f"epochs + if({config.draw('epochs')} <= last_draw, 1, 0)"
    sampled = with_columns(
        keyed_docs.join(plans, "leaf").filter(f"{n_copies_expr} > 0"),
        domain="leaf[0]",
        n_tokens=n_tokens_expr,
    )
    sampled = with_columns(sampled, epoch=f"explode(sequence(0, {n_copies_expr} - 1))")
    return unwrap_documents(
        with_columns(sampled, draw=config.draw("epoch")),
        "domain",
        "n_tokens",
        "epoch",
        "draw",
    )
