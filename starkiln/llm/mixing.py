"""Sample a training data mix whose token counts follow target weights.

Documents are grouped into a hierarchy, typically by domain, language and source. The token budget
is allocated top-down by weight and capped at each node's capacity. Any shortfall is redistributed
to the node's siblings first, and only then to an ancestor's siblings. Each leaf samples its
documents over successive epochs, in a seeded order, until its budget is exhausted.

Only counts and hashes are shuffled. Texts are read, filtered by their leaf's cutoff and written.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkiln.functions.columns import ColumnOrName, as_column
from starkiln.functions.predicates import all_of
from starkiln.llm.documents import WORD_PATTERN, pushdown_barrier, unpack_row, pack_row
from starkiln.operators.joins import lookup_join
from starkiln.sources.scratch import materialize


@dataclass(frozen=True)
class Level:
    """A hierarchy level: its grouping column and each node's weight relative to its siblings.

    ``weights`` is keyed by node name or by full path from the root; paths take precedence. Null is
    a valid name. Unlisted nodes use ``default``, and a weight of 0 excludes a node.
    """

    column: ColumnOrName
    weights: Mapping[str | None | tuple, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in [self.default, *self.weights.values()]
        ):
            raise ValueError("weights must be finite and not negative")

    def weight_of(self, path: Column) -> Column:
        """Return the weight of the node identified by ``path``."""
        weight = F.lit(float(self.default))
        for key in sorted(self.weights, key=lambda key: isinstance(key, tuple)):
            if isinstance(key, tuple):
                matches_key = path == F.array(
                    *(F.lit(name).cast("string") for name in key)
                )
            else:
                matches_key = F.element_at(path, -1).eqNullSafe(key)
            weight = F.when(matches_key, float(self.weights[key])).otherwise(weight)
        return weight


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Level],
    total_tokens: int | None = None,
    max_epochs: float = 2.0,
    seed: int = 0,
    tokens: ColumnOrName | None = None,
) -> DataFrame:
    """Sample a weighted mix of ``total_tokens`` tokens, defaulting to the corpus token count.

    A row appears once per zero-based ``epoch`` that samples it, with its sort key ``epoch_order``,
    ``leaf``, ``n_tokens`` and ``n_taken`` (tokens counted toward the budget: all of them, except in
    a leaf's final document). Input columns with these names are overwritten. Each leaf is capped at
    ``max_epochs`` epochs, so the mix is smaller than requested if total capacity is insufficient.

    ``tokens`` is a token count column, such as ``tokens.token_count``, and defaults to a word count.
    It is evaluated in two scans, so materialize it first if expensive. Rows without tokens,
    including null and empty texts, are not sampled, and empty input returns no rows. A text that
    exceeds its leaf's budget is not truncated. Rows with the same id and text each count and are
    sampled together; at the cutoff they split the remaining budget, rounded up.
    """
    if not levels or max_epochs < 0 or (total_tokens or 0) < 0:
        raise ValueError(
            "a mix needs a level, and neither epochs nor tokens can be negative"
        )
    token_count = (
        F.regexp_count("text", F.lit(WORD_PATTERN))
        if tokens is None
        else as_column(tokens)
    )
    rows = docs.select(
        pack_row(),
        F.array(*(as_column(level.column).cast("string") for level in levels)).alias(
            "leaf"
        ),
        F.xxhash64("doc_id", "text").alias("draw"),
        pushdown_barrier(token_count.cast("long").alias("n_tokens")),
    ).filter(F.col("n_tokens") > 0)

    doc_sizes = materialize(rows.drop("row"))
    leaves = doc_sizes.groupBy("leaf").agg(
        F.sum("n_tokens").alias("supply"), F.count("*").alias("documents")
    )
    budgets = allocate_budgets(materialize(leaves), levels, total_tokens, max_epochs)
    cutoffs = materialize(
        _find_cutoffs(doc_sizes, materialize(budgets.filter(F.col("budget") > 0)), seed)
    )

    sort_key = _epoch_order(seed, "epoch")
    is_last_epoch = F.col("epoch") == F.col("last_epoch")
    sampled = (
        lookup_join(rows, cutoffs, "leaf", "inner", keys_like=doc_sizes)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), "last_epoch")))
        .filter(~is_last_epoch | (sort_key <= F.col("cut")))
    )
    return unpack_row(
        sampled,
        leaf=F.col("leaf"),
        epoch=F.col("epoch"),
        epoch_order=sort_key,
        n_tokens=F.col("n_tokens"),
        n_taken=F.when(
            is_last_epoch & (sort_key == F.col("cut")), F.col("rest")
        ).otherwise(F.col("n_tokens")),
    )


def allocate_budgets(
    leaves: DataFrame,
    levels: Sequence[Level],
    total_tokens: int | None,
    max_epochs: float,
) -> DataFrame:
    """Add an integer token ``budget`` to each ``leaf`` path, given its token count in ``supply``."""
    paths = [F.slice("leaf", 1, depth) for depth in range(len(levels) + 1)]
    is_included = all_of(
        level.weight_of(path) > 0 for level, path in zip(levels, paths[1:])
    )
    capacity = F.when(is_included, F.floor(F.col("supply") * max_epochs)).otherwise(0)

    total_budget = (
        F.sum("supply") if total_tokens is None else F.max(F.lit(total_tokens))
    )
    budgets = leaves.groupBy(paths[0].alias("path")).agg(total_budget.alias("budget"))
    for level, parent, path in zip(levels, paths, paths[1:]):
        nodes = (
            leaves.groupBy(parent.alias("parent"), path.alias("path"))
            .agg(F.sum(capacity).alias("capacity"))
            .filter(F.col("capacity") > 0)
            .withColumn("weight", level.weight_of(F.col("path")))
        )
        budgets = _allocate_sibling_budgets(
            nodes.join(budgets.toDF("parent", "available"), "parent")
        )
    return leaves.join(budgets.toDF("leaf", "budget"), "leaf", "left").fillna(
        0, "budget"
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split a parent's budget among its children by weight, capped at capacity (water-filling)."""
    capacity = F.col("capacity")
    weight = F.col("weight")
    available = F.col("available")
    sibling_window = Window.partitionBy("parent").orderBy(capacity / weight, "path")
    running_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    following_weight = F.sum(weight).over(full_window) - F.sum(weight).over(
        running_window
    )
    saturation_budget = (
        F.sum(capacity).over(running_window) + capacity / weight * following_weight
    )
    nodes = nodes.withColumn("full", saturation_budget <= available)

    # Nodes below capacity split the remainder. Rounding the running total keeps the sum exact.
    remaining = available - F.sum(F.when(F.col("full"), capacity).otherwise(0)).over(
        full_window
    )
    uncapped_weight = F.sum(F.when(~F.col("full"), weight))
    cumulative = F.round(
        remaining
        * (uncapped_weight.over(running_window) / uncapped_weight.over(full_window))
    ).cast("long")
    nodes = nodes.withColumn("reached", F.coalesce(cumulative, F.lit(0)))
    allocation = F.least(
        F.col("reached") - F.lag("reached", 1, 0).over(sibling_window), capacity
    )
    return nodes.select(
        "path", F.when(F.col("full"), capacity).otherwise(allocation).alias("budget")
    )


def _epoch_order(seed: int, epoch_column: str) -> Column:
    return F.xxhash64(F.lit(seed), epoch_column, "draw")


def _find_cutoffs(doc_sizes: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Return each leaf's ``last_epoch``, its cutoff key ``cut`` and the tokens taken at the cutoff.

    To avoid a full sort, a leaf with n documents is split into sqrt(n) range buckets by sort key,
    and only the bucket in which the budget runs out is searched.
    """
    last_epoch = F.expr("(budget - 1) div supply").cast("int")
    last_epoch_budgets = budgets.select(
        "leaf",
        last_epoch.alias("last_epoch"),
        (F.col("budget") - last_epoch * F.col("supply")).alias("rest"),
        F.sqrt("documents").alias("stretches"),
    )
    bucketed = (
        lookup_join(doc_sizes, last_epoch_budgets, "leaf", "inner")
        .withColumn("cut", _epoch_order(seed, "last_epoch"))
        .withColumn("stretch", F.floor(F.col("cut") / 2.0**64 * F.col("stretches")))
    )
    boundary_buckets = materialize(
        _find_budget_boundary(bucketed, "stretch").drop("last_epoch", "rows")
    )
    candidates = lookup_join(
        bucketed.drop("rest"), boundary_buckets, ["leaf", "stretch"], "inner"
    )
    cutoffs = _find_budget_boundary(candidates, "cut")
    return cutoffs.withColumn("rest", F.ceil(F.col("rest") / F.col("rows"))).drop(
        "rows"
    )


def _find_budget_boundary(doc_sizes: DataFrame, order_by: str) -> DataFrame:
    """Find where each leaf's running token total reaches ``rest``, and the budget remaining there."""
    totals = doc_sizes.groupBy("leaf", "last_epoch", "rest", order_by).agg(
        F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_by)
    ) - F.col("tokens")
    remaining = totals.withColumn("rest", F.col("rest") - preceding_tokens)
    return remaining.filter(F.col("rest").between(1, F.col("tokens"))).drop("tokens")
