"""Graph algorithms as iterative joins. Edges have the columns ``source`` and ``target``.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation
after an executor loss to one iteration.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starkiln.operators.joins import lookup_join, union_by_name
from starkiln.session import shuffle_partitions
from starkiln.sources.scratch import materialize

_RANK_STEPS_PER_PASS = 6

_HOP_BITS = 20
_MAX_HOPS = 1 << _HOP_BITS


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots get no row.

    Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). The edge count never grows, and long paths
    converge in a logarithmic number of iterations.
    """
    parent_edges = materialize(
        edges.filter(F.col("source") != F.col("target"))
        .select(
            F.greatest("source", "target").alias("node"),
            F.least("source", "target").alias("root"),
        )
        .distinct()
    )
    while True:
        parent_edges, large_star_changes = _large_star(parent_edges)
        parent_edges, small_star_changes = _small_star(parent_edges)
        if not large_star_changes and not small_star_changes:
            return parent_edges


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    With probability ``damping`` the random walk follows an edge in proportion to its ``weight``;
    otherwise, and always from a dangling node, it teleports to a random node. Iteration stops when
    the total absolute change in scores falls below ``tolerance``.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("_outflow"))
    prob = (damping * F.col("weight") / F.col("_outflow")).alias("chance")
    transitions = materialize(
        lookup_join(edges, out_weights, "source").select("source", "target", prob)
    )
    nodes = materialize(nodes.select("node"))
    node_count = nodes.count()
    scores = nodes.withColumn("score", F.lit(1 / max(node_count, 1)))
    if not node_count:
        return scores

    while True:
        # Mass not propagated along edges is spread uniformly. It is computed once per outer pass.
        teleport_mass = 1 - (
            _rank_contributions(scores, transitions).agg(F.sum("score")).first()[0] or 0
        )
        teleports = nodes.withColumn("score", F.lit(teleport_mass / node_count))
        new_scores = scores
        for _ in range(_RANK_STEPS_PER_PASS):
            contributions = union_by_name(
                [_rank_contributions(new_scores, transitions), teleports]
            )
            new_scores = contributions.groupBy("node").agg(
                F.sum("score").alias("score")
            )

        metrics = Observation()
        compared = new_scores.join(
            scores.withColumnRenamed("score", "_before"), "node"
        ).observe(
            metrics,
            F.sum("score").alias("mass"),
            F.sum(F.abs(F.col("score") - F.col("_before"))).alias("movement"),
        )
        materialized = materialize(compared.drop("_before"))
        scores = materialized.withColumn("score", F.col("score") / metrics.get["mass"])
        if metrics.get["movement"] < tolerance:
            return scores


def all_pairs_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` per reachable node pair, breaking ties by fewest hops (``legs``).

    Edges must have a positive integer ``cost``. Each iteration doubles the maximum hop count. A
    shortest path of more than n hops starts with a shortest path of exactly n, so only those are
    extended. The output is quadratic in the node count, so use it only on lookup-sized node sets.
    """
    # Pack cost into the high bits and hops into the low bits, so that lengths can be added and
    # the minimum is the shortest path.
    length = F.col("length")
    hops = F.col("length") % _MAX_HOPS

    def keep_shortest(paths: DataFrame) -> DataFrame:
        without_loops = paths.filter(F.col("source") != F.col("target"))
        return without_loops.groupBy("source", "target").agg(
            F.min(length).alias("length")
        )

    paths, hop_limit = (
        keep_shortest(
            edges.withColumn("length", F.col("cost").cast("long") * _MAX_HOPS + 1)
        ),
        1,
    )
    num_partitions = shuffle_partitions(edges.sparkSession)
    while True:
        metrics = Observation()
        paths = materialize(paths.observe(metrics, F.max(hops).alias("legs")))
        if metrics.get["legs"] != hop_limit:
            cost = F.shiftright(length, _HOP_BITS).alias("cost")
            return paths.select(
                "source", "target", cost, hops.cast("int").alias("legs")
            )
        prefixes = paths.filter(hops == hop_limit).toDF("source", "_via", "_head")
        joined = prefixes.repartition(num_partitions, "source").join(
            paths.withColumnRenamed("source", "_via"), "_via"
        )
        extended = joined.withColumn("length", F.col("_head") + length)
        paths, hop_limit = (
            keep_shortest(union_by_name([paths, extended])),
            2 * hop_limit,
        )


def _rank_contributions(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    # Each step leaves the scores partitioned by node, so this join does not reshuffle them.
    joined = transitions.join(
        scores.withColumnRenamed("node", "source").hint("shuffle_hash"), "source"
    )
    return joined.select("target", F.col("score") * F.col("chance")).toDF(
        "node", "score"
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("_lowest"))


def _large_star(edges: DataFrame) -> tuple[DataFrame, int]:
    """Run a large-star step: link each node to the smallest parent of its parent."""
    joined = lookup_join(
        edges, _min_parents(edges).withColumnRenamed("node", "root"), "root"
    )
    changed = F.isnotnull("_lowest").alias("_moved")
    return _materialize_edges(
        joined.select("node", F.coalesce("_lowest", "root").alias("root"), changed)
    )


def _small_star(edges: DataFrame) -> tuple[DataFrame, int]:
    """Run a small-star step: link each node and its other parents to its smallest parent."""
    changed = F.col("root") != F.col("_lowest")
    relinked = lookup_join(edges, _min_parents(edges), "node").groupBy(
        F.when(changed, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("_lowest").alias("root"),
    )
    return _materialize_edges(relinked.agg(F.bool_or(changed).alias("_moved")))


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    metrics = Observation()
    materialized = materialize(
        edges.observe(metrics, F.count_if("_moved").alias("moved")).drop("_moved")
    )
    return materialized, metrics.get["moved"]
