"""Exact Jaccard similarity self-join on word shingles, using blocked sparse matrix multiplication.

Given the document-shingle matrix A, A @ A.T holds the overlap of every document pair. Nearly all
overlaps are too small to matter, so candidates are pruned using bounds derived from set sizes.
For a threshold t:

- A row with n shingles must share at least t * n of them with other rows, or it is dropped.
- At least t * n shingles must remain from the first column it shares with a match (prefix
  filtering). Rows are therefore blocked together only if they share a leading, rare column.
- Within a block, rows of sizes m and n are linked if their overlap is >= t * (m + n) / (1 + t).

Identical rows are deduplicated before multiplication. Large blocks are split into bounded tiles
distributed across the cluster. Each tile returns a spanning forest and link counts, not all pairs.

Most tiles of a dense group can be skipped. When counting links, rows close enough to the group's
consensus form a clique, whose size determines their link counts. Otherwise, all rows are first
compared with one band, and those that join the largest component need no further mutual comparison.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkiln.llm.documents import unpack_row, pack_row, with_duplicate_group_totals
from starkiln.llm.shingle_matrix import build_shingle_matrix
from starkiln.operators.dedupe import latest_per_key
from starkiln.operators.graph import connected_components
from starkiln.operators.joins import lookup_join, union_by_name
from starkiln.sources.scratch import materialize

# When sizing tiles, each row counts once, plus once more per this many columns.
_COLUMNS_PER_TILE_ROW = 1024
_COLUMN_BATCH_SIZE = 1024


def jaccard_components(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    tile_rows: int = 512,
    block_bytes: int = 6 << 20,
    crowd: int = 50_000,
) -> DataFrame:
    """Cluster documents by linking those with shingle Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is ``words`` consecutive
    words, or the entire text if shorter. Returns each ``doc_id`` with ``n_shingles``,
    ``component_id`` (the smallest id in its connected component) and ``n_links`` to other documents.
    Disabling ``count_links`` omits ``n_links`` and avoids work quadratic in group size for groups
    that are connected but not cliques.

    Null texts and texts without words have no links. Long texts are not truncated. Rows sharing an
    id are treated as one document with the union of their shingles. Rows with a null id cannot be
    referenced and are excluded. Other columns are ignored, and empty input returns no rows. The
    last three parameters limit the work per task and do not affect the result.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle has at least one word, and the threshold lies in (0, 1]"
        )
    bounds = _JaccardBounds(
        *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    matrix = materialize(
        _mark_duplicate_rows(
            build_shingle_matrix(docs, words, block_bytes, crowd), bounds
        )
    )
    distinct_rows = materialize(_distinct_rows(matrix, bounds))
    members = _assign_blocks(distinct_rows, tile_rows)
    node_stats = distinct_rows.select("kind", "node", "copies")
    output_columns = [F.coalesce("root", "node", "doc_id").alias("component_id")]
    if count_links:
        edges = _find_similarity_edges(members, bounds, tile_rows)
        link_counts = edges.groupBy(F.col("source").alias("node")).agg(
            F.sum("links").alias("links")
        )
        node_stats = node_stats.join(link_counts, "node", "left")
        roots = connected_components(edges)
        output_columns.append(
            (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")).alias("n_links")
        )
    else:
        roots = _components_without_link_counts(members, bounds, tile_rows)
    node_stats = node_stats.join(roots, "node", "left")
    doc_stats = lookup_join(matrix.select("doc_id", "size", "kind"), node_stats, "kind")
    return doc_stats.select(
        "doc_id", F.col("size").alias("n_shingles"), *output_columns
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each component.

    Among rows sharing an id, the one whose text sorts first is kept. Rows with a null id or no
    words are kept. All columns are preserved unchanged, and empty input returns no rows.
    """
    components = jaccard_components(docs, words, threshold, count_links=False)
    canonical_ids = components.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    rows = docs.select(pack_row(), "doc_id")
    id_window = Window.partitionBy("doc_id").orderBy(F.col("row.text").asc_nulls_last())
    ranked = rows.join(canonical_ids, "doc_id", "semi").withColumn(
        "place", F.row_number().over(id_window)
    )
    null_id_rows = rows.filter(F.isnull("doc_id"))
    return unpack_row(
        ranked.filter(F.col("place") == 1)
        .select("row")
        .union(null_id_rows.select("row"))
    )


@dataclass(frozen=True)
class _JaccardBounds:
    """Similarity bounds for a Jaccard threshold of ``part / whole``, using integer arithmetic."""

    part: int
    whole: int

    def is_enough(self, n_shared: Column, size: Column) -> Column:
        """Return whether ``n_shared`` shingles could meet the threshold for a row of this size."""
        return n_shared * self.whole >= size * self.part

    def is_link(self, overlap, size_sum):
        """Return whether a pair's overlap meets the threshold. Accepts columns or arrays."""
        return overlap * (self.whole + self.part) >= size_sum * self.part

    def is_central(self, distance: Column, size: Column) -> Column:
        """Return whether a row is so close to a reference set that all such rows form a clique."""
        return distance * (self.whole + self.part) <= size * (self.whole - self.part)

    def multiply(self, tile: pa.Table) -> pa.Table:
        """Return each linked node with its component's smallest node and its link count in a tile."""
        tile = tile.sort_by("node")
        node, size, copies, band, group = (
            tile[name].to_numpy()
            for name in ("node", "size", "copies", "band", "group")
        )
        low_band = tile["low"][0].as_py()
        high_band = tile["high"][0].as_py()
        left = np.flatnonzero(band == low_band)
        right = np.flatnonzero(band == high_band)

        overlaps = _weighted_overlap(
            tile["names"], pc.list_flatten(tile["weights"]).to_numpy(), left, right
        )
        adjacency = self.is_link(overlaps, size[left, None] + size[right])
        # Count a pair that shares several blocks only in the block with the smallest leader.
        adjacency &= _weighted_overlap(tile["earlier_leaders"], 1, left, right) == 0
        adjacency &= group[left, None] != group[right]
        if low_band == high_band:
            adjacency &= left[:, None] < right

        link_counts = np.zeros(len(node), np.int64)
        link_counts[left] += adjacency @ copies[right]
        link_counts[right] += copies[left] @ adjacency
        left_matches, right_matches = np.nonzero(adjacency)
        roots = _find_component_roots(
            len(node), left[left_matches], right[right_matches]
        )
        return pa.table(
            {"source": node, "target": node[roots], "links": link_counts}
        ).filter(link_counts > 0)


def _mark_duplicate_rows(matrix: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Assign identical, linked rows the same ``kind`` hash; null ``columns`` if a row cannot link."""
    size, n_shared = F.col("size"), F.col("shared")
    total_weight = F.aggregate(
        "columns.weight", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    links_to_duplicates = (size > 0) & bounds.is_link(n_shared, 2 * size)
    content_key = F.when(
        links_to_duplicates, F.struct("size", "columns.name").cast("string")
    )
    return matrix.withColumn("shared", total_weight).withColumns(
        {
            "kind": F.unhex(
                F.md5(F.coalesce(content_key, F.col("doc_id").cast("string")))
            ),
            "columns": F.when(
                (size > 0) & bounds.is_enough(n_shared, size), F.col("columns")
            ),
        }
    )


def _distinct_rows(matrix: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Deduplicate by ``kind`` and add blocking keys: the ``leaders`` of a row's rarest columns."""

    def make_state(remaining: Column, length: Column) -> Column:
        return F.struct(remaining.alias("rest"), length.alias("rare"))

    def extend_prefix(acc: Column, column: Column) -> Column:
        increment = bounds.is_enough(acc.rest, F.col("size")).cast("int")
        return make_state(acc.rest - column.weight, acc.rare + increment)

    prefix_length = F.aggregate(
        "columns", make_state(F.col("shared"), F.lit(0)), extend_prefix
    ).rare
    return (
        matrix.filter(F.isnotnull("columns"))
        .groupBy("kind")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("size", "shared", "columns")),
        )
        .select(
            "kind",
            "node",
            "copies",
            "size",
            F.col("columns.name").alias("names"),
            F.col("columns.weight").alias("weights"),
            F.array_distinct(F.slice("columns.leader", 1, prefix_length)).alias(
                "leaders"
            ),
        )
    )


def _assign_blocks(distinct_rows: DataFrame, tile_rows: int) -> DataFrame:
    """Emit each row once per shared block, hashed to one ``band`` of that block's ``bands``."""
    load = 1 + F.size("names") / _COLUMNS_PER_TILE_ROW
    members = distinct_rows.drop("kind").withColumns(
        {"leader": F.explode("leaders"), "load": load}
    )
    return (
        with_duplicate_group_totals(
            members, ["leader"], ["node"], total=(F.sum, F.col("load"))
        )
        .withColumn("bands", F.ceil(F.col("total") / tile_rows))
        .withColumns({"band": F.pmod(F.hash("node"), "bands"), "open_bands": F.lit(1)})
    )


def _find_similarity_edges(
    members: DataFrame, bounds: _JaccardBounds, tile_rows: int
) -> DataFrame:
    """Return edges spanning the similarity graph. Sum ``links`` by ``source`` for link counts."""
    large_blocks = materialize(members.filter(F.col("bands") > 1))
    if large_blocks.isEmpty():
        return _multiply_tiles(members.withColumn("group", F.col("node")), bounds)
    cliques = materialize(_find_cliques(large_blocks, bounds))
    blocks = [
        _with_groups(members.filter(F.col("bands") == 1), cliques),
        _isolate_largest_groups(_with_groups(large_blocks, cliques), tile_rows),
    ]
    return _multiply_tiles(union_by_name(blocks), bounds).union(cliques)


def _components_without_link_counts(
    members: DataFrame, bounds: _JaccardBounds, tile_rows: int
) -> DataFrame:
    edges = _multiply_tiles(members.withColumn("group", F.col("node")), bounds)
    roots = connected_components(edges)
    large_blocks = materialize(members.filter(F.col("bands") > 1))
    if large_blocks.isEmpty():
        return roots
    new_edges = _multiply_tiles(
        _isolate_largest_groups(_with_groups(large_blocks, roots), tile_rows), bounds
    )
    return connected_components(
        new_edges.drop("links").union(roots.select("node", "root"))
    )


def _find_cliques(members: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Return ``node``, ``root`` and ``links`` for rows close to their largest block's consensus.

    A block's consensus is the set of columns present in a majority of its rows.
    """
    primary_blocks = latest_per_key(members, ["node"], ["members", "leader"])
    member_columns = ["leader", "node", "size", "copies"]
    entries = primary_blocks.select(
        *member_columns, "members", F.inline(F.arrays_zip("names", "weights"))
    )
    consensus = (
        entries.groupBy("leader", "members", "names", "weights")
        .count()
        .filter(2 * F.col("count") > F.col("members"))
        .select(
            "leader",
            "names",
            F.sum("weights").over(Window.partitionBy("leader")).alias("all"),
        )
    )
    central_rows = (
        lookup_join(entries, materialize(consensus), ["leader", "names"], "inner")
        .groupBy(*member_columns, "all")
        .agg(F.sum("weights").alias("agreed"))
        .filter(
            bounds.is_central(
                F.col("size") + F.col("all") - 2 * F.col("agreed"), F.col("size")
            )
        )
    )
    aggregations = {"root": (F.min, F.col("node")), "total": (F.sum, F.col("copies"))}
    cliques = with_duplicate_group_totals(
        materialize(central_rows), ["leader"], ["node"], **aggregations
    )
    return cliques.select(
        "node", "root", (F.col("total") - F.col("copies")).alias("links")
    )


def _with_groups(members: DataFrame, roots: DataFrame) -> DataFrame:
    joined = members.join(roots.select("node", "root"), "node", "left")
    return joined.withColumn("group", F.coalesce("root", "node"))


def _isolate_largest_groups(members: DataFrame, tile_rows: int) -> DataFrame:
    """Move each block's largest ``group`` to trailing bands that are compared only with open bands."""
    largest_groups = (
        members.groupBy("leader", "group")
        .agg(F.sum("load").alias("load"))
        .groupBy("leader")
        .agg(F.max(F.struct("load", "group")).alias("main"))
    )
    closed_bands = F.ceil(F.col("main.load") / tile_rows)
    open_bands = F.ceil((F.col("total") - F.col("main.load")) / tile_rows)
    band = F.when(
        F.col("group") == F.col("main.group"),
        open_bands + F.pmod(F.hash("node"), closed_bands),
    )
    return (
        lookup_join(members, materialize(largest_groups), "leader")
        .filter(open_bands > 0)
        .withColumns({"open_bands": open_bands, "bands": open_bands + closed_bands})
        .withColumn("band", band.otherwise(F.pmod(F.hash("node"), open_bands)))
    )


def _multiply_tiles(members: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Multiply a block's first ``open_bands`` by all its bands and materialize the spanning forests.

    Links within a ``group`` are already known and are skipped.
    """
    n_partner_bands = F.when(F.col("band") < F.col("open_bands"), F.col("bands"))
    partner_bands = F.sequence(F.lit(0), F.coalesce(n_partner_bands, "open_bands") - 1)
    return materialize(
        members.withColumn("other", F.explode(partner_bands))
        .select(
            "leader",
            F.least("band", "other").alias("low"),
            F.greatest("band", "other").alias("high"),
            "band",
            "group",
            "node",
            "copies",
            "size",
            "names",
            "weights",
            F.filter("leaders", lambda other: other < F.col("leader")).alias(
                "earlier_leaders"
            ),
        )
        .groupBy("leader", "low", "high")
        .applyInArrow(
            lambda tile: bounds.multiply(tile), "source long, target long, links long"
        )
    )


def _weighted_overlap(
    column_ids: pa.ChunkedArray,
    weights: np.ndarray | int,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Compute the weighted overlap of each left and right row, accumulating over column batches."""
    row_indices = pc.list_parent_indices(column_ids).to_numpy()
    _, column_indices = np.unique(
        pc.list_flatten(column_ids).to_numpy(), return_inverse=True
    )
    n_columns = column_indices.max(initial=-1) + 1
    column_weights = np.zeros(n_columns)
    column_weights[column_indices] = weights

    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        end = min(start + _COLUMN_BATCH_SIZE, n_columns)
        in_batch = (column_indices >= start) & (column_indices < end)
        batch = np.zeros((len(column_ids), end - start))
        batch[row_indices[in_batch], column_indices[in_batch] - start] = 1
        overlaps += (batch[left] * column_weights[start:end]) @ batch[right].T
    return overlaps.astype(np.int64)


def _find_component_roots(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    roots = np.arange(n_nodes)
    while sources.size:
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[sources] != roots[targets]
        sources = roots[sources[unmerged]]
        targets = roots[targets[unmerged]]
    return roots
