import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starkiln.operators import sampling
from starkiln.operators.graph import all_pairs_shortest_paths, connected_components
from starkiln.operators.keys import number_rows
from starkiln.operators.kmeans import kmeans
from starkiln.operators.quantiles import exact_quantiles
from starkiln.sources.literal import literal_table
from tests.helpers import row_multiset, get_physical_plan


def test_exact_quantiles_use_nearest_rank(spark):
    rng = random.Random(6)
    groups = {
        size: sorted(rng.choices(range(20), k=size)) for size in (1, 2, 4, 10, 101)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in (*values, None)
    ]
    probabilities = {
        "low": Fraction(1, 4),
        "middle": Fraction(1, 2),
        "high": Fraction(9, 10),
    }
    df = literal_table(spark, [*rows, (0, None)], "size int, value int")

    expected = [
        (size, size, *(values[math.ceil(size * p) - 1] for p in probabilities.values()))
        for size, values in groups.items()
    ]
    result_df = exact_quantiles(df, ["size"], "value", probabilities)
    assert row_multiset(result_df) == row_multiset(
        [*expected, (0, 0, None, None, None)]
    )


POPULATION = [("big", n) for n in range(901)] + [("copies", 0)] * 55 + [(None, 1)]


def draw(spark, rows, seed=0):
    df = literal_table(spark, rows, "stratum string, n int")
    return sampling.stratified_sample(df, ["stratum"], one_in=10, seed=seed).collect()


def test_stratified_sample_has_exact_size_and_depends_only_on_rows_and_seed(
    spark, monkeypatch
):
    sample = draw(spark, POPULATION)

    assert Counter(row.stratum for row in sample) == {"big": 91, "copies": 6, None: 1}
    assert sum(row.weight for row in sample) == pytest.approx(len(POPULATION))
    assert row_multiset([row[:2] for row in sample]) <= row_multiset(POPULATION)
    assert row_multiset(draw(spark, POPULATION, seed=1)) != row_multiset(sample)

    monkeypatch.setattr(sampling, "FIRST_MARGIN", 0.0)
    assert row_multiset(draw(spark, POPULATION[::-1])) == row_multiset(sample)


def test_stratified_sample_shuffles_only_candidates_and_samples_duplicates_independently(
    spark, tmp_path, monkeypatch
):
    spark.range(20_000).select((F.col("id") % 2).alias("n")).write.parquet(
        f"{tmp_path}/rows"
    )
    df = spark.read.parquet(f"{tmp_path}/rows").withColumn(
        "place", sampling.file_row_hash()
    )
    candidate_dfs = []

    def spy(candidate_df, *args, **kwargs):
        candidate_dfs.append(candidate_df)
        return number_rows(candidate_df, *args, **kwargs)

    monkeypatch.setattr(sampling, "number_rows", spy)
    sample_df = sampling.stratified_sample(
        df.withColumn("all", F.lit(0)), ["all"], 100, seed=0
    )

    assert 70 < sample_df.filter("n = 0").count() < 130
    assert candidate_dfs[0].count() < 400
    assert "hashpartitioning" not in get_physical_plan(candidate_dfs[0])


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = random.Random(7).sample(range(100, 140), 40)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 560)), (3, 3)]

    result_df = connected_components(
        literal_table(spark, edges, "source bigint, target bigint")
    )

    expected = [(node, 100) for node in range(101, 140)]
    expected += [(node, 500) for node in (*range(501, 560), 999)]
    assert row_multiset(result_df) == row_multiset(expected)


def test_shortest_paths_handles_long_paths_and_breaks_ties_by_fewest_hops(spark):
    edges = [(n, n + 1, 1) for n in range(11)] + [(0, 2, 2), (0, 11, 50)]

    result_df = all_pairs_shortest_paths(
        literal_table(spark, edges, "source int, target int, cost int")
    )

    pairs = [(a, b) for a in range(12) for b in range(a + 1, 12)]
    assert row_multiset(result_df) == row_multiset(
        [(a, b, b - a, b - a - (a == 0 and b >= 2)) for a, b in pairs]
    )


def test_kmeans_returns_no_more_clusters_than_distinct_points(spark):
    rows = [(1, [5.0, 5.0], 1), (2, [0.0, 1.0], 9), (3, [5.0, 5.0], 1)]
    points_df = literal_table(spark, rows, "key int, at array<double>, size int")

    result_df = kmeans(points_df, "key", "at", 4, "size").select(
        "key", "cluster_no", "centre_distance"
    )

    assert row_multiset(result_df) == row_multiset(
        [(1, 0, 0.0), (2, 1, 0.0), (3, 0, 0.0)]
    )
