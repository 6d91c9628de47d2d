import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from starkiln.llm.mixing import Level, allocate_budgets, mix_sources
from starkiln.llm.queries import DOMAIN_WEIGHTS, training_mix
from starkiln.llm.tokens import token_count
from starkiln.sources.inputs import read_input
from starkiln.sources.literal import literal_table
from tests.helpers import row_multiset, get_physical_plan
from tests.llm.corpus import assert_columns_preserved, with_clashing_columns

COLUMNS = "doc_id long, text string, lang string, source string"


def compute_budgets(spark, supplies, levels, total, max_epochs=1):
    rows = [(list(leaf), supply) for leaf, supply in supplies.items()]
    leaves_df = literal_table(spark, rows, "leaf array<string>, supply long")
    budget_rows = allocate_budgets(leaves_df, levels, total, max_epochs).collect()
    return {"".join(row.leaf): row.budget for row in budget_rows}


def compute_reference_budgets(supplies, weights, total, depth=0):
    """Allocate by weight, cap each group at its supply, and redistribute the remainder."""
    if depth == 3:
        return dict.fromkeys(supplies, total)
    capacity, allocated = Counter(), {}
    for leaf, supply in supplies.items():
        capacity[leaf[depth]] += supply
    while pending := capacity.keys() - allocated.keys():
        rate = (total - sum(allocated.values())) / sum(
            weights[name] for name in pending
        )
        capped = {
            name: capacity[name]
            for name in pending
            if capacity[name] < rate * weights[name]
        }
        allocated |= capped or {name: rate * weights[name] for name in pending}
    budgets = {}
    for name, share in allocated.items():
        subtree = {
            leaf: supply for leaf, supply in supplies.items() if leaf[depth] == name
        }
        budgets |= compute_reference_budgets(subtree, weights, share, depth + 1)
    return budgets


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    levels = [Level("lang"), Level("source")]
    supplies = {"ax": 10, "ay": 500, "bx": 500, "by": 500}
    assert compute_budgets(spark, supplies, levels, 200) == {
        "ax": 10,
        "ay": 90,
        "bx": 50,
        "by": 50,
    }
    supplies["ay"] = 30
    assert compute_budgets(spark, supplies, levels, 200) == {
        "ax": 10,
        "ay": 30,
        "bx": 80,
        "by": 80,
    }


def test_path_weight_overrides_name_weight_and_max_epochs_caps_budgets(spark):
    levels = [Level("lang", {"c": 0}), Level("source", {("b", "x"): 1, "x": 0})]
    budgets = compute_budgets(
        spark, dict.fromkeys(["ax", "ay", "bx", "cy"], 11), levels, 10**15, 2.5
    )
    assert budgets == {"ax": 0, "ay": 27, "bx": 27, "cy": 0}


@pytest.mark.parametrize("total", [7, 30_011, 10**13 + 7])
def test_budgets_match_reference_implementation(spark, total):
    rng = random.Random(total)
    weights = {"a": 0.1, "b": 0.3, "c": 0.7}
    leaves = [x + y + z for x in weights for y in weights for z in weights]
    supplies = {leaf: int(total * rng.random() ** 4 / 2) + 1 for leaf in leaves}
    budgets = compute_budgets(spark, supplies, [Level("any", weights)] * 3, total)
    assert sum(budgets.values()) == total
    assert budgets == pytest.approx(
        compute_reference_budgets(supplies, weights, total), abs=3
    )


def test_many_siblings_get_even_budgets_regardless_of_partitioning(spark, as_if_large):
    # A third of the 60,000 hosts cannot fill their allocation; the rest have equal supply.
    supply = (
        F.when(F.col("id") % 3 == 0, 1 + F.col("id") % 2).otherwise(50).alias("supply")
    )
    hosts_df = spark.range(60_000).select(
        F.array(F.col("id").cast("string")).alias("leaf"), supply
    )
    levels = [Level("host")]
    total = 30_000 + 7 * 40_000 + 12_345

    budget_rows = allocate_budgets(hosts_df, levels, total, 1).collect()
    counts = Counter((row.supply, row.budget) for row in budget_rows)
    assert counts == {
        (1, 1): 10_000,
        (2, 2): 10_000,
        (50, 7): 40_000 - 12_345,
        (50, 8): 12_345,
    }
    repartitioned_rows = allocate_budgets(
        hosts_df.repartition(3), levels, total, 1
    ).collect()
    assert sorted(repartitioned_rows) == sorted(budget_rows)


def test_each_leaf_samples_prefix_of_seeded_epoch_order(spark, as_if_large):
    rows = [
        (n, "w " * (1 + n % 9), "en", "rare" if n < 30 else "hot") for n in range(400)
    ]
    docs_df = literal_table(spark, rows, COLUMNS)
    levels = [Level("source")]

    def get_ordered_samples(mixed_rows, source):
        return sorted(
            (row.epoch, row.epoch_order, row.doc_id, row.n_taken)
            for row in mixed_rows
            if row.source == source
        )

    all_rows = mix_sources(docs_df, levels, 10**6, max_epochs=3, seed=5).collect()
    mixed_rows = mix_sources(
        docs_df.repartition(5), levels, 700, max_epochs=3, seed=5
    ).collect()
    for source, last_epoch in [("rare", 2), ("hot", 0)]:
        samples, all_samples = get_ordered_samples(
            mixed_rows, source
        ), get_ordered_samples(all_rows, source)
        assert sum(row[3] for row in samples) == 350 and samples[-1][0] == last_epoch
        assert samples[:-1] == all_samples[: len(samples) - 1]
        assert samples[-1][:3] == all_samples[len(samples) - 1][:3]
    doc_ids = [row[2] for row in get_ordered_samples(all_rows, "rare")]
    assert doc_ids[:30] != doc_ids[30:60] and sorted(doc_ids[:30]) == list(range(30))
    reseeded_rows = mix_sources(docs_df, levels, 700, max_epochs=3, seed=6).collect()
    assert {row.doc_id for row in reseeded_rows} != {row.doc_id for row in mixed_rows}


def test_handles_edge_case_rows(spark):
    nonblank_rows = [
        (1, "a b", None, None),
        (None, "c", "en", None),
        *[(2, "w " * 300_000, "en", "s")] * 2,
    ]
    docs_df = literal_table(
        spark, [*nonblank_rows, (3, None, "en", "s"), (4, " ", "de", "t")], COLUMNS
    )
    mixed_df = mix_sources(
        with_clashing_columns(docs_df), [Level("lang"), Level("source")], max_epochs=1
    )
    rows = mixed_df.collect()
    assert row_multiset([row[:4] for row in rows]) == row_multiset(nonblank_rows)
    assert sorted(row.n_taken for row in rows) == [1, 2, 300_000, 300_000]
    assert_columns_preserved(rows[0], replaced=["leaf", "epoch", "n_tokens"])


def test_handles_precomputed_token_counts_and_empty_input(spark):
    docs_df = literal_table(spark, [(10, None, "en", "s")], COLUMNS)
    mixed_df = mix_sources(docs_df, [Level("lang")], 14, tokens="doc_id")
    assert row_multiset(mixed_df.select("epoch", "n_taken")) == row_multiset(
        [(0, 10), (1, 4)]
    )
    assert mix_sources(docs_df.limit(0), [Level("lang")]).count() == 0


def test_budget_uses_token_counts_from_tokenizer(spark, tmp_path):
    # Synthetic vocabulary: "ab" is one token, and each remaining letter is its own token.
    tokenizer = Tokenizer(BPE({"a": 0, "b": 1, "ab": 2}, [("a", "b")]))
    tokenizer.enable_truncation(3)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    rows = [(1, "ab" * 9, "en", "s"), (2, "bba", "de", "s"), (3, None, "de", "s")]

    token_counts = token_count(spark, str(tmp_path / "tokenizer.json"))
    mixed_df = mix_sources(
        literal_table(spark, rows, COLUMNS), [Level("lang")], tokens=token_counts
    )

    actual_df = mixed_df.select("doc_id", "n_tokens", "n_taken")
    assert row_multiset(actual_df) == row_multiset([(1, 9, 6), (2, 3, 3), (2, 3, 3)])


def test_training_mix_matches_domain_weights_without_shuffling_text(spark, medium_dir):
    doc_rows = read_input(spark, medium_dir, "documents").collect()
    total = sum(len(row.text.encode().split()) for row in doc_rows)
    domain_tokens = Counter()
    mixed_df = training_mix(spark, medium_dir)
    for row in mixed_df.collect():
        domain_tokens[row.domain] += row.n_taken
    assert domain_tokens.total() == total
    assert domain_tokens == pytest.approx(
        {d: total * w / 100 for d, w in DOMAIN_WEIGHTS.items()}, abs=1
    )
    assert "hashpartitioning" not in get_physical_plan(mixed_df)
