import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starkiln.llm.quality_rules import (
    STATISTICS,
    apply_quality_rules,
    learn_quality_rules,
)
from starkiln.llm.queries import held_out_for_quality, quality_verdicts
from starkiln.llm.trees import Condition, Examples, Rule, learn_decision_list
from starkiln.sources.inputs import read_input
from starkiln.sources.literal import literal_table
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
    words,
)


def brute_force_quality_metrics(text):
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_labels_df(spark, rows):
    return literal_table(spark, rows, "doc_id long, quality int")


def test_statistics_match_brute_force(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "a ",
        "a ",
        "a\n",
        "é😀\r\n",
        "<#> ",
        "\n",
        "A ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a " * 200_000,
        prose(150_000, 1) + prose(30, 1),
    ]
    rows = (
        apply_quality_rules(documents(spark, texts), [])
        .select("doc_id", *STATISTICS)
        .collect()
    )
    assert [row[1:] for row in sorted(rows)] == [
        brute_force_quality_metrics(text) for text in texts
    ]


def test_fixed_thresholds_at_boundary_values(spark):
    passage, filler = words(15, 1), words(70, 2)
    texts = [
        filler[:19],
        filler[:20],
        passage + filler + passage,
        passage + filler[1:] + passage,
    ]
    verdicts_df = apply_quality_rules(documents(spark, map(" ".join, texts)), [])
    assert [row.kept for row in sorted(verdicts_df.collect())] == [
        False,
        True,
        True,
        False,
    ]


def test_decision_list_learns_conjunction_and_single_condition_despite_label_noise():
    rng = np.random.default_rng(1)
    features = rng.random((6000, 3))
    true_labels = ((features[:, 0] > 0.6) & (features[:, 1] <= 0.5)) | (
        features[:, 2] > 0.9
    )
    examples = Examples(
        ["x", "y", "z"], features, true_labels ^ (rng.random(6000) < 0.03)
    )
    rules = learn_decision_list(
        examples[np.arange(3000)], min_support=10, min_precision=0.8
    )

    assert len(rules) <= 4 and all(len(rule.conditions) <= 3 for rule in rules)
    predicted = np.any([rule.holds(examples) for rule in rules], axis=0)
    assert (predicted == true_labels)[3000:].mean() > 0.98


def test_reports_first_matching_rule(spark):
    rules = [
        Rule(
            (
                Condition("symbols_per_word", True, 0.5),
                Condition("capital_share", False, 0.5),
            )
        ),
        Rule((Condition("symbols_per_word", True, 0.1),)),
    ]
    # The second and third texts are deliberately low quality.
    texts = [
        prose(50, 1),
        prose(50, 1).replace(" ", "# "),
        prose(50, 1).upper().replace(" ", "# "),
    ]
    verdicts_df = apply_quality_rules(documents(spark, texts), rules)
    assert [(row.kept, row.rejected_by) for row in sorted(verdicts_df.collect())] == [
        (True, None),
        (False, "symbols_per_word > 0.5 AND capital_share <= 0.5"),
        (False, "symbols_per_word > 0.1"),
    ]


def test_learns_and_applies_rules_on_edge_case_rows(spark):
    rows = [(n, prose(50, n) if n % 3 else prose(50, n).upper()) for n in range(60)]
    rows += [(100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        rows[1],
        (None, rows[1][1]),
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(60)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (100, 1),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    rules = learn_quality_rules(
        docs_df, with_clashing_columns(make_labels_df(spark, labels))
    )
    assert [[cond.feature for cond in rule.conditions] for rule in rules] == [
        ["capital_share"]
    ]

    verdicts = apply_quality_rules(docs_df, rules).collect()
    assert (len(verdicts), sum(row.kept for row in verdicts)) == (len(rows), 42)
    assert_columns_preserved(verdicts[0], replaced=["kept"])


def test_handles_empty_input(spark):
    assert (
        learn_quality_rules(documents(spark, []), make_labels_df(spark, [(1, 0)])) == []
    )
    assert (
        learn_quality_rules(documents(spark, [prose(50, 1)]), make_labels_df(spark, []))
        == []
    )
    assert apply_quality_rules(documents(spark, []), []).count() == 0


def test_classifies_held_out_documents_accurately_without_python_udf_or_shuffle(
    spark, medium_dir
):
    verdicts_df = quality_verdicts(spark, medium_dir)
    held_out_df = verdicts_df.filter(held_out_for_quality() & ~F.col("base_failed"))
    labelled_df = held_out_df.join(read_input(spark, medium_dir, "labels"), "doc_id")
    acceptance_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert acceptance_rates[1] > 0.97 and acceptance_rates[0] < 0.25

    plan = get_physical_plan(verdicts_df.filter("kept"), "formatted")
    assert not re.search("Python|Exchange", plan)
    assert plan.count("regexp_extract_all") == 1
