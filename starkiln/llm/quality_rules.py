"""Document quality filtering with a short, interpretable decision list learned from labels.

Statistics and rules are row-level built-in expressions, so they need no shuffle and no Python on
the executors. Words are split on ASCII whitespace.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.llm.documents import (
    WORD_PATTERN,
    pushdown_barrier,
    labelled_sample,
    unpack_row,
    pack_row,
)
from starkiln.llm.trees import Examples, Rule, first_matching_rule, learn_decision_list

# Base checks, applied regardless of the learned rules: the minimum word count, the maximum
# percentage of words in repeated n-grams, and the n-gram length in words.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

SYMBOL_PATTERN = "[#*$%&|<>]"

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Ratio features available to rules, as (numerator, denominator) count columns.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    min_support: int = 3,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rejection rules from ``labels``, which marks each ``doc_id`` as bad (0) or good (1).

    Samples up to ``max_examples`` labelled documents, then drops those that fail the base checks.
    A rule must match at least ``min_support`` bad documents with a precision of at least
    ``min_precision``. Null and conflicting labels are ignored. Returns no rules unless both classes
    are present.
    """
    sample_df = labelled_sample(docs, labels, label, max_examples)
    metrics_df = (
        _compute_quality_metrics(sample_df)
        .filter(~F.col("base_failed"))
        .withColumn("draw", F.col("row.draw"))
    )
    examples = Examples.draw(
        metrics_df, list(FEATURES), F.col("row.label") == 0, max_examples
    )
    return learn_decision_list(examples, min_support, min_precision)


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add text statistics, ``base_failed``, ``kept`` and ``rejected_by`` (the first matching rule).

    The statistics count words (``n_words``), their code points (``word_chars``), ``SYMBOL_PATTERN``
    matches (``n_symbols``), non-blank lines that duplicate an earlier one (``n_dup_lines``) and
    words covered by an n-gram that occurs more than once in the text (``n_repeat_words``).

    Null and empty texts have no words and so fail the base checks. Each row is evaluated
    independently on its full text, so duplicate rows get the same result and empty input yields
    empty output. Existing columns with the output names are overwritten; all others are preserved.
    """
    evaluated_df = _compute_quality_metrics(docs).withColumn(
        "rejected_by", first_matching_rule(rules)
    )
    return unpack_row(
        evaluated_df,
        **{name: F.col(name) for name in (*STATISTICS, "base_failed")},
        kept=~F.col("base_failed") & F.isnull("rejected_by"),
        rejected_by=F.col("rejected_by"),
    )


def _compute_quality_metrics(docs: DataFrame) -> DataFrame:
    text = F.coalesce("row.text", F.lit(""))

    def count_chars(char_class: str) -> Column:
        return F.octet_length(text) - F.octet_length(
            F.regexp_replace(text, f"{char_class}+", "")
        )

    tokenized_df = docs.select(pack_row()).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": count_chars(SYMBOL_PATTERN),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("repeats")),
        "n_capitals": count_chars("[A-Z]"),
        "n_digits": count_chars("[0-9]"),
        "n_stops": count_chars("[.!?]"),
    }
    metrics_df = _with_repeated_ngrams(tokenized_df).select(
        "row",
        pushdown_barrier(
            *(count.cast("long").alias(name) for name, count in counts.items())
        ),
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    ratios = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in FEATURES.items()
    }
    return metrics_df.withColumns({"base_failed": base_failed, **ratios})


def _with_repeated_ngrams(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted start indices of all repeated n-grams in ``words``.

    Sorting makes equal n-grams adjacent. Integer keys are sorted first, each with a hash in the
    high 32 bits and the start index in the low 32. Only n-grams that share a hash are then compared
    as text.
    """

    def ngram_at(start: Column) -> Column:
        return F.slice("words", start + 1, REPEAT_WINDOW)

    def encode_key(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(ngram_at(start)), 32) + start

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        text = F.array_join(ngram_at(start), " ")
        return F.struct(F.shiftright(key, 32), text.alias("text"), start.alias("start"))

    def find_adjacent_duplicates(array_col: str, key_fn) -> Column:
        return F.filter(
            array_col,
            lambda item, i: (key_fn(item) == key_fn(F.get(array_col, i - 1)))
            | (key_fn(item) == key_fn(F.get(array_col, i + 1))),
        )

    placeholders = F.array_repeat(
        F.lit(0), F.greatest(F.size("words") - REPEAT_WINDOW + 1, F.lit(0))
    )
    candidates = find_adjacent_duplicates("keys", lambda key: F.shiftright(key, 32))
    duplicates = find_adjacent_duplicates("windows", lambda ngram: ngram.text)
    return (
        df.withColumn("keys", F.sort_array(F.transform(placeholders, encode_key)))
        .withColumn("windows", F.sort_array(F.transform(candidates, decode_key)))
        .withColumn("repeats", F.sort_array(duplicates.start))
    )


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)
