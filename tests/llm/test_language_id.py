import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starkiln.errors import JobError
from starkiln.llm.language_id import (
    CHUNK_BYTES,
    Automaton,
    count_phrases,
    identify_languages,
    build_suffix_automaton,
    train_languages,
)
from starkiln.llm.queries import predicted_languages
from starkiln.sources.inputs import read_input
from starkiln.sources.literal import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    with_clashing_columns,
    words,
)

# Alphabets of synthetic test languages. Repeating a letter increases its sampling weight.
ALPHABETS = {
    "soft": "aaaeeillmmnk",
    "hard": "kkkrrttooaln",
    "other": "абвгдежз",
    "tiny": "語言文字",
}


def generate_text(language, num_words, seed):
    return " ".join(words(num_words, seed, ALPHABETS[language]))


@pytest.fixture(scope="module")
def labelled(spark):
    doc_counts = {"soft": 900, "hard": 40, "other": 40, "tiny": 1}
    rows = [
        (n, generate_text(lang, 40, n), lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    rows += [
        (None, None, "soft"),
        (1, "123", "digits"),
        (2, "unlabelled", None),
        *rows[-1:] * 50,
    ]
    docs_df = literal_table(spark, rows, "doc_id long, text string, lang string")
    return with_clashing_columns(docs_df)


@pytest.fixture(scope="module")
def automata(labelled):
    return train_languages(labelled, passages=100)


@settings(max_examples=150, deadline=None)
@given(
    st.text("ab ", min_size=1, max_size=60),
    st.lists(st.text("abc", min_size=1), min_size=1),
)
def test_phrase_counts_match_greedy_search(training_text, texts):
    def count_phrases_greedily(text):
        num_phrases = 0
        for start in range(0, len(text), CHUNK_BYTES):
            remaining = text[start : start + CHUNK_BYTES]
            while remaining:
                length = next(
                    (
                        n
                        for n in range(1, len(remaining))
                        if remaining[:n] not in training_text
                    ),
                    len(remaining),
                )
                remaining, num_phrases = remaining[length:], num_phrases + 1
        return num_phrases

    texts = [*texts, texts[0] * 200]
    automaton = Automaton(
        "any", len(training_text), build_suffix_automaton(training_text.encode())
    )
    counts = count_phrases([automaton], pa.array(texts))
    assert list(counts[0]) == [count_phrases_greedily(f" {text} ") for text in texts]


def test_identifies_languages_with_imbalanced_training_data(spark, automata):
    assert [automaton.language for automaton in automata] == sorted(ALPHABETS)
    texts = [generate_text(lang, 30, -1).upper() for lang in ALPHABETS]
    rows = sorted(identify_languages(documents(spark, texts), automata).collect())
    assert [row.lang_pred for row in rows] == list(ALPHABETS)
    assert all(0.9 < row.score <= 1 for row in rows)


def test_long_text_is_classified_without_truncation(spark, automata):
    text = f"{generate_text('soft', 5000, 1)} {generate_text('hard', 800_000, 2)}"
    assert (
        identify_languages(documents(spark, [text]), automata).first().lang_pred
        == "hard"
    )


def test_handles_edge_case_rows(spark, automata):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, (None, "x"), (None, "x")], partitions=5
    )
    rows = identify_languages(with_clashing_columns(docs_df), automata).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in ALPHABETS and 0 < row.score <= 1) == has_letter
        assert ((row.lang_pred, row.score) == ("und", 0)) != has_letter
    assert_columns_preserved(rows[0], replaced=["score"])


def test_handles_truncated_utf8_character(spark, automata):
    # Deliberately truncate the last multibyte character, as substring removal can do.
    text_col = (
        F.lit(generate_text("other", 20, 1).encode()[:-1]).cast("string").alias("text")
    )
    assert (
        identify_languages(spark.range(1).select(text_col), automata).first().lang_pred
        == "other"
    )


def test_tie_resolves_to_first_language(spark):
    identical_automata = [
        Automaton(lang, 5, build_suffix_automaton(b" abc ")) for lang in ("one", "two")
    ]
    assert identify_languages(documents(spark, ["abc"]), identical_automata).first()[
        2:
    ] == ("one", 0.5)


def test_handles_empty_inputs_and_rejects_too_many_languages(spark, labelled, automata):
    assert identify_languages(documents(spark, []), automata).count() == 0
    untrained_result_df = identify_languages(
        documents(spark, ["abc"]), train_languages(labelled.limit(0))
    )
    assert untrained_result_df.first()[2:] == ("und", 0)
    with pytest.raises(JobError):
        train_languages(labelled, max_languages=3)


def test_accuracy_on_held_out_documents(spark, medium_dir):
    held_out_df = predicted_languages(spark, medium_dir).filter("held_out")
    eval_df = held_out_df.join(read_input(spark, medium_dir, "documents"), "doc_id")
    assert (
        eval_df.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )
