"""Secret detection in text, using a high-recall regex and a random forest to classify its matches.

The regex matches long tokens, values assigned to names such as ``password``, passwords in URLs and
complete private keys. Most matches are false positives: checksums, identifiers, long words and
placeholders. The forest is trained on manually labelled findings to filter them out. Scanning,
feature extraction and inference are built-in expressions, and only the candidates are shuffled.
"""

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkiln.llm.documents import (
    pushdown_barrier,
    bottom_k_sample,
    unpack_row,
    pack_row,
)
from starkiln.llm.trees import Examples, forest_vote, learn_forest
from starkiln.operators.joins import lookup_join
from starkiln.sources.scratch import materialize

# Candidate patterns. Each matches only the value and checks any required context with lookbehinds.
_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:[^-]++|-(?!----))*+"
    r"-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
)
# The first lookbehind is a cheap prefilter that avoids running the second on ordinary words.
_ASSIGNED_SECRET_PATTERN = (
    r"""(?<=[=:>"']|[=:> \t][ \t])"""
    r"""(?<=(?i:password|passwd|pwd|secret|token|key)["']?[ \t]{0,24}(?:=>|:=|[=:])[ \t]{0,24}"""
    r"""["']?)(?!(?<=[=:])=|(?<==)>)[^\s"',;]{6,}"""
)
_URL_PASSWORD_PATTERN = r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]{4,}(?=@)"
_LONG_TOKEN_PATTERN = r"[A-Za-z0-9_+/-]{16,}+(?:\.[A-Za-z0-9_-]{16,}+){0,2}={0,2}"
CANDIDATE_PATTERN = f"(?<![A-Za-z0-9])(?:{_PRIVATE_KEY_PATTERN}|{_ASSIGNED_SECRET_PATTERN}|{_URL_PASSWORD_PATTERN}|{_LONG_TOKEN_PATTERN})"

# Key prefixes of well-known services. A match is only a model feature, not proof of a secret.
_ISSUER_PREFIX_PATTERN = (
    "^(-----BEGIN|AIza|AKIA|ASIA|eyJ|gh[opsu]_|glpat-|sk[-_]|xox[abp]-)"
)

CONTEXT_CHARS, NEIGHBOURS = 60, 3

# Words common in identifiers and placeholders. Training adds more from the corpus.
COMMON_WORDS = """
    access account admin api application auth base change check class client code config create
    customer data default delete demo dummy enter error example factory fake field file goes handler
    here index insert key list local manager message name none null number object order password
    path placeholder private public read replace request response sample secret server service
    session string test text this todo token type update user value with write your
""".split()

_TEXT_COLUMNS = ("path", "before", "value", "after")
_DOCUMENT_KEY = ("doc_id", "path", "variant")


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the vocabulary used to compute its features.

    ``vocabulary`` holds the ``dictionary`` of common words and, for each context of a finding, the
    words associated with secrets (``alarming_<context>``) and non-secrets (``calming_<context>``).
    """

    trees: list[str]
    vocabulary: dict[str, list[str]]


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate secret.

    The columns are ``doc_id``, ``path``, ``start``, ``value``, ``before`` and ``after``. ``start``
    is a zero-based character offset. Context never extends into an adjacent candidate. Texts are
    scanned in full regardless of length. Null texts, empty texts and empty input yield no
    candidates. Null ids and paths are preserved, and rows with the same id, path and text are
    deduplicated. Other columns are ignored.
    """
    end = F.sum("advance").over(Window.partitionBy(*_DOCUMENT_KEY).orderBy("number"))
    start = (end - F.length("value")).alias("start")
    return _find_numbered_candidates(docs, path_col).select(
        "doc_id", "path", start, *_TEXT_COLUMNS[1:]
    )


def train_secret_model(
    findings: DataFrame,
    label: str = "is_secret",
    max_examples: int = 10_000,
    num_trees: int = 24,
    max_depth: int = 7,
    vocab_size: int = 200,
    seed: int = 0,
) -> SecretModel:
    """Train the forest on up to ``max_examples`` labelled rows with the ``find_candidates`` schema.

    Learns up to ``vocab_size`` dictionary words and up to ``vocab_size`` context words associated
    with either class. Unlabelled rows are ignored, and other nulls are treated as empty strings.
    With no examples, the model classifies every candidate as a secret.
    """
    labelled_df = (
        findings.filter(F.isnotnull(label))
        .select(*_coalesce_text_columns(), F.col(label).cast("boolean").alias("secret"))
        .withColumn("draw", F.xxhash64(*_TEXT_COLUMNS, "secret"))
    )
    sample_df = materialize(bottom_k_sample(labelled_df, F.col("draw"), max_examples))
    vocabulary = _learn_vocabulary(sample_df, vocab_size)
    features = _build_features(vocabulary)
    features_df = sample_df.withColumns(features)
    examples = Examples.draw(features_df, list(features), F.col("secret"), max_examples)
    return SecretModel(learn_forest(examples, num_trees, max_depth, seed), vocabulary)


def classify_candidates(
    candidates: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Add each candidate's ``probability`` of being a secret and the ``is_secret`` prediction.

    Nulls are treated as empty strings, and ``threshold`` is inclusive. Each row is classified
    independently. Existing columns with these two names are overwritten; all others are preserved.
    """
    features = (
        feature.alias(name)
        for name, feature in _build_features(model.vocabulary).items()
    )
    scored_df = (
        candidates.select(pack_row(), *_coalesce_text_columns())
        .select("row", pushdown_barrier(*features))
        .select("row", pushdown_barrier(forest_vote(model.trees).alias("vote")))
    )
    return unpack_row(
        scored_df, probability=F.col("vote"), is_secret=F.col("vote") >= threshold
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask`` and add the count as ``n_secrets``.

    The rest of the text is unchanged regardless of length, and null texts stay null. A row's result
    depends only on its text and path, not its id, so duplicate rows get the same result and empty
    input yields empty output. An existing ``n_secrets`` column is overwritten; all others are
    preserved. Texts are shuffled only if the lookup table of documents with secrets is too large to
    broadcast.
    """
    classified_df = classify_candidates(
        _find_numbered_candidates(docs, path_col), model, threshold
    )
    replacement = (
        F.when(F.col("is_secret"), mask).otherwise(F.col("value")).alias("filler")
    )
    redactions_df = (
        classified_df.groupBy(F.struct(*_DOCUMENT_KEY).alias("document"))
        .agg(
            F.count_if("is_secret").alias("n_secrets"),
            F.sort_array(F.collect_list(F.struct("number", replacement))).filler.alias(
                "fillers"
            ),
        )
        .filter(F.col("n_secrets") > 0)
    )
    keyed_df = docs.select(
        pack_row(), F.struct(*_document_key_columns(path_col)).alias("document")
    )
    segments = F.zip_with(
        F.split("row.text", CANDIDATE_PATTERN),
        "fillers",
        lambda gap, value: F.concat_ws("", gap, value),
    )
    return unpack_row(
        lookup_join(keyed_df, materialize(redactions_df), "document"),
        text=F.when(F.isnull("fillers"), F.col("row.text")).otherwise(
            F.array_join(segments, "")
        ),
        n_secrets=F.zeroifnull("n_secrets"),
    )


def _document_key_columns(path_col: str) -> list[Column]:
    key_columns = F.col("doc_id"), F.col(path_col).cast("string"), F.xxhash64("text")
    return [column.alias(name) for column, name in zip(key_columns, _DOCUMENT_KEY)]


def _find_numbered_candidates(docs: DataFrame, path_col: str) -> DataFrame:
    """Return each candidate with its index (``number``) and end offset from the previous one."""

    def build_candidate(value: Column, index: Column) -> Column:
        gap = F.get("gaps", index)
        next_gap = F.get("gaps", index + 1)
        return F.struct(
            index.alias("number"),
            (F.length(gap) + F.length(value)).alias("advance"),
            value.alias("value"),
            F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(next_gap, F.lit(CONTEXT_CHARS)).alias("after"),
        )

    matches = F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0).alias("values")
    return (
        docs.select(*_document_key_columns(path_col), "text")
        .select("*", pushdown_barrier(matches))
        .filter(F.size("values") > 0)
        .select("*", pushdown_barrier(F.split("text", CANDIDATE_PATTERN).alias("gaps")))
        .select(*_DOCUMENT_KEY, F.inline(F.transform("values", build_candidate)))
        .distinct()
    )


def _coalesce_text_columns() -> list[Column]:
    return [F.coalesce(name, F.lit("")).alias(name) for name in _TEXT_COLUMNS]


def _tokenize(column: str) -> Column:
    """Extract lowercased words of two or more letters, also splitting on camelCase boundaries."""
    spaced = F.regexp_replace(column, "(?<=[a-z])(?=[A-Z])", " ")
    return F.regexp_extract_all(F.lower(spaced), F.lit(r"\p{L}{2,}"), 0)


def _words_by_context() -> dict[str, Column]:
    reversed_before = F.reverse(_tokenize("before"))
    return {
        "path": _tokenize("path"),
        "before": F.slice(reversed_before, 1, NEIGHBOURS),
        "nearest": F.slice(reversed_before, 1, 1),
        "after": F.slice(_tokenize("after"), 1, NEIGHBOURS),
    }


def _learn_vocabulary(sample_df: DataFrame, vocab_size: int) -> dict[str, list[str]]:
    """Collect the most frequent words in non-secrets and words strongly associated with a label."""
    all_words = F.concat(*map(_tokenize, ("before", "value", "after")))
    dictionary_words = F.when(
        ~F.col("secret"), F.filter(all_words, lambda word: F.length(word) > 3)
    )
    contexts = _words_by_context() | {"dictionary": dictionary_words}
    context_entries = F.array(
        *(
            F.struct(F.lit(context), F.array_distinct(contexts[context]))
            for context in contexts
        )
    )
    counts_df = (
        sample_df.select("secret", F.inline(context_entries).alias("place", "words"))
        .select("secret", "place", F.explode("words").alias("word"))
        .groupBy("place", "word")
        .agg(F.count("*").alias("uses"), F.count_if("secret").alias("secrets"))
    )
    # Z-score of each word's secret count against the count expected from the base rate.
    base_rate = sample_df.agg(F.avg(F.col("secret").cast("double"))).scalar()
    frequency = F.col("uses")
    z_score = F.try_divide(
        F.col("secrets") - frequency * base_rate,
        F.sqrt(frequency * base_rate * (1 - base_rate)),
    )
    is_dictionary = F.col("place") == "dictionary"
    prefix = F.when(z_score > 0, "alarming_").otherwise("calming_")
    vocab_dfs = [
        counts_df.filter(is_dictionary & (frequency > 1)),
        counts_df.filter(~is_dictionary & (F.abs(z_score) > 3)).withColumn(
            "place", F.concat(prefix, "place")
        ),
    ]
    vocabulary = {}
    for vocab_df in vocab_dfs:
        for row in vocab_df.orderBy(frequency.desc(), "place", "word").take(vocab_size):
            vocabulary.setdefault(row["place"], []).append(row["word"])
    return vocabulary


def _build_features(vocabulary: dict[str, list[str]]) -> dict[str, Column]:
    length = F.greatest(F.length("value"), F.lit(1))

    def match_fraction(text: Column | str, pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / length

    char_classes = F.translate(
        "value",
        ascii_lowercase + ascii_uppercase + digits,
        "a" * 26 + "A" * 26 + "0" * 10,
    )
    longest_first = sorted(
        COMMON_WORDS + vocabulary.get("dictionary", []), key=len, reverse=True
    )
    features = {
        "value_length": length,
        "kind_changes": match_fraction(char_classes, r"(.)(?!\1|$)"),
        "digit_letter_changes": match_fraction(char_classes, "0(?=[aA])|[aA](?=0)"),
        "case_changes": match_fraction(char_classes, "a(?=A)|A(?=a)"),
        "consonant_pairs": match_fraction(
            "value", "(?i)[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z])"
        ),
        "issuer_prefix": F.col("value").rlike(_ISSUER_PREFIX_PATTERN),
        "doubled_characters": match_fraction("value", r"(.)(?=\1)"),
        "digit_share": match_fraction(char_classes, "0"),
        "symbol_share": match_fraction(char_classes, "[^aA0]"),
        "hex_share": match_fraction("value", "[0-9a-fA-F]"),
        "dictionary_coverage": match_fraction(
            F.lower("value"), "|".join(map(re.escape, longest_first))
        ),
    }
    for context, words in _words_by_context().items():
        for name in (f"alarming_{context}", f"calming_{context}"):
            vocab_words = F.split(F.lit(" ".join(vocabulary.get(name, []))), " ")
            features[name] = F.size(F.array_intersect(vocab_words, words))
    return {name: feature.cast("double") for name, feature in features.items()}
