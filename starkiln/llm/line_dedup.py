"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

1. In each sliding window just long enough to qualify as a run, select the line with the minimum
   hash as a fingerprint. This guarantees that duplicate runs share a fingerprint.
2. Drop fingerprints that occur only once.
3. Extend the remaining fingerprints in both directions and match each run to its earliest
   occurrence. A frequent line therefore yields one match per position rather than all pairs.
4. Merge each document's overlapping matches into repeated runs and delete them.

All steps use built-in expressions, and only the last one shuffles text. Lines are compared by
length and a 64-bit hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    pushdown_barrier,
    document_key_columns,
    unpack_row,
    pack_row,
    with_duplicate_group_totals,
)
from starkiln.sources.scratch import materialize


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Remove runs of lines from ``text`` when an identical run starts earlier in the corpus.

    A run needs ``min_lines`` lines or ``min_chars`` characters, so a single long paragraph
    qualifies. Occurrences are ordered by document id, then line number, and are matched against the
    original input. Lines without words are skipped during matching and are kept or removed with the
    preceding line. Adds ``n_lines`` and ``removed_lines`` (zero-based line numbers), overwriting
    input columns with those names and preserving the others.

    Null text stays null and has no lines, long texts are not truncated, and empty input returns no
    rows. Null ids sort last, and different texts with the same id are ordered by hash. Rows with
    the same id and text are treated as one document: they are not deduplicated against each other
    and all get the same result.
    """
    cleaned = _delete_lines(docs, _find_repeated_lines(docs, min_lines, min_chars))
    return unpack_row(cleaned, **{name: F.col(name) for name in cleaned.columns[1:]})


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Remove repeated runs of lines and drop documents left without words as a result.

    Returns the same columns as the input. Texts that originally had no words are kept unchanged.
    """
    cleaned = _delete_lines(docs, _find_repeated_lines(docs, min_lines, min_chars))
    retained = cleaned.filter(
        (F.size("removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return unpack_row(retained, text=F.col("text"))


def _find_repeated_lines(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the line numbers to delete, as ``removed``, for each document with repeated runs."""
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    position_key = [*DOCUMENT_KEY, "first"]
    fingerprints = materialize(_winnow(docs, min_lines, min_chars))
    duplicates = with_duplicate_group_totals(
        fingerprints, ["fingerprint"], [*DOCUMENT_KEY, "at"]
    )
    runs = materialize(_extend_fingerprints(duplicates, min_lines, min_chars))
    matches = with_duplicate_group_totals(
        runs, ["run", "chars"], position_key, earliest=(F.min, F.struct(*position_key))
    )
    return (
        matches.filter(F.struct(*position_key) > F.col("earliest"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.flatten(F.collect_set(F.sequence("first", "last"))).alias("removed"))
    )


def _split_lines(text_column: str) -> Column:
    return F.coalesce(F.split(text_column, "\n"), F.array())


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _winnow(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return each ``fingerprint`` with its context lines (``around``) and offset in them (``above``)."""

    def line_metadata(line: Column, line_number: Column) -> Column:
        metadata = F.struct(
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
            line_number.alias("number"),
        )
        return F.when(line.rlike(WORD_PATTERN), metadata)

    def with_trailing_blanks(line: Column, index: Column) -> Column:
        next_line_number = F.coalesce(
            F.get("filled", index + 1).number, F.size("all_lines")
        )
        return line.withField("last", next_line_number - 1)

    def min_hash_index(_: Column, start: Column) -> Column:
        window = [F.get("lines", start + offset) for offset in range(min_lines)]
        n_chars, candidates = F.lit(0).cast("long"), []
        for offset, line in enumerate(window):
            candidate = F.struct(line.hash.alias("hash"), (start + offset).alias("at"))
            candidates.append(
                F.when(n_chars < min_chars, candidate) if offset else candidate
            )
            n_chars += F.zeroifnull(line.chars)
        return F.when(
            window[-1].isNotNull() | (n_chars >= min_chars),
            F.array_min(F.array(candidates)).at,
        )

    def build_fingerprint(index: Column) -> Column:
        n_preceding = F.least(index, F.lit(min_lines - 1))
        return F.struct(
            F.get("lines", index).hash.alias("fingerprint"),
            index.alias("at"),
            n_preceding.alias("above"),
            F.slice("lines", index - n_preceding + 1, n_preceding + min_lines).alias(
                "around"
            ),
        )

    fingerprint_indices = F.array_distinct(
        F.array_compact(F.transform("lines", min_hash_index))
    )
    return (
        docs.select(
            *document_key_columns(),
            F.transform(_split_lines("text"), line_metadata).alias("all_lines"),
        )
        .withColumn("filled", F.array_compact("all_lines"))
        .select(
            *DOCUMENT_KEY,
            pushdown_barrier(
                F.transform("filled", with_trailing_blanks).alias("lines")
            ),
        )
        .select(
            *DOCUMENT_KEY, F.inline(F.transform(fingerprint_indices, build_fingerprint))
        )
    )


def _extend_fingerprints(
    fingerprints: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Expand each fingerprint into the qualifying runs that are minimal on at least one end.

    Any longer run is a union of these runs, so it is matched piecewise.
    """
    n_before = F.col("up")
    n_after = F.col("down")
    lines = F.col("lines")
    n_lines = n_before + n_after + 1
    n_chars = _array_sum(lines.chars)
    trimmed_chars = n_chars - F.greatest(lines[0].chars, F.element_at(lines, -1).chars)
    return (
        fingerprints.withColumn("up", F.explode(F.sequence(F.lit(0), "above")))
        .withColumn("down", F.explode(F.sequence(F.lit(0), min_lines - 1 - n_before)))
        .filter(F.col("above") + n_after < F.size("around"))
        .withColumn("lines", F.slice("around", F.col("above") - n_before + 1, n_lines))
        .filter(
            ((n_lines == min_lines) | (n_chars >= min_chars))
            & (trimmed_chars < max(min_chars, 1))
        )
        .select(
            F.xxhash64(lines.hash).alias("run"),
            n_chars.alias("chars"),
            *DOCUMENT_KEY,
            lines[0].number.alias("first"),
            F.element_at(lines, -1).last.alias("last"),
        )
    )


def _delete_lines(docs: DataFrame, repeated_lines: DataFrame) -> DataFrame:
    removed_indices = F.sort_array(F.array_distinct(F.coalesce("removed", F.array())))
    joined = (
        docs.select(pack_row(), *document_key_columns())
        .join(repeated_lines, DOCUMENT_KEY, "left")
        .select(
            "row",
            removed_indices.alias("gone"),
            _split_lines("row.text").alias("lines"),
        )
    )
    retained_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
    )
    text = F.when(F.size("gone") > 0, cleaned_text).otherwise(F.col("row.text"))
    n_lines = F.size("lines").cast("long").alias("n_lines")
    return joined.select(
        "row",
        pushdown_barrier(
            text.alias("text"), n_lines, F.col("gone").alias("removed_lines")
        ),
    )
