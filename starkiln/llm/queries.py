"""Queries that run the corpus operators on a data directory and return per-document reports.

The input tables are ``documents``, their ``labels``, web ``pages`` and ``benchmark`` items.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.llm.decontamination import PositionalIndex
from starkiln.llm.jaccard_join import jaccard_components
from starkiln.llm.language_id import identify_languages, train_languages
from starkiln.llm.line_dedup import remove_repeated_lines
from starkiln.llm.mixing import Level, mix_sources
from starkiln.llm.quality_classifier import score_quality, train_line_model
from starkiln.llm.quality_rules import (
    STATISTICS,
    apply_quality_rules,
    learn_quality_rules,
)
from starkiln.llm.substring_dedup import remove_repeated_substrings
from starkiln.llm.warc import read_warc, write_warc
from starkiln.operators.joins import lookup_join
from starkiln.sources.inputs import read_input
from starkiln.sources.scratch import materialize, scratch_folder

# Configuration for the standard training mix. Unlisted sources default to the web domain.
SOURCES_BY_DOMAIN = {
    "news": ("src8", "src9", "src10", "src11"),
    "books": ("src12", "src13", "src14", "src15"),
    "science": ("src16", "src17"),
    "forums": ("src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 40, "news": 20, "books": 20, "science": 15, "forums": 5}
LANGUAGE_WEIGHTS = {"en": 50, "de": 18, "fr": 18, "es": 14}
OTHER_LANGUAGE_WEIGHT = 1


def standard_mix() -> list[Level]:
    """Return the standard mix hierarchy: domain, then language, then equally weighted sources."""
    domain = F.lit("web")
    for name, sources in SOURCES_BY_DOMAIN.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return [
        Level(domain, DOMAIN_WEIGHTS),
        Level("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        Level("source"),
    ]


def held_out_for_quality() -> Column:
    """Return a predicate for the third of documents held out from quality model training."""
    return _assign_fold(3) == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for the two thirds of documents in the training split."""
    return read_input(spark, data_dir, "labels").filter(~held_out_for_quality())


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report the bytes removed and a hash of the remainder."""
    deduplicated_df = remove_repeated_substrings(
        read_input(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-word overlaps with benchmark items, exact or with a slop of 2."""
    index = PositionalIndex.scratch(read_input(spark, data_dir, "documents"))
    matches_df = index.search(
        read_input(spark, data_dir, "benchmark"), window=10, slop=2
    )
    exact_match_ids = F.filter("matches", lambda match: match.exact).item_id
    exact_items = F.sort_array(F.array_distinct(F.array_compact(exact_match_ids)))
    near_items = F.array_except(F.array_compact("matches.item_id"), exact_items)
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(exact_items).cast("long").alias("n_items"),
        F.sha2(F.array_join(exact_items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size(near_items).cast("long").alias("n_near_items"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back and return metadata for each page."""
    archive_dir = scratch_folder(spark, "archives")
    write_warc(read_input(spark, data_dir, "pages"), archive_dir)
    headers = F.col("headers")
    records_df = materialize(
        read_warc(spark, archive_dir).select(
            headers["warc-page-id"].cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    responses_df = records_df.filter(F.col("record_type") == "response")
    revisits_df = lookup_join(
        records_df.filter(F.col("record_type") == "revisit").drop(
            "payload_bytes", "payload_digest"
        ),
        responses_df.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct(),
        "response",
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True).drop(
        "response"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_input(spark, data_dir, "documents")
    scored_df = score_quality(
        docs, train_line_model(docs, training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id",
        held_out_for_quality().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size(F.filter("line_scores", lambda score: score < 0.5))
        .cast("long")
        .alias("n_bad_lines"),
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard mix, sized to the corpus word count, with a row per document and epoch."""
    mixed_df = mix_sources(read_input(spark, data_dir, "documents"), standard_mix())
    return mixed_df.withColumn("domain", F.col("leaf")[0]).select(
        "doc_id",
        "domain",
        "lang",
        "source",
        "epoch",
        "epoch_order",
        "n_tokens",
        "n_taken",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and Jaccard similarity >= 0.8."""
    return jaccard_components(read_input(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with automata trained without the held-out quarter."""
    docs = read_input(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    predictions_df = identify_languages(
        docs, train_languages(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the base checks and learned rules."""
    docs = read_input(spark, data_dir, "documents")
    evaluated_df = apply_quality_rules(
        docs, learn_quality_rules(docs, training_labels(spark, data_dir))
    )
    return evaluated_df.select(
        "doc_id", *STATISTICS, "base_failed", "kept", "rejected_by"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed."""
    docs = read_input(spark, data_dir, "documents")
    deduplicated_df = remove_repeated_lines(docs.select("doc_id", "text"))
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return deduplicated_df.select(
        "doc_id", "n_lines", n_removed, "removed_lines", "text"
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
