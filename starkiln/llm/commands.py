"""CLI commands for corpus jobs: ``python -m starkiln.llm COMMAND --option value ...``."""

from pyspark.sql import DataFrame, SparkSession

from starkiln.llm import models, secret_scan, warc
from starkiln.llm.decontamination import PositionalIndex, drop_contaminated
from starkiln.llm.jaccard_join import drop_near_duplicates, jaccard_components
from starkiln.llm.language_id import identify_languages, train_languages
from starkiln.llm.line_dedup import drop_repeated_lines
from starkiln.llm.mixing import Level, mix_sources
from starkiln.llm.quality_classifier import score_quality, train_line_model
from starkiln.llm.quality_rules import apply_quality_rules, learn_quality_rules
from starkiln.llm.substring_dedup import remove_repeated_substrings


def archive_write(spark: SparkSession, pages: str, archive: str) -> str:
    """Write pages to WARC archives, deduplicating payloads."""
    return f"{warc.write_warc(spark.read.parquet(pages), archive)} records"


def archive_read(spark: SparkSession, archive: str, lenient: bool = False) -> DataFrame:
    """Read pages from WARC archives, resolving revisit records to their content."""
    return warc.restore_pages(warc.read_warc(spark, archive, strict=not lenient))


def language_train(spark: SparkSession, docs: str, model: str) -> None:
    """Train a language identification model on the labels in the lang column."""
    models.LANGUAGES.save(spark, train_languages(spark.read.parquet(docs)), model)


def language_identify(spark: SparkSession, docs: str, model: str) -> DataFrame:
    """Add the predicted language and a confidence score to each document."""
    return identify_languages(
        spark.read.parquet(docs), models.LANGUAGES.load(spark, model)
    )


def quality_train(spark: SparkSession, docs: str, labels: str, model: str) -> None:
    """Train a line-level quality classifier."""
    line_model = train_line_model(spark.read.parquet(docs), spark.read.parquet(labels))
    models.LINE_MODEL.save(spark, line_model, model)


def quality_score(spark: SparkSession, docs: str, model: str) -> DataFrame:
    """Add a quality score from 0 to 1 to each document and each of its lines."""
    return score_quality(spark.read.parquet(docs), models.LINE_MODEL.load(spark, model))


def rules_train(spark: SparkSession, docs: str, labels: str, model: str) -> str:
    """Learn and print a list of rules that reject low-quality documents."""
    rules = learn_quality_rules(spark.read.parquet(docs), spark.read.parquet(labels))
    models.QUALITY_RULES.save(spark, rules, model)
    return "\n".join(map(str, rules))


def rules_apply(spark: SparkSession, docs: str, model: str) -> DataFrame:
    """Flag whether each document passes the quality rules and, if not, which rule rejects it."""
    return apply_quality_rules(
        spark.read.parquet(docs), models.QUALITY_RULES.load(spark, model)
    )


def secrets_find(spark: SparkSession, docs: str) -> DataFrame:
    """List candidate secrets in plaintext for manual labelling in an is_secret column."""
    return secret_scan.find_candidates(spark.read.parquet(docs))


def secrets_train(spark: SparkSession, findings: str, model: str) -> None:
    """Train a classifier to separate real secrets from false positives."""
    forest = secret_scan.train_secret_model(spark.read.parquet(findings))
    models.SECRET_FOREST.save(spark, forest, model)


def secrets_redact(
    spark: SparkSession, docs: str, model: str, threshold: float = 0.5
) -> DataFrame:
    """Mask the secrets detected in each document."""
    forest = models.SECRET_FOREST.load(spark, model)
    return secret_scan.redact_secrets(
        spark.read.parquet(docs), forest, threshold=threshold
    )


def dedup_substrings(spark: SparkSession, docs: str, length: int = 100) -> DataFrame:
    """Remove previously seen byte substrings, returning each document's spans and kept bytes."""
    return remove_repeated_substrings(spark.read.parquet(docs), length)


def dedup_lines(
    spark: SparkSession, docs: str, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Remove previously seen line sequences, dropping documents that contain nothing else."""
    return drop_repeated_lines(spark.read.parquet(docs), min_lines, min_chars)


def copies_find(spark: SparkSession, docs: str, threshold: float = 0.8) -> DataFrame:
    """Return each document's near-duplicate cluster and its degree in the similarity graph."""
    return jaccard_components(spark.read.parquet(docs), threshold=threshold)


def copies_drop(spark: SparkSession, docs: str, threshold: float = 0.8) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each cluster."""
    return drop_near_duplicates(spark.read.parquet(docs), threshold=threshold)


def index_build(spark: SparkSession, docs: str, index: str) -> None:
    """Build a positional inverted index that can be reused across benchmarks."""
    PositionalIndex.build(spark.read.parquet(docs), index)


def index_search(
    spark: SparkSession, index: str, benchmark: str, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return each indexed document with the spans that match benchmark items."""
    results_df = PositionalIndex(spark, index).search(
        spark.read.parquet(benchmark), window, slop
    )
    return results_df.select("doc_id", "n_words", "n_hit", "matches")


def decontaminate(
    spark: SparkSession, docs: str, benchmark: str, window: int = 10
) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item."""
    return drop_contaminated(
        spark.read.parquet(docs), spark.read.parquet(benchmark), window
    )


def mix(
    spark: SparkSession,
    docs: str,
    levels: list[Level],
    total_words: int | None = None,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Sample a training mix whose word counts follow the target weights."""
    return mix_sources(spark.read.parquet(docs), levels, total_words, max_epochs, seed)
