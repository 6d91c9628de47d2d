"""Build a training mix from raw documents in five stages: ``corpus_pipeline.py DATA TARGET``.

Each stage consumes the previous stage's output. All but the last preserve the input schema.
Every stage returns empty output for empty input, processes text of any length without truncation,
and passes through columns outside the ``documents`` schema, regardless of their names and values.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.errors import JobError
from starkiln.llm.decontamination import drop_contaminated
from starkiln.llm.documents import unpack_row, pack_row
from starkiln.llm.jaccard_join import drop_near_duplicates
from starkiln.llm.line_dedup import drop_repeated_lines
from starkiln.llm.mixing import mix_sources
from starkiln.llm.quality_classifier import score_quality, train_line_model
from starkiln.llm.queries import standard_mix, training_labels
from starkiln.session import job_session
from starkiln.sources.files import (
    list_data_files,
    exists,
    move,
    read_text_file,
    write_text_atomically,
)
from starkiln.sources.inputs import input_path, read_input
from starkiln.sources.literal import literal_table
from starkiln.sources.scratch import materialize
from starkiln.sources.swaps import staging_folder

INPUTS = ("documents", "labels", "benchmark")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a quality score of at least 0.5. Rows with null or empty text are dropped.

    The classifier is trained on the labelled documents in ``sf_dir`` and scores each row on its
    text alone, so duplicate rows get the same score.
    """
    training_df = read_input(spark, sf_dir, "documents")
    model = train_line_model(training_df, training_labels(spark, sf_dir))
    scored_df = score_quality(docs.select(pack_row(), "text"), model)
    return unpack_row(scored_df.filter(F.col("score") >= 0.5))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen line sequences and drop documents that contain nothing else.

    Recomputes ``n_chars``. Null and empty texts are kept, and duplicate rows are treated the same.
    """
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return drop_repeated_lines(docs).withColumn("n_chars", n_chars)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, by lowest id. Rows with no id or no words are kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a 10-word n-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample documents using the standard mix, returning one row per document and epoch.

    Rows with no words are excluded, a null language or source forms its own group, and duplicate
    rows are sampled together. Columns added by ``mix_sources`` overwrite any with the same name.
    """
    return mix_sources(docs, standard_mix())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_pipeline(spark: SparkSession, sf_dir: str, target: str) -> DataFrame:
    """Write each stage's output to ``target/<stage>`` and report its ``rows_in`` and ``rows_out``.

    A stage's directory is published only once complete, so rerunning after an interruption resumes
    at the first unfinished stage. Raises ``JobError`` if the target was started with other inputs.
    """
    _validate_input_digest(spark, sf_dir, target)
    docs = read_input(spark, sf_dir, "documents")
    stage_counts = []
    for name, stage in STAGES:
        if not exists(spark, f"{target}/{name}"):
            staging_path = f"{staging_folder(spark, target)}/{name}"
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            move(spark, staging_path, f"{target}/{name}")
        input_df = docs
        docs = spark.read.parquet(f"{target}/{name}")
        stage_counts.append((name, input_df.count(), docs.count()))
    return literal_table(
        spark, stage_counts, "stage string, rows_in long, rows_out long"
    )


def _validate_input_digest(spark: SparkSession, sf_dir: str, target: str) -> None:
    files_df = list_data_files(spark, *(input_path(sf_dir, name) for name in INPUTS))
    digest = str(files_df.agg(F.bit_xor(F.xxhash64("*"))).first()[0])
    digest_path = f"{target}/_input_digest"
    if not exists(spark, digest_path):
        write_text_atomically(spark, digest_path, digest)
    elif read_text_file(spark, digest_path) != digest:
        raise JobError(f"{target} was begun from other input files; name a new folder")


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "target", help="the folder for all stages; name it again to resume"
    )
    args = parser.parse_args()
    run_pipeline(job_session(), args.data, args.target).show(truncate=False)


if __name__ == "__main__":
    main()
