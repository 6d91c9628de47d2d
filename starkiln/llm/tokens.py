"""Token counting for budgeting a training data mix with the target model's tokenizer."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starkiln.sources.files import read_text_file


def token_count(
    spark: SparkSession, tokenizer_file: str, text_col: str = "text"
) -> Column:
    """Count the tokens in each text, without truncation, using a ``tokenizers`` JSON file.

    Null text has zero tokens, and special token strings are encoded as ordinary text. The file is
    read once and broadcast to the executors; its size depends on the vocabulary, not the corpus.
    """
    tokenizer_broadcast = spark.sparkContext.broadcast(
        read_text_file(spark, tokenizer_file)
    )

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for texts in batches:
            encodings = (
                tokenizer.encode(t.as_py() or "", add_special_tokens=False)
                for t in texts
            )
            yield pa.array(map(len, encodings), pa.int64())

    return count(text_col)
