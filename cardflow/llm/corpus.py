"""Shared Spark helpers for document keys, tokenization, sampling and materialization."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    translate,
    xxhash64,
)

from cardflow.llm.texts import PLAIN_WORD_PATTERN
from cardflow.sources.scratch import ScratchFolder, scope

# The text hash distinguishes rows with null or duplicate ids.
DOC_KEY = ("doc_id", "text_hash")
DOC_KEY_SCHEMA = "doc_id long, text_hash int"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_with_doc_key(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the `DOC_KEY` columns, `text` and any extra columns."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return documents.select(
        doc_id, F.hash("text").alias("text_hash"), "text", *extra_columns
    )


def join_on_doc_key(
    left_df: DataFrame, right_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on `DOC_KEY` using null-safe equality."""
    key_aliases = {name: f"found_{name}" for name in DOC_KEY}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def split_normalized_words(text_col: str) -> Column:
    """Lowercase ASCII letters and split the text on ASCII whitespace and punctuation."""
    lowercased = translate(
        coalesce(text_col, lit("")), ascii_uppercase, ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(PLAIN_WORD_PATTERN), 0)


def text_sampling_hash() -> Column:
    """Hash `text` to a number in [0, 1) for deterministic sampling."""
    return shiftrightunsigned(xxhash64("text"), 11) / float(1 << 53)


def materialize_with_cleanup(
    spark: SparkSession, label: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` in the shared scratch folder and clean up intermediates.

    Tables that `build_df` materializes are deleted at the end. Each table's shuffle files are
    released as soon as it is written, so only one step's shuffle data is on disk at a time.
    """
    scratch_folder = ScratchFolder(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scope():
            result = build_df()
            result.write.mode("append").parquet(scratch_folder.path)
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(result.schema).parquet(scratch_folder.path)
