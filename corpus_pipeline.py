"""Five-stage pipeline that turns raw documents into a weighted mix of training blocks.

Each stage takes the Spark session, the previous stage's output and the dataset directory. All but
the last return the columns of `documents`. Extra columns pass through unchanged, whatever their
names. Every stage processes the full text and returns an empty table for empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from cardflow.llm.corpus import DOC_KEY, join_on_doc_key, select_with_doc_key
from cardflow.llm.decontamination import find_contamination
from cardflow.llm.language_id import identify_languages, train_language_filters
from cardflow.llm.mixing import mix_sources
from cardflow.llm.near_duplicates import find_near_duplicates
from cardflow.llm.queries import SOURCE_WEIGHTS, read_table
from cardflow.llm.repeats import remove_duplicate_substrings
from cardflow.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.4


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the key and text, packing other columns into a `rest` struct to avoid name clashes."""
    extra_columns = (col(f"`{name}`") for name in docs.columns if name != "text")
    return select_with_doc_key(
        docs.select("doc_id", "text", struct(*extra_columns).alias("rest")), "rest"
    )


def _unpack_extra_columns(
    packed_df: DataFrame, original_df: DataFrame, **overrides: Column
) -> DataFrame:
    columns = {name: col("rest")[name] for name in original_df.columns} | {
        "text": col("text")
    }
    columns |= overrides
    return packed_df.select(
        *(columns[name].alias(name) for name in original_df.columns)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no matching language, and set `lang` on the rest.

    The language filters are trained on the documents' own labels. If there are no labels, only
    documents without letters are dropped.
    """
    filters = train_language_filters(docs)
    identified_df = identify_languages(
        _pack_extra_columns(docs), filters, keep=["text", "rest"]
    )
    if not filters.languages:
        return _unpack_extra_columns(identified_df.where(col("n_grams") > 0), docs)
    accepted_df = identified_df.where(col("score") >= MIN_LANGUAGE_SCORE)
    return _unpack_extra_columns(accepted_df, docs, lang=col("lang_pred"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate cluster, and deduplicate repeated rows.

    Documents with no words or no id belong to no cluster and are retained.
    """
    retained_df = materialize(
        find_near_duplicates(docs).where("kept").groupBy(*DOC_KEY).count(), "staying"
    )
    # dropDuplicates needs an extra shuffle, so apply it only to keys that occur more than once.
    unique_df, duplicated_df = (
        join_on_doc_key(
            _pack_extra_columns(docs),
            retained_df.where(count_filter).select(*DOC_KEY),
            "left_semi",
        )
        for count_filter in ("count = 1", "count > 1")
    )
    return _unpack_extra_columns(
        unique_df.union(duplicated_df.dropDuplicates(DOC_KEY)), docs
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occurred earlier, and drop documents that become blank as a result.

    Null and empty texts are left unchanged, as are rows that duplicate both id and text.
    """
    packed_df = _pack_extra_columns(docs).withColumn(
        "has_text", col("text").isNotNull()
    )
    trimmed_df = remove_duplicate_substrings(
        packed_df, whole_characters=True, keep=("rest", "has_text")
    )
    text = when(col("has_text"), col("kept").cast("string"))
    retained_df = trimmed_df.where((size("spans") == 0) | text.rlike(r"\S"))
    return _unpack_extra_columns(
        retained_df, docs, text=text, n_chars=length(text).cast("long")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or a whole shorter item.

    Each row is checked on its own text, regardless of its id. Null and empty texts count as clean.
    """
    matches_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    contaminated_df = materialize(
        matches_df.where(size("hit_words") > 0).select(*DOC_KEY), "contaminated"
    )
    return _unpack_extra_columns(
        join_on_doc_key(_pack_extra_columns(docs), contaminated_df, "left_anti"), docs
    )


def mix_into_blocks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack words into blocks and sample shards of blocks according to the source weights.

    A null source is treated as a separate source, and texts without words contribute nothing. Each
    output row is one block, as described in `cardflow.llm.mixing.Mix.blocks`.
    """
    return mix_sources(docs, SOURCE_WEIGHTS).blocks()


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix_into_blocks),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
