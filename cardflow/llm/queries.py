"""Queries that run each corpus operator with production parameters on `<folder>/<table>.parquet`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from cardflow.llm.decontamination import find_contamination
from cardflow.llm.language_id import identify_languages, train_language_filters
from cardflow.llm.license_templates import BASE_PHRASES
from cardflow.llm.licenses import scan_licenses
from cardflow.llm.mixing import mix_sources, make_cyclic_weights
from cardflow.llm.near_duplicates import find_near_duplicates
from cardflow.llm.quality import score_quality, train_quality_model
from cardflow.llm.repeats import remove_duplicate_substrings
from cardflow.llm.token_counts import count_tokens
from cardflow.llm.top_k import quantize, top_inner_products
from cardflow.llm.toxicity import score_toxicity
from cardflow.llm.toxicity_training import (
    train_toxicity_model,
    sample_labeled_documents,
)

SOURCE_WEIGHTS = make_cyclic_weights(5, 2, 1)
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a document to `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _to_sorted_csv(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values.cast("array<string>"))), ",")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses detected in each document and the positions of the three base phrases."""
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        _to_sorted_csv(base_matches["label"]).alias("base_labels"),
        _to_sorted_csv(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matched items."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(_to_sorted_csv(col("item_ids")), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled from each document for a data mix the same size as the corpus."""
    return mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS).usage()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    documents = read_table(spark, folder, "documents")
    is_held_out = _is_in_fold(2, 4)
    predictions = identify_languages(
        documents, train_language_filters(documents.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained only on heuristic labels."""
    documents = read_table(spark, folder, "documents")
    scored = score_quality(documents, train_quality_model(documents))
    return scored.withColumn("kept", col("score") >= QUALITY_THRESHOLD)


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    model_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    counts = count_tokens(read_table(spark, folder, "documents"), model_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document removals when only the first occurrence of each 100-byte substring is kept."""
    return remove_duplicate_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the representative."""
    return find_near_duplicates(read_table(spark, folder, "documents")).drop(
        "text_hash"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    documents = read_table(spark, folder, "documents")
    is_held_out = _is_in_fold(1, 3)
    train_labels = read_table(spark, folder, "labels").where(~is_held_out)
    model = train_toxicity_model(sample_labeled_documents(documents, train_labels))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(documents, model).withColumn("held_out", is_held_out)
    return scored.select("doc_id", "held_out", "score", predicted, "toxic_sentences")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for every hundredth embedding."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 1024).alias("vector"))
    return top_inner_products(vectors.where(col("vec_id") % 100 == 0), vectors, k=10)
