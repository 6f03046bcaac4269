"""Resolution of duplicate and conflicting fraud labels into one label per transaction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or

from cardflow.operators.keyed import lookup_join


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one row per labeled transaction id, with `is_fraud` true if any label is true."""
    return labels.groupBy("transaction_id").agg(bool_or("is_fraud").alias("is_fraud"))


def fraud_rows(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the transactions labeled as fraud."""
    return lookup_join(
        transactions,
        deduplicate_labels(labels.where("is_fraud")),
        "transaction_id",
        "left_semi",
    )
