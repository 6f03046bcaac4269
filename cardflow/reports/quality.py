"""Data quality reports: duplicates, referential integrity and table-to-topic reconciliation."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from cardflow.functions.predicates import has_required_fields, has
from cardflow.operators.messages import decode, get_valid_transactions
from cardflow.sources.store import TableSource

# Each entry is (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("cards", "customer_id", "customers", "customer_id"),
    ("cards", "card_type_id", "credit_card_types", "card_type_id"),
    ("card_transactions", "card_id", "cards", "card_id"),
    (
        "card_transactions",
        "related_transaction_id",
        "card_transactions",
        "transaction_id",
    ),
    ("stream_ledger", "card_id", "cards", "card_id"),
    ("card_updates", "card_id", "cards", "card_id"),
    ("customer_updates", "customer_id", "customers", "customer_id"),
]


def first_arrivals(transactions: DataFrame) -> DataFrame:
    """Deduplicate by transaction id, keeping the first row and adding `copies` and `conflicting`.

    Duplicates have identical values if and only if their min and max are equal, so one aggregation
    computes all three results, and duplicates are partially aggregated before the shuffle.
    """
    value_columns = [
        name for name in transactions.columns if name not in ("seq", "transaction_id")
    ]
    return (
        transactions.where(has("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            F.min(struct("seq", *value_columns)).alias("first"),
            count("*").alias("copies"),
            (F.min(struct(*value_columns)) != F.max(struct(*value_columns))).alias(
                "conflicting"
            ),
        )
        .select("transaction_id", "first.*", "copies", "conflicting")
        .select(*transactions.columns, "copies", "conflicting")
    )


def reconcile(transactions: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the transaction ids that differ between table and topic, each with its `finding`.

    Old messages expire from the topic, so a transaction is reported as missing from it only if it
    is at least as recent as the oldest retained message.
    """

    def summarize_by_id(df: DataFrame, alias: str) -> DataFrame:
        first_values = (
            min_by(c, "seq").alias(c) for c in ("card_id", "amount", "timestamp")
        )
        summary = struct(count("*").alias("copies"), *first_values)
        return df.groupBy("transaction_id").agg(summary.alias(alias))

    table = col("in_table")
    topic = col("in_topic")
    topic_start = messages.agg(F.min("received_at")).scalar()
    finding = (
        when(table.isNull(), "topic_only")
        .when(topic.isNull(), when(table.timestamp >= topic_start, "table_only"))
        .when(
            (table.amount != topic.amount) | (table.card_id != topic.card_id),
            "values_differ",
        )
        .when(table.copies != topic.copies, "copies_differ")
    )
    return (
        summarize_by_id(transactions.where(has_required_fields()), "in_table")
        .join(
            summarize_by_id(get_valid_transactions(decode(messages)), "in_topic"),
            "transaction_id",
            "full",
        )
        .select(
            "transaction_id",
            finding.alias("finding"),
            coalesce(table.copies, lit(0)).alias("table_copies"),
            coalesce(topic.copies, lit(0)).alias("topic_copies"),
            table.amount.alias("table_amount"),
            topic.amount.alias("topic_amount"),
        )
        .where(has("finding"))
    )


def orphan_keys(tables: TableSource) -> DataFrame:
    """For each foreign key, count the child rows with a null key or no matching parent."""

    def check_foreign_key(
        child_table: str, child_column: str, parent_table: str, parent_column: str
    ) -> DataFrame:
        # Union both sides and aggregate by key to avoid a join and skew from hot keys.
        child_keys = tables.read(child_table).select(
            col(child_column).alias("key"), lit(1).alias("rows")
        )
        parent_keys = tables.read(parent_table).select(parent_column, lit(0))
        by_key = child_keys.union(parent_keys).groupBy("key")
        by_key = by_key.agg(
            F.sum("rows").alias("rows"), (F.min("rows") == 0).alias("in_parent")
        )
        is_orphan = has("key") & ~col("in_parent")
        return by_key.agg(
            lit(child_table).alias("child_table"),
            lit(child_column).alias("child_column"),
            F.sum("rows").alias("child_rows"),
            F.sum(when(~has("key"), col("rows"))).alias("null_rows"),
            F.sum(when(is_orphan, col("rows"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )

    return reduce(
        DataFrame.union, (check_foreign_key(*fk) for fk in FOREIGN_KEYS)
    ).fillna(0)
