"""Encode CSV transaction records as JSON messages, and decode and validate incoming messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, to_json, transform_values, when

from cardflow.functions.barriers import optimization_barrier
from cardflow.functions.csv_fields import field_text
from cardflow.functions.json_members import parse_json_fields
from cardflow.functions.text_forms import empty_as_null, try_parse
from cardflow.operators.csv_records import split_records, with_field_texts
from cardflow.schemas import ID, MESSAGES, TRANSACTIONS


def encode(lines: DataFrame) -> DataFrame:
    """Encode each CSV transaction record as a message with `seq`, `message_key` and `payload`.

    Records are not validated. The payload maps each header name to the field's text or null. The
    message key is the normalized card id, so `007` and `7` go to the same partition and stay in
    order. A record with an unclosed quote can't be split into fields, so it is sent as its raw
    line, which the consumer quarantines.
    """
    records = with_field_texts(split_records(lines, "transactions"), ["card_id"])
    payload_fields = transform_values(
        "positions", lambda _, index: field_text(get("fields", index))
    )
    return records.select(
        col("line_id").alias("seq"),
        try_parse(col("card_id"), ID).cast("string").alias("message_key"),
        when(col("unclosed"), col("line"))
        .otherwise(to_json(payload_fields))
        .alias("payload"),
    )


def with_members(messages: DataFrame) -> DataFrame:
    """Add `members`: the eight transaction fields as strings, or null if not a JSON object."""
    payload_fields = parse_json_fields(col("payload"), TRANSACTIONS.names)
    return messages.withColumn("members", optimization_barrier(payload_fields))


def parse(messages: DataFrame) -> DataFrame:
    """Add the eight typed transaction columns and a rejection `reason` for invalid messages.

    Only the transaction id, card id and amount are required. Other malformed values become null.
    """
    payload_fields = col("members")
    typed_columns = {
        f.name: try_parse(empty_as_null(payload_fields[f.name]), f.dataType)
        for f in TRANSACTIONS
    }
    reason = when(payload_fields.isNull(), "not_json_object")
    for name in ("transaction_id", "card_id", "amount"):
        reason = reason.when(col(name).isNull(), f"bad_{name}")
    return (
        with_members(messages)
        .withColumns(typed_columns)
        .withColumn("reason", reason)
        .drop("members")
    )


def decode(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate identical messages redelivered with the same `seq`, then `parse` them."""
    return parse(messages.select(*MESSAGES.names, *extra_columns).distinct())


def get_valid_transactions(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that passed validation, as transactions."""
    return decoded.where(col("reason").isNull()).select(
        "seq", "received_at", *TRANSACTIONS.names
    )


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their original payload and `reason`."""
    return decoded.where(col("reason").isNotNull()).select(*MESSAGES.names, "reason")
