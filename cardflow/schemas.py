"""Schemas for the card issuer's tables. The first column of each table is its key."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
SCORE = IntegerType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
RATE = DecimalType(9, 4)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _get_column_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


CUSTOMERS = _build_schema(
    customer_id=ID,
    name=TEXT,
    phone_number=TEXT,
    address=TEXT,
    email=TEXT,
    credit_score=SCORE,
    annual_income=MONEY,
)

CARDS = _build_schema(
    card_id=ID,
    customer_id=ID,
    card_type_id=ID,
    card_number=TEXT,
    expiration_date=TEXT,
    credit_limit=MONEY,
    current_balance=MONEY,
    issue_date=DateType(),
)

CARD_TYPES = _build_schema(
    card_type_id=ID,
    name=TEXT,
    credit_score_min=SCORE,
    credit_score_max=SCORE,
    credit_limit_min=MONEY,
    credit_limit_max=MONEY,
    annual_fee=MONEY,
    rewards_rate=RATE,
)

TRANSACTIONS = _build_schema(
    transaction_id=ID,
    card_id=ID,
    merchant_name=TEXT,
    timestamp=TIME,
    amount=MONEY,
    location=TEXT,
    transaction_type=TEXT,
    related_transaction_id=ID,
)

# `seq` is a per-table sequence number recording arrival order. It is not contiguous and may not
# match timestamp or id order.
CARD_TRANSACTIONS = _build_schema(seq=ID, **_get_column_types(TRANSACTIONS))
LEDGER_FILE = _build_schema(
    **_get_column_types(TRANSACTIONS), status=TEXT, pending_balance=MONEY
)
LEDGER = _build_schema(seq=ID, **_get_column_types(LEDGER_FILE))
SERVED_TRANSACTIONS = _build_schema(**_get_column_types(TRANSACTIONS), status=TEXT)
MESSAGES = _build_schema(seq=ID, received_at=TIME, payload=TEXT)
KEYED_MESSAGES = _build_schema(**_get_column_types(MESSAGES), message_key=TEXT)
CARD_UPDATES = _build_schema(seq=ID, **_get_column_types(CARDS), updated_at=TIME)
CUSTOMER_UPDATES = _build_schema(
    seq=ID, **_get_column_types(CUSTOMERS), updated_at=TIME
)
CSV_LINES = _build_schema(line_id=ID, file_name=TEXT, table_name=TEXT, line=TEXT)
FRAUD_LABELS = _build_schema(
    transaction_id=ID, is_fraud=BooleanType(), reviewed_at=TIME
)
DAY_TOTALS = _build_schema(
    day=DateType(),
    **dict.fromkeys(["published", "quarantined", "approved", "declined"], LongType()),
    **dict.fromkeys(["posted_amount", "total_balance", "total_limit"], MONEY_TOTAL),
    total_score=LongType(),
)

MASTER_TABLES = {
    "customers": CUSTOMERS,
    "credit_card_types": CARD_TYPES,
    "cards": CARDS,
}
