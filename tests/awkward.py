"""A small synthetic dataset with many ties, nulls, boundary values and malformed strings.

The keys are skewed: one card has a third of the transactions, one customer has a third of the
cards, and one transaction is referenced by a third of the credits. Values are sampled from short
lists, so exact ties and boundary cases are common.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from cardflow.schemas import MASTER_TABLES, TRANSACTIONS
from cardflow.sources.dataset import SCHEMAS
from tests.support import make_arrow_table

ADDRESSES = [
    *["1 Oak St, Troy 12180"] * 5,
    "2 Elm St, Troy 13000-1234",
    '90210 "Big" Rd,\nTroy 12180',
    "4 Ash St 90001",
    "5 Fir St １２１８０",
    "QB12345 123456 _12345",
    "Online",
    "",
    None,
]
MERCHANTS = [
    *["Corner Shop"] * 6,
    " corner SHOP ",
    "Café, Inc.",
    "CAFÉ, INC.",
    "店",
    "😀",
    "",
    None,
]
TRANSACTION_TYPES = [
    *["purchase"] * 10,
    "refund",
    "refund",
    "cancellation",
    "Refund",
    "purchase ",
    None,
]
AMOUNTS = [
    0,
    0.01,
    5,
    5,
    7.5,
    9.99,
    10,
    10,
    12.01,
    50,
    100,
    249.99,
    250,
    500,
    9999999999999.99,
]
LIMITS = [1000, 1000, 1000, 1500, 3000, 500.5, 0, -100, None]
# The second start time is just before a daylight saving time gap in New York.
STARTS = [
    "2025-01-08 23:30",
    "2025-03-09 01:30",
    "2025-02-07 01:30",
    "2025-02-28 23:30",
]
DELAY_SECONDS = [
    0,
    0,
    0.000001,
    120,
    120.5,
    300,
    600,
    600.25,
    1800,
    1800.000001,
    3600,
    3601,
    86400,
]


def tables(seed: int = 0, size: int = 600) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_card_id() -> int:
        return 1 if rng.random() < 1 / 3 else rng.randint(2, 33)

    def random_timestamp() -> datetime:
        return datetime.fromisoformat(choice(STARTS)) + timedelta(
            seconds=choice(DELAY_SECONDS)
        )

    def maybe_null(value: object, keep_probability: float = 0.96) -> object:
        return value if rng.random() < keep_probability else None

    def add_sequence_numbers(rows: list[dict]) -> list[dict]:
        sequence_numbers = sorted(rng.sample(range(-50, 10 * len(rows)), len(rows)))
        return [row | {"seq": seq} for row, seq in zip(rows, sequence_numbers)]

    def make_customer(customer_id: int | None) -> dict:
        return {
            "customer_id": customer_id,
            "name": choice(["Ana", ' Bo, "Jr" ', "c\\o Cy", "", None]),
            "phone_number": choice(
                [f"555-01{rng.randint(0, 9)}", "(555) 011", "000-000", "", None]
            ),
            "email": choice(
                [
                    f"user{customer_id}@example.test",
                    " A@example.test",
                    "a@example.test",
                    " ",
                ]
            ),
            "address": choice([f"{customer_id} Oak St, Troy 12180", choice(ADDRESSES)]),
            "credit_score": choice([300, 649, 650, 699, 700, 845, -3, None]),
            "annual_income": choice([0, 30000.5, 90000, None]),
        }

    def make_card(card_id: int | None) -> dict:
        return {
            "card_id": card_id,
            "customer_id": maybe_null(
                1 if rng.random() < 1 / 3 else rng.randint(2, 17)
            ),
            "card_type_id": choice([1, 2, 3, 9, None]),
            "card_number": choice(["0000-0000", "", None]),
            "expiration_date": choice(
                ["01/25", "02/25", "12/30", "13/25", "1/25", "02/25\n", None]
            ),
            "credit_limit": (
                1000 if card_id == 1 and rng.random() < 0.9 else choice(LIMITS)
            ),
            "current_balance": choice([0, 100, 300, 500, 700, 1200, -40.01, None]),
            "issue_date": choice(["2020-01-01", "2025-02-07", "2025-03-01", None]),
        }

    def make_transaction(index: int) -> dict:
        transaction_type = choice(TRANSACTION_TYPES)
        sign = -1 if (transaction_type != "purchase") != (rng.random() < 0.05) else 1
        related_id = choice([7, index - 1, rng.randint(0, size + 50)])
        return {
            "transaction_id": maybe_null(
                index if rng.random() < 0.9 else choice([7, index - 1])
            ),
            "card_id": maybe_null(random_card_id()),
            "merchant_name": choice(MERCHANTS),
            "timestamp": maybe_null(random_timestamp()),
            "amount": maybe_null(sign * choice(AMOUNTS)),
            "location": choice(ADDRESSES),
            "transaction_type": transaction_type,
            "related_transaction_id": maybe_null(
                related_id, 0.3 if transaction_type == "purchase" else 0.9
            ),
        }

    def make_recurring_purchase(index: int) -> dict:
        """Build one of a series of identical purchases, to produce duplicate and monthly charges."""
        series, occurrence = divmod(index, 4)
        start = datetime.fromisoformat(STARTS[occurrence % 3]) + timedelta(
            choice([0, 0, 0, 0, 5, 6])
        )
        return make_transaction(index) | {
            "card_id": 1,
            "merchant_name": "Gym",
            "timestamp": start + timedelta(seconds=choice(DELAY_SECONDS[:5])),
            "amount": series % 30 + 1,
            "transaction_type": "purchase",
        }

    def make_ledger_row(index: int) -> dict:
        return make_transaction(index) | {
            "card_id": random_card_id(),
            "amount": choice([1, 1, -1]) * choice(AMOUNTS[:-1]),
            "status": choice(
                [*["pending", "declined"] * 5, "approved", "PENDING", "declined "]
            ),
            "pending_balance": choice([0, 5, 10, 100]),
        }

    def to_noisy_string(value: object) -> str | None:
        if value is None:
            return choice(["", None])
        if isinstance(value, str) or rng.random() < 0.85:
            return str(value)
        return choice(
            [
                f" {value} ",
                f"00{value}",
                f"{value}.0",
                f"{value}e1",
                "NaN",
                "$5",
                "1,250",
            ]
        )

    def make_message(row: dict) -> dict:
        fields = {
            name: to_noisy_string(row[name])
            for name in TRANSACTIONS.names
            if rng.random() < 0.98
        }
        payload = json.dumps(
            fields | choice([{}, {}, {"card_id": row["card_id"]}, {"Amount": "1"}])
        )
        malformed = [
            None,
            "",
            "null",
            "7",
            f"[{payload}]",
            payload[:-9],
            payload + "}",
            "{}",
        ]
        return {
            "received_at": random_timestamp(),
            "payload": payload if rng.random() < 0.9 else choice(malformed),
        }

    def make_csv_lines(
        table_name: str, file_name: str, columns: list[str], rows: list[dict]
    ) -> list[dict]:
        header = rng.sample([*columns, "branch"], len(columns) + 1)
        lines = [",".join(header)]
        for row in rows:
            fields = [to_noisy_string(row.get(column)) for column in header]
            buffer = io.StringIO()
            csv.writer(buffer).writerow(
                choice([*[fields] * 12, fields[:3], fields + ["x"]])
            )
            line = buffer.getvalue().removesuffix("\r\n")
            lines.append(choice([*[line] * 20, "", " ", line.rpartition('"')[0]]))
        return [
            {"table_name": table_name, "file_name": file_name, "line": line}
            for line in lines
        ]

    def make_fraud_label(is_fraud: bool) -> dict:
        transaction_id = rng.randint(0, size + 9)
        return {
            "transaction_id": transaction_id,
            "is_fraud": is_fraud,
            "reviewed_at": random_timestamp(),
        }

    def make_updates(make_row, make_key) -> list[dict]:
        rows = [
            make_row(maybe_null(make_key())) | {"updated_at": random_timestamp()}
            for _ in range(size // 3)
        ]
        return add_sequence_numbers(rows)

    card_types = [
        (1, "Basic", 300, 699, 500, 1000, 0, 0.0125),
        (2, 'Plus, "Gold"', 650, None, 1500, None, 0.63, None),
        (3, "Open", None, None, None, None, None, 0.0125),
        (4, "Unused", 700, 850, 0, 0, 99, 0.03),
    ]
    master_tables = {
        "customers": [
            make_customer(customer_id) for customer_id in [*range(1, 16), 40, 41]
        ],
        "cards": [make_card(card_id) for card_id in range(1, 31)],
        "credit_card_types": [
            dict(zip(SCHEMAS["credit_card_types"].names, t)) for t in card_types
        ],
    }
    transactions = [
        (make_recurring_purchase if 40 <= n < 100 else make_transaction)(n)
        for n in range(size)
    ]
    transactions = add_sequence_numbers(transactions)
    streamed_transactions = [*transactions[size // 2 :], make_transaction(size + 1)]
    messages = add_sequence_numbers(
        [make_message(row) for row in streamed_transactions]
    )
    extracts = {**master_tables, "transactions": transactions[: size // 4]}
    extract_schemas = {**MASTER_TABLES, "transactions": TRANSACTIONS}
    lines = [
        line
        for table_name, rows in extracts.items()
        for file_name in ("a.csv", "b.csv")
        for line in make_csv_lines(
            table_name, file_name, extract_schemas[table_name].names, rows
        )
    ]
    return master_tables | {
        "card_transactions": transactions,
        "transaction_messages": messages + rng.sample(messages, 20),
        "stream_ledger": add_sequence_numbers(
            [make_ledger_row(index) for index in range(size)]
        ),
        "card_updates": make_updates(make_card, random_card_id),
        "customer_updates": make_updates(make_customer, random_card_id),
        "csv_lines": [
            line | {"line_id": 3 * index} for index, line in enumerate(lines)
        ],
        "fraud_labels": [
            make_fraud_label(is_fraud=index % 9 == 0) for index in range(size // 3)
        ],
    }


def write_dataset(dataset_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write each table as Parquet with its rows shuffled. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = rows_by_table.get(name, [])
        shuffled = random.Random(0).sample(rows, len(rows))
        pq.write_table(
            make_arrow_table(schema, shuffled), dataset_dir / f"{name}.parquet"
        )
    return str(dataset_dir)
