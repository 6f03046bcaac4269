"""A small synthetic dataset with known patterns for the models to learn, plus edge-case rows.

Fraudulent transactions are large, online and at night. Charges on cards near their limit are usually
declined. Credit limits correlate with the owner's credit score. Customers fall into six segments,
each with its own merchants, purchase frequency and price level.
"""

import random
from datetime import datetime, timedelta

NUM_CUSTOMERS = 240


def tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def inject_nulls(row: dict, *nullable_columns: str) -> dict:
        return row | {name: None for name in nullable_columns if rng.random() < 0.02}

    customers = []
    cards = []
    transactions = []
    labels = []
    ledger = []
    for customer_id in range(NUM_CUSTOMERS):
        segment, score, is_near_limit = (
            customer_id % 6,
            rng.randint(500, 850),
            customer_id % 4 == 0,
        )
        limit = 100 * round((score - 400 + rng.gauss(0, 15)) / 5)
        customer = {
            "customer_id": customer_id,
            "address": "Troy 12180",
            "credit_score": score,
        }
        customer["annual_income"] = rng.choice([-1, 0, 40_000, 90_000, None])
        customers.append(inject_nulls(customer, "address", "credit_score"))
        card = {
            "card_id": customer_id,
            "customer_id": customer_id,
            "credit_limit": limit,
        }
        card["current_balance"] = limit - 50 if is_near_limit else 100
        cards.append(
            inject_nulls(card, "customer_id", "credit_limit", "current_balance")
        )

        num_purchases = 6 + 12 * (segment % 2)
        price_level = 3 ** (segment // 2)
        for _ in range(num_purchases):
            seq = len(transactions)
            is_fraud = rng.random() < 0.1
            hour = rng.randrange(5) if is_fraud else rng.randrange(4, 24)
            row = {
                "seq": seq,
                "transaction_id": seq - (rng.random() < 0.02),
                "card_id": rng.choice([customer_id] * 50 + [-1]),
                "merchant_name": rng.choice(
                    ["", *(f"Shop {segment}-{n}" for n in range(20))]
                ),
                "timestamp": datetime(2025, 1, 1, hour) + timedelta(rng.randrange(90)),
                "amount": (
                    rng.randint(100, 300)
                    if is_fraud
                    else rng.randint(1, 9) * price_level
                ),
                "location": "Online" if is_fraud or segment > 3 else "Troy 12181",
                "transaction_type": "purchase",
            }
            transactions.append(inject_nulls(row, *list(row)[1:]))
            label = {
                "transaction_id": seq,
                "is_fraud": is_fraud != (rng.random() < 0.01),
            }
            labels += [
                label | {"reviewed_at": row["timestamp"] + timedelta(2)}
            ] * rng.randrange(3)
            is_declined = rng.random() < (0.8 if is_near_limit else 0.03)
            status = rng.choice(
                ["declined" if is_declined else "pending"] * 30 + ["PENDING"]
            )
            historical_row = row | {
                "timestamp": row["timestamp"] - timedelta(91),
                "status": status,
            }
            ledger.append(
                inject_nulls(
                    historical_row, "timestamp", "location", "transaction_type"
                )
            )
    return {
        "customers": customers,
        "cards": cards,
        "card_transactions": transactions,
        "fraud_labels": labels,
        "stream_ledger": ledger,
    }
