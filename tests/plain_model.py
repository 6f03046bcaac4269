"""Row-by-row Python reference implementation of the business rules, used to verify the Spark jobs."""

import re
from bisect import bisect_left
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

_LIMIT_FACTORS = {-5: "0.95", -15: "0.90", -25: "0.85"}


def _extract_regions(*texts: str | None) -> set[str]:
    return {
        zip_codes[0][0]
        for text in texts
        if (zip_codes := re.findall(r"\b\d{5}\b", text or ""))
    }


def compute_verdicts(
    transactions: list[dict],
    cards: list[dict],
    customers: list[dict],
    balances: dict | None = None,
) -> list[dict]:
    """Return ledger rows with the authorization decision for each valid transaction.

    `balances` holds the running balances and is updated in place, so it can be reused across calls.
    """
    balances = {} if balances is None else balances
    cards_by_id = {card["card_id"]: card for card in cards}
    address_by_customer = {
        customer["customer_id"]: customer["address"] for customer in customers
    }
    ledger = []
    for row in sorted(transactions, key=lambda row: row["seq"]):
        if None in (row["transaction_id"], row["card_id"], row["amount"]):
            continue
        card, amount = cards_by_id.get(row["card_id"], {}), row["amount"]
        limit = card.get("credit_limit") or 0
        balance = balances.get(row["card_id"], card.get("current_balance") or 0)
        is_reversal = row["transaction_type"] in ("refund", "cancellation")
        home_address = address_by_customer.get(card.get("customer_id"))
        decline_checks = {
            "negative_amount": amount < 0 and not is_reversal,
            "large_amount": 2 * abs(amount) >= limit,
            "far_merchant": len(_extract_regions(row["location"], home_address)) > 1,
            "over_limit": balance + amount > limit,
        }
        reason = next(
            (name for name, triggered in decline_checks.items() if triggered), None
        )
        if reason is None:
            balances[row["card_id"]] = balance = balance + amount
        decision = {
            "decline_reason": reason,
            "pending_balance": balance,
            "credit_limit": limit,
        }
        ledger.append(row | decision | {"status": "declined" if reason else "pending"})
    return ledger


def score_change(cards: list[dict]) -> int:
    balance = sum(card["current_balance"] or 0 for card in cards)
    limit = sum(card["credit_limit"] or 0 for card in cards)
    utilization = 100 * Fraction(balance) / Fraction(limit) if limit > 0 else 0
    return (
        [15, 10, 5, -5, -15, -25][bisect_left([10, 20, 30, 50, 70], utilization)]
        if utilization >= 0
        else 0
    )


def settle(ledger: list[dict], cards: list[dict], customers: list[dict]) -> None:
    """Update card balances, credit scores and credit limits in place."""
    cards_by_customer = defaultdict(list)
    for card in cards:
        accepted_rows = (
            row for row in ledger if row["status"] in ("pending", "approved")
        )
        amounts = [
            row["amount"] for row in accepted_rows if row["card_id"] == card["card_id"]
        ]
        if amounts:
            card["current_balance"] = sum(amounts, card["current_balance"] or 0)
        cards_by_customer[card["customer_id"]].append(card)
    for customer in customers:
        customer_cards = cards_by_customer[customer["customer_id"]]
        score_delta = score_change(customer_cards) if customer_cards else 0
        if customer["credit_score"] is not None:
            customer["credit_score"] += score_delta
        for card in customer_cards:
            if score_delta in _LIMIT_FACTORS and (card["credit_limit"] or 0) > 0:
                reduced_limit = card["credit_limit"] * Decimal(
                    _LIMIT_FACTORS[score_delta]
                )
                card["credit_limit"] = reduced_limit.quantize(
                    Decimal("1e2"), ROUND_HALF_EVEN
                )
