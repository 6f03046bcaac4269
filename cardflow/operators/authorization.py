"""Authorization: check each transaction against four ordered rules and a running card balance."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, max_by, struct, when

from cardflow.functions import rules
from cardflow.functions.money import null_to_zero
from cardflow.functions.places import zip_code
from cardflow.functions.predicates import DECLINED, PENDING, has_required_fields, has
from cardflow.operators.keyed import lookup_join
from cardflow.operators.running_balance import with_balance_before
from cardflow.operators.timelines import SlicedWindow, last_before
from cardflow.policy import DEFAULT_POLICY, Policy
from cardflow.schemas import CARD_TRANSACTIONS, MONEY

LEDGER_COLUMNS = [
    *CARD_TRANSACTIONS.names,
    "status",
    "decline_reason",
    "pending_balance",
]
CARD_TERMS = ["card_id", "customer_id", "credit_limit", "current_balance"]


def with_home_zip(cards: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `customer_zip` from the owner's address, or null if the owner or ZIP is missing."""
    customer_zips = customers.select(
        "customer_id", zip_code("address").alias("customer_zip")
    )
    return cards.join(customer_zips, "customer_id", "left")


def build_card_terms(cards: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the card attributes the rules use: owner, limit, opening balance and home ZIP."""
    return with_home_zip(cards.select(*CARD_TERMS), customers)


def _with_merchant_zip(rows: DataFrame) -> DataFrame:
    return rows.withColumn("merchant_zip", zip_code("location"))


def _fill_missing_terms(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: null_to_zero(name) for name in ("credit_limit", "current_balance")}
    )


def enrich(transactions: DataFrame, card_terms: DataFrame) -> DataFrame:
    """Add the card terms and merchant ZIP to each transaction.

    An unknown card defaults to a limit and balance of 0, so it is always declined.
    """
    return _fill_missing_terms(
        _with_merchant_zip(lookup_join(transactions, card_terms, "card_id"))
    )


def evaluate_stateless_rules(
    transactions: DataFrame, card_terms: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Evaluate the sign, size and distance rules independently to show where they overlap."""
    conditions = rules.build_stateless_rules(policy)
    flagged = enrich(transactions.where(has_required_fields()), card_terms).withColumns(
        conditions
    )
    hit_count = sum(col(name).cast("int") for name in conditions)
    return flagged.select(
        "seq", "transaction_id", *conditions, hit_count.alias("rules_hit")
    )


def with_sequence(transactions: DataFrame, order_by: str = "seq") -> DataFrame:
    """Cast transactions to the declared schema, using the integer column `order_by` as `seq`.

    Rows of the same card that tie on `order_by` are authorized in an undefined order.
    """
    sequenced = transactions.withColumn("seq", col(order_by))
    return sequenced.select(
        *(col(field.name).cast(field.dataType) for field in CARD_TRANSACTIONS)
    )


def build_arrival_timelines(
    transactions: DataFrame, sample_factor: int = 1
) -> SlicedWindow:
    """Build a per-card window ordered by `seq`. Decisions use arrival order, never event time.

    `transactions` may be a sample of one in every `sample_factor` rows; see `SlicedWindow.of`.
    """
    return SlicedWindow.of(transactions, ["card_id"], ["seq"], sample_factor)


def judge(
    rows: DataFrame,
    timelines: SlicedWindow,
    policy: Policy = DEFAULT_POLICY,
    *,
    scenarios: Mapping[str, Column] | None = None,
    threshold_pct: Column | None = None,
) -> DataFrame:
    """Add `status`, `decline_reason` and `pending_balance` to transactions joined to card terms.

    Most callers should use `authorize`. What-if analyses call this directly.

    Args:
        rows: The result of `timelines.attach`. The limit may vary by row.
        scenarios: Maps column names to short arrays. Each array is exploded into its column, so
            rows are evaluated once per element. Each scenario has its own running balances.
        threshold_pct: Overrides the policy's large-amount threshold.
    """
    rows = _with_merchant_zip(rows)
    scenarios = scenarios or {}
    for name, values in scenarios.items():
        rows = rows.withColumn(name, explode(values))
    reason = col("decline_reason")
    amount = col("amount")
    balance_before = col("balance_before")
    stateless_reason = rules.first_matching_rule(
        rules.build_stateless_rules(policy, threshold_pct)
    )
    balances_df = with_balance_before(
        _fill_missing_terms(rows).withColumn("decline_reason", stateless_reason),
        timelines,
        opening=col("current_balance"),
        amount=null_to_zero(when(reason.isNull(), amount)),
        limit=col("credit_limit"),
        scenario=list(scenarios),
    )
    over_limit_reason = when(rules.over_limit(balance_before), rules.OVER_LIMIT)
    balance_after = when(reason.isNull(), balance_before + amount).otherwise(
        balance_before
    )
    return (
        balances_df.withColumn("decline_reason", coalesce(reason, over_limit_reason))
        .withColumns(
            {
                "status": when(reason.isNull(), PENDING).otherwise(DECLINED),
                "pending_balance": balance_after.cast(MONEY),
            }
        )
        .drop("balance_before")
    )


def authorize(
    transactions: DataFrame,
    card_terms: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    timelines: SlicedWindow | None = None,
) -> DataFrame:
    """Accept or decline every transaction that has an id, a card and an amount.

    A transaction is declined by the first rule it violates. Otherwise it is `pending` and its
    amount is added to the card's balance. Resent transactions are evaluated again. The join and
    the running balance share a single shuffle of the transactions.

    Args:
        timelines: A precomputed `build_arrival_timelines` result, which saves a pass over the data.

    Returns:
        The transactions with their card terms, `merchant_zip`, `status`, `decline_reason` and
        `pending_balance`, the card's balance after the row.
    """
    timelines = timelines or build_arrival_timelines(transactions)
    return judge(
        timelines.attach(transactions.where(has_required_fields()), card_terms),
        timelines,
        policy,
    )


def authorize_as_of(
    transactions: DataFrame,
    card_terms: DataFrame,
    updates: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    time: str = "timestamp",
) -> DataFrame:
    """Like `authorize`, but check each row against the credit limit in effect at its `time`.

    The as-of lookup avoids a range join: updates and transactions are unioned and sorted per
    card, and each transaction uses the latest preceding update.
    """
    # Updates sort first on timestamp ties. Rows with a null timestamp sort before every update.
    order_by = [time, "is_transaction", "seq"]
    limit_changes = updates.select(
        "card_id",
        col("updated_at").alias(time),
        lit(False).alias("is_transaction"),
        "seq",
        struct("credit_limit").alias("change"),
    )
    events = transactions.where(has_required_fields()).withColumn(
        "is_transaction", lit(True)
    )
    events = events.unionByName(
        limit_changes.where(has("card_id")), allowMissingColumns=True
    )
    event_time_window = SlicedWindow.of(events, ["card_id"], order_by)
    rows = event_time_window.scan(events, in_force=last_before(col("change"))).where(
        "is_transaction"
    )

    arrival_window = event_time_window.refined(transactions, ["card_id"], ["seq"])
    rows = arrival_window.attach(
        rows, card_terms.withColumn("card_is_known", lit(True))
    )
    effective_limit = when(
        has("in_force", "card_is_known"), col("in_force.credit_limit")
    )
    rows = rows.withColumn(
        "credit_limit", effective_limit.otherwise(col("credit_limit"))
    )
    return judge(rows, arrival_window, policy)


def to_ledger(decisions: DataFrame) -> DataFrame:
    """Select the ledger columns from the authorization results."""
    return decisions.select(*LEDGER_COLUMNS)


def explain_declines(
    decisions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the declined transactions, each with a `message` listing the values that failed."""
    message = rules.format_decline_message(policy).alias("message")
    declined = decisions.where(col("status") == DECLINED)
    return declined.select("seq", "transaction_id", "card_id", message)


def get_closing_balances(ledger: DataFrame) -> DataFrame:
    """Return each card's `current_balance` and `last_seq` as of its last pending row."""
    return (
        ledger.where(col("status") == PENDING)
        .groupBy("card_id")
        .agg(
            max_by("pending_balance", "seq").alias("current_balance"),
            F.max("seq").alias("last_seq"),
        )
    )
