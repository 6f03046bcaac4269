"""Entry points that run each risk query against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from cardflow.risk import charges, declines, networks, velocity
from cardflow.sources.dataset import Dataset


def card_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return velocity features describing the card's recent activity before each transaction."""
    transactions = Dataset(spark, data_dir).card_transactions
    input_df = transactions.select(
        "seq", "card_id", "merchant_name", "timestamp", "amount"
    )
    return velocity.with_velocity_features(input_df).select(
        "seq", "card_id", *velocity.FEATURE_COLUMNS
    )


def rapid_region_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases made within an hour of the card's previous one, in a different region."""
    return velocity.find_rapid_region_changes(
        Dataset(spark, data_dir).card_transactions
    )


def decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of three or more consecutive declines on a card."""
    return declines.find_decline_streaks(Dataset(spark, data_dir).stream_ledger)


def retries_after_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return declined charges that were retried or split and then accepted."""
    return declines.retries(Dataset(spark, data_dir).stream_ledger)


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases charged again under a different transaction id within two minutes."""
    return charges.find_duplicate_charges(Dataset(spark, data_dir).card_transactions)


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly subscriptions on each card."""
    return charges.find_recurring_charges(Dataset(spark, data_dir).card_transactions)


def card_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases far above their card's median amount."""
    return charges.find_amount_outliers(Dataset(spark, data_dir).card_transactions)


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund and cancellation to its original purchase, flagging mismatches."""
    return charges.match_credits_to_purchases(
        Dataset(spark, data_dir).card_transactions
    )


def out_of_validity_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions made before a card was issued or after it expired."""
    dataset = Dataset(spark, data_dir)
    return charges.find_use_outside_validity(dataset.card_transactions, dataset.cards)


def transaction_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root transaction of each chain of refunds, cancellations and renewals."""
    return networks.find_chain_roots(Dataset(spark, data_dir).card_transactions)


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers by shared contact details, with each group's total limit and balance."""
    dataset = Dataset(spark, data_dir)
    return networks.find_linked_customers(dataset.customers, dataset.cards)


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's share of cards whose first fraud occurred soon after a visit."""
    dataset = Dataset(spark, data_dir)
    return networks.find_common_purchase_points(
        dataset.card_transactions, dataset.fraud_labels
    )


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from cards with known fraud to connected merchants and cards."""
    dataset = Dataset(spark, data_dir)
    return networks.propagate_fraud_risk(
        dataset.card_transactions, dataset.fraud_labels
    )
