"""Entry points that run each report on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from cardflow.functions.rules import outcome
from cardflow.operators.authorization import (
    authorize,
    authorize_as_of,
    build_card_terms,
)
from cardflow.operators.settlement import post_balances, rescore, settle
from cardflow.reports import (
    accounts,
    estimates,
    ledger,
    merchants,
    portfolio,
    quality,
    reviews,
    verdicts,
)
from cardflow.sources.dataset import Dataset


def _load_card_terms(data: Dataset) -> DataFrame:
    return build_card_terms(data.cards, data.customers)


def processed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for the ledger that the consumer writes for settlement."""
    return ledger.compute_control_totals(Dataset(spark, data_dir).stream_ledger)


def approved_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved transactions with their card number and customer name."""
    data = Dataset(spark, data_dir)
    return ledger.get_approved_transactions(
        data.stream_ledger, data.cards, data.customers
    )


def approved_report_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five approved transactions with the lowest ids."""
    return ledger.take_lowest_ids(approved_report(spark, data_dir))


def ledger_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger rows whose balance is inconsistent with the card's previous row."""
    data = Dataset(spark, data_dir)
    return ledger.find_balance_breaks(data.stream_ledger, data.cards)


def resent_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resent transactions that were accepted and posted more than once."""
    return ledger.find_duplicate_postings(Dataset(spark, data_dir).stream_ledger)


def ledger_audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of 10% of declined rows and 1% of all other rows."""
    return ledger.sample_for_audit(Dataset(spark, data_dir).stream_ledger, seed)


def card_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's monthly statements."""
    data = Dataset(spark, data_dir)
    return accounts.build_monthly_statements(data.stream_ledger, data.cards)


def average_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's average and peak end-of-day balance per month."""
    data = Dataset(spark, data_dir)
    return accounts.summarize_daily_balances(data.stream_ledger, data.cards)


def card_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's rewards using the rate for its card type."""
    data = Dataset(spark, data_dir)
    return accounts.compute_rewards(
        data.stream_ledger, data.cards, data.credit_card_types
    )


def portfolio_exposure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate limits, balances and utilization by card type and home region, with subtotals."""
    data = Dataset(spark, data_dir)
    return portfolio.build_exposure_cube(data.cards, data.customers)


def score_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer counts and balances by score band before and after settlement."""
    data = Dataset(spark, data_dir)
    posted_cards = post_balances(data.cards, data.stream_ledger)
    return portfolio.compute_band_migration(rescore(data.customers, posted_cards))


def card_type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each card's limit and its customer's score against the ranges for its card type."""
    data = Dataset(spark, data_dir)
    return portfolio.check_type_conformance(
        data.cards, data.customers, data.credit_card_types
    )


def card_type_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card types that each customer qualifies for but does not yet hold."""
    data = Dataset(spark, data_dir)
    return portfolio.find_eligible_card_types(
        data.customers, data.cards, data.credit_card_types
    )


def merchant_decline_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's settled volume, credits and decline rate."""
    return merchants.decline_rates(Dataset(spark, data_dir).stream_ledger)


def top_merchants_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by settled spend for each home region and month."""
    data = Dataset(spark, data_dir)
    return merchants.rank_merchants_by_region(
        data.stream_ledger, _load_card_terms(data)
    )


def zip_region_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by home region, merchant region and distance class."""
    data = Dataset(spark, data_dir)
    return merchants.aggregate_region_flows(
        data.card_transactions, _load_card_terms(data)
    )


def similar_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchant pairs whose card sets have a high Jaccard similarity."""
    return merchants.find_similar_merchants(Dataset(spark, data_dir).card_transactions)


def deduplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row for each transaction id, flagged if its duplicates conflict."""
    return quality.first_arrivals(Dataset(spark, data_dir).card_transactions)


def reconcile_feed_and_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that are missing, extra, duplicated or modified in the message topic."""
    data = Dataset(spark, data_dir)
    return quality.reconcile(data.card_transactions, data.transaction_messages)


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and orphaned values of each foreign key."""
    return quality.orphan_keys(Dataset(spark, data_dir))


def approx_cards_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cards per merchant."""
    return estimates.estimate_cards_per_merchant(
        Dataset(spark, data_dir).card_transactions
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of purchase amounts per card type."""
    data = Dataset(spark, data_dir)
    return estimates.estimate_amount_quantiles(data.card_transactions, data.cards)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards and merchants that account for at least 0.2% of all transactions."""
    return estimates.find_heavy_hitters(Dataset(spark, data_dir).card_transactions)


def approx_rolling_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling daily, weekly and monthly active card counts."""
    return estimates.estimate_active_cards(Dataset(spark, data_dir).card_transactions)


def daily_decline_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of accepted transactions and of declines by rule."""
    data = Dataset(spark, data_dir)
    return verdicts.aggregate_daily_outcomes(
        authorize(data.card_transactions, _load_card_terms(data))
    )


def rule_fraud_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate known fraudulent and legitimate transactions by authorization outcome."""
    data = Dataset(spark, data_dir)
    decisions = authorize(data.card_transactions, _load_card_terms(data))
    return verdicts.aggregate_fraud_by_outcome(decisions, data.fraud_labels)


def large_amount_threshold_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare authorization outcomes and volume across five large-amount thresholds."""
    data = Dataset(spark, data_dir)
    return verdicts.replay_thresholds(data.card_transactions, _load_card_terms(data))


def authorize_with_changing_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authorize each transaction against the point-in-time limit from the nightly updates."""
    data = Dataset(spark, data_dir)
    decisions = authorize_as_of(
        data.card_transactions, _load_card_terms(data), data.card_updates
    )
    outcome_col = outcome().alias("outcome")
    return decisions.select(
        "seq", "card_id", "credit_limit", outcome_col, "pending_balance"
    )


def limit_cut_decline_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next period's transactions whose outcome changes because of a limit reduction."""
    data = Dataset(spark, data_dir)
    settled_cards = settle(data.stream_ledger, data.cards, data.customers).cards
    return verdicts.compute_limit_cut_impact(
        data.card_transactions, data.cards, settled_cards, data.customers
    )


def misread_zip_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that the distance rule misclassifies because of a misparsed ZIP code.

    This happens when a five-digit house number is parsed as the ZIP code.
    """
    data = Dataset(spark, data_dir)
    return verdicts.find_misparsed_zips(
        data.card_transactions, data.cards, data.customers
    )


def limits_cut_below_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards that are over their limit solely because of a limit reduction."""
    data = Dataset(spark, data_dir)
    settled_cards = settle(data.stream_ledger, data.cards, data.customers).cards
    return reviews.find_limits_cut_below_balance(data.cards, settled_cards)


def double_posting_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose score and limits would be incorrect if amounts were posted twice."""
    data = Dataset(spark, data_dir)
    return reviews.simulate_double_posting(
        data.stream_ledger, data.cards, data.customers
    )


def repeated_limit_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate limits and scores after twelve settlements with no spending."""
    data = Dataset(spark, data_dir)
    return reviews.simulate_repeated_reviews(data.cards, data.customers)


def monthly_cycle_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of every card after each monthly authorization and settlement cycle."""
    data = Dataset(spark, data_dir)
    return reviews.run_monthly_backtest(
        data.card_transactions, data.cards, data.customers
    )
