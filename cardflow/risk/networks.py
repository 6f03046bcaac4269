"""Graph-based risk analysis of transaction chains, linked customers and card-merchant links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_replace,
    struct,
    trim,
    when,
)

from cardflow.functions.money import total
from cardflow.functions.predicates import has, has_merchant
from cardflow.functions.text_forms import empty_as_null
from cardflow.functions.times import interval_literal
from cardflow.operators.graphs import connected_components, resolve_roots
from cardflow.operators.keyed import lookup_join
from cardflow.operators.settlement import aggregate_customer_totals
from cardflow.risk.labels import deduplicate_labels, fraud_rows
from cardflow.sources.scratch import materialize, materialize_with_metrics


def find_chain_roots(transactions: DataFrame) -> DataFrame:
    """Return the root transaction and depth in its chain for each transaction id.

    A chain is `complete` if its root references no other transaction and `dangling` if the root
    references a missing one. A `loop` contains a cycle and has no root.
    """
    nodes = (
        transactions.where(has("transaction_id"))
        .groupBy(col("transaction_id").alias("node"))
        .agg(min_by("related_transaction_id", "seq").alias("parent"))
    )
    nodes = materialize(nodes, "chain-links")
    roots = nodes.where(~has("parent")).select(
        col("node").alias("end"), lit(1).alias("exists")
    )
    paths = lookup_join(resolve_roots(nodes.where(has("parent"))), roots, "end")
    resolved_nodes = nodes.where(has("parent")).join(paths, "node", "left")

    def build_chain_struct(root: Column, depth: Column, state: str) -> Column:
        return struct(
            root.cast("long").alias("root_transaction_id"),
            depth.cast("int").alias("depth"),
            lit(state).alias("chain_state"),
        )

    chain_expr = (
        when(has("exists"), build_chain_struct(col("end"), col("hops"), "complete"))
        .when(
            has("end"),
            build_chain_struct(col("before_end"), col("hops") - 1, "dangling"),
        )
        .otherwise(build_chain_struct(lit(None), lit(None), "loop"))
    )
    child_chains = resolved_nodes.select(
        col("node").alias("transaction_id"), chain_expr.alias("chain")
    )
    root_chains = roots.select(
        "end", build_chain_struct(col("end"), lit(0), "complete")
    )
    return child_chains.union(root_chains).select("transaction_id", "chain.*")


def find_linked_customers(customers: DataFrame, cards: DataFrame) -> DataFrame:
    """Group customers by shared phone, email or address to find households and fraud rings.

    Each customer is linked only to the lowest id with the same contact value rather than to every
    match, so a widely shared value adds just one edge per customer.
    """
    phone_digits = regexp_replace("phone_number", "[^0-9]", "")
    contact_values = array(
        when(phone_digits.rlike("[1-9]"), phone_digits),
        empty_as_null(lower(trim("email"))),
        empty_as_null(lower(trim("address"))),
    )
    contacts = customers.select(
        col("customer_id").alias("high"),
        posexplode(contact_values).alias("kind", "detail"),
    ).where(has("detail"))
    shared_contacts = (
        contacts.groupBy("kind", "detail")
        .agg(F.min("high").alias("low"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    edges = lookup_join(contacts, shared_contacts, ["kind", "detail"], "inner").where(
        "high != low"
    )
    components = connected_components(
        materialize(edges.select("high", "low"), "customer-links")
    )

    members = (
        customers.select("customer_id")
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .withColumn("group_id", coalesce("component", "customer_id"))
    )
    groups = (
        members.join(aggregate_customer_totals(cards), "customer_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"),
            total("total_limit").alias("group_limit"),
            total("total_balance").alias("group_balance"),
        )
    )
    return lookup_join(members, groups, "group_id").select(
        "customer_id", *groups.columns
    )


def find_common_purchase_points(
    transactions: DataFrame,
    labels: DataFrame,
    within_days: int = 14,
    min_cards: int = 5,
) -> DataFrame:
    """Return each merchant's share of cards with a first fraud up to `within_days` after a visit.

    Merchants with fewer than `min_cards` cards are excluded. A high `exposure_rate` indicates a
    possible point of compromise.
    """
    valid_df = transactions.where(has("card_id", "timestamp"))
    first_frauds = fraud_rows(valid_df, labels).groupBy("card_id")
    first_frauds = first_frauds.agg(F.min("timestamp").alias("first_fraud"))
    lead_time = col("first_fraud") - col("timestamp")
    return (
        lookup_join(valid_df.where(has_merchant()), first_frauds, "card_id")
        .groupBy("merchant_name", "card_id")
        .agg(
            bool_or(
                (lead_time > interval_literal())
                & (lead_time <= interval_literal(days=within_days))
            ).alias("exposed")
        )
        .groupBy("merchant_name")
        .agg(count("*").alias("card_count"), count_if("exposed").alias("exposed_cards"))
        .where(col("card_count") >= min_cards)
        .withColumn("exposure_rate", col("exposed_cards") / col("card_count"))
    )


def propagate_fraud_risk(
    transactions: DataFrame,
    labels: DataFrame,
    steps: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Compute personalized PageRank for cards and merchants, seeded by cards with known fraud.

    The graph is bipartite, so card scores at even steps depend only on merchant scores at odd
    steps, and vice versa. Both sequences are propagated together, as `risk` and `next_risk`, in
    one direction per join. This halves the work of updating both sides at every step, but requires
    `steps` to be even.
    """
    if steps < 2 or steps % 2:
        raise ValueError("steps must be a positive even number")
    card_key = "card_id"
    merchant_key = "merchant_name"
    visits = transactions.where(has(card_key) & has_merchant())
    visits = lookup_join(
        visits, deduplicate_labels(labels.where("is_fraud")), "transaction_id"
    )
    edges = visits.groupBy(card_key, merchant_key).agg(
        bool_or(has("is_fraud")).alias("seed")
    )
    edges = materialize(edges, "visits")
    cards, metrics = materialize_with_metrics(
        edges.groupBy(card_key).agg(
            count("*").alias("edges"), bool_or("seed").alias("seed")
        ),
        "visiting-cards",
        seeds=count_if("seed"),
    )

    def seed_weight(is_seed: Column) -> Column:
        return is_seed.cast("double") / max(metrics["seeds"], 1)

    def propagate(scores: DataFrame, source_key: str, target_key: str) -> DataFrame:
        restart_term = (
            restart_prob * seed_weight(bool_or("seed"))
            if target_key == card_key
            else lit(0.0)
        )
        score_exprs = (
            (restart_term + (1 - restart_prob) * F.sum(col(name) / col("edges"))).alias(
                name
            )
            for name in ("risk", "next_risk")
        )
        edges_by_target = lookup_join(edges, scores, source_key, "inner").groupBy(
            target_key
        )
        return edges_by_target.agg(count("*").alias("edges"), *score_exprs)

    initial_risk = seed_weight(col("seed"))
    cards = cards.select(
        card_key,
        "edges",
        initial_risk.alias("risk"),
        (restart_prob * initial_risk).alias("next_risk"),
    )
    for _ in range(steps // 2 - 1):
        cards = propagate(
            propagate(cards, card_key, merchant_key), merchant_key, card_key
        )
    merchants = materialize(propagate(cards, card_key, merchant_key), "merchant-risk")
    cards = propagate(merchants, merchant_key, card_key)
    return cards.select(
        lit("card").alias("node_type"),
        col(card_key).cast("string").alias("node"),
        "risk",
    ).union(merchants.select(lit("merchant"), merchant_key, "next_risk"))
