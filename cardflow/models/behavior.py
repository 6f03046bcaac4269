"""Unsupervised anomaly detection for card behavior."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count_if,
    explode,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    log2,
    lower,
    map_from_arrays,
    max_by,
    percentile,
    stddev_pop,
    struct,
    trim,
    unix_date,
)

from cardflow.functions.places import or_unknown, region, extract_region
from cardflow.functions.predicates import has
from cardflow.functions.times import truncate_to_day
from cardflow.operators.authorization import with_home_zip
from cardflow.operators.keyed import lookup_join
from cardflow.sources.scratch import materialize

# Weight of the peer-group prior, expressed as a number of the card's own rows.
_PEER_WEIGHT = 5
# Standard deviation floor, so tiny differences among near-identical cards don't inflate z-scores.
_MIN_SPREAD = 0.05


def get_recent_window_start(transactions: DataFrame, days: int = 14) -> date | None:
    """Return the start date of the last `days` days of data, ignoring rare far-future timestamps."""
    latest = transactions.agg(
        percentile(unix_date(truncate_to_day("timestamp")), 0.999)
    ).first()[0]
    return (
        None if latest is None else date(1970, 1, 1) + timedelta(int(latest) - days + 1)
    )


def score_unusual_behavior(
    transactions: DataFrame, cards: DataFrame, customers: DataFrame, since: date | None
) -> DataFrame:
    """Score how far each card's activity from `since` on deviates from its expected behavior.

    Four aspects are compared: time of day, region, merchant and amount bucket. For each, the
    Kullback-Leibler divergence of the recent distribution is computed against the card's own
    history and that of its peers (cards of the same type and home region). Small samples always
    look unusual, so each divergence is converted to a z-score among similarly active cards and
    shrunk toward zero when it is based on few rows.

    Returns:
        One row per recently used card: its `recent_rows` and `past_rows`; `own_shift` and
        `peer_shift`, the mean z-scores across aspects; `score`, the mean of all z-scores with
        negatives clipped to 0, so 0 for a card with no anomalous aspect; and `main_aspect`.
    """
    divergences = materialize(
        _compute_divergences(
            _count_activity_by_aspect(transactions, cards, customers, since)
        ),
        "shifts",
    )
    group_keys = ["aspect", "activity"]
    group_stats = divergences.groupBy(*group_keys).agg(
        *(avg(name).alias(f"{name}_mean") for name in ("own", "peer")),
        *(stddev_pop(name).alias(f"{name}_spread") for name in ("own", "peer")),
    )

    def weighted_z_score(name: str) -> Column:
        stddev = greatest(f"{name}_spread", lit(_MIN_SPREAD))
        credibility = col("recent_rows") / (col("recent_rows") + _PEER_WEIGHT)
        return credibility * (col(name) - col(f"{name}_mean")) / stddev

    own_z = weighted_z_score("own")
    peer_z = weighted_z_score("peer")
    aspect_score = (greatest(own_z, lit(0)) + greatest(peer_z, lit(0))) / 2
    return (
        lookup_join(divergences, group_stats, group_keys)
        .groupBy("card_id")
        .agg(
            F.max("recent_rows").alias("recent_rows"),
            F.max("past_rows").alias("past_rows"),
            avg(own_z).alias("own_shift"),
            avg(peer_z).alias("peer_shift"),
            avg(aspect_score).alias("score"),
            max_by("aspect", struct(own_z + peer_z, "aspect")).alias("main_aspect"),
        )
    )


def _count_activity_by_aspect(
    transactions: DataFrame, cards: DataFrame, customers: DataFrame, since: date | None
) -> DataFrame:
    """Count each card's `recent` and `past` rows per `aspect` and `value`."""
    aspects = {
        "time": floor(hour("timestamp") / 6),
        "place": extract_region("location"),
        "merchant": lower(trim("merchant_name")),
        "amount": floor(log(3.0, F.abs("amount") + 1)),
    }
    aspect_map = map_from_arrays(
        lit(list(aspects)), array(*map(or_unknown, aspects.values()))
    )
    is_recent = truncate_to_day("timestamp") >= since
    counts = (
        transactions.where(has("card_id", "timestamp"))
        .select("card_id", "timestamp", explode(aspect_map).alias("aspect", "value"))
        .groupBy("card_id", "aspect", "value")
        .agg(count_if(is_recent).alias("recent"), count_if(~is_recent).alias("past"))
    )
    peer_key = concat_ws(
        "/", or_unknown(col("card_type_id")), or_unknown(region("customer_zip"))
    )
    peer_groups = with_home_zip(cards, customers).select(
        "card_id", peer_key.alias("peers")
    )
    activity_counts = lookup_join(counts, peer_groups, "card_id").fillna(
        {"peers": "unknown cards"}
    )
    return materialize(activity_counts, "mixes")


def _compute_divergences(counts: DataFrame) -> DataFrame:
    """Compute recent activity's KL divergence from `own` and `peer` history per card and aspect."""
    card_keys = ["card_id", "aspect"]
    value_keys = ["peers", "aspect", "value"]
    peer_keys = ["peers", "aspect"]
    card_totals = counts.groupBy(*card_keys).agg(
        F.sum("recent").alias("recent_rows"), F.sum("past").alias("past_rows")
    )
    rows = lookup_join(counts.where(col("recent") > 0), card_totals, card_keys)
    rows = lookup_join(
        rows,
        counts.groupBy(*value_keys).agg(F.sum("past").alias("peer_past")),
        value_keys,
    )
    rows = lookup_join(
        rows,
        counts.groupBy(*peer_keys).agg(F.sum("past").alias("peer_rows")),
        peer_keys,
    )

    recent_prob = col("recent") / col("recent_rows")
    peer_prob = (col("peer_past") + 0.5) / (col("peer_rows") + 1)
    own_prob = (col("past") + _PEER_WEIGHT * peer_prob) / (
        col("past_rows") + _PEER_WEIGHT
    )
    return (
        rows.groupBy(*card_keys, "recent_rows", "past_rows")
        .agg(
            F.sum(recent_prob * log(recent_prob / own_prob)).alias("own"),
            F.sum(recent_prob * log(recent_prob / peer_prob)).alias("peer"),
        )
        .withColumn("activity", least(floor(log2("recent_rows")), lit(4)))
    )
