"""Approximate aggregations using sketches whose size is independent of the row count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    date_add,
    desc_nulls_first,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
)

from cardflow.functions.predicates import has, has_merchant, is_paid_purchase
from cardflow.functions.text_forms import empty_as_null
from cardflow.functions.times import truncate_to_day
from cardflow.operators.keyed import lookup_join
from cardflow.schemas import MONEY

# A HyperLogLog sketch of 2**14 registers has a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Doubles preserve cent precision for amounts below this value.
_MAX_EXACT_DOUBLE_AMOUNT = 10**13


def estimate_cards_per_merchant(transactions: DataFrame) -> DataFrame:
    """Return each merchant's exact row count and approximate distinct card count."""
    approx_cards = hll_sketch_estimate(hll_sketch_agg("card_id", _SKETCH_BITS))
    return (
        transactions.where(has("card_id") & has_merchant())
        .groupBy("merchant_name")
        .agg(count("*").alias("row_count"), approx_cards.alias("approx_cards"))
    )


def estimate_amount_quantiles(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of purchase amounts per card type.

    Each quantile is an observed amount. The sketch uses doubles, so amounts too large to retain
    cent precision are also counted per distinct value and selected by exact rank.
    """
    type_lookup = cards.where(has("card_type_id")).select("card_id", "card_type_id")
    amount = col("amount")
    large_amount = col("huge")
    group_size = col("rows")
    # The group with a null `huge` contains all purchases for the card type.
    group_keys = array_distinct(
        array(lit(None), when(amount >= _MAX_EXACT_DOUBLE_AMOUNT, amount))
    )
    quantiles = percentile_approx(
        amount.cast("double"), [*_QUANTILES.values()], _QUANTILE_ACCURACY
    )
    desc_window = Window.partitionBy("card_type_id").orderBy(desc_nulls_first("huge"))
    row_count = first(group_size).over(desc_window)
    cumulative_count = (
        row_count + group_size - F.sum(when(has("huge"), group_size)).over(desc_window)
    )

    def select_quantile(index: int, probability: float) -> Column:
        estimate = F.max(when(large_amount.isNull(), col("quantiles")[index]))
        exact_value = F.min(when(col("reached") >= probability, large_amount))
        return when(
            estimate < _MAX_EXACT_DOUBLE_AMOUNT, estimate.try_cast(MONEY)
        ).otherwise(exact_value)

    return (
        lookup_join(
            transactions.where(is_paid_purchase()), type_lookup, "card_id", "inner"
        )
        .withColumn("huge", explode(group_keys))
        .groupBy("card_type_id", "huge")
        .agg(count("*").alias("rows"), quantiles.alias("quantiles"))
        .withColumn("reached", cumulative_count / row_count)
        .groupBy("card_type_id")
        .agg(
            F.max(group_size).alias("row_count"),
            *(
                select_quantile(i, _QUANTILES[name]).alias(name)
                for i, name in enumerate(_QUANTILES)
            ),
        )
    )


def find_heavy_hitters(transactions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the cards and merchants that account for at least `min_share` of all rows.

    The first pass uses a fixed number of counters to find at most 2 / `min_share` candidates of
    each kind, with no false negatives. The second pass counts only those candidates. In both
    passes, the shuffle size is independent of the number of cards.
    """
    items = transactions.select(
        col("card_id").cast("string").alias("card"),
        empty_as_null(col("merchant_name")).alias("merchant"),
    )
    item_columns = items.columns
    candidates = (
        items.freqItems(item_columns, min_share / 2)
        .toDF(*item_columns)
        .unpivot([], item_columns, "kind", "items")
        .select("kind", explode("items").alias("item"), lit(True).alias("is_candidate"))
    )
    # Non-candidates are grouped under a null `item` so that they still count toward the total.
    total_rows = F.sum("approx_rows").over(Window.partitionBy("kind"))
    return (
        items.unpivot([], item_columns, "kind", "item")
        .where(has("item"))
        .join(broadcast(candidates), ["kind", "item"], "left")
        .groupBy("kind", when(col("is_candidate"), col("item")).alias("item"))
        .agg(count("*").alias("approx_rows"))
        .withColumn("share", col("approx_rows") / total_rows)
        .where(has("item") & (col("share") >= min_share))
        .drop("share")
    )


def estimate_active_cards(
    transactions: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct cards over trailing windows of `window_days` days, for each active day.

    The input is scanned once to build one sketch per day. Longer windows union those sketches.
    """
    daily_sketches = (
        transactions.where(has("card_id", "timestamp"))
        .groupBy(truncate_to_day("timestamp").alias("active_on"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("card_id", _SKETCH_BITS).alias("cards"),
        )
    )
    age = col("age")

    def estimate_for_window(days: int) -> Column:
        merged_sketch = hll_union_agg(when(age < days, col("cards")))
        return hll_sketch_estimate(merged_sketch).alias(f"cards_{days}d")

    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .withColumn("day", date_add("active_on", age))
        # Repartition first: a partial union with no input sketches would have a different precision.
        .repartition("day")
        .groupBy("day")
        .agg(
            F.max(when(age == 0, col("rows"))).alias("row_count"),
            *map(estimate_for_window, window_days),
        )
        .where(has("row_count"))
    )
