"""Forecast daily purchase counts per merchant region for authorization capacity planning."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
    when,
)

from cardflow.functions.places import or_unknown, extract_region
from cardflow.functions.predicates import is_purchase
from cardflow.functions.times import truncate_to_day
from cardflow.sources.scratch import materialize

# Purchases per weekday at which a region's own weekly seasonality gets a weight of 0.5.
_CREDIBILITY_CONSTANT = 2_000


def forecast_purchases(
    transactions: DataFrame, train_start: date, train_end: date, days: int = 14
) -> DataFrame:
    """Train on `train_start` through `train_end` and forecast the next `days` days per region.

    The total is modeled as weekly seasonality times a linear trend. Each region's share of it is
    a blend of its weekday and overall shares, with more weight on the weekday share as its volume
    grows. `actual` is the observed count for the day, included for comparison only.
    """
    forecast_end = train_end + timedelta(days)
    counts = (
        transactions.where(
            is_purchase()
            & truncate_to_day("timestamp").between(train_start, forecast_end)
        )
        .withColumn("region", or_unknown(extract_region("location")))
        .groupBy("region", truncate_to_day("timestamp").alias("day"))
        .agg(count("*").alias("actual"))
    )
    # From here on there is at most one row per region and day.
    counts = materialize(counts, "daily-counts")
    is_train = col("day") <= train_end
    weekday = F.weekday("day")
    grid = (
        counts.where(is_train)
        .select("region")
        .distinct()
        .withColumn("day", explode(sequence(lit(train_start), lit(forecast_end))))
        .join(counts, ["region", "day"], "left")
        .fillna({"actual": 0})
        .withColumn("seen", when(is_train, col("actual")))
        .withColumn("day_total", F.sum("seen").over(Window.partitionBy("day")))
    )

    region_window = Window.partitionBy("region")
    weekday_window = Window.partitionBy("region", weekday)
    seasonal_df = grid.withColumn("usual_total", avg("day_total").over(weekday_window))
    level = try_divide("day_total", "usual_total")
    elapsed_days = datediff("day", lit(train_start))
    slope = regr_slope(level, elapsed_days).over(region_window)
    trend = coalesce(
        regr_intercept(level, elapsed_days).over(region_window) + slope * elapsed_days,
        lit(1),
    )

    overall_share, weekday_share = (
        try_divide(F.sum("seen").over(window), F.sum("day_total").over(window))
        for window in (region_window, weekday_window)
    )
    weekday_volume = F.sum("seen").over(region_window) / 7
    credibility = weekday_volume / (weekday_volume + _CREDIBILITY_CONSTANT)
    share = credibility * weekday_share + (1 - credibility) * overall_share
    forecast = greatest(col("usual_total") * trend * share, lit(0.0)).alias("forecast")
    return seasonal_df.select("region", "day", forecast, "actual").where(~is_train)
