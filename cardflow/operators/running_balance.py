"""Per-card running balances, subject to a credit limit.

A cumulative sum can't express this. An amount that would exceed the limit is skipped, so each row
depends on all earlier ones: with limit 1000 and balance 400, the amounts 400, 300 and 200 are
accepted, declined and accepted. Spark shuffles and sorts the rows, and a small Arrow UDF iterates
over four integer columns, with money in cents, while the other columns stay in the JVM.

The slices of a hot card are also processed in parallel, once their opening balances are known:

1. Each slice is sorted and packed into a single row containing only its amounts and limits.
2. One task propagates the balance through a "stretch": a chunk of consecutive packed slices of
   about `spark.cardflow.stretchRows` rows. A card with a single stretch needs no further work.
3. Later stretches run speculatively in parallel, from an estimated opening balance. Each slice
   reports its tolerance: how far its opening balance can shift before any decision changes. A
   validation pass confirms the stretches within tolerance, and the rest are recomputed from a
   better estimate.

Far below the limit, a stretch has a wide tolerance. At the limit, with typical amounts, the balance
becomes independent of the opening balance within a few hundred thousand rows. A few iterations
therefore usually confirm all stretches. Each iteration confirms at least one more, and unconfirmed
results are never used.

Functions that run on executors are nested so that Spark serializes them by value, which means
executors don't need this package installed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    floor,
    lit,
)

from cardflow.functions.money import from_cents, to_cents
from cardflow.operators.timelines import SLICE_COLUMN, SlicedWindow
from cardflow.sources.scratch import materialize, materialize_with_metrics

STRETCH_ROWS_SETTING = "spark.cardflow.stretchRows"
DEFAULT_STRETCH_ROWS = 5_000_000

# Sentinel in cents, larger than any possible difference between two balances.
_UNBOUNDED = 2**62
_SLICE_SUMMARY_COLUMNS = [
    "opening",
    "offered",
    "taken",
    "refusals",
    "may_rise",
    "may_fall",
]


def with_balance_before(
    rows: DataFrame,
    window: SlicedWindow,
    *,
    opening: Column,
    amount: Column,
    limit: Column,
    scenario: Sequence[str] = (),
) -> DataFrame:
    """Add `balance_before`: the opening balance plus all earlier amounts accepted under the limit.

    Args:
        rows: Rows already assigned to slices by `window`.
        window: Defines the partition keys and sort order.
        opening: The balance before the first row. Must be non-null and constant per key.
        amount: The amount to add if the limit allows. Must be non-null.
        limit: The limit in effect for the row. Must be non-null.
        scenario: Low-cardinality columns whose values each get separate running balances.
    """
    partition_by = [*window.unit, *scenario]
    cents_columns = {
        "_opening": to_cents(opening),
        "_amount": to_cents(amount),
        "_limit": to_cents(limit),
    }
    rows = rows.withColumns(cents_columns)
    if window.has_busy_keys:
        hot_key_rows = rows.where(col(SLICE_COLUMN) > 0).select(
            *partition_by, *window.order, *cents_columns
        )
        # Safe to broadcast: one row per slice and scenario, and `window` bounds the slice count.
        opening_balances = _resolve_slice_opening_balances(
            hot_key_rows, window, scenario
        ).select(*partition_by, "opening")
        rows = rows.join(broadcast(opening_balances), partition_by, "left")
        rows = rows.withColumn("_opening", coalesce("opening", "_opening")).drop(
            "opening"
        )
    balances_df = _compute_running_balance(rows, partition_by, window.order)
    balance = from_cents(col("_before"))
    return balances_df.withColumn("balance_before", balance).drop(
        *cents_columns, "_before", SLICE_COLUMN
    )


def _compute_running_balance(
    rows: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `_before`, the running balance, which resets to `_opening` in each window partition."""

    @arrow_udf("long")
    def compute_balances(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        balance = 0
        for batch in batches:
            columns = (column.to_numpy().tolist() for column in batch)
            balances = []
            for row_number, opening, amount, limit in zip(*columns):
                if row_number == 1:
                    balance = opening
                balances.append(balance)
                if balance + amount <= limit:
                    balance += amount
            yield pa.array(balances, pa.int64())

    # The window guarantees that each window partition reaches the UDF complete and in order.
    # Marking the UDF nondeterministic stops the optimizer from pushing later filters below it.
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    balance_before = compute_balances.asNondeterministic()(
        "_position", "_opening", "_amount", "_limit"
    )
    return (
        rows.withColumn("_position", row_number)
        .withColumn("_before", balance_before)
        .drop("_position")
    )


def _resolve_slice_opening_balances(
    hot_key_rows: DataFrame, window: SlicedWindow, scenario: Sequence[str]
) -> DataFrame:
    """Compute each slice's exact `opening`, using the card's opening balance as first estimate."""
    account = [*window.keys, *scenario]
    stretch_rows = hot_key_rows.sparkSession.conf.get(
        STRETCH_ROWS_SETTING, str(DEFAULT_STRETCH_ROWS)
    )
    slices_per_stretch = max(1, int(stretch_rows) // window.slice_rows)
    packed_slices = _collect_slice_steps(
        hot_key_rows, [*account, SLICE_COLUMN], window.order
    )
    packed_slices = packed_slices.withColumn(
        "stretch", floor((col(SLICE_COLUMN) - 1) / slices_per_stretch)
    )
    stretch_keys = [*account, "stretch"]
    if window.most_slices <= slices_per_stretch:
        return _propagate_opening_balances(packed_slices, stretch_keys)

    packed_slices = materialize(packed_slices, "packed-slices")
    reports = _propagate_opening_balances(packed_slices, stretch_keys)
    while True:
        reports, metrics = materialize_with_metrics(
            _confirm(reports, account), "slice-reports", doubtful=count_if("doubtful")
        )
        if not metrics["doubtful"]:
            return reports
        estimates = broadcast(
            reports.where("doubtful").select(*account, SLICE_COLUMN, "opening")
        )
        recomputed = _propagate_opening_balances(
            packed_slices.drop("opening").join(estimates, [*account, SLICE_COLUMN]),
            stretch_keys,
        )
        reports = (
            reports.where(~col("doubtful")).drop("doubtful").unionByName(recomputed)
        )


def _collect_slice_steps(
    hot_key_rows: DataFrame, slice_keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return one row per slice, with its ordered nonzero amounts and their limits in `steps`."""

    def pack_slice(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "ascending") for name in order_by])
        steps = np.array([rows["_amount"].to_numpy(), rows["_limit"].to_numpy()])
        first_row = (
            rows.slice(0, 1)
            .select([*slice_keys, "_opening"])
            .rename_columns([*slice_keys, "opening"])
        )
        return first_row.append_column(
            "steps", pa.array([steps[:, steps[0] != 0].tobytes()])
        )

    schema = (
        hot_key_rows.select(*slice_keys, "_opening", lit(b""))
        .toDF(*slice_keys, "opening", "steps")
        .schema
    )
    return hot_key_rows.groupBy(*slice_keys).applyInArrow(pack_slice, schema)


def _propagate_opening_balances(
    packed_slices: DataFrame, stretch_keys: Sequence[str]
) -> DataFrame:
    """Propagate each stretch's first `opening` through its slices and summarize each slice."""

    def summarize_slice(opening: int, steps: bytes) -> tuple[int, ...]:
        amounts, limits = np.frombuffer(steps, np.int64).reshape(2, -1)
        balance, headroom_values = opening, []
        for amount, max_balance in zip(amounts.tolist(), (limits - amounts).tolist()):
            headroom_values.append(max_balance - balance)
            if balance <= max_balance:
                balance += amount
        headroom = np.array(headroom_values, np.int64)
        max_increase = headroom[headroom >= 0].min(initial=_UNBOUNDED)
        max_decrease = (-1 - headroom[headroom < 0]).min(initial=_UNBOUNDED)
        return (
            opening,
            amounts.sum(),
            balance - opening,
            (headroom < 0).sum(),
            max_increase,
            max_decrease,
        )

    def propagate_balance(slices: pd.DataFrame) -> pd.DataFrame:
        slices = slices.sort_values(SLICE_COLUMN, ignore_index=True)
        balance, reports = int(slices["opening"][0]), []
        for steps in slices["steps"]:
            reports.append(
                dict(zip(_SLICE_SUMMARY_COLUMNS, summarize_slice(balance, steps)))
            )
            balance += reports[-1]["taken"]
        return slices[[*stretch_keys, SLICE_COLUMN]].join(pd.DataFrame(reports))

    schema = packed_slices.select(
        *stretch_keys,
        SLICE_COLUMN,
        *(col("opening").alias(n) for n in _SLICE_SUMMARY_COLUMNS),
    ).schema
    return packed_slices.groupBy(*stretch_keys).applyInPandas(propagate_balance, schema)


def _confirm(reports: DataFrame, account: Sequence[str]) -> DataFrame:
    """Set each slice's `opening` to the prior closing balance and flag `doubtful` stretches."""

    def validate_slices(slices: pd.DataFrame) -> pd.DataFrame:
        slices = slices.sort_values(SLICE_COLUMN, ignore_index=True)
        balance = int(slices["opening"][0])
        opening_balances = []
        unconfirmed_stretches = set()
        for report in slices.itertuples():
            opening_balances.append(balance)
            if -report.may_fall <= balance - report.opening <= report.may_rise:
                balance += report.taken
                continue
            unconfirmed_stretches.add(report.stretch)
            # Out of tolerance: assume all amounts are accepted, capped at the estimated limit.
            closing_balance = report.opening + report.taken
            balance_cap = (
                closing_balance if report.refusals else max(closing_balance, balance)
            )
            balance = min(balance + report.offered, balance_cap)
        opening_delta = opening_balances - slices["opening"]
        return slices.assign(
            opening=opening_balances,
            may_rise=slices["may_rise"] - opening_delta,
            may_fall=slices["may_fall"] + opening_delta,
            doubtful=slices["stretch"].isin(unconfirmed_stretches),
        )

    schema = reports.withColumn("doubtful", lit(False)).schema
    return reports.groupBy(*account).applyInPandas(validate_slices, schema)
