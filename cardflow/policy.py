"""The issuer's credit policy: the thresholds used by authorization and settlement."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class UtilizationBand:
    """Score and limit adjustments for credit utilization of at most `up_to_pct` percent.

    The last band has no upper bound. A band without a `limit_factor` leaves limits unchanged.
    """

    up_to_pct: int | None
    score_change: int
    limit_factor: Decimal | None = None


@dataclass(frozen=True)
class Policy:
    """Thresholds for the authorization rules and the post-settlement credit review.

    Attributes:
        credit_types: Transaction types that may have a negative amount.
        large_amount_pct: Amounts of at least this percentage of the credit limit are declined.
        usage_bands: Score changes and limit reductions, in ascending order of utilization.
        limit_digits: Decimal place that a reduced limit is rounded to; -2 means hundreds.
    """

    credit_types: tuple[str, ...] = ("refund", "cancellation")
    large_amount_pct: int = 50
    usage_bands: tuple[UtilizationBand, ...] = (
        UtilizationBand(10, +15),
        UtilizationBand(20, +10),
        UtilizationBand(30, +5),
        UtilizationBand(50, -5, Decimal("0.95")),
        UtilizationBand(70, -15, Decimal("0.90")),
        UtilizationBand(None, -25, Decimal("0.85")),
    )
    limit_digits: int = -2

    def __post_init__(self) -> None:
        *bounds, last_bound = (band.up_to_pct for band in self.usage_bands)
        if (
            last_bound is not None
            or not bounds
            or None in bounds
            or bounds != sorted(set(bounds))
        ):
            raise ValueError(
                "usage bands need rising edges and one open-ended band at the end"
            )
        if len({band.score_change for band in self.usage_bands}) < len(
            self.usage_bands
        ):
            raise ValueError("each usage band needs a score change of its own")

    @property
    def high_usage_pct(self) -> int:
        """The utilization percentage above which a customer falls into the highest band."""
        return self.usage_bands[-2].up_to_pct


DEFAULT_POLICY = Policy()
