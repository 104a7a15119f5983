"""Model features that compare each payment with the user's baseline behaviour."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    isnull,
    lit,
    ln,
    rint,
    try_divide,
)

from payvigil.functions.values import clamp
from payvigil.operators.activity import aggregate_activity_windows, with_window_start
from payvigil.operators.behaviour import compute_user_modes, with_behaviour_profiles
from payvigil.operators.joins import salted_lookup_join
from payvigil.schemas import WINDOW_KEY
from payvigil.workspace import materialize


@dataclass(frozen=True)
class _BinningSpec:
    """A feature's bin width (``step``) and the ``knots`` of its piecewise-linear encoding."""

    step: float
    knots: tuple[float, ...]

    def level(self, value: Column) -> Column:
        return clamp(rint(value / self.step) * self.step, self.knots[0], self.knots[-1])


_BINNING_SPECS = {
    "log_ratio": _BinningSpec(0.25, (-4, -2, -1, 0.5, 1, 1.5, 3, 5)),
    "log_amount": _BinningSpec(0.5, (0, 1.5, 3, 5, 6.5)),
    "pace": _BinningSpec(0.5, (1.5, 3, 5, 8)),
}
_FLAG_COLUMNS = ["is_away", "is_other_device", "is_refund", "is_stranger"]

# These features have fewer than 120,000 distinct combinations, regardless of payment volume.
FEATURE_COLUMNS = [*_BINNING_SPECS, *_FLAG_COLUMNS]


def build_user_features(payments: DataFrame) -> DataFrame:
    """Compute each user's most frequent country and device, ``typical_amount`` and ``usual_pace``.

    ``usual_pace`` is the mean payment count per active minute. ``typical_amount`` is the
    geometric mean of the positive amounts, which is robust to outliers and needs no sort.
    """
    log_aggs = [
        F.sum(ln("amount")).alias("log_sum"),
        count(ln("amount")).alias("log_count"),
    ]
    spending_stats = (
        aggregate_activity_windows(payments, extra=log_aggs)
        .groupBy("user_id")
        .agg(
            exp(try_divide(F.sum("log_sum"), F.sum("log_count"))).alias(
                "typical_amount"
            ),
            avg("tx_count").alias("usual_pace"),
        )
    )
    return compute_user_modes(payments).join(spending_stats, "user_id")


def log_amount_ratio() -> Column:
    """Return ``ln(amount / typical_amount)``, or 0 unless both are positive.

    The result is rounded so that floating-point summation order cannot push it across a bin edge.
    """
    log_ratio = coalesce(ln("amount") - ln("typical_amount"), lit(0.0))
    return rint(log_ratio * 1e4) / 1e4


def velocity_ratio() -> Column:
    """Divide the minute's payment count by ``usual_pace``, which defaults to 1 for unseen users."""
    return col("tx_count") / coalesce("usual_pace", lit(1.0))


def with_features(
    payments: DataFrame, user_features: DataFrame, sees_minute: bool = False
) -> DataFrame:
    """Add the non-null ``FEATURE_COLUMNS`` to valid payments.

    With ``sees_minute``, ``pace`` includes the user's other payments in the same minute. Otherwise
    it is constant, and the features depend only on the payment itself and ``user_features``.
    """
    velocity = lit(1.0)
    if sees_minute:
        payments = _with_minute_count(payments)
        velocity = velocity_ratio()
    raw_features = {
        "log_ratio": log_amount_ratio(),
        "log_amount": ln("amount"),
        "pace": velocity,
    }
    return with_behaviour_profiles(payments, user_features).withColumns(
        {
            **{
                name: spec.level(raw_features[name])
                for name, spec in _BINNING_SPECS.items()
            },
            "is_refund": col("amount") <= 0,
            "is_stranger": isnull("usual_pace"),
        }
    )


def _with_minute_count(payments: DataFrame) -> DataFrame:
    # Most payments are the only one in their window, so join only the multi-payment windows.
    window_counts = (
        aggregate_activity_windows(payments)
        .where(col("tx_count") > 1)
        .select(*WINDOW_KEY, "tx_count")
    )
    joined_df = salted_lookup_join(
        with_window_start(payments), materialize(window_counts), WINDOW_KEY, "tx_count"
    )
    return joined_df.fillna(1, ["tx_count"])


def feature_expressions() -> dict[str, str]:
    """Return named SQL expressions for the model inputs in [0, 1]: flags and ramps between knots."""
    features = {name: f"double({name})" for name in _FLAG_COLUMNS}
    features["is_away_on_other_device"] = "double(is_away AND is_other_device)"
    for name, spec in _BINNING_SPECS.items():
        for low, high in pairwise(spec.knots):
            ramp = f"least(greatest(({name} - {low}) / {high - low}, 0), 1)"
            features[f"{name}_{low}_to_{high}"] = ramp
            if name == "log_amount":
                # Unseen users have no baseline, so the model relies more on the absolute amount.
                features[f"stranger_{name}_{low}_to_{high}"] = (
                    f"double(is_stranger) * {ramp}"
                )
    return features
