"""Configuration for payment windowing and risk scoring."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql.functions import col


@dataclass(frozen=True)
class RiskRules:
    """Signal thresholds, risk level cut-offs and signal weights used for scoring.

    A value may be a column, so that one pass can score rows under different rules. With the
    default weights no score exceeds 0.712; lower ``high_risk_threshold`` to make HIGH reachable.
    """

    # Production defaults.
    velocity_threshold: int | Column = 5
    amount_threshold: float | Column = 1000.0
    deviation_threshold: float | Column = 3.0
    high_risk_threshold: float | Column = 0.8
    medium_risk_threshold: float | Column = 0.4
    velocity_weight: float | Column = 0.4
    amount_weight: float | Column = 0.4
    deviation_weight: float | Column = 0.2

    @classmethod
    def from_columns(cls) -> RiskRules:
        """Build per-row rules that read each field from the column of the same name."""
        return cls(**{field.name: col(field.name) for field in fields(cls)})

    @property
    def weights(self) -> tuple[float | Column, ...]:
        """The velocity, amount and deviation weights."""
        return self.velocity_weight, self.amount_weight, self.deviation_weight


@dataclass(frozen=True)
class Windowing:
    """Activity window duration and watermark delay.

    The watermark follows the maximum event time seen, so one payment dated next year would
    close every window until then. ``max_lead_seconds`` guards against this by rejecting messages
    whose event time is more than that many seconds ahead of their broker timestamp.
    """

    seconds: int = 60
    delay_seconds: int = 120
    max_lead_seconds: int | None = None

    def __post_init__(self) -> None:
        if self.seconds <= 0 or self.delay_seconds < 0:
            raise ValueError(
                "a window needs a positive length and a delay of at least zero"
            )


DEFAULT_RULES = RiskRules()
DEFAULT_WINDOWING = Windowing()
