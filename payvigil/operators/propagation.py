"""Risk that spreads between users and the merchants they pay.

A user's ``network_risk`` is half their own fraud rate and half the mean risk of the merchants
behind their payments. A merchant's risk is in turn the mean network risk behind its payments. The
equations are solved by iteration, carrying only the merchants' risks from step to step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, monotonically_increasing_id

from payvigil.functions.values import clamp, is_labelled_fraud
from payvigil.operators.joins import can_broadcast, lookup_join
from payvigil.operators.network import filter_with_user_and_merchant
from payvigil.session import cached
from payvigil.workspace import IterationState, materialize

# Going a little beyond each step speeds up the slow parts of the error more than it hurts the rest.
_OVER_RELAXATION_FACTOR = 1.15
# The error left after a step is the sum of all the changes that further steps would make. Relative
# to a risk none of them exceeds the last one, and as each halves the largest, only so many matter.
_SIGNIFICANT_ITERATIONS = 32


def propagate_risk(
    payments: DataFrame, relative_error: float = 1e-4, absolute_error: float = 1e-9
) -> DataFrame:
    """Each user's ``payment_count``, ``own_rate`` of fraud and ``network_risk``."""
    ties = _UserMerchantEdges.of(payments)
    state = IterationState(payments.sparkSession)
    guess, risk = col("guess"), col("risk")
    allowed_change = (
        risk * (relative_error / _SIGNIFICANT_ITERATIONS) + absolute_error / 2
    )
    with cached(ties.rows):
        guesses = state.advance(
            ties.merchant_risks(ties.own_rates()).toDF("merchant", "guess")
        )
        while True:
            step = ties.merchant_risks(ties.user_risks(guesses, guess))
            merchants = state.advance(
                step.join(guesses.hint("shuffle_hash"), "merchant")
            )
            if merchants.where(F.abs(risk - guess) > allowed_change).isEmpty():
                return ties.user_risks(merchants, clamp(risk, 0.0, 1.0))
            better = guess + _OVER_RELAXATION_FACTOR * (risk - guess)
            guesses = merchants.select("merchant", better.alias("guess"))


@dataclass(frozen=True)
class _UserMerchantEdges:
    """The number of ``payments`` and of ``fraud`` for each user and merchant.

    Merchants are numbered once, so that no step moves their names. If they fit in a broadcast, the
    ties stay partitioned by user and are never shuffled again; no user has more ties than there
    are merchants. Otherwise both joins shuffle, in a form that splits hot keys.
    """

    rows: DataFrame
    has_few_merchants: bool

    @classmethod
    def of(cls, payments: DataFrame) -> _UserMerchantEdges:
        stored = IterationState(payments.sparkSession)
        named = stored.advance(
            filter_with_user_and_merchant(payments)
            .groupBy("user_id", col("merchant").alias("name"))
            .agg(
                count("*").alias("payments"),
                count_if(is_labelled_fraud()).alias("fraud"),
            )
        )
        names = named.select("name").distinct()
        numbers = materialize(
            names.withColumn("merchant", monotonically_increasing_id())
        )
        rows = stored.advance(
            lookup_join(named, numbers.hint("merge"), ["name"]).drop("name")
        )
        if can_broadcast(numbers.select("merchant")):
            return cls(rows.repartition("user_id"), has_few_merchants=True)
        return cls(rows, has_few_merchants=False)

    def own_rates(self) -> DataFrame:
        return self.rows.groupBy("user_id").agg(_own_rate().alias("network_risk"))

    def user_risks(self, merchants: DataFrame, risk: Column) -> DataFrame:
        merchants = merchants.hint("broadcast" if self.has_few_merchants else "merge")
        paired = lookup_join(self.rows, merchants, ["merchant"])
        return paired.groupBy("user_id").agg(
            F.sum("payments").alias("payment_count"),
            _own_rate().alias("own_rate"),
            ((_own_rate() + _payment_weighted_mean(risk)) / 2).alias("network_risk"),
        )

    def merchant_risks(self, users: DataFrame) -> DataFrame:
        if self.has_few_merchants:
            paired = self.rows.join(users.hint("shuffle_hash"), "user_id")
        else:
            paired = lookup_join(self.rows, users.hint("merge"), ["user_id"])
        risk = _payment_weighted_mean(col("network_risk"))
        return paired.groupBy("merchant").agg(risk.alias("risk"))


def _own_rate() -> Column:
    return F.sum("fraud") / F.sum("payments")


def _payment_weighted_mean(value: Column) -> Column:
    return F.sum(value * col("payments")) / F.sum("payments")
