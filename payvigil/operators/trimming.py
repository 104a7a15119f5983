"""Spending baselines with outliers trimmed, so that past fraud cannot inflate them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    desc,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from payvigil.operators.activity import filter_valid_payments
from payvigil.operators.joins import lookup_join
from payvigil.operators.ordered import top_n_per_group
from payvigil.workspace import materialize

# Inclusive range of amounts treated as valid spending.
SMALLEST_AMOUNT = 0.01
LARGEST_AMOUNT = 1_000_000_000

_EXACT_DECIMAL_TYPE = "decimal(36, 0)"


def trim_baselines(payments: DataFrame, factor: int = 3, depth: int = 256) -> DataFrame:
    """Per user, iteratively drop amounts above ``factor`` times the mean until convergence.

    Amounts are compared exactly, as integer cents. Trimming only removes the largest amounts, so
    one pass can run any number of rounds over each user's top ``depth`` distinct amounts. Nearly
    all users converge in that pass. The rest go through another pass, which starts from their
    totals at or below the current limit.
    """
    cents = (col("amount").cast("decimal(12, 2)") * 100).cast("bigint")
    amount_counts = (
        filter_valid_payments(payments)
        .where(col("amount").between(SMALLEST_AMOUNT, LARGEST_AMOUNT))
        .groupBy("user_id", cents.alias("cents"))
        .count()
    )
    passes = [materialize(_trim_largest(amount_counts, factor, depth))]
    while not (unconverged := passes[-1].where(isnull("kept_max"))).isEmpty():
        with_limits = lookup_join(
            amount_counts, unconverged.select("user_id", "limit"), ["user_id"], "inner"
        )
        amount_counts = materialize(
            with_limits.where(col("cents") <= col("limit")).drop("limit")
        )
        passes.append(materialize(_trim_largest(amount_counts, factor, depth)))

    # Totals only decrease across passes, so the max is the untrimmed value and the min is final.
    return (
        reduce(DataFrame.unionByName, passes)
        .groupBy("user_id")
        .agg(
            F.max("initial_count").alias("payment_count"),
            (
                F.max("initial_total").cast("double") / F.max("initial_count") / 100
            ).alias("plain_mean"),
            F.min("count").alias("kept_payments"),
            (F.min("total").cast("double") / F.min("count") / 100).alias(
                "trimmed_mean"
            ),
            (F.max("kept_max") / 100).alias("kept_max"),
            F.sum("cuts").cast("int").alias("rounds"),
        )
    )


def _trim_largest(amount_counts: DataFrame, factor: int, depth: int) -> DataFrame:
    """Trim each user's top amounts in descending order. ``kept_max`` is null if all are dropped.

    An amount above the current ``limit`` is dropped in the current round. Otherwise the limit is
    recomputed from the remaining amounts: one above it starts a new round, and any other is kept.
    """
    subtotal = col("cents").cast("decimal(12, 0)") * col("count")
    totals = amount_counts.groupBy("user_id").agg(
        F.sum("count").alias("initial_count"),
        F.sum(subtotal).cast(_EXACT_DECIMAL_TYPE).alias("initial_total"),
    )
    top_amounts = (
        top_n_per_group(
            amount_counts, depth, keys=["user_id"], order=[desc("cents")], rank="place"
        )
        .groupBy("user_id")
        .agg(
            sort_array(collect_list(struct("cents", "count")), asc=False).alias(
                "largest"
            )
        )
    )

    def build_state(
        count: Column, total: Column, limit: Column, rounds: Column
    ) -> Column:
        return struct(
            count.alias("count"),
            total.cast(_EXACT_DECIMAL_TYPE).alias("total"),
            limit.cast("bigint").alias("limit"),
            rounds.alias("cuts"),
            lit(None).cast("bigint").alias("kept_max"),
        )

    def update_state(acc: Column, amount: Column) -> Column:
        count = acc["count"] - amount["count"]
        total = acc["total"] - amount["cents"].cast("decimal(12, 0)") * amount["count"]
        next_limit = call_function("div", acc["total"] * factor, acc["count"])
        return (
            when(acc["kept_max"].isNotNull(), acc)
            .when(
                amount["cents"] > acc["limit"],
                build_state(count, total, acc["limit"], acc["cuts"]),
            )
            .when(
                amount["cents"] > next_limit,
                build_state(count, total, next_limit, acc["cuts"] + 1),
            )
            .otherwise(acc.withField("kept_max", amount["cents"]))
        )

    initial_state = build_state(
        col("initial_count"), col("initial_total"), lit(None), lit(0)
    )
    return (
        totals.join(top_amounts, "user_id")
        .withColumn("end", aggregate("largest", initial_state, update_state))
        .select(*totals.columns, "end.*")
    )
