"""Tests for connected components, compromised merchants and risk propagation.

Results are checked against exact solutions on small graphs.
"""

from __future__ import annotations

from itertools import pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest

from payvigil.operators.components import connected_components
from payvigil.operators.network import find_compromised_merchants
from payvigil.operators.propagation import propagate_risk
from payvigil.session import conf_set
from payvigil.workspace import IterationState
from tests.builders import NO_BROADCAST_CONF, payment, payments, table, values


def test_connected_components_handles_long_chain_hub_and_duplicate_edges(spark):
    chain = Random(1).sample(range(200), 200)
    hub_edges = [(2_000, spoke) for spoke in range(1_000, 1_300)]
    corner_cases = [(-5, 2**63 - 1), (2**63 - 1, -5), (-5, 2**63 - 1), (9_000, 9_000)]
    edges_df = table(
        spark, "a bigint, b bigint", [*pairwise(chain), *hub_edges, *corner_cases]
    )
    components = [range(200), [*range(1_000, 1_300), 2_000], [-5, 2**63 - 1]]
    expected_rows = sorted(
        (node, min(component)) for component in components for node in component
    )
    assert values(connected_components(edges_df), "node", "component") == expected_rows


def test_compromised_merchants_are_identified_from_pre_fraud_payments(spark):
    rows = [
        payment(user, 0, merchant="leaky" if user < 4 else "sound")
        for user in range(20)
    ]
    for victim in range(4):
        rows.append(payment(victim, 10, merchant="abused", is_fraud_simulated=True))
        rows.append(payment(victim, 20, merchant="sound"))
    actual = values(
        find_compromised_merchants(payments(spark, rows)),
        "merchant",
        "customers",
        "victims",
        "z_score",
    )
    assert actual == [
        ("leaky", 4, 4, pytest.approx(4)),
        ("sound", 16, 0, pytest.approx(-2)),
    ]


def solve_reference_risks(edges):
    """Solve the risk propagation equations as a dense linear system over users."""
    pdf = pd.DataFrame(edges, columns=["user", "merchant", "fraud"])
    weights = pd.crosstab(pdf.user, pdf.merchant).to_numpy(float)
    fraud_rate = pdf.fraud.eq(True).groupby(pdf.user).mean()
    transition = (weights / weights.sum(axis=1, keepdims=True)) @ (
        weights / weights.sum(axis=0)
    ).T
    risks = np.linalg.solve(np.eye(len(fraud_rate)) - transition / 2, fraud_rate / 2)
    return dict(zip(fraud_rate.index, risks, strict=True))


@pytest.mark.parametrize("conf", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"])
def test_propagated_risk_matches_exact_solution(spark, conf):
    rng = Random(2)
    random_edges = [
        (rng.choice([0, rng.randrange(30)]), f"m{rng.randrange(9)}", rng.random() < 0.1)
        for _ in range(300)
    ]
    # Risk decays along a chain, so its far end tests the relative error of tiny values.
    chain_edges = [
        (100 + n, f"link{n + step}", n == 0) for n in range(9) for step in (0, 1)
    ]
    edges = [*random_edges, *chain_edges, (200, "honest", None), (201, "crooked", True)]
    invalid = [(None, "m1", True), (5, "", True), (300, None, True)]
    rows = [
        payment(u, 0, None, merchant=m, is_fraud_simulated=f)
        for u, m, f in edges + invalid
    ]
    with conf_set(spark, conf):
        risks = dict(
            values(propagate_risk(payments(spark, rows)), "user_id", "network_risk")
        )
    assert risks == pytest.approx(solve_reference_risks(edges), rel=1e-4, abs=1e-9)


def test_propagation_broadcasts_once_per_iteration_with_integer_keys(
    spark, monkeypatch, capsys
):
    iterations = []
    original_advance = IterationState.advance

    def spy_advance(state, df):
        if "risk" in df.columns:
            df.explain()
            iterations.append((capsys.readouterr().out, dict(df.dtypes)["merchant"]))
        return original_advance(state, df)

    monkeypatch.setattr(IterationState, "advance", spy_advance)
    edges = [(1, "shop", True), (2, "shop", False), (2, "kiosk", False)]
    rows = [payment(u, 0, merchant=m, is_fraud_simulated=f) for u, m, f in edges]
    risks = dict(
        values(propagate_risk(payments(spark, rows)), "user_id", "network_risk")
    )
    assert risks == pytest.approx(solve_reference_risks(edges), rel=1e-4, abs=1e-9)
    assert {(plan.count("BroadcastExchange"), dtype) for plan, dtype in iterations} == {
        (1, "bigint")
    }
