"""Convergence check: iterative fits must reach their tolerance before the iteration limit."""

from __future__ import annotations

SAFETY_ITERATIONS = 2_000


def require_convergence(iterations: int, model_name: str) -> None:
    """Raise ``RuntimeError`` if the fit reached the iteration limit."""
    if iterations >= SAFETY_ITERATIONS:
        raise RuntimeError(
            f"the {model_name} did not converge in {SAFETY_ITERATIONS} iterations"
        )
