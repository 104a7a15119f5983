"""Payment-risk monitoring on Apache Spark, for batch and streaming workloads."""

from payvigil.settings import RiskRules, Windowing

__all__ = ["RiskRules", "Windowing"]
