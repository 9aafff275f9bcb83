"""Per-account sales reporting and analytics on Apache Spark."""

from salesfolio.sources.warehouse import Warehouse

__all__ = ["Warehouse"]
