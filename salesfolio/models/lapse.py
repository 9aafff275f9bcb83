"""Predict the lapse (churn) risk of active accounts."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.models.learning import fit_logistic_model
from salesfolio.operators.grouping import union_by_name, aggregate_by
from salesfolio.report.sales import get_purchase_history
from salesfolio.sources.scratch import stage
from salesfolio.sources.warehouse import Warehouse

HORIZON_DAYS = 91
ACTIVE_DAYS = 364

# Expected number of purchase days since the account's last purchase, based on its earlier purchase frequency.
_MISSED_PURCHASE_DAYS = f"days_idle * days_in_year / (least(tenure, {ACTIVE_DAYS}) - days_idle + {HORIZON_DAYS})"
_FEATURES = tuple(
    f"log1p({value})"
    for value in (
        "days_idle",
        "days_in_quarter",
        "days_in_year",
        "days_ever",
        "tenure",
        _MISSED_PURCHASE_DAYS,
    )
)


def _build_snapshots(warehouse: Warehouse, cutoffs: list[str]) -> DataFrame:
    """Build point-in-time features and the ``lapsed`` label for the accounts active at each cutoff."""
    purchase_days = (
        get_purchase_history(warehouse).select("ship_to_id", "dt").distinct()
    )
    days_by_cutoff = purchase_days.selectExpr(
        "*", f"explode(array({', '.join(cutoffs)})) AS cutoff"
    )
    accounts = aggregate_by(
        days_by_cutoff.selectExpr("*", "datediff(cutoff, dt) AS age"),
        ["cutoff", "ship_to_id"],
        days_idle="min(age) FILTER (WHERE age >= 0)",
        tenure="max(age)",
        days_in_quarter=f"count_if(age >= 0 AND age < {HORIZON_DAYS})",
        days_in_year=f"count_if(age >= 0 AND age < {ACTIVE_DAYS})",
        days_ever="count_if(age >= 0)",
        lapsed=f"count_if(-age BETWEEN 1 AND {HORIZON_DAYS}) = 0",
    )
    return accounts.filter(f"days_idle < {ACTIVE_DAYS}")


def account_lapse_risk(spark: SparkSession, source: str) -> DataFrame:
    """Score each active account's risk of making no purchase in the next 13 weeks, as of today and in a back-test.

    Each cutoff's model is trained on the snapshot from 13 weeks earlier, the latest with known outcomes at that cutoff.
    """
    warehouse = Warehouse(spark, source)
    today, backtest_cutoff, earliest_cutoff = (
        warehouse.calendar.days_ago(i * HORIZON_DAYS) for i in range(3)
    )
    snapshots = stage(
        _build_snapshots(warehouse, [today, backtest_cutoff, earliest_cutoff]),
        "snapshots",
    )

    def score_snapshot(cutoff: str, training_cutoff: str, label_expr: str) -> DataFrame:
        risk_expr = fit_logistic_model(
            snapshots.filter(f"cutoff = {training_cutoff}"), _FEATURES, "lapsed"
        )
        return snapshots.filter(f"cutoff = {cutoff}").selectExpr(
            "cutoff",
            "ship_to_id",
            "days_idle",
            f"{label_expr} AS lapsed",
            f"{risk_expr} AS risk",
        )

    return union_by_name(
        [
            score_snapshot(backtest_cutoff, earliest_cutoff, "lapsed"),
            score_snapshot(today, backtest_cutoff, "NULL"),
        ]
    )
