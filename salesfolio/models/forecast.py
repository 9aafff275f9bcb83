"""Forecast each account's spend in the current fiscal month."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.amounts import exact_sum
from salesfolio.functions.text import is_one_of, literal
from salesfolio.models.learning import fit_ridge_blend
from salesfolio.operators.grouping import union_by_name, aggregate_by
from salesfolio.report.sales import get_purchase_history
from salesfolio.sources.scratch import frees_intermediates, stage
from salesfolio.sources.warehouse import Warehouse

# Each estimate extrapolates the account's average daily spend over one of these lookback windows.
LOOKBACK_MONTHS = (1, 3, 6, 12)
_ESTIMATE_COLUMNS = tuple(f"from_last_{months}" for months in LOOKBACK_MONTHS)


def _training_months(target_month: int, first_sales_month: int) -> list[int]:
    """Return the same season a year earlier to capture seasonality, or the latest months if history is too short."""
    end_month = (
        target_month - 11 if target_month - 13 > first_sales_month else target_month - 1
    )
    return [
        month
        for month in (end_month - 2, end_month - 1, end_month)
        if month > first_sales_month
    ]


def _build_examples(
    monthly_sales: DataFrame, target_months: list[int], month_lengths: list[int]
) -> DataFrame:
    """Compute lookback estimates and actual spend for each target month and each account with earlier purchases."""
    month_lengths_expr = f"array({', '.join(map(str, month_lengths))})"
    sales_by_target = monthly_sales.selectExpr(
        "*",
        f"CAST(sls AS DOUBLE) / {month_lengths_expr}[month] AS per_day",
        f"explode(array({', '.join(map(str, target_months))})) AS target",
    )
    estimate_exprs = {
        name: f"sum(if(target - month BETWEEN 1 AND {months}, per_day, 0)) * {month_lengths_expr}[target]"
        f" / least({months}, greatest(target - min(month), 1))"
        for name, months in zip(_ESTIMATE_COLUMNS, LOOKBACK_MONTHS, strict=True)
    }
    actual_expr = exact_sum("sls", "month = target")
    accounts = aggregate_by(
        sales_by_target,
        ["target", "ship_to_id"],
        since="min(month)",
        actual=actual_expr,
        **estimate_exprs,
    )
    return accounts.filter("since < target")


@frees_intermediates
def spend_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast each account's total spend for the current fiscal month, with a back-test on the previous month."""
    warehouse = Warehouse(spark, source)
    calendar = aggregate_by(
        warehouse.table("dim_fiscaldates"), ["date_fiscal_yyyymm"], days="count(*)"
    )
    fiscal_months, month_lengths = map(
        list, zip(*sorted(calendar.collect()), strict=True)
    )
    month_index_expr = f"CAST(array_position(array({', '.join(map(literal, fiscal_months))}), fiscal_month) - 1 AS INT) AS month"
    monthly_sales = aggregate_by(
        get_purchase_history(warehouse),
        ["ship_to_id", "fiscal_month"],
        sls=exact_sum("extended_price"),
    )
    monthly_sales = stage(
        monthly_sales.selectExpr("ship_to_id", month_index_expr, "sls"), "monthly"
    )

    current_month = fiscal_months.index(warehouse.calendar.current_month)
    first_sales_month = monthly_sales.selectExpr(
        f"coalesce(min(month), {current_month})"
    ).first()[0]
    training_months = {
        target: _training_months(target, first_sales_month)
        for target in (current_month - 1, current_month)
        if target >= 0
    }
    required_months = sorted(
        {
            *training_months,
            *(month for months in training_months.values() for month in months),
        }
    )
    examples = stage(
        _build_examples(monthly_sales, required_months, month_lengths), "examples"
    )

    def forecast_month(target_month: int) -> DataFrame:
        forecast_expr = fit_ridge_blend(
            examples.filter(is_one_of("target", training_months[target_month])),
            _ESTIMATE_COLUMNS,
            "actual",
        )
        return examples.filter(f"target = {target_month}").selectExpr(
            f"{literal(fiscal_months[target_month])} AS fiscal_month",
            "ship_to_id",
            f"if(target < {current_month}, actual, NULL) AS actual",
            f"{forecast_expr} AS forecast",
        )

    return union_by_name(map(forecast_month, training_months))
