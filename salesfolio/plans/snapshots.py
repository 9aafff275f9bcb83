"""Spend snapshots as of each fiscal month end."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.text import literal
from salesfolio.operators.grouping import aggregate_by
from salesfolio.operators.sizing import repartition_by_keys
from salesfolio.report.kpis import period_sales_aggregates
from salesfolio.report.periods import with_total_category
from salesfolio.report.sales import get_sales_at_grain
from salesfolio.sources.merging import CommitMarker
from salesfolio.sources.scratch import resolve_output_folder
from salesfolio.sources.tables import PlainTable
from salesfolio.sources.warehouse import Warehouse


def spend_as_of(warehouse: Warehouse, months: list[str]) -> DataFrame:
    """Compute spend as of the end of each of the fiscal ``months`` (yyyymm) in a single scan."""
    monthly_sales = aggregate_by(
        get_sales_at_grain(warehouse, "mm", "cat"),
        ["cust", "fy", "mm", "cat"],
        sls="sum(sls)",
    )
    partitioned_sales = repartition_by_keys(monthly_sales, "cust")
    months_expr = f"CAST(array({', '.join(map(literal, months))}) AS ARRAY<STRING>)"
    snapshot_sales = (
        partitioned_sales.selectExpr(
            "*", "fy = 'CY' AS is_current", f"explode({months_expr}) AS as_of"
        )
        .filter("mm <= right(as_of, 2)")
        .selectExpr(
            "*",
            "explode(if(mm = right(as_of, 2), array('fy', 'fm'), array('fy'))) AS tf",
        )
    )
    return aggregate_by(
        with_total_category(snapshot_sales),
        ["as_of", "cust", "tf", "cat"],
        **period_sales_aggregates(),
    )


def month_end_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Backfill spend snapshots for this fiscal year's completed months, or just ``month``, and return the full table."""
    warehouse = Warehouse(spark, source)
    months = warehouse.calendar.finished_months
    if month is not None:
        if month not in months:
            raise ValueError(
                f"{month} is not a finished month of the current fiscal year"
            )
        months = [month]
    snapshot_table = PlainTable(
        spark,
        f"{resolve_output_folder(spark, output)}/spend_snapshots",
        partition_by=["as_of"],
    )
    with CommitMarker(snapshot_table).commit() as write:
        write(
            snapshot_table,
            spend_as_of(warehouse, months).hint("rebalance", "as_of"),
            months,
        )
    return snapshot_table.read()
