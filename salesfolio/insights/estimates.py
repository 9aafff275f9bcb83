"""Approximate aggregations using fixed-size sketches, where an exact result would shuffle every invoice line."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.operators.grouping import aggregate_by
from salesfolio.report.periods import with_total_category
from salesfolio.report.sales import IS_COUNTED_ORDER, get_account_sales
from salesfolio.sources.scratch import resolve_output_folder
from salesfolio.sources.tables import PlainTable
from salesfolio.sources.warehouse import Warehouse

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_DISTINCT_COUNT_COLUMNS = {
    "accounts": "ship_to_id",
    "order_count": "order_no",
    "item_count": "item_id",
}

# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000

# Minimum share of a year's lines for an item to be reported. The sketch's count error is under 0.02% of the lines.
HEAVY_HITTER_SHARE = 0.0015
_MAX_TRACKED_ITEMS = 20_000


def reach_sketches(warehouse: Warehouse) -> DataFrame:
    """Compute line counts and HLL sketches of accounts, orders and items per fiscal month and category."""
    date_cols = (
        "date_fiscal_yyyy AS fiscal_year",
        "date_fiscal_yyyymm AS fiscal_month",
    )
    lines = warehouse.attach(
        warehouse.table("fact_sales"), "invoice_date_key", *date_cols, how="inner"
    )
    lines = warehouse.attach(
        warehouse.attach(lines, "customer_key", "ship_to_id"),
        "product_group_key",
        "cat",
    )
    sketches = {
        name: f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_HLL_LG_CONFIG_K})"
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    }
    return aggregate_by(
        lines, ["fiscal_year", "fiscal_month", "cat"], line_rows="count(*)", **sketches
    )


def approx_category_reach(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct accounts, orders and items per category for each fiscal month and year.

    Monthly sketches are persisted and merged into yearly and total estimates without rescanning the invoice lines.
    """
    sketch_table = PlainTable(
        spark, f"{resolve_output_folder(spark, output)}/reach_sketches"
    )
    monthly = sketch_table.replace(reach_sketches(Warehouse(spark, source))).read()
    periods = with_total_category(monthly).selectExpr(
        "*", "explode(array(fiscal_month, fiscal_year)) AS period"
    )
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in _DISTINCT_COUNT_COLUMNS
    }
    return aggregate_by(
        periods, ["period", "cat"], line_rows="sum(line_rows)", **estimates
    )


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate p50, p90 and p99 order values per year and category, as a benchmark for an account's orders."""
    sales = get_account_sales(Warehouse(spark, source), "cat", "order_type")
    valid_sales = sales.filter(
        f"{IS_COUNTED_ORDER} AND order_no IS NOT NULL AND sls IS NOT NULL"
    )
    orders = aggregate_by(
        with_total_category(valid_sales),
        ["fy", "cat", "cust", "order_no"],
        value="CAST(sum(sls) AS DOUBLE)",
    )
    quantiles_expr = (
        f"percentile_approx(value, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return aggregate_by(
        orders, ["fy", "cat"], order_count="count(*)", q=quantiles_expr
    ).selectExpr(
        "fy", "cat", "order_count", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def approx_heavy_items(spark: SparkSession, source: str) -> DataFrame:
    """Find the heavy-hitter items in each fiscal year's invoice lines, with their estimated line counts."""
    warehouse = Warehouse(spark, source)
    lines = warehouse.table("fact_sales").filter("item_id IS NOT NULL")
    yearly_top_k = aggregate_by(
        warehouse.attach(
            lines, "invoice_date_key", "date_fiscal_yyyy AS fiscal_year", how="inner"
        ),
        ["fiscal_year"],
        year_rows="count(*)",
        commonest=f"approx_top_k(item_id, {int(2 / HEAVY_HITTER_SHARE)}, {_MAX_TRACKED_ITEMS})",
    )
    items = yearly_top_k.selectExpr(
        "fiscal_year", "year_rows", "inline(commonest) AS (item_id, line_rows)"
    )
    heavy_hitters = items.filter(f"line_rows >= {HEAVY_HITTER_SHARE} * year_rows")
    return heavy_hitters.selectExpr("fiscal_year", "item_id", "year_rows", "line_rows")
