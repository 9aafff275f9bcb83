"""Sales in scope for the report: listed accounts' invoice lines for the current and prior fiscal year to date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from salesfolio.functions.text import is_one_of
from salesfolio.operators.grouping import aggregate_by
from salesfolio.operators.joins import is_broadcastable, join_lookup
from salesfolio.sources.warehouse import Warehouse

# Order types included in order counts, and those treated as sales. Any other non-null type is a return.
COUNTED_ORDER_TYPES = ("NS", "CC", "QP")
SALE_ORDER_TYPES = ("NS", "CC", "QP", "DC")

IS_COUNTED_ORDER = is_one_of("order_type", COUNTED_ORDER_TYPES)
IS_SALE = is_one_of("order_type", SALE_ORDER_TYPES)
IS_RETURN = f"NOT {IS_SALE}"

# Dimension attributes available to invoice lines, as {join key: {alias: source column}}.
_ATTRIBUTES = {
    "carrier_key": {"order_type": "order_type"},
    "product_group_key": {"cat": "cat", "rcat": "product_group_id"},
    "supplier_key": {"vendor_id": "vendor_id"},
}
ALL_ATTRIBUTES = ("order_type", "cat", "rcat", "vendor_id")

BASE_KEY = (
    "date_id",
    "fy",
    "fm",
    "yyyy",
    "mm",
    "customer_id",
    "ship_to_id",
    "order_no",
    *ALL_ATTRIBUTES,
    "item_id",
)


def get_listed_customers(warehouse: Warehouse) -> DataFrame:
    """Return the customers whose legacy number exactly matches an entry in the report list."""
    report_list = warehouse.table("report_list").selectExpr(
        "customer AS legacy_customer"
    )
    return join_lookup(
        warehouse.table("dim_customer"), report_list, "legacy_customer", "left_semi"
    )


def window_lines(warehouse: Warehouse) -> DataFrame:
    """Return the invoice lines in the fiscal window, joined with their fiscal period columns.

    Date keys are opaque, so the filter lists them explicitly to let the scan skip files from other years.
    """
    calendar = warehouse.calendar
    in_window = is_one_of(
        "invoice_date_key", (day.date_key for day in calendar.window_days)
    )
    dates = calendar.window.withColumnRenamed("date_key", "invoice_date_key")
    return warehouse.join(
        warehouse.table("fact_sales").filter(in_window),
        dates,
        "invoice_date_key",
        "inner",
    )


def _enrich_invoice_lines(warehouse: Warehouse, attributes: Sequence[str]) -> DataFrame:
    lines = window_lines(warehouse)
    for join_key, columns in _ATTRIBUTES.items():
        select_exprs = [
            f"{column} AS {alias}"
            for alias, column in columns.items()
            if alias in attributes
        ]
        if select_exprs:
            lines = warehouse.attach(lines, join_key, *select_exprs)
    return lines.withColumnsRenamed({"extended_price": "sls", "qty_shipped": "qty"})


def _get_listed_accounts(warehouse: Warehouse) -> DataFrame:
    return get_listed_customers(warehouse).selectExpr(
        "customer_key", "customer_id", "ship_to_id AS cust"
    )


def get_account_sales(warehouse: Warehouse, *attributes: str) -> DataFrame:
    """Return the report's invoice lines with account (``cust``), ``sls``, ``qty`` and the requested attributes.

    Each section aggregates these directly to its own grain, which is far coarser than the sales base. This avoids
    the shuffle needed to build the base.
    """
    lines = _enrich_invoice_lines(warehouse, attributes)
    return warehouse.join(
        lines, _get_listed_accounts(warehouse), "customer_key", "inner"
    )


def get_sales_at_grain(warehouse: Warehouse, *grain: str) -> DataFrame:
    """Return sales like ``get_account_sales``, for metrics that only need the period and ``grain`` (e.g. category).

    If there are too many accounts to broadcast, the lines are pre-aggregated by customer key before the join.
    This reduces the shuffle size and removes key skew.
    """
    lines = _enrich_invoice_lines(warehouse, grain)
    accounts = _get_listed_accounts(warehouse)
    if is_broadcastable(accounts):
        return lines.join(broadcast(accounts), "customer_key")
    sums = aggregate_by(
        lines, ["customer_key", "fy", "fm", *grain], sls="sum(sls)", qty="sum(qty)"
    )
    return sums.join(accounts, "customer_key")


def get_purchase_history(warehouse: Warehouse) -> DataFrame:
    """Return all invoice lines with a known account and date, including those of unlisted accounts.

    Adds the columns ``ship_to_id``, ``dt`` and ``fiscal_month``.
    """
    date_columns = ("dt", "date_fiscal_yyyymm AS fiscal_month")
    lines = warehouse.attach(
        warehouse.table("fact_sales"), "invoice_date_key", *date_columns, how="inner"
    )
    return warehouse.attach(lines, "customer_key", "ship_to_id", how="inner")


def aggregate_sales_base(warehouse: Warehouse, **extra_measures: str) -> DataFrame:
    """Aggregate invoice lines by ``BASE_KEY``, computing quantity, sales and any ``extra_measures``."""
    lines = get_account_sales(warehouse, *ALL_ATTRIBUTES).withColumnRenamed(
        "cust", "ship_to_id"
    )
    return aggregate_by(
        lines, BASE_KEY, qty="sum(qty)", sls="sum(sls)", **extra_measures
    )


def sales_base(spark: SparkSession, source: str) -> DataFrame:
    """Return the listed accounts' current and prior YTD sales by day, order, category, vendor and item."""
    return aggregate_sales_base(Warehouse(spark, source))
