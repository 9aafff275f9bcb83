"""Quote and project order lines for the current fiscal year."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.text import is_one_of
from salesfolio.operators.grouping import aggregate_by
from salesfolio.sources.calendar import CURRENT
from salesfolio.sources.warehouse import Warehouse

# SQL predicates that identify an order line as a quote or a project.
IS_QUOTE = "quote_flag = 'Y' AND project_quote_flag = '0'"
IS_PROJECT = "quote_flag = 'N' AND project_quote_flag = '1'"

LINE_DETAILS = ("city", "state", "ordernbr", "tknby", "amount")


def get_current_year_lines(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Return year-to-date order lines enriched with branch, employee and the month-to-date tag ``fm``."""
    ytd_date_keys = (
        day.date_key
        for day in warehouse.calendar.window_days
        if day.ytd_flag == CURRENT
    )
    dates = warehouse.calendar.window.filter("fy = 'CY'").selectExpr(
        "date_key AS order_date_key",
        "to_date(CAST(date_id AS STRING), 'yyyyMMdd') AS dt",
        "fm",
    )
    lines = warehouse.join(
        orders.filter(is_one_of("order_date_key", ytd_date_keys)),
        dates,
        "order_date_key",
        "inner",
    )
    lines = warehouse.attach(lines, "location_key", "city", "st")
    lines = warehouse.attach(lines, "pid_key", "emp_name")
    return lines.selectExpr(
        "customer_id AS cust",
        "dt",
        "fm",
        "city",
        "st AS state",
        "order_no AS ordernbr",
        "emp_name AS tknby",
        "qty_ordered AS amount",
    )


def explode_lines_by_timeframe(lines: DataFrame) -> DataFrame:
    """Emit a year-to-date row for every line, plus a month-to-date row for lines in the current month."""
    timeframe_expr = "explode(if(fm = 'CYFM', array('fy', 'fm'), array('fy'))) AS tf"
    return lines.selectExpr("cust", timeframe_expr, "dt", *LINE_DETAILS)


def get_quote_lines(warehouse: Warehouse) -> DataFrame:
    """Return the distinct quote lines per bill-to customer (``cust``)."""
    lines = get_current_year_lines(
        warehouse, warehouse.table("fact_orders").filter(IS_QUOTE)
    )
    return explode_lines_by_timeframe(lines.distinct())


def project_lines(warehouse: Warehouse) -> DataFrame:
    """Return deduplicated project lines per bill-to customer (``cust``), keeping the latest date of each."""
    lines = get_current_year_lines(
        warehouse, warehouse.table("fact_orders").filter(IS_PROJECT)
    )
    latest_lines = aggregate_by(
        lines, ["cust", *LINE_DETAILS], dt="max(dt)", fm="max_by(fm, dt)"
    )
    return explode_lines_by_timeframe(latest_lines)


def open_quotes(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's quote lines for the current fiscal year and month, with branch and employee."""
    return get_quote_lines(Warehouse(spark, source))


def open_projects(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's project lines for the current fiscal year and month, with revisions deduplicated."""
    return project_lines(Warehouse(spark, source))
