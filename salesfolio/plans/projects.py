"""Project history (SCD Type 2) built from order revisions and invoices."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.operators.grouping import union_by_name, aggregate_by
from salesfolio.operators.joins import is_broadcastable, join_lookup
from salesfolio.report.documents import IS_PROJECT
from salesfolio.sources.scratch import resolve_output_folder, stage, staging_scope
from salesfolio.sources.tables import PlainTable
from salesfolio.sources.warehouse import Warehouse

HISTORY_TABLE = "project_history"


def _aggregate_revisions(warehouse: Warehouse) -> DataFrame:
    """Return the number of new lines and the change in ordered quantity per project and day."""
    lines = warehouse.attach(
        warehouse.table("fact_orders").filter(IS_PROJECT),
        "order_date_key",
        "dt",
        how="inner",
    )
    versions = aggregate_by(
        lines,
        ["order_no", "line_no", "dt"],
        cust="min(customer_id)",
        qty="nvl(max(qty_ordered), 0)",
    )
    with_previous_qty = versions.selectExpr(
        "*", "lag(qty) OVER (PARTITION BY order_no, line_no ORDER BY dt) AS before"
    )
    delta_exprs = {
        "new_lines": "count_if(before IS NULL)",
        "ordered": "sum(qty - nvl(before, 0))",
    }
    return aggregate_by(
        with_previous_qty, ["order_no", "dt"], cust="min(cust)", **delta_exprs
    )


def _get_shipments(warehouse: Warehouse, revisions: DataFrame) -> DataFrame:
    """Return dated invoice lines, prefiltered to project orders if ``revisions`` is small enough to broadcast."""
    lines = warehouse.attach(
        warehouse.table("fact_sales"), "invoice_date_key", "dt", how="inner"
    )
    if is_broadcastable(revisions):
        lines = join_lookup(
            lines, revisions.select("order_no"), "order_no", "left_semi"
        )
    return lines.filter("order_no IS NOT NULL").select(
        "order_no", "dt", "qty_shipped", "extended_price"
    )


def project_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per project and change date, with cumulative metrics as of that date.

    Every metric is a running sum of daily deltas, so even the largest project's window partition has at most
    one row per calendar day.
    """
    revisions = stage(_aggregate_revisions(warehouse), "revisions")
    delta_exprs = {
        name: f"sum({name})"
        for name in ("new_lines", "ordered", "qty_shipped", "extended_price")
    }
    events = union_by_name([revisions, _get_shipments(warehouse, revisions)])
    daily_deltas = aggregate_by(
        events, ["order_no", "dt"], cust="min(cust)", **delta_exprs
    )

    def running_sum_expr(column: str, data_type: str) -> str:
        return f"CAST(nvl(sum({column}) OVER (PARTITION BY order_no ORDER BY dt), 0) AS {data_type})"

    history = daily_deltas.selectExpr(
        "order_no",
        "dt AS valid_from",
        "lead(dt) OVER (PARTITION BY order_no ORDER BY dt) AS valid_to",
        "min(cust) OVER (PARTITION BY order_no) AS cust",
        f"{running_sum_expr('new_lines', 'BIGINT')} AS project_lines",
        f"{running_sum_expr('ordered', 'DECIMAL(22, 2)')} AS ordered",
        f"{running_sum_expr('qty_shipped', 'BIGINT')} AS shipped",
        f"{running_sum_expr('extended_price', 'DECIMAL(22, 4)')} AS invoiced",
        "count(new_lines) OVER (PARTITION BY order_no) > 0 AS is_project",
    )
    outstanding_expr = "CAST(ordered - shipped AS DECIMAL(22, 2)) AS outstanding"
    return history.filter("is_project").selectExpr(
        "* EXCEPT (is_project)", outstanding_expr
    )


@staging_scope()
def project_history_build(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return each project's ordered, shipped and outstanding quantity for every revision or invoice date."""
    history = project_history(Warehouse(spark, source))
    return (
        PlainTable(spark, f"{resolve_output_folder(spark, output)}/{HISTORY_TABLE}")
        .replace(history)
        .read()
    )
