"""Match returned items to their original sales."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.operators.grouping import aggregate_by
from salesfolio.operators.joins import join_lookup
from salesfolio.report.sales import IS_RETURN, IS_SALE, get_purchase_history
from salesfolio.sources.scratch import stage
from salesfolio.sources.warehouse import Warehouse

# Field order breaks ties between sales on the same day: the maximum struct is the latest sale.
_SALE_STRUCT = "struct(dt, invoice_line_id, loaded_at, extended_price, qty_shipped)"
_ACCOUNT_ITEM_DAY_KEY = (
    "concat_ws(':', dt, length(ship_to_id), ship_to_id, item_id) AS day_of_item"
)


def _get_latest_sales(lines: DataFrame) -> DataFrame:
    """Find the latest ``sale`` per account and item on or before each return date.

    Lines are pre-aggregated by day, so each account-item window partition has at most one row per calendar day.
    """
    last_sale_expr = f"max({_SALE_STRUCT}) FILTER (WHERE {IS_SALE})"
    daily = aggregate_by(
        lines,
        ["ship_to_id", "item_id", "dt"],
        sale=last_sale_expr,
        returned=f"max({IS_RETURN})",
    )
    as_of_expr = "last(sale) IGNORE NULLS OVER (PARTITION BY ship_to_id, item_id ORDER BY dt ROWS UNBOUNDED PRECEDING)"
    return (
        daily.selectExpr(_ACCOUNT_ITEM_DAY_KEY, "returned", f"{as_of_expr} AS sale")
        .filter("returned")
        .drop("returned")
    )


def return_sale_matching(spark: SparkSession, source: str) -> DataFrame:
    """Match each return line to the account's latest purchase of the item, with days held and amount paid."""
    warehouse = Warehouse(spark, source)
    lines = warehouse.attach(
        get_purchase_history(warehouse), "carrier_key", "order_type", how="inner"
    ).filter(
        f"item_id IS NOT NULL AND ({IS_SALE} AND qty_shipped > 0 OR {IS_RETURN} AND qty_shipped < 0)"
    )
    returns = lines.filter("qty_shipped < 0").selectExpr("*", _ACCOUNT_ITEM_DAY_KEY)
    return join_lookup(
        returns, stage(_get_latest_sales(lines), "latest-sales"), "day_of_item"
    ).selectExpr(
        "invoice_line_id",
        "ship_to_id",
        "item_id",
        "dt AS returned",
        "-qty_shipped AS qty",
        "-extended_price AS refund",
        "sale.invoice_line_id AS sale_line_id",
        "sale.dt AS sold",
        "datediff(dt, sale.dt) AS days_held",
        "double(-qty_shipped * sale.extended_price) / sale.qty_shipped AS paid",
    )
