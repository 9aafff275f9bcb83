"""Report KPIs: year-over-year spend and order counts, and the category chart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from salesfolio.functions.amounts import (
    DECIMALS,
    MoneyRepresentation,
    get_money_representation,
    sum_where,
)
from salesfolio.operators.grouping import aggregate_by
from salesfolio.operators.joins import broadcast_if_small
from salesfolio.report.labels import category_names
from salesfolio.report.periods import (
    TOTAL,
    UNASSIGNED,
    explode_timeframes,
    with_total_category,
)
from salesfolio.report.sales import (
    IS_COUNTED_ORDER,
    get_account_sales,
    get_sales_at_grain,
)
from salesfolio.sources.warehouse import Warehouse


def period_sales_aggregates(money: MoneyRepresentation = DECIMALS) -> dict[str, str]:
    """Return aggregate expressions for current- and prior-period sales, defaulting to 0 for an empty period."""
    return {
        "cy": money.shown(money.total("is_current")),
        "py": money.shown(money.total("NOT is_current")),
    }


def compare_spend(sales: DataFrame) -> DataFrame:
    """Aggregate current and prior spend by account, timeframe and category. ``sales`` may be a streaming DataFrame."""
    return aggregate_by(
        with_total_category(explode_timeframes(sales)),
        ["cust", "tf", "cat"],
        **period_sales_aggregates(get_money_representation(sales)),
    )


def aggregate_total_spend(sales: DataFrame) -> DataFrame:
    """Aggregate current and prior spend by account and timeframe."""
    return aggregate_by(
        explode_timeframes(sales),
        ["cust", "tf"],
        **period_sales_aggregates(get_money_representation(sales)),
    )


def first_invoices(sales: DataFrame) -> DataFrame:
    """Return the first invoice date of each counted order, overall and per category."""
    orders = with_total_category(sales.filter(IS_COUNTED_ORDER))
    return aggregate_by(orders, ["cust", "cat", "order_no"], date_id="min(date_id)")


def count_orders(
    warehouse: Warehouse, orders: DataFrame, weight: str = "1"
) -> DataFrame:
    """Count ``first_invoices`` rows in the periods containing their date, weighted by the expression ``weight``."""
    dated_orders = orders.filter("cat IS NOT NULL").join(
        broadcast_if_small(warehouse.calendar.window), "date_id"
    )
    count_exprs = {
        "cy": f"sum(if(is_current, {weight}, 0))",
        "py": f"sum(if(is_current, 0, {weight}))",
    }
    return aggregate_by(
        explode_timeframes(dated_orders), ["cust", "tf", "cat"], **count_exprs
    )


def period_sums(
    sales: DataFrame, *keys: str, money: MoneyRepresentation = DECIMALS
) -> DataFrame:
    """Sum both periods' sales (rounded to cents) and quantities by account, timeframe, category and ``keys``.

    ``slspy`` is null only if the prior period has no rows; ``bought`` is true if the current period has any.
    """
    return aggregate_by(
        explode_timeframes(sales),
        ["cust", "tf", "cat", *keys],
        slscy=money.rounded(sum_where(money.column, "is_current")),
        slspy=f"if(min(is_current), NULL, {money.total('NOT is_current')})",
        qtycy=sum_where("qty", "is_current"),
        qtypy=sum_where("qty", "NOT is_current"),
        bought="max(is_current)",
    )


def with_decimal_amounts(sums: DataFrame, money: MoneyRepresentation) -> DataFrame:
    """Convert the sales columns of ``sums`` from the ``money`` representation to decimals."""
    return sums.withColumns(
        {name: expr(money.shown(name)) for name in ("slscy", "slspy")}
    )


def compare_categories(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Return labelled current and prior sales for the categories each account bought in the current period."""
    money = get_money_representation(sales)
    category_sales = with_decimal_amounts(
        period_sums(sales, money=money).filter("bought"), money
    )
    return category_sales.join(
        broadcast_if_small(category_names(warehouse)), "cat", "left"
    ).selectExpr(
        "cust", "tf", "cat", "trim(cat_desc) AS catdesc", "slscy AS cy", "slspy AS py"
    )


def category_choices(sales: DataFrame, names: DataFrame) -> DataFrame:
    """Return each account's filter options: 'All' plus its assigned categories with a ``cat_desc`` in ``names``."""
    categories = (
        with_total_category(sales)
        .filter(f"cat <> '{UNASSIGNED}'")
        .select("cust", "cat")
        .distinct()
    )
    labelled = categories.join(broadcast_if_small(names), "cat", "left")
    choices = labelled.selectExpr(
        "cust", "cat AS key", f"if(cat = '{TOTAL}', 'All', cat_desc) AS value"
    )
    return choices.filter("value IS NOT NULL")


def spend_kpi(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's YTD and MTD spend versus the prior year, by category and in total."""
    return compare_spend(get_sales_at_grain(Warehouse(spark, source), "cat"))


def first_invoiced_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return each order with its first invoice date, so that an order with partial shipments counts once."""
    return first_invoices(
        get_account_sales(Warehouse(spark, source), "cat", "order_type")
    )


def order_kpi(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's YTD and MTD order counts versus the prior year."""
    warehouse = Warehouse(spark, source)
    return count_orders(
        warehouse, first_invoices(get_account_sales(warehouse, "cat", "order_type"))
    )


def category_compare(spark: SparkSession, source: str) -> DataFrame:
    """Return the category chart data: year-over-year sales of the categories each account currently buys."""
    warehouse = Warehouse(spark, source)
    return compare_categories(warehouse, get_sales_at_grain(warehouse, "cat"))


def category_filter(spark: SparkSession, source: str) -> DataFrame:
    """Return the category filter options for each account's report page."""
    warehouse = Warehouse(spark, source)
    return category_choices(
        get_sales_at_grain(warehouse, "cat"), category_names(warehouse)
    )
