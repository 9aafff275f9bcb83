"""Top lists with the prior-year values shown by the legacy report.

The legacy report joined prior-year values to list rows without the timeframe in the join key, and in two lists
without the category. A row could therefore show the value of another row for the same vendor or item. There
are few such rows, so the value is selected with a window function rather than by joining lists.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.amounts import cents
from salesfolio.operators.grouping import union_by_name, aggregate_by
from salesfolio.report.labels import vendor_names
from salesfolio.report.periods import TOTAL
from salesfolio.report.sales import ALL_ATTRIBUTES, get_account_sales
from salesfolio.report.staging import sum_items
from salesfolio.report.toplists import (
    ITEMS_BY_QTY,
    ITEMS_BY_SALES,
    LIST_LENGTH,
    RETURNS,
    SUBCATEGORIES,
    SUBCATEGORY,
    SUBCATEGORY_LIST_LENGTH,
    VENDORS,
    TopList,
    aggregate_by_category,
    select_top_ranked,
    label_list,
    with_overall,
)
from salesfolio.sources.scratch import frees_intermediates, stage
from salesfolio.sources.warehouse import Warehouse

# For each list, the row that supplied the prior-year values: one from the same category or from the overall list.
_SHOWN_ROW = {
    VENDORS.name: "if(cat IS NULL, NULL, same_category)",
    RETURNS.name: "if(cat IS NULL, NULL, same_category)",
    ITEMS_BY_SALES.name: "coalesce(overall, if(cat IS NULL, NULL, same_category))",
    ITEMS_BY_QTY.name: "if(cat IS NULL, overall, same_category)",
}


def _legacy_prior_year_sql(
    partition_cols: Sequence[str], condition: str = "true"
) -> str:
    priority = f"if({condition}, tf = 'fm', NULL)"
    return f"max_by(struct(slspy, qtypy), {priority}) OVER (PARTITION BY {', '.join(partition_cols)})"


def rank_with_legacy_prior_year(
    sales: DataFrame,
    top: TopList,
    add_overall: Callable[..., DataFrame] = with_overall,
    laid_out: bool = False,
) -> DataFrame:
    """Rank like ``rank_list``, adding the legacy prior-year values as ``old_slspy`` and ``old_qtypy``."""
    key = top.subject.key
    sums = aggregate_by_category(sales, top, laid_out=laid_out)
    if top.subject is SUBCATEGORY:
        max_prior_sales = f"max(slspy) OVER (PARTITION BY cust, tf, {key})"
        sums = sums.selectExpr(
            "*", f"if({key} IS NULL, NULL, {max_prior_sales}) AS old_slspy"
        )
        return select_top_ranked(add_overall(sums, key, "old_slspy"), top).selectExpr(
            "*", "qtypy AS old_qtypy"
        )
    is_overall = f"cat = '{TOTAL}'"
    return (
        select_top_ranked(add_overall(sums, key), top)
        .selectExpr(
            "*", f"{_legacy_prior_year_sql(['cust', key], is_overall)} AS overall"
        )
        .selectExpr(
            "*", f"{_legacy_prior_year_sql(['cust', key, 'cat'])} AS same_category"
        )
        .selectExpr(
            "* EXCEPT (overall, same_category)",
            f"if({key} IS NULL, NULL, {_SHOWN_ROW[top.name]}) AS old",
        )
        .selectExpr(
            "* EXCEPT (old)", "old.slspy AS old_slspy", "old.qtypy AS old_qtypy"
        )
    )


def apply_legacy_prior_year(ranked: DataFrame) -> DataFrame:
    """Replace the correct prior-year values with the legacy ones from ``rank_with_legacy_prior_year``."""
    return ranked.drop("slspy", "qtypy").withColumnsRenamed(
        {"old_slspy": "slspy", "old_qtypy": "qtypy"}
    )


def _build_legacy_list(
    warehouse: Warehouse, top: TopList, names: DataFrame | None = None
) -> DataFrame:
    ranked = apply_legacy_prior_year(
        rank_with_legacy_prior_year(top.sales(warehouse), top)
    )
    return label_list(warehouse, ranked, top.subject, names)


def top_subcategories_as_written(
    spark: SparkSession, source: str, length: int = SUBCATEGORY_LIST_LENGTH
) -> DataFrame:
    """Return the top sub-categories, each with its maximum prior-year sales across categories."""
    return _build_legacy_list(Warehouse(spark, source), SUBCATEGORIES.cut_at(length))


def top_vendors_as_written(
    spark: SparkSession, source: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Return the top vendors, named by legacy vendor number, with prior-year values from the month timeframe."""
    warehouse = Warehouse(spark, source)
    return _build_legacy_list(
        warehouse, VENDORS.cut_at(length), vendor_names(warehouse, "legacy_vendor_nbr")
    )


def top_items_by_sales_as_written(
    spark: SparkSession, source: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Return the top items by sales, with prior-year values from the overall list and the month timeframe."""
    return _build_legacy_list(Warehouse(spark, source), ITEMS_BY_SALES.cut_at(length))


def top_items_by_qty_as_written(
    spark: SparkSession, source: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Return the top items by quantity, with prior-year values from the month timeframe."""
    return _build_legacy_list(Warehouse(spark, source), ITEMS_BY_QTY.cut_at(length))


def top_returns_as_written(
    spark: SparkSession, source: str, length: int = LIST_LENGTH
) -> DataFrame:
    """List the top returns, with prior-year values from the month timeframe."""
    return _build_legacy_list(Warehouse(spark, source), RETURNS.cut_at(length))


def _count_differences(sales: DataFrame, top: TopList) -> DataFrame:
    counts = aggregate_by(
        rank_with_legacy_prior_year(sales, top),
        ["cust", "tf"],
        list_rows="count(*)",
        changed_rows="count_if(NOT (slspy <=> old_slspy AND qtypy <=> old_qtypy))",
        largest_change=cents("max(abs(slspy - coalesce(old_slspy, 0)))"),
    )
    return counts.filter("changed_rows > 0").selectExpr(
        f"'{top.name}' AS list_name", "*"
    )


@frees_intermediates
def prior_fill_differences(spark: SparkSession, source: str) -> DataFrame:
    """Report, per list, the accounts whose legacy and corrected prior-year values differ, and by how much."""
    sales = stage(
        sum_items(get_account_sales(Warehouse(spark, source), *ALL_ATTRIBUTES)),
        "item-sums",
    )
    top_lists = (SUBCATEGORIES, VENDORS, ITEMS_BY_SALES, ITEMS_BY_QTY, RETURNS)
    return stage(
        union_by_name(_count_differences(sales, top) for top in top_lists),
        "differences",
    )
