"""Top-N sub-categories, vendors, items and returns for each account, overall and per category.

Both periods are computed in one aggregation, so the prior-year metrics need no join.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.amounts import (
    DECIMALS,
    MoneyRepresentation,
    cents,
    get_money_representation,
)
from salesfolio.functions.text import literal
from salesfolio.operators.grouping import union_by_name, aggregate_by, top_n_per_group
from salesfolio.operators.joins import broadcast_if_small, join_lookup
from salesfolio.operators.sizing import repartition_by_keys
from salesfolio.report.kpis import period_sums, with_decimal_amounts
from salesfolio.report.labels import item_names, subcategory_names, vendor_names
from salesfolio.report.periods import TOTAL, with_total_category
from salesfolio.report.sales import IS_RETURN, get_account_sales
from salesfolio.sources.warehouse import Warehouse

LIST_LENGTH = 50
SUBCATEGORY_LIST_LENGTH = 10

_METRIC_EXPRS = (
    "slscy",
    "slspy",
    f"{cents('slscy - slspy')} AS slsvar",
    "qtycy",
    "qtypy",
)


@dataclass(frozen=True)
class RankingDimension:
    """A dimension to rank: its key, label lookup, output columns, and whether its cardinality grows with the data."""

    key: str
    names: Callable[[Warehouse], DataFrame]
    shown: tuple[str, ...]
    grows: bool = False


SUBCATEGORY = RankingDimension(
    "rcat", subcategory_names, ("rcatdesc", "slscy AS cy", "slspy AS py")
)
VENDOR = RankingDimension("vendor_id", vendor_names, ("vendor", *_METRIC_EXPRS))
ITEM = RankingDimension(
    "item_id", item_names, ("vendor", "item", "itemdesc", *_METRIC_EXPRS), grows=True
)


@dataclass(frozen=True)
class TopList:
    """The definition of a top-N list. Every ``order`` sorts nulls as the largest value."""

    name: str
    subject: RankingDimension
    order: str = "slscy DESC NULLS FIRST"
    length: int = LIST_LENGTH
    returns_only: bool = False

    def sales(self, warehouse: Warehouse) -> DataFrame:
        """Return the report's invoice lines with only the attributes this list needs."""
        extra_attributes = ["order_type"] if self.returns_only else []
        return get_account_sales(warehouse, "cat", self.subject.key, *extra_attributes)

    def cut_at(self, length: int) -> "TopList":
        return replace(self, length=length)


SUBCATEGORIES = TopList(
    "top_subcategories", SUBCATEGORY, length=SUBCATEGORY_LIST_LENGTH
)
VENDORS = TopList("top_vendors", VENDOR)
ITEMS_BY_SALES = TopList("top_items_by_sales", ITEM)
ITEMS_BY_QTY = TopList("top_items_by_qty", ITEM, order="qtycy DESC NULLS FIRST")
RETURNS = TopList("top_returns", ITEM, order="slscy ASC NULLS LAST", returns_only=True)


def aggregate_by_category(
    sales: DataFrame,
    top: TopList,
    scope: Sequence[str] = (),
    laid_out: bool = False,
    money: MoneyRepresentation = DECIMALS,
) -> DataFrame:
    """Compute ``period_sums`` for all ranking candidates, with ``scope`` as additional grouping columns.

    If the dimension has bounded cardinality, even the largest account has few aggregate rows, so they are
    repartitioned by account to avoid downstream shuffles. Set ``laid_out`` to skip the repartition when ``sales``
    is already partitioned by account.
    """
    sums = period_sums(
        sales.filter(IS_RETURN) if top.returns_only else sales,
        *scope,
        top.subject.key,
        money=money,
    )
    return sums if top.subject.grows or laid_out else repartition_by_keys(sums, "cust")


def with_overall(
    sums: DataFrame, *keys: str, money: MoneyRepresentation = DECIMALS
) -> DataFrame:
    """Add rollup rows for category 'all', summed from the rounded category rows to match the displayed values.

    Category rows with only prior-period sales cannot be ranked, so they count towards the total and are dropped.
    """
    return aggregate_by(
        with_total_category(sums).filter(f"bought OR cat = '{TOTAL}'"),
        ["cust", "tf", "cat", *keys],
        slscy=money.rounded("sum(slscy)"),
        slspy=money.rounded("sum(slspy)"),
        qtycy="sum(qtycy)",
        qtypy="sum(qtypy)",
        bought="max(bought)",
    )


def _fill_prior_nulls(leaders: DataFrame) -> DataFrame:
    return leaders.selectExpr(
        "* EXCEPT (slspy, qtypy, bought)",
        "coalesce(slspy, 0) AS slspy",
        "coalesce(qtypy, 0) AS qtypy",
    )


def select_top_ranked(
    sums: DataFrame, top: TopList, scope: Sequence[str] = ()
) -> DataFrame:
    """Rank rows with current-period purchases and keep the top N per group. Null prior metrics are filled with 0."""
    return _fill_prior_nulls(
        top_n_per_group(
            sums.filter("bought"), ["cust", "tf", "cat", *scope], top.order, top.length
        )
    )


def rank_list(
    sales: DataFrame, top: TopList, scope: Sequence[str] = (), laid_out: bool = False
) -> DataFrame:
    """Return the top-N rows with their metrics and rank ``r``, without labels."""
    money = get_money_representation(sales)
    sums = with_overall(
        aggregate_by_category(sales, top, scope, laid_out, money),
        *scope,
        top.subject.key,
        money=money,
    )
    return with_decimal_amounts(select_top_ranked(sums, top, scope), money)


def _iter_shared_aggregates(
    sales: DataFrame, lists: Mapping[str, TopList], laid_out: bool
) -> Iterator[tuple[DataFrame, TopList, Mapping[str, str]]]:
    """Group lists that differ only in sort order, yielding (aggregates, shared definition, sort order by section)."""
    money = get_money_representation(sales)
    sort_orders_by_list = defaultdict(dict)
    for section, top in lists.items():
        sort_orders_by_list[replace(top, name="", order="")][literal(section)] = (
            top.order
        )
    for top, sort_orders in sort_orders_by_list.items():
        yield with_overall(
            aggregate_by_category(sales, top, (), laid_out, money),
            top.subject.key,
            money=money,
        ), top, sort_orders


def rank_lists(
    sales: DataFrame, lists: Mapping[str, TopList], laid_out: bool = False
) -> DataFrame:
    """Rank several lists like ``rank_list``, identifying each in the ``section`` column.

    Lists that differ only in sort order share one aggregation.
    """

    def rank_sections(
        sums: DataFrame, top: TopList, sort_orders: Mapping[str, str]
    ) -> DataFrame:
        candidates = sums.selectExpr(
            "*", f"explode(array({', '.join(sort_orders)})) AS section"
        )
        sort_keys = (
            (section, *order.partition(" ")) for section, order in sort_orders.items()
        )
        order = ", ".join(
            f"if(section = {section}, {metric}, NULL) {direction}"
            for section, metric, _, direction in sort_keys
        )
        return select_top_ranked(candidates, replace(top, order=order), ["section"])

    return with_decimal_amounts(
        union_by_name(
            starmap(rank_sections, _iter_shared_aggregates(sales, lists, laid_out))
        ),
        get_money_representation(sales),
    )


def shared_leaders(sales: DataFrame, lists: Mapping[str, TopList]) -> DataFrame:
    """Rank like ``rank_lists``, but emit shared rows once: ``section`` is an array and ``r`` is the best rank.

    All ranks are computed before the top-N filter, so use this only when ``sales`` is already partitioned by account.
    """

    def rank_sections(
        sums: DataFrame, top: TopList, sort_orders: Mapping[str, str]
    ) -> DataFrame:
        ranks_sql = ", ".join(
            f"rank() OVER (PARTITION BY cust, tf, cat ORDER BY {order})"
            for order in sort_orders.values()
        )
        section_exprs = (
            f"if(ranks[{index}] <= {top.length:d}, array({section}), array())"
            for index, section in enumerate(sort_orders)
        )
        ranked = sums.filter("bought").selectExpr("*", f"array({ranks_sql}) AS ranks")
        ranked = ranked.selectExpr(
            "* EXCEPT (ranks)",
            f"concat({', '.join(section_exprs)}) AS section",
            "array_min(ranks) AS r",
        )
        return _fill_prior_nulls(ranked.filter(f"r <= {top.length:d}"))

    return with_decimal_amounts(
        union_by_name(
            starmap(rank_sections, _iter_shared_aggregates(sales, lists, laid_out=True))
        ),
        get_money_representation(sales),
    )


def label_list(
    warehouse: Warehouse,
    leaders: DataFrame,
    subject: RankingDimension,
    names: DataFrame | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Join labels to the ranked rows and select the output columns. Joining last minimizes the rows to join."""
    names = subject.names(warehouse) if names is None else names
    if subject.grows:
        labelled = join_lookup(
            leaders,
            names,
            subject.key,
            "left",
            skewed_like=warehouse.hot_keys("fact_sales"),
        )
    else:
        labelled = leaders.join(broadcast_if_small(names), subject.key, "left")
    return labelled.selectExpr(
        *scope, "cust", "tf", "cat", subject.key, *subject.shown, "r"
    )


def build_top_list(warehouse: Warehouse, top: TopList) -> DataFrame:
    """Build a single ranked and labelled top-N list."""
    return label_list(warehouse, rank_list(top.sales(warehouse), top), top.subject)


def top_subcategories(
    spark: SparkSession, source: str, length: int = SUBCATEGORY_LIST_LENGTH
) -> DataFrame:
    """Return each account's top sub-categories by sales, with prior-year sales."""
    return build_top_list(Warehouse(spark, source), SUBCATEGORIES.cut_at(length))


def top_vendors(
    spark: SparkSession, source: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Return each account's top vendors by sales, with prior-year metrics."""
    return build_top_list(Warehouse(spark, source), VENDORS.cut_at(length))


def top_items_by_sales(
    spark: SparkSession, source: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Return each account's top items by sales, net of returns, with prior-year metrics."""
    return build_top_list(Warehouse(spark, source), ITEMS_BY_SALES.cut_at(length))


def top_items_by_qty(
    spark: SparkSession, source: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Return each account's top items by quantity, net of returns, with prior-year metrics."""
    return build_top_list(Warehouse(spark, source), ITEMS_BY_QTY.cut_at(length))


def top_returns(
    spark: SparkSession, source: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Return each account's top returned items, most negative amount first, with prior-year metrics."""
    return build_top_list(Warehouse(spark, source), RETURNS.cut_at(length))
