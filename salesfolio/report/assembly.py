"""Assembly of the account report: one row per account with fourteen nested sections."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from salesfolio.functions.amounts import magnitude_band
from salesfolio.operators.grouping import union_by_name
from salesfolio.operators.joins import is_broadcastable, join_lookup
from salesfolio.operators.nesting import Section, SectionRows, nest, nest_in_chunks
from salesfolio.report import toplists
from salesfolio.report.accounts import get_account_identities, build_headers
from salesfolio.report.documents import LINE_DETAILS, project_lines, get_quote_lines
from salesfolio.report.kpis import (
    category_choices,
    compare_categories,
    compare_spend,
    count_orders,
    first_invoices,
)
from salesfolio.report.labels import category_names
from salesfolio.report.periods import TIMEFRAME_CAPTIONS, TOTAL
from salesfolio.report.staging import ReportSales
from salesfolio.report.toplists import (
    LIST_LENGTH,
    RankingDimension,
    TopList,
    label_list,
    rank_list,
    rank_lists,
    shared_leaders,
)
from salesfolio.report.trend import TrendGrid
from salesfolio.sources.schemas import SECTION_COLUMNS
from salesfolio.sources.warehouse import Warehouse

# Code of the source order system that feeds the warehouse.
ORIGIN = "P21"

_KPI_FIELDS = ("tf", "cat", "cy", "py")
_METRIC_FIELDS = ("slscy", "slspy", "slsvar", "qtycy", "qtypy")

ITEM_FIELDS = ("tf", "cat", "vendor", "item", "itemdesc", *_METRIC_FIELDS)
ITEM_LISTS = {
    "item_sls": toplists.ITEMS_BY_SALES,
    "item_qty": toplists.ITEMS_BY_QTY,
    "returns": toplists.RETURNS,
}

_HEADER_FIELDS = (
    "custnum",
    "custname",
    "established",
    "lastpurchased",
    "credit",
    "creditterms",
)
# The band is monotonic in the amount, so it preserves sort order. It only allows large groups to be sorted in chunks.
_HEADER_SORT_KEY = (
    *_HEADER_FIELDS,
    f"sign(pastdue) * ({magnitude_band('abs(pastdue)')})",
)

HEADER = Section(
    "cust_data", (*_HEADER_FIELDS, "pastdue", "freightterms"), order=_HEADER_SORT_KEY
)
SPEND = Section("spend", _KPI_FIELDS)
ORDERS = Section("orders", _KPI_FIELDS)
CATEGORY_CHART = Section(
    "cat", ("tf", "cat", "catdesc", "cy", "py"), order=("tf", "catdesc")
)
SUBCATEGORIES = Section(
    "rcat",
    ("tf", "cat", "rcatdesc", "cy", "py"),
    ("tf", "cat", "cy IS NOT NULL", "-cy"),
)
VENDORS = Section("vendors", ("tf", "cat", "vendor", *_METRIC_FIELDS))
QUOTES = Section("quotes", ("tf", "dt", *LINE_DETAILS))
PROJECTS = Section("projects", ("tf", "dt", *LINE_DETAILS))
CATEGORY_OPTIONS = Section(
    "category", ("key", "value"), order=(f"key <> '{TOTAL}'", "value")
)


def overall_spend_expr(timeframe: str) -> str:
    """Return an expression for a report row's all-category spend element in ``timeframe``, or null if absent."""
    return (
        f"get(filter(spend, kpi -> kpi.tf = '{timeframe}' AND kpi.cat = '{TOTAL}'), 0)"
    )


def summary_metric_exprs(report: DataFrame) -> tuple[str, str]:
    """Return expressions for a report row's total ``ytd_spend`` and the number of ``elements`` in its sections.

    Section sizes use only the first struct field, so the Parquet scan can prune the other nested columns.
    """
    size_exprs = (
        f"size({name}.{report.schema[name].dataType.elementType.names[0]})"
        for name in SECTION_COLUMNS
    )
    return (
        f"{overall_spend_expr('fy')}.cy AS ytd_spend",
        f"0L + {' + '.join(size_exprs)} AS elements",
    )


def paying_customer_expr(account_column: str) -> str:
    """Return the join key expression for quotes and projects: the first five characters of the account number."""
    return f"left({account_column}, 5)"


def build_top_list_sections(
    rank: Callable[[TopList], DataFrame],
    add_labels: Callable[..., DataFrame],
    length: int,
    item_fields: tuple[str, ...] = ITEM_FIELDS,
    rank_together: Callable[[Mapping[str, TopList]], DataFrame] | None = None,
) -> SectionRows:
    """Build the five top-N sections using ``rank`` and ``add_labels``. The item lists share one catalog join.

    If provided, ``rank_together`` replaces ``rank`` for the item lists and ranks them all at once.
    """
    item_lists = {
        name: top_list.cut_at(length) for name, top_list in ITEM_LISTS.items()
    }
    if rank_together:
        ranked_items = rank_together(item_lists)
    else:
        ranked_items = union_by_name(
            rank(top_list).selectExpr("*", f"'{name}' AS section")
            for name, top_list in item_lists.items()
        )
    return {
        SUBCATEGORIES: add_labels(rank(toplists.SUBCATEGORIES), toplists.SUBCATEGORY),
        VENDORS: add_labels(rank(toplists.VENDORS.cut_at(length)), toplists.VENDOR),
        tuple(Section(name, item_fields) for name in item_lists): add_labels(
            ranked_items, toplists.ITEM, scope=["section"]
        ),
    }


def assemble_report(
    accounts: DataFrame,
    sections: SectionRows,
    documents: Mapping[Section, DataFrame],
    grid: TrendGrid,
    trend_sums: DataFrame,
) -> DataFrame:
    """Join the nested sections to each row of ``accounts`` that has sales, preserving extra account columns.

    ``documents`` are keyed by paying customer. They are sorted by timeframe, day and branch across tasks, nested once
    per customer, and fanned out to its accounts in the final join. Trend gaps are filled after that. Header rows
    also use a distributed sort, since the number of credit records per account is unbounded.
    """
    accounts_by_payer = accounts.selectExpr(
        "*", f"{paying_customer_expr('cust')} AS payer"
    )
    header = nest_in_chunks(
        {HEADER: sections[HEADER]}, "cust", leading=len(_HEADER_SORT_KEY)
    )
    report = nest(
        {section: lines for section, lines in sections.items() if section != HEADER},
        "cust",
    )
    report = report.join(header, "cust").join(
        accounts_by_payer.join(grid.filled_slots(trend_sums), "cust"), "cust"
    )
    documents_with_payer = {
        section: lines.filter("cust IS NOT NULL")
        for section, lines in documents.items()
    }
    nested_documents = nest_in_chunks(
        documents_with_payer, "cust", leading=3
    ).withColumnRenamed("cust", "payer")
    report = join_lookup(
        report, nested_documents, "payer", "left", skewed_like=accounts_by_payer
    )
    caption_exprs = (
        f"struct('{timeframe}' AS key, '{caption}' AS value)"
        for timeframe, caption in TIMEFRAME_CAPTIONS.items()
    )
    section_exprs = {
        section.name: f"coalesce({section.name}, array())" for section in documents
    }
    section_exprs |= {
        "trend": grid.as_array(),
        "tf": f"array({', '.join(caption_exprs)})",
    }
    return report.selectExpr(
        f"'{ORIGIN}' AS origin",
        "customer_id AS p21_customer_id",
        "cust AS ship_to_id",
        "legacy_customer",
        *(f"{section_exprs.get(name, name)} AS {name}" for name in SECTION_COLUMNS),
        *(
            name
            for name in accounts.columns
            if name not in ("cust", "customer_id", "legacy_customer")
        ),
    )


def build_report(
    warehouse: Warehouse,
    length: int = LIST_LENGTH,
    sales: ReportSales | None = None,
    trend_sums: DataFrame | None = None,
) -> DataFrame:
    """Build the report rows for all listed accounts with sales.

    ``length`` limits the vendor, item and return lists. If ``sales`` is provided, the warehouse's invoice lines are
    not read. Pass ``trend_sums`` to reuse a staged result of ``TrendGrid.sums`` for the same sales.
    """
    sales = sales or ReportSales(warehouse)
    skew_aware_warehouse = warehouse.knowing("fact_sales", sales.hot_items)

    def rank(top_list: TopList) -> DataFrame:
        return sales.from_items(partial(rank_list, top=top_list, laid_out=True))

    def rank_together(top_lists: Mapping[str, TopList]) -> DataFrame:
        def rank_with_early_limit(item_totals: DataFrame) -> DataFrame:
            return rank_lists(item_totals, top_lists, laid_out=True).selectExpr(
                "* EXCEPT (section)", "array(section) AS section"
            )

        return sales.from_items(
            partial(shared_leaders, lists=top_lists), for_large=rank_with_early_limit
        )

    def add_labels(
        ranked_df: DataFrame, dimension: RankingDimension, scope: Sequence[str] = ()
    ) -> DataFrame:
        name_lookup = dimension.names(skew_aware_warehouse)
        labeled_df = label_list(
            skew_aware_warehouse, ranked_df, dimension, name_lookup, scope
        )
        # A shuffle join spreads each account across all partitions. Repartition to avoid one partial array per row.
        return (
            labeled_df
            if is_broadcastable(name_lookup)
            else labeled_df.repartition("cust")
        )

    sections = {
        HEADER: build_headers(warehouse, sales.purchases),
        SPEND: sales.from_items(compare_spend),
        ORDERS: sales.from_orders(
            lambda orders: count_orders(warehouse, first_invoices(orders))
        ),
        CATEGORY_CHART: sales.from_items(partial(compare_categories, warehouse)),
        CATEGORY_OPTIONS: sales.from_items(
            partial(category_choices, names=category_names(warehouse))
        ),
        **build_top_list_sections(
            rank, add_labels, length, rank_together=rank_together
        ),
    }
    documents = {QUOTES: get_quote_lines(warehouse), PROJECTS: project_lines(warehouse)}
    grid = TrendGrid(warehouse)
    trend_sums = sales.from_days(grid.sums) if trend_sums is None else trend_sums
    return assemble_report(
        get_account_identities(warehouse), sections, documents, grid, trend_sums
    )
