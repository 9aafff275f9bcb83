"""The full published table as it was before the corrections.

It differs from the current report in these ways:

* Sales without a category are double-counted in the spend and trend totals.
* Year-to-date orders have no prior-year count per category.
* Overall sub-category and item lists rank per-category rows without aggregating them, so keys can be duplicated.
* Prior-year values in lists come from ``legacy.lists``, and projects from ``legacy.projects``.
* Label joins fan out: a list row is duplicated for every matching dimension row and stocking branch.
* Sub-categories and returns show prior-year sales as current-year sales, and returns omit the item.
* An account with several ids has its trend multiplied by the number of ids, and its row duplicated.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from salesfolio.functions.amounts import cents
from salesfolio.functions.json_text import to_json
from salesfolio.functions.text import clean_label
from salesfolio.legacy.lists import rank_with_legacy_prior_year, apply_legacy_prior_year
from salesfolio.legacy.projects import read_legacy_project_lines
from salesfolio.operators.grouping import aggregate_by
from salesfolio.operators.joins import broadcast_if_small
from salesfolio.plans.publishing import sections_as_json
from salesfolio.report import assembly, toplists
from salesfolio.report.accounts import build_headers, get_reported_customers
from salesfolio.report.documents import get_quote_lines
from salesfolio.report.kpis import (
    category_choices,
    compare_spend,
    count_orders,
    first_invoices,
    period_sums,
)
from salesfolio.report.periods import TOTAL, with_total_category
from salesfolio.report.staging import ReportSales
from salesfolio.report.toplists import LIST_LENGTH, RankingDimension, TopList
from salesfolio.report.trend import TrendGrid
from salesfolio.sources.schemas import SECTION_COLUMNS
from salesfolio.sources.scratch import resolve_output_folder, stage, staging_scope
from salesfolio.sources.tables import DOCUMENT_OPTIONS, PlainTable
from salesfolio.sources.warehouse import Warehouse

_ITEM_FIELDS = (*assembly.ITEM_FIELDS, "repeats")
# Fan-out of the legacy section joins: each section had one row per account alias.
_COPIES = f"pow(aliases, {len(SECTION_COLUMNS)}) AS copies"


def _orders(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    counts = count_orders(warehouse, first_invoices(sales))
    return counts.withColumn(
        "py", expr(f"if(tf = 'fy' AND cat <> '{TOTAL}', 0, py)")
    ).filter("cy + py > 0")


def _build_chart_rows(sales: DataFrame, categories: DataFrame) -> DataFrame:
    category_sales = (
        period_sums(sales)
        .filter("bought")
        .join(broadcast_if_small(categories), "cat", "left")
    )
    return category_sales.selectExpr(
        "cust",
        "tf",
        "cat",
        "trim(cat_desc) AS catdesc",
        "slscy AS cy",
        "if(cat IS NULL, NULL, slspy) AS py",
    )


def _get_all_labels(warehouse: Warehouse, subject: RankingDimension) -> DataFrame:
    """Return all labels per key, not just the first. Item labels are deduplicated and counted in ``repeats``."""
    vendor_expr = f"{clean_label('vendor_name')} AS vendor"
    if subject is toplists.SUBCATEGORY:
        description_expr = f"{clean_label('product_group_desc')} AS rcatdesc"
        return warehouse.table("dim_productgroup").selectExpr(
            "product_group_id AS rcat", description_expr
        )
    if subject is toplists.VENDOR:
        return warehouse.table("dim_supplier").selectExpr(
            "legacy_vendor_nbr AS vendor_id", vendor_expr
        )
    inventory = warehouse.attach(
        warehouse.table("dim_invloc"), "supplier_key", vendor_expr
    )
    items = warehouse.table("dim_item").join(inventory, "item_key", "left")
    labels = items.selectExpr(
        "*",
        f"{clean_label('item_id')} AS item",
        f"{clean_label('item_desc')} AS itemdesc",
    )
    return aggregate_by(
        labels,
        ["item_id", "vendor", "item", "itemdesc"],
        repeats="CAST(count(*) AS INT)",
    )


def _with_unaggregated_overall(sums: DataFrame, *keys: str) -> DataFrame:
    """Duplicate each category row under 'all', summing only the prior-year values across categories."""
    window_clause = f"OVER (PARTITION BY cust, tf, {', '.join(keys)})"
    total_exprs = (
        f"sum({column}) {window_clause} AS total_{column}"
        for column in ("slspy", "qtypy")
    )
    prior_sales = cents(f"if(cat = '{TOTAL}', total_slspy, slspy)")
    return with_total_category(sums.selectExpr("*", *total_exprs)).selectExpr(
        "* EXCEPT (slspy, qtypy, total_slspy, total_qtypy)",
        f"{prior_sales} AS slspy",
        f"if(cat = '{TOTAL}', total_qtypy, qtypy) AS qtypy",
    )


def _rank_legacy_list(sales: ReportSales, top: TopList) -> DataFrame:
    add_overall = (
        toplists.with_overall
        if top.subject is toplists.VENDOR
        else _with_unaggregated_overall
    )
    return apply_legacy_prior_year(
        sales.from_items(
            lambda sums: rank_with_legacy_prior_year(
                sums, top, add_overall, laid_out=True
            )
        )
    )


def _join_labels(
    warehouse: Warehouse,
    leaders: DataFrame,
    subject: RankingDimension,
    scope: Sequence[str] = (),
) -> DataFrame:
    add_labels = partial(
        toplists.label_list,
        warehouse,
        leaders,
        subject,
        _get_all_labels(warehouse, subject),
    )
    if subject is toplists.SUBCATEGORY:
        return add_labels(scope).withColumn("cy", expr("py"))
    if subject is toplists.ITEM:
        return add_labels([*scope, "repeats"]).withColumn(
            "slscy", expr("if(section = 'returns', slspy, slscy)")
        )
    return add_labels(scope)


def _repeated_section_json(section: str) -> str:
    """Build SQL that serialises an item section to JSON.

    Rows duplicated by the branch join are carried as one row with a count and only expanded here.
    """
    fields = assembly.VENDORS.fields if section == "returns" else assembly.ITEM_FIELDS
    entry_json = to_json(
        f"struct({', '.join(f'entry.{field} AS {field}' for field in fields)})"
    )
    expanded_entries = f"flatten(transform({section}, entry -> array_repeat({entry_json}, coalesce(entry.repeats, 1))))"
    return f"'[' || array_join({expanded_entries}, ',') || ']'"


def _aggregate_trends(
    grid: TrendGrid, sales: ReportSales, alias_counts: DataFrame
) -> DataFrame:
    sums = sales.from_days(grid.sums).fillna({"cat": TOTAL}).join(alias_counts, "cust")
    scaled_sums = {
        period: cents(f"sum({period}) * max(aliases)") for period in ("cy", "py")
    }
    return aggregate_by(sums, ["cust", "tf", "cat", "dt"], **scaled_sums)


def build_legacy_report(warehouse: Warehouse, length: int = LIST_LENGTH) -> DataFrame:
    """Build the legacy report with JSON sections and ``copies``, one row per customer row of a reported account."""
    sales = ReportSales(warehouse)
    categories = warehouse.table("dim_lookup").select("cat", "cat_desc")
    customers = get_reported_customers(warehouse).selectExpr(
        "ship_to_id AS cust", "customer_id", "legacy_customer"
    )
    customers = stage(customers, "customers")
    alias_counts = aggregate_by(customers.distinct(), ["cust"], aliases="count(*)")
    add_labels = partial(_join_labels, warehouse.knowing("fact_sales", sales.hot_items))
    sections = {
        assembly.HEADER: build_headers(warehouse, sales.purchases),
        assembly.SPEND: sales.from_items(
            lambda sums: compare_spend(sums.fillna({"cat": TOTAL}))
        ),
        assembly.ORDERS: sales.from_orders(partial(_orders, warehouse)),
        assembly.CATEGORY_CHART: sales.from_items(
            partial(_build_chart_rows, categories=categories)
        ),
        assembly.CATEGORY_OPTIONS: sales.from_items(
            partial(category_choices, names=categories.distinct())
        ),
        **assembly.build_top_list_sections(
            partial(_rank_legacy_list, sales), add_labels, length, _ITEM_FIELDS
        ),
    }
    documents = {
        assembly.QUOTES: get_quote_lines(warehouse),
        assembly.PROJECTS: read_legacy_project_lines(warehouse),
    }
    accounts = customers.join(alias_counts.selectExpr("*", _COPIES), "cust")
    grid = TrendGrid(warehouse)
    report = assembly.assemble_report(
        accounts,
        sections,
        documents,
        grid,
        _aggregate_trends(grid, sales, alias_counts),
    )
    return sections_as_json(
        report.withColumns(
            {name: expr(_repeated_section_json(name)) for name in assembly.ITEM_LISTS}
        )
    )


@staging_scope()
def account_report_as_written(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Write and return the legacy published table, including the rows from the second source system.

    Just two aliases produced 16,384 copies of an account's row. Each row is therefore stored once, and
    ``copies`` records how many times it appeared in the legacy table. That count is exactly ``aliases`` to the
    power of 14, which quickly overflows every integer type, so it is stored as a double.
    """
    warehouse = Warehouse(spark, source)
    harmonized = warehouse.table("harmonized_dataset").selectExpr(
        "*", "1L AS aliases", "1D AS copies"
    )
    report = build_legacy_report(warehouse, length).unionByName(harmonized)
    path = f"{resolve_output_folder(spark, output)}/published_report_as_written"
    return (
        PlainTable(spark, path, compression="zstd", **DOCUMENT_OPTIONS)
        .replace(report)
        .read()
    )
