"""Metric checks for late-arriving invoices, price outliers and reconciliation across report sections."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.amounts import cents, exact_sum, magnitude_band
from salesfolio.operators.grouping import aggregate_by
from salesfolio.operators.joins import join_lookup
from salesfolio.report.kpis import period_sums, aggregate_total_spend
from salesfolio.report.periods import TOTAL
from salesfolio.report.sales import get_account_sales
from salesfolio.report.toplists import VENDORS, rank_list
from salesfolio.report.trend import TrendGrid
from salesfolio.sources.scratch import frees_intermediates, stage
from salesfolio.sources.warehouse import Warehouse

# A month is closed this many days after its last day.
CLOSING_DAYS = 1

# Outliers differ from the item's median price by more than this factor. Items need at least MIN_PRICED_LINES lines.
OUTLIER_FACTOR = 5
MIN_PRICED_LINES = 20


def late_posting_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much late-arriving invoices changed each fiscal month's sales after month-end close."""
    warehouse = Warehouse(spark, source)
    month_end_expr = "max(dt) OVER (PARTITION BY date_fiscal_yyyymm) AS month_end"
    date_exprs = ("dt", "date_fiscal_yyyymm AS fiscal_month", month_end_expr)
    lines = warehouse.attach(
        warehouse.table("fact_sales"), "invoice_date_key", *date_exprs, how="inner"
    )
    is_late = f"datediff(to_date(loaded_at), month_end) > {CLOSING_DAYS}"
    return aggregate_by(
        warehouse.attach(lines, "product_group_key", "cat"),
        ["fiscal_month", "cat"],
        line_rows="count(*)",
        sls=exact_sum("extended_price"),
        late_rows=f"count_if({is_late})",
        late_sls=exact_sum("extended_price", is_late),
        max_delay="max(datediff(to_date(loaded_at), dt))",
    )


@frees_intermediates
def report_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each account's total spend against its chart, trend and vendor section totals.

    Differences are expected from rounding, weekend sales, prior-year-only categories and top-N truncation.
    """
    warehouse = Warehouse(spark, source)
    columns = ("cust", "date_id", "fy", "fm", "cat", "vendor_id", "qty", "sls")
    sales = stage(
        get_account_sales(warehouse, "cat", "vendor_id").selectExpr(*columns), "sales"
    )
    keys = ["cust", "tf"]
    section_totals = (
        aggregate_by(
            period_sums(sales).filter("bought"),
            keys,
            chart_cy="sum(slscy)",
            chart_py="sum(slspy)",
        ),
        aggregate_by(
            TrendGrid(warehouse, by_category=False).sums(sales),
            keys,
            trend_cy="sum(cy)",
            trend_py="sum(py)",
        ),
        aggregate_by(
            rank_list(sales, VENDORS).filter(f"cat = '{TOTAL}'"),
            keys,
            vendor_cy="sum(slscy)",
        ),
    )
    totals = aggregate_total_spend(sales)
    for section in section_totals:
        totals = totals.join(section, keys, "left")
    gap_exprs = (
        f"{cents(f'{period} - coalesce({section}_{period}, 0)')} AS {section}_gap_{period}"
        for section, period in (
            ("chart", "cy"),
            ("chart", "py"),
            ("trend", "cy"),
            ("trend", "py"),
            ("vendor", "cy"),
        )
    )
    return stage(totals.selectExpr(*keys, "cy", "py", *gap_exprs), "gaps")


def _find_median_bands(prices: DataFrame) -> DataFrame:
    """Return the price bounds of the band containing each item's median, and the median's rank (``place``) in it."""
    bands = aggregate_by(
        prices.selectExpr("*", f"{magnitude_band('unit_price')} AS band"),
        ["item_id", "band"],
        n="count(*)",
        lowest="min(unit_price)",
        highest="max(unit_price)",
    )
    cumulative_counts = bands.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY item_id ORDER BY band) - n AS below",
        "sum(n) OVER (PARTITION BY item_id) AS total",
    )
    with_median_rank = cumulative_counts.filter(
        f"total >= {MIN_PRICED_LINES}"
    ).selectExpr("*", "(total + 1) DIV 2 - below AS place")
    return with_median_rank.filter("place BETWEEN 1 AND n").selectExpr(
        "item_id", "lowest", "highest", "place"
    )


@frees_intermediates
def price_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find invoice lines whose unit price is an outlier relative to the item's exact lower median.

    To avoid sorting all of an item's lines in one task, a histogram locates the narrow band containing the
    median. Only lines in that band and candidate outliers are kept for the exact comparison.
    """
    lines = Warehouse(spark, source).table("fact_sales")
    prices = lines.filter(
        "item_id IS NOT NULL AND qty_shipped > 0 AND extended_price > 0"
    ).selectExpr(
        "invoice_line_id",
        "item_id",
        "CAST(extended_price / qty_shipped AS DECIMAL(12, 4)) AS unit_price",
    )
    in_band = "unit_price BETWEEN lowest AND highest"
    outlier_template = (
        f"unit_price > {OUTLIER_FACTOR} * {{}} OR {OUTLIER_FACTOR} * unit_price < {{}}"
    )
    with_median_band = join_lookup(
        prices, stage(_find_median_bands(prices), "bands"), "item_id"
    )
    filtered_prices = stage(
        with_median_band.filter(
            f"{in_band} OR {outlier_template.format('lowest', 'highest')}"
        ),
        "prices",
    )
    medians = (
        aggregate_by(
            filtered_prices.filter(in_band),
            ["item_id", "place", "unit_price"],
            n="count(*)",
        )
        .selectExpr(
            "*", "sum(n) OVER (PARTITION BY item_id ORDER BY unit_price) AS reached"
        )
        .filter("reached - n < place AND place <= reached")
        .selectExpr("item_id", "unit_price AS usual_price")
    )
    outlier_candidates = join_lookup(
        filtered_prices.filter(f"NOT ({in_band})"), medians, "item_id"
    )
    return outlier_candidates.filter(
        outlier_template.format("usual_price", "usual_price")
    ).selectExpr(
        "invoice_line_id",
        "item_id",
        "unit_price",
        "usual_price",
        "if(unit_price > usual_price, 'high', 'low') AS side",
    )
