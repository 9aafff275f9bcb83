"""Quote conversion and aging."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.amounts import exact_sum, sum_rounded_to_cents
from salesfolio.operators.grouping import aggregate_by
from salesfolio.report.documents import IS_QUOTE
from salesfolio.sources.warehouse import Warehouse

# A quote is won if its order number is invoiced within this many days.
WIN_WINDOW_DAYS = 90

# Aging bands for quote follow-up, mapped to their inclusive upper bound in days.
AGE_BANDS = {"0-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BAND = "91+"

_IN_WIN_WINDOW = f"datediff(invoice_date, quoted) BETWEEN 0 AND {WIN_WINDOW_DAYS}"

# Aggregate expressions over the (quoted, invoice_date, billed) rows of one quote.
OUTCOME_AGGREGATES = {
    "first_invoiced": f"min(invoice_date) FILTER (WHERE {_IN_WIN_WINDOW})",
    "invoiced": exact_sum("billed", _IN_WIN_WINDOW),
}


def dated_quote_lines(warehouse: Warehouse) -> DataFrame:
    """Return quote lines from all years that have a calendar date ``dt``."""
    return warehouse.attach(
        warehouse.table("fact_orders").filter(IS_QUOTE),
        "order_date_key",
        "dt",
        how="inner",
    )


def dated_invoice_lines(warehouse: Warehouse) -> DataFrame:
    """Return invoice lines that have an order number and a calendar date ``dt``."""
    lines = warehouse.table("fact_sales").filter("order_no IS NOT NULL")
    return warehouse.attach(lines, "invoice_date_key", "dt", how="inner")


def with_outcome(warehouse: Warehouse, quotes: DataFrame) -> DataFrame:
    """Add the ``won``, ``first_invoiced`` and ``invoiced`` columns to ``quotes``.

    Expects one row per ``order_no`` with its quote date in ``quoted``. Invoices are pre-aggregated by order and
    day, so even the largest order contributes few rows to the join.
    """
    daily_invoices = aggregate_by(
        dated_invoice_lines(warehouse), ["order_no", "dt"], billed="sum(extended_price)"
    )
    joined = quotes.join(
        daily_invoices.withColumnRenamed("dt", "invoice_date"), "order_no", "left"
    )
    outcomes = aggregate_by(joined, quotes.columns, **OUTCOME_AGGREGATES)
    return outcomes.selectExpr(
        *quotes.columns, "first_invoiced IS NOT NULL AS won", *OUTCOME_AGGREGATES
    )


def quote_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each quote was invoiced within 90 days, with its first invoice date and invoiced amount."""
    warehouse = Warehouse(spark, source)
    quotes = aggregate_by(
        dated_quote_lines(warehouse),
        ["order_no"],
        cust="min(customer_id)",
        quoted="min(dt)",
        quote_lines="count(DISTINCT line_no)",
    )
    return with_outcome(warehouse, quotes)


def quote_aging(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate uninvoiced quotes by employee and age band, using the latest amount of each revised line."""
    warehouse = Warehouse(spark, source)
    today = warehouse.calendar.days_ago(0)
    latest_lines = aggregate_by(
        dated_quote_lines(warehouse).filter(f"dt <= {today}"),
        ["order_no", "line_no"],
        pid_key="min(pid_key)",
        latest="max(struct(dt, qty_ordered))",
    )
    quotes = aggregate_by(
        latest_lines,
        ["order_no"],
        pid_key="min(pid_key)",
        age=f"datediff({today}, max(latest.dt))",
        amount="sum(latest.qty_ordered)",
    )
    open_quotes = quotes.join(
        warehouse.table("fact_sales").select("order_no").distinct(),
        "order_no",
        "left_anti",
    )
    cases = " ".join(
        f"WHEN age <= {max_age} THEN '{band}'" for band, max_age in AGE_BANDS.items()
    )
    band_totals = aggregate_by(
        open_quotes.selectExpr("*", f"CASE {cases} ELSE '{OLDEST_BAND}' END AS band"),
        ["pid_key", "band"],
        quotes="count(*)",
        amount=sum_rounded_to_cents("amount"),
    )
    enriched = warehouse.attach(band_totals, "pid_key", "emp_name AS tknby")
    return enriched.selectExpr("pid_key", "band", "tknby", "quotes", "amount")
