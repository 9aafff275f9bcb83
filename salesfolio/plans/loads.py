"""Loads that write valid rows and quarantine invalid rows with a reason instead of failing."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.amounts import exact_sum
from salesfolio.functions.text import fold_ascii
from salesfolio.operators.grouping import aggregate_by
from salesfolio.report.sales import aggregate_sales_base, window_lines
from salesfolio.sources.scratch import resolve_output_folder, stage, staging_scope
from salesfolio.sources.tables import PlainTable
from salesfolio.sources.warehouse import Warehouse

_IS_ACCEPTED = "status IN ('active', 'idle')"

# Predicates that detect violations of downstream column limits. The first match determines the outcome.
LIMIT_VIOLATION_CONDITIONS = {
    "account": "length(ship_to_id) > 10 OR length(customer_id) > 10",
    "order": "length(order_no) > 10",
    "category": "length(cat) > 3 OR length(rcat) > 10",
    "item": "length(item_id) > 25",
    "vendor": "vendor_id = '' OR vendor_id RLIKE '[^0-9]'",
    "amount": "abs(sls) >= 100000000",
}


def classify_list_entries(warehouse: Warehouse) -> DataFrame:
    """Return each distinct report list entry with its status and number of matching accounts."""
    customers = warehouse.table("dim_customer").filter("trim(legacy_customer) <> ''")
    buyers = (
        window_lines(warehouse).selectExpr("customer_key", "true AS bought").distinct()
    )
    exact_matches = aggregate_by(
        customers.join(buyers, "customer_key", "left").withColumnRenamed(
            "legacy_customer", "customer"
        ),
        ["customer"],
        bought="max(bought)",
        accounts="count(DISTINCT ship_to_id)",
    )
    normalized_ids = customers.selectExpr(
        f"{fold_ascii('legacy_customer')} AS folded", "true AS is_near"
    ).distinct()
    entries = aggregate_by(
        warehouse.table("report_list"), ["customer"], entries="count(*)"
    )
    status_expr = """CASE WHEN coalesce(folded, '') = '' THEN 'blank'
                     WHEN bought THEN 'active'
                     WHEN accounts > 0 THEN 'idle'
                     WHEN is_near THEN 'near'
                     ELSE 'unknown' END"""
    return (
        entries.selectExpr("*", f"{fold_ascii('customer')} AS folded")
        .join(exact_matches, "customer", "left")
        .join(normalized_ids, "folded", "left")
        .selectExpr(
            "customer",
            "entries",
            f"{status_expr} AS status",
            "coalesce(accounts, 0) AS accounts",
        )
    )


@staging_scope()
def report_list_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Split the manually maintained report list into accepted and rejected tables and return their union.

    The status tells the list's owners why an entry produces no report: it is ``blank``, ``unknown``, only a
    ``near`` match (differing in case or padding), or its accounts are ``idle`` in both years.
    """
    output = resolve_output_folder(spark, output)
    entries = stage(classify_list_entries(Warehouse(spark, source)), "list")
    accepted_table = PlainTable(spark, f"{output}/report_list_accepted").replace(
        entries.filter(_IS_ACCEPTED)
    )
    rejected_table = PlainTable(spark, f"{output}/report_list_rejected").replace(
        entries.filter(f"NOT {_IS_ACCEPTED}")
    )
    return accepted_table.read().unionByName(rejected_table.read())


@staging_scope()
def sales_base_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the sales base by fiscal month, quarantine rows that violate column limits, and summarize both tables."""
    output = resolve_output_folder(spark, output)
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{outcome}'"
        for outcome, condition in LIMIT_VIOLATION_CONDITIONS.items()
    )
    sales_base = aggregate_sales_base(Warehouse(spark, source)).selectExpr(
        "*",
        "yyyy || mm AS fiscal_month",
        f"CASE {when_clauses} ELSE 'loaded' END AS outcome",
    )
    sales_base = stage(sales_base, "base")
    sales_table = PlainTable(
        spark, f"{output}/sales_base", partition_by=["fiscal_month"]
    )
    sales_table.replace(
        sales_base.filter("outcome = 'loaded'")
        .drop("outcome")
        .hint("rebalance", "fiscal_month")
    )
    quarantine_table = PlainTable(spark, f"{output}/sales_base_quarantine").replace(
        sales_base.filter("outcome <> 'loaded'")
    )
    return aggregate_by(
        sales_table.read()
        .selectExpr("*", "'loaded' AS outcome")
        .unionByName(quarantine_table.read()),
        ["fy", "mm", "outcome"],
        base_rows="count(*)",
        qty="coalesce(sum(qty), 0)",
        sls=exact_sum("sls"),
    )
