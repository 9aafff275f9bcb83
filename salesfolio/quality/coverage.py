"""Coverage checks for unreported sales, misrouted documents and ambiguous account IDs."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.amounts import exact_sum
from salesfolio.operators.grouping import union_by_name, aggregate_by
from salesfolio.operators.joins import join_lookup
from salesfolio.report.accounts import get_account_identities, get_reported_customers
from salesfolio.report.assembly import ORIGIN, paying_customer_expr
from salesfolio.report.documents import project_lines, get_quote_lines
from salesfolio.report.sales import (
    get_sales_at_grain,
    get_listed_customers,
    window_lines,
)
from salesfolio.sources.warehouse import Warehouse


def sales_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each year's year-to-date sales by report coverage, including the reason for any exclusion.

    Investigate ``unlisted_alias`` results: the account gets a report, but these sales were booked against
    another of its customer rows that is not on the report list, so the report understates its spend.
    """
    warehouse = Warehouse(spark, source)
    customer_sales = aggregate_by(
        window_lines(warehouse),
        ["customer_key", "fy"],
        line_rows="count(*)",
        sls="sum(extended_price)",
    )
    listed_customers = get_listed_customers(warehouse).selectExpr(
        "customer_key", "true AS listed"
    )
    enriched_sales = customer_sales.join(
        warehouse.table("dim_customer"), "customer_key", "left"
    ).join(listed_customers, "customer_key", "left")
    account_sales = aggregate_by(
        enriched_sales,
        ["ship_to_id", "fy", "listed"],
        line_rows="sum(line_rows)",
        sls="sum(sls)",
    )
    coverage_expr = """CASE WHEN ship_to_id IS NULL THEN 'unknown_customer'
                       WHEN listed THEN 'reported'
                       WHEN max(listed) OVER (PARTITION BY ship_to_id) THEN 'unlisted_alias'
                       ELSE 'unlisted_account' END"""
    return aggregate_by(
        account_sales.selectExpr("*", f"{coverage_expr} AS coverage"),
        ["fy", "coverage"],
        accounts="count(ship_to_id)",
        line_rows="sum(line_rows)",
        sls=exact_sum("sls"),
    )


def misrouted_documents(spark: SparkSession, source: str) -> DataFrame:
    """Find accounts whose reports show another customer's quotes and projects, or omit their own.

    The report joins these lines on the account number prefix, which does not always match the paying customer.
    """
    warehouse = Warehouse(spark, source)
    documents = union_by_name(
        [get_quote_lines(warehouse), project_lines(warehouse)]
    ).filter("tf = 'fy'")
    line_counts = aggregate_by(documents, ["cust"], lines="count(*)")
    id_exprs = (
        "ship_to_id",
        "customer_id",
        f"{paying_customer_expr('ship_to_id')} AS shown_customer_id",
    )
    accounts = (
        get_reported_customers(warehouse)
        .selectExpr(*id_exprs)
        .filter("customer_id <> shown_customer_id")
        .distinct()
    )
    all_customers = warehouse.table("dim_customer").selectExpr(*id_exprs)
    for join_key, count_column in (
        ("customer_id", "missing_lines"),
        ("shown_customer_id", "shown_lines"),
    ):
        accounts = join_lookup(
            accounts,
            line_counts.toDF(join_key, count_column),
            join_key,
            "left",
            skewed_like=all_customers,
        )
    affected_accounts = accounts.filter(
        "missing_lines IS NOT NULL OR shown_lines IS NOT NULL"
    ).fillna(0)
    return affected_accounts.select(
        "ship_to_id", "customer_id", "shown_customer_id", "missing_lines", "shown_lines"
    )


def ambiguous_published_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Find account and legacy numbers for which a web shop lookup would match multiple published rows."""
    warehouse = Warehouse(spark, source)
    reported_accounts = get_sales_at_grain(warehouse).select("cust").distinct()
    identities = get_account_identities(warehouse).join(reported_accounts, "cust")
    identities = identities.selectExpr(
        f"'{ORIGIN}' AS origin", "cust AS ship_to_id", "legacy_customer"
    )
    all_identities = identities.unionByName(
        warehouse.table("harmonized_dataset").select(identities.columns)
    )
    lookup_ids = all_identities.unpivot(
        "origin", ["ship_to_id", "legacy_customer"], "id_column", "id"
    ).filter("id IS NOT NULL")
    id_counts = aggregate_by(
        lookup_ids,
        ["id_column", "id"],
        report_rows="count(*)",
        origins="count(DISTINCT origin)",
    )
    return id_counts.filter("report_rows > 1")
