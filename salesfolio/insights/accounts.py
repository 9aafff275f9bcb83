"""Account analytics: cohort retention, shared credit lines and account families."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.amounts import exact_sum, sum_rounded_to_cents
from salesfolio.operators.components import connected_components
from salesfolio.operators.grouping import aggregate_by
from salesfolio.operators.joins import join_lookup
from salesfolio.report.sales import get_sales_at_grain, get_purchase_history
from salesfolio.sources.scratch import frees_intermediates, stage
from salesfolio.sources.warehouse import Warehouse


def _month_index(yyyymm: str) -> str:
    return f"(CAST({yyyymm} AS BIGINT) DIV 100 * 12 + CAST({yyyymm} AS BIGINT) % 100)"


def account_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly active accounts and sales per cohort, where the cohort is the first invoiced month."""
    history = get_purchase_history(Warehouse(spark, source))
    monthly_sales = aggregate_by(
        history, ["ship_to_id", "fiscal_month"], sls="sum(extended_price)"
    )
    monthly_sales = monthly_sales.selectExpr(
        "*", "min(fiscal_month) OVER (PARTITION BY ship_to_id) AS cohort"
    )
    cohorts = aggregate_by(
        monthly_sales,
        ["cohort", "fiscal_month"],
        accounts="count(*)",
        sls=exact_sum("sls"),
    )
    return cohorts.selectExpr(
        "cohort",
        "fiscal_month",
        f"CAST({_month_index('fiscal_month')} - {_month_index('cohort')} AS INT) AS age",
        "accounts",
        "min_by(accounts, fiscal_month) OVER (PARTITION BY cohort) AS cohort_accounts",
        "sls",
    )


def credit_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Compare each credit line's limit with the past-due amounts and month-to-date spend of its accounts."""
    warehouse = Warehouse(spark, source)
    credit_records = warehouse.table("fact_credit").filter("custcredit_key IS NOT NULL")
    account_credit = aggregate_by(
        credit_records.distinct(),
        ["custcredit_key", "ship_to_id"],
        credit="max(credit_limit)",
        pastdue="sum(amount_paid)",
    )
    mtd_sales = (
        get_sales_at_grain(warehouse)
        .filter("fm = 'CYFM'")
        .withColumnRenamed("cust", "ship_to_id")
    )
    spend = aggregate_by(
        mtd_sales, ["ship_to_id"], mtd_spend=sum_rounded_to_cents("sls")
    )
    credit_lines = aggregate_by(
        join_lookup(
            account_credit, spend, "ship_to_id", "left", skewed_like=credit_records
        ),
        ["custcredit_key"],
        accounts="count(ship_to_id)",
        credit="max(credit)",
        pastdue=sum_rounded_to_cents("pastdue"),
        mtd_spend=sum_rounded_to_cents("mtd_spend"),
    )
    return credit_lines.selectExpr("*", "pastdue + mtd_spend > credit AS over_limit")


def _build_customer_edges(customers: DataFrame) -> DataFrame:
    """Build edges between customer ids that share an account or a legacy number.

    Each id links to the smallest id with the same value, which needs one edge per id instead of all pairs.
    """
    link_key_expr = "explode(array('account ' || ship_to_id, 'legacy ' || nullif(legacy_customer, ''))) AS shared"
    link_keys = customers.selectExpr("customer_id AS a", link_key_expr).filter(
        "shared IS NOT NULL"
    )
    min_ids = aggregate_by(link_keys, ["shared"], b="min(a)", largest="max(a)").filter(
        "b < largest"
    )
    return join_lookup(link_keys, min_ids, "shared").select("a", "b")


@frees_intermediates
def account_families(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts linked by shared customer ids or legacy numbers, so that merged businesses count as one."""
    warehouse = Warehouse(spark, source)
    customers = warehouse.table("dim_customer")
    components = connected_components(
        _build_customer_edges(customers)
    ).withColumnRenamed("node", "customer_id")
    ytd_sales = (
        get_sales_at_grain(warehouse)
        .filter("fy = 'CY'")
        .selectExpr("cust AS ship_to_id", "sls")
    )
    accounts = aggregate_by(
        customers, ["ship_to_id"], customer_id="min(customer_id)"
    ).join(
        aggregate_by(ytd_sales, ["ship_to_id"], sls="sum(sls)"), "ship_to_id", "left"
    )
    members = join_lookup(
        accounts, components, "customer_id", "left", skewed_like=customers
    )
    members = stage(
        members.selectExpr(
            "ship_to_id", "sls", "coalesce(component, customer_id) AS kin"
        ),
        "members",
    )
    families = aggregate_by(
        members,
        ["kin"],
        family="min(ship_to_id)",
        family_size="count(*)",
        family_spend=exact_sum("sls"),
    )
    return join_lookup(members, families, "kin").selectExpr(
        "ship_to_id", "family", "family_size", "family_spend"
    )
