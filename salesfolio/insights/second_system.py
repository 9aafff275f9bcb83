"""Metrics across both order systems. The second system supplies precomputed report rows with JSON string sections."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.amounts import sum_rounded_to_cents
from salesfolio.functions.json_text import parse_array
from salesfolio.operators.grouping import aggregate_by
from salesfolio.operators.joins import join_lookup
from salesfolio.report.accounts import get_account_identities, get_credit_records
from salesfolio.report.assembly import ORIGIN
from salesfolio.report.kpis import compare_spend
from salesfolio.report.sales import get_sales_at_grain
from salesfolio.sources.scratch import resolve_output_folder
from salesfolio.sources.tables import PlainTable
from salesfolio.sources.warehouse import Warehouse

ITEM_SECTIONS = ("item_sls", "item_qty", "returns")

_ITEM_SCHEMA = """struct<tf: string, cat: string, vendor: string, item: string, itemdesc: string,
    slscy: decimal(20, 2), slspy: decimal(20, 2), slsvar: decimal(20, 2), qtycy: bigint, qtypy: bigint>"""
_SPEND_SCHEMA = (
    "struct<tf: string, cat: string, cy: decimal(20, 2), py: decimal(20, 2)>"
)
_CREDIT_SCHEMA = (
    "struct<credit: decimal(20, 2), creditterms: string, pastdue: decimal(20, 2)>"
)


def harmonized_items_unpack(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse the second system's item lists into typed rows, writing malformed sections to a quarantine table."""
    harmonized = Warehouse(spark, source).table("harmonized_dataset")
    sections = harmonized.unpivot(
        ["origin", "ship_to_id", "legacy_customer"],
        list(ITEM_SECTIONS),
        "section",
        "text",
    )
    items_expr = parse_array("text", _ITEM_SCHEMA)
    quarantine = PlainTable(
        spark, f"{resolve_output_folder(spark, output)}/unreadable_sections"
    )
    quarantine.replace(sections.filter(f"text IS NOT NULL AND {items_expr} IS NULL"))
    exploded = sections.selectExpr(
        "origin", "legacy_customer", "section", f"posexplode({items_expr})"
    )
    return exploded.selectExpr(
        "origin", "legacy_customer", "section", "pos + 1 AS pos", "col.*"
    )


def combined_customer_spend(spark: SparkSession, source: str) -> DataFrame:
    """Sum each legacy customer's spend across both order systems, deduplicating the second system's rows."""
    warehouse = Warehouse(spark, source)
    primary = compare_spend(get_sales_at_grain(warehouse, "cat")).join(
        get_account_identities(warehouse), "cust"
    )
    harmonized = (
        warehouse.table("harmonized_dataset")
        .selectExpr("origin", "ship_to_id", "legacy_customer", "spend")
        .distinct()
        .selectExpr(
            "origin",
            "legacy_customer",
            f"inline({parse_array('spend', _SPEND_SCHEMA)})",
        )
    )
    combined = harmonized.unionByName(
        primary.selectExpr(
            f"'{ORIGIN}' AS origin", "legacy_customer", "tf", "cat", "cy", "py"
        )
    )
    return aggregate_by(
        combined.filter("legacy_customer IS NOT NULL"),
        ["legacy_customer", "tf", "cat"],
        cy=sum_rounded_to_cents("cy"),
        py=sum_rounded_to_cents("py"),
        origins="count(DISTINCT origin)",
    )


def account_credit_both_systems(spark: SparkSession, source: str) -> DataFrame:
    """Return each reported account's distinct credit records from both order systems. Neither takes precedence."""
    warehouse = Warehouse(spark, source)
    harmonized = warehouse.table("harmonized_dataset").selectExpr(
        "ship_to_id", "origin", f"inline({parse_array('cust_data', _CREDIT_SCHEMA)})"
    )
    records = harmonized.unionByName(
        get_credit_records(warehouse).selectExpr("*", f"'{ORIGIN}' AS origin")
    )
    report_accounts = get_sales_at_grain(warehouse).select("cust").distinct()
    return join_lookup(
        records.withColumnRenamed("ship_to_id", "cust"),
        report_accounts,
        "cust",
        "left_semi",
    ).distinct()
