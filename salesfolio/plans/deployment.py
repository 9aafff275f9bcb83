"""Run the report with inputs and outputs in the session catalog, so that other tools can query them by name."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.amounts import sum_rounded_to_cents
from salesfolio.functions.json_text import element_count, parse_array
from salesfolio.functions.text import identifier
from salesfolio.operators.grouping import union_by_name, aggregate_by
from salesfolio.plans.daily import DailyRun
from salesfolio.plans.publishing import (
    MONTH_TABLE,
    PUBLISHED_TABLE,
    REPORT_TABLE,
    TREND_TABLE,
    delivered_rows,
    published_rows,
    report_table,
)
from salesfolio.report.assembly import build_report
from salesfolio.report.periods import TOTAL
from salesfolio.report.toplists import LIST_LENGTH
from salesfolio.sources.changes import source_state
from salesfolio.sources.registry import register_table, schema_or_default
from salesfolio.sources.schemas import SCHEMAS, SECTION_COLUMNS
from salesfolio.sources.scratch import resolve_output_folder, staging_scope
from salesfolio.sources.tables import NamedTable
from salesfolio.sources.warehouse import CATALOG_PREFIX, Warehouse

SOURCE_SCHEMA = "salesfolio_sources"

_PUBLISHED_SPEND = parse_array(
    "spend", "struct<tf: string, cat: string, cy: decimal(20, 2)>"
)


def register_sources(warehouse: Warehouse, schema: str = SOURCE_SCHEMA) -> str:
    """Register a folder's tables in ``schema`` without copying data, and return the catalog source string."""
    if warehouse.schema is not None:
        return warehouse.path
    for name in SCHEMAS:
        register_table(warehouse.spark, schema, name, warehouse.location(name))
    return f"{CATALOG_PREFIX}{schema}"


def _ytd_spend_expr(array_expr: str) -> str:
    totals_expr = f"filter({array_expr}, kpi -> kpi.tf = 'fy' AND kpi.cat = '{TOTAL}' AND kpi.cy IS NOT NULL)"
    sum_lambda = "(total, kpi) -> CAST(total + kpi.cy AS DECIMAL(30, 2))"
    return f"aggregate({totals_expr}, CAST(0 AS DECIMAL(30, 2)), {sum_lambda}) AS spend"


def describe_deployed(spark: SparkSession, schema: str) -> DataFrame:
    """Return row counts and year-to-date spend per table, origin and account, reading tables by catalog name."""
    projections = {
        MONTH_TABLE: [],
        TREND_TABLE: [
            "cust AS account",
            f"if(tf = 'fy' AND cat = '{TOTAL}', cy, 0) AS spend",
        ],
        REPORT_TABLE: ["origin", "ship_to_id AS account", _ytd_spend_expr("spend")],
        PUBLISHED_TABLE: [
            "origin",
            "ship_to_id AS account",
            _ytd_spend_expr(_PUBLISHED_SPEND),
        ],
    }
    df = union_by_name(
        spark.table(identifier(schema, name)).selectExpr(
            f"'{name}' AS table_name", *projections[name]
        )
        for name in projections
    )
    group_cols = ("table_name", "origin", "account")
    return aggregate_by(
        df, group_cols, table_rows="count(*)", ytd_spend=sum_rounded_to_cents("spend")
    )


def catalog_report_deploy(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    schema: str | None = None,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Run the report from catalog sources into four catalog tables, then read them by name and summarise them.

    Existing tables with the same names are replaced in ``schema``, which defaults to the session's current schema.
    Data files are written to ``output``. If ``source`` is a folder, it is first registered in the catalog.
    """
    schema = schema_or_default(spark, schema)
    DailyRun(
        spark,
        register_sources(Warehouse(spark, source)),
        resolve_output_folder(spark, output),
        length,
        schema,
    ).run()
    return describe_deployed(spark, schema)


def describe_published_version(published_df: DataFrame) -> DataFrame:
    """Return the row count, element count of parseable sections and year-to-date spend per origin and account."""
    elements_expr = " + ".join(
        f"coalesce({element_count(name)}, 0L)" for name in SECTION_COLUMNS
    )
    df = published_df.selectExpr(
        "origin",
        "ship_to_id",
        f"{elements_expr} AS elements",
        _ytd_spend_expr(_PUBLISHED_SPEND),
    )
    measures = {
        "report_rows": "count(*)",
        "elements": "sum(elements)",
        "ytd_spend": sum_rounded_to_cents("spend"),
    }
    return aggregate_by(df, ["origin", "ship_to_id"], **measures)


@staging_scope()
def prepare_edition(
    warehouse: Warehouse, table: NamedTable, run: str, length: int = LIST_LENGTH
) -> str:
    """Write the published rows as a new version of ``table``, or reuse one from an earlier attempt of this ``run``."""
    delivered = delivered_rows(warehouse)
    return table.prepared(run) or table.prepare(
        published_rows(build_report(warehouse, length), delivered), run
    )


def catalog_report_publish(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    schema: str | None = None,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Replace the published catalog table without interrupting readers, and summarise the new version."""
    warehouse = Warehouse(spark, source)
    table = report_table(
        spark, resolve_output_folder(spark, output), PUBLISHED_TABLE, schema or ""
    )
    version = prepare_edition(
        warehouse, table, f"top {length} of {source_state(warehouse)}", length
    )
    return describe_published_version(table.switch_to(version).read())
