"""Projects as listed in the legacy report."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.operators.grouping import aggregate_by
from salesfolio.report.documents import (
    IS_PROJECT,
    LINE_DETAILS,
    get_current_year_lines,
    explode_lines_by_timeframe,
)
from salesfolio.sources.warehouse import Warehouse


def read_legacy_project_lines(warehouse: Warehouse) -> DataFrame:
    """Return the deduplicated union of project lines by paying customer and by account and home branch."""
    projects = warehouse.table("fact_orders").filter(IS_PROJECT)
    with_home_branch = warehouse.attach(
        projects.drop("customer_id", "location_key"),
        "customer_key",
        "ship_to_id AS customer_id",
        "location_key",
    )
    by_account = aggregate_by(
        get_current_year_lines(warehouse, with_home_branch),
        ["cust", "fm", *LINE_DETAILS],
        dt="max(dt)",
    )
    return explode_lines_by_timeframe(
        get_current_year_lines(warehouse, projects).unionByName(by_account).distinct()
    )


def open_projects_as_written(spark: SparkSession, source: str) -> DataFrame:
    """List projects, including revisions, by account and home branch as well as by customer and order branch."""
    return read_legacy_project_lines(Warehouse(spark, source))
