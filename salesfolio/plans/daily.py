"""The daily pipeline from the warehouse to the published table."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.json_text import element_count
from salesfolio.operators.grouping import aggregate_by
from salesfolio.plans.publishing import (
    MONTH_TABLE,
    PUBLISHED_TABLE,
    REPORT_TABLE,
    TREND_TABLE,
    delivered_rows,
    published_rows,
    report_table,
)
from salesfolio.quality.validation import check_schemas
from salesfolio.report.assembly import build_report
from salesfolio.report.staging import ReportSales
from salesfolio.report.toplists import LIST_LENGTH
from salesfolio.report.trend import TrendGrid
from salesfolio.sources.changes import source_state
from salesfolio.sources.schemas import SECTION_COLUMNS
from salesfolio.sources.scratch import resolve_output_folder, stage, staging_scope
from salesfolio.sources.tables import NamedTable, PlainTable
from salesfolio.sources.warehouse import Warehouse


class DailyRun:
    """A single daily run. The constructor validates the schemas and calendar; nothing is written until ``run``.

    A run is identified by its business day, its list length and the state of the source files. Every table
    records the run that wrote it, so a restart skips completed tables and new source data triggers a full rebuild.
    If ``schema`` is given, the tables are registered in the catalog and replaced without downtime for readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        length: int = LIST_LENGTH,
        schema: str | None = None,
    ):
        self._warehouse = Warehouse(spark, source)
        self._output = output
        self._length = length
        self._schema = schema
        check_schemas(self._warehouse)
        self._delivered = delivered_rows(self._warehouse)
        self.name = f"{self._warehouse.calendar.last_business_day} top {length} of {source_state(self._warehouse)}"

    def table(self, name: str) -> PlainTable | NamedTable:
        return report_table(self._warehouse.spark, self._output, name, self._schema)

    @staging_scope()
    def run(self, publish: bool = True) -> list[str]:
        """Write the tables that this run has not written yet, and return their names.

        With ``publish=False`` the run stops after writing the report dataset, and the web shop keeps reading
        the previously published table until the run is restarted.
        """
        get_sales = cache(lambda: ReportSales(self._warehouse))
        get_grid = cache(lambda: TrendGrid(self._warehouse))
        get_trend_sums = cache(
            lambda: stage(get_sales().from_days(get_grid().sums), "trend-sums")
        )
        steps = {
            MONTH_TABLE: lambda: get_grid().month_starts(),
            TREND_TABLE: lambda: get_grid().as_rows(get_trend_sums()),
            REPORT_TABLE: lambda: build_report(
                self._warehouse, self._length, get_sales(), get_trend_sums()
            ),
        }
        if publish:
            steps[PUBLISHED_TABLE] = lambda: published_rows(
                self.table(REPORT_TABLE).read(), self._delivered
            )
        pending = [name for name in steps if not self.table(name).holds(self.name)]
        for name in pending:
            self.table(name).replace(steps[name](), self.name)
        return pending


def describe_published(published_df: DataFrame) -> DataFrame:
    """Count total rows, unparseable rows, empty rows and elements per origin and section."""
    section_sizes = ", ".join(
        f"'{name}', {element_count(name)}" for name in SECTION_COLUMNS
    )
    return aggregate_by(
        published_df.selectExpr(
            "origin", f"explode(map({section_sizes})) AS (section, size)"
        ),
        ["origin", "section"],
        report_rows="count(*)",
        unreadable="count_if(size IS NULL)",
        empty_rows="count_if(size = 0)",
        elements="coalesce(sum(size), 0)",
    )


def daily_report_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Run the full report, then read back the published table and summarise it.

    The run is stopped before publishing and then restarted. The restart checks the sources again, so
    a report whose sources changed during the build is rebuilt before it is published.
    """
    output = resolve_output_folder(spark, output)
    DailyRun(spark, source, output, length).run(publish=False)
    restarted_run = DailyRun(spark, source, output, length)
    restarted_run.run()
    return describe_published(restarted_run.table(PUBLISHED_TABLE).read())
