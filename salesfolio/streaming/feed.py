"""Streaming ingestion and monitoring of the invoice feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from salesfolio.functions.amounts import exact_sum
from salesfolio.operators.grouping import union_by_name, aggregate_by
from salesfolio.sources.schemas import SCHEMAS
from salesfolio.sources.scratch import stage
from salesfolio.sources.tables import PlainTable
from salesfolio.sources.warehouse import Warehouse
from salesfolio.streaming.job import StreamJob

WINDOW_DAYS = 7
LATE_THRESHOLD_DAYS = 2
_LOAD_DAY_PARTITIONS = 4

_OUTCOME_EXPR = """CASE WHEN fiscal_month IS NULL THEN 'no_date'
                   WHEN has_customer IS NULL THEN 'no_customer'
                   WHEN extended_price IS NULL OR qty_shipped IS NULL THEN 'no_amount'
                   ELSE 'stored' END"""


class IngestStream(StreamJob):
    """Writes valid invoice lines partitioned by fiscal month, quarantines invalid ones, and drops exact duplicates.

    Keeping every line in the state store would double the storage. A duplicate has the same load date as its original,
    so each batch is instead anti-joined against the stored lines within its load date range.
    Each batch overwrites its own partitions, so retries are idempotent.
    """

    def __init__(self, warehouse: Warehouse, output: str):
        super().__init__(warehouse, output)
        self.lines = PlainTable(
            self.spark,
            f"{output}/invoice_lines",
            partition_by=["fiscal_month", "batch"],
        )
        self.quarantine = PlainTable(
            self.spark, f"{output}/invoice_quarantine", partition_by=["batch"]
        )

    def transform(self, stream_warehouse: Warehouse) -> DataFrame:
        return stream_warehouse.table("fact_sales").selectExpr(
            "*", "to_date(loaded_at) AS load_date"
        )

    def _with_outcome(self, lines_df: DataFrame) -> DataFrame:
        enriched_df = self.warehouse.attach(
            lines_df, "invoice_date_key", "date_fiscal_yyyymm AS fiscal_month"
        )
        enriched_df = self.warehouse.attach(
            enriched_df, "customer_key", "true AS has_customer"
        )
        return enriched_df.selectExpr(
            *lines_df.columns, "fiscal_month", f"{_OUTCOME_EXPR} AS outcome"
        )

    def _unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct lines of ``batch_df`` that no earlier batch has stored, with their validation outcome."""
        lines_df = self._with_outcome(batch_df).distinct()
        tables = [table for table in (self.lines, self.quarantine) if table.exists()]
        min_date, max_date = (
            batch_df.selectExpr("min(load_date)", "max(load_date)").first()
            if tables
            else (None, None)
        )
        if min_date is None:
            return lines_df
        existing_df = union_by_name(table.read() for table in tables)
        existing_df = existing_df.filter(
            f"batch < {batch_id:d} AND load_date BETWEEN '{min_date}' AND '{max_date}'"
        )
        join_condition = expr(
            " AND ".join(
                f"new.{column} <=> old.{column}" for column in SCHEMAS["fact_sales"]
            )
        )
        return lines_df.alias("new").join(
            existing_df.alias("old"), join_condition, "left_anti"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_lines_df = stage(self._unseen(batch_df, batch_id), "unseen").selectExpr(
            "*", f"{batch_id:d}L AS batch"
        )
        self.lines.overwrite_partitions(
            new_lines_df.filter("outcome = 'stored'").hint("rebalance", "fiscal_month")
        )
        self.quarantine.overwrite_partitions(
            new_lines_df.filter("outcome <> 'stored'").hint("rebalance")
        )

    def result(self) -> DataFrame:
        df = self.lines.read().unionByName(self.quarantine.read())
        return aggregate_by(
            df,
            ["outcome", "fiscal_month"],
            line_rows="count(*)",
            sls=exact_sum("extended_price"),
        )


class LoadMonitorStream(StreamJob):
    """Tracks volume, late lines and undated lines over sliding weekly windows of load time.

    The state has one row per load date. Windows are rolled up from those rows to avoid aggregating each line 7 times.
    """

    output_mode = "complete"

    def __init__(self, warehouse: Warehouse, output: str):
        super().__init__(warehouse, output)
        self._windows = PlainTable(self.spark, f"{output}/load_windows")

    def partitions(self) -> int:
        return _LOAD_DAY_PARTITIONS

    def transform(self, stream_warehouse: Warehouse) -> DataFrame:
        lines_df = stream_warehouse.attach(
            stream_warehouse.table("fact_sales"), "invoice_date_key", "dt"
        )
        return aggregate_by(
            lines_df.selectExpr("*", "to_date(loaded_at) AS load_date"),
            ["load_date"],
            line_rows="count(*)",
            sls="sum(extended_price)",
            undated_rows="count_if(dt IS NULL)",
            late_rows=f"count_if(datediff(load_date, dt) > {LATE_THRESHOLD_DAYS})",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        exploded_df = batch_df.selectExpr(
            "*", f"explode(sequence(0, {WINDOW_DAYS - 1})) AS day_of_window"
        )
        windows_df = aggregate_by(
            exploded_df.selectExpr(
                "*", "date_sub(load_date, day_of_window) AS window_start"
            ),
            ["window_start"],
            line_rows="sum(line_rows)",
            sls=exact_sum("sls"),
            undated_rows="sum(undated_rows)",
            late_rows="sum(late_rows)",
        )
        self._windows.replace(windows_df)

    def result(self) -> DataFrame:
        return self._windows.read()


def stream_sales_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Ingest and deduplicate invoice lines, and return a summary of the stored and quarantined lines."""
    return IngestStream.run(spark, source, output, landing)


def stream_load_monitor(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Monitor the invoice feed's volume, late lines and undated lines over sliding weekly windows."""
    return LoadMonitorStream.run(spark, source, output, landing)
