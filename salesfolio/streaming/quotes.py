"""Streaming quote conversion: report quotes as they are won."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.insights.quotes import (
    OUTCOME_AGGREGATES,
    dated_invoice_lines,
    dated_quote_lines,
)
from salesfolio.operators.grouping import aggregate_by
from salesfolio.sources.merging import KeyedTable
from salesfolio.sources.scratch import stage
from salesfolio.sources.warehouse import Warehouse
from salesfolio.streaming.job import StreamJob
from salesfolio.streaming.state import RUNNING_SUMS_SETTINGS, running_sums

# Orders whose numbers differ only in the last two characters tend to arrive together, so they share a state row.
_ORDER_PREFIX_EXPR = "left(order_no, length(order_no) - 2)"


class WonQuotesStream(StreamJob):
    """Matches the quote stream to the invoice stream, regardless of arrival order.

    A stream-stream join would retain every line indefinitely and could not retract a match when a late quote line
    shifts the 90-day window. Instead, the state holds both streams' sums per order and day, and the orders affected
    by a micro-batch are re-evaluated from it. Won quotes are partitioned by quote quarter, so a micro-batch mostly
    rewrites only the latest partitions.
    """

    feeds = ("fact_orders", "fact_sales")
    output_mode = "update"
    settings = RUNNING_SUMS_SETTINGS

    def __init__(self, warehouse: Warehouse, output: str):
        super().__init__(warehouse, output)
        self._won = KeyedTable(
            self.spark,
            f"{output}/won_quotes",
            ["order_no"],
            "year(quoted) * 10 + quarter(quoted)",
        )

    def transform(self, warehouse: Warehouse) -> DataFrame:
        quotes = dated_quote_lines(warehouse).selectExpr("order_no", "dt AS quote_date")
        invoices = dated_invoice_lines(warehouse).selectExpr(
            "order_no",
            "dt AS invoice_date",
            "CAST(extended_price AS DECIMAL(22, 4)) AS billed",
        )
        return running_sums(
            invoices.unionByName(quotes, allowMissingColumns=True),
            _ORDER_PREFIX_EXPR,
            ["billed"],
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_df = batch_df.selectExpr(
            "*", "min(quote_date) OVER (PARTITION BY order_no) AS quoted"
        )
        daily_df = stage(daily_df.filter("quoted IS NOT NULL"), "batch")
        won_df = aggregate_by(
            daily_df, ["order_no", "quoted"], **OUTCOME_AGGREGATES
        ).filter("first_invoiced IS NOT NULL")
        # An order may be stored under any of its quote dates, depending on which was earliest when last evaluated.
        self._won.upsert(
            won_df,
            keys=daily_df.selectExpr("order_no", "quote_date AS quoted").dropna(),
        )

    def result(self) -> DataFrame:
        return self._won.read()


def stream_quote_conversion(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Match incoming quotes to incoming invoices and return the quotes won so far."""
    return WonQuotesStream.run(spark, source, output, landing)
