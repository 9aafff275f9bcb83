"""The report's timeframes (YTD and MTD) and its category rollup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from salesfolio.sources.warehouse import Warehouse

# Reserved category codes: the total across categories, and items not yet assigned a category.
TOTAL = "all"
UNASSIGNED = "0"

# Timeframe codes mapped to their captions on the report page.
TIMEFRAME_CAPTIONS = {"fm": "MTD", "fy": "YTD"}


def explode_timeframes(df: DataFrame) -> DataFrame:
    """Explode each row into one row per applicable timeframe ``tf``, with ``is_current`` flagging its period.

    Every row in the fiscal window belongs to the year to date, and rows with a non-null ``fm`` also belong to
    the month to date. A single aggregation can then compute both timeframes and both periods.
    """
    timeframe_expr = "explode(if(fm IS NULL, array('fy'), array('fy', 'fm'))) AS tf"
    is_current_expr = "if(tf = 'fy', fy = 'CY', fm = 'CYFM') AS is_current"
    return df.selectExpr("*", timeframe_expr).selectExpr("*", is_current_expr)


def with_total_category(df: DataFrame) -> DataFrame:
    """Duplicate each row under the category 'all', so that the next aggregation also yields the total.

    This acts as a rollup over ``cat`` that preserves the partitioning of ``df`` and keeps null categories
    distinct from the total.
    """
    return df.withColumn("cat", expr(f"explode(array(cat, '{TOTAL}'))"))


def fiscal_window(spark: SparkSession, source: str) -> DataFrame:
    """Return the days of the current and prior fiscal year to date, the date range for all report metrics."""
    return Warehouse(spark, source).calendar.window
