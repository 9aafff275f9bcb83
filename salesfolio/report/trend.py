"""Gap-filled year-over-year sales trends: by weekday for the month to date and by month for the year to date.

All accounts share the same grid of chart slots, and most slots are empty. Only populated slots are shuffled;
gaps are zero-filled afterwards from a literal copy of the grid, so the dense trend is never joined or shuffled.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, lit

from salesfolio.functions.amounts import cents, get_money_representation
from salesfolio.functions.text import literal
from salesfolio.operators.grouping import aggregate_by
from salesfolio.operators.sizing import repartition_by_keys
from salesfolio.report.kpis import period_sales_aggregates
from salesfolio.report.labels import get_category_codes
from salesfolio.report.periods import TOTAL, UNASSIGNED, with_total_category
from salesfolio.report.sales import get_account_sales
from salesfolio.sources.calendar import CURRENT, PRIOR
from salesfolio.sources.warehouse import Warehouse

MONDAY_TO_FRIDAY = range(2, 7)

_ELEMENT_SCHEMA = (
    "struct<tf: string, cat: string, dt: int, cy: decimal(20, 2), py: decimal(20, 2)>"
)


@dataclass(frozen=True)
class _TrendPoint:
    """A point on a chart's time axis, with the current- and prior-year dates it aggregates."""

    tf: str
    date_id: int
    current_days: list[int]
    prior_days: list[int]


def _build_weekday_points(days: list[Row]) -> list[_TrendPoint]:
    mtd_date_ids = {day.date_id for day in days if day.mtd_flag in (CURRENT, PRIOR)}
    return [
        _TrendPoint(
            "fm",
            day.date_id,
            [day.date_id],
            [day.date_id_py] if day.date_id_py in mtd_date_ids else [],
        )
        for day in days
        if day.mtd_flag == CURRENT and day.week_day in MONDAY_TO_FRIDAY
    ]


def _build_month_points(days: list[Row]) -> list[_TrendPoint]:
    days_by_month = defaultdict(list)
    for day in days:
        days_by_month[day.ytd_flag, day.date_fiscal_yyyymm[-2:]].append(day.date_id)
    months = {
        (day.date_fiscal_yyyy, day.date_fiscal_yyyymm[-2:])
        for day in days
        if day.ytd_flag == CURRENT
    }
    return [
        _TrendPoint(
            "fy",
            int(f"{year}{mm}01"),
            days_by_month[CURRENT, mm],
            days_by_month[PRIOR, mm],
        )
        for year, mm in months
    ]


class TrendGrid:
    """The grid of chart slots for the given timeframes, either per category or for the total only.

    Its size depends on the calendar and the number of categories, not on the number of accounts or sales.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        timeframes: Sequence[str] = ("fm", "fy"),
        by_category: bool = True,
    ):
        self._spark = warehouse.spark
        self._by_category = by_category
        days = warehouse.calendar.window_days
        self._points = [
            point
            for point in _build_weekday_points(days) + _build_month_points(days)
            if point.tf in timeframes
        ]
        categories = {
            TOTAL,
            *(get_category_codes(warehouse, "dim_lookup") if by_category else []),
        }
        self._slots = sorted(
            (point.tf, cat, point.date_id)
            for point in self._points
            for cat in categories
            if (point.tf, cat) != ("fm", UNASSIGNED)
        )

    def _frame(self, rows: list[tuple], **columns: pa.DataType) -> DataFrame:
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        return self._spark.createDataFrame(
            pa.Table.from_pylist(records, pa.schema(columns))
        )

    @cached_property
    def slots(self) -> DataFrame:
        """The ``tf``, ``cat`` and ``dt`` of every slot, with ``slot`` as its index in chart order."""
        rows = [(index, *slot) for index, slot in enumerate(self._slots)]
        return self._frame(
            rows, slot=pa.int32(), tf=pa.string(), cat=pa.string(), dt=pa.int32()
        )

    def month_starts(self) -> DataFrame:
        """Return one row per year-to-date fiscal month and category, dated the first of that month."""
        months = self.slots.filter("tf = 'fy'")
        return months.selectExpr(
            "dt AS date_id", "substr(CAST(dt AS STRING), -4, 2) AS mm", "cat"
        )

    @cached_property
    def feeds(self) -> DataFrame:
        """The mapping from each ``date_id`` to its chart points (``tf``, ``dt``), with an ``is_current`` flag."""
        rows = [
            (date_id, point.tf, point.date_id, is_current)
            for point in self._points
            for is_current, days in (
                (True, point.current_days),
                (False, point.prior_days),
            )
            for date_id in days
        ]
        return self._frame(
            rows,
            date_id=pa.int32(),
            tf=pa.string(),
            dt=pa.int32(),
            is_current=pa.bool_(),
        )

    def _place(self, sales: DataFrame) -> DataFrame:
        """Left join each sale to its chart points, keeping unmatched sales."""
        return sales.join(broadcast(self.feeds), "date_id", "left")

    def sums(self, sales: DataFrame) -> DataFrame:
        """Aggregate ``cy`` and ``py`` by account, ``tf``, ``cat`` and ``dt``, omitting slots without sales."""
        joined = self._place(sales)
        joined = (
            with_total_category(joined)
            if self._by_category
            else joined.withColumn("cat", lit(TOTAL))
        )
        return aggregate_by(
            joined,
            ["cust", "tf", "cat", "dt"],
            **period_sales_aggregates(get_money_representation(sales)),
        )

    def filled_slots(self, sums: DataFrame) -> DataFrame:
        """Collect each account's ``sums`` into ``filled``, a map from slot index to trend element sorted by index."""
        indexed = repartition_by_keys(sums, "cust").join(
            broadcast(self.slots), ["tf", "cat", "dt"], "left"
        )
        entries_expr = "collect_list(struct(slot, struct(tf, cat, dt, cy, py))) FILTER (WHERE slot IS NOT NULL)"
        return aggregate_by(
            indexed, ["cust"], filled=f"map_from_entries(sort_array({entries_expr}))"
        )

    def _zeros(self) -> str:
        zeros_json = json.dumps(
            [
                {"tf": tf, "cat": cat, "dt": dt, "cy": 0, "py": 0}
                for tf, cat, dt in self._slots
            ]
        )
        return f"from_json({literal(zeros_json)}, 'array<{_ELEMENT_SCHEMA}>')"

    def as_array(self) -> str:
        """Return a SQL expression that expands the sparse ``filled`` map into a dense array in chart order.

        Map lookups in Spark are linear scans, so the expression instead iterates over the populated slots once
        and fills the gap before each with a slice of the zero-filled grid.
        """

        def build_gap_expr(index: str, end: str | int) -> str:
            start = f"coalesce(get(map_keys(filled), {index} - 1) + 1, 0)"
            return f"slice({self._zeros()}, {start} + 1, {end} - {start})"

        fill_lambda = f"(slot, place) -> concat({build_gap_expr('place', 'slot')}, array(map_values(filled)[place]))"
        return f"concat(flatten(transform(map_keys(filled), {fill_lambda})), {build_gap_expr('size(filled)', len(self._slots))})"

    def moved_from(self, previous_slots: Sequence[Row]) -> str | None:
        """Return a SQL expression reindexing ``trend`` from ``previous_slots`` to this grid, or None if they match."""
        index_by_slot = {
            (slot.tf, slot.cat, slot.dt): index
            for index, slot in enumerate(previous_slots)
        }
        if list(index_by_slot) == self._slots:
            return None
        indices_expr = f"from_json('{json.dumps([index_by_slot.get(slot, -1) for slot in self._slots])}', 'array<int>')"
        return f"zip_with({self._zeros()}, {indices_expr}, (zero, place) -> coalesce(get(trend, place), zero))"

    def as_rows(self, sums: DataFrame) -> DataFrame:
        """Expand ``sums`` to one row per account and slot, zero-filling slots without sales."""
        return (
            self.filled_slots(sums)
            .selectExpr("*", f"posexplode({self._zeros()}) AS (number, zero)")
            .selectExpr("cust", "coalesce(filled[number], zero) AS slot")
            .selectExpr(
                "cust",
                "slot.tf",
                "slot.cat",
                "slot.dt AS date_id",
                "slot.cy",
                "slot.py",
            )
        )


def _build_timeframe_trend(warehouse: Warehouse, timeframe: str) -> DataFrame:
    grid = TrendGrid(warehouse, [timeframe])
    trend = grid.as_rows(grid.sums(get_account_sales(warehouse, "cat")))
    return trend.selectExpr("cust", "date_id", "cat", "cy", "py")


def daily_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's sales for every weekday of the month to date and the comparable prior-year day."""
    return _build_timeframe_trend(Warehouse(spark, source), "fm")


def monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's sales for every fiscal month of the year to date and the same prior-year month."""
    return _build_timeframe_trend(Warehouse(spark, source), "fy")


def cumulative_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's running totals for both years, their difference, and the consecutive points behind."""
    warehouse = Warehouse(spark, source)
    grid = TrendGrid(warehouse, by_category=False)
    running_window = (
        "OVER (PARTITION BY cust, tf ORDER BY date_id ROWS UNBOUNDED PRECEDING)"
    )
    running_totals = grid.as_rows(grid.sums(get_account_sales(warehouse))).selectExpr(
        "cust",
        "tf",
        "date_id",
        f"{cents(f'sum(cy) {running_window}')} AS cy_to_date",
        f"{cents(f'sum(py) {running_window}')} AS py_to_date",
        f"row_number() {running_window} AS step",
    )
    last_step_not_behind = (
        f"max(if(cy_to_date >= py_to_date, step, 0)) {running_window}"
    )
    return running_totals.selectExpr(
        "* EXCEPT (step)",
        f"{cents('cy_to_date - py_to_date')} AS gap",
        f"step - {last_step_not_behind} AS behind_for",
    )
