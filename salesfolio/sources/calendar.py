"""The fiscal calendar, which defines the report's comparison periods and as-of date."""

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import when

from salesfolio.errors import SourceError

CURRENT, PRIOR = 1, -1

# Two fiscal years have at most 742 days. This limit only protects driver memory from a corrupt calendar.
MAX_FLAGGED_DAYS = 10_000


class FiscalCalendar:
    """The current and prior fiscal year, derived from the date dimension's flags and never from the system clock.

    Raises ``SourceError`` unless each of the two years has exactly one last business day.
    """

    def __init__(self, dates: DataFrame):
        self._dates = dates
        flagged_dates = dates.filter("ytd_flag IN (1, -1) OR daily_flag IN (1, -1)")
        self._days = flagged_dates.take(MAX_FLAGGED_DAYS + 1)
        if len(self._days) > MAX_FLAGGED_DAYS:
            raise SourceError(
                f"dim_fiscaldates flags over {MAX_FLAGGED_DAYS} days as two fiscal years"
            )
        self._last_days = {year: self._only_last_day(year) for year in (CURRENT, PRIOR)}

    def _only_last_day(self, year: int) -> Row:
        days = [day for day in self._days if day.daily_flag == year]
        if len(days) != 1:
            raise SourceError(
                f"dim_fiscaldates needs exactly one day with daily_flag {year}, not {len(days)}"
            )
        return days[0]

    @property
    def last_business_day(self) -> date:
        return self._last_days[CURRENT].dt

    @property
    def current_month(self) -> str:
        """The fiscal month of the last business day, as yyyymm."""
        return self._last_days[CURRENT].date_fiscal_yyyymm

    @property
    def finished_months(self) -> list[str]:
        """The fiscal months of the current year that precede the current month."""
        months = {
            day.date_fiscal_yyyymm for day in self._days if day.ytd_flag == CURRENT
        }
        return sorted(month for month in months if month < self.current_month)

    def days_ago(self, days: int = 0) -> str:
        """Return the date ``days`` days before the last business day, as a SQL literal."""
        return f"DATE '{self.last_business_day - timedelta(days)}'"

    @cached_property
    def window_days(self) -> list[Row]:
        """The calendar rows for the current and prior year to date."""
        cutoffs = {year: day.date_id for year, day in self._last_days.items()}
        return [
            day
            for day in self._days
            if day.ytd_flag in cutoffs and day.date_id <= cutoffs[day.ytd_flag]
        ]

    @cached_property
    def window(self) -> DataFrame:
        """The days of the current and prior year to date, tagged by year (``fy``) and month to date (``fm``)."""
        ytd_predicates = (
            f"(ytd_flag = {year} AND date_id <= {day.date_id})"
            for year, day in self._last_days.items()
        )
        return self._dates.filter(" OR ".join(ytd_predicates)).selectExpr(
            "date_key",
            "date_id",
            "if(ytd_flag = 1, 'CY', 'PY') AS fy",
            "CASE mtd_flag WHEN 1 THEN 'CYFM' WHEN -1 THEN 'PYFM' END AS fm",
            "date_fiscal_yyyy AS yyyy",
            "right(date_fiscal_yyyymm, 2) AS mm",
        )


def calendar_as_of(dates: DataFrame, as_of_date: date) -> DataFrame:
    """Recompute the flags with ``as_of_date`` as the last business day. The prior-year cutoff is 52 weeks earlier."""
    cutoffs = {CURRENT: as_of_date, PRIOR: as_of_date - timedelta(weeks=52)}
    rows_by_date = {
        row.dt: row
        for row in dates.filter(dates["dt"].isin(*cutoffs.values())).take(len(cutoffs))
    }
    if len(rows_by_date) < len(cutoffs):
        raise SourceError(
            f"dim_fiscaldates lacks {cutoffs[CURRENT]} or {cutoffs[PRIOR]}"
        )

    def build_period_flag(column: str) -> Column:
        is_current, is_prior = (
            dates[column] == rows_by_date[cutoff][column] for cutoff in cutoffs.values()
        )
        return when(is_current, CURRENT).when(is_prior, PRIOR).otherwise(0)

    period_columns = {
        "ytd_flag": "date_fiscal_yyyy",
        "mtd_flag": "date_fiscal_yyyymm",
        "daily_flag": "dt",
    }
    return dates.withColumns(
        {name: build_period_flag(column) for name, column in period_columns.items()}
    )
