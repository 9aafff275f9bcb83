"""Tests for each report section's business rules, using datasets small enough to verify by hand."""

from decimal import Decimal

import pytest

from salesfolio.errors import SourceError
from salesfolio.report.accounts import account_header
from salesfolio.report.documents import open_projects, open_quotes
from salesfolio.report.kpis import category_compare, order_kpi, spend_kpi
from salesfolio.report.labels import item_labels
from salesfolio.report.periods import fiscal_window
from salesfolio.report.toplists import top_items_by_sales, top_returns
from salesfolio.report.trend import cumulative_trend, daily_trend
from tests.comparing import values
from tests.warehouses import (
    FISCAL_YEAR_DAYS,
    customer,
    date_id,
    day,
    make_fiscal_dates,
    project,
    quote,
    sale,
)


def test_fiscal_window_ends_on_last_business_day_per_year(spark, source_with):
    end_dates_df = fiscal_window(spark, source_with()).groupBy("fy").max("date_id")
    assert values(end_dates_df) == [
        ("CY", date_id(0)),
        ("PY", date_id(FISCAL_YEAR_DAYS - 1)),
    ]


@pytest.mark.parametrize("flags", [{1: 0}, {-1: 0}, {-1: 1}, {0: -1}])
def test_calendar_requires_one_last_business_day_per_year(spark, source_with, flags):
    dates = [
        row | {"daily_flag": flags.get(row["daily_flag"], row["daily_flag"])}
        for row in make_fiscal_dates()
    ]
    with pytest.raises(SourceError, match="exactly one day"):
        fiscal_window(spark, source_with(dim_fiscaldates=dates))


def test_spend_counts_null_category_once_and_rounds_after_aggregation(
    spark, source_with
):
    lines = [
        sale("0.004"),
        sale("0.004", product_group_key=None),
        sale("-1.005", FISCAL_YEAR_DAYS),
    ]
    spend_df = spend_kpi(spark, source_with(fact_sales=lines)).filter("tf = 'fy'")
    assert values(spend_df, "cat", "cy", "py") == [
        ("FIX", 0, Decimal("-1.01")),
        ("all", Decimal("0.01"), Decimal("-1.01")),
        (None, 0, 0),
    ]


def test_report_list_join_matches_exactly_without_duplicating_rows(spark, source_with):
    entries = [{"customer": text} for text in ("L1", "L1", "l2", "L2 ", None)]
    spend_df = spend_kpi(
        spark,
        source_with(fact_sales=[sale(5), sale(7, customer_key=2)], report_list=entries),
    )
    assert set(values(spend_df, "cust", "cy")) == {("AAAAA000", 5)}


def test_order_is_counted_in_period_of_first_invoice(spark, source_with):
    lines = [
        sale(1, FISCAL_YEAR_DAYS + 40),
        sale(1),
        sale(1, product_group_key=2),
        sale(-1, order_no="R1", carrier_key=22),
    ]
    assert values(
        order_kpi(spark, source_with(fact_sales=lines)), "tf", "cat", "cy", "py"
    ) == [
        ("fm", "TLS", 1, 0),
        ("fy", "FIX", 0, 1),
        ("fy", "TLS", 1, 0),
        ("fy", "all", 0, 1),
    ]


def test_category_compare_distinguishes_missing_prior_rows_from_null_amounts(
    spark, source_with
):
    lines = [
        sale(4),
        sale(None, FISCAL_YEAR_DAYS + 40),
        sale(9, FISCAL_YEAR_DAYS, product_group_key=2),
    ]
    comparison_df = category_compare(spark, source_with(fact_sales=lines))
    assert values(comparison_df, "tf", "catdesc", "cy", "py") == [
        ("fm", "Fixings", 4, None),
        ("fy", "Fixings", 4, 0),
    ]


def test_top_lists_keep_ties_and_sort_null_as_largest(spark, source_with):
    prices = {"a": None, "b": -1, "c": -1, "d": -9}
    source = source_with(
        fact_sales=[
            sale(price, item_id=item, carrier_key=22) for item, price in prices.items()
        ]
    )
    overall_filter = "tf = 'fy' AND cat = 'all'"
    assert values(
        top_items_by_sales(spark, source, 2).filter(overall_filter), "r", "item_id"
    ) == [(1, "a"), (2, "b"), (2, "c")]
    assert values(
        top_returns(spark, source, 2).filter(overall_filter), "r", "item_id"
    ) == [(1, "d"), (2, "b"), (2, "c")]


def test_overall_top_list_sums_rounded_category_totals(spark, source_with):
    source = source_with(fact_sales=[sale("0.005"), sale("0.005", product_group_key=2)])
    overall_df = top_items_by_sales(spark, source).filter("tf = 'fy' AND cat = 'all'")
    assert values(overall_df, "slscy", "slspy", "qtycy", "vendor") == [
        (Decimal("0.02"), 0, 2, "Forge")
    ]


def test_top_list_requires_positive_length(spark, source_with):
    with pytest.raises(ValueError, match="at least 1"):
        top_returns(spark, source_with(), length=0)


def test_item_label_uses_first_row_and_first_known_supplier(spark, source_with):
    items = [
        {"item_key": key, "item_id": "x& ", "item_desc": text}
        for key, text in ((2, "later"), (1, " a & b &"))
    ]
    inventory = [{"item_key": 1, "supplier_key": key} for key in (-1, None, 1, 1)]
    assert values(
        item_labels(spark, source_with(dim_item=items, dim_invloc=inventory))
    ) == [("x& ", "x", "a  b ", "Forge")]


def test_header_includes_all_customer_rows_and_full_account_history(spark, source_with):
    customers = [
        customer(1, "AAAAA000", "L1", ship_to_name=" A & Co "),
        customer(3, "AAAAA000", None),
    ]
    source = source_with(
        fact_sales=[sale(1, 9), sale(1, -5, customer_key=3)], dim_customer=customers
    )
    header_rows = values(
        account_header(spark, source), "custname", "lastpurchased", "credit"
    )
    assert header_rows == [("A & Co", day(-5), None), (None, day(-5), None)]


def test_line_revisions_are_deduplicated_for_projects_but_not_quotes(
    spark, source_with
):
    source = source_with(
        fact_orders=[
            quote(3, 50),
            quote(3, 2),
            quote(3, 2),
            project(3, 50),
            project(3, 2),
        ]
    )
    assert values(open_quotes(spark, source), "tf", "dt") == [
        ("fm", day(2)),
        ("fy", day(50)),
        ("fy", day(2)),
    ]
    assert values(open_projects(spark, source), "tf", "dt") == [
        ("fm", day(2)),
        ("fy", day(2)),
    ]


def test_daily_trend_includes_all_weekdays_and_excludes_weekends(spark, source_with):
    days_since_sunday = 3
    lines = [
        sale(5, 1),
        sale(7, FISCAL_YEAR_DAYS + 1),
        sale(9, days_since_sunday),
        sale(2, 60, customer_key=2),
    ]
    trend_df = daily_trend(spark, source_with(fact_sales=lines))
    assert values(trend_df.groupBy("cust").count()) == [
        ("AAAAA000", 13 * 3),
        ("BBBBB000", 13 * 3),
    ]
    assert values(
        trend_df.filter("cat = 'all' AND cy + py > 0"), "date_id", "cy", "py"
    ) == [(date_id(1), 5, 7)]


def test_two_dates_can_map_to_same_prior_year_date(spark, source_with):
    dates = [
        (
            row | {"date_id_py": date_id(FISCAL_YEAR_DAYS + 1)}
            if row["dt"] == day(2)
            else row
        )
        for row in make_fiscal_dates()
    ]
    trend_df = daily_trend(
        spark,
        source_with(fact_sales=[sale(7, FISCAL_YEAR_DAYS + 1)], dim_fiscaldates=dates),
    )
    assert values(trend_df.filter("cat = 'all' AND py = 7"), "date_id") == [
        (date_id(2),),
        (date_id(1),),
    ]


def test_behind_for_resets_when_cumulative_gap_closes(spark, source_with):
    lines = [sale(5, FISCAL_YEAR_DAYS + 100), sale(5, 30), sale(1, FISCAL_YEAR_DAYS)]
    trend_df = cumulative_trend(spark, source_with(fact_sales=lines)).filter(
        "tf = 'fy'"
    )
    assert values(trend_df, "date_id", "gap", "behind_for") == [
        (20240101, -5, 1),
        (20240201, -5, 2),
        (20240301, 0, 0),
        (20240401, -1, 1),
    ]
