"""Tests for legacy prior-year fills, analytics and data quality checks against hand-computed results."""

import json
from decimal import Decimal

import pytest

from salesfolio.catalog import jobs
from tests.comparing import values
from tests.warehouses import (
    FISCAL_YEAR_DAYS,
    customer,
    day,
    noon,
    project,
    quote,
    sale,
    make_standard_tables,
)

RETURN_FIELDS = {"carrier_key": 22, "qty_shipped": -1}


@pytest.fixture
def run(spark, source_with):
    return lambda job, **tables: jobs()[job](spark, source_with(**tables))


def make_two_year_sales(sign: int = 1, **overrides) -> list[dict]:
    """Build sales for one item. Prior-year month/year totals are 1/11 for FIX, 0/100 for TLS and 2/2 uncategorised."""
    current = [(50, 1, 1), (60, 40, 2), (70, 40, None)]
    prior = [
        (1, FISCAL_YEAR_DAYS + 1, 1),
        (10, FISCAL_YEAR_DAYS + 40, 1),
        (100, FISCAL_YEAR_DAYS + 40, 2),
        (2, FISCAL_YEAR_DAYS + 1, None),
    ]
    return [
        sale(sign * price, days_ago, product_group_key=group, **overrides)
        for price, days_ago, group in current + prior
    ]


@pytest.mark.parametrize(
    ("job", "fix", "tls", "overall", "uncategorised"),
    [
        ("top_vendors_as_written", 1, 100, 3, None),
        ("top_items_by_sales_as_written", 3, 3, 3, 3),
        ("top_items_by_qty_as_written", 1, 100, 3, 3),
        ("top_returns_as_written", -1, -100, -3, None),
    ],
)
def test_legacy_rankings_fill_yearly_prior_sales_from_other_rows(
    run, job, fix, tls, overall, uncategorised
):
    lines = (
        make_two_year_sales(-1, **RETURN_FIELDS)
        if "returns" in job
        else make_two_year_sales()
    )
    prior_sales_by_category = dict(
        values(run(job, fact_sales=lines).filter("tf = 'fy'"), "cat", "slspy")
    )
    assert prior_sales_by_category == {
        "FIX": fix,
        "TLS": tls,
        "all": overall,
        None: uncategorised,
    }


def test_legacy_subcategory_uses_prior_sales_of_top_category(run):
    groups = [
        row | {"product_group_id": "G1"}
        for row in make_standard_tables()["dim_productgroup"]
    ]
    result_df = run(
        "top_subcategories_as_written",
        fact_sales=make_two_year_sales(),
        dim_productgroup=groups,
    ).filter("tf = 'fy'")
    assert values(result_df, "rcat", "cat", "py") == [
        *(("G1", cat, 100) for cat in ("FIX", "TLS", "all")),
        *((None, cat, None) for cat in ("all", None)),
    ]


def test_prior_fill_differences_are_counted_per_list(run):
    diff_df = run("prior_fill_differences", fact_sales=make_two_year_sales()).filter(
        "list_name = 'top_vendors'"
    )
    assert values(diff_df, "tf", "list_rows", "changed_rows", "largest_change") == [
        ("fy", 4, 3, 110)
    ]


def test_legacy_projects_appear_at_customer_and_account_level(run):
    projects_df = run(
        "open_projects_as_written", fact_orders=[project(3, 50), project(3, 40)]
    )
    assert values(projects_df, "cust", "dt", "city") == [
        ("AAAAA", day(50), "Northport"),
        ("AAAAA", day(40), "Northport"),
        ("AAAAA000", day(40), None),
    ]


def test_abc_class_changes_exactly_at_cumulative_share_threshold(run):
    spends = [40, 40, 15, 5, 0, -3]
    accounts = [customer(key, f"A{key}", "L1") for key in range(len(spends))]
    lines = [sale(spend, customer_key=key) for key, spend in enumerate(spends)]
    classes = values(
        run("account_abc_classes", dim_customer=accounts, fact_sales=lines),
        "r",
        "spend_above",
        "abc",
    )
    assert classes == [(1, 0, "A"), (1, 0, "A"), (3, 80, "B"), (4, 95, "C")]


def test_quote_aging_uses_latest_line_date(run):
    lines = [
        quote(age, age, order_no=f"Q{age}") for age in (-1, 0, 30, 31, 60, 61, 90, 91)
    ]
    lines += [quote(500, 200, order_no="Q0"), quote(500, order_no="O1")]
    bands = values(
        run("quote_aging", fact_orders=lines, fact_sales=[sale(1)]),
        "band",
        "quotes",
        "amount",
    )
    assert bands == [
        ("0-30", 2, 30),
        ("31-60", 2, 91),
        ("61-90", 2, 151),
        ("91+", 1, 91),
    ]


def test_quote_conversion_window_is_90_days_inclusive(run):
    invoices = [
        sale(price, days_ago, order_no="Q1")
        for price, days_ago in [(1, 101), (2, 100), (4, 10), (8, 9)]
    ]
    conversion_df = run(
        "quote_conversion",
        fact_orders=[quote(1, 100), quote(1, 50, line_no=2)],
        fact_sales=invoices,
    )
    assert values(conversion_df) == [("Q1", "AAAAA", day(100), 2, True, day(100), 6)]


def test_price_outliers_differ_from_lower_median_by_more_than_factor_of_five(run):
    prices = ["1.9999", 2, *[10] * 8, *[20] * 8, 50, "50.0001"]
    small_sample_lines = [sale(price, item_id="nut") for price in prices[1:]]
    outliers_df = run(
        "price_outliers", fact_sales=[*map(sale, prices), *small_sample_lines]
    )
    expected_rows = [(Decimal("1.9999"), 10, "low"), (Decimal("50.0001"), 10, "high")]
    assert values(outliers_df, "unit_price", "usual_price", "side") == expected_rows


def test_spend_is_rounded_once_per_rollup_level(run):
    accounts = [customer(1, "AAAAA000", "L1"), customer(2, "AAAAA001", "L2")]
    lines = [
        sale("0.004", 40),
        sale("0.004", 40, customer_key=2),
        sale(3, FISCAL_YEAR_DAYS + 40),
    ]
    rollup_df = run("customer_spend_rollup", dim_customer=accounts, fact_sales=lines)
    assert values(
        rollup_df, "level", "100 * cy", "py", "accounts_cy", "accounts_py"
    ) == [
        ("account", 0, 0, 1, 0),
        ("account", 0, 3, 1, 1),
        ("customer", 1, 3, 2, 1),
        ("total", 1, 3, 2, 1),
    ]


def test_spend_variance_is_broken_down_by_item_and_driver(run):
    lines = [
        sale(7, item_id="new"),
        sale(5, FISCAL_YEAR_DAYS, item_id="lost"),
        sale(10, FISCAL_YEAR_DAYS),
        sale(60, qty_shipped=4),
    ]
    movers_df = run("item_movers", fact_sales=lines).filter("tf = 'fy'")
    assert values(movers_df, "direction", "r", "status", "slsvar") == [
        ("gain", 1, "kept", 50),
        ("gain", 2, "new", 7),
        ("loss", 1, "lost", -5),
    ]
    assert values(run("price_volume_bridge", fact_sales=lines)) == [
        ("AAAAA000", 7, 5, 60, 10, 1.5, 4.0)
    ]


def test_vendor_buyer_count_excludes_return_only_accounts(run):
    lines = [
        sale(40),
        sale(9, FISCAL_YEAR_DAYS),
        sale(-10, customer_key=2, **RETURN_FIELDS),
        sale(99, carrier_key=None),
    ]
    scorecard_rows = values(run("vendor_scorecard", fact_sales=lines))
    assert scorecard_rows == [
        ("7", cat, 1, 40, 9, 10, 0.25, 1) for cat in ("FIX", "all")
    ]


def test_cohort_age_is_computed_across_year_boundary(run):
    lines = [
        sale(1, FISCAL_YEAR_DAYS + 40),
        sale(2, FISCAL_YEAR_DAYS + 40, customer_key=2),
        sale(4),
        sale(None),
    ]
    assert values(run("account_retention", fact_sales=lines)) == [
        ("202303", "202303", 0, 2, 2, 3),
        ("202303", "202404", 13, 1, 2, 4),
    ]


def test_credit_line_is_flagged_only_when_strictly_over_limit(run):
    records = [
        {
            "ship_to_id": account,
            "custcredit_key": credit_key,
            "amount_paid": Decimal(1),
            "credit_limit": Decimal(limit),
        }
        for account, credit_key, limit in [
            ("AAAAA000", 1, 9),
            ("AAAAA000", 1, 9),
            ("BBBBB000", 1, 2),
            ("AAAAA000", 2, 4),
        ]
    ]
    exposure_df = run(
        "credit_exposure",
        fact_credit=records,
        fact_sales=[sale(4), sale(3, customer_key=2), sale(50, 40)],
    )
    assert values(exposure_df) == [(1, 2, 9, 2, 7, False), (2, 1, 4, 1, 4, True)]


def test_account_families_link_transitively_and_ignore_empty_legacy_ids(run):
    links = [("AAAAA000", "L1"), ("BBBBB000", "L1"), ("BBBBB001", ""), ("CCCCC000", "")]
    accounts = [customer(key, *link) for key, link in enumerate(links)]
    families = values(
        run("account_families", dim_customer=accounts, fact_sales=[sale(5)])
    )
    assert families == [
        *((account, "AAAAA000", 3, 5) for account, _ in links[:3]),
        ("CCCCC000", "CCCCC000", 1, 0),
    ]


def test_posting_is_late_from_second_day_after_month_end(run):
    lines = [sale(1, 20, loaded_at=noon(17)), sale(2, 20, loaded_at=noon(16))]
    assert values(run("late_posting_restatement", fact_sales=lines)) == [
        ("202403", "FIX", 2, 3, 1, 2, 4)
    ]


def test_reconciliation_reports_gaps_for_weekend_sales_and_dropped_categories(run):
    lines = [sale(5), sale(2, 3), sale(7, FISCAL_YEAR_DAYS + 1, product_group_key=2)]
    assert values(run("report_reconciliation", fact_sales=lines)) == [
        ("AAAAA000", "fm", 7, 7, 0, 7, 2, 0, 0),
        ("AAAAA000", "fy", 7, 7, 0, 7, 0, 0, 0),
    ]


def test_duplicate_account_id_causes_conflict_and_unreported_sales(run):
    tables = {
        "dim_customer": [
            customer(1, "AAAAA000", "L1", ship_to_name="A"),
            customer(2, "AAAAA000", "unlisted"),
        ],
        "fact_sales": [sale(1), sale(2, customer_key=2), sale(4, customer_key=3)],
    }
    assert values(run("dimension_id_conflicts", **tables)) == [
        ("dim_customer", "AAAAA000", 2, 1, 1, 2, 3)
    ]
    coverage = dict(values(run("sales_coverage", **tables), "coverage", "sls"))
    assert coverage == {"reported": 1, "unlisted_alias": 2, "unknown_customer": 4}


def test_combines_source_systems_and_deduplicates_harmonized_rows(run):
    harmonized_row = {
        "origin": "HRM",
        "ship_to_id": "AAAAA000",
        "legacy_customer": "L1",
        "spend": '[{"tf": "fy", "cat": "all", "cy": 1.005, "unread": 1, "unread": 2}]',
        "cust_data": json.dumps([{"credit": 8}]),
    }
    tables = {
        "harmonized_dataset": [harmonized_row] * 2,
        "fact_sales": [sale(2, 40)],
        "fact_credit": [{"ship_to_id": "AAAAA000", "credit_limit": Decimal(9)}],
    }
    spend_df = run("combined_customer_spend", **tables)
    assert values(spend_df, "cat", "cy", "origins") == [
        ("FIX", 2, 1),
        ("all", Decimal("3.01"), 2),
    ]
    assert values(run("account_credit_both_systems", **tables), "origin", "credit") == [
        ("HRM", 8),
        ("P21", 9),
    ]


def test_return_matches_latest_sale_as_of_return_date(run):
    sales = [sale(90, 30), sale(50, 10), sale(10, 10, qty_shipped=4), sale(70, 2)]
    returns = [sale(-3, days_ago, **RETURN_FIELDS) for days_ago in (40, 10, 5)]
    matches_df = run(
        "return_sale_matching",
        fact_sales=[*sales, *returns, returns[-1], sale(1, 6, customer_key=2)],
    )
    latest_line_id = sales[2]["invoice_line_id"]
    assert values(
        matches_df, "returned", "refund", "sale_line_id", "days_held", "paid"
    ) == [
        (day(40), 3, None, None, None),
        (day(10), 3, latest_line_id, 0, 2.5),
        *[(day(5), 3, latest_line_id, 5, 2.5)] * 2,
    ]


def test_project_history_deduplicates_revisions_but_not_invoices(run):
    revisions = [
        project(5, 30),
        project(8, 30),
        project(2, 30, line_no=2),
        project(None, 20),
        project(1, 10),
    ]
    invoices = [sale(4, 40, order_no="Q1")] * 2 + [sale(9, 20)]
    assert values(
        run("project_history_build", fact_orders=revisions, fact_sales=invoices)
    ) == [
        ("Q1", day(40), day(30), "AAAAA", 0, 0, 2, 8, -2),
        ("Q1", day(30), day(20), "AAAAA", 2, 10, 2, 8, 8),
        ("Q1", day(20), day(10), "AAAAA", 2, 2, 2, 8, 0),
        ("Q1", day(10), None, "AAAAA", 2, 3, 2, 8, 1),
    ]
