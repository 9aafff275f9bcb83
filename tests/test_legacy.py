"""Characterization tests for the legacy report's known bugs, with hand-computed and brute-force references."""

import json
from collections import defaultdict
from itertools import product
from math import inf

import pytest

from salesfolio.legacy.published import account_report_as_written
from salesfolio.sources.schemas import SECTION_COLUMNS
from tests.comparing import expected, collect_records
from tests.warehouses import (
    FISCAL_YEAR_DAYS,
    customer,
    date_id,
    day,
    project,
    quote,
    sale,
    make_standard_tables,
    write_warehouse,
)


@pytest.fixture(scope="module")
def old_rows(spark, tmp_path_factory):
    standard_tables = make_standard_tables()
    source = write_warehouse(
        tmp_path_factory.mktemp("old"),
        fact_sales=[
            sale(100),
            sale(20, product_group_key=2),
            sale(3, product_group_key=None),
            sale(-1, 40, carrier_key=22, order_no="R1"),
            sale(40, FISCAL_YEAR_DAYS + 1, order_no="O2"),
            sale(500, FISCAL_YEAR_DAYS + 40, order_no="O3", product_group_key=2),
            sale(-6, FISCAL_YEAR_DAYS + 40, carrier_key=22, order_no="R2"),
            sale(1, customer_key=2),
            sale(1, customer_key=1000),
        ],
        fact_orders=[project(3, 50), project(3, 40), quote(7)],
        dim_customer=[
            *standard_tables["dim_customer"],
            customer(3, "AAAAA000", "other", ship_to_name=" Alias "),
            customer(4, "BBBBB000", "L2"),
            *(
                customer(1000 + n, "CCCCC000", "L2", customer_id=f"C{n}")
                for n in range(600)
            ),
        ],
        dim_invloc=standard_tables["dim_invloc"] * 2,
        dim_lookup=[
            *standard_tables["dim_lookup"],
            {"lookup_key": 13, "kind": "category", "cat": "TLS", "cat_desc": "Saws"},
        ],
        harmonized_dataset=[{"origin": "HRM", "ship_to_id": "HHHHH000"}],
    )
    return collect_records(account_report_as_written(spark, source))


@pytest.fixture(scope="module")
def shown(old_rows):
    """Return a function that selects fields from matching section elements of the account with two aliases."""
    row = next(row for row in old_rows if row["legacy_customer"] == "L1")
    sections = {name: json.loads(row[name]) for name in SECTION_COLUMNS}

    def select_fields(section, *fields, **filters):
        matching = [
            element
            for element in sections[section]
            if all(element.get(k) == v for k, v in filters.items())
        ]
        return [tuple(element.get(field) for field in fields) for element in matching]

    return select_fields


def test_rows_fan_out_by_customer_rows_and_aliases(old_rows):
    assert sorted((row["ship_to_id"], row["copies"]) for row in old_rows) == [
        ("AAAAA000", 2**14),
        ("AAAAA000", 2**14),
        ("BBBBB000", 1),
        ("BBBBB000", 1),
        *[("CCCCC000", pytest.approx(600**14))] * 600,
        ("HHHHH000", 1),
    ]
    assert {row["aliases"] for row in old_rows} == {1, 2, 600}


def test_vendor_header_quote_and_project_sections(shown):
    assert shown("vendors", "vendor", "slscy", "slspy", tf="fy", cat="all") == [
        ("Forge", 122, 40)
    ]
    assert shown("cust_data", "custname", "lastpurchased") == [
        ("Alias", str(day(1))),
        (None, str(day(1))),
    ]
    assert shown("quotes", "tf", "amount") == [("fm", 7), ("fy", 7)]
    assert shown("projects", "dt", "amount") == [(str(day(50)), 3), (str(day(40)), 3)]


def test_uncategorised_sales_are_double_counted_in_total(shown):
    assert shown("spend", "cat", "cy", tf="fm") == [
        ("FIX", 100),
        ("TLS", 20),
        ("all", 126),
    ]


def test_trend_is_multiplied_by_alias_count(shown):
    assert shown("trend", "cy", "py", cat="all", dt=date_id(1)) == [(2 * 126, 2 * 40)]


def test_category_prior_orders_are_populated_only_for_fiscal_month(shown):
    assert shown("orders", "tf", "py", cat="FIX") == [("fm", 1), ("fy", 0)]
    assert shown("orders", "py", cat="all", tf="fy") == [(2,)]


def test_category_with_two_names_is_duplicated(shown):
    assert shown("cat", "catdesc", "cy", tf="fy", cat="TLS") == [
        ("Saws", 20),
        ("Tools", 20),
    ]
    assert shown("category", "value") == [("All",), ("Fixings",), ("Saws",), ("Tools",)]


def test_overall_items_fan_out_by_category_and_branch_with_monthly_prior_total(shown):
    assert (
        shown("item_sls", "slscy", "slspy", tf="fy", cat="all")
        == [(3, 40)] * 2 + [(20, 40)] * 2 + [(99, 40)] * 2
    )


def test_subcategories_and_returns_report_prior_sales_as_current(shown):
    assert shown("rcat", "cy", "py", tf="fy", cat="TLS") == [(500, 500)]
    assert shown("returns", "slscy", "slsvar", "item", cat="all") == [(-6, 5, None)] * 2


def listed(candidates: list[dict], score_fn) -> list[dict]:
    return [
        row
        for row in candidates
        if sum(score_fn(other) > score_fn(row) for other in candidates) < 50
    ]


def reference_legacy_item_rows(
    totals: list[dict], score_fn, get_lookup_categories
) -> list[tuple]:
    """Compute one account's legacy item ranking by brute force from rounded totals per period, category and item."""
    candidates_by_group = defaultdict(list)
    for row in totals:
        if row["is_current"]:
            candidates_by_group[row["tf"], row["cat"]].append(row)
            candidates_by_group[row["tf"], "all"].append(row | {"cat": "all"})
    top_rows = [
        row
        for candidates in candidates_by_group.values()
        for row in listed(candidates, score_fn)
    ]
    top_keys = {
        (row["entry"], row["tf"], row["cat"])
        for row in top_rows
        if None not in (row["entry"], row["cat"])
    }

    def get_prior_sales(row: dict):
        for cat, tf in product(get_lookup_categories(row["cat"]), ("fm", "fy")):
            if (row["entry"], tf, cat) in top_keys:
                prior_totals = [
                    t
                    for t in totals
                    if not t["is_current"]
                    and (t["entry"], t["tf"]) == (row["entry"], tf)
                ]
                return sum(
                    t["sls"] or 0 for t in prior_totals if cat in ("all", t["cat"])
                )
        return None

    return [
        (row["entry"], row["tf"], row["cat"], row["qty"], get_prior_sales(row))
        for row in top_rows
    ]


def null_as_largest(value):
    return inf if value is None else value


@pytest.fixture(scope="module")
def messy_old_rows(spark, messy_source):
    rows = collect_records(
        account_report_as_written(spark, messy_source).filter("origin = 'P21'")
    )
    return {row["ship_to_id"]: row for row in rows}
