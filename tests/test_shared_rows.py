"""Tests for top-N item lists that share rows until they are nested into the report."""

from salesfolio import Warehouse
from salesfolio.report import toplists
from salesfolio.report.assembly import ITEM_LISTS
from salesfolio.report.sales import ALL_ATTRIBUTES, get_account_sales
from tests.comparing import assert_same_rows, collect_records, values


def test_item_in_two_lists_produces_single_row(spark, messy_source):
    sales_df = get_account_sales(Warehouse(spark, messy_source), *ALL_ATTRIBUTES)
    list_specs = {name: spec.cut_at(2) for name, spec in ITEM_LISTS.items()}
    shared_rows = collect_records(
        toplists.shared_leaders(sales_df, list_specs).drop("r")
    )
    assert {" ".join(row["section"]) for row in shared_rows} == {
        "item_sls item_qty",
        "item_sls",
        "item_qty",
        "returns",
    }
    exploded_rows = [
        row | {"section": name} for row in shared_rows for name in row["section"]
    ]
    assert_same_rows(
        exploded_rows,
        collect_records(toplists.rank_lists(sales_df, list_specs).drop("r")),
    )
