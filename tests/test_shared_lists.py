"""Tests for top-N lists that share an aggregation."""

from salesfolio import Warehouse
from salesfolio.report.assembly import ITEM_LISTS
from salesfolio.report.sales import ALL_ATTRIBUTES, get_account_sales
from salesfolio.report.toplists import rank_list, rank_lists
from tests.comparing import assert_same_rows, collect_records


def test_items_are_aggregated_once_for_sales_and_quantity_rankings(
    spark, messy_source, capsys
):
    sales_df = get_account_sales(Warehouse(spark, messy_source), *ALL_ATTRIBUTES)
    list_specs = {name: spec.cut_at(2) for name, spec in ITEM_LISTS.items()}
    combined_df = rank_lists(sales_df, list_specs)
    combined_df.explain()
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "FileScan" in line and "extended_price" in line
    ]
    # The sales and quantity rankings share one scan; the second scan is for returns.
    assert len(scans) == 2
    expected_rows = [
        row | {"section": name}
        for name, spec in list_specs.items()
        for row in collect_records(rank_list(sales_df, spec))
    ]
    assert_same_rows(collect_records(combined_df), expected_rows)
