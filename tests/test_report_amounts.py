"""Tests that the report sums amounts as scaled integers, falling back to decimals when they could overflow."""

from decimal import Decimal
from functools import partial

from salesfolio import Warehouse
from salesfolio.report.kpis import compare_spend
from salesfolio.report.sales import ALL_ATTRIBUTES, get_account_sales
from salesfolio.report.staging import ReportSales
from salesfolio.report.toplists import ITEMS_BY_SALES, rank_list
from tests.comparing import assert_same_rows, collect_records, values
from tests.warehouses import sale


def test_integer_sums_match_decimal_rounding(spark, source_with, capsys):
    prices = [
        "0.005",
        "-0.005",
        "0.0049",
        "-0.0049",
        "-1.995",
        "99999999.9999",
        "0",
        None,
    ]
    lines = [
        sale(price, days_ago, item_id=f"item{price}")
        for price in prices
        for days_ago in (1, 365)
    ]
    warehouse = Warehouse(spark, source_with(fact_sales=lines))
    sales = ReportSales(warehouse)
    for transform in (compare_spend, partial(rank_list, top=ITEMS_BY_SALES)):
        integer_df = sales.from_items(transform)
        decimal_df = transform(get_account_sales(warehouse, *ALL_ATTRIBUTES))
        integer_df.explain()
        assert (
            "sum(sls_units" in capsys.readouterr().out
            and integer_df.dtypes == decimal_df.dtypes
        )
        assert_same_rows(collect_records(integer_df), collect_records(decimal_df))


def test_sums_beyond_bigint_range_are_exact(spark, source_with):
    warehouse = Warehouse(spark, source_with(fact_sales=[sale(6), sale(6)]))
    price_expr = "CAST(extended_price * 100000000000000 + 0.0025 AS DECIMAL(22, 4)) AS extended_price"
    large_amounts_df = warehouse.table("fact_sales").selectExpr(
        "* EXCEPT (extended_price)", price_expr
    )
    spend_df = ReportSales(warehouse.replacing(fact_sales=large_amounts_df)).from_items(
        compare_spend
    )
    assert set(values(spend_df, "cy")) == {(Decimal("1200000000000000.01"),)}
