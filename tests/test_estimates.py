"""Tests comparing sketch-based estimates with exact counts."""

from math import ceil

import pytest
from salesfolio.insights.estimates import approx_category_reach, approx_heavy_items
from tests.comparing import ask, collect_records


@pytest.fixture(params=["messy", "sample"])
def source(request, messy_source, sample_data):
    return messy_source if request.param == "messy" else str(sample_data / "sf0.1")


def index_by_key(rows, *key_cols):
    rows_by_key = {tuple(row[name] for name in key_cols): row for row in rows}
    assert len(rows_by_key) == len(rows) > 0
    return rows_by_key


def test_reach_is_within_five_percent(spark, source):
    sql = """SELECT period, unnest([cat, 'all']) AS cat, ship_to_id, order_no, item_id
             FROM (SELECT *, unnest([date_fiscal_yyyy, date_fiscal_yyyymm]) AS period
                   FROM fact_sales JOIN dim_fiscaldates ON date_key = invoice_date_key
                   LEFT JOIN dim_customer USING (customer_key) LEFT JOIN dim_productgroup USING (product_group_key))"""
    counts_sql = f"""SELECT period, cat, count(*) AS line_rows, count(DISTINCT ship_to_id) AS accounts,
                        count(DISTINCT order_no) AS order_count, count(DISTINCT item_id) AS item_count
                 FROM ({sql}) GROUP BY ALL"""
    exact = index_by_key(ask(source, counts_sql).to_pylist(), "period", "cat")
    estimated = index_by_key(
        collect_records(approx_category_reach(spark, source)), "period", "cat"
    )
    assert estimated.keys() == exact.keys()
    for key, row in exact.items():
        assert estimated[key]["line_rows"] == row["line_rows"]
        for name in ("accounts", "order_count", "item_count"):
            assert estimated[key][name] == pytest.approx(row[name], rel=0.05, abs=2)


def test_finds_all_heavy_hitters_and_excludes_infrequent_items(spark, source):
    sql = """SELECT date_fiscal_yyyy AS fiscal_year, item_id, count(*) AS line_rows,
                    (sum(count(*)) OVER (PARTITION BY date_fiscal_yyyy))::BIGINT AS year_rows
             FROM fact_sales JOIN dim_fiscaldates ON date_key = invoice_date_key
             WHERE item_id IS NOT NULL GROUP BY 1, 2"""
    exact = index_by_key(ask(source, sql).to_pylist(), "fiscal_year", "item_id")
    estimated = index_by_key(
        collect_records(approx_heavy_items(spark, source)), "fiscal_year", "item_id"
    )
    assert {
        key
        for key, row in exact.items()
        if row["line_rows"] >= 0.002 * row["year_rows"]
    } <= estimated.keys()
    for key, row in estimated.items():
        error_bound = 0.001 * row["year_rows"]
        assert row["year_rows"] == exact[key]["year_rows"]
        assert (
            exact[key]["line_rows"]
            >= error_bound
            >= abs(row["line_rows"] - exact[key]["line_rows"])
        )
