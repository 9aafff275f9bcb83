"""Tests for the tables written by load, merge and validation jobs."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from salesfolio.errors import SourceError
from salesfolio.insights.second_system import harmonized_items_unpack
from salesfolio.plans.invoice_lines import CurrentInvoiceLines
from salesfolio.plans.loads import report_list_load, sales_base_load
from salesfolio.plans.pages import document_pages
from salesfolio.plans.snapshots import month_end_backfill
from salesfolio.quality.validation import source_validation
from salesfolio.sources.tables import PlainTable
from tests.comparing import assert_dataframe_matches, expected, values
from tests.warehouses import make_arrow_table, customer, quote, sale


def invoice_lines(spark, *rows):
    return spark.createDataFrame(make_arrow_table("fact_sales", list(rows)))


def test_report_list_entries_are_accepted_or_rejected_with_reason(
    spark, source_with, output
):
    entries = [
        {"customer": text} for text in ("L1", "L1", "L2", " l1", "L9", " ", None)
    ]
    report_list_load(
        spark, source_with(fact_sales=[sale(1)], report_list=entries), output
    )
    accepted_df, rejected_df = (
        PlainTable(spark, f"{output}/report_list_{name}").read()
        for name in ("accepted", "rejected")
    )
    assert values(accepted_df, "customer", "status") == [
        ("L1", "active"),
        ("L2", "idle"),
    ]
    assert dict(values(rejected_df, "customer", "status")) == {
        " ": "blank",
        " l1": "near",
        "L9": "unknown",
        None: "blank",
    }


def test_sales_base_reload_overwrites_base_and_quarantine_tables(
    spark, source_with, output
):
    sales_base_load(
        spark, source_with(fact_sales=[sale(1, 40), sale(2, order_no="O" * 11)]), output
    )
    sales_base_load(
        spark, source_with(fact_sales=[sale(3), sale(4, item_id="i" * 26)]), output
    )
    base_table = PlainTable(spark, f"{output}/sales_base")
    assert values(base_table.read(), "sls") == [(3,)]
    assert base_table.partitions() == ["fiscal_month=202404"]
    quarantine_table = PlainTable(spark, f"{output}/sales_base_quarantine")
    assert values(quarantine_table.read(), "item_id", "outcome") == [("i" * 26, "item")]


@pytest.mark.parametrize("order", ["abc", "cabca"])
def test_upsert_keeps_latest_version_regardless_of_batch_order(spark, output, order):
    batches = {
        "a": [sale(9, 30, invoice_line_id=7), sale(None, 2, invoice_line_id=7)],
        "b": [
            sale(4, 2, invoice_line_id=7, item_id="corrected"),
            sale(1, invoice_line_id=-500),
        ],
        "c": [sale(3, 2, invoice_line_id=7)],
    }
    for ids_per_block, batch_id in enumerate(order, start=1):
        current_lines = CurrentInvoiceLines(spark, output, ids_per_block)
        current_lines.upsert(invoice_lines(spark, *batches[batch_id]), batch_id)
    rows = values(
        current_lines.table.read(),
        "invoice_line_id",
        "item_id",
        "extended_price",
        "versions",
        "sent_total",
    )
    assert rows == [(-500, "bolt", 1, 1, 1), (7, "corrected", 4, 4, 16)]


def test_single_month_backfill_preserves_other_snapshots(spark, source_with, output):
    month_end_backfill(spark, source_with(fact_sales=[sale(1, 100)]), output)
    source = source_with(fact_sales=[sale(5, 100)])
    snapshots_df = month_end_backfill(spark, source, output, month="202402").filter(
        "tf = 'fy' AND cat = 'all'"
    )
    assert values(snapshots_df, "as_of", "cy") == [
        ("202401", 1),
        ("202402", 5),
        ("202403", 1),
    ]
    with pytest.raises(ValueError, match="not a finished month"):
        month_end_backfill(spark, source, output, month="202404")


def test_pagination_returns_all_lines_newest_first(spark, source_with):
    source = source_with(
        fact_orders=[quote(amount, 30 + amount) for amount in range(5)]
    )
    pages = values(
        document_pages(spark, source, page_size=2), "page", "pages", "lines.amount"
    )
    assert pages == [(1, 3, [0, 1]), (2, 3, [2, 3]), (3, 3, [4])]


def test_truncated_json_quarantines_entire_section(spark, source_with, output):
    # The item_qty JSON is intentionally truncated.
    sections = {
        "item_sls": '[{"slscy": 1.005}]',
        "item_qty": '[{"slscy": 1}, {"sls',
        "returns": None,
    }
    source = source_with(
        harmonized_dataset=[{"origin": "HRM", "ship_to_id": "S1", **sections}]
    )
    assert values(
        harmonized_items_unpack(spark, source, output), "section", "slscy"
    ) == [("item_sls", Decimal("1.01"))]
    quarantine_df = PlainTable(spark, f"{output}/unreadable_sections").read()
    assert values(quarantine_df, "ship_to_id", "section", "text") == [
        ("S1", "item_qty", sections["item_qty"])
    ]


def test_validation_writes_unmatched_keys_and_reports_on_empty_tables(
    spark, source_with, output
):
    lines = [sale(1, item_key=-1), sale(1, item_key=-1), sale(1, invoice_date_key="")]
    source = source_with(fact_sales=lines)
    summary_df = source_validation(spark, source, output)
    assert_dataframe_matches(summary_df, expected(source, "source_validation"))
    assert values(summary_df.filter("source_column = 'terms_key'")) == [
        ("fact_credit", "terms_key", 0, 0, 0, 0)
    ]
    unmatched_df = (
        PlainTable(spark, f"{output}/unmatched_keys").read().filter("value IS NOT NULL")
    )
    assert values(unmatched_df) == [
        ("fact_sales", "invoice_date_key", "", 1),
        ("fact_sales", "item_key", "-1", 2),
    ]


def test_validation_raises_on_duplicate_key(spark, source_with):
    with pytest.raises(SourceError, match="dim_customer.customer_key"):
        source_validation(
            spark,
            source_with(dim_customer=[customer(1, "A", None), customer(1, "B", None)]),
        )


def test_validation_raises_on_column_type_mismatch(spark, source_with):
    source = source_with()
    pq.write_table(
        pa.table({"item_key": ["1"], "item_id": ["a"], "item_desc": ["b"]}),
        f"{source}/dim_item.parquet",
    )
    with pytest.raises(
        SourceError, match="dim_item.item_key is string instead of bigint"
    ):
        source_validation(spark, source)
