"""Tests for the number of shuffles in the invoice line upsert plan."""

from salesfolio import Warehouse
from salesfolio.plans.invoice_lines import CurrentInvoiceLines
from salesfolio.sources.tables import PlainTable
from tests.comparing import values
from tests.warehouses import sale


def test_upsert_shuffles_batch_once(spark, source_with, output, monkeypatch, capsys):
    line, original_draft = sale(5), PlainTable.draft
    monkeypatch.setattr(
        PlainTable, "draft", lambda table, df: df.explain() or original_draft(table, df)
    )
    current_lines = CurrentInvoiceLines(spark, output)
    current_lines.upsert(
        Warehouse(spark, source_with(fact_sales=[line, line, sale(7)])).table(
            "fact_sales"
        )
    )
    assert capsys.readouterr().out.count("Exchange") == 1
    assert values(current_lines.table.read(), "extended_price", "versions") == [
        (5, 2),
        (7, 1),
    ]
