"""Tests for incremental and resumed runs against path-based and catalog tables."""

from salesfolio.plans.base_merge import sales_base_merge
from salesfolio.plans.deployment import catalog_report_publish
from salesfolio.plans.invoice_lines import invoice_line_upsert
from salesfolio.sources.tables import NamedTable
from tests.comparing import assert_dataframe_matches, list_data_files, expected, values
from tests.warehouses import (
    FISCAL_YEAR_DAYS,
    customer,
    noon,
    sale,
    make_standard_tables,
    make_previous_day_fiscal_dates,
)


def get_rewritten_partitions(table_path: str, previous_files: set[str]) -> set[str]:
    """Return the values of the partitions whose data files have changed."""
    return {
        file.partition("/")[0].partition("=")[2]
        for file in list_data_files(table_path) ^ previous_files
    }


def test_upsert_after_source_change_matches_full_load_and_is_idempotent(
    spark, delivery, output
):
    unchanged_rows = [
        sale(1, FISCAL_YEAR_DAYS, invoice_line_id=1),
        sale(2, 9, invoice_line_id=1),
        sale(6, 30, invoice_line_id=7),
    ]
    deleted_rows = [sale(3, 9, invoice_line_id=500), sale(7, 9, invoice_line_id=7)]
    invoice_line_upsert(
        spark, delivery(fact_sales=unchanged_rows + deleted_rows), output
    )
    source = delivery(
        fact_sales=[
            *unchanged_rows,
            sale(4, 5, invoice_line_id=1),
            sale(5, 20, invoice_line_id=900),
        ]
    )
    assert_dataframe_matches(
        invoice_line_upsert(spark, source, output),
        expected(source, "invoice_line_upsert"),
    )
    files = list_data_files(output)
    invoice_line_upsert(spark, source, output)
    assert list_data_files(output) == files


def test_upsert_of_single_redelivered_line_rewrites_only_its_partition(
    spark, delivery, output
):
    invoice_line_upsert(
        spark,
        delivery(
            fact_sales=[sale(1, 9, invoice_line_id=line_id) for line_id in range(3)]
        ),
        output,
    )
    table_path = f"{output}/current_invoice_lines"
    files = list_data_files(table_path)
    invoice_line_upsert(
        spark, delivery(fact_sales=[sale(5, 2, invoice_line_id=1)]), output
    )
    assert values(spark.read.parquet(table_path), "extended_price", "versions") == [
        (1, 1),
        (1, 1),
        (5, 2),
    ]
    assert get_rewritten_partitions(table_path, files) == {"1"}


def test_daily_sales_base_merge_rewrites_only_changed_partitions(
    spark, delivery, output
):
    def merge_and_get_rewritten_months(**tables) -> set[str]:
        source = delivery(fact_sales=lines, **tables)
        files = list_data_files(f"{output}/current_sales_base")
        assert_dataframe_matches(
            sales_base_merge(spark, source, output),
            expected(source, "sales_base_merge"),
        )
        return get_rewritten_partitions(f"{output}/current_sales_base", files)

    lines = [
        *(sale(1, days_ago) for days_ago in range(2, 60)),
        sale(2, FISCAL_YEAR_DAYS - 1),
        sale(4, 0, loaded_at=noon(3)),
    ]
    lines += [
        sale(32, 100, customer_key=3),
        sale(64, FISCAL_YEAR_DAYS + 100, customer_key=2, supplier_key=2),
    ]
    merge_and_get_rewritten_months(dim_fiscaldates=make_previous_day_fiscal_dates())
    lines.append(sale(8, 50, loaded_at=noon(0)))
    assert merge_and_get_rewritten_months() == {"202304", "202403", "202404"}
    lines.append(sale(16, 30))
    assert merge_and_get_rewritten_months() == {"202403"}

    tables = make_standard_tables()
    tables["dim_customer"].append(customer(3, "CCCCC000", "L1"))
    tables["dim_supplier"].append({"supplier_key": 2, "vendor_id": "8"})
    assert merge_and_get_rewritten_months(**tables) == {"202301", "202401"}
    assert merge_and_get_rewritten_months(
        dim_fiscaldates=make_previous_day_fiscal_dates()
    ) == {"202301", "202304", "202401", "202404"}
    lines.pop(0)
    assert "202402" in merge_and_get_rewritten_months()


def test_publish_interrupted_before_cutover_resumes_without_rewriting_files(
    spark, delivery, output, stopping
):
    source = delivery(fact_sales=[sale(5)])
    with stopping(NamedTable, "switch_to"):
        catalog_report_publish(spark, source, output, "switched")
    files = list_data_files(output)
    assert values(
        catalog_report_publish(spark, source, output, "switched"),
        "report_rows",
        "ytd_spend",
    ) == [(1, 5)]
    assert list_data_files(output) == files
