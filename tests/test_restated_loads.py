"""Tests that stored results match a full recompute after the warehouse redelivers a load with corrected rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from salesfolio.plans.base_merge import sales_base_merge
from salesfolio.plans.invoice_lines import invoice_line_upsert
from salesfolio.sources.schemas import LOADED_TABLES
from tests.comparing import assert_dataframe_matches, list_data_files, expected, values
from tests.warehouses import FISCAL_YEAR_DAYS, make_arrow_table, date_key, noon, sale


class FileBackedWarehouse:
    """A test warehouse whose fact tables are directories of named Parquet files."""

    def __init__(self, delivery, **tables):
        self._delivery, self._tables = delivery, tables
        self._files = {table: {} for table in LOADED_TABLES}
        self.path = delivery(**tables)
        for table in LOADED_TABLES:
            Path(self.path, f"{table}.parquet").unlink()
            Path(self.path, f"{table}.parquet").mkdir()
            self.send(table, empty=[])

    def send(self, table: str = "fact_sales", **files: list[dict]) -> None:
        for name, rows in files.items():
            self._files[table][name] = rows
            pq.write_table(
                make_arrow_table(table, rows),
                f"{self.path}/{table}.parquet/{name}.parquet",
            )

    def expected(self, job_name: str):
        fact_tables = {
            table: [row for rows in files.values() for row in rows]
            for table, files in self._files.items()
        }
        return expected(self._delivery(**self._tables, **fact_tables), job_name)


@pytest.fixture
def source(delivery) -> FileBackedWarehouse:
    return FileBackedWarehouse(delivery)


def test_restated_load_replaces_previous_versions(spark, source, output):
    original_line = sale(1, 30, invoice_line_id=7)
    updated_line = sale(2, 9, invoice_line_id=7)
    source.send(old=[original_line], recent=[updated_line])
    invoice_line_upsert(spark, source.path, output)
    source.send(recent=[updated_line | {"invoice_line_id": 8}])
    lines_df = invoice_line_upsert(spark, source.path, output)
    assert values(lines_df, "invoice_line_id", "extended_price", "versions") == [
        (7, 1, 1),
        (8, 2, 1),
    ]
    files_before_rerun = list_data_files(output)
    invoice_line_upsert(spark, source.path, output)
    assert list_data_files(output) == files_before_rerun


def test_sales_base_merge_removes_stale_row_when_invoice_date_is_restated(
    spark, source, output
):
    misdated_line = sale(4, 100, loaded_at=noon(0))
    table_path = f"{output}/current_sales_base"
    source.send(
        old=[sale(1, FISCAL_YEAR_DAYS + 5), sale(2, 40)], recent=[misdated_line]
    )
    sales_base_merge(spark, source.path, output)
    prior_year_file = min(list_data_files(table_path))
    source.send(recent=[misdated_line | {"invoice_date_key": date_key(40)}])
    assert values(
        sales_base_merge(spark, source.path, output), "sls", "source_rows"
    ) == [(1, 1), (6, 2)]
    files_before_rerun = list_data_files(output)
    assert_dataframe_matches(
        sales_base_merge(spark, source.path, output),
        source.expected("sales_base_merge"),
    )
    assert list_data_files(
        output
    ) == files_before_rerun and prior_year_file in list_data_files(table_path)
