"""Builders for small test warehouses. All names and figures are synthetic."""

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import accumulate, count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from salesfolio.sources.schemas import SCHEMAS

# A Wednesday in the fourth month of fiscal 2024. The prior YTD period ends on the Thursday 363 days earlier.
TODAY = date(2024, 4, 17)
FIRST_DAY = date(2022, 1, 2)
FISCAL_YEAR_DAYS = 364

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(12,4)": pa.decimal128(12, 4),
}
_MONTH_END_WEEKS = list(accumulate([4, 4, 5] * 4))
_line_ids = count(1)


def day(days_ago: int) -> date:
    return TODAY - timedelta(days_ago)


def date_id(days_ago: int) -> int:
    return int(f"{day(days_ago):%Y%m%d}")


def date_key(days_ago: int) -> str:
    return f"day '{days_ago}'"


def make_fiscal_dates() -> list[dict]:
    """Build date dimension rows for three years of a 4-4-5 fiscal calendar."""
    rows = []
    for offset in range(3 * FISCAL_YEAR_DAYS):
        days_ago = (TODAY - FIRST_DAY).days - offset
        year = 2022 + offset // FISCAL_YEAR_DAYS
        month = 1 + sum(
            offset % FISCAL_YEAR_DAYS // 7 >= end_week for end_week in _MONTH_END_WEEKS
        )
        year_flag = {2024: 1, 2023: -1}.get(year, 0)
        rows.append(
            {
                "date_key": date_key(days_ago),
                "date_id": date_id(days_ago),
                "dt": day(days_ago),
                "ytd_flag": year_flag,
                "mtd_flag": year_flag if month == 4 else 0,
                "daily_flag": {0: 1, FISCAL_YEAR_DAYS - 1: -1}.get(days_ago, 0),
                "date_fiscal_yyyy": str(year),
                "date_fiscal_yyyymm": f"{year}{month:02d}",
                "date_id_py": (
                    date_id(days_ago + FISCAL_YEAR_DAYS) if year > 2022 else None
                ),
                "week_day": offset % 7 + 1,
            }
        )
    return rows


def make_previous_day_fiscal_dates() -> list[dict]:
    """Build the fiscal calendar as of the previous day, with the current and prior YTD periods one day shorter."""
    return [
        row | {"daily_flag": {day(1): 1, day(FISCAL_YEAR_DAYS): -1}.get(row["dt"], 0)}
        for row in make_fiscal_dates()
    ]


def noon(days_ago: int) -> datetime:
    return datetime.combine(day(days_ago), time(12))


def sale(price: str | int | None, days_ago: int = 1, **other) -> dict:
    """Build an invoice line for the default account, loaded on its invoice date."""
    line = {
        "invoice_line_id": next(_line_ids),
        "order_no": "O1",
        "item_id": "bolt",
        "qty_shipped": 1,
        "extended_price": None if price is None else Decimal(price),
        "invoice_date_key": date_key(days_ago),
        "customer_key": 1,
        "item_key": 1,
        "product_group_key": 1,
        "carrier_key": 21,
        "supplier_key": 1,
        "loaded_at": noon(days_ago),
    }
    return line | other


def quote(amount: str | int | None, days_ago: int = 1, **other) -> dict:
    """Build a quote line for the default customer, loaded on its order date."""
    line = {
        "order_no": "Q1",
        "line_no": 1,
        "customer_id": "AAAAA",
        "customer_key": 1,
        "order_date_key": date_key(days_ago),
        "location_key": 31,
        "pid_key": 41,
        "qty_ordered": None if amount is None else Decimal(amount),
        "quote_flag": "Y",
        "project_quote_flag": "0",
        "loaded_at": noon(days_ago),
    }
    return line | other


def project(amount: str | int | None, days_ago: int = 1, **other) -> dict:
    return quote(amount, days_ago, quote_flag="N", project_quote_flag="1", **other)


def customer(
    customer_key: int, ship_to_id: str, legacy_customer: str | None, **other
) -> dict:
    row = {
        "customer_key": customer_key,
        "customer_id": ship_to_id[:5],
        "ship_to_id": ship_to_id,
        "legacy_customer": legacy_customer,
    }
    return row | other


def make_standard_tables() -> dict[str, list[dict]]:
    """Build default tables with two report accounts, two categories and the lookups for ``sale`` and ``quote``."""
    return {
        "dim_fiscaldates": make_fiscal_dates(),
        "dim_customer": [customer(1, "AAAAA000", "L1"), customer(2, "BBBBB000", "L2")],
        "report_list": [{"customer": "L1"}, {"customer": "L2"}],
        "dim_item": [{"item_key": 1, "item_id": "bolt", "item_desc": "Hex bolt"}],
        "dim_invloc": [{"item_key": 1, "location_key": 31, "supplier_key": 1}],
        "dim_supplier": [
            {
                "supplier_key": 1,
                "vendor_id": "7",
                "vendor_name": "Forge",
                "legacy_vendor_nbr": "7",
            }
        ],
        "dim_productgroup": [
            {
                "product_group_key": 1,
                "product_group_id": "G1",
                "product_group_desc": "Bolts",
                "cat": "FIX",
            },
            {
                "product_group_key": 2,
                "product_group_id": "G2",
                "product_group_desc": "Saws",
                "cat": "TLS",
            },
        ],
        "dim_lookup": [
            {"lookup_key": 11, "kind": "category", "cat": "FIX", "cat_desc": "Fixings"},
            {"lookup_key": 12, "kind": "category", "cat": "TLS", "cat_desc": "Tools"},
            {"lookup_key": 21, "kind": "carrier", "order_type": "NS"},
            {"lookup_key": 22, "kind": "carrier", "order_type": "RM"},
            {"lookup_key": 31, "kind": "location", "city": "Northport", "st": "NP"},
            {"lookup_key": 41, "kind": "employee", "emp_name": "Robin"},
        ],
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(rows, schema)


def write_warehouse(warehouse_dir: Path, **tables: list[dict]) -> str:
    """Write the default tables as Parquet, applying overrides from ``tables``, and return the warehouse path."""
    warehouse_dir.mkdir(parents=True, exist_ok=True)
    tables = make_standard_tables() | tables
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            warehouse_dir / f"{table_name}.parquet",
        )
    return str(warehouse_dir)
