"""Tests for report storage, publishing and export, and for the daily run."""

import gzip
import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salesfolio.errors import SourceError
from salesfolio.plans.daily import DailyRun
from tests.comparing import expected, values
from tests.warehouses import make_arrow_table, make_fiscal_dates


def to_json_value(value):
    if isinstance(value, dict):
        return {
            name: to_json_value(field)
            for name, field in value.items()
            if field is not None
        }
    if isinstance(value, list):
        return [to_json_value(element) for element in value]
    return value.isoformat() if isinstance(value, date) else value


def test_daily_run_validates_sources_before_writing(spark, source_with, output):
    source = source_with(
        dim_fiscaldates=[row | {"daily_flag": 0} for row in make_fiscal_dates()]
    )
    with pytest.raises(SourceError, match="daily_flag"):
        DailyRun(spark, source, output)
    source_with()
    pq.write_table(
        make_arrow_table("fact_sales", []).drop("extended_price"),
        f"{source}/fact_sales.parquet",
    )
    with pytest.raises(SourceError, match="fact_sales.extended_price is missing"):
        DailyRun(spark, source, output)
    assert not Path(output).exists()
