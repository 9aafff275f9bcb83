"""Tests for the command-line interface."""

import pytest

from salesfolio.catalog import jobs
from salesfolio.cli import main
from tests.comparing import values
from tests.warehouses import sale


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("salesfolio.session.RECOMMENDED_SETTINGS", {})


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in jobs())


def test_query_accepts_options_and_saves_result(spark, source_with, output):
    source = source_with(
        fact_sales=[sale(1, item_id="small"), sale(2, item_id="large")]
    )
    main(["top_items_by_sales", "--source", source, "--length", "1", "--save", output])
    assert set(values(spark.read.parquet(output), "item_id")) == {("large",)}


def test_job_that_writes_tables_requires_output_option(source_with, capsys):
    with pytest.raises(SystemExit):
        main(["daily_report_run", "--source", source_with()])
    assert "--output" in capsys.readouterr().err


def test_invalid_source_exits_with_error_message(source_with):
    with pytest.raises(
        SystemExit, match="fiscal_window: dim_fiscaldates needs exactly one day"
    ):
        main(["fiscal_window", "--source", source_with(dim_fiscaldates=[])])
