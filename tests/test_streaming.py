"""Tests for streaming jobs with late-arriving data, restarts and repeated batches."""

import os
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salesfolio import Warehouse
from salesfolio.streaming.feed import IngestStream
from salesfolio.streaming.figures import (
    LastPurchaseStream,
    OrderCountStream,
    SpendStream,
    TopItemsStream,
    stream_spend_kpi,
)
from salesfolio.streaming.job import BATCH_BYTES_SETTING, read_feed
from salesfolio.streaming.quotes import WonQuotesStream
from tests.comparing import list_data_files, expected, values
from tests.warehouses import (
    FISCAL_YEAR_DAYS,
    make_arrow_table,
    customer,
    day,
    noon,
    quote,
    sale,
)

YTD_TOTAL_FILTER = "tf = 'fy' AND cat = 'all'"


@pytest.fixture
def deliver(spark, source_with, output, tmp_path):
    """Return a helper that writes one landing file per feed, runs a new job instance and returns its result."""
    warehouse = Warehouse(spark, source_with())
    file_ids = count()

    def write_and_process(job_class, *job_args, **rows_by_table):
        job = job_class(warehouse, output, *job_args)
        for table in job.feeds:
            landing_dir = tmp_path / "landing" / table
            landing_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(table, rows_by_table.get(table, [])),
                landing_dir / f"{next(file_ids)}.parquet",
            )
        job.catch_up(str(tmp_path / "landing"))
        return job.result()

    return write_and_process


def test_spend_is_rounded_after_aggregating_across_batches(deliver):
    assert values(
        deliver(SpendStream, fact_sales=[sale("0.004")]).filter(YTD_TOTAL_FILTER), "cy"
    ) == [(0,)]
    assert values(
        deliver(SpendStream, fact_sales=[sale("0.004")]).filter(YTD_TOTAL_FILTER), "cy"
    ) == [(Decimal("0.01"),)]


def test_late_line_updates_first_purchase_but_not_last(deliver):
    deliver(LastPurchaseStream, fact_sales=[sale(1, 90), sale(1, 91, customer_key=2)])
    assert values(deliver(LastPurchaseStream, fact_sales=[sale(1, 200)])) == [
        ("AAAAA000", day(200), day(90), False),
        ("BBBBB000", day(91), day(91), True),
    ]


def test_late_line_moves_order_to_earlier_period(deliver):
    counts_df = deliver(OrderCountStream, fact_sales=[sale(1, order_no=None)])
    assert values(counts_df.filter("cat = 'all'"), "tf", "cy", "py") == [
        ("fm", 1, 0),
        ("fy", 1, 0),
    ]
    counts_df = deliver(
        OrderCountStream, fact_sales=[sale(1, FISCAL_YEAR_DAYS + 40, order_no=None)]
    )
    assert values(counts_df.filter("cat = 'all'"), "tf", "cy", "py") == [("fy", 0, 1)]


def test_sales_return_promotes_next_item_into_top_items(deliver):
    initial_df = deliver(
        TopItemsStream, 1, fact_sales=[sale(9, item_id="a"), sale(5, item_id="b")]
    )
    assert values(initial_df.filter(YTD_TOTAL_FILTER), "item_id", "slscy") == [("a", 9)]
    updated_df = deliver(TopItemsStream, 1, fact_sales=[sale(-8, item_id="a")])
    assert values(updated_df.filter(YTD_TOTAL_FILTER), "item_id", "slscy") == [("b", 5)]


def test_won_quote_matches_previously_received_sale_and_is_retracted_by_late_line(
    deliver,
):
    assert deliver(WonQuotesStream, fact_sales=[sale(7, 5, order_no="Q1")]).isEmpty()
    won_quotes_df = deliver(
        WonQuotesStream, fact_orders=[quote(1, 95), quote(1, 20, line_no=2)]
    )
    assert values(won_quotes_df) == [("Q1", day(95), day(5), 7)]
    assert deliver(WonQuotesStream, fact_orders=[quote(1, 96)]).isEmpty()


def test_only_exact_duplicates_are_dropped_across_batches(deliver):
    valid_line = sale(5, order_no=None)
    invalid_line = sale(None)
    deliver(IngestStream, fact_sales=[valid_line, valid_line, invalid_line])
    summary_df = deliver(
        IngestStream,
        fact_sales=[valid_line, invalid_line, valid_line | {"loaded_at": noon(0)}],
    )
    assert values(summary_df) == [
        ("no_amount", "202404", 1, 0),
        ("stored", "202404", 2, 10),
    ]


def test_ingested_batches_are_plain_parquet(spark, deliver, output):
    for _ in range(3):
        summary_df = deliver(IngestStream, fact_sales=[sale(5), sale(None)])
    assert values(summary_df) == [
        ("no_amount", "202404", 3, 0),
        ("stored", "202404", 3, 15),
    ]
    assert [
        spark.read.parquet(f"{output}/invoice_{name}").count()
        for name in ("lines", "quarantine")
    ] == [3, 3]


@pytest.mark.parametrize(
    "job_class", [OrderCountStream, TopItemsStream, WonQuotesStream]
)
def test_batch_updates_state_only_for_its_keys(
    spark, source_with, output, tmp_path, job_class
):
    customers = [customer(key, f"{key:08d}", "L1") for key in range(40)]
    job = job_class(Warehouse(spark, source_with(dim_customer=customers)), output)
    all_customer_sales = [
        sale(1, customer_key=key, order_no=f"{key}-00") for key in range(40)
    ]
    for batch_id, lines in enumerate(
        [all_customer_sales, [sale(1, order_no="1-01")] * 500]
    ):
        for table in job.feeds:
            (tmp_path / table).mkdir(exist_ok=True)
            arrow_table = make_arrow_table(
                table, lines if table == "fact_sales" else []
            )
            pq.write_table(arrow_table, tmp_path / table / f"{batch_id}.parquet")
        query = job.start(
            {
                table: read_feed(job.session, table, str(tmp_path / table))
                for table in job.feeds
            }
        )
        query.awaitTermination()
    state_operators = query.lastProgress["stateOperators"]
    assert state_operators and all(
        op["numRowsTotal"] >= 40 * op["numRowsUpdated"] > 0 for op in state_operators
    )


def test_top_items_for_large_account_are_merged_across_shards(
    spark, source_with, output
):
    history = [sale(price, 9, item_id=f"item {price}") for price in range(1, 41)]
    source = source_with(fact_sales=[*history, sale(-30, 1, item_id="item 40")])
    job = TopItemsStream(Warehouse(spark, source), output, length=2)
    job.replay()
    assert values(job.result().filter(YTD_TOTAL_FILTER), "r", "item_id") == [
        (1, "item 39"),
        (2, "item 38"),
    ]
    assert (
        spark.read.parquet(f"{output}/shard_leaders").select("shard").distinct().count()
        > 1
    )


def test_replayed_job_resumes_with_new_files_and_preserves_session_config(
    spark, source_with, output, with_settings
):
    with_settings({"spark.sql.shuffle.partitions": "200"})
    source = source_with()
    assert stream_spend_kpi(spark, source, output).isEmpty()
    pq.write_table(
        make_arrow_table("fact_sales", [sale(4)]),
        f"{output}/landing/fact_sales/today.parquet",
    )
    assert values(
        stream_spend_kpi(spark, source, output, f"{output}/landing").filter(
            YTD_TOTAL_FILTER
        ),
        "cy",
    ) == [(4,)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "200"


@pytest.mark.parametrize("days_ago", [(9, 8), (9, 9)])
def test_minimal_history_is_replayed_in_multiple_batches(
    spark, source_with, output, days_ago
):
    spend_df = stream_spend_kpi(
        spark, source_with(fact_sales=[sale(2, days) for days in days_ago]), output
    )
    assert values(spend_df.filter(YTD_TOTAL_FILTER), "cy") == [(4,)]
    assert len(list(Path(output, "checkpoint", "commits").glob("[0-9]"))) == 2


def test_multi_file_history_is_streamed_in_place_in_bounded_batches(
    spark, source_with, output, with_settings
):
    with_settings({BATCH_BYTES_SETTING: "1"})
    source = source_with()
    sales_path = Path(source, "fact_sales.parquet")
    sales_path.unlink()
    sales_path.mkdir()
    for price in (1, 2, 4):
        pq.write_table(
            make_arrow_table("fact_sales", [sale(price)]),
            sales_path / f"{price}.parquet",
        )
    os.utime(sales_path / "4.parquet", (1e9, 1e9))
    assert values(
        stream_spend_kpi(spark, source, output).filter(YTD_TOTAL_FILTER), "cy"
    ) == [(7,)]
    assert len(list(Path(output, "checkpoint", "commits").glob("[0-9]"))) == 3
    assert {file.partition("/")[0] for file in list_data_files(output)} == {"spend"}


@pytest.mark.parametrize("job_class", [TopItemsStream, WonQuotesStream])
def test_arrow_batch_size_is_limited_only_in_job_session(
    spark, source_with, output, job_class
):
    def get_batch_sizes(batches):
        return (batch[:1].set_column(0, "keys", [batch.num_rows]) for batch in batches)

    session = job_class(Warehouse(spark, source_with()), output).session
    assert max(
        values(session.range(0, 5000, 1, 1).mapInArrow(get_batch_sizes, "keys long"))
    ) <= (250,)
    assert values(
        spark.range(0, 5000, 1, 1).mapInArrow(get_batch_sizes, "keys long")
    ) == [(5000,)]
