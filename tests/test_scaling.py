"""Tests for query plans and for the code paths used when dimension tables are too large to broadcast."""

import re
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from salesfolio import Warehouse
from salesfolio.catalog import jobs
from salesfolio.insights.baskets import Baskets, extend_itemsets, generate_basket_pairs
from salesfolio.operators.joins import join_lookup
from salesfolio.plans.invoice_lines import CurrentInvoiceLines, invoice_line_upsert
from salesfolio.report import toplists
from salesfolio.report.assembly import HEADER, build_report
from salesfolio.report.kpis import compare_spend, first_invoices, period_sums, spend_kpi
from salesfolio.report.staging import ReportSales
from salesfolio.report.toplists import top_items_by_sales
from salesfolio.report.trend import daily_trend
from tests.comparing import assert_same_rows, expected, collect_records
from tests.warehouses import make_arrow_table, sale


@pytest.fixture
def plan_of(capsys, with_settings):
    with_settings({"spark.sql.maxMetadataStringLength": "100000"})

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def max_partition_share(df) -> float:
    counts = [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(counts) / sum(counts)


@pytest.fixture
def many_tasks(without_broadcasts, with_settings):
    with_settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )


@pytest.mark.parametrize(
    "name", [name for name, job in jobs().items() if ".models." in job.__module__]
)
def test_model_results_are_unchanged_without_broadcasts(
    spark, messy_source, request, name
):
    def collect_rounded_results() -> list[dict]:
        df = jobs()[name](spark, messy_source)
        return collect_records(
            df.withColumns(
                {
                    name: F.round(name, 3)
                    for name, dtype in df.dtypes
                    if dtype == "double"
                }
            )
        )

    expected_rows = collect_rounded_results()
    request.getfixturevalue("without_broadcasts")
    assert_same_rows(collect_rounded_results(), expected_rows)


def test_join_distributes_hot_key_across_partitions(spark, many_tasks):
    skewed_df = spark.range(0, 30_000, 1, 32).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    joined_df = join_lookup(
        skewed_df, spark.range(30_000).selectExpr("id AS key"), "key", "left"
    )
    assert max_partition_share(joined_df) < 1 / 8


def test_single_basket_itemsets_are_distributed_across_partitions(spark, many_tasks):
    baskets = Baskets.of(
        spark.range(60).selectExpr(
            "'only' AS order_no", "string(id) AS item_id", "1 qty_shipped"
        ),
        8,
    )
    pairs_df = generate_basket_pairs(
        baskets, baskets.members.selectExpr("*", "0 AS mask")
    )
    assert (
        max_partition_share(pairs_df) < 1 / 5
        and max_partition_share(extend_itemsets(pairs_df)) < 1 / 5
    )


def test_fact_table_hot_keys_are_detected_in_one_pass(spark, messy_source):
    warehouse = Warehouse(spark, messy_source)
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    assert warehouse.hot_keys("fact_sales").of("customer_key")
    initial_job_count = get_job_count()
    for key in ("customer_key", "item_key", "item_id"):
        warehouse.replacing(report_list=warehouse.table("report_list")).hot_keys(
            "fact_sales"
        ).of(key)
    assert get_job_count() == initial_job_count


@pytest.mark.parametrize("broadcasts", [True, False])
def test_report_physical_plan(spark, messy_source, plan_of, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    plan = plan_of(build_report(Warehouse(spark, messy_source)))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|Python|SinglePartition", plan
    )
    assert plan.count("/salesfolio-sales-") == 2
    assert re.search(r"Exchange hashpartitioning\(cust#\d+, chunk#", plan)
    assert re.search(r"Join \[payer#", plan).start() < plan.index("Exchange")


def test_sections_for_non_skewed_accounts_require_no_shuffle(
    spark, messy_source, plan_of
):
    sales = ReportSales(Warehouse(spark, messy_source))
    list_specs = (
        toplists.SUBCATEGORIES,
        toplists.VENDORS,
        toplists.ITEMS_BY_SALES,
        toplists.ITEMS_BY_QTY,
        toplists.RETURNS,
    )
    transforms = [
        compare_spend,
        period_sums,
        *(partial(toplists.rank_list, top=spec, laid_out=True) for spec in list_specs),
    ]
    plans = [
        *(plan_of(sales.from_items(transform)) for transform in transforms),
        plan_of(sales.from_orders(first_invoices)),
    ]
    assert [
        (plan.count("Bucketed: true"), plan.count("Exchange")) for plan in plans
    ] == [(1, 0)] * 8
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("salesfolio_staged")
    ]


def test_hot_key_detection_samples_subset_of_files(spark, source_with, monkeypatch):
    monkeypatch.setattr("salesfolio.sources.warehouse.PROBED_FILES", 20)
    table_dir = Path(source := source_with(), "fact_sales.parquet")
    table_dir.unlink()
    table_dir.mkdir()
    for key in range(2, 82):
        pq.write_table(
            make_arrow_table("fact_sales", [sale(1), sale(1, customer_key=key)]),
            table_dir / f"{key}.parquet",
        )
    all_keys_hot_session = spark.newSession()
    all_keys_hot_session.conf.set("spark.sql.shuffle.partitions", "100")
    hot_keys = (
        Warehouse(all_keys_hot_session, source)
        .hot_keys("fact_sales")
        .of("customer_key")
    )
    assert 1 in hot_keys and len(hot_keys) < 50


def test_single_account_credit_records_are_sorted_across_partitions(
    spark, source_with, many_tasks
):
    credit_rows = [
        {"ship_to_id": "AAAAA000", "amount_paid": Decimal(7 * number - 900)}
        for number in range(3000)
    ]
    header_df = jobs()["account_header"](
        spark, source_with(fact_sales=[sale(1)], fact_credit=credit_rows)
    )
    repartitioned_df = header_df.repartition(
        "cust", expr(HEADER.sortable_element(len(HEADER.order)))
    )
    assert max_partition_share(repartitioned_df) < 1 / 5


@pytest.mark.parametrize(
    ("name", "table", "key"),
    [
        ("open_quotes", "fact_orders", "order_date_key"),
        ("open_projects", "fact_orders", "order_date_key"),
        ("open_projects_as_written", "fact_orders", "order_date_key"),
        ("report_accounts", "fact_sales", "invoice_date_key"),
        ("misrouted_documents", "fact_sales", "invoice_date_key"),
    ],
)
def test_date_filter_is_pushed_down_to_scan(
    spark, messy_source, plan_of, name, table, key
):
    scans = [
        line
        for line in plan_of(jobs()[name](spark, messy_source)).splitlines()
        if f"{table}.parquet" in line
    ]
    assert scans and all(
        f"In({key}" in scan.partition("PushedFilters")[2] for scan in scans
    )


def test_each_upsert_batch_scans_only_its_year(
    spark, messy_source, plan_of, monkeypatch
):
    plans = []
    original_upsert = CurrentInvoiceLines.upsert

    def capture_plan_and_upsert(table, lines, *args, **kwargs):
        plans.append(plan_of(lines))
        original_upsert(table, lines, *args, **kwargs)

    monkeypatch.setattr(CurrentInvoiceLines, "upsert", capture_plan_and_upsert)
    invoice_line_upsert(spark, messy_source)
    assert plans and all(
        "GreaterThanOrEqual(loaded_at" in plan and "LessThan(loaded_at" in plan
        for plan in plans
    )


def test_spend_prunes_columns_pushes_down_date_filter_and_shuffles_once(
    spark, messy_source, plan_of
):
    plan = plan_of(spend_kpi(spark, messy_source))
    (scan,) = (line for line in plan.splitlines() if "fact_sales.parquet" in line)
    assert "In(invoice_date_key" in scan.partition("PushedFilters")[2]
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema:")[2])
    assert columns == [
        "extended_price",
        "invoice_date_key",
        "customer_key",
        "product_group_key",
    ]
    assert plan.count("Exchange hashpartitioning") == 1


def test_top_items_apply_partial_window_limit_before_shuffle(
    spark, messy_source, plan_of
):
    assert re.search(
        r"WindowGroupLimit .*, 50, Partial",
        plan_of(top_items_by_sales(spark, messy_source)),
    )


def test_daily_trend_is_not_shuffled_after_explode(spark, messy_source, plan_of):
    plan = plan_of(daily_trend(spark, messy_source))
    assert plan.index("Generate posexplode") < plan.index("Exchange")
