"""Sales for a full report, staged once and bucketed so that its sections need no additional shuffle."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from salesfolio.functions.amounts import (
    MAX_TOTAL_IN_UNITS,
    UNITS,
    from_units,
    get_money_representation,
    to_units,
)
from salesfolio.functions.text import is_one_of
from salesfolio.operators.grouping import union_by_name, aggregate_by
from salesfolio.operators.joins import HotKeys, KnownHotKeys, observe_hot_keys
from salesfolio.operators.sizing import estimate_partitions, get_shuffle_partitions
from salesfolio.report.accounts import aggregate_customer_purchases
from salesfolio.report.sales import ALL_ATTRIBUTES, IS_RETURN, get_account_sales
from salesfolio.sources.scratch import stage, stage_bucketed
from salesfolio.sources.warehouse import Warehouse

# Minimum invoice line count for a large account. Smaller accounts are never worth splitting across tasks.
LARGE_ACCOUNT_SETTING = "spark.salesfolio.largeAccountLines"
DEFAULT_LARGE_ACCOUNT_LINES = 1_000_000

SALES_COLUMNS = (
    "cust",
    "date_id",
    "fy",
    "fm",
    "item_id",
    *ALL_ATTRIBUTES,
    "qty",
    "sls",
)

Transform = Callable[[DataFrame], DataFrame]


def sum_items(sales: DataFrame) -> DataFrame:
    """Aggregate invoice lines to item grain. Spend, the category chart and top lists need no date or order detail."""
    lines = sales.selectExpr(
        "* EXCEPT (order_type)", f"if({IS_RETURN}, order_type, NULL) AS order_type"
    )
    measures = {
        name: f"sum({name})" for name in ("qty", get_money_representation(sales).column)
    }
    return aggregate_by(
        lines, ("cust", "fy", "fm", "item_id", *ALL_ATTRIBUTES), **measures
    )


def _with_integer_amounts(staged_dfs: Sequence[DataFrame]) -> Sequence[DataFrame]:
    """Add an integer amount column to the staged lines, unless summing it could overflow."""
    (abs_total,) = (
        union_by_name(staged_dfs)
        .selectExpr("coalesce(sum(abs(double(sls))), 0)")
        .first()
    )
    if abs_total >= MAX_TOTAL_IN_UNITS:
        return staged_dfs
    return [
        df.selectExpr("*", f"{to_units('sls')} AS {UNITS.column}") for df in staged_dfs
    ]


def _with_decimal_sales(sums: DataFrame) -> DataFrame:
    return (
        sums.selectExpr("*", f"{from_units(UNITS.column)} AS sls")
        if get_money_representation(sums) is UNITS
        else sums
    )


def _find_keys_with_min_lines(purchases: DataFrame, key: str, min_lines: float) -> list:
    totals = aggregate_by(purchases, [key], lines="sum(window_lines)").filter(
        f"lines >= {max(min_lines, 1)}"
    )
    return [row[key] for row in totals.dropna().collect()]


class ReportSales:
    """Invoice lines in the fiscal window, bucketed by account so that per-account aggregations need no shuffle.

    An account with over half a bucket's lines would skew its task, so these few accounts are staged separately and
    aggregated with regular shuffles. Large accounts and hot keys are detected from scans that run anyway: the
    full-history scan that finds the last purchases, and the scan that stages the lines.

    If ``fact_sales`` is pre-aggregated, ``orders`` supplies each order's invoice dates and ``history`` supplies at
    least the latest date for each customer key.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        orders: DataFrame | None = None,
        history: DataFrame | None = None,
    ):
        invoice_dates = warehouse.table("fact_sales").select(
            "customer_key", "invoice_date_key"
        )
        invoice_dates = (
            invoice_dates if history is None else invoice_dates.unionByName(history)
        )
        observation = Observation()
        purchases = aggregate_customer_purchases(
            warehouse.replacing(fact_sales=invoice_dates)
        )
        self.purchases = stage(
            purchases.observe(observation, F.sum("window_lines").alias("lines")),
            "purchases",
        )
        line_count = observation.get.get("lines") or 0
        self._buckets = estimate_partitions(invoice_dates)

        min_lines = int(
            warehouse.spark.conf.get(
                LARGE_ACCOUNT_SETTING, str(DEFAULT_LARGE_ACCOUNT_LINES)
            )
        )
        large_threshold = max(line_count / self._buckets / 2, min_lines)
        hot_key_threshold = line_count / get_shuffle_partitions(invoice_dates) / 2
        self.large_accounts = (
            _find_keys_with_min_lines(self.purchases, "ship_to_id", large_threshold)
            if line_count >= large_threshold
            else []
        )
        hot_keys = KnownHotKeys(
            "customer_key",
            lambda: _find_keys_with_min_lines(
                self.purchases, "customer_key", hot_key_threshold
            ),
        )

        columns = SALES_COLUMNS if orders is not None else (*SALES_COLUMNS, "order_no")
        sales = get_account_sales(
            warehouse.knowing("fact_sales", hot_keys), *ALL_ATTRIBUTES
        ).select(*columns)
        self._lines, self.hot_items = self._stage(sales)
        self._orders = self._lines
        if orders is not None:
            orders_warehouse = warehouse.replacing(fact_sales=orders).knowing(
                "fact_sales", hot_keys
            )
            self._orders = [get_account_sales(orders_warehouse, "cat", "order_type")]

    def _stage(self, sales: DataFrame) -> tuple[Sequence[DataFrame], HotKeys]:
        """Stage ``sales`` with one task per bucket, distributing large accounts by input partition to avoid skew."""
        partition_expr = f"if({is_one_of('cust', self.large_accounts)}, string(spark_partition_id()), cust) AS lane"
        repartitioned = (
            sales.selectExpr("*", partition_expr)
            .repartition(self._buckets, "lane")
            .drop("lane")
        )
        observed, hot_items = observe_hot_keys(repartitioned, "item_id")
        staged_dfs = stage_bucketed(
            observed, "sales", "cust", self._buckets, apart=self.large_accounts
        )
        return _with_integer_amounts(staged_dfs), hot_items

    @cached_property
    def _item_sums(self) -> Sequence[DataFrame]:
        regular_df, *large_dfs = map(sum_items, self._lines)
        bucketed_dfs = stage_bucketed(regular_df, "item-sums", "cust", self._buckets)
        return [
            _with_decimal_sales(df)
            for df in (*bucketed_dfs, *(stage(df, "item-sums") for df in large_dfs))
        ]

    def from_days(self, transform: Transform) -> DataFrame:
        """Apply ``transform`` to the daily sales. It must process each account independently."""
        return union_by_name(map(transform, self._lines))

    def from_orders(self, transform: Transform) -> DataFrame:
        """Apply ``transform`` to the orders' invoice dates. It must process each account independently."""
        return union_by_name(map(transform, self._orders))

    def from_items(
        self, transform: Transform, for_large: Transform | None = None
    ) -> DataFrame:
        """Apply ``transform`` to the ``sum_items`` output. It must process each account independently.

        If given, ``for_large`` replaces ``transform`` for the separately staged large accounts.
        """
        regular_df, *large_dfs = self._item_sums
        return union_by_name(
            [transform(regular_df), *map(for_large or transform, large_dfs)]
        )
