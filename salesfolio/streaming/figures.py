"""Streaming jobs that update the report's metrics as invoice lines arrive."""

import json
from functools import cached_property
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.text import is_one_of
from salesfolio.operators.grouping import aggregate_by, top_n_per_group
from salesfolio.operators.joins import broadcast_if_small
from salesfolio.report.kpis import compare_spend, count_orders
from salesfolio.report.periods import with_total_category
from salesfolio.report.sales import (
    IS_COUNTED_ORDER,
    get_account_sales,
    get_purchase_history,
)
from salesfolio.report.toplists import ITEMS_BY_SALES, rank_list
from salesfolio.sources.files import FileSystem
from salesfolio.sources.scratch import stage
from salesfolio.sources.warehouse import Warehouse
from salesfolio.streaming.job import StreamJob
from salesfolio.streaming.state import (
    RUNNING_SUMS_SETTINGS,
    running_sums,
    deduplicate_locally,
)

DORMANCY_THRESHOLD_DAYS = 90


class SpendStream(StreamJob):
    """Tracks year-over-year spend. The state store holds the exact sums, and changed metrics are upserted."""

    output_mode = "update"

    def __init__(self, warehouse: Warehouse, output: str):
        super().__init__(warehouse, output)
        self._spend = self.by_account("spend", "cust", "tf", "cat")

    def transform(self, stream_warehouse: Warehouse) -> DataFrame:
        return compare_spend(get_account_sales(stream_warehouse, "cat"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._spend.upsert(stage(batch_df, "batch"))

    def result(self) -> DataFrame:
        return self._spend.read()


class LastPurchaseStream(StreamJob):
    """Tracks first and last purchase dates. Dormancy is computed on read, since inactive accounts produce no rows."""

    output_mode = "update"

    def __init__(self, warehouse: Warehouse, output: str):
        super().__init__(warehouse, output)
        self._accounts = self.by_account("purchase_dates", "ship_to_id")

    def transform(self, stream_warehouse: Warehouse) -> DataFrame:
        return aggregate_by(
            get_purchase_history(stream_warehouse),
            ["ship_to_id"],
            first_purchased="min(dt)",
            last_purchased="max(dt)",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._accounts.upsert(stage(batch_df, "batch"))

    def result(self) -> DataFrame:
        dormancy_cutoff = self.warehouse.calendar.days_ago(DORMANCY_THRESHOLD_DAYS)
        return self._accounts.read().selectExpr(
            "*", f"last_purchased < {dormancy_cutoff} AS dormant"
        )


class OrderCountStream(StreamJob):
    """Tracks year-over-year order counts using Spark's built-in streaming deduplication and aggregation.

    The window is split into a few spans of consecutive days with the same YTD and MTD flags. A late line can change an
    order's first span, but "invoiced by the end of this span" stays true once it holds. Each such (order, span) pair
    passes deduplication once and emits +1 for its span and -1 for the next. For each order, these deltas cancel out
    everywhere except in its first span.
    """

    output_mode = "update"

    def __init__(self, warehouse: Warehouse, output: str):
        super().__init__(warehouse, output)
        self._counts = self.by_account("order_counts", "cust", "tf", "cat")

    def _span_ends(self) -> str:
        days = sorted(self.warehouse.calendar.window_days, key=lambda day: day.date_id)
        spans = groupby(days, key=lambda day: (day.ytd_flag, day.mtd_flag))
        return f"CAST(array({', '.join(str(max(day.date_id for day in span)) for _, span in spans)}) AS ARRAY<INT>)"

    def transform(self, stream_warehouse: Warehouse) -> DataFrame:
        span_ends = self._span_ends()
        lines_df = get_account_sales(stream_warehouse, "cat", "order_type").filter(
            IS_COUNTED_ORDER
        )
        span_end_expr = (
            f"array_min(filter({span_ends}, end -> end >= date_id)) AS own_end"
        )
        orders_df = with_total_category(
            deduplicate_locally(
                lines_df.selectExpr("cust", "cat", "order_no", span_end_expr)
            )
        )
        invoiced_by_expr = (
            f"explode(filter({span_ends}, end -> end >= own_end)) AS invoiced_by"
        )
        order_spans_df = orders_df.selectExpr(
            "cust", "cat", "order_no", invoiced_by_expr
        )
        next_end_expr = f"array_min(filter({span_ends}, end -> end > invoiced_by))"
        deltas_df = order_spans_df.dropDuplicates().selectExpr(
            "*", f"stack(2, invoiced_by, 1, {next_end_expr}, -1) AS (date_id, weight)"
        )
        return count_orders(stream_warehouse, deltas_df, weight="weight")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = stage(batch_df, "batch")
        self._counts.upsert(counts_df.filter("cy > 0 OR py > 0"), keys=counts_df)

    def result(self) -> DataFrame:
        return self._counts.read()


class TopItemsStream(StreamJob):
    """Tracks each account's top items by sales.

    The state holds exact sums for every item per account, since returns can move any item back into the top N.
    The items of a very large account are hashed into shards, each with its own state. Each shard's top N is stored,
    and the account's top N is selected from those candidates.
    """

    output_mode = "update"
    settings = RUNNING_SUMS_SETTINGS

    def __init__(
        self, warehouse: Warehouse, output: str, length: int = ITEMS_BY_SALES.length
    ):
        super().__init__(warehouse, output)
        self._top = ITEMS_BY_SALES.cut_at(length)
        self._lists = self.by_account("top_items", "cust")
        self._shards = self.by_account("shard_leaders", "cust", "shard")

    @cached_property
    def _sharding(self) -> dict:
        """The hot ``accounts`` in the historical data and their number of ``shards``, both fixed on the first run."""
        fs = FileSystem(self.spark, self.output)
        path = f"{self.output}/sharding.json"
        if not fs.exists(path):
            is_hot = is_one_of(
                "customer_key", self.warehouse.hot_keys("fact_sales").of("customer_key")
            )
            accounts = {
                row.ship_to_id
                for row in self.warehouse.table("dim_customer").filter(is_hot).collect()
            }
            fs.create_text(
                path,
                json.dumps({"accounts": sorted(accounts), "shards": self.partitions()}),
            )
        return json.loads(fs.read_text(path))

    def transform(self, stream_warehouse: Warehouse) -> DataFrame:
        is_sharded = is_one_of("cust", self._sharding["accounts"])
        shard_expr = f"if({is_sharded}, pmod(xxhash64(item_id), {self._sharding['shards']:d}), NULL) AS shard"
        columns = (
            "cust",
            shard_expr,
            "fy",
            "fm",
            "cat",
            "item_id",
            "CAST(sls AS DECIMAL(22, 4)) AS sls",
            "qty",
        )
        return running_sums(
            get_account_sales(stream_warehouse, "cat").selectExpr(*columns),
            "cust, shard",
            ["sls", "qty"],
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        ranked_df = stage(rank_list(batch_df, self._top, scope=["shard"]), "leaders")
        top_items_df = ranked_df.filter("shard IS NULL")
        if self._sharding["accounts"]:
            shard_updates_df = ranked_df.filter("shard IS NOT NULL").drop("r")
            self._shards.upsert(shard_updates_df)
            candidates_df = self._shards.read().join(
                broadcast_if_small(shard_updates_df), "cust", "left_semi"
            )
            top_items_df = top_items_df.unionByName(
                top_n_per_group(
                    candidates_df,
                    ["cust", "tf", "cat"],
                    self._top.order,
                    self._top.length,
                )
            )
        columns = (
            "cust",
            "tf",
            "cat",
            "item_id",
            "slscy",
            "slspy",
            "qtycy",
            "qtypy",
            "r",
        )
        self._lists.upsert(top_items_df.select(*columns), keys=ranked_df)

    def result(self) -> DataFrame:
        return self._lists.read()


def stream_spend_kpi(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Update each account's year-over-year spend as invoice lines arrive."""
    return SpendStream.run(spark, source, output, landing)


def stream_last_purchase(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Update each account's first and last purchase dates, and flag dormant accounts."""
    return LastPurchaseStream.run(spark, source, output, landing)


def stream_order_kpi(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Update order counts, reassigning an order's period when a late-arriving line has an earlier invoice date."""
    return OrderCountStream.run(spark, source, output, landing)


def stream_top_items(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Update each account's top items by sales as invoice lines and returns arrive."""
    return TopItemsStream.run(spark, source, output, landing)
