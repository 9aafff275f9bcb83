"""Incremental maintenance of the stored sales base as loads arrive, the date advances and dimensions change."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.text import is_one_of
from salesfolio.operators.grouping import union_by_name, aggregate_by
from salesfolio.operators.joins import join_lookup
from salesfolio.report.accounts import get_buyer_accounts, filter_to_accounts
from salesfolio.report.sales import (
    BASE_KEY,
    get_listed_customers,
    aggregate_sales_base,
    window_lines,
)
from salesfolio.sources.changes import ChangedKeys, fingerprints
from salesfolio.sources.loads import Loads
from salesfolio.sources.merging import CommitMarker, split_by_match, touched_partitions
from salesfolio.sources.scratch import resolve_output_folder, stage, staging_scope
from salesfolio.sources.tables import PlainTable
from salesfolio.sources.warehouse import Warehouse

_DIMENSION_JOIN_KEYS = {
    "product_group_key": "product_group_key",
    "supplier_key": "supplier_key",
    "carrier_key": "lookup_key",
}


def _labels(warehouse: Warehouse) -> DataFrame:
    """Return ``fingerprints`` of the dimension attributes used by the sales base, for change detection."""
    return fingerprints(
        warehouse.calendar.window.selectExpr("date_id", "* EXCEPT (date_id)"),
        get_listed_customers(warehouse).select(
            "ship_to_id", "customer_key", "customer_id"
        ),
        warehouse.table("dim_productgroup").select(
            "product_group_key", "product_group_id", "cat"
        ),
        warehouse.table("dim_supplier").select("supplier_key", "vendor_id"),
        warehouse.table("dim_lookup").select("lookup_key", "order_type"),
    )


def _build_base_rows(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    base = aggregate_sales_base(
        warehouse.replacing(fact_sales=lines),
        source_rows="count(*)",
        last_loaded="max(loaded_at)",
    )
    return base.selectExpr("*", "yyyy || mm AS fiscal_month")


def _reaggregate_base(df: DataFrame) -> DataFrame:
    return aggregate_by(
        df,
        [*BASE_KEY, "fiscal_month"],
        qty="sum(qty)",
        sls="CAST(sum(sls) AS DECIMAL(22, 4))",
        source_rows="sum(source_rows)",
        last_loaded="max(last_loaded)",
    )


class StoredSalesBase:
    """The sales base as plain Parquet, partitioned by fiscal month. Updates overwrite only the affected partitions."""

    def __init__(self, warehouse: Warehouse, output: str):
        self._warehouse = warehouse
        self.table = PlainTable(
            warehouse.spark,
            f"{output}/current_sales_base",
            partition_by=["fiscal_month"],
        )
        self._labels = PlainTable(warehouse.spark, f"{output}/sales_base_labels")
        self._marker = CommitMarker(self.table, self._labels)

    def loads(self) -> dict[str, int]:
        """Return the number of ingested invoice lines per load date."""
        return self._marker.state().get("loads", {})

    def read(self) -> DataFrame:
        return self.table.read().drop("fiscal_month")

    def start(self, loads: Loads) -> None:
        """Fully rebuild the table from the given ``loads`` of invoice lines."""
        with self._marker.commit(
            loads=loads.counts, digests=loads.digests(loads.counts)
        ) as write:
            write(
                self.table,
                _build_base_rows(self._warehouse, loads.rows(loads.counts)).hint(
                    "rebalance", "fiscal_month"
                ),
            )
            write(self._labels, _labels(self._warehouse))

    @staging_scope()
    def merge(self, loads: Loads) -> None:
        """Aggregate the ``loads`` that have not been ingested yet and merge them into the table."""
        ingested = self.loads()
        new_loads = {
            day: count for day, count in loads.counts.items() if day not in ingested
        }
        if not new_loads:
            return
        batch = stage(_build_base_rows(self._warehouse, loads.rows(new_loads)), "batch")
        months, existing_df = touched_partitions(self.table, batch)
        matched_df, unchanged_df = split_by_match(existing_df, batch, BASE_KEY)
        merged_df = _reaggregate_base(matched_df.unionByName(batch)).hint(
            "rebalance", "fiscal_month"
        )
        with self._marker.commit(**self._state_with(loads, new_loads)) as write:
            if months:
                write(self.table, merged_df.unionByName(unchanged_df), months)

    @staging_scope()
    def resume(self, source: Loads) -> bool:
        """Recompute the days and accounts changed since the last run. Return False if a full rebuild is required.

        A day is recomputed if it enters or leaves the window or its period, or if an ingested load has late-arriving
        lines for it. A restated load also invalidates any day whose rows were last loaded on or after its load date.
        An account is recomputed if its listed customer rows or a dimension row referenced by its lines changed.
        A full rebuild is required if the table is missing or an ingested load now has fewer lines in the source.
        """
        warehouse = self._warehouse
        ingested = self.loads()
        if not self.table.exists() or any(
            source.counts.get(day, 0) < count for day, count in ingested.items()
        ):
            return False
        current_fingerprints = stage(_labels(warehouse), "labels")
        changes = ChangedKeys(self._labels.read(), current_fingerprints)
        restated = source.restated(ingested, self._marker.state().get("digests", {}))
        revised = {
            day: count
            for day, count in source.grown(ingested).items()
            if day in ingested
        } | restated
        if changes.kinds or revised:
            late_days = window_lines(
                warehouse.replacing(fact_sales=source.rows(revised))
            ).select("date_id")
            if restated:
                invalidated_df = self.table.read().filter(
                    f"last_loaded >= TIMESTAMP_NTZ '{min(restated)}'"
                )
                late_days = late_days.union(invalidated_df.select("date_id"))
            date_ids = {
                *changes.listed("date_id", "int"),
                *(row.date_id for row in late_days.distinct().collect()),
            }
            with self._marker.commit(**self._state_with(source, revised)) as write:
                write(
                    self.table, *self._redone(source.rows(ingested), date_ids, changes)
                )
                write(self._labels, current_fingerprints)
        return True

    def _state_with(self, source: Loads, counts: dict[str, int]) -> dict:
        digests = self._marker.state().get("digests", {})
        return {
            "loads": self.loads() | counts,
            "digests": digests | source.digests(counts),
        }

    def _redone(
        self, lines: DataFrame, date_ids: set[int], changes: ChangedKeys
    ) -> tuple[DataFrame, list[str]]:
        warehouse = self._warehouse.replacing(fact_sales=lines)
        date_keys = (
            day.date_key
            for day in warehouse.calendar.window_days
            if day.date_id in date_ids
        )
        source_filter = is_one_of("invoice_date_key", date_keys)
        target_filter = is_one_of("date_id", date_ids)
        new_dfs = [_build_base_rows(warehouse, lines.filter(source_filter))]
        stale_dfs = [self.table.read().filter(target_filter)]
        accounts = None
        if changes.kinds - {"date_id"}:
            buyer_dfs = changes.users(
                window_lines(warehouse), "customer_key", **_DIMENSION_JOIN_KEYS
            )
            accounts = union_by_name(
                [
                    changes.of("ship_to_id"),
                    *(get_buyer_accounts(warehouse, df) for df in buyer_dfs),
                ]
            )
            accounts = stage(accounts.distinct(), "accounts")
            new_dfs.append(
                _build_base_rows(
                    filter_to_accounts(warehouse, accounts),
                    lines.filter(f"NOT ({source_filter})"),
                )
            )
            stale_dfs.append(
                join_lookup(self.table.read(), accounts, "ship_to_id", "left_semi")
            )
        recomputed_df = stage(union_by_name(new_dfs), "redone")
        months, existing_df = touched_partitions(
            self.table, union_by_name([recomputed_df, *stale_dfs])
        )
        unchanged_df = existing_df.filter(f"NOT ({target_filter})")
        unchanged_df = (
            unchanged_df
            if accounts is None
            else join_lookup(unchanged_df, accounts, "ship_to_id", "left_anti")
        )
        return (
            recomputed_df.hint("rebalance", "fiscal_month").unionByName(unchanged_df),
            months,
        )


@staging_scope()
def sales_base_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge each pending daily load into the stored sales base and return the result.

    If the table does not exist, it is initialised from the loads before the last business day. The final load is
    submitted twice to simulate a scheduler retry after a missed acknowledgement.
    """
    warehouse = Warehouse(spark, source)
    output = resolve_output_folder(spark, output)
    loads = Loads.of(warehouse, "fact_sales", output)
    base = StoredSalesBase(warehouse, output)
    if not base.resume(loads):
        base.start(
            loads.only(
                [
                    day
                    for day in loads.counts
                    if day < str(warehouse.calendar.last_business_day)
                ]
            )
        )
    pending_dates = list(loads.grown(base.loads()))
    staged_loads = loads.staged(pending_dates)
    for day in pending_dates + pending_dates[-1:]:
        base.merge(staged_loads.only([day]))
    return base.read()
