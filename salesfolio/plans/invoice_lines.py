"""Maintain the latest version of each invoice line through upserts."""

from collections import Counter
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.amounts import exact_sum
from salesfolio.functions.text import is_one_of
from salesfolio.operators.grouping import aggregate_by
from salesfolio.sources.loads import Digests, Loads
from salesfolio.sources.merging import CommitMarker, split_by_match, touched_partitions
from salesfolio.sources.schemas import SCHEMAS
from salesfolio.sources.scratch import resolve_output_folder, stage, staging_scope
from salesfolio.sources.tables import PlainTable
from salesfolio.sources.warehouse import Warehouse

INITIAL_ID_BLOCKS = 32
MAX_ID_BLOCKS = 4096

_PRECEDENCE_COLUMNS = ("loaded_at", "extended_price", "qty_shipped")
_LINE_KEY = ("id_block", "invoice_line_id")
_VERSION_COLUMNS_SQL = ", ".join(
    name
    for name in dict.fromkeys([*_PRECEDENCE_COLUMNS, *SCHEMAS["fact_sales"]])
    if name not in _LINE_KEY
)
_LOAD_FIELDS_SQL = f"struct({_VERSION_COLUMNS_SQL}) AS winner, versions, sent_total"
_DEDUP_AGGREGATES = {
    "winner": "max(winner)",
    "versions": "sum(versions)",
    "sent_total": exact_sum("sent_total"),
}
_LOAD_DATE = "string(to_date(winner.loaded_at))"
# Track changes by ranges of consecutive IDs, which are few enough to broadcast even for a year of lines.
_ID_RANGE_EXPR = "invoice_line_id >> 8 AS id_run"
_ROWS_PER_TASK = 250_000


def _explode_loads(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *_LINE_KEY, f"inline(coalesce(loads, array(struct({_LOAD_FIELDS_SQL}))))"
    )


def _deduplicate_lines(df: DataFrame, estimated_rows: int) -> DataFrame:
    """Deduplicate lines with a single shuffle into ID ranges that a task can sort in memory and write directly."""
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        estimated_rows // _ROWS_PER_TASK,
    )
    df = df.repartitionByRange(num_partitions, *_LINE_KEY)
    per_load_df = aggregate_by(
        df.selectExpr("*", f"{_LOAD_DATE} AS load_date"),
        [*_LINE_KEY, "load_date"],
        **_DEDUP_AGGREGATES,
    )
    loads_expr = "if(count(*) > 1, sort_array(collect_list((winner, versions, sent_total))), NULL)"
    lines = aggregate_by(per_load_df, _LINE_KEY, **_DEDUP_AGGREGATES, loads=loads_expr)
    return lines.selectExpr(
        "invoice_line_id", "winner.*", "versions", "sent_total", "loads", "id_block"
    )


class CurrentInvoiceLines:
    """Plain Parquet with one row per line: its latest version, the number of ``versions`` and their ``sent_total``.

    The few lines that arrived on several dates keep per-date aggregates in ``loads``, so that a load can be replaced.

    Lines are partitioned by blocks of consecutive IDs, so a load of recent lines rewrites few partitions. The
    block numbers wrap around, which bounds the partition count even when IDs are sparse. ``ids_per_block`` is
    fixed when the table is created.
    """

    def __init__(
        self, spark: SparkSession, output: str, ids_per_block: int = 100_000_000
    ):
        self.table = PlainTable(
            spark, f"{output}/current_invoice_lines", partition_by=["id_block"]
        )
        self._marker = CommitMarker(self.table)
        self._ids_per_block = ids_per_block

    def loads(self) -> dict[str, int]:
        """Return the number of ingested rows per load date."""
        return self._marker.state().get("loads", {})

    def outdated(self, source: Loads) -> list[str]:
        """Return the dates of loads in ``source`` that are new or have changed since ingestion, oldest first."""
        ingested = self.loads()
        restated = source.restated(ingested, self._marker.state().get("digests", {}))
        return [
            day
            for day, count in source.counts.items()
            if count != ingested.get(day) or day in restated
        ]

    @staging_scope()
    def upsert(
        self,
        lines: DataFrame,
        batch_name: str | None = None,
        digests: Digests | None = None,
    ) -> None:
        """Upsert a batch of invoice lines. The operation is idempotent and independent of batch order.

        A named batch may contain any rows and is applied only once per name. An unnamed batch must contain complete
        loads, which replace the existing data for their load dates; their ``digests`` are saved in the commit state.
        """
        state = self._marker.state()
        ingested = state.get("loads", {})
        applied_batches = state.get("batches", [])
        if batch_name in applied_batches:
            return
        ids_per_block = state.get("ids_per_block", self._ids_per_block)
        counts = Loads(lines).counts
        block_expr = (
            f"pmod(invoice_line_id DIV {ids_per_block:d}, {MAX_ID_BLOCKS}) AS id_block"
        )
        updates_df = lines.selectExpr(
            block_expr,
            "invoice_line_id",
            f"struct({_VERSION_COLUMNS_SQL}) AS winner",
            "1L AS versions",
            "extended_price AS sent_total",
        )
        if batch_name is None:
            replaced_dates = ingested.keys() & counts.keys()
            state = {"loads": ingested | counts}
        else:
            replaced_dates = ()
            state = {
                "loads": Counter(ingested) + Counter(counts),
                "batches": [*applied_batches, batch_name],
            }
        digests = (
            self._marker.state().get("digests", {})
            | dict.fromkeys(counts)
            | dict(digests or {})
        )
        with self._marker.commit(
            ids_per_block=ids_per_block, digests=digests, **state
        ) as write:
            if self.table.exists():
                write(
                    self.table,
                    *self._merged(
                        updates_df,
                        sum(counts.values()),
                        is_one_of(_LOAD_DATE, replaced_dates),
                    ),
                )
            else:
                write(self.table, _deduplicate_lines(updates_df, sum(counts.values())))

    def _merged(
        self, updates_df: DataFrame, row_count: int, is_replaced: str
    ) -> tuple[DataFrame, list[int]]:
        stale_df = _explode_loads(self.table.read()).filter(is_replaced)
        affected_ranges = (
            updates_df.select(*_LINE_KEY)
            .union(stale_df.select(*_LINE_KEY))
            .selectExpr("id_block", _ID_RANGE_EXPR)
        )
        affected_ranges = stage(affected_ranges.distinct(), "changing-lines")
        blocks, existing_df = touched_partitions(self.table, affected_ranges)
        matched_df, unchanged_df = split_by_match(
            existing_df.selectExpr("*", _ID_RANGE_EXPR), affected_ranges, ["id_run"]
        )
        merged_df = _deduplicate_lines(
            _explode_loads(matched_df)
            .filter(f"NOT ({is_replaced})")
            .unionByName(updates_df),
            row_count + matched_df.count(),
        )
        return merged_df.unionByName(unchanged_df.drop("id_run")), blocks


def invoice_line_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert invoice lines one load year at a time, and return each line with the amount overstated by duplicates.

    Later runs process only new, resized or restated loads. Loads that the warehouse has archived are retained.
    """
    warehouse = Warehouse(spark, source)
    output = resolve_output_folder(spark, output)
    loads = Loads.of(warehouse, "fact_sales", output)
    target = CurrentInvoiceLines(spark, output)
    if not target.loads() and loads.counts:
        id_bounds = warehouse.table("fact_sales").selectExpr(
            "min(invoice_line_id)", "max(invoice_line_id)"
        )
        min_id, max_id = id_bounds.first()
        target = CurrentInvoiceLines(
            spark, output, (max_id - min_id) // INITIAL_ID_BLOCKS + 1
        )
    for _, year_dates in groupby(target.outdated(loads), key=lambda day: day[:4]):
        dates = list(year_dates)
        target.upsert(loads.rows(dates), digests=loads.digests(dates))
    if not target.table.exists():
        target.upsert(loads.rows([]))
    overstated_expr = (
        "CAST(sent_total - coalesce(extended_price, 0) AS DECIMAL(22, 4)) AS overstated"
    )
    return target.table.read().selectExpr(
        "invoice_line_id",
        "loaded_at",
        "extended_price",
        "qty_shipped",
        "versions",
        overstated_expr,
    )
