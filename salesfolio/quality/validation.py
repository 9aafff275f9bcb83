"""Validation of warehouse schemas, key uniqueness, the fiscal calendar and referential integrity."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from salesfolio.errors import SourceError
from salesfolio.functions.amounts import exact_sum
from salesfolio.functions.text import is_one_of
from salesfolio.operators.grouping import union_by_name, aggregate_by
from salesfolio.sources.calendar import FiscalCalendar
from salesfolio.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS
from salesfolio.sources.scratch import resolve_output_folder
from salesfolio.sources.tables import PlainTable
from salesfolio.sources.warehouse import Warehouse

# Foreign keys used by the report, grouped by source table.
CHECKED_KEYS = {
    "fact_sales": (
        "invoice_date_key",
        "customer_key",
        "item_key",
        "product_group_key",
        "carrier_key",
        "supplier_key",
    ),
    "fact_orders": ("order_date_key", "customer_key", "location_key", "pid_key"),
    "fact_credit": ("ship_to_id", "terms_key"),
    "dim_customer": ("freightcode_key", "location_key"),
    "dim_invloc": ("item_key", "supplier_key"),
}

# Business key and label columns for each dimension whose business key should be unique.
BUSINESS_IDS = {
    "dim_customer": ("ship_to_id", "ship_to_name"),
    "dim_item": ("item_id", "item_desc"),
    "dim_productgroup": ("product_group_id", "product_group_desc"),
    "dim_supplier": ("vendor_id", "vendor_name"),
}


def check_schemas(warehouse: Warehouse, tables: Iterable[str] = tuple(SCHEMAS)) -> None:
    """Raise ``SourceError`` listing any declared columns that are missing from the files or have the wrong type.

    Reading with the declared schema alone would silently fill missing columns with nulls.
    """
    errors = []
    for table in tables:
        raw_df = warehouse.as_stored(table)
        actual_types = {
            column.lower(): data_type for column, data_type in raw_df.dtypes
        }
        for column, data_type in SCHEMAS[table].items():
            if column not in actual_types:
                errors.append(f"{table}.{column} is missing")
            elif actual_types[column] != data_type:
                errors.append(
                    f"{table}.{column} is {actual_types[column]} instead of {data_type}"
                )
    if errors:
        raise SourceError("; ".join(errors))


def _key_value_exprs(table: str, column: str) -> tuple[str, str]:
    """Return ``number`` and ``text`` expressions so numeric and string keys can share one shuffle without casting."""
    if SCHEMAS[table][column] == "string":
        return "0L AS number", f"{column} AS text"
    return f"{column} AS number", "'' AS text"


def _get_dimension_values(
    warehouse: Warehouse, targets: Iterable[tuple[str, str]]
) -> DataFrame:
    return union_by_name(
        warehouse.table(table).selectExpr(
            f"'{table}.{column}' AS target", *_key_value_exprs(table, column)
        )
        for table, column in targets
    )


def check_primary_keys(warehouse: Warehouse) -> None:
    """Raise ``SourceError`` if a dimension has duplicate primary keys, which would fan out sales rows in joins."""
    key_counts = aggregate_by(
        _get_dimension_values(warehouse, PRIMARY_KEYS.items()),
        ["target", "number", "text"],
        n="count(*)",
    )
    duplicates = aggregate_by(
        key_counts.filter("n > 1"), ["target"], n="count(*)"
    ).collect()
    if duplicates:
        raise SourceError(
            "; ".join(
                f"{row.target} repeats {row.n} of its values"
                for row in sorted(duplicates)
            )
        )


def find_unmatched_keys(warehouse: Warehouse) -> DataFrame:
    """Return row counts for checked foreign key values with no matching dimension row, including nulls.

    Each table is scanned once, and its keys are aggregated before the join.
    """

    def unpivot_keys(table: str) -> DataFrame:
        structs = (
            f"struct('{key}' AS source_column, {', '.join(_key_value_exprs(table, key))})"
            for key in CHECKED_KEYS[table]
        )
        return warehouse.table(table).selectExpr(
            f"'{table}' AS source_table", f"inline(array({', '.join(structs)}))"
        )

    keys = union_by_name(map(unpivot_keys, CHECKED_KEYS))
    key_counts = aggregate_by(
        keys, ["source_table", "source_column", "number", "text"], row_count="count(*)"
    )
    target_map_args = ", ".join(
        f"'{key}', '{table}.{column}'" for key, (table, column) in FOREIGN_KEYS.items()
    )
    text_keys = [
        key
        for key, (table, column) in FOREIGN_KEYS.items()
        if SCHEMAS[table][column] == "string"
    ]
    dimension_keys = _get_dimension_values(
        warehouse, dict.fromkeys(FOREIGN_KEYS.values())
    ).distinct()
    return (
        key_counts.selectExpr("*", f"map({target_map_args})[source_column] AS target")
        .join(dimension_keys, ["target", "number", "text"], "left_anti")
        .selectExpr(
            "source_table",
            "source_column",
            f"if({is_one_of('source_column', text_keys)}, text, CAST(number AS STRING)) AS value",
            "row_count",
        )
    )


def source_validation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate schemas, primary keys and the calendar, then write unmatched keys and count them per foreign key."""
    warehouse = Warehouse(spark, source)
    check_schemas(warehouse, dict.fromkeys([*CHECKED_KEYS, *PRIMARY_KEYS]))
    check_primary_keys(warehouse)
    FiscalCalendar(warehouse.table("dim_fiscaldates"))
    unmatched_table = PlainTable(
        spark, f"{resolve_output_folder(spark, output)}/unmatched_keys"
    ).replace(find_unmatched_keys(warehouse))
    row_counts = union_by_name(
        warehouse.table(table)
        .selectExpr("count(*) AS total_rows")
        .selectExpr(
            f"'{table}' AS source_table",
            f"explode(array{keys!r}) AS source_column",
            "total_rows",
        )
        for table, keys in CHECKED_KEYS.items()
    )
    return aggregate_by(
        row_counts.unionByName(unmatched_table.read(), allowMissingColumns=True),
        ["source_table", "source_column"],
        total_rows="max(total_rows)",
        null_rows="coalesce(sum(row_count) FILTER (WHERE value IS NULL), 0)",
        orphan_rows="coalesce(sum(row_count) FILTER (WHERE value IS NOT NULL), 0)",
        orphan_values="count(value)",
    )


def dimension_id_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate dimension business keys, which could fan out report rows, with their sales totals."""
    warehouse = Warehouse(spark, source)
    dimension_rows = union_by_name(
        warehouse.table(table).selectExpr(
            f"'{table}' AS source_table",
            f"{PRIMARY_KEYS[table]} AS key",
            f"{business_id} AS business_id",
            f"{label} AS label",
        )
        for table, (business_id, label) in BUSINESS_IDS.items()
    )
    stack_args = ", ".join(
        f"'{table}', {PRIMARY_KEYS[table]}" for table in BUSINESS_IDS
    )
    lines = warehouse.table("fact_sales").selectExpr(
        "extended_price",
        f"stack({len(BUSINESS_IDS)}, {stack_args}) AS (source_table, key)",
    )
    sales = aggregate_by(
        lines, ["source_table", "key"], line_rows="count(*)", sls="sum(extended_price)"
    )
    id_stats = aggregate_by(
        dimension_rows.join(sales, ["source_table", "key"], "left"),
        ["source_table", "business_id"],
        dim_rows="count(*)",
        lowest_key="min(key)",
        label_count="count(DISTINCT label)",
        line_rows="coalesce(sum(line_rows), 0)",
        sls=exact_sum("sls"),
    )
    return id_stats.filter("dim_rows > 1")
