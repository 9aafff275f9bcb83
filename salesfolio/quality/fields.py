"""Profiling of the fields and JSON types that each order system delivers to the web shop."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.json_text import array_as_variant
from salesfolio.functions.text import literal
from salesfolio.operators.grouping import aggregate_by
from salesfolio.operators.joins import join_lookup
from salesfolio.plans.publishing import delivered_rows, published_rows, report_table
from salesfolio.report.assembly import build_report
from salesfolio.report.toplists import LIST_LENGTH
from salesfolio.session import clone_session
from salesfolio.sources.schemas import IDENTITY_COLUMNS, SECTION_COLUMNS
from salesfolio.sources.scratch import frees_intermediates, resolve_output_folder, stage
from salesfolio.sources.warehouse import Warehouse

VARIANT_TABLE = "published_variants"

_VARIANT_SETTINGS = {
    # A duplicate key in one object must not make the whole section unreadable.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Shredding would turn arbitrary input keys into Parquet columns.
    "spark.sql.variant.writeShredding.enabled": "false",
    "spark.sql.variant.inferShreddingSchema": "false",
}
# Maps each count column to a regex over Spark type names. JSON nulls have type VOID and match none of them.
_TYPE_PATTERNS = {
    "string_values": "^STRING",
    "number_values": "^(BIGINT|DECIMAL|DOUBLE|FLOAT)",
    "other_values": "^(BOOLEAN|ARRAY|OBJECT)",
}
# Length of the longest type name above. Truncating to it only drops precision or nested type details.
_TYPE_NAME_LENGTH = 7


def parse_sections_as_variants(published_df: DataFrame) -> DataFrame:
    """Parse sections as VARIANT for path queries. A section that is not a complete JSON array becomes null."""
    return published_df.selectExpr(
        *IDENTITY_COLUMNS,
        *(f"{array_as_variant(name)} AS {name}" for name in SECTION_COLUMNS),
    )


def _count_field_types(variant_df: DataFrame) -> DataFrame:
    """Count ``values`` per origin, section, field and type. ``objects`` counts each object once, at its first field."""
    stack_args = ", ".join(
        f"{index}, {name}" for index, name in enumerate(SECTION_COLUMNS)
    )
    # Each cast copies the values, so cast each section only once. Non-object elements become null.
    cast_expr = "try_variant_get(elements, '$', 'array<map<string, variant>>')"
    fields = (
        variant_df.selectExpr(
            "origin",
            f"stack({len(SECTION_COLUMNS)}, {stack_args}) AS (section, elements)",
        )
        .selectExpr("origin", "section", f"explode_outer({cast_expr}) AS object")
        .selectExpr("origin", "section", "object IS NOT NULL AS is_object", "object")
        .selectExpr(
            "* EXCEPT (object)", "posexplode_outer(object) AS (place, field, value)"
        )
        .selectExpr("*", f"left(schema_of_variant(value), {_TYPE_NAME_LENGTH}) AS type")
    )
    object_count_expr = "count_if(is_object AND coalesce(place, 0) = 0)"
    counts = aggregate_by(
        fields,
        ["origin", "section", "field", "type"],
        values="count(*)",
        objects=object_count_expr,
    )
    section_names = ", ".join(map(literal, SECTION_COLUMNS))
    return counts.selectExpr(
        "* EXCEPT (section)", f"array({section_names})[section] AS section"
    )


def audit_fields(variant_df: DataFrame) -> DataFrame:
    """Count each origin's objects by field type, for every field that any origin has in the same section."""
    type_counts = stage(_count_field_types(variant_df), "fields")
    object_counts = stage(
        aggregate_by(type_counts, ["origin", "section"], objects="sum(objects)"),
        "objects",
    )
    observed_fields = type_counts.filter("field IS NOT NULL").drop("objects")
    expected_fields = join_lookup(
        observed_fields.select("section", "field").distinct(), object_counts, "section"
    )
    count_exprs = {
        name: f"sum(if(type RLIKE '{pattern}', values, 0))"
        for name, pattern in _TYPE_PATTERNS.items()
    }
    all_fields = expected_fields.unionByName(observed_fields, allowMissingColumns=True)
    audit = aggregate_by(
        all_fields,
        ["origin", "section", "field"],
        objects="max(objects)",
        **count_exprs,
    )
    return audit.selectExpr("*", f"objects - {' - '.join(_TYPE_PATTERNS)} AS missing")


@frees_intermediates
def published_field_audit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Write the published rows with VARIANT sections and count each order system's fields by JSON type."""
    output = resolve_output_folder(spark, output)
    variant_session = clone_session(spark, _VARIANT_SETTINGS)
    warehouse = Warehouse(variant_session, source)
    delivered_df = delivered_rows(warehouse)
    variant_df = parse_sections_as_variants(
        published_rows(build_report(warehouse, length), delivered_df)
    )
    report_table(variant_session, output, VARIANT_TABLE).replace(variant_df)
    return audit_fields(report_table(spark, output, VARIANT_TABLE).read())
