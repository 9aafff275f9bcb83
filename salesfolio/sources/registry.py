"""Register Parquet folders as external tables in the session catalog."""

from pyspark.sql import SparkSession

from salesfolio.functions.text import identifier, literal
from salesfolio.sources.files import FileSystem

_REGISTRATION_MARKER = "Parquet files registered by salesfolio"


def _describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    return {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    }


def get_table_location(spark: SparkSession, table: str) -> str | None:
    return _describe_table(spark, table).get("Location")


def schema_or_default(spark: SparkSession, schema: str | None) -> str:
    """Return the trimmed ``schema``, or the session's current schema if it is blank or None."""
    return (schema or "").strip() or spark.catalog.currentDatabase()


def register_table(spark: SparkSession, schema: str, name: str, location: str) -> None:
    """Create or replace ``schema.name`` as an external table over the files at ``location``.

    A table previously registered by this function is repointed atomically, so readers never find it missing.
    New trailing columns are added in a separate step just afterwards. The table is only dropped first if it was
    created elsewhere or its schema has changed in any other way.
    """
    location = FileSystem(spark, location).absolute(location)
    table = identifier(schema, name)
    parquet_df = spark.read.parquet(location)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {identifier(schema)}")
    if (
        spark.catalog.tableExists(table)
        and _describe_table(spark, table).get("Comment") == _REGISTRATION_MARKER
    ):
        catalog_dtypes = spark.table(table).dtypes
        if parquet_df.dtypes[: len(catalog_dtypes)] == catalog_dtypes:
            spark.sql(f"ALTER TABLE {table} SET LOCATION {literal(location)}")
            if new_columns := parquet_df.schema[len(catalog_dtypes) :]:
                spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({new_columns.toDDL()})")
            return
    definition = f"({parquet_df.schema.toDDL()}) USING parquet COMMENT {literal(_REGISTRATION_MARKER)} LOCATION {literal(location)}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} {definition}")
