"""Access to the sales warehouse, a star schema stored in a folder or in the session catalog."""

from copy import copy

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.text import identifier
from salesfolio.operators.joins import HotKeys, join_lookup
from salesfolio.sources.calendar import FiscalCalendar
from salesfolio.sources.files import FileSystem
from salesfolio.sources.registry import get_table_location
from salesfolio.sources.schemas import (
    FOREIGN_KEYS,
    HIGH_CARDINALITY_KEYS,
    SCHEMAS,
    get_schema_ddl,
)

CATALOG_PREFIX = "catalog:"
PROBED_FILES = 64


class Warehouse:
    """Reads tables from ``<path>/<name>.parquet``, or from ``<schema>.<name>`` if the path is ``catalog:<schema>``.

    Each table is read with its declared schema.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = (
            self.path.removeprefix(CATALOG_PREFIX)
            if self.path.startswith(CATALOG_PREFIX)
            else None
        )
        self._stored: dict[str, DataFrame] = {}
        self._replaced: dict[str, DataFrame] = {}
        self._hot_keys: dict[DataFrame, HotKeys] = {}
        self._calendars: dict[DataFrame, FiscalCalendar] = {}

    def location(self, name: str) -> str | None:
        """Return the table's storage location, or None for a catalog view."""
        if self.schema is None:
            return f"{self.path}/{name}.parquet"
        return get_table_location(self.spark, identifier(self.schema, name))

    def as_stored(self, name: str) -> DataFrame:
        """Read the table with its actual schema instead of the declared one."""
        if self.schema is None:
            return self.spark.read.parquet(self.location(name))
        self.spark.catalog.refreshTable(identifier(self.schema, name))
        return self.spark.table(identifier(self.schema, name))

    def table(self, name: str) -> DataFrame:
        return self._replaced[name] if name in self._replaced else self._read(name)

    def _read(self, name: str) -> DataFrame:
        if name not in self._stored and self.schema is None:
            self._stored[name] = self.spark.read.schema(get_schema_ddl(name)).parquet(
                self.location(name)
            )
        elif name not in self._stored:
            casts = (
                f"CAST(`{column}` AS {data_type}) AS `{column}`"
                for column, data_type in SCHEMAS[name].items()
            )
            self._stored[name] = self.as_stored(name).selectExpr(*casts)
        return self._stored[name]

    def replacing(self, **tables: DataFrame) -> "Warehouse":
        """Return a copy of the warehouse with some tables overridden, for example by a daily load or a stream."""
        warehouse = copy(self)
        warehouse._replaced = self._replaced | tables
        return warehouse

    @property
    def calendar(self) -> FiscalCalendar:
        dates_df = self.table("dim_fiscaldates")
        if dates_df not in self._calendars:
            self._calendars[dates_df] = FiscalCalendar(dates_df)
        return self._calendars[dates_df]

    def files_in_folder(self, name: str) -> list[str]:
        """List the files of a folder-backed table, which a scan can filter by ``_metadata``. Empty for other tables."""
        location = None if name in self._replaced else self.location(name)
        if location is None or not FileSystem(self.spark, location).is_folder(location):
            return []
        try:
            return self._read(name).select("_metadata").inputFiles()
        except AnalysisException:
            return []

    def hot_keys(self, name: str) -> HotKeys:
        """Return a table's hot keys, cached across joins. A stream is assumed to have the same skew as its history.

        Tables with many files are sampled by file, since hot keys only affect performance and never change a result.
        """
        if self.table(name).isStreaming:
            static_warehouse = copy(self)
            static_warehouse._replaced = {}
            return static_warehouse.hot_keys(name)
        df = self.table(name)
        if df not in self._hot_keys:
            step = len(self.files_in_folder(name)) // PROBED_FILES
            sample_df = (
                df.filter(f"pmod(xxhash64(_metadata.file_path), {step}) = 0")
                if step > 1
                else df
            )
            self._hot_keys[df] = HotKeys(
                sample_df, [key for key in HIGH_CARDINALITY_KEYS if key in df.columns]
            )
        return self._hot_keys[df]

    def knowing(self, name: str, hot_keys: HotKeys) -> "Warehouse":
        """Return a copy of the warehouse that uses precomputed ``hot_keys`` for a table instead of sampling it."""
        warehouse = copy(self)
        warehouse._hot_keys = self._hot_keys | {self.table(name): hot_keys}
        return warehouse

    def attach(
        self, df: DataFrame, key: str, *columns: str, how: str = "left"
    ) -> DataFrame:
        """Join ``columns`` (names or SQL expressions) from the dimension that the foreign ``key`` references.

        A null or unmatched key yields nulls, or drops the row if ``how`` is ``"inner"``.
        """
        dimension, dimension_key = FOREIGN_KEYS[key]
        return self.join(
            df,
            self.table(dimension).selectExpr(f"{dimension_key} AS {key}", *columns),
            key,
            how,
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, key: str, how: str
    ) -> DataFrame:
        """Call ``join_lookup`` with the hot keys of the table that has ``key`` and shares most columns with ``df``."""
        columns = set(df.columns)
        candidate_tables = [name for name, schema in SCHEMAS.items() if key in schema]
        source_table = max(
            candidate_tables, key=lambda name: len(columns.intersection(SCHEMAS[name]))
        )
        return join_lookup(
            df, lookup_df, key, how, skewed_like=self.hot_keys(source_table)
        )
