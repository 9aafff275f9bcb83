"""Stage intermediate results on shared storage that survives executor loss."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from tempfile import gettempdir
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.text import is_one_of, literal
from salesfolio.operators.sizing import reads_from
from salesfolio.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_staged_in_scope: ContextVar[dict[TemporaryFolder, DataFrame]] = ContextVar(
    "staged_in_scope"
)


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder, falling back to the system temp folder only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a temporary folder that is deleted on application exit."""
    if output is None:
        return TemporaryFolder(spark, shared_folder(spark), "salesfolio-trial").path
    return str(output).rstrip("/")


def stage(
    rows: DataFrame, purpose: str, compression: str = "snappy", **options: str
) -> DataFrame:
    """Materialize ``rows`` to a staging table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss, truncates the lineage and has a known size. It is deleted
    when the enclosing ``staging_scope`` exits, or on application exit if there is no scope.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, shared_folder(spark), f"salesfolio-{purpose}")
    # Disabling dictionary encoding speeds up writes and makes file size a better estimate for broadcast decisions.
    writer = rows.write.option("parquet.enable.dictionary", False).options(**options)
    writer.parquet(f"{folder.path}/rows", compression=compression)
    staged_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _staged_in_scope.get({})[folder] = staged_df
    return staged_df


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files in place."""
    name = f"salesfolio_staged_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_in_buckets(
    rows: DataFrame,
    path: str,
    key: str,
    buckets: int,
    partition_by: str,
    **options: str,
) -> None:
    """Write ``rows`` to a new folder at the absolute ``path``, bucketing each partition by ``key``.

    Spark only gets bucketing metadata from the catalog, so the table is registered while it is written or opened.
    """
    with _temporary_table_name(rows.sparkSession) as name:
        writer = rows.write.option("parquet.enable.dictionary", False).bucketBy(
            buckets, key
        )
        writer.saveAsTable(
            name, "parquet", partitionBy=partition_by, path=path, **options
        )


def read_bucketed(
    spark: SparkSession, path: str, schema_ddl: str, key: str, buckets: int
) -> DataFrame:
    """Read one partition folder of a bucketed table. Grouping the result by ``key`` needs no shuffle."""
    with _temporary_table_name(spark) as name:
        storage_clause = (
            f"CLUSTERED BY ({key}) INTO {buckets:d} BUCKETS LOCATION {literal(path)}"
        )
        spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING parquet {storage_clause}")
        return spark.table(name)


def stage_bucketed(
    rows: DataFrame, purpose: str, key: str, buckets: int, apart: Sequence = ()
) -> list[DataFrame]:
    """Stage ``rows``, already partitioned by ``key``, as a bucketed table so that grouping by it needs no shuffle.

    If ``apart`` lists any key values, their rows are returned as a second DataFrame that uses regular file splits.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, shared_folder(spark), f"salesfolio-{purpose}")
    path = folder.absolute(f"{folder.path}/rows")
    flagged_df = rows.selectExpr("*", f"if({is_one_of(key, apart)}, 1, 0) AS apart")
    write_in_buckets(flagged_df, path, key, buckets, "apart")
    staged_dfs = [
        read_bucketed(spark, f"{path}/apart=0", rows.schema.toDDL(), key, buckets)
    ]
    _staged_in_scope.get({})[folder] = staged_dfs[0]
    if apart:
        staged_dfs.append(
            spark.read.schema(flagged_df.schema)
            .parquet(path)
            .filter("apart = 1")
            .drop("apart")
        )
    return staged_dfs


@contextmanager
def staging_scope() -> Iterator[dict[TemporaryFolder, DataFrame]]:
    """Delete the tables staged in this scope on exit. Can also decorate jobs that write out everything they return."""
    staged: dict[TemporaryFolder, DataFrame] = {}
    token = _staged_in_scope.set(staged)
    try:
        yield staged
    finally:
        _staged_in_scope.reset(token)
        for folder in staged:
            folder.remove()


def frees_intermediates(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its staging tables, except those that its result still reads from."""

    @wraps(job)
    def wrapper(*args, **options) -> DataFrame:
        with staging_scope() as staged:
            result = job(*args, **options)
            referenced = {
                folder: staged.pop(folder)
                for folder in list(staged)
                if reads_from(result, staged[folder])
            }
        _staged_in_scope.get({}).update(referenced)
        return result

    return wrapper
