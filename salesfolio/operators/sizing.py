"""Estimate data sizes and partition counts from plan statistics, without running a Spark job."""

from pyspark.sql import DataFrame

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SOURCE_BYTES_PER_PARTITION = 16 * 1024 * 1024


def _get_plan_leaves(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def estimate_source_bytes(df: DataFrame) -> int:
    """The total size of the files that ``rows`` is computed from. A source of unknown size counts as huge."""
    return sum(source.stats().sizeInBytes() for source in _get_plan_leaves(df))


def reads_from(df: DataFrame, table: DataFrame) -> bool:
    """Return whether the stored ``table`` is a source of ``df``, ignoring subquery expressions."""
    (table_relation,) = _get_plan_leaves(table)
    return any(source.sameResult(table_relation) for source in _get_plan_leaves(df))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(PARTITIONS_SETTING))


def estimate_partitions(df: DataFrame) -> int:
    """Estimate a partition count from source size: at least the core count, capped at the shuffle partition count."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        max(num_cores, estimate_source_bytes(df) // _SOURCE_BYTES_PER_PARTITION),
        get_shuffle_partitions(df),
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` before a fan-out step such as an explode. The keys must not be skewed.

    Adaptive query execution sizes partitions by input bytes and would otherwise run that step in too few tasks.
    """
    return df.repartition(estimate_partitions(df), *keys)
