"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from salesfolio.operators.grouping import union_by_name
from salesfolio.operators.joins import (
    HotKeys,
    broadcast_if_small,
    join_lookup,
    salted_join,
)
from salesfolio.operators.sizing import get_shuffle_partitions
from salesfolio.sources.scratch import stage

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HOT_KEY_SAMPLE_FRACTION = 0.02


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select texts with a non-null ``doc_id``, which is required to compare documents."""
    return select_texts(documents).filter("doc_id IS NOT NULL")


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete shuffle files as soon as each write completes.

    The files are about as large as the corpus and would otherwise accumulate until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialise(rows: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Stage ``rows`` as a compressed table in the shared scratch directory and clean up the shuffle files."""
    with shuffle_files_freed(rows.sparkSession):
        return stage(rows, purpose, compression="zstd", **options)


def materialise_in_passes(
    share: Callable[[int, int], DataFrame], num_passes: float, purpose: str
) -> DataFrame:
    """Materialise each ``share(pass_index, num_passes)`` and union the results.

    Passes run sequentially, so only one pass has shuffle files on disk at a time.
    """
    num_passes = max(ceil(num_passes), 1)
    return union_by_name(
        [
            materialise(share(pass_index, num_passes), purpose)
            for pass_index in range(num_passes)
        ]
    )


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that Spark does not broadcast a corpus-scale table based on its compressed size."""
    return rows.hint("merge")


def _sample_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    return HotKeys(rows.select(key).sample(_HOT_KEY_SAMPLE_FRACTION, seed=0))


def look_up(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a typically small lookup table, broadcasting it if it fits and salting hot keys otherwise."""
    return join_lookup(rows, lookup, key, how, skewed_like=_sample_hot_keys(rows, key))


def salted_shuffle_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Shuffle-join ``rows`` to a lookup table that grows with the corpus, salting hot keys."""
    return salted_join(
        rows,
        hint_shuffle_join(lookup),
        key,
        how,
        _sample_hot_keys(rows, key).of(key),
        get_shuffle_partitions(rows),
    )


def join_annotations(
    rows: DataFrame, annotations: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Left-join ``rows`` to ``annotations``, which has at most one row per key, so there are no hot keys to salt."""
    return rows.join(hint_shuffle_join(annotations), key, "left")


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` whose ``doc_id`` is not in ``excluded``, preserving all columns."""
    ids = materialise(excluded.select("doc_id"), "unwanted")
    return documents.join(
        broadcast_if_small(ids), documents["doc_id"] == ids["doc_id"], "left_anti"
    )
