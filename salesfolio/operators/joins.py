"""Lookup joins that broadcast only after a size check and otherwise salt hot keys to mitigate skew."""

import json
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

from salesfolio.functions.text import is_one_of
from salesfolio.operators.sizing import get_shuffle_partitions, estimate_source_bytes

BROADCAST_LIMIT_SETTING = "spark.salesfolio.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
# An in-memory hash table is many times larger than the compressed files it is built from.
_HEAP_BYTES_PER_BROADCAST_BYTE = 192
MAX_HOT_KEYS = 1000


def _get_broadcast_limit(spark: SparkSession) -> int:
    configured_limit = spark.conf.get(BROADCAST_LIMIT_SETTING, None)
    if configured_limit is not None:
        return int(configured_limit)
    max_heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return min(
        DEFAULT_BROADCAST_LIMIT, max_heap_bytes // _HEAP_BYTES_PER_BROADCAST_BYTE
    )


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether the source files of ``lookup`` fit within the broadcast limit, without running a Spark job.

    The source size is an upper bound for a lookup that only filters, aggregates or labels the source rows.
    """
    return estimate_source_bytes(lookup) <= _get_broadcast_limit(lookup.sparkSession)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if it passes the size check; otherwise let Spark pick the join strategy."""
    return broadcast(lookup) if is_broadcastable(lookup) else lookup


def _top_k_sketch_expr(key: str) -> str:
    return f"approx_top_k({key}, {MAX_HOT_KEYS}, {10 * MAX_HOT_KEYS})"


def _select_hot_keys(value_counts: list, total_rows: int, partitions: int) -> list:
    """Return the non-null values whose row count is at least half that of an average partition."""
    return [
        value
        for value, count in value_counts
        if value is not None and count >= total_rows / partitions / 2
    ]


class HotKeys:
    """Detects key values in ``df`` that are frequent enough to overload a task, using fixed-size sketches.

    Detection is lazy. Requesting any key listed in ``together`` profiles all of those keys in a single scan.
    """

    def __init__(self, df: DataFrame, together: Sequence[str] = ()):
        self._rows = df
        self._together = together
        self._found: dict[str, list] = {}

    def of(self, key: str) -> list:
        if key not in self._found:
            key_cols = self._together if key in self._together else [key]
            total_rows, *sketches = self._rows.selectExpr(
                "count(*)", *map(_top_k_sketch_expr, key_cols)
            ).first()
            for key_col, value_counts in zip(key_cols, sketches, strict=True):
                self._found[key_col] = _select_hot_keys(
                    value_counts, total_rows, get_shuffle_partitions(self._rows)
                )
        return self._found[key]


class KnownHotKeys(HotKeys):
    """Hot values of a single ``key``, supplied by ``get_hot_keys`` without scanning the data."""

    def __init__(self, key: str, get_hot_keys: Callable[[], list]):
        self._key = key
        self._find = cache(get_hot_keys)

    def of(self, key: str) -> list:
        return self._find() if key == self._key else []


def observe_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, HotKeys]:
    """Attach an observation that sketches ``key`` as ``df`` is written. Hot keys are available only after the write."""
    observation = Observation()

    def get_hot_keys() -> list:
        metrics = observation.get
        value_counts = [
            (entry.get("item"), entry["count"])
            for entry in json.loads(metrics.get("commonest") or "[]")
        ]
        return _select_hot_keys(
            value_counts, metrics.get("total", 0), get_shuffle_partitions(df)
        )

    metric_exprs = expr("count(*) AS total"), expr(
        f"to_json({_top_k_sketch_expr(key)}) AS commonest"
    )
    return df.observe(observation, *metric_exprs), KnownHotKeys(key, get_hot_keys)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    skewed_like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` (inner, left, semi or anti) to a lookup that may be too large to broadcast.

    A large lookup uses a shuffle join, after one scan of ``df`` to detect hot keys. If ``df`` is streaming
    or expensive to compute, pass ``skewed_like`` to take the hot keys from another source instead.
    The choice of hot keys does not affect the result.
    """
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), key, how)
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(key).distinct()
    if not isinstance(skewed_like, HotKeys):
        skewed_like = HotKeys(df if skewed_like is None else skewed_like)
    hot_keys = skewed_like.of(key)
    if not hot_keys and how in ("inner", "left_semi"):
        return df.join(lookup, key, how)
    return salted_join(df, lookup, key, how, hot_keys, get_shuffle_partitions(df))


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str, hot_keys: list, num_salts: int
) -> DataFrame:
    """Shuffle-join ``df`` to ``lookup``, spreading rows with a hot or null join key over ``num_salts`` partitions.

    The salt comes from the row's input partition ID. Unlike a hash it can separate exact duplicates, and unlike
    a random number it is stable across task retries.
    """
    is_hot = is_one_of(key, hot_keys)
    salted_df = df.selectExpr(
        "*",
        f"if({key} IS NULL OR {is_hot}, spark_partition_id() % {num_salts}, 0) AS salt",
    )
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0))) AS salt"
    )
    return salted_df.join(replicated_lookup, [key, "salt"], how).drop("salt")
