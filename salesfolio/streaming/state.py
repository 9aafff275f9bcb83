"""Running sums in Spark's state store, for results that need all of a key's sums, including unchanged ones.

A streaming aggregation emits only the changed sums. Here all sums for a key share one state row, so a micro-batch reads
and writes state only for its own keys. Sums are shuffled and stored in Arrow format, which keeps decimals exact.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Pickle this module by value so that executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# Spark batches state rows to and from Python by count, not size, and each row here holds all sums for a key.
RUNNING_SUMS_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": 250}
_CHUNK_BYTES = 2 << 20


def _chunk_by_size(items: Iterable, size_fn: Callable[..., int]) -> Iterator[list]:
    """Group ``items`` into lists of roughly ``_CHUNK_BYTES`` bytes."""
    chunk, chunk_bytes = [], 0
    for item in items:
        chunk.append(item)
        chunk_bytes += size_fn(item)
        if chunk_bytes >= _CHUNK_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _sum_measures(table: pa.Table, measures: Sequence[str]) -> pa.Table:
    """Sum ``measures``, grouping by all other columns. As in SQL, a sum is null if all its inputs are null."""
    group_cols = [name for name in table.column_names if name not in measures]
    sums = table.group_by(group_cols, use_threads=False).aggregate(
        [(name, "sum") for name in measures]
    )
    columns = [
        sums[f"{name}_sum" if name in measures else name] for name in table.column_names
    ]
    return pa.table(columns, names=table.column_names).cast(table.schema)


def _serialize_table(table: pa.Table) -> bytes:
    return table.combine_chunks().to_batches()[0].serialize().to_pybytes()


def _unpacked(payloads: Sequence[bytes], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches(
        [pa.ipc.read_record_batch(payload, schema) for payload in payloads], schema
    )


def deduplicate_locally(stream: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch. Spark's streaming deduplication has no such map-side step."""

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from _sum_measures(pa.table(batch), ()).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def running_sums(stream: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Emit all running sums for each ``key`` in a micro-batch, grouped by the columns other than ``measures``.

    ``key`` is one or more SQL expressions, and each key's sums must fit in one state row. A key may have any number of
    input rows, since each task pre-aggregates before the shuffle. Measure types must be wide enough for their sums.
    Use the update output mode, and read the stream in a session with ``RUNNING_SUMS_SETTINGS``.
    """
    schema = to_arrow_schema(stream.schema)

    def serialize_partial_sums(batches: Batches) -> Batches:
        for chunk in _chunk_by_size(batches, lambda batch: batch.nbytes):
            sums = _sum_measures(
                pa.Table.from_batches(chunk).combine_chunks(), measures
            ).sort_by("state_key")
            keys, offsets = np.unique(sums["state_key"], return_index=True)
            sums = sums.drop_columns("state_key").cast(schema)
            payloads = [
                _serialize_table(sums[start:end])
                for start, end in pairwise([*offsets, len(sums)])
            ]
            yield pa.record_batch(
                {"state_key": keys, "sums": pa.array(payloads, pa.binary())}
            )

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        sums = list(state.getOption or ())
        for pdf in pdfs:
            sums = [
                _serialize_table(
                    _sum_measures(_unpacked([*sums, *pdf["sums"]], schema), measures)
                )
            ]
        state.update(tuple(sums))
        yield pd.DataFrame({"sums": sums})

    def deserialize_sums(batches: Batches) -> Batches:
        for chunk in _chunk_by_size(
            (payload.as_py() for batch in batches for payload in batch["sums"]), len
        ):
            yield from _unpacked(chunk, schema).combine_chunks().to_batches()

    partial_sums = stream.selectExpr("*", f"xxhash64({key}) AS state_key").mapInArrow(
        serialize_partial_sums, "state_key long, sums binary"
    )
    by_key = partial_sums.groupBy("state_key")
    updated_sums = by_key.applyInPandasWithState(
        update_state,
        "sums binary",
        "sums binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return updated_sums.mapInArrow(deserialize_sums, stream.schema)
