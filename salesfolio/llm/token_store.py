"""Parquet storage for a tokenized corpus, laid out for selective reads."""

from dataclasses import dataclass
from functools import partial
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salesfolio.llm.arrays import Batches, to_list_array
from salesfolio.llm.frames import shuffle_files_freed, select_texts
from salesfolio.llm.tokenizing import Vocabulary
from salesfolio.operators.grouping import aggregate_by
from salesfolio.operators.joins import broadcast_if_small
from salesfolio.operators.sizing import get_shuffle_partitions, estimate_source_bytes

_ENCODED_SCHEMA = "doc_id long, shard_start long, n_tokens long, ids array<int>"
_UNKNOWN_SIZE = (1 << 63) - 1


@dataclass(frozen=True)
class StorageLayout:
    """Size limits for Parquet files, row groups and pages, which readers can skip using min/max statistics.

    ``encoding`` applies to the token ids: dictionary encoding uses only as many bits as the distinct ids require,
    while delta encoding needs no lookup table. The other columns are sorted or small and are always delta-encoded.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    source_bytes_per_file: int = 96 << 20
    row_group_bytes: int = 16 << 20
    row_group_documents: int = 2048
    page_bytes: int = 256 << 10
    page_documents: int = 64

    def files_for(self, texts: DataFrame) -> int:
        """Return the file count: at least one per core, or one per shuffle partition if the input size is unknown."""
        source_bytes = estimate_source_bytes(texts)
        if source_bytes >= _UNKNOWN_SIZE:
            return get_shuffle_partitions(texts)
        return max(
            texts.sparkSession.sparkContext.defaultParallelism,
            source_bytes // self.source_bytes_per_file,
        )

    def parquet_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"ids are encoded by 'dictionary' or 'delta', not {self.encoding!r}"
            )
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.block.row.count.limit": self.row_group_documents,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
        }


def _encode_shard(vocabulary: Vocabulary, batches: Batches) -> Batches:
    tokens_written = 0
    for doc_ids, token_ids, offsets in vocabulary.encode(batches):
        columns = [
            doc_ids,
            tokens_written + offsets[:-1],
            offsets[1:] - offsets[:-1],
            to_list_array(token_ids, offsets),
        ]
        yield pa.record_batch(columns, ["doc_id", "shard_start", "n_tokens", "ids"])
        tokens_written += len(token_ids)


class TokenStore:
    """A store at ``path`` with two tables: ``tokens`` (one row per document) and ``shards`` (one row per file).

    Documents are sorted by ``doc_id`` within and across files, forming a single token stream. Every input row is
    stored: null document ids sort first, duplicate ids are ordered by text, and an empty text contains only the
    end-of-document token. Long texts are never split across rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def write(
        self,
        documents: DataFrame,
        vocabulary: Vocabulary,
        layout: StorageLayout = StorageLayout(),
    ) -> "TokenStore":
        """Tokenize ``documents`` into a store that must not exist yet. Texts are shuffled once; token ids are not shuffled."""
        texts = select_texts(documents)
        partitioned = texts.repartitionByRange(layout.files_for(texts), "doc_id")
        shards = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
            partial(_encode_shard, vocabulary), _ENCODED_SCHEMA
        )
        with shuffle_files_freed(self.spark):
            writer = shards.selectExpr("spark_partition_id() AS shard", "*").write
            writer.options(**layout.parquet_options()).parquet(f"{self.path}/tokens")
        shard_sizes = aggregate_by(self._tokens(), ["shard"], tokens="sum(n_tokens)")
        shard_offsets = shard_sizes.selectExpr(
            "*", "sum(tokens) OVER (ORDER BY shard) - tokens AS tokens_before"
        )
        shard_offsets.write.parquet(f"{self.path}/shards")
        return self

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``. Filters on ``doc_id`` skip pages."""
        return self._placed(self._tokens())

    def metadata(self) -> DataFrame:
        """Return each document's id, stream offset and token count without reading the token ids."""
        return self.documents().drop("ids")

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the document slices covering stream offsets ``[start, end)``, reading only the relevant files."""
        matching_shards = self._shards().filter(
            f"tokens_before < {end:d} AND tokens_before + tokens > {start:d}"
        )
        first_shard, last_shard, last_shard_offset = matching_shards.selectExpr(
            "min(shard)", "max(shard)", "max(tokens_before)"
        ).first()
        if first_shard is None or start >= end:
            return self.documents().drop("n_tokens").limit(0)
        pushdown_filter = f"shard >= {first_shard} AND (shard < {last_shard} OR shard = {last_shard} AND shard_start < {end - last_shard_offset})"
        overlapping = self._placed(self._tokens().filter(pushdown_filter)).filter(
            f"start + n_tokens > {start:d}"
        )
        slice_start = f"greatest({start:d} - start, 0)"
        slice_end = f"least({end:d} - start, n_tokens)"
        slice_expr = (
            f"slice(ids, int({slice_start}) + 1, int({slice_end} - {slice_start}))"
        )
        return overlapping.selectExpr(
            "doc_id", f"start + {slice_start} AS start", f"{slice_expr} AS ids"
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(f"shard int, {_ENCODED_SCHEMA}").parquet(
            f"{self.path}/tokens"
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(
            "shard int, tokens long, tokens_before long"
        ).parquet(f"{self.path}/shards")

    def _placed(self, tokens: DataFrame) -> DataFrame:
        with_offsets = tokens.join(broadcast_if_small(self._shards()), "shard")
        return with_offsets.selectExpr(
            "doc_id", "tokens_before + shard_start AS start", "n_tokens", "ids"
        )
