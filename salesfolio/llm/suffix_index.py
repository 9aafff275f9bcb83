"""An incremental index of sparse suffix arrays for finding long repeated substrings in a corpus.

Each window of ``length`` bytes has an anchor (its minimizer): the position whose first few bytes, the head, have the
smallest hash. Identical windows have identical anchors, so only the suffixes starting at anchors need to be sorted,
about one in forty. An entry represents the consecutive windows that share an anchor and stores a hash of their bytes,
called its context.

The arrays are stored in levels of 1, 2, 4, ... batches (Bentley and Saxe's logarithmic method). All levels use the
same range partitioning of suffixes and are bucketed by range. A new batch is sorted and shuffled into those buckets,
where each range is merged and scanned together with the stored levels, so only the batch is shuffled. The same pass
compacts levels of equal size, so each entry is rewritten only a logarithmic number of times.

When a range exceeds ten times its target size, through corpus growth or skew from a passage shared by many documents,
the range boundaries are recomputed and all levels are compacted into one.
"""

import json
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesfolio.llm.frames import select_texts_with_id, materialise, shuffle_files_freed
from salesfolio.llm.suffix_arrays import (
    ARRAY,
    BLOCK_SCHEMA,
    ENTRY_SCHEMA,
    MARKED_BLOCK_SCHEMA,
    REPEAT,
    TIED,
    SuffixRanges,
)
from salesfolio.operators.grouping import union_by_name, aggregate_by
from salesfolio.operators.sizing import get_shuffle_partitions
from salesfolio.sources.files import FileSystem, TemporaryFolder
from salesfolio.sources.scratch import (
    frees_intermediates,
    read_bucketed,
    write_in_buckets,
)

# At this many ranges, the boundaries take 8 MiB per task and the sample used to compute them takes 128 MiB.
_MAX_RANGES = 1 << 18
_SAMPLED_KEYS_PER_RANGE = 16
_MAX_GROWTH = 10
_MAX_BUCKETS = 100_000
# Keep row groups small: Spark reads a row group's rows together, and a single block can exceed a megabyte.
_BLOCK_OPTIONS = {
    "parquet.block.row.count.limit": "32",
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class IndexLevel:
    """Metadata for a suffix array built from one or more batches, covering documents ``first_id`` to ``last_id``."""

    folder: str
    batches: int
    first_id: int
    last_id: int


def _blocks_to_rows(
    blocks: DataFrame, ranges: SuffixRanges, *extra_exprs: str
) -> DataFrame:
    schema = f"{blocks.selectExpr(*extra_exprs).schema.toDDL()}, {ENTRY_SCHEMA}"
    return blocks.selectExpr(*extra_exprs, "entries").mapInArrow(ranges.as_rows, schema)


def _find_matches(blocks: DataFrame, ranges: SuffixRanges) -> DataFrame:
    match_blocks = blocks.filter(f"kind <> '{ARRAY}'")
    return materialise(
        _blocks_to_rows(
            match_blocks,
            ranges,
            f"kind = '{REPEAT}' AS repeat",
            f"kind = '{TIED}' AS tied",
        ),
        "matches",
    )


class SuffixIndex:
    """An index at ``path`` for finding repeats of at least ``length`` bytes. It stores positions, not text.

    Each range targets about ``range_entries`` entries, and a task holds one range in memory at a time.

    Each batch is committed by writing a small numbered manifest of the levels last, so an interrupted run leaves the
    index unchanged. Compacted levels are deleted only if this instance wrote them; those from earlier runs stay on disk.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: int = 100,
        range_entries: int = 1 << 16,
    ):
        if length < 8:
            raise ValueError(f"repeats must be at least 8 bytes long, not {length}")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.length = length
        self.levels: list[IndexLevel] = []
        self.ranges = SuffixRanges(length)
        self._buckets = 1
        self._range_entries = range_entries
        self._files = FileSystem(spark, self.path)
        self._written: dict[str, TemporaryFolder] = {}
        manifests = [
            name for name in self._files.names_in(self.path) if name.endswith(".json")
        ]
        if manifests:
            state = json.loads(self._files.read_text(f"{self.path}/{manifests[-1]}"))
            if state["length"] != length:
                raise ValueError(
                    f"the index at {self.path} was built for repeats of {state['length']} bytes"
                )
            self._adopt(state)

    @frees_intermediates
    def add(self, batch: DataFrame) -> DataFrame:
        """Index a batch of documents and return the entries flagged as ``repeat`` or ``tied``.

        Document ids must be greater than all ids already indexed. An entry is a ``repeat`` if an earlier entry has
        the same full context. Entries are ``tied`` if only their heads match, so their texts must be compared.
        """
        texts = select_texts_with_id(batch)
        first_id, last_id = texts.selectExpr("min(doc_id)", "max(doc_id)").first()
        if first_id is None:
            return self.spark.createDataFrame(
                [], f"repeat boolean, tied boolean, {ENTRY_SCHEMA}"
            )
        if self.levels and first_id <= self.levels[-1].last_id:
            raise ValueError(
                f"a batch needs ids greater than {self.levels[-1].last_id}, not {first_id}"
            )

        sorted_runs = materialise(
            texts.mapInArrow(self.ranges.sort_suffixes, MARKED_BLOCK_SCHEMA),
            "suffixes",
            **_BLOCK_OPTIONS,
        )
        unbucketed_df = sorted_runs.filter(f"kind = '{ARRAY}'").drop("kind")
        bucketed_dfs = list(map(self._blocks, self.levels))
        retained_levels = list(self.levels)
        levels_to_merge = []
        num_batches = 1
        ranges = self._ranges_for(union_by_name([unbucketed_df, *bucketed_dfs]))
        buckets = self._buckets
        ranges_changed = ranges is not self.ranges
        if ranges_changed:
            unbucketed_df = (
                union_by_name([unbucketed_df, *bucketed_dfs])
                .mapInArrow(ranges.recut, MARKED_BLOCK_SCHEMA)
                .drop("kind")
            )
            bucketed_dfs = []
            buckets = min(len(ranges), get_shuffle_partitions(texts), _MAX_BUCKETS)
        while retained_levels and (
            ranges_changed or retained_levels[-1].batches <= num_batches
        ):
            levels_to_merge.append(retained_levels.pop())
            num_batches += levels_to_merge[-1].batches

        folder = TemporaryFolder(self.spark, self.path, f"level-of-{num_batches}")
        level = IndexLevel(
            folder.path.rpartition("/")[2],
            num_batches,
            levels_to_merge[-1].first_id if levels_to_merge else first_id,
            last_id,
        )
        blocks_by_range = union_by_name(
            [unbucketed_df.repartition(buckets, "part"), *bucketed_dfs]
        ).groupBy("part")
        merged_blocks = blocks_by_range.applyInArrow(
            lambda group: ranges.merge_scan(first_id, level.first_id, group),
            MARKED_BLOCK_SCHEMA,
        )
        with shuffle_files_freed(self.spark):
            write_in_buckets(
                merged_blocks,
                self._table(level),
                "part",
                buckets,
                "kind",
                compression="zstd",
                **_BLOCK_OPTIONS,
            )
        matches = _find_matches(
            sorted_runs.unionByName(
                self.spark.read.schema(MARKED_BLOCK_SCHEMA).parquet(self._table(level))
            ),
            ranges,
        )

        folder.keep()
        self._commit([*retained_levels, level], ranges, buckets)
        self._written[level.folder] = folder
        for old_level in levels_to_merge:
            if old_level.folder in self._written:
                self._written.pop(old_level.folder).remove()
        return matches

    def entries(self, level: IndexLevel) -> DataFrame:
        """Return the suffix array of ``level``. Suffixes ascend by ``part``, then in stored order within each range."""
        return _blocks_to_rows(self._blocks(level), self.ranges, "part")

    def _table(self, level: IndexLevel) -> str:
        return self._files.absolute(f"{self.path}/{level.folder}/blocks")

    def _blocks(self, level: IndexLevel) -> DataFrame:
        return read_bucketed(
            self.spark,
            f"{self._table(level)}/kind={ARRAY}",
            BLOCK_SCHEMA,
            "part",
            self._buckets,
        )

    def _ranges_for(self, blocks: DataFrame) -> SuffixRanges:
        """Return the current ranges, or rebalanced ones if any is too large. The choice does not affect results."""
        range_sizes = aggregate_by(blocks, ["part"], size="sum(size)")
        total_size, max_size = range_sizes.selectExpr(
            "coalesce(sum(size), 0)", "coalesce(max(size), 0)"
        ).first()
        target_size = max(
            self._range_entries, total_size // _MAX_RANGES, _SAMPLED_KEYS_PER_RANGE
        )
        if max_size <= (_MAX_GROWTH if self.levels else 1) * target_size:
            return self.ranges
        sample = blocks.mapInArrow(
            partial(self.ranges.sample_keys, target_size // _SAMPLED_KEYS_PER_RANGE),
            "key binary",
        )
        return self.ranges.redrawn(
            sample.distinct().toArrow()["key"].to_pylist(), _SAMPLED_KEYS_PER_RANGE
        )

    def _commit(
        self, levels: list[IndexLevel], ranges: SuffixRanges, buckets: int
    ) -> None:
        layout = {"bounds": ranges.bounds.tobytes().hex(), "buckets": buckets}
        state = {
            "length": self.length,
            "levels": [asdict(level) for level in levels],
            **layout,
        }
        self._files.create_text(
            f"{self.path}/{sum(level.batches for level in levels):010d}.json",
            json.dumps(state),
        )
        self._adopt(state)

    def _adopt(self, state: dict) -> None:
        self.levels = [IndexLevel(**level) for level in state["levels"]]
        self.ranges, self._buckets = (
            SuffixRanges(self.length, bytes.fromhex(state["bounds"])),
            state["buckets"],
        )
