"""Exact deduplication that shuffles only candidate duplicates.

Texts are read once and reduced to digests. The first pass builds a Bloom filter of repeated digests, and the second
probes it for every row. Rows that test negative are guaranteed unique and bypass the shuffle. The rest are grouped
by their full SHA-256 digest, so false positives cost time but do not affect the result.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from salesfolio.llm.bloom import HASH_BITS, RepeatFilter
from salesfolio.llm.frames import salted_shuffle_join, materialise
from salesfolio.operators.grouping import union_by_name, aggregate_by
from salesfolio.operators.joins import broadcast_if_small
from salesfolio.operators.sizing import get_shuffle_partitions
from salesfolio.sources.scratch import frees_intermediates


@dataclass(frozen=True)
class BloomFilterConfig:
    """Bloom filter sizing. The default 12 ``bits_per_row`` gives a false-positive rate of about 1% at any corpus size.

    At most ``broadcast_bytes`` of the filter are broadcast at once. Larger filters are probed one hash range at a time.
    """

    bits_per_row: int = 12
    broadcast_bytes: int = 64 * 1024 * 1024

    def __post_init__(self):
        if self.bits_per_row < 1 or self.broadcast_bytes < 8:
            raise ValueError(
                "a filter needs at least one bit per row and eight bytes per broadcast"
            )


def _digest_sql(ignore_case: bool) -> str:
    text_sql = "coalesce(string(text), '')"
    lowercase_sql = f"translate({text_sql}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"sha2({lowercase_sql if ignore_case else text_sql}, 256)"


def _compute_digests(documents: DataFrame, ignore_case: bool) -> DataFrame:
    """Materialise each row's digest and its prefix, ``hash``. Files are sorted so that range filters can skip pages."""
    df = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{_digest_sql(ignore_case)} AS text_sha256"
    )
    df = df.selectExpr(
        "*", f"bigint(conv(left(text_sha256, {HASH_BITS // 4}), 16, 10)) AS hash"
    )
    return materialise(
        df.coalesce(get_shuffle_partitions(df)).sortWithinPartitions("hash"), "digests"
    )


def _flag_candidate_duplicates(
    digests: DataFrame, bloom: RepeatFilter, filter_df: DataFrame, segments: range
) -> DataFrame:
    broadcast_bits = digests.sparkSession.sparkContext.broadcast(
        bloom.fetch(filter_df, segments)
    )

    @arrow_udf("boolean")
    def may_repeat(hashes: pa.Array) -> pa.Array:
        return pa.array(
            bloom.may_repeat(hashes.to_numpy(), broadcast_bits.value, segments)
        )

    df = digests.filter(
        f"hash >= {bloom.first_hash(segments.start)} AND hash < {bloom.first_hash(segments.stop)}"
    )
    try:
        return materialise(
            df.select("doc_id", "text_sha256", may_repeat("hash").alias("may_repeat")),
            "screened",
        )
    finally:
        broadcast_bits.destroy()


@frees_intermediates
def screened_digests(
    documents: DataFrame,
    ignore_case: bool = True,
    size: BloomFilterConfig = BloomFilterConfig(),
) -> DataFrame:
    """Return each row's ``text_sha256`` and a ``may_repeat`` flag, set for all duplicates and a few false positives."""
    digests = _compute_digests(documents, ignore_case)
    bloom = RepeatFilter.sized(
        digests.count() * size.bits_per_row,
        get_shuffle_partitions(digests),
        size.broadcast_bytes,
    )
    filter_df = materialise(bloom.build(digests), "filter")
    return union_by_name(
        _flag_candidate_duplicates(digests, bloom, filter_df, segments)
        for segments in bloom.ranges(size.broadcast_bytes)
    )


def exact_duplicate_groups(
    documents: DataFrame,
    ignore_case: bool = True,
    size: BloomFilterConfig = BloomFilterConfig(),
) -> DataFrame:
    """Group identical texts and return each row's ``group_size``, ``keep_id`` (the group's maximum id) and ``kept``.

    ``ignore_case`` applies to ASCII letters only. Null and empty texts are equal, and texts are never truncated.
    Every row counts towards its group, including duplicate rows, and rows tied for the maximum id are all kept. Null
    ids sort lowest. An id with several texts has a row in each text's group.
    """
    flagged = screened_digests(documents, ignore_case, size)
    unique_rows = flagged.filter("NOT may_repeat").selectExpr(
        "*", "doc_id AS keep_id", "1L AS group_size"
    )
    candidates = flagged.filter("may_repeat")
    groups = aggregate_by(
        candidates, ["text_sha256"], keep_id="max(doc_id)", group_size="count(*)"
    )
    df = unique_rows.unionByName(salted_shuffle_join(candidates, groups, "text_sha256"))
    return df.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


@frees_intermediates
def drop_exact_duplicates(
    documents: DataFrame,
    ignore_case: bool = True,
    size: BloomFilterConfig = BloomFilterConfig(),
) -> DataFrame:
    """Return the rows of ``documents`` that ``exact_duplicate_groups`` marks as kept, preserving all columns."""
    duplicates = exact_duplicate_groups(documents, ignore_case, size).filter("NOT kept")
    duplicates = materialise(
        duplicates.select("doc_id", "text_sha256")
        .distinct()
        .toDF("going_id", "going_digest"),
        "copies",
    )
    df = documents.selectExpr(
        "struct(*) AS row",
        "bigint(doc_id) AS id",
        f"{_digest_sql(ignore_case)} AS digest",
    )
    join_condition = expr("id <=> going_id AND digest = going_digest")
    return df.join(broadcast_if_small(duplicates), join_condition, "left_anti").select(
        "row.*"
    )
