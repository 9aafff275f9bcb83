"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the source table directory. All stages
except the last preserve the input schema. Rows with a null id cannot be compared with other rows and pass through
the three middle stages unchanged. Rows that share an id are kept or dropped together. Very long texts are not
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.llm.decontamination import drop_contaminated
from salesfolio.llm.frames import materialise
from salesfolio.llm.language import filter_by_language_score, train_language_model
from salesfolio.llm.line_dedup import drop_repeated_lines, select_covering_originals
from salesfolio.llm.minhash import drop_near_duplicates
from salesfolio.llm.packing import pack_documents
from salesfolio.llm.queries import (
    EOS_TOKEN_ID,
    PACKING_TOKENIZER,
    SEQUENCE_LENGTH,
    read_table,
)
from salesfolio.llm.tokenizing import Vocabulary
from salesfolio.sources.scratch import frees_intermediates


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in ``lang``.

    Each language's score threshold is calibrated on held-out texts. Training rows are not deduplicated.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that become empty as a result."""
    return drop_repeated_lines(docs)


@frees_intermediates
def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first of each group.

    Documents that had lines removed are also compared by their original text. Otherwise the remainder of a
    near-duplicate would go undetected.
    """
    return drop_near_duplicates(
        docs,
        other_texts=select_covering_originals(
            docs, read_table(spark, sf_dir, "documents")
        ),
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and its position in a packed sequence."""
    chunks = pack_documents(
        docs, Vocabulary.load(PACKING_TOKENIZER, EOS_TOKEN_ID), SEQUENCE_LENGTH
    )
    columns = (
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )
    return chunks.selectExpr(*columns)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialised as Parquet and retained until the next stage's output has been written.
    """

    @frees_intermediates
    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (name, transform) = stages
        return materialise(transform(spark, run_stages(upstream_stages), sf_dir), name)

    return run_stages(STAGES)
