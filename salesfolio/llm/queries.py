"""Queries that run the corpus operators on a folder of Parquet tables and return reports comparable by value."""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salesfolio.llm.arrays import Batches, split_rows
from salesfolio.llm.decontamination import (
    PositionalIndex,
    measure_contamination,
    find_matches,
)
from salesfolio.llm.embedding_dedup import embedding_groups
from salesfolio.llm.exact_dedup import exact_duplicate_groups
from salesfolio.llm.infilling import InfillingConfig, fill_in_middle, restore_text_sql
from salesfolio.llm.language import identify_languages, train_language_model
from salesfolio.llm.line_dedup import deduplicate_lines
from salesfolio.llm.masked_scoring import score_documents, train_masked_model
from salesfolio.llm.minhash import JaccardSimilarity, near_duplicate_groups
from salesfolio.llm.packing import chunk_documents, pack_chunks
from salesfolio.llm.search import search
from salesfolio.llm.secret_scan import ENTROPY, SECRET_PATTERNS, find_secrets
from salesfolio.llm.suffix_dedup import remove_repeats
from salesfolio.llm.suffix_index import SuffixIndex
from salesfolio.llm.token_store import TokenStore
from salesfolio.llm.tokenizing import Vocabulary
from salesfolio.sources.scratch import frees_intermediates, resolve_output_folder

EOS_TOKEN_ID = 2
STORE_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024

_IS_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _checksum_ids(batches: Batches) -> Batches:
    for batch in batches:
        ids = batch["ids"]
        documents = split_rows(
            ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
        )
        checksums = pa.array(map(zlib.crc32, documents), pa.int64())
        yield batch.drop_columns(["ids"]).append_column("ids_crc32", checksums)


def stored_tokens(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read them back, and report each one's offset, length and checksum."""
    store = TokenStore(spark, f"{resolve_output_folder(spark, output)}/token_store")
    store.write(
        read_table(spark, source, "documents"),
        Vocabulary.load(STORE_TOKENIZER, EOS_TOKEN_ID),
    )
    return store.documents().mapInArrow(
        _checksum_ids, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def repeated_passages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report how much of each document duplicates earlier 100-byte substrings, with a digest of the remaining text."""
    index = SuffixIndex(
        spark, f"{resolve_output_folder(spark, output)}/suffix_index", length=100
    )
    return remove_repeats(read_table(spark, source, "documents"), index).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


@frees_intermediates
def benchmark_contamination(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and which items they match."""
    documents = read_table(spark, source, "documents")
    index = PositionalIndex(
        spark, f"{resolve_output_folder(spark, output)}/positional_index"
    ).build(documents)
    matches = find_matches(
        index, documents, read_table(spark, source, "benchmark"), window=10
    )
    return measure_contamination(index, matches).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Report each vector's matches and group. Vectors with the same label match at cosine similarity >= 0.93."""
    return embedding_groups(read_table(spark, source, "embeddings"), threshold=0.93)


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's near-duplicate group, at Jaccard similarity >= 85% over three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, source, "documents"),
        JaccardSimilarity(shingle_words=3, percent=85),
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and report each chunk's position and a checksum of its token ids."""
    vocabulary = Vocabulary.load(PACKING_TOKENIZER, EOS_TOKEN_ID)
    chunks = chunk_documents(
        read_table(spark, source, "documents"), vocabulary, SEQUENCE_LENGTH
    )
    return pack_chunks(
        chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"), SEQUENCE_LENGTH
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document the lines that are exact or near duplicates of an earlier line in the corpus."""
    return deduplicate_lines(read_table(spark, source, "documents"))


@frees_intermediates
def document_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Train a masked model on all documents and report each one's pseudo-likelihood."""
    documents = read_table(spark, source, "documents")
    return score_documents(documents, train_masked_model(documents))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, source, "documents")
    model = train_language_model(documents.filter(f"NOT ({_IS_HELD_OUT})"))
    return identify_languages(documents, model).selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's secret counts by kind, a digest of the pattern matches, and the spans of all secrets."""

    def format_spans_sql(secrets_expr: str) -> str:
        return f"array_join(transform({secrets_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def count_secrets_sql(kind: str) -> str:
        return (
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
        )

    pattern_spans = format_spans_sql(
        f"filter(secrets, span -> span.kind <> '{ENTROPY}')"
    )
    return find_secrets(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        *(count_secrets_sql(pattern.kind) for pattern in SECRET_PATTERNS),
        f"sha2({pattern_spans}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
        count_secrets_sql(ENTROPY),
    )


def infilled_documents(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's line-level fill-in-the-middle split, with digests of the transformed and restored text."""
    config = InfillingConfig(unit="line", percent=100, spm_percent=50, seed=7)
    return fill_in_middle(read_table(spark, source, "documents"), config).selectExpr(
        "* EXCEPT (text)",
        "sha2(text, 256) AS output_sha256",
        f"sha2({restore_text_sql(config)}, 256) AS restored_sha256",
    )


def ranked_documents(spark: SparkSession, source: str, length: int = 10) -> DataFrame:
    """Return the top documents for each benchmark item, ranked by BM25 over the whole corpus."""
    return search(
        read_table(spark, source, "documents"),
        read_table(spark, source, "benchmark"),
        length,
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring ASCII case. The largest id in each group is kept."""
    return exact_duplicate_groups(read_table(spark, source, "documents"))
