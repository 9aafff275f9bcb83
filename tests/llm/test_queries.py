"""Tests for queries on the sample corpus, checked against SQL where possible and plain Python otherwise."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate
from math import log

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from salesfolio.catalog import discover_jobs
from salesfolio.cli import main
from salesfolio.expected import expected_sql
from salesfolio.llm import queries
from salesfolio.llm.tokenizing import Vocabulary
from tests.comparing import assert_dataframe_matches, values
from tests.llm.corpora import TO_LOWER
from tests.llm.test_packing import best_fit_loads


@pytest.fixture(scope="module")
def source(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def documents(source) -> list[dict]:
    return pq.read_table(f"{source}/documents.parquet").sort_by("doc_id").to_pylist()


def encode_documents(documents: list[dict], tokenizer: str) -> list[bytes]:
    encoder = Tokenizer.from_str(
        Vocabulary.load(tokenizer, queries.EOS_TOKEN_ID).definition
    )
    encodings = encoder.encode_batch(
        [row["text"] or "" for row in documents], add_special_tokens=False
    )
    return [
        b"".join(
            token.to_bytes(4, "little")
            for token in [*encoding.ids, queries.EOS_TOKEN_ID]
        )
        for encoding in encodings
    ]


@pytest.mark.parametrize(
    ("name", "size"),
    [
        ("repeated_passages", "sf0.001"),
        ("benchmark_contamination", "sf0.01"),
        ("near_duplicates", "sf0.01"),
        ("infilled_documents", "sf0.1"),
        ("ranked_documents", "sf0.1"),
        ("exact_duplicates", "sf0.1"),
    ],
)
def test_query_matches_reference_sql(spark, sample_data, name, size):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(
                f"{sample_data}/{size}/{table}.parquet"
            ).create_view(table)
        expected = pa.table(connection.sql(expected_sql(name)))
    assert_dataframe_matches(
        getattr(queries, name)(spark, f"{sample_data}/{size}"), expected
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        *((name, 3) for name in discover_jobs(queries) if name != "ranked_documents"),
        *(
            (name, 0)
            for name in (
                "benchmark_contamination",
                "near_duplicates",
                "deduplicated_lines",
            )
        ),
    ],
)
def test_returns_one_row_per_id_when_other_columns_are_null(
    spark, tmp_path, name, rows
):
    ids = pa.array(range(rows), pa.int64())
    texts = pa.nulls(rows, pa.string())
    tables = {
        "documents": {"doc_id": ids, "text": texts, "lang": texts},
        "benchmark": {"item_id": ids, "text": texts},
        "embeddings": {
            "vec_id": ids,
            "embedding": pa.nulls(rows, pa.list_(pa.float32())),
            "label": texts,
        },
    }
    for table, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{table}.parquet")
    assert [
        row[0] for row in values(getattr(queries, name)(spark, str(tmp_path)))
    ] == list(range(rows))


def test_cli_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"], discover_jobs(queries))
    help_text = capsys.readouterr().out
    assert [name in help_text for name in discover_jobs(queries)] == [True] * 13


def test_stored_tokens(spark, source, documents):
    encoded_docs = encode_documents(documents, queries.STORE_TOKENIZER)
    starts = accumulate((len(encoded) // 4 for encoded in encoded_docs), initial=0)
    expected = [
        (row["doc_id"], start, len(encoded) // 4, zlib.crc32(encoded))
        for row, start, encoded in zip(documents, starts, encoded_docs)
    ]
    assert values(queries.stored_tokens(spark, source)) == expected


def test_packed_pieces(spark, source, documents):
    encoded_by_id = dict(
        zip(
            (row["doc_id"] for row in documents),
            encode_documents(documents, queries.PACKING_TOKENIZER),
        )
    )
    chunks = queries.packed_pieces(spark, source).collect()
    assert all(
        zlib.crc32(encoded_by_id[row.doc_id][4 * row.start :][: 4 * row.length])
        == row.ids_crc32
        for row in chunks
    )
    assert 4 * sum(row.length for row in chunks) == sum(
        map(len, encoded_by_id.values())
    )
    assert len({row.sequence_id for row in chunks}) == len(
        best_fit_loads([row.length for row in chunks], 1024)
    )


def test_language_id_accuracy_on_held_out_documents(spark, source, documents):
    predictions = values(queries.document_languages(spark, source))
    assert [row[1] for row in predictions] == [
        zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2 for row in documents
    ]
    is_correct = [
        predicted == row["lang"]
        for (_, held_out, predicted, _), row in zip(predictions, documents)
        if held_out
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)


def test_model_beats_unigram_baseline_and_low_quality_text_has_outlier_perplexity(
    spark, source, documents
):
    scores = queries.document_likelihoods(spark, source).toArrow().to_pandas()
    counts = Counter(
        word
        for row in documents
        for word in (row["text"] or "").translate(TO_LOWER).split()
    )
    num_tokens = counts.total()
    unigram_log_likelihood = sum(
        count * log(count / num_tokens) for count in counts.values()
    )
    assert (
        scores.n_tokens.sum() == num_tokens
        and scores.log_likelihood.sum() > unigram_log_likelihood + 0.3 * num_tokens
    )

    labelled = scores.merge(pq.read_table(f"{source}/labels.parquet").to_pandas())
    high_quality, low_quality = (
        labelled[labelled.quality == quality].perplexity for quality in (1, 0)
    )
    assert low_quality.between(*high_quality.quantile([0.05, 0.95])).mean() < 0.25
