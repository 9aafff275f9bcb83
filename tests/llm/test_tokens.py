"""Tests for encoder parity with the tokenizers library and for token store round trips."""

import json
import random
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from salesfolio.llm.arrays import split_rows
from salesfolio.llm.queries import PACKING_TOKENIZER, STORE_TOKENIZER
from salesfolio.llm.token_store import StorageLayout, TokenStore
from salesfolio.llm.tokenizing import Encoder, Vocabulary
from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, assign_ids, random_text

WHITESPACE_AND_COMBINING_MARKS = (
    "  \n\t\r\x1c\u0085\u00a0\u2003\u3000\u200b\u0301\u0338"
)
FRAGMENTS = [
    *WHITESPACE_AND_COMBINING_MARKS,
    *",.'<>|-=!_1aZsléßİǅΣςя漢😀",
    "  ",
    "the",
    "'s",
    "<|endoftext|>",
]


def assert_matches_reference_tokenizer(definition: str) -> None:
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(definition)
    encoder = Encoder(definition)
    for alphabet in (FRAGMENTS, FRAGMENTS, [*map(chr, range(0x41, 0x530)), *" " * 300]):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(4000)
        ]
        expected_ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            ids.tolist() for ids in split_rows(*encoder.encode(pa.array(texts)))
        ] == expected_ids


@pytest.mark.parametrize("name", [STORE_TOKENIZER, PACKING_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name):
    assert_matches_reference_tokenizer(Vocabulary.load(name, 2).definition)


def test_encoder_falls_back_to_full_text_when_per_word_encoding_is_unsupported():
    definition = json.loads(Vocabulary.load(PACKING_TOKENIZER, 2).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    assert_matches_reference_tokenizer(json.dumps(definition))


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_store_round_trips_documents_and_token_ranges(
    spark, output, encoding, stored_as
):
    rng = random.Random(2)
    vocabulary = Vocabulary.load(STORE_TOKENIZER, 2)
    rows = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            random_text(rng, 30_000),
            *(random_text(rng, 30) for _ in range(300)),
        ]
    )
    rows += [(None, "no id"), rows[0]]
    layout = StorageLayout(encoding, row_group_documents=16, page_documents=4)
    store = TokenStore(spark, output).write(
        make_corpus(spark, rows), vocabulary, layout
    )

    tokenizer = Tokenizer.from_str(vocabulary.definition)
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected_rows = [
        (start, row[0], len(token_ids), token_ids)
        for start, row, token_ids in zip(offsets, rows, ids)
    ]
    assert (
        values(store.documents(), "start", "doc_id", "n_tokens", "ids") == expected_rows
    )
    assert values(store.documents().filter(f"doc_id = {rows[99][0]}"), "ids") == [
        (ids[99],)
    ]

    stream = sum(ids, [])
    for start, end in [
        (0, 5),
        (len(stream) - 20_000, len(stream) - 7),
        (9, 9),
        (len(stream), len(stream) + 5),
    ]:
        assert (
            sum(
                (
                    part
                    for _, part in values(store.token_range(start, end), "start", "ids")
                ),
                [],
            )
            == stream[start:end]
        )

    files = [
        pq.ParquetFile(path)
        for path in sorted(Path(output, "tokens").glob("*.parquet"))
    ]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == [row[0] for row in rows]
    for row_group in (
        file.metadata.row_group(index)
        for file in files
        for index in range(file.num_row_groups)
    ):
        assert row_group.num_rows <= 16
        assert (
            row_group.column(1).has_column_index
            and row_group.column(4).has_offset_index
        )
    assert stored_as in files[0].metadata.row_group(0).column(4).encodings


def test_file_count_scales_with_source_size_beyond_shuffle_partitions(spark, output):
    rng = random.Random(3)
    make_corpus(
        spark, assign_ids([random_text(rng, 20) for _ in range(200)])
    ).write.parquet(f"{output}/documents")
    size = sum(
        file.stat().st_size for file in Path(output, "documents").glob("*.parquet")
    )
    documents_df = spark.read.parquet(f"{output}/documents")
    layout = StorageLayout(source_bytes_per_file=size // 20)
    store = TokenStore(spark, f"{output}/store").write(
        documents_df, Vocabulary.load(STORE_TOKENIZER, 2), layout
    )
    assert (
        len(list(Path(store.path, "tokens").glob("*.parquet"))) >= 20
        and store.metadata().count() == 200
    )
    assert layout.files_for(spark.createDataFrame([(1, "of unknown size")])) == 8


def test_metadata_scan_prunes_ids_column(spark, output):
    store = TokenStore(spark, output).write(
        make_corpus(spark, []), Vocabulary.load(STORE_TOKENIZER, 2)
    )
    assert values(store.metadata()) == []
    assert (
        "ids"
        not in store.metadata()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .replace(output, "")
    )
