"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.comparing import values
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    random_text,
)

LABELLED_SCHEMA = DOCUMENT_SCHEMA.append(pa.field("lang", pa.string()))


def write_source(spark, source_dir, rows: list[tuple], benchmark_text: str) -> str:
    make_corpus(spark, rows, LABELLED_SCHEMA).write.parquet(
        str(source_dir / "documents.parquet")
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        source_dir / "benchmark.parquet",
    )
    return str(source_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(25)
    alphabets = {"en": "aerstwhn", "es": "aoilnñcd"}
    clean_rows = [
        (doc_id, random_text(rng, 300, alphabets[lang]), lang)
        for doc_id, lang in enumerate([*alphabets] * 10)
    ]
    benchmark_text = random_text(rng, 20, alphabets["en"])
    lines = [random_text(rng, 20, alphabets["en"]) for _ in range(41)]
    rows = [
        *clean_rows,
        (50, random_text(rng, 100_000, alphabets["es"]), None),
        (60, "\n".join(lines[:-1]), "en"),
        (104, random_text(rng, 200, "bkuypzmj"), None),
        (301, "\n".join(lines[1:]), "en"),
        (302, "\n".join([lines[0], random_text(rng, 200, alphabets["en"])]), "en"),
        clean_rows[4],
        (None, random_text(rng, 50, alphabets["en"]), None),
        *((100 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS[:4])),
        (200, clean_rows[0][1], "en"),
        (300, apply_random_edits(rng, clean_rows[2][1], 2).replace(" a", "\na"), "en"),
        (400, f"{random_text(rng, 80, alphabets['en'])} {benchmark_text}", "en"),
    ]
    source = write_source(spark, tmp_path, rows, benchmark_text)
    docs, removed_ids = spark.read.parquet(f"{source}/documents.parquet"), {}
    for name, run_stage in corpus_pipeline.STAGES:
        run_stage(spark, docs, source).write.parquet(f"{source}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{source}/{name}")
        assert name == "packing" or docs.dtypes == input_docs.dtypes
        removed_ids[name] = sorted(
            doc_id
            for (doc_id,) in set(values(input_docs, "doc_id"))
            - set(values(docs, "doc_id"))
        )
    assert removed_ids == {
        "language_id": [100, 101, 102, 103, 104],
        "line_dedup": [200],
        "near_dedup": [300, 301],
        "decontamination": [400],
        "packing": [],
    }
    assert all(
        len(row.ids) == 4 * row.length and zlib.crc32(row.ids) == row.ids_crc32
        for row in docs.collect()
    )


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    assert (
        values(corpus_pipeline.run(spark, write_source(spark, tmp_path, [], "a b c")))
        == []
    )


def test_stage_output_is_deleted_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    shared_dir = tmp_path / "shared"
    outputs_on_disk = []

    def passthrough_stage(_, docs, __):
        outputs_on_disk.append(
            [path.name.split("-")[1] for path in shared_dir.glob("salesfolio-*")]
        )
        return docs

    monkeypatch.setattr(
        "salesfolio.sources.scratch.shared_folder", lambda _: str(shared_dir)
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, passthrough_stage) for name in "abcd"]
    )
    result = corpus_pipeline.run(
        spark, write_source(spark, tmp_path, [(1, "one", "en")], "a b c")
    )
    assert values(result, "doc_id", "text", "lang") == [
        (1, "one", "en")
    ] and outputs_on_disk == [[], ["a"], ["b"], ["c"]]
