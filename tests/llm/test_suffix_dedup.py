"""Tests for substring deduplication, checked against a brute-force sliding-window implementation."""

import random
import re
from pathlib import Path

import pytest

from salesfolio.llm import suffix_index
from salesfolio.llm.suffix_dedup import remove_spans, remove_repeats, repeated_spans
from salesfolio.llm.suffix_index import SuffixIndex
from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, assign_ids, random_text


def brute_force_suffix_dedup(rows: list[tuple], length: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result.append(
            (
                doc_id,
                len(data),
                deduplicated,
                [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
            )
        )
    return result


def make_overlapping_texts(rng: random.Random, count: int, length: int) -> list[str]:
    """Generate texts that copy substrings of roughly ``length`` characters from earlier texts."""
    texts = [
        random_text(rng, 200, "abcdé"),
        "ab" * 400,
        "z" * 300,
        "y" * length,
        "y" * (length - 1),
        "y" * length,
    ]
    while len(texts) < count:
        suffixes = (rng.choice(texts)[rng.randrange(length) :] for _ in range(3))
        fragments = (
            suffix[: rng.randrange(3 * length)] + random_text(rng, rng.randrange(5))
            for suffix in suffixes
        )
        texts.append("".join(fragments))
    return texts


def is_sorted(index: SuffixIndex, rows: list[tuple]) -> bool:
    entries = values(
        index.entries(index.levels[0]),
        "part",
        "monotonically_increasing_id()",
        "doc_id",
        "start + lead",
    )
    suffixes = [
        dict(rows)[doc_id].encode()[anchor:][:24] for *_, doc_id, anchor in entries
    ]
    return len(suffixes) > 1 and suffixes == sorted(suffixes)


@pytest.mark.parametrize(
    "length, range_entries", [(9, 1 << 16), (100, 1 << 16), (9, 200), (100, 16)]
)
def test_removed_bytes_match_brute_force(
    spark, with_settings, output, length, range_entries
):
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(length)
    long_text = random_text(rng, 400 * length // 2)
    rows = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *make_overlapping_texts(rng, 150, length),
            long_text,
            long_text[333:] + long_text[:999],
        ]
    )
    result = remove_repeats(
        make_corpus(spark, rows), SuffixIndex(spark, output, length, range_entries)
    )
    assert values(result) == brute_force_suffix_dedup(rows, length)


def test_deduplicates_frequent_passage_with_small_task_limit(spark, output):
    rng = random.Random(5)
    passage = random_text(rng, 40)
    rows = assign_ids(
        [
            random_text(rng, 2, "ab") + passage + random_text(rng, 9, "ab")
            for _ in range(120)
        ]
    )
    documents = make_corpus(spark, rows)
    spans = repeated_spans(
        SuffixIndex(spark, output).add(documents), documents, 100, ties_per_task=5
    )
    assert values(remove_spans(documents, spans)) == brute_force_suffix_dedup(rows, 100)


def test_reopened_index_resumes_and_merges_equal_size_levels(spark, output):
    rows = sorted(assign_ids(make_overlapping_texts(random.Random(6), 90, 100)))
    initial_df = make_corpus(spark, rows[:60])
    incremental_df = make_corpus(spark, rows[60:])
    remove_repeats(initial_df, SuffixIndex(spark, output), batches=3)
    index = SuffixIndex(spark, output)
    assert [level.batches for level in index.levels] == [2, 1]
    assert len(list(Path(output).glob("level-*"))) == 2

    assert (
        values(remove_repeats(incremental_df, index, batches=1, indexed=initial_df))
        == brute_force_suffix_dedup(rows, 100)[60:]
    )
    (level,) = index.levels
    assert level.batches == 4
    assert is_sorted(index, rows)
    with pytest.raises(ValueError, match="ids greater than"):
        index.add(initial_df)


def test_small_batch_shuffles_only_new_entries(spark, output, monkeypatch, capsys):
    rng = random.Random(8)
    rows = [(doc_id, random_text(rng, 80)) for doc_id in range(-100, 100)]
    initial_df = make_corpus(spark, rows)
    new_rows = [(100, rows[0][1][:250] + rows[-1][1][50:])]
    remove_repeats(initial_df, SuffixIndex(spark, output, range_entries=100), batches=2)
    index = SuffixIndex(spark, output, range_entries=100)
    original_write = suffix_index.write_in_buckets
    (existing_level,) = index.levels

    def explain_and_write(df, *args, **kwargs):
        df.explain()
        original_write(df, *args, **kwargs)

    monkeypatch.setattr(suffix_index, "write_in_buckets", explain_and_write)
    matches = index.add(make_corpus(spark, new_rows))
    plan = re.findall(
        "FlatMapGroupsInArrow|Union|Exchange|SelectedBucketsCount",
        capsys.readouterr().out,
    )
    assert plan == ["FlatMapGroupsInArrow", "Union", "Exchange", "SelectedBucketsCount"]
    assert (
        index.levels[0] == existing_level
        and len(index.ranges) > 8
        and is_sorted(index, rows)
    )
    assert set(values(matches, "doc_id")) <= {(-100,), (99,), (100,)}
    spans = repeated_spans(matches, make_corpus(spark, rows + new_rows), 100)
    assert (
        values(remove_spans(make_corpus(spark, new_rows), spans))
        == brute_force_suffix_dedup(rows + new_rows, 100)[-1:]
    )


def test_rebalances_ranges_when_later_batch_is_skewed_to_one_prefix(spark, output):
    rng = random.Random(9)
    passage = random_text(rng, 40)
    texts = [random_text(rng, 60) for _ in range(19)] + [passage]
    rows = list(
        enumerate(
            texts
            + [
                random_text(rng, 3, "ab") + passage + random_text(rng, 9, "ab")
                for _ in range(900)
            ]
        )
    )
    index = SuffixIndex(spark, output, range_entries=16)
    initial_df = make_corpus(spark, rows[:20])
    remove_repeats(initial_df, index, batches=2)
    result = remove_repeats(
        make_corpus(spark, rows[20:]), index, batches=1, indexed=initial_df
    )
    assert values(result) == brute_force_suffix_dedup(rows, 100)[20:]
    (level,) = index.levels
    max_per_range, max_per_prefix = (
        max(values(index.entries(level).groupBy(key).count(), "count"))[0]
        for key in ("part", "head")
    )
    assert level.batches == 3 and max_per_range <= 2 * 16 and max_per_prefix > 10 * 16


def test_null_bytes_compare_as_ordinary_bytes(spark, output):
    rng = random.Random(10)
    rows = [(doc_id, "".join(rng.choices("\0\0 a", k=300))) for doc_id in range(20)]
    result = remove_repeats(
        make_corpus(spark, rows),
        SuffixIndex(spark, output, 10, range_entries=100),
        batches=2,
    )
    assert values(result) == brute_force_suffix_dedup(rows, 10)


def test_handles_duplicate_rows_and_null_ids(spark, output):
    text = random_text(random.Random(7), 60)
    rows = [(1, text), (1, text), (2, text), (None, text)]
    result = remove_repeats(
        make_corpus(spark, rows), SuffixIndex(spark, output), batches=1
    )
    assert values(result, "doc_id", "string(kept)") == [
        (1, text),
        (1, text),
        (2, ""),
        (None, text),
    ]


def test_handles_empty_corpus(spark, output):
    assert (
        values(remove_repeats(make_corpus(spark, []), SuffixIndex(spark, output))) == []
    )
