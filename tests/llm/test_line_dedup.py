"""Tests for line deduplication, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesfolio.llm import frames, line_dedup
from salesfolio.llm.arrays import sizes_to_offsets, mix64
from salesfolio.llm.edit_distance import within_edit_distance
from salesfolio.llm.line_dedup import (
    EditSimilarity,
    deduplicate_lines,
    drop_repeated_lines,
    repeated_lines,
)
from salesfolio.llm.line_keys import (
    Postings,
    num_blocks_for_recall,
    line_neighbourhoods,
    segment_keys,
    simhash,
)
from salesfolio.llm.line_links import promising_members
from salesfolio.llm.neighbourhoods import BlockSize
from tests.comparing import values
from tests.llm.corpora import (
    make_corpus,
    apply_random_edits,
    assign_ids,
    random_text,
    min_id_by_component,
)


def edit_distance(source, target) -> int:
    row = list(range(len(target) + 1))
    for i, left in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(target):
            row.append(
                min(prev_row[j] + (left != right), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@settings(database=None, deadline=None, max_examples=1000)
@given(
    st.lists(
        st.tuples(
            st.text("abc", max_size=12), st.text("abc", max_size=12), st.integers(0, 8)
        ),
        min_size=1,
    )
)
def test_within_edit_distance_matches_full_levenshtein(cases):
    texts = [text for left, right, _ in cases for text in (left, right)]
    words = np.frombuffer("".join([*texts, "."]).encode(), np.uint8)
    pairs = np.arange(len(texts)).reshape(-1, 2).T
    actual = within_edit_distance(
        words,
        sizes_to_offsets([*map(len, texts)]),
        pairs,
        np.array([limit for *_, limit in cases]),
    )
    assert actual.tolist() == [
        edit_distance(left, right) <= limit for left, right, limit in cases
    ]


def test_within_edit_distance_handles_distances_beyond_initial_band():
    line = np.arange(9000)
    words = np.concatenate((line, np.where(line % 10, line, -1)[50:]))
    pairs = np.array([[0, 1], [1, 0]])
    assert within_edit_distance(
        words, np.array([0, 9000, len(words)]), pairs, np.array([945, 944])
    ).tolist() == [True, False]


def test_simhash_distance_grows_with_fraction_of_changed_features():
    features = np.random.default_rng(14).integers(0, 2**64, 8000, np.uint64)
    lines = [features[shift : shift + 4000] for shift in (0, 40, 800, 4000)]
    base_hash, *shifted_hashes = simhash(
        np.concatenate(lines), np.arange(5) * 4000, blocks=8
    )
    near, far, unrelated = (
        np.bitwise_count(base_hash ^ shifted_hash).sum()
        for shifted_hash in shifted_hashes
    )
    assert near < 25 < far < 80 < 100 < unrelated


def test_keeps_first_line_of_each_connected_component(spark, without_broadcasts):
    rng = random.Random(15)
    originals = [random_text(rng, 25)] * 20 + [
        random_text(rng, rng.randrange(12, 40)) for _ in range(40)
    ]
    samples = (rng.sample(originals, 4) for _ in range(70))
    rows = assign_ids(
        [
            "\n".join(
                apply_random_edits(rng, line, rng.randrange(5)) for line in sample
            )
            for sample in samples
        ]
    )
    documents = make_corpus(spark, rows)
    lines = {
        (doc_id, n): line.split()
        for doc_id, text in rows
        for n, line in enumerate(text.split("\n"))
    }
    edges = [
        (a, b)
        for a, b in combinations(lines, 2)
        if 5 * edit_distance(lines[a], lines[b]) <= max(len(lines[a]), len(lines[b]))
    ]
    expected_removed = sorted(
        line
        for line, min_id in min_id_by_component(lines, edges).items()
        if line != min_id
    )
    assert (
        values(
            repeated_lines(documents, block=BlockSize(members=6)),
            "doc_id",
            "explode(removed)",
        )
        == expected_removed
    )


def test_removes_all_single_edit_copies_and_keeps_originals(spark):
    rng = random.Random(16)
    originals = [random_text(rng, rng.randrange(15, 120)) for _ in range(400)]
    rows = [
        (1, "\n".join(originals)),
        (2, "\n".join(apply_random_edits(rng, line, 1) for line in originals)),
    ]
    (_, originals_removed), (_, copies_removed) = values(
        deduplicate_lines(make_corpus(spark, rows)), "doc_id", "n_removed"
    )
    assert originals_removed == 0 and copies_removed == len(originals)


def test_removes_lines_at_edit_threshold_but_not_beyond(spark):
    rng = random.Random(26)

    def apply_spaced_edits(line: str, num_edits: int, substitute: bool) -> str:
        tokens = line.split()
        for position in [
            (2 * edit + 1) * len(tokens) // (2 * num_edits)
            for edit in reversed(range(num_edits))
        ]:
            tokens[position : position + substitute] = [f"new{rng.getrandbits(40)}"]
        return " ".join(tokens)

    originals = {size: random_text(rng, size) for size in [*range(4, 120), 400, 1000]}
    texts = [
        originals.values(),
        [apply_spaced_edits(line, size // 5, True) for size, line in originals.items()],
        [
            apply_spaced_edits(line, size // 4, False)
            for size, line in originals.items()
        ],
        [
            apply_spaced_edits(line, size // 5 + 1, True)
            for size, line in originals.items()
        ],
    ]
    result = deduplicate_lines(
        make_corpus(spark, list(enumerate(map("\n".join, texts))))
    )
    assert values(result, "doc_id", "n_removed") == [
        (0, 0),
        (1, len(originals)),
        (2, len(originals)),
        (3, 0),
    ]


@pytest.mark.parametrize("percent", [10, 50, 66, 67, 75, 76, 80, 90])
def test_longer_line_probes_a_segment_key_of_each_similar_line(percent):
    rng = random.Random(percent)
    originals = [random_text(rng, rng.randrange(1, 22), "ab") for _ in range(40)]
    texts = {
        apply_random_edits(rng, line, rng.randrange(line.count(" ") // 3 + 2))
        for line in originals * 5
    } - {""}
    lines = [
        [int.from_bytes(word.encode(), "big") % (2**61 - 1) for word in text.split()]
        for text in sorted(texts)
    ]
    words = mix64(np.array(sum(lines, []), np.uint64)).astype(np.uint32)
    keys, line_ids, is_probe = segment_keys(
        words, sizes_to_offsets([*map(len, lines)]), percent
    )
    for longer, shorter in permutations(range(len(lines)), 2):
        size = len(lines[longer])
        if size >= len(lines[shorter]) and set(
            keys[is_probe & (line_ids == longer)]
        ).isdisjoint(keys[line_ids == shorter]):
            assert (
                100 * edit_distance(lines[longer], lines[shorter])
                > (100 - percent) * size
            )


def test_long_posting_lists_stay_intact_and_match_across_partitions(spark):
    def build_postings(words, offsets):
        return [
            Postings(mix64(words.astype(np.uint64)), np.arange(len(words)), words != 2)
        ]

    skewed_df = spark.range(10, 610, 1, 1).selectExpr(
        "id", "if(id % 3 = 1, id, id % 3) AS word"
    )
    sparse_df = spark.range(0, 5, 1, 1).selectExpr(
        "100000 * id AS id", "array(0, 10, 2, 3, 4)[id] AS word"
    )
    lines = skewed_df.union(sparse_df).selectExpr(
        "id", "unhex(printf('%02x%02x0000', word % 256, word DIV 256)) AS text"
    )
    expected = [
        (0, 0),
        *((0, member) for member in range(12, 610, 3)),
        (10, 10),
        (10, 100_000),
    ]
    assert (
        values(line_neighbourhoods(lines, build_postings, percent=80, buckets=4))
        == expected
    )


def test_simhash_blocks_alone_reach_90_percent_recall_on_near_duplicates(
    spark, sample_data
):
    documents = spark.read.parquet(f"{sample_data}/sf0.1/documents.parquet")
    exact_count, simhash_count, exhaustive_count = (
        repeated_lines(documents, similarity)
        .selectExpr("sum(size(removed))")
        .first()[0]
        for similarity in (
            EditSimilarity(100),
            EditSimilarity(exhaustive=False),
            EditSimilarity(),
        )
    )
    assert simhash_count - exact_count >= 0.9 * (exhaustive_count - exact_count) > 0
    assert (
        num_blocks_for_recall(90, 0.98)
        < num_blocks_for_recall(80, 0.98)
        < num_blocks_for_recall(70, 0.98)
    )


def test_handles_edge_case_rows(spark):
    long_line = random_text(random.Random(17), 150_000)
    rows = [
        (1, "Él dijo: hola\n\n---\nown\n«él DIJO» — hola!\r\n"),
        (2, "\n---\nOWN."),
        *[(3, f"{long_line}\nthree")] * 2,
        (4, f"four\nand {long_line}"),
        (5, None),
        (6, ""),
        (7, "own\n \nthree"),
        (None, "own"),
    ]
    expected = [
        (1, "Él dijo: hola\n\n---\nown\n", 6, 1),
        (2, "\n---", 3, 1),
        *[(3, f"{long_line}\nthree", 2, 0)] * 2,
        (4, "four", 2, 1),
        (5, None, 0, 0),
        (6, "", 0, 0),
        (7, " ", 3, 2),
        (None, "own", 1, 0),
    ]
    documents = make_corpus(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    assert values(deduplicate_lines(documents)) == expected
    deduplicated_df = drop_repeated_lines(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert values(deduplicated_df, "doc_id", "text") == [
        row[:2] for row in expected if row[0] != 7
    ]
    assert deduplicated_df.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()


@pytest.mark.parametrize(("count", "size"), [(9000, 20), (40, 1500)])
def test_prunes_candidates_sharing_only_a_phrase_regardless_of_count_or_length(
    spark, count, size
):
    words = np.random.default_rng(31).integers(0, 2**32, (count, size), np.uint32)
    words[:, :4], words[-1, :-1] = words[0, :4], words[0, :-1]
    lines = spark.createDataFrame(
        [(n, line.tobytes()) for n, line in enumerate(words)], "id long, text binary"
    )
    members = lines.selectExpr("0L AS hub", "id", "id < 3 AS offers")
    assert values(promising_members(members, lines, 80, bytes_at_once=500_000)) == [
        (0, 0),
        (0, count - 1),
    ]


def test_multi_pass_shuffle_and_sketch_tiling_find_all_duplicates(spark, monkeypatch):
    rng = random.Random(32)
    materialised_names = []
    materialise = frames.materialise
    originals = [
        f"as we said before in this place {random_text(rng, 12)}" for _ in range(40)
    ]
    copies = [
        apply_random_edits(rng, line, 1) for line in originals + originals[:1] * 20
    ]
    monkeypatch.setattr(line_dedup, "_LEAST_BYTES_AT_ONCE", 1)
    monkeypatch.setattr(line_dedup, "_WORD_BYTES", 20)
    monkeypatch.setattr("salesfolio.llm.line_links._SKETCHES_PER_TASK", 4)
    monkeypatch.setattr(
        frames,
        "materialise",
        lambda df, name: materialised_names.append(name) or materialise(df, name),
    )
    result = repeated_lines(
        make_corpus(spark, [(1, "\n".join(originals)), (2, "\n".join(copies))])
    )
    assert values(result, "doc_id", "explode(removed)") == [
        (2, line) for line in range(len(copies))
    ]
    assert materialised_names.count("meetings") == 2
