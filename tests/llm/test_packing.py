"""Tests for sequence packing, checked against a sequential best-fit-decreasing implementation."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesfolio.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_chunks,
    plan_best_fit,
)
from salesfolio.llm.queries import PACKING_TOKENIZER
from salesfolio.llm.tokenizing import Vocabulary
from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, assign_ids, random_text


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=200)
        )
    )
)
def test_plan_matches_best_fit_decreasing(case):
    capacity, lengths = case
    loads = defaultdict(int)
    for step in plan_best_fit(Counter(lengths), capacity):
        for rank in range(step.end_rank - step.first_rank):
            sequence = step.first_sequence + rank // step.per_sequence
            assert (
                step.first_offset + rank % step.per_sequence * step.length
                == loads[sequence]
            )
            loads[sequence] += step.length
    assert sorted(loads.values()) == best_fit_loads(lengths, capacity)
    assert sorted(loads) == list(range(len(loads)))


def test_sequences_contain_every_token_exactly_once(spark):
    rng = random.Random(3)
    vocabulary = Vocabulary.load(PACKING_TOKENIZER, 2)
    capacity = 64
    exact_fit_text = " a" * (capacity - 1)
    texts = [
        *EDGE_CASE_TEXTS,
        exact_fit_text,
        random_text(rng, 9000),
        *(random_text(rng, rng.randrange(40)) for _ in range(200)),
    ]
    rows = [*assign_ids(texts), (None, "no id"), (5000, "twice"), (5000, "twice")]
    packed_df = pack_documents(make_corpus(spark, rows), vocabulary, capacity)
    assembled = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }

    expected = Counter()
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            expected[
                doc_id,
                chunk_index,
                max(end - capacity, 0),
                ids[max(end - capacity, 0) : end],
            ] += 1
    chunks = packed_df.collect()
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset :][: row.length]),
        )
        for row in chunks
    )
    assert sorted(map(len, sequences.values())) == best_fit_loads(
        [row.length for row in chunks], capacity
    )


def test_empty_corpus_produces_no_chunks(spark):
    assert (
        values(
            pack_documents(
                make_corpus(spark, []), Vocabulary.load(PACKING_TOKENIZER, 2)
            )
        )
        == []
    )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_chunks(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), capacity=8
        )
