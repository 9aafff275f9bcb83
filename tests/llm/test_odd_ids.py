"""Tests for threshold ties and for different texts that share a document ID."""

import random

from salesfolio.llm.embedding_dedup import embedding_groups
from salesfolio.llm.line_dedup import deduplicate_lines
from salesfolio.llm.minhash import drop_near_duplicates
from salesfolio.llm.queries import STORE_TOKENIZER
from salesfolio.llm.suffix_dedup import remove_repeats
from salesfolio.llm.suffix_index import SuffixIndex
from salesfolio.llm.token_store import TokenStore
from salesfolio.llm.tokenizing import Vocabulary
from tests.comparing import values
from tests.llm.corpora import make_corpus, random_text
from tests.llm.test_embedding_dedup import EMBEDDING_SCHEMA


def test_cosine_similarity_threshold_is_inclusive(spark):
    vectors = [[1.0, 0.0, 0.0, 0.0], [1.0, 1.0, 1.0, 1.0], [1.0, -1.0, -1.0, -1.000001]]
    groups = embedding_groups(
        make_corpus(spark, [(*row, 1) for row in enumerate(vectors)], EMBEDDING_SCHEMA),
        threshold=0.5,
    )
    assert values(groups, "vec_id", "n_links") == [(0, 1), (1, 1), (2, 0)]


def test_token_store_orders_rows_with_same_id_by_content(spark, output):
    documents = make_corpus(spark, [(1, "b"), (1, "a a a"), (0, "c")])
    store = TokenStore(spark, output).write(
        documents, Vocabulary.load(STORE_TOKENIZER, 2)
    )
    assert values(store.metadata(), "start", "doc_id", "n_tokens") == [
        (0, 0, 2),
        (2, 1, 4),
        (6, 1, 2),
    ]


def test_suffix_dedup_removes_same_spans_from_rows_with_same_id(spark, output):
    documents = make_corpus(
        spark, [(1, "0123456789"), (2, "0123456789+"), (2, "abcdefghijkl")]
    )
    result = remove_repeats(documents, SuffixIndex(spark, output, length=10), batches=1)
    assert values(result, "doc_id", "string(kept)") == [
        (1, "0123456789"),
        (2, "+"),
        (2, "kl"),
    ]


def test_line_dedup_keeps_line_if_any_row_with_same_id_keeps_it(spark):
    result = deduplicate_lines(
        make_corpus(spark, [(1, "old"), (2, "old\nold"), (2, "new\nold")])
    )
    assert values(result, "doc_id", "text") == [(1, "old"), (2, "new"), (2, "old")]


def test_id_is_near_duplicate_if_any_of_its_texts_matches(spark):
    text_a, text_b = (random_text(random.Random(seed), 200) for seed in (35, 36))
    documents = make_corpus(
        spark, [(1, text_a), (2, f"{text_a} more"), (2, text_b), (3, f"{text_b} more")]
    )
    assert values(drop_near_duplicates(documents), "doc_id") == [(1,)]
