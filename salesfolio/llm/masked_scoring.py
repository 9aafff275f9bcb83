"""Document scoring by masked pseudo-log-likelihood (Salazar et al., ACL 2020).

Each token is masked in turn and predicted from its left and right context; the score is the sum of those
log-probabilities. The output layer is a hierarchical softmax: words are the leaves of a tree whose branching factor
grows with the vocabulary, and the network predicts each branch on a word's path from the context. Only words rarer
than one in four million tokens share leaves, bucketed by suffix. Words within a suffix bucket are weighted by
document frequency, so junk text cannot inflate the probability of its own words by repeating them.

Tokens are whitespace-delimited words with ASCII letters lowercased. All documents are used for counting and training.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from salesfolio.llm.arrays import (
    Batches,
    sizes_to_offsets,
    hash_spans,
    to_list_array,
    offsets_to_row_indices,
    split_rows,
    run_starts,
    slice_batches,
    sorted_distinct,
    split_words,
)
from salesfolio.llm.frames import (
    materialise,
    hint_shuffle_join,
    select_texts,
    join_annotations,
)
from salesfolio.llm.window_network import SYMBOLS_PER_TOKEN, SoftmaxLevel, WindowNetwork
from salesfolio.operators.grouping import aggregate_by

MAX_COMMON_WORDS = 1 << 22

_SUFFIX_MASK = 0xFFFF
_COUNT_BATCH_BYTES = 16 << 20
_COUNT_AGGREGATES = {"n": "sum(n)", "documents": "sum(documents)"}
_TOKENS_PER_STEP = 1024
_LEARNING_RATE = 0.1
_SCORED_SCHEMA = (
    "doc_id long, n_tokens long, partial_sum double, rare_words array<long>"
)


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and document offsets. The low bits of each hash hold the token's two-byte suffix."""
    data, starts, sizes, offsets = split_words(texts)
    last = starts + sizes - 1
    suffixes = data[np.maximum(last - 1, starts)].astype(np.int64) << 8 | data[last]
    return (
        hash_spans(data, starts, sizes).view(np.int64) & ~_SUFFIX_MASK | suffixes,
        offsets,
    )


@dataclass(frozen=True)
class WordTree:
    """Hierarchical softmax tree over the lexicon entries.

    ``leaves`` holds each entry's leaf index, whose digits in base ``branches`` encode its path. ``priors`` holds the
    branch probabilities of the nodes at each level, and ``depths`` the number of levels needed to identify each entry.
    """

    branches: int
    leaves: np.ndarray
    depths: np.ndarray
    priors: list[np.ndarray]

    @classmethod
    def build(cls, masses: np.ndarray, order: np.ndarray, levels: int) -> "WordTree":
        """Assign leaves in ``order``, spaced in proportion to mass so that frequent entries get short paths."""
        branches = ceil((2 * len(masses)) ** (1 / levels))
        mass_offsets = np.cumsum(masses[order]) - masses[order]
        leaves = np.empty(len(masses), np.int32)
        leaves[order] = mass_offsets / masses.sum() * (
            branches**levels - len(masses)
        ) + np.arange(len(masses))
        node_masses = np.bincount(leaves, masses, branches**levels)
        priors = []
        depths = np.zeros(len(leaves), np.int8)
        for height in range(levels):
            children = node_masses.reshape(-1, branches)
            node_masses = children.sum(axis=1)
            priors.insert(
                0,
                (children / np.where(node_masses, node_masses, 1)[:, None]).astype(
                    np.float32
                ),
            )
            depths[
                (depths == 0) & (priors[0].ravel()[leaves // branches**height] < 1)
            ] = (levels - height)
        return cls(branches, leaves, depths, priors)

    def deepest_first(self, entries: np.ndarray) -> np.ndarray:
        return np.argsort(-self.depths[entries], kind="stable")

    def path(self, entries: np.ndarray) -> list[SoftmaxLevel]:
        """Return the softmax targets at each level for ``entries``, which must be sorted by ``deepest_first``."""
        leaves = self.leaves[entries]
        depths = self.depths[entries]
        path = []
        for level, priors in enumerate(self.priors, 1):
            children = leaves[: np.count_nonzero(depths >= level)] // self.branches ** (
                len(self.priors) - level
            )
            nodes = children // self.branches
            path.append(
                SoftmaxLevel(
                    nodes + len(priors),
                    children - nodes * self.branches,
                    priors.take(nodes, axis=0),
                )
            )
        return path


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary broadcast to tasks: the sorted common ``words``, followed by suffix buckets for all other words.

    Each entry has two input ``symbols``, a leaf in the ``tree``, and its log-share of that leaf, which for a rare word
    assumes a document frequency of one. The first symbol identifies the suffix or, for the most frequent words, the
    word itself; the second distinguishes words with the same suffix.
    """

    words: np.ndarray
    symbols: np.ndarray
    tree: WordTree
    log_shares: np.ndarray

    @classmethod
    def build(
        cls, common_counts: pa.Table, rare_suffixes: pa.Table, network: WindowNetwork
    ) -> "Lexicon":
        common_counts = common_counts.sort_by("word")
        words = common_counts["word"].to_numpy()
        half = network.symbols // 2

        def get_entry_counts(column: str) -> np.ndarray:
            rare = np.bincount(
                rare_suffixes["ending"].to_numpy(),
                rare_suffixes[column].to_numpy(),
                _SUFFIX_MASK + 1,
            )
            return np.concatenate(
                (common_counts[column].to_numpy(), rare + 1 / len(rare))
            )

        counts = get_entry_counts("n")
        doc_freqs = get_entry_counts("documents")
        suffixes = np.concatenate((words & _SUFFIX_MASK, np.arange(_SUFFIX_MASK + 1)))
        top_entries = np.argsort(-doc_freqs[: len(words)], kind="stable")[: half // 2]
        suffix_counts = np.bincount(
            np.delete(suffixes, top_entries), np.delete(counts, top_entries)
        )
        classes = np.minimum(
            len(top_entries) + np.argsort(np.argsort(-suffix_counts, kind="stable")),
            half - 2,
        )[suffixes]
        classes[top_entries] = np.arange(len(top_entries))

        masses = (
            doc_freqs
            * np.bincount(classes, counts)[classes]
            / np.bincount(classes, doc_freqs)[classes]
        )
        order = np.lexsort((-masses, classes))
        symbols = np.column_stack(
            (1 + classes, half + np.argsort(order) % half)
        ).astype(np.int32)
        log_shares = np.concatenate(
            (np.zeros(len(words)), -np.log1p(doc_freqs[len(words) :]))
        ).astype(np.float32)
        return cls(
            words, symbols, WordTree.build(masses, order, network.levels), log_shares
        )

    def entries(self, tokens: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return tokens & _SUFFIX_MASK
        encoded = pa.array(tokens).dictionary_encode()
        distinct, ranks = np.unique(encoded.dictionary, return_inverse=True)
        indices = self.words.searchsorted(distinct)
        is_common = self.words.take(indices, mode="clip") == distinct
        return np.where(
            is_common, indices, len(self.words) + (distinct & _SUFFIX_MASK)
        )[ranks][encoded.indices.to_numpy()]

    def windows(
        self, entries: np.ndarray, offsets: np.ndarray, radius: int, order: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (token indices, contexts, path) for each mini-batch of ``order``. Symbol 0 pads document boundaries."""
        positions = np.arange(len(entries)) + radius * (
            offsets_to_row_indices(offsets) + 1
        )
        padded = np.zeros(
            (len(entries) + radius * len(offsets), SYMBOLS_PER_TOKEN), np.intp
        )
        padded[positions] = self.symbols.take(entries, axis=0)
        context_offsets = np.delete(np.arange(-radius, radius + 1), radius)
        for start in range(0, len(order), _TOKENS_PER_STEP):
            indices = order[start : start + _TOKENS_PER_STEP]
            indices = indices[self.tree.deepest_first(entries[indices])]
            contexts = padded.take(
                positions[indices, None] + context_offsets, axis=0
            ).reshape(len(indices), -1)
            yield indices, contexts, self.tree.path(entries[indices])


@dataclass(frozen=True)
class MaskedModel:
    """A trained network, its lexicon, and the document frequencies of the rare words outside that lexicon."""

    network: WindowNetwork
    weights: np.ndarray
    lexicon: Broadcast
    rare_counts: DataFrame


def _count_words(batches: Batches) -> Batches:
    def count_occurrences(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        words = np.concatenate(texts)
        words.sort()
        starts = np.flatnonzero(run_starts(words))
        return words[starts], np.diff(starts, append=len(words))

    for batch in slice_batches(batches, _COUNT_BATCH_BYTES):
        texts = [
            text
            for part in slice_batches([batch])
            for text in split_rows(*hash_tokens(part["text"]))
        ]
        (words, counts), (_, doc_freqs) = count_occurrences(texts), count_occurrences(
            [sorted_distinct(text) for text in texts]
        )
        yield pa.record_batch({"word": words, "n": counts, "documents": doc_freqs})


def _train_partition(
    network: WindowNetwork,
    weights: np.ndarray,
    shared: Broadcast,
    rate: float,
    batches: Batches,
):
    """Run one pass of AdaGrad over a partition."""
    lexicon = shared.value
    weights, squared_grad_sum, n_tokens = weights.copy(), np.full_like(weights, 1e-4), 0
    rng = np.random.default_rng(0)
    buffer = np.empty_like(weights)
    for batch in slice_batches(batches):
        tokens, offsets = hash_tokens(batch["text"])
        order = rng.permutation(len(tokens))
        for _, contexts, path in lexicon.windows(
            lexicon.entries(tokens), offsets, network.radius, order
        ):
            gradient = network.gradient(weights, contexts, path)
            squared_grad_sum += np.square(gradient, out=buffer)
            gradient *= rate
            weights -= np.divide(
                gradient, np.sqrt(squared_grad_sum, out=buffer), out=gradient
            )
        n_tokens += len(tokens)
    if n_tokens:
        yield pa.record_batch({"tokens": [n_tokens], "weights": [weights]})


def train_masked_model(
    documents: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    epochs: int = 1,
    averagings: int = 4,
    common_words: int = MAX_COMMON_WORDS,
) -> MaskedModel:
    """Count the words in ``documents`` and train the network on all their tokens.

    Each task trains on its own partition, and the weights are averaged ``averagings`` times per epoch, so scores
    vary slightly with the partitioning. A word is common if it exceeds ``1 / common_words`` of the corpus, which caps
    the number of such words at ``common_words``. Counts for all other words stay in a DataFrame. Duplicate rows are
    counted each time they occur.
    """
    texts = select_texts(documents)
    counts = texts.mapInArrow(_count_words, "word long, n long, documents long")
    counts = materialise(aggregate_by(counts, ["word"], **_COUNT_AGGREGATES), "words")
    is_common = f"n > {(counts.selectExpr('sum(n)').first()[0] or 0) // common_words}"
    rare_counts = counts.filter(f"NOT {is_common}")
    rare_suffixes = aggregate_by(
        rare_counts.selectExpr(f"word & {_SUFFIX_MASK} AS ending", *_COUNT_AGGREGATES),
        ["ending"],
        **_COUNT_AGGREGATES,
    )
    lexicon = Lexicon.build(
        counts.filter(is_common).toArrow(), rare_suffixes.toArrow(), network
    )
    network = replace(network, branches=lexicon.tree.branches)
    lexicon = documents.sparkSession.sparkContext.broadcast(lexicon)

    weights = network.initial_weights()
    steps = epochs * averagings
    for step in range(steps):
        train = partial(
            _train_partition,
            network,
            weights,
            lexicon,
            _LEARNING_RATE * (1 - step / steps),
        )
        shard = texts.filter(
            f"pmod(xxhash64(doc_id), {averagings}) = {step % averagings}"
        )
        trained = shard.mapInArrow(train, "tokens long, weights array<float>")
        exploded = trained.selectExpr(
            "tokens", "posexplode(weights) AS (place, weight)"
        )
        averaged = aggregate_by(
            exploded, ["place"], weight="sum(double(weight) * tokens) / sum(tokens)"
        ).toArrow()
        if len(averaged):
            weights = averaged.sort_by("place")["weight"].to_numpy().astype(np.float32)
    return MaskedModel(network, weights, lexicon, rare_counts)


def _score_batches(
    network: WindowNetwork, weights: np.ndarray, shared: Broadcast, batches: Batches
) -> Batches:
    lexicon = shared.value
    for batch in slice_batches(batches):
        tokens, offsets = hash_tokens(batch["text"])
        entries = lexicon.entries(tokens)
        log_probs = lexicon.log_shares[entries].astype(float)
        is_rare = entries >= len(lexicon.words)
        for indices, contexts, path in lexicon.windows(
            entries, offsets, network.radius, np.arange(len(tokens))
        ):
            log_probs[indices] += network.log_probabilities(weights, contexts, path)
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "partial_sum": np.bincount(
                offsets_to_row_indices(offsets), log_probs, len(batch)
            ).astype(float),
            "rare_words": to_list_array(
                tokens[is_rare], sizes_to_offsets(is_rare)[offsets]
            ),
        }
        yield pa.record_batch(columns)


def score_documents(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``n_tokens``, total ``log_likelihood`` and per-token ``perplexity`` for each row.

    Lower perplexity means more likely text. Garbled text scores high and repetitive text low, so a quality filter
    should trim both tails.

    A text with no words has a log-likelihood of 0 and a null perplexity. Unseen words are treated as seen once.
    Rows with a null or duplicate ``doc_id`` are scored normally, and long texts are not truncated.
    """
    scored = select_texts(documents).mapInArrow(
        partial(_score_batches, model.network, model.weights, model.lexicon),
        _SCORED_SCHEMA,
    )
    scored = materialise(
        scored.selectExpr("monotonically_increasing_id() AS row", "*"), "scores"
    )
    # This join has no hot keys, because frequent words are in the lexicon.
    rare_words = scored.selectExpr("row", "explode(rare_words) AS word")
    with_counts = rare_words.join(
        hint_shuffle_join(model.rare_counts.filter("documents > 1")), "word"
    )
    rare_scores = materialise(
        aggregate_by(with_counts, ["row"], rest="sum(ln(documents))"),
        "rare-word-scores",
    )
    total_expr = "partial_sum + coalesce(rest, 0)"
    return join_annotations(scored, rare_scores, "row").selectExpr(
        "doc_id",
        "n_tokens",
        f"{total_expr} AS log_likelihood",
        f"exp(try_divide(-({total_expr}), n_tokens)) AS perplexity",
    )
