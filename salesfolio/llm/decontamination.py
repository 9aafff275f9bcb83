"""Detect benchmark passages in training documents using a positional inverted index and only SQL functions.

Each benchmark item is split into sliding windows of words (n-grams). The posting list of a window's rarest word gives
its candidate start positions. It is intersected with the posting list of the second rarest word, shifted by the
distance between the two, and the few remaining candidates are verified against the document. The index stores the
length of every posting list, and the required lists are read in one scan that skips the largest gaps between them.
"""

from heapq import nlargest
from itertools import groupby
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.text import literal
from salesfolio.llm.frames import (
    select_texts_with_id,
    look_up,
    materialise,
    shuffle_files_freed,
    hint_shuffle_join,
    select_texts,
    exclude_documents,
)
from salesfolio.operators.grouping import aggregate_by
from salesfolio.operators.joins import broadcast_if_small
from salesfolio.sources.files import TemporaryFolder
from salesfolio.sources.scratch import frees_intermediates, shared_folder

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# For ASCII text, ``lower`` is equivalent to ``translate`` and much faster.
_LOWERCASE_TEXT_SQL = f"if(length(text) = octet_length(text), lower(text), translate(text, '{ascii_uppercase}', '{ascii_lowercase}'))"
_WORDS_SQL = f"regexp_extract_all({_LOWERCASE_TEXT_SQL}, {literal(WORD_PATTERN)}, 0)"
_INDEX_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
    "parquet.page.row.count.limit": 4096,
}
# Terms are bucketed into equal-width slots by their leading bits. A scan skips up to this many ranges of slots.
_SLOT_SHIFT, _SKIPPED_STRETCHES = 48, 40


class PositionalIndex:
    """An inverted index at ``path`` with a posting (``term``, ``doc_id``, ``position``) for every word of a corpus.

    Each file indexes one partition of the documents and is sorted by term, so writing postings needs no shuffle and
    the posting list of a frequent word is spread over all files. A term is the hash of a word. A null term marks the
    end of a document. The length of every posting list is stored alongside the postings.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def build(self, documents: DataFrame) -> "PositionalIndex":
        words = select_texts(documents).selectExpr(
            "doc_id",
            f"posexplode(array_append({_WORDS_SQL}, NULL)) AS (position, word)",
        )
        postings = words.selectExpr(
            "if(word IS NULL, NULL, xxhash64(word)) AS term", "doc_id", "position"
        )
        postings.sortWithinPartitions("term").write.options(**_INDEX_OPTIONS).parquet(
            f"{self.path}/postings"
        )
        with shuffle_files_freed(self.spark):
            aggregate_by(self.postings(), ["term"], postings="count(*)").write.parquet(
                f"{self.path}/terms"
            )
        return self

    def terms(self) -> DataFrame:
        """Return every ``term`` with its number of ``postings``."""
        return self.spark.read.schema("term long, postings long").parquet(
            f"{self.path}/terms"
        )

    def around(self, terms: DataFrame) -> DataFrame:
        """Read the postings in a few ranges covering all ``terms``. The Parquet page index prunes the rest."""
        slot_expr = f"shiftright(term, {_SLOT_SHIFT}) AS slot"
        sizes = (
            self.terms()
            .selectExpr(slot_expr, "postings", "false AS wanted")
            .union(terms.selectExpr(slot_expr, "0", "true"))
        )
        slots = (
            aggregate_by(
                sizes, ["slot"], postings="sum(postings)", wanted="max(wanted)"
            )
            .toArrow()
            .sort_by("slot")
        )
        gaps = (
            list(group)
            for is_required, group in groupby(slots.to_pylist(), itemgetter("wanted"))
            if not is_required
        )
        largest_gaps = nlargest(
            _SKIPPED_STRETCHES,
            gaps,
            key=lambda gap: sum(slot["postings"] for slot in gap),
        )
        skipped_ranges = (
            (gap[0]["slot"] << _SLOT_SHIFT, (gap[-1]["slot"] + 1 << _SLOT_SHIFT) - 1)
            for gap in largest_gaps
        )
        predicates = [
            f"(term < {lower}L OR term > {upper}L)" for lower, upper in skipped_ranges
        ]
        return self.postings().filter(" AND ".join(predicates) or "true")

    def postings(self) -> DataFrame:
        return self._entries().filter("term IS NOT NULL")

    def document_lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every indexed row."""
        return (
            self._entries()
            .filter("term IS NULL")
            .selectExpr("doc_id", "bigint(position) AS n_words")
        )

    def _entries(self) -> DataFrame:
        return self.spark.read.schema("term long, doc_id long, position int").parquet(
            f"{self.path}/postings"
        )


def _windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Return each item's distinct n-grams as ``phrase``. An item with fewer than ``size`` words yields one phrase."""
    items = benchmark.selectExpr("item_id", "string(text) AS text").selectExpr(
        "item_id", f"{_WORDS_SQL} AS words"
    )
    start_expr = (
        f"explode(sequence(1, greatest(size(words) - {size:d} + 1, 1))) AS first"
    )
    starts = items.filter("size(words) > 0").selectExpr("*", start_expr)
    phrases = starts.selectExpr(
        "item_id", f"slice(words, first, {size:d}) AS phrase"
    ).distinct()
    return phrases.selectExpr("*", "xxhash64(phrase) AS phrase_id")


def _find_rarest_terms(index: PositionalIndex, windows: DataFrame) -> DataFrame:
    """Return the two rarest terms and their positions for each phrase whose words all occur in the corpus."""
    phrases = windows.select("phrase_id", "phrase").distinct()
    words = phrases.selectExpr("*", "posexplode(phrase) AS (place, word)").selectExpr(
        "*", "xxhash64(word) AS term"
    )
    term_counts = look_up(
        index.terms(),
        materialise(words.select("term").distinct(), "terms"),
        "term",
        "left_semi",
    )
    with_counts = look_up(words, materialise(term_counts, "term-counts"), "term")
    ranked = aggregate_by(
        with_counts,
        ["phrase_id", "phrase"],
        terms="sort_array(collect_list((postings, term, place)))",
    )
    return ranked.filter("size(terms) = size(phrase)").selectExpr(
        "phrase_id",
        "terms[0].term AS term",
        "terms[0].place AS place",
        "terms[least(1, size(terms) - 1)] AS second",
    )


def _intersect_postings(
    index: PositionalIndex, rarest_terms: DataFrame, slop: int
) -> DataFrame:
    """Find candidate ``start`` positions where a phrase's two rarest terms are spaced as expected, within ``slop``."""
    expected_position = "position + second.place - place"
    query_terms = materialise(
        rarest_terms.selectExpr("explode(array(term, second.term)) AS term").distinct(),
        "terms",
    )
    postings = materialise(
        look_up(index.around(query_terms), query_terms, "term", "left_semi"), "lists"
    )
    anchors = look_up(postings, rarest_terms, "term").selectExpr(
        "doc_id",
        "phrase_id",
        "position - place AS latest_start",
        "second.term AS term",
        f"explode(sequence({expected_position} - {slop}, {expected_position} + {slop})) AS expected",
    )
    second_postings = look_up(
        postings, rarest_terms.selectExpr("second.term AS term"), "term", "left_semi"
    )
    candidates = anchors.join(
        second_postings.withColumnRenamed("position", "expected"),
        ["doc_id", "expected", "term"],
        "left_semi",
    )
    start_expr = f"explode(sequence(latest_start - {slop}, latest_start)) AS start"
    return candidates.selectExpr("doc_id", "phrase_id", start_expr).filter("start >= 0")


def _match_length_sql(slop: int) -> str:
    """Build SQL for the number of ``passage`` words spanned by an in-order match of ``phrase``, or null if none."""
    if not slop:
        return "if(slice(passage, 1, size(phrase)) = phrase, size(phrase), NULL)"
    return f"""aggregate(
        slice(passage, 1, size(phrase) + {slop}),
        named_struct('matched', 0, 'used', 0),
        (scan, word) -> if(scan.matched = size(phrase), scan,
            named_struct('matched', scan.matched + int(word = phrase[scan.matched]), 'used', scan.used + 1)),
        scan -> if(scan.matched = size(phrase) AND passage[0] = phrase[0], scan.used, NULL))"""


@frees_intermediates
def find_matches(
    index: PositionalIndex,
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Find every occurrence of an n-gram from ``benchmark`` (``item_id``, ``text``) in the indexed ``documents``.

    A match spans words ``start`` to ``end`` (exclusive) of ``doc_id``. Up to ``slop`` extra words may appear between
    the n-gram's words, and ``exact`` flags the matches with none. Items without words and documents without an id
    never match. Duplicate rows in either table produce no extra matches. Very long texts are searched in full, and
    an id with several texts gets the matches from all of them.
    """
    if window < 1 or slop < 0:
        raise ValueError(
            "a window needs at least one word, and slop cannot be negative"
        )
    windows = materialise(_windows(benchmark, window), "windows")
    candidates = _intersect_postings(
        index, materialise(_find_rarest_terms(index, windows), "rarest-terms"), slop
    )
    candidate_docs = materialise(
        aggregate_by(candidates, ["doc_id"], places="collect_set((phrase_id, start))"),
        "suspects",
    )
    texts = select_texts_with_id(documents).join(
        hint_shuffle_join(candidate_docs), "doc_id"
    )
    words = texts.selectExpr("doc_id", "places", f"{_WORDS_SQL} AS words").selectExpr(
        "doc_id", "words", "inline(places)"
    )
    passages = words.selectExpr(
        "doc_id",
        "phrase_id",
        "start",
        f"slice(words, start + 1, {window + slop}) AS passage",
    )
    with_phrases = look_up(materialise(passages, "passages"), windows, "phrase_id")
    matches = with_phrases.selectExpr(
        "*", f"start + {_match_length_sql(slop)} AS end"
    ).filter("end IS NOT NULL")
    columns = "doc_id", "item_id", "start", "end", "end - start = size(phrase) AS exact"
    return matches.selectExpr(*columns).distinct()


def measure_contamination(index: PositionalIndex, matches: DataFrame) -> DataFrame:
    """Return ``n_words``, the matched word count ``n_hit`` and the matching ``item_ids`` for every indexed row.

    Items with a null id count towards ``n_hit`` but are omitted from ``item_ids``.
    """
    hits = aggregate_by(
        matches,
        ["doc_id"],
        spans="collect_set((start, end))",
        item_ids="collect_set(item_id)",
    )
    hit_count_expr = "size(array_distinct(flatten(transform(spans, span -> sequence(span.start, span.end - 1)))))"
    hits = materialise(
        hits.selectExpr("doc_id", f"bigint({hit_count_expr}) AS n_hit", "item_ids"),
        "hits",
    )
    return (
        index.document_lengths()
        .join(broadcast_if_small(hits), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(sort_array(item_ids), array()) AS item_ids",
        )
    )


@frees_intermediates
def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the ``documents`` that contain any n-gram from ``benchmark``, preserving all columns."""
    spark = documents.sparkSession
    index_folder = TemporaryFolder(spark, shared_folder(spark), "salesfolio-index")
    try:
        index = PositionalIndex(spark, index_folder.path).build(documents)
        return exclude_documents(
            documents,
            find_matches(index, documents, benchmark, window, slop)
            .select("doc_id")
            .distinct(),
        )
    finally:
        index_folder.remove()
