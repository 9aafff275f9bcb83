"""Secrets in texts, found by their form and by their entropy, with SQL functions only.

Positions count code points from 0, and ends are exclusive. Rows that share a ``doc_id``, null included, are told
apart by their text; exact repeats of a row count once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log2
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame

from salesfolio.functions.text import literal
from salesfolio.llm.frames import select_texts
from salesfolio.operators.grouping import aggregate_by


@dataclass(frozen=True)
class SecretPattern:
    """The leftmost non-overlapping matches of ``pattern``, less those in which ``required`` is not found."""

    kind: str
    pattern: str
    required: str = ""


@dataclass(frozen=True)
class CharacterClass:
    """In a run of ``alphabet``, every ``window`` characters with an entropy of ``min_bits`` or more are secret."""

    alphabet: str
    window: int
    min_bits: float

    def __post_init__(self):
        if not 0 < self.window < 256:
            raise ValueError("a window has 1 to 255 characters")

    @property
    def pattern(self) -> str:
        # A run is matched as ranges, which is much faster than a list of its characters.
        codes = set(map(ord, self.alphabet))
        firsts, lasts = (
            sorted(code for code in codes if code + step not in codes)
            for step in (-1, 1)
        )
        ranges = "".join(
            rf"\x{{{first:x}}}-\x{{{last:x}}}" for first, last in zip(firsts, lasts)
        )
        return f"[{ranges}]{{{self.window},}}"


# Assigned credentials, cloud access key ids and long hexadecimal strings.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        required=r"""^[^:=]*[:=]\x20*+["']?+.{6}""",
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Hexadecimal in either case, Base64 in its plain and URL-safe variants, Base32, and small letters with digits.
# Random keys of the last two have about 3.6 bits in 16 characters, and often stay below the bar for Base64.
CHARACTER_CLASSES = (
    CharacterClass(digits + "abcdefABCDEF", window=20, min_bits=2.9),
    CharacterClass(digits + ascii_letters + "+/_-", window=20, min_bits=3.7),
    CharacterClass(ascii_uppercase + "234567", window=16, min_bits=3.0),
    CharacterClass(digits + ascii_lowercase, window=16, min_bits=3.0),
)

# Stretches that look random but are harmless: numbers, capitals, UUIDs, integrity hashes, placeholders, names made of
# words, paths of short names, and alphabets. Placeholders and names end at the nearest separators.
ALLOWLIST = (
    r"^[0-9]+$",
    r"^[A-Z_]+$",
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"^sha(?:1|256|384|512)-.*",
    r"(?i)(?<![^/_-])(?=[^/_-]*?(?:example|placeholder|changeme|x{8}))[^/_-]++[/_-]?",
    r"(?<![^/_-])(?=[^/_-]{5})(?:[A-Z]?[a-z]{2,}+)++[0-9]{0,4}+(?:[/_-]|$)",
    r"(?<![^/_-])(?:(?:[a-z]{1,4}+[0-9]{0,4}+|[0-9]{1,4}+)[/_-]){3,}+",
    r"(?i)abcdefghij[a-z]*+|0123456789",
)

ENTROPY = "entropy"
_DOCUMENT_KEY = "doc_id, text_hash"
_MATCH_KEY = ("doc_id", "text_hash", "pattern")
_ROUNDING_TOLERANCE = 1e-7
# A long run is scanned in pieces of this many windows, so that the list of its spans stays short while it is built.
_WINDOWS_PER_CHUNK = 256


def _high_entropy_spans(run: str, characters: CharacterClass) -> str:
    """The maximal stretches of ``run`` that are covered by windows of high entropy.

    A window of n characters has the entropy log2(n) - S / n, where S sums c * log2(c) over the counts c of its
    characters. Each step changes two counts, those of the character that enters and of the one that leaves. The
    counts are the characters of a string, in which one can be replaced much faster than an element of an array.
    """
    size = characters.window
    alphabet = literal(characters.alphabet)

    def count(code: str) -> str:
        return f"ascii(substr(state.counts, {code} + 1, 1))"

    def change(code: str, step: int) -> str:
        terms = (
            _c_log_c(max(before + step, 0)) - _c_log_c(before)
            for before in range(size + 1)
        )
        return f"array({', '.join(f'{term!r}D' for term in terms)})[{count(code)}]"

    def codes(text: str) -> str:
        return f"transform(split({text}, ''), letter -> instr({alphabet}, letter))"

    delayed = f"left(repeat(chr(0), {size}) || {run}, length({run}))"
    moves = f"zip_with({codes(run)}, {codes(delayed)}, (enters, leaves) -> struct(enters, leaves))"
    entered = f"overlay(state.counts, chr({count('move.enters')} + 1), move.enters + 1)"
    new_sum = f"""state.total + if(move.enters = move.leaves, 0,
        {change("move.enters", 1)} + if(move.leaves = 0, 0, {change("move.leaves", -1)}))"""
    latest = "try_element_at(state.spans, -1)"
    return f"""aggregate(
        {moves},
        named_struct(
            'seen', 0,
            'counts', chr({size}) || repeat(chr(0), {len(characters.alphabet)}),
            'total', 0D,
            'spans', cast(array() AS array<struct<start: int, end: int>>)),
        (state, move) -> named_struct(
            'seen', state.seen + 1,
            'counts', if(move.enters = move.leaves, state.counts,
                overlay({entered}, chr({count("move.leaves")} - 1), move.leaves + 1)),
            'total', {new_sum},
            'spans', CASE
                WHEN state.seen + 1 < {size} OR log2({size}) - ({new_sum}) / {size} < {characters.min_bits - _ROUNDING_TOLERANCE}
                    THEN state.spans
                WHEN {latest}.end >= state.seen + 1 - {size} THEN array_append(
                    slice(state.spans, 1, size(state.spans) - 1),
                    named_struct('start', {latest}.start, 'end', state.seen + 1))
                ELSE array_append(state.spans, named_struct('start', state.seen + 1 - {size}, 'end', state.seen + 1))
            END),
        state -> state.spans)"""


def _c_log_c(count: int) -> float:
    return count * log2(max(count, 1))


def _locate_matches(texts: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Every match ``found`` of each ``pattern`` (by number) with its ``start``; a row of nulls for texts without.

    A match starts where the matches and the gaps before it end. Only the matches are shuffled, never the texts.
    """
    per_pattern = [
        f"""if(text RLIKE {pattern}, zip_with(regexp_extract_all(text, {pattern}, 0), split(text, {pattern}),
            (found, gap) -> named_struct('pattern', {number}, 'found', found, 'gap', length(gap))), array())"""
        for number, pattern in enumerate(map(literal, patterns))
    ]
    matches = texts.selectExpr(
        "doc_id",
        "xxhash64(text) AS text_hash",
        f"concat({', '.join(per_pattern)}) AS matches",
    )
    each = matches.selectExpr(
        "doc_id", "text_hash", "posexplode_outer(matches) AS (place, match)"
    )
    end = f"sum(gap + length(found)) OVER (PARTITION BY {_DOCUMENT_KEY}, pattern ORDER BY place ROWS UNBOUNDED PRECEDING)"
    together = (
        each.select("doc_id", "text_hash", "place", "match.*")
        .repartition("doc_id", "text_hash")
        .distinct()
    )
    return together.selectExpr(
        "doc_id", "text_hash", "pattern", "found", f"{end} - length(found) AS start"
    )


def _apply_allowlist(
    matches: DataFrame, allowed: Sequence[str], first_class: int
) -> DataFrame:
    """``matches`` with every run of a class cut into what the ``allowed`` stretches leave of it."""
    if not allowed:
        return matches
    harmless = literal("|".join(f"(?:{pattern})" for pattern in allowed))
    rests = f"""if(pattern >= {first_class},
        zip_with(split(found, {harmless}), regexp_extract_all(found, {harmless}, 0),
            (rest, cut) -> struct(rest, length(rest) + coalesce(length(cut), 0) AS step)),
        array(struct(found AS rest, 0 AS step)))"""
    each = matches.selectExpr(
        "* EXCEPT (found)", f"posexplode({rests}) AS (place, part)"
    )
    passed = f"sum(part.step) OVER (PARTITION BY {_DOCUMENT_KEY}, pattern, start ORDER BY place ROWS UNBOUNDED PRECEDING)"
    return each.selectExpr(
        *_MATCH_KEY, "part.rest AS found", f"start + {passed} - part.step AS start"
    )


def _chunk_matches(
    matches: DataFrame, classes: Sequence[CharacterClass], first_class: int
) -> DataFrame:
    """``matches`` with the runs in pieces that overlap by just enough for every window to lie whole in one."""
    cases = []
    for number, characters in enumerate(classes, first_class):
        piece = f"(?s)(?=(.{{{characters.window},{characters.window + _WINDOWS_PER_CHUNK - 1}}}))"
        cases.append(
            f"WHEN {number} THEN regexp_extract_all(found, '{piece}.{{1,{_WINDOWS_PER_CHUNK}}}', 1)"
        )
    pieces = (
        f"CASE pattern {' '.join(cases)} ELSE array(found) END"
        if cases
        else "array(found)"
    )
    each = matches.selectExpr(
        "* EXCEPT (found)", f"posexplode_outer({pieces}) AS (place, found)"
    )
    return each.selectExpr(
        *_MATCH_KEY, "found", f"start + place * {_WINDOWS_PER_CHUNK} AS start"
    )


def _merge_spans(spans: DataFrame, first_class: int) -> DataFrame:
    """``spans`` with those of one class made into one where they touch."""
    in_order = f"OVER (PARTITION BY {_DOCUMENT_KEY}, pattern ORDER BY start"
    goes_on = f"pattern >= {first_class} AND lag(end) {in_order}) >= start"
    marked = spans.selectExpr("*", f"if({goes_on}, 0, 1) AS opens")
    numbered = marked.selectExpr(
        "*", f"sum(opens) {in_order} ROWS UNBOUNDED PRECEDING) AS number"
    )
    return aggregate_by(
        numbered, [*_MATCH_KEY, "number"], start="min(start)", end="max(end)"
    )


def find_secrets(
    documents: DataFrame,
    forms: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST,
) -> DataFrame:
    """Each ``doc_id`` with its ``secrets`` (``kind``, ``start``, ``end``), by start and then in the order of kinds.

    Matches of ``forms`` are always reported. Stretches of high entropy have the kind ``entropy``, and are sought in
    what the ``allowed`` patterns leave of each run. Spans of different kinds may overlap. Very long texts and runs
    are scanned whole, in a time that grows in proportion.
    """
    matches = _locate_matches(
        select_texts(documents), [rule.pattern for rule in (*forms, *classes)]
    )
    pieces = _chunk_matches(
        _apply_allowlist(matches, allowed, len(forms)), classes, len(forms)
    )
    whole = "array(named_struct('start', 0, 'end', length(found)))"
    tests = [
        f"if(found RLIKE {literal(form.required)}, {whole}, NULL)" for form in forms
    ]
    tests += [_high_entropy_spans("found", characters) for characters in classes]
    cases = " ".join(f"WHEN {number} THEN {test}" for number, test in enumerate(tests))
    parts = pieces.selectExpr(
        "* EXCEPT (found)", f"explode_outer(CASE pattern {cases} END) AS part"
    )
    spans = _merge_spans(
        parts.selectExpr(
            *_MATCH_KEY, "start + part.start AS start", "start + part.end AS end"
        ),
        len(forms),
    )
    span = f"struct(start, least(pattern, {len(forms)}) AS kind, end)"
    found = aggregate_by(
        spans,
        ["doc_id", "text_hash"],
        spans=f"collect_set({span}) FILTER (WHERE start IS NOT NULL)",
    )
    kinds = ", ".join(map(literal, [*(form.kind for form in forms), ENTROPY]))
    named = f"named_struct('kind', array({kinds})[span.kind], 'start', span.start, 'end', span.end)"
    return found.selectExpr(
        "doc_id", f"transform(sort_array(spans), span -> {named}) AS secrets"
    )
