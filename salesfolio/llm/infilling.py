"""Fill-in-the-middle (FIM) transformation, which moves the middle of a text to its end (Bavarian et al., 2022).

Each task classifies every byte and builds one wavelet matrix per batch of texts. Summing the ranks of the delimiter
classes gives a text's unit count, and a binary search on that sum locates both split points. The same matrix converts
byte offsets to code point offsets. Randomness is derived from a hash of the id, so task retries are deterministic.
No shuffle is required.
"""

from dataclasses import dataclass
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesfolio.functions.text import literal
from salesfolio.llm.arrays import (
    Batches,
    to_binary_array,
    slice_batches,
    get_utf8_buffers,
)
from salesfolio.llm.frames import select_texts
from salesfolio.llm.wavelet import WaveletMatrix

# A character's class is assigned to its last byte. Any preceding bytes are INNER.
INNER, VISIBLE, BLANK, LINE_FEED = CLASSES = range(4)
# Maps each split unit to the byte classes that terminate it. The end of the text also terminates a unit.
UNITS = {
    "line": (LINE_FEED,),
    "word": (BLANK, LINE_FEED),
    "character": (VISIBLE, BLANK, LINE_FEED),
}
# The order of the parts in each FIM format.
LAYOUTS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}

_PARTS = ("prefix", "middle", "suffix")
_CLASS_OF_BYTE = bytes(
    LINE_FEED if byte == 10 else BLANK if byte in b" \t\v\f\r" else VISIBLE
    for byte in range(256)
)


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for the FIM transformation.

    ``percent`` of the texts are split at ``unit`` boundaries, and ``spm_percent`` of those put the suffix first.
    ``prefix``, ``suffix`` and ``middle`` are the sentinel markers inserted before each part.
    """

    unit: str = "line"
    percent: int = 100
    spm_percent: int = 50
    seed: int = 0
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        if self.unit not in UNITS:
            raise ValueError(f"unit must be one of {', '.join(UNITS)}")
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percentages must be from 0 to 100")
        markers = [getattr(self, part) for part in _PARTS]
        has_nested_marker = any(a in b for a, b in permutations(markers, 2))
        suffixes = tuple(
            marker[start:] for marker in markers for start in range(1, len(marker))
        )
        if has_nested_marker or any(marker.startswith(suffixes) for marker in markers):
            raise ValueError(
                "markers that can overlap would make the transformation irreversible"
            )

    def marker(self, part: str) -> str:
        """Return the marker for ``part`` as a SQL literal."""
        return literal(getattr(self, part))


def classify_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the class of each byte in a buffer of UTF-8 texts delimited by ``offsets``."""
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    is_continuation[offsets] = False
    return (
        np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
        * ~is_continuation[1:]
    )


def _split_for_infilling(unit: str, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        data, offsets = get_utf8_buffers(batch["text"])
        starts, ends = offsets[:-1], offsets[1:]
        matrix = WaveletMatrix(classify_bytes(data, offsets), len(CLASSES))
        start_ranks = matrix.rank_of_any(UNITS[unit], starts)
        num_units = (
            matrix.rank_of_any(UNITS[unit], np.maximum(ends - 1, starts))
            - start_ranks
            + (ends > starts)
        )
        split_points = np.sort(
            [
                batch[name].to_numpy() % (num_units + 1)
                for name in ("one_cut", "other_cut")
            ],
            axis=0,
        )
        bounds = [
            starts,
            *(
                matrix.reach(UNITS[unit], start_ranks + point, starts, ends)
                for point in split_points
            ),
        ]
        prefix_chars, middle_chars = np.diff(
            [matrix.rank_of_any(UNITS["character"], pos) for pos in bounds], axis=0
        )
        parts = to_binary_array(
            data, np.append(np.column_stack(bounds), len(data))
        ).view(pa.string())
        columns = {
            "n": num_units,
            "prefix_chars": prefix_chars,
            "middle_chars": middle_chars,
        }
        columns |= {
            part: parts.take(np.arange(i, len(parts), 3))
            for i, part in enumerate(_PARTS)
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "form": batch["form"], **columns}
        )


def fill_in_middle(
    documents: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM and return each row's unit count ``n``, ``form``, prefix and middle lengths, and transformed ``text``.

    ``form`` is ``psm``, ``spm`` or ``plain``. Plain texts are unchanged and have null lengths. These are empty or null
    texts (nulls become empty), texts containing a marker, rows with a null id, and rows that are not sampled.
    Equal split points give an empty middle. Random draws are seeded by id, so duplicate rows give identical results.
    Very long texts are not truncated and need working memory of a few times their size.
    """
    digest_sql = f"sha2(concat('{config.seed:d}:', doc_id), 256) AS digest"
    draws = [f"bigint(conv(substr(digest, {1 + 8 * i}, 8), 16, 10))" for i in range(4)]
    has_marker = " OR ".join(
        f"contains(text, {config.marker(part)})" for part in _PARTS
    )
    form_sql = f"""CASE WHEN doc_id IS NULL OR text = '' OR {has_marker} THEN 'plain'
                    WHEN {draws[2]} % 100 >= {config.percent:d} THEN 'plain'
                    WHEN {draws[3]} % 100 < {config.spm_percent:d} THEN 'spm'
                    ELSE 'psm' END AS form"""
    split_exprs = (
        f"coalesce({draws[0]}, 0) AS one_cut",
        f"coalesce({draws[1]}, 0) AS other_cut",
    )
    df = (
        select_texts(documents)
        .selectExpr("*", digest_sql)
        .selectExpr("doc_id", "text", form_sql, *split_exprs)
    )
    base_schema = (
        "doc_id long, form string, n long, prefix_chars long, middle_chars long"
    )
    parts = df.mapInArrow(
        partial(_split_for_infilling, config.unit),
        f"{base_schema}, prefix string, middle string, suffix string",
    )
    when_clauses = (
        f"WHEN '{name}' THEN concat({', '.join(f'{config.marker(part)}, {part}' for part in layout)})"
        for name, layout in LAYOUTS.items()
    )
    return parts.selectExpr(
        "doc_id",
        "n",
        "form",
        *(
            f"if(form = 'plain', NULL, {column}) AS {column}"
            for column in ("prefix_chars", "middle_chars")
        ),
        f"CASE form {' '.join(when_clauses)} ELSE concat({', '.join(_PARTS)}) END AS text",
    )


def restore_text_sql(
    config: InfillingConfig = InfillingConfig(), text: str = "text", form: str = "form"
) -> str:
    """Return a SQL expression that restores the original text using only the transformed ``text`` and its ``form``."""

    def restore_layout_sql(layout: tuple[str, ...]) -> str:
        part_exprs = {
            part: f"substring_index({text}, {config.marker(part)}, -1)"
            for part in layout
        }
        for part, next_part in zip(layout, layout[1:]):
            part_exprs[part] = (
                f"substring_index({part_exprs[part]}, {config.marker(next_part)}, 1)"
            )
        return f"concat({', '.join(part_exprs[part] for part in _PARTS)})"

    when_clauses = " ".join(
        f"WHEN '{name}' THEN {restore_layout_sql(layout)}"
        for name, layout in LAYOUTS.items()
    )
    return f"CASE {form} {when_clauses} ELSE {text} END"
