"""Tests for the wavelet matrix against naive counts, and fill-in-the-middle by regex reference and round trip."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from salesfolio.llm.infilling import InfillingConfig, fill_in_middle, restore_text_sql
from salesfolio.llm.wavelet import WaveletMatrix
from tests.comparing import assert_same_rows, collect_records, values
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, assign_ids

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S*\s|\S+",
    "character": r"(?s).",
}


def reference_infilling(
    doc_id: int | None, text: str | None, config: InfillingConfig
) -> dict:
    text = text or ""
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    digest = hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    row = {
        "doc_id": doc_id,
        "n": len(units),
        "form": "plain",
        "prefix_chars": None,
        "middle_chars": None,
        "text": text,
    }
    has_sentinel = any(
        sentinel in text for sentinel in (config.prefix, config.suffix, config.middle)
    )
    if doc_id is None or not text or has_sentinel or draws[2] % 100 >= config.percent:
        return row
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "spm" if draws[3] % 100 < config.spm_percent else "psm"
    context_parts = [config.prefix + prefix, config.suffix + suffix][
        :: 1 if form == "psm" else -1
    ]
    output = "".join(context_parts) + config.middle + middle
    return row | {
        "form": form,
        "prefix_chars": len(prefix),
        "middle_chars": len(middle),
        "text": output,
    }


@given(
    st.lists(st.integers(0, 4), max_size=200), st.sets(st.integers(0, 4), min_size=1)
)
def test_rank_and_select_match_naive_counts(symbols, targets):
    matrix = WaveletMatrix(np.array(symbols, np.uint8), 5)
    counts = np.cumsum([0, *(symbol in targets for symbol in symbols)])
    assert (
        matrix.rank_of_any(targets, np.arange(len(symbols) + 1)).tolist()
        == counts.tolist()
    )
    ranks = np.arange(counts[-1] + 2)
    positions = matrix.reach(
        targets, ranks, np.zeros_like(ranks), np.full_like(ranks, len(symbols))
    )
    assert (
        positions.tolist()
        == np.minimum(counts.searchsorted(ranks), len(symbols)).tolist()
    )


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(seed=7),
        InfillingConfig("word", percent=60, spm_percent=20, seed=-1),
        InfillingConfig("character", prefix="«pre'»", suffix="«suf\\»", middle="«mid»"),
    ],
)
def test_infilling_matches_reference_and_round_trips(spark, infilling):
    rng = random.Random(1)
    fragments = [*"ab é漢😀\r\t<>PSM", "\n", "\n", "\n\n", "<S", "M>", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(400)]
    rows = assign_ids(
        [
            *texts,
            *EDGE_CASE_TEXTS,
            "a\n<M>\nb",
            "x" * 64,
            "\n" * 128,
            "zwölf Äpfel\n" * 150_000,
            "y" * 900_000,
        ]
    )
    rows += [rows[0], (rows[1][0], "another\ntext\n"), (None, "no\nid\n"), (None, None)]
    result = fill_in_middle(
        make_corpus(spark, rows).selectExpr("*", "1 AS n", "1 AS form", "1 AS prefix"),
        infilling,
    )
    expected = [
        reference_infilling(*row, infilling) | {"original": row[1] or ""}
        for row in rows
    ]
    assert_same_rows(
        collect_records(
            result.selectExpr("*", f"{restore_text_sql(infilling)} AS original")
        ),
        expected,
    )
    assert {row["form"] for row in expected} == {"plain", "psm", "spm"}
    assert any(row["middle_chars"] == 0 for row in expected)


def test_handles_empty_input_and_avoids_shuffle(spark, capsys):
    assert values(fill_in_middle(make_corpus(spark, []))) == []
    fill_in_middle(spark.range(5).selectExpr("id AS doc_id", "'a' AS text")).explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "options",
    [
        {"unit": "page"},
        {"percent": 101},
        *({"middle": sentinel} for sentinel in ("", "<S>", "##", ">x")),
    ],
)
def test_rejects_invalid_config(options):
    with pytest.raises(ValueError):
        InfillingConfig(**options)
