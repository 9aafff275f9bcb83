"""Helpers for building small synthetic test corpora."""

import random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "ÄÖ é\u00a0ß 😀 漢字",
    "\t?!\r\n",
    "a\x00b",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id key hub start end line lines words digest component kept length lane rank score head term salt removed"
TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def table(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def make_corpus(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns to expose column name collisions."""
    return table(spark, rows, schema).selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS.split())
    )


def assign_ids(texts: list[str | None]) -> list[tuple[int, str | None]]:
    """Assign ascending, non-contiguous IDs, some negative, to ``texts`` and return the rows in shuffled order."""
    rows = [(7 * i - 20, text) for i, text in enumerate(texts)]
    return random.Random(0).sample(rows, len(rows))


def words(rng: random.Random, count: int, alphabet: str = ascii_lowercase) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = ascii_lowercase
) -> str:
    return " ".join(words(rng, num_words, alphabet))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, deletions or insertions to ``text``."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + 1] = rng.choice(
            [[], words(rng, 1), [tokens[pos], *words(rng, 1)]]
        )
    return " ".join(tokens)


def min_id_by_component(ids, edges) -> dict:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
