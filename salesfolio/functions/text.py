"""String cleaning and SQL quoting helpers."""

from collections.abc import Iterable
from decimal import Decimal
from string import ascii_lowercase, ascii_uppercase


def clean_label(label: str) -> str:
    """Clean ``label`` for web display: trim spaces, then remove all ampersands."""
    return f"replace(trim({label}), '&', '')"


def fold_ascii(text: str) -> str:
    """Trim ``text`` and lowercase its ASCII letters. Non-ASCII letters keep their case."""
    return f"translate(trim({text}), '{ascii_uppercase}', '{ascii_lowercase}')"


def literal(value: str | int | Decimal) -> str:
    """Format a Python string, integer or decimal as a SQL literal."""
    if not isinstance(value, str):
        return str(value)
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def is_one_of(column: str, values: Iterable[str | int | Decimal]) -> str:
    """Build an ``IN`` predicate that can be pushed down to file scans, or ``false`` if ``values`` is empty."""
    literals = ", ".join(map(literal, values))
    return f"{column} IN ({literals})" if literals else "false"


def identifier(*parts: str) -> str:
    """Quote a schema or table name as a SQL identifier."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)
