"""Money arithmetic. Amounts stay exact throughout, so no result depends on the order of summation."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Amounts whose absolute values sum to less than this cannot overflow a BIGINT when scaled by 10,000.
MAX_TOTAL_IN_UNITS = 9e14


def cents(amount: str) -> str:
    """Round ``amount`` to the nearest cent, with ties rounded away from zero."""
    return f"CAST({amount} AS DECIMAL(20, 2))"


def sum_where(value: str, condition: str | None = None) -> str:
    """Sum ``value`` over the rows matching ``condition``; null if no rows match or all values are null."""
    return f"sum({value}) FILTER (WHERE {condition})" if condition else f"sum({value})"


def exact_sum(amount: str, condition: str | None = None) -> str:
    """Sum ``amount`` at the invoice line scale of four decimal places, coalescing null to 0."""
    return f"CAST(coalesce({sum_where(amount, condition)}, 0) AS DECIMAL(22, 4))"


def sum_rounded_to_cents(amount: str, condition: str | None = None) -> str:
    """Sum ``amount`` exactly and round the total to cents, coalescing null to 0."""
    return cents(f"coalesce({sum_where(amount, condition)}, 0)")


def to_units(amount: str) -> str:
    """Convert an amount with up to four decimal places to an integer number of ten-thousandths."""
    return f"CAST({amount} * 10000 AS BIGINT)"


def from_units(units: str) -> str:
    return f"CAST({units} AS DECIMAL(19, 0)) * 0.0001BD"


@dataclass(frozen=True)
class MoneyRepresentation:
    """A numeric representation of the sales amount.

    ``column`` holds the amount, ``rounded`` rounds a sum to cents, and ``shown`` converts that to the output decimal.
    """

    column: str
    rounded: Callable[[str], str]
    shown: Callable[[str], str]

    def total(self, condition: str) -> str:
        """Return the rounded sum in this representation, coalescing null to 0."""
        return self.rounded(f"coalesce({sum_where(self.column, condition)}, 0)")


DECIMALS = MoneyRepresentation("sls", cents, cents)
# Spark buffers a decimal sum as bytes that it decodes for every row, whereas integer sums are updated in place.
UNITS = MoneyRepresentation(
    "sls_units",
    rounded=lambda units: f"({units} + if({units} < 0, -50, 50)) DIV 100 * 100",
    shown=lambda units: cents(from_units(units)),
)


def get_money_representation(sales: DataFrame) -> MoneyRepresentation:
    """Return the fastest representation available in ``sales``. Both produce identical results."""
    return UNITS if UNITS.column in sales.columns else DECIMALS


def magnitude_band(amount: str) -> str:
    """Map the non-negative decimal ``amount`` to a monotonically non-decreasing band number.

    Amounts in a band have the same digit count and the same first two digits, so there are at most 90 bands
    per power of ten regardless of data volume.
    """
    digits = f"CAST(CAST({amount} * 10000 AS DECIMAL(38, 0)) AS STRING)"
    return f"length({digits}) * 100 + CAST(left({digits}, 2) AS INT)"
