"""Union, aggregation and ranking helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def aggregate_by(
    df: DataFrame, group_cols: Sequence[str], /, **measures: str
) -> DataFrame:
    """Group by ``group_cols`` and compute one column for each named SQL aggregate."""
    return df.groupBy(*group_cols).agg(
        *(expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Rank rows by ``order_by`` within each group and keep those with rank ``r`` at most ``n``. Ties share a rank.

    Spark also applies the limit in each task before the shuffle, so even a very large group shuffles only
    the top rows of each input partition.
    """
    if n < 1:
        raise ValueError(f"a list needs a length of at least 1, not {n}")
    rank_expr = (
        f"rank() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by}) AS r"
    )
    return df.selectExpr("*", rank_expr).filter(f"r <= {n:d}")
