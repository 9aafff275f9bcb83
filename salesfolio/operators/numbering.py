"""Global row numbering without a single-partition sort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from salesfolio.operators.grouping import aggregate_by
from salesfolio.sources.scratch import stage


def add_row_numbers(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a zero-based row ``number`` in the given sort order.

    Rows are range-partitioned, sorted and numbered within each partition. Partition offsets come from a
    running total over just one row per partition, and are joined back by broadcast.
    """
    sorted_df = df.orderBy(*order_by).selectExpr(
        "*", "spark_partition_id() AS part", "monotonically_increasing_id() AS id"
    )
    sorted_df = stage(sorted_df, "ranges")
    offsets = aggregate_by(
        sorted_df, ["part"], size="count(*)", first_id="min(id)"
    ).selectExpr("part", "sum(size) OVER (ORDER BY part) - size - first_id AS shift")
    return sorted_df.join(broadcast(offsets), "part").selectExpr(
        "* EXCEPT (part, id, shift)", "id + shift AS number"
    )
