"""Account segmentation by category mix."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.amounts import sum_rounded_to_cents
from salesfolio.functions.text import literal
from salesfolio.models.learning import cluster
from salesfolio.operators.grouping import aggregate_by
from salesfolio.operators.joins import broadcast_if_small
from salesfolio.report.labels import get_category_codes
from salesfolio.report.sales import get_sales_at_grain
from salesfolio.sources.scratch import resolve_output_folder, stage
from salesfolio.sources.tables import PlainTable
from salesfolio.sources.warehouse import Warehouse

NUM_SEGMENTS = 6


def account_segments(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Cluster accounts by each category's share of their year-to-date spend, and write each segment's mean shares.

    ``distance`` is the Euclidean distance from an account's shares to its segment's centroid.
    """
    warehouse = Warehouse(spark, source)
    categories = [
        "CAST(NULL AS STRING)",
        *map(literal, get_category_codes(warehouse, "dim_productgroup")),
    ]
    sales = get_sales_at_grain(warehouse, "cat").filter("fy = 'CY'")
    spend = aggregate_by(
        sales, ["cust", "cat"], cy=f"CAST({sum_rounded_to_cents('sls')} AS DOUBLE)"
    ).filter("cy > 0")
    share_exprs = ", ".join(
        f"sum(if(cat <=> {cat}, cy, 0)) / sum(cy)" for cat in categories
    )
    accounts = stage(
        aggregate_by(spend, ["cust"], shares=f"array({share_exprs})"), "shares"
    )
    assignments = cluster(
        accounts, "cust", "shares", NUM_SEGMENTS, starts=2
    ).withColumnRenamed("cluster", "segment")

    exploded_shares = assignments.selectExpr(
        "segment", "posexplode(shares) AS (place, share)"
    )
    mean_shares = aggregate_by(
        exploded_shares, ["segment", "place"], share="avg(share)", accounts="count(*)"
    )
    shares_table = PlainTable(
        spark, f"{resolve_output_folder(spark, output)}/segment_shares"
    )
    shares_table.replace(
        mean_shares.selectExpr("*", f"array({', '.join(categories)})[place] AS cat")
    )

    centroids = aggregate_by(
        shares_table.read(),
        ["segment"],
        centre="sort_array(collect_list(struct(place, share))).share",
    )
    squared_distance = " + ".join(
        f"pow(shares[{i}] - centre[{i}], 2)" for i in range(len(categories))
    )
    joined_df = assignments.join(broadcast_if_small(centroids), "segment")
    return joined_df.selectExpr(
        "cust", "segment", f"sqrt({squared_distance}) AS distance"
    )
