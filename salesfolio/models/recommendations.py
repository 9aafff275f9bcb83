"""Recommend items that an account has never bought, based on purchases by similar accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from salesfolio.models.learning import cluster
from salesfolio.operators.grouping import aggregate_by, top_n_per_group
from salesfolio.operators.joins import join_lookup
from salesfolio.operators.numbering import add_row_numbers
from salesfolio.operators.sizing import repartition_by_keys
from salesfolio.report.sales import get_purchase_history
from salesfolio.sources.scratch import frees_intermediates, stage
from salesfolio.sources.warehouse import Warehouse

NUM_RECOMMENDATIONS = 10
HELD_OUT_DAYS = 91
NUM_CLUSTERS = 8

# Size of an account's feature vector. Product groups are bucketed by their key modulo this size.
_NUM_FEATURES = 256
# Weight of an item's global buyer count relative to its in-cluster count. Stabilises rankings in small clusters.
_OUT_OF_CLUSTER_WEIGHT = 0.03
_RANKS_PER_ROW = 10_000


def _cluster_accounts(account_items: DataFrame) -> DataFrame:
    """Assign each account a ``cluster`` by its product group mix, and count the items it has ``bought``."""
    buckets = account_items.selectExpr(
        "ship_to_id",
        f"pmod(coalesce(product_group_key, 0), {_NUM_FEATURES}) AS position",
    )
    accounts = aggregate_by(
        aggregate_by(buckets, ["ship_to_id", "position"], items="count(*)"),
        ["ship_to_id"],
        items="map_from_entries(collect_list(struct(position, items)))",
        bought="sum(items)",
    )
    features_expr = f"transform(sequence(0L, {_NUM_FEATURES - 1}), position -> sqrt(coalesce(items[position], 0) / bought))"
    features_df = stage(
        accounts.selectExpr("ship_to_id", "bought", f"{features_expr} AS taste"),
        "tastes",
    )
    return stage(
        cluster(features_df, "ship_to_id", "taste", NUM_CLUSTERS).drop("taste"), "peers"
    )


def _rank_items_by_cluster(
    account_items: DataFrame, clusters: DataFrame
) -> tuple[DataFrame, int]:
    """Return per-cluster item scores, numbered by cluster then descending ``score``, and the item count."""
    buyer_counts = ", ".join(
        f"count_if(cluster = {cluster_id})" for cluster_id in range(NUM_CLUSTERS)
    )
    items = aggregate_by(
        join_lookup(account_items, clusters, "ship_to_id"),
        ["item_id"],
        buyers=f"array({buyer_counts})",
        total="count(*)",
    )
    items = stage(items, "buyers")
    scores = items.selectExpr("*", "posexplode(buyers) AS (cluster, peers)").selectExpr(
        "cluster", "item_id", f"peers + {_OUT_OF_CLUSTER_WEIGHT}D * total AS score"
    )
    return (
        add_row_numbers(scores, "cluster", desc("score"), "item_id").drop("cluster"),
        items.count(),
    )


def recommend(purchases: DataFrame, length: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return the top ``length`` unpurchased items for each account in ``purchases``, with their rank ``r``.

    For an account that has bought n items, only the top n + ``length`` items of its cluster are candidates.
    This keeps the result exact and the cost proportional to the number of purchases.
    """
    account_items = aggregate_by(
        purchases, ["ship_to_id", "item_id"], product_group_key="max(product_group_key)"
    )
    account_items = stage(account_items, "owned")
    clusters = _cluster_accounts(account_items)
    rankings, item_count = _rank_items_by_cluster(account_items, clusters)
    rank_ranges = clusters.selectExpr(
        "ship_to_id",
        f"cluster * {item_count}L AS best",
        f"cluster * {item_count}L + least(bought + {length:d}, {item_count}) - 1 AS last",
    ).selectExpr(
        "ship_to_id",
        "last",
        f"explode(sequence(best, last, {_RANKS_PER_ROW})) AS first",
    )
    candidate_ranks = repartition_by_keys(
        rank_ranges, "ship_to_id", "first"
    ).selectExpr(
        "ship_to_id",
        f"explode(sequence(first, least(first + {_RANKS_PER_ROW - 1}, last))) AS number",
    )
    # Force a sort-merge join: Spark estimates this side from its size before the explode and would broadcast it.
    candidates = join_lookup(candidate_ranks.hint("merge"), rankings, "number")
    unpurchased = candidates.join(account_items, ["ship_to_id", "item_id"], "left_anti")
    return top_n_per_group(unpurchased, ["ship_to_id"], "number", length).select(
        "ship_to_id", "r", "item_id", "score"
    )


@frees_intermediates
def item_recommendations(
    spark: SparkSession, source: str, length: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend items per account. The last 13 weeks are held out, and ``bought_later`` flags hits in that period."""
    warehouse = Warehouse(spark, source)
    cutoff = warehouse.calendar.days_ago(HELD_OUT_DAYS)
    today = warehouse.calendar.days_ago(0)
    purchases = get_purchase_history(warehouse).filter(
        "item_id IS NOT NULL AND qty_shipped > 0"
    )
    holdout_df = purchases.filter(f"dt > {cutoff} AND dt <= {today}").selectExpr(
        "ship_to_id", "item_id", "true AS hit"
    )
    recommendations = recommend(purchases.filter(f"dt <= {cutoff}"), length)
    evaluated_df = recommendations.join(
        holdout_df.distinct(), ["ship_to_id", "item_id"], "left"
    )
    return evaluated_df.selectExpr(
        "ship_to_id", "r", "item_id", "score", "hit IS NOT NULL AS bought_later"
    )
