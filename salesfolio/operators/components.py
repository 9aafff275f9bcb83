"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each iteration,
every node picks the lowest-hash node among itself and its neighbours as its representative. The graph shrinks
by a constant factor per iteration regardless of topology, so a chain of n nodes takes about log n iterations
and no step collects a whole component in one place.
"""

from functools import reduce

from pyspark.sql import DataFrame

from salesfolio.operators.grouping import aggregate_by
from salesfolio.operators.joins import join_lookup
from salesfolio.sources.scratch import stage


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return stage(canonical_edges.distinct(), "edges")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its representative (``leader``). The per-iteration seed keeps task retries deterministic."""
    hashed_endpoints = ", ".join(
        f"struct(xxhash64({endpoint}, {seed}) AS lot, {endpoint} AS node)"
        for endpoint in "ab"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({hashed_endpoints}) AS offer"
    )
    return aggregate_by(candidates, ["node"], leader="min(offer).node")


def _relabel_nodes(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their representatives, leaving unmapped nodes unchanged."""
    result = df
    for column in columns:
        result = join_lookup(
            result, mapping.toDF(column, "followed"), column, "left", skewed_like=df
        )
        result = result.selectExpr(
            f"* EXCEPT ({column}, followed)",
            f"coalesce(followed, {column}) AS {column}",
        )
    return result


def contract_graph(
    edges: DataFrame, until: int = 0
) -> tuple[list[DataFrame], DataFrame]:
    """Contract the graph of undirected ``edges`` (``a``, ``b``) until it has at most ``until`` edges.

    Returns each iteration's ``node`` to ``leader`` mapping and the remaining edges between the final representatives.
    """
    edges = _normalize_edges(edges)
    mappings = []
    while edges.count() > until:
        mappings.append(_choose_representatives(edges, seed=len(mappings)))
        edges = _normalize_edges(_relabel_nodes(edges, mappings[-1], "a", "b"))
    return mappings, edges


def resolve_representatives(mappings: list[DataFrame]) -> DataFrame:
    """Compose the per-iteration ``mappings`` to map each original ``node`` to its final ``leader``."""
    return reduce(
        lambda acc, mapping: _relabel_nodes(mapping, acc, "leader"), reversed(mappings)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` linked to another node by the undirected ``edges`` (``a``, ``b``).

    Each component is identified by one of its nodes.
    """
    mappings, empty_edges = contract_graph(edges)
    return resolve_representatives(
        mappings or [empty_edges.toDF("node", "leader")]
    ).withColumnRenamed("leader", "component")
