"""Connected components, each labelled with its minimum node id."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesfolio.llm.arrays import Batches, sorted_distinct
from salesfolio.llm.frames import salted_shuffle_join, materialise
from salesfolio.operators.components import contract_graph, resolve_representatives
from salesfolio.operators.grouping import aggregate_by
from salesfolio.sources.scratch import frees_intermediates

EDGES_PER_TASK = 1_000_000


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with their component's minimum id, given undirected edges ``src``-``dst``."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parents


def _resolve_components_locally(batches: Batches) -> Batches:
    edges = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *(np.stack((batch["a"], batch["b"])) for batch in batches),
        ]
    )
    nodes = sorted_distinct(edges.ravel())
    yield pa.record_batch(
        {
            "node": nodes,
            "leader": nodes[label_components(*nodes.searchsorted(edges), len(nodes))],
        }
    )


@frees_intermediates
def smallest_reachable(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute the connected components of the edge list ``links`` (``a``, ``b``).

    Returns each ``id`` that is connected to another node, with its component's minimum id as ``component``.
    Distributed graph contraction runs until the remaining edge count fits in a single task, which finishes locally.
    This skips the final distributed passes, which would do very little work.
    """
    passes, remaining = contract_graph(links, until=links_per_task)
    passes.append(
        materialise(
            remaining.coalesce(1).mapInArrow(
                _resolve_components_locally, "node long, leader long"
            ),
            "groups",
        )
    )
    if len(passes) == 1:
        return passes[0].toDF("id", "component")
    components = materialise(resolve_representatives(passes), "groups")
    labels = materialise(
        aggregate_by(components, ["leader"], component="min(node)"), "group-names"
    )
    return materialise(
        salted_shuffle_join(components, labels, "leader").selectExpr(
            "node AS id", "component"
        ),
        "groups",
    )
