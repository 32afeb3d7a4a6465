"""Connected components for graphs too large for a single task or the driver.

Each iteration contracts every partition's edges to stars, then points each node at its grandparent
(pointer jumping). Edges are partitioned by their larger endpoint to avoid skew on high-degree roots.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellkpi.operators.joins import lookup_join
from cellkpi.runtime.workspace import stage

EDGE_SCHEMA = "node long, parent long"
EDGES_IN_MEMORY = 1_000_000


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    Each row of ``edges_df`` has two distinct nodes, ``node`` and ``parent``, in either order.
    """
    edge_cols = ("node", "parent")
    edges_df = edges_df.select(
        F.greatest(*edge_cols).alias("node"), F.least(*edge_cols).alias("parent")
    )
    while True:
        partitioned_df = edges_df.repartition("node").sortWithinPartitions("node")
        forest_df = stage(partitioned_df.mapInArrow(_contract_batches, EDGE_SCHEMA))
        parents_df = stage(
            forest_df.groupBy("node").agg(
                F.min("parent").alias("root"),
                (F.min("parent") < F.max("parent")).alias("torn"),
            )
        )
        grandparents_df = parents_df.select(F.col("node").alias("parent"), "root")
        joined_df = lookup_join(
            forest_df, grandparents_df, ["parent"], spread_by="node"
        )
        if (
            parents_df.filter("torn").isEmpty()
            and joined_df.filter(F.isnotnull("root")).isEmpty()
        ):
            return parents_df.drop("torn")
        edges_df = joined_df.select(
            "node", F.coalesce("root", "parent").alias("parent")
        )


def spanning_edges(links: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Compact a stream of 2-by-n edge arrays in bounded memory, preserving connectivity."""
    buffer, num_edges = [], 0
    for edges in links:
        buffer.append(edges)
        num_edges += edges.shape[1]
        if num_edges > EDGES_IN_MEMORY:
            star_edges = _contract_to_stars(buffer)
            buffer = [star_edges]
            num_edges = star_edges.shape[1]
            if num_edges > EDGES_IN_MEMORY // 2:
                yield pa.record_batch(list(star_edges), ["node", "parent"])
                buffer, num_edges = [], 0
    if num_edges:
        yield pa.record_batch(list(_contract_to_stars(buffer)), ["node", "parent"])


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return spanning_edges(
        np.stack([batch["node"], batch["parent"]]) for batch in batches
    )


def _contract_to_stars(links: list[np.ndarray]) -> np.ndarray:
    """Return an edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate(links, axis=1), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    star_edges = np.stack([nodes, nodes[parents]])
    return star_edges[:, star_edges[0] != star_edges[1]]
