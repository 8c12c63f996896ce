"""Connected components of a graph, computed with distributed union-find."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from shelfcast.llm.workers import Batches, map_batches
from shelfcast.sources.storage import materialize

MAX_TASK_EDGES = 500_000


def connected_components(
    edges: DataFrame, max_task_links: int = MAX_TASK_EDGES
) -> DataFrame:
    """Compute component labels for the nodes in ``edges``. Use ``with_component`` to look them up.

    ``edges`` must have two non-null long or binary columns.

    Each task first reduces its own edges to a spanning forest. While the forests contain more than
    ``max_task_links`` edges, each node takes its neighbour with the lowest random rank as its parent and the
    graph is contracted. This removes a constant fraction of the nodes regardless of topology, so the number
    of rounds is logarithmic. No task holds more than ``max_task_links`` edges plus one batch.
    """
    edges = edges.toDF("node", "component")
    union_find = partial(_union_find_batches, max_links=max_task_links)
    forests = materialize(map_batches(edges, union_find, edges.schema))
    parents_by_round = []
    while forests.count() > max_task_links:
        parents_by_round.append(
            parents := materialize(_select_parents(forests, seed=len(parents_by_round)))
        )
        forests = materialize(
            map_batches(_contract_edges(forests, parents), union_find, edges.schema)
        )

    labels = materialize(map_batches(forests.repartition(1), union_find, edges.schema))
    for parents in reversed(parents_by_round):
        labels = materialize(
            with_component(parents.toDF("child", "hook"), labels, "hook").drop("hook")
        )
    return labels.toDF("node", "component")


def with_component(df: DataFrame, labels: DataFrame, node_col: str) -> DataFrame:
    """Add a ``component`` column with the representative node of the component that ``node_col`` belongs to."""
    return df.join(labels.toDF(node_col, "component"), node_col, "left").select(
        *df.columns, coalesce("component", node_col).alias("component")
    )


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    def rank(column: str):
        return xxhash64(column, lit(seed))

    lower_ranked = when(rank("node") < rank("component"), col("node")).otherwise(
        col("component")
    )
    endpoints = edges.select(
        explode(array("node", "component")).alias("end"), lower_ranked.alias("lower")
    )
    return endpoints.groupBy("end").agg(min_by("lower", rank("lower")).alias("hook"))


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    remapped = edges.join(parents.toDF("node", "left"), "node").join(
        parents.toDF("component", "right"), "component"
    )
    return (
        remapped.filter(col("left") != col("right")).select("left", "right").distinct()
    )


def _union_find_batches(batches: Batches, max_links: int) -> Batches:
    buffer, n_buffered_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_edges += len(batch)
        if n_buffered_edges > max_links:
            yield _build_spanning_forest(buffer)
            buffer, n_buffered_edges = [], 0
    if n_buffered_edges:
        yield _build_spanning_forest(buffer)


def _build_spanning_forest(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Map each non-root node to the smallest node in its component, using union-find with path compression."""
    endpoints = pa.chunked_array(
        [batch.column(side) for side in (0, 1) for batch in edge_batches]
    )
    nodes = pc.unique(endpoints).sort()
    left, right = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    parent = np.arange(len(nodes))
    while (roots_differ := left != right).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(children), "component": nodes.take(parent[children])}
    )
