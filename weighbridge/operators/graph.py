"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): every node merges into the
neighbour with the lowest random priority, and the merged nodes form the next, smaller graph. The number of passes is
logarithmic in the node count, regardless of graph diameter. This variant considers all nodes reachable within a task
rather than only direct neighbours, so contraction ends as soon as the remaining edges fit in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.session import register_module_by_value
from weighbridge.sources.scratch import Stage, stage, workspace

register_module_by_value(__name__)

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each linked `node` and its `component`, given undirected edges between `left` and `right`.

    Nodes are integers or strings (compared exactly), and a component is labelled with its smallest node. A task holds
    about `edges_per_task` edges in memory at once.
    """
    with workspace(edges.sparkSession) as stage_temp:
        return stage(
            _compute_components(edges, edges_per_task, stage_temp, seed=0), "components"
        )


def _compute_components(
    edges: DataFrame, edges_per_task: int, stage_temp: Stage, seed: int
) -> DataFrame:
    edges = stage_temp(_normalise_edges(edges), "edges")
    if edges.count() <= edges_per_task:
        proposals = _compute_leader_proposals(edges.coalesce(1), F.col, edges_per_task)
        return proposals.select("node", F.col("leader").alias("component"))

    leaders = stage_temp(_elect_random_leaders(edges, edges_per_task, seed), "leaders")
    contracted = _relabel(_relabel(edges, "left", leaders), "right", leaders)
    leader_components = stage_temp(
        _compute_components(contracted, edges_per_task, stage_temp, seed + 1),
        "components",
    )
    merged = stage_temp(_relabel(leaders, "component", leader_components), "components")
    labels = stage_temp(
        merged.groupBy("component").agg(F.min("node")).toDF("node", "component"),
        "names",
    )
    return _relabel(merged, "component", labels)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    no_self_loops = edges.filter(F.col("left") != F.col("right"))
    return no_self_loops.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    ).distinct()


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF(column, "label"), column, "left")
    return joined.withColumn(column, F.coalesce("label", column)).select(*df.columns)


def _elect_random_leaders(
    edges: DataFrame, edges_per_task: int, seed: int
) -> DataFrame:
    """Choose each node's leader. Rebalancing co-locates a node's edges but splits high-degree nodes to avoid skew."""
    symmetric_edges = edges.union(edges.select("right", "left")).hint(
        "rebalance", "left"
    )
    proposals = _compute_leader_proposals(
        symmetric_edges, lambda node: F.xxhash64(node, F.lit(seed)), edges_per_task
    )
    return proposals.groupBy("node").agg(
        F.min(F.struct("priority", "leader"))["leader"].alias("component")
    )


def _compute_leader_proposals(
    edges: DataFrame, priority_func: Callable[[str], Column], edges_per_task: int
) -> DataFrame:
    """Propose a `leader` for each node: the node with the lowest `priority` reachable through the task's edges."""
    prioritised = edges.select(
        "left",
        "right",
        *[priority_func(side).alias(f"{side}_priority") for side in ("left", "right")],
    )
    node_type, _, priority_type, _ = (dtype for _, dtype in prioritised.dtypes)
    schema = f"node {node_type}, leader {node_type}, priority {priority_type}"
    return prioritised.mapInArrow(partial(_propose_leaders, edges_per_task), schema)


def _propose_leaders(
    edges_per_task: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= edges_per_task:
            yield _find_local_leaders(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _find_local_leaders(pa.concat_batches(buffer))


def _find_local_leaders(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([edges["left"], edges["right"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    first_indices = np.unique(codes, return_index=True)[1]
    priority = pa.concat_arrays([edges["left_priority"], edges["right_priority"]]).take(
        first_indices
    )
    priority_order = pc.sort_indices(priority).to_numpy()
    left, right = np.argsort(priority_order)[codes].reshape(2, -1)
    leader = priority_order[find_min_reachable_nodes(left, right, len(priority_order))]
    columns = [
        endpoints.dictionary.take(priority_order),
        endpoints.dictionary.take(leader),
        priority.take(leader),
    ]
    return pa.record_batch(columns, names=["node", "leader", "priority"])


def find_min_reachable_nodes(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node reachable from each node in `range(n_nodes)`."""
    root = np.arange(n_nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    return root
