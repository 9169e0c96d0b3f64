"""Leader selection and connected components on a match graph.

Propagating one hop per Spark job would take as many jobs as the longest path has edges. Instead,
both algorithms let each task traverse its own bounded partition of the edges as far as possible,
and use Spark to exchange results across partitions. Every iteration is written to the shared
scratch directory, so losing an executor costs at most one iteration.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from lodgemart.operators.joins import shuffle_join
from lodgemart.settings import ROWS_PER_TASK, get_setting
from lodgemart.sources.scratch import stage_to_parquet


def find_followers(edges: DataFrame, locality_columns: Sequence[str] = ()) -> DataFrame:
    """Return every ``node`` with an incoming edge from a leader; all other nodes are leaders.

    Edges run from an ``earlier`` node to a greater ``later`` node, so the leaders are those that
    a greedy scan in node order would select. ``locality_columns`` must depend only on the later
    node; edges with equal values are co-located, which reduces the number of iterations.
    """
    followers = edges.select(col("later").alias("node")).limit(0)
    edges = edges.select("earlier", "later", *locality_columns)
    while edge_count := edges.count():
        pending_nodes = edges.select(
            col("later").alias("earlier"), lit(True).alias("waits")
        )
        flagged_edges = shuffle_join(
            edges, pending_nodes.distinct(), ["earlier"], "left"
        )
        # Keep a node's incoming edges in one partition: all are needed to confirm it as a leader.
        partitioned = flagged_edges.repartitionByRange(
            _required_task_count(edges, edge_count), *locality_columns, "later"
        )
        new_followers = partitioned.sortWithinPartitions("later").mapInArrow(
            _find_local_followers, "node bigint"
        )
        followers = stage_to_parquet(followers.unionByName(new_followers), "followers")
        if _required_task_count(edges, edge_count) == 1:
            break
        for endpoint in ("earlier", "later"):
            edges = shuffle_join(
                edges, followers.withColumnRenamed("node", endpoint), [endpoint], "anti"
            )
        edges = stage_to_parquet(edges, "open-edges")
    return followers


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(one, other)`` with its connected ``component``.

    Each iteration merges every node into the lowest-hash node it is connected to within any
    partition. The hash changes with each iteration, so even path graphs shrink by a constant
    factor each time (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    edges = stage_to_parquet(edges.select("one", "other").distinct(), "edges")
    labels = edges.select(
        col("one").alias("node"), col("other").alias("component")
    ).limit(0)
    for iteration in count():
        edge_count = edges.count()
        if not edge_count:
            return labels
        task_count = _required_task_count(edges, edge_count)
        ranks = {
            f"{endpoint}_rank": xxhash64(endpoint, lit(iteration))
            for endpoint in ("one", "other")
        }
        partitioned = edges.repartitionByRange(task_count, "one", "other").withColumns(
            ranks
        )
        roots = stage_to_parquet(
            partitioned.mapInArrow(_find_local_roots, "node bigint, root bigint"),
            "roots",
        )
        lowest_hash_root = min_by("root", xxhash64("root", lit(iteration)))
        merges = roots.groupBy("node").agg(lowest_hash_root.alias("component"))
        labels = stage_to_parquet(
            relabel(labels, "component", merges) if iteration else merges, "labels"
        )
        if task_count == 1:
            return labels
        contracted = relabel(relabel(roots, "node", merges), "root", merges)
        endpoints = least("node", "root").alias("one"), greatest("node", "root").alias(
            "other"
        )
        edges = stage_to_parquet(
            contracted.filter(col("node") != col("root")).select(*endpoints).distinct(),
            "edges",
        )


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``component`` label, if it has one."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    labelled = shuffle_join(df, lookup, [column], "left")
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")


def min_connected_nodes(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, using zero-based task-local indices."""
    root = np.arange(node_count)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _required_task_count(edges: DataFrame, edge_count: int) -> int:
    return math.ceil(edge_count / get_setting(edges.sparkSession, ROWS_PER_TASK))


def _find_local_followers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find the followers that can be confirmed from one partition's edges, sorted by ``later``."""
    seen, followers, unresolved = set(), set(), set()
    for batch in batches:
        columns = (batch[name].to_pylist() for name in ("earlier", "later", "waits"))
        for earlier, later, has_incoming_edge in zip(*columns, strict=True):
            seen.add(later)
            if earlier in followers:
                continue
            is_leader = not has_incoming_edge or (
                earlier in seen and earlier not in unresolved
            )
            (followers if is_leader else unresolved).add(later)
    yield pa.record_batch({"node": pa.array(sorted(followers), pa.int64())})


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node it is connected to within one partition."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    ranks = np.concatenate([edges["one_rank"], edges["other_rank"]])
    # The hash of a 64-bit id is one-to-one, so sorting the ranks also assigns node indices.
    _, first_indices, endpoints = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes = np.concatenate([edges["one"], edges["other"]])[first_indices]
    root = min_connected_nodes(len(nodes), *endpoints.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "root": nodes[root]})
