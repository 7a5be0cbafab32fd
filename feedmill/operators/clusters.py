"""Find connected components of rows that are transitively linked by shared values."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from feedmill.functions.sql import columns
from feedmill.operators.lookup import join_lookup
from feedmill.sinks.folders import StagingArea

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of links that one task resolves in memory.
LINKS_PER_SLICE = 1_000_000


def find_cluster_roots(
    links: DataFrame, stage: StagingArea, links_per_slice: int = LINKS_PER_SLICE
) -> DataFrame:
    """Return `(node, root)` for each non-root node, where `root` is its component's minimum node.

    `links` has columns `(realm, node, value)`. Nodes in a realm are linked if they share a value.

    Each node is linked to the minimum node with the same value, so a value shared by n nodes
    produces n - 1 edges rather than all pairs. Each realm is partitioned into slices of bounded
    size, which are resolved in memory. Single-slice realms need no further work; for the rest,
    `find_connected_components` merges the components across slices.
    """
    links = stage(links)
    value_roots = links.groupBy("realm", "value").agg(
        *columns(root="min(node)", sharers="count(*)")
    )
    shared_values = value_roots.filter("sharers > 1").drop("sharers")
    slice_counts = links.groupBy("realm").agg(
        *columns(slices=f"ceil(count(*) / {links_per_slice})")
    )
    edges = join_lookup(links, shared_values, ["realm", "value"], "inner").filter(
        "node <> root"
    )
    sliced = join_lookup(edges, slice_counts, ["realm"], "inner").select(
        "realm",
        "node",
        "root",
        *columns(slice="pmod(xxhash64(node), slices)", done="slices = 1"),
    )
    partitioned = sliced.repartition("realm", "slice").sortWithinPartitions(
        "realm", "slice"
    )
    resolved = stage(
        partitioned.mapInArrow(
            _resolve_slices, "node BIGINT, root BIGINT, done BOOLEAN"
        )
    )
    multi_slice_roots = find_connected_components(
        resolved.filter("NOT done").drop("done"), stage
    )
    return resolved.filter("done").drop("done").unionByName(multi_slice_roots)


def find_connected_components(edges: DataFrame, stage: StagingArea) -> DataFrame:
    """Reduce staged edges `(node, root)`, with `node > root`, to one edge from each non-root node
    to the minimum node in its component.

    Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond") converge in few iterations even for long chains, and never load a whole component
    into one task.
    """
    while not _has_converged(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges


def find_min_reachable_nodes(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the minimum node reachable from each node in `range(num_nodes)`.

    Each pair `(left[i], right[i])` is an undirected edge.
    """
    parents = np.arange(num_nodes)
    while (left != right).any():
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        left, right = parents[left], parents[right]
    return parents


def _resolve_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve components in batches sorted by slice, buffering until each slice is complete.

    Small slices are resolved together; a large slice may span several batches.
    """
    buffered = []
    for batch in batches:
        realms = batch["realm"].to_numpy()
        slices = batch["slice"].to_numpy()
        last_slice_start = int(
            np.argmax((realms == realms[-1]) & (slices == slices[-1]))
        )
        if last_slice_start or (
            buffered and _get_slice_key(buffered[0]) != _get_slice_key(batch)
        ):
            yield _resolve_components(
                pa.Table.from_batches([*buffered, batch[:last_slice_start]])
            )
            buffered = []
        buffered.append(batch[last_slice_start:])
    if buffered:
        yield _resolve_components(pa.Table.from_batches(buffered))


def _get_slice_key(batch: pa.RecordBatch) -> tuple[int, int]:
    return batch["realm"][0].as_py(), batch["slice"][0].as_py()


def _resolve_components(edges: pa.Table) -> pa.RecordBatch:
    """Return one edge from each non-root node to the minimum node reachable through `edges`."""
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, first_indices, node_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    roots = find_min_reachable_nodes(*np.split(node_indices, 2), len(nodes))
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    done = edges["done"].to_numpy()[first_indices[non_roots] % len(edges)]
    return pa.record_batch(
        {"node": nodes[non_roots], "root": nodes[roots[non_roots]], "done": done}
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*columns(lowest="min(root)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `root` with that root's minimum lower neighbour, if it has one."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return join_lookup(edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _find_min_neighbours(edges), ["node"], "inner")
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check that every non-root node has exactly one outgoing edge, to a root that has none."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, outgoing, incoming)"
    )
    degrees = endpoints.groupBy("node").agg(
        *columns(outgoing="sum(outgoing)", incoming="max(incoming)")
    )
    return degrees.filter("outgoing + incoming > 1").isEmpty()
