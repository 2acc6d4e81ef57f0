"""Connected components by iterative graph contraction, within partitions and then across them.

Each task merges its edges into clusters. Nodes shared between tasks link their clusters, and those
links form the next, smaller graph. A cluster's root is the node with the smallest hash, reseeded
every iteration. This removes a constant fraction of the nodes regardless of graph topology, so even
a chain takes only a logarithmic number of progressively cheaper iterations (Bögeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.operators.skew import salted_join
from shelfgap.session import register_pickle_by_value
from shelfgap.sources.workspace import materialise, materialise_with_count

_MAX_EDGES_IN_MEMORY = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, smallest)`` for each non-isolated node in ``edges(node, other)``.

    Nodes are strings or numbers. A component is identified by an arbitrary one of its nodes.
    ``smallest`` is its minimum node or, if the edges have a ``label``, their minimum label.
    """
    label = "label" if "label" in edges.columns else "least(node, other) AS label"
    edges = edges.filter("node <> other").selectExpr("node", "other", label)
    steps, n_shared = [], 1
    while n_shared:
        nodes = _contract_graph(edges, seed=len(steps))
        nodes, n_shared = materialise_with_count(
            nodes, "clusters", "size(clusters) > 1"
        )
        steps.append(nodes.drop("clusters"))
        edges = (
            nodes.selectExpr("inline(clusters)", "component", "smallest")
            .filter("root <> component OR label IS DISTINCT FROM smallest")
            .selectExpr("root AS node", "component AS other", "smallest AS label")
        )

    components = steps.pop()
    for nodes in reversed(steps):
        merged = components.selectExpr(
            "node AS component", "struct(component, smallest) AS whole"
        )
        resolved = salted_join(
            nodes, merged, ["component"], "left", salt_by=["node"]
        ).selectExpr(
            "node",
            "coalesce(whole.component, component) AS component",
            "least(whole.smallest, smallest) AS smallest",
        )
        components = (
            materialise(resolved, "components") if nodes is steps[0] else resolved
        )
    return components


def find_min_reachable_nodes(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node from 0 to ``n_nodes`` - 1."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's clusters (at most one per edge batch) and their representative root."""
    register_pickle_by_value()
    node_type, _, label_type = (dtype for _, dtype in edges.dtypes)
    hashed_edges = edges.selectExpr(
        "*", f"xxhash64({seed}, node) AS a", f"xxhash64({seed}, other) AS b"
    )
    members = hashed_edges.mapInArrow(
        _merge_edges, f"node {node_type}, root {node_type}, label {label_type}"
    )
    hashed_roots = f"transform(clusters.root, root -> struct(xxhash64({seed}, root), root AS root))"
    return (
        members.groupBy("node")
        .agg(F.expr("collect_set(struct(root, label)) AS clusters"))
        .selectExpr(
            "node",
            f"array_min({hashed_roots}).root AS component",
            "array_min(clusters.label) AS smallest",
            "clusters",
        )
    )


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _MAX_EDGES_IN_MEMORY:
            yield _find_local_components(pa.concat_batches(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _find_local_components(pa.concat_batches(buffer))


def _find_local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    encoded = pa.concat_arrays([edges["node"], edges["other"]]).dictionary_encode()
    codes = encoded.indices.to_numpy()
    hashes = np.empty(len(encoded.dictionary), np.int64)
    hashes[codes] = np.concatenate([edges["a"], edges["b"]])
    hash_order = np.argsort(hashes)
    nodes = encoded.dictionary.take(hash_order)
    src, dst = np.split(np.argsort(hash_order)[codes], 2)
    root = find_min_reachable_nodes(len(nodes), src, dst)

    labels = pa.table({"root": root[src], "label": edges["label"]})
    min_labels = (
        labels.group_by("root", use_threads=False)
        .aggregate([("label", "min")])
        .sort_by("root")
    )
    label = (
        min_labels["label_min"]
        .take(np.searchsorted(min_labels["root"], root))
        .combine_chunks()
    )
    return pa.record_batch({"node": nodes, "root": nodes.take(root), "label": label})
