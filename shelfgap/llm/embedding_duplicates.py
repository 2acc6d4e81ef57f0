"""Detect near-duplicate embeddings with binary hash codes and exact cosine reranking.

Identical vectors are deduplicated into one *node* with a copy count. Each key of a node's binary
code assigns it to a bucket in one Hamming hash table. Nodes within half the threshold angle of a
pivot form its *ball*: the triangle inequality guarantees that they are all linked, so their links
are counted without enumerating the pairs. The remaining candidates are compared as described in
``shelfgap.llm.buckets``.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.columns import require_columns
from shelfgap.llm.arrays import (
    list_array_to_matrix,
    chunk_by_size,
    distinct,
    matrix_to_list_array,
)
from shelfgap.llm.buckets import (
    replicate_to_tiles,
    assign_blocks,
    find_bucket_collisions,
    rebatch_by_tile,
    iter_tile_pairs,
)
from shelfgap.llm.quantisation import Quantiser, fit_quantiser, normalise_rows
from shelfgap.operators.components import connected_components, find_min_reachable_nodes
from shelfgap.operators.skew import salted_join
from shelfgap.session import register_pickle_by_value
from shelfgap.sources.workspace import materialise, materialise_with_count

_VALID_EMBEDDING_SQL = """label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""
# The low bits of a bucket id hold its hash table index.
_TABLE_BITS = 10
_ENCODING_BATCH_ROWS = 2048
_MAX_COMPONENTS_IN_MEMORY = 2**20


def embedding_duplicate_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    recall: float = 0.999,
    max_examples: int = 4096,
    block_size: int = 512,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Two rows are linked only if they have the same label and dimension and their double-precision
    cosine similarity is at least ``min_cosine``. The index is sized to achieve ``recall`` for pairs
    exactly at the threshold, and higher recall for more similar pairs. Its rotations are fitted on
    at most ``max_examples`` distinct vectors; all vectors are indexed.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains
    a null or non-finite value. Duplicate rows are linked to each other. ``component_id`` is the
    minimum id in the row's connected component, null only if all its ids are null, and ``kept`` is
    true if it equals the row's id. Other columns are ignored, and empty input returns no rows.
    """
    require_columns(embeddings, ["vec_id", "embedding", "label"], "embeddings")
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must be between 0 and 1")
    register_pickle_by_value()
    digest_sql = "struct(xxhash64(label, embedding), xxhash64(embedding, label))"
    rows = embeddings.selectExpr(
        "vec_id",
        "label",
        "embedding",
        f"if({_VALID_EMBEDDING_SQL}, {digest_sql}, NULL) AS digest",
    )
    nodes, n_nodes = materialise_with_count(
        _deduplicate_vectors(rows), "distinct-vectors"
    )
    fit_fn = partial(
        fit_quantiser, n_vectors=n_nodes, min_cosine=min_cosine, recall=recall
    )
    codes = materialise(_encode_nodes(nodes, fit_fn, max_examples), "codes")
    groups = _link_nodes(nodes, codes, min_cosine, block_size)

    ids = materialise(rows.select("vec_id", "digest"), "vector-ids")
    return salted_join(ids, groups, ["digest"], "left", salt_by=["vec_id"]).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "bigint(coalesce(id, vec_id)) AS component_id",
        "coalesce(id, vec_id) <=> vec_id AS kept",
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    return (
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first(F.struct("label", "embedding")).alias("vector"),
        )
        .selectExpr(
            "monotonically_increasing_id() AS node", "* EXCEPT (vector)", "vector.*"
        )
    )


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows and their unit vectors for each distinct ``embedding`` dimension."""
    dimensions = pc.list_value_length(batch["embedding"]).to_numpy()
    for dimension in distinct(dimensions):
        rows = batch.filter(dimensions == dimension)
        yield rows, normalise_rows(list_array_to_matrix(rows["embedding"]))


def _encode_nodes(
    nodes: DataFrame, fit_fn: Callable[[np.ndarray], Quantiser], max_examples: int
) -> DataFrame:
    sample = nodes.orderBy("digest").limit(max_examples).select("embedding").toArrow()
    quantisers = {
        vectors.shape[1]: fit_fn(vectors)
        for batch in sample.combine_chunks().to_batches()
        for _, vectors in _group_by_dimension(batch)
    }

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ENCODING_BATCH_ROWS):
                for rows, vectors in _group_by_dimension(
                    batch.slice(start, _ENCODING_BATCH_ROWS)
                ):
                    # An unsampled dimension uses the same untrained quantiser in every task.
                    quantiser = quantisers.get(vectors.shape[1]) or fit_fn(vectors[:0])
                    yield (
                        rows.drop_columns("embedding")
                        .append_column(
                            "keys", matrix_to_list_array(quantiser.keys(vectors))
                        )
                        .append_column("radius", pa.repeat(quantiser.radius, len(rows)))
                    )

    scoped = nodes.selectExpr(
        "node", "xxhash64(label, size(embedding)) AS scope", "embedding"
    )
    return scoped.mapInArrow(
        encode, "node long, scope long, keys array<long>, radius long"
    )


def _link_nodes(
    nodes: DataFrame, codes: DataFrame, min_cosine: float, block_size: int
) -> DataFrame:
    """Return the per-row ``n_links`` and the component's minimum ``id`` for each ``digest``."""
    entries = codes.selectExpr(
        "node", "scope", "posexplode(keys) AS (table, key)"
    ).selectExpr(f"(xxhash64(scope, key) << {_TABLE_BITS}) + table AS bucket", "node")
    candidates = materialise(find_bucket_collisions(entries), "candidates")
    balls = materialise(_group_by_pivot(candidates, nodes, min_cosine), "balls")

    grouped = candidates.join(balls, "node").select("bucket", "node", "group")
    blocks = assign_blocks(grouped, block_size).withColumn(
        "table", F.pmod("bucket", 2**_TABLE_BITS)
    )
    details = nodes.select("node", "copies", "embedding").join(codes, "node")
    cross_ball_links = replicate_to_tiles(blocks.join(details, "node")).mapInArrow(
        partial(_rerank, min_cosine=min_cosine), "node long, n long, other long"
    )
    cross_ball_links = materialise(cross_ball_links, "links-across-balls")

    edges = balls.selectExpr("node", "group AS other").union(
        cross_ball_links.select("node", "other")
    )
    components = connected_components(edges).select("node", "component")
    member_ids = components.join(nodes.select("node", "first_id"), "node")
    min_ids = member_ids.groupBy("component").agg(F.min("first_id").alias("smallest"))
    node_min_ids = salted_join(components, min_ids, ["component"], salt_by=["node"])

    ball_sizes = balls.groupBy("group").agg(F.sum("copies").alias("n"))
    intra_ball_counts = salted_join(
        balls, ball_sizes, ["group"], salt_by=["node"]
    ).selectExpr("node", "n - copies")
    link_counts = (
        cross_ball_links.select("node", "n")
        .union(intra_ball_counts)
        .groupBy("node")
        .agg(F.sum("n").alias("n"))
    )
    node_stats = nodes.join(link_counts, "node", "left").join(
        node_min_ids, "node", "left"
    )
    return materialise(
        node_stats.selectExpr(
            "digest",
            "copies - 1 + coalesce(n, 0) AS n_links",
            "least(smallest, first_id) AS id",
        ),
        "vector-groups",
    )


def _group_by_pivot(
    candidates: DataFrame, nodes: DataFrame, min_cosine: float
) -> DataFrame:
    """Set each candidate's ``group`` to its highest-weight pivot if in that ball, else itself."""

    def dot_sql(a: str, b: str) -> str:
        return f"aggregate(zip_with({a}, {b}, (x, y) -> double(x) * y), 0D, (sum, x) -> sum + x)"

    # The epsilon stops rounding error from putting a pair just below the threshold in one ball.
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-12
    norm_product = f"sqrt({dot_sql('embedding', 'embedding')}) * sqrt({dot_sql('centre', 'centre')})"
    is_in_ball = f"try_divide({dot_sql('embedding', 'centre')}, {norm_product}) BETWEEN {half_angle_cosine!r}D AND 2"
    best_pivots = candidates.groupBy("node").agg(
        F.expr("max(struct(pivot_weight, pivot)).pivot AS pivot")
    )
    centres = nodes.selectExpr("node AS pivot", "embedding AS centre")
    return (
        salted_join(
            best_pivots, centres, ["pivot"], salt_by=["node"], sampled_from=candidates
        )
        .join(nodes, "node")
        .selectExpr("node", "copies", f"if({is_in_ball}, pivot, node) AS group")
    )


def _rerank(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs by exact cosine similarity.

    For each linked row of a tile, yield its link count ``n`` in that tile and a representative
    node ``other`` of its connected component.
    """
    for tiles, vectors in (
        group
        for batch in rebatch_by_tile(batches)
        for group in _group_by_dimension(batch)
    ):
        node_ids = tiles["node"].to_numpy()
        copies = tiles["copies"].to_numpy()
        n_links = np.zeros(len(tiles), np.int64)
        roots = np.arange(len(tiles))
        for left, right in _find_hamming_neighbours(tiles):
            for chunk in chunk_by_size(
                np.full(len(left), vectors.shape[1]), _MAX_COMPONENTS_IN_MEMORY
            ):
                is_linked = (
                    np.einsum("ij,ij->i", vectors[left[chunk]], vectors[right[chunk]])
                    >= min_cosine
                )
                edges = np.stack([left[chunk], right[chunk]])[:, is_linked]
                np.add.at(n_links, edges, copies[edges[::-1]])
                roots = find_min_reachable_nodes(len(tiles), *roots[edges])[roots]
        yield pa.record_batch(
            {"node": node_ids, "n": n_links, "other": node_ids[roots]}
        ).filter(n_links > 0)


def _find_hamming_neighbours(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs within the Hamming radius, each only in the first table where its keys match."""
    keys = list_array_to_matrix(tiles["keys"])
    table, scope, radius = (
        tiles[name].to_numpy() for name in ("table", "scope", "radius")
    )
    for left, right in iter_tile_pairs(tiles):
        distances = np.bitwise_count(keys[left] ^ keys[right])
        is_first_collision = (distances.argmin(axis=1) == table[left]) & (
            scope[left] == scope[right]
        )
        is_neighbour = is_first_collision & (distances.sum(axis=1) <= radius[left])
        yield left[is_neighbour], right[is_neighbour]
