"""Detect near-duplicate documents with b-bit MinHash and exact Jaccard verification.

Documents with identical shingle sets are deduplicated into one *node*. Nodes that share an LSH band
are candidates. Their similarity is estimated from packed signatures, and likely pairs are verified
on the exact shingle sets. Candidate pairs are enumerated as described in ``shelfgap.llm.buckets``,
skipping only pairs that are already connected or that cannot reach the threshold.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.arrays import (
    to_utf8_bytes,
    to_list_array,
    list_array_to_matrix,
    sizes_to_bounds,
    matrix_to_list_array,
    flag_run_starts,
    rebatch_by_text_size,
    make_text_udf,
    rebatch_by_key,
)
from shelfgap.llm.buckets import (
    replicate_to_tiles,
    assign_blocks,
    find_bucket_collisions,
    rebatch_by_tile,
    iter_tile_pairs,
)
from shelfgap.llm.documents import ROW_KEY, ROW_KEY_SCHEMA, with_row_key
from shelfgap.llm.minhash import MinHash, compute_set_digest
from shelfgap.operators.components import connected_components, find_min_reachable_nodes
from shelfgap.operators.skew import salted_join
from shelfgap.session import register_pickle_by_value
from shelfgap.sources.workspace import materialise, materialise_with_count

_SHINGLES_PER_SHARE = 20_000
_CELLS_IN_MEMORY = 2**21


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), block_size: int = 512
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents``.

    ``component_id`` is the minimum id in the row's connected component, and ``kept`` is true if it
    equals the row's id. Texts that are null or have no words are never linked. Each row is matched
    on its own text, so duplicate rows are preserved in the output. ``component_id`` is null only if
    all ids in the component are null. Texts are never truncated, other columns are ignored, and
    empty input returns no rows.
    """
    groups = _assign_duplicate_groups(with_row_key(documents), minhash, block_size)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block_size: int = 512
) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, preserving the input columns.

    The retained row has the group's minimum id. Rows with the same id and text are kept only once.
    """
    rows = with_row_key(documents)
    kept_rows = _assign_duplicate_groups(rows, minhash, block_size).filter("kept")
    empty_text_key = F.when(F.col("n_shingles") == 0, F.struct(*ROW_KEY))
    kept_keys = kept_rows.groupBy("group", empty_text_key).agg(
        F.min(F.struct(*ROW_KEY)).alias("key")
    )
    distinct_rows = rows.dropDuplicates(ROW_KEY)
    return distinct_rows.join(kept_keys.select("key.*"), ROW_KEY, "left_semi").select(
        "row.*"
    )


def _assign_duplicate_groups(
    rows: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    register_pickle_by_value()
    sketches = rows.selectExpr(
        *ROW_KEY, "bigint(row.doc_id) AS doc_id", "row.text"
    ).mapInArrow(
        partial(_compute_sketches, minhash=minhash),
        f"{ROW_KEY_SCHEMA}, doc_id long, n_shingles long, digest binary, bands array<long>, "
        "signature array<long>",
    )
    sketches = materialise(sketches, "sketches")
    nodes = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.first(F.struct(*ROW_KEY, "n_shingles", "bands", "signature")).alias(
                "any"
            ),
        )
        .select(
            F.monotonically_increasing_id().alias("node"), "digest", "first_id", "any.*"
        )
    )
    nodes = materialise(nodes, "distinct-sets")
    groups = nodes.join(
        _link_nodes(nodes, rows, minhash, block_size), "node", "left"
    ).selectExpr(
        "digest", "nvl(component, node) AS group", "least(smallest, first_id) AS id"
    )
    return salted_join(
        sketches, groups, ["digest"], "left", salt_by=ROW_KEY
    ).selectExpr(
        *ROW_KEY,
        "doc_id",
        "n_shingles",
        "group",
        "coalesce(id, doc_id) AS component_id",
        "coalesce(id, doc_id) <=> doc_id AS kept",
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        shingle_sets = minhash.hashed_sets(to_utf8_bytes(batch["text"]))
        minima = minhash.minima(shingle_sets)
        yield pa.record_batch(
            {name: batch[name] for name in [*ROW_KEY, "doc_id"]}
            | {
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "digest": [compute_set_digest(hashes) for hashes in shingle_sets],
                "bands": matrix_to_list_array(minhash.bands(minima)),
                "signature": matrix_to_list_array(minhash.signatures(minima)),
            }
        )


def _link_nodes(
    nodes: DataFrame, rows: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return the connected components of the similarity graph, excluding isolated nodes."""
    entries = nodes.selectExpr("explode(bands) AS bucket", "node")
    non_pivots = find_bucket_collisions(entries).filter("node <> pivot")
    pivot_pairs = materialise(
        non_pivots.selectExpr("node", "pivot AS other").distinct(), "stars"
    )
    candidates = pivot_pairs.selectExpr(
        "explode(array(node, other)) AS node"
    ).distinct()
    # Shuffle the corpus once to fetch the candidate texts; all later steps reuse the result.
    details = (
        nodes.join(candidates, "node", "left_semi")
        .join(rows.select(*ROW_KEY, "row.text").dropDuplicates(ROW_KEY), ROW_KEY)
        .select("node", "first_id", "n_shingles", "signature", "text")
    )
    details = materialise(details, "candidate-texts")

    links = materialise(_confirm(pivot_pairs, details, minhash), "links")
    components = connected_components(links)

    # Buckets with the same pivot overlap heavily, so merge them before comparing.
    grouped = pivot_pairs.join(components, "node", "left").selectExpr(
        "other AS bucket", "node", "coalesce(component, node) AS group"
    )
    blocks, n_block_rows = materialise_with_count(
        assign_blocks(grouped, block_size), "blocks"
    )
    if not n_block_rows:
        return components
    pairs, n_pairs = materialise_with_count(
        _find_similar_pairs(blocks, details, minhash), "likely-pairs"
    )
    if not n_pairs:
        return components
    cross_links, n_cross_links = materialise_with_count(
        _confirm(pairs, details, minhash), "bridges"
    )
    return (
        connected_components(links.union(cross_links)) if n_cross_links else components
    )


def _confirm(pairs: DataFrame, details: DataFrame, minhash: MinHash) -> DataFrame:
    """Filter ``pairs(node, other)`` by estimated similarity, then by exact Jaccard similarity."""

    def check_similarity(texts: list[bytes], other_texts: pa.Array) -> pa.Array:
        shingles = lru_cache(maxsize=4)(minhash.shingles)
        set_pairs = zip(map(shingles, texts), map(shingles, to_utf8_bytes(other_texts)))
        return pa.array(
            [minhash.is_similar(len(a & b), len(a), len(b)) for a, b in set_pairs]
        )

    other_details = details.selectExpr(
        "node AS other", "struct(first_id, signature, text) AS second"
    )
    joined = salted_join(pairs, other_details, ["other"], salt_by=["node"])
    joined = salted_join(
        joined, details, ["node"], salt_by=["other"], sampled_from=pairs
    )
    estimate = minhash.estimate_column("signature", "second.signature")
    return (
        joined.filter(estimate >= minhash.least_estimate)
        .filter(make_text_udf(check_similarity, "boolean")("text", "second.text"))
        .selectExpr("node", "other", "least(first_id, second.first_id) AS label")
    )


def _find_similar_pairs(
    blocks: DataFrame, details: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return enough pairs to connect all groups that have a similar pair between them.

    Documents that share only boilerplate collide in buckets without being similar. Most are pruned
    before pair generation because too many of their shingles occur in no other candidate. The rest
    are replicated to the tiles with their hashed shingle sets, so each tile emits fewer pairs than
    it has rows.
    """
    candidates = details.join(blocks, "node", "left_semi")
    (n_shingles,) = candidates.selectExpr("sum(n_shingles)").first()
    n_shares = n_shingles // _SHINGLES_PER_SHARE + 1
    exclusive_counts = (
        candidates.select("node", "text")
        .mapInArrow(
            partial(_partition_shingles, minhash=minhash, n_shares=n_shares),
            "share long, shingles array<long>, owners array<long>",
        )
        .repartition("share")
        .sortWithinPartitions("share")
        .mapInArrow(_count_exclusive_shingles, "node long, n long")
        .groupBy("node")
        .agg(F.sum("n").alias("n_private"))
    )
    shingle_hashes = make_text_udf(
        partial(_hash_shingle_sets, minhash=minhash), "array<long>"
    )("text")
    n_shared = F.expr("n_shingles - coalesce(n_private, 0)")
    eligible_nodes = (
        details.join(exclusive_counts, "node", "left")
        .filter(minhash.is_similar(n_shared, n_shared, F.col("n_shingles")))
        .select(
            "node",
            "n_shingles",
            n_shared.alias("n_shared"),
            "signature",
            shingle_hashes.alias("set"),
        )
    )
    tiles = replicate_to_tiles(blocks.join(eligible_nodes, "node"))
    return tiles.mapInArrow(
        partial(_filter_candidate_pairs, minhash=minhash), "node long, other long"
    ).distinct()


def _find_unique_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and the owner of each, or -1 if it has several."""
    order = np.argsort(shingles)
    run_starts = np.flatnonzero(flag_run_starts(shingles[order]))
    is_unique = np.diff(run_starts, append=len(order)) == 1
    return shingles[order[run_starts]], np.where(
        is_unique, owners[order[run_starts]], -1
    )


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], minhash: MinHash, n_shares: int
) -> Iterator[pa.RecordBatch]:
    """Partition each batch's shingles by hash range, yielding one row per range (``share``)."""
    for batch in rebatch_by_text_size(batches):
        shingle_sets = minhash.hashed_sets(to_utf8_bytes(batch["text"]))
        owners = np.repeat(batch["node"], [len(hashes) for hashes in shingle_sets])
        shingles, owners = _find_unique_owners(np.concatenate(shingle_sets), owners)
        partition_ids = (shingles >> 1).view(np.int64) // ((2**63 - 1) // n_shares)
        bounds = np.append(
            np.flatnonzero(flag_run_starts(partition_ids)), len(partition_ids)
        )
        yield pa.record_batch(
            {
                "share": partition_ids[bounds[:-1]],
                "shingles": to_list_array(shingles.view(np.int64), bounds),
                "owners": to_list_array(owners, bounds),
            }
        )


def _count_exclusive_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "share", 2**20):
        _, owners = _find_unique_owners(
            *(batch[name].flatten().to_numpy() for name in ("shingles", "owners"))
        )
        yield pa.record_batch(
            pc.value_counts(owners[owners >= 0]).flatten(), ["node", "n"]
        )


def _hash_shingle_sets(texts: list[bytes], minhash: MinHash) -> pa.ListArray:
    shingle_sets = minhash.hashed_sets(texts)
    return to_list_array(
        np.concatenate(shingle_sets).view(np.int64),
        sizes_to_bounds(list(map(len, shingle_sets))),
    )


def _filter_candidate_pairs(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the similar pairs in each batch of tiles."""
    for tiles in rebatch_by_tile(batches):
        node_ids, set_sizes, n_shared = (
            tiles[name].to_numpy() for name in ("node", "n_shingles", "n_shared")
        )
        signatures = list_array_to_matrix(tiles["signature"])
        group_ids = np.unique(tiles["group"], return_inverse=True)[1]
        for pairs in map(np.stack, iter_tile_pairs(tiles)):
            can_match = minhash.is_similar(
                n_shared[pairs].min(axis=0), *set_sizes[pairs]
            )
            pairs = pairs[:, can_match & np.not_equal(*group_ids[pairs])]
            pairs = pairs[
                :, minhash.estimate(*signatures[pairs]) >= minhash.least_estimate
            ]
            pairs = pairs[
                :,
                minhash.is_similar(
                    _compute_intersection_sizes(tiles, pairs), *set_sizes[pairs]
                ),
            ]
            while pairs.size:
                # Select one link from each group to a lower-numbered group, which avoids cycles.
                links = pairs[
                    :, np.unique(group_ids[pairs].max(axis=0), return_index=True)[1]
                ]
                yield pa.record_batch(
                    list(np.sort(node_ids[links], axis=0)), ["node", "other"]
                )
                group_ids = find_min_reachable_nodes(len(tiles), *group_ids[links])[
                    group_ids
                ]
                pairs = pairs[:, np.not_equal(*group_ids[pairs])]


def _compute_intersection_sizes(tiles: pa.RecordBatch, pairs: np.ndarray) -> np.ndarray:
    """Compute each pair's intersection size from its tile's row-by-shingle incidence matrix."""
    counts = np.zeros(pairs.shape[1], np.int64)
    tile_starts = np.flatnonzero(
        flag_run_starts(tiles["tile"].to_numpy()[pairs[0]])
    ).tolist()
    for tile_slice in map(slice, tile_starts, [*tile_starts[1:], None]):
        rows, (left, right) = np.unique(pairs[:, tile_slice], return_inverse=True)
        shingle_sets = tiles["set"].take(rows)
        shingle_ids = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(shingle_ids) > 1
        row_indices = pc.list_parent_indices(shingle_sets).to_numpy()[
            is_shared[shingle_ids]
        ]
        column_indices = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
        n_columns = int(is_shared.sum())
        chunk_width = _CELLS_IN_MEMORY // len(rows)
        for start in range(0, n_columns, chunk_width):
            in_chunk = (column_indices >= start) & (
                column_indices < start + chunk_width
            )
            matrix = np.zeros(
                (len(rows), min(chunk_width, n_columns - start)), np.float32
            )
            matrix[row_indices[in_chunk], column_indices[in_chunk] - start] = 1
            counts[tile_slice] += (matrix @ matrix.T)[left, right].astype(np.int64)
    return counts
