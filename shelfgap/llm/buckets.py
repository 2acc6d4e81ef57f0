"""Compare the members of arbitrarily large hash buckets without emitting all pairs.

Similarity searches use this in two passes. The first compares each member only with its bucket's
*pivot*, which clusters many near-duplicates into one *group* in linear time. The second compares
the remaining cross-group pairs. These are enumerated inside tasks, in *tiles* of bounded size, so
no bucket is truncated and none has to fit in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.llm.arrays import (
    chunk_by_size,
    expand_ranges,
    flag_run_starts,
    rebatch_by_key,
)
from shelfgap.operators.skew import salted_join
from shelfgap.sources.workspace import materialise

_MAX_PAIRS_IN_MEMORY = 16_384
_TILE_BATCH_BYTES = 4 * 2**20


def find_bucket_collisions(entries: DataFrame) -> DataFrame:
    """Return the ``entries(bucket, node)`` that share a bucket, with that bucket's ``pivot``.

    The pivot is the most central member: the one with the greatest ``pivot_weight``, which is the
    total size of all its shared buckets. Among edited copies, this is the original.
    """
    bucket_sizes = entries.groupBy("bucket").count().filter("count > 1")
    collisions = salted_join(
        entries, materialise(bucket_sizes, "bucket-sizes"), ["bucket"], salt_by=["node"]
    )
    weight = F.sum("count").over(Window.partitionBy("node"))
    members = materialise(
        collisions.select("bucket", "node", weight.alias("weight")), "members"
    )
    pivots = members.groupBy("bucket").agg(
        F.expr("max_by(node, struct(weight, node)) AS pivot"),
        F.expr("max(weight) AS pivot_weight"),
    )
    pivots = materialise(pivots, "pivots")
    return salted_join(members.drop("weight"), pivots, ["bucket"], salt_by=["node"])


def assign_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition ``members(bucket, node, group)`` into blocks, dropping single-group buckets.

    A bucket's largest group gets dedicated blocks after the first ``n_mixed``. These are never
    compared with each other, so a huge group's cost scales with the bucket's other members.
    """
    members = materialise(members, "grouped-members")
    block_counts = (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max_by(group, count) AS largest"),
            F.expr(f"int(ceil((sum(count) - max(count)) / {block_size})) AS n_mixed"),
            F.expr(f"int(ceil(max(count) / {block_size})) AS n_pure"),
        )
        .filter("n_mixed > 0")
    )
    block_counts = materialise(block_counts, "open-buckets")
    return salted_join(members, block_counts, ["bucket"], salt_by=["node"]).selectExpr(
        *members.columns,
        """int(if(group = largest, n_mixed + pmod(xxhash64(node), n_pure),
                  pmod(xxhash64(node), n_mixed))) AS block""",
        "if(group = largest, n_mixed, n_mixed + n_pure) AS n_partners",
    )


def replicate_to_tiles(blocks: DataFrame) -> DataFrame:
    """Replicate each row of :func:`assign_blocks` to its tiles, for :func:`rebatch_by_tile`."""
    return (
        blocks.withColumn("partner", F.expr("explode(sequence(0, n_partners - 1))"))
        .withColumn(
            "tile", F.expr("xxhash64(bucket, sort_array(array(block, partner)))")
        )
        .withColumn("side", F.expr("int(sign(block - partner))"))
        .drop("bucket", "block", "partner", "n_partners")
        .repartition("tile")
        .sortWithinPartitions("tile", "side")
    )


def rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the output of :func:`replicate_to_tiles` so that no tile is split across batches."""
    return rebatch_by_key(batches, "tile", _TILE_BATCH_BYTES)


def iter_tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the cross-group candidate pairs in each tile, in chunks.

    A tile is either one block, whose rows have side 0, or two blocks with sides -1 and 1.
    """
    tile, side, group = (tiles[name].to_numpy() for name in ("tile", "side", "group"))
    tile_idx = np.cumsum(flag_run_starts(tile))
    tile_end = np.searchsorted(tile_idx, tile_idx, side="right")
    side_end = np.searchsorted(3 * tile_idx + side, 3 * tile_idx + side, side="right")
    right_start = np.where(side == 0, np.arange(len(tile)) + 1, side_end)
    for chunk in chunk_by_size(tile_end - right_start, _MAX_PAIRS_IN_MEMORY):
        left, right = expand_ranges(
            right_start[chunk], tile_end[chunk] - right_start[chunk]
        )
        left += chunk.start
        is_cross_group = group[left] != group[right]
        yield left[is_cross_group], right[is_cross_group]
