"""A reproducible shuffle into shards of equal row counts, in built-in expressions only.

Rows get global numbers, a keyed Feistel network permutes those, and shard and slot follow by
division. Another seed gives another order from the same numbers, without sorting again (Black and
Rogaway, "Ciphers with arbitrary finite domains", 2002).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.columns import quoted, require_columns
from shelfgap.llm.numbering import assign_row_numbers

_FEISTEL_ROUNDS = 6


def permute_index(number: Column, size: int, seed: int = 0) -> Column:
    """Where a ``number`` from 0 to ``size`` - 1 goes in the permutation that ``seed`` picks.

    The network permutes a grid that is slightly larger than ``size``. A number that lands outside
    walks on along its cycle. It can meet each spare cell only once, which bounds the walk exactly.
    """
    width = math.isqrt(max(size - 1, 0)) + 1
    height = max(-(-size // width), 1)

    def encipher(value: Column) -> Column:
        left = F.call_function("div", value, F.lit(width))
        right = value % width
        for step in range(_FEISTEL_ROUNDS):
            modulus = width if step % 2 else height
            shift = F.pmod(F.xxhash64(F.lit(seed), F.lit(step), right), F.lit(modulus))
            left, right = right, (left + shift) % modulus
        return left * width + right

    first = encipher(number.cast("long"))
    walked = F.aggregate(
        F.array_repeat(F.lit(0), width * height - size),
        first,
        lambda value, _: F.when(value < size, value).otherwise(encipher(value)),
    )
    return F.when(first < size, first).otherwise(walked)


def assign_shards(
    rows: DataFrame, n_shards: int, identity: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """``rows`` with their ``shard`` and their ``slot`` in it, which is gapless from 0.

    Shards differ by at most one row. The result depends only on the ``identity`` columns and the
    ``seed``, not on the order or partitioning of the input. Nulls are ordinary values. Rows with
    equal identity each get a slot, but may swap them between runs. Input columns named ``shard`` or
    ``slot`` are replaced. An empty table gives no rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    require_columns(rows, identity, "rows to shard")
    numbered, n_rows = assign_row_numbers(
        rows, [F.col(quoted(name)) for name in identity]
    )
    return (
        numbered.withColumn("position", permute_index(F.col("number"), n_rows, seed))
        .select(
            F.col("row")
            .withField("shard", F.expr(f"int(position % {n_shards})"))
            .withField("slot", F.expr(f"position DIV {n_shards}"))
            .alias("row")
        )
        .select("row.*")
    )


def write_shards(
    assigned: DataFrame, folder: str, rows_per_file: int = 250_000
) -> None:
    """Write the result of :func:`assign_shards` to a new ``folder`` as Parquet in slot order.

    Slot ``s`` is row ``s % rows_per_file`` of the file in ``shard=<n>/_part=<s // rows_per_file>``.
    Each file is written on its own, so a shard may be far larger than one task.
    """
    parts = assigned.withColumn("_part", F.expr(f"slot DIV {rows_per_file}"))
    ordered = parts.repartition("shard", "_part").sortWithinPartitions(
        "shard", "_part", "slot"
    )
    ordered.write.partitionBy("shard", "_part").parquet(folder)
