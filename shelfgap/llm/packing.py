"""Pack documents into training sequences of several lengths.

Short documents do not need a long context, and attention cost is quadratic in document length. Each
document is therefore assigned to the shortest tier that fits it, remaining space in long sequences
is filled from the shorter tiers, and each training step gets sequences of one tier and similar cost
(Yao et al., "Hierarchical balance packing", 2025).

Documents are hash-partitioned into pools, which mixes sources and makes the result independent of
the input partitioning. They are shuffled as 16-bit token ids if those are smaller than the text,
and are otherwise tokenised after the shuffle. Both paths produce the same sequences.
"""

from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, count, groupby
from operator import attrgetter, itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ShortType
from tokenizers import Tokenizer

from shelfgap.columns import require_columns
from shelfgap.llm.arrays import (
    to_utf8_bytes,
    to_list_array,
    sizes_to_bounds,
    rebatch_by_text_size,
)
from shelfgap.llm.numbering import assign_row_numbers
from shelfgap.llm.tokens import WordTokenizer
from shelfgap.operators.skew import find_skewed_groups
from shelfgap.session import register_pickle_by_value
from shelfgap.sources.workspace import materialise

LENGTH_TIERS = (512, 1024, 2048, 4096)

_PIECE_FIELDS = ["doc_id", "start", "length", "doc_tokens", "offset"]
_SEQUENCE_SCHEMA = (
    "sequence_id long, tier int, ids binary, "
    f"pieces array<struct<{', '.join(f'{name} long' for name in _PIECE_FIELDS)}>>"
)
# To bound memory, a pool of very long documents is packed in chunks of about this much text.
_MAX_TEXT_BYTES_IN_MEMORY = 16 * 2**20
_SEQUENCES_PER_BATCH = 128
# Sample size and prefix length used to estimate the tokenizer's compression ratio on the corpus.
_PROBED_TEXTS, _PROBED_CHARACTERS = 200, 1000


class Piece(NamedTuple):
    """A span of ``length`` token ids in a document, beginning at token offset ``start``."""

    length: int
    document: int
    start: int


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    tiers: Sequence[int] = LENGTH_TIERS,
    pool_size: int = 4000,
) -> DataFrame:
    """Pack every token exactly once into training sequences ``(sequence_id, tier, ids, pieces)``.

    Each document is encoded as its token ids followed by ``end_id``; null or empty text yields only
    ``end_id``. ``ids`` holds little-endian uint32 values. ``pieces`` lists each span in a sequence:
    its ``doc_id``, its ``start`` and ``length`` within that document's ``doc_tokens`` tokens, and
    its ``offset`` within the sequence. Every row is packed regardless of length, including rows
    with null or duplicate ids. Other columns are ignored, and empty input produces no sequences.

    Sequences are exactly as long as their tier, except the last of each pool of about
    ``pool_size`` documents. Sequence ids are unique but not consecutive. They are deterministic
    unless a ``doc_id`` is so skewed that its rows must be salted by input partition.
    """
    require_columns(documents, ["doc_id", "text"], "documents")
    register_pickle_by_value()
    sc = documents.sparkSession.sparkContext
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenise = partial(_tokenise, shared=sc.broadcast({"definition": tokenizer_json}))
    pack = partial(_pack_pools, end_id=end_id, tiers=sorted(tiers))

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    n_pools = texts.count() // pool_size + 1
    keyed = _with_shuffle_key(texts)
    if _ids_are_smaller(texts, tokenizer_json):
        schema = keyed.drop("text").schema.add("text_bytes", "long")
        schema = schema.add("ids", ArrayType(ShortType(), containsNull=False))
        tokenised = keyed.mapInArrow(partial(tokenise, id_type=np.int16), schema)
        sequences = _partition_into_pools(tokenised, n_pools).mapInArrow(
            pack, _SEQUENCE_SCHEMA
        )
    else:
        sequences = _partition_into_pools(keyed, n_pools).mapInArrow(
            lambda batches: pack(tokenise(batches, id_type=np.uint32)), _SEQUENCE_SCHEMA
        )
    return materialise(sequences, "sequences", compression="zstd")


def assign_training_steps(
    sequences: DataFrame, tokens_per_step: int = 65_536
) -> DataFrame:
    """Group sequences into training steps, returning ``(sequence_id, tier, attention_cost, step)``.

    Each step has ``tokens_per_step`` tokens from one tier, so only a tier's last step can be short.
    Sequences are grouped by similar attention cost (the sum of squared piece lengths) to avoid
    straggler devices. Steps are numbered from 0, shortest tier first.
    """
    costs = sequences.selectExpr(
        "sequence_id",
        "tier",
        "aggregate(pieces.length, 0L, (cost, n) -> cost + n * n) AS attention_cost",
    )
    ranked, _ = assign_row_numbers(
        costs, [F.col("tier"), F.col("attention_cost"), F.col("sequence_id")]
    )
    ranked = ranked.select("row.*", "number")
    preceding_tiers = Window.orderBy("tier").rowsBetween(Window.unboundedPreceding, -1)
    tier_stats = (
        ranked.groupBy("tier")
        .agg(F.min("number").alias("first"), F.count("*").alias("n"))
        .withColumn("per_step", F.expr(f"greatest({tokens_per_step} DIV tier, 1)"))
        .withColumn(
            "first_step",
            F.zeroifnull(F.expr("sum(ceil(n / per_step))").over(preceding_tiers)),
        )
    )
    return ranked.join(F.broadcast(tier_stats), "tier").selectExpr(
        *costs.columns, "first_step + (number - first) DIV per_step AS step"
    )


def plan_sequences(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Bin-pack documents of the given lengths, yielding the tier and pieces of each sequence.

    The longest pending piece starts a sequence in the shortest of the ascending ``tiers`` that fits
    it. The remaining space is filled with the longest pieces that fit, from that tier or shorter
    ones. Only when no piece fits is the shortest one split to fill the sequence.
    """
    pending = sorted(
        Piece(min(tiers[-1], length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, tiers[-1])
    )
    while pending:
        tier = remaining = next(size for size in tiers if size >= pending[-1].length)
        pieces = []
        while remaining and pending:
            piece = pending.pop(
                max(bisect_right(pending, remaining, key=attrgetter("length")) - 1, 0)
            )
            if piece.length > remaining:
                insort(
                    pending,
                    Piece(piece.length - remaining, piece.document, piece.start),
                )
                piece = Piece(
                    remaining, piece.document, piece.start + piece.length - remaining
                )
            pieces.append(piece)
            remaining -= piece.length
        yield tier, pieces


def _ids_are_smaller(texts: DataFrame, tokenizer_json: str) -> bool:
    """Check whether all token ids fit in 16 bits and, on a sample, are smaller than the text."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    if max(tokenizer.get_vocab().values()) >= 2**16:
        return False
    tokenizer.no_padding()
    tokenizer.no_truncation()
    prefixes = texts.selectExpr(f"left(string(text), {_PROBED_CHARACTERS}) AS text")
    sample = [text for (text,) in prefixes.filter("text <> ''").take(_PROBED_TEXTS)]
    n_tokens = sum(
        len(tokenizer.encode(text, add_special_tokens=False)) for text in sample
    )
    return 2 * n_tokens < sum(len(text.encode()) for text in sample)


def _with_shuffle_key(texts: DataFrame) -> DataFrame:
    shuffle_key = F.xxhash64("doc_id", "text")
    if skewed_groups := find_skewed_groups(texts, ["doc_id"]):
        salted_key = F.xxhash64(shuffle_key, F.spark_partition_id())
        shuffle_key = F.when(skewed_groups.contain(["doc_id"]), salted_key).otherwise(
            shuffle_key
        )
    return texts.withColumn("draw", shuffle_key)


def _partition_into_pools(keyed: DataFrame, n_pools: int) -> DataFrame:
    n_partitions = min(
        n_pools, int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        keyed.withColumn("pool", F.pmod("draw", F.lit(n_pools)).cast("int"))
        .repartitionById(n_partitions, "pool")
        .sortWithinPartitions("pool", "draw")
        .drop("draw")
    )


def _tokenise(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, id_type: type
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with ``text_bytes`` and token ``ids``."""
    # Workers reuse broadcast values across tasks, so the tokenizer's word cache is reused too.
    if "tokenizer" not in shared.value:
        shared.value["tokenizer"] = WordTokenizer(shared.value["definition"])
    tokenizer = shared.value["tokenizer"]
    for batch in rebatch_by_text_size(batches):
        texts = to_utf8_bytes(batch["text"])
        ids, lengths = tokenizer.encode(texts)
        yield (
            batch.drop_columns("text")
            .append_column("text_bytes", pa.array(map(len, texts), pa.int64()))
            .append_column(
                "ids", to_list_array(ids.astype(id_type), sizes_to_bounds(lengths))
            )
        )


def _pack_pools(
    batches: Iterator[pa.RecordBatch], end_id: int, tiers: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in _iter_rows_with_eos(batch, end_id))
    for pool, pool_rows in groupby(rows, itemgetter(0)):
        sequence_ids = count(pool << 32)
        for chunk in _chunk_rows(pool_rows):
            _, doc_ids, tokens_by_doc, _ = zip(*chunk)
            plan = plan_sequences([len(ids) for ids in tokens_by_doc], tiers)
            for batch_plan in batched(plan, _SEQUENCES_PER_BATCH):
                yield _build_sequence_batch(
                    batch_plan, sequence_ids, doc_ids, tokens_by_doc
                )


def _iter_rows_with_eos(batch: pa.RecordBatch, end_id: int) -> Iterator[tuple]:
    """Iterate over ``(pool, doc_id, ids, text_bytes)`` rows, appending ``end_id`` to ``ids``."""
    # Spark has no unsigned types, so the upper half of the 16-bit ids is stored as negative values.
    unsigned_dtype = np.dtype(f"uint{batch['ids'].type.value_type.bit_width}")
    ids = (row_ids.values.to_numpy().astype(unsigned_dtype) for row_ids in batch["ids"])
    ids_with_eos = (np.append(row_ids, np.uint32(end_id)) for row_ids in ids)
    pools, doc_ids, sizes = (
        batch[name].tolist() for name in ("pool", "doc_id", "text_bytes")
    )
    return zip(pools, doc_ids, ids_with_eos, sizes)


def _chunk_rows(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    chunk, chunk_bytes = [], 0
    for row in rows:
        chunk.append(row)
        # Add a fixed per-row overhead, since even empty texts use memory.
        chunk_bytes += row[-1] + 100
        if chunk_bytes >= _MAX_TEXT_BYTES_IN_MEMORY:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _build_sequence_batch(
    batch_plan: Sequence[tuple[int, list[Piece]]],
    sequence_ids: Iterator[int],
    doc_ids: Sequence[int | None],
    tokens_by_doc: Sequence[np.ndarray],
) -> pa.RecordBatch:
    packed_ids, piece_metadata = [], []
    for _, pieces in batch_plan:
        slices = [
            tokens_by_doc[doc_index][start : start + n]
            for n, doc_index, start in pieces
        ]
        packed_ids.append(np.concatenate(slices).astype("<u4").tobytes())
        offsets = sizes_to_bounds([piece.length for piece in pieces]).tolist()
        piece_metadata += [
            (doc_ids[doc_index], start, n, len(tokens_by_doc[doc_index]), offset)
            for (n, doc_index, start), offset in zip(pieces, offsets)
        ]
    piece_metadata = pa.array(
        piece_metadata, pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))
    )
    return pa.record_batch(
        {
            "sequence_id": [next(sequence_ids) for _ in batch_plan],
            "tier": pa.array([tier for tier, _ in batch_plan], pa.int32()),
            "ids": packed_ids,
            "pieces": to_list_array(
                piece_metadata,
                sizes_to_bounds([len(pieces) for _, pieces in batch_plan]),
            ),
        }
    )
