"""Detect training documents that leak test items.

Test items are stored in a BM25 index over word bigrams and queried with every passage of every
document. Each candidate is verified by word overlap with its question and answer. Matching ignores
case, whitespace and punctuation. The index is broadcast to avoid shuffling the documents.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfgap.columns import require_columns
from shelfgap.llm.arrays import to_utf8_bytes, sizes_to_bounds, distinct, make_text_udf
from shelfgap.llm.documents import ROW_KEY, with_row_key
from shelfgap.llm.retrieval import BlockMaxIndex, build_bm25_index
from shelfgap.llm.words import Words, normalise_texts, hash_ngrams, split_words
from shelfgap.session import register_pickle_by_value
from shelfgap.sources.workspace import materialise

_TERM_WORDS = 2
# Long items are indexed in equal chunks of at most this many terms. Passages are twice as long and
# overlap by half, so a quoted chunk is always fully contained in one passage.
_STRIDE = 64

_LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "bm25": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding that a document leaks a test item.

    An item is a candidate if a passage matches ``min_bm25`` of its BM25 weight. The *overlap* of
    its question or answer is the fraction of words covered by n-grams of length ``run_words`` that
    also occur in the document. A field with at least ``min_overlap`` counts as quoted, and the item
    has leaked if the matches in its quoted fields total ``min_words`` words or the whole item.
    Items with fewer than ``run_words`` words are skipped as too short to be conclusive.
    """

    min_bm25: float = 0.25
    run_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 10


def split_answers(items: DataFrame) -> DataFrame:
    """Split ``items(item_id, text)`` into a ``question`` and an ``answer``, the last sentence.

    A single-sentence text becomes the question, with an empty answer.
    """
    question = F.regexp_extract("text", r"(?s)^(.*[.?!:])\s+\S", 1)
    question = F.when(question != "", question).otherwise(F.col("text"))
    answer = F.substr("text", F.length(question) + 2)
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return ``(row, leaks)``: each document as a struct, with the test items it leaks.

    ``items`` has ``(item_id, question, answer)``. ``leaks`` is a sorted array of ``(item_id, bm25,
    question_overlap, answer_overlap)``, empty for a clean, null or empty text. A null question or
    answer is treated as empty, and items are deduplicated. Each document row is checked on its own
    full text, regardless of its id and other columns. An empty table returns no rows.

    Each index shard holds about ``index_bytes`` of items. Every additional shard costs another scan
    of the documents, whose results are joined back.
    """
    require_columns(items, ["item_id", "question", "answer"], "test items")
    keyed = with_row_key(documents)
    leak_cols = (
        _build_leaks_column(items, shard, criteria)
        for shard in _shard_items(items, index_bytes)
    )
    leaks = next(leak_cols)
    if extra_results := [
        materialise(keyed.select(*ROW_KEY, F.explode(leak_col).alias("leak")), "leaks")
        for leak_col in leak_cols
    ]:
        grouped = reduce(DataFrame.union, extra_results).groupBy(*ROW_KEY)
        keyed = keyed.join(
            grouped.agg(F.collect_set("leak").alias("more")), ROW_KEY, "left"
        )
        leaks = F.concat(leaks, F.coalesce("more", F.array()))
    return keyed.select("row", F.sort_array(leaks).alias("leaks"))


def drop_contaminated(
    documents: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks` and return the rest unchanged."""
    return (
        find_leaks(documents, items, criteria).where("size(leaks) = 0").select("row.*")
    )


@dataclass(frozen=True)
class _IndexedItems:
    """Normalised ``(item_id, question, answer)`` items, their index and its entry-to-item map."""

    items: list[tuple[int | None, bytes, bytes]]
    item_of_entry: np.ndarray
    index: BlockMaxIndex


def _shard_items(items: DataFrame, index_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more shards, sized before collecting to the driver."""
    items = items.select("item_id", "question", "answer").fillna("")
    (total_bytes,) = items.selectExpr(
        "sum(octet_length(question) + octet_length(answer) + 8)"
    ).first()
    n_shards = (total_bytes or 0) // index_bytes + 1
    for shard in range(n_shards):
        yield items.where(
            F.pmod(F.xxhash64("*"), F.lit(n_shards)) == shard
        ).distinct().toArrow()


def _build_leaks_column(
    items: DataFrame, shard: pa.Table, criteria: LeakCriteria
) -> Column:
    leaks_type = from_arrow_type(pa.list_(_LEAK_TYPE)).simpleString()
    indexed = _index_items(shard, criteria)
    if indexed is None:
        return F.array().cast(leaks_type)
    register_pickle_by_value()
    # Broadcast plain values only: class definitions are not pickled with a broadcast variable.
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        (indexed.items, indexed.item_of_entry, vars(indexed.index))
    )

    def search(texts: list[bytes]) -> pa.Array:
        *item_fields, index_fields = broadcast_index.value
        return _search_texts(
            texts, _IndexedItems(*item_fields, BlockMaxIndex(**index_fields)), criteria
        )

    return make_text_udf(search, leaks_type)("row.text")


def _index_items(shard: pa.Table, criteria: LeakCriteria) -> _IndexedItems | None:
    fields = (
        normalise_texts(to_utf8_bytes(shard[name])) for name in ("question", "answer")
    )
    items = [
        (item_id, question, answer)
        for item_id, question, answer in zip(shard["item_id"].to_pylist(), *fields)
        if len(question.split() + answer.split())
        >= max(criteria.run_words, _TERM_WORDS)
    ]
    if not items:
        return None
    item_idx, position, terms = _extract_terms(
        split_words([b" ".join(fields) for _, *fields in items])
    )
    n_terms = np.bincount(item_idx)
    n_chunks = -(-n_terms // _STRIDE)
    entry_idx = (
        sizes_to_bounds(n_chunks)[item_idx]
        + position * n_chunks[item_idx] // n_terms[item_idx]
    )
    return _IndexedItems(
        items,
        np.repeat(np.arange(len(items)), n_chunks),
        build_bm25_index(entry_idx, terms),
    )


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, position within the text, and hash of every term."""
    text_idx, starts = words.runs(_TERM_WORDS)
    return (
        text_idx,
        starts - words.bounds[text_idx],
        hash_ngrams(words.hashes(), _TERM_WORDS)[starts],
    )


def _search_texts(
    texts: list[bytes], indexed: _IndexedItems, criteria: LeakCriteria
) -> pa.Array:
    normalised = normalise_texts(texts)
    leaks = [[] for _ in texts]
    for text_idx, scores in _retrieve_candidates(
        split_words(normalised), indexed, criteria.min_bm25
    ).items():
        padded_text = b" ".join([b"", *normalised[text_idx].split(), b""])
        for item_idx, score in scores.items():
            item_id, question, answer = indexed.items[item_idx]
            if overlaps := _verify_leak(
                padded_text, question.split(), answer.split(), criteria
            ):
                leaks[text_idx].append((item_id, round(score, 6), *overlaps))
    return pa.array(leaks, pa.list_(_LEAK_TYPE))


def _retrieve_candidates(
    words: Words, indexed: _IndexedItems, threshold: float
) -> dict[int, dict[int, float]]:
    """Return the candidate items for each text, with their best BM25 score across its passages."""
    text_idx, position, terms = _extract_terms(words)
    term_idx = indexed.index.term_numbers(terms)
    text_idx, stride_idx, term_idx = (
        values[term_idx >= 0] for values in (text_idx, position // _STRIDE, term_idx)
    )
    passage_offsets = sizes_to_bounds(words.counts // _STRIDE + 1)
    passages = passage_offsets[text_idx] + np.stack(
        [stride_idx, np.maximum(stride_idx - 1, 0)]
    )
    passage_terms = distinct((passages << 32 | term_idx).ravel())

    best_scores = defaultdict(dict)
    for passage, entry_idx, score in indexed.index.search(
        *np.divmod(passage_terms, 2**32), threshold
    ):
        scores = best_scores[
            int(np.searchsorted(passage_offsets, passage, side="right")) - 1
        ]
        item_idx = int(indexed.item_of_entry[entry_idx])
        scores[item_idx] = max(score, scores.get(item_idx, 0))
    return best_scores


def _verify_leak(
    padded_text: bytes,
    question: list[bytes],
    answer: list[bytes],
    criteria: LeakCriteria,
) -> list[float] | None:
    """Return the question and answer overlaps if they meet the leak criteria, otherwise None."""
    overlaps, n_quoted = [], 0
    for field in (question, answer):
        ngram_size = min(criteria.run_words, len(field))
        matched = set()
        for start in range(len(field) - ngram_size + 1):
            if b" %s " % b" ".join(field[start : start + ngram_size]) in padded_text:
                matched.update(range(start, start + ngram_size))
        overlaps.append(len(matched) / max(len(field), 1))
        n_quoted += len(matched) if overlaps[-1] >= criteria.min_overlap else 0
    return (
        overlaps
        if n_quoted >= min(criteria.min_words, len(question + answer))
        else None
    )
