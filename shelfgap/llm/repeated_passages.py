"""Remove repeated passages using sharded Aho-Corasick automata.

1. Each word window has an *anchor*: its minimum-hash shingle (winnowing; Schleimer, Wilkerson and
   Aiken, SIGMOD 2003). Consecutive windows with the same anchor form an *anchor run*, stored as
   ``stretch``. Identical windows have identical anchors, so counting anchors (about one per dozen
   words) finds every duplicate.
2. Phrases are sharded by anchor. Runs with a repeated anchor are routed to the shards that could
   match them, so the corpus is scanned three times regardless of the number of shards.
3. Each shard identifies its repeated phrases, compiles them into a word-level automaton, and scans
   its input with that automaton to locate every occurrence.

Hashes are used only for routing and candidate generation. A word is removed only after an automaton
has matched its phrase at least twice.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.arrays import (
    HASH_MULTIPLIER,
    to_utf8_bytes,
    to_list_array,
    mix64,
    expand_ranges,
    flag_run_starts,
    rebatch_by_text_size,
    make_text_udf,
    rebatch_by_key,
)
from shelfgap.llm.documents import ROW_KEY, ROW_KEY_SCHEMA, with_row_key
from shelfgap.llm.words import Words, hash_ngrams, split_words
from shelfgap.operators.skew import salted_join
from shelfgap.session import register_pickle_by_value
from shelfgap.sources.workspace import materialise

# The automaton scans a state's children linearly, so small shards are fastest.
_SHARD_BYTES = 128 * 1024
_MAX_LOCATIONS_IN_MEMORY = 100_000
_PIECES_PER_ROUTE = 256
# A shard's words are encoded as code points starting here, above the surrogate range.
_FIRST_SYMBOL = 0xE000
_MAX_WORDS_PER_ANCHOR = 500_000

_LOCATION_TYPE = pa.struct(
    [("doc_key", pa.int64()), ("text_key", pa.int32()), ("start", pa.int32())]
)
_PIECE_TYPE = pa.struct(
    {
        "route": pa.int64(),
        "text": pa.binary(),
        "repeated": pa.bool_(),
        "places": pa.list_(_LOCATION_TYPE),
    }
)
_PIECE_SCHEMA = f"route long, text binary, repeated boolean, places array<struct<{ROW_KEY_SCHEMA}, start int>>"
_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start long, end long>>"


def remove_repeated_passages(
    documents: DataFrame, window: int = 35, crowded: int = 1000
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including those within one document or in duplicate rows. Returns one row per input
    row: ``row`` (the input as a struct), ``text`` (the remaining text, whitespace preserved),
    ``n_words``, ``n_removed`` and ``spans`` (the removed word ranges). Null text stays null and has
    zero words. IDs may be null or duplicated, texts are never truncated, and empty input returns
    no rows.

    ``crowded`` is the skew threshold: an anchor with more runs than this is a hot key, and its
    windows are routed to shards individually. This balances load without affecting the result.
    """
    if window < 1 or not 0 < 2 * window * crowded <= _MAX_WORDS_PER_ANCHOR:
        raise ValueError(
            f"window * crowded must be from 1 to {_MAX_WORDS_PER_ANCHOR // 2}"
        )
    register_pickle_by_value()
    keyed_df = with_row_key(documents)
    texts = keyed_df.select(*ROW_KEY, "row.text")
    candidates = materialise(
        _find_candidate_runs(texts, window, crowded), "suspect-stretches"
    )
    matches = materialise(
        _match_phrases(texts.join(candidates, ROW_KEY), window), "phrase-matches"
    )
    # Mark as nondeterministic, or the optimiser copies the UDF into filters and evaluates it twice.
    removal = make_text_udf(
        _remove_matched_spans, _REMOVAL_SCHEMA
    ).asNondeterministic()("row.text", "matches")
    return (
        keyed_df.join(matches, ROW_KEY, "left")
        .select("row", removal.alias("cut"))
        .select("row", "cut.*")
        .withColumn("text", F.coalesce("text", "row.text"))
    )


def drop_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Apply :func:`remove_repeated_passages` and drop documents that had all their words removed.

    Preserves the input columns. ``n_chars``, if present, is recomputed for modified texts.
    """
    cleaned_df = remove_repeated_passages(documents, window)
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        is_modified = F.col("n_removed") > 0
        row = row.withField(
            "n_chars", F.when(is_modified, length).otherwise(F.col("row.n_chars"))
        )
    retained_df = cleaned_df.filter("n_removed = 0 OR n_removed < n_words")
    return retained_df.select(row.alias("row")).select("row.*")


@dataclass(frozen=True)
class _AnchorRuns:
    """Runs of consecutive windows that share an anchor.

    ``inner_repeat`` flags runs in which the anchor occurs more than once.
    """

    text: np.ndarray
    first_word: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    inner_repeat: np.ndarray


def _find_anchor_runs(words: Words, hashes: np.ndarray, window: int) -> _AnchorRuns:
    shingle_size = (window + 2) // 3
    shingles_per_window = window - shingle_size + 1
    shingles = hash_ngrams(hashes, shingle_size)
    # Pack the position into the low 32 bits so identical windows all break ties to the left.
    rolling_min = shingles >> 32 << 32 | np.arange(len(shingles), dtype=np.uint64)
    n_covered = 1
    while shift := min(n_covered, shingles_per_window - n_covered):
        rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
        n_covered += shift

    text_idx, first_word = words.runs(window)
    anchor_pos = rolling_min[first_word].astype(np.uint32)
    anchor = shingles[anchor_pos]
    window_idx = np.arange(len(anchor))
    run_offset = window_idx - np.maximum.accumulate(
        window_idx * flag_run_starts(text_idx, anchor)
    )
    run_starts = np.flatnonzero(run_offset % shingles_per_window == 0)
    n_windows = np.diff(run_starts, append=len(anchor))
    inner_repeat = anchor_pos[run_starts] != anchor_pos[run_starts + n_windows - 1]
    return _AnchorRuns(
        text_idx[run_starts],
        first_word[run_starts],
        n_windows,
        anchor[run_starts],
        inner_repeat,
    )


def _find_candidate_runs(
    texts: DataFrame, window: int, skew_threshold: int
) -> DataFrame:
    """Return each document's run indices with a repeated anchor, bitwise inverted for hot keys."""
    anchors = texts.mapInArrow(
        partial(_extract_anchors, window=window),
        f"{ROW_KEY_SCHEMA}, stretch int, anchor long, inner_repeat boolean",
    )
    anchors = materialise(anchors, "anchors")
    anchor_counts = anchors.groupBy("anchor").agg(
        F.expr("sum(if(inner_repeat, 2, 1)) AS n")
    )
    repeated_anchors = materialise(anchor_counts.filter("n > 1"), "recurring-anchors")
    return (
        salted_join(
            anchors, repeated_anchors, ["anchor"], salt_by=[*ROW_KEY, "stretch"]
        )
        .groupBy(*ROW_KEY)
        .agg(
            F.expr(
                f"collect_set(if(n > {skew_threshold}, ~stretch, stretch)) AS stretches"
            )
        )
    )


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words = split_words(to_utf8_bytes(batch["text"]))
        runs = _find_anchor_runs(words, words.hashes(), window)
        run_idx = np.arange(len(runs.text)) - np.searchsorted(runs.text, runs.text)
        yield pa.record_batch(
            {name: batch[name].take(runs.text) for name in ROW_KEY}
            | {
                "stretch": run_idx.astype(np.int32),
                "anchor": runs.anchor.view(np.int64),
                "inner_repeat": runs.inner_repeat,
            }
        )


def _match_phrases(candidates: DataFrame, window: int) -> DataFrame:
    """Return the word ranges of each document's repeated phrases, packed as ``start << 32 | end``."""
    return (
        candidates.mapInArrow(partial(_route_pieces, window=window), _PIECE_SCHEMA)
        .repartition("route")
        .groupBy("route", "text")
        .agg(
            F.expr("count(*) > 1 OR bool_or(repeated) AS repeated"),
            F.expr("flatten(collect_list(places)) AS places"),
        )
        .sortWithinPartitions("route")
        .mapInArrow(
            partial(_search_shards, window=window), f"{ROW_KEY_SCHEMA}, match long"
        )
        .groupBy(*ROW_KEY)
        .agg(F.expr("collect_set(match) AS matches"))
    )


def _route_pieces(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate text pieces within a task, emitting each distinct piece with its locations.

    A piece seen twice is a known duplicate, so any shard can process it. Adjacent duplicates are
    routed in groups to arbitrary shards, where their matches are merged. The piece's original shard
    receives only one marker row, which avoids skew when a passage occurs in, say, a third of all
    rows.
    """
    locations_by_piece = defaultdict(list)
    marked_pieces = set()

    def flush() -> pa.RecordBatch:
        rows, group_route, n_duplicates = [], 0, 0
        if len(marked_pieces) > _MAX_LOCATIONS_IN_MEMORY:
            marked_pieces.clear()
        for piece, locations in locations_by_piece.items():
            if len(locations) == 1 and piece not in marked_pieces:
                rows.append((*piece, False, locations))
                continue
            if n_duplicates % _PIECES_PER_ROUTE == 0:
                group_route = hash(locations[0])
            n_duplicates += 1
            rows.append((group_route, piece[1], True, list(set(locations))))
            if piece not in marked_pieces:
                rows.append((*piece, True, []))
                marked_pieces.add(piece)
        locations_by_piece.clear()
        return pa.RecordBatch.from_struct_array(pa.array(rows, _PIECE_TYPE))

    pieces = (
        piece
        for batch in rebatch_by_text_size(batches)
        for piece in _extract_pieces(batch, window)
    )
    for count, (route, text, location) in enumerate(pieces, start=1):
        locations_by_piece[route, text].append(location)
        if count % _MAX_LOCATIONS_IN_MEMORY == 0:
            yield flush()
    yield flush()


def _extract_pieces(
    batch: pa.RecordBatch, window: int
) -> Iterator[tuple[int, bytes, tuple]]:
    """Return ``(route, text, location)`` per candidate run, or per window for hot-key runs."""
    words = split_words(
        [b" ".join(text.split()) for text in to_utf8_bytes(batch["text"])]
    )
    hashes = words.hashes()
    runs = _find_anchor_runs(words, hashes, window)
    run_idx = batch["stretches"].flatten().to_numpy()
    text_offsets = np.searchsorted(runs.text, np.arange(len(batch)))
    base = np.repeat(text_offsets, pc.list_value_length(batch["stretches"]))
    regular_runs = (base + run_idx)[run_idx >= 0]
    hot_runs = (base + ~run_idx)[run_idx < 0]

    parent_idx, window_starts = expand_ranges(
        runs.first_word[hot_runs], runs.n_windows[hot_runs]
    )
    text = runs.text[np.concatenate([regular_runs, hot_runs[parent_idx]])]
    first_word = np.concatenate([runs.first_word[regular_runs], window_starts])
    last_word = (
        first_word
        + window
        - 2
        + np.concatenate([runs.n_windows[regular_runs], np.ones_like(window_starts)])
    )
    routes = np.concatenate(
        [runs.anchor[regular_runs], hash_ngrams(hashes, window)[window_starts]]
    )
    # Include the trailing space: the resulting empty word stops phrases from matching across pieces.
    spans = map(
        slice, words.starts[first_word].tolist(), (words.ends[last_word] + 1).tolist()
    )
    keys = (batch[name].to_numpy()[text].tolist() for name in ROW_KEY)
    locations = zip(*keys, (first_word - words.bounds[text]).tolist())
    return zip(
        routes.view(np.int64).tolist(), map(words.data.__getitem__, spans), locations
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for shard in rebatch_by_key(batches, "route", _SHARD_BYTES):
        words = pc.split_pattern(shard["text"], " ")
        symbols = words.flatten().dictionary_encode().indices.to_numpy()
        encoded_text = (
            (symbols + _FIRST_SYMBOL).astype("<u4").tobytes().decode("utf-32-le")
        )
        bounds = words.offsets.to_numpy()
        piece_weights = 1 + shard["repeated"].to_numpy(zero_copy_only=False)

        spans = _find_repeated_phrases(symbols, bounds, piece_weights, window)
        phrases = list(dict.fromkeys(encoded_text[span] for span in spans))
        if not phrases:
            continue
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, pattern in enumerate(phrases):
            automaton.add_word(pattern, index)
        automaton.make_automaton()
        last_word, phrase_idx = np.array(list(automaton.iter(encoded_text))).T

        piece_idx = np.searchsorted(bounds, last_word, side="right") - 1
        is_repeated = np.bincount(phrase_idx, piece_weights[piece_idx])[phrase_idx] > 1
        end = last_word + 1 - bounds[piece_idx]
        start = end - np.array([len(pattern) for pattern in phrases])[phrase_idx]
        yield _map_matches_to_documents(
            shard["places"].take(piece_idx[is_repeated]),
            start[is_repeated],
            end[is_repeated],
        )


def _find_repeated_phrases(
    symbols: np.ndarray, bounds: np.ndarray, piece_weights: np.ndarray, window: int
) -> Iterator[slice]:
    """Find a shard's repeated windows, merging adjacent ones that always co-occur into phrases.

    Every occurrence of a repeated window is therefore covered by an occurrence of its full phrase.
    """

    def count_occurrences(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        hash_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        return np.bincount(hash_ids, weights)[hash_ids]

    piece_idx, first_word = expand_ranges(bounds[:-1], np.diff(bounds) - window)
    window_hashes = hash_ngrams(mix64(symbols), window)[first_word]
    window_counts = count_occurrences(window_hashes, piece_weights[piece_idx])
    is_adjacent = piece_idx[:-1] == piece_idx[1:]
    pair_counts = count_occurrences(
        window_hashes[:-1] * HASH_MULTIPLIER + window_hashes[1:],
        piece_weights[piece_idx[1:]] * is_adjacent,
    )
    can_merge = (
        is_adjacent
        & (pair_counts == window_counts[:-1])
        & (pair_counts == window_counts[1:])
    )
    is_start = (window_counts > 1) & np.append(True, ~can_merge)
    is_end = (window_counts > 1) & np.append(~can_merge, True)
    return map(
        slice, first_word[is_start].tolist(), (first_word[is_end] + window).tolist()
    )


def _map_matches_to_documents(
    locations: pa.ListArray, start: np.ndarray, end: np.ndarray
) -> pa.RecordBatch:
    """Convert piece-relative matches to merged document ranges at every location of each piece."""
    *keys, offset = (field.to_numpy() for field in locations.flatten().flatten())
    start, end = (
        np.repeat(pos, pc.list_value_length(locations)) + offset for pos in (start, end)
    )
    start, end, *keys = _unite(start, end, *keys)
    return pa.record_batch([*keys, start << 32 | end], [*ROW_KEY, "match"])


def _unite(start: np.ndarray, end: np.ndarray, *keys: np.ndarray) -> list[np.ndarray]:
    """Merge overlapping or adjacent intervals per key and return the same columns, sorted."""
    order = np.lexsort([start, *keys])
    start = start[order]
    end = end[np.lexsort([end, *keys])]
    keys = [column[order] for column in keys]
    is_start = flag_run_starts(*keys)
    is_start[1:] |= start[1:] > end[:-1]
    return [
        start[is_start],
        end[np.roll(is_start, -1)],
        *(column[is_start] for column in keys),
    ]


def _remove_matched_spans(texts: list[bytes], matches: pa.ListArray) -> pa.StructArray:
    """Merge each text's matches into spans and remove them. Unmodified texts are returned as null."""
    words = split_words(texts)
    text_idx = np.repeat(
        np.arange(len(texts)), pc.list_value_length(matches).fill_null(0)
    )
    packed_spans = matches.flatten().to_numpy()
    start, end = words.bounds[text_idx] + np.stack(
        [packed_spans >> 32, packed_spans & 0xFFFFFFFF]
    )
    start, end, text_idx = _unite(start, end, text_idx)

    # Extend each span to include its trailing whitespace.
    next_word_start = np.append(words.starts, len(words.data))[end]
    byte_ranges = (
        np.stack([words.starts[start], next_word_start], axis=1)
        - words.offsets[text_idx, None]
    )
    bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    cleaned_texts = [None] * len(texts)
    for index in np.flatnonzero(np.diff(bounds)):
        edges = [0, *byte_ranges[bounds[index] : bounds[index + 1]].ravel(), None]
        cleaned_texts[index] = b"".join(
            texts[index][a:b] for a, b in zip(edges[::2], edges[1::2])
        )
    spans = [start - words.bounds[text_idx], end - words.bounds[text_idx]]
    return pa.StructArray.from_arrays(
        [
            pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            words.counts,
            np.bincount(text_idx, end - start, len(texts)).astype(np.int64),
            to_list_array(pa.StructArray.from_arrays(spans, ["start", "end"]), bounds),
        ],
        ["text", "n_words", "n_removed", "spans"],
    )
