"""A BM25 inverted index with batched block-max WAND search.

See Ding and Suel, "Faster top-k document retrieval using block-max indexes", SIGIR 2011. Unlike
top-k retrieval, the threshold is fixed, so every entry scoring at or above it is returned.
"""

from dataclasses import dataclass

import numpy as np

from shelfgap.llm.arrays import find_sorted, flag_run_starts

# Prevents rounding error in summed upper bounds from pruning an entry exactly at the threshold.
_SCORE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class BlockMaxIndex:
    """An inverted index with postings sorted by the key ``term_id * (n_entries + 1) + entry_id``.

    Each posting list ends with a zero-impact sentinel for entry ``n_entries``. ``screen`` is a
    bitmap prefilter on the low bits of the term hash that rejects most unknown terms before lookup.
    """

    n_entries: int
    terms: np.ndarray
    screen: np.ndarray
    term_max: np.ndarray
    keys: np.ndarray
    impacts: np.ndarray
    block_last_key: np.ndarray
    block_max: np.ndarray

    def term_numbers(self, term_hashes: np.ndarray) -> np.ndarray:
        """Return the term ID for each hash, or -1 if the term is not indexed."""
        term_ids = np.full(len(term_hashes), -1)
        candidates = np.flatnonzero(
            self.screen[term_hashes.view(np.int64) & len(self.screen) - 1]
        )
        term_ids[candidates] = find_sorted(self.terms, term_hashes[candidates])
        return term_ids

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return ``(query_id, entry_id, score)`` for all scores at or above ``threshold``.

        ``threshold`` must be positive, and the (query ID, term ID) pairs must be distinct. Each pair
        has a cursor into its term's posting list, and all queries advance in lockstep.
        """
        results, stride = [], self.n_entries + 1
        cursors = np.searchsorted(self.keys, term_ids * stride)
        while len(cursors):
            order = np.argsort(query_ids * stride + self.keys[cursors] % stride)
            query_ids = query_ids[order]
            cursors = cursors[order]
            term_ids, entry_ids = np.divmod(self.keys[cursors], stride)
            group_starts = np.flatnonzero(flag_run_starts(query_ids))
            group_idx = np.cumsum(flag_run_starts(query_ids)) - 1

            # Entries before the pivot cannot reach the threshold, even with maximum term impacts.
            upper_bound = np.cumsum(self.term_max[term_ids])
            upper_bound -= (upper_bound - self.term_max[term_ids])[group_starts][
                group_idx
            ]
            pivot_candidates = np.where(
                upper_bound >= threshold - _SCORE_TOLERANCE, entry_ids, self.n_entries
            )
            pivot = np.minimum.reduceat(pivot_candidates, group_starts)
            up_to_pivot = entry_ids <= pivot[group_idx]

            # Block maxima at the pivot give a tighter upper bound without reading the postings.
            pivot_keys = term_ids * stride + pivot[group_idx]
            block_idx = np.searchsorted(self.block_last_key, pivot_keys)
            should_score = (
                np.add.reduceat(self.block_max[block_idx] * up_to_pivot, group_starts)
                >= threshold - _SCORE_TOLERANCE
            )
            scored_idx = np.flatnonzero(up_to_pivot & should_score[group_idx])
            posting_idx = find_sorted(self.keys, pivot_keys[scored_idx])
            scores = np.bincount(
                group_idx[scored_idx],
                self.impacts[posting_idx] * (posting_idx >= 0),
                len(group_starts),
            )
            hits = scores >= threshold
            results += zip(
                query_ids[group_starts[hits]].tolist(),
                pivot[hits].tolist(),
                scores[hits].tolist(),
            )

            # After pruning, skip to the next block boundary or cursor; the bound cannot rise sooner.
            next_boundary = np.where(
                up_to_pivot, self.block_last_key[block_idx] % stride + 1, entry_ids
            )
            next_entry = np.where(
                should_score,
                pivot + 1,
                np.minimum.reduceat(next_boundary, group_starts),
            )
            next_entry = np.maximum(entry_ids, next_entry[group_idx])
            is_active = next_entry < self.n_entries
            query_ids = query_ids[is_active]
            cursors = np.searchsorted(
                self.keys, (term_ids * stride + next_entry)[is_active]
            )
        return results


def build_bm25_index(
    entry_ids: np.ndarray,
    terms: np.ndarray,
    k1: float = 1.2,
    b: float = 0.75,
    block_size: int = 16,
) -> BlockMaxIndex:
    """Build an index from (zero-based entry ID, term hash) pairs, one per term occurrence.

    Impacts are normalised by each entry's score against itself. A score is therefore the fraction of
    an entry's BM25 weight matched by the query, so one threshold works for entries of any length.
    """
    lengths = np.bincount(entry_ids)
    stride = len(lengths) + 1
    vocabulary, terms = np.unique(terms, return_inverse=True)
    sentinel_keys = np.arange(1, len(vocabulary) + 1) * stride - 1
    keys, term_freq = np.unique(
        np.append(terms * stride + entry_ids, sentinel_keys), return_counts=True
    )
    terms, entry_ids = np.divmod(keys, stride)
    non_sentinel = entry_ids < len(lengths)

    doc_freq = np.bincount(terms) - 1
    idf = np.log1p((len(lengths) - doc_freq + 0.5) / (doc_freq + 0.5))
    saturation = k1 * (1 - b + b * np.append(lengths, 1) / lengths.mean())
    impacts = (
        non_sentinel
        * idf[terms]
        * term_freq
        * (k1 + 1)
        / (term_freq + saturation[entry_ids])
    )
    impacts[non_sentinel] /= np.bincount(entry_ids, impacts)[entry_ids[non_sentinel]]

    list_starts = np.flatnonzero(flag_run_starts(terms))
    block_starts = np.flatnonzero(
        (np.arange(len(keys)) - list_starts[terms]) % block_size == 0
    )
    prefilter = np.zeros(8 << len(vocabulary).bit_length(), bool)
    prefilter[vocabulary.view(np.int64) & len(prefilter) - 1] = True
    return BlockMaxIndex(
        n_entries=len(lengths),
        terms=vocabulary,
        screen=prefilter,
        term_max=np.maximum.reduceat(impacts, list_starts),
        keys=keys,
        impacts=impacts,
        block_last_key=keys[np.append(block_starts[1:], len(keys)) - 1],
        block_max=np.maximum.reduceat(impacts, block_starts),
    )
