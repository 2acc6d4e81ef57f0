"""b-bit MinHash sketches of word shingles (Li and König, "b-Bit minwise hashing", WWW 2010)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfgap.llm.arrays import sizes_to_bounds, distinct, mix64
from shelfgap.llm.words import hash_ngrams, split_words


@dataclass(frozen=True)
class MinHash:
    """When two texts count as near duplicates, and the sketch that finds them.

    A text's set holds its distinct runs of ``shingle_words`` words, with A-Z in lower case; a
    shorter text has its whole sequence of words. Two sets are similar if their intersection has at
    least ``percent`` of their union. Bands are as long as they can be while a pair exactly at that
    threshold is missed with a probability of at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    n_minima: int = 192
    bits: int = 2
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.n_minima * self.bits % 64:
            raise ValueError("Minima of 1, 2, 4 or 8 bits must fill whole 64-bit words")
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingle_words must be positive and percent from 1 to 100")

    @property
    def band_length(self) -> int:
        """The number of minima that two sets must share in a row to become candidates."""
        missed = {
            length: (1 - (self.percent / 100) ** length) ** (self.n_minima // length)
            for length in range(1, self.n_minima + 1)
        }
        return max(
            (length for length in missed if missed[length] <= self.miss_rate), default=1
        )

    @property
    def least_estimate(self) -> float:
        """Five standard errors below the threshold: pairs estimated lower are not confirmed."""
        chance = 2.0**-self.bits
        agreement = chance + (1 - chance) * self.percent / 100
        error = math.sqrt(agreement * (1 - agreement) / self.n_minima) / (1 - chance)
        return self.percent / 100 - 5 * error

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """The full set of a text."""
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def is_similar(self, n_common, n_first, n_second):
        """Whether sets of these sizes reach the threshold; for numbers, arrays or columns."""
        return 100 * n_common >= self.percent * (n_first + n_second - n_common)

    def hashed_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """The sorted 64-bit hashes of the set of each text."""
        words = split_words([text.lower() for text in texts])
        hashes = words.hashes()
        shingles = hash_ngrams(hashes, self.shingle_words)
        return [
            (
                distinct(shingles[start : end - self.shingle_words + 1])
                if end - start >= self.shingle_words
                else hash_ngrams(hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(words.bounds.tolist())
        ]

    def minima(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """For each set, its smallest value under each permutation; zeros for an empty set."""
        values = (np.concatenate(sets) >> 32).astype(np.uint32)
        bounds = sizes_to_bounds([len(hashes) for hashes in sets])
        filled = np.flatnonzero(np.diff(bounds))
        firsts = bounds[filled]
        minima = np.zeros((self.n_minima, len(sets)), np.uint32)
        permuted = np.empty_like(values)
        for row, (factor, mask) in zip(
            minima, mix64(np.arange(self.n_minima)).view(("<u4", 2))
        ):
            np.bitwise_xor(values, mask, out=permuted)
            permuted *= factor | 1
            row[filled] = np.minimum.reduceat(permuted, firsts)
        return minima.T

    def bands(self, minima: np.ndarray) -> np.ndarray:
        """A hash of each band of minima; different bands never share a value by design."""
        used = self.n_minima - self.n_minima % self.band_length
        placed = mix64(minima[:, :used] + (np.arange(used, dtype=np.uint64) << 32))
        return (
            placed.reshape(len(minima), -1, self.band_length).sum(axis=2).view(np.int64)
        )

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """The low ``bits`` of each minimum, packed into 64-bit words."""
        low = (minima & (2**self.bits - 1)).astype(np.uint64)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return (
            (low.reshape(len(minima), -1, len(shifts)) << shifts)
            .sum(axis=2)
            .view(np.int64)
        )

    def estimate(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The similarity that each pair of signatures suggests."""
        differing = (first ^ second).view(np.uint64)
        folded = np.bitwise_or.reduce(
            [differing >> shift for shift in range(self.bits)]
        )
        return self._corrected(
            np.bitwise_count(folded & self._low_bit_mask).sum(axis=1)
        )

    def estimate_column(self, first: str, second: str) -> Column:
        """:meth:`estimate` for two columns of signatures."""
        folded = " | ".join(
            f"shiftrightunsigned(a ^ b, {shift})" for shift in range(self.bits)
        )
        mask = np.uint64(self._low_bit_mask).view(np.int64)
        counts = (
            f"zip_with({first}, {second}, (a, b) -> bit_count(({folded}) & {mask}L))"
        )
        return self._corrected(
            F.expr(f"aggregate({counts}, 0, (total, n) -> total + n)")
        )

    @property
    def _low_bit_mask(self) -> int:
        return sum(1 << shift for shift in range(0, 64, self.bits))

    def _corrected(self, n_differing):
        """Take out the agreement of minima that differ but share their low bits by chance."""
        return 1 - n_differing / (self.n_minima * (1 - 2.0**-self.bits))


def compute_set_digest(hashes: np.ndarray) -> bytes:
    """A 128-bit name for a sorted set of hashes."""
    return xxhash.xxh3_128_digest(hashes)
