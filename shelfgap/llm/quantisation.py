"""Iterative quantisation (ITQ) of vectors into binary codes, split into multi-index hashing keys.

See Gong and Lazebnik, "Iterative quantization", CVPR 2011, and Norouzi, Punjani and Fleet, "Fast
search in Hamming space with multi-index hashing", CVPR 2012.
"""

import math
from dataclasses import dataclass

import numpy as np

_BITS_PER_ROTATION = 64
_ITERATIONS = 20
# Buckets per vector in each hash table, chosen to keep random collisions rare.
_CELLS_PER_VECTOR = 16
_BLOCK_ROWS = 512


@dataclass(frozen=True)
class Quantiser:
    """Encodes a unit vector as the sign bits of ``(vector - centre) @ planes``.

    The code is split into keys of ``key_bits`` bits, one per hash table. Codes of similar vectors
    are expected to share at least one key and to be within Hamming distance ``radius``.
    """

    centre: np.ndarray
    planes: np.ndarray
    key_bits: int
    radius: int

    def keys(self, units: np.ndarray) -> np.ndarray:
        """Return one row of hash keys for each unit vector."""
        bits = ((units - self.centre) @ self.planes > 0).reshape(
            len(units), -1, self.key_bits
        )
        return bits @ (1 << np.arange(self.key_bits))


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision. Rows must be finite and non-zero."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_quantiser(
    units: np.ndarray, n_vectors: int, min_cosine: float, recall: float, seed: int = 0
) -> Quantiser:
    """Fit a quantiser to a sample of unit vectors, which may be empty.

    Key length grows logarithmically with ``n_vectors``. The number of hash tables is chosen so that
    a pair exactly at ``min_cosine`` shares a key with probability ``recall``. Enough rotations are
    fitted to supply the bits for all tables, each from its own random initialisation.
    """
    units = _drop_near_duplicate_vectors(units, min_cosine)
    n_rows, n_dimensions = units.shape
    # The mean of a small sample is unreliable, so shrink it towards the origin.
    centre = units.sum(axis=0) / (n_rows + n_dimensions + _BITS_PER_ROTATION)
    centred = units - centre
    components = np.linalg.eigh(centred.T @ centred)[1][:, -_BITS_PER_ROTATION:]

    # Account for centring, which widens the angle between a pair of vectors.
    half_chord = math.sqrt((1 - min_cosine) / 2 / (1 - centre @ centre))
    flip_prob = min(max(2 * math.asin(min(half_chord, 1)) / math.pi, 0.01), 0.5)
    # Cap the key length so that a similar pair matches on each key with at least 5% probability.
    max_key_bits = int(math.log(0.05, 1 - flip_prob))
    key_bits = min((_CELLS_PER_VECTOR * n_vectors + 255).bit_length(), max_key_bits)
    n_bits = key_bits * math.ceil(math.log(1 - recall, 1 - (1 - flip_prob) ** key_bits))

    rng = np.random.default_rng(seed)
    n_rotations = -(-n_bits // components.shape[1])
    projected = centred @ components
    planes = np.hstack(
        [components @ fit_rotation(projected, rng) for _ in range(n_rotations)]
    )
    radius = math.ceil(
        n_bits * flip_prob + 6 * math.sqrt(n_bits * flip_prob * (1 - flip_prob))
    )
    return Quantiser(centre, planes[:, :n_bits], key_bits, radius)


def fit_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit an ITQ rotation to centred points, or return a random one if there are too few points."""
    n_dimensions = projected.shape[1]
    rotation = np.linalg.qr(rng.standard_normal((n_dimensions, n_dimensions)))[0]
    for _ in range(_ITERATIONS if len(projected) > 2 * _BITS_PER_ROTATION else 0):
        u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = u @ vt
    return rotation


def _drop_near_duplicate_vectors(units: np.ndarray, min_cosine: float) -> np.ndarray:
    """Drop near-duplicates of earlier rows so that a large cluster does not bias the centre."""
    is_duplicate = np.zeros(len(units), bool)
    for start in range(0, len(units), _BLOCK_ROWS):
        is_similar = units[start : start + _BLOCK_ROWS] @ units.T >= min_cosine
        is_duplicate[start : start + _BLOCK_ROWS] = np.tril(is_similar, start - 1).any(
            axis=1
        )
    return units[~is_duplicate]
