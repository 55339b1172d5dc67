"""Binary vector codes using iterative quantisation (ITQ; Gong and Lazebnik, 2011), with a Hamming-space index."""

from dataclasses import dataclass

import numpy as np

CODE_BITS = 256
CODE_WORDS = CODE_BITS // 64
MAX_TABLES = 256
_ROTATION_ITERATIONS = 20
_NUM_PROBES = 2000


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit length in double precision, avoiding overflow and underflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.int64)


def _hamming_distances(xor_codes: np.ndarray) -> np.ndarray:
    return np.bitwise_count(xor_codes.view(np.uint64)).sum(axis=1, dtype=int)


def fit_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = _ROTATION_ITERATIONS
) -> np.ndarray:
    """Fit the ITQ rotation for centred points by alternating binarisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2)).Q
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class Quantiser:
    """Encodes unit vectors as sign bits after subtracting ``mean`` and applying ``projection``."""

    mean: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> "Quantiser":
        """Fit on unit vectors. Each rotation yields one bit per dimension, so low-dimensional input needs several."""
        mean = sample.mean(axis=0)
        centred = sample - mean
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
        rotations = [
            fit_rotation(centred @ components, rng)
            for _ in range(-(-CODE_BITS // components.shape[1]))
        ]
        return cls(mean, components @ np.hstack(rotations)[:, :CODE_BITS])

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of ``CODE_WORDS`` integers."""
        return _pack_bits((unit_vectors - self.mean) @ self.projection > 0)


@dataclass(frozen=True)
class HammingTables:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012). Table ``t`` is keyed by the bits of ``masks[t]``.

    Two codes are a candidate pair if they collide in any table and their Hamming distance is at most ``radius``.
    """

    masks: np.ndarray
    radius: int

    @classmethod
    def calibrate(
        cls,
        xor_codes: np.ndarray,
        key_bits: int,
        recall: float,
        rng: np.random.Generator,
    ):
        """Build the fewest tables that reach the target ``recall`` on code pairs, given the XOR of each pair.

        Keys are disjoint substrings of a random permutation of the code bits, and a new permutation is drawn when
        one is exhausted. Keys are shortened if ``MAX_TABLES`` tables cannot reach the target.
        """
        radius = int(_hamming_distances(xor_codes).max()) + CODE_BITS // 32
        for num_bits in range(key_bits, 0, -1):
            keys_per_code = CODE_BITS // num_bits
            permutations = [
                rng.permutation(CODE_BITS)[: keys_per_code * num_bits]
                for _ in range(-(-MAX_TABLES // keys_per_code))
            ]
            selected_bits = np.zeros((MAX_TABLES, CODE_BITS), bool)
            np.put_along_axis(
                selected_bits,
                np.reshape(permutations, (-1, num_bits))[:MAX_TABLES],
                True,
                axis=1,
            )
            masks = _pack_bits(selected_bits)
            collides = np.array([~(xor_codes & mask).any(axis=1) for mask in masks])
            indices_at_recall = np.flatnonzero(
                np.logical_or.accumulate(collides).mean(axis=1) >= recall
            )
            if len(indices_at_recall):
                return cls(masks[: indices_at_recall[0] + 1], radius)
        return cls(np.zeros((1, CODE_WORDS), np.int64), CODE_BITS)

    def first_retrieved(
        self, xor_codes: np.ndarray, table_ids: np.ndarray
    ) -> np.ndarray:
        """Return the indices of candidate pairs whose first collision is in the table given by ``table_ids``."""
        candidates = np.flatnonzero(_hamming_distances(xor_codes) <= self.radius)
        retrieved = [candidates[:0]]
        for table_id, mask in enumerate(self.masks):
            if not len(candidates):
                break
            collides = ~(xor_codes[candidates] & mask).any(axis=1)
            retrieved.append(candidates[collides & (table_ids[candidates] == table_id)])
            candidates = candidates[~collides]
        return np.concatenate(retrieved)


def fit_index(
    sample: np.ndarray, threshold: float, key_bits: int, recall: float, seed: int
) -> tuple[Quantiser, HammingTables]:
    """Fit the quantiser on 80% of a sample of two or more unit vectors, and calibrate the tables on the rest.

    Calibration uses synthetic neighbours, made by rotating held-out vectors towards other vectors until the cosine
    similarity to the original equals ``threshold``. These are the hardest pairs to retrieve.
    """
    rng = np.random.default_rng(seed)
    holdout_mask = np.arange(len(sample)) % 5 == 0
    quantiser = Quantiser.fit(sample[~holdout_mask], rng)
    probes = rng.choice(sample[holdout_mask], _NUM_PROBES)
    orthogonal = rng.choice(sample, _NUM_PROBES) + 1e-3 * rng.standard_normal(
        probes.shape
    )
    orthogonal -= (orthogonal * probes).sum(axis=1, keepdims=True) * probes
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    neighbours = threshold * probes + np.sqrt(1 - threshold**2) * orthogonal
    xor_codes = quantiser.encode(probes) ^ quantiser.encode(neighbours)
    return quantiser, HammingTables.calibrate(xor_codes, key_bits, recall, rng)
