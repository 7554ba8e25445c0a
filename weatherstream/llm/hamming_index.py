"""Binary hash codes for vectors, and the multi-index each task builds over its shard of codes."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from weatherstream.llm.batches import spans_to_indices

_ROTATION_STEPS = 20
_ANGLE_STEPS = 512


@dataclass(frozen=True)
class Hasher:
    """Encodes a vector as one bit per column of `directions`: the sign of their inner product."""

    directions: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int, seed: int = 0) -> "Hasher":
        """Learn rotations by iterative quantisation (Gong and Lazebnik, 2011).

        Each rotation aligns the sample with the vertices of a hypercube to minimise quantisation
        error. Multiple rotations are concatenated if `bits` exceeds the vector dimension. Vectors
        aren't centred, so the normalised Hamming distance estimates the angle on which their
        inner product depends.
        """
        if bits <= 0 or bits % 64:
            raise ValueError("bits must be a positive multiple of 64")
        rng = np.random.default_rng(seed)
        n_dims = sample.shape[1]
        unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        rotations = []
        for offset in range(0, bits, n_dims):
            width = min(n_dims, bits - offset)
            rotation = np.linalg.qr(rng.standard_normal((n_dims, width)))[0]
            for _ in range(_ROTATION_STEPS):
                # Add the previous rotation to determine directions the sample leaves unconstrained.
                target = unit_vectors.T @ np.sign(unit_vectors @ rotation) + rotation
                u, _, vt = np.linalg.svd(target, full_matrices=False)
                rotation = u @ vt
            rotations.append(rotation)
        return cls(np.hstack(rotations))

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return bit-packed binary codes, one row of bytes per vector."""
        return np.packbits(vectors @ self.directions > 0, axis=1)


class RadiusRule:
    """Maps an angle to a Hamming radius that is exceeded with probability at most `miss_prob`.

    Each bit differs with probability angle / pi, so the distance is approximately binomial.
    """

    def __init__(self, bits: int, miss_prob: float):
        flips = np.arange(bits + 1)
        flip_prob = np.linspace(0, 1, _ANGLE_STEPS + 1)[1:-1, None]
        log_binom = np.array([math.log(math.comb(bits, k)) for k in flips])
        pmf = np.exp(
            log_binom
            + flips * np.log(flip_prob)
            + (bits - flips) * np.log1p(-flip_prob)
        )
        self._radii = np.append(
            (pmf.cumsum(axis=1) < 1 - miss_prob).sum(axis=1).clip(max=bits), bits
        )

    def radius(self, cosine: float) -> int:
        """Return the Hamming radius for the given cosine similarity."""
        flip_prob = math.acos(min(1.0, max(-1.0, cosine))) / math.pi
        return int(self._radii[min(int(flip_prob * _ANGLE_STEPS), _ANGLE_STEPS - 1)])


class MultiIndex:
    """Multi-index hashing with one table per code substring (Norouzi, Punjani and Fleet, 2012).

    If two codes differ in fewer than `tables * (r + 1)` bits, then by the pigeonhole principle
    at least one of their substrings differs in at most r bits.
    """

    def __init__(self, codes: np.ndarray, substring_bits: int):
        if substring_bits not in (8, 16):
            raise ValueError("substrings have 8 or 16 bits")
        self._substring = np.dtype(f"u{substring_bits // 8}")
        self._words = np.ascontiguousarray(codes.view(np.uint64).T)
        substrings = codes.view(self._substring)
        self._tables = substrings.shape[1]
        self._table_starts = np.arange(self._tables) << substring_bits
        buckets = (substrings + self._table_starts).ravel()
        self._rows = np.argsort(buckets, kind="stable") // self._tables
        self._sizes = np.bincount(buckets, minlength=self._tables << substring_bits)
        self._starts = np.cumsum(self._sizes) - self._sizes
        popcounts = np.bitwise_count(np.arange(2**substring_bits))
        self._rings = [
            np.flatnonzero(popcounts == count) for count in range(substring_bits + 1)
        ]

    def probe(self, code: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Look up the substrings of `code` with 0, 1, 2, ... bits flipped.

        Each step yields the newly found row indices, their Hamming distances from `code`, and
        the radius up to which the search is now exhaustive.
        """
        seen = np.zeros(self._words.shape[1], bool)
        for n_flips, masks in enumerate(self._rings):
            buckets = (
                (code.view(self._substring) ^ masks[:, None]) + self._table_starts
            ).ravel()
            hit = np.zeros_like(seen)
            hit[
                self._rows[
                    spans_to_indices(self._starts[buckets], self._sizes[buckets])
                ]
            ] = True
            new_rows = np.flatnonzero(hit & ~seen)
            seen |= hit
            diff_bits = (
                self._words.take(new_rows, axis=1) ^ code.view(np.uint64)[:, None]
            )
            distances = np.bitwise_count(diff_bits).sum(axis=0, dtype=np.int32)
            yield new_rows, distances, self._tables * (n_flips + 1) - 1
