"""MinHash signatures and a sequential Bayesian test for pruning candidate pairs."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

from weatherstream.llm.words import hash_shingles, split_words, hash_words

SIGNATURE_TYPE = np.dtype("<u2")

_SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their sets of `shingle_words`-word
    shingles is at least `percent`. The false negative budget, `miss_probability`, is split evenly
    between LSH banding, where it determines the number of bands, and signature comparison, which
    processes `batch_hashes` hashes at a time.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-5
    band_hashes: int = 6
    batch_hashes: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "percent lies between 0 and 100, miss_probability between 0 and 1"
            )

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands needed to meet the false negative budget at the threshold."""
        collision_prob = (self.percent / 100) ** self.band_hashes
        return math.ceil(
            math.log(self.miss_probability / 2) / math.log1p(-collision_prob)
        )

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the set of word shingles in `text`.

        A text shorter than `shingle_words` has a single shingle, or none if it has no words.
        """
        words = split_words(text)
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )

    def are_similar(self, left: set, right: set) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def shingle_keys(self, text: str) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the shingles in `text`."""
        word_hashes = hash_words(split_words(text))
        hashes = np.sort(
            hash_shingles(word_hashes, min(self.shingle_words, len(word_hashes)))
        )
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def signature(self, keys: np.ndarray) -> np.ndarray:
        """Compute the signature: each hash function's minimum over `keys`, reduced to 16 bits."""
        multipliers, offsets = self._hash_functions
        high_bits = (keys >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(high_bits), _SHINGLES_PER_STEP):
            hashes = high_bits[start : start + _SHINGLES_PER_STEP, None] * multipliers
            hashes += offsets
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return (min_hashes ^ (min_hashes >> 16)).astype(SIGNATURE_TYPE)

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the candidate `pairs` (row indices into `signatures`) that remain after pruning.

        Implements BayesLSH-Lite (Satuluri and Parthasarathy, 2012): after each batch of hashes, a
        pair is pruned if its posterior probability of meeting the similarity threshold is too low.
        """
        matches, start = np.zeros(len(pairs), np.int32), 0
        for end, required in self.matches_needed:
            batch = np.ascontiguousarray(signatures[:, start:end])
            is_match = batch.take(pairs[:, 0], axis=0) == batch.take(
                pairs[:, 1], axis=0
            )
            matches += is_match.sum(axis=1, dtype=np.int32)
            pairs = pairs[matches >= required]
            matches = matches[matches >= required]
            start = end
            if not len(pairs):
                break
        return pairs

    def first_shared_band(
        self, signatures: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Return the index of each pair's first matching band, assuming it has at least one."""
        band_matches = np.ones((len(pairs), self.bands), bool)
        for offset in range(self.band_hashes):
            band_values = np.ascontiguousarray(
                signatures[:, offset :: self.band_hashes]
            )
            band_matches &= band_values[pairs[:, 0]] == band_values[pairs[:, 1]]
        return band_matches.argmax(axis=1)

    @cached_property
    def matches_needed(self) -> list[tuple[int, int]]:
        """The cumulative (hashes compared, minimum matches) pruning threshold for each batch.

        With a uniform prior, m matches out of n give the posterior Beta(m + 1, n - m + 1). Its mass
        above the similarity threshold t equals the Binomial(n + 1, t) CDF at m.
        """
        n_hashes = self.bands * self.band_hashes
        t = self.percent / 100
        batch_ends = [*range(self.batch_hashes, n_hashes, self.batch_hashes), n_hashes]
        batch_miss_prob = self.miss_probability / 2 / len(batch_ends)
        thresholds = []
        for n in batch_ends:
            log_terms = (
                math.log(math.comb(n + 1, m)) + m * math.log(t / (1 - t))
                for m in range(n)
            )
            cdf = accumulate(
                math.exp(term + (n + 1) * math.log(1 - t)) for term in log_terms
            )
            thresholds.append((n, sum(prob < batch_miss_prob for prob in cdf)))
        return thresholds

    @cached_property
    def _hash_functions(self) -> tuple[np.ndarray, np.ndarray]:
        shape = (2, self.bands * self.band_hashes)
        multipliers, offsets = np.random.RandomState(0).randint(
            2**32, size=shape, dtype=np.uint32
        )
        return multipliers | 1, offsets
