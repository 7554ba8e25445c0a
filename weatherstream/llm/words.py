"""Words and runs of words as 64-bit keys, for work inside tasks."""

import numpy as np
import xxhash

# Shifts and factors of the SplitMix64 finaliser.
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def split_words(text: str) -> list[bytes]:
    """What stands between ASCII white space, in UTF-8, with A to Z in lower case."""
    return text.encode().lower().split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """A key for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_shingles(keys: np.ndarray, size: int) -> np.ndarray:
    """A key for each run of `size` consecutive words, given the keys of the words."""
    runs = keys
    for later in range(1, size):
        for shift, factor in _MIXING_STEPS:
            runs = (runs ^ (runs >> np.uint64(shift))) * np.uint64(factor)
        runs = runs[:-1] + keys[later:]
    return runs
