"""Sliding-window SimHash fingerprints and Hamming block keys, built from Spark expressions.

Features are word bigrams; with unigrams, frequent words would make unrelated windows look
similar. Bit i of a fingerprint is set if a majority of the window's feature hashes have bit i
set. All 64 counts are computed in parallel by a tree of bitwise adders, which Spark compiles to
about five machine instructions per feature.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations, count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

BITS = 64
MAX_WIDTH = 48

_SIZE_GROWTH_FACTOR = 1.5
_COUNTER_BITS = MAX_WIDTH.bit_length()
_FEATURES_PER_METHOD = 24


class WindowShape(NamedTuple):
    """A sliding window of `width` features that advances by `stride` words."""

    width: int
    stride: int

    @property
    def least_words(self) -> int:
        """Minimum passage length, in words, that contains a full window at any offset."""
        return self.width + self.stride


def choose_window_shapes(lengths: Iterable[int]) -> list[WindowShape]:
    """Return ascending window shapes for passage `lengths` in words; similar lengths share one."""
    shapes: list[WindowShape] = []
    for length in sorted(lengths):
        if not shapes or length >= _SIZE_GROWTH_FACTOR * shapes[-1].least_words:
            width = min(3 * length // 4, MAX_WIDTH)
            shapes.append(WindowShape(width, min(length - width, MAX_WIDTH // 3)))
            if width == MAX_WIDTH:
                break
    return shapes


def window_fingerprints(texts: DataFrame, shapes: Sequence[WindowShape]) -> DataFrame:
    """Return one row per sliding window over the `words` array, for each of the `shapes`.

    `words` is replaced by the window's `width`, `start` word index and `fingerprint`.
    """
    passthrough_cols = [name for name in texts.columns if name != "words"]
    bigrams_sql = f"transform({_range_sql('size(words) - 1')}, i -> xxhash64(words[i], words[i + 1]))"
    shapes_sql = ", ".join(
        f"struct({width} AS width, {stride} AS stride)" for width, stride in shapes
    )
    starts_sql = _range_sql("size(hashes) - width + 1", "stride")
    windows = (
        texts.selectExpr(*passthrough_cols, f"{bigrams_sql} AS hashes")
        .selectExpr("*", f"inline(array({shapes_sql}))")
        .selectExpr(
            *passthrough_cols, "hashes", "width", f"explode({starts_sql}) AS start"
        )
    )
    return _with_majority_fingerprint(windows).select(
        *passthrough_cols, "width", "start", "fingerprint"
    )


def with_block_keys(windows: DataFrame, n_blocks: int, flips: int) -> DataFrame:
    """Emit a row with a join `key` per `fingerprint` block and set of up to `flips` flipped bits.

    If two fingerprints differ in fewer than `n_blocks * (flips + 1)` bits, some block differs in
    at most `flips` bits, so an unflipped key of one matches a key of the other. Keys also encode
    `width`, since only windows of the same shape are comparable.
    """
    variants = []
    for block in range(n_blocks):
        low_bit = BITS * block // n_blocks
        bits = [1 << bit for bit in range(BITS * (block + 1) // n_blocks - low_bit)]
        for flipped in (
            subset for n in range(flips + 1) for subset in combinations(bits, n)
        ):
            variants.append(
                f"struct({low_bit} AS low, {sum(bits)}L AS mask, {sum(flipped)}L AS flip)"
            )
    exploded = windows.selectExpr("*", f"inline(array({', '.join(variants)}))")
    block_sql = "(shiftright(fingerprint, low) & mask) ^ flip"
    key = expr(f"shiftleft({block_sql}, 12) | shiftleft(low, 6) | width")
    return exploded.withColumn("key", key).drop("low", "mask", "flip")


def _with_majority_fingerprint(windows: DataFrame) -> DataFrame:
    """Add `fingerprint`, the strict bitwise majority of the `width` `hashes` beginning at `start`.

    The counters are bit-sliced: one long holds binary digit d of all 64. They are initialised
    with a bias so that a majority carries into the most significant digit.
    """
    passthrough_cols = windows.columns
    msb = _COUNTER_BITS - 1
    bias = f"{2**msb - 1} - shiftright(width, 1)"
    digits = [
        f"if(getbit({bias}, {digit}) = 1, -1L, 0L)" for digit in range(_COUNTER_BITS)
    ]
    for batch_start in range(0, MAX_WIDTH, _FEATURES_PER_METHOD):
        terms = [[digit] for digit in digits]
        terms[0] += [
            f"if({offset} < width, coalesce(get(hashes, start + {offset}), 0L), 0L)"
            for offset in range(batch_start, batch_start + _FEATURES_PER_METHOD)
        ]
        windows, sums = _reduce_with_adders(windows, passthrough_cols, terms)
        digits = [f"digit_{digit}" for digit in range(_COUNTER_BITS)]
        # A generator makes Spark codegen start a new method. The JVM won't JIT-compile huge methods.
        fields_sql = ", ".join(
            f"{total} AS {name}" for total, name in zip(sums, digits)
        )
        windows = windows.selectExpr(
            *passthrough_cols, f"inline(array(struct({fields_sql})))"
        )
    return windows.withColumn("fingerprint", col(digits[msb]))


def _reduce_with_adders(
    df: DataFrame, passthrough_cols: Sequence[str], terms: list[list[str]]
) -> tuple[DataFrame, list[str]]:
    """Reduce each digit's `terms` to a single term using layers of 3:2 carry-save adders."""
    aliases = (f"term_{index}" for index in count())
    while any(len(digit_terms) > 1 for digit_terms in terms):
        columns = [
            {next(aliases): term for term in digit_terms} for digit_terms in terms
        ]
        layer = reduce(operator.or_, columns)
        df = df.selectExpr(
            *passthrough_cols, *(f"{term} AS {name}" for name, term in layer.items())
        )
        terms = [[] for _ in range(len(columns) + 1)]
        for digit, digit_terms in enumerate(map(list, columns)):
            digit_terms += ["0L"] * (len(digit_terms) == 2)
            while len(digit_terms) >= 3:
                a, b, c, *digit_terms = digit_terms
                terms[digit].append(f"{a} ^ {b} ^ {c}")
                terms[digit + 1].append(f"({a} & {b}) | (({a} | {b}) & {c})")
            terms[digit] += digit_terms
        terms.pop()
    return df, [digit_terms[0] for digit_terms in terms]


def _range_sql(limit: str, step: str = "1") -> str:
    return f"if({limit} > 0, sequence(0, {limit} - 1, {step}), array())"
