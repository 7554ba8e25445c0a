"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    conv,
    get,
    lit,
    pmod,
    sha2,
    substring,
    transform,
    when,
)

from weatherstream.functions.evaluation import let

ROUNDS = 10


def permute(
    digits: Column, radices: Column, key: str, tweak: Column, inverse: bool = False
) -> Column:
    """Map `digits` bijectively to digits with the same `radices`, using `key` and `tweak`.

    Uses an alternating Feistel network whose halves are the digits at even and odd indices. Each
    round adds offsets to one half, modulo each digit's radix, derived from a SHA-256 of the key,
    tweak, round number, radices and other half. Values therefore stay within the domain, and
    subtracting in reverse round order inverts the permutation.
    """
    rounds = list(range(ROUNDS))[:: -1 if inverse else 1]
    sign = -1 if inverse else 1

    def run_round(state: Column, round_num: Column) -> Column:
        other_half = F.filter(state, lambda _, index: (index + round_num) % 2 == 1)
        seed_parts = [lit(key), tweak, round_num, radices, other_half]
        seed = sha2(concat_ws("|", *(part.cast("string") for part in seed_parts)), 256)
        return let(
            seed, lambda seed: _apply_round(state, radices, round_num, seed, sign)
        )

    return aggregate(lit(rounds), digits.cast("array<long>"), run_round)


def _apply_round(
    state: Column, radices: Column, round_num: Column, seed: Column, sign: int
) -> Column:
    def shift_digit(digit: Column, index: Column) -> Column:
        digest = sha2(concat(seed, index.cast("string")), 256)
        offset = conv(substring(digest, 1, 15), 16, 10).cast("long")
        shifted = pmod(digit + sign * offset, get(radices, index))
        return when((index + round_num) % 2 == 0, shifted).otherwise(digit)

    return transform(state, shift_digit)
