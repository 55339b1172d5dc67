"""Deterministic pseudo-random column expressions.

Each value is a hash of the seed, a salt and the row key. Unlike ``rand``, it does not depend on partitioning
or row order, so a retried task produces the same values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, get, lit, pmod, xxhash64

from tallyshelf.functions.text import MAX_ID


def random_int_between(
    low: int, high: int, key_col: str, seed: int, salt: str
) -> Column:
    """Return a uniformly distributed integer from ``low`` to ``high``, inclusive."""
    return pmod(xxhash64(lit(f"{seed}/{salt}"), key_col), lit(high - low + 1)) + low


def random_choice(choices: Sequence[str], key_col: str, seed: int, salt: str) -> Column:
    """Return an element of ``choices``, sampled uniformly."""
    return get(
        lit(list(choices)),
        random_int_between(0, len(choices) - 1, key_col, seed, salt).cast("int"),
    )


def permute_id(key_col: str, seed: int) -> Column:
    """Apply a collision-free pseudo-random permutation to row numbers in the range 1 to ``MAX_ID``.

    ``MAX_ID`` is prime and 5 does not divide ``MAX_ID - 1``, so both the linear map and the fifth power are
    permutations modulo ``MAX_ID``.
    """
    modulus = lit(MAX_ID)
    factor = pmod(xxhash64(lit(f"{seed}/factor")), modulus - 1) + 1
    offset = pmod(xxhash64(lit(f"{seed}/offset")), modulus)
    base = (col(key_col) * factor + offset) % modulus
    square = base * base % modulus
    return square * square % modulus * base % modulus + 1
