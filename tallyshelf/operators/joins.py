"""Join helpers that handle skewed keys or use a Bloom filter to reduce the number of shuffled rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

_BITS_PER_KEY = 3
# This load factor gives a false positive rate of about 1%.
_KEYS_PER_WORD = 4
# A higher load factor would give a false positive rate above 50%.
MAX_KEYS_PER_WORD = 32
_MAX_BLOOM_WORDS = 1 << 20
# Spark broadcasts smaller lookup tables automatically.
_MIN_BLOOM_KEYS = 2_000


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: str | None = None,
) -> DataFrame:
    """Join on ``keys`` and the optional SQL condition ``where`` in a way that lets Spark split skewed partitions.

    Adaptive query execution splits a skewed join partition across tasks, but only if both sides come directly
    from a shuffle and no later step relies on the join's partitioning. That usually does not hold here: the right
    side was just aggregated by the same keys, so Spark reuses its partitioning and a hot key, such as a best
    seller, ends up in one task. Adding a hash of the keys to the join condition gives the join its own
    partitioning, and makes the sort compare numbers instead of strings.

    No broadcast hint is applied. Spark broadcasts a side only if its size is below the session's threshold.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Join keys appear once, taken from the left side.
    """
    left_types, right_types = (
        [side.schema[key].dataType.simpleString() for key in keys]
        for side in (left, right)
    )
    if left_types != right_types:
        raise TypeError(
            f"the keys {list(keys)} would hash differently as {left_types} and as {right_types}"
        )
    key_hash = expr(f"xxhash64({', '.join(keys)})")
    right_aliases = {key: f"_right_{key}" for key in ("_hash", *keys)}
    conditions = [f"{key} = {alias}" for key, alias in right_aliases.items()] + (
        [f"({where})"] if where else []
    )
    right = right.withColumn("_hash", key_hash).withColumnsRenamed(right_aliases)
    joined = left.withColumn("_hash", key_hash).join(
        right, expr(" AND ".join(conditions)), how
    )
    return joined.drop("_hash", *right_aliases.values())


def _bits(key: str) -> Column:
    bit_exprs = [
        f"shiftleft(1L, int(xxhash64({key}, {salt}) & 63))"
        for salt in range(_BITS_PER_KEY)
    ]
    return expr(" | ".join(bit_exprs))


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: str, words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``lookup`` and rows that cannot match.

    The lookup keys are aggregated into a blocked Bloom filter: a table of 64-bit ``words``, in which each key sets a
    few bits of one word. Pass a composite key as comma-separated column names.
    """
    word_index = expr(f"pmod(xxhash64({key}), {words})")
    bitmask = _bits(key)
    bloom_filter = broadcast(
        lookup.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def _bloom_word_count(lookup: DataFrame, min_keys: int = 0) -> int:
    """Size the filter for a materialized ``lookup``. Return 0 if it is below ``min_keys`` or would saturate it."""
    num_keys = lookup.count()
    if not min_keys <= num_keys <= MAX_KEYS_PER_WORD * _MAX_BLOOM_WORDS:
        return 0
    return min(num_keys // _KEYS_PER_WORD + 1, _MAX_BLOOM_WORDS)


def bloom_prefilter(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefilter ``df`` before an exact join, keeping rows whose ``keys`` are in ``lookup`` plus any false positives."""
    words = _bloom_word_count(lookup)
    return split_by_bloom_filter(df, lookup, ", ".join(keys), words)[0] if words else df


def bloom_filtered_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    where: str | None = None,
) -> DataFrame:
    """Run ``skew_join`` with a materialized ``lookup`` that matches few rows but may be too large to broadcast.

    Only the rows that pass a size-bounded Bloom filter are shuffled for the exact join. If ``lookup`` would saturate
    the filter, it is joined directly. The result is the same either way. ``df`` may be scanned twice.
    """
    if not (words := _bloom_word_count(lookup, _MIN_BLOOM_KEYS)):
        return skew_join(df, lookup, keys, how, where)
    candidates, unmatched = split_by_bloom_filter(df, lookup, ", ".join(keys), words)
    joined = skew_join(candidates, lookup, keys, how, where)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )
