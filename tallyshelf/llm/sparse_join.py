"""Join a corpus with a lookup table that matches a small fraction of it, without shuffling the remaining rows.

A lookup table that is too large to broadcast is summarized in a blocked Bloom filter (Putze, Sanders and Singler,
2007): a table of 64-bit words, in which each key sets a few bits of one word. The broadcast threshold caps the number
of words, regardless of the table's size. Rows that the filter rejects skip the shuffle; the rest go to the exact join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, zeroifnull

from tallyshelf.llm.frames import get_broadcast_threshold
from tallyshelf.operators.joins import (
    MAX_KEYS_PER_WORD,
    split_by_bloom_filter,
    skew_join,
)

_BYTES_PER_WORD = 16


def sparse_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    row_bytes: Column | int = 16,
) -> DataFrame:
    """Run ``skew_join`` on ``df`` and the materialized ``lookup_df``, whose rows take ``row_bytes`` each.

    The lookup table's size determines the strategy: a broadcast join, a Bloom-filtered join or, if the filter would
    saturate, an unfiltered join. All three give the same result. ``df`` may be read twice.
    """
    broadcast_threshold = get_broadcast_threshold(df.sparkSession)
    num_keys, size_bytes = lookup_df.agg(
        count("*"), zeroifnull(F.sum(lit(row_bytes)))
    ).first()
    if size_bytes <= broadcast_threshold:
        return skew_join(df, broadcast(lookup_df), [key], how)
    num_words = min(num_keys, broadcast_threshold // _BYTES_PER_WORD)
    if num_keys > MAX_KEYS_PER_WORD * num_words:
        return skew_join(df, lookup_df, [key], how)
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, key, num_words)
    joined_df = skew_join(candidates_df, lookup_df, [key], how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )
