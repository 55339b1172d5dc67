"""Approximate aggregations and membership tests using probabilistic sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from tallyshelf.functions.text import rtrim_column
from tallyshelf.schemas import CLIENT_KEY, MONEY

# 2^15 registers give a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15
# Gives a rank error of about 0.02%.
_KLL_K = 16_384

# Four keys per 64-bit word, with five bits each, give a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5


def client_sketches(fact: DataFrame) -> DataFrame:
    """Compute the sale count and a HyperLogLog sketch of the clients for each country and month."""
    sketch = hll_sketch_agg(xxhash64(*CLIENT_KEY), _HLL_LG_CONFIG_K)
    return fact.groupBy("country", "sale_month").agg(
        count("*").alias("sale_count"), sketch.alias("clients")
    )


def estimate_distinct_clients(sketches: DataFrame) -> DataFrame:
    """Merge ``client_sketches`` into distinct client estimates per month, per country and overall."""
    level = (
        when(isnull("country"), "all")
        .when(isnull("sale_month"), "country")
        .otherwise("month")
    )
    return (
        sketches.rollup("country", "sale_month")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            hll_sketch_estimate(hll_union_agg("clients")).alias("client_estimate"),
        )
        .select(level.alias("level"), "*")
    )


def estimate_gross_quantiles(
    fact: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate gross amount percentiles per country with a KLL sketch. Each result is an observed amount.

    The sketch stores integer cents, since ``percentile_approx`` would convert the amounts to floating point.
    """
    sketch = kll_sketch_agg_bigint((col("brutto_value") * 100).cast("bigint"), _KLL_K)
    quantiles = kll_sketch_get_quantile_bigint(
        sketch, lit([percentile / 100 for percentile in percentiles])
    )
    return (
        fact.groupBy("country")
        .agg(count("*").alias("sale_count"), quantiles.alias("quantiles"))
        .select("*", posexplode("quantiles").alias("position", "cents"))
        .select(
            "country",
            get(lit(list(percentiles)), "position").alias("pct"),
            "sale_count",
            (col("cents").cast("decimal(20,0)") / 100).cast(MONEY).alias("gross"),
        )
    )


def estimate_best_sellers(sales: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the most frequent books in staged sales in one pass, using a fixed-size frequent-items sketch.

    Every book with at least ``min_share`` of the rows is reported, and none with less than half of that. The
    sketch's error is below a fifth of ``min_share``, so the threshold is set midway between those two bounds.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(20 / min_share)
    return (
        sales.select(rtrim_column("book_id").alias("book_id"))
        .filter("book_id != ''")
        .selectExpr(
            f"approx_top_k(book_id, {top_k}, {max_items_tracked}) AS top",
            "count(*) AS total_rows",
        )
        .select(inline("top").alias("book_id", "rows_estimate"), "total_rows")
        .filter(col("rows_estimate") >= 0.75 * min_share * col("total_rows"))
    )


def _word(num_words: int) -> Column:
    return pmod(xxhash64("sales_id"), lit(num_words)).alias("word")


def _bloom_bit_mask() -> Column:
    positions = [
        f"int(shiftright(xxhash64(1, sales_id), {6 * i}) & 63)"
        for i in range(_BITS_PER_KEY)
    ]
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))


def build_id_bloom_filter(fact: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the sale ids, as a table of 64-bit words.

    All bits of an id fall in one word (Putze, Sanders and Singler, 2007). The filter is built by an aggregation
    and probed by a join, so it never has to fit on one machine.
    """
    num_words = fact.count() // _KEYS_PER_WORD + 1
    num_words_col = lit(num_words).cast("bigint").alias("words")
    return fact.groupBy(_word(num_words)).agg(
        bit_or(_bloom_bit_mask()).alias("bits"), num_words_col
    )


def probe_id_bloom_filter(sales: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Test each staged sale id against a filter from ``build_id_bloom_filter``. False means it is definitely new."""
    (num_words,) = bloom_filter.select("words").first() or (1,)
    id_counts = sales.groupBy(rtrim_column("sales_id").alias("sales_id")).agg(
        count("*").alias("row_count")
    )
    missing_bits = _bloom_bit_mask().bitwiseAND(bitwise_not(zeroifnull("bits")))
    return (
        id_counts.filter("sales_id != ''")
        .select("*", _word(num_words))
        .join(bloom_filter, "word", "left")
        .select("sales_id", "row_count", (missing_bits == 0).alias("maybe_stored"))
    )
