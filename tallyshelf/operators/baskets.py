"""Market basket analysis: books bought together. A basket is the set of books that one client buys on one day.

Generating all pairs is quadratic in basket size, which is costly for wholesale orders even if they add nothing to
the result. Only small baskets are therefore self-joined directly. Large baskets are processed via their overlaps,
as in four-cycle enumeration (Chiba and Nishizeki, 1985):

1. A *frequent* book, one that appears in many large baskets, is paired with every other book in those baskets.
2. Large baskets are joined to each other on their infrequent books, which are paired only within the overlaps.
3. An infrequent book has a short list of large baskets. Intersecting two lists gives a candidate pair's exact count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
)

from tallyshelf.operators.joins import skew_join
from tallyshelf.schemas import CLIENT_KEY
from tallyshelf.sources.scratch import materialize

BASKET_KEY = (*CLIENT_KEY, "sale_date")

# A basket with more books than this is large, and a book in more large baskets than this is frequent.
BLOCK_SIZE = 256

_ORDERED_PAIR_EXPRS = (
    "least(book, partner) AS book",
    "greatest(book, partner) AS partner",
)


def _generate_pairs(itemsets: DataFrame, block_size: int) -> DataFrame:
    """Pair each book flagged ``leads`` once with every other book in its ``set``, in blocks spread across tasks."""
    block_counts = itemsets.groupBy("set").agg(
        ceil(count_if("leads") / block_size).alias("rows"),
        ceil(count("*") / block_size).alias("columns"),
    )
    itemsets = skew_join(itemsets, block_counts.filter("rows > 0"), ["set"])
    left = itemsets.filter("leads").selectExpr(
        "set",
        "pmod(xxhash64(book), rows) AS i",
        "explode(sequence(0L, columns - 1)) AS j",
        "book",
    )
    right = itemsets.selectExpr(
        "set",
        "explode(sequence(0L, rows - 1)) AS i",
        "pmod(xxhash64(book), columns) AS j",
        "book AS partner",
        "leads",
    )
    pairs = skew_join(
        left,
        right.hint("merge"),
        ["set", "i", "j"],
        where="book < partner OR NOT leads",
    )
    return pairs.selectExpr(*_ORDERED_PAIR_EXPRS)


def find_basket_overlaps(baskets_by_book: DataFrame) -> DataFrame:
    """Return candidate itemsets such that any two books sharing two ``large`` baskets appear together in one.

    Each itemset is the intersection of a basket with a later one. If a basket's overlaps would generate more pairs
    than all of its shared books together, as with a recurring order, those books form a single itemset instead.
    """
    shared = baskets_by_book.select(
        "book", "large", posexplode("large").alias("place", "basket")
    )
    shared = shared.filter("place < size(large) - 1")
    overlaps = shared.selectExpr(
        "book", "basket", "explode(slice(large, place + 2, size(large))) AS later"
    )
    overlap_sizes = overlaps.groupBy("basket", "later").count().groupBy("basket")
    costs = overlap_sizes.agg(F.sum(expr("count * (count - 1)")).alias("cost")).filter(
        "cost > 0"
    )
    strategies = costs.join(shared.groupBy("basket").count(), "basket")
    strategies = strategies.selectExpr("basket", "cost > count * (count - 1) AS whole")
    set_key = expr("array(basket, if(whole, basket, later))").alias("set")
    return (
        skew_join(overlaps, strategies, ["basket"])
        .select(set_key, "book", lit(True).alias("leads"))
        .distinct()
    )


def _add_large_basket_counts(
    small_pairs: DataFrame, large_items: DataFrame, block_size: int
) -> DataFrame:
    """Count pair co-occurrences across small baskets (``small_pairs``) and large baskets (``large_items``)."""
    flagged_items = large_items.selectExpr(
        "basket AS set", "book", f"large_baskets > {block_size} AS leads"
    )
    infrequent_items = large_items.filter(col("large_baskets") <= block_size)
    baskets_by_book = materialize(
        infrequent_items.groupBy("book").agg(
            sort_array(collect_list("basket")).alias("large")
        ),
        "holders",
    )
    candidate_pairs = _generate_pairs(
        materialize(find_basket_overlaps(baskets_by_book), "overlaps"), block_size
    )
    pairs = (
        small_pairs.union(_generate_pairs(flagged_items, block_size))
        .withColumn("meetings", lit(1))
        .union(candidate_pairs.withColumn("meetings", lit(0)))
        .groupBy("book", "partner")
        .agg(F.sum("meetings").alias("meetings"))
    )
    for side in ("book", "partner"):
        pairs = skew_join(
            pairs, baskets_by_book.toDF(side, f"with_{side}"), [side], "left"
        )
    large_basket_count = (
        "zeroifnull(array_size(array_intersect(with_book, with_partner)))"
    )
    return pairs.selectExpr(
        "book", "partner", f"meetings + {large_basket_count} AS baskets_both"
    )


def _count_pairs(items: DataFrame, block_size: int) -> DataFrame:
    """Return the exact ``baskets_both`` count for every pair sharing two or more baskets, and possibly for others."""
    small_items = items.filter("NOT is_large").select("basket", "book")
    small_pairs = skew_join(
        small_items,
        small_items.toDF("basket", "partner"),
        ["basket"],
        where="book < partner",
    ).drop("basket")
    large_items = items.filter("is_large")
    if large_items.isEmpty():
        return small_pairs.groupBy("book", "partner").agg(
            count("*").alias("baskets_both")
        )
    return _add_large_basket_counts(small_pairs, large_items, block_size)


def find_copurchased_pairs(fact: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return every pair of books that shares at least two baskets, with its lift. The result is exact."""
    items = materialize(fact.select(*BASKET_KEY, "book_id").distinct(), "basket-items")
    surrogate_key = monotonically_increasing_id()
    baskets = items.groupBy(*BASKET_KEY).agg(
        (count("*") > block_size).alias("is_large")
    )
    baskets = materialize(baskets.withColumn("basket", surrogate_key), "baskets")
    items = materialize(
        skew_join(items, baskets, BASKET_KEY).drop(*BASKET_KEY), "numbered-items"
    )
    books = items.groupBy("book_id").agg(
        count("*").alias("baskets"), count_if("is_large").alias("large_baskets")
    )
    books = materialize(
        books.filter("baskets > 1").withColumn("book", surrogate_key), "basket-books"
    )

    pairs = _count_pairs(skew_join(items, books, ["book_id"]), block_size).filter(
        "baskets_both > 1"
    )
    for side in ("book", "partner"):
        book_lookup = books.selectExpr(
            f"book AS {side}", f"struct(book_id, baskets) AS of_{side}"
        )
        pairs = skew_join(pairs, book_lookup, [side])
    a = least("of_book", "of_partner")
    b = greatest("of_book", "of_partner")
    return pairs.select(
        a["book_id"].alias("book_a"),
        b["book_id"].alias("book_b"),
        "baskets_both",
        a["baskets"].alias("baskets_a"),
        b["baskets"].alias("baskets_b"),
        (
            col("baskets_both")
            * float(baskets.count())
            / (a["baskets"].cast("double") * b["baskets"])
        ).alias("lift"),
    )
