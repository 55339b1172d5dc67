"""Deterministic sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from tallyshelf.functions.draws import random_int_between
from tallyshelf.operators.joins import skew_join
from tallyshelf.sources.scratch import materialize

_SAMPLE_HASH_RANGE = 2**53
_NUM_BINS = 1024


def stratified_sample(fact: DataFrame, one_in_n: int = 100, seed: int = 1) -> DataFrame:
    """Sample exactly one in ``one_in_n`` sales, rounded up, from each country and month.

    Each sale gets a hash (``lot``) that depends only on its id and the seed, and the lowest hashes are selected.
    A histogram of the hashes determines which bins are needed and their row number offsets, so only the sales in
    those bins are sorted, one bin at a time. Hashes beyond twice the sampling rate share an overflow bin, which in
    practice only small strata need.
    """
    strata_cols = ["country", "sale_month"]
    bin_width = _SAMPLE_HASH_RANGE * 2 // (one_in_n * _NUM_BINS)
    sales = fact.withColumn(
        "lot", random_int_between(0, _SAMPLE_HASH_RANGE - 1, "sales_id", seed, "sample")
    ).withColumn("bin", expr(f"least(lot DIV {bin_width}, {_NUM_BINS})"))
    stratum_window = Window.partitionBy(*strata_cols)
    bins = (
        sales.groupBy(*strata_cols, "bin")
        .agg(count("*").alias("size"))
        .withColumns(
            {
                "before": F.sum("size").over(stratum_window.orderBy("bin"))
                - col("size"),
                "group_rows": F.sum("size").over(stratum_window),
            }
        )
        .withColumn("quota", expr(f"(group_rows + {one_in_n - 1}) DIV {one_in_n}"))
        .filter("before < quota")
    )
    bin_window = Window.partitionBy(*strata_cols, "bin").orderBy("lot", "sales_id")
    return (
        skew_join(sales, materialize(bins, "sample-bins"), [*strata_cols, "bin"])
        .withColumn("draw_no", col("before") + row_number().over(bin_window))
        .filter("draw_no <= quota")
        .select(*strata_cols, "draw_no", "group_rows", "sales_id", "brutto_value")
    )
