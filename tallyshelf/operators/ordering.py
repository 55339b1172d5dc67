"""Running totals and ranks within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tallyshelf.sources.scratch import materialize


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``weight`` within each group, and the group's ``total``.

    A weight of 1 gives row numbers. ``order_by`` must be unique within each group.

    A window partitioned by ``keys`` would sort each group in a single task. Instead, the rows are evenly
    range-partitioned across group boundaries. Each partition is summed independently and offset by the group's
    total in the preceding partitions.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *keys,
            "_range",
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - col("_weight")
            ).alias("_before"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(offsets, [*keys, "_range"])
        .withColumn("running", col("_before") + F.sum(weight).over(running_window))
        .drop("_range", "_before")
    )
