"""Partition large groups into tiles of bounded size, so that every pair of members to be compared shares a tile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, when

from tallyshelf.operators.joins import skew_join
from tallyshelf.sources.scratch import materialize


def count_blocks(members_df: DataFrame, block_weight: int, *keys: str) -> DataFrame:
    """Group by ``keys`` and return the number of ``blocks`` needed to hold each group's total ``weight``."""
    return members_df.groupBy(*keys).agg(
        ceil(F.sum("weight") / block_weight).alias("blocks")
    )


def replicate_to_tiles(members_df: DataFrame, block_weight: int) -> DataFrame:
    """Replicate each member ``(group, node, class, weight, ...)`` to every ``tile`` that it belongs to.

    Each group is hash-partitioned into blocks. A tile is either a pair of blocks (``side`` -1 and 1) or a single block
    (``side`` 0). Members of the same class need not be compared. A class that exceeds ``block_weight`` (identified by
    the ``crowd`` column) gets dedicated blocks that are never paired with each other, so its tile count grows linearly
    rather than quadratically with its size.
    """
    members_df = materialize(members_df, "members")
    weights_df = members_df.groupBy("group", "class").agg(
        F.sum("weight").alias("weight")
    )
    weights_df = weights_df.withColumn(
        "crowd", when(col("weight") > block_weight, col("class"))
    )
    block_counts_df = materialize(
        count_blocks(weights_df, block_weight, "group", "crowd"), "parts"
    )

    def block_id_sql(index_sql: str) -> str:
        return f"xxhash64(xxhash64(crowd), {index_sql})"

    oversized_df = block_counts_df.selectExpr(
        "group", "crowd AS class", "crowd", "blocks"
    )
    regular_df = block_counts_df.filter("crowd IS NULL").selectExpr(
        "group", "blocks AS rest_blocks"
    )
    assigned_df = skew_join(
        skew_join(members_df, oversized_df, ["group", "class"], "left"),
        regular_df,
        ["group"],
        "left",
    )
    member_block_sql = block_id_sql("pmod(xxhash64(node), nvl(blocks, rest_blocks))")
    assigned_df = assigned_df.select(
        *members_df.columns, expr(member_block_sql).alias("block")
    )

    blocks_df = block_counts_df.withColumn(
        "number", expr("explode(sequence(0L, blocks - 1))")
    )
    blocks_df = blocks_df.selectExpr(
        "group", f"{block_id_sql('number')} AS block", "crowd"
    )
    other_df = blocks_df.toDF("group", "other", "other_crowd")
    tiles_df = skew_join(
        blocks_df,
        other_df,
        ["group"],
        where="crowd IS NULL OR NOT crowd <=> other_crowd",
    ).selectExpr(
        "group",
        "block",
        "xxhash64(least(block, other), greatest(block, other)) AS tile",
        "int(block > other) - int(block < other) AS side",
    )
    return skew_join(assigned_df, tiles_df, ["group", "block"]).drop("block")
