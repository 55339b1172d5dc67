"""Read text files in parallel while tracking record order."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

SPLIT_KEY = ("path", "split_start")


def read_records(
    spark: SparkSession, paths: Sequence[str], separator: str
) -> DataFrame:
    """Read the records of the files under ``paths`` into ``value``, along with their file, split and position.

    Spark divides large files into splits of bounded size, each identified by ``path`` and ``split_start``. Within a
    split, ``position`` increases by one per record. Its values are nondeterministic across scans, so a caller
    that reads the result more than once must materialize it first.
    """
    # Escape special characters, because Spark treats paths as glob patterns.
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    df = spark.read.text(escaped_paths, lineSep=separator, recursiveFileLookup=True)
    return df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("position"),
        "value",
    )
