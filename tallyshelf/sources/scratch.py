"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are materialized as Parquet. This truncates their lineage, survives executor loss, enables
column pruning in later steps, and gives Spark accurate size statistics, so that it broadcasts them only when
they are actually small.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tallyshelf.sources.files import Location

_run_folders: WeakKeyDictionary[SparkContext, dict[str, str]] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(
        Location(spark, f"file:{tempfile.gettempdir()}").child_until_exit("tallyshelf")
    )
    return context.getCheckpointDir()


def _get_run_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared checkpoint folder, creating it on first use."""
    checkpoint_dir = get_checkpoint_dir(spark)
    folder_cache = _run_folders.setdefault(spark.sparkContext, {})
    if checkpoint_dir not in folder_cache:
        folder_cache[checkpoint_dir] = Location(spark, checkpoint_dir).child_until_exit(
            "tallyshelf"
        )
    return folder_cache[checkpoint_dir]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    return f"{_get_run_folder(spark)}/{label}-{uuid.uuid4().hex}"


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that it is computed only once."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on context exit so that streams do not accumulate scratch tables."""
    with Location(
        rows.sparkSession, _get_run_folder(rows.sparkSession)
    ).temporary_child(label) as folder:
        yield _write_and_read(rows, f"{folder}/rows")
