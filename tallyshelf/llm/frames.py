"""DataFrame helpers shared by the corpus operators for column access, broadcast joins and Python tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyshelf.sources.files import Location
from tallyshelf.sources.scratch import new_scratch_path

BROADCAST_BYTES_CONF = "spark.tallyshelf.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8 << 20

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def pack_row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with intermediate columns."""
    return struct(*map(column, df.columns)).alias("row")


def unpack_row_struct(
    df: DataFrame, overrides: dict[str, Column] | None = None
) -> DataFrame:
    """Reverse ``pack_row_struct``. Each entry in ``overrides`` replaces the column of the same name or is appended."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in (overrides or {}).items()
    }
    return df.select(*columns.values())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum data size, in bytes, that the operators will broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its size is within the ``BROADCAST_BYTES_CONF`` limit.

    This avoids shuffling the corpus when a join affects few of its rows. Larger DataFrames use a shuffle join.
    """
    total_bytes = df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return (
        broadcast(df) if total_bytes <= get_broadcast_threshold(df.sparkSession) else df
    )


def _ship_library(spark: SparkSession) -> None:
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it came from an archive passed to spark-submit, which executors already have.
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    Location(spark, path).write_new_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def prepare_python_tasks(spark: SparkSession) -> None:
    """Make this library importable on the executors and cap the Arrow batch size unless it is already configured.

    Batches are held off-heap, with one copy on each side of every Python step in a task.
    """
    _ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[list]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and convert the column lists it yields to ``schema``."""
    prepare_python_tasks(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            if len(columns[0]):
                yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)
        # Python workers are reused across tasks, and idle workers would otherwise retain their peak memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, spark_schema)
