"""Read feed files as numbered raw lines, and write tables in the feed format.

A drop folder contains files, or folders of files, whose names start with the feed name (case-insensitive)::

    inbox/7/books.txt
    inbox/7/Sales-0000.txt
    inbox/8/sales/part-00000.txt

Any other file causes the drop to be rejected. Names that start with a dot or an underscore, such as incomplete
uploads, are treated as hidden and skipped with a warning.
"""

import logging
import re
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    expr,
    floor,
    greatest,
    length,
    listagg,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    spark_partition_id,
    url_decode,
    when,
)

from tallyshelf.functions.evaluation import evaluate_once
from tallyshelf.schemas import BOOKS, LINES_SCHEMA, LONG, SALES, TEXT, Feed, schema
from tallyshelf.session import create_empty_df
from tallyshelf.sources.editions import new_edition
from tallyshelf.sources.files import Location
from tallyshelf.sources.records import SPLIT_KEY, read_records
from tallyshelf.sources.scratch import materialize

log = logging.getLogger(__name__)

ROWS_PER_FILE = 500_000
BYTES_PER_FILE = 32 << 20

_CHUNKS_PER_FILE = 256
_DROP_FOLDER_PATTERN = re.compile("(?:drop_id=)?([0-9]+)")
_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")
_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zstd?)$"
_RECORD_PATTERN = r'((?:[^"\r]++|"[^"]*+")*+)\r\n'


def _list_visible_files(spark: SparkSession, folder: str) -> list[str]:
    names = Location(spark, folder).children()
    hidden = {name for name in names if name.startswith(("_", "."))}
    for name in sorted(hidden):
        if not _MARKER_FILE_PATTERN.fullmatch(name):
            log.warning("%s/%s is hidden, and is not read", folder, name)
    return [name for name in names if name not in hidden]


def _is_feed_file(name: str, *feeds: Feed) -> bool:
    return name.lower().startswith(tuple(feed.name for feed in feeds))


def list_drops(
    spark: SparkSession, inbox: str, drop_ids: Collection[int] | None = None
) -> dict[int, str]:
    """Return the folders in ``inbox`` named like ``7`` or ``drop_id=7``, keyed by drop ID.

    If ``drop_ids`` is given, only those drops are included. All other entries are skipped with a warning.
    """
    drops: dict[int, str] = {}
    for name in _list_visible_files(spark, inbox):
        match = _DROP_FOLDER_PATTERN.fullmatch(name)
        if not match or (drop_ids is not None and int(match[1]) not in drop_ids):
            log.warning("%s/%s belongs to no drop, and is not loaded", inbox, name)
        elif drops.setdefault(int(match[1]), f"{inbox}/{name}") != f"{inbox}/{name}":
            raise ValueError(f"{inbox} has several folders for one drop id")
    return drops


def find_drops(
    spark: SparkSession, inbox: str, drop_id: int | None = None
) -> dict[int, str]:
    """Return the drops from ``list_drops``, raising ``FileNotFoundError`` if there are none.

    If ``drop_id`` is given, ``inbox`` itself is treated as that drop's folder.
    """
    if not Location(spark, inbox).exists():
        raise FileNotFoundError(f"{inbox} does not exist")
    drops = list_drops(spark, inbox) if drop_id is None else {drop_id: inbox}
    if not drops:
        raise FileNotFoundError(f"{inbox} has no folder that is named by a drop id")
    return drops


def unknown_files(
    spark: SparkSession, drops: Mapping[int, str]
) -> dict[int, list[str]]:
    """Return the visible files and folders that match neither feed, keyed by drop ID. Drops with none are omitted."""
    unknown_by_drop: dict[int, list[str]] = {}
    for drop_id, folder in drops.items():
        for name in _list_visible_files(spark, folder):
            if _is_feed_file(name, BOOKS, SALES):
                _list_visible_files(spark, f"{folder}/{name}")
            else:
                unknown_by_drop.setdefault(drop_id, []).append(name)
    return unknown_by_drop


def _read_drop(
    spark: SparkSession, drop_id: int, folder: str, names: list[str]
) -> DataFrame:
    folder = Location(spark, folder).uri
    depth = len([segment for segment in folder.split("/") if segment])
    relative_path = regexp_replace("path", f"^(?:[^/]+/+){{{depth}}}", "")
    records = read_records(
        spark, [f"{folder}/{name}" for name in names], separator="\n"
    )
    return records.withColumns(
        {
            "drop_id": lit(drop_id).cast(LONG),
            "file_name": url_decode(replace(relative_path, lit("+"), lit("%2B"))),
            # The text source passes bytes through without decoding them.
            "value": col("value").cast("binary"),
        }
    )


def read_lines(spark: SparkSession, drops: Mapping[int, str], feed: Feed) -> DataFrame:
    """Read the raw lines of one feed's files from the given drop folders, numbered from 1 within each file.

    Large files are read in parallel. A line number is the line's position within its split plus the line count
    of the preceding splits of the same file.
    """
    drop_dfs = []
    for drop_id, folder in drops.items():
        if names := [
            name
            for name in Location(spark, folder).children()
            if _is_feed_file(name, feed)
        ]:
            drop_dfs.append(_read_drop(spark, drop_id, folder, names))
    if not drop_dfs:
        return create_empty_df(spark, LINES_SCHEMA)

    records = materialize(reduce(DataFrame.union, drop_dfs), f"{feed.name}-lines")
    file_window = Window.partitionBy("drop_id", "path")
    preceding_lines = F.sum("lines").over(file_window.orderBy("split_start")) - col(
        "lines"
    )
    # The text source strips a UTF-8 byte order mark (BOM). The lines then total three bytes less than the file size,
    # or two if the last line has no LF. Restore the BOM so that header validation can detect it.
    bom_stripped = (col("file_size") - F.sum("bytes").over(file_window)).isin(
        2, 3
    ) & ~col("path").rlike(_COMPRESSED_FILE_PATTERN)
    splits = (
        records.groupBy("drop_id", *SPLIT_KEY, "file_size")
        .agg(
            count("*").alias("lines"),
            F.min("position").alias("first"),
            F.sum(length("value") + 1).alias("bytes"),
        )
        .select(
            "drop_id",
            *SPLIT_KEY,
            (preceding_lines - col("first") + 1).alias("shift"),
            bom_stripped.alias("lost_mark"),
        )
    )
    return records.join(
        materialize(splits, "splits"), ["drop_id", *SPLIT_KEY]
    ).selectExpr(
        "drop_id",
        "file_name",
        "position + shift AS line_no",
        "if(lost_mark AND position + shift = 1, concat(X'EFBBBF', value), value) AS line_bytes",
    )


def _format_record(feed: Feed) -> Column:
    """Build a tab-delimited record, quoting only fields that contain a tab, a quote or a line break."""
    fields = [
        expr(
            rf"""if({name} RLIKE r'[\t"\r\n]', '"' || replace({name}, '"', '""') || '"', nvl({name}, ''))"""
        )
        for name in feed.columns
    ]
    return concat_ws("\t", *fields)


def _write_with_headers(
    indexed_df: DataFrame,
    feed: Feed,
    folder: str,
    partition_cols: list[str],
    rows_per_file: int,
) -> None:
    """Write records as text files, prepending the header to the first row of each file.

    ``row_index`` must count from 0 within each task and output folder, as it identifies those first rows.
    """
    header = when(
        col("row_index") % rows_per_file == 0, f"{feed.header}\r\n"
    ).otherwise("")
    lines = indexed_df.select(*partition_cols, concat(header, "record").alias("value"))
    lines.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        *partition_cols
    ).text(folder, lineSep="\r\n")


def write_feed(
    df: DataFrame, feed: Feed, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write UTF-8 files with a header and CRLF line endings to a new folder, without a shuffle.

    Spark's CSV writer would change the data: it rewrites line breaks inside fields and quotes a leading ``#``.
    """
    index_in_task = monotonically_increasing_id() % (1 << 33)
    # Without the generator, Spark would index in-memory rows at planning time, before distributing them to tasks.
    indexed_df = df.select(
        evaluate_once(_format_record(feed)).alias("record")
    ).withColumn("row_index", index_in_task)
    _write_with_headers(indexed_df, feed, folder, [], rows_per_file)


def export_batches(
    df: DataFrame,
    feed: Feed,
    folder: str,
    rows_per_file: int = ROWS_PER_FILE,
    bytes_per_file: int = BYTES_PER_FILE,
) -> str:
    """Replace the export in ``folder`` with a new edition, partitioned by ``batch_id``, and return its path.

    Files use the ``write_feed`` format and are limited to ``rows_per_file`` rows and roughly ``bytes_per_file`` bytes.
    Spark can only limit files by row count, so records are first concatenated into chunks of equal weight, where a
    record's weight is its byte size with a minimum that enforces the row limit. Large batches are written in parallel.
    """
    num_writers = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer_id = (
        pmod("batch_id", lit(num_writers)) + spark_partition_id()
    ) % num_writers
    chunks_per_file = max(1, min(_CHUNKS_PER_FILE, rows_per_file, bytes_per_file >> 16))
    chunk_bytes = bytes_per_file // chunks_per_file
    chunk_rows = rows_per_file // chunks_per_file
    weight = greatest(octet_length("record") + 2, lit(-(-chunk_bytes // chunk_rows)))
    writer_window = Window.partitionBy("batch_id", "writer").orderBy("writer")
    preceding_weight = (
        F.sum(weight).over(writer_window.rowsBetween(Window.unboundedPreceding, 0))
        - weight
    )
    indexed_df = (
        df.select(
            "batch_id",
            _format_record(feed).alias("record"),
            writer_id.cast("int").alias("writer"),
        )
        .repartitionById(num_writers, "writer")
        .withColumn("chunk", floor(preceding_weight / chunk_bytes))
        .groupBy("batch_id", "writer", "chunk")
        .agg(listagg("record", "\r\n").alias("record"))
        .withColumn("row_index", row_number().over(writer_window) - 1)
        .sortWithinPartitions("batch_id", "row_index")
    )
    with new_edition(df.sparkSession, folder) as edition:
        _write_with_headers(indexed_df, feed, edition, ["batch_id"], chunks_per_file)
    return edition


def read_exported_records(spark: SparkSession, edition: str) -> DataFrame:
    """Read the exact text of each record written by ``export_batches``, excluding headers.

    A quoted field may span lines, so each file is read by a single task. The writer limits the file size.
    """
    if not any(
        name.startswith("batch_id=") for name in Location(spark, edition).children()
    ):
        return create_empty_df(spark, schema(batch_id=LONG, record_text=TEXT))
    files = spark.read.schema(schema(value=TEXT, batch_id=LONG)).text(
        edition, wholetext=True
    )
    records = posexplode(regexp_extract_all("value", lit(_RECORD_PATTERN))).alias(
        "place", "record_text"
    )
    return files.select("batch_id", records).filter("place > 0").drop("place")
