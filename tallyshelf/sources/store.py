"""Versioned Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, and Spark cannot overwrite a table that it is reading. Rows are therefore always
written to a new folder, and a small versioned JSON manifest lists the folders that make up each table::

    <root>/_versions/0000000007.json
    <root>/sales_fact/<write id>/part=202401/*.parquet

If only some of a folder's files have been replaced, the manifest lists the remaining files instead.

A transaction is committed when its manifest is created. Until then readers see the previous version, and a
crash leaves only unreferenced folders behind. Files are never modified or deleted, so a DataFrame stays valid
after later commits. A store supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, substring_index
from pyspark.sql.types import StructType

from tallyshelf.session import create_empty_df
from tallyshelf.sources.files import Location
from tallyshelf.sources.scratch import new_scratch_path

# Merge factor for tiered compaction: this many writes in one tier are merged into one write in the next.
MERGED_APPENDS = 4
# Old versions and data from aborted transactions stay on disk, so use a codec with a high compression ratio.
_CODEC = "zstd"


@dataclass(frozen=True)
class Table:
    """A table definition. If ``partition_by`` is set, each value of that column is stored in its own folder."""

    name: str
    schema: StructType
    partition_by: str | None = None

    def partition(self) -> Column:
        """Return a row's partition name: the value itself if it is an integer, otherwise a path-safe hash."""
        value = f"CAST({self.partition_by} AS string)"
        return expr(rf"if({value} RLIKE r'^-?[0-9]{{1,19}}\z', {value}, md5({value}))")

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition names of the rows in ``df``."""
        return {name for (name,) in df.select(self.partition()).distinct().collect()}


@dataclass(frozen=True)
class PendingWrite:
    """The rows and folders of a write that no table references yet."""

    rows: DataFrame
    folders: dict[str, str | None]


def source_file_path() -> Column:
    """Return the source file of a row read from partition folders, as ``Transaction.replace_files`` expects it."""
    return substring_index("_metadata.file_path", "/", -4)


def _version_file(spark: SparkSession, root: str, version: int) -> Location:
    return Location(spark, f"{root}/_versions/{version:010d}.json")


class Snapshot:
    """A read-only view of one version of a store. ``notes`` holds the progress metadata recorded by jobs."""

    def __init__(self, spark: SparkSession, root: str, version: int):
        self.spark = spark
        self.root = root
        self.version = version
        manifest = (
            json.loads(_version_file(spark, root, version).read_text())
            if version
            else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables: dict[str, dict[str, str | None]] = manifest.get("tables", {})

    def _partition_folders(self, folder: str) -> dict[str, str]:
        names = Location(self.spark, f"{self.root}/{folder}").children()
        return {
            f"{folder}/{name}": name.removeprefix("part=")
            for name in names
            if name.startswith("part=")
        }

    def _contents(self, folder: str) -> list[str]:
        names = Location(self.spark, f"{self.root}/{folder}").children()
        return [f"{folder}/{name}" for name in names if not name.startswith(("_", "."))]

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def is_partitioned(self, table: Table) -> bool:
        """Return whether all rows are in partition folders. Adopted external files are not until they are rewritten."""
        return (
            table.partition_by is not None
            and None not in self._tables[table.name].values()
        )

    def folders(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the table's folders, optionally pruned to those that may contain rows of ``partitions``."""
        return [
            folder if ":" in folder else f"{self.root}/{folder}"
            for folder, partition in self._tables[table.name].items()
            if partitions is None or partition is None or partition in partitions
        ]

    def partitions(self, table: Table) -> Counter[str]:
        """Return the non-empty partitions and the number of writes that each one spans."""
        writes = {
            (name, folder.split("/")[1])
            for folder, name in self._tables[table.name].items()
            if name is not None
        }
        return Counter(name for name, _ in writes)

    def partitions_changed_since(self, previous: "Snapshot", table: Table) -> set[str]:
        """Return the partitions that were written or cleared since the ``previous`` snapshot."""
        changed_entries = (
            self._tables[table.name].items() ^ previous._tables[table.name].items()
        )
        return {partition for _, partition in changed_entries if partition is not None}

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally restricted to the given partitions."""
        df = self._read_folders(table, self.folders(table, partitions))
        if partitions is not None and not self.is_partitioned(table):
            return df.filter(table.partition().isin(list(partitions)))
        return df

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(*folders)


class Transaction(Snapshot):
    """The uncommitted next version of a store. Reads include the transaction's own writes."""

    def create(self, table: Table, adopt: str | None = None) -> None:
        """Create the table if it does not exist.

        If ``adopt`` is given, the table starts with the data at that external Parquet path, which is read in place
        and never modified. Missing columns are read as null.
        """
        if not self.has(table):
            self._tables[table.name] = (
                {Location(self.spark, adopt).uri: None} if adopt else {}
            )

    def drop(self, name: str) -> None:
        """Drop the table if it exists."""
        self._tables.pop(name, None)

    def draft(self, table: Table, df: DataFrame) -> PendingWrite:
        """Write rows in the table's layout, so they can be inspected before ``adopt_partitions`` adds any of them."""
        folders = self._write(table, df)
        return PendingWrite(
            self._read_folders(table, [f"{self.root}/{folder}" for folder in folders]),
            folders,
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows and return them as read back from storage, so that later steps avoid recomputing them."""
        pending = self.draft(table, df)
        self._tables[table.name].update(pending.folders)
        return pending.rows

    def append_merging(
        self,
        table: Table,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Like ``append``, with tiered compaction for an unpartitioned table that grows indefinitely.

        Recent appends are periodically merged, with ``merge_fn`` applied to their rows. After n appends the
        table has O(log n) folders, and no row has been rewritten more than O(log n) times.
        """
        appended_df = self.append(table, df)
        counter_key = f"appends_to_{table.name}"
        self.notes[counter_key] = append_count = self.notes.get(counter_key, 0) + 1
        num_to_merge = 1
        while append_count % MERGED_APPENDS == 0:
            append_count //= MERGED_APPENDS
            num_to_merge += MERGED_APPENDS - 1
        if num_to_merge > 1:
            recent_df = self._read_folders(table, self.folders(table)[-num_to_merge:])
            older_entries = dict(list(self._tables[table.name].items())[:-num_to_merge])
            self._tables[table.name] = older_entries | self._write(
                table, merge_fn(recent_df).hint("rebalance")
            )
        return appended_df

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating it if necessary."""
        self._tables[table.name] = self._write(table, df)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[str]
    ) -> None:
        """Overwrite the given partitions, clearing any that have no rows in ``df``. Other partitions are unchanged."""
        pending = self.draft(table, df)
        if unexpected := set(pending.folders.values()) - set(partitions):
            raise ValueError(
                f"rows for {table.name} fall outside the named partitions: {sorted(unexpected)}"
            )
        self.adopt_partitions(table, pending, partitions)

    def adopt_partitions(
        self, table: Table, pending: PendingWrite, partitions: Collection[str]
    ) -> None:
        """Replace the given partitions with those of a pending write. Its other partitions stay unreferenced."""
        self.clear_partitions(table, partitions)
        self._tables[table.name] |= {
            folder: name
            for folder, name in pending.folders.items()
            if name in partitions
        }

    def clear_partitions(self, table: Table, partitions: Collection[str]) -> None:
        if not self.is_partitioned(table):
            raise ValueError(f"{table.name} is not laid out in partitions")
        entries = self._tables[table.name]
        self._tables[table.name] = {
            folder: name for folder, name in entries.items() if name not in partitions
        }

    def replace_files(
        self,
        table: Table,
        files: Collection[str],
        rewrite_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace zero or more files of a partitioned table with the result of ``rewrite_fn`` on their rows."""
        entries = dict(self._tables[table.name])
        for folder in {file.rpartition("/")[0] for file in files} & entries.keys():
            partition = entries.pop(folder)
            entries |= dict.fromkeys(self._contents(folder), partition)
        retained = {path: name for path, name in entries.items() if path not in files}
        replaced_df = self._read_folders(
            table, [f"{self.root}/{path}" for path in entries if path not in retained]
        )
        self._tables[table.name] = retained | self._write(
            table, rewrite_fn(replaced_df)
        )

    def compact(self, table: Table, max_writes: int = 8) -> None:
        """Compact any partitions whose files come from more than ``max_writes`` writes."""
        if fragmented := {
            name
            for name, num_writes in self.partitions(table).items()
            if num_writes > max_writes
        }:
            self.replace_partitions(
                table,
                self.read(table, fragmented).hint("rebalance", table.partition_by),
                fragmented,
            )

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._tables[table.name] = {}

    def _write(self, table: Table, df: DataFrame) -> dict[str, str | None]:
        folder = f"{table.name}/{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        df = df.select(*table.schema.names).to(table.schema)
        if table.partition_by is None:
            df.write.parquet(path, compression=_CODEC)
            return {folder: None}
        df.withColumn("part", table.partition()).write.partitionBy("part").parquet(
            path, compression=_CODEC
        )
        return self._partition_folders(folder)

    def _state(self) -> str:
        return json.dumps({"tables": self._tables, "notes": self.notes}, indent=1)


class TableStore:
    """A folder of tables on any file system that Spark can write to. ``root`` defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, root or new_scratch_path(spark, "store")).uri

    def version(self) -> int:
        """Return the latest version number, or 0 if the store has no commits.

        Versions are contiguous, so an exponential search finds it. Listing them would slow down long-running streams.
        """

        def is_missing(version: int) -> bool:
            return not _version_file(self.spark, self.root, version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 4
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the given version, defaulting to the latest."""
        return Snapshot(
            self.spark, self.root, self.version() if version is None else version
        )

    def read(self, table: Table) -> DataFrame:
        """Read the latest version of the table."""
        return self.snapshot().read(table)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a table with ``df``, and return it as read back from storage."""
        table = Table(name, df.schema)
        with self.update() as txn:
            txn.replace(table, df)
        return txn.read(table)

    def obsolete_folders(self) -> list[str]:
        """Return the folders and files that the latest version does not reference.

        They are safe to delete while there are no active readers or writers.
        """
        snapshot = self.snapshot()
        referenced = {path for paths in snapshot._tables.values() for path in paths}
        ancestor_folders = {
            path[:end]
            for path in referenced
            for end, char in enumerate(path)
            if char == "/"
        }

        def find_unreferenced(folder: str) -> Iterator[str]:
            for path in snapshot._contents(folder):
                if path in ancestor_folders:
                    yield from find_unreferenced(path)
                elif path not in referenced:
                    yield f"{self.root}/{path}"

        return [
            path
            for table_name in snapshot._tables
            for path in find_unreferenced(table_name)
        ]

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically when the context exits, or is discarded on an exception.

        Raises ``FileExistsError`` if another writer has committed in the meantime.
        """
        txn = Transaction(self.spark, self.root, self.version())
        initial_state = txn._state()
        yield txn
        if txn._state() != initial_state:
            _version_file(self.spark, self.root, txn.version + 1).write_new_text(
                txn._state()
            )
