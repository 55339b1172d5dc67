"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def children(self) -> list[str]:
        """Return the sorted names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def parquet_row_groups(self) -> list[int]:
        """Return the row count of each row group in this Parquet file."""
        parquet = self._spark._jvm.org.apache.parquet.hadoop
        reader = parquet.ParquetFileReader.open(
            parquet.util.HadoopInputFile.fromPath(self._path, self._fs.getConf())
        )
        try:
            return [row_group.getRowCount() for row_group in reader.getRowGroups()]
        finally:
            reader.close()

    def write_new_text(self, text: str) -> None:
        self.write_new_bytes(text.encode())

    def write_new_bytes(self, content: bytes) -> None:
        """Create this file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = Location(self._spark, f"{self.uri}.{uuid.uuid4().hex}.draft")._path
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.uri)

    def _make_child(self, prefix: str) -> "Location":
        child = Location(self._spark, f"{self.uri}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(child._path)
        return child

    def child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._make_child(prefix)
        self._fs.deleteOnExit(child._path)
        return child.uri

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        child = self._make_child(prefix)
        try:
            yield child.uri
        finally:
            self._fs.delete(child._path, True)
