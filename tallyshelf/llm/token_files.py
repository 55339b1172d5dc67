"""Store token ids as Arrow files of fixed-length sequences, which a trainer can memory-map for random access.

The output folder contains ``part-*.arrow`` files in the Arrow IPC file format: a stream of uncompressed record batches,
followed by a footer with their offsets. Each row is one sequence:

- ``input_ids`` and ``attention_mask``: fixed-size lists. The mask is false for padding, which occurs only in the last
  sequence of a file.
- ``doc_ids`` and ``doc_offsets``: the documents that start in the sequence, and their start offsets. A document may
  span multiple sequences, but never multiple files.

The ``_manifest`` Parquet table lists each file with its size and global token offset. It is written last, so a folder
without a manifest is incomplete.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from tallyshelf.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_segment_ids,
    split_batches_by_size,
    flatten_list_array,
)
from tallyshelf.llm.frames import column, map_batches, sanitize_text
from tallyshelf.llm.id_format import IdFormat
from tallyshelf.llm.vocabulary import Vocabulary, encoder_for
from tallyshelf.operators.ordering import with_running_total
from tallyshelf.sources.files import Location
from tallyshelf.sources.scratch import materialize

MANIFEST = "_manifest"
SEQUENCES_PER_BATCH = 256
_FILE_STATS_SCHEMA = "file string, n_documents long, n_tokens long, n_sequences long"


def _resolve_file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if folder.startswith("file:") or "://" not in folder:
        return pyarrow.fs.LocalFileSystem(use_mmap=True), folder.removeprefix(
            "file://"
        ).removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


@dataclass(frozen=True)
class _Documents:
    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def joined(cls, chunks: list["_Documents"]) -> "_Documents":
        return cls(
            pa.concat_arrays([chunk.doc_ids for chunk in chunks]),
            np.concatenate([chunk.ids for chunk in chunks]),
            np.concatenate([chunk.lengths for chunk in chunks]),
        )

    def as_sequences(self, sequence_length: int, pad_id: int) -> pa.Table:
        padded_ids = np.pad(
            self.ids, (0, -len(self.ids) % sequence_length), constant_values=pad_id
        )
        mask = np.pad(
            np.ones(len(self.ids), bool), (0, len(padded_ids) - len(self.ids))
        )
        doc_starts = lengths_to_offsets(self.lengths)[:-1]
        list_offsets = np.searchsorted(
            doc_starts, np.arange(0, len(padded_ids) + 1, sequence_length)
        )
        return pa.table(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(
                    pa.array(padded_ids), sequence_length
                ),
                "attention_mask": pa.FixedSizeListArray.from_arrays(
                    pa.array(mask), sequence_length
                ),
                "doc_ids": to_list_array(self.doc_ids, list_offsets),
                "doc_offsets": to_list_array(
                    (doc_starts % sequence_length).astype(np.int32), list_offsets
                ),
            }
        )


def _group_into_files(
    chunks: Iterator[_Documents], tokens_per_file: int
) -> Iterator[_Documents]:
    buffer: list[_Documents] = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(len(buffered.ids) for buffered in buffer) >= tokens_per_file:
            yield _Documents.joined(buffer)
            buffer = []
    if buffer:
        yield _Documents.joined(buffer)


def _write_file(sequences: pa.Table, folder: str, file_name: str) -> None:
    """Write to a hidden temporary file and then rename it, so that task retries are idempotent."""
    fs, root = _resolve_file_system(folder)
    temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, sequences.schema
    ) as writer:
        writer.write_table(sequences, max_chunksize=SEQUENCES_PER_BATCH)
    fs.move(temp_path, f"{root}/{file_name}")


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    sequence_length: int = 2048,
    pad_id: int = 0,
    tokens_per_file: int = 1 << 23,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize every text, append ``end_id`` and write the token ids in ascending order of the integer ``id_column``.

    Returns the manifest. ``folder`` must be empty or new, and accessible to executors through ``pyarrow.fs``.
    The texts are shuffled once, to range-partition them by document id. Each task then encodes and writes its own
    files, buffering one at a time: a file is flushed soon after it reaches ``tokens_per_file``.

    A null or empty text is encoded as just ``end_id``, and a long text spans as many sequences as it needs. Rows with
    a null id sort last. Rows with duplicate ids are all written, ordered by text. Empty input produces an empty
    manifest. Other columns are ignored.
    """
    vocabulary.require_id(end_id)
    vocabulary.require_id(pad_id)
    spark = docs_df.sparkSession
    target = Location(spark, folder)
    if target.children():
        raise FileExistsError(f"{folder} is not empty")
    folder = target.uri
    fs, root = _resolve_file_system(folder)
    fs.create_dir(root)

    def encode_batch(batch: pa.RecordBatch) -> _Documents:
        ids, offsets = encoder_for(vocabulary).encode(batch["text"], end_id)
        # Copy the document ids, because a view would keep the batch's texts in memory.
        return _Documents(pa.concat_arrays([batch["doc_id"]]), ids, np.diff(offsets))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for file_index, docs in enumerate(
            _group_into_files(
                map(encode_batch, split_batches_by_size(batches)), tokens_per_file
            )
        ):
            file_name = (
                f"part-{TaskContext.get().partitionId():08d}-{file_index:06d}.arrow"
            )
            sequences = docs.as_sequences(sequence_length, pad_id)
            _write_file(sequences, folder, file_name)
            yield [
                [file_name],
                [len(docs.lengths)],
                [len(docs.ids)],
                [sequences.num_rows],
            ]

    sort_key = col("doc_id").asc_nulls_last()
    sorted_df = (
        docs_df.select(
            column(id_column).cast("long").alias("doc_id"),
            sanitize_text(text_column).alias("text"),
        )
        # Include a text prefix so that a heavily duplicated id can be split across partitions.
        .repartitionByRange(sort_key, substring("text", 1, 32)).sortWithinPartitions(
            sort_key, "text"
        )
    )
    file_stats_df = materialize(
        map_batches(sorted_df, write_partition, _FILE_STATS_SCHEMA), "token-files"
    )
    manifest_df = with_running_total(file_stats_df, [], ["file"], col("n_tokens"))
    first_token = (col("running") - col("n_tokens")).alias("first_token")
    manifest_df.select(*file_stats_df.columns, first_token).write.parquet(
        f"{folder}/{MANIFEST}/files"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, with its name, its document, token and sequence counts, and its global token offset."""
    return spark.read.schema(f"{_FILE_STATS_SCHEMA}, first_token long").parquet(
        f"{folder}/{MANIFEST}/files"
    )


def read_documents(
    spark: SparkSession, folder: str, id_format: IdFormat = IdFormat.LIST
) -> DataFrame:
    """Read the documents in ``folder`` as ``doc_id``, ``start`` (the global token offset) and ``ids``."""
    folder = Location(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        fs, root = _resolve_file_system(folder)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{entry['file']}") as source:
                (sequences,) = (
                    pa.ipc.open_file(source).read_all().combine_chunks().to_batches()
                )
            ids = (
                sequences["input_ids"]
                .flatten()
                .filter(sequences["attention_mask"].flatten())
            )
            doc_offsets, list_offsets = flatten_list_array(sequences["doc_offsets"])
            doc_starts = (
                offsets_to_segment_ids(list_offsets)
                * sequences["input_ids"].type.list_size
                + doc_offsets
            )
            documents = id_format.column(
                ids.to_numpy(), np.append(doc_starts, len(ids))
            )
            yield [
                sequences["doc_ids"].flatten(),
                entry["first_token"] + doc_starts,
                documents,
            ]

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files_df = (
        read_manifest(spark, folder)
        .select("file", "first_token")
        .repartition(num_partitions)
    )
    return map_batches(
        files_df, read_partition, f"doc_id long, start long, ids {id_format.value}"
    )


class SequenceReader:
    """Random access to the sequences in a folder, for use in training. Local files are memory-mapped."""

    def __init__(self, folder: str):
        self._files, self._root = _resolve_file_system(folder)
        manifest = pyarrow.parquet.read_table(
            f"{self._root}/{MANIFEST}/files", filesystem=self._files
        ).sort_by("file")
        self._names = manifest["file"].to_pylist()
        self._bounds = lengths_to_offsets(manifest["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return the token ids and attention mask of one sequence, as views into the file."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        file_index = np.searchsorted(self._bounds, index, side="right") - 1
        batch_index, row = divmod(
            int(index - self._bounds[file_index]), SEQUENCES_PER_BATCH
        )
        with self._files.open_input_file(
            f"{self._root}/{self._names[file_index]}"
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(batch_index)
        return batch["input_ids"][row].values, batch["attention_mask"][row].values
