"""Array helpers for use inside tasks. *Bounds* are n + 1 ascending positions that delimit n runs of values."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some twenty times the size of the text that they describe.
SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """The bounds of consecutive runs of these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of its run."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run; 0 for an empty one."""
    return np.diff(lengths_to_offsets(values)[bounds])


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binary values, end to end and not copied, and their bounds."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each run of ``values`` as one binary value, without copying."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, *map(pa.py_buffer, (offsets, values))],
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Each run of ``values`` as one list."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists, end to end, and their bounds."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def iter_slices_by_size(bounds: np.ndarray, size: int) -> Iterator[slice]:
    """Cover the runs with slices that hold about ``size`` values each. A longer run stays whole."""
    cuts = np.flatnonzero(np.diff(bounds[:-1] // size, prepend=-1)).tolist()
    return (slice(*ends) for ends in pairwise([*cuts, len(bounds) - 1]))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Cover ``texts`` with slices of about ``SLICE_BYTES``."""
    return iter_slices_by_size(flatten_binary_array(texts)[1], SLICE_BYTES)


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch], name: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of the column ``name``, so that a task's memory does not depend on text lengths."""
    return (batch[part] for batch in batches for part in iter_text_slices(batch[name]))


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches sorted by the integer ``keys`` so that no group is split, and give the bounds of the groups.

    Unlike a grouped map, this handles thousands of tiny groups per call. Groups must be of bounded size.
    """
    unfinished = None
    for batch in batches:
        if unfinished is not None:
            batch = pa.concat_batches([unfinished, batch])
        changes = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
        starts = np.concatenate([[0], np.flatnonzero(changes) + 1])
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), starts
        unfinished = batch.slice(starts[-1])
    if unfinished is not None:
        yield unfinished, np.array([0, unfinished.num_rows])
