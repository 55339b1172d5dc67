"""Storage formats for token id columns."""

from enum import Enum

import numpy as np
import pyarrow as pa

from tallyshelf.llm.arrays import to_binary_array, flatten_binary_array, to_list_array


class IdFormat(Enum):
    """Token id storage format. Each member's value is the column's Spark SQL type.

    ``BYTES`` packs ids as little-endian unsigned 32-bit integers. Spark shuffles and hashes them as a single value,
    which is much cheaper than an array, and training code can read them with ``numpy.frombuffer``.
    """

    LIST = "array<int>"
    BYTES = "binary"

    def column(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Build an Arrow array in this format, with one value per slice of ``ids`` delimited by ``offsets``."""
        return (
            to_list_array(ids, offsets)
            if self is IdFormat.LIST
            else to_binary_array(ids.astype("<u4"), offsets)
        )


def to_id_lists(ids: pa.Array) -> pa.Array:
    """Convert a token id column in either format to a list array."""
    if pa.types.is_list(ids.type):
        return ids
    data, byte_offsets = flatten_binary_array(ids)
    return to_list_array(data.view("<i4"), byte_offsets // 4)
