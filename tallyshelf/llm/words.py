"""Tokenization and shingle hashing for a batch of texts. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyshelf.llm.arrays import lengths_to_offsets, offsets_to_segment_ids


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. The words of text ``i`` are ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        return cls(
            encoded.dictionary,
            codes[is_word],
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.codes)
        )

    def window_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word window starting at each word, truncated at the end of its text."""
        vocabulary = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        positions = (
            np.arange(len(self.codes)) + offsets_to_segment_ids(self.bounds) * width
        )
        padded = np.zeros(len(self.codes) + len(self.bounds) * width, np.uint64)
        padded[positions] = word_hashes[self.codes]
        windows = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            windows += padded[offset : offset + len(windows)] * np.uint64(
                xxhash.xxh3_64_intdigest(b"", offset) | 1
            )
        return windows[positions]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated ``width``-word shingle hashes as a flat array and its offsets.

    ASCII letters are lowercased. A text shorter than ``width`` words yields one shingle; one with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    is_full = words.remaining() >= np.repeat(
        np.minimum(word_counts, width), word_counts
    )
    shingles = words.window_hashes(width)[is_full].view(np.int64)
    offsets = lengths_to_offsets(is_full)[words.bounds]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]
