"""Load tokenizer files from the ``tokenizers`` library and use them for fast, exact encoding inside Spark tasks."""

import json
import os
import re
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyshelf.llm.arrays import to_binary_array, flatten_binary_array

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

_MAX_CACHE_BYTES = 64 << 20
_BYTES_PER_CACHE_ENTRY = 160
_WORDS_PER_CALL = 256
# A sentinel word that rarely occurs in real text. Its token ids delimit words that are encoded together.
_MARKER = " \x01"

# Tokenizer steps that are known to process the two sides of every ``split_words`` boundary independently.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def _get_pipeline_steps(
    definition: dict, step_key: str, sequence_key: str
) -> list[dict]:
    step = definition.get(step_key)
    return step.get(sequence_key, [step]) if step else []


def _encodes_words_independently(definition: dict) -> bool:
    pre_tokenizers = _get_pipeline_steps(definition, "pre_tokenizer", "pretokenizers")
    return (
        any(
            splitter.items() <= first.items()
            for first in pre_tokenizers[:1]
            for splitter in _WORD_SPLITTERS
        )
        and all(
            step in _LOCAL_NORMALIZERS
            for step in _get_pipeline_steps(definition, "normalizer", "normalizers")
        )
        and not definition["model"].get("dropout")
        and not any(
            token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in definition["added_tokens"]
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. It is serialized with each task, so executors do not need the tokenizer file.

    ``by_words`` is true if encoding each word separately, with its leading whitespace, gives the same token ids as
    encoding the whole text.
    """

    definition: str = field(repr=False)
    size: int
    by_words: bool

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        definition = Path(path).read_text(encoding="utf-8")
        size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(
            definition, size, _encodes_words_independently(json.loads(definition))
        )

    @classmethod
    def named(cls, file_name: str, folder: str | None = None) -> "Vocabulary":
        """Load ``file_name`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name))

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian integer type that holds every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Unpack binary values holding ``id_type`` arrays into a flat array of token ids and per-value offsets."""
        data, offsets = flatten_binary_array(packed)
        return data.view(self.id_type), offsets // self.id_type.itemsize

    def require_id(self, token_id: int) -> None:
        if not 0 <= token_id < self.size:
            raise ValueError(
                f"id {token_id} is outside the vocabulary of {self.size} ids"
            )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words, and return the dictionary-encoded words and each text's offset into them.

    A text is split before each space or line feed that is guaranteed not to follow other whitespace, and before each
    period or comma that follows a lowercase ASCII letter.
    """
    data, offsets = flatten_binary_array(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-1] = (data == 0x20) | (data == 0x0A)
    is_start[1:] &= data > 0x20
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1, E2 or E3.
    is_start[2:] &= data[:-1] != 0xC2
    is_start[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_start[before_punct + 1] = (data[before_punct] >= ord("a")) & (
        data[before_punct] <= ord("z")
    )
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return to_binary_array(data, starts).view(
        pa.large_string()
    ).dictionary_encode(), np.searchsorted(starts, offsets)


class Encoder:
    """Encodes text without added special tokens, truncation or padding, using a bounded cache of encoded words.

    *Packed* ids are the raw bytes of an array of the vocabulary's ``id_type``.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._marker = self._tokenizer.encode(_MARKER, add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            np.array(encoding.ids, self._vocabulary.id_type).tobytes()
            for encoding in encodings
        ]

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode words as one marker-delimited text, which takes a third of the time of encoding them separately."""
        (packed,) = self._encode_each([_MARKER.join([*words, ""])])
        ids = np.frombuffer(packed, self._vocabulary.id_type)
        end_offsets = (
            np.flatnonzero(np.isin(ids, self._marker[-1:])) + 1
        ) * ids.itemsize
        if len(end_offsets) != len(words):
            return self._encode_each(words)
        marker_bytes = len(self._marker) * ids.itemsize
        return [
            packed[start : end - marker_bytes]
            for start, end in pairwise([0, *end_offsets.tolist()])
        ]

    def _learn(self, words: list[str]) -> None:
        # Only words with leading whitespace and no trailing whitespace are tokenized independently of the marker.
        joinable = [
            word for word in words if word[0] in " \n" and not word[-1].isspace()
        ]
        standalone = list(set(words).difference(joinable))
        for group, encode_fn in (
            (joinable, self._encode_together),
            (standalone, self._encode_each),
        ):
            for start in range(0, len(group), _WORDS_PER_CALL):
                batch = group[start : start + _WORDS_PER_CALL]
                self._known.update(zip(batch, encode_fn(batch)))
        self._known_bytes += _BYTES_PER_CACHE_ENTRY * len(words) + 2 * sum(
            map(len, words)
        )

    def encode_words(self, distinct_words: pa.Array) -> pa.Array:
        """Return the packed ids of each distinct word. Only cache misses are sent to the tokenizer."""
        if self._known_bytes > _MAX_CACHE_BYTES:
            self.forget()
        words = distinct_words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, words)), pa.large_binary())
        cache_misses = words[np.asarray(cached_ids.is_null())].tolist()
        self._learn(cache_misses)
        new_ids = pa.array(list(map(self._known.get, cache_misses)), pa.large_binary())
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, each followed by ``end_id``, and the per-text offsets."""
        if self._vocabulary.by_words:
            words, text_offsets = split_words(texts)
            ids, word_offsets = self._vocabulary.unpack(
                self.encode_words(words.dictionary).take(words.indices)
            )
            offsets = word_offsets[text_offsets]
        else:
            ids, offsets = self._vocabulary.unpack(
                pa.array(self._encode_each(texts.to_pylist()), pa.large_binary())
            )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return the encoder for ``vocabulary``, cached per process so that later tasks reuse it."""
    return Encoder(vocabulary)
