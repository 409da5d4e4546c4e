"""Vectorized word tokenization and n-gram operations on text batches, using Arrow and NumPy.

Words are delimited by ASCII whitespace: space, tab, LF, vertical tab, form feed and CR.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20
ROW_BYTES = 256

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about `chunk_bytes` bytes each, to bound memory usage."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + ROW_BYTES, dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    return (
        slice(a, b) for a, b in pairwise([0, *boundaries.tolist(), len(texts)]) if a < b
    )


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated string bytes and their offsets, without copying the text."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of `raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_python_strings(values: pa.Array) -> np.ndarray:
    """Convert Arrow strings to Python objects, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(n)` for each n in `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum `values` between consecutive offsets. Empty segments sum to 0."""
    is_non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(is_non_empty), dtype)
    sums[is_non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][is_non_empty], dtype=dtype
    )
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


@dataclass
class Words:
    """Flattened words of a batch of texts. Text i spans `items[offsets[i]:offsets[i + 1]]`."""

    items: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim_whitespace(texts)
        trimmed_or_null = pc.if_else(
            pc.greater(pc.binary_length(trimmed), 0), trimmed, None
        )
        word_lists = pc.ascii_split_whitespace(trimmed_or_null)
        counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(word_lists.flatten().cast(pa.string()), lengths_to_offsets(counts))

    def __len__(self) -> int:
        return len(self.items)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def text_index(self) -> np.ndarray:
        """The index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def encoded(self) -> pa.DictionaryArray:
        return self.items.dictionary_encode()

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.apply(xxhash.xxh3_64_intdigest, np.uint64)

    def apply(self, func: Callable[[bytes], object], dtype) -> np.ndarray:
        """Map `func` over each word's UTF-8 bytes, calling it once per distinct word."""
        vocabulary = to_python_strings(self.encoded.dictionary.cast(pa.binary()))
        values = np.fromiter(map(func, vocabulary), dtype, len(vocabulary))
        return values[self.encoded.indices.to_numpy()]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every `width`-word window that fits within a single text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(self.offsets[:-1], window_counts) + segment_positions(
            window_counts
        )

    def window_hashes(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Compute a 64-bit hash of the words in each window."""
        num_windows = max(len(self) - width + 1, 0)
        hashes = np.zeros(num_windows, np.uint64)
        for offset in range(width):
            hashes *= _HASH_MULTIPLIER
            hashes += self.hashes[offset : offset + num_windows]
        return mix64(hashes[starts])

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a boolean mask of the words covered by any of the given windows."""
        ends = np.zeros(len(self), np.int64)
        ends[starts] = starts + width
        return np.maximum.accumulate(ends) > np.arange(len(self))

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each [start, end) span, joined by single spaces."""
        concatenated = Words(self.items, np.array([0, len(self)])).joined()
        text = raw_bytes(concatenated)[0].tobytes()
        byte_offsets = raw_bytes(self.items)[1] + np.arange(len(self) + 1)
        return map(
            text.__getitem__,
            map(
                slice, byte_offsets[starts].tolist(), (byte_offsets[ends] - 1).tolist()
            ),
        )

    def where(self, mask: np.ndarray) -> "Words":
        return Words(
            self.items.filter(mask),
            lengths_to_offsets(segment_sums(mask, self.offsets)),
        )

    def lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.items)

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(self.lists(), " ")
