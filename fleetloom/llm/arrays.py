"""Vectorized text operations on flat NumPy arrays, avoiding Python loops over words or bytes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LEADING_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer, where string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from the UTF-8 bytes of an Arrow string or binary array, treating nulls as empty strings."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower_ascii(self) -> "Texts":
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract the given byte ranges of ``data`` as separate strings."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def words(self, word_mask: np.ndarray | None = None) -> "Words":
        """Split into words, defined as runs of bytes selected by ``word_mask``. Split on ASCII whitespace by default."""
        if word_mask is None:
            word_mask = (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in ``texts``. String ``i`` contains the words at ``offsets[i]:offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte chunks."""
        padded = np.concatenate([self.texts.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(
            windows[self.starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_chunks)
        offset = 8 * concat_ranges(np.ones_like(long_word_idx), n_chunks)
        chunks = (
            windows[self.starts[word_idx] + offset]
            & _LEADING_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        np.add.at(hashes, word_idx, mix64(mix64(chunks) + offset.view(np.uint64)))
        return hashes + lengths.view(np.uint64) * _GOLDEN_GAMMA


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def odd_multipliers(seed: int, *shape: int) -> np.ndarray:
    """Generate pseudo-random odd multipliers that are deterministic across machines and NumPy versions."""
    counters = np.arange(1, np.prod(shape) + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return (mix64(counters * _GOLDEN_GAMMA) | np.uint64(1)).reshape(shape)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each complete sliding window of ``ngram_size`` consecutive values."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngrams = hashes[:n_ngrams]
    for offset in range(1, ngram_size):
        ngrams = (ngrams ^ (ngrams >> np.uint64(29))) * _GOLDEN_GAMMA + hashes[
            offset : offset + n_ngrams
        ]
    return mix64(ngrams)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row in each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def first_occurrences(values: np.ndarray | pa.Array) -> np.ndarray:
    """Return, for each element, the index of the first occurrence of its value."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.flatnonzero(differs_from_previous(np.maximum.accumulate(codes)))[codes]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
