"""NumPy helpers for vectorized text processing on Arrow batches, avoiding per-word Python loops."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit `values`."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given `lengths`, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within its run, for runs with the given `lengths`."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def slice_batches_by_bytes(
    batches: Batches, max_bytes: int = 2**20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split `batches` at row boundaries into slices holding about `max_bytes` of `column` data."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        slice_starts = np.flatnonzero(np.diff(byte_offsets // max_bytes, prepend=-1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def get_column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column by splitting `values` at `offsets`, without copying the values."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_column(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


class WordBatch:
    """A batch of texts tokenized on whitespace, with words indexed consecutively across the batch.

    `counts` and `offsets` hold each text's word count and first word index. `starts` and `ends` hold each word's
    byte range in `data`, and `hashes` holds its hash.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        data, self.byte_offsets = get_column_bytes(texts)
        if lower:
            data = data + (data - np.uint8(ord("A")) < 26) * np.uint8(
                ord("a") - ord("A")
            )
        is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_offsets] = False

        self.data = data
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)
        self.hashes = self._hash_words()

    def windows(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of `n_words` words within a text."""
        text_indices, positions = enumerate_runs(
            np.maximum(self.counts - n_words + 1, 0)
        )
        return text_indices, self.offsets[text_indices] + positions

    def hash_runs(
        self, start_indices: np.ndarray, n_words: int | np.ndarray
    ) -> np.ndarray:
        """Hash `n_words` words from each start index with a polynomial rolling hash, so cost is independent of length."""
        powers = np.cumprod(np.full(len(self.hashes), _GOLDEN_RATIO_64, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(self.hashes), pow(_GOLDEN_RATIO_64, -1, 2**64), np.uint64)
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)]
        )
        return mix64(
            (prefix_sums[start_indices + n_words] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def _hash_words(self) -> np.ndarray:
        """Hash each word by summing its 8-byte chunks, each mixed with the byte count from that chunk to the word's end."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunk_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                chunk_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(
                chunks + remaining_bytes.astype(np.uint64) * np.uint64(_GOLDEN_RATIO_64)
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        word_indices, chunk_indices = enumerate_runs((lengths - 1) // 8)
        chunk_offsets = 8 * (chunk_indices + 1)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            ),
        )
        return mix64(hashes)
