"""Numpy and Arrow helpers for the batches that one task works on."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ArrowStrings = pa.Array | pa.ChunkedArray

# The rows in which a task emits a vector for `tables.sum_vectors`.
VECTOR_SLICE_SCHEMA = "start int, amounts binary"
_SLICE_LENGTH = 2048

# Longer spans are rare enough to be hashed one by one.
_SHORT_SPAN = 32

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: str) -> bytes:
    """A table for `split_words` that lower-cases A-Z and separates words at the given ASCII characters."""
    source = string.ascii_uppercase + separators
    target = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(source.encode(), target.encode())


WHITESPACE_TRANSLATION_TABLE = build_translation_table(string.whitespace)


@dataclass(frozen=True)
class WordSpans:
    """The words of a batch of texts, as spans of one buffer. Text `i` has those from `bounds[i]` to `bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return hash_spans(self.data, self.starts, self.ends)

    def values(self) -> pa.BinaryArray:
        """The bytes of every word."""
        return to_binary_array(
            self.data[self.data != ord(" ")],
            lengths_to_offsets(self.ends - self.starts),
        )


def split_words(
    texts: ArrowStrings, folding: bytes = WHITESPACE_TRANSLATION_TABLE
) -> WordSpans:
    """Split texts without nulls into lower-case words."""
    data, offsets = to_flat_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    folded = np.frombuffer(data.tobytes().translate(folding), np.uint8)
    edges = np.flatnonzero(np.diff(folded != ord(" "), prepend=False))
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    return WordSpans(folded, starts, ends, starts.searchsorted(offsets))


def to_flat_bytes(values: ArrowStrings) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, end to end, and the offsets at which they meet."""
    values = (
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    ).cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The inverse of `flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The lists that offsets cut out of a run of values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths meet when laid end to end, from 0 to their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For every element, the number of the piece that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of pieces with these lengths, its piece and its place in that piece."""
    offsets = lengths_to_offsets(lengths)
    return offsets_to_parent_indices(offsets), np.arange(offsets[-1]) - np.repeat(
        offsets[:-1], lengths
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a bijection of 64-bit values in which every bit affects all others."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of a byte buffer, taken eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_from = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    unfinished: slice | np.ndarray = slice(None)
    for done in range(0, _SHORT_SPAN, 8):
        piece = (
            eight_from[starts[unfinished] + done]
            & _LOW_BYTE_MASKS[np.minimum(lengths[unfinished] - done, 8)]
        )
        hashes[unfinished] = mix64(hashes[unfinished] ^ piece)
        unfinished = np.flatnonzero(lengths > done + 8)
    for index in unfinished:
        hashes[index] = xxhash.xxh3_64_intdigest(padded[starts[index] : ends[index]])
    return hashes


def hash_values(values: ArrowStrings) -> np.ndarray:
    """A 64-bit hash of each string."""
    data, offsets = to_flat_bytes(values)
    return hash_spans(data, offsets[:-1], offsets[1:])


def to_vector_slices(vector: np.ndarray) -> pa.RecordBatch:
    """The slices of a vector of longs that are not all zero, as `VECTOR_SLICES`."""
    slices = {
        start: vector[start : start + _SLICE_LENGTH]
        for start in range(0, len(vector), _SLICE_LENGTH)
    }
    filled = {
        start: amounts.tobytes() for start, amounts in slices.items() if amounts.any()
    }
    return pa.record_batch(
        {
            "start": pa.array(filled, pa.int32()),
            "amounts": pa.array(filled.values(), pa.binary()),
        }
    )


def sum_vector_slices(batches: Iterable[pa.RecordBatch], length: int) -> np.ndarray:
    """The sum of all vectors whose slices are given."""
    total = np.zeros(length, np.int64)
    for batch in batches:
        for start, amounts in zip(
            batch["start"].to_pylist(), batch["amounts"].to_pylist()
        ):
            total[start : start + _SLICE_LENGTH] += np.frombuffer(amounts, np.int64)
    return total


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.Table]:
    """Recut batches that are sorted by a key into tables that end with the group that fills them to `rows`."""
    held: list[pa.RecordBatch] = []
    count, last_key = 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        start = 0
        while count + len(keys) - start > rows:
            closing_key = keys[start + rows - count - 1] if count < rows else last_key
            end = start + int(keys[start:].searchsorted(closing_key, "right"))
            if end == len(keys):
                break
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
            held, count, start = [], 0, end
        held.append(batch.slice(start))
        count += len(keys) - start
        last_key = keys[-1] if len(keys) else last_key
    if count:
        yield pa.Table.from_batches(held)
