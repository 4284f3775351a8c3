"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Implements the algorithm of Bauer, Cox and Rosone (2013), with the LCP extension of Cox, Garofalo,
Rosone and Sciortino, "Lightweight LCP construction for very large collections of strings" (2016).
Pass `j` inserts the length-`j` suffix of every string, adding one symbol per string. Each pass reads
the previous pass's file sequentially and writes a new one, holding only one block in memory.

Each file has one record per suffix, in sorted order. The low byte is the symbol preceding the suffix,
and the remaining bits are the LCP length with the previous suffix.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem

RECORDS_PER_BLOCK = 2**17

# Symbol 0 is the sentinel preceding each string, and byte `b` maps to symbol `b + 1`. UTF-8 never uses byte 255.
_SYMBOLS = np.arange(256, dtype=np.uint8)


@contextmanager
def working_folder(parent_uri: str) -> Iterator[FileSystem]:
    """Create a temporary directory under `parent_uri`, unique to this task attempt, and delete it on exit."""
    fs, parent_dir = FileSystem.from_uri(
        quote(parent_uri.replace("s3a://", "s3://", 1), safe=":/@")
    )
    temp_dir = f"{parent_dir}/suffixes-{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        yield SubTreeFileSystem(temp_dir, fs)
    finally:
        fs.delete_dir(temp_dir)


@dataclass(frozen=True)
class _SuffixColumn:
    """The suffixes inserted in one pass, sorted by row, and their LCP lengths with the adjacent rows."""

    strings: np.ndarray
    rows: np.ndarray
    above: np.ndarray
    below: np.ndarray


class CollectionSuffixIndex:
    """Sorted suffix index over concatenated UTF-8 strings. LCP lengths are capped at `max_lcp`."""

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, max_lcp: int, fs: FileSystem
    ) -> None:
        self._data = data
        self._offsets = offsets
        self._depth = max_lcp
        self._files = fs
        self._record = np.dtype(np.uint16 if max_lcp < 256 else np.int64)
        self._size, self._passes = 0, 0
        self._deep_columns: list[tuple[np.ndarray, np.ndarray]] = []
        fs.open_output_stream("0").close()
        string_ids = np.arange(len(offsets) - 1)
        column = _SuffixColumn(
            string_ids, string_ids, np.zeros_like(string_ids), np.zeros_like(string_ids)
        )
        while len(column.rows):
            column = self._insert(column)

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the BWT symbols and LCP lengths, one block at a time."""
        with self._files.open_input_stream(str(self._passes)) as source:
            for start in range(0, self._size, RECORDS_PER_BLOCK):
                records = self._read(source, min(RECORDS_PER_BLOCK, self._size - start))
                yield records.astype(np.uint8), records >> 8

    def repeated(self) -> np.ndarray:
        """Return a mask of the positions whose next `max_lcp` bytes also occur elsewhere in the collection."""
        has_max_lcp = np.concatenate(
            [np.zeros(0, bool), *(lcp >= self._depth for _, lcp in self.blocks())]
        )
        has_max_lcp[:-1] |= has_max_lcp[1:]
        is_repeated = np.zeros(len(self._data), bool)
        # Removing the columns in reverse order restores each suffix to the row where it was inserted.
        for starts, rows in reversed(self._deep_columns):
            is_repeated[starts] = has_max_lcp[rows]
            has_max_lcp = np.delete(has_max_lcp, rows)
        return is_repeated

    def _read(self, source: pa.NativeFile, count: int) -> np.ndarray:
        return np.frombuffer(
            source.read(count * self._record.itemsize), self._record, count
        )

    def _insert(self, column: _SuffixColumn) -> _SuffixColumn:
        """Merge a column into the file and compute the next column's insertion rows in the same pass."""
        starts = self._offsets[column.strings + 1] - self._passes
        can_extend = starts > self._offsets[column.strings]
        symbols = np.zeros(len(starts), np.int64)
        symbols[can_extend] = self._data[starts[can_extend] - 1] + 1
        if self._passes >= self._depth:
            self._deep_columns.append((starts, column.rows))

        self._size += len(starts)
        new_records = column.above << 8 | symbols
        successors = column.rows + 1
        scan = _RankScan(len(starts), self._record)
        source_path = str(self._passes)
        target_path = str(self._passes + 1)
        with self._files.open_input_stream(
            source_path
        ) as source, self._files.open_output_stream(target_path) as target:
            for low in range(0, self._size, RECORDS_PER_BLOCK):
                high = min(self._size, low + RECORDS_PER_BLOCK)
                insert_slice, successor_slice = (
                    slice(*rows.searchsorted([low, high]))
                    for rows in (column.rows, successors)
                )
                insert_positions, successor_positions = (
                    column.rows[insert_slice] - low,
                    successors[successor_slice] - low,
                )
                block, is_existing = np.empty(high - low, self._record), np.ones(
                    high - low, bool
                )
                is_existing[insert_positions] = False
                block[is_existing] = self._read(
                    source, len(block) - len(insert_positions)
                )
                block[insert_positions] = new_records[insert_slice]
                block[successor_positions] = (
                    column.below[successor_slice] << 8
                    | block[successor_positions] & 0xFF
                )
                target.write(block)
                scan.visit(
                    block,
                    insert_positions,
                    np.arange(insert_slice.start, insert_slice.stop),
                )
        self._files.delete_file(source_path)
        self._passes += 1

        # LF mapping: empty suffixes sort first, followed by each symbol's rows in order of occurrence.
        counts = scan.symbol_counts()
        counts[0] = len(self._offsets) - 1
        rows = (np.cumsum(counts) - counts)[symbols] + scan.ranks
        order = np.flatnonzero(can_extend)[np.argsort(rows[can_extend])]
        lcp_above, lcp_below = (
            np.minimum(lcp[order], self._depth) for lcp in (scan.above, scan.below)
        )
        return _SuffixColumn(column.strings[order], rows[order], lcp_above, lcp_below)


class _RankScan:
    """Computes each inserted row's rank among rows with the same symbol, and its LCP with the nearest such rows.

    Consecutive suffixes with the same preceding symbol become adjacent once it is prepended. Their
    new LCP is one more than the minimum LCP of the rows between them. The state carried over from
    earlier blocks is the last row of each symbol, with the minimum LCPs between those rows.
    """

    def __init__(self, inserted: int, record_dtype: np.dtype) -> None:
        self.ranks, self.above, self.below = np.zeros((3, inserted), np.int64)
        self._left_behind = np.zeros(len(_SYMBOLS), np.int64)
        self._carried = np.empty(0, record_dtype)
        self._carried_places = self._carried_numbers = np.empty(0, np.int64)

    def symbol_counts(self) -> np.ndarray:
        """Return the number of occurrences of each symbol scanned so far."""
        return self._left_behind + np.bincount(
            self._carried.astype(np.uint8), minlength=len(_SYMBOLS)
        )

    def visit(
        self, block: np.ndarray, positions: np.ndarray, numbers: np.ndarray
    ) -> None:
        """Scan the next block, given its inserted rows' `positions` in the block and indices (`numbers`) in the column."""
        records = np.concatenate([self._carried, block, block[-1:]])
        symbols = records[:-1].astype(np.uint8)
        current_slice = slice(len(self._carried_places), None)
        positions = np.concatenate(
            [self._carried_places, positions + len(self._carried)]
        )
        numbers = np.concatenate([self._carried_numbers, numbers])

        by_symbol = np.argsort(symbols, kind="stable")
        bounds = np.append(
            symbols.searchsorted(_SYMBOLS, sorter=by_symbol), len(symbols)
        )
        is_inserted = np.zeros(len(symbols), bool)
        is_inserted[positions] = True
        sort_ranks = np.empty_like(positions)
        inserted_symbols = symbols[positions]
        sort_ranks[np.argsort(inserted_symbols, kind="stable")] = np.flatnonzero(
            is_inserted.take(by_symbol, mode="wrap")
        )
        local_ranks = sort_ranks - bounds[:-1][inserted_symbols]
        self.ranks[numbers[current_slice]] = (
            self._left_behind[inserted_symbols] + local_ranks
        )[current_slice]

        has_above = local_ranks > 0
        has_below = sort_ranks + 1 < bounds[1:][inserted_symbols]
        self.above[numbers[has_above]] = 1 + _common_prefix_lengths(
            records, by_symbol[sort_ranks[has_above] - 1], positions[has_above]
        )
        self.below[numbers[has_below]] = 1 + _common_prefix_lengths(
            records, positions[has_below], by_symbol[sort_ranks[has_below] + 1]
        )

        counts = np.diff(bounds)
        self._left_behind += counts - (counts > 0)
        last_positions = np.sort(by_symbol[bounds[1:][counts > 0] - 1])
        min_records = np.minimum.reduceat(
            records[:-1], np.append(0, last_positions[:-1] + 1)
        )
        self._carried = min_records >> 8 << 8 | symbols[last_positions]
        self._carried_places = np.flatnonzero(is_inserted[last_positions])
        self._carried_numbers = numbers[
            positions.searchsorted(last_positions[self._carried_places])
        ]


def _common_prefix_lengths(
    records: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return the LCP length of the suffixes in each pair of rows."""
    ranges = np.stack([start_rows + 1, end_rows + 1], axis=1).ravel()
    return (np.minimum.reduceat(records, ranges)[::2] >> 8).astype(np.int64)
