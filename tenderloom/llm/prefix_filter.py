"""Candidate filters for an exact Jaccard similarity join, applied to the arrays of a single task.

Implements the prefix, positional and length filters of Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection" (2008), and the bitmap filter of Sandes, Teodoro and Melo (2020). None
of them can reject a pair that meets the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from tenderloom.llm.arrays import (
    get_ragged_indices,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
    mix64,
    split_words,
)

# Word counts are bucketed by the low hash bits. The join is exact as long as all lines use the same word order.
NUM_COUNTERS = 2**20

# Number of leading hash bits used as a word's posting key. Collisions only add candidates.
TOKEN_BITS = 40

# Each multiple of this many words adds one token to a set's prefix and to the required prefix overlap.
_WORDS_PER_EXTRA_TOKEN = 64

_PAIRS_PER_STEP = 2**19

# Lines are keyed and globally ordered by `doc` and `place`, the position within the document.
CANDIDATE_COLUMNS = ["doc", "place", "earlier_doc", "earlier_place", "needed"]
POSTING_DTYPE = np.dtype(
    [(name, np.int64) for name in ("low_bits", "high_bits", "cell", "doc", "place")]
    + [("size", np.int32), ("position", np.int32)]
)


@dataclass(frozen=True)
class Threshold:
    """A Jaccard threshold stored as the exact fraction `shared / union`, with its derived filter bounds."""

    shared: int
    union: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Create a threshold from a decimal similarity between 0.1 and 1."""
        if not 0.1 <= similarity <= 1:
            raise ValueError("the similarity must lie between 0.1 and 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def least_size(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum size of a matching set."""
        return -(-sizes * self.shared // self.union)

    def greatest_size(self, sizes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that can match on the word at each position."""
        overlap = np.minimum(sizes, sizes - positions + sizes // _WORDS_PER_EXTRA_TOKEN)
        return overlap * (self.shared + self.union) // self.shared - sizes

    def least_overlap(self, total_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required between two sets, given the sum of their sizes."""
        return -(-total_sizes * self.shared // (self.shared + self.union))

    def prefix_length(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many of each set's rarest words must be indexed."""
        return np.minimum(
            sizes, sizes - self.least_size(sizes) + 1 + sizes // _WORDS_PER_EXTRA_TOKEN
        )


def get_counter_indices(texts: pa.Array) -> np.ndarray:
    """Return the frequency counter index of every word in `texts`."""
    return (split_words(texts).hashes() & NUM_COUNTERS - 1).view(np.int64)


def compute_signatures(
    lines: pa.Array, counts: np.ndarray, threshold: Threshold
) -> tuple[np.ndarray, dict]:
    """Return the indices of lines that contain words, and each word set's digests, size, bitmap and prefix."""
    words = split_words(lines)
    codes, unique_hashes = pd.factorize(words.hashes())
    frequency_order = np.lexsort(
        (unique_hashes, counts[unique_hashes & NUM_COUNTERS - 1])
    )
    ranks = np.empty_like(frequency_order)
    ranks[frequency_order] = np.arange(len(ranks))
    line_word_keys = np.sort(
        offsets_to_parent_indices(words.bounds) << 32 | ranks[codes]
    )
    line_word_keys = line_word_keys[run_start_mask(line_word_keys)]
    hashes = unique_hashes[frequency_order][line_word_keys & 0xFFFFFFFF]

    set_starts = np.flatnonzero(run_start_mask(line_word_keys >> 32))
    sizes = np.diff(set_starts, append=len(line_word_keys))
    prefix_lengths = threshold.prefix_length(sizes)
    set_indices, positions = get_ragged_indices(prefix_lengths)
    bits = np.uint64(1) << (hashes & 63)
    upper_half = hashes >> 6 & 1
    return line_word_keys[set_starts] >> 32, {
        "digest": np.add.reduceat(hashes, set_starts).view(np.int64),
        "second_digest": np.add.reduceat(mix64(hashes), set_starts).view(np.int64),
        "size": sizes.astype(np.int32),
        "low_bits": np.bitwise_xor.reduceat(bits * (upper_half ^ 1), set_starts).view(
            np.int64
        ),
        "high_bits": np.bitwise_xor.reduceat(bits * upper_half, set_starts).view(
            np.int64
        ),
        "prefix": to_list_array(
            (hashes[set_starts[set_indices] + positions] >> 64 - TOKEN_BITS).view(
                np.int64
            ),
            lengths_to_offsets(prefix_lengths),
        ),
    }


def build_postings(
    signatures: pa.RecordBatch, cells_per_slot: np.ndarray
) -> np.ndarray:
    """Build one `POSTING_DTYPE` record for each prefix token of each line signature.

    `cell` holds the token. If the token's slot has several cells, a 1-based salt is stored in the higher bits.
    """
    line_indices, positions = get_ragged_indices(
        signatures["prefix"].value_lengths().to_numpy()
    )
    line_records = np.zeros(len(signatures), POSTING_DTYPE)
    for name in ("doc", "place", "low_bits", "high_bits", "size"):
        line_records[name] = signatures[name].to_numpy()
    postings = line_records.take(line_indices)
    tokens = signatures["prefix"].flatten().to_numpy()
    postings["position"], postings["cell"] = positions, tokens
    cell_counts = cells_per_slot[tokens % len(cells_per_slot)].astype(np.uint64)
    skewed = np.flatnonzero(cell_counts)
    salt_hashes = mix64(
        mix64(postings["doc"][skewed].view(np.uint64))
        ^ postings["place"][skewed].view(np.uint64)
    )
    postings["cell"][skewed] += (1 + salt_hashes % cell_counts[skewed]).view(
        np.int64
    ) << TOKEN_BITS
    return postings


def generate_candidate_pairs(
    postings: np.ndarray, threshold: Threshold, partners: int
) -> Iterator[pa.RecordBatch]:
    """Pair each line with earlier lines that pass the filters, yielding batches of `CANDIDATE_COLUMNS`.

    `postings` must contain complete cells. A pair can match only if it appears in `needed` cells. Each
    posting is limited to `partners` candidates, starting with the earliest sets of the same size.
    If there are more, a row with a null earlier line marks the truncation.
    """
    line_order = np.lexsort((postings["place"], postings["doc"]))
    postings = postings.take(line_order)
    line_ranks = np.cumsum(
        run_start_mask(postings["doc"]) | run_start_mask(postings["place"])
    )
    cell_keys = pd.factorize(postings["cell"])[0] << 32
    order = np.argsort(cell_keys + postings["size"], kind="stable")
    postings, line_ranks, cell_keys = (
        postings.take(order),
        line_ranks[order],
        cell_keys[order],
    )
    docs, line_positions, sizes, positions = (
        postings[name].astype(np.int64) for name in ("doc", "place", "size", "position")
    )
    bitmaps = [postings[name].astype(np.uint64) for name in ("low_bits", "high_bits")]

    keys = cell_keys + sizes
    range_starts = keys.searchsorted(cell_keys + threshold.least_size(sizes))
    range_lengths = (
        keys.searchsorted(
            cell_keys + threshold.greatest_size(sizes, positions), "right"
        )
        - range_starts
    )
    same_size_offsets = keys.searchsorted(keys) - range_starts
    candidate_counts = np.zeros(len(line_ranks), np.int64)
    active = np.flatnonzero(range_lengths > 0)
    num_scanned = 0
    while len(active):
        stride = max(1, min(num_scanned + 4, _PAIRS_PER_STEP // len(active)))
        probes, steps = get_ragged_indices(
            np.minimum(stride, range_lengths[active] - num_scanned)
        )
        later = active[probes]
        earlier = (
            range_starts[later]
            + (same_size_offsets[later] + num_scanned + steps) % range_lengths[later]
        )
        later, earlier = _filter_arrays(
            line_ranks[earlier] < line_ranks[later], later, earlier
        )

        total_sizes = sizes[later] + sizes[earlier]
        min_overlap = threshold.least_overlap(total_sizes)
        hamming_distances = sum(
            np.bitwise_count(bitmap[later] ^ bitmap[earlier]) for bitmap in bitmaps
        )
        later, earlier, min_overlap = _filter_arrays(
            hamming_distances <= total_sizes - 2 * min_overlap,
            later,
            earlier,
            min_overlap,
        )
        extra_tokens = (
            np.minimum(sizes[later], sizes[earlier]) // _WORDS_PER_EXTRA_TOKEN
        )
        remaining = np.minimum(
            sizes[later] - positions[later], sizes[earlier] - positions[earlier]
        )
        later, earlier, extra_tokens = _filter_arrays(
            remaining + extra_tokens >= min_overlap, later, earlier, extra_tokens
        )

        candidate_ranks = (
            candidate_counts[later] + np.arange(len(later)) - later.searchsorted(later)
        )
        np.add.at(candidate_counts, later, 1)
        later, earlier, extra_tokens, candidate_ranks = _filter_arrays(
            candidate_ranks <= partners, later, earlier, extra_tokens, candidate_ranks
        )
        earlier_columns = [
            pa.array(column[earlier], mask=candidate_ranks == partners)
            for column in (docs, line_positions)
        ]
        yield pa.record_batch(
            [docs[later], line_positions[later], *earlier_columns, extra_tokens + 1],
            CANDIDATE_COLUMNS,
        )
        num_scanned += stride
        active = active[
            (range_lengths[active] > num_scanned)
            & (candidate_counts[active] <= partners)
        ]


def _filter_arrays(mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [array[indices] for array in arrays]
