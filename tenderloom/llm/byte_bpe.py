"""Byte-level BPE encoding and decoding that matches tiktoken's output.

Text is split into pre-tokens, which are encoded in two tiers. A vectorized minimal perfect hash
lookup resolves those already in the vocabulary. The rest are merged pair by pair, using a heap
over a linked list of their bytes. No shuffle is required.
"""

import base64
import heapq
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tenderloom.llm.arrays import (
    to_binary_array,
    to_flat_bytes,
    hash_values,
    to_list_array,
    lengths_to_offsets,
)
from tenderloom.llm.documents import sanitized_text, with_derived_columns
from tenderloom.llm.perfect_hash import PerfectHash
from tenderloom.llm.workers import prepare_workers

# Pre-tokenization pattern used to train the public GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or digits after Unicode 16.0. tiktoken treats them as neither.
_NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD-A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EEE 11B0A 11DB0-11DF1 1246F-1247F 12550-12686 16EA0-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD
    323B0-3FC3F
"""
_NEWER_CODE_POINTS_PATTERN = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS
    )
    + "]"
)

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

# Per-worker merge cache limits: number of slots and maximum pre-token size in bytes.
_MEMO_SLOTS, _MEMO_BYTES = 2**19, 32


class BytePairCodec:
    """Byte-level BPE tokenizer in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._whole_tokens = PerfectHash(pa.array(list(ranks), pa.binary()))
        self._ids = np.array(list(ranks.values()), np.int32)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._memo: list[pa.BinaryArray] | None = None

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Load a `.tiktoken` file containing one base64-encoded token and its rank per line."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        newer_unicode_mask = pc.match_substring_regex(
            texts, _NEWER_CODE_POINTS_PATTERN
        ).to_pylist()
        splits = [
            pa.array(self._split(text.as_py(), has_newer_unicode), pa.string())
            for text, has_newer_unicode in zip(texts, newer_unicode_mask)
        ]
        pre_tokens = (
            pa.chunked_array(splits, pa.string()).combine_chunks().dictionary_encode()
        )
        encoded = self._encode_pre_tokens(pre_tokens.dictionary.cast(pa.binary())).take(
            pre_tokens.indices
        )
        data, offsets = to_flat_bytes(encoded)
        return to_list_array(
            data.view(np.int32),
            offsets[lengths_to_offsets([len(split) for split in splits])] // 4,
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes, which may contain incomplete UTF-8 sequences."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        data, offsets = to_flat_bytes(
            tokens.fill_null(_REPLACEMENT_CHAR.encode())
            if tokens.null_count
            else tokens
        )
        return to_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )

    def _split(self, text: str, has_newer_unicode: bool) -> list[str]:
        if not has_newer_unicode:
            return self._pattern.findall(text)
        return [
            text[slice(*match.span())]
            for match in self._pattern.finditer(
                regex.sub(_NEWER_CODE_POINTS_PATTERN, _REPLACEMENT_CHAR, text)
            )
        ]

    def _encode_pre_tokens(self, pre_tokens: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of each pre-token, packed as 32-bit integers."""
        vocab_indices = self._whole_tokens.find(pre_tokens)
        vocab_misses = np.flatnonzero(vocab_indices < 0)
        packed_ids = to_binary_array(
            self._ids.view(np.uint8), 4 * np.arange(len(self._ids) + 1)
        )
        return _take_and_replace(
            packed_ids,
            vocab_indices,
            vocab_misses,
            self._merge_all(pre_tokens.take(vocab_misses)),
        )

    def _merge_all(self, pre_tokens: pa.BinaryArray) -> pa.BinaryArray:
        """Run `_apply_bpe_merges` on each pre-token via a direct-mapped cache. Collisions evict the existing entry."""
        if self._memo is None:
            self._memo = [pa.repeat(pa.scalar(b""), _MEMO_SLOTS)] * 2
        slots = (hash_values(pre_tokens) % _MEMO_SLOTS).view(np.int64)
        cache_misses = np.flatnonzero(
            pc.not_equal(pre_tokens, self._memo[0].take(slots))
        )
        uncached = pre_tokens.take(cache_misses)
        merged = pa.array(
            [
                _apply_bpe_merges(self._ranks, pre_token)
                for pre_token in uncached.to_pylist()
            ],
            pa.binary(),
        )
        encoded = _take_and_replace(self._memo[1], slots, cache_misses, merged)

        cacheable = np.flatnonzero(pc.binary_length(uncached).to_numpy() <= _MEMO_BYTES)
        all_slots = np.arange(_MEMO_SLOTS, dtype=np.int32)
        updated_slots = slots[cache_misses[cacheable]]
        for column, new_values in enumerate((uncached, merged)):
            self._memo[column] = _take_and_replace(
                self._memo[column], all_slots, updated_slots, new_values.take(cacheable)
            )
        pa.default_memory_pool().release_unused()
        return encoded


def _take_and_replace(
    values: pa.Array,
    indices: np.ndarray,
    replace_positions: np.ndarray,
    replacements: pa.Array,
) -> pa.Array:
    """Take `values` at `indices`, substituting `replacements` at `replace_positions` in the result."""
    take_indices = indices.copy()
    take_indices[replace_positions] = len(values) + np.arange(len(replace_positions))
    return pa.concat_arrays([values, replacements]).take(take_indices)


def _apply_bpe_merges(ranks: dict[bytes, int], pre_token: bytes) -> bytes:
    """Merge adjacent symbols, lowest rank first and leftmost on ties, until no pair is in the vocabulary.

    Symbols form a doubly linked list indexed by start offset: `ends` holds each symbol's end offset
    and `prev_starts` the start of its predecessor. A heap entry is stale unless its span still
    covers exactly two symbols.
    """
    get_rank, size = ranks.get, len(pre_token)
    ends = [*range(1, size + 1), -1]
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(pre_token[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if middle < 0 or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, -1, start
        if (
            start
            and (rank := get_rank(pre_token[prev_starts[start] : end])) is not None
        ):
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(pre_token[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return array(
        "i",
        [get_rank(pre_token[start:end]) for start, end in enumerate(ends) if end > 0],
    ).tobytes()


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a `token_ids` column, without special tokens. Null or empty text produces an empty array."""
    broadcast_codec = _broadcast_codec(docs, codec)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return broadcast_codec.value.encode(texts)

    return docs.withColumn("token_ids", encode(sanitized_text()))


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. Null arrays become empty bytes; null or unknown ids become U+FFFD."""
    broadcast_codec = _broadcast_codec(encoded_df, codec)

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(ids)

    return encoded_df.withColumn("decoded", decode("token_ids"))


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Combine `encode_documents` and `decode_documents` in one UDF to avoid a second JVM-Python round trip."""
    broadcast_codec = _broadcast_codec(docs, codec)

    @arrow_udf("token_ids array<int>, decoded binary")
    def encode_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast_codec.value.decode(ids)], ["token_ids", "decoded"]
        )

    result_struct = encode_decode(sanitized_text())
    return with_derived_columns(
        docs,
        result_struct,
        lambda result: {"token_ids": result["token_ids"], "decoded": result["decoded"]},
    )


def _broadcast_codec(df: DataFrame, codec: BytePairCodec) -> Broadcast:
    return prepare_workers(df.sparkSession).sparkContext.broadcast(codec)
