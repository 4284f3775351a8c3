"""Near-duplicate detection with SimHash and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance `d` if and only if some variant is within `d // 2` bits
of one and `d - d // 2` bits of the other. Each distinct fingerprint therefore emits all variants
within half the distance, and fingerprints that share a variant are linked after a shuffle.

At distance 3 a fingerprint has 2,081 variants, several times the size of its document. To reduce
shuffle size, variants are partitioned by their bit prefix (`stem`): a fingerprint's variants with the
same prefix are shuffled as one row and expanded by the receiving task. Prefixes skewed by many
near-duplicates are instead expanded before the shuffle and distributed across all tasks.
"""

import math
from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count_if,
    explode,
    shiftright,
)

from tenderloom.llm.arrays import run_start_mask, rebatch_by_key
from tenderloom.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    temp_column_name,
    sanitized_text,
    with_joined_columns,
)
from tenderloom.llm.tables import (
    MaterializedTable,
    typed_literal,
    save,
    compute_num_partitions,
)
from tenderloom.llm.workers import prepare_workers
from tenderloom.operators.graph import connected_components
from tenderloom.operators.joins import join_dimension
from tenderloom.operators.ranking import first_per_group

SHINGLE_SEED = 42

# Maximum number of rows and indexed variants per prefix before it is treated as skewed.
STEM_CAPACITY = 2**20

_BITS = 64
_FINGERPRINTS_PER_STEM, _LEAST_STEM_BITS = 1024, 8
_VARIANTS_PER_TASK = 2**25
_VARIANTS_PER_PROBE = 2**19
_ROWS_PER_INDEX = 2**14
_SHINGLES_PER_VOTE = 2**15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a 64-bit SimHash: the strict bitwise majority of the XXH64 shingle hashes, including repeats.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than `shingle_words`
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest ID in its connected component.

    Fingerprints within Hamming distance `max_distance` are linked. Null and empty texts have fingerprint 0,
    which is matched like any other. Rows with a null ID are linked too, but never supply the component ID.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row with the smallest ID per near-duplicate group."""
    members = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("root", *DOCUMENT_KEY)
        .agg(F.count("*").alias("rows"))
    )
    representatives = save(
        first_per_group(members, ["root"], DOCUMENT_KEY).select(*DOCUMENT_KEY, "rows"),
        repeated=count_if(col("rows") > 1),
    )
    count_col = temp_column_name()
    joined = with_joined_columns(
        docs,
        representatives.sized,
        lambda representative: {count_col: representative["rows"]},
    )
    deduplicated = joined.where(col(count_col) == 1)
    if representatives.measures["repeated"]:
        deduplicated = deduplicated.union(
            joined.where(col(count_col) > 1).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(count_col)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    prepare_workers(docs.sparkSession)

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprinted = docs.select(
        "doc_id",
        *document_key_columns(),
        fingerprint_udf(sanitized_text().cast("binary")).alias("fingerprint")
    )
    fingerprinted = save(fingerprinted).rows
    distinct_fingerprints = save(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = join_dimension(
        distinct_fingerprints.rows, roots, ["fingerprint"], "left"
    ).withColumn("root", coalesce("root", "fingerprint"))
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return join_dimension(
        fingerprinted,
        join_dimension(with_roots, component_ids, ["root"]),
        ["fingerprint"],
    )


def build_fingerprint_edges(
    distinct_fingerprints: MaterializedTable, max_distance: int
) -> DataFrame:
    """Build (`left`, `right`) edges between distinct fingerprints within `max_distance` of each other.

    Fingerprints that share a variant are linked to one of those nearest to it, rather than pairwise.
    This yields the same connected components with an edge count linear in the number of fingerprints.
    """
    probe_radius = math.ceil(max_distance / 2)
    index_radius = max_distance // 2
    prefix_bits = max(
        _LEAST_STEM_BITS,
        (distinct_fingerprints.count // _FINGERPRINTS_PER_STEM).bit_length(),
    )
    tail_bits = _BITS - prefix_bits
    base_variants = distinct_fingerprints.rows.select(
        "fingerprint", col("fingerprint").alias("variant")
    )
    prefixes = _expand_variants(
        base_variants, range(tail_bits, _BITS), probe_radius
    ).withColumn("stem", shiftright("variant", tail_bits))

    load_by_distance = [
        1 + len(_generate_bit_masks(range(tail_bits), index_radius - distance))
        for distance in range(probe_radius + 1)
    ]
    prefix_loads = prefixes.groupBy("stem").agg(
        F.sum(
            typed_literal(load_by_distance, "array<long>")[_variant_hamming_distance()]
        ).alias("load")
    )
    skewed_prefixes = save(
        prefix_loads.where(col("load") > STEM_CAPACITY), load=F.sum("load")
    )
    variants_per_fingerprint = len(_generate_bit_masks(range(_BITS), probe_radius))
    non_skewed = join_dimension(prefixes, skewed_prefixes.sized, ["stem"], "left_anti")
    edges = _match_variants(
        non_skewed,
        distinct_fingerprints.count * variants_per_fingerprint,
        tail_bits,
        max_distance,
    )
    if skewed_prefixes.count:
        expanded = _expand_variants(
            join_dimension(prefixes, skewed_prefixes.sized, ["stem"], "left_semi"),
            range(tail_bits),
            probe_radius,
        )
        keyed_by_variant = expanded.withColumn("stem", col("variant"))
        edges = edges.union(
            _match_variants(
                keyed_by_variant,
                skewed_prefixes.measures["load"] * _BITS,
                0,
                max_distance,
            )
        )
    return edges.distinct().where(
        bit_count(col("left").bitwiseXOR(col("right"))) <= max_distance
    )


@cache
def _generate_bit_masks(bits: range, most: int) -> np.ndarray:
    """Return all bit masks with up to `most` of the given bits set."""
    bit_combinations = (
        positions
        for count in range(most + 1)
        for positions in combinations(bits, count)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in bit_combinations],
        np.uint64,
    ).view(np.int64)


def _variant_hamming_distance() -> Column:
    return bit_count(col("variant").bitwiseXOR(col("fingerprint")))


def _expand_variants(rows: DataFrame, bits: range, reach: int) -> DataFrame:
    """Explode each `variant` into all flips of `bits` within Hamming distance `reach` of its fingerprint."""
    masks = typed_literal(
        [
            _generate_bit_masks(bits, reach - distance).tolist()
            for distance in range(reach + 1)
        ],
        "array<array<long>>",
    )
    with_masks = rows.withColumn("mask", explode(masks[_variant_hamming_distance()]))
    return with_masks.withColumn(
        "variant", col("variant").bitwiseXOR(col("mask"))
    ).drop("mask")


def _match_variants(
    prefixes: DataFrame, num_variants: int, tail_bits: int, max_distance: int
) -> DataFrame:
    num_partitions = compute_num_partitions(
        prefixes.sparkSession, num_variants, _VARIANTS_PER_TASK
    )
    partitioned = (
        prefixes.select("stem", "fingerprint")
        .repartition(num_partitions, "stem")
        .sortWithinPartitions("stem")
    )
    find_collisions = partial(
        _find_collisions, tail_bits=tail_bits, max_distance=max_distance
    )
    return partitioned.mapInArrow(find_collisions, "left long, right long")


def _find_collisions(
    batches: Iterator[pa.RecordBatch], tail_bits: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges by indexing variants within floor(max_distance / 2) and probing with those within the ceiling."""
    for rows in rebatch_by_key(batches, "stem", _ROWS_PER_INDEX):
        index_chunks = list(_enumerate_variants(rows, tail_bits, max_distance // 2))
        if not index_chunks:
            continue
        fingerprints, variants = map(np.concatenate, zip(*index_chunks))
        order = np.lexsort((fingerprints, variants))
        first_indices = order[run_start_mask(variants[order])]
        index = pd.Index(variants[first_indices])
        representatives = fingerprints[first_indices]
        for fingerprints, variants in _enumerate_variants(
            rows, tail_bits, math.ceil(max_distance / 2)
        ):
            positions = index.get_indexer(variants)
            matched = np.flatnonzero(positions >= 0)
            left = fingerprints[matched]
            right = representatives[positions[matched]]
            yield pa.record_batch(
                {"left": left[left != right], "right": right[left != right]}
            )


def _enumerate_variants(
    rows: pa.Table, tail_bits: int, reach: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded (fingerprints, variants) chunks for all variants within `reach` that have the row's prefix."""
    fingerprints = rows["fingerprint"].to_numpy()
    base_variants = (rows["stem"].to_numpy() << tail_bits) | (
        fingerprints & (2**tail_bits - 1)
    )
    prefix_distances = np.bitwise_count((base_variants ^ fingerprints).view(np.uint64))
    for distance in range(reach + 1):
        masks = _generate_bit_masks(range(tail_bits), reach - distance)
        indices = np.flatnonzero(prefix_distances == distance)
        chunk_size = max(1, _VARIANTS_PER_PROBE // len(masks))
        for start in range(0, len(indices), chunk_size):
            chunk = indices[start : start + chunk_size]
            yield np.repeat(fingerprints[chunk], len(masks)), (
                base_variants[chunk, None] ^ masks
            ).ravel()
