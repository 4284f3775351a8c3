"""Remove near-duplicates of earlier lines using an exact set-similarity join.

1. Count words across the corpus to order each line's words from rarest to most frequent.
2. Deduplicate lines with identical word sets, keeping the first.
3. Index each line by its rarest words, and apply the `prefix_filter` filters to lines that share one.
4. Verify candidate pairs against their actual words.

One earlier match is enough to mark a line as a duplicate, so step 3 emits only a few candidates per
posting. This avoids enumerating all pairs in a large cluster of near-duplicates. Unmatched lines whose
search was truncated fall back to a semi-join against every line that shares an indexed word.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    when,
    xxhash64,
)

from tenderloom.llm.arrays import (
    VECTOR_SLICE_SCHEMA,
    to_binary_array,
    get_ragged_indices,
    to_flat_bytes,
    run_start_mask,
    mix64,
    to_vector_slices,
    rebatch_by_key,
)
from tenderloom.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    sanitized_text,
    with_joined_columns,
)
from tenderloom.llm.prefix_filter import (
    CANDIDATE_COLUMNS,
    NUM_COUNTERS,
    POSTING_DTYPE,
    TOKEN_BITS,
    Threshold,
    get_counter_indices,
    generate_candidate_pairs,
    build_postings,
    compute_signatures,
)
from tenderloom.llm.tables import (
    MaterializedTable,
    save,
    sum_vectors,
    compute_num_partitions,
)
from tenderloom.llm.workers import prepare_workers
from tenderloom.operators.joins import join_dimension
from tenderloom.operators.ranking import first_per_group

# Words with more postings than this are salted into cells of roughly this size.
POSTINGS_PER_CELL = 2**15

# Number of candidates tried per posting before its line falls back to the exhaustive comparison.
FIRST_PARTNERS = 2

_POSTINGS_PER_TASK = 2**18
_POSTINGS_PER_BUCKET = 2**15

# Sized so that a block's arrays usually fit in the CPU cache.
_TEXTS_PER_BLOCK = 256

# Sample one in `_CROWD_SAMPLING` lines to detect skewed words, and record them in a fixed-size hash table.
_CROWD_SAMPLING, _SLOTS = 64, 2**19

# `place` is a long with the text hash in the high 32 bits and the line number in the low 32 bits.
_LINE = ["doc", "place"]
_EARLIER_LINE = ["earlier_doc", "earlier_place"]
_NUMBER_BITS = 32


def deduplicate_lines_with_stats(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Remove lines from `text` whose word-set Jaccard similarity with an earlier line is at least `similarity`.

    Lines are split on line feeds and ordered by `doc_id`, then by position in the text. An earlier line
    counts as a match even if it is also removed. Words are split on ASCII whitespace, with A-Z lowercased.
    Blank lines are always kept, and no rows are dropped, even if their text becomes empty. Null text
    stays null. Duplicate rows are treated as one document and get the same text. Adds `n_lines` and
    `n_removed`, and recomputes `n_chars` if present.
    """
    return _rewrite(docs, similarity, added=["n_lines", "n_removed"])


def deduplicate_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Remove near-duplicate lines like `deduplicate_lines_with_stats`, without adding any columns."""
    return _rewrite(docs, similarity, added=[])


def _rewrite(docs: DataFrame, similarity: float, added: list[str]) -> DataFrame:
    prepare_workers(docs.sparkSession)
    threshold = Threshold.of(similarity)
    texts = select_keyed_texts(docs)
    lines = _deduplicate_word_sets(texts, threshold)
    retained_lines = _group_lines_by_document(
        lines.rows.join(
            _find_duplicate_lines(lines, texts, threshold), _LINE, "left_anti"
        )
    )
    lines.discard()

    @arrow_udf("text string, n_lines long, n_removed long")
    def filter_lines_udf(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        rows = [
            _filter_lines(text, line_numbers or [])
            for text, line_numbers in zip(texts.to_pylist(), numbers.to_pylist())
        ]
        return pa.array(
            rows,
            pa.struct(
                {"text": pa.string(), "n_lines": pa.int64(), "n_removed": pa.int64()}
            ),
        )

    def build_output_columns(joined: Column) -> dict[str, Column]:
        filtered = filter_lines_udf(sanitized_text().cast("binary"), joined["lines"])
        text = when(col("text").isNotNull(), filtered["text"])
        length_column = (
            {"n_chars": length(text).cast("long")} if "n_chars" in docs.columns else {}
        )
        return {"text": text} | length_column | {name: filtered[name] for name in added}

    return with_joined_columns(docs, retained_lines.sized, build_output_columns)


def _filter_lines(text: bytes, numbers: list[int]) -> tuple[bytes, int, int]:
    lines = text.split(b"\n") if text else []
    retained_numbers = set(numbers)
    retained_lines = [
        line
        for number, line in enumerate(lines)
        if number in retained_numbers or not line.strip()
    ]
    return b"\n".join(retained_lines), len(lines), len(lines) - len(retained_lines)


def _group_lines_by_document(lines: DataFrame) -> MaterializedTable:
    """Collect line numbers into a `lines` array per document key."""
    line_number = col("place").bitwiseAND(2**_NUMBER_BITS - 1).cast("int")
    by_document = lines.groupBy(
        "doc", shiftright("place", _NUMBER_BITS).cast("int").alias("text_hash")
    )
    return save(
        by_document.agg(collect_set(line_number).alias("lines")),
        extra_bytes=4 * size("lines"),
    )


def _deduplicate_word_sets(texts: DataFrame, threshold: Threshold) -> MaterializedTable:
    """Return the signature of the first line with each distinct word set."""
    counts = sum_vectors(
        texts.select("text").mapInArrow(_count_word_hashes, VECTOR_SLICE_SCHEMA),
        NUM_COUNTERS,
    )
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(
        counts.astype(np.float32)
    )
    signatures = texts.mapInArrow(
        partial(_compute_line_signatures, counts=broadcast_counts, threshold=threshold),
        "doc long, place long, digest long, second_digest long, size int, low_bits long, high_bits long, "
        "prefix array<long>",
    )
    digest_columns = ["digest", "second_digest"]
    return save(
        first_per_group(signatures, digest_columns, _LINE).drop(*digest_columns),
        postings=F.sum(size("prefix")),
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _TEXTS_PER_BLOCK)
            for start in range(0, len(batch), _TEXTS_PER_BLOCK)
        )


def _count_word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_COUNTERS, np.int64)
    for batch in _split_batches(batches):
        np.add.at(counts, get_counter_indices(batch["text"]), 1)
    yield to_vector_slices(counts)


def _compute_line_signatures(
    batches: Iterator[pa.RecordBatch], counts: Broadcast, threshold: Threshold
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        lines = pc.split_pattern(batch["text"], "\n")
        doc_indices, line_numbers = get_ragged_indices(lines.value_lengths().to_numpy())
        line_ids = (
            batch["text_hash"].to_numpy().astype(np.int64)[doc_indices] << _NUMBER_BITS
            | line_numbers
        )
        non_blank, columns = compute_signatures(
            lines.flatten(), counts.value, threshold
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(doc_indices[non_blank]),
                "place": line_ids[non_blank],
            }
            | columns
        )


def _find_duplicate_lines(
    lines: MaterializedTable, texts: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return the keys of all lines that match an earlier line."""
    spark = texts.sparkSession
    skewed_slots = _find_skewed_slots(lines.rows)
    cells_per_slot = np.zeros(_SLOTS, np.int32)
    skew_table = skewed_slots.rows.toArrow()
    cells_per_slot[skew_table["slot"].to_numpy()] = skew_table["cells"].to_numpy()
    num_postings = lines.measures["postings"] or 0
    num_partitions = compute_num_partitions(spark, num_postings, _POSTINGS_PER_TASK)
    pack_postings = partial(
        _pack_postings,
        cells=spark.sparkContext.broadcast(cells_per_slot),
        buckets=1 + num_postings // _POSTINGS_PER_BUCKET,
    )
    generate_candidates = partial(
        _generate_candidates, threshold=threshold, partners=FIRST_PARTNERS
    )
    candidates = (
        lines.rows.mapInArrow(pack_postings, "bucket long, postings binary")
        .repartitionById(num_partitions, (col("bucket") % num_partitions).cast("int"))
        .sortWithinPartitions("bucket")
        .mapInArrow(
            generate_candidates, ", ".join(f"{name} long" for name in CANDIDATE_COLUMNS)
        )
    )
    is_truncated = col("earlier_doc").isNull()
    pairs = candidates.groupBy(*_LINE, *_EARLIER_LINE).agg(
        (count("*") >= F.max("needed")).alias("enough")
    )
    pairs = save(pairs.filter(col("enough") | is_truncated).drop("enough")).rows

    words = _load_line_words(
        pairs.select(*_LINE).union(pairs.select(*_EARLIER_LINE).dropna()), texts
    )
    with_earlier_words = join_dimension(
        pairs, _with_earlier_prefix(words), _EARLIER_LINE
    )
    matched = save(
        join_dimension(with_earlier_words, words, _LINE)
        .filter(_is_similar(threshold))
        .select(*_LINE)
    ).rows
    unresolved = save(
        pairs.filter(is_truncated).select(*_LINE).join(matched, _LINE, "left_anti")
    )
    if not unresolved.count:
        return matched
    return matched.union(
        _match_exhaustively(unresolved, lines.rows, skewed_slots, texts, threshold)
    )


def _find_skewed_slots(lines: DataFrame) -> MaterializedTable:
    """Return each `slot` with a word estimated to overflow one cell, and the number of `cells` it needs."""
    sampled = lines.filter(pmod(xxhash64(*_LINE), lit(_CROWD_SAMPLING)) == 0)
    token_counts = (
        sampled.select(explode("prefix").alias("token")).groupBy("token").count()
    )
    cell_counts = token_counts.withColumn(
        "cells", ceil(col("count") * _CROWD_SAMPLING / POSTINGS_PER_CELL)
    )
    return save(
        cell_counts.filter(col("cells") > 1)
        .groupBy(_slot())
        .agg(F.max("cells").alias("cells"))
    )


def _slot() -> Column:
    return (col("token") % _SLOTS).alias("slot")


def _pack_postings(
    batches: Iterator[pa.RecordBatch], cells: Broadcast, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's postings into one row per bucket of cells to reduce shuffle cost."""
    for batch in batches:
        postings = build_postings(batch, cells.value)
        bucket_ids = (mix64(postings["cell"].astype(np.uint64)) % buckets).view(
            np.int64
        )
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
        packed = to_binary_array(
            postings.take(order).view(np.uint8),
            POSTING_DTYPE.itemsize * np.append(bucket_starts, len(order)),
        )
        yield pa.record_batch(
            {"bucket": bucket_ids[order[bucket_starts]], "postings": packed}
        )


def _generate_candidates(
    batches: Iterator[pa.RecordBatch], threshold: Threshold, partners: int
) -> Iterator[pa.RecordBatch]:
    for bucket in rebatch_by_key(batches, "bucket", rows=1):
        postings = to_flat_bytes(bucket["postings"].combine_chunks())[0].view(
            POSTING_DTYPE
        )
        yield from filter(len, generate_candidate_pairs(postings, threshold, partners))
        # A salted cell holds only some of its word's postings, so mark all of its searches as truncated.
        is_salted = postings["cell"] >> TOKEN_BITS > 0
        null_columns = [pa.nulls(np.count_nonzero(is_salted), pa.int64())] * 3
        yield pa.record_batch(
            [postings[name][is_salted] for name in _LINE] + null_columns,
            CANDIDATE_COLUMNS,
        )


def _load_line_words(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Load the distinct `words` of each given line from its source text."""
    source_texts = texts.join(_group_lines_by_document(lines).sized, DOCUMENT_KEY)
    line_words = source_texts.mapInArrow(
        _read_words, "doc long, place long, joined string"
    ).distinct()
    return save(line_words).rows.select(*_LINE, split("joined", " ").alias("words"))


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    record_type = pa.struct(
        {"doc": pa.int64(), "place": pa.int64(), "joined": pa.string()}
    )
    for batch in batches:
        records = []
        for row in batch.to_pylist():
            lines, hash_bits = (
                row["text"].encode().lower().split(b"\n"),
                row["text_hash"] << _NUMBER_BITS,
            )
            records += [
                (row["doc"], hash_bits | n, b" ".join(dict.fromkeys(lines[n].split())))
                for n in row["lines"]
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(records, record_type))


def _with_earlier_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(*[f"earlier_{name}" for name in rows.columns])


def _is_similar(threshold: Threshold) -> Column:
    overlap = size(array_intersect("words", "earlier_words")).cast("long")
    total_size = size("words").cast("long") + size("earlier_words")
    return (
        overlap * (threshold.shared + threshold.union) >= total_size * threshold.shared
    )


def _passes_filters(threshold: Threshold) -> Column:
    """Check whether a posting and an earlier one could be the first shared token of two matching lines."""
    overlap_denominator = threshold.shared + threshold.union
    total_size = col("size").cast("long") + col("earlier_size")
    max_overlap = least(
        col("size") - col("position"), col("earlier_size") - col("earlier_position")
    )
    hamming_distance = expr(
        "bit_count(low_bits ^ earlier_low_bits) + bit_count(high_bits ^ earlier_high_bits)"
    )
    return (
        expr(
            "cell = earlier_cell AND (earlier_doc < doc OR earlier_doc = doc AND earlier_place < place)"
        )
        & (
            hamming_distance * overlap_denominator
            <= total_size * (threshold.union - threshold.shared)
        )
        & (
            max_overlap.cast("long") * overlap_denominator
            >= total_size * threshold.shared
        )
    )


def _match_exhaustively(
    unresolved: MaterializedTable,
    lines: DataFrame,
    skewed_slots: MaterializedTable,
    texts: DataFrame,
    threshold: Threshold,
) -> DataFrame:
    """Return the unresolved lines that match an earlier line, searching every cell of their indexed words."""

    def build_salted_postings(rows: DataFrame, salt: Column) -> DataFrame:
        tokens = rows.select("*", posexplode("prefix").alias("position", "token")).drop(
            "prefix"
        )
        with_cell_counts = join_dimension(
            tokens.select("*", _slot()), skewed_slots.sized, ["slot"], "left"
        ).fillna({"cells": 1})
        cell = shiftleft(col("salt"), TOKEN_BITS) + col("token")
        return (
            with_cell_counts.withColumn("salt", salt)
            .withColumn("cell", cell)
            .drop("token", "slot", "cells", "salt")
        )

    probes = save(
        build_salted_postings(
            lines.join(unresolved.sized, _LINE, "left_semi"),
            explode(sequence(lit(1), "cells")),
        )
    )
    candidates = _with_earlier_prefix(
        build_salted_postings(lines, 1 + pmod(F.hash(*_LINE), "cells"))
    )
    candidates = candidates.join(probes.sized, _passes_filters(threshold), "left_semi")
    candidates = save(candidates).rows
    words = _load_line_words(
        unresolved.rows.union(candidates.select(*_EARLIER_LINE)), texts
    )
    probes_with_words = join_dimension(probes.rows, words, _LINE)
    candidates = join_dimension(candidates, _with_earlier_prefix(words), _EARLIER_LINE)
    return probes_with_words.join(
        candidates, _passes_filters(threshold) & _is_similar(threshold), "left_semi"
    ).select(*_LINE)
