"""Exact substring deduplication: remove every repeated passage from the corpus by suffix sorting.

A corpus-wide suffix array would need one Spark job per column. However, only identical windows of
`min_bytes` need to be sorted together, and these share an *anchor*: the minimum hash of their
half-length substrings. Texts are therefore split into overlapping *segments*, runs of windows with
the same anchor, which are partitioned by anchor. Each task builds the Burrows-Wheeler transform and
common prefixes of its segments column by column, using files in the shared directory.

Before any text is shuffled, segments with a unique anchor are dropped, and identical segments are
counted and deduplicated. A segment with duplicates is repeated in full, so an anchor is sorted only
if at least one of its segments has no duplicate. These optimizations do not affect the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    lit,
    md5,
    sequence,
    shiftleft,
    size,
    struct,
    substring,
    unhex,
)

from tenderloom.llm.anchors import split_at_anchors
from tenderloom.llm.arrays import (
    to_flat_bytes,
    to_list_array,
    run_start_mask,
    rebatch_by_key,
)
from tenderloom.llm.collection_bwt import CollectionSuffixIndex, working_folder
from tenderloom.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    sanitized_text,
    with_joined_columns,
)
from tenderloom.llm.tables import MaterializedTable, save, compute_num_partitions
from tenderloom.llm.workers import prepare_workers
from tenderloom.operators.joins import join_dimension
from tenderloom.session import get_checkpoint_dir

# Approximate number of segments per sort. An anchor with more distinct segments is spread across all tasks.
SEGMENTS_PER_COLLECTION = 4096

_SEGMENTS_PER_TASK = 2**15

# A run of consecutive windows, which covers `windows - 1 + min_bytes` bytes from `start`.
_RUN_COLUMNS = [*DOCUMENT_KEY, "start", "windows"]
_RUN_SCHEMA = "doc long, text_hash int, start int, windows int"


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and repeats within a text. Matches never
    cross text boundaries. Adds `n_bytes`, `spans` (the maximal removed byte ranges, as `start` and
    `end`) and `kept` (the remaining bytes, which may contain partial characters). Nothing is removed
    from null or short texts. A duplicate row counts as another occurrence of its text.
    """
    prepare_workers(docs.sparkSession)
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    shared_segments = _find_shared_segments(texts, min_bytes)
    segment_counts = shared_segments.rows.groupBy("anchor", "digest").agg(
        count("*").alias("copies"),
        F.max("contested").alias("contested"),
        F.min(struct(*_RUN_COLUMNS)).alias("first"),
    )
    segment_counts = save(
        segment_counts.select("anchor", "digest", "copies", "contested", "first.*")
    )
    duplicate_keys_df = segment_counts.rows.where(col("copies") > 1).select(
        "anchor", "digest"
    )
    duplicates_df = join_dimension(
        shared_segments.rows, duplicate_keys_df, ["anchor", "digest"], "left_semi"
    )
    candidates_df = segment_counts.rows.where("contested")
    unresolved_df = join_dimension(
        candidates_df,
        candidates_df.where(col("copies") == 1).select("anchor").distinct(),
        ["anchor"],
    )
    distinct_segments = _with_content(unresolved_df, texts, min_bytes)
    partial_matches = save(_find_repeated_runs(distinct_segments, min_bytes))

    runs_by_doc = (
        duplicates_df.select(*_RUN_COLUMNS)
        .union(partial_matches.rows)
        .groupBy(*DOCUMENT_KEY)
    )
    packed_run = shiftleft(col("start").cast("long"), 32) + col("windows")
    spans = save(
        runs_by_doc.agg(collect_list(packed_run).alias("runs")).select(
            *DOCUMENT_KEY, _merge_spans(col("runs"), min_bytes).alias("spans")
        ),
        extra_bytes=32 * size("spans"),
    )
    for table in (shared_segments, segment_counts, distinct_segments, partial_matches):
        table.discard()
    return with_joined_columns(
        docs, spans.sized, lambda joined: _remove_spans(joined["spans"])
    )


def _find_shared_segments(texts: DataFrame, min_bytes: int) -> MaterializedTable:
    """Find segments with a repeated anchor, flagged `contested` unless it repeats only in exact duplicates."""
    schema = f"{_RUN_SCHEMA}, anchor long, digest long, periodic boolean"
    segments = save(
        texts.mapInArrow(partial(_extract_segments, min_bytes=min_bytes), schema)
    )
    may_match_partially = (F.min("digest") != F.max("digest")) | F.max("periodic")
    anchors = segments.rows.groupBy("anchor").agg(
        count("*").alias("uses"), may_match_partially.alias("contested")
    )
    anchors = save(anchors.where((col("uses") > 1) | col("contested")).drop("uses"))
    shared_segments = save(
        join_dimension(segments.rows.drop("periodic"), anchors.rows, ["anchor"])
    )
    segments.discard()
    anchors.discard()
    return shared_segments


def _extract_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = to_flat_bytes(batch["text"])
        segments, raw_bytes = (
            split_at_anchors(data, offsets, min_bytes, reach=min_bytes // 2 + 1),
            data.tobytes(),
        )
        spans = zip(segments.starts.tolist(), segments.ends.tolist())
        digests = [
            xxhash.xxh3_64_intdigest(raw_bytes[start:end]) for start, end in spans
        ]
        window_counts = segments.ends - segments.starts - min_bytes + 1
        yield pa.record_batch(
            {name: batch[name].take(segments.owners) for name in DOCUMENT_KEY}
            | {
                "start": (segments.starts - offsets[segments.owners]).astype(np.int32),
                "windows": window_counts.astype(np.int32),
            }
            | {
                "anchor": segments.anchors,
                "digest": np.array(digests, np.uint64).view(np.int64),
                "periodic": segments.periodic,
            }
        )


def _with_content(
    distinct_segments: DataFrame, texts: DataFrame, min_bytes: int
) -> MaterializedTable:
    """Fetch the bytes of each distinct segment from the first text that contains it."""
    segments_by_doc = distinct_segments.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("start", "windows", "anchor")).alias("segments")
    )
    segments_by_doc = save(segments_by_doc, extra_bytes=40 * size("segments"))
    joined_df = texts.join(segments_by_doc.sized, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, "text", inline("segments")
    )
    content = substring("text", col("start") + 1, col("windows") - 1 + min_bytes)
    return save(joined_df.select(*_RUN_COLUMNS, "anchor", content.alias("content")))


def _find_repeated_runs(
    distinct_segments: MaterializedTable, min_bytes: int
) -> DataFrame:
    """Find runs of windows that repeat within a segment or across segments."""
    spark = distinct_segments.rows.sparkSession
    skewed_anchors = save(
        distinct_segments.rows.groupBy("anchor")
        .count()
        .where(col("count") > SEGMENTS_PER_COLLECTION)
    )
    runs = (
        join_dimension(
            distinct_segments.rows, skewed_anchors.sized, ["anchor"], "left_anti"
        )
        .repartition(
            compute_num_partitions(spark, distinct_segments.count, _SEGMENTS_PER_TASK),
            "anchor",
        )
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(
                _sort_suffixes, min_bytes=min_bytes, folder=get_checkpoint_dir(spark)
            ),
            _RUN_SCHEMA,
        )
    )
    if not skewed_anchors.count:
        return runs
    # Explode the segments of skewed anchors into single windows, which match either exactly or not at all.
    windows = join_dimension(
        distinct_segments.rows, skewed_anchors.sized, ["anchor"], "left_semi"
    ).select("*", explode(sequence(lit(0), col("windows") - 1)).alias("offset"))
    digest = unhex(md5(substring("content", col("offset") + 1, lit(min_bytes))))
    windows = save(
        windows.select(
            *DOCUMENT_KEY,
            (col("start") + col("offset")).alias("start"),
            digest.alias("digest"),
        )
    ).rows
    duplicate_digests_df = windows.groupBy("digest").count().where(col("count") > 1)
    return runs.union(
        join_dimension(windows, duplicate_digests_df, ["digest"], "left_semi").select(
            *DOCUMENT_KEY, "start", lit(1)
        )
    )


def _trim_segments(segments: pa.Table, min_bytes: int) -> pa.Table:
    """Trim leading and trailing windows that are unique under a longer anchor, and sort shortest `group` first.

    Each column requires a full pass over the collection, so segments of similar length are best sorted together.
    """
    data, offsets = to_flat_bytes(segments["content"])
    subsegments = split_at_anchors(data, offsets, min_bytes, reach=min_bytes // 8 + 1)
    subsegments_pdf = pd.DataFrame(subsegments._asdict())
    shared_pdf = subsegments_pdf[
        subsegments_pdf.duplicated("anchors", keep=False) | subsegments_pdf["periodic"]
    ]
    spans = shared_pdf.groupby("owners").agg(
        start=("starts", "min"), end=("ends", "max")
    )
    segment_indices = spans.index.to_numpy()
    starts = spans["start"].to_numpy()
    ends = spans["end"].to_numpy()

    candidates = segments.take(segment_indices)
    raw_bytes = data.tobytes()
    anchor_codes = pd.factorize(candidates["anchor"].to_numpy())[0]
    max_lengths = (
        pd.Series(ends - starts).groupby(anchor_codes).transform("max").to_numpy()
    )
    columns = {
        "start": candidates["start"].to_numpy() + starts - offsets[segment_indices],
        "content": pa.array(
            [raw_bytes[start:end] for start, end in zip(starts, ends)], pa.binary()
        ),
        "group": max_lengths << 32 | anchor_codes,
    }
    return pa.table(
        {name: candidates[name] for name in DOCUMENT_KEY} | columns
    ).sort_by("group")


def _batch_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    for segments in rebatch_by_key(batches, "anchor", 2 * _SEGMENTS_PER_TASK):
        yield from rebatch_by_key(
            _trim_segments(segments, min_bytes).to_batches(),
            "group",
            SEGMENTS_PER_COLLECTION,
        )


def _sort_suffixes(
    batches: Iterator[pa.RecordBatch], min_bytes: int, folder: str
) -> Iterator[pa.RecordBatch]:
    for segments in _batch_segments(batches, min_bytes):
        data, offsets = to_flat_bytes(segments["content"])
        with working_folder(folder) as work_dir:
            is_repeated = CollectionSuffixIndex(
                data, offsets, min_bytes, work_dir
            ).repeated()
        is_run_start = run_start_mask(is_repeated)
        is_run_start[offsets[:-1]] = True
        run_offsets = np.append(np.flatnonzero(is_run_start), len(data))
        starts = run_offsets[:-1][is_repeated[run_offsets[:-1]]]
        window_counts = np.diff(run_offsets)[is_repeated[run_offsets[:-1]]]
        segment_indices = offsets.searchsorted(starts, "right") - 1
        starts += (
            segments["start"].to_numpy()[segment_indices] - offsets[segment_indices]
        )
        run_columns = {
            "start": starts.astype(np.int32),
            "windows": window_counts.astype(np.int32),
        }
        yield pa.record_batch(
            {name: segments[name].to_numpy()[segment_indices] for name in DOCUMENT_KEY}
            | run_columns
        )


def _merge_spans(runs: Column, min_bytes: int) -> Column:
    """Merge a text's runs into maximal byte spans. Each run is packed as `(start << 32) + windows`."""

    @arrow_udf("array<struct<start int, end int>>")
    def merge(run_lists: pa.Array) -> pa.Array:
        packed_runs = run_lists.flatten().to_numpy()
        row_indices = run_lists.value_parent_indices().to_numpy()
        starts = (row_indices << 32) + (packed_runs >> 32)
        ends = np.sort(starts + (packed_runs & 0xFFFFFFFF) - 1 + min_bytes)
        starts.sort()
        has_gap = starts[1:] > ends[:-1]
        starts = starts[np.append(True, has_gap)]
        ends = ends[np.append(has_gap, True)]
        spans = pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
        )
        return to_list_array(
            spans, (starts >> 32).searchsorted(np.arange(len(run_lists) + 1))
        )

    return merge(runs)


def _remove_spans(spans: Column) -> dict[str, Column]:
    @arrow_udf("binary")
    def strip_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned_texts = []
        for text, text_spans in zip(texts.to_pylist(), span_lists.to_pylist()):
            boundaries = [
                0,
                *(
                    offset
                    for span in text_spans
                    for offset in (span["start"], span["end"])
                ),
                len(text),
            ]
            cleaned_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                )
            )
        return pa.array(cleaned_texts, pa.binary())

    text = sanitized_text().cast("binary")
    spans = coalesce(spans, array())
    return {
        "n_bytes": length(text).cast("long"),
        "spans": spans,
        "kept": strip_spans(text, spans),
    }
