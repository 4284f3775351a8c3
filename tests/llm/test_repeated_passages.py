import os
import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tenderloom.llm import anchors, collection_bwt, repeated_passages
from tenderloom.llm.anchors import split_at_anchors
from tenderloom.llm.arrays import to_flat_bytes
from tenderloom.llm.collection_bwt import CollectionSuffixIndex, working_folder
from tenderloom.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    random_text,
    collect_sorted_rows,
)


def brute_force(rows, length):
    """Yield each row's id, removed spans and retained bytes by counting every sliding window of `length` bytes."""
    texts = [(id, (text or "").encode()) for id, text in rows]
    window_counts = Counter(
        text[pos : pos + length]
        for _, text in texts
        for pos in range(len(text) - length + 1)
    )
    for id, text in texts:
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                removed_mask[pos : pos + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        yield id, [(run[0], run[-1] + 1) for run in runs], np.frombuffer(
            text, np.uint8
        )[~removed_mask].tobytes()


def assert_equals_brute_force(spark, rows, length):
    result = collect_sorted_rows(
        remove_repeated_passages(make_documents_df(spark, rows), length),
        "doc_id",
        "spans",
        "kept",
    )
    actual = sort_rows(
        (id, [tuple(span) for span in spans], retained)
        for id, spans, retained in result
    )
    assert actual == sort_rows(brute_force(rows, length))


@pytest.mark.parametrize("seed", range(12))
def test_bwt_and_lcp_match_naive_suffix_sort(tmp_path, monkeypatch, seed):
    rng = random.Random(seed)
    monkeypatch.setattr(collection_bwt, "RECORDS_PER_BLOCK", rng.choice([3, 17, 1000]))
    depth = rng.choice([4, 6, 300])
    texts = [
        "".join(rng.choices("aab\x00é", k=rng.randint(0, 25))).encode()
        for _ in range(12)
    ]
    texts *= 1 + seed % 2
    suffixes = sorted(
        (text[pos:], i, text[pos - 1] + 1 if pos else 0)
        for i, text in enumerate(texts)
        for pos in range(len(text) + 1)
    )
    expected_lcp = [0] + [
        min(depth, len(os.path.commonprefix([a[0], b[0]])))
        for a, b in zip(suffixes, suffixes[1:])
    ]
    windows = [text[pos : pos + depth] for text in texts for pos in range(len(text))]
    with working_folder(f"file:{tmp_path}/shared folder") as work_dir:
        index = CollectionSuffixIndex(*to_flat_bytes(pa.array(texts)), depth, work_dir)
        bwt, lcp = map(np.concatenate, zip(*index.blocks()))
        assert (
            bwt.tolist() == [symbol for _, _, symbol in suffixes]
            and lcp.tolist() == expected_lcp
        )
        assert index.repeated().tolist() == [
            len(window) == depth and windows.count(window) > 1 for window in windows
        ]
    assert not list((tmp_path / "shared folder").iterdir())


@pytest.mark.parametrize("length, reach", [(40, 21), (40, 6), (9, 5), (3, 1)])
def test_each_window_is_in_one_segment_and_duplicates_share_an_anchor(
    monkeypatch, length, reach
):
    monkeypatch.setattr(anchors, "_WINDOWS_PER_BLOCK", 97)
    rng = random.Random(reach)
    patterns = [bytes(rng.choices(b"abc", k=rng.randint(1, 30))) for _ in range(400)]
    data, offsets = to_flat_bytes(
        pa.array([(pattern * 90)[: rng.randint(0, 90)] for pattern in patterns])
    )
    occurrences_by_window = defaultdict(list)
    for segment_id, (_, start, end, anchor, is_periodic) in enumerate(
        zip(*split_at_anchors(data, offsets, length, reach))
    ):
        for pos in range(start, end - length + 1):
            occurrences_by_window[data[pos : pos + length].tobytes()].append(
                (pos, segment_id, anchor, is_periodic)
            )
    expected = [
        pos
        for start, end in pairwise(offsets)
        for pos in range(start, end - length + 1)
    ]
    assert (
        sorted(
            pos
            for occurrences in occurrences_by_window.values()
            for pos, *_ in occurrences
        )
        == expected
    )
    for occurrences in occurrences_by_window.values():
        assert len({anchor for _, _, anchor, _ in occurrences}) == 1
        assert all(
            left[3] for left, right in pairwise(occurrences) if left[1] == right[1]
        )


def test_removes_only_repeated_passages_of_at_least_200_bytes(spark, many_partitions):
    passage = "".join(random.Random(0).choices("abcdefgh ", k=1000))
    rows = [
        (1, f"<{passage[:200]}>"),
        (2, f"[{passage[:200]}]"),
        (3, f"<{passage[300:499]}>"),
        (4, f"[{passage[300:499]}]"),
        (
            5,
            random_text(5, 70)
            + passage[600:900]
            + random_text(6, 70)
            + passage[600:900],
        ),
        (6, "q" * 200),
        (7, "r" * 201),
        (8, random_text(8, 40) + "one two three " * 40 + random_text(9, 40)),
        (9, "é" + random_text(10, 50) + "é"),
        (10, "©" + random_text(10, 50) + "è"),
        (11, random_text(906, 20_000)[30_000:70_000]),
    ]
    assert_equals_brute_force(spark, rows + make_edge_case_rows(), 200)


@pytest.mark.parametrize("length, per_collection", [(12, 4096), (15, 5), (2, 4096)])
def test_dense_repeats_match_brute_force_including_skewed_anchors(
    spark, monkeypatch, length, per_collection
):
    monkeypatch.setattr(repeated_passages, "SEGMENTS_PER_COLLECTION", per_collection)
    rng = random.Random(length)
    rows = [(id, "".join(rng.choices("ab", k=rng.randint(0, 60)))) for id in range(150)]
    patterns = [
        "".join(rng.choices("cdefghijklmnop", k=rng.randint(1, 9))) for _ in range(150)
    ]
    rows += [
        (200 + id, (pattern * 30)[: rng.randint(10, 30)])
        for id, pattern in enumerate(patterns)
    ]
    assert_equals_brute_force(spark, rows, length)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
