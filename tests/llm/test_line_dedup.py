import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from tenderloom.llm import line_dedup
from tenderloom.llm.line_dedup import deduplicate_lines, deduplicate_lines_with_stats
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
    random_words,
)


def brute_force(rows, similarity):
    """Return each row's id, deduplicated text and removed line count by comparing each line with all earlier lines."""
    threshold = Fraction(str(similarity))
    seen_word_sets = []
    results = {}
    for id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            words = set(line.encode().lower().split())
            if not words or not any(
                Fraction(len(words & other), len(words | other)) >= threshold
                for other in seen_word_sets
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        results[id, text] = (
            id,
            None if text is None else "\n".join(retained_lines),
            len(lines) - len(retained_lines),
        )
    return sort_rows(results[row] for row in rows)


def make_near_duplicate_lines(seed):
    """Build documents by repeatedly mutating lines of 1 to 300 words, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    vocabulary = random_words(seed, 900)
    lines = [
        rng.sample(vocabulary, size)
        for size in (1, 4, 5, 9, 10, 30, 62, 64, 70, 128, 300)
    ]
    for _ in range(500):
        base_line = rng.choice(lines)
        edit_counts = [rng.randint(0, 1 + len(base_line) // 5) for _ in range(2)]
        lines.append(
            rng.sample(base_line, max(0, len(base_line) - edit_counts[0]))
            + rng.sample(vocabulary, edit_counts[1])
        )
    rng.shuffle(lines)
    return [
        (id, "\n".join(map(" ".join, lines[id : id + 4])))
        for id in range(0, len(lines), 4)
    ]


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    rows = [
        (2, "a b c d e f\n\nx y z\n"),
        (1, "a b c d\nE  D C B A A\nw x y z"),
        (3, "a b c d"),
    ]
    docs_df = make_documents_df(spark, rows).withColumn("n_chars", lit(-1))
    result_df = deduplicate_lines(docs_df)
    assert result_df.columns == docs_df.columns
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_chars") == [
        (1, "a b c d\nw x y z", 15),
        (2, "\nx y z\n", 7),
        (3, "", 0),
    ]


@pytest.mark.parametrize(
    "similarity, partners, per_cell",
    [(0.8, 2, 2**15), (0.8, 1000, 2**15), (0.7, 0, 16)],
)
def test_deduplication_matches_brute_force_on_every_code_path(
    spark, many_partitions, monkeypatch, similarity, partners, per_cell
):
    monkeypatch.setattr(line_dedup, "FIRST_PARTNERS", partners)
    monkeypatch.setattr(line_dedup, "POSTINGS_PER_CELL", per_cell)
    rows = make_near_duplicate_lines(partners) + make_edge_case_rows()
    result_df = deduplicate_lines_with_stats(make_documents_df(spark, rows), similarity)
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_removed") == brute_force(
        rows, similarity
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines_with_stats(make_documents_df(spark, [])).collect() == []
