import math

import numpy as np
from pyspark.sql.functions import col, lit

from tenderloom.llm import pivot_search
from tenderloom.llm.pivot_search import (
    PivotTable,
    pivot_distances,
    quantize,
    top_inner_products,
)
from tests.llm.corpus import sort_rows, collect_sorted_rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries, candidates, k):
    for query_id, query in dict(queries).items():
        scores = [
            (id, sum(a * b for a, b in zip(query, vector)))
            for id, vector in candidates
            if id != query_id
        ]
        clamped_scores = sorted(
            ((id, max(-(2**63), min(2**63 - 1, s))) for id, s in scores),
            key=lambda p: (-p[1], p[0]),
        )
        yield from (
            (query_id, rank, id, score)
            for rank, (id, score) in enumerate(clamped_scores[:k], 1)
        )


def test_multi_block_search_matches_brute_force_with_ties_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(pivot_search, "CANDIDATES_PER_BLOCK", 150)
    monkeypatch.setattr(pivot_search, "QUERIES_PER_BLOCK", 20)
    valid_rows = list(
        enumerate(np.random.default_rng(0).integers(-4, 5, (500, 3)).tolist())
    )
    valid_rows += [
        (510, []),
        (520, [0, 0, 0]),
        (530, [1]),
        (540, [1, 2, 3, 4, 5]),
        (-10, [9, 9, 9]),
        (-10, [9, 9, 9]),
    ]
    valid_rows += [(550, [2**62, 0, 0]), (551, [2**62, 1, 0]), (560, [-(2**63), 0, 0])]
    vectors_df = spark.createDataFrame(
        [*valid_rows, (570, None), (None, [9, 9, 9])], SCHEMA
    ).withColumn("distances", lit(1))
    result_df = top_inner_products(vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5)
    expected = brute_force(
        [row for row in valid_rows if row[0] % 10 == 0], valid_rows, 5
    )
    assert collect_sorted_rows(
        result_df, "query_id", "rank", "vec_id", "score"
    ) == sort_rows(expected)


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    two_row_df = spark.createDataFrame([(0, [1]), (1, [-2])], SCHEMA)
    empty_df = spark.createDataFrame([], SCHEMA)
    assert collect_sorted_rows(
        top_inner_products(two_row_df, two_row_df, 5), "query_id", "rank", "score"
    ) == [(0, 1, -2), (1, 1, -2)]
    assert (
        top_inner_products(two_row_df, empty_df, 5).collect()
        == top_inner_products(empty_df, two_row_df, 5).collect()
        == []
    )


def test_bounds_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-100, 100, (20, 16))
    vectors = np.repeat(centroids, 200, axis=0) + rng.integers(-3, 4, (4000, 16))
    distances = pivot_distances(vectors, centroids.astype(float))
    _, scores, scored_count = PivotTable(np.arange(4000), vectors, distances).search(
        0, vectors[0], distances[0], 5
    )
    assert scores.tolist() == sorted(vectors[1:] @ vectors[0], reverse=True)[:5]
    assert scored_count <= 512


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.999],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
    ]
    embeddings_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    assert [
        row[0]
        for row in embeddings_df.select(quantize(col("embedding"), 256)).collect()
    ] == [
        [128, -1, 255],
        [],
        *[None] * 5,
    ]
