"""Exact top-k inner product search, pruned with precomputed pivot distances.

For any pivot `p`, `|d(q, p) - d(x, p)|` is a lower bound on the distance `d(q, x)`. The maximum over
all pivots gives an upper bound on the inner product, since `2 q.x = |q|^2 + |x|^2 - d(q, x)^2`.
Candidates are scored in descending order of upper bound, until the next bound falls below the
current k-th best score. This is the LAESA method of Mico, Oncina and Vidal (1994).

Each task compares one bounded block of queries with one bounded block of candidates.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from tenderloom.llm.arrays import get_ragged_indices, to_list_array
from tenderloom.llm.tables import bounded_sample, save
from tenderloom.llm.workers import prepare_workers
from tenderloom.operators.ranking import first_per_group, top_n_per_group

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 2048

# Upper bounds are padded by this fraction of the squared norms, which far exceeds float64 rounding error.
_TOLERANCE = 1e-9

_FIRST_RUN, _LONGEST_RUN = 32, 1024
_MAX_TASKS = 2**17
_INT64_INFO = np.iinfo(np.int64)


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component `x` to `floor(scale * x)`. Return null if any component is null or non-finite."""
    values = embedding.cast("array<double>")
    all_finite = forall(
        values, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return when(all_finite, transform(values, lambda value: floor(value * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    num_pivots: int = 32,
    pivot_sample_size: int = 2048,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and an integer `vector`. Candidates with the query's id are excluded,
    ties go to the smaller id, and a query gets fewer than `k` rows if there are too few candidates.
    Rows with a null id or vector are dropped. Shorter vectors are zero-padded, and scores are clamped
    to the int64 range. Queries are deduplicated by id; candidates are not. Pivots are selected from
    a sample of `pivot_sample_size` candidates, which affects only performance.
    """
    prepare_workers(candidates.sparkSession)
    candidates, queries = _select_valid_vectors(candidates), first_per_group(
        _select_valid_vectors(queries), ["vec_id"], ["vector"]
    )
    sample = bounded_sample(candidates, "vec_id", pivot_sample_size).toArrow()["vector"]
    pivots = _select_farthest_pivots(
        _to_matrix(sample, _max_dimension(sample)).astype(np.float64), num_pivots
    )

    @arrow_udf("array<double>")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        distances = pivot_distances(
            _to_matrix(vectors, max(_max_dimension(vectors), pivots.shape[1])), pivots
        )
        return to_list_array(
            distances.ravel(), len(pivots) * np.arange(len(vectors) + 1)
        )

    query_table, candidate_table = (
        save(df.withColumn("distances", compute_distances("vector")))
        for df in (queries, candidates)
    )
    num_query_blocks = max(1, math.ceil(query_table.count / QUERIES_PER_BLOCK))
    num_candidate_blocks = max(
        1, math.ceil(candidate_table.count / CANDIDATES_PER_BLOCK)
    )
    num_tasks = min(num_query_blocks * num_candidate_blocks, _MAX_TASKS)

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(F.hash("vec_id"), lit(num_blocks))

    def explode_block_ids(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def group_by_block_pair(
        rows: DataFrame, query_block: Column, candidate_block: Column
    ) -> GroupedData:
        blocked_df = rows.select(
            "*",
            query_block.alias("query_block"),
            candidate_block.alias("candidate_block"),
        )
        pair_id = col("query_block").cast("long") * num_candidate_blocks + col(
            "candidate_block"
        )
        keyed_df = blocked_df.select(
            *rows.columns,
            pair_id.alias("pair"),
            (pair_id % num_tasks).cast("int").alias("task")
        )
        return keyed_df.repartitionById(num_tasks, "task").groupBy("task", "pair")

    block_pairs = group_by_block_pair(
        query_table.rows,
        hash_to_block(num_query_blocks),
        explode_block_ids(num_candidate_blocks),
    ).cogroup(
        group_by_block_pair(
            candidate_table.rows,
            explode_block_ids(num_query_blocks),
            hash_to_block(num_candidate_blocks),
        )
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k)

    scores_df = block_pairs.applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    top_k_df = top_n_per_group(scores_df, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k_df.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    return rows.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).dropna()


def _max_dimension(vectors: pa.Array | pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(vectors)).as_py() or 0


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    values = pc.list_flatten(vectors).fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[get_ragged_indices(pc.list_value_length(vectors).to_numpy())] = values
    return matrix


def _select_farthest_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of the sample, with the origin as the first pivot."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(count - 1, len(sample))):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()])
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from each vector to each pivot, zero-padding the pivots if needed."""
    padded = np.pad(pivots, [(0, 0), (0, vectors.shape[1] - pivots.shape[1])])
    return np.stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in padded], axis=1
    )


class PivotTable:
    """Search index over one block of candidates and their pivot distances."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._distances = np.ascontiguousarray(distances.T)
        self._squares = np.square(vectors, dtype=np.float64).sum(axis=1)
        self._gaps = np.empty_like(self._distances)

    def search(
        self, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top `k` ids and scores, excluding `query_id`, and the number of candidates scored."""
        query_sq_norm = np.square(query, dtype=np.float64).sum()
        np.subtract(self._distances, distances[:, None], out=self._gaps)
        min_distances = np.abs(self._gaps, out=self._gaps).max(axis=0)
        sq_norm_sums = query_sq_norm + self._squares
        upper_bounds = (sq_norm_sums - min_distances**2) / 2 + _TOLERANCE * (
            sq_norm_sums + distances.max() ** 2
        )
        order = np.argsort(-upper_bounds)
        order = order[self._ids[order] != query_id]
        may_overflow = query_sq_norm * self._squares.max(initial=0) >= 2.0**124

        ids = scores = np.empty(0, np.int64)
        num_scored = 0
        while num_scored < len(order) and (
            len(scores) < k or upper_bounds[order[num_scored]] >= scores[-1]
        ):
            batch = order[
                num_scored : num_scored + min(_LONGEST_RUN, max(_FIRST_RUN, num_scored))
            ]
            num_scored += len(batch)
            batch_scores = self._scores(batch, query, may_overflow)
            eligible = batch_scores >= scores[-1] if len(scores) == k else slice(None)
            ids = np.concatenate([ids, self._ids[batch[eligible]]])
            scores = np.concatenate([scores, batch_scores[eligible]])
            top_k = np.lexsort((ids, ~scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
        return ids, scores, num_scored

    def _scores(
        self, rows: np.ndarray, query: np.ndarray, may_overflow: bool
    ) -> np.ndarray:
        vectors = self._vectors.take(rows, axis=0)
        if may_overflow:
            return np.clip(
                vectors.astype(object) @ query.astype(object),
                _INT64_INFO.min,
                _INT64_INFO.max,
            ).astype(np.int64)
        return vectors @ query


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        width = max(
            _max_dimension(queries["vector"]), _max_dimension(candidates["vector"])
        )
        num_pivots = _max_dimension(queries["distances"])

        def to_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            return (
                rows["vec_id"].to_numpy(),
                _to_matrix(rows["vector"], width),
                _to_matrix(rows["distances"], num_pivots),
            )

        index = PivotTable(*to_arrays(candidates))
        for query_id, query, distances in zip(*to_arrays(queries)):
            ids, scores, _ = index.search(query_id, query, distances, k)
            results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])
