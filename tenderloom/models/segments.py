"""Segment suppliers by size and diversification, using k-means on log-scaled features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count, expr, lit

from tenderloom.functions.lists import explode_distinct
from tenderloom.operators.suppliers import PRODUCT_GROUP_LENGTH
from tenderloom.session import materialize_with_metrics

FEATURE_COLUMNS = (
    "contracts_count",
    "regions_count",
    "customers_count",
    "okpd2_groups",
)

_FEATURE_VECTOR_EXPR = (
    f"array({', '.join(f'log1p({name})' for name in FEATURE_COLUMNS)})"
)


def build_supplier_features(contracts: DataFrame) -> DataFrame:
    """Count each supplier's contracts and distinct regions, customers and product groups."""
    return (
        explode_distinct(contracts, "suppliers", "inn")
        .selectExpr(
            "inn",
            "region_code",
            "customer",
            "posexplode_outer(okpd2) AS (position, code)",
        )
        .groupBy("inn")
        .agg(
            expr("count_if(coalesce(position, 0) = 0) AS contracts_count"),
            expr("count(DISTINCT region_code) AS regions_count"),
            expr("count(DISTINCT customer) AS customers_count"),
            expr(
                f"count(DISTINCT left(nullif(code, ''), {PRODUCT_GROUP_LENGTH})) AS okpd2_groups"
            ),
        )
    )


def segment_suppliers(features: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add each supplier's `segment`, numbered from 0 in ascending order of contract count.

    Identical feature vectors share a segment, and all segments are used if there are enough distinct vectors.
    """
    # K-means initialization depends on row position, so fix the partitioning and order for reproducibility.
    partitioned = features.repartition("inn").sortWithinPartitions("inn")
    features, metrics = materialize_with_metrics(partitioned, suppliers=count("*"))
    if not metrics["suppliers"]:
        return features.withColumn("segment", lit(0))

    vectors = features.select(
        array_to_vector(expr(_FEATURE_VECTOR_EXPR)).alias("features")
    )
    model = KMeans(k=num_segments, solver="row", tol=0.02, seed=1).fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        clusters = (
            _with_nearest_centroid(features, centroids)
            .groupBy("nearest.cluster")
            .agg(
                expr("avg(log1p(contracts_count)) AS size"),
                expr(
                    f"max(struct(nearest.distance, {_FEATURE_VECTOR_EXPR} AS point)) AS outlier"
                ),
                expr(
                    f"min({_FEATURE_VECTOR_EXPR}) <> max({_FEATURE_VECTOR_EXPR}) AS is_mixed"
                ),
            )
            .collect()
        )
        outliers = [row.outlier for row in clusters if row.is_mixed]
        if len(clusters) == num_segments or not outliers:
            break
        # K-means left a cluster empty: reseed it with the point farthest from its assigned centroid.
        centroids = [centroids[row.cluster] for row in clusters] + [max(outliers).point]

    sorted_cluster_ids = [
        row.cluster for row in sorted(clusters, key=lambda row: (row.size, row.cluster))
    ]
    segment = array_position(lit(sorted_cluster_ids), col("nearest.cluster")) - 1
    return _with_nearest_centroid(features, centroids).select(
        *features.columns, segment.cast("int").alias("segment")
    )


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's supplier count and its centroid, converted from log scale back to counts."""
    centroid_cols = [
        expr(f"expm1(avg(log1p({name}))) AS {name}") for name in FEATURE_COLUMNS
    ]
    return segmented.groupBy("segment").agg(
        count("*").alias("suppliers"), *centroid_cols
    )


def _with_nearest_centroid(df: DataFrame, centroids: list[list[float]]) -> DataFrame:
    def squared_distance_expr(centroid: list[float]) -> str:
        return " + ".join(
            f"pow(log1p({name}) - {value!r}D, 2)"
            for name, value in zip(FEATURE_COLUMNS, centroid)
        )

    candidates = (
        f"named_struct('distance', {squared_distance_expr(centroid)}, 'cluster', {i})"
        for i, centroid in enumerate(centroids)
    )
    return df.selectExpr("*", f"array_min(array({', '.join(candidates)})) AS nearest")
