"""Recommend suppliers that are likely to start selling a product.

New suppliers of a code come from two neighborhoods (`circle`): sellers of sibling codes, and general
resellers. A supplier's score is the larger of its share of contracts for sibling codes and its share
of distinct codes sold overall. The baseline uses only the second, global neighborhood.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, desc, explode, expr, lit

from tenderloom.functions.lists import explode_distinct
from tenderloom.operators.joins import join_dimension
from tenderloom.operators.ranking import add_row_index, top_n_per_group

# Sibling codes share the same OKPD2 prefix.
_OKPD2_LENGTH = len("NN.NN.NN.NNN")

_GLOBAL_NEIGHBORHOOD = "everywhere"

# A code's neighborhoods, with the weight that a supplier's sales of the code contribute to each.
_NEIGHBORHOODS_EXPR = f"stack(2, 'near ' || left(ktru_code, {_OKPD2_LENGTH}), sales, '{_GLOBAL_NEIGHBORHOOD}', 1L) AS (circle, weight)"

_METHODS_EXPR = f"explode(if(circle = '{_GLOBAL_NEIGHBORHOOD}', array('model', 'baseline'), array('model')))"


def count_supplier_sales(contracts: DataFrame) -> DataFrame:
    """Count contracts (`sales`) per product code and supplier."""
    exploded = explode_distinct(
        explode_distinct(contracts, "ktru", "ktru_code"), "suppliers", "inn"
    )
    return exploded.groupBy("ktru_code", "inn").agg(count("*").alias("sales"))


def recommend(history: DataFrame, codes: DataFrame, top_n: int) -> DataFrame:
    """For each code in `codes` with `sales` in `history`, return the `top_n` suppliers that have never sold it.

    Returns one ranking per `method`: 'model' and 'baseline'.

    Suppliers are ranked once per neighborhood. Scoring all of them for every code would be quadratic, but
    each of a code's `top_n` candidates ranks at most `top_n` positions below the top or below an existing
    supplier. Searching only those positions is exact, and linear in the number of sales.
    """
    neighborhood_sales = history.selectExpr("ktru_code", "inn", _NEIGHBORHOODS_EXPR)
    weights = neighborhood_sales.groupBy("circle", "inn").agg(
        F.sum("weight").alias("weight")
    )
    ranking = add_row_index(weights, ["circle", desc("weight"), "inn"], "position")
    neighborhood_stats = ranking.groupBy("circle").agg(
        expr("min(position) - 1 AS top"), expr("sum(weight) AS total")
    )

    supplier_counts = (
        history.groupBy("ktru_code")
        .agg(count("*").alias("insiders"))
        .join(codes, "ktru_code", "left_semi")
    )
    existing_suppliers = join_dimension(
        neighborhood_sales.drop("weight"), supplier_counts, ["ktru_code"]
    )
    candidate_positions = (
        _join_neighborhoods(
            join_dimension(existing_suppliers, ranking, ["circle", "inn"]),
            neighborhood_stats,
        )
        .withColumn("taken", explode(array("top", "position")))
        # Beyond this position, at least `top_n` candidates already rank higher.
        .filter(f"taken - top < insiders + {top_n:d}")
        .withColumn("step", explode(lit(list(range(top_n + 1)))))
        .groupBy("ktru_code", "circle", "total", expr("taken + step AS position"))
        .agg(F.min("step").alias("distance"))
        .filter("distance > 0")
    )
    scored = (
        join_dimension(candidate_positions, ranking, ["circle", "position"])
        .withColumn("method", expr(_METHODS_EXPR))
        .groupBy("method", "ktru_code", "inn")
        .agg(expr("max(weight / total) AS score"))
    )
    top_suppliers = top_n_per_group(
        scored, ["method", "ktru_code"], [desc("score"), "inn"], top_n
    )
    return top_suppliers.select("method", "ktru_code", "place", "inn", "score")


def _join_neighborhoods(df: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Join rows to their neighborhood. Half share the global key, so its single row is broadcast to avoid skew."""
    is_global = col("circle") == _GLOBAL_NEIGHBORHOOD
    global_rows = df.filter(is_global).join(
        broadcast(neighborhoods.filter(is_global)), "circle"
    )
    return join_dimension(df.filter(~is_global), neighborhoods, ["circle"]).unionByName(
        global_rows
    )


def with_hits(recommendations: DataFrame, holdout_sales: DataFrame) -> DataFrame:
    """Add `is_hit`: whether the supplier sold the code in the later period covered by `holdout_sales`."""
    hits = holdout_sales.selectExpr("ktru_code", "inn", "true AS is_hit")
    return recommendations.join(hits, ["ktru_code", "inn"], "left").fillna(
        {"is_hit": False}
    )
