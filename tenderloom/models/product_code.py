"""Predict a tender's product code from its subject.

The model is a decision list over word unigrams and bigrams (Yarowsky, "Decision Lists for Lexical
Ambiguity Resolution", 1994). Each feature (`clue`) maps to the code it most often co-occurs with,
and a text is classified by its highest-confidence feature. Unlike a word-by-code weight matrix,
the model stays linear in size with millions of codes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc_nulls_last,
    expr,
    inline,
    lit,
    posexplode,
    when,
)

from tenderloom.functions.lists import distinct_non_empty, empty_if_null
from tenderloom.functions.text import extract_words
from tenderloom.operators.joins import join_dimension
from tenderloom.operators.ranking import first_per_group, argmax
from tenderloom.schemas import MARKET_KEY

# Pseudo-count of negative examples, which gives rare features lower confidence than frequent ones.
CONFIDENCE_SMOOTHING = 2


def _explode_features(df: DataFrame) -> DataFrame:
    """Explode each `subject` into one row per distinct feature (`clue`), with a `has_words` flag.

    Every subject includes the empty-string feature, which therefore maps to the most common code overall.
    """
    bigrams = (
        "transform(words, (word, index) -> concat_ws(' ', word, get(words, index + 1)))"
    )
    return (
        df.withColumn("words", empty_if_null(extract_words("subject")))
        .selectExpr(
            "*",
            "size(words) > 0 AS has_words",
            f"array_union(array_append(words, ''), {bigrams}) AS clues",
        )
        .selectExpr(*df.columns, "has_words", "explode_outer(clues) AS clue")
    )


def fit_codes(contracts: DataFrame) -> DataFrame:
    """Fit the decision list, returning a `predicted_code` and `confidence` for each feature (`clue`)."""
    labelled = contracts.select(
        "subject", posexplode(distinct_non_empty("ktru")).alias("position", "code")
    )
    return (
        _explode_features(labelled)
        .groupBy("clue", "code")
        .agg(
            count("*").alias("together"),
            expr("count_if(position = 0) AS contracts_led"),
        )
        .groupBy("clue")
        .agg(
            argmax("code", "together").alias("predicted_code"),
            expr(
                f"max(together) / (sum(contracts_led) + {CONFIDENCE_SMOOTHING}) AS confidence"
            ),
        )
    )


def predict_codes(
    model: DataFrame, tenders: DataFrame, key: str = "purchase_number"
) -> DataFrame:
    """Add `predicted_code` and `confidence` based on each tender's `subject`; both are null if it has no words."""
    features = _explode_features(tenders)
    # Every tender has the empty-string feature, so apply its single model row as a scalar instead of joining it.
    fallback = (
        model.filter("clue = ''")
        .selectExpr("struct(predicted_code, confidence)")
        .scalar()
    )
    fallback_predictions = features.filter("clue = ''").select(
        "*", inline(array(when(col("has_words"), fallback)))
    )
    candidates = join_dimension(
        features.filter("clue <> ''"), model, ["clue"]
    ).unionByName(fallback_predictions)
    best = first_per_group(
        candidates, [key], [desc_nulls_last("confidence"), "predicted_code"]
    )
    return best.select(*tenders.columns, "predicted_code", "confidence")


def match_to_markets(
    model: DataFrame, tenders: DataFrame, markets: DataFrame, min_confidence: float
) -> DataFrame:
    """Predict each tender's code and set `is_match` if it meets `min_confidence` and its market is in `markets`."""
    predictions = predict_codes(model, tenders).withColumnRenamed(
        "predicted_code", "ktru_code"
    )
    joined = join_dimension(
        predictions, markets.withColumn("is_listed", lit(True)), MARKET_KEY, "left"
    )
    is_match = (
        (col("is_listed") & (col("confidence") >= min_confidence))
        .eqNullSafe(True)
        .alias("is_match")
    )
    detail_cols = ["max_price", "collecting_end", "subject"]
    return joined.select(
        "purchase_number", *MARKET_KEY, "confidence", is_match, *detail_cols
    )
