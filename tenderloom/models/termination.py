"""Scorecard model for the probability that a contract is terminated rather than completed.

Each feature value (supplier, market, discount bin and so on) is assigned points equal to the
difference between its historical termination log-odds and the baseline. The summed points are
converted to a probability. Rates are shrunk toward the baseline with empirical Bayes: shrinkage is
weak for features whose values have truly different rates, and almost total for features that show
only noise. Fitting takes a single aggregation over the contracts.
"""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode_outer

from tenderloom.functions.numbers import discount_pct
from tenderloom.operators.joins import join_dimension
from tenderloom.schemas import TEXT_LIST
from tenderloom.session import materialize

# Maps each feature to the SQL for its array of values. "base" is the intercept, shared by all contracts.
FEATURE_EXPRS = {
    "base": "array('')",
    "supplier": "suppliers",
    "customer": "array(customer)",
    "region": "array(string(region_code))",
    "market": "transform(ktru, code -> region_code || ' ' || code)",
    "discount": "array(string(floor(if(discount < 0, -5, if(discount > 50, 50, discount)) / 5)))",
    "term": "array(string(floor(log2(datediff(exe_end, exe_start)))))",
    "price": "array(string(floor(log2(price))))",
}

# Low-cardinality features: fewer than 100 distinct values regardless of the number of contracts.
_BINNED_FEATURES = ["base", "discount", "term", "price"]


def with_outcome(contracts: DataFrame) -> DataFrame:
    """Filter to running, terminated and completed contracts and add the `was_terminated` label (null if running)."""
    known_stage_contracts = contracts.filter("stage IN ('E', 'ET', 'EC')")
    return known_stage_contracts.withColumn(
        "was_terminated", F.expr("nullif(stage, 'E') = 'ET'")
    )


def extract_features(contracts: DataFrame) -> DataFrame:
    """Build one array column per feature. The input must include `was_terminated` and `start_price`."""
    # Cast all arrays to one type, as `unpivot` would otherwise take element nullability from the first.
    feature_exprs = [
        f"cast(array_distinct({expr}) AS {TEXT_LIST}) AS {name}"
        for name, expr in FEATURE_EXPRS.items()
    ]
    with_discount = contracts.withColumn(
        "discount", discount_pct(col("price"), col("start_price"))
    )
    return with_discount.selectExpr(
        "reg_num", "published_at", "was_terminated", *feature_exprs
    )


def _explode_features(features: DataFrame) -> DataFrame:
    """Unpivot to one row per contract, feature (`trait`) and `value`, weighted by its `share` of the feature.

    Missing values become empty strings.
    """
    return (
        features.unpivot(
            ["reg_num", "was_terminated"], list(FEATURE_EXPRS), "trait", "entries"
        )
        .withColumn("share", F.expr("1 / greatest(size(entries), 1)"))
        .withColumn("value", explode_outer("entries"))
        .fillna({"value": ""})
    )


def fit_scorecard(training_features: DataFrame) -> DataFrame:
    """Fit the scorecard on the features of finished contracts, returning `points` per `trait` and `value`."""
    value_counts = materialize(
        _explode_features(training_features)
        .groupBy("trait", "value")
        .agg(
            F.expr("double(count(*)) AS n"),
            F.expr("double(count_if(was_terminated)) AS bad"),
        )
    )
    # Beta-binomial method of moments: the overdispersion of the per-value rates gives the
    # intraclass correlation, which determines the prior strength as a pseudo-count of contracts.
    feature_priors = (
        value_counts.groupBy("trait")
        .agg(
            F.expr("(sum(bad) + 1) / (sum(n) + 2) AS norm"),
            F.expr("sum(bad * bad / n) - sum(bad) * sum(bad) / sum(n) AS scatter"),
            F.expr("count(*) - 1 AS by_chance"),
            F.expr("sum(n) - sum(n * n) / sum(n) - (count(*) - 1) AS at_most"),
        )
        .withColumn(
            "correlation",
            F.expr(
                "(scatter / (norm * (1 - norm)) - by_chance) / greatest(at_most, 1)"
            ),
        )
        .selectExpr(
            "trait",
            "norm",
            "round(1 / least(greatest(correlation, 1e-4), 0.5) - 1, 1) AS prior",
        )
    )
    log_odds = "ln((bad + prior * norm) / (n - bad + prior * (1 - norm)))"
    # The priors are safe to broadcast: there is only one row per feature.
    return value_counts.join(broadcast(feature_priors), "trait").selectExpr(
        "trait",
        "value",
        f"{log_odds} - if(trait = 'base', 0, ln(norm / (1 - norm))) AS points",
    )


def score_contracts(scorecard: DataFrame, features: DataFrame) -> DataFrame:
    """Return each contract's predicted `risk` and its label. Unseen feature values score zero points."""
    # Sum points as decimals so that the result does not depend on row order.
    risk = F.expr(
        "1 / (1 + exp(-sum(cast(nvl(points, 0) * share AS decimal(8,6))))) AS risk"
    )
    exploded = _explode_features(features)
    join_keys = ["trait", "value"]
    is_binned = col("trait").isin(_BINNED_FEATURES)
    # Broadcast the few binned scorecard rows to avoid skew: a shuffle would send a whole bin to one task.
    binned = exploded.filter(is_binned).join(
        broadcast(scorecard.filter(is_binned)), join_keys, "left"
    )
    scored = join_dimension(
        exploded.filter(~is_binned), scorecard, join_keys, "left"
    ).unionByName(binned)
    return scored.groupBy("reg_num", "was_terminated").agg(risk)


def ranking_quality(predictions: DataFrame) -> float:
    """Compute ROC AUC: the probability that a terminated contract has a higher risk than a completed one."""
    labeled = predictions.filter("was_terminated IS NOT NULL").selectExpr(
        "risk", "double(was_terminated) AS label"
    )
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labeled)
