"""Jobs that train, persist, evaluate (on unseen data) and apply the models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    size,
)

from tenderloom.functions.lists import distinct_non_empty
from tenderloom.functions.times import subtract_months, shift_month
from tenderloom.models import (
    demand,
    discount,
    product_code,
    recommendation,
    segments,
    termination,
)
from tenderloom.operators.dumping import with_start_price
from tenderloom.operators.monitor import expire_purchases, build_watchlist
from tenderloom.operators.notices import is_biddable, get_latest_notices
from tenderloom.session import materialize
from tenderloom.settings import Run
from tenderloom.sources.inputs import repartition_small_scan
from tenderloom.sources.store import Store


def _is_before_holdout(run: Run, held_out_months: int) -> Column:
    return col("published_at") < subtract_months(run.as_of, held_out_months)


def _has_codes() -> Column:
    return size(distinct_non_empty("ktru_codes")) > 0


def _load_examples(store: Store) -> DataFrame:
    examples = discount.build_discount_examples(
        store.read("contracts"), repartition_small_scan(store.read("purchase_details"))
    )
    return examples.select(
        "reg_num", "published_at", "region_code", "ktru", "actual_discount"
    )


def predict_discount(
    spark: SparkSession, data_dir: str, run: Run = Run(), *, held_out_months: int = 2
) -> DataFrame:
    """Train and persist the winning-discount model, then predict discounts for the holdout contracts.

    Records the mean absolute error of the model and of a baseline that always predicts the median.
    """
    store = Store(spark, data_dir, run.store_dir)
    step = store.step("predict_discount", run.run_id)
    if not step.done:
        examples = materialize(_load_examples(store))
        is_train = _is_before_holdout(run, held_out_months)
        model = step.replace(
            "discount_model", discount.fit_discounts(examples.filter(is_train))
        )
        median = (
            examples.filter(is_train)
            .agg(percentile_approx("actual_discount", 0.5))
            .scalar()
        )
        predictions = discount.predict_discounts(
            model, examples.filter(~is_train), ["reg_num", "actual_discount"]
        )
        error_metrics = {
            "error": expr("avg(abs(actual_discount - predicted_discount))"),
            "baseline_error": expr("avg(abs(actual_discount - baseline))"),
        }
        step.replace(
            "discount_predictions",
            predictions.withColumn("baseline", median),
            measures=error_metrics,
        )
        step.commit()
    return step.written("discount_predictions").drop("baseline")


def suggest_bids(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Suggest a likely winning bid for each open tracked tender and flag bids that count as dumping.

    Uses the stored discount model, or trains one on the full history if none is stored.
    """
    store = Store(spark, data_dir, run.store_dir)
    has_model = "discount_model" in store.tables
    model = (
        store.read("discount_model")
        if has_model
        else materialize(discount.fit_discounts(_load_examples(store)))
    )
    open_purchases, _ = expire_purchases(store.read("active_purchases"), run.as_of)
    return discount.suggest_bids(model, open_purchases, run.rules)


def predict_notice_code(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Train a product code classifier on contract subjects, persist it, and predict each tender's code.

    Records accuracy on the tenders that already have codes.
    """
    store = Store(spark, data_dir, run.store_dir)
    step = store.step("predict_notice_code", run.run_id)
    if not step.done:
        model = step.replace(
            "code_model",
            product_code.fit_codes(repartition_small_scan(store.read("contracts"))),
        )
        tenders = get_latest_notices(store.read("notices")).select(
            "purchase_number", "subject", "ktru_codes"
        )
        predictions = product_code.predict_codes(model, tenders).select(
            "purchase_number",
            _has_codes().alias("has_codes"),
            "predicted_code",
            "confidence",
            expr("array_contains(ktru_codes, predicted_code) IS TRUE AS is_right"),
        )
        accuracy = expr("try_divide(count_if(is_right), count_if(has_codes))")
        step.replace("code_predictions", predictions, measures={"accuracy": accuracy})
        step.commit()
    return step.written("code_predictions").drop("is_right")


def match_uncoded_notices(
    spark: SparkSession, data_dir: str, run: Run = Run(), *, min_confidence: float = 0.5
) -> DataFrame:
    """Predict a product code for each open tender that lacks one, and flag matches with verified niches.

    Uses the stored code model, or trains one if none is stored.
    """
    store = Store(spark, data_dir, run.store_dir)
    has_model = "code_model" in store.tables
    model = (
        store.read("code_model")
        if has_model
        else product_code.fit_codes(repartition_small_scan(store.read("contracts")))
    )
    uncoded = get_latest_notices(store.read("notices")).filter(
        is_biddable(run.rules) & ~_has_codes()
    )
    uncoded = uncoded.filter(col("collecting_end") >= lit(run.as_of))
    return product_code.match_to_markets(
        model, uncoded, build_watchlist(store.read("target_niches")), min_confidence
    )


def predict_termination(
    spark: SparkSession, data_dir: str, run: Run = Run(), *, held_out_months: int = 3
) -> DataFrame:
    """Train and persist the termination risk scorecard, then score the holdout contracts.

    Records ROC AUC on the holdout contracts that have ended.
    """
    store = Store(spark, data_dir, run.store_dir)
    step = store.step("predict_termination", run.run_id)
    if not step.done:
        labeled_contracts = termination.with_outcome(
            repartition_small_scan(store.read("contracts"))
        )
        priced_contracts = with_start_price(
            labeled_contracts, repartition_small_scan(store.read("purchase_details"))
        )
        features = materialize(termination.extract_features(priced_contracts))
        is_train = _is_before_holdout(run, held_out_months)
        train_df = features.filter(is_train & isnotnull("was_terminated"))
        scorecard = step.replace(
            "termination_model", termination.fit_scorecard(train_df)
        )
        outcome_counts = {
            "terminated": count_if("was_terminated"),
            "completed": expr("count_if(NOT was_terminated)"),
        }
        risk_scores = termination.score_contracts(scorecard, features.filter(~is_train))
        risk_scores = step.replace(
            "termination_risks", risk_scores, measures=outcome_counts
        )
        has_both_classes = step.metrics["terminated"] and step.metrics["completed"]
        step.commit(
            ranking_quality=(
                termination.ranking_quality(risk_scores) if has_both_classes else None
            )
        )
    return step.written("termination_risks")


def recommend_suppliers(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    *,
    count: int = 5,
    held_out_months: int = 3
) -> DataFrame:
    """Recommend suppliers that have not sold a niche's product yet but are likely to.

    Records holdout hit counts for the model and for a baseline of the suppliers with the widest product range.
    """
    store = Store(spark, data_dir, run.store_dir)
    step = store.step("recommend_suppliers", run.run_id)
    if not step.done:
        contracts = store.read("contracts")
        niches = store.read("target_niches")
        is_train = _is_before_holdout(run, held_out_months)
        train_sales = materialize(
            recommendation.count_supplier_sales(contracts.filter(is_train))
        )
        holdout_sales = recommendation.count_supplier_sales(contracts.filter(~is_train))
        evaluated = recommendation.with_hits(
            recommendation.recommend(train_sales, niches, count), holdout_sales
        )
        hit_counts = {
            "hits": expr("count_if(is_hit AND method = 'model')"),
            "baseline_hits": expr("count_if(is_hit AND method = 'baseline')"),
        }
        step.replace("supplier_recommendations", evaluated, measures=hit_counts)
        step.commit()
    recommendations = step.written("supplier_recommendations").filter(
        "method = 'model'"
    )
    return recommendations.select("ktru_code", "place", "inn", "score")


def forecast_code_demand(
    spark: SparkSession, data_dir: str, run: Run = Run(), *, held_out_months: int = 1
) -> DataFrame:
    """Forecast contract counts per code for the first holdout month (the current month if `held_out_months` is 0).

    Records the total absolute error of the forecast and of a naive previous-month baseline.
    """
    store = Store(spark, data_dir, run.store_dir)
    forecast_month = shift_month(run.as_of, -held_out_months)
    error_metrics = {
        "error": expr("sum(abs(actual_count - forecast))"),
        "baseline_error": expr("sum(abs(actual_count - previous_count))"),
    }
    forecast = demand.forecast_demand(
        store.read("contracts"), run.rules.first_month, forecast_month
    )
    return store.publish("demand_forecast", forecast, measures=error_metrics)


def segment_suppliers(
    spark: SparkSession, data_dir: str, run: Run = Run(), *, count: int = 4
) -> DataFrame:
    """Cluster suppliers into segments, from local specialists to nationwide resellers.

    Records each segment's size and centroid.
    """
    store = Store(spark, data_dir, run.store_dir)
    step = store.step("segment_suppliers", run.run_id)
    if not step.done:
        features = segments.build_supplier_features(store.read("contracts"))
        assignments = step.replace(
            "supplier_segments", segments.segment_suppliers(features, count)
        )
        step.commit(
            segments=[
                row.asDict()
                for row in sorted(segments.describe_segments(assignments).collect())
            ]
        )
    return step.written("supplier_segments")
