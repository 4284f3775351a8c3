"""Toxicity scoring and filtering with a convolutional classifier and per-language thresholds.

The classifier is trained on a bounded sample of labelled documents, using only their text. Thresholds
are calibrated on the remaining labelled documents. Inference does not shuffle the text.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tenderloom.llm.convolution import ConvolutionSettings, fit_classifier
from tenderloom.llm.documents import temp_column_name, sanitized_text
from tenderloom.llm.tables import MaterializedTable, bounded_sample, save
from tenderloom.llm.workers import prepare_workers
from tenderloom.operators.ranking import first_per_group

# Thresholds are multiples of 0.01.
_THRESHOLD_STEPS = 100

# Hold out one in this many labelled documents, so that even a small table has calibration data.
_RESERVED = 10

# A language overrides the default threshold only if that avoids more than this many errors.
_CHANCE_ERRORS = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A broadcast classifier, a calibrated `threshold` per `lang`, and a default for other languages."""

    classifier: Broadcast
    thresholds: MaterializedTable
    default_threshold: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    default_threshold: float = 0.3,
    max_examples: int = 12_000,
    max_example_bytes: int = 32 * 2**20,
    settings: ConvolutionSettings = ConvolutionSettings(),
) -> ToxicityModel:
    """Train a toxicity model on the documents in `labels`, which has columns `doc_id` and `toxic` (0 or 1).

    Training uses at most `max_examples` untruncated texts, up to `max_example_bytes` in total. Null labels
    and IDs are ignored, and conflicting labels resolve to toxic. Without labels, nothing is rejected.
    """
    spark = prepare_workers(docs.sparkSession)
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("toxic")
    ).dropna()
    valid_labels = save(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    texts = docs.select("doc_id", "lang", sanitized_text().alias("text"))

    train_candidates = valid_labels.rows.filter(
        pmod(xxhash64("doc_id"), lit(_RESERVED)) != 0
    )
    sampled_labels = save(bounded_sample(train_candidates, "doc_id", max_examples))
    examples = _limit_by_bytes(
        texts.join(sampled_labels.sized, "doc_id"), max_example_bytes
    )
    sample = examples.orderBy("doc_id").select("text", "toxic").toArrow()
    classifier = spark.sparkContext.broadcast(
        fit_classifier(sample["text"], sample["toxic"].to_numpy(), settings)
    )

    holdout_labels = save(
        valid_labels.rows.join(examples.select("doc_id"), "doc_id", "left_anti")
    )
    scored = texts.join(holdout_labels.sized, "doc_id").select(
        "lang", "toxic", _score(classifier).alias("score")
    )
    thresholds = save(
        calibrate_thresholds(scored, default_threshold),
        extra_bytes=octet_length("lang"),
    )
    return ToxicityModel(classifier, thresholds, default_threshold)


def _limit_by_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Select documents from a bounded sample up to `max_bytes` in total, in a content-independent order."""
    eligible = sample.withColumn("bytes", octet_length("text")).filter(
        col("bytes") <= max_bytes // 4
    )
    deduplicated = save(first_per_group(eligible, ["doc_id"], ["text"])).rows
    cumulative_bytes = F.sum("bytes").over(Window.orderBy(F.hash("doc_id"), "doc_id"))
    selected_ids = deduplicated.select(
        "doc_id", cumulative_bytes.alias("total")
    ).filter(col("total") <= max_bytes)
    return deduplicated.join(selected_ids, "doc_id", "left_semi")


def calibrate_thresholds(scored: DataFrame, default_threshold: float) -> DataFrame:
    """Find the `threshold` per `lang` that minimizes classification errors, given `score` and `toxic`.

    Ties go to the threshold closest to the default. Rows with a null language are ignored.
    """
    default_step = round(default_threshold * _THRESHOLD_STEPS)
    histogram = (
        scored.filter(col("lang").isNotNull())
        .groupBy("lang", "toxic", floor(col("score") * _THRESHOLD_STEPS).alias("bin"))
        .count()
    )
    candidates = histogram.withColumn(
        "step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    is_misclassified = (col("bin") >= col("step")) != (col("toxic") == 1)
    errors = candidates.groupBy("lang", "step").agg(
        F.sum(when(is_misclassified, col("count")).otherwise(0)).alias("errors")
    )
    distance_from_default = F.abs(col("step") - default_step)
    cost = col("errors") + when(distance_from_default > 0, _CHANCE_ERRORS).otherwise(0)
    best = first_per_group(errors, ["lang"], [cost, distance_from_default, "step"])
    return best.select("lang", (col("step") / _THRESHOLD_STEPS).alias("threshold"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1), the `threshold` for the row's `lang`, and `rejected` (score >= threshold).

    The score depends only on the text; null and empty texts are scored as texts with no words.
    Null and uncalibrated languages use the default threshold.
    """
    lang_col = temp_column_name()
    threshold_col = temp_column_name()
    thresholds = model.thresholds.sized.toDF(lang_col, threshold_col)
    return (
        docs.join(thresholds, col("lang") == col(lang_col), "left")
        .withColumn("score", _score(model.classifier))
        .withColumn("threshold", coalesce(threshold_col, lit(model.default_threshold)))
        .withColumn("rejected", col("score") >= col("threshold"))
        .drop(lang_col, threshold_col)
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows rejected by `score_toxicity`, leaving the others unchanged."""
    wrapped = docs.select("lang", "text", struct("*").alias("row"))
    return score_toxicity(wrapped, model).filter(~col("rejected")).select("row.*")


def _score(classifier: Broadcast) -> Column:
    @arrow_udf("double")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        return pa.array(classifier.value.probabilities(texts))

    return toxicity_udf(sanitized_text())
