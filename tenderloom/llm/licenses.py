"""Detect license notices at the paragraph level. The scan uses only built-in Spark functions.

A logistic regression over word unigrams and bigrams classifies each paragraph as a license family or
unknown. The unknown class probability is calibrated on held-out examples. A predicted family is
confirmed only if the paragraph also contains most of one of that family's templates.

Positive examples are notices from `license_texts`, mixed with paragraphs from a bounded sample of the
corpus. The same paragraphs, plus hard negatives that resemble notices, make up the unknown class.
"""

import random
from dataclasses import dataclass, replace
from itertools import chain, cycle, islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_union,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    element_at,
    exists,
    exp,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tenderloom.llm.documents import (
    DOCUMENT_KEY,
    extract_casefolded_words,
    select_keyed_texts,
    with_joined_columns,
)
from tenderloom.llm.license_texts import (
    NOTICE_SUFFIXES,
    NOTICE_CONNECTIVES,
    LICENSE_FAMILIES,
    HARD_NEGATIVES,
    NOTICE_PREFIXES,
    LicenseFamily,
)
from tenderloom.llm.tables import MaterializedTable, bounded_sample, typed_literal, save
from tenderloom.operators.ranking import top_n_rows

UNKNOWN = "unknown"

# Match any newline except one that wraps a long line mid-sentence.
_PARAGRAPH_END = r"\n(?<![^\n]{40}[^.!?\s][ \t\r]{0,3}\n)"

_EXAMPLES_PER_CLASS, _LONG_EXAMPLE = 240, 32
_CALIBRATION_SHARE, _DROPPED_SHARE = 1 / 5, 1 / 10


@dataclass(frozen=True)
class LicenseModel:
    """Per-n-gram `weights` and intercepts, expressed as log odds of each family versus the unknown class.

    The combined log odds of all families are calibrated as `slope * log_odds + shift`. The size of
    every table in the model is bounded by the license texts.
    """

    families: tuple[LicenseFamily, ...]
    vocabulary: list[str]
    weights: DataFrame
    intercepts: list[float]
    slope: float = 1.0
    shift: float = 0.0


def train_license_model(
    docs: DataFrame,
    families: tuple[LicenseFamily, ...] = LICENSE_FAMILIES,
    max_paragraphs: int = 2000,
) -> LicenseModel:
    """Fit and calibrate the classifier, sampling up to `max_paragraphs` paragraphs from `docs` as negatives."""
    spark = docs.sparkSession
    sentences = _create_literal_df(
        spark, _generate_examples(families), "number int, label int, text string"
    )
    sentences = sentences.withColumn("words", extract_casefolded_words(col("text")))
    ngrams = sentences.select(
        explode(concat("words", _bigrams(col("words"))))
    ).distinct()
    vocabulary = sorted(ngram for ngram, in ngrams.collect())

    negatives = _sample_negative_paragraphs(docs, families, vocabulary, max_paragraphs)
    # Augment half of the sentences with a corpus paragraph. Apply n-gram dropout to all, up to 50% for long ones.
    keyed_sentences = sentences.withColumn(
        "place", pmod(F.hash("number"), lit(2 * negatives.count + 1))
    )
    sentence_ngrams = keyed_sentences.select(
        "number", "label", "place", _extract_known_ngrams(vocabulary).alias("own")
    )
    dropout_rate = when(
        size("own") > _LONG_EXAMPLE, _deterministic_uniform(col("number"), lit(1)) / 2
    ).otherwise(_DROPPED_SHARE)
    retained_ngrams = F.filter(
        "own",
        lambda ngram: _deterministic_uniform(ngram, col("number")) >= dropout_rate,
    )
    examples = sentence_ngrams.join(negatives.sized, "place", "left").select(
        "number",
        "label",
        array_union(retained_ngrams, coalesce("grams", array())).alias("grams"),
    )
    examples = examples.union(
        negatives.rows.select(-col("place"), lit(len(families)), "grams")
    )
    examples = save(examples.repartition(1).sortWithinPartitions("number")).rows
    is_holdout = _deterministic_uniform(col("number")) < _CALIBRATION_SHARE
    return _calibrate(
        _fit(examples.filter(~is_holdout), families, vocabulary),
        examples.filter(is_holdout),
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Add `licenses` (sorted confirmed families), `license` (the most likely of them) and all `notices`.

    A paragraph is a line plus its wrapped continuation lines. Each notice has a `paragraph` index and
    a `family` whose `probability` is at least `min_probability`. Its `containment` is the largest fraction
    of a template's bigrams found in the paragraph, and it is `confirmed` if that is at least
    `min_containment`. Ties are broken by family name. Documents with no confirmed notice, including
    those with null or empty text, get license "unknown". Duplicate rows get the same result.
    """
    paragraphs = _extract_paragraph_ngrams(select_keyed_texts(docs), model.vocabulary)
    # A paragraph with no in-vocabulary bigram cannot match a template, so it stays unknown.
    candidate_ngrams = when(
        exists("grams", lambda ngram: ngram.contains(" ")), col("grams")
    )
    predictions = _predict(paragraphs, candidate_ngrams, model).filter(
        col("probability") >= min_probability
    )
    templates = broadcast(_build_template_bigrams(docs.sparkSession, model.families))
    by_paragraph = predictions.join(templates, "family").groupBy(
        *DOCUMENT_KEY, "paragraph", "family"
    )
    notices = by_paragraph.agg(
        F.max("probability").alias("probability"),
        F.max(_containment()).alias("containment"),
    )
    notices = notices.withColumn("confirmed", col("containment") >= min_containment)

    confirmed_family = when(col("confirmed"), col("family"))
    notice = struct("paragraph", "family", "probability", "containment", "confirmed")
    doc_licenses = notices.groupBy(*DOCUMENT_KEY).agg(
        F.min(when(col("confirmed"), struct(-col("probability"), "family")))[
            "family"
        ].alias("license"),
        sort_array(collect_set(confirmed_family)).alias("licenses"),
        sort_array(collect_list(notice)).alias("notices"),
    )

    def build_output_columns(joined: Column) -> dict[str, Column]:
        array_columns = {
            name: coalesce(joined[name], array()) for name in ("licenses", "notices")
        }
        return {"license": coalesce(joined["license"], lit(UNKNOWN))} | array_columns

    return with_joined_columns(
        docs,
        save(doc_licenses, extra_bytes=160 * size("notices")).sized,
        build_output_columns,
    )


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(rows, f"array<struct<{schema}>>"))
    )


def _deterministic_uniform(*columns: Column) -> Column:
    """Hash the columns to a deterministic value in [0, 1)."""
    return pmod(xxhash64(*columns), lit(1000)) / 1000


def _get_family_templates(family: LicenseFamily) -> tuple[list[str], list[str]]:
    """Return a family's grant clauses, which follow a prefix such as "Released", and its standalone templates."""
    grants = [
        f"{connective} {title}"
        for title in family.titles
        for connective in NOTICE_CONNECTIVES
    ]
    tags = [
        f"{label}: {spdx_id}"
        for spdx_id in family.identifiers
        for label in ("SPDX-License-Identifier", "License")
    ]
    return grants, [*tags, *family.passages]


def _generate_examples(families: tuple[LicenseFamily, ...]) -> list[dict]:
    """Generate numbered, class-balanced examples for each family, followed by the unknown class."""
    choose, labeled_texts = random.Random(0).choice, []
    for label, family in enumerate(families):
        grants, standalone = _get_family_templates(family)
        for template in islice(cycle(grants + 2 * standalone), _EXAMPLES_PER_CLASS):
            labeled_texts.append(
                (
                    label,
                    (
                        f"{choose(NOTICE_PREFIXES)} {template} {choose(NOTICE_SUFFIXES)}"
                        if template in grants
                        else template
                    ),
                )
            )
    labeled_texts += [
        (len(families), text)
        for text in islice(cycle(HARD_NEGATIVES), _EXAMPLES_PER_CLASS)
    ]
    return [
        {"number": index, "label": label, "text": text}
        for index, (label, text) in enumerate(labeled_texts)
    ]


def _build_template_bigrams(
    spark: SparkSession, families: tuple[LicenseFamily, ...]
) -> DataFrame:
    rows = [
        {"family": family.name, "text": text}
        for family in families
        for text in chain(*_get_family_templates(family))
    ]
    # Shorten this connective, or it would dominate a short template's bigrams regardless of the license title.
    shortened_text = F.replace("text", lit("under the terms of"), lit("terms of"))
    tokenized = _create_literal_df(
        spark, rows, "family string, text string"
    ).withColumn("words", extract_casefolded_words(shortened_text))
    return tokenized.select(
        "family", array_distinct(_bigrams(col("words"))).alias("template")
    )


def _containment() -> Column:
    return size(array_intersect("template", "grams")) / size("template")


def _bigrams(words: Column) -> Column:
    num_bigrams = greatest(size(words) - 1, lit(0))
    left_words = F.slice(words, 1, num_bigrams)
    right_words = F.slice(words, 2, num_bigrams)
    return zip_with(
        left_words, right_words, lambda left, right: concat_ws(" ", left, right)
    )


def _extract_known_ngrams(vocabulary: list[str]) -> Column:
    """Return the distinct in-vocabulary unigrams and bigrams of `words`.

    Vocabulary entries are inlined into SQL, so they must not contain quotes or escape characters.
    """
    vocabulary_sql = ", ".join(f"'{ngram}'" for ngram in vocabulary)
    ngrams = concat("words", _bigrams(col("words")))
    return array_distinct(
        call_function("filter", ngrams, expr(f"gram -> gram IN ({vocabulary_sql})"))
    )


def _extract_paragraph_ngrams(texts: DataFrame, vocabulary: list[str]) -> DataFrame:
    paragraphs = texts.select(
        *DOCUMENT_KEY,
        posexplode(split("text", _PARAGRAPH_END)).alias("paragraph", "line"),
    )
    tokenized = paragraphs.select(
        *DOCUMENT_KEY, "paragraph", extract_casefolded_words(col("line")).alias("words")
    )
    return tokenized.select(
        *DOCUMENT_KEY, "paragraph", _extract_known_ngrams(vocabulary).alias("grams")
    )


def _sample_negative_paragraphs(
    docs: DataFrame,
    families: tuple[LicenseFamily, ...],
    vocabulary: list[str],
    max_paragraphs: int,
) -> MaterializedTable:
    """Sample paragraphs with at most 0.5 containment of any template and return their `grams`, indexed by `place`."""
    sampled = save(
        _extract_paragraph_ngrams(
            bounded_sample(select_keyed_texts(docs), "doc", max_paragraphs), vocabulary
        )
    ).rows
    templates = _build_template_bigrams(docs.sparkSession, families).withColumn(
        "gram", explode("template")
    )
    template_matches = sampled.withColumn("gram", explode("grams")).join(
        broadcast(templates), "gram"
    )
    likely_notices = template_matches.filter(_containment() > 0.5).select(
        *DOCUMENT_KEY, "paragraph"
    )
    sort_keys = [xxhash64(*DOCUMENT_KEY, "paragraph")]
    negatives = top_n_rows(
        sampled.join(likely_notices, [*DOCUMENT_KEY, "paragraph"], "left_anti"),
        sort_keys,
        max_paragraphs,
    ).select("place", "grams")
    return save(negatives, extra_bytes=32 * size("grams"))


def _fit(
    examples: DataFrame, families: tuple[LicenseFamily, ...], vocabulary: list[str]
) -> LicenseModel:
    features = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    ).transform(examples)
    classifier = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60
    ).fit(features)
    coefficients = classifier.coefficientMatrix.toArray()
    intercepts = classifier.interceptVector.toArray()
    relative_weights = (coefficients[:-1] - coefficients[-1]).T.round(4).tolist()
    rows = [
        {"gram": ngram, "weights": weights}
        for ngram, weights in zip(vocabulary, relative_weights)
    ]
    weights = save(
        _create_literal_df(
            examples.sparkSession, rows, "gram string, weights array<double>"
        )
    ).rows
    return LicenseModel(
        families,
        vocabulary,
        weights,
        (intercepts[:-1] - intercepts[-1]).round(4).tolist(),
    )


def _calibrate(model: LicenseModel, examples: DataFrame) -> LicenseModel:
    """Calibrate the log odds that a paragraph is a license notice, using Platt scaling with label smoothing."""
    scored = save(
        _predict(examples, col("grams"), model).select("number", "label", "log_odds")
    )
    smoothing = 1 / (scored.count + 2)
    with_targets = scored.rows.withColumn("target", explode(array(lit(0), lit(1))))
    matches_label = (col("label") < len(model.families)) == (col("target") == 1)
    weighted = with_targets.withColumn(
        "weight", when(matches_label, 1 - smoothing).otherwise(smoothing)
    )
    weighted = save(
        weighted.repartition(1).sortWithinPartitions("number", "target")
    ).rows
    features = VectorAssembler(inputCols=["log_odds"], outputCol="features").transform(
        weighted
    )
    calibrator = LogisticRegression(
        labelCol="target", weightCol="weight", maxIter=20
    ).fit(features)
    return replace(
        model, slope=float(calibrator.coefficients[0]), shift=calibrator.intercept
    )


def _predict(df: DataFrame, ngrams: Column, model: LicenseModel) -> DataFrame:
    """Score each distinct row that has n-grams.

    Adds the most likely `family`, its `probability` and the combined `log_odds` of all families.
    """
    exploded = df.select("*", posexplode(ngrams).alias("turn", "gram"))
    # Duplicate rows land in the same group, so divide by the number of copies to count them once.
    num_copies = count_if(col("turn") == 0)
    logits = [
        F.sum(col("weights")[label]) / num_copies + intercept
        for label, intercept in enumerate(model.intercepts)
    ]
    scored = (
        exploded.join(broadcast(model.weights), "gram")
        .groupBy(*df.columns)
        .agg(array(*logits).alias("odds"))
    )

    softmax_denominator = aggregate(
        "odds", lit(0.0), lambda acc, logit: acc + exp(logit - col("top"))
    )
    scored = scored.withColumn("top", array_max("odds")).withColumn(
        "rivalry", softmax_denominator
    )
    log_odds = col("top") + log("rivalry")
    notice_probability = 1 / (1 + exp(-model.slope * log_odds - model.shift))
    family_names = typed_literal(
        [family.name for family in model.families], "array<string>"
    )
    return scored.select(
        *df.columns,
        element_at(family_names, array_position("odds", col("top")).cast("int")).alias(
            "family"
        ),
        F.round(notice_probability / col("rivalry"), 6).alias("probability"),
        log_odds.alias("log_odds"),
    )
