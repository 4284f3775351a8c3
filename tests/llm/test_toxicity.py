import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tenderloom.llm import convolution
from tenderloom.llm.convolution import (
    ConvolutionalClassifier,
    ConvolutionSettings,
    fit_classifier,
)
from tenderloom.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    random_text,
    collect_sorted_rows,
    random_words,
)

# Nonsense words that stand in for insults.
INSULTS = ["grobnik", "snarflo", "wuzzock"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_text_with_words(seed, extra_words):
    words = random_words(seed, 80)
    rng = random.Random(seed)
    for word in extra_words:
        words.insert(rng.randint(0, len(words)), word)
    return " ".join(words)


def make_labelled_rows(doc_ids):
    return [
        (
            doc_id,
            make_text_with_words(
                doc_id, [INSULTS[doc_id % 3].title() + "!"] * (doc_id % 5 == 0)
            ),
            int(doc_id % 5 == 0),
        )
        for doc_id in doc_ids
    ]


@pytest.fixture(scope="module")
def classifier():
    _, texts, labels = zip(*make_labelled_rows(range(200)))
    return fit_classifier(pa.array(texts), np.array(labels), ConvolutionSettings())


def test_gradients_match_finite_differences(classifier):
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in classifier.weights.items()
    }
    weights["embedding"][-1] = 0
    model = ConvolutionalClassifier(classifier.hashes, classifier.widths, weights)
    texts = pa.array([random_text(1, 3), "", random_text(2, 30)])
    labels = np.array([1, 0, 0])
    gradients, embedding_indices = model.gradients(*model.embedding_rows(texts), labels)

    def compute_perturbed_loss(name, delta):
        perturbed = weights[name].copy()
        perturbed[embedding_indices if name == "embedding" else slice(None)] += delta
        scores = ConvolutionalClassifier(
            model.hashes, model.widths, weights | {name: perturbed}
        ).probabilities(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in gradients.items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        central_difference = (
            compute_perturbed_loss(name, delta) - compute_perturbed_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        ), name


def test_wide_filters_learn_word_order():
    phrases = ["herring red", "red herring"]
    texts = pa.array(
        [
            f"{random_text(n % 7, 5)} {phrases[n % 2]} {random_text(n % 11, 5)}"
            for n in range(400)
        ]
    )
    labels = np.arange(400) % 2
    model = fit_classifier(
        texts[:300],
        labels[:300],
        ConvolutionSettings(least_steps=600, learning_rate=0.02),
    )
    assert ((model.probabilities(texts[300:]) >= 0.5) == labels[300:]).mean() > 0.95


def test_score_covers_full_text_regardless_of_batching_and_block_size(
    classifier, monkeypatch
):
    texts = [
        random_text(1, 3000) + " grobnik",
        "",
        random_text(1, 3000),
        "snarflo " + random_text(2, 9),
    ]
    unbatched_scores = np.concatenate(
        [classifier.probabilities(pa.array([text])) for text in texts]
    )
    monkeypatch.setattr(convolution, "_POSITIONS_PER_BLOCK", 7)
    assert classifier.probabilities(pa.array(texts)) == pytest.approx(
        unbatched_scores, rel=1e-4
    )
    assert (unbatched_scores >= 0.3).tolist() == [True, False, False, True]


def test_drops_only_toxic_documents_including_unseen_ones(spark, many_partitions):
    rows = make_labelled_rows(range(600))
    docs = make_documents_df(
        spark, [row[:2] for row in rows] + make_edge_case_rows()
    ).withColumn("score", lit("own"))
    labels = [(doc_id, label) for doc_id, _, label in rows[:400]]
    labels += [(0, 0), (901, 0), (902, None), (910, 0), (None, 1), (77777, 1)]
    model = train_toxicity(
        docs,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        max_examples=350,
        max_example_bytes=200_000,
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(
        [row[:2] for row in rows if not row[2]] + make_edge_case_rows()
    )
    scores = dict(collect_sorted_rows(score_toxicity(docs, model), "doc_id", "score"))
    assert 0 < scores[901] == scores[902] < 0.3


def test_calibrated_thresholds_minimize_errors_per_language(spark):
    scored_rows = [
        ("high", 0.555, 0),
        ("high", 0.9, 1),
        ("low", 0.01, 0),
        ("low", 0.125, 1),
        (None, 0.9, 0),
    ] * 5
    scored_rows += [("rare", 0.9, 0), ("clear", 0.0, 0), ("clear", 1.0, 1)]
    thresholds = calibrate_thresholds(
        spark.createDataFrame(scored_rows, "lang string, score double, toxic int"), 0.3
    )
    assert dict(thresholds.collect()) == {
        "high": 0.56,
        "low": 0.12,
        "rare": 0.3,
        "clear": 0.3,
    }


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_keeps_all_documents_when_labels_are_empty(spark, rows):
    docs = make_documents_df(spark, rows)
    assert drop_toxic(
        docs, train_toxicity(docs, spark.createDataFrame([], LABELS_SCHEMA))
    ).count() == len(rows)
