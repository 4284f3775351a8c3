import math
import random
from collections import Counter

import numpy as np
import pytest

from tenderloom.llm import recurrent
from tenderloom.llm.arrays import lengths_to_offsets
from tenderloom.llm.language_model import (
    LanguageModelSettings,
    score_documents,
    train_language_model,
)
from tenderloom.llm.recurrent import END, RecurrentNetwork
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    random_words,
)


@pytest.fixture(scope="module")
def network():
    initial_weights = RecurrentNetwork.from_frequencies(
        np.ones(12), dimensions=3, hidden=5, seed=0
    ).weights
    rng = np.random.default_rng(0)
    return RecurrentNetwork(
        {
            name: rng.normal(0, 0.7, values.shape)
            for name, values in initial_weights.items()
        }
    )


def compute_log_likelihoods(network, sequences):
    return network.log_likelihoods(
        np.concatenate(sequences),
        lengths_to_offsets([len(tokens) for tokens in sequences]),
    )


def reference_log_likelihood(weights, tokens):
    """Compute the log-likelihood one token at a time using the standard GRU equations."""
    state = np.zeros(5)
    previous_token = END
    total = 0.0
    for token in tokens:
        input_proj = np.split(
            weights["input"] @ weights["embedding"][previous_token]
            + weights["gate_bias"][:, 0],
            3,
        )
        hidden_proj = np.split(weights["recurrent"] @ state, 3)
        update_gate, reset_gate = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in range(2)
        )
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id, index_in_class = divmod(token, weights["token_output"].shape[1])
        for matrix, target in (
            (weights["class_output"], class_id),
            (weights["token_output"][class_id], index_in_class),
        ):
            logits = matrix @ np.append(state, 1)
            total += logits[target] - np.logaddexp.reduce(logits)
        previous_token = token
    return total


@pytest.mark.parametrize("block", [1, 7, 4096])
def test_hidden_state_persists_across_windows_and_resets_between_sequences(
    network, monkeypatch, block
):
    monkeypatch.setattr(recurrent, "_TOKENS_PER_BLOCK", block)
    sequences = [
        [*np.random.default_rng(length).integers(1, 12, length), END]
        for length in (3, 0, 200, 3, 17)
    ]
    assert compute_log_likelihoods(network, sequences) == pytest.approx(
        [reference_log_likelihood(network.weights, tokens) for tokens in sequences]
    )


def test_gradients_match_finite_differences(network):
    sequences = [[3, 7, END], [11, END], [5, 5, 9, 1, END]]
    targets = np.array([sequences[0] + sequences[1], sequences[2]]).T
    gradients, _ = network.gradients(
        np.roll(targets, 1, axis=0), targets, np.ones((5, 2))
    )
    for name, values in network.weights.items():
        delta = np.random.default_rng(1).normal(0, 1e-6, values.shape)
        losses = [
            -compute_log_likelihoods(
                RecurrentNetwork(network.weights | {name: values + sign * delta}),
                sequences,
            ).sum()
            / 10
            for sign in (1, -1)
        ]
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-5
        ), name


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, 2**23])
def test_counts_and_base_scores_are_exact_for_any_broadcast_limit(
    spark, many_partitions, broadcast_bytes
):
    training_rows = make_edge_case_rows()
    rows = [*make_edge_case_rows(), (1, random_text(1, 300))]
    model = train_language_model(
        make_documents_df(spark, training_rows),
        LanguageModelSettings(broadcast_bytes=broadcast_bytes),
    )
    result = score_documents(make_documents_df(spark, rows), model).collect()

    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    expected = []
    for id, text in rows:
        frequencies = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        expected.append(
            (
                id,
                len(frequencies),
                sum(count > 0 for count in frequencies),
                counts.total(),
                round(base_score, 5),
            )
        )
    assert Counter(
        (*row[:4], round(row["base_score"], 5)) for row in result
    ) == Counter(expected)
    assert all(-math.inf < row["score"] < 0 for row in result)


def test_untrained_model_probabilities_sum_to_one_including_unseen_words(spark):
    settings = LanguageModelSettings(
        predicted_words=2, beginnings=1, epochs=0, broadcast_bytes=50
    )
    model = train_language_model(
        make_documents_df(spark, [(1, "a a a a b b b cccd cccd ccce f")]), settings
    )
    texts = ["", "a", "b", "cccd", "ccce", "f", "cccunseen", "unseen"]
    scores = dict(
        score_documents(make_documents_df(spark, enumerate(texts)), model)
        .select("doc_id", "score")
        .collect()
    )
    end_score = scores.pop(0)
    assert 10**end_score + sum(
        10 ** (score - end_score) for score in scores.values()
    ) == pytest.approx(1, abs=1e-5)


def test_held_out_texts_score_above_unigram_baseline_and_shuffled_texts(spark):
    cycle = random_words(0, 20)
    texts = [
        [cycle[(id + step) % 20] for step in range(30 + id % 9)] for id in range(620)
    ]
    settings = LanguageModelSettings(epochs=2)
    model = train_language_model(
        make_documents_df(spark, enumerate(map(" ".join, texts[:600]))), settings
    )
    shuffled = [random.Random(0).sample(text, len(text)) for text in texts[600:]]
    rows = sorted(
        score_documents(
            make_documents_df(spark, enumerate(map(" ".join, texts[600:] + shuffled))),
            model,
        ).collect()
    )
    for original_row, shuffled_row in zip(rows[:20], rows[20:]):
        assert (
            original_row["score"]
            > original_row["base_score"] / 2
            > shuffled_row["score"]
        )


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert score_documents(make_documents_df(spark, []), model).collect() == []
    assert score_documents(make_documents_df(spark, [(1, "a b")]), model).first()[
        :5
    ] == (1, 3, 0, 0, 0.0)
