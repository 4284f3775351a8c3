"""A NumPy CNN text classifier, based on Kim, "Convolutional Neural Networks for Sentence Classification".

Each word vector is the sum of the embeddings of the word's hash and its prefix hashes, so unseen
inflections stay close to their stem. The vectors pass through convolution filters of several
widths, global max pooling and a logistic output layer.
"""

import math
import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from tenderloom.llm.adam import Adam, Weights
from tenderloom.llm.arrays import (
    ArrowStrings,
    build_translation_table,
    hash_spans,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
    split_words,
)

_PUNCTUATION_TRANSLATION_TABLE = build_translation_table(
    string.whitespace + string.punctuation
)

# Lengths, in bytes, of the prefixes embedded in addition to the whole word.
_STEM_BYTES = (4, 5, 7)

# Priors for weight initialization: P(label 1 | marker token) and the number of markers per positive text.
_MARKER_PURITY, _MARKERS_PER_TEXT = 0.95, 16

_POSITIONS_PER_BLOCK = 2**13
_TEXTS_PER_BLOCK = 512


@dataclass(frozen=True)
class ConvolutionSettings:
    """Network architecture and training hyperparameters."""

    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    dimensions: int = 8
    embeddings: int = 2**17
    epochs: int = 2
    least_steps: int = 150
    batch_size: int = 32
    learning_rate: float = 0.003
    word_dropout: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ConvolutionalClassifier:
    """Binary text classifier with vocabulary `hashes`. Out-of-vocabulary hashes share a final all-zero embedding."""

    hashes: np.ndarray
    widths: tuple[int, ...]
    weights: Weights

    def probabilities(self, texts: ArrowStrings) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        rows, offsets = self.embedding_rows(texts)
        pooled = np.zeros((len(texts), len(self.weights["output"])))
        text_ids = offsets_to_parent_indices(offsets)
        overlap = max(self.widths) - 1
        for start in range(0, len(rows), _POSITIONS_PER_BLOCK):
            lookback = min(start, overlap)
            feature_maps = self._responses(
                self._vectors(rows[start - lookback : start + _POSITIONS_PER_BLOCK])
            )[:, lookback:]
            block_text_ids = text_ids[start : start + _POSITIONS_PER_BLOCK]
            text_starts = np.flatnonzero(run_start_mask(block_text_ids))
            unique_ids = block_text_ids[text_starts]
            pooled[unique_ids] = np.maximum(
                pooled[unique_ids],
                np.maximum.reduceat(feature_maps, text_starts, axis=1).T,
            )
        return self._output(pooled)

    def embedding_rows(self, texts: ArrowStrings) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding row indices for each position, and the text offsets. Each text is right-padded."""
        hashes, offsets = _hash_words(texts)
        padding = max(self.widths)
        padded_offsets = offsets + padding * np.arange(len(offsets))
        rows = np.full((padded_offsets[-1], len(hashes)), -1, np.int32)
        positions = np.arange(offsets[-1]) + padding * offsets_to_parent_indices(
            offsets
        )
        for feature_index, feature_hashes in enumerate(hashes):
            rows[positions, feature_index] = self._index.get_indexer(feature_hashes)
        return rows, padded_offsets

    def gradients(
        self, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the mean log loss, and the row indices of the sparse `embedding` gradient."""
        vectors = self._vectors(rows)
        feature_maps = self._responses(vectors)
        max_positions = np.stack(
            [
                start + feature_maps[:, start:end].argmax(axis=1)
                for start, end in zip(offsets, offsets[1:])
            ]
        )
        pooled = np.maximum(
            feature_maps[np.arange(len(feature_maps)), max_positions], 0
        )
        logit_grad = ((self._output(pooled) - labels) / len(labels)).astype(
            vectors.dtype
        )
        conv_grad = logit_grad[:, None] * self.weights["output"] * (pooled > 0)
        gradients = {
            "output": logit_grad @ pooled,
            "output_bias": logit_grad.sum(keepdims=True),
            "filter_bias": conv_grad.sum(0),
        }

        input_rows, input_grads = [], []
        by_width = zip(
            self.widths,
            np.hsplit(max_positions, len(self.widths)),
            np.hsplit(conv_grad, len(self.widths)),
        )
        for width, window_ends, width_grad in by_width:
            # Negative positions before the first text wrap around to the last text's padding.
            window_positions = window_ends - np.arange(width)[:, None, None]
            gradients[f"filters_{width}"] = np.einsum(
                "tf,wtfd->wfd", width_grad, vectors[window_positions]
            )
            input_grad = np.einsum(
                "tf,wfd->wtfd", width_grad, self.weights[f"filters_{width}"]
            )
            input_rows.append(rows[window_positions.ravel()])
            input_grads.append(input_grad.reshape(-1, vectors.shape[1]))
        unique_rows, inverse_indices = np.unique(
            np.concatenate(input_rows), return_inverse=True
        )
        embedding_grad = np.zeros((len(unique_rows), vectors.shape[1]), vectors.dtype)
        np.add.at(
            embedding_grad,
            inverse_indices.reshape(-1, rows.shape[1]),
            np.concatenate(input_grads)[:, None],
        )
        return (
            gradients | {"embedding": embedding_grad[unique_rows >= 0]},
            unique_rows[unique_rows >= 0],
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.weights["embedding"].take(column, axis=0) for column in rows.T)

    def _responses(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each filter's pre-activation output for the window ending at each position."""
        feature_maps = []
        for width in self.widths:
            taps = self.weights[f"filters_{width}"] @ vectors.T
            for lag in range(1, width):
                taps[0, :, lag:] += taps[lag, :, :-lag]
            feature_maps.append(taps[0])
        return np.concatenate(feature_maps) + self.weights["filter_bias"][:, None]

    def _output(self, pooled: np.ndarray) -> np.ndarray:
        return _sigmoid(
            pooled.astype(np.float64) @ self.weights["output"]
            + self.weights["output_bias"]
        )


def fit_classifier(
    texts: ArrowStrings, labels: np.ndarray, settings: ConvolutionSettings
) -> ConvolutionalClassifier:
    """Train on texts labeled 0 or 1. With no training data, the model predicts the same low probability for every text."""
    rng = np.random.default_rng(settings.seed)
    hashes, marker_probs = _select_frequent_hashes(texts, labels, settings.embeddings)
    model = ConvolutionalClassifier(
        hashes, settings.widths, _init_weights(marker_probs, settings, rng)
    )
    examples = []
    for block in _get_block_slices(len(texts)):
        rows, offsets = model.embedding_rows(texts[block])
        examples += np.split(rows, offsets[1:-1])
    if not examples:
        return model

    steps = max(
        settings.least_steps, settings.epochs * len(examples) // settings.batch_size
    )
    epochs = math.ceil(steps * settings.batch_size / len(examples))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    optimizer = Adam(model.weights, damping=1e-3)
    for step, batch in enumerate(np.split(order[: steps * settings.batch_size], steps)):
        rows = np.concatenate([examples[i] for i in batch])
        rows[rng.random(len(rows)) < settings.word_dropout] = -1
        gradients, active_rows = model.gradients(
            rows, lengths_to_offsets([len(examples[i]) for i in batch]), labels[batch]
        )
        optimizer.step(
            gradients,
            settings.learning_rate * (1 - step / steps),
            {"embedding": active_rows},
        )
    return model


def _hash_words(texts: ArrowStrings) -> tuple[list[np.ndarray], np.ndarray]:
    """Return hash arrays for whole words and for each prefix length, along with the text offsets."""
    words = split_words(texts, _PUNCTUATION_TRANSLATION_TABLE)
    hashes = [words.hashes()]
    for length in _STEM_BYTES:
        ends = np.minimum(words.ends, words.starts + length)
        # Hash a truncated prefix differently from a complete word with the same bytes.
        hashes.append(
            hash_spans(words.data, words.starts, ends)
            + np.uint64(2 * length)
            + (ends < words.ends)
        )
    return hashes, words.bounds


def _select_frequent_hashes(
    texts: ArrowStrings, labels: np.ndarray, max_vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes with the highest document frequency, and the probability that each is a marker of label 1."""
    hashes, counts, positive_docs = np.empty(0, np.uint64), np.empty(0, np.int32), []
    for block in _get_block_slices(len(texts)):
        block_hashes, offsets = _hash_words(texts[block])
        doc_hashes = [
            pd.unique(doc.ravel())
            for doc in np.split(np.stack(block_hashes, axis=1), offsets[1:-1])
        ]
        hashes, counts = _update_counts(hashes, counts, np.concatenate(doc_hashes))
        positive_docs += [doc for doc, label in zip(doc_hashes, labels[block]) if label]
    top_indices = np.sort(
        np.argsort(-counts, kind="stable")[
            : min(max_vocab_size, np.count_nonzero(counts > 1))
        ]
    )
    hashes = hashes[top_indices]
    counts = counts[top_indices]

    rows = pd.Index(hashes).get_indexer(np.concatenate([hashes[:0], *positive_docs]))
    doc_ids = offsets_to_parent_indices(
        lengths_to_offsets([len(doc) for doc in positive_docs])
    )[rows >= 0]
    rows = rows[rows >= 0]
    base_rate = min(0.5, (len(positive_docs) + 1) / (len(labels) + 2))
    positive_counts = np.bincount(rows, minlength=len(hashes))
    base_log_odds = (counts - positive_counts) * np.log(
        (1 - _MARKER_PURITY) / (1 - base_rate)
    )
    base_log_odds += np.log(_MARKERS_PER_TEXT / (len(hashes) + 1))
    doc_weights = np.ones(len(positive_docs))
    occurrence_weights = np.ones(len(rows))
    for _ in range(3):
        marker_probs = _sigmoid(
            base_log_odds
            + np.bincount(rows, occurrence_weights, len(hashes))
            * np.log(_MARKER_PURITY / base_rate)
        )
        # Near-duplicates make all of a text's words look like markers, so downweight texts with too many markers.
        doc_weights = np.minimum(
            doc_weights,
            _MARKERS_PER_TEXT
            / np.maximum(
                np.bincount(doc_ids, marker_probs[rows], len(positive_docs)), 1
            ),
        )
        # If a much more frequent marker explains a text's label, the text is weak evidence for its other words.
        max_support = np.ones(len(positive_docs))
        np.maximum.at(max_support, doc_ids, (marker_probs * positive_counts)[rows])
        occurrence_weights = np.minimum(
            doc_weights[doc_ids],
            (1.5 * positive_counts[rows] / max_support[doc_ids]) ** 2,
        )
    return hashes, marker_probs


def _update_counts(
    values: np.ndarray, counts: np.ndarray, batch_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a batch into the sorted distinct values and their counts, and return both."""
    batch_values, batch_counts = np.unique_counts(batch_values)
    positions = values.searchsorted(batch_values)
    is_new = positions == values.searchsorted(batch_values, "right")
    counts[positions[~is_new]] += batch_counts[~is_new]
    return np.insert(values, positions[is_new], batch_values[is_new]), np.insert(
        counts, positions[is_new], batch_counts[is_new]
    )


def _get_block_slices(count: int) -> list[slice]:
    return [
        slice(start, start + _TEXTS_PER_BLOCK)
        for start in range(0, count, _TEXTS_PER_BLOCK)
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _init_weights(
    marker_probs: np.ndarray, settings: ConvolutionSettings, rng: np.random.Generator
) -> Weights:
    """Initialize random weights, with marker probabilities in embedding dimension 0 and filters biased toward it.

    Max pooling propagates the gradient to only one of a text's thousands of windows. With fully
    random initialization, the model rarely finds the predictive words and overfits to others.
    """
    num_filters = len(settings.widths) * settings.filters_per_width
    embedding = rng.normal(0, 0.01, (len(marker_probs) + 1, settings.dimensions))
    embedding[:-1, 0], embedding[-1] = 3 * marker_probs, 0
    weights = {"embedding": embedding, "filter_bias": np.zeros(num_filters)}
    weights |= {
        "output": np.full(num_filters, 4 / num_filters),
        "output_bias": np.array([-4.0]),
    }
    for width in settings.widths:
        weights[f"filters_{width}"] = rng.normal(
            0, 0.1, (width, settings.filters_per_width, settings.dimensions)
        )
        weights[f"filters_{width}"][0, :, 0] += 0.5
    return {name: values.astype(np.float32) for name, values in weights.items()}
