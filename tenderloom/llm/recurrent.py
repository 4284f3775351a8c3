"""A NumPy GRU language model over token ids, with a class-factored softmax.

The GRU cell follows Cho et al. (2014). The output layer follows Goodman, "Classes for Fast Maximum
Entropy Training" (2001): token `t` belongs to class `t // class_size`, and its probability is
`P(class) * P(t | class)`. This needs two small softmaxes instead of one over the full vocabulary.

Hidden states are stored as a matrix with one column per sequence in the batch.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tenderloom.llm.adam import Adam, Weights
from tenderloom.llm.arrays import get_ragged_indices, lengths_to_offsets

# End-of-sequence token. It is also the input that precedes a sequence's first token.
END = 0

# Hidden states lie in [-1, 1], so output weights that sum to less than this cannot overflow exp() in float32.
_MAX_LOGIT = 60.0

_MIN_BIAS = -20.0
_TOKENS_PER_BLOCK = 4096
_LEAST_LANES = 8
_MOST_LANES = 512
_WANTED_STEPS = 64


@dataclass(frozen=True)
class RecurrentNetwork:
    """GRU language model. The last column of each output matrix holds its bias."""

    weights: Weights

    @classmethod
    def from_frequencies(
        cls, counts: np.ndarray, dimensions: int, hidden: int, seed: int
    ) -> "RecurrentNetwork":
        """Initialize a network to predict the unigram distribution given by `counts`."""
        rng = np.random.default_rng(seed)
        class_size = math.isqrt(len(counts) - 1) + 1
        probs = np.pad(counts / counts.sum(), (0, -len(counts) % class_size)).reshape(
            -1, class_size
        )
        class_output = np.zeros((len(probs), hidden + 1))
        token_output = np.zeros((*probs.shape, hidden + 1))
        with np.errstate(divide="ignore"):
            class_output[:, -1] = np.log(probs.sum(axis=1)).clip(_MIN_BIAS)
            token_output[:, :, -1] = np.log(
                probs / probs.sum(axis=1, keepdims=True)
            ).clip(_MIN_BIAS)
        gate_bias = np.zeros((3 * hidden, 1))
        # Spread the update gate biases so initial memory timescales range from two tokens to a few dozen.
        gate_bias[:hidden, 0] = np.linspace(0, 4, hidden)
        weights = {
            "embedding": rng.normal(0, 0.1, (len(counts), dimensions)),
            "input": rng.normal(0, dimensions**-0.5, (3 * hidden, dimensions)),
            "recurrent": rng.normal(0, 0.3 * hidden**-0.5, (3 * hidden, hidden)),
            "gate_bias": gate_bias,
            "class_output": class_output,
            "token_output": token_output,
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def flattened(self) -> np.ndarray:
        """Return all weights as a single flat vector."""
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def with_flattened(self, flat_weights: np.ndarray) -> "RecurrentNetwork":
        """Return a network of the same shape with weights copied from a flat vector."""
        parts = np.split(
            flat_weights,
            np.cumsum([values.size for values in self.weights.values()])[:-1],
        )
        weight_pairs = zip(self.weights.items(), parts)
        return RecurrentNetwork(
            {
                name: part.reshape(old.shape).astype(old.dtype)
                for (name, old), part in weight_pairs
            }
        )

    def log_likelihoods(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each `END`-terminated sequence.

        Sequences are processed as one batch, longest first. The output layer runs on one window of
        time steps at a time, and hidden states carry over between windows.
        """
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = lengths_to_offsets(batch_sizes)
        inputs = np.roll(tokens, 1)
        state = self._blank_state(len(lengths))
        totals = np.zeros(len(lengths))
        start_step = 0
        while start_step < len(batch_sizes):
            end_step = min(
                len(batch_sizes),
                step_offsets.searchsorted(step_offsets[start_step] + _TOKENS_PER_BLOCK),
            )
            steps, batch_indices = get_ragged_indices(batch_sizes[start_step:end_step])
            positions = offsets[order[batch_indices]] + start_step + steps
            input_proj = self._drives(
                self.weights["embedding"].take(inputs[positions], axis=0).T
            )
            states, start = [], 0
            for batch_size in batch_sizes[start_step:end_step].tolist():
                state = self._advance(
                    input_proj[:, start : start + batch_size], state[:, :batch_size]
                )[0]
                states.append(state)
                start += batch_size
            log_probs = _HierarchicalSoftmax(
                self.weights, np.hstack(states).T, tokens[positions]
            ).log_probabilities()
            totals += np.bincount(order[batch_indices], log_probs, len(lengths))
            start_step = end_step
        return totals

    def train(
        self, tokens: np.ndarray, optimizer: Adam, window: int, learning_rate: float
    ) -> None:
        """Train for one epoch on concatenated sequences, truncating backpropagation to `window` tokens.

        The tokens are split into a batch of parallel streams, each keeping its hidden state between windows.
        """
        batch_size = int(
            np.clip(len(tokens) // (window * _WANTED_STEPS), _LEAST_LANES, _MOST_LANES)
        )
        targets = np.resize(tokens, batch_size * math.ceil(len(tokens) / batch_size))
        inputs = np.concatenate([[END], targets[:-1]])
        inputs, targets = (
            np.ascontiguousarray(array.reshape(batch_size, -1).T)
            for array in (inputs, targets)
        )
        state = self._blank_state(batch_size)
        max_weight = _MAX_LOGIT / len(state)
        for start in range(0, len(inputs), window):
            gradients, state = self.gradients(
                inputs[start : start + window], targets[start : start + window], state
            )
            optimizer.step(gradients, learning_rate)
            for name in ("class_output", "token_output"):
                bounds = np.append(np.full(len(state), max_weight), -_MIN_BIAS).astype(
                    np.float32
                )
                np.clip(self.weights[name], -bounds, bounds, out=self.weights[name])

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the mean log loss over a (steps, batch) window, and the final hidden state."""
        hidden = len(state)
        recurrent_weights = self.weights["recurrent"]
        embeddings = self.weights["embedding"].take(inputs, axis=0)
        carry_mask = (inputs != END).astype(state.dtype)
        states = np.empty((*inputs.shape, hidden), state.dtype)
        activations = []
        for step in range(len(inputs)):
            prev_state = state * carry_mask[step]
            state, *intermediates = self._advance(
                self._drives(embeddings[step].T), prev_state
            )
            states[step] = state.T
            activations.append((prev_state, *intermediates))

        gradients, grad_outputs = _HierarchicalSoftmax(
            self.weights, states.reshape(-1, hidden), targets.ravel()
        ).gradients()
        gradients |= {
            name: np.zeros_like(self.weights[name])
            for name in ("input", "recurrent", "gate_bias")
        }
        grad_outputs = grad_outputs.reshape(states.shape)
        grad_inputs = []
        grad_state = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            prev_state, gates, candidate_proj, candidate = activations[step]
            update_gate = gates[:hidden]
            reset_gate = gates[hidden:]
            grad_state += grad_outputs[step].T
            grad_candidate = (
                grad_state * (1 - update_gate) * (1 - candidate * candidate)
            )
            grad_proj = np.concatenate(
                [
                    grad_state * (prev_state - candidate),
                    grad_candidate * candidate_proj,
                    grad_candidate,
                ]
            )
            grad_proj[: 2 * hidden] *= gates * (1 - gates)
            gradients["input"] += grad_proj @ embeddings[step]
            gradients["gate_bias"] += grad_proj.sum(axis=1, keepdims=True)
            grad_inputs.append(self.weights["input"].T @ grad_proj)
            grad_proj[2 * hidden :] *= reset_gate
            gradients["recurrent"] += grad_proj @ prev_state.T
            grad_state = (
                grad_state * update_gate + recurrent_weights.T @ grad_proj
            ) * carry_mask[step]
        input_ids = inputs[::-1].ravel().astype(np.intp)
        vocab_size = len(self.weights["embedding"])
        grad_embedding = np.stack(
            [
                np.bincount(input_ids, values, vocab_size)
                for values in np.hstack(grad_inputs)
            ],
            axis=1,
        )
        return gradients | {"embedding": grad_embedding.astype(state.dtype)}, state

    def _blank_state(self, batch_size: int) -> np.ndarray:
        return np.zeros(
            (self.weights["recurrent"].shape[1], batch_size),
            self.weights["recurrent"].dtype,
        )

    def _drives(self, embeddings: np.ndarray) -> np.ndarray:
        return self.weights["input"] @ embeddings + self.weights["gate_bias"]

    def _advance(
        self, input_proj: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the next state, update and reset gates, candidate's recurrent projection and candidate state."""
        hidden = len(state)
        recurrent_proj = self.weights["recurrent"] @ state
        gates = recurrent_proj[: 2 * hidden]
        candidate_proj = recurrent_proj[2 * hidden :]
        # Compute the sigmoid via tanh to avoid overflow.
        gates += input_proj[: 2 * hidden]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        candidate = np.tanh(input_proj[2 * hidden :] + gates[hidden:] * candidate_proj)
        return (
            candidate + gates[:hidden] * (state - candidate),
            gates,
            candidate_proj,
            candidate,
        )


class _HierarchicalSoftmax:
    """Class and within-class softmaxes for rows of hidden states, processed in order of target class."""

    def __init__(
        self, weights: Weights, states: np.ndarray, targets: np.ndarray
    ) -> None:
        self._class_output = weights["class_output"]
        self._token_output = weights["token_output"]
        num_classes, class_size, _ = self._token_output.shape
        self._order = np.argsort(
            (targets // class_size).astype(np.uint16), kind="stable"
        )
        self._chosen = np.divmod(targets[self._order], class_size)
        self._states = np.ones((len(states), states.shape[1] + 1), states.dtype)
        self._states[:, :-1] = states.take(self._order, axis=0)
        offsets = self._chosen[0].searchsorted(np.arange(num_classes + 1)).tolist()
        self._members = [
            (class_id, slice(*bounds))
            for class_id, bounds in enumerate(pairwise(offsets))
            if bounds[0] < bounds[1]
        ]

        token_logits = np.empty((len(states), class_size), states.dtype)
        for class_id, rows in self._members:
            np.matmul(
                self._states[rows],
                self._token_output[class_id].T,
                out=token_logits[rows],
            )
        self._odds = [
            np.exp(logits, out=logits)
            for logits in (self._states @ self._class_output.T, token_logits)
        ]
        self._totals = [
            exp_logits @ np.ones(exp_logits.shape[1], exp_logits.dtype)
            for exp_logits in self._odds
        ]

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log-probability of each target."""
        rows = np.arange(len(self._order))
        log_probs = np.zeros(len(self._order))
        for exp_logits, normalizers, labels in zip(
            self._odds, self._totals, self._chosen
        ):
            log_probs[self._order] += np.log(exp_logits[rows, labels]) - np.log(
                normalizers
            )
        return log_probs

    def gradients(self) -> tuple[Weights, np.ndarray]:
        """Return the mean log loss gradients for the output weights and states. Overwrites `_odds` in place."""
        rows = np.arange(len(self._order))
        for exp_logits, normalizers, labels in zip(
            self._odds, self._totals, self._chosen
        ):
            exp_logits *= (1 / normalizers / len(rows))[:, None]
            exp_logits[rows, labels] -= 1 / len(rows)
        grad_class_logits, grad_token_logits = self._odds
        grad_states = grad_class_logits @ self._class_output
        grad_token_output = np.zeros_like(self._token_output)
        for class_id, class_rows in self._members:
            np.matmul(
                grad_token_logits[class_rows].T,
                self._states[class_rows],
                out=grad_token_output[class_id],
            )
            grad_states[class_rows] += (
                grad_token_logits[class_rows] @ self._token_output[class_id]
            )
        inverse_order = np.empty_like(rows)
        inverse_order[self._order] = rows
        gradients = {
            "class_output": grad_class_logits.T @ self._states,
            "token_output": grad_token_output,
        }
        return gradients, grad_states.take(inverse_order, axis=0)[:, :-1]
