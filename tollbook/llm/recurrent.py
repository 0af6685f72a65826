"""A bidirectional LSTM for batched sequence labelling, implemented in NumPy.

Sequences are packed rather than padded. They are sorted by length and stored in time-major order,
so time step `t` operates on one contiguous slice of rows, covering the sequences longer than `t`.
Both directions are computed together, stacked along the first axis.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tollbook.llm.arrays import (
    lengths_to_offsets,
    offsets_to_sequence_ids,
    expand_ranges,
    sigmoid,
)

_EMBEDDING, _HIDDEN = 32, 24
_BATCH = 32
_LEARNING_RATE = 0.015
_WEIGHT_DECAY = 0.05


class Weights(NamedTuple):
    """Weights of the dense embedding layer, the four gates per direction, and the output layer.

    The output layer combines both hidden states with a skip connection from the embedding.
    """

    embed: np.ndarray
    inputs: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    shortcut: np.ndarray


class _ForwardCache(NamedTuple):
    """Activations from a forward pass. `rows` maps packed positions to input row indices."""

    rows: np.ndarray
    steps: list[tuple[int, int]]
    embedded: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    hidden: np.ndarray
    logits: np.ndarray


def _build_step_layout(offsets: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    lengths = np.diff(offsets)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    sequence_ids = np.argsort(-lengths, kind="stable")[
        expand_ranges(np.zeros_like(batch_sizes), batch_sizes)
    ]
    step_ids = offsets_to_sequence_ids(step_offsets)
    rows = np.stack(
        [offsets[sequence_ids] + step_ids, offsets[sequence_ids + 1] - 1 - step_ids]
    )
    return rows, list(pairwise(step_offsets.tolist()))


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [
        gates[..., start : start + _HIDDEN] for start in range(0, 4 * _HIDDEN, _HIDDEN)
    ]


def _forward(
    weights: Weights, features: np.ndarray, offsets: np.ndarray
) -> _ForwardCache:
    rows, steps = _build_step_layout(offsets)
    embedded = np.tanh(features @ weights.embed)
    gates = embedded[rows] @ weights.inputs + weights.gate_bias
    cells, hidden = np.zeros((2, 2, len(features), _HIDDEN), features.dtype)
    # The first step uses its own rows, which are still zero, as the initial state.
    prev_start = 0
    for start, end in steps:
        prev = slice(prev_start, prev_start + end - start)
        gates[:, start:end] = sigmoid(
            gates[:, start:end] + hidden[:, prev] @ weights.recurrent
        )
        input_gate, forget_gate, output_gate, candidate = _split_gates(
            gates[:, start:end]
        )
        cells[:, start:end] = forget_gate * cells[:, prev] + input_gate * (
            2 * candidate - 1
        )
        hidden[:, start:end] = output_gate * np.tanh(cells[:, start:end])
        prev_start = start
    logits = embedded @ weights.shortcut
    for direction in range(2):
        logits[rows[direction]] += hidden[direction] @ weights.output[direction]
    return _ForwardCache(rows, steps, embedded, gates, cells, hidden, logits)


def probabilities(
    weights: Weights, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the probability of label 1 for each row of `features`, given its full sequence."""
    return sigmoid(_forward(weights, features, offsets).logits)


def compute_gradients(
    weights: Weights, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
    rows, steps, embedded, gates, cells, hidden, logits = _forward(
        weights, features, offsets
    )
    d_logits = (sigmoid(logits) - labels) / len(labels)
    d_hidden = d_logits[rows][..., None] * weights.output[:, None]
    d_cells = np.zeros_like(cells)
    d_gates = np.zeros_like(gates)
    prev_hidden = np.zeros_like(hidden)
    for step, (start, end) in reversed(list(enumerate(steps))):
        curr = slice(start, end)
        prev = slice(steps[step - 1][0], steps[step - 1][0] + end - start)
        input_gate, forget_gate, output_gate, candidate = _split_gates(gates[:, curr])
        tanh_cell = np.tanh(cells[:, curr])
        d_cell = d_cells[:, curr] + d_hidden[:, curr] * output_gate * (1 - tanh_cell**2)
        d_forget_gate = d_cell * (cells[:, prev] if step else 0)
        d_input_gate = d_cell * (2 * candidate - 1)
        d_output_gate = d_hidden[:, curr] * tanh_cell
        gate_grads = d_input_gate, d_forget_gate, d_output_gate, 2 * d_cell * input_gate
        d_gates[:, curr] = (
            np.concatenate(gate_grads, axis=2) * gates[:, curr] * (1 - gates[:, curr])
        )
        if step:
            prev_hidden[:, curr] = hidden[:, prev]
            d_cells[:, prev] = d_cell * forget_gate
            d_hidden[:, prev] += d_gates[:, curr] @ weights.recurrent.mT
    d_embedded = np.outer(d_logits, weights.shortcut)
    for direction in range(2):
        d_embedded[rows[direction]] += d_gates[direction] @ weights.inputs[direction].T
    return Weights(
        embed=features.T @ (d_embedded * (1 - embedded**2)),
        inputs=embedded[rows].mT @ d_gates,
        recurrent=prev_hidden.mT @ d_gates,
        gate_bias=d_gates.sum(axis=1, keepdims=True),
        output=np.einsum("dr,drh->dh", d_logits[rows], hidden),
        shortcut=d_logits @ embedded,
    )


def initialize_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights for a model with `num_features` input features."""
    gate_shapes = [(2, num_rows, 4 * _HIDDEN) for num_rows in (_EMBEDDING, _HIDDEN, 1)]
    shapes = (num_features, _EMBEDDING), *gate_shapes, (2, _HIDDEN), (_EMBEDDING,)
    return Weights(*(0.1 * rng.standard_normal(shape, np.float32) for shape in shapes))


def train(examples: Sequence[tuple[np.ndarray, np.ndarray]], epochs: int) -> Weights:
    """Train on (features, labels) sequences with AdamW, length-bucketed batches and a fixed seed."""
    rng = np.random.default_rng(0)
    sorted_examples = sorted(examples, key=lambda example: len(example[1]))
    batches = []
    for start in range(0, len(sorted_examples), _BATCH):
        features, labels = zip(*sorted_examples[start : start + _BATCH])
        offsets = lengths_to_offsets(list(map(len, labels)))
        batches.append((np.concatenate(features), offsets, np.concatenate(labels)))
    weights = initialize_weights(batches[0][0].shape[1], rng)
    moments = [np.zeros((2, *param.shape), param.dtype) for param in weights]
    batch_order = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])
    for step, batch_index in enumerate(batch_order, 1):
        learning_rate = _LEARNING_RATE * min(1, 2 - 2 * step / len(batch_order))
        grads = compute_gradients(weights, *batches[batch_index])
        for param, grad, (exp_avg, exp_avg_sq) in zip(weights, grads, moments):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
            param -= learning_rate * (update + _WEIGHT_DECAY * param)
    return weights
