"""Gated attention over a bag of instances (Ilse, Tomczak and Welling, 2018), trained on bag-level labels."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

HIDDEN, GATES = 24, 12
STEPS, BAGS_PER_STEP = 1200, 64
LEARNING_RATE, WEIGHT_DECAY = 0.01, 0.003


class AttentionNetwork(NamedTuple):
    """Model weights. ``content``, ``gate`` and ``query`` correspond to V, U and w in the paper."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    query: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    """Forward pass outputs. ``pooled`` and ``scores`` are per bag; the other fields are per instance."""

    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def init_network(num_features: int, rng: np.random.Generator) -> AttentionNetwork:
    """Initialize random hidden weights and a zero output layer, so that every bag initially scores 0.5."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    hidden_layers = (
        init_weights(num_features, HIDDEN),
        np.zeros(HIDDEN),
        init_weights(HIDDEN, GATES),
        init_weights(HIDDEN, GATES),
        init_weights(GATES),
    )
    return AttentionNetwork(*hidden_layers, np.zeros(HIDDEN), np.zeros(1))


def forward(
    network: AttentionNetwork, instances: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Run the forward pass on concatenated bags, whose instance counts are given by ``bag_sizes``."""
    offsets = np.cumsum(bag_sizes) - bag_sizes
    hidden = np.tanh(instances @ network.encoder + network.encoder_bias)
    content = np.tanh(hidden @ network.content)
    gate = _sigmoid(hidden @ network.gate)
    logits = (content * gate) @ network.query
    exp_logits = np.exp(logits - np.maximum.reduceat(logits, offsets).repeat(bag_sizes))
    attention = exp_logits / np.add.reduceat(exp_logits, offsets).repeat(bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * hidden, offsets)
    scores = _sigmoid(pooled @ network.output + network.output_bias)
    return Activations(hidden, content, gate, attention, pooled, scores)


def gradients(
    network: AttentionNetwork,
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
) -> AttentionNetwork:
    """Compute the gradients of the mean log loss over the bags."""
    hidden, content, gate, attention, pooled, scores = forward(
        network, instances, bag_sizes
    )
    d_output = (scores - labels) / len(labels)
    d_weighted = attention * d_output.repeat(bag_sizes)
    d_logits = d_weighted * (
        (hidden - pooled.repeat(bag_sizes, axis=0)) @ network.output
    )
    d_gated = np.outer(d_logits, network.query)
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_hidden = (
        np.outer(d_weighted, network.output)
        + d_content @ network.content.T
        + d_gate @ network.gate.T
    )
    d_encoded = d_hidden * (1 - hidden**2)
    return AttentionNetwork(
        encoder=instances.T @ d_encoded,
        encoder_bias=d_encoded.sum(axis=0),
        content=hidden.T @ d_content,
        gate=hidden.T @ d_gate,
        query=d_logits @ (content * gate),
        output=d_output @ pooled,
        output_bias=d_output.sum(keepdims=True),
    )


def train(
    network: AttentionNetwork,
    bags: Sequence[np.ndarray],
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Fit the network in place with Adam, decaying the learning rate linearly to zero."""
    bag_sizes = np.array([len(bag) for bag in bags])
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, STEPS + 1):
        batch = rng.integers(len(bags), size=BAGS_PER_STEP)
        grads = gradients(
            network,
            np.concatenate([bags[i] for i in batch]),
            bag_sizes[batch],
            labels[batch],
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            grad += WEIGHT_DECAY * weights
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
