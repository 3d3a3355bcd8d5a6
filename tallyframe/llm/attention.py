"""Gated-attention network for multiple instance learning (Ilse, Tomczak and Welling, 2018)."""

from typing import NamedTuple

import numpy as np

from tallyframe.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)


class AttentionNetwork(NamedTuple):
    """Parameters of the instance encoder, tanh and sigmoid branches, attention and output layer."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    """Forward pass outputs: `pooled` and `scores` are per bag, the rest are per instance."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def forward(
    network: AttentionNetwork, features: np.ndarray, offsets: np.ndarray
) -> Activations:
    """Run the forward pass to score each bag. Every bag must contain at least one instance."""
    bag_ids = offsets_to_row_indices(offsets)
    bag_starts = offsets[:-1]
    encoded = np.tanh(features @ network.encoder + network.encoder_bias)
    content = np.tanh(encoded @ network.content)
    gate = _sigmoid(encoded @ network.gate)
    attention_logits = (content * gate) @ network.attention
    weights = np.exp(
        attention_logits - np.maximum.reduceat(attention_logits, bag_starts)[bag_ids]
    )
    weights /= np.add.reduceat(weights, bag_starts)[bag_ids]
    pooled = np.add.reduceat(encoded * weights[:, None], bag_starts)
    scores = _sigmoid(pooled @ network.output + network.output_bias)
    return Activations(encoded, content, gate, weights, pooled, scores)


def gradients(
    network: AttentionNetwork,
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
) -> AttentionNetwork:
    """Compute the parameter gradients of the mean cross-entropy loss over bags."""
    encoded, content, gate, weights, pooled, scores = forward(
        network, features, offsets
    )
    bag_ids = offsets_to_row_indices(offsets)
    grad_logits = (scores - labels) / len(labels)
    weighted_grad = grad_logits[bag_ids] * weights
    grad_attention_logits = weighted_grad * (
        (encoded - pooled[bag_ids]) @ network.output
    )
    grad_gated = np.outer(grad_attention_logits, network.attention)
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_encoded = np.outer(weighted_grad, network.output)
    grad_encoded += grad_content @ network.content.T + grad_gate @ network.gate.T
    grad_encoded *= 1 - encoded**2
    return AttentionNetwork(
        features.T @ grad_encoded,
        grad_encoded.sum(0),
        encoded.T @ grad_content,
        encoded.T @ grad_gate,
        grad_attention_logits @ (content * gate),
        grad_logits @ pooled,
        grad_logits.sum(keepdims=True),
    )


def train(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    steps: int = 800,
    bags_per_step: int = 64,
    instances_per_bag: int = 256,
    width: int = 16,
    learning_rate: float = 0.02,
    weight_decay: float = 1e-4,
) -> AttentionNetwork:
    """Train the network with Adam and a fixed seed. With no training bags, it always predicts 0.5.

    Bags larger than `instances_per_bag` are subsampled at even intervals, with a new random offset
    at each step.
    """
    rng = np.random.default_rng(0)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    network = AttentionNetwork(
        init_weights(features.shape[1], width),
        np.zeros(width),
        init_weights(width, width // 2),
        init_weights(width, width // 2),
        init_weights(width // 2),
        np.zeros(width),
        np.zeros(1),
    )
    if not len(labels):
        return network
    feature_mean = features.mean(0, dtype=float)
    sizes = np.diff(offsets)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=bags_per_step)
        counts = np.minimum(sizes[batch], instances_per_bag)
        bag_ids = np.repeat(batch, counts)
        shift = np.repeat(rng.integers(sizes[batch]), counts)
        rows = offsets[bag_ids] + (
            concat_ranges(0, counts) * sizes[bag_ids] + shift
        ) // np.repeat(counts, counts)
        grads = gradients(
            network,
            features[rows] - feature_mean,
            lengths_to_offsets(counts),
            labels[batch],
        )
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            grad += weight_decay * param
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return network._replace(
        encoder_bias=network.encoder_bias - feature_mean @ network.encoder
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
