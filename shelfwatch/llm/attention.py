"""Multiple-instance classifier with gated attention (Ilse, Tomczak and Welling, ICML 2018).

Each instance in a bag is encoded and weighted by gated attention, and the weighted mean of the
encodings is classified. Only bags are labelled; instance weights are learned.
"""

from typing import NamedTuple

import numpy as np

from shelfwatch.llm.arrays import sigmoid

ENCODING_WIDTH = 24
GATE_WIDTH = 12
TRAINING_STEPS = 200
LEARNING_RATE = 0.02
WEIGHT_DECAY = 1e-3


class AttentionNetwork(NamedTuple):
    """The weights of the encoder, the gated attention and the final classifier."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    """Forward-pass outputs. The first four fields are per instance, the last two per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def forward(
    network: AttentionNetwork, instances: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Run a forward pass over bags whose instances are consecutive rows. Bags must be non-empty."""
    starts = np.cumsum(bag_sizes) - bag_sizes
    encoded = np.tanh(instances @ network.encoder + network.encoder_bias)
    content = np.tanh(encoded @ network.content)
    gate = sigmoid(encoded @ network.gate)
    logits = (content * gate) @ network.attention
    attention = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, starts), bag_sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, starts), bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    probability = sigmoid(pooled @ network.output + network.output_bias)
    return Activations(encoded, content, gate, attention, pooled, probability)


def compute_gradient(
    network: AttentionNetwork,
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> AttentionNetwork:
    """Compute the gradient of the weighted bag-level cross-entropy loss."""
    encoded, content, gate, attention, pooled, probability = forward(
        network, instances, bag_sizes
    )
    d_bag = weights * (probability - labels)
    d_instance = np.repeat(d_bag, bag_sizes) * attention
    d_logit = d_instance * (
        encoded @ network.output - np.repeat(pooled @ network.output, bag_sizes)
    )
    d_gated = np.outer(d_logit, network.attention)
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = np.outer(d_instance, network.output)
    d_encoded += d_content @ network.content.T + d_gate @ network.gate.T
    d_encoded *= 1 - encoded**2
    return AttentionNetwork(
        encoder=instances.T @ d_encoded,
        encoder_bias=d_encoded.sum(axis=0),
        content=encoded.T @ d_content,
        gate=encoded.T @ d_gate,
        attention=(content * gate).T @ d_logit,
        output=pooled.T @ d_bag,
        output_bias=d_bag.sum(keepdims=True),
    )


def init_network(num_features: int) -> AttentionNetwork:
    """Initialise a network with small random weights from a fixed seed."""
    rng = np.random.default_rng(0)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape).astype(np.float32)

    return AttentionNetwork(
        encoder=init_weights(num_features, ENCODING_WIDTH),
        encoder_bias=np.zeros(ENCODING_WIDTH, np.float32),
        content=init_weights(ENCODING_WIDTH, GATE_WIDTH),
        gate=init_weights(ENCODING_WIDTH, GATE_WIDTH),
        attention=init_weights(GATE_WIDTH),
        output=init_weights(ENCODING_WIDTH),
        output_bias=np.zeros(1, np.float32),
    )


def train(
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> AttentionNetwork:
    """Fit a network to weighted 0/1 bag labels with Adam."""
    labels = labels.astype(np.float32)
    weights = (weights / weights.sum()).astype(np.float32)
    network = init_network(instances.shape[1])
    first_moments = [np.zeros_like(param) for param in network]
    second_moments = [np.zeros_like(param) for param in network]
    for step in range(1, TRAINING_STEPS + 1):
        grads = compute_gradient(network, instances, bag_sizes, labels, weights)
        step_size = LEARNING_RATE * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            grad = grad + WEIGHT_DECAY * param
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-4)
    return network
