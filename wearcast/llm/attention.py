"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018).

A bag of instances has one label. Each instance ``x`` is encoded as ``h = tanh(x E)`` and weighted by the softmax,
over its bag, of ``(tanh(h V) * sigmoid(h U)) w``. A logistic unit scores the weighted sum of the encodings.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wearcast.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

# Clip standardized features, and floor the standard deviation to limit the scaling of near-constant features.
_MAX_Z_SCORE = 8.0
_MIN_STDDEV = 0.05


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class ForwardPass(NamedTuple):
    """Activations of a forward pass. ``pooled`` and ``scores`` are per bag; the other fields are per instance."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass
class AttentionNetwork:
    """Feature scaling statistics and network weights. Bags are delimited by ``offsets`` and must not be empty."""

    mean: np.ndarray
    deviation: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        n_units: int = 24,
        n_steps: int = 800,
        batch_size: int = 256,
        learning_rate: float = 0.01,
        weight_decay: float = 1e-3,
        seed: int = 42,
    ) -> "AttentionNetwork":
        """Minimise bag-level cross-entropy with Adam. With no training bags, the network always predicts 0.5."""
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        shapes = {
            "encoder": (n_features, n_units),
            "content": (n_units, n_units),
            "gate": (n_units, n_units),
            "focus": (n_units,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {
            "shift": np.zeros(n_units),
            "output": np.zeros(n_units),
            "bias": np.zeros(1),
        }
        if not len(labels):
            return cls(np.zeros(n_features), np.ones(n_features), weights)
        stddev = np.maximum(features.std(axis=0, dtype=np.float64), _MIN_STDDEV)
        network = cls(features.mean(axis=0, dtype=np.float64), stddev, weights)

        # The extra weight decay is a unit Gaussian prior on the weights, which matters when there are few bags.
        bag_sizes = np.diff(offsets)
        weight_decay = weight_decay + 1 / len(labels)
        moments = {
            name: np.zeros((2, *values.shape)) for name, values in weights.items()
        }
        for step in range(1, n_steps + 1):
            batch = rng.choice(len(labels), min(batch_size, len(labels)), replace=False)
            instances = features[concat_ranges(offsets[batch], bag_sizes[batch])]
            step_size = (
                learning_rate
                * (1 - step / n_steps)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, grad in network.gradients(
                instances, lengths_to_offsets(bag_sizes[batch]), labels[batch]
            ).items():
                grad = grad if name == "bias" else grad + weight_decay * weights[name]
                first_moment, second_moment = moments[name]
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                weights[name] -= (
                    step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
                )
        return network

    def forward(self, features: np.ndarray, offsets: np.ndarray) -> ForwardPass:
        weights = self.weights
        bag_starts = offsets[:-1]
        bag_idx = parent_indices(np.diff(offsets))
        inputs = np.clip(
            (features - self.mean) / self.deviation, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        encoded = np.tanh(inputs @ weights["encoder"] + weights["shift"])
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        attention_logits = (content * gate) @ weights["focus"]
        attention = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, bag_starts)[bag_idx]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_idx]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        scores = sigmoid(pooled @ weights["output"] + weights["bias"])
        return ForwardPass(inputs, encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each weight."""
        weights = self.weights
        bag_idx = parent_indices(np.diff(offsets))
        inputs, encoded, content, gate, attention, pooled, scores = self.forward(
            features, offsets
        )
        d_logits = (scores - labels) / len(labels)
        d_pooled = np.outer(d_logits, weights["output"])[bag_idx]
        d_attention_logits = attention * ((encoded - pooled[bag_idx]) * d_pooled).sum(
            axis=1
        )
        d_gated = np.outer(d_attention_logits, weights["focus"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_preactivation = d_encoded * (1 - encoded**2)
        return {
            "encoder": inputs.T @ d_preactivation,
            "shift": d_preactivation.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "focus": d_attention_logits @ (content * gate),
            "output": d_logits @ pooled,
            "bias": d_logits.sum(keepdims=True),
        }
