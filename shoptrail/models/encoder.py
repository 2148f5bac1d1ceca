"""Forward and backward passes of the self-attention encoder, for one batch inside a task.

The model follows Kang and McAuley, "Self-Attentive Sequential Recommendation" (2018), with one
attention head and pre-layer normalization. Width, depth and length are inferred from the weights.
"""

import numpy as np

from shoptrail.execution import register_pickle_by_value

NORM_EPSILON = 1e-5
LAYER_NORMS = ("norm1", "norm2")
LINEAR_LAYERS = ("query", "key", "value", "out", "ff1", "ff2")

Weights = dict[str, np.ndarray]

register_pickle_by_value(__name__)


class Encoder:
    """Encodes sequences of item embeddings into vectors used to score the next item."""

    def __init__(self, weights: Weights):
        self.weights = weights
        self.max_length, self.width = weights["position"].shape
        n_layers = sum(name.endswith(".query.weight") for name in weights)
        self.layers = [f"layer{index}" for index in range(n_layers)]
        self._saved = {}

    def forward(
        self, inputs: np.ndarray, valid_mask: np.ndarray, last_only: bool
    ) -> np.ndarray:
        """Return hidden states for all positions of left-padded sequences, or only the last."""
        length = valid_mask.shape[1]
        scale = self.width**0.5
        x = inputs * scale + self.weights["position"][-length:]
        mask = (np.tri(length, dtype=bool) & valid_mask[:, None, :]) | np.eye(
            length, dtype=bool
        )
        for layer in self.layers:
            h = self._norm(x, f"{layer}.norm1")
            keys = self._map(h, f"{layer}.key")
            values = self._map(h, f"{layer}.value")
            if last_only and layer == self.layers[-1]:
                x, h, mask = x[:, -1:], h[:, -1:], mask[:, -1:]
            queries = self._map(h, f"{layer}.query")
            attention = softmax(np.where(mask, queries @ keys.mT / scale, -np.inf))
            x = x + self._map(attention @ values, f"{layer}.out")
            hidden = np.maximum(
                self._map(self._norm(x, f"{layer}.norm2"), f"{layer}.ff1"), 0
            )
            x = x + self._map(hidden, f"{layer}.ff2")
            self._saved[layer] = queries, keys, values, attention, hidden
        return self._norm(x[:, -1] if last_only else x, "final_norm")

    def backward(self, d_output: np.ndarray) -> tuple[np.ndarray, Weights]:
        """Return input and weight gradients. Requires a prior forward pass over all positions."""
        grads, scale = {}, self.width**0.5
        dx = self._norm_back(d_output, "final_norm", grads)
        for layer in reversed(self.layers):
            queries, keys, values, attention, hidden = self._saved[layer]
            d_hidden = self._map_back(dx, f"{layer}.ff2", grads) * (hidden > 0)
            d_normed = self._map_back(d_hidden, f"{layer}.ff1", grads)
            dx = dx + self._norm_back(d_normed, f"{layer}.norm2", grads)
            d_context = self._map_back(dx, f"{layer}.out", grads)
            weighted = attention * (d_context @ values.mT)
            d_scores = (
                weighted - attention * weighted.sum(axis=-1, keepdims=True)
            ) / scale
            dh = (
                self._map_back(d_scores @ keys, f"{layer}.query", grads)
                + self._map_back(d_scores.mT @ queries, f"{layer}.key", grads)
                + self._map_back(attention.mT @ d_context, f"{layer}.value", grads)
            )
            dx = dx + self._norm_back(dh, f"{layer}.norm1", grads)
        grads["position"] = np.zeros_like(self.weights["position"])
        grads["position"][-dx.shape[1] :] = dx.sum(axis=0)
        return dx * scale, grads

    def _map(self, x: np.ndarray, name: str) -> np.ndarray:
        x_flat = self._saved[name] = x.reshape(-1, x.shape[-1])
        output = x_flat @ self.weights[f"{name}.weight"].T
        output += self.weights[f"{name}.bias"]
        return output.reshape(*x.shape[:-1], -1)

    def _map_back(self, dy: np.ndarray, name: str, grads: Weights) -> np.ndarray:
        dy_flat = dy.reshape(-1, dy.shape[-1])
        grads[f"{name}.weight"] = dy_flat.T @ self._saved[name]
        grads[f"{name}.bias"] = dy_flat.sum(axis=0, keepdims=True)
        return (dy_flat @ self.weights[f"{name}.weight"]).reshape(*dy.shape[:-1], -1)

    def _norm(self, x: np.ndarray, name: str) -> np.ndarray:
        centred = x - _mean(x)
        stddev = np.sqrt(_mean(centred * centred) + NORM_EPSILON)
        normalized = centred / stddev
        self._saved[name] = normalized, stddev
        return normalized * self.weights[f"{name}.gain"] + self.weights[f"{name}.bias"]

    def _norm_back(self, dy: np.ndarray, name: str, grads: Weights) -> np.ndarray:
        normalized, stddev = self._saved[name]
        grads[f"{name}.gain"] = (dy * normalized).sum(axis=(0, 1))[None]
        grads[f"{name}.bias"] = dy.sum(axis=(0, 1))[None]
        dz = dy * self.weights[f"{name}.gain"]
        projection = normalized * _mean(dz * normalized)
        return (dz - _mean(dz) - projection) / stddev


def _mean(values: np.ndarray) -> np.ndarray:
    """Average over the last axis, avoiding the ``np.mean`` checks that dominate on small arrays."""
    return np.add.reduce(values, axis=-1, keepdims=True) / values.shape[-1]


def softmax(scores: np.ndarray) -> np.ndarray:
    """Compute softmax over the last axis."""
    exp_scores = scores - scores.max(axis=-1, keepdims=True)
    np.exp(exp_scores, out=exp_scores)
    exp_scores /= exp_scores.sum(axis=-1, keepdims=True)
    return exp_scores
