"""A small bidirectional LSTM in numpy, with its gradients and an optimiser.

Sequences are batches of shape (time, batch, features) with a mask for
padding. Inputs arrive already multiplied by the input weights, so that
callers can look rows up instead of multiplying one-hot vectors.
"""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def initial(inputs: int, hidden: int, labels: int, seed: int = 7) -> Params:
    """Weights of both directions ("f", "b") and of the label layer."""
    rng = np.random.default_rng(seed)
    p: Params = {}
    for d in "fb":
        p[f"W{d}"] = rng.normal(0, 0.3 / np.sqrt(min(inputs, 30)), (inputs, 4 * hidden)).astype(np.float32)
        p[f"U{d}"] = rng.normal(0, 1 / np.sqrt(hidden), (hidden, 4 * hidden)).astype(np.float32)
        p[f"c{d}"] = np.zeros(4 * hidden, np.float32)
        p[f"c{d}"][hidden : 2 * hidden] = 1.0  # remember by default
    p["V"] = rng.normal(0, 1 / np.sqrt(2 * hidden), (2 * hidden, labels)).astype(np.float32)
    p["v"] = np.zeros(labels, np.float32)
    return p


def _order(steps: int, direction: str) -> range:
    return range(steps) if direction == "f" else range(steps - 1, -1, -1)


def forward(p: Params, inputs: dict[str, np.ndarray], mask: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
    """Label scores (time, batch, labels), and what the gradients need if ``keep``."""
    steps, batch = mask.shape
    hidden = p["Uf"].shape[0]
    out, kept = np.empty((steps, batch, 2 * hidden), np.float32), {}
    for d, half in (("f", slice(0, hidden)), ("b", slice(hidden, None))):
        h = np.zeros((batch, hidden), np.float32)
        c = np.zeros_like(h)
        trace = [None] * steps
        for t in _order(steps, d):
            z = inputs[d][t] + h @ p[f"U{d}"] + p[f"c{d}"]
            gates = _sigmoid(z[:, : 3 * hidden])
            i, f, o = gates[:, :hidden], gates[:, hidden : 2 * hidden], gates[:, 2 * hidden :]
            g = np.tanh(z[:, 3 * hidden :])
            m = mask[t][:, None]
            new = (f * c + i * g) * m  # padding stays at zero, before and after a sequence
            squashed = np.tanh(new)
            if keep:
                trace[t] = (h, c, i, f, o, g, squashed)
            c, h = new, o * squashed
            out[t, :, half] = h
        kept[d] = trace
    return out @ p["V"] + p["v"], kept | {"out": out, "mask": mask}


def backward(p: Params, kept: dict, grad: np.ndarray) -> tuple[Params, dict[str, np.ndarray]]:
    """Gradients of the weights except W, and of the inputs, from those of the label scores."""
    out, mask = kept["out"], kept["mask"]
    hidden = p["Uf"].shape[0]
    g = {"V": np.tensordot(out, grad, ((0, 1), (0, 1))), "v": grad.sum((0, 1))}
    to_out, to_inputs = grad @ p["V"].T, {}
    for d, half in (("f", slice(0, hidden)), ("b", slice(hidden, None))):
        dz_all = np.zeros((*mask.shape, 4 * hidden), np.float32)
        du = np.zeros_like(p[f"U{d}"])
        dh = dc = np.zeros((mask.shape[1], hidden), np.float32)
        for t in reversed(_order(len(mask), d)):
            h, c, i, f, o, cand, squashed = kept[d][t]
            dh = dh + to_out[t, :, half]
            dnew = (dc + dh * o * (1 - squashed**2)) * mask[t][:, None]
            dz = np.concatenate(
                [dnew * cand * i * (1 - i), dnew * c * f * (1 - f), dh * squashed * o * (1 - o), dnew * i * (1 - cand**2)], 1
            )
            dz_all[t] = dz
            du += h.T @ dz
            dh, dc = dz @ p[f"U{d}"].T, dnew * f
        g[f"U{d}"], g[f"c{d}"], to_inputs[d] = du, dz_all.sum((0, 1)), dz_all
    return g, to_inputs


class Adam:
    """Adaptive gradient steps on a set of weights, in place."""

    def __init__(self, rate: float) -> None:
        self.rate, self.steps, self.mean, self.square = rate, 0, {}, {}

    def step(self, p: Params, grads: Params) -> None:
        self.steps += 1
        norm = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
        for k, g in grads.items():
            g = g * min(1.0, 5.0 / (norm + 1e-9))
            self.mean[k] = 0.9 * self.mean.get(k, 0) + 0.1 * g
            self.square[k] = 0.99 * self.square.get(k, 0) + 0.01 * g * g
            mean, square = self.mean[k] / (1 - 0.9**self.steps), self.square[k] / (1 - 0.99**self.steps)
            p[k] -= (self.rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
