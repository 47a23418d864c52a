"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Each word enters as the sum of two projections: of its own embedding, if the
word is known, and of the mean embedding of its characters.  The hidden
states of both directions are pooled by attention into one score per window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN = 8
WORD_SIZE = 8
CHARACTER_SIZE = 8
#: Character classes: none, digits, letters, and bytes of other characters.
CLASSES = 64


def _classes() -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[48:58] = np.arange(1, 11)
    table[97:123] = np.arange(11, 37)
    table[128:] = 37 + np.arange(128) % 27
    return table


CHARACTER_CLASS = _classes()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Network:
    """Parameters by name; ``w_`` project words, ``c_`` characters, for ``f``orward and ``b``ackward."""

    values: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, words: int, seed: int = 7) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        values = {"words": draw(words, WORD_SIZE) * np.sqrt(words, dtype=np.float32) / 4}
        values["words"][0] = 0
        values["characters"] = draw(CLASSES, CHARACTER_SIZE)
        values["characters"][0] = 0
        for way in "fb":
            values[f"w_{way}"] = draw(WORD_SIZE, 3 * HIDDEN)
            values[f"c_{way}"] = draw(CHARACTER_SIZE, 3 * HIDDEN)
            values[f"u_{way}"] = draw(HIDDEN, 3 * HIDDEN)
            values[f"bias_{way}"] = np.zeros(3 * HIDDEN, np.float32)
        values |= {"attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "out_bias": np.full(1, -1, np.float32)}
        return cls(values)

    def inputs(self, word: np.ndarray, spelled: np.ndarray) -> dict[str, np.ndarray]:
        """What each word adds to the gates: its number and its mean character embedding."""
        v = self.values
        return {w: (v["words"] @ v[f"w_{w}"])[word] + spelled @ v[f"c_{w}"] + v[f"bias_{w}"] for w in "fb"}

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray | None, keep: list | None) -> np.ndarray:
        """Hidden states over time (first axis) of gate inputs ``x``."""
        u, h = self.values[f"u_{way}"], np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            back = h @ u
            gates = _sigmoid(x[t, :, : 2 * HIDDEN] + back[:, : 2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[t, :, 2 * HIDDEN :] + r * back[:, 2 * HIDDEN :])
            after = new + z * (h - new)
            if mask is not None:
                after = np.where(mask[t, :, None], after, h)
            if keep is not None:
                keep.append((t, h, z, r, new, back[:, 2 * HIDDEN :]))
            h = states[t] = after
        return states

    def logits(self, x: dict[str, np.ndarray], mask: np.ndarray | None, keep: dict | None = None) -> np.ndarray:
        """One logit per window; ``x`` holds gate inputs and ``mask`` real words, time first."""
        steps = {w: [] for w in "fb"} if keep is not None else {"f": None, "b": None}
        states = np.concatenate([self._run(w, x[w], mask, steps[w]) for w in "fb"], axis=2)
        weight = states @ self.values["attend"]
        if mask is not None:
            weight = np.where(mask, weight, -30)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if keep is not None:
            keep.update(steps=steps, states=states, weight=weight, pooled=pooled)
        return pooled @ self.values["out"] + self.values["out_bias"]

    def gradients(self, word, classes, mask, label, share) -> dict[str, np.ndarray]:
        """Gradients of the log loss of some windows, each counting with its ``share``.

        ``word`` holds word numbers, ``classes`` how each word's characters
        are divided over their classes, and ``mask`` real words, time first.
        """
        v, kept = self.values, {}
        spelled = classes @ v["characters"]
        logits = self.logits(self.inputs(word, spelled), mask, kept)
        d_logit = ((_sigmoid(logits) - label) * share).astype(np.float32)
        states, weight = kept["states"], kept["weight"]
        g = {"out": kept["pooled"].T @ d_logit, "out_bias": d_logit.sum(keepdims=True)}
        d_pooled = d_logit[:, None] * v["out"]
        toward = np.einsum("tnh,nh->tn", states, d_pooled)
        d_weight = weight * (toward - (weight * toward).sum(axis=0))
        g["attend"] = np.einsum("tn,tnh->h", d_weight, states)
        d_states = weight[..., None] * d_pooled + d_weight[..., None] * v["attend"]
        d_words, d_spelled = 0, 0
        flat = lambda a: a.reshape(-1, a.shape[-1])
        for k, way in enumerate("fb"):
            u, d_h = v[f"u_{way}"], np.zeros((word.shape[1], HIDDEN), np.float32)
            d_u, d_x = np.zeros_like(u), np.zeros((*word.shape, 3 * HIDDEN), np.float32)
            for t, h, z, r, new, back in reversed(kept["steps"][way]):
                d_h = d_h + d_states[t, :, k * HIDDEN : (k + 1) * HIDDEN]
                real = mask[t, :, None]
                d_new = d_h * (1 - z) * (1 - new**2) * real
                d_gates = np.concatenate([d_h * (h - new) * z * (1 - z) * real, d_new * back * r * (1 - r)], axis=1)
                d_x[t] = np.concatenate([d_gates, d_new], axis=1)
                through = np.concatenate([d_gates, d_new * r], axis=1)
                d_u += h.T @ through
                d_h = np.where(real, d_h * z, d_h) + through @ u.T
            g[f"u_{way}"], g[f"bias_{way}"] = d_u, d_x.sum(axis=(0, 1))
            g[f"w_{way}"] = flat(v["words"][word]).T @ flat(d_x)
            g[f"c_{way}"] = flat(spelled).T @ flat(d_x)
            d_words = d_words + flat(d_x) @ v[f"w_{way}"].T
            d_spelled = d_spelled + flat(d_x) @ v[f"c_{way}"].T
        g["words"] = np.stack([np.bincount(word.ravel(), d, len(v["words"])) for d in d_words.T], axis=1)
        g["words"][0] = 0
        g["characters"] = flat(classes).T @ d_spelled
        g["characters"][0] = 0
        return g


class Adam:
    """Adaptive gradient steps with momentum."""

    def __init__(self, network: Network, rate: float) -> None:
        self.network, self.rate, self.step = network, rate, 0
        self.mean = {k: np.zeros_like(a) for k, a in network.values.items()}
        self.square = {k: np.zeros_like(a) for k, a in network.values.items()}

    def apply(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g.astype(np.float32) - self.mean[k])
            self.square[k] += 0.01 * (g.astype(np.float32) ** 2 - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9**self.step), self.square[k] / (1 - 0.99**self.step)
            self.network.values[k] -= self.rate * mean / (np.sqrt(square) + 1e-6)
