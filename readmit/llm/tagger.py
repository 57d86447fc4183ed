"""A character tagger in NumPy: a bidirectional LSTM under a conditional random field."""

from __future__ import annotations

import numpy as np

WINDOW = 64
#: Character 0 is padding, 1 stands for letters beyond ASCII, 2 for other characters beyond it.
CHARACTERS = 3 + 95


def encode(texts: list[str]) -> np.ndarray:
    """Characters as numbers, one column per text, padded to the window."""
    out = np.zeros((WINDOW, len(texts)), np.int64)
    for column, text in enumerate(texts):
        out[:len(text), column] = [ord(c) - 29 if " " <= c <= "~" else 1 if c.isalpha() else 2 for c in text[:WINDOW]]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _run_lstm(x: np.ndarray, u: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """Hidden states over time; ``x`` holds the input's share of the gates."""
    steps, count, width = x.shape[0], x.shape[1], u.shape[0]
    h, c = np.zeros((count, width), x.dtype), np.zeros((count, width), x.dtype)
    out, kept = np.empty((steps, count, width), x.dtype), []
    for t in range(steps):
        gates = x[t] + h @ u
        ifo, g = _sigmoid(gates[:, :3 * width]), np.tanh(gates[:, 3 * width:])
        i, f, o = ifo[:, :width], ifo[:, width:2 * width], ifo[:, 2 * width:]
        before, c = c, f * c + i * g
        tanh_c = np.tanh(c)
        if keep:
            kept.append((h, before, i, f, o, g, tanh_c))
        h = o * tanh_c
        out[t] = h
    return out, kept


def _back_lstm(slope: np.ndarray, kept: list, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the gates' input share, and of ``u``."""
    dx, du = np.empty((*slope.shape[:2], u.shape[1])), np.zeros_like(u)
    dh, dc = np.zeros_like(slope[0]), np.zeros_like(slope[0])
    for t in range(len(slope) - 1, -1, -1):
        h, before, i, f, o, g, tanh_c = kept[t]
        dh = dh + slope[t]
        dc = dc + dh * o * (1 - tanh_c ** 2)
        dx[t] = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
        du += h.T @ dx[t]
        dh, dc = dx[t] @ u.T, dc * f
    return dx, du


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Tags each character of short texts; tag 0 means none."""

    def __init__(self, tags: int, width: int = 20, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.tags, self.trained = tags, False
        make = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        gates = np.repeat([0.0, 1.0, 0.0, 0.0], width)
        #: Per direction: the gates' share for each character, and the recurrent weights.
        self.parameters = {"x0": make(CHARACTERS, 4 * width) * 3 + gates, "u0": make(width, 4 * width),
                           "x1": make(CHARACTERS, 4 * width) * 3 + gates, "u1": make(width, 4 * width),
                           "out": make(2 * width, tags), "bias": np.zeros(tags), "step": np.zeros((tags, tags))}

    def _emissions(self, chars: np.ndarray, keep: bool = False) -> tuple[np.ndarray, np.ndarray, list, list]:
        p = self.parameters
        ahead, kept0 = _run_lstm(p["x0"][chars], p["u0"], keep)
        back, kept1 = _run_lstm(p["x1"][chars[::-1]], p["u1"], keep)
        hidden = np.concatenate([ahead, back[::-1]], axis=2)
        return hidden @ p["out"] + p["bias"], hidden, kept0, kept1

    def _slopes(self, chars: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the negative log-likelihood of the true tags."""
        p, count = self.parameters, chars.shape[1]
        score, hidden, kept0, kept1 = self._emissions(chars, keep=True)
        ahead, back = np.empty_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, WINDOW):
            ahead[t] = score[t] + _log_sum(ahead[t - 1][:, :, None] + p["step"], 1)
        for t in range(WINDOW - 2, -1, -1):
            back[t] = _log_sum(p["step"] + (score[t + 1] + back[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        error = np.exp(ahead + back - total[None, :, None])
        pairs = np.exp(ahead[:-1, :, :, None] + p["step"] + (score[1:] + back[1:])[:, :, None, :] - total[None, :, None, None])
        step = pairs.sum(axis=(0, 1))
        np.subtract.at(step, (truth[:-1].ravel(), truth[1:].ravel()), 1)
        error[np.arange(WINDOW)[:, None], np.arange(count)[None, :], truth] -= 1
        error /= count
        dh = error @ p["out"].T
        width = p["u0"].shape[0]
        dx0, du0 = _back_lstm(dh[:, :, :width], kept0, p["u0"])
        dx1, du1 = _back_lstm(dh[::-1, :, width:], kept1, p["u1"])
        slopes = {"u0": du0, "u1": du1, "out": np.einsum("tnh,tnk->hk", hidden, error), "bias": error.sum(axis=(0, 1)), "step": step / count}
        for name, dx, order in (("x0", dx0, chars), ("x1", dx1, chars[::-1])):
            hot = np.zeros((CHARACTERS, order.size))
            hot[order.ravel(), np.arange(order.size)] = 1
            slopes[name] = hot @ dx.reshape(order.size, -1)
        return slopes

    def fit(self, examples: list[tuple[str, np.ndarray]], epochs: int = 10, batch: int = 64, rate: float = 0.01) -> None:
        """Adam over the examples, each a text with a tag per character."""
        if not examples:
            return
        chars = encode([text for text, _ in examples])
        truth = np.zeros_like(chars)
        for column, (_, tags) in enumerate(examples):
            truth[:len(tags), column] = tags[:WINDOW]
        rng, done = np.random.default_rng(1), 0
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.parameters.items()}
        for _ in range(epochs):
            order = rng.permutation(len(examples))
            for at in range(0, len(order), batch):
                done += 1
                for name, slope in self._slopes(chars[:, order[at:at + batch]], truth[:, order[at:at + batch]]).items():
                    m, v = moments[name]
                    slope = np.clip(slope, -1, 1)
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope ** 2 - v)
                    self.parameters[name] -= rate * (m / (1 - 0.9 ** done)) / (np.sqrt(v / (1 - 0.999 ** done)) + 1e-8)
        self.parameters = {k: v.astype(np.float32) for k, v in self.parameters.items()}
        self.trained = True

    def tag(self, texts: list[str]) -> np.ndarray:
        """The likeliest tags of each text, one row per text, by the Viterbi algorithm."""
        if not self.trained:
            return np.zeros((len(texts), WINDOW), np.int64)
        score, step = self._emissions(encode(texts))[0], self.parameters["step"]
        best, came = score[0], np.zeros(score.shape, np.int64)
        for t in range(1, WINDOW):
            ways = best[:, :, None] + step
            came[t] = ways.argmax(axis=1)
            best = score[t] + ways.max(axis=1)
        out = np.empty((WINDOW, len(texts)), np.int64)
        out[-1] = best.argmax(axis=1)
        for t in range(WINDOW - 1, 0, -1):
            out[t - 1] = came[t][np.arange(len(texts)), out[t]]
        return out.T
