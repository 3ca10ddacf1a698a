"""A character tagger: bidirectional LSTM with conditional-random-field transitions, in numpy.

Texts come as arrays of character classes, all of one length.  ``train`` fits
the weights by stochastic gradient descent; ``decode`` gives the likeliest tag
sequence and the probability of each of its tags.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(classes: int, tags: int, width: int, rng: np.random.Generator) -> Weights:
    w: Weights = {"out": rng.normal(0, 0.2, (2 * width, tags)), "level": np.zeros(tags), "next": np.zeros((tags, tags))}
    for side in "fb":
        w |= {f"in_{side}": rng.normal(0, 0.3, (classes, 4 * width)), f"own_{side}": rng.normal(0, width**-0.5, (width, 4 * width))}
        w[f"in_{side}"][:, width : 2 * width] += 0.5  # remember at first
    return {k: v.astype(np.float32) for k, v in w.items()}


def run_lstm(x: np.ndarray, w_in: np.ndarray, w_own: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states (length, texts, width) and what the way back needs."""
    width = len(w_own)
    h = c = np.zeros((len(x), width), w_in.dtype)
    out, kept = [], []
    for t in range(x.shape[1]):
        z = w_in[x[:, t]] + h @ w_own
        gates, new = 1 / (1 + np.exp(-z[:, : 3 * width])), np.tanh(z[:, 3 * width :])
        write, keep, show = gates[:, :width], gates[:, width : 2 * width], gates[:, 2 * width :]
        before, last = c, h
        c = keep * c + write * new
        shown = np.tanh(c)
        h = show * shown
        out.append(h)
        kept.append((last, before, write, keep, show, new, shown))
    return np.stack(out), kept


def lstm_gradient(x: np.ndarray, w_own: np.ndarray, kept: list, d_out: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    width = len(w_own)
    d_z, d_own = np.zeros((x.shape[1], len(x), 4 * width), w_own.dtype), np.zeros_like(w_own)
    dh = dc = np.zeros((len(x), width), w_own.dtype)
    for t in reversed(range(x.shape[1])):
        last, before, write, keep, show, new, shown = kept[t]
        dh = dh + d_out[t]
        dc = dc + dh * show * (1 - shown**2)
        dz = np.concatenate(
            [dc * new * write * (1 - write), dc * before * keep * (1 - keep), dh * shown * show * (1 - show), dc * write * (1 - new**2)], axis=1
        )
        d_z[t] = dz
        d_own += last.T @ dz
        dh, dc = dz @ w_own.T, dc * keep
    return np.eye(classes, dtype=w_own.dtype)[x.T.ravel()].T @ d_z.reshape(-1, 4 * width), d_own


def emissions(x: np.ndarray, w: Weights) -> tuple[np.ndarray, np.ndarray, list, list]:
    forward, kept_f = run_lstm(x, w["in_f"], w["own_f"])
    backward, kept_b = run_lstm(x[:, ::-1], w["in_b"], w["own_b"])
    both = np.concatenate([forward, backward[::-1]], axis=2)
    return both @ w["out"] + w["level"], both, kept_f, kept_b


def log_sum(a: np.ndarray, axis: int) -> np.ndarray:
    top = a.max(axis, keepdims=True)
    return np.log(np.exp(a - top).sum(axis)) + top.squeeze(axis)


def path_sums(e: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log of the summed scores of all tag sequences up to each tag, behind each tag, and in all."""
    ahead, behind = [e[0]], [np.zeros_like(e[0])]
    for t in range(1, len(e)):
        ahead.append(e[t] + log_sum(ahead[-1][:, :, None] + moves, 1))
        behind.append(log_sum(moves + (e[len(e) - t] + behind[-1])[:, None, :], 2))
    return np.stack(ahead), np.stack(behind[::-1]), log_sum(ahead[-1], 1)


def gradient(x: np.ndarray, y: np.ndarray, w: Weights, allowed: np.ndarray) -> tuple[float, Weights]:
    """Mean negative log-likelihood of the tags ``y`` and its gradient."""
    e, both, kept_f, kept_b = emissions(x, w)
    length, n, tags = e.shape
    moves = w["next"] + allowed.astype(w["next"].dtype)
    ahead, behind, total = path_sums(e, moves)
    d_e = np.exp(ahead + behind - total[:, None])
    d_next = np.zeros((tags, tags))
    rows, path = np.arange(n), total * 0
    for t in range(length):
        if t:
            d_next += np.exp(ahead[t - 1][:, :, None] + moves + (e[t] + behind[t])[:, None, :] - total[:, None, None]).sum(0)
            np.subtract.at(d_next, (y[:, t - 1], y[:, t]), 1)
            path += moves[y[:, t - 1], y[:, t]]
        d_e[t, rows, y[:, t]] -= 1
        path += e[t, rows, y[:, t]]
    d_both, width = d_e @ w["out"].T, len(w["own_f"])
    g = {"out": np.tensordot(both, d_e, ((0, 1), (0, 1))), "level": d_e.sum((0, 1)), "next": d_next}
    g["in_f"], g["own_f"] = lstm_gradient(x, w["own_f"], kept_f, d_both[:, :, :width], len(w["in_f"]))
    g["in_b"], g["own_b"] = lstm_gradient(x[:, ::-1], w["own_b"], kept_b, d_both[::-1, :, width:], len(w["in_b"]))
    return float((total - path).mean()), {k: v / n for k, v in g.items()}


def train(x: np.ndarray, y: np.ndarray, classes: int, allowed: np.ndarray, width: int = 20, steps: int = 320, batch: int = 64, rate: float = 0.02) -> Weights:
    """Fit to the tags ``y`` of ``x`` by Adam; ``allowed`` is 0 or a large negative number per pair of tags."""
    rng = np.random.default_rng(3)
    w = new_weights(classes, len(allowed), width, rng)
    mean, square = [{k: np.zeros_like(v) for k, v in w.items()} for _ in range(2)]
    for step in range(1, steps + 1):
        picked = rng.integers(0, len(x), batch)
        _, g = gradient(x[picked], y[picked], w, allowed)
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, v in g.items():
            mean[k] = 0.9 * mean[k] + 0.1 * v
            square[k] = 0.99 * square[k] + 0.01 * v**2
            w[k] -= now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return w


def decode(x: np.ndarray, w: Weights, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest tags of each text, and how probable each character's tag is."""
    e = emissions(x, w)[0]
    moves, best, back = w["next"] + allowed.astype(w["next"].dtype), e[0], []
    for t in range(1, len(e)):
        options = best[:, :, None] + moves
        back.append(options.argmax(1))
        best = options.max(1) + e[t]
    rows = np.arange(len(x))
    tags = np.zeros(x.shape, np.int64)
    tags[:, -1] = best.argmax(1)
    for t in range(len(e) - 1, 0, -1):
        tags[:, t - 1] = back[t - 1][rows, tags[:, t]]
    ahead, behind, total = path_sums(e, moves)
    return tags, np.exp(np.take_along_axis(ahead + behind, tags.T[:, :, None], 2)[:, :, 0] - total).T
