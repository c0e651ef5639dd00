"""A character tagger in numpy: a bidirectional LSTM under a CRF, trained by gradient steps."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def start_weights(symbols: int, tags: int, size: int, seed: int = 5) -> Weights:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    out = {"letters": draw(symbols, size), "out": draw(2 * size, tags), "bias": np.zeros(tags, np.float32)}
    for way in ("ahead", "back"):
        out[f"{way}_in"], out[f"{way}_own"] = draw(size, 4 * size), draw(size, 4 * size)
        out[f"{way}_bias"] = np.repeat(np.array([0, 1, 0, 0], np.float32), size)
    return out | {"moves": np.zeros((tags, tags), np.float32)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _lstm(x: np.ndarray, w_in: np.ndarray, w_own: np.ndarray, bias: np.ndarray):
    """States of an LSTM over ``x`` (time, window, size), and what its gradient needs."""
    size = w_own.shape[0]
    h = c = np.zeros((x.shape[1], size), np.float32)
    given, states, held = x @ w_in + bias, [], []
    for at in given:
        gates = at + h @ w_own
        i, f, o = (_sigmoid(gates[:, k * size : (k + 1) * size]) for k in range(3))
        g = np.tanh(gates[:, 3 * size :])
        before, c = c, f * c + i * g
        full = np.tanh(c)
        held.append((i, f, o, g, before, full, h))
        h = o * full
        states.append(h)
    return np.stack(states), held


def _lstm_back(down: np.ndarray, x: np.ndarray, held: list, w_in: np.ndarray, w_own: np.ndarray):
    """Gradients for the input and the three weights, from those for the states."""
    dh = dc = np.zeros_like(down[0])
    gates, own = np.empty((*down.shape[:2], w_in.shape[1]), np.float32), np.zeros_like(w_own)
    for t in range(len(down) - 1, -1, -1):
        i, f, o, g, before, full, h = held[t]
        dh = dh + down[t]
        dc = dc + dh * o * (1 - full**2)
        gates[t] = np.hstack([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * full * o * (1 - o), dc * i * (1 - g**2)])
        own += h.T @ gates[t]
        dh, dc = gates[t] @ w_own.T, dc * f
    flat = gates.reshape(-1, gates.shape[2])
    return gates @ w_in.T, x.reshape(-1, x.shape[2]).T @ flat, own, flat.sum(axis=0)


def tag_scores(w: Weights, letters: np.ndarray):
    """Score of each tag at each place, for windows of letters (time, window)."""
    x = w["letters"][letters]
    ahead, a = _lstm(x, w["ahead_in"], w["ahead_own"], w["ahead_bias"])
    back, b = _lstm(x[::-1], w["back_in"], w["back_own"], w["back_bias"])
    both = np.concatenate([ahead, back[::-1]], axis=2)
    return both @ w["out"] + w["bias"], (x, both, a, b)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def gradients(w: Weights, letters: np.ndarray, tags: np.ndarray) -> tuple[float, Weights]:
    """Mean loss of the windows (negative log probability of their tags) and its gradient."""
    scores, (x, both, a, b) = tag_scores(w, letters)
    length, n, kinds = scores.shape
    moves = w["moves"]
    ahead, after = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, length):
        ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
        back = length - 1 - t
        after[back] = _log_sum((after[back + 1] + scores[back + 1])[:, None, :] + moves, 2)
    total = _log_sum(ahead[-1], 1)
    chance = np.exp(ahead + after - total[:, None])
    pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores + after)[1:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
    true = np.take_along_axis(scores, tags[:, :, None], 2).sum() + moves[tags[:-1], tags[1:]].sum()
    np.subtract.at(pairs, (tags[:-1].ravel(), tags[1:].ravel()), 1)
    np.put_along_axis(chance, tags[:, :, None], np.take_along_axis(chance, tags[:, :, None], 2) - 1, 2)

    out = {"moves": pairs, "out": both.reshape(-1, both.shape[2]).T @ chance.reshape(-1, kinds), "bias": chance.sum(axis=(0, 1))}
    down, size = chance @ w["out"].T, both.shape[2] // 2
    dx, out["ahead_in"], out["ahead_own"], out["ahead_bias"] = _lstm_back(down[:, :, :size], x, a, w["ahead_in"], w["ahead_own"])
    dy, out["back_in"], out["back_own"], out["back_bias"] = _lstm_back(down[::-1, :, size:], x[::-1], b, w["back_in"], w["back_own"])
    out["letters"] = np.zeros_like(w["letters"])
    np.add.at(out["letters"], letters.ravel(), (dx + dy[::-1]).reshape(-1, dx.shape[2]))
    return float(total.sum() - true) / n, {k: v / n for k, v in out.items()}


def train(letters: np.ndarray, tags: np.ndarray, symbols: int, kinds: int, size: int = 24, rounds: int = 8, batch: int = 32, rate: float = 0.01) -> Weights:
    """Fit to windows of letters and their tags (both time by window); the same input gives the same weights."""
    w = start_weights(symbols, kinds, size)
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    rng, step = np.random.default_rng(1), 0
    for _ in range(rounds):
        order = rng.permutation(letters.shape[1])
        for begin in range(0, len(order), batch):
            some, step = order[begin : begin + batch], step + 1
            _, gradient = gradients(w, letters[:, some], tags[:, some])
            norm = max(1.0, float(np.sqrt(sum((g**2).sum() for g in gradient.values()))) / 5)
            for k, g in gradient.items():
                first[k] = 0.9 * first[k] + 0.1 * g / norm
                second[k] = 0.99 * second[k] + 0.01 * (g / norm) ** 2
                w[k] = w[k] - (rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return w


def best_tags(w: Weights, letters: np.ndarray) -> np.ndarray:
    """The likeliest tags of each window (time, window), by Viterbi."""
    scores, _ = tag_scores(w, letters)
    sums, came = scores[0], []
    for at in scores[1:]:
        options = sums[:, :, None] + w["moves"]
        came.append(options.argmax(axis=1))
        sums = options.max(axis=1) + at
    tags = [sums.argmax(axis=1)]
    for via in came[::-1]:
        tags.append(np.take_along_axis(via, tags[-1][:, None], 1)[:, 0])
    return np.stack(tags[::-1])
