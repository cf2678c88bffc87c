"""Character tagger: a bidirectional LSTM under a linear-chain CRF, trained and run in numpy.

All windows have one length, so every step works on a whole batch of them.
"""

from __future__ import annotations

import numpy as np

#: Places that are decoded at a time.
MOST_PLACES = 1 << 18


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Weights by name: input, state and shift of both directions, output layer, tag transitions."""

    def __init__(self, symbols: int, tags: int, hidden: int = 16, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, tags

        def random(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)

        self.w = {"out": random(2 * hidden, tags), "out_shift": np.zeros(tags, np.float32), "move": np.zeros((tags, tags), np.float32)}
        for side in ("ahead", "back"):
            self.w |= {f"{side}_in": random(symbols, 4 * hidden), f"{side}_state": random(hidden, 4 * hidden), f"{side}_shift": np.zeros(4 * hidden, np.float32)}
            self.w[f"{side}_shift"][hidden : 2 * hidden] = 1  # remember at first

    def _run(self, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """States (step, window, hidden) of one direction, and what the way back needs."""
        h = self.hidden
        state = cell = np.zeros((x.shape[0], h), np.float32)
        states, kept = np.zeros((x.shape[1], x.shape[0], h), np.float32), []
        inputs = self.w[f"{side}_in"] + self.w[f"{side}_shift"]
        for t in range(x.shape[1]):
            z = inputs[x[:, t]] + state @ self.w[f"{side}_state"]
            gates = _sigmoid(z[:, : 3 * h])
            new = np.tanh(z[:, 3 * h :])
            before, cell = cell, gates[:, h : 2 * h] * cell + gates[:, :h] * new
            squashed = np.tanh(cell)
            kept.append((state, before, gates, new, squashed))
            state = states[t] = gates[:, 2 * h :] * squashed
        return states, kept

    def _back(self, side: str, x: np.ndarray, kept: list, slope: np.ndarray, found: dict) -> None:
        """Add to ``found`` the gradients of one direction, given those of its states."""
        h = self.hidden
        d_in, d_state = np.zeros_like(self.w[f"{side}_in"]), np.zeros_like(self.w[f"{side}_state"])
        ds = dc = np.zeros((x.shape[0], h), np.float32)
        read = np.eye(len(d_in), dtype=np.float32)[x]
        for t in range(x.shape[1] - 1, -1, -1):
            state, before, gates, new, squashed = kept[t]
            ds = ds + slope[t]
            i, f, o = gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h :]
            dc = dc + ds * o * (1 - squashed**2)
            dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), ds * squashed * o * (1 - o), dc * i * (1 - new**2)], axis=1)
            d_in += read[:, t].T @ dz
            d_state += state.T @ dz
            ds, dc = dz @ self.w[f"{side}_state"].T, dc * f
        found[f"{side}_in"], found[f"{side}_state"], found[f"{side}_shift"] = d_in, d_state, d_in.sum(axis=0)

    def emissions(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        """Tag scores (step, window, tag) of windows ``x`` (window, step) of symbol numbers."""
        ahead, kept_ahead = self._run("ahead", x)
        back, kept_back = self._run("back", x[:, ::-1])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        return states @ self.w["out"] + self.w["out_shift"], states, kept_ahead, kept_back

    def slopes(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags ``y`` and its gradient by weight."""
        scores, states, kept_ahead, kept_back = self.emissions(x)
        steps, n, move = x.shape[1], len(x), self.w["move"]
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + move, 1)
        for t in range(steps - 2, -1, -1):
            behind[t] = _log_sum(move + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        d_scores = np.exp(ahead + behind - total[:, None])
        d_move = np.zeros_like(move)
        for t in range(1, steps):
            d_move += np.exp(ahead[t - 1][:, :, None] + move + (scores[t] + behind[t] - total[:, None])[:, None, :]).sum(axis=0)
        at = np.arange(n)
        likely = scores[np.arange(steps)[:, None], at, y.T].sum() + move[y[:, :-1], y[:, 1:]].sum()
        d_scores[np.arange(steps)[:, None], at, y.T] -= 1
        np.add.at(d_move, (y[:, :-1].ravel(), y[:, 1:].ravel()), -1)
        d_scores /= n
        d_states = d_scores @ self.w["out"].T
        found = {
            "out": np.tensordot(states, d_scores, ((0, 1), (0, 1))),
            "out_shift": d_scores.sum(axis=(0, 1)),
            "move": d_move / n,
        }
        self._back("ahead", x, kept_ahead, d_states[:, :, : self.hidden], found)
        self._back("back", x[:, ::-1], kept_back, d_states[::-1, :, self.hidden :], found)
        return float(total.sum() - likely) / n, found

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 8, batch: int = 128, rate: float = 0.02) -> None:
        """Adam steps over shuffled batches; gradients are cut at length 5."""
        rng, step = np.random.default_rng(5), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.w.items()}
        for epoch in range(epochs):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // batch)):
                step += 1
                _, found = self.slopes(x[rows], y[rows])
                length = np.sqrt(sum(float((g**2).sum()) for g in found.values()))
                for name, slope in found.items():
                    slope = slope * min(1.0, 5 / (length + 1e-9))
                    first, second = moments[name]
                    moments[name] = first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
                    now = rate * (1 - epoch / epochs)
                    self.w[name] -= (now * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)).astype(np.float32)

    def decode_sequence(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest tags (Viterbi) of one long sequence, given tag scores by place (place, tag).

        Where tag 0 leads by more than any change of tags could make up for, it is certain. What lies between
        such places is independent of the rest, so these stretches are decoded side by side.
        """
        move = self.w["move"]
        certain = scores[:, 0] - scores[:, 1:].max(axis=1, initial=-np.inf) > 2 * (move.max() - move.min())
        edges = np.flatnonzero(np.diff(~certain, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        tags = np.zeros(len(scores), np.int64)
        order = np.argsort(ends - starts, kind="stable")
        while len(order):
            # stretches of like length, filled up with places that are surely outside
            longest = int((ends - starts)[order[-1]])
            alike = order[(ends - starts)[order] * 2 > longest][-max(1, MOST_PLACES // longest) :]
            order = order[: -len(alike)]
            at = starts[alike][:, None] + np.arange(longest)
            inside = at < ends[alike][:, None]
            padded = np.where(inside[:, :, None], scores[np.where(inside, at, 0)], np.where(np.arange(self.tags) == 0, 0.0, -1e9))
            tags[at[inside]] = self._best_path(padded.transpose(1, 0, 2).astype(np.float64))[inside]
        return tags

    def _best_path(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest tags (sequence, step) between two places of tag 0, from scores (step, sequence, tag)."""
        move, came = self.w["move"], []
        best = move[0] + scores[0]
        for now in scores[1:]:
            ways = best[:, :, None] + move
            came.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + now
        tags = np.zeros(scores.shape[1::-1], np.int64)
        tags[:, -1] = (best + move[:, 0]).argmax(axis=1)
        at = np.arange(len(tags))
        for t in range(len(scores) - 1, 0, -1):
            tags[:, t - 1] = came[t - 1][at, tags[:, t]]
        return tags
