"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Input of a word is its own vector, if it is in the vocabulary, plus the mean vector of its
character trigrams. Both directions read a window of words; attention weighs their states
into one, which gives the window's logit.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np

WINDOW_WORDS = 64
STEP_WORDS = 32
WIDTH = 8
TRIGRAMS = 1 << 12
#: Words outside the vocabulary whose inputs a scorer remembers before it starts anew.
REMEMBERED = 200_000
#: Share of the way back to its first value that each word and trigram vector goes per update.
PULL = np.float32(0.02)
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def bare(word: bytes) -> bytes:
    """A word without the punctuation around it; punctuation alone stays."""
    return word.strip(PUNCTUATION) or word


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def trigrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram numbers of all words one after another, and how many each word has."""
    lengths = np.array([len(w) for w in words], np.int64)
    joined = np.frombuffer(b"".join([b"<%b>" % w for w in words]), np.uint8).astype(np.int64)
    at = np.arange(lengths.sum()) + np.repeat(2 * np.arange(len(words)), lengths)
    return (joined[at] * 961 + joined[at + 1] * 31 + joined[at + 2] * 7) % TRIGRAMS, lengths


def window_starts(n: int) -> range:
    """Starts of the overlapping windows that cover ``n`` words; one for an empty text."""
    return range(0, max(1, n - (WINDOW_WORDS - STEP_WORDS)), STEP_WORDS)


@dataclass
class Network:
    vocabulary: dict[bytes, int]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, vocabulary: dict[bytes, int], seed: int = 0) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale=0.3: (rng.standard_normal(shape) * scale).astype(np.float32)
        h = WIDTH
        weights = {"word": draw(len(vocabulary) + 1, h, scale=0.05), "char": draw(TRIGRAMS, h, scale=0.05), "input": draw(h, 6 * h), "bias": np.zeros(6 * h, np.float32),
                   "ahead": draw(h, 3 * h), "back": draw(h, 3 * h), "attend": draw(2 * h), "out": draw(2 * h), "level": np.full(1, -1, np.float32)}
        weights["word"][0] = 0
        return cls(vocabulary, weights)

    def vectors(self, words: list[bytes]) -> np.ndarray:
        ids, lengths = trigrams(words)
        chars = np.add.reduceat(self.weights["char"][ids], np.cumsum(lengths) - lengths, axis=0) / lengths[:, None]
        return self.weights["word"][[self.vocabulary.get(bare(w), 0) for w in words]] + chars.astype(np.float32)

    def _run(self, x: np.ndarray, real: np.ndarray, u: np.ndarray, keep: list | None) -> np.ndarray:
        """States of one direction; x: time, window, gates; real: time, window, 1."""
        h, n = np.zeros((x.shape[1], WIDTH), np.float32), WIDTH
        states = np.empty((*x.shape[:2], n), np.float32)
        for t in range(len(x)):
            from_state = h @ u
            gates = _sigmoid(x[t, :, : 2 * n] + from_state[:, : 2 * n])
            new = np.tanh(x[t, :, 2 * n:] + gates[:, n:] * from_state[:, 2 * n:])
            if keep is not None:
                keep.append((h, gates, new, from_state[:, 2 * n:]))
            h = h + real[t] * gates[:, :n] * (new - h)
            states[t] = h
        return states

    def forward(self, x: np.ndarray, real: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logits of windows. x: time, window, both directions' gates; real: which words exist."""
        n, w = 3 * WIDTH, self.weights
        traces = ([], []) if keep is not None else (None, None)
        states = np.concatenate((self._run(x[..., :n], real, w["ahead"], traces[0]),
                                 self._run(x[::-1, :, n:], real[::-1], w["back"], traces[1])[::-1]), axis=2)
        score = states @ w["attend"] - 1e4 * (1 - real[..., 0])
        share = np.exp(score - score.max(axis=0))
        share = real[..., 0] * share / share.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        if keep is not None:
            keep.update(traces=traces, states=states, share=share, pooled=pooled)
        return pooled @ w["out"] + w["level"]

    def gradients(self, x: np.ndarray, real: np.ndarray, wrong) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weights behind x and of x, where ``wrong`` maps logits to their gradient."""
        k, w, n = {}, self.weights, WIDTH
        slope = wrong(self.forward(x, real, k))
        share, states = k["share"], k["states"]
        grads = {"out": slope @ k["pooled"], "level": slope.sum(keepdims=True)}
        pooled = slope[:, None] * w["out"]
        toward = np.einsum("tbh,bh->tb", states, pooled)
        score = share * (toward - (share * toward).sum(axis=0))
        grads["attend"] = np.einsum("tb,tbh->h", score, states)
        d_states = share[..., None] * pooled + score[..., None] * w["attend"]
        d_x = np.empty_like(x)
        for name, part, order, trace in (("ahead", slice(0, n), slice(None), k["traces"][0]), ("back", slice(n, 2 * n), slice(None, None, -1), k["traces"][1])):
            u, d_u, carried = w[name], np.zeros_like(w[name]), 0
            target = d_x[order, :, (0 if name == "ahead" else 3 * n):(3 * n if name == "ahead" else 6 * n)]
            given, exists = d_states[order, :, part], real[order]
            for t in range(len(x) - 1, -1, -1):
                h, gates, new, from_new = trace[t]
                d_h = given[t] + carried
                step = exists[t] * d_h
                d_new = step * gates[:, :n] * (1 - new * new)
                d_gates = np.concatenate((step * (new - h), d_new * from_new), axis=1) * gates * (1 - gates)
                target[t] = np.concatenate((d_gates, d_new), axis=1)
                d_from = np.concatenate((d_gates, d_new * gates[:, n:]), axis=1)
                d_u += h.T @ d_from
                carried = d_h - step * gates[:, :n] + d_from @ u.T
            grads[name] = d_u
        return grads, d_x


class Scorer:
    """Scores texts window by window, with the inputs of known words kept ready."""

    def __init__(self, network: Network):
        self.network = network
        self.rows: dict[bytes, int] = {}
        self.table = np.zeros((1, 6 * WIDTH), np.float32)

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        new = list(set(words).difference(self.rows))
        if new:
            if len(self.rows) + len(new) > REMEMBERED + len(self.network.vocabulary):
                self.rows, self.table, new = {}, self.table[:1], list(set(words))
            weights = self.network.weights
            self.rows.update(zip(new, range(len(self.table), len(self.table) + len(new))))
            self.table = np.concatenate((self.table, self.network.vectors(new) @ weights["input"] + weights["bias"]))
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))

    def logits(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Logits of all windows of all texts, and each text's first window."""
        numbers = self._numbers([w for t in texts for w in t])
        sizes = np.array([len(t) for t in texts])
        per_text = np.array([len(window_starts(n)) for n in sizes])
        first = np.cumsum(per_text) - per_text
        inside = (np.arange(per_text.sum()) - np.repeat(first, per_text)) * STEP_WORDS
        left = np.repeat(sizes, per_text) - inside
        start = np.repeat(np.cumsum(sizes) - sizes, per_text) + inside
        out = []
        for a in range(0, len(start), 2048):
            steps = np.arange(min(WINDOW_WORDS, max(1, int(left[a:a + 2048].max()))))[:, None]
            real = steps < left[a:a + 2048]
            at = np.where(real, start[a:a + 2048] + steps, 0)
            rows = np.where(real, numbers[at], 0) if len(numbers) else np.zeros(at.shape, np.int64)
            out.append(self.network.forward(self.table[rows], real[..., None].astype(np.float32)))
        return np.concatenate(out), first


def train(texts: list[list[bytes]], labels: np.ndarray, updates: int = 300, batch: int = 128, rate: float = 0.02, seed: int = 0) -> Network:
    """Fit a network to labelled texts, given as lists of words.

    A text is as toxic as its worst window, so every epoch learns from the window of each
    text that the network finds worst, and from another one of each clean text. Epochs go on
    until the weights have had ``updates`` updates, so small samples are seen more often.
    """
    rng = np.random.default_rng(seed)
    uses = [Counter(), Counter()]
    for text, label in zip(texts, labels.tolist(), strict=True):
        uses[label].update({bare(w) for w in text})
    known = sorted(w for w in uses[0] | uses[1] if uses[0][w] + uses[1][w] > 2)
    network = Network.fresh({w: i for i, w in enumerate(known, 1)}, seed)
    weights, n = network.weights, np.bincount(labels, minlength=2)
    # Begin with how much likelier a word is in toxic texts, as the first part of its vector.
    # Five more texts with the usual share of toxic ones keep rare words near zero.
    lean = np.array([np.log((uses[1][w] / n[1] + 5 / n.sum()) / (uses[0][w] / n[0] + 5 / n.sum())) for w in known], np.float32)
    weights["word"][1:, 0] += np.clip(lean, -1, 6) / 3
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    per_text = [window_starts(len(t)) for t in texts]
    owner, starts = np.repeat(np.arange(len(texts)), [len(p) for p in per_text]), np.concatenate([np.array(p) for p in per_text])
    window = lambda i: texts[owner[i]][starts[i]:starts[i] + WINDOW_WORDS]
    score = dict(zip(known, lean.tolist()))
    found = np.array([max([score.get(bare(w), 0) for w in window(i)], default=0) for i in range(len(owner))])
    prior, step = {k: weights[k].copy() for k in ("word", "char")}, 0
    while step < updates:
        if step:
            scorer = Scorer(network)
            found = np.concatenate([scorer.logits(texts[a:a + 256])[0] for a in range(0, len(texts), 256)])
        order = np.lexsort((-found, owner))
        worst = order[np.concatenate(([True], np.diff(owner[order]) > 0))]
        other = rng.permutation(len(owner))[: len(texts) // 2]
        chosen = rng.permutation(np.concatenate((worst, other[labels[owner[other]] == 0])))
        for a in range(0, len(chosen), batch):
            part = [window(i) for i in chosen[a:a + batch]]
            words = list({w for row in part for w in row}) or [b"?"]
            number = {w: i for i, w in enumerate(words)}
            length = max(1, max(map(len, part)))
            at = np.array([[number[w] for w in row] + [0] * (length - len(row)) for row in part]).T
            real = (np.arange(length)[:, None] < np.array([len(row) for row in part]))[..., None].astype(np.float32)
            vectors, target = network.vectors(words), labels[owner[chosen[a:a + batch]]]
            grads, d_x = network.gradients((vectors @ weights["input"] + weights["bias"])[at], real, lambda z: (_sigmoid(z) - target) / len(target))
            d_rows = np.zeros((len(words), 6 * WIDTH), np.float32)
            np.add.at(d_rows, at.ravel(), (d_x * real).reshape(-1, 6 * WIDTH))
            grads["input"], grads["bias"] = vectors.T @ d_rows, d_rows.sum(axis=0)
            d_vectors = d_rows @ weights["input"].T
            grads["word"], grads["char"] = np.zeros_like(weights["word"]), np.zeros_like(weights["char"])
            np.add.at(grads["word"], [network.vocabulary.get(bare(w), 0) for w in words], d_vectors)
            grads["word"][0] = 0
            ids, lengths = trigrams(words)
            np.add.at(grads["char"], ids, np.repeat(d_vectors / lengths[:, None], lengths, axis=0))
            step += 1
            for k, g in grads.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                weights[k] -= (rate * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
            for k, begin in prior.items():  # keeps single texts from being learned by heart
                weights[k] += PULL * (begin - weights[k])
    return network
