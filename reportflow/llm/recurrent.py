"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads a window of words. A word's input is the sum of three learned
vectors: one for the word, the mean of those for its runs of four bytes, and
one for its first run. All are looked up by hash. The hidden states of both
directions are pooled by learned attention into one logit per window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reportflow.llm.hashing import LOWER, Texts, mix, split_words

TABLE = 1 << 14
INPUT, HIDDEN = 12, 8
WINDOW, STEP = 64, 48
GRAM = 4


@dataclass
class Vocabulary:
    """Distinct words by their rows in the lookup tables; word i has the byte runs from ``bounds[i]`` to before ``bounds[i + 1]``."""

    word: np.ndarray
    first: np.ndarray
    grams: np.ndarray
    bounds: np.ndarray

    def inputs(self, p: dict) -> np.ndarray:
        """Input vector of each distinct word."""
        grams = np.add.reduceat(p["gram"][self.grams], self.bounds[:-1]) / np.diff(self.bounds)[:, None]
        return p["word"][self.word] + p["first"][self.first] + grams.astype(np.float32)

    def part(self, used: np.ndarray) -> Vocabulary:
        """Only the words at the places ``used``."""
        count = np.diff(self.bounds)[used]
        bounds = np.append(0, np.cumsum(count))
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[used] - bounds[:-1], count)
        return Vocabulary(self.word[used], self.first[used], self.grams[at], bounds)


def read_words(texts: Texts) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """Distinct lower-cased words, each word's index among them, and each text's bounds in the words."""
    words = split_words(texts, lower=True)
    hashes, where, index = np.unique(words.hashes, return_index=True, return_inverse=True)
    start, size = words.start[where], (words.end - words.start)[where]
    runs = np.maximum(size - GRAM + 1, 1)
    edges = np.append(0, np.cumsum(runs))
    gram_word = np.repeat(np.arange(len(hashes)), runs)
    at = np.arange(len(gram_word)) + (start - edges[:-1])[gram_word]
    data, code = LOWER[np.append(texts.data, np.zeros(GRAM, np.uint8))], np.zeros(len(at), np.uint64)
    for k in range(GRAM):  # a shorter word is one run that ends with it
        code = code * np.uint64(256) + np.where(k < size[gram_word], data[at + k], 0).astype(np.uint64)
    rows = (mix(code) % np.uint64(TABLE)).astype(np.int32)
    vocabulary = Vocabulary((hashes % np.uint64(TABLE)).astype(np.int32), rows[edges[:-1]], rows, edges)
    return vocabulary, index.astype(np.int32), words.bounds


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and length of all overlapping windows; together they cover every word."""
    size = np.diff(bounds)
    count = np.where(size > 0, 1 + np.maximum(0, -(-(size - WINDOW) // STEP)), 0)
    text = np.repeat(np.arange(len(size)), count)
    offset = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STEP
    return text, bounds[text] + offset, np.minimum(WINDOW, size[text] - offset)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5  # tanh is several times faster than exp here
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def initial(seed: int = 0) -> dict[str, np.ndarray]:
    """Random starting parameters."""
    rnd = np.random.default_rng(seed)
    draw = lambda scale, *shape: (rnd.standard_normal(shape) * scale).astype(np.float32)
    return {"word": draw(0.1, TABLE, INPUT), "gram": draw(0.1, TABLE, INPUT), "first": draw(0.1, TABLE, INPUT),
            "into": draw(0.4, 2, INPUT, 3 * HIDDEN), "bias": np.zeros((2, 3 * HIDDEN), np.float32),
            "back": draw(0.3, 2, HIDDEN, 3 * HIDDEN), "attend": draw(0.3, 2 * HIDDEN),
            "out": draw(0.5, 2 * HIDDEN), "shift": np.zeros(1, np.float32)}


def gate_inputs(p: dict, inputs: np.ndarray) -> list[np.ndarray]:
    """What each distinct word adds to the gates of either direction."""
    return [inputs @ p["into"][way] + p["bias"][way] for way in (0, 1)]


def forward(p: dict, gates: list[np.ndarray], index: np.ndarray, length: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Logits of windows sorted by falling length; column i of ``index`` has the distinct words of window i.

    Arrays run over (place in the window, unit, window), so that every step
    works on long rows; a step takes only the windows that reach its place.
    """
    n, h = index.shape[1], HIDDEN
    active = np.searchsorted(-length, -np.arange(WINDOW), "left")  # windows longer than t
    states = np.zeros((WINDOW, 2 * h, n), np.float32)
    for way in (0, 1):
        fed = np.ascontiguousarray(gates[way][index].transpose(0, 2, 1))
        back, state, steps = np.ascontiguousarray(p["back"][way].T), np.zeros((h, n), np.float32), []
        for t in range(WINDOW) if way == 0 else range(WINDOW - 1, -1, -1):
            k = active[t]
            if k:
                old, x = state[:, :k], fed[t, :, :k]
                u = back @ old
                gate = _sigmoid(x[:2 * h] + u[:2 * h])
                new = np.tanh(x[2 * h:] + gate[h:] * u[2 * h:])
                if trace is not None:
                    steps.append((t, k, old.copy(), gate, new, u[2 * h:]))
                state[:, :k] = new + gate[:h] * (old - new)
                states[t, way * h:(way + 1) * h, :k] = state[:, :k]
        if trace is not None:
            trace.append(steps)
    score = p["attend"] @ states
    score[np.arange(WINDOW)[:, None] >= length] = -np.inf
    weight = np.exp(score - score.max(0))
    weight /= weight.sum(0)
    pooled = np.einsum("tn,thn->hn", weight, states)
    if trace is not None:
        trace.extend((states, weight, pooled))
    return p["out"] @ pooled + p["shift"][0]


def _add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each row of ``values`` to the row of ``table`` that ``rows`` names."""
    order = np.argsort(rows, kind="stable")
    at = np.flatnonzero(np.diff(rows[order], prepend=-1))
    table[rows[order][at]] += np.add.reduceat(values[order], at)


def gradients(p: dict, vocabulary: Vocabulary, index: np.ndarray, length: np.ndarray, label: np.ndarray) -> tuple[dict, float]:
    """Gradients of the mean logistic loss over some windows, sorted by falling length, and the loss."""
    h, trace, inputs = HIDDEN, [], vocabulary.inputs(p)
    logit = forward(p, gate_inputs(p, inputs), index, length, trace)
    *ways, states, weight, pooled = trace
    d = ((1 / (1 + np.exp(-logit)) - label) / len(label)).astype(np.float32)
    g = {k: np.zeros_like(v) for k, v in p.items()}
    g["shift"][0], g["out"] = d.sum(), pooled @ d
    d_pooled = p["out"][:, None] * d
    d_weight = np.einsum("hn,thn->tn", d_pooled, states)
    d_score = weight * (d_weight - (weight * d_weight).sum(0))
    g["attend"] = np.einsum("tn,thn->h", d_score, states)
    d_states = weight[:, None] * d_pooled + d_score[:, None] * p["attend"][:, None]
    d_inputs = np.zeros_like(inputs)
    for way, steps in enumerate(ways):
        d_fed, carry = np.zeros((WINDOW, 3 * h, index.shape[1]), np.float32), np.zeros((h, index.shape[1]), np.float32)
        for t, k, old, gate, new, u in reversed(steps):
            ds = carry[:, :k] + d_states[t, way * h:(way + 1) * h, :k]
            z, r = gate[:h], gate[h:]
            dn = ds * (1 - z) * (1 - new * new)
            dz, dr = ds * (old - new) * z * (1 - z), dn * u * r * (1 - r)
            du = np.concatenate([dz, dr, dn * r])
            g["back"][way] += old @ du.T
            carry[:, :k] = ds * z + p["back"][way] @ du
            d_fed[t, :, :k] = np.concatenate([dz, dr, dn])
        by_word = np.zeros((len(inputs), 3 * h), np.float32)
        _add_rows(by_word, index.ravel(), d_fed.transpose(0, 2, 1).reshape(-1, 3 * h))
        g["into"][way], g["bias"][way] = inputs.T @ by_word, by_word.sum(0)
        d_inputs += by_word @ p["into"][way].T
    count = np.diff(vocabulary.bounds)
    _add_rows(g["word"], vocabulary.word, d_inputs)
    _add_rows(g["first"], vocabulary.first, d_inputs)
    _add_rows(g["gram"], vocabulary.grams, np.repeat(d_inputs / count[:, None], count, axis=0))
    return g, float(np.mean(np.logaddexp(0, logit) - label * logit))


def window_logits(p: dict, vocabulary: Vocabulary, index: np.ndarray, start: np.ndarray, length: np.ndarray, block: int = 256) -> np.ndarray:
    """Logits of the windows that begin at the words ``start``."""
    gates, order, logit = gate_inputs(p, vocabulary.inputs(p)), np.argsort(-length, kind="stable"), np.empty(len(start), np.float32)
    for i in range(0, len(order), block):
        o = order[i:i + block]
        logit[o] = forward(p, gates, _words_at(index, start[o]), length[o])
    return logit


def _words_at(index: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The words of windows, a column each; places after the last word repeat it and are masked by length."""
    return index[np.minimum(start + np.arange(WINDOW)[:, None], len(index) - 1)]


def text_logits(p: dict, texts: Texts) -> np.ndarray:
    """Each text's highest window logit, -inf for a text without words."""
    vocabulary, index, bounds = read_words(texts)
    text, start, length = windows(bounds)
    best = np.full(len(texts), -np.inf, np.float32)
    if len(text):
        np.maximum.at(best, text, window_logits(p, vocabulary, index, start, length))
    return best


def train(texts: Texts, label: np.ndarray, epochs: int = 9, batch: int = 256, rate: float = 0.01, seed: int = 0) -> dict:
    """Fit on whole texts whose label says only that some window deserves it.

    The first epochs take a random window of every text, later ones each
    text's highest window and, for texts labelled 0, a random one as well. At
    the end the logits are shifted so that 0 lies between the classes' texts.
    """
    rnd, p = np.random.default_rng(seed), initial(seed)
    vocabulary, index, bounds = read_words(texts)
    text, start, length = windows(bounds)
    of = np.searchsorted(text, np.arange(len(label) + 1))
    full = np.flatnonzero(np.diff(of))
    label, first_window = label[full], of[full]
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    step, toxic = 0, np.repeat(label, np.diff(of)[full])
    for epoch in range(epochs):
        chosen = first_window + (rnd.random(len(full)) * np.diff(of)[full]).astype(int)
        if epoch >= epochs // 3:
            if epoch % 2:
                logit = window_logits(p, vocabulary, index, start, length)
                order = np.lexsort((-logit, text))
            chosen = np.concatenate([order[first_window], chosen[label == 0]])
        rnd.shuffle(chosen)
        for i in range(0, len(chosen), batch):
            o = chosen[i:i + batch]
            o = o[np.argsort(-length[o], kind="stable")]
            used, local = np.unique(_words_at(index, start[o]), return_inverse=True)
            g, _ = gradients(p, vocabulary.part(used), local.reshape(WINDOW, len(o)), length[o], toxic[o])
            step += 1
            for k in p:
                mean[k] += 0.1 * (g[k] - mean[k])
                square[k] += 0.01 * (g[k] * g[k] - square[k])
                p[k] -= (rate / (1 - 0.9 ** step)) * mean[k] / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
    best = np.maximum.reduceat(window_logits(p, vocabulary, index, start, length), first_window)
    p["shift"] -= np.float32(_boundary(np.sort(best[label == 0]), np.sort(best[label == 1])))
    return p


def _boundary(clean: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the cuts that put the smallest shares of both sorted classes on the wrong side."""
    values = np.unique(np.concatenate([clean, toxic]))
    cuts = (values[1:] + values[:-1]) / 2
    wrong = 1 - np.searchsorted(clean, cuts) / len(clean) + np.searchsorted(toxic, cuts) / len(toxic)
    best = np.flatnonzero(wrong == wrong.min())
    return float(values[best[0]] + values[best[-1] + 1]) / 2
