"""Toxicity by a bidirectional gated recurrent network over overlapping word windows.

Each word enters the network as a few numbers from two inputs, the word itself
and its character n-grams: how much more often each was seen in toxic than in
other documents. The network reads a window in both directions, attention pools
its states, and the document's score comes from its most toxic windows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.llm.frames import labelled_sample
from velocast.llm.neural import Adam, Weights, dense, sigmoid
from velocast.llm.quality import score_column
from velocast.llm.shingles import text_runs

#: Words of a window, and from one window's start to the next one's.
WINDOW = 40
STRIDE = 28
#: Characters of an n-gram, the mark before a word's first letter included.
GRAMS = (4, 6, 8)
#: Bytes of a word, mark included; longer ones are read in pieces that overlap, so that each n-gram lies whole in one.
LETTERS = 24
TABLE = 1 << 20
#: Distinct words whose n-grams are looked up at once.
WORDS_AT_ONCE = 10_000
INPUTS = 5

# Letters A-Z become lower case, other ASCII signs a space; the rest stays.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _pieces(word: bytes) -> list[bytes]:
    """A word after its mark, whole if it has at most LETTERS bytes, else cut into overlapping pieces."""
    marked = b"<" + word
    shared = max(GRAMS) - 1
    return [marked[at : at + LETTERS] for at in range(0, max(1, len(marked) - shared), LETTERS - shared)]


def _words(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of words, every word's place among the distinct words, and those.

    The pieces of a long word count as words. Scripts without spaces are so read to the end.
    """
    split = [(text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split() for text in texts]
    flat = np.empty(sum(map(len, split)), dtype=object)
    flat[:] = [word for words in split for word in words]
    counts = np.array([len(words) for words in split], dtype=np.int64)
    codes, whole = pd.factorize(flat)
    cut = [_pieces(word) for word in whole]
    sizes = np.array([len(pieces) for pieces in cut], dtype=np.int64)
    flat = np.empty(sizes.sum(), dtype=object)
    flat[:] = [piece for pieces in cut for piece in pieces]
    places, distinct = pd.factorize(flat)
    if len(flat) == len(whole):
        return counts, places[codes], distinct
    each = sizes[codes]
    ends = np.r_[0, np.cumsum(each)]
    within = np.arange(ends[-1]) - np.repeat(ends[:-1], each)
    codes = places[np.repeat((np.cumsum(sizes) - sizes)[codes], each) + within]
    return np.diff(ends[np.r_[0, np.cumsum(counts)]]), codes, distinct


class WordEvidence:
    """How much a word and its character n-grams speak for a toxic document, in log-odds."""

    def __init__(self) -> None:
        self.words = np.zeros(TABLE, np.float32)
        self.grams = np.zeros(TABLE, np.float32)

    @staticmethod
    def _places(distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Table places of words, without their first byte, and of their n-grams, and which n-grams exist."""
        unmarked = np.array([word[1:] for word in distinct], dtype=object)
        words = (hash_array(unmarked, categorize=False) & np.uint64(TABLE - 1)).astype(np.int64)
        padded = np.array(distinct, dtype=f"S{LETTERS}")
        letters = padded.view(np.uint8).reshape(len(distinct), LETTERS).astype(np.uint32)
        places, real = [], []
        for n in GRAMS:
            width = LETTERS - n + 1
            total = np.full((len(distinct), width), n, dtype=np.uint32)
            for j in range(n):
                total = (total ^ letters[:, j : j + width]) * np.uint32(0x01000193)
            places.append((total ^ (total >> np.uint32(15))) & np.uint32(TABLE - 1))
            real.append(letters[:, n - 1 :] > 0)
        return words, np.concatenate(places, axis=1), np.concatenate(real, axis=1)

    @staticmethod
    def _log_odds(toxic: np.ndarray, other: np.ndarray, rate: float, prior: float) -> np.ndarray:
        share = (toxic + prior * rate) / (toxic + other + prior)
        return (np.log(share / (1 - share)) - np.log(rate / (1 - rate))).astype(np.float32)

    def fit(self, counts: np.ndarray, codes: np.ndarray, distinct: np.ndarray, labels: np.ndarray) -> WordEvidence:
        """Count in how many toxic and other documents each word occurs."""
        document = np.repeat(np.arange(len(counts)), counts)
        once = np.unique(document * max(1, len(distinct)) + codes)
        document, code = np.divmod(once, max(1, len(distinct)))
        toxic = np.bincount(code, labels[document], minlength=len(distinct))
        other = np.bincount(code, minlength=len(distinct)) - toxic
        rate = float(np.clip(toxic.sum() / max(1, len(once)), 0.001, 0.5))
        words, grams = np.zeros((2, TABLE)), np.zeros((2, TABLE))
        for at in range(0, len(distinct), WORDS_AT_ONCE):
            part = slice(at, at + WORDS_AT_ONCE)
            place, gram_places, real = self._places(distinct[part])
            row = np.nonzero(real)[0]
            for side, n in enumerate((toxic[part], other[part])):
                words[side] += np.bincount(place, n, minlength=TABLE)
                grams[side] += np.bincount(gram_places[real], n[row], minlength=TABLE)
        self.words = self._log_odds(*words, rate, 4)
        self.grams = self._log_odds(*grams, rate, 4)
        return self

    def inputs(self, distinct: np.ndarray) -> np.ndarray:
        """The network's inputs for each distinct word, and zeros for the place after the last word."""
        out = np.zeros((len(distinct) + 1, INPUTS), np.float32)
        for at in range(0, len(distinct), WORDS_AT_ONCE):
            part = distinct[at : at + WORDS_AT_ONCE]
            words, grams, real = self._places(part)
            found = np.where(real, self.grams[grams], 0)
            block = out[at : at + len(part)]
            block[:, 0] = self.words[words]
            block[:, 1] = found.max(axis=1)
            block[:, 2] = found.min(axis=1)
            block[:, 3] = found.sum(axis=1) / np.maximum(1, real.sum(axis=1))
            block[:, 4] = 1
        return out * np.float32(0.5)


def _windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and document of every window; each document has one at least."""
    n = 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE))
    document = np.repeat(np.arange(len(counts)), n)
    within = np.arange(len(document)) - np.repeat(np.cumsum(n) - n, n)
    return (np.cumsum(counts) - counts)[document] + within * STRIDE, document


def _window_codes(codes: np.ndarray, counts: np.ndarray, starts: np.ndarray, document: np.ndarray, blank: int) -> np.ndarray:
    """The words of each window; places after a document's end are blank."""
    at = starts[:, None] + np.arange(WINDOW)
    end = np.cumsum(counts)[document][:, None]
    return np.where(at < end, np.r_[codes, blank][np.minimum(at, len(codes))], blank)


class GatedReader:
    """A bidirectional gated recurrent network with attention pooling."""

    def __init__(self, hidden: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights: Weights = {"attend": dense(rng, 2 * hidden, 1), "score": dense(rng, 2 * hidden), "score_0": np.zeros(1, np.float32)}
        for side in ("forward", "backward"):
            self.weights |= {
                f"{side}_in": dense(rng, INPUTS, 3 * hidden),
                f"{side}_0": np.zeros(3 * hidden, np.float32),
                f"{side}_state": dense(rng, hidden, 3 * hidden),
            }

    def _read(self, x: np.ndarray, codes: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        """States after each word, read in one direction: (words, windows, hidden)."""
        h, w = self.hidden, self.weights
        inputs = x @ w[f"{side}_in"] + w[f"{side}_0"]
        state = np.zeros((len(codes), h), np.float32)
        states = np.empty((WINDOW, len(codes), h), np.float32)
        for t in range(WINDOW) if side == "forward" else range(WINDOW - 1, -1, -1):
            given, recalled = inputs[codes[:, t]], state @ w[f"{side}_state"]
            gates = sigmoid(given[:, : 2 * h] + recalled[:, : 2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(given[:, 2 * h :] + reset * recalled[:, 2 * h :])
            if keep is not None:
                keep.append((t, state, update, reset, new, recalled[:, 2 * h :]))
            state = new + update * (state - new)
            states[t] = state
        return states

    def _pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        strength = (states @ self.weights["attend"])[..., 0]
        share = np.exp(strength - strength.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tw,twh->wh", share, states)
        return share, pooled, pooled @ self.weights["score"] + self.weights["score_0"]

    def logits(self, x: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Each window's log-odds of being toxic; codes are rows of the inputs x."""
        out = []
        for at in range(0, len(codes), 2048):
            part = codes[at : at + 2048]
            states = np.concatenate([self._read(x, part, side, None) for side in ("forward", "backward")], axis=2)
            out.append(self._pool(states)[2])
        return np.concatenate(out)

    def _gradients(self, x: np.ndarray, codes: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> Weights:
        h, w = self.hidden, self.weights
        kept: dict[str, list] = {"forward": [], "backward": []}
        states = np.concatenate([self._read(x, codes, side, kept[side]) for side in kept], axis=2)
        share, pooled, logit = self._pool(states)
        error = (sigmoid(logit) - labels) * weight / weight.sum()
        to_pooled = error[:, None] * w["score"]
        to_share = np.einsum("wh,twh->tw", to_pooled, states)
        to_strength = share * (to_share - (share * to_share).sum(axis=0))
        to_states = share[..., None] * to_pooled + to_strength[..., None] * w["attend"][:, 0]
        out = {
            "attend": np.einsum("tw,twh->h", to_strength, states)[:, None],
            "score": pooled.T @ error,
            "score_0": error.sum(keepdims=True),
        }
        for s, side in enumerate(kept):
            into, start, back = (np.zeros_like(w[f"{side}_{k}"]) for k in ("in", "0", "state"))
            to_state = np.zeros((len(codes), h), np.float32)
            for t, before, update, reset, new, recalled in reversed(kept[side]):
                to_state = to_state + to_states[t][:, s * h : (s + 1) * h]
                to_new = to_state * (1 - update) * (1 - new**2)
                to_gates = np.concatenate(
                    [to_state * (before - new) * update * (1 - update), to_new * recalled * reset * (1 - reset)], axis=1
                )
                to_given = np.concatenate([to_gates, to_new], axis=1)
                to_recalled = np.concatenate([to_gates, to_new * reset], axis=1)
                into += x[codes[:, t]].T @ to_given
                start += to_given.sum(axis=0)
                back += before.T @ to_recalled
                to_state = to_state * update + to_recalled @ w[f"{side}_state"].T
            out |= {f"{side}_in": into, f"{side}_0": start, f"{side}_state": back}
        return out

    def fit(self, x: np.ndarray, codes: np.ndarray, labels: np.ndarray, weight: np.ndarray, steps: int = 500) -> GatedReader:
        rng, adam = np.random.default_rng(7), Adam(self.weights, 1e-2, decay=0.01)
        for step in range(steps):
            adam.rate = 1e-2 * (1 - 0.9 * step / steps)
            part = rng.integers(0, len(labels), 256)
            words, own = np.unique(codes[part], return_inverse=True)
            adam.update(self._gradients(x[words], own.reshape(-1, WINDOW), labels[part], weight[part]))
        return self


class ToxicityModel:
    """Word evidence, the recurrent reader, and the step from window to document scores."""

    #: Scores are shifted so that the best cut between the labels lies here.
    CUT = 0.7

    def __init__(self) -> None:
        self.evidence, self.reader = WordEvidence(), GatedReader()
        self.mapping = np.zeros(4)

    @staticmethod
    def _summary(logits: np.ndarray, document: np.ndarray, n: int) -> np.ndarray:
        """What the document score rests on: its highest and second highest window, and its number of windows."""
        order = np.lexsort((-logits, document))
        first = np.searchsorted(document[order], np.arange(n))
        windows = np.bincount(document, minlength=n)
        top = logits[order][first]
        second = np.where(windows > 1, logits[order][np.minimum(first + 1, len(order) - 1)], top)
        return np.stack([top, second, np.log(windows), np.ones(n)], axis=1)

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """The probability that each whole text is toxic."""
        counts, codes, distinct = _words(texts)
        starts, document = _windows(counts)
        windows = _window_codes(codes, counts, starts, document, len(distinct))
        logits = self.reader.logits(self.evidence.inputs(distinct), windows)
        return sigmoid(self._summary(logits, document, len(counts)) @ self.mapping)

    def fit(self, texts: Sequence[str], labels: np.ndarray) -> ToxicityModel:
        """Learn from documents and their 0/1 labels. Without both labels, every text scores 0."""
        if len(np.unique(labels)) < 2:
            self.mapping[3] = -20
            return self
        counts, codes, distinct = _words(texts)
        # A document's own label must not reach its inputs, so each half is read with the other's counts.
        half = np.random.default_rng(7).random(len(labels)) < 0.5
        word_half = np.repeat(half, counts)
        inputs = [
            WordEvidence().fit(counts[half != side], codes[word_half != side], distinct, labels[half != side]).inputs(distinct)
            for side in (False, True)
        ]
        x, blank = np.concatenate(inputs), len(distinct)
        starts, document = _windows(counts)
        windows = _window_codes(codes, counts, starts, document, blank) + (half[document] * (blank + 1))[:, None]
        strength = np.sort(x[:, :2].max(axis=1)[windows], axis=1)[:, -3:].sum(axis=1)
        # Labels name documents, not windows: learn from each document's two strongest ones.
        order = np.lexsort((-strength, document))
        place = np.arange(len(order)) - np.searchsorted(document[order], document[order])
        chosen = order[place < 2]
        known = labels[document[chosen]]
        weight = np.where(known > 0, (known == 0).sum() / max(1, known.sum()), 1).clip(1, 10).astype(np.float32)
        self.reader.fit(x, windows[chosen], known, weight)
        summary = self._summary(self.reader.logits(x, windows), document, len(labels))
        self._calibrate(summary, labels)
        self.evidence.fit(counts, codes, distinct, labels)
        return self

    def _calibrate(self, summary: np.ndarray, labels: np.ndarray) -> None:
        """Logistic regression by Newton steps, then a shift that puts the fewest errors at CUT."""
        mapping = np.zeros(summary.shape[1])
        for _ in range(25):
            p = sigmoid(summary @ mapping)
            bend = (summary * (p * (1 - p))[:, None]).T @ summary + np.eye(len(mapping))
            mapping += np.linalg.solve(bend, summary.T @ (labels - p) - mapping)
        scores = summary @ mapping
        order = np.argsort(scores)
        errors = np.r_[0, np.cumsum(labels[order])] + np.r_[np.cumsum((labels == 0)[order][::-1])[::-1], 0]
        best = np.flatnonzero(errors == errors.min())
        edges = np.r_[scores[order][0] - 1, scores[order], scores[order][-1] + 1]
        cut = (edges[best[len(best) // 2]] + edges[best[len(best) // 2] + 1]) / 2
        mapping[-1] += np.log(self.CUT / (1 - self.CUT)) - cut
        self.mapping = mapping


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learn: Column,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_docs: int = 4_000,
    max_chars: int = 500_000,
) -> ToxicityModel:
    """Fit the toxicity model on a bounded sample of the labelled documents for which learn holds.

    At most max_docs documents of up to max_chars characters are collected to
    the driver and learnt from; scoring covers every text in full.
    """
    texts, known = labelled_sample(
        docs, labels, id_col=id_col, text_col=text_col, label_col=label_col, learn=learn, max_docs=max_docs, max_chars=max_chars
    )
    return ToxicityModel().fit(texts, known)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add each document's probability of being toxic, from 0 to 1.

    All overlapping windows of the whole text are read. Null and empty texts
    are scored as one blank window. All other columns stay; a column named like
    score_col is replaced.
    """
    return docs.withColumn(score_col, score_column(model.score, F.col(text_col)))
