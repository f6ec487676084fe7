"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of which only the whole is labelled. Every
passage is encoded, gated attention decides how much each one counts, and the
weighted mean of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.llm.frames import labelled_sample
from velocast.llm.neural import Adam, Weights, dense, sigmoid, softmax_by_group
from velocast.llm.shingles import mix, text_runs

PASSAGE_BYTES = 1024
KINDS = 16
FEATURES = KINDS * KINDS + 3
#: Characters whose features are worked out at once, which takes far more memory than the features themselves.
RUN_CHARS = 250_000


def _byte_kinds() -> np.ndarray:
    """The kind of each byte: letters by case, digits, spaces and groups of signs."""
    kinds = np.full(256, 15, dtype=np.uint8)
    groups = ["", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "", "0123456789", " ", "\t\n\r", ".:;", ","]
    for kind, signs in enumerate([*groups, "!?", "#", "$%", "&*", "|", "\"'()[]{}<>"]):
        kinds[list(signs.encode())] = kind
    kinds[128:] = 3
    return kinds


_KIND = _byte_kinds()
_LETTER = mix(np.arange(1, 257, dtype=np.uint64))


def passage_features(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A row of features per passage, and the number of passages of each text.

    Texts are cut into passages of about PASSAGE_BYTES equal in length; a null
    or empty text is one empty passage. Features are the shares of pairs of
    neighbouring byte kinds, of words repeated within the passage and at once,
    and the passage's length.
    """
    data = [(text or "").encode("utf-8", "surrogatepass") + b"\n" for text in texts]
    raw = np.frombuffer(b"".join(data), dtype=np.uint8)
    lengths = np.array([len(d) for d in data])
    counts = np.maximum(1, (lengths + PASSAGE_BYTES // 2) // PASSAGE_BYTES)
    sizes = -(-lengths // counts)
    first, begin = np.cumsum(counts) - counts, np.cumsum(lengths) - lengths
    passage = (np.arange(len(raw)) - np.repeat(begin, lengths)) // np.repeat(sizes, lengths) + np.repeat(first, lengths)
    n = int(counts.sum())
    kind = _KIND[raw]
    pairs = passage[:-1] * (KINDS * KINDS) + kind[:-1].astype(np.int64) * KINDS + kind[1:]
    shares = np.bincount(pairs, minlength=n * KINDS * KINDS).reshape(n, -1).astype(np.float32)
    total = shares.sum(axis=1, keepdims=True)

    inside = ~((kind == 5) | (kind == 6))
    starts = np.flatnonzero(inside & np.r_[True, ~inside[:-1]])
    ends = np.flatnonzero(inside & np.r_[~inside[1:], True])
    sums = np.cumsum(_LETTER[raw], dtype=np.uint64)
    words = sums[ends] - sums[starts] + _LETTER[raw[starts]]
    at = passage[starts]
    n_words = np.maximum(1, np.bincount(at, minlength=n))
    again = (words[1:] == words[:-1]) & (at[1:] == at[:-1])
    _, kept = np.unique(mix(words) ^ mix(at.astype(np.uint64)), return_index=True)
    repeated = [
        np.bincount(at[1:][again], minlength=n) / n_words,
        1 - np.bincount(at[kept], minlength=n) / n_words,
        np.log1p(total[:, 0]) / 8,
    ]
    return np.c_[np.sqrt(shares / np.maximum(total, 1)), np.stack(repeated, axis=1)].astype(np.float32), counts


def _features_in_runs(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """passage_features of one text or more, worked out for about RUN_CHARS characters at a time.

    A text's last pair of bytes reaches into the next text, so each run ends with the first character of the next one.
    """
    runs, parts = list(text_runs(texts, RUN_CHARS)), []
    for run, following in zip(runs, [*runs[1:], []], strict=True):
        ahead = [(text or "")[:1] for text in following[:1]]
        x, counts = passage_features(run + ahead)
        parts.append((x[: len(x) - len(ahead)], counts[: len(run)]))
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


class PassageAttention:
    """Passage encoder, gated attention and scorer, trained on document labels."""

    def __init__(self, hidden: int = 32, gate: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean = np.zeros(FEATURES, np.float32)
        self.scale = np.ones(FEATURES, np.float32)
        self.weights: Weights = {
            "encode": dense(rng, FEATURES, hidden),
            "encode_0": np.zeros(hidden, np.float32),
            "value": dense(rng, hidden, gate),
            "gate": dense(rng, hidden, gate),
            "attend": dense(rng, gate),
            "score": dense(rng, hidden),
            "score_0": np.zeros(1, np.float32),
        }

    def _forward(self, x: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        group, starts = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts
        h = np.tanh(x @ w["encode"] + w["encode_0"])
        value, gate = np.tanh(h @ w["value"]), sigmoid(h @ w["gate"])
        share = softmax_by_group((value * gate) @ w["attend"], starts, group)
        pooled = np.add.reduceat(share[:, None] * h, starts)
        return group, starts, h, value, gate, share, pooled, sigmoid(pooled @ w["score"] + w["score_0"])

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """The probability of label 1 for each text."""
        x, counts = _features_in_runs(texts)
        return self._forward((x - self.mean) / self.scale, counts)[-1]

    def _gradients(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> Weights:
        w = self.weights
        group, starts, h, value, gate, share, pooled, scored = self._forward(x, counts)
        error = (scored - labels) / len(labels)
        to_pooled = (error[:, None] * w["score"])[group]
        to_share = (to_pooled * h).sum(axis=1)
        to_attention = share * (to_share - np.add.reduceat(share * to_share, starts)[group])
        to_gated = to_attention[:, None] * w["attend"]
        to_value, to_gate = to_gated * gate * (1 - value**2), to_gated * value * gate * (1 - gate)
        to_h = share[:, None] * to_pooled + to_value @ w["value"].T + to_gate @ w["gate"].T
        to_h *= 1 - h**2
        return {
            "encode": x.T @ to_h,
            "encode_0": to_h.sum(axis=0),
            "value": h.T @ to_value,
            "gate": h.T @ to_gate,
            "attend": (value * gate).T @ to_attention,
            "score": pooled.T @ error,
            "score_0": error.sum(keepdims=True),
        }

    def fit(self, texts: Sequence[str], labels: np.ndarray, epochs: int = 30, seed: int = 7) -> PassageAttention:
        """Learn from documents and their 0/1 labels. Without any, every text scores 0.5."""
        if not len(labels):
            self.weights["score"][:] = 0
            return self
        parts = [passage_features(run) for run in text_runs(texts, 1_000_000)]
        x, counts = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 0.02
        x = (x - self.mean) / self.scale
        starts = np.cumsum(counts) - counts
        rng, adam = np.random.default_rng(seed), Adam(self.weights, 3e-3, decay=0.05)
        size = max(8, min(64, len(labels) // 16))
        for _ in range(max(epochs, min(200, 1500 * size // len(labels)))):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), size):
                part = order[at : at + size]
                rows = np.concatenate([np.arange(starts[d], starts[d] + counts[d]) for d in part])
                adam.update(self._gradients(x[rows], counts[part], labels[part]))
        return self


def score_column(score: Callable[[Sequence[str | None]], np.ndarray], text: str | Column) -> Column:
    """A model's scores of whole texts as a column, computed in runs of bounded size."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            runs = [score(run) for run in text_runs((text.as_py() for text in batch), 2_000_000)]
            yield pa.array(np.concatenate(runs).astype(np.float64) if runs else np.empty(0))

    return scored(text)


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    learn: Column,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_docs: int = 8_000,
    max_chars: int = 500_000,
) -> PassageAttention:
    """Fit the quality model on a bounded sample of the labelled documents for which learn holds.

    At most max_docs documents of up to max_chars characters are collected to
    the driver and learnt from; scoring covers every text in full.
    """
    texts, known = labelled_sample(
        docs, labels, id_col=id_col, text_col=text_col, label_col=label_col, learn=learn, max_docs=max_docs, max_chars=max_chars
    )
    return PassageAttention().fit(texts, known)


def with_quality(docs: DataFrame, model: PassageAttention, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add each document's probability of good quality, from 0 to 1.

    Null and empty texts are scored as one empty passage. All other columns
    stay; a column named like score_col is replaced.
    """
    return docs.withColumn(score_col, score_column(model.score, F.col(text_col)))
