"""Word shingles of whole texts as 64-bit hashes, in numpy, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array

_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def small_batches(batches: Iterable[pa.RecordBatch], max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about max_bytes, so that what is worked out for a batch stays small."""
    for batch in batches:
        rows = max(1, batch.num_rows * max_bytes // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_runs(texts: Iterable[str | None], max_chars: int = 4_000_000) -> Iterator[list[str | None]]:
    """Consecutive runs of texts of about max_chars together; a longer text is a run of its own."""
    run: list[str | None] = []
    size = 0
    for text in texts:
        length = len(text) if text else 0
        if run and size + length > max_chars:
            yield run
            run, size = [], 0
        run.append(text)
        size += length
    if run:
        yield run


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased and all else kept."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def shingle_sets(texts: Iterable[str | None], n: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its n-word shingles.

    A text of fewer than n words has its whole word sequence as its only
    shingle; one without words has none.
    """
    for run in text_runs(texts, 1_000_000):
        words = [words_of(text) for text in run]
        flat = np.empty(sum(map(len, words)), dtype=object)
        flat[:] = [word for ws in words for word in ws]
        hashed = hash_array(flat, categorize=False) if len(flat) else np.empty(0, np.uint64)
        start = 0
        for ws in words:
            own = hashed[start : start + len(ws)]
            start += len(ws)
            if not ws:
                yield own
                continue
            width = min(n, len(ws))
            count = len(ws) - width + 1
            total = np.full(count, width, dtype=np.uint64)
            for j in range(width):
                total = mix(total + own[j : j + count] * np.uint64(_MULTIPLIERS[j % 3]))
            yield np.unique(total)
