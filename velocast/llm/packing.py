"""Packing of tokenized documents into sequences of one length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.llm.shingles import small_batches, text_runs
from velocast.llm.tokens import token_ids

#: Partly filled windows that one task keeps open.
OPEN_WINDOWS = 4_096

_PIECES = "doc_id long, start long, doc_tokens long, ids binary, sequence_id long, offset long"


class Piece(NamedTuple):
    doc_id: int
    start: int
    doc_tokens: int
    ids: np.ndarray


class SumOfSquaresPacker:
    """Places pieces online where the squared counts of windows per fill level grow least.

    counts[h] is the number of open windows filled up to h. Keeping the sum of
    their squares low keeps many different levels at hand, so that most pieces
    find a window they fill exactly.
    """

    def __init__(self, length: int, first_sequence: int = 0):
        self.length = length
        self.counts = np.zeros(length + 1, dtype=np.int64)
        self.open: dict[int, list[list[Piece]]] = {}
        self.n_open = 0
        self.next_sequence = first_sequence
        self.finished: list[tuple[Piece, int, int]] = []

    def _finish(self, pieces: list[Piece]) -> None:
        offset = 0
        for piece in pieces:
            self.finished.append((piece, self.next_sequence, offset))
            offset += len(piece.ids)
        self.next_sequence += 1

    def _level_for(self, size: int) -> int:
        """The fill level to add a piece to; 0 opens a window."""
        last = self.length - size
        before, after = self.counts[last:0:-1], self.counts[self.length : size : -1]
        # Moving a window from h to h + size changes the sum by 2 (after - before + 1), or 1 less if it is full.
        growth = np.where(before > 0, 2 * (after - before + 1), np.iinfo(np.int64).max)
        if last and before[0]:
            growth[0] -= 1
        best = int(growth.argmin()) if last else 0
        return last - best if last and growth[best] <= 2 * self.counts[size] + 1 else 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """Cut a document into full windows and place what is left over."""
        total = len(ids)
        whole = total - total % self.length
        for start in range(0, whole, self.length):
            self._finish([Piece(doc_id, start, total, ids[start : start + self.length])])
        if whole == total:
            return
        rest = Piece(doc_id, whole, total, ids[whole:].copy())
        level = self._level_for(len(rest.ids))
        window = self.open[level].pop() if level else []
        if level:
            self.counts[level] -= 1
            self.n_open -= 1
        window.append(rest)
        level += len(rest.ids)
        if level == self.length:
            self._finish(window)
            return
        self.open.setdefault(level, []).append(window)
        self.counts[level] += 1
        self.n_open += 1
        if self.n_open > OPEN_WINDOWS:
            self.close(last=False)

    def close(self, last: bool = True) -> None:
        """Join the open windows, fullest first, cutting pieces where a window is full.

        The last window of all is cut at powers of two, which need no padding.
        """
        pieces = [p for level in sorted(self.open, reverse=True) for window in self.open[level] for p in window]
        left = sum(len(p.ids) for p in pieces)
        self.open, self.n_open = {}, 0
        self.counts[:] = 0
        window: list[Piece] = []
        room = 0
        for piece in pieces:
            while len(piece.ids):
                if not room:
                    room = self.length if left >= self.length or not last else 1 << (left.bit_length() - 1)
                taken = piece._replace(ids=piece.ids[:room])
                window.append(taken)
                size = len(taken.ids)
                piece = piece._replace(start=piece.start + size, ids=piece.ids[size:])
                room -= size
                left -= size
                if not room:
                    self._finish(window)
                    window = []
        if window:
            level = sum(len(p.ids) for p in window)
            self.open, self.n_open = {level: [window]}, 1
            self.counts[level] = 1

    def take(self) -> pa.RecordBatch:
        """The pieces placed for good since the last call."""
        done, self.finished = self.finished, []
        columns = [
            pa.array([p.doc_id for p, _, _ in done], pa.int64()),
            pa.array([p.start for p, _, _ in done], pa.int64()),
            pa.array([p.doc_tokens for p, _, _ in done], pa.int64()),
            pa.array([p.ids.tobytes() for p, _, _ in done], pa.binary()),
            pa.array([s for _, s, _ in done], pa.int64()),
            pa.array([o for _, _, o in done], pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(
            columns, names=["doc_id", "start", "doc_tokens", "ids", "sequence_id", "offset"]
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Pack all documents into sequences of at most length tokens.

    A document's tokens are the ids of its whole text followed by end_id; a
    null or empty text has only end_id. Documents longer than a sequence fill
    sequences of their own, and the rest joins other documents by the
    sum-of-squares rule. Each task packs its own partition and leaves no
    sequence that needs padding: what is still open at its end is cut to full
    sequences and to a few whose length is a power of two.

    tokenizer_path names a byte-level BPE file every executor can read, by
    default byte_bpe_50k.json in the folder TOKENIZER_DIR.

    Returns a row per piece: doc_id, start (the document's tokens before it),
    doc_tokens, ids (little-endian unsigned 32-bit), sequence_id and offset
    within the sequence. Repeated rows are packed as often as they occur; an
    empty table gives an empty result. Other columns are ignored.
    """
    if length < 1 or length & (length - 1):
        raise ValueError("length must be a power of two")
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = np.array([end_id], dtype="<u4")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(length, TaskContext.get().partitionId() << 36)
        for batch in small_batches(batches):
            ids = iter(batch.column(0).to_pylist())
            for run in text_runs(batch.column(1).to_pylist()):
                for text in run:
                    packer.add(next(ids), np.r_[token_ids(text, path), end])
                yield packer.take()
        packer.close()
        yield packer.take()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, _PIECES)
