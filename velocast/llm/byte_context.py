"""Variable-order byte models: counts of byte runs, learnt by Spark, and code lengths looked up for each kind of run."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.llm.shingles import text_runs

#: Bytes of a counted run: a byte and up to three before it.
RUN = 4

Normalize = Callable[[str | None], bytes]


def joined(texts: Sequence[str | None], normalize: Normalize) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in a row, each after RUN - 1 zero bytes, and where each text begins."""
    data = [bytes(RUN - 1) + normalize(text) for text in texts]
    lengths = np.array([len(d) for d in data])
    return np.frombuffer(b"".join(data), dtype=np.uint8), np.cumsum(lengths) - lengths


def _padding(starts: np.ndarray) -> np.ndarray:
    """Where the zero bytes before each text stand."""
    return (starts[:, None] + np.arange(RUN - 1)).ravel()


def _runs_of(raw: np.ndarray) -> np.ndarray:
    """The RUN bytes that end at every byte, as one number each, the last byte lowest."""
    wide = raw.astype(np.uint32)
    runs = np.zeros(len(raw), np.uint32)
    for j in range(RUN):
        runs[j:] |= wide[: len(raw) - j] << np.uint32(8 * j)
    return runs


def count_runs(texts: DataFrame, normalize: Normalize) -> DataFrame:
    """Count the byte runs of every class of texts: columns (class, run, n).

    texts has the columns class (string) and text. Counts are summed within
    each task first, so what is shuffled grows with the kinds of runs, not with
    the length of the texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for name in table.column("class").unique().to_pylist():
                own = table.filter(pc.equal(table.column("class"), name)).column("text").to_pylist()
                together = (joined(run, normalize) for run in text_runs(own))
                parts = [np.unique(np.delete(_runs_of(raw), _padding(starts)), return_counts=True) for raw, starts in together]
                runs, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                n = np.bincount(place, np.concatenate([p[1] for p in parts]), minlength=len(runs))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(runs), pa.string()), pa.array(runs.astype(np.int64)), pa.array(n.astype(np.int64))],
                    names=["class", "run", "n"],
                )

    counted = texts.select("class", "text").mapInArrow(count, "class string, run long, n long")
    return counted.groupBy("class", "run").agg(F.sum("n").alias("n"))


class _Costs:
    """Bits by byte run and class, as sorted keys with a value each."""

    def __init__(self, keys: np.ndarray, bits: np.ndarray, classes: int):
        self.keys, self.bits, self.classes = keys, bits.astype(np.float32), classes

    def of(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All that is known of these runs: the place of the run, the class, and the bits."""
        first = np.searchsorted(self.keys, runs * self.classes)
        size = np.searchsorted(self.keys, (runs + 1) * self.classes) - first
        place = np.repeat(np.arange(len(runs)), size)
        at = np.arange(len(place)) + np.repeat(first - (np.cumsum(size) - size), size)
        return place, self.keys[at] % self.classes, self.bits[at]


class ByteContextModel:
    """One context tree per class: how many bits each byte costs after the bytes before it.

    A byte is coded in its longest known context. One not seen there pays the
    context's escape probability and is coded in the next shorter context, down
    to equal odds for all bytes. Every counted run is kept, so the model grows
    with the kinds of runs of each class, not with the length of its texts.
    """

    def __init__(self, classes: list[str], owner: np.ndarray, runs: np.ndarray, n: np.ndarray):
        """Each run was seen n times in the class whose place in classes is its owner."""
        self.classes = classes
        size = max(1, len(classes))
        #: From no context to the longest: what a byte costs where it was seen, and what leaving a context costs.
        self.orders: list[tuple[_Costs, _Costs]] = []
        for order in range(RUN):
            keys, place = np.unique((runs & (256 ** (order + 1) - 1)) * size + owner, return_inverse=True)
            seen = np.bincount(place, n, minlength=len(keys))
            contexts, place = np.unique((keys // size >> 8) * size + keys % size, return_inverse=True)
            kinds = np.bincount(place, minlength=len(contexts))
            whole = np.log2(np.bincount(place, seen, minlength=len(contexts)) + kinds)
            self.orders.append((_Costs(keys, whole[place] - np.log2(seen), size), _Costs(contexts, whole - np.log2(kinds), size)))

    def _run_bits(self, runs: np.ndarray) -> np.ndarray:
        """What the last byte of each run costs under every class."""
        costs = np.full((len(runs), len(self.classes)), np.log2(257), np.float32)
        for order, (direct, escape) in enumerate(self.orders):
            own = runs & (256 ** (order + 1) - 1)
            place, owner, bits = escape.of(own >> 8)
            costs[place, owner] += bits
            place, owner, bits = direct.of(own)
            costs[place, owner] = bits
        return costs

    def bits(self, texts: Sequence[str | None], normalize: Normalize) -> tuple[np.ndarray, np.ndarray]:
        """The code length of each whole text under every class, and each text's length in bytes."""
        raw, starts = joined(texts, normalize)
        place, runs = pd.factorize(_runs_of(raw))
        costs = self._run_bits(runs.astype(np.int64))[place]
        costs[_padding(starts)] = 0
        lengths = np.diff(np.r_[starts, len(raw)]) - (RUN - 1)
        return np.add.reduceat(costs, starts, axis=0, dtype=np.float64), lengths


def learn_contexts(texts: DataFrame, normalize: Normalize) -> ByteContextModel:
    """Learn a context tree per class from all texts; see count_runs for the columns.

    The driver receives one row for every class and kind of byte run.
    """
    table = count_runs(texts.where("class IS NOT NULL"), normalize).toArrow()
    classes = sorted(table.column("class").unique().to_pylist())
    owner = pc.index_in(table.column("class"), value_set=pa.array(classes, pa.string()))
    return ByteContextModel(classes, *(c.to_numpy().astype(np.int64) for c in (owner, table.column("run"), table.column("n"))))
