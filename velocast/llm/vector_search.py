"""Exact top-k search by inner product, by narrowing score histograms."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocast.sources.store import cut_lineage

#: Vectors of one candidate block and of one query block.
CANDIDATE_BLOCK = 32_768
QUERY_BLOCK = 2_048
#: Buckets of one histogram pass.
BINS = 4_096
#: A histogram is narrowed until its last bucket holds at most this many times k scores.
SURPLUS = 8

_CELLS = ["block", "query_block"]


def _usable(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Ids with their components as whole numbers floor(scale * x); unusable vectors are left out."""
    x = F.col("vector")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    named = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    return named.where("id IS NOT NULL AND size(vector) > 0").where(finite).select(
        "id", F.transform("vector", lambda v: F.floor(v * scale).cast("double")).alias("vector")
    )


def _scores(queries: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every query of a cell: its position, and the ids and scores of all rows but its own."""
    ids = rows["id"].to_numpy()
    lengths = rows["vector"].map(len).to_numpy()
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        matrix = np.stack(rows["vector"].to_numpy()[same])
        asked = np.flatnonzero(queries["vector"].map(len).to_numpy() == length)
        for start in range(0, len(asked), 64):
            part = asked[start : start + 64]
            scored = np.stack(queries["vector"].to_numpy()[part]) @ matrix.T
            for at, scores in zip(part, scored, strict=True):
                other = ids[same] != queries["id"].iat[at]
                yield at, ids[same][other], scores[other].astype(np.int64)


def _count_scores(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The highest non-empty histogram buckets of a cell, down to the cell's own k-th score."""

    def count(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        low, width = queries["low"].to_numpy(), queries["width"].to_numpy()
        found = []
        for at, _, scores in _scores(queries, rows):
            bins = np.minimum((scores[scores >= low[at]] - low[at]) // width[at], BINS)
            if len(bins) > k:
                bins = bins[bins >= np.partition(bins, len(bins) - k)[len(bins) - k]]
            values, counts = np.unique(bins, return_counts=True)
            found.append(pd.DataFrame({"id": queries["id"].iat[at], "bin": values, "n": counts}))
        return pd.concat(found) if found else pd.DataFrame({"id": [], "bin": [], "n": []})

    return count


def _keep_best(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A cell's rows that reach the query's floor, at most k of them in result order."""

    def keep(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        low, found = queries["low"].to_numpy(), []
        for at, ids, scores in _scores(queries, rows):
            high = np.flatnonzero(scores >= low[at])
            best = high[np.lexsort((ids[high], -scores[high]))[:k]]
            found.append(pd.DataFrame({"id": queries["id"].iat[at], "other": ids[best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"id": [], "other": [], "score": []})

    return keep


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int, *, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256
) -> DataFrame:
    """Each query's k highest integer inner products over all vectors but itself.

    Components x count as floor(scale * x). Every query is scored against every
    vector, in blocks, and each pass keeps only a histogram per query: a first
    pass over the whole score range, then finer ones inside the bucket that
    holds the k-th score, until that bucket is small. A last pass returns the
    scores from there up, of which the k highest are ranked, ties to the
    smaller id. Scores are exact below 2^53.

    Returns (query_id, rank, vec_id, score). Null ids, and vectors that are
    null or empty or hold a null or non-finite component, take no part; vectors
    of another length than the query's are no candidates. Repeated vectors all
    count. An empty table gives an empty result.
    """
    rows = cut_lineage(_usable(vectors, id_col, vector_col, scale))
    asked = cut_lineage(_usable(queries, id_col, vector_col, scale))
    n_rows, n_asked = rows.count(), asked.count()
    blocks, query_blocks = 1 + n_rows // CANDIDATE_BLOCK, 1 + n_asked // QUERY_BLOCK
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v))
    longest = rows.agg(F.max(norm)).first()[0] or 0.0

    def spread(frame: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Deal rows into blocks and copy each to every block of the other side."""
        block = F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")
        return frame.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    cells = spread(rows, "block", blocks, "query_block", query_blocks)
    # No score is further from 0 than the product of the two lengths.
    reach = F.ceil(norm * longest).cast("long") + 1
    state = asked.withColumn("low", -reach).withColumn("width", F.floor(2 * reach / BINS).cast("long") + 1)
    state = state.withColumn("above", F.lit(0).cast("long")).withColumn("done", F.lit(False))
    while True:
        open_queries = spread(state.where("NOT done"), "query_block", query_blocks, "block", blocks)
        counts = (
            open_queries.groupBy(*_CELLS)
            .cogroup(cells.groupBy(*_CELLS))
            .applyInPandas(_count_scores(k), "id long, bin long, n long")
            .groupBy("id", "bin")
            .agg(F.sum("n").alias("n"))
        )
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        reached = counts.withColumn("total", F.sum("n").over(down)).where(F.col("total") >= k)
        last = reached.groupBy("id").agg(F.max_by(F.struct("bin", "n", "total"), "bin").alias("last"))
        placed = state.join(last, "id", "left")
        # Too few candidates: everything from the range's lower end is wanted.
        settled = F.col("done") | F.col("last").isNull() | (F.col("width") == 1) | (F.col("last.total") <= SURPLUS * k)
        state = cut_lineage(
            placed.select(
                "id",
                "vector",
                F.when(F.col("done") | F.col("last").isNull(), F.col("low"))
                .otherwise(F.col("low") + F.col("last.bin") * F.col("width"))
                .alias("low"),
                F.when(settled, F.col("width")).otherwise(F.floor(F.col("width") / BINS).cast("long") + 1).alias("width"),
                settled.alias("done"),
            )
        )
        if state.where("NOT done").isEmpty():
            break
    best = (
        spread(state, "query_block", query_blocks, "block", blocks)
        .groupBy(*_CELLS)
        .cogroup(cells.groupBy(*_CELLS))
        .applyInPandas(_keep_best(k), "id long, other long, score long")
    )
    order = Window.partitionBy("id").orderBy(F.desc("score"), "other")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(F.col("id").alias("query_id"), "rank", F.col("other").alias("vec_id"), "score")
    )
