"""Small DataFrame helpers shared by the training-text operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A table of at most this many narrow rows may be broadcast.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def semi_sized(small: DataFrame, rows: int) -> DataFrame:
    """Mark a counted table of narrow rows for broadcast when it is small enough.

    Beyond BROADCAST_ROWS the join is left to Spark, which shuffles both sides.
    """
    return F.broadcast(small) if rows <= BROADCAST_ROWS else small


def free_name(df: DataFrame, name: str) -> str:
    """A column name that df doesn't have yet: name with underscores before it, if need be."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def fold_of(id_col: str, folds: int) -> Column:
    """A row's fold: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, *, id_col: str, text_col: str, label_col: str, learn: Column, max_docs: int, max_chars: int
) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most max_docs labelled documents for which learn holds.

    The sample is the same in every run: it takes ids in order of their hash.
    Documents without a label or over max_chars characters are not learnt from.
    """
    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .where(learn)
        .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_docs)
    )
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    found = texts.where(F.length("_text") <= max_chars).join(F.broadcast(chosen), "_id").toArrow().sort_by("_id")
    return found.column("_text").to_pylist(), found.column("_label").to_numpy().astype(np.float32)
