"""Array expressions that read another array by position."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value worked out once a row, even where body uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column, separators: str) -> Column:
    """The pieces of a text between separators, a regular expression; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), separators), lambda word: word != "")


def word_hashes(found: Column, n: int) -> Column:
    """A 64-bit hash of each n words in a row, in order; found must be bound."""
    starts = F.slice(found, 1, F.greatest(F.size(found) - (n - 1), F.lit(0)))
    return F.transform(starts, lambda word, i: F.xxhash64(word, *(F.get(found, i + j) for j in range(1, n))))
