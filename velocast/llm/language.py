"""Language identification by prediction by partial matching."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.llm.byte_context import ByteContextModel, learn_contexts
from velocast.llm.shingles import text_runs

#: What a text without letters is said to be written in.
UNDETERMINED = "und"

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def letters_only(text: str | None) -> bytes:
    """A text's words in lower case (A-Z), with one space around each and no other ASCII signs."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()
    return b" " + b" ".join(words) + b" "


def learn_languages(docs: DataFrame, learn: Column, text_col: str = "text", lang_col: str = "lang") -> ByteContextModel:
    """Build a byte context tree per language from every document for which learn holds.

    Documents without a text or a language are left out.
    """
    known = docs.where(learn & F.col(text_col).isNotNull())
    return learn_contexts(known.select(F.col(lang_col).alias("class"), F.col(text_col).alias("text")), letters_only)


def with_language(
    docs: DataFrame, model: ByteContextModel, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score"
) -> DataFrame:
    """Add the language whose context tree gives each whole text the shortest code.

    The score is the language's share of the probability that all trees give
    the text. A text that is null or has no letter is "und" with a score of 0,
    as is every text if no language was learnt; equal code lengths go to the
    first language in order. All other columns stay.
    """

    @F.pandas_udf("language string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best, share = [np.empty(0, np.int64)], [np.empty(0)]
            for run in text_runs(batch.tolist()):
                bits, _ = model.bits(run, letters_only)
                best.append(bits.argmin(axis=1))
                share.append(1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1))
            names = np.array(model.classes, dtype=object)[np.concatenate(best)]
            yield pd.DataFrame({"language": names, "score": np.concatenate(share)})

    if not model.classes:
        return docs.withColumns({lang_col: F.lit(UNDETERMINED), score_col: F.lit(0.0)})
    found = docs.withColumn("_language", identify(F.col(text_col)))
    written = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return found.withColumns(
        {
            lang_col: F.when(written, F.col("_language.language")).otherwise(UNDETERMINED),
            score_col: F.when(written, F.col("_language.score")).otherwise(0.0),
        }
    ).drop("_language")
