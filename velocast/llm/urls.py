"""URL filtering by rules, and by a character language model where no rule fits."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.llm.byte_context import ByteContextModel, learn_contexts

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"

#: Share of accepted URLs that the language model may reject.
FALSE_REJECTS = 0.01
#: One in this many URLs with a known verdict sets the threshold instead of being learnt from.
CALIBRATE = 5


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next slash, question mark or hash, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct (size, rule, verdict); null if none does.

    A rule is (verdict, host/path). It fits its host and all subdomains when
    the path starts with the rule's path.
    """
    fitting = []
    for verdict, rule in rules:
        name, slash, start = rule.partition("/")
        own = (host == name) | host.endswith("." + name)
        found = F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting.append(F.when(own & path.startswith(slash + start), found))
    nothing = F.lit(None).cast("struct<size: int, rule: string, verdict: string>")
    return F.greatest(nothing, nothing, *fitting)


def judged_part(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Host and path without the host name that a rule could fit.

    Rules say nothing about the names below or the paths on other hosts, so
    the language model must not learn their own host names.
    """
    names = "|".join(sorted({re.escape(rule.partition("/")[0]) for _, rule in rules})) or "$^"
    return F.concat(F.regexp_replace(host, rf"(^|\.)({names})$", ""), path)


def _letters(url: str | None) -> bytes:
    return (url or "").encode("utf-8", "surrogatepass").lower()


@dataclass(frozen=True)
class UrlModel:
    """Markov models of accepted and rejected URLs, and the score below which a URL is rejected."""

    contexts: ByteContextModel
    threshold: float

    def score(self, url: str | Column) -> Column:
        """How many bits a byte the accepted URLs' model saves over the rejected ones'; 0 for an empty URL."""
        contexts = self.contexts

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                if len(contexts.classes) < 2 or not len(batch):
                    yield pd.Series(np.zeros(len(batch)))
                    continue
                bits, lengths = contexts.bits(batch.tolist(), _letters)
                yield pd.Series((bits[:, 1] - bits[:, 0]) / np.maximum(lengths, 1))

        return scored(url)


def learn_urls(urls: DataFrame) -> UrlModel:
    """Learn from all URLs with a verdict: columns url and verdict (allow or block).

    A fifth of them, chosen by the URL's hash, sets the threshold: it rejects
    FALSE_REJECTS of the accepted URLs among them. Without URLs of both
    verdicts nothing is rejected.
    """
    known = urls.where(F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
    apart = F.pmod(F.xxhash64("url"), F.lit(CALIBRATE)) == 0
    contexts = learn_contexts(known.where(~apart).select(F.col("verdict").alias("class"), F.col("url").alias("text")), _letters)
    model = UrlModel(contexts, float("-inf"))
    accepted = known.where(apart & (F.col("verdict") == ALLOW)).select(model.score("url").alias("score"))
    found = accepted.agg(F.percentile_approx("score", FALSE_REJECTS, 10_000)).first()[0]
    if found is None or len(contexts.classes) < 2:
        return model
    return UrlModel(contexts, min(found, 0.0))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url") -> DataFrame:
    """Judge every URL: by the longest rule that fits, else by the language model.

    The model learns from the URLs that rules decide, and reads of each URL
    only what judged_part leaves. Adds host, path, rule,
    url_score and verdict; columns with these names are replaced. A null URL
    and one without :// have an empty host and path, fit no rule and are judged
    by the model alone, which allows an empty URL.
    """
    url = F.col(url_col)
    found = pages.withColumns({"host": host_of(url), "path": path_of(url)})
    found = found.withColumn("_rule", rule_for(F.col("host"), F.col("path"), rules))
    judged = judged_part(F.col("host"), F.col("path"), rules)
    model = learn_urls(found.select(judged.alias("url"), F.col("_rule.verdict").alias("verdict")))
    scored = found.withColumn("url_score", model.score(judged))
    verdict = F.when(F.col("url_score") < model.threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", verdict)}).drop("_rule")
