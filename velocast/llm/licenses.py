"""License notices found by diagonal voting.

Every pair of neighbouring words that a notice also has votes for a diagonal:
the difference between the two positions. A notice quoted word for word puts
all its votes on one diagonal; one with words added or left out spreads them
over neighbouring diagonals, which are merged before the span is checked.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocast.llm.arrays import bind, word_hashes, words
from velocast.sources.store import cut_lineage


class Notice(NamedTuple):
    label: str
    text: str
    #: Share of the notice's word pairs that a span must have; 1 asks for the very words.
    share: float = 0.6


#: Phrases that name a license wherever their words stand in a row.
PHRASES = (
    Notice("gpl", "gnu general public license", 1.0),
    Notice("apache", "apache license", 1.0),
    Notice("cc-by", "cc by", 1.0),
    Notice("mit", "mit license", 1.0),
)
#: Openings and usual notices of public licenses, found with small changes too.
NOTICES = (
    Notice("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    Notice("gpl-3.0", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", 0.8),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", 0.8),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Neighbouring diagonals at most this far apart belong to one span.
SHIFT = 3


def _template_pairs(docs: DataFrame, notices: Sequence[Notice]) -> DataFrame:
    """A row per pair of neighbouring words of each notice: notice, hash, at."""
    rows = [(i, notice.text) for i, notice in enumerate(notices)]
    texts = docs.sparkSession.createDataFrame(rows, "notice int, text string")
    hashes = bind(words(F.col("text"), _SEPARATORS), lambda found: word_hashes(found, 2))
    return texts.select("notice", F.posexplode(hashes).alias("at", "hash"))


def scan_licenses(
    docs: DataFrame, phrases: Sequence[Notice] = PHRASES, notices: Sequence[Notice] = NOTICES, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find license phrases and notices in every whole text.

    Words are runs of lower-cased letters, digits and non-ASCII characters.
    Returns a row per document: doc_id, n_words, n_base (places of phrases),
    first_word and last_word (smallest and largest start of those, from 0),
    base_labels and labels (sorted, joined by commas; labels has those of
    notices too), score (largest share of a phrase or notice found) and spans
    (label, first word, last word, share of each find). Null and empty texts,
    and texts without a license, have zeros, empty labels and null starts.
    Ids must be unique. Other columns are ignored.
    """
    known = [*phrases, *notices]
    pairs = cut_lineage(_template_pairs(docs, known))
    hashes = [row[0] for row in pairs.select("hash").distinct().collect()]
    found = bind(
        words(F.lower(text_col), _SEPARATORS),
        lambda ws: F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.filter(
                F.transform(word_hashes(ws, 2), lambda h, i: F.when(h.isin(hashes), F.struct(i.alias("place"), h.alias("hash")))),
                lambda vote: vote.isNotNull(),
            ).alias("votes"),
        ),
    )
    read = cut_lineage(docs.select(F.col(id_col).alias("doc_id"), found.alias("found")).select("doc_id", "found.*"))

    votes = read.select("doc_id", F.inline("votes")).join(F.broadcast(pairs), "hash")
    diagonals = votes.groupBy("doc_id", "notice", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("pairs"), F.min("place").alias("first"), F.max("place").alias("last")
    )
    facts = F.broadcast(
        docs.sparkSession.createDataFrame(
            [(i, n.label, i < len(phrases), len(n.text.split()) - 1, n.share) for i, n in enumerate(known)],
            "notice int, label string, is_phrase boolean, n_pairs int, least double",
        )
    )
    diagonals = diagonals.join(facts, "notice")
    order = Window.partitionBy("doc_id", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > SHIFT, F.lit(True))
    # A phrase counts only where its words stand in a row, on one diagonal.
    spans = (
        diagonals.withColumn("apart", (apart | F.col("is_phrase")).cast("int"))
        .withColumn("span", F.sum("apart").over(order))
        .groupBy("doc_id", "notice", "span", "label", "is_phrase", "n_pairs", "least")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("pairs")))).alias("n_found"),
            F.min("first").cast("long").alias("first_word"),
            (F.max("last") + 1).cast("long").alias("last_word"),
        )
        .withColumn("share", F.col("n_found") / F.col("n_pairs"))
        .where("share >= least AND last_word - first_word <= 2 * n_pairs")
    )
    base = F.when(F.col("is_phrase"), F.col("first_word"))
    labels = spans.groupBy("doc_id").agg(
        F.count(base).alias("n_base"),
        F.min(base).alias("first_word"),
        F.max(base).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("is_phrase"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
        F.sort_array(F.collect_list(F.struct("first_word", "last_word", "label", "share"))).alias("spans"),
    )
    return read.drop("votes").join(labels, "doc_id", "left").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
