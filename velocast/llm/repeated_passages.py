"""Removal of passages that an earlier document already holds, found with suffix automata.

A window of words that two documents share has the same anchor in both: the
smallest hash among its shorter word runs. An anchor's first document therefore
serves as the reference for all others that hold it. The passages around the
anchors of one reference are cut into shards of bounded length. A shard's text goes
to every task that reads documents for it; each task builds the shard's suffix
automaton and streams its documents through it, which gives the longest match that
ends at every word.

A shared window can be missing from its anchor's first document. What the first
search leaves open is searched once more with whole windows as anchors; then the
first document with an anchor holds the window itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocast.llm.shingles import mix, text_runs
from velocast.sources.store import written_once

#: Words of a shard, but for the window that begins at its last one.
SHARD_WORDS = 4096
#: Passages that one task compares with a shard; a busier shard is sent to several.
SHARD_PASSAGES = 20_000
#: An anchor that makes up over this share of all is joined by broadcast: there can't be more than 10,000 such.
FREQUENT = 10_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PLACE = ["doc", "version", "piece", "start"]


class SuffixAutomaton:
    """All runs of words within some texts, each state standing for the runs that end at the same places."""

    def __init__(self, texts: Sequence[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        last = 0
        for words in texts:
            for word in words:
                last = self._append(last, word)
            # No word is empty, so no match runs on from one text to the next.
            last = self._append(last, b"")

    def _add(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _append(self, last: int, word: bytes) -> int:
        following, link, length = self.next, self.link, self.length
        new = self._add({}, 0, length[last] + 1)
        state = last
        while state >= 0 and word not in following[state]:
            following[state][word] = new
            state = link[state]
        if state < 0:
            return new
        target = following[state][word]
        if length[target] != length[state] + 1:
            # The target also ends longer runs: split off a state for the shorter ones.
            short = self._add(dict(following[target]), link[target], length[state] + 1)
            link[target] = short
            while state >= 0 and following[state].get(word) == target:
                following[state][word] = short
                state = link[state]
            target = short
        link[new] = target
        return new

    def matches(self, words: list[bytes]) -> np.ndarray:
        """For every word, how many words up to it form the longest run that the texts hold."""
        following, link, length = self.next, self.link, self.length
        state = matched = 0
        found = []
        for word in words:
            step = following[state].get(word)
            while step is None and state:
                state = link[state]
                matched = length[state]
                step = following[state].get(word)
            if step is not None:
                state = step
                matched += 1
            found.append(matched)
        return np.array(found, np.int64)


def anchors_of(texts: Sequence[list[bytes]], starts: Sequence[int], window: int, gram: int) -> tuple[np.ndarray, ...]:
    """The anchor of every window: (anchor, text number, first window, last window), windows counted from starts.

    Neighbouring windows with the same anchor share a row, within one shard's length.
    """
    lengths = np.array([len(words) for words in texts])
    total = int(lengths.sum())
    if total < window:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    flat = np.empty(total, dtype=object)
    flat[:] = [word for words in texts for word in words]
    hashed = hash_array(flat, categorize=False)
    least = np.zeros(total - gram + 1, np.uint64)
    for j in range(gram):
        least = least * _MULTIPLIER + hashed[j : j + len(least)]
    least, size, grams = mix(least), 1, window - gram + 1
    while size < grams:
        step = min(size, grams - size)
        least = np.minimum(least[: len(least) - step], least[step:])
        size += step
    owner = np.repeat(np.arange(len(texts)), lengths)
    whole = np.flatnonzero(owner[: total - window + 1] == owner[window - 1 :])
    owner, least = owner[whole], least[whole]
    place = whole - (np.cumsum(lengths) - lengths)[owner] + np.asarray(starts)[owner]
    fresh = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (place[1:] % SHARD_WORDS == 0)
    first = np.flatnonzero(np.r_[True, fresh]) if len(whole) else np.empty(0, np.int64)
    last = np.r_[first[1:] - 1, len(whole) - 1] if len(whole) else first
    return least[first].view(np.int64), owner[first], place[first], place[last]


def _occurrences(pieces: DataFrame, window: int, gram: int, id_type: str) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for run in text_runs(batch.column("text").to_pylist()):
                rows = batch.slice(done, len(run))
                done += len(run)
                piece = rows.column("piece")
                anchor, text, start, end = anchors_of([t.split() for t in run], piece.to_numpy(), window, gram)
                own = rows.select(["doc", "version", "piece"]).take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), *own.columns, pa.array(start), pa.array(end)],
                    names=["anchor", *own.schema.names, "start", "end"],
                )

    return pieces.mapInArrow(find, f"anchor long, doc {id_type}, version long, piece long, start long, end long")


def _references(occurrences: DataFrame) -> DataFrame:
    """Every anchor that several documents hold, with the place it is first found at and how busy its shard is."""
    firsts = occurrences.groupBy("anchor").agg(
        F.min(F.struct(*_PLACE)).alias("first"), F.max("doc").alias("latest"), F.count("*").alias("n")
    )
    shard = Window.partitionBy("first.doc", "first.version", F.floor(F.col("first.start") / SHARD_WORDS))
    parts = F.ceil(F.sum("n").over(shard) / SHARD_PASSAGES).cast("int")
    return firsts.where("first.doc < latest").select("anchor", "first", "n", parts.alias("parts"))


def _with_reference(occurrences: DataFrame, references: DataFrame) -> DataFrame:
    """The occurrences of shared anchors, each with its anchor's reference."""
    total = references.agg(F.sum("n")).first()[0] or 0
    about = F.struct("first", "n", "parts")
    frequent = references.where(F.col("n") > total / FREQUENT).select("anchor", about.alias("a"))
    others = references.where(F.col("n") <= total / FREQUENT).select(F.col("anchor").alias("key"), about.alias("b"))
    found = occurrences.join(F.broadcast(frequent), "anchor", "left")
    # Rows of frequent anchors are spread over all tasks of the second join, which they don't need.
    key = F.when(F.col("a").isNull(), F.col("anchor")).otherwise(F.xxhash64("doc", "start"))
    found = found.withColumn("key", key).join(others, "key", "left").withColumn("a", F.coalesce("a", "b"))
    return found.where("a IS NOT NULL").select("doc", "version", "piece", "start", "end", "a.*")


def _passages(pieces: DataFrame, repeats: DataFrame, window: int, id_type: str) -> DataFrame:
    """The text around shared anchors, cut out for the shard it is the reference of or is compared with."""
    run = F.struct(
        "start", "end", F.col("first.doc").alias("shard"), F.col("first.version").alias("shard_version"),
        F.floor(F.col("first.start") / SHARD_WORDS).alias("block"), "parts",
        (F.struct(*_PLACE) == F.col("first")).alias("reference"),
        # With two occurrences in all, a window missing from the first is nowhere else.
        (F.col("n") > 2).alias("open"),
    )
    runs = repeats.groupBy("doc", "version", "piece").agg(F.sort_array(F.collect_list(run)).alias("runs"))
    kinds = ["shard", "shard_version", "block", "parts", "reference", "open"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for row in batch.to_pylist():
                words, merged = row["text"].split(), []
                for r in row["runs"]:
                    kind = [r[k] for k in kinds]
                    if merged and merged[-1][2] == kind and merged[-1][1] + 1 == r["start"]:
                        merged[-1][1] = r["end"]
                    else:
                        merged.append([r["start"], r["end"], kind])
                for start, end, kind in merged:
                    text = b" ".join(words[start - row["piece"] : end + window - row["piece"]])
                    rows.append((*kind, row["doc"], row["version"], start, text))
                    size += len(text)
                if size > 8_000_000:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    doc = pa.int64() if id_type == "bigint" else pa.string()
    schema = pa.schema([
        ("shard", doc), ("shard_version", pa.int64()), ("block", pa.int64()), ("parts", pa.int32()), ("reference", pa.bool_()),
        ("open", pa.bool_()), ("doc", doc), ("version", pa.int64()), ("start", pa.int64()), ("text", pa.binary()),
    ])
    return pieces.join(runs, ["doc", "version", "piece"]).mapInArrow(
        cut, f"shard {id_type}, shard_version long, block long, parts int, reference boolean, open boolean, "
        f"doc {id_type}, version long, start long, text binary",
    )


def _stretches(hit: np.ndarray) -> list[tuple[int, int]]:
    """First and last index of every stretch of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8)))
    return [(int(a), int(b) - 1) for a, b in zip(edges[::2], edges[1::2])]


def _compare(passages: DataFrame, window: int, id_type: str) -> DataFrame:
    """Stream passages through their shard's automaton: covered words, and the text of windows still open."""
    part = F.when(F.col("reference"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc", "start"), F.col("parts")).cast("int"))
    )
    shard = ["shard", "shard_version", "block", "part"]
    # A shard's reference comes first, so that only its automaton is held while the rest streams by.
    dealt = passages.withColumn("part", F.explode(part)).drop("parts").repartition(*shard)
    dealt = dealt.sortWithinPartitions(*shard, F.desc("reference"), "doc", "start")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, texts, automaton = None, [], None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                words, key = row["text"].split(), [row[c] for c in shard]
                if key != now:
                    now, texts, automaton = key, [], None
                if row["reference"]:
                    texts.append(words)
                    continue
                automaton = automaton or SuffixAutomaton(texts)
                held = automaton.matches(words)[window - 1 :] >= window
                own = {"doc": row["doc"], "version": row["version"]}
                if row["shard"] != row["doc"]:
                    rows += [own | {"start": row["start"] + a, "end": row["start"] + b + window} for a, b in _stretches(held)]
                if row["open"]:
                    rows += [
                        own | {"start": row["start"] + a, "text": b" ".join(words[a : b + window])} for a, b in _stretches(~held)
                    ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([
        ("doc", pa.int64() if id_type == "bigint" else pa.string()), ("version", pa.int64()), ("start", pa.int64()),
        ("end", pa.int64()), ("text", pa.binary()),
    ])
    return dealt.mapInArrow(compare, f"doc {id_type}, version long, start long, end long, text binary")


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Words covered by windows that an earlier document holds: (doc, version, start, end), end excluded.

    docs has the columns doc (the order of documents), version and text (binary).
    """
    id_type = docs.schema["doc"].dataType.simpleString()
    pieces = docs.select("doc", "version", F.lit(0).cast("long").alias("piece"), "text")
    spans = []
    for gram in (max(1, window // 2), window):
        occurrences = _occurrences(pieces, window, gram, id_type)
        references = written_once(_references(occurrences))
        passages = _passages(pieces, _with_reference(occurrences, references), window, id_type)
        found = written_once(_compare(passages, window, id_type))
        spans.append(found.where("text IS NULL").drop("text"))
        pieces = found.where("text IS NOT NULL").select("doc", "version", F.col("start").alias("piece"), "text")
    return spans[0].unionByName(spans[1])


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word within a run of window words that a document with a smaller id also holds.

    Words are what stands between ASCII white space. Runs are judged on the texts
    as given, so a passage stays in the first document that has it.

    Returns id_col, n_words, n_removed and kept_text (the words left, one space
    between). Null and empty texts have no words and an empty kept_text. Rows that
    share an id are not earlier than each other; rows with a null id keep all their
    words and take none from others. Other columns are ignored; an empty table gives
    an empty result.
    """
    kind = "bigint" if docs.schema[id_col].dataType.simpleString() in ("tinyint", "smallint", "int", "bigint") else "string"
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).alias("id"), F.col(id_col).cast(kind).alias("doc"), F.xxhash64(text).alias("version"), text.alias("text"))
    spans = repeated_spans(texts.where("doc IS NOT NULL").drop("id"), window)
    gone = spans.groupBy("doc", "version").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("gone"))

    @F.arrow_udf("n_words long, n_removed long, kept_text binary")
    def remove(texts: pa.Array, gone: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts, gone, strict=True):
            words = text.as_py().split()
            kept, at = [], 0
            for span in spans.as_py() or []:
                kept += words[at : span["start"]]
                at = max(at, span["end"])
            kept += words[at:]
            rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept_text": b" ".join(kept)})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.binary())]))

    done = texts.join(gone, ["doc", "version"], "left").select("id", remove("text", "gone").alias("r"))
    return done.select(F.col("id").alias(id_col), "r.n_words", "r.n_removed", F.col("r.kept_text").cast("string").alias("kept_text"))
