"""Near-duplicate texts by the Jaccard similarity of their word shingles.

The join works on parity sketches. Each shingle hash is XORed into one word of
its text's sketch, so the number of words in which two sketches differ is never
more than the number of shingles the two texts do not share. Texts of similar
size (one size band) use sketches with more words than any linked pair may
differ by. All texts rank their words in one order, rare text first, and take so
many from the top that any linked pair has one in common; an equi-join on
(band, word position, value) finds every link. What that join brings together
is then compared exactly.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.llm.components import connected_components
from velocast.llm.frames import semi_sized
from velocast.llm.shingles import mix, shingle_sets, small_batches
from velocast.sources.store import cut_lineage

#: One text in COMMON_SHARE, but at least COMMON_SAMPLE, tell which shingles are common: those found in COMMON_IN of them.
COMMON_SHARE = 50
COMMON_SAMPLE = 5_000
COMMON_IN = 4
#: At most so many of them are told apart, the most frequent ones.
MOST_COMMON = 200_000
#: Words in a sketch for each one that is a join key.
WORDS = 2
#: Shingles compared in one task: a larger cluster of candidates is split into cells.
CELL_SHINGLES = 400_000
#: Sizes in one band differ by at most this factor.
BAND_RATIO = 1.3

_SKETCH = "id long, n_shingles long, set_hash long, set_check long, band int, own_band boolean, keys array<long>"


@dataclass(frozen=True)
class Bands:
    """Size bands and the sketch length each needs for a similarity of percent / 100."""

    percent: int

    def edges(self, size: int) -> list[int]:
        edges = [1]
        while edges[-1] <= size:
            edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_RATIO)))
        return edges

    def differing(self, smaller: int) -> int:
        """Most shingles that a linked pair, the smaller of this size, can fail to share."""
        return smaller * (100 - self.percent) // self.percent


def _sketch_keys(shingles: np.ndarray, common: np.ndarray, differing: int, band: int) -> np.ndarray:
    """Join keys of one text in one band: its differing + 1 most telling words.

    Words are taken in an order that depends on nothing but the word itself, so
    two texts that differ in at most that many words share one of those taken.
    Words of many rare shingles come first. Those of common shingles only, and
    empty ones, come last: they join texts that merely share a passage.
    """
    words = np.uint64(WORDS * (differing + 1))
    at = ((shingles >> np.uint64(32)) * words) >> np.uint64(32)
    starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    position, value = at[starts], np.bitwise_xor.reduceat(shingles, starts)
    rare = np.ones(len(shingles), dtype=np.int64)
    if len(common):
        rare -= common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles
    rare = np.add.reduceat(rare, starts)
    if len(starts) <= differing:
        empty = np.setdiff1d(np.arange(int(words), dtype=np.uint64), position)
        position, value = np.r_[position, empty], np.r_[value, np.zeros(len(empty), np.uint64)]
        rare = np.r_[rare, np.full(len(empty), -1)]
    keys = mix(value ^ mix(position + (np.uint64(band) << np.uint64(40))))
    return keys[np.lexsort((keys, -rare))[: differing + 1]]


def _sketches(docs: DataFrame, n: int, bands: Bands, common: np.ndarray) -> DataFrame:
    """A row per text and size band with its join keys; a text that can only equal another has no keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, seen = bands.edges(1000), set()
        for batch in small_batches(batches):
            ids, rows, keys = batch.column(0).to_pylist(), [], []
            for doc, own in zip(ids, shingle_sets(batch.column(1).to_pylist(), n), strict=True):
                size = len(own)
                name = int(own.sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(mix(own))) if size else 0
                if size >= edges[-1]:
                    edges = bands.edges(size)
                last = bisect_right(edges, max(1, size)) - 1
                first = bisect_right(edges, max(1, -(-size * bands.percent // 100))) - 1
                # Equal texts have equal keys, so one of them per task is enough.
                fresh = size and name not in seen
                if fresh and len(seen) < 200_000:
                    seen.add(name)
                for band in range(first, last + 1):
                    rows.append((doc, size, *name, band, band == last))
                    most = bands.differing(edges[band + 1] - 1)
                    keys.append(_sketch_keys(own, common, most, band) if fresh and most else np.empty(0, np.uint64))
            lengths = np.cumsum([0, *map(len, keys)])
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            flat = np.concatenate(keys) if keys else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays([
                pa.array(columns[0], pa.int64()),
                pa.array(columns[1], pa.int64()),
                pa.array(np.array(columns[2], np.uint64).view(np.int64)),
                pa.array(np.array(columns[3], np.uint64).view(np.int64)),
                pa.array(columns[4], pa.int32()),
                pa.array(columns[5], pa.bool_()),
                pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(flat.view(np.int64))),
            ], names=["id", "n_shingles", "set_hash", "set_check", "band", "own_band", "keys"])

    return docs.mapInArrow(sketch, _SKETCH)


def _common_shingles(docs: DataFrame, n: int) -> np.ndarray:
    """Shingles found in several texts of a sample, sorted.

    The sample grows with the table, so that a passage counts as common from about
    the same number of texts on. Common shingles only choose which join keys are
    taken, never which texts link.
    """

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            own = [*shingle_sets(batch.column(1).to_pylist(), n), np.empty(0, np.uint64)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(own).view(np.int64))], names=["shingle"])

    rows = docs.count()
    sample = docs.where(F.pmod(F.xxhash64("id"), F.lit(max(1, min(COMMON_SHARE, rows // COMMON_SAMPLE)))) == 0)
    counts = sample.mapInArrow(shingles, "shingle long").groupBy("shingle").count()
    most = counts.where(F.col("count") >= COMMON_IN).orderBy(F.desc("count"), "shingle").limit(MOST_COMMON)
    found = most.select("shingle").toArrow()
    return np.sort(found.column(0).to_numpy().view(np.uint64))


def _first_of_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key, link every node to the first node with its key."""
    key = first = None
    for batch in batches:
        keys, nodes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if not len(keys):
            continue
        starts = np.flatnonzero(np.r_[keys[0] != key, keys[1:] != keys[:-1]])
        if len(starts) and starts[0] == 0:
            heads = nodes[starts]
        else:
            starts, heads = np.r_[0, starts], np.r_[first, nodes[starts]]
        head = np.repeat(heads, np.diff(np.r_[starts, len(keys)]))
        key, first = keys[-1], head[-1]
        links = np.unique(np.stack([head, nodes], axis=1)[head != nodes], axis=0)
        if len(links):
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])


def _candidate_clusters(sketches: DataFrame) -> DataFrame:
    """Groups of texts that agree in sketch words: columns (id, cluster, n_shingles), a row per text and band."""
    node = F.xxhash64("set_hash", "set_check", "band")
    keyed = sketches.select(F.explode("keys").alias("key"), node.alias("node"))
    sorted_keys = keyed.repartition("key").sortWithinPartitions("key", "node")
    clusters = connected_components(sorted_keys.mapInArrow(_first_of_run, "a long, b long"))
    clusters = cut_lineage(clusters)
    texts = sketches.groupBy(node.alias("node")).agg(
        F.min("id").alias("id"), F.max("n_shingles").alias("n_shingles")
    )
    small = semi_sized(clusters, clusters.count())
    return texts.join(small, texts["node"] == clusters["id"]).select(texts["id"], "component", "n_shingles")


def _linked(sets: list[np.ndarray], ids: list[int], sides: list[tuple[bool, bool]], percent: int) -> list[tuple[int, int]]:
    """Links that join the texts of a cell into its components; every pair is compared unless already joined.

    sides tells for each text whether it stands on the first and on the second
    side of the cell; pairs have one text on each.
    """
    owner = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    second = np.array([s[1] for s in sides])
    marked = np.zeros(int(flat.max()) + 1, dtype=bool)
    links = []
    for i, (first, _) in enumerate(sides):
        near = (sizes * 100 >= sizes[i] * percent) & (sizes[i] * 100 >= sizes * percent)
        if not first or not (near & second & (owner != owner[i])).any():
            continue
        own = flat[starts[i] : starts[i] + sizes[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[flat].astype(np.int64), starts)
        marked[own] = False
        linked = second & (100 * shared >= percent * (sizes + sizes[i] - shared))
        for j in np.flatnonzero(linked):
            if owner[j] != owner[i]:
                links.append((ids[i], ids[j]))
                owner[owner == owner[j]] = owner[i]
    return links


def similar_links(docs: DataFrame, sketches: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) between different shingle sets, enough of them to join every component."""
    clusters = cut_lineage(_candidate_clusters(sketches))
    sizes = clusters.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    parts = F.ceil(F.col("total") / CELL_SHINGLES).cast("int")
    members = cut_lineage(
        clusters.join(sizes, "component")
        .select("id", "component", parts.alias("parts"))
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    )
    texts = docs.join(semi_sized(members, members.count()), "id")
    # Part p meets part q in the cell (min, max), so each pair of parts meets once.
    cells = texts.select(
        "id", "text", "component", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    ).select(
        "id", "text", "component", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_pylist()
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        sides = [(part == low, part == high) for part in table.column("part").to_pylist()]
        sets = list(shingle_sets(table.column("text").to_pylist(), n))
        links = _linked(sets, ids, sides, percent)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return cells.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicate_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group texts that are linked, directly or through others, by similar shingles.

    A text's set holds its distinct shingles of shingle_words lower-cased
    (A-Z) words between ASCII white space; a shorter text's whole word sequence
    is its one shingle. Two texts link when 100 * intersection >= percent * union.

    Returns (doc_id, n_shingles, component_id, n_copies): the set's size, the
    smallest id reachable through links, and how many texts have this very
    set. Texts that are null, empty or without words have no shingles and link
    with nothing. Ids must be integers without repeats; rows with a null id are
    left out. Other columns are ignored, and an empty table gives an empty result.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must lie between 50 and 100")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    bands = Bands(percent)
    sketches = cut_lineage(_sketches(docs, shingle_words, bands, _common_shingles(docs, shingle_words)))
    texts = sketches.where("own_band").select("id", "n_shingles", "set_hash", "set_check")
    same = ["n_shingles", "set_hash", "set_check"]
    classes = texts.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("n_copies"))
    # A link names the first text of each set, so components are over those.
    groups = connected_components(similar_links(docs, sketches, shingle_words, percent))
    classes = classes.join(groups, F.col("first") == groups["id"], "left").select(
        *same, F.coalesce("component", "first").alias("component_id"), "n_copies"
    )
    return texts.join(classes, same, "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
    )
