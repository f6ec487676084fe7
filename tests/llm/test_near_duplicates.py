"""Near-duplicate groups and components against brute force over small made-up texts."""

import itertools
import random

import pytest

from velocast.llm.components import connected_components
from velocast.llm import shingle_join
from velocast.llm.shingle_join import near_duplicate_components


def brute_force(texts, n, percent):
    sets = {}
    for doc, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    group = {doc: doc for doc in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {doc: low if g == high else g for doc, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in texts}


def made_up_texts():
    """Originals with copies that differ in more and more words, and odd texts."""
    rng = random.Random(3)
    texts = {}
    for size in (1, 2, 4, 9, 12, 40, 150, 400):
        base = [f"w{rng.randrange(500)}" for _ in range(size)]
        for changes in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(size)] = f"x{rng.randrange(500)}"
            texts[len(texts) * 7 + 1] = " ".join(copy)
    shared = " ".join(f"s{i}" for i in range(60))
    for i in range(12):
        texts[2000 + i] = shared + " " + " ".join(f"o{i}_{j}" for j in range(6 * i))
    texts |= {3000: None, 3001: "", 3002: " \n\t ", 3003: "Ünder WEIGHT", 3004: "Ünder weight", 3005: "ünder weight"}
    return texts


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_groups_equal_brute_force(spark, n, percent):
    texts = made_up_texts()
    rows = [(doc, text, "x", 1) for doc, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keys string, component long")
    found = near_duplicate_components(docs.repartition(3), shingle_words=n, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(texts, n, percent)
    assert len(found) == len(texts)


def test_texts_that_share_a_passage_are_not_compared(spark):
    """Made-up texts of which a third is one common passage; only the last two are similar."""
    passage = " ".join(f"s{i}" for i in range(100))
    rows = [(i, " ".join(f"o{i}_{j}" for j in range(200)) + " " + passage) for i in range(300)]
    rows.append((300, rows[-1][1] + " more"))
    docs = spark.createDataFrame(rows, "id long, text string")
    common = shingle_join._common_shingles(docs, 5)
    sketches = shingle_join._sketches(docs, 5, shingle_join.Bands(80), common)
    assert {r.id for r in shingle_join._candidate_clusters(sketches).collect()} == {299, 300}


def test_empty_table(spark):
    assert near_duplicate_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}
