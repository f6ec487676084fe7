"""Removal of repeated passages against a brute-force window search over made-up texts."""

import random

import pytest

from velocast.llm import repeated_passages
from velocast.llm.repeated_passages import SuffixAutomaton, remove_repeated_passages


def brute_force(rows, window):
    """Per row (id, text): word count and words left."""
    words = [(text or "").encode().split() for _, text in rows]
    first = {}
    for (doc, _), ws in zip(rows, words):
        for i in range(len(ws) - window + 1) if doc is not None else []:
            key = tuple(ws[i : i + window])
            first[key] = min(first.get(key, doc), doc)
    result = []
    for (doc, _), ws in zip(rows, words):
        gone = set()
        for i in range(len(ws) - window + 1) if doc is not None else []:
            if first[tuple(ws[i : i + window])] < doc:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(ws) if i not in gone).decode()
        result.append((doc, len(ws), len(gone), kept))
    return sorted(result, key=str)


def made_up_rows(seed, window):
    """Texts that share passages in every way: whole, edited, nested, periodic and in changing surroundings."""
    rng = random.Random(seed)

    def word():
        return f"w{rng.randrange(40)}"

    passages = [[word() for _ in range(rng.randrange(window // 2 + 1, 4 * window))] for _ in range(12)]
    texts = []
    for _ in range(150):
        parts = []
        for _ in range(rng.randrange(5)):
            part = list(rng.choice(passages))
            for _ in range(rng.choice([0, 0, 1, 3])):
                part[rng.randrange(len(part))] = word()
            parts += part[rng.randrange(3) :] + [word() for _ in range(rng.randrange(4))]
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts))
    texts += ["a " * 300, "a " * 170, "a b " * 200, "b a " * 90, None, "", " \n ", "Ünder weight", texts[3], texts[3]]
    rows = [(i * 3, text) for i, text in enumerate(texts)]
    rng.shuffle(rows)
    # A repeated row, an id with two texts, and rows without an id.
    return rows + [rows[0], (rows[1][0], rows[2][1]), (None, rows[3][1]), (None, None)]


@pytest.mark.parametrize(("window", "shard_words"), [(10, 4096), (10, 7), (3, 50), (1, 4096)])
def test_equals_brute_force(spark, monkeypatch, window, shard_words):
    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(repeated_passages, "SHARD_PASSAGES", 20)
    monkeypatch.setattr(repeated_passages, "FREQUENT", 30)
    rows = made_up_rows(window, window)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, doc string, start int")
    found = remove_repeated_passages(docs.repartition(3), window).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows, window)


def test_empty_table_and_text_ids(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([("b", "x y z"), ("a", "v x y")], "doc_id string, text string")
    assert {tuple(r) for r in remove_repeated_passages(docs, 2).collect()} == {("a", 3, 0, "v x y"), ("b", 3, 2, "z")}


def test_automaton_finds_the_longest_match_at_every_word():
    rng = random.Random(1)
    texts = [[rng.choice([b"a", b"b", b"c"]) for _ in range(30)] for _ in range(3)]
    held = {tuple(t[i:j]) for t in texts for i in range(30) for j in range(i + 1, 31)}
    words = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(300)]
    longest = [max(n for n in range(min(i + 1, 30) + 1) if not n or tuple(words[i + 1 - n : i + 1]) in held) for i in range(300)]
    assert SuffixAutomaton(texts).matches(words).tolist() == longest
