"""Mixing, license scan, quality rules and URL rules against plain Python over small made-up rows."""

import collections
import math
import random
import re

import pytest

from velocast.llm.licenses import PHRASES, scan_licenses
from velocast.llm.mixing import mix_sources
from velocast.llm.text_rules import COMMON_WORDS, LARGEST_DISTANCE, apply_quality_rules
from velocast.llm.urls import filter_urls

TEXTS = [
    None,
    "",
    " \t\n",
    "Released under the MIT License. mit-license, MIT license!",
    "GNU general\npublic  license; gnu general public licenses; CC BY 4.0 and the Apache License",
    "Licensed under the well known Apache License, Version 2.0",
    "a b c a b c d\n\nsame line\nsame line\n \n#$ é | <x>",
    "the cat and the dog " * 40,
    " ".join(f"word{i} of the" for i in range(90)),
    "x y z",
    "x y z",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 2 else None, i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, found int").cache()


def test_license_phrases(docs):
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        at = [(k, p.label) for p in PHRASES for k in range(len(words)) if words[k : k + len(p.text.split())] == p.text.split()]
        r = found[i]
        assert (r.n_words, r.n_base) == (len(words), len(at))
        assert (r.first_word, r.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in at}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
    assert "apache-2.0" in found[5].labels, "a notice with words added"
    assert scan_licenses(docs.limit(0)).count() == 0


def test_quality_counts(docs):
    for r in apply_quality_rules(docs).collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    assert apply_quality_rules(docs.limit(0)).count() == 0


def _distance(p, q):
    """Jensen-Shannon distance of two lists of shares."""
    parts = (x * math.log2(2 * x / (x + y)) for a, b in zip(p, q) for x, y in ((a, b), (b, a)) if x)
    return math.sqrt(max(0.0, sum(parts) / 2))


def test_texts_are_judged_by_the_common_words_of_their_own_language(spark):
    # Made-up languages, more than any list of known ones would hold; each has 30 common words of its own.
    rng = random.Random(5)
    rows = []
    for lang in range(230):
        common = [f"l{lang}w{i}" for i in range(30)]
        rows += [(3 * lang + i, " ".join(rng.choices(common, k=60)), f"lang{lang}", "x") for i in range(3)]
    # Texts of one language under the name of another, and without a name.
    foreign = " ".join(f"q{i}" for i in range(60))
    rows += [(-1, foreign, "lang0", "x"), (-2, foreign, None, "x"), (-3, None, "lang1", "x"), (-2, foreign, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, usual string")
    found = apply_quality_rules(docs).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    found = {r.doc_id: r for r in found}

    kinds, common, by_lang = {}, {}, collections.defaultdict(list)
    for i, text, lang, _ in rows:
        if text and lang:
            by_lang[lang].append((i, text))
    for own in by_lang.values():
        texts_with = collections.Counter(word for _, text in own for word in set(text.split()))
        usual = sorted(texts_with, key=lambda word: (-texts_with[word], word))[:COMMON_WORDS]
        for i, text in own:
            n = collections.Counter(text.split())
            digits = sum(c.isdigit() for c in text)
            counts = [text.count(" "), 0, 0, digits, 0, len(text) - text.count(" ") - digits]
            kinds[i] = [c / len(text) for c in counts]
            common[i] = [n[word] / 60 for word in usual] + [1 - sum(n[word] for word in usual) / 60]
        judged = [i for i, _ in own if not found[i].base_failed]
        for i, _ in own:
            expected = sum(_distance(p[i], [sum(x) / len(judged) for x in zip(*(p[j] for j in judged))]) for p in (kinds, common)) / 2
            assert found[i].distance == pytest.approx(expected, abs=1e-6)
            assert found[i].kept == (not found[i].base_failed and expected <= LARGEST_DISTANCE)
    assert not found[-1].kept, "no word of its language"
    assert found[-2].kept and found[-2].distance is None, "no language to compare with"
    assert found[-3].base_failed


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i * i % 97), ["a", "b", "c", None][i % 7 % 4], 0) for i in range(700)] + [(700, None, "a", 0), (701, "", "z", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(702))
    taken, target, size = collections.Counter(), {}, collections.Counter()
    for r in mixed:
        assert r.size == len((rows[r.doc_id][1] or "").split()) and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 2 * size[s] + 1e-6 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-3
    assert {(r.doc_id, r.taken) for r in mixed} == {(r.doc_id, r.taken) for r in mix_sources(docs.repartition(5)).collect()}
    assert mix_sources(docs.limit(0)).count() == 0


def test_url_rules(spark):
    urls = {
        "HTTPS://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/"),
        "http://net/": ("net", "/", "net/"),
        "http://x.net": ("x.net", "", None),
        "http://planet/": ("planet", "/", None),
        "example.net/en/": ("", "", None),
        None: ("", "", None),
        "a://b://c.net/d": ("b:", "//c.net/d", None),
    }
    rules = [("block", "net/"), ("allow", "example.net/en/")]
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string")
    for r in filter_urls(pages, rules).collect():
        assert (r.host, r.path, r.rule) == urls[r.url]
        assert r.verdict == (dict((b, a) for a, b in rules)[r.rule] if r.rule else r.verdict) and r.verdict in ("allow", "block")
    assert filter_urls(pages.limit(0), rules).count() == 0
