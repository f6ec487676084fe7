"""Learnt operators by held-out accuracy, and on odd texts."""

import os

import numpy as np
import pytest

from velocast.llm import queries
from velocast.llm.byte_context import learn_contexts
from velocast.llm.frames import fold_of
from velocast.llm.language import learn_languages, letters_only, with_language
from velocast.llm.quality import PassageAttention, learn_quality, passage_features, with_quality
from velocast.llm.toxicity import ToxicityModel, learn_toxicity, with_toxicity

ODD = [(1, None), (2, ""), (3, " \n"), (4, "###"), (5, "ab " * 200_000), (6, "é"), (7, "x" * 300_000)]


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return [spark.read.parquet(os.path.join(sf001, f"{name}.parquet")) for name in ("documents", "labels")]


@pytest.mark.parametrize(("job", "label", "least"), [("document_quality", "quality", 0.97), ("document_toxicity", "toxic", 0.9)])
def test_held_out_accuracy(spark, sf001, tables, job, label, least):
    scored = getattr(queries, job)(spark, sf001)
    rows = scored.join(tables[1], "doc_id").where("held_out").select("predicted", label).collect()
    assert sum(r[0] == r[1] for r in rows) / len(rows) >= least
    assert scored.count() == tables[0].count()


@pytest.mark.parametrize(("learn", "score"), [(learn_quality, with_quality), (learn_toxicity, with_toxicity)])
def test_odd_texts_and_clashing_columns(spark, tables, learn, score):
    model = learn(*tables, fold_of("doc_id", 5) != 0)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in ODD], "doc_id long, text string, label string")
    rows = score(docs, model).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 and r.label == "kept" for r in rows)
    assert score(docs.limit(0), model).count() == 0


def test_passages_are_worked_out_for_a_few_texts_at_a_time(monkeypatch):
    texts, sizes = [None, *[start + " ab" * 3_000 for start in ("x", "7", "\u00e9", "")] * 50], []

    def noted(run):
        sizes.append(sum(len(text or "") for text in run))
        return passage_features(run)

    monkeypatch.setattr("velocast.llm.quality.passage_features", noted)
    scores = PassageAttention().score(texts)
    assert len(sizes) > 1 and max(sizes) <= 250_001
    monkeypatch.setattr("velocast.llm.quality.RUN_CHARS", 10**9)
    assert np.array_equal(scores, PassageAttention().score(texts))


def test_models_without_labels_still_score():
    assert PassageAttention().fit([], __import__("numpy").empty(0)).score(["a", None]).tolist() == [0.5, 0.5]
    assert ToxicityModel().fit([], __import__("numpy").empty(0)).score(["a", None]).max() < 0.01


def test_toxic_phrase_late_in_an_unspaced_text():
    rng = np.random.default_rng(3)
    # Made up for the test: random characters, and a phrase that only texts labelled toxic hold.
    signs, phrase = [chr(c) for c in range(0x4E00, 0x4E00 + 300)], "\u6bd2\u8bdd\u9a82\u4eba\u574f\u8bcd"

    def text(toxic):
        return "".join(rng.choice(signs, 150)) + phrase * toxic + "".join(rng.choice(signs, 20))

    labels = np.arange(600) % 2
    model = ToxicityModel().fit([text(toxic) for toxic in labels], labels.astype(np.float32))
    scores = model.score([text(toxic) for toxic in labels[:200]])
    assert ((scores >= model.CUT) == labels[:200]).mean() >= 0.95


def test_languages(spark, sf001, tables):
    found = queries.document_language(spark, sf001).join(tables[0], "doc_id").where("held_out")
    rows = found.select("lang", "lang_pred").collect()
    assert sum(r[0] == r[1] for r in rows) / len(rows) >= 0.97
    model = learn_languages(tables[0], fold_of("doc_id", 4) != 2)
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    odd = {r.doc_id: r.lang_pred for r in with_language(docs, model).collect()}
    assert [odd[i] for i in (1, 2, 3, 4)] == ["und"] * 4 and "und" not in (odd[5], odd[6], odd[7])
    nothing = learn_languages(tables[0].limit(0), fold_of("doc_id", 4) != 2)
    assert {r.lang_pred for r in with_language(docs, nothing).collect()} == {"und"}


def test_rare_byte_runs_count_in_a_large_corpus(spark):
    # Made up for the test: both classes hold the same long text, and one of them a rare word besides.
    rows = [("with", "ab " * 1_000_000), ("without", "ab " * 1_000_000), ("with", "zqj")]
    model = learn_contexts(spark.createDataFrame(rows, "class string, text string"), letters_only)
    bits, _ = model.bits(["zqj"], letters_only)
    assert model.classes == ["with", "without"]
    assert bits[0, 0] < bits[0, 1] / 2
