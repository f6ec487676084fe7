"""Fill-in-the-middle documents: exact round trips and a plain restatement of the rule."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from velocast.llm.fill_middle import fill_in_middle, restored_text


def restated(doc_id, text, percent, spm_percent):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h[3] % 100 < spm_percent
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def made_up_texts():
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a", "é", "漢", "😀", "\n", "\n\n", " ", "<", "<P", "S>", "\r"]) for _ in range(n)) for n in range(200)]
    return [*texts, None, "", "\n", "x", "has <M> already", "long line " * 50_000, "short\n" * 50_000]


def test_round_trip_and_restated_rule(spark):
    rows = [(i, text, "mine") for i, text in enumerate(made_up_texts())] + [(None, "no\nid\n", "mine"), (4, "same\nid", "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    for percent, spm_percent in ((100, 50), (60, 0), (0, 50)):
        found = fill_in_middle(docs, percent=percent, spm_percent=spm_percent).withColumn(
            "back", restored_text(F.col("arranged.output"), F.col("arranged.form")).cast("string")
        )
        got = found.collect()
        assert len(got) == len(rows)
        for r in got:
            a = r.arranged
            want = restated(r.doc_id, r.text, percent, spm_percent)
            assert (a.n, a.form, a.prefix_chars, a.middle_chars, a.output.decode()) == want
            assert a.output_sha256 == hashlib.sha256(a.output).hexdigest()
            assert (r.back, r.form) == (r.text or "", "mine")


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
