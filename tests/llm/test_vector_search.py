"""Exact top-k search against brute force, with ties and unusable vectors."""

import math
import os
import random

import duckdb

from velocast.llm import sql
from velocast.llm.queries import nearest_embeddings
from velocast.llm.vector_search import top_inner_products


def test_ties_and_unusable_vectors(spark):
    rng = random.Random(5)
    vectors = {i: [rng.randrange(-3, 4) / 4 for _ in range(4)] for i in range(300)}
    odd = {300: None, 301: [], 302: [1.0, None, 0.0, 0.0], 303: [math.nan] * 4, 304: [math.inf, 0.0, 0.0, 0.0], 305: [9.0]}
    frame = spark.createDataFrame([(i, v, 1) for i, v in (vectors | odd).items()], "vec_id long, embedding array<float>, low int")
    found = top_inner_products(frame, frame.where("vec_id % 50 = 0"), 5).collect()
    expected = set()
    for q in range(0, 300, 50):
        scores = {i: sum(math.floor(256 * a) * math.floor(256 * b) for a, b in zip(vectors[q], v)) for i, v in vectors.items() if i != q}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        expected |= {(q, k + 1, i, scores[i]) for k, i in enumerate(best)}
    assert {tuple(r) for r in found} == expected


def test_fewer_candidates_than_asked_and_empty(spark):
    frame = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_inner_products(frame, frame.where("vec_id = 0"), 5).collect()] == [(0, 1, 1, 256 * 512)]
    assert top_inner_products(frame.limit(0), frame, 5).count() == 0


def test_reference_sql(spark, sf001):
    db = duckdb.connect()
    db.sql(f"CREATE VIEW embeddings AS SELECT * FROM '{os.path.join(sf001, 'embeddings.parquet')}'")
    assert {tuple(r) for r in nearest_embeddings(spark, sf001).collect()} == set(db.sql(sql.NEAREST_EMBEDDINGS).fetchall())
