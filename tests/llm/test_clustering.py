"""Exact clustering against a plain loop over made-up vectors."""

import hashlib
import math
import random

from velocast.llm.clustering import cluster_vectors


def brute_force(vectors, k, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, members in groups.items():
            centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = {n: sum(d for _, c, d in found if c == n) for n in range(k)}
    return sorted((str(i), n, d, inertia[n], sum(inertia.values()), tuple(centroids[n])) for i, n, d in found)


def rows_of(found):
    return sorted((str(r[0]), *r[1:5], tuple(r[5])) for r in found.collect())


def test_equals_plain_loop(spark):
    rng = random.Random(4)
    good = [(i, [rng.choice([-1, 0, 2]) + rng.randrange(-9, 9) / 16 for _ in range(4)]) for i in range(400)]
    # Repeated rows, an id with two vectors, a row without an id, and large components.
    good += [good[7], good[7], (9, [0.5] * 4), (None, [0.25] * 4), (900, [1e5, -1e5, 0.0, 1e-9])]
    odd = [
        (500, None), (501, []), (502, [1.0] * 5), (503, [1.0, None, 0.0, 0.0]), (504, [math.nan] * 4),
        (505, [math.inf, 0.0, 0.0, 0.0]), (506, [1e30, 0.0, 0.0, 0.0]),
    ]
    frame = spark.createDataFrame([(i, v, "x") for i, v in good + odd], "vec_id long, embedding array<double>, cluster string")
    for k, rounds in ((8, 10), (3, 1), (1, 2)):
        assert rows_of(cluster_vectors(frame.repartition(3), k, dims=4, rounds=rounds)) == brute_force(good, k, rounds)


def test_ties_few_vectors_and_empty(spark):
    same = spark.createDataFrame([(i, [0.5, 0.5]) for i in range(5)], "vec_id long, embedding array<float>")
    assert rows_of(cluster_vectors(same, 3, dims=2)) == brute_force([(i, [0.5, 0.5]) for i in range(5)], 3, 10)
    assert rows_of(cluster_vectors(same.limit(1), 8, dims=2))[0][1:5] == (0, 0, 0, 0)
    assert cluster_vectors(same.limit(0), 8, dims=2).count() == 0
