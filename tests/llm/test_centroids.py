"""Clustering against a plain search of all centroids in every round."""

import hashlib
import math

import numpy as np
import pytest

from ledgerloom.llm.centroids import assign_to_centroids, loosening, nearer_at_most


def plain_rounds(rows, clusters, rounds, dimensions, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    place = lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest() if r[0] is not None else "", r[1])
    centroids = [v for _, v in sorted(kept, key=place)[:clusters]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for left in range(rounds, -1, -1):
        nearest = [min(range(len(centroids)), key=lambda j: (apart(v, centroids[j]), j)) for _, v in kept]
        if left:
            for j in range(len(centroids)):
                own = [v for (_, v), n in zip(kept, nearest) if n == j]
                if own:
                    centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    return sorted(((i, n, apart(v, centroids[n])) for (i, v), n in zip(kept, nearest)), key=repr), centroids


@pytest.mark.parametrize("spread, scale", [(0.15, 64.0), (3.0, 4.0), (5000.0, 1000.0)])
def test_matches_a_search_of_all_centroids(spark, spread, scale):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, 6)) * spread * 3
    rows = [(i, [float(x) for x in centres[rng.integers(9)] + rng.normal(size=6) * spread]) for i in range(600)]
    rows += [(700 + i, rows[3][1]) for i in range(40)] + [(7, rows[7][1]), (None, rows[1][1]), (None, rows[2][1])]
    rows += [(800, None), (801, []), (802, [1.0] * 5), (803, [1.0] * 5 + [None]), (804, [math.nan] * 6), (805, [math.inf] + [0.0] * 5), (806, [0.0] * 6)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string").repartition(5)
    got, centroids = assign_to_centroids(table, clusters=7, rounds=4, dimensions=6, scale=scale)
    want, known = plain_rounds(rows, 7, 4, 6, scale)
    assert centroids.tolist() == known
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in got.collect()), key=repr) == want
    # The bounds spare most vectors the search.
    assert got.where("searched").count() < 0.5 * got.count()


def test_points_of_a_sphere_come_no_nearer_than_the_bound():
    rng = np.random.default_rng(2)
    tighter = 0
    for _ in range(300):
        centre, old, new = rng.normal(size=(3, 4)) * rng.choice([1, 5], size=(3, 1))
        radius = rng.random() * 3
        points = rng.normal(size=(200, 4))
        points = centre + radius * points / np.linalg.norm(points, axis=1)[:, None] * rng.random((200, 1)) ** 0.1
        gain = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)
        bound, move = nearer_at_most(centre, radius, old, new), np.linalg.norm(new - old)
        assert gain.max() <= bound + 1e-9 and bound <= move + 1e-9
        tighter += bound < 0.9 * move
    assert tighter > 100
    assert nearer_at_most(np.zeros(2), 1.0, np.ones(2), np.ones(2)) == 0


def test_own_centroid_does_not_loosen_a_cluster():
    old = np.array([[0, 0], [100, 0]])
    assert loosening(old, np.array([[50, 0], [100, 0]]), np.array([1.0, 1.0]))[0] == 0
    assert loosening(old[:1], old[:1] + 5, np.array([1.0])).tolist() == [0.0]


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.5, 1.0])], "vec_id long, embedding array<float>")
    got, centroids = assign_to_centroids(one, dimensions=2)
    too_large = spark.createDataFrame([(2, [0.5, 3e7])], "vec_id long, embedding array<float>")
    assert assign_to_centroids(too_large, dimensions=2)[0].count() == 0
    assert [(r.vec_id, r.cluster, r.distance) for r in got.collect()] == [(1, 0, 0)] and centroids.tolist() == [[32, 64]]
    assert assign_to_centroids(one.limit(0), dimensions=2)[0].count() == 0
