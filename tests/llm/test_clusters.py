from __future__ import annotations

import hashlib
import math
import random

from kasa.llm.clusters import clustered


def plain_clusters(rows, clusters, rounds):
    """Every distance computed anew in each round."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda row: (hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(), row[1]))[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else c for k, c in enumerate(centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    spread = {k: sum(d for _, d, other in found if other == k) for _, _, k in found}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, spread[k], sum(spread.values()), digest[k]) for i, d, k in found)


def test_clusters_equal_plain_computation(spark):
    draw = random.Random(4)
    rows = [(i, [draw.gauss(i % 5, 0.6) for _ in range(64)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, rows[0][1]), (302, None), (303, []), (304, [1.0] * 63), (305, [None] + [1.0] * 63)]
    rows += [(306, [math.nan] * 64), (307, [math.inf] + [0.0] * 63), (308, [0.0] * 64), (309, [-0.001] * 64)]
    frame = spark.createDataFrame([(i, v, "x", "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string, v string")
    for clusters in (7, 40):
        assert sorted(map(tuple, clustered(frame, clusters).collect())) == plain_clusters(rows, clusters, 5)


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5] * 64), (1, [0.5] * 64)], "vec_id long, embedding array<double>")
    assert [tuple(row)[:3] for row in clustered(frame).collect()] == [(1, 0, 0)] * 2
    assert clustered(frame.limit(0)).collect() == []
