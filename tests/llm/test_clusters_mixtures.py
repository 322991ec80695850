"""Centroid clusters and source mixtures against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reportkit.llm.source_mixture import mix_sources
from reportkit.llm.vector_clusters import cluster_vectors


def _clusters(rows, size, clusters, rounds, seed):
    """Every distance computed anew in each round."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def assign():
        out = []
        for i, v in kept:
            d, c = min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
            out.append((i, c, d))
        return out

    for _ in range(rounds):
        members = defaultdict(list)
        for (_, v), (_, c, _) in zip(kept, assign()):
            members[c].append(v)
        for c, vs in members.items():
            centroids[c] = [sum(x) // len(vs) for x in zip(*vs)]
    last = assign()
    total = defaultdict(int)
    for _, c, d in last:
        total[c] += d
    return [(i, c, d, total[c], sum(total.values()), centroids[c]) for i, c, d in last]


@pytest.mark.parametrize("clusters", [7, 500])
def test_clusters_equal_those_from_full_distances(spark, clusters):
    rnd = random.Random(3)
    rows = [(i, [rnd.choice((0, 1, -2)) + rnd.gauss(0, 0.3) for _ in range(6)]) for i in range(150)]
    rows += [(200 + i, rows[0][1]) for i in range(60)] + [rows[3], rows[3], (None, rows[5][1])]
    rows += [(300, None), (301, []), (302, [1.0] * 5), (303, [1.0] * 5 + [None]), (304, [1.0] * 5 + [float("nan")]), (305, [float("-inf")] + [0.0] * 5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x")).withColumn("parts", F.lit(1))
    found = cluster_vectors(table.repartition(5), size=6, clusters=clusters, rounds=4, seed="s").collect()
    assert sorted(map(str, _clusters(rows, 6, clusters, 4, "s"))) == sorted(str(tuple(r)) for r in found)


def test_no_vectors_no_clusters(spark):
    table = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id long, embedding array<float>")
    for vectors in (table, table.where("false")):
        found = cluster_vectors(vectors, size=2, clusters=3, rounds=2)
        assert found.count() == 0 and found.columns[-1] == "centroid"


def _targets(sizes, weights, most):
    """Share by weight, cut what is above, and share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, rest = dict.fromkeys(order, 0.0), float(sum(sizes.values()))
    while rest > 1e-9:
        free = [s for s in order if target[s] < most * sizes[s]]
        shares = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        rest = 0.0
        for s, share in shares.items():
            target[s] += share
            if target[s] > most * sizes[s]:
                rest += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
    return target


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of very different lengths from sources of very different sizes."""
    rnd = random.Random(5)
    rows = []
    for source, n in (("a", 1500), ("b", 300), ("B", 40), ("c", 3), ("é", 200), ("z", 90), (None, 150), ("none", 0)):
        rows += [(len(rows) + i, " \t".join(["w"] * int(rnd.paretovariate(0.9) * 5 % 4000)), source) for i in range(n)]
    return [*rows, (9000, None, "a"), (9001, "", "blank"), (9002, "\n", "blank"), rows[0], rows[0], (None, "a b c", "b"), (9003, "é ß", "b")]


@pytest.mark.parametrize("preference", [None, "liked"])
def test_each_source_comes_near_its_target(spark, texts, preference):
    table = spark.createDataFrame(texts, "doc_id long, text string, source string").withColumn("liked", F.expr("1 + doc_id % 2")).withColumn("place", F.lit("x")).withColumn("size", F.lit("x"))
    found = mix_sources(table.repartition(5), (5, 2, 1), most=3, preference=preference).collect()
    size = {(i, s): len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, s in texts}
    assert sorted((str(i), len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t, _ in texts) == sorted((str(r["doc_id"]), r["size"]) for r in found)
    sizes = defaultdict(int)
    for i, t, s in texts:
        sizes[s] += size[i, s]
    want = _targets(sizes, (5, 2, 1), 3)
    source = {i: s for i, _, s in texts}
    taken = defaultdict(int)
    for r in found:
        s = source[r["doc_id"]]
        assert r["source_size"] == sizes[s] and r["target"] == pytest.approx(want[s])
        assert 0 <= r["taken"] <= 3 * r["size"] and (r["size"] == 0 or r["taken"] % r["size"] == 0)
        taken[s] += r["taken"]
    if preference is None:
        for s, n in taken.items():
            assert abs(n - want[s]) <= max(0.02 * want[s], 30), (s, n, want[s])
    else:
        copies = [[r["taken"] / r["size"] for r in found if r["size"] and source[r["doc_id"]] == "a" and r["doc_id"] % 2 == odd] for odd in (0, 1)]
        assert sum(copies[1]) / len(copies[1]) > 1.5 * sum(copies[0]) / len(copies[0])
    again = mix_sources(table.repartition(3), (5, 2, 1), most=3, preference=preference).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_nothing_to_mix(spark, texts):
    table = spark.createDataFrame(texts, "doc_id long, text string, source string")
    assert mix_sources(table.where("false"), (1,)).count() == 0
    assert [r["taken"] for r in mix_sources(table.where("source = 'blank'"), (5, 2)).collect()] == [0, 0]
