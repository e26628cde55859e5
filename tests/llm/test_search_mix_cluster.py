"""Ranked search, source mixing and centroid clustering against plain versions of the same rules,
on small made-up rows."""

import collections
import hashlib
import heapq
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from grumble.llm import centroids, mixing, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top=10):
    """All scores by the formula, in exact whole numbers."""
    own = [(key, collections.Counter(terms(text))) for key, text in docs]
    held = collections.Counter(t for _, x in own for t in x)
    n, words = sum(bool(x) for _, x in own), sum(x.total() for _, x in own)
    for item, text in items:
        scores = []
        for key, x in own:
            norm = 10 + 90 * x.total() * n // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * x[t] // (1000 * x[t] + 8 * norm))
                        for t in set(terms(text)))
            scores += [(-score, key is None, key)] if score > 0 else []
        yield from ((item, i + 1, key, -score) for i, (score, _, key) in enumerate(sorted(scores)[:top]))


@pytest.fixture
def searched():
    rng = random.Random(6)
    names = ["ab", "AB", "é", "É", "a1", "x", "the", "日本", "b", "c3po", "q"]
    text = lambda n: "".join(rng.choice(names) + rng.choice([" ", ".", "  ", "\n", "-", "\0"]) for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 40]))) for i in range(150)]
    docs += [(200 + i, docs[3][1]) for i in range(30)]  # copies: equal scores
    docs += [(7, docs[7][1]), (None, "ab q q"), (300, None), (301, ""), (302, " .,;"), (303, "the " * 30_000 + "c3po")]
    items = [(1, "AB the c3po c3po"), (2, "É!"), (3, None), (4, ""), (5, "absent"), (6, "ab-é x 日本"), (7, "the")]
    return docs, items


@pytest.mark.parametrize("scores", [search.SCORES, 40])
def test_search_equals_the_formula(spark, searched, scores, monkeypatch):
    docs, items = searched
    monkeypatch.setattr(search, "SCORES", scores)
    frame = spark.createDataFrame([(*x, "other") for x in docs], "id long, text string, rank string").repartition(4)
    found = search.search(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=lambda x: x[:2]) == list(ranked(docs, items))


def test_search_in_blocks_of_items(spark, searched, monkeypatch):
    docs, items = searched
    monkeypatch.setattr(search, "BLOCK_BYTES", 15)
    found = search.search(spark.createDataFrame(docs, "id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 3)
    assert sorted(map(tuple, found.collect()), key=lambda x: x[:2]) == list(ranked(docs, items, 3))


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "ab")]), ([(1, "ab")], []), ([(1, "ab")], [(1, None), (None, "-")])])
def test_search_of_nothing(spark, docs, items):
    found = search.search(spark.createDataFrame(docs, "id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert found.collect() == [] and found.columns == ["item_id", "rank", "id", "score"]


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(1)
    mixes = [[rng.choice([0, 1, 1, 2, 7, rng.random() * 90]) for _ in range(rng.randint(1, 30))] for _ in range(40)]
    rows, expected = [], {}
    for mix, weights in enumerate(mixes):
        seats = rng.choice([0, 1, 5, 100, 2000])
        rows += [(mix, i, float(w), seats) for i, w in enumerate(weights)]
        queue = [(-w, i, 1) for i, w in enumerate(weights) if w]
        heapq.heapify(queue)
        for _ in range(seats if queue else 0):
            _, i, k = queue[0]
            expected[mix, i] = expected.get((mix, i), 0) + 1
            heapq.heapreplace(queue, (-weights[i] / (k + 2), i, k + 2))
    won = mixing.apportion(spark.createDataFrame(rows, "mix long, party long, weight double, seats long")).collect()
    assert {(x.mix, x.party): x.won for x in won if x.won} == expected


def shared(sizes, most=3):
    """Targets by cutting and sharing again until no target is above its limit."""
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight, limit = {x: 1 + i % 3 for i, x in enumerate(names)}, {x: most * sizes[x] for x in names}
    free, target = set(names), {}
    while free:
        left = sum(sizes.values()) - sum(target.values())
        part = {x: left * weight[x] / sum(weight[y] for y in free) for x in free}
        over = {x for x in free if part[x] > limit[x]}
        target |= {x: limit[x] for x in over} if over else part
        free = free - over if over else set()
    return target


def test_mix_comes_to_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD", 8)
    rng = random.Random(3)
    sources = {"a": 3, "B": 40, "é": 300, None: 60, "b": 2000, "": 25}
    rows = [(i, "w\t" * rng.randint(0, 60), s, "x") for s, n in sources.items() for i in range(n)]
    rows += [(5000, None, "a", "x"), (5000, None, "a", "x"), (None, "one two", "a", "x"), (5001, "word " * 20_000, "b", "x"), (5002, " ", "empty", "x")]
    schema = "id long, text string, source string, size string"
    found = mixing.mix_sources(spark.createDataFrame(rows, schema).repartition(3)).collect()
    again = mixing.mix_sources(spark.createDataFrame(rows[::-1], schema).repartition(2)).collect()
    key = lambda x: repr(x)
    assert sorted(found, key=key) == sorted(again, key=key) and len(found) == len(rows)
    assert all(0 <= x.taken <= 3 * x.size for x in found)
    sizes, taken = collections.Counter(), collections.Counter()
    for x in found:
        sizes[x.source] += x.size
        taken[x.source] += x.taken
    expected = shared(sizes)
    for x in found:
        assert (x.source_size, x.target) == (sizes[x.source], pytest.approx(expected[x.source]))
        assert abs(taken[x.source] - x.target) <= 4 * mixing.BLOCK


def test_mix_of_nothing(spark):
    rows = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "id long, text string, source string")
    assert mixing.mix_sources(rows.limit(0)).collect() == []
    assert sorted((x.id, x.size, x.target, x.taken) for x in mixing.mix_sources(rows).collect()) == [(1, 0, 0, 0), (2, 0, 0, 0)]


def clustered(vectors, k, rounds):
    """(id, cluster, distance) and the last centroids, comparing every vector with all centroids."""
    rows = [(key, [math.floor(64 * x) for x in v]) for key, v in vectors]
    first = sorted((x for x in rows if x[0] is not None), key=lambda x: hashlib.sha256(f"1:{x[0]}".encode()).hexdigest())
    means = [v for _, v in first[:k]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for last in [False] * rounds + [True]:
        found = [(key, v, min(range(len(means)), key=lambda i: (apart(v, means[i]), i))) for key, v in rows]
        for i in range(len(means) if not last else 0):
            own = [v for _, v, c in found if c == i]
            means[i] = [sum(x) // len(own) for x in zip(*own)] if own else means[i]
    return [(key, c, apart(v, means[c])) for key, v, c in found], means


def test_clusters_equal_all_distances(spark):
    rng = random.Random(9)
    rows = [(i, [float(rng.randint(-2, 2)) / 64 for _ in range(4)]) for i in range(300)]  # many ties
    rows += [(400, [1e5, -1e5, 3.3, -0.01]), (401, rows[0][1]), (None, rows[1][1])]
    odd = [(500, None), (501, []), (502, [0.0] * 3), (503, [None, 0.0, 0.0, 0.0]), (504, [math.nan] * 4), (505, [math.inf] * 4), (506, [1e300] * 4)]
    frame = spark.createDataFrame([(*x, 1) for x in rows + odd], "id long, vector array<double>, cluster int").repartition(3)
    found = centroids.cluster_vectors(frame, k=7, size=4).collect()
    expected, means = clustered(rows, 7, 3)
    assert sorted(((x.id, x.cluster, x.distance) for x in found), key=repr) == sorted(expected, key=repr)
    for x in found:
        assert x.inertia == sum(d for _, _, d in expected)
        assert x.cluster_inertia == sum(d for _, c, d in expected if c == x.cluster)
        assert x.centroid_sha256 == hashlib.sha256(",".join(map(str, means[x.cluster])).encode()).hexdigest()


def test_clusters_of_few_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "id long, vector array<float>")
    assert sorted((x.id, x.cluster, x.distance) for x in centroids.cluster_vectors(rows, size=2).collect()) == [(1, 0, 0), (2, 0, 0)]
    nothing = centroids.cluster_vectors(rows.where(F.lit(False)), size=2)
    assert nothing.collect() == [] and "centroid_sha256" in nothing.columns
