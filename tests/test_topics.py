"""Topic operators against brute-force Python on small hand-made tables with odd rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from grumble.operators import evaluate as E
from grumble.operators import topics as TP


def _vectors(seed=7, n_docs=40, terms=("a", "b", "c", "d", "e"), k=4):
    rnd = random.Random(seed)
    weights = []
    for d in range(n_docs):
        for t in terms:
            if rnd.random() < 0.4:
                weights.append((f"r{d:02d}", t, float(rnd.choice([0.0, 0.5, 1.0, 2.5]))))
    assigned = [(f"r{d:02d}", rnd.randrange(k)) for d in range(n_docs)]
    return weights, assigned, list(terms)


def _dense(weights, docs, terms):
    x = {d: np.zeros(len(terms)) for d in docs}
    for d, t, w in weights:
        x[d][terms.index(t)] += w
    return x


def test_nearest_centroid_matches_brute_force(spark):
    weights, assigned, terms = _vectors()
    docs = [d for d, _ in assigned] + ["empty-doc"]
    w_df = spark.createDataFrame(weights, "review_id string, term string, weight double")
    a_df = spark.createDataFrame(assigned, "review_id string, topic int")
    cents = TP.topic_centroids(w_df, a_df)
    got = {r["review_id"]: (r["topic"], r["distance"]) for r in TP.nearest_centroid(
        spark.createDataFrame([(d,) for d in docs], "review_id string"), w_df, cents).collect()}
    x = _dense(weights, docs, terms)
    topics = sorted({t for _, t in assigned})
    c = {t: np.mean([x[d] for d, tt in assigned if tt == t], axis=0) for t in topics}
    for d in docs:
        dist = [(float(np.linalg.norm(x[d] - c[t])), t) for t in topics]
        best = min(dist, key=lambda p: (round(p[0], 9), p[1]))
        assert got[d][0] == best[1]
        assert got[d][1] == pytest.approx(best[0], abs=1e-9)


def test_silhouette_matches_brute_force(spark):
    weights, assigned, terms = _vectors(seed=3, n_docs=30, k=3)
    assigned.append(("alone", 9))
    w_df = spark.createDataFrame(weights, "review_id string, term string, weight double")
    a_df = spark.createDataFrame(assigned, "review_id string, topic int")
    got = TP.squared_euclidean_silhouette(w_df, a_df).first()
    x = _dense(weights, [d for d, _ in assigned], terms)
    lab = dict(assigned)
    s = []
    for i, ti in assigned:
        own = [j for j, tj in assigned if tj == ti and j != i]
        if not own:
            s.append(0.0)
            continue
        a = np.mean([np.sum((x[i] - x[j]) ** 2) for j in own])
        b = min(np.mean([np.sum((x[i] - x[j]) ** 2) for j, tj in assigned if tj == t])
                for t in set(lab.values()) if t != ti)
        s.append(0.0 if a == 0 and b == 0 else (b - a) / max(a, b))
    assert got["n_points"] == len(assigned)
    assert got["silhouette"] == pytest.approx(float(np.mean(s)), abs=1e-9)


def test_leave_pair_out_ignores_own_review(spark):
    # Hand-made reviews: u1 wrote the only topic-3 review of b1; u2 gave b1 topic 5 and u1
    # wrote topic 5 elsewhere.
    restaurant = spark.createDataFrame([
        ("x1", "u1", "b1", 2.0), ("x2", "u2", "b1", 2.0), ("x3", "u1", "b2", 4.0),
        ("x4", "u3", "b3", 3.5),
    ], "review_id string, user_id string, business_id string, rating double")
    assigned = spark.createDataFrame([
        ("x1", "u1", "b1", 3), ("x2", "u2", "b1", 5), ("x3", "u1", "b2", 5),
    ], "review_id string, user_id string, business_id string, topic int")
    got = {r[0]: (r[1], r[2]) for r in TP.leave_pair_out(restaurant, assigned).collect()}
    assert got["x1"] == (1, 2.0)      # topic 5: b1 from u2, u1 from b2
    assert got["x2"] == (0, 2.0)      # u2 has no topic outside b1
    assert got["x3"] == (0, 4.0)      # b2 has topics only from u1
    assert got["x4"] == (0, 3.5)


def test_overlap_worked_case(spark):
    restaurant = spark.createDataFrame(
        [("e1", "u", "b", 2, 3.0)], "review_id string, user_id string, business_id string, stars bigint, rating double")
    profiles = spark.createDataFrame(
        [("user", "u", [1, 3, 8]), ("business", "b", [3, 8, 9])], "kind string, id string, topics array<int>")
    none = spark.createDataFrame([], "review_id string")
    row = TP.overlap_scores(restaurant, none, profiles).first()
    assert row["similar"] == 2 and row["pred"] and row["act"] and not row["base"]


def test_roc_auc_matches_pairs(spark):
    rnd = random.Random(1)
    rows = [(rnd.random() < 0.4, round(rnd.random(), 1)) for _ in range(200)]
    df = spark.createDataFrame(rows, "label boolean, score double")
    got = E.roc_auc(E.score_counts(df, F.col("label"), F.col("score"))).first()
    pos = [s for l, s in rows if l]
    neg = [s for l, s in rows if not l]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    assert got["auc"] == pytest.approx(wins / (len(pos) * len(neg)))


def test_vocabulary_tie_break_and_min_df(spark):
    docs = spark.createDataFrame([
        ("d1", ["b", "a", "a"]), ("d2", ["a", "b"]), ("d3", ["c"]), ("d4", []),
    ], "review_id string, tokens array<string>")
    vocab = TP.build_vocabulary(TP.document_terms(docs), min_df=2, size=5)
    assert [tuple(r) for r in vocab.orderBy("index").collect()] == [("a", 0, 2, 3), ("b", 1, 2, 2)]


def test_vocabulary_counts_no_terms_per_document(spark):
    docs = spark.createDataFrame([
        ("d1", ["b", "a", "a"]), ("d2", ["a", "b"]), ("d3", ["c"]), ("d4", []), ("d5", None),
    ], "review_id string, tokens array<string>")
    totals = TP.term_totals(docs)
    assert sorted(map(tuple, totals.collect())) == [("a", 2, 3), ("b", 2, 2), ("c", 1, 1)]
    assert [tuple(r) for r in TP.most_frequent(totals, 2, 5).orderBy("index").collect()] == [("a", 0, 2, 3), ("b", 1, 2, 2)]
    assert "Aggregate [review_id" not in totals._jdf.queryExecution().optimizedPlan().toString()
