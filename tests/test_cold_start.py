"""Similar places and borrowed factors against plain loops over all pairs, on made-up rows."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from grumble.operators import evaluate, relational, running
from grumble.sources import store

SCHEMA = "id string, city string, labels array<string>, stars double, price int, review_count long"


def places(rng, name, n):
    labels = ["Pizza", "Bars", "Restaurants", "Thai", "", "pizza"]
    return [(f"{name}{i}", rng.choice(["Rome", " rome ", "ROME", "Oslo", "", None, "  "]),
             rng.choice([None, [], [rng.choice(labels) for _ in range(rng.randint(1, 4))]]),
             rng.choice([None, 1.0, 3.5, 5.0]), rng.choice([None, 1, 4]), rng.choice([None, 0, 3, 40])) for i in range(n)]


def score(a, b):
    """The score of a cold and a warm place, or None if they may not be compared."""
    city = lambda x: (x[1] or "").strip().lower()
    first, second = set(a[2] or []), set(b[2] or [])
    if not (city(a) and city(a) == city(b) or (first & second) - {"Restaurants"}):
        return None
    per_review = lambda x: x[3] / x[5] if x[3] is not None and x[5] else None
    gap = lambda x, y, scale: 0 if x is None or y is None else abs(x - y) / scale
    same = len(first & second) / len(first | second) if first | second else 0
    return 2 * same + gap(a[3], b[3], 4) + gap(per_review(a), per_review(b), 2) + gap(a[4], b[4], 3)


def test_percentiles_equal_numpy(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, 1.0, rng.random(), 7.5])) for _ in range(400)] + [("one", 3.0), ("none", None)]
    frame = spark.createDataFrame(rows, "team string, x double").repartition(3)
    groups = {t: [x for team, x in rows if team == t and x is not None] for t in ("a", "b", None, "one")}
    found = running.interpolated_percentile(frame, "x", 0.985, ["team"]).collect()
    assert {x.team: x.percentile for x in found} == {t: pytest.approx(np.quantile(x, 0.985)) for t, x in groups.items()}
    whole = running.interpolated_percentile(frame, "x", [0.0, 0.25, 1.0]).collect()
    assert {x.share: x.percentile for x in whole} == {
        q: pytest.approx(np.quantile([x for _, x in rows if x is not None], q)) for q in (0.0, 0.25, 1.0)}


def test_interrupted_first_write_is_written_anew(spark, tmp_path):
    path = str(tmp_path / "collection")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, x string")
    rows.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)  # as if it had stopped halfway
    for _ in range(2):
        assert sorted(map(tuple, store.insert_if_absent(spark, rows, "id", path).collect())) == [(1, "a"), (2, "b")]


def test_ranked_sums_over_many_distinct_scores(spark):
    """ROC points, their area and quartiles of continuous scores, against sorting them all."""
    rng = np.random.default_rng(1)
    score, label = rng.random(20_000).round(5), rng.random(20_000) < 0.3
    frame = spark.createDataFrame(list(zip(score.tolist(), label.tolist())), "score double, label boolean")
    counts = evaluate.score_counts(frame, F.col("label"), F.col("score"))
    points = {x.score: (x.tpr, x.fpr) for x in evaluate.roc_points(counts).collect()}
    positive, negative = np.sort(score[label]), np.sort(score[~label])
    assert len(points) == len(set(score))
    for s, rates in [*points.items()][::50]:
        assert rates == pytest.approx([1 - np.searchsorted(x, s) / len(x) for x in (positive, negative)])
    wins = (np.searchsorted(negative, positive) + np.searchsorted(negative, positive, "right")).sum() / 2
    assert evaluate.roc_auc(counts).first().auc == pytest.approx(wins / len(positive) / len(negative))
    profile = relational.column_profile(frame, ["score"]).first()
    assert [profile.p25, profile.p50, profile.p75] == pytest.approx(np.quantile(score, [0.25, 0.5, 0.75]))
