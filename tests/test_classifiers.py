"""Trees grown by aggregation against plain Python, and the quality of the topic classifiers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from grumble.functions import columns as C
from grumble.operators import classify, features, running, trees
from grumble.plans import classify_jobs, feature_jobs, warning_jobs

CUTS = np.array([5, 1, 1, 0])


def every_row(rows, ensemble, own, seed):
    """Learn from each row once, outside the tree's fold."""
    used = (rows["fold"][:, None] != ensemble.fold[own]) * rows["weight"][:, None]
    return used * rows["label"][:, None], used


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    made = []
    for i in range(400):
        bins = [int(rng.integers(6)), int(rng.integers(2)), int(rng.integers(2)), 0]
        for target, label in enumerate([bins[0] >= 3 and bins[1] == 1, rng.random() < 0.3, False]):
            made.append((target, i, i % 5, float(label), 0.5, bins))
    return spark.createDataFrame(made, trees.ROW_SCHEMA).repartition(5).cache()


def plan(targets, fold=-1, draws=6, depth=3):
    return trees.Trees(np.array(targets), *(np.full(len(targets), x) for x in (fold, draws, depth)))


@pytest.mark.parametrize("fold", [-1, 2])
def test_each_cut_is_the_best_of_those_drawn(rows, fold):
    grown = trees.grow(rows, plan([0, 1, 2], fold), CUTS, learn=every_row, least=4.0, shrink=2.0)
    own = [x for x in rows.collect() if x.fold != fold]
    mean = lambda group: sum(x.label * x.weight for x in group) / sum(x.weight for x in group)
    weight = lambda group: sum(x.weight for x in group)
    side = lambda group: sum(x.label * x.weight for x in group) ** 2 / (weight(group) + 2)

    def check(node, group, depth, pulled):
        assert grown.value[node] == pytest.approx(pulled, abs=1e-6)
        feature, cut = trees._drawn(grown, np.array([node]), CUTS, 179)
        gains = []
        for f, c in zip(feature[0].tolist(), cut[0].tolist()):
            sides = [x for x in group if x.bins[f] < c], [x for x in group if x.bins[f] >= c]
            if min(map(weight, sides)) >= 4:
                gains.append((side(sides[0]) + side(sides[1]) - side(group), f, c))
        if grown.child[node] == node:
            assert depth == 3 or max(gains, default=(0,))[0] < 1e-6
            return
        f, c = int(grown.feature[node]), int(grown.cut[node])
        assert next(g for g, *x in gains if x == [f, c]) == pytest.approx(max(gains)[0])
        for i, part in enumerate(([x for x in group if x.bins[f] < c], [x for x in group if x.bins[f] >= c])):
            value = (sum(x.label * x.weight for x in part) + 2 * pulled) / (weight(part) + 2)
            check(grown.child[node] + i, part, depth + 1, value)

    for target in range(3):
        group = [x for x in own if x.target == target]
        check(target, group, 0, mean(group))
    assert grown.child[2] == 2 and grown.value[2] == 0  # a label that never occurs


def test_trees_repeat_and_return_from_disk(spark, rows, tmp_path):
    whole = [0] * 30 + [1] * 30
    grown, again = (trees.grow(x, plan(whole), CUTS) for x in (rows, rows.repartition(2)))
    trees.save(spark, grown, str(tmp_path / "model"))
    loaded = trees.load(spark, str(tmp_path / "model"))
    one_each = rows.where("target = 0").select(F.col("key").cast("string").alias("id"), "bins", "label")
    scores = [sorted(map(tuple, trees.predict(one_each, x).collect())) for x in (grown, again, loaded)]
    assert scores[0] == scores[1] == scores[2] and len(scores[0]) == 800
    label = {x.id: x.label for x in one_each.collect()}
    right = [(p > 0.5) == bool(label[key]) for key, target, p in scores[0] if target == 0]
    assert sum(right) / len(right) > 0.95


@pytest.mark.parametrize("validate", [
    lambda rows: trees.cross_validate_forest(rows, CUTS, [0, 1], 5, (1, 3), (2, 6), 10),
    lambda rows: trees.cross_validate_boosted(rows.withColumn("weight", F.lit(1.0)), CUTS, [0, 1], 5, (1, 3), (0.5, 1.0), 6),
])
def test_validation_tells_what_can_be_learnt(rows, validate):
    losses = {(x.target, x.depth, x.setting): x.mean_log_loss for x in validate(rows.where("target < 2")).collect()}
    assert len(losses) == 8
    share = rows.where("target = 0").agg(F.avg("label")).first()[0]
    plain = -share * math.log(share) - (1 - share) * math.log(1 - share)
    assert min(v for k, v in losses.items() if k[0] == 0) < plain / 2
    assert min(v for k, v in losses.items() if k[0] == 1) > 0.5  # labels without a pattern


def test_only_what_can_be_learnt_beats_bare_roots_beyond_doubt(rows):
    found = trees.cross_validate_forest(rows, CUTS, [0, 1], 5, (0, 1, 3), (2, 6), 10, weighted=True).collect()
    assert all(x.gain == 0 for x in found if x.depth == 0)
    assert {x.target for x in found if x.gain > 2 * x.doubt} == {0}


def test_grown_forests_stay_in_a_table(rows):
    grown = trees.grow_forest(rows, plan([0] * 25 + [1] * 25), CUTS)
    assert sorted((x.target, x.trees) for x in grown.collect()) == [(0, 5), (0, 20), (1, 5), (1, 20)]


def test_forests_in_tasks_equal_those_grown_by_level(rows, monkeypatch):
    rows = rows.where("target < 2")

    def results():
        whole = plan([0] * 25 + [1] * 25, depth=4)
        one_each = rows.where("target = 0").select(F.col("key").cast("string").alias("id"), "bins")
        p = {(x.id, x.target): x.p for x in trees.predict(one_each, trees.grow_forest(rows, whole, CUTS)).collect()}
        losses = [trees.cross_validate_forest(rows, CUTS, [0, 1], 5, (0, 1, 3), (2, 6), 7, weighted=True),
                  trees.cross_validate_boosted(rows, CUTS, [0, 1], 5, (1, 3), (0.5, 1.0), 4)]
        return [p, *({(x.target, x.depth, x.setting): x.mean_log_loss for x in found.collect()} for found in losses)]

    in_tasks = results()
    with monkeypatch.context() as patched:
        patched.setattr(trees, "grow", None)  # no level was exchanged
        assert results() == [pytest.approx(x, abs=1e-12) for x in in_tasks]
    monkeypatch.setattr(trees, "HELD", 100)
    assert results() == [pytest.approx(x, abs=1e-9) for x in in_tasks]


def test_only_the_smaller_side_of_a_cut_is_summed(monkeypatch):
    rng, seen = np.random.default_rng(4), []
    bins = (rng.random((2000, 8)) < 0.1).astype(np.uint8)
    whole = {"key": np.arange(2000), "fold": np.zeros(2000, int), "weight": np.ones(2000), "bins": bins,
             "label": (rng.random(2000) < 0.05 + 0.1 * bins.sum(axis=1)).astype(float)}
    sums = trees.Columns.sums
    monkeypatch.setattr(trees.Columns, "sums", lambda self, x, rows, *groups: seen.append(len(rows)) or sums(self, x, rows, *groups))
    grown = plan([0], draws=8, depth=6)
    grown.value[:] = whole["label"].mean()
    nodes = trees._forest(whole, np.array([0]), grown, np.ones(8, int), 1)
    assert len(nodes["node"]) > 10 and 0 < max(seen) <= 1000


def test_missing_attributes_exceed_no_cut_point(spark):
    rows = spark.createDataFrame(
        [(None, True, 3.5, 2, 0.1, [0, 1]), (4, False, 5.0, None, 9.0, [1, 0])],
        "price int, rest_isna boolean, stars double, num_of_categ int, st_over_am double, category_flags array<int>")
    found = rows.select(classify.bins([[1, 2], [0], [3, 3.5, 4], [1], []]).alias("x")).collect()
    assert [x.x for x in found] == [[0, 1, 1, 1, 0, 0, 1], [2, 0, 3, 0, 0, 1, 0]]


def test_running_sums(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(i, None if i % 7 == 0 else i % 3, int(rng.integers(50)), int(rng.integers(9))) for i in range(500)]
    frame = spark.createDataFrame(rows, "id int, team int, at int, n int")
    for by in ([], ["team"]):
        for x in running.running_sums(frame, ["n"], ["at", "id"], by).collect():
            assert x.n_before == sum(n for i, team, at, n in rows if (at, i) < (x["at"], x.id) and (not by or team == x.team))
    assert running.running_sums(frame.limit(0), ["n"], ["at"]).collect() == []


def log_loss(rows, p):
    return sum(x.weight * -math.log(min(max(p(x) if x.label else 1 - p(x), 1e-15), 1 - 1e-15)) for x in rows) / sum(x.weight for x in rows)


def test_topic_classifiers_beat_the_shares(spark, data_root):
    data = f"{data_root}/sf0.01"
    matrix = feature_jobs._matrix(spark, data)
    scored = classify_jobs.train_classifiers(spark, data, matrix, "tested", trees=200).collect()
    labels = features.topic_labels_long(matrix, C.DEFAULT_ACTIVE_TOPICS)
    train = labels.where(C.hash_bucket("classifier", "business_id") < 670).groupBy("topic").agg(F.avg(F.col("label").cast("int")))
    share, weights = dict(map(tuple, train.collect())), {x.topic: x for x in features.class_weights(matrix, C.DEFAULT_ACTIVE_TOPICS).collect()}

    def constant(x):
        positive, negative = weights[x.topic].w1 * share[x.topic], weights[x.topic].w0 * (1 - share[x.topic])
        return positive / (positive + negative)

    assert all(0 <= x.p <= 1 for x in scored)
    assert log_loss(scored, lambda x: x.p) <= log_loss(scored, constant)


def test_warnings_from_saved_models(spark, small_dir):
    warning_jobs.train_warnings(spark, small_dir, trees=20)
    warned = warning_jobs.warn_from_profiles(spark, small_dir).collect()
    assert warned and all(x.bad == bool(x.reasons) for x in warned)
    probabilities = [sorted(map(tuple, classify_jobs.score_businesses(spark, small_dir, warning_jobs.CLASSIFIERS).collect())) for _ in "ab"]
    assert probabilities[0] == probabilities[1]
