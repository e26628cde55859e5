"""Visit histories, learnt visits and users' tastes on made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from grumble.operators import tastes, visits
from grumble.plans import visit_jobs
from grumble.sources.tables import read_table


def test_terms_after_not(spark):
    rows = spark.createDataFrame([(["not", "awful", "not", "not", "good"],), (["good", "good", "not"],), ([],)], "t array<string>")
    assert [x[0] for x in rows.select(tastes.negated_terms("t")).collect()] == [["not awful", "not good"], ["good"], []]


def test_same_day_and_other_users_are_not_known_before(spark):
    rows = [("a", "p", "2018-01-01", True, 1), ("a", "p", "2018-01-01", True, 2), ("b", "p", "2018-01-02", False, None),
            ("a", "q", "2018-01-03", True, None), ("a", "p", "2018-01-04", False, None)]
    got = visits.known_before(spark.createDataFrame(rows, "user_id string, business_id string, date string, bad boolean, topic int"))
    got = {(x.user_id, x.date): (x.user_visits, x.user_bad, x.business_visits, x.business_bad, x.shared_topics) for x in got.collect()}
    assert got == {("a", "2018-01-01"): (0, 0, 0, 0, 0), ("b", "2018-01-02"): (0, 0, 2, 2, 0),
                   ("a", "2018-01-03"): (2, 2, 0, 0, 0), ("a", "2018-01-04"): (3, 3, 3, 2, 2)}


def test_friends_are_counted_once_and_the_smaller_topic_wins(spark):
    reviewers = spark.createDataFrame(
        [("x", " a, b ,a,,x, ghost"), ("y", "None"), ("z", None), ("a", "b")], "user_id string, friends string")
    profiles = spark.createDataFrame([("a", [3, 1]), ("b", [3, 2]), ("c", [5]), ("d", [5]), ("e", [5])], "user_id string, topics array<int>")
    got = {x.user_id: tuple(x)[1:] for x in tastes.friends_topics(reviewers, profiles, range(18), 2).collect()}
    assert got == {"x": (2, [3, 1], "friends"), "y": (0, [5, 3], "all"), "z": (0, [5, 3], "all")}
    nobody = tastes.friends_topics(reviewers, profiles.limit(0), range(18)).collect()
    assert {tuple(x)[1:] for x in map(lambda x: (x[0], x[1], tuple(x[2]), x[3]), nobody)} == {(0, (), "all")}


@pytest.mark.parametrize("party", [tastes.PARTY, 3])
def test_safe_places_equal_a_plain_search(spark, monkeypatch, party):
    monkeypatch.setattr(tastes, "PARTY", party)
    rng = random.Random(8)
    factors = lambda: rng.choice([None, *[[rng.uniform(0, 2), rng.uniform(-1, 2)] for _ in range(5)]])
    described = lambda name, n, cities: [(f"{name}{i}", rng.choice(cities), rng.choice([0, 1, 2, 6]), factors()) for i in range(n)]
    users, places = described("u", 30, ["rome", "oslo", "closed"]), described("p", 25, ["rome", "oslo", "empty"])
    seen = {(rng.choice(users)[0], rng.choice(places)[0]) for _ in range(150)} | {("u0", "gone")}
    schema = "{} string, city string, topics long, factors array<double>"
    got = tastes.safe_places(
        spark.createDataFrame(users, schema.format("user_id")), spark.createDataFrame(places, schema.format("business_id")),
        spark.createDataFrame([*seen, *seen], "user_id string, business_id string"), 4).collect()
    got = {x.user_id: x for x in got}
    assert set(got) == {x[0] for x in users}
    for user, city, topics, taste in users:
        left = [p for p in places if p[1] == city and (user, p[0]) not in seen]
        good = [p for p in left if not p[2] & topics and p[3] and taste]
        rating = lambda p: taste[0] * p[3][0] + taste[1] * p[3][1]
        best = sorted(good, key=lambda p: (-rating(p), p[0]))[:4]
        row = got[user]
        assert (row.city, row.candidates, row.avoided) == (city, len(left), sum(p[2] & topics > 0 for p in left))
        assert row.places == [p[0] for p in best]
        assert row.predictions == pytest.approx([min(5, max(1, rating(p))) for p in best])


def test_later_reviews_do_not_change_what_is_learnt(spark, data_root, small_dir, tmp_path):
    for name in ("reviews", "venues"):
        table = read_table(spark, small_dir, name)
        if name == "reviews":
            late = F.col("date") >= "2017-06-01"
            table = table.withColumns({"stars": F.when(late, 6 - F.col("stars")).otherwise(F.col("stars")),
                                       "text": F.when(late, F.repeat(F.lit("late words "), 50)).otherwise(F.col("text"))})
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    before, after = ({x.review_id: x.p for x in visit_jobs.learn_bad_visits(spark, folder).collect()} for folder in (small_dir, str(tmp_path)))
    dates = {x.review_id: x.date for x in read_table(spark, small_dir, "reviews").collect()}
    early = [x for x in before if dates[x] <= "2017-06-01"]
    assert early and set(before) == set(after)
    assert [after[x] for x in early] == pytest.approx([before[x] for x in early])
    assert all(0 <= p <= 1 for p in before.values())


def test_visits_that_all_ended_alike_or_none(spark, small_dir):
    first = read_table(spark, small_dir, "reviews").agg(F.min("date")).first()[0]
    assert {x.p for x in visit_jobs.learn_bad_visits(spark, small_dir, until=first).collect()} == {None}
