"""What users complain about: their own words, their friends' topics, and places without them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def negated_terms(tokens: str) -> Column:
    """The distinct terms of a token list: each token but 'not', led by 'not ' if it follows one."""
    words = F.transform(F.col(tokens), lambda word, i: F.when(word == "not", None).when(
        (i > 0) & (F.get(F.col(tokens), i - 1) == "not"), F.concat(F.lit("not "), word)).otherwise(word))
    return F.array_distinct(F.array_compact(words))


def typical_words(reviews: DataFrame) -> DataFrame:
    """(user_id, term, n_bad, n_good, score): how much more often each user's bad reviews use a term
    than their good ones, for users with both kinds.

    ``reviews`` has user_id, bad and tokens. With B bad and G good reviews, the score is
    ln((n_bad + 0.5) / (B + 1)) - ln((n_good + 0.5) / (G + 1)).
    """
    users = reviews.groupBy("user_id").agg(F.count_if("bad").alias("b"), F.count_if(~F.col("bad")).alias("g")).where("b > 0 and g > 0")
    terms = reviews.select("user_id", "bad", F.explode(negated_terms("tokens")).alias("term")).groupBy("user_id", "term").agg(
        F.count_if("bad").alias("n_bad"), F.count_if(~F.col("bad")).alias("n_good"))
    rate = lambda n, total: F.log((F.col(n) + 0.5) / (F.col(total) + 1))
    return terms.join(users, "user_id").select(
        "user_id", "term", "n_bad", "n_good", (rate("n_bad", "b") - rate("n_good", "g")).alias("score"))


def _most_frequent(active: Sequence[int], most: int) -> Column:
    """The topics that most rows have in ``topics``, ties by the smaller topic."""
    counts = F.array(*(F.struct((-F.count_if(F.array_contains("topics", t))).alias("n"), F.lit(int(t)).alias("topic")) for t in active))
    return F.transform(F.slice(F.array_sort(F.filter(counts, lambda x: x["n"] < 0)), 1, most), lambda x: x["topic"])


def friends_topics(reviewers: DataFrame, profiles: DataFrame, active: Sequence[int], most: int = 3) -> DataFrame:
    """(user_id, n_friends, topics, source) of each user who isn't in ``profiles`` (user_id, topics).

    The topics are the ``most`` common ones among the friends with a profile (``n_friends``), or
    among all profiles if there is no such friend. ``friends`` lists ids between commas.
    """
    new = reviewers.select("user_id", "friends").join(profiles.select("user_id"), "user_id", "left_anti")
    friends = F.array_distinct(F.transform(F.split("friends", ","), lambda x: F.trim(x)))
    listed = new.select(F.col("user_id").alias("new"), F.explode(friends).alias("user_id"))
    from_friends = listed.join(profiles, "user_id").groupBy(F.col("new").alias("user_id")).agg(
        F.count("*").alias("n_friends"), _most_frequent(active, most).alias("topics"))
    everyone = profiles.agg(_most_frequent(active, most).alias("common"))
    return new.select("user_id").join(from_friends, "user_id", "left").crossJoin(F.broadcast(everyone)).select(
        "user_id", F.coalesce("n_friends", F.lit(0)).alias("n_friends"), F.coalesce("topics", "common").alias("topics"),
        F.when(F.col("n_friends").isNull(), "all").otherwise("friends").alias("source"))


#: Predicted ratings held at once in a task, and users of a city who are served together.
SCORES, PARTY = 1 << 22, 20_000


def _safe_places(users: pd.DataFrame, places: pd.DataFrame, most: int) -> pd.DataFrame:
    """The best places of one city for some of its users."""
    places = places.sort_values("business_id", ignore_index=True)
    ids, topics = places["business_id"].to_numpy(), places["topics"].to_numpy(np.int64)
    width = max((len(x) for x in [*places["factors"], *users["factors"]] if x is not None), default=0)
    known = lambda rows: np.array([x is not None for x in rows], bool)
    table = lambda rows: np.array([np.zeros(width) if x is None else x for x in rows], np.float64).reshape(len(rows), width)
    factors, out = table(places["factors"]), []
    for low in range(0, len(users), step := max(1, SCORES // max(1, len(places)))):
        some = users.iloc[low : low + step]
        left = np.ones((len(some), len(places)), bool)
        for row, visited in enumerate(some["visited"]):
            left[row, np.searchsorted(ids, visited)] = False
        shared = left & ((some["topics"].to_numpy(np.int64)[:, None] & topics) != 0)
        fit = left & ~shared & known(places["factors"]) & known(some["factors"])[:, None]
        ratings = np.where(fit, table(some["factors"]) @ factors.T, -np.inf)
        best = [x[fit[row, x]] for row, x in enumerate(np.argsort(-ratings, axis=1, kind="stable")[:, :most])]
        out.append(pd.DataFrame({
            "user_id": some["user_id"].to_numpy(), "city": some["city"].to_numpy(),
            "candidates": left.sum(axis=1), "avoided": shared.sum(axis=1), "places": [ids[x].tolist() for x in best],
            "predictions": [np.clip(ratings[row, x], 1, 5).tolist() for row, x in enumerate(best)]}))
    return pd.concat(out) if out else pd.DataFrame(columns=["user_id", "city", "candidates", "avoided", "places", "predictions"])


def safe_places(users: DataFrame, places: DataFrame, visits: DataFrame, most: int = 10) -> DataFrame:
    """For each user, the ``most`` places of their city with the highest predicted rating, among
    those they have not visited and that share no topic with them.

    ``users`` has user_id, city, topics (a bit for each) and factors; ``places`` the same with
    business_id; ``visits`` has user_id and business_id. Null factors predict nothing. Also returned:
    how many places of the city the user has not visited (``candidates``), and how many of these
    share a topic (``avoided``). Ratings are a product of two small matrices: a city's places and up
    to about ``PARTY`` of its users, so only a city's places must fit into a task.
    """
    at = lambda table, key: table.select(key, "city")
    visited = visits.select("user_id", "business_id").distinct().join(at(users, "user_id"), "user_id").join(
        at(places, "business_id"), ["business_id", "city"]).groupBy("user_id").agg(F.collect_list("business_id").alias("visited"))
    parties = users.groupBy("city").agg(F.ceil(F.count("*") / PARTY).alias("parties"))
    dealt = users.join(visited, "user_id", "left").join(parties, "city").withColumns({
        "visited": F.coalesce("visited", F.array().cast("array<string>")), "party": F.pmod(F.xxhash64("user_id"), "parties")})
    offered = places.join(parties, "city").withColumn("party", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parties") - 1)))
    return dealt.drop("parties").groupBy("city", "party").cogroup(offered.drop("parties").groupBy("city", "party")).applyInPandas(
        lambda a, b: _safe_places(a, b, most),
        "user_id string, city string, candidates long, avoided long, places array<string>, predictions array<double>")
