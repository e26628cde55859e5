"""What users complain about, and places for them without it. Each public job takes (spark, data_dir)
and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grumble import session
from grumble.functions import columns as C
from grumble.functions import text as X
from grumble.operators import recommend as RC
from grumble.operators import relational as R
from grumble.operators import tastes as TA
from grumble.operators import topic_models as TM
from grumble.operators import topics as TP
from grumble.plans import feature_jobs as FJ
from grumble.plans import topic_jobs as TJ
from grumble.plans.review_jobs import RESTAURANT_REVIEWS_SQL, restaurant_reviews
from grumble.sources import store
from grumble.sources.tables import read_table

ACTIVE = C.DEFAULT_ACTIVE_TOPICS
#: About how many reviews a task counts the words of.
REVIEWS_IN_A_TASK = 20_000


def learn_user_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How typical each word is of a user's complaints: restaurant reviews under three stars against
    those of four and more. Written as a table of user features."""
    reviews = restaurant_reviews(spark, data_dir).where("stars < 3 or stars >= 4").select("user_id", "bad", "text")
    # More reviews make more tasks, not larger ones: a task holds every term of its users.
    tasks = -(-read_table(spark, data_dir, "reviews").count() // REVIEWS_IN_A_TASK) or 1
    tokens = reviews.repartition(tasks, "user_id").select("user_id", "bad", X.tokens(F.col("text"), None).alias("tokens"))
    return store.write_and_reload(spark, TA.typical_words(tokens), session.data_output_path(spark, data_dir, "features", "user_words"))


def profile_users_from_friends(spark: SparkSession, data_dir: str, active: Sequence[int] = ACTIVE, most: int = 3) -> DataFrame:
    """Topic profiles for users without complaints of their own, from the topics (stand-in) that most
    of their friends complain about, or most users if no friend does. Written as a table."""
    complaints = TP.stand_in_assigned(restaurant_reviews(spark, data_dir, only_bad=True)).where(F.col("topic").isin(*active))
    own = complaints.groupBy("user_id").agg(F.collect_set("topic").alias("topics"))
    profiles = TA.friends_topics(read_table(spark, data_dir, "reviewers"), store.snapshot(own, "own_topics"), active, most)
    return store.write_and_reload(spark, profiles, session.data_output_path(spark, data_dir, "profiles", "from_friends"))


def recommend_safe_places(
    spark: SparkSession, data_dir: str, most: int = 10, least_ratings: int = 12, active: Sequence[int] = ACTIVE,
) -> DataFrame:
    """For every user with more than ``least_ratings`` restaurant ratings, the open restaurants of
    their city with the highest predicted ratings, without those they have reviewed and those that
    draw the complaints they make.

    A user's city is the one where most of their ratings lie. Topics come from the saved topic model.
    The rating model is fitted on all ratings of these users and saved.
    """
    reviews = store.snapshot(restaurant_reviews(spark, data_dir).select("review_id", "user_id", "business_id", "stars"), "restaurant_ratings")
    restaurants = R.clean_venues(read_table(spark, data_dir, "venues")).where("is_restaurant").select(
        "business_id", "is_open", F.lower(F.trim("city")).alias("city"))
    ratings = store.snapshot(RC.active_ratings(reviews.where("stars is not null"), least_ratings), "active_ratings")
    cities = ratings.join(restaurants, "business_id").groupBy("user_id", "city").agg(F.count("*").alias("n")).groupBy("user_id").agg(
        F.min(F.struct(-F.col("n"), "city"))["city"].alias("city"))

    complaints = restaurant_reviews(spark, data_dir, only_bad=True).select(
        "user_id", "business_id", X.tokens(F.col("text")).alias("tokens"))
    assigned = store.snapshot(TM.assign_topics(TJ.load_topics(spark, data_dir), complaints, ["user_id", "business_id"]).where(
        F.col("topic").isin(*active)), "assigned_topics")
    factors = rating_factors(spark, data_dir, ratings)

    def described(rows: DataFrame, kind: str) -> DataFrame:
        key = f"{kind}_id"
        topics = assigned.groupBy(key).agg(F.bit_or(F.expr("shiftleft(1L, topic)")).alias("topics"))
        return rows.join(topics, key, "left").join(factors[kind].withColumnRenamed("id", key), key, "left").select(
            key, "city", F.coalesce("topics", F.lit(0).cast("bigint")).alias("topics"), F.col("features").alias("factors"))

    users = store.snapshot(described(cities, "user"), "users_to_serve")
    places = store.snapshot(described(restaurants.where("is_open = 1"), "business"), "open_places")
    return store.write_and_reload(
        spark, TA.safe_places(users, places, reviews, most), session.data_output_path(spark, data_dir, "results", "safe_places"))


def rating_factors(spark: SparkSession, data_dir: str, ratings: DataFrame) -> dict[str, DataFrame]:
    """Fit collaborative filtering on all ``ratings``, save the model, and return the factors (id,
    features) of users and businesses."""
    codes = FJ.encode_ids(spark, data_dir)
    code = lambda kind, name: codes.where(F.col("kind") == kind).select(F.col("id").alias(f"{kind}_id"), F.col("code").alias(name))
    coded = ratings.join(code("user", "user_code"), "user_id").join(code("business", "item_code"), "business_id")
    if coded.isEmpty():
        none = spark.createDataFrame([], "id string, features array<float>")
        return {"user": none, "business": none}
    model = RC.fit_als(coded)
    model.write().overwrite().save(session.data_output_path(spark, data_dir, "models", "als_all_ratings"))
    return {"user": RC.factor_table(model.userFactors, codes, "user"), "business": RC.factor_table(model.itemFactors, codes, "business")}


# --------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect); tests compare the jobs with it.

LEARN_USER_WORDS_SQL = f"""
WITH r AS (SELECT review_id, user_id, stars < 3 AS bad,
      list_filter(string_split(trim(lower(regexp_replace(regexp_replace(coalesce(text, ''), '<[^>]*>', ' ', 'g'), '[^A-Za-z]+', ' ', 'g'))), ' '), lambda w: w <> '') AS words
    FROM ({RESTAURANT_REVIEWS_SQL}) WHERE stars < 3 OR stars >= 4),
u AS (SELECT user_id, count(*) FILTER (bad) AS b, count(*) FILTER (NOT bad) AS g FROM r GROUP BY user_id HAVING b > 0 AND g > 0),
w AS (SELECT review_id, user_id, bad, unnest(words) AS word, unnest(list_prepend('', words[:-2])) AS previous FROM r WHERE len(words) > 0),
t AS (SELECT DISTINCT review_id, user_id, bad, CASE WHEN previous = 'not' THEN 'not ' || word ELSE word END AS term FROM w WHERE word <> 'not'),
n AS (SELECT user_id, term, count(*) FILTER (bad) AS n_bad, count(*) FILTER (NOT bad) AS n_good FROM t GROUP BY user_id, term)
SELECT user_id, term, n_bad, n_good, ln((n_bad + 0.5::DOUBLE) / (b + 1)) - ln((n_good + 0.5::DOUBLE) / (g + 1)) AS score
FROM n JOIN u USING (user_id)
"""

PROFILE_USERS_FROM_FRIENDS_SQL = f"""
WITH own AS (SELECT DISTINCT user_id, length(text) % 18 AS topic FROM ({RESTAURANT_REVIEWS_SQL})
    WHERE bad AND text IS NOT NULL AND length(text) % 18 NOT IN (6, 15)),
new AS (SELECT user_id, friends FROM reviewers WHERE user_id NOT IN (SELECT user_id FROM own)),
f AS (SELECT DISTINCT new.user_id, trim(x.friend) AS friend FROM new, unnest(string_split(friends, ',')) AS x(friend)),
k AS (SELECT f.user_id, friend, topic FROM f JOIN own ON own.user_id = friend),
n AS (SELECT user_id, topic, count(*) AS n FROM k GROUP BY user_id, topic),
near AS (SELECT user_id, list(topic::INTEGER ORDER BY n DESC, topic)[:3] AS topics FROM n GROUP BY user_id),
known AS (SELECT user_id, count(DISTINCT friend) AS n_friends FROM k GROUP BY user_id),
common AS (SELECT list(topic::INTEGER ORDER BY n DESC, topic)[:3] AS topics FROM (SELECT topic, count(*) AS n FROM own GROUP BY topic))
SELECT new.user_id, coalesce(n_friends, 0) AS n_friends, coalesce(near.topics, common.topics, []) AS topics,
       CASE WHEN n_friends IS NULL THEN 'all' ELSE 'friends' END AS source
FROM new LEFT JOIN near USING (user_id) LEFT JOIN known USING (user_id) CROSS JOIN common
"""
