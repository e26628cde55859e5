"""Restaurant visits in the order of time: what was known before each, what it tells about the
visit, and places in decline. Each public job takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grumble import session
from grumble.functions import columns as C
from grumble.functions import text as X
from grumble.operators import evaluate as E
from grumble.operators import relational as R
from grumble.operators import topic_models as TM
from grumble.operators import visits as V
from grumble.plans import feature_jobs as FJ
from grumble.plans.review_jobs import RESTAURANT_REVIEWS_SQL
from grumble.sources import store
from grumble.sources.tables import read_table


def _visits(spark, data_dir):
    """Rated reviews of restaurants with their dates."""
    reviews, venues = read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "venues")
    return R.restaurant_reviews(reviews.where("stars is not null"), venues, also=["date"])


def features_at_visit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about the user and the business of each restaurant visit before its day, with
    stand-in topics, so that models can be trained without looking ahead. Written as a table."""
    visits = _visits(spark, data_dir).select(
        "review_id", "user_id", "business_id", "date", "bad", C.stand_in_topic("text").alias("topic"))
    features = V.known_before(store.snapshot(visits, "visits")).select(
        "review_id", "date", "user_visits", "user_bad", "business_visits", "business_bad", "shared_topics")
    return store.write_and_reload(spark, features, session.data_output_path(spark, data_dir, "features", "visits"))


def find_declining_places(spark: SparkSession, data_dir: str, since: str = "2018-01-01", alpha: float = 0.05) -> DataFrame:
    """Restaurants with visits before and after the date ``since``, and whether the later ones turned
    bad significantly more often. Places are tested one by one, without a correction for their number."""
    names = read_table(spark, data_dir, "venues").select("business_id", "name")
    return V.declining_places(_visits(spark, data_dir), since, alpha).join(names, "business_id").select(
        "business_id", "name", "rating", "n0", "n1", "p0", "p1", "z", "declined")


#: What the model of bad visits sees of the visits before, in its order. Each share of bad visits comes
#: with the weight of knowing little, so that the model can learn what to expect of newcomers.
HISTORY = {
    "user_visits": "ln(1 + user_visits)", "user_bad_share": "user_bad / (user_visits + 5)", "user_unknown": "1 / (user_visits + 5)",
    "business_visits": "ln(1 + business_visits)", "business_bad_share": "business_bad / (business_visits + 5)",
    "business_unknown": "1 / (business_visits + 5)", "shared_topics": "shared_topics",
}
ATTRIBUTES = ("price", "rest_isna", "stars", "num_of_categ", "st_over_am")


def _in_order(rows: DataFrame) -> DataFrame:
    """Rows dealt out and sorted by review_id, so that a fit on them depends on no other rows."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "review_id").sortWithinPartitions("review_id")


def _with_topics(spark, data_dir, until, path):
    """Visits with the topic of each bad one, from a model of the bad visits before ``until``."""
    visits = store.snapshot(_visits(spark, data_dir).select(
        "review_id", "user_id", "business_id", "date", "rating", "bad", F.when(F.col("bad"), X.tokens(F.col("text"))).alias("tokens")), "visits")
    kept = [x for x in visits.columns if x != "tokens"]
    try:
        model = TM.fit_topic_model(_in_order(visits.where("bad").where(F.col("date") < until)))
    except TM.NoVocabularyError:
        return visits.select(*kept, F.lit(None).cast("int").alias("topic"))
    model.write().overwrite().save(f"{path}/topics")
    return store.snapshot(TM.assign_topics(model, visits.where("bad"), kept).unionByName(
        visits.where("not bad").select(*kept), allowMissingColumns=True), "visits_with_topics")


def learn_bad_visits(spark: SparkSession, data_dir: str, until: str = "2017-01-01") -> DataFrame:
    """The probability that each restaurant visit from the date ``until`` on is bad, learnt from the
    visits before: logistic regression over what was known before a visit and the restaurant's
    attributes.

    Saves the topic model, the classifier and the order of its features, and writes how well
    p > 0.5 tells bad visits beside cut-offs of the rating. If all earlier visits ended alike, p is
    their share of bad ones; without any, it is null.
    """
    path = session.data_output_path(spark, data_dir, "models", "bad_visits")
    attributes = FJ.venue_features(spark, data_dir)
    known = V.known_before(_with_topics(spark, data_dir, until, path)).join(attributes, "business_id")
    numbers = F.array(*(F.expr(x).cast("double") for x in HISTORY.values()), *(F.col(x).cast("double") for x in ATTRIBUTES))
    rows = store.snapshot(known.select(
        "review_id", "date", "bad", "rating", F.concat(numbers, F.col("category_flags").cast("array<double>")).alias("known")), "known_visits")
    earlier, later = rows.where(F.col("date") < until), rows.where(F.col("date") >= until)
    seen = earlier.agg(F.count("*").alias("n"), F.count_if("bad").alias("bad")).first()
    if 0 < seen.bad < seen.n:
        vector = array_to_vector("known").alias("features")
        model = LogisticRegression(regParam=0.02, labelCol="label").fit(_in_order(earlier).select(vector, F.col("bad").cast("double").alias("label")))
        model.write().overwrite().save(f"{path}/classifier")
        order = [*HISTORY, *ATTRIBUTES, *FJ.kept_labels(spark, data_dir)]
        store.write_table(spark.createDataFrame([*enumerate(order)], "position int, name string"), f"{path}/features")
        scored = model.transform(later.select("*", vector)).withColumn("p", vector_to_array("probability")[1])
    else:
        scored = later.withColumn("p", F.lit(seen.bad / seen.n if seen.n else None).cast("double"))
    out = store.write_and_reload(
        spark, scored.select("review_id", "bad", "rating", "p"), session.data_output_path(spark, data_dir, "results", "bad_visits"))
    store.write_table(E.flag_scores(out, F.col("bad"), {
        "learnt": F.col("p") > 0.5, "rating_below_3": F.col("rating") < 3, "rating_below_3_5": F.col("rating") < 3.5}), f"{path}/scores")
    return out


# --------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect); tests compare the jobs with it.

_VISITS_SQL = f"""
SELECT rr.*, r.date FROM ({RESTAURANT_REVIEWS_SQL}) rr JOIN (SELECT DISTINCT review_id, date FROM reviews) r USING (review_id)
WHERE rr.stars IS NOT NULL
"""

FEATURES_AT_VISIT_TIME_SQL = f"""
WITH v AS ({_VISITS_SQL}),
u AS (SELECT a.review_id, count(b.review_id) AS n, count(b.review_id) FILTER (b.bad) AS bad,
      coalesce(list(DISTINCT length(b.text) % 18) FILTER (b.bad AND b.text IS NOT NULL), []) AS topics
    FROM v a LEFT JOIN v b ON a.user_id = b.user_id AND b.date < a.date GROUP BY a.review_id),
p AS (SELECT a.review_id, count(b.review_id) AS n, count(b.review_id) FILTER (b.bad) AS bad,
      coalesce(list(DISTINCT length(b.text) % 18) FILTER (b.bad AND b.text IS NOT NULL), []) AS topics
    FROM v a LEFT JOIN v b ON a.business_id = b.business_id AND b.date < a.date GROUP BY a.review_id)
SELECT v.review_id, v.date, u.n AS user_visits, u.bad AS user_bad, p.n AS business_visits, p.bad AS business_bad,
       len(list_intersect(u.topics, p.topics))::INTEGER AS shared_topics
FROM v JOIN u USING (review_id) JOIN p USING (review_id)
"""

#: 1.6448536 is the 95 % point of the normal distribution.
FIND_DECLINING_PLACES_SQL = f"""
WITH s AS (SELECT business_id, any_value(rating) AS rating,
      count(*) FILTER (date < '2018-01-01') AS n0, count(*) FILTER (date >= '2018-01-01') AS n1,
      count(*) FILTER (date < '2018-01-01' AND bad) AS b0, count(*) FILTER (date >= '2018-01-01' AND bad) AS b1
    FROM ({_VISITS_SQL}) GROUP BY business_id),
p AS (SELECT *, b0 / n0 AS p0, b1 / n1 AS p1, (b0 + b1) / (n0 + n1) AS share FROM s WHERE n0 > 0 AND n1 > 0),
t AS (SELECT *, CASE WHEN share > 0 AND share < 1 THEN (p1 - p0) / sqrt(share * (1 - share) * (1 / n0 + 1 / n1)) END AS z FROM p)
SELECT business_id, name, rating, n0, n1, p0, p1, z, coalesce(z > 1.6448536, false) AS declined
FROM t JOIN venues USING (business_id)
"""
