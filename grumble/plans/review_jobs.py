"""Jobs over the review and business dumps: loading, restaurant reviews, summaries and the
rating-rule evaluations. Each job takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grumble import session
from grumble.functions import columns as C
from grumble.operators import evaluate as E
from grumble.operators import relational as R
from grumble.sources import store
from grumble.sources.tables import read_table


def _reviews(spark, data_dir):
    return read_table(spark, data_dir, "reviews")


def _venues(spark, data_dir):
    return read_table(spark, data_dir, "venues")


def restaurant_reviews(
    spark: SparkSession, data_dir: str, below: float = 3, only_bad: bool = False
) -> DataFrame:
    """Restaurant reviews joined to their business rating, with the bad-review label."""
    return R.restaurant_reviews(_reviews(spark, data_dir), _venues(spark, data_dir), below, only_bad)


def rated_restaurant_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurant_reviews(spark, data_dir).filter(F.col("stars").isNotNull())


def load_review_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean review table: valid stars, one row per review id; invalid rows are quarantined
    with a reason. Both tables are rewritten on every run."""
    clean, quarantine = R.split_valid_reviews(_reviews(spark, data_dir))
    store.write_table(quarantine, session.data_output_path(spark, data_dir, "review_quarantine"))
    return store.write_and_reload(spark, clean, session.data_output_path(spark, data_dir, "reviews_clean"))


def load_venue_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business table with category lists, restaurant flag and integer price."""
    return store.write_and_reload(
        spark, R.clean_venues(_venues(spark, data_dir)), session.data_output_path(spark, data_dir, "venues_clean")
    )


#: Restaurants and their reviews by city, over the tables that ``report_cities_by_sql`` names.
CITY_REPORT_SQL = """
SELECT b.city, count(*) AS restaurants, avg(b.stars) AS mean_rating,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS reviews, sum(r.bad) / nullif(sum(r.rated), 0) AS bad_share
FROM business b LEFT JOIN (
    SELECT business_id, count(*) AS n, count(bad) AS rated, sum(CASE WHEN bad THEN 1 ELSE 0 END) AS bad
    FROM review GROUP BY business_id) r ON b.business_id = r.business_id
WHERE b.is_restaurant AND b.review_count > 10
GROUP BY b.city
"""


def report_cities_by_sql(spark: SparkSession, data_dir: str, statement: str = CITY_REPORT_SQL) -> DataFrame:
    """The result of a SELECT statement over the cleaned tables: ``business`` and ``review``
    (restaurant reviews). By default it compares cities, to choose where to train. The names hold
    in this statement only; views of the caller's session stay as they are."""
    own = spark.newSession()
    for name, table in (("business", load_venue_dump(own, data_dir)), ("review", restaurant_reviews(own, data_dir))):
        table.createOrReplaceTempView(name)
    return own.sql(statement)


def load_reviewer_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """User table with parsed join date, friend count and elite years."""
    users = R.clean_reviewers(read_table(spark, data_dir, "reviewers"))
    return store.write_and_reload(spark, users, session.data_output_path(spark, data_dir, "reviewers_clean"))


def select_venues(
    spark: SparkSession, data_dir: str, city: str = "Glenmoor", lo: int = 10, hi: int = 500
) -> DataFrame:
    """Businesses of one city with a review count strictly between lo and hi."""
    return R.select_venues(_venues(spark, data_dir), city, lo, hi)


def reviews_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business with each of its reviews, keeping businesses without any."""
    return R.reviews_by_business(_venues(spark, data_dir), _reviews(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts of reviews, users, businesses, restaurants and bad reviews."""
    return R.table_counts(
        _reviews(spark, data_dir), _venues(spark, data_dir), read_table(spark, data_dir, "reviewers")
    )


def activity_counts(spark: SparkSession, data_dir: str, at_least: int = 5) -> DataFrame:
    """Reviews per user and per business, with a minimum."""
    return R.activity_counts(_reviews(spark, data_dir), at_least)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per star value over all reviews and over restaurant reviews."""
    return R.rating_histogram(_reviews(spark, data_dir), _venues(spark, data_dir))


def rating_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of stars per business."""
    return R.rating_moments(_reviews(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the numeric business feature columns."""
    venues = _venues(spark, data_dir).select(
        "stars", "review_count", "latitude", "longitude",
        C.price_level(F.col("attributes.RestaurantsPriceRange2")).alias("price"),
    )
    return R.column_profile(venues, ["stars", "review_count", "latitude", "longitude", "price"])


def approx_review_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of review length, useful votes and stars."""
    d = R.distinct_reviews(_reviews(spark, data_dir))
    return R.approx_quantiles(
        d,
        {"text_chars": F.length("text"), "useful": F.col("useful"), "stars": F.col("stars")},
        [0.1, 0.25, 0.5, 0.75, 0.9],
    )


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct reviewer count per business."""
    return R.approx_distinct_reviewers(_reviews(spark, data_dir))


def conditional_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and stars of low (<= 3) and high (>= 3) restaurant reviews."""
    return R.conditional_means(restaurant_reviews(spark, data_dir))


def category_prevalence(spark: SparkSession, data_dir: str, min_share: float = 0.0005) -> DataFrame:
    """Share of venues per category label, and which labels are kept as features."""
    return R.category_prevalence(_venues(spark, data_dir), min_share)


def bad_probability_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating-based probability of a bad visit per business."""
    return R.bad_probability_by_business(_venues(spark, data_dir))


# --------------------------------------------------------------------------------------------
# Rating rules as predictors of bad reviews

BASELINE_CUTS = (3.0, 3.5, 4.0, 4.5, 5.0)
HALF_STAR_CUTS = tuple(1 + 0.5 * i for i in range(9))


def baseline_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells of rating cut-offs against bad reviews, normalised by the true class."""
    rows = rated_restaurant_reviews(spark, data_dir)
    return E.confusion_by_cut(rows, F.col("stars") < 3, F.col("rating"), BASELINE_CUTS)


def threshold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reviews whose stars and business rating fall on one side of each cut."""
    rows = rated_restaurant_reviews(spark, data_dir)
    return E.cut_agreement(rows, F.col("stars"), F.col("rating"), HALF_STAR_CUTS)


def _scored(spark, data_dir):
    return rated_restaurant_reviews(spark, data_dir).join(
        _venues(spark, data_dir).select("business_id", "state"), "business_id"
    ).select(
        "state",
        (F.col("stars") < 3).alias("label"),
        C.bad_probability("rating").alias("score"),
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the rating-based bad-visit probability, one per distinct score."""
    counts = E.score_counts(_scored(spark, data_dir), F.col("label"), F.col("score"))
    return E.roc_points(counts)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve overall ('all') and per state."""
    scored = _scored(spark, data_dir)
    by_state = E.score_counts(scored, F.col("label"), F.col("score"), ["state"])
    groups = F.array(F.struct(F.lit(True).alias("whole"), F.lit("all").alias("group")),
                     F.struct(F.lit(False).alias("whole"), F.col("state").alias("group")))
    counts = by_state.select("score", "pos", "neg", F.inline(groups)).groupBy("whole", "group", "score").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    return E.roc_auc(counts, ["whole", "group"]).drop("whole")


def log_loss_of_rating_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss of the rating-based probability against bad reviews."""
    scored = _scored(spark, data_dir)
    return E.log_loss(scored, F.col("label"), F.col("score"))


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted F1 of 'rating < 4' against 'stars < 4'."""
    rows = rated_restaurant_reviews(spark, data_dir)
    return E.weighted_f1(rows, F.col("stars") < 4, F.col("rating") < 4)


def proportion_test(
    spark: SparkSession, data_dir: str, effect: float = 0.0, tail: str = "two", alpha: float = 0.05
) -> DataFrame:
    """Is the bad-review rate at restaurants rated below 3.5 higher than at the rest?"""
    rows = rated_restaurant_reviews(spark, data_dir)
    return E.proportion_test(rows, F.col("rating") < 3.5, F.col("stars") < 3, effect, tail, alpha)


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting the business rating, or a constant 3.6, for every restaurant review."""
    rows = rated_restaurant_reviews(spark, data_dir)
    return E.rmse_rows(
        rows, F.col("stars"), {"business_rating": F.col("rating"), "constant_3_6": F.lit(3.6)}
    )


# --------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what some of the jobs above return; tests compare the
# jobs with it over the same tables.

RESTAURANT_REVIEWS_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT r.review_id, r.user_id, r.business_id, r.stars, v.stars AS rating,
       r.stars < 3 AS bad, r.text
FROM r JOIN venues v ON r.business_id = v.business_id
WHERE coalesce(contains(v.categories, 'Restaurants'), false)
"""

TABLE_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM reviews)
SELECT 'review_rows' AS measure, (SELECT count(*) FROM reviews)::BIGINT AS value
UNION ALL SELECT 'reviews', (SELECT count(*) FROM d)
UNION ALL SELECT 'review_users', (SELECT count(DISTINCT user_id) FROM d)
UNION ALL SELECT 'review_businesses', (SELECT count(DISTINCT business_id) FROM d)
UNION ALL SELECT 'orphan_reviews',
  (SELECT count(*) FROM d WHERE business_id NOT IN (SELECT business_id FROM venues))
UNION ALL SELECT 'venues', (SELECT count(*) FROM venues)
UNION ALL SELECT 'restaurants',
  (SELECT count(*) FROM venues WHERE coalesce(contains(categories, 'Restaurants'), false))
UNION ALL SELECT 'reviewers', (SELECT count(*) FROM reviewers)
UNION ALL SELECT 'bad_reviews', (SELECT count(*) FROM d WHERE stars < 3)
"""

ACTIVITY_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM reviews)
SELECT 'user' AS kind, user_id AS id, count(*) AS n_reviews FROM d GROUP BY user_id
HAVING count(*) >= 5
UNION ALL
SELECT 'business', business_id, count(*) FROM d GROUP BY business_id HAVING count(*) >= 5
"""

RATING_HISTOGRAM_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM reviews), rr AS ({RESTAURANT_REVIEWS_SQL})
SELECT 'all' AS scope, stars, count(*) AS n_reviews FROM d GROUP BY stars
UNION ALL SELECT 'restaurant', stars, count(*) FROM rr GROUP BY stars
"""

RATING_MOMENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM reviews WHERE stars IS NOT NULL)
SELECT business_id, count(*) AS n, avg(stars) AS mean_stars,
       CASE WHEN count(*) >= 2 THEN stddev_samp(stars) END AS stddev_stars
FROM d GROUP BY business_id
"""

SELECT_VENUES_SQL = """
SELECT business_id, name, city, review_count, stars FROM venues
WHERE city = 'Glenmoor' AND review_count > 10 AND review_count < 500
"""

REVIEWS_BY_BUSINESS_SQL = """
SELECT v.business_id, r.review_id, r.user_id, r.stars
FROM venues v LEFT JOIN (SELECT DISTINCT * FROM reviews) r ON v.business_id = r.business_id
"""

CONDITIONAL_MEANS_SQL = f"""
WITH rr AS ({RESTAURANT_REVIEWS_SQL})
SELECT 'le3' AS "group", count(*) AS n, avg(rating) AS mean_rating, avg(stars) AS mean_stars
FROM rr WHERE stars <= 3
UNION ALL
SELECT 'ge3', count(*), avg(rating), avg(stars) FROM rr WHERE stars >= 3
"""

THRESHOLD_ACCURACY_SQL = f"""
WITH rr AS ({RESTAURANT_REVIEWS_SQL}),
cuts AS (SELECT 1 + 0.5 * i AS cut FROM range(9) t(i))
SELECT cut::DOUBLE AS cut, avg(CASE WHEN (stars < cut) = (rating < cut) THEN 1.0 ELSE 0.0 END) AS accuracy,
       count(*) AS n
FROM rr, cuts WHERE stars IS NOT NULL GROUP BY cut
"""

BASELINE_RMSE_SQL = f"""
WITH rr AS ({RESTAURANT_REVIEWS_SQL})
SELECT 'business_rating' AS model, sqrt(avg((rating - stars) ^ 2)) AS rmse, count(*) AS n
FROM rr WHERE stars IS NOT NULL
UNION ALL
SELECT 'constant_3_6', sqrt(avg((3.6 - stars) ^ 2)), count(*) FROM rr WHERE stars IS NOT NULL
"""

WEIGHTED_F1_SQL = f"""
WITH rr AS ({RESTAURANT_REVIEWS_SQL}),
c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE stars < 4 AND rating < 4) AS tt,
         count(*) FILTER (WHERE stars < 4 AND NOT rating < 4) AS tf,
         count(*) FILTER (WHERE NOT stars < 4 AND rating < 4) AS ft,
         count(*) FILTER (WHERE NOT stars < 4 AND NOT rating < 4) AS ff
  FROM rr WHERE stars IS NOT NULL)
SELECT ((tt + tf) * (2.0 * tt / nullif(2 * tt + ft + tf, 0))
        + (ft + ff) * (2.0 * ff / nullif(2 * ff + tf + ft, 0))) / n AS weighted_f1,
       (tt + ff) / n::DOUBLE AS accuracy, n
FROM c
"""

LOAD_REVIEW_DUMP_SQL = """
SELECT DISTINCT review_id, user_id, business_id, stars, text, date, useful, funny, cool FROM reviews WHERE stars BETWEEN 1 AND 5
"""

_LABELS_SQL = "list_filter(list_transform(string_split(categories, ','), lambda x: trim(x, chr(32) || chr(9) || chr(10) || chr(13))), lambda x: x <> '')"

LOAD_VENUE_DUMP_SQL = f"""
SELECT business_id, name, city, stars, review_count, is_open, coalesce({_LABELS_SQL}, []) AS categories_list,
       coalesce(contains(categories, 'Restaurants'), false) AS is_restaurant,
       CASE WHEN p IN ('1', '2', '3', '4') THEN p::INTEGER ELSE 2 END AS price, coalesce(p NOT IN ('1', '2', '3', '4'), true) AS price_missing
FROM (SELECT *, attributes.RestaurantsPriceRange2 AS p FROM venues)
"""

LOAD_REVIEWER_DUMP_SQL = """
SELECT user_id, try_cast(member_since AS DATE) AS since,
       CASE WHEN trim(friends) = 'None' THEN 0 ELSE coalesce(len(list_filter(string_split(friends, ','), lambda x: trim(x) <> '')), 0) END::INTEGER AS friend_count,
       coalesce(list_sort(list_distinct(list_transform(string_split(elite, ','), lambda x: try_cast(trim(x) AS INTEGER)))), []) AS elite_years,
       review_count, average_stars
FROM reviewers
"""

CATEGORY_PREVALENCE_SQL = f"""
WITH l AS (SELECT unnest(list_distinct({_LABELS_SQL})) AS label FROM venues)
SELECT label, count(*) AS n_venues, count(*) / (SELECT count(*) FROM venues) AS share, count(*) / (SELECT count(*) FROM venues) >= 0.0005 AS kept
FROM l GROUP BY label
"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS "column", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT ({value})::DOUBLE AS x FROM venues)""" for name, value in {
    **{x: x for x in ("stars", "review_count", "latitude", "longitude")},
    "price": "CASE WHEN attributes.RestaurantsPriceRange2 IN ('1', '2', '3', '4') THEN try_cast(attributes.RestaurantsPriceRange2 AS INTEGER) END"}.items())

_SCORED_SQL = f"""
SELECT stars < 3 AS y, CASE WHEN rating <= 1 THEN 1 WHEN rating <= 3 THEN 1 - (rating - 1) / 10 WHEN rating <= 4 THEN 0.8 - (rating - 3) * 0.6
       WHEN rating <= 5 THEN (5 - rating) / 5 ELSE 0 END::DOUBLE AS p
FROM ({RESTAURANT_REVIEWS_SQL}) WHERE stars IS NOT NULL
"""

ROC_CURVE_SQL = f"""
WITH g AS (SELECT p AS score, count(*) FILTER (y) AS a, count(*) FILTER (NOT y) AS b FROM ({_SCORED_SQL}) GROUP BY p)
SELECT score, sum(a) OVER (ORDER BY score DESC) / nullif(sum(a) OVER (), 0) AS tpr, sum(b) OVER (ORDER BY score DESC) / nullif(sum(b) OVER (), 0) AS fpr
FROM g
"""

LOG_LOSS_OF_RATING_RULE_SQL = f"""
SELECT avg(-ln(CASE WHEN y THEN p ELSE 1 - p END)) AS log_loss, count(*) AS n
FROM (SELECT y, least(greatest(p, 1e-15), 1 - 1e-15) AS p FROM ({_SCORED_SQL}))
"""
