"""Attribute features, topic targets, thresholds and flags, and collaborative filtering jobs.
Each public job takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grumble import session
from grumble.functions import columns as C
from grumble.operators import evaluate as E
from grumble.operators import features as FE
from grumble.operators import recommend as RC
from grumble.operators import relational as R
from grumble.plans import ingest_jobs as IJ
from grumble.plans import topic_jobs as TJ
from grumble.plans.review_jobs import LOAD_VENUE_DUMP_SQL, RESTAURANT_REVIEWS_SQL, rated_restaurant_reviews, restaurant_reviews
from grumble.sources import store
from grumble.sources.tables import read_table

ACTIVE = C.DEFAULT_ACTIVE_TOPICS


def kept_labels(spark: SparkSession, data_dir: str, min_share: float = 0.0005) -> list[str]:
    """Category labels frequent enough to be features, in binary order. The list is bounded by
    the number of distinct labels, so it is collected to the driver to fix the feature order."""
    prevalence = R.category_prevalence(read_table(spark, data_dir, "venues"), min_share)
    rows = prevalence.filter("kept").select("label").orderBy("label").collect()
    return [r["label"] for r in rows]


def venue_features(spark: SparkSession, data_dir: str, match: str = "exact") -> DataFrame:
    """Attribute features of every restaurant; the label order and match mode are stored with
    them and the features are exported as CSV."""
    venues = read_table(spark, data_dir, "venues")
    labels = kept_labels(spark, data_dir)
    feats = FE.venue_features(R.clean_venues(venues), venues, labels, match)
    base = session.data_output_path(spark, data_dir, "features")
    store.write_table(
        spark.createDataFrame(
            [(i, label, match) for i, label in enumerate(labels)], "position int, label string, match string"
        ),
        f"{base}/venue_feature_labels",
    )
    out = store.write_and_reload(spark, feats, f"{base}/venue_features")
    store.write_csv(
        out.withColumn("category_flags", F.array_join(F.col("category_flags").cast("array<string>"), " ")),
        f"{base}/venue_features_csv",
    )
    return out


def api_business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute features of collected API businesses, in the venue label order."""
    labels = kept_labels(spark, data_dir)
    return FE.api_features(IJ.api_businesses(spark, data_dir), labels)


def _matrix(spark, data_dir):
    clean = R.clean_venues(read_table(spark, data_dir, "venues"))
    profiles = TJ.user_business_topics(spark, data_dir).filter(F.col("kind") == "business")
    return FE.topic_matrix(clean, profiles)


def topic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic flags, topic count and attributes of each restaurant, exported as CSV."""
    matrix = _matrix(spark, data_dir)
    base = session.data_output_path(spark, data_dir, "features")
    out = store.write_and_reload(spark, matrix, f"{base}/topic_matrix")
    store.write_csv(
        out.withColumn("categories_list", F.array_join("categories_list", ", ")),
        f"{base}/topic_matrix_csv",
    )
    return out


def class_weights(spark: SparkSession, data_dir: str, active: Sequence[int] = ACTIVE) -> DataFrame:
    """Per-topic class weights from topic prevalence among restaurants."""
    return FE.class_weights(_matrix(spark, data_dir), active)


def _stand_in_scores(spark, data_dir, active=ACTIVE):
    long = FE.topic_labels_long(_matrix(spark, data_dir), active)
    return long.withColumn("p", FE.stand_in_probability(F.col("business_id"), F.col("topic")))


def calibrate_thresholds(
    spark: SparkSession, data_dir: str, target: float = 0.35, active: Sequence[int] = ACTIVE
) -> DataFrame:
    """Per-topic probability thresholds at the target true-positive rate, stored with the
    models."""
    thresholds = FE.calibrate_thresholds(_stand_in_scores(spark, data_dir, active), target)
    return store.write_and_reload(
        spark, thresholds, session.data_output_path(spark, data_dir, "models", "stand_in_thresholds")
    )


def flag_topics(spark: SparkSession, data_dir: str, inclusive: bool = False) -> DataFrame:
    """Topics flagged for each restaurant: probability above the topic's threshold."""
    scores = _stand_in_scores(spark, data_dir)
    thresholds = FE.calibrate_thresholds(scores)
    return FE.flag_topics(scores, thresholds, inclusive)


# --------------------------------------------------------------------------------------------
# Collaborative filtering


def matrix_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of the user x restaurant rating matrix for activity cut-offs m = 0..29."""
    return RC.matrix_density(rated_restaurant_reviews(spark, data_dir))


def active_ratings(spark: SparkSession, data_dir: str, m: int = 12) -> DataFrame:
    """Ratings of users with more than m restaurant ratings."""
    return RC.active_ratings(rated_restaurant_reviews(spark, data_dir), m)


def _id_pairs(spark, data_dir):
    rr = restaurant_reviews(spark, data_dir)
    return rr.select(F.lit("user").alias("kind"), F.col("user_id").alias("id")).unionByName(
        rr.select(F.lit("business").alias("kind"), F.col("business_id").alias("id"))
    )


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collision-free integer codes for user and business ids; the stored code table is reused
    and only ids it lacks get new codes after the existing ones."""
    path = session.data_output_path(spark, data_dir, "models", "id_codes")
    ids = _id_pairs(spark, data_dir).distinct()
    if store.table_exists(spark, path):
        existing = spark.read.parquet(path)
        fresh = ids.join(existing.select("kind", "id"), ["kind", "id"], "left_anti")
        base = existing.groupBy("kind").agg(F.count("*").alias("n_existing"))
        RC.dense_codes(fresh, base).write.mode("append").parquet(path)
    else:
        RC.dense_codes(ids).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).join(ids, ["kind", "id"], "left_semi")


def _als_rows(spark, data_dir, m=12):
    ratings = RC.active_ratings(rated_restaurant_reviews(spark, data_dir), m)
    codes = encode_ids(spark, data_dir)
    users = codes.filter(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("code").alias("user_code"))
    items = codes.filter(F.col("kind") == "business").select(F.col("id").alias("business_id"), F.col("code").alias("item_code"))
    rows = store.snapshot(ratings.join(users, "user_id").join(items, "business_id"), "coded_ratings")
    return TJ.split_labels(rows, (0.8, 0.2), ("train", "test"), seed="als"), codes


def _fit_als(spark, data_dir, rank=10, max_iter=5, reg=0.1):
    rows, codes = _als_rows(spark, data_dir)
    train = rows.filter(F.col("split") == "train")
    model = RC.fit_als(train, rank, max_iter, reg)
    base = session.data_output_path(spark, data_dir, "models", f"als_rank{rank}_iter{max_iter}")
    model.write().overwrite().save(base)
    store.write_table(RC.factor_table(model.userFactors, codes, "user"), f"{base}_tables/user_factors")
    store.write_table(RC.factor_table(model.itemFactors, codes, "business"), f"{base}_tables/item_factors")
    return model, rows


def fit_als(spark: SparkSession, data_dir: str, rank: int = 10, max_iter: int = 5,
            reg: float = 0.1) -> DataFrame:
    """Fit explicit ALS on active ratings and predict the held-out 20%, clamped to 1..5."""
    model, rows = _fit_als(spark, data_dir, rank, max_iter, reg)
    test = rows.filter(F.col("split") == "test")
    return RC.predict(model, test).select("review_id", "stars", "prediction")


def als_vs_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of ALS (cold rows dropped or filled with 3.6), of the business rating, of a
    constant and of the min/max blends."""
    model, rows = _fit_als(spark, data_dir)
    venues = read_table(spark, data_dir, "venues").select("business_id", F.col("stars").alias("rating"))
    test = RC.predict(model, rows.filter(F.col("split") == "test")).join(venues, "business_id")
    pred = F.col("prediction")
    has = pred.isNotNull()
    return E.rmse_rows(test, F.col("stars"), {
        "als_dropped": pred,
        "als_filled": F.coalesce(pred, F.lit(3.6)),
        "business_rating": F.col("rating"),
        "constant_3_6": F.lit(3.6),
        "blend_min": F.when(has, F.least(pred, F.col("rating"))),
        "blend_max": F.when(has, F.greatest(pred, F.col("rating"))),
    })


def _warm_factors(spark, data_dir, min_reviews=5):
    venues = read_table(spark, data_dir, "venues")
    rest = R.clean_venues(venues).filter("is_restaurant")
    stats = R.distinct_reviews(read_table(spark, data_dir, "reviews")).groupBy("business_id").agg(
        F.count("*").alias("n_reviews"), F.avg("stars").alias("mean_stars")
    )
    joined = rest.join(stats, "business_id", "left")
    warm = F.coalesce(F.col("n_reviews"), F.lit(0)) >= min_reviews
    factors = F.array(F.col("stars"), F.col("price").cast("double"), F.col("mean_stars"))
    return joined.select("business_id", warm.alias("warm"), F.when(warm, factors).alias("factors"))


def warm_cold_items(spark: SparkSession, data_dir: str, min_reviews: int = 5) -> DataFrame:
    """Restaurants split into warm (with factors) and cold; factors exported as text in CSV."""
    items = _warm_factors(spark, data_dir, min_reviews)
    text = F.when(
        F.col("factors").isNotNull(),
        F.concat(F.lit("["), F.array_join(F.col("factors").cast("array<string>"), ", "), F.lit("]")),
    )
    out = items.select("business_id", "warm", text.alias("factors_text"))
    path = session.data_output_path(spark, data_dir, "exports", "item_factors_csv")
    store.write_csv(out, path)
    return out


# --------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect); tests compare the jobs with it.

ACTIVE_RATINGS_SQL = f"""
SELECT * FROM (SELECT review_id, user_id, business_id, stars, count(*) OVER (PARTITION BY user_id) AS user_count
               FROM ({RESTAURANT_REVIEWS_SQL}) WHERE stars IS NOT NULL)
WHERE user_count > 12
"""

MATRIX_DENSITY_SQL = f"""
WITH r AS ({ACTIVE_RATINGS_SQL.replace('> 12', '> 0')}),
k AS (SELECT m::INTEGER AS m, count(DISTINCT user_id) AS users, count(DISTINCT business_id) AS items, count(user_id) AS ratings
      FROM range(30) x(m) LEFT JOIN r ON user_count > m GROUP BY m)
SELECT *, ratings / nullif(users + items, 0) AS ratio, ratings / nullif(users * items, 0) AS fill FROM k
"""

TOPIC_MATRIX_SQL = f"""
SELECT business_id, {', '.join(f"coalesce(list_contains(topics, {t}), false) AS cl_t{t}" for t in range(18))},
       coalesce(len(topics), 0)::INTEGER AS how_many_cl, price, stars, categories_list
FROM ({LOAD_VENUE_DUMP_SQL}) LEFT JOIN ({TJ.USER_BUSINESS_TOPICS_SQL}) ON kind = 'business' AND id = business_id
WHERE is_restaurant
"""
