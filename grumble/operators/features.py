"""Business attribute features, topic targets, class weights, thresholds and topic flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grumble.functions import columns as C
from grumble.operators import evaluate as E

RATING_CAP = 250
RATING_EPS = 0.001
K_TOPICS = 18


def rating_per_review(rating: Column, review_count: Column) -> Column:
    """rating / (min(review_count, 250) + 0.001)."""
    return rating / (F.least(review_count, F.lit(RATING_CAP)) + F.lit(RATING_EPS))


def category_flags(labels: Sequence[str], exact_list: Column | None = None,
                   raw: Column | None = None) -> Column:
    """0/1 per label in order: exact membership in a label list, or substring of the raw text."""
    arr = F.array(*[F.lit(label) for label in labels]).cast("array<string>")
    if exact_list is not None:
        return F.transform(arr, lambda lab: F.array_contains(exact_list, lab).cast("int"))
    return F.transform(arr, lambda lab: F.coalesce(raw.contains(lab), F.lit(False)).cast("int"))


def venue_features(clean: DataFrame, venues: DataFrame, labels: Sequence[str],
                   match: str = "exact") -> DataFrame:
    """Features of each restaurant: price, missing-price flag, stars, category flags, category
    count and rating per review. ``clean`` is the cleaned business table."""
    raw = venues.select("business_id", "categories")
    rest = clean.filter("is_restaurant").join(raw, "business_id")
    flags = (
        category_flags(labels, exact_list=F.col("categories_list"))
        if match == "exact"
        else category_flags(labels, raw=F.col("categories"))
    )
    return rest.select(
        "business_id", "price", F.col("price_missing").alias("rest_isna"), "stars",
        F.coalesce(F.size(F.split("categories", ",")), F.lit(0)).cast("int").alias("num_of_categ"),
        rating_per_review(F.col("stars"), F.col("review_count")).alias("st_over_am"),
        flags.alias("category_flags"),
    )


def api_features(businesses: DataFrame, labels: Sequence[str]) -> DataFrame:
    """The same features for API businesses, from price symbols and category titles."""
    titles = F.coalesce(F.col("category_titles"), F.array().cast("array<string>"))
    return businesses.select(
        F.col("id").alias("business_id"),
        F.length(F.coalesce(F.col("price"), F.lit("$$"))).cast("int").alias("price"),
        F.col("price").isNull().alias("rest_isna"),
        F.col("rating").alias("stars"),
        F.size(titles).cast("int").alias("num_of_categ"),
        rating_per_review(F.col("rating"), F.col("review_count")).alias("st_over_am"),
        category_flags(labels, exact_list=titles).alias("category_flags"),
    )


def topic_matrix(clean: DataFrame, business_topics: DataFrame, k: int = K_TOPICS) -> DataFrame:
    """One row per restaurant with a boolean per topic, their count and the attributes."""
    topics = business_topics.select(F.col("id").alias("business_id"), "topics")
    rest = clean.filter("is_restaurant").join(topics, "business_id", "left")
    has = F.coalesce(F.col("topics"), F.array().cast("array<int>"))
    flags = [F.array_contains(has, i).alias(f"cl_t{i}") for i in range(k)]
    count = sum((F.array_contains(has, i).cast("int") for i in range(k)), F.lit(0))
    return rest.select(
        "business_id", *flags, count.cast("int").alias("how_many_cl"), "price", "stars",
        "categories_list",
    )


def topic_labels_long(matrix: DataFrame, active: Sequence[int]) -> DataFrame:
    """(business_id, topic, label) for every restaurant and active topic."""
    structs = F.array(*[F.struct(F.lit(t).alias("topic"), F.col(f"cl_t{t}").alias("label"))
                        for t in active])
    return matrix.select("business_id", F.inline(structs))


def class_weights(matrix: DataFrame, active: Sequence[int]) -> DataFrame:
    """share of restaurants with the topic; w1 = max(round-half-even(share, 2), 0.1); w0."""
    wide = matrix.agg(*[F.avg(F.col(f"cl_t{t}").cast("double")).alias(f"s{t}") for t in active])
    rows = F.array(*[F.struct(F.lit(t).alias("topic"), F.col(f"s{t}").alias("share")) for t in active])
    long = wide.select(F.inline(rows))
    w1 = F.greatest(F.bround("share", 2), F.lit(0.1))
    return long.select("topic", "share", w1.alias("w1"), (1 - w1).alias("w0"))


def stand_in_probability(business_id: Column, topic: Column) -> Column:
    """Fixed stand-in for classifier output: md5 bucket of 'prob:<business>:<topic>' / 1000."""
    key = F.concat(business_id, F.lit(":"), topic.cast("string"))
    return C.hash_bucket("prob", key) / 1000.0


def calibrate_thresholds(scored: DataFrame, target: float = 0.35, floor: float = 0.01) -> DataFrame:
    """Per topic with a positive: the score whose tpr (positives scoring at or above it) is
    nearest ``target``, ties to the highest score, raised to ``floor``. ``scored`` holds
    (topic, label, p)."""
    counts = E.score_counts(scored, F.col("label"), F.col("p"), ["topic"])
    points = E.roc_points(counts, ["topic"]).filter(F.col("tpr").isNotNull())
    return E.nearest_tpr_threshold(points, target, floor, ["topic"])


def flag_topics(scored: DataFrame, thresholds: DataFrame, inclusive: bool = False) -> DataFrame:
    """(business_id, flagged): topics whose probability exceeds the topic's threshold."""
    joined = scored.join(F.broadcast(thresholds.select("topic", "threshold")), "topic", "left")
    over = (F.col("p") >= F.col("threshold")) if inclusive else (F.col("p") > F.col("threshold"))
    return scored.select("business_id").distinct().join(
        joined.filter(over).groupBy("business_id").agg(
            F.array_sort(F.collect_list("topic")).alias("flagged")
        ),
        "business_id",
        "left",
    ).select("business_id", F.coalesce("flagged", F.array().cast("array<int>")).alias("flagged"))
