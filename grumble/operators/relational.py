"""Cleaning, filtering, joining and summarising the review and business tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grumble.functions import columns as C
from grumble.operators.running import interpolated_percentile
from grumble.sources import store

REVIEW_COLUMNS = [
    "review_id", "user_id", "business_id", "stars", "text", "date", "useful", "funny", "cool",
]


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id. Repeated review ids are exact copies, so deduplicating on the key
    alone is equivalent to deduplicating whole rows and shuffles far less."""
    return reviews.dropDuplicates(["review_id"])


def with_position(df: DataFrame, key: str) -> DataFrame:
    """Add each row's ``position`` from 0 in the ascending order of a unique ``key``.

    Rows are dealt into ranges of the key, which are numbered on their own and moved up by the
    size of the ranges before them, so no task sees the whole table.
    """
    ranges = store.snapshot(df.repartitionByRange(key).withColumn("range", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy("range").agg(F.count("*").alias("n"))
    before = sizes.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(key)) - 1
    return ranges.withColumn("place", place).join(F.broadcast(before), "range").select(
        *df.columns, (F.col("before") + F.col("place")).alias("position"))


def split_valid_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): reviews with integer stars 1..5 once per id, and the rest with a
    reason. All columns of clean rows are copied unchanged."""
    reason = (
        F.when(F.col("stars").isNull(), F.lit("null stars"))
        .when(~F.col("stars").between(1, 5), F.lit("stars out of range"))
    )
    tagged = distinct_reviews(reviews).withColumn("reason", reason)
    clean = tagged.filter(F.col("reason").isNull()).select(*REVIEW_COLUMNS)
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return clean, quarantine


def clean_venues(venues: DataFrame) -> DataFrame:
    """Business table: category list, restaurant flag and integer price (2 when missing)."""
    level = C.price_level(F.col("attributes.RestaurantsPriceRange2"))
    return venues.select(
        "business_id", "name", "city", "stars", "review_count", "is_open",
        C.split_categories("categories").alias("categories_list"),
        C.is_restaurant("categories").alias("is_restaurant"),
        F.coalesce(level, F.lit(2)).alias("price"),
        level.isNull().alias("price_missing"),
    )


def clean_reviewers(reviewers: DataFrame) -> DataFrame:
    """User table with the join date parsed, friends counted and elite years listed."""
    friends = F.filter(
        F.transform(F.split(F.col("friends"), ","), lambda s: F.trim(s)), lambda s: s != ""
    )
    friend_count = F.when(
        F.col("friends").isNull() | F.trim("friends").isin("None", ""), F.lit(0)
    ).otherwise(F.size(friends))
    elite = F.filter(
        F.transform(F.split(F.col("elite"), ","), lambda s: F.trim(s).try_cast("int")),
        lambda y: y.isNotNull(),
    )
    elite_years = F.when(
        F.col("elite").isNull() | F.trim("elite").isin("None", ""), F.array().cast("array<int>")
    ).otherwise(F.array_sort(F.array_distinct(elite)))
    return reviewers.select(
        "user_id",
        F.try_to_date(F.col("member_since"), "yyyy-MM-dd").alias("since"),
        friend_count.cast("int").alias("friend_count"),
        elite_years.alias("elite_years"),
        "review_count",
        "average_stars",
    )


def restaurant_reviews(
    reviews: DataFrame, venues: DataFrame, below: float = 3, only_bad: bool = False, also: Sequence[str] = ()
) -> DataFrame:
    """Distinct reviews of restaurants with the business's stars as ``rating`` and ``bad``
    (stars strictly below ``below``; null when stars is null); all of them or ``only_bad`` ones.
    ``also`` names further columns of ``reviews`` to keep."""
    restaurants = venues.filter(C.is_restaurant("categories")).select(
        "business_id", F.col("stars").alias("rating")
    )
    # Repeated review ids are exact copies, so they are dropped last, when few texts are left.
    bad = F.col("stars") < below
    wanted = reviews.filter(bad) if only_bad else reviews
    return distinct_reviews(wanted.join(restaurants, "business_id").select(
        "review_id", "user_id", "business_id", "stars", "rating", bad.alias("bad"), "text", *also,
    ))


def bad_scraped_reviews(scraped: DataFrame, below: float = 3) -> DataFrame:
    """Scraped reviews whose text rating, read as a number, is below ``below``."""
    return scraped.select(
        "id", "user_id", "alias",
        F.trim("rating").try_cast("double").alias("rating_value"),
        "text", "scraped_at",
    ).filter(F.col("rating_value") < below)


def select_venues(venues: DataFrame, city: str, lo: int, hi: int) -> DataFrame:
    """Venues of one city (exact match) with lo < review_count < hi."""
    return venues.filter(
        (F.col("city") == city) & (F.col("review_count") > lo) & (F.col("review_count") < hi)
    ).select("business_id", "name", "city", "review_count", "stars")


def reviews_by_business(venues: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left join of businesses to their distinct reviews; unreviewed businesses keep one row."""
    return venues.select("business_id").join(
        distinct_reviews(reviews).select("business_id", "review_id", "user_id", "stars"),
        "business_id",
        "left",
    )


def table_counts(reviews: DataFrame, venues: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Headline counts as (measure, value) rows."""
    d = distinct_reviews(reviews)
    review_stats = d.agg(
        F.count("*").alias("reviews"),
        F.count_distinct("user_id").alias("review_users"),
        F.count_distinct("business_id").alias("review_businesses"),
        F.count_if(F.col("stars") < 3).alias("bad_reviews"),
    )
    orphans = d.join(venues.select("business_id"), "business_id", "left_anti").agg(
        F.count("*").alias("orphan_reviews")
    )
    venue_stats = venues.agg(
        F.count("*").alias("venues"),
        F.count_if(C.is_restaurant("categories")).alias("restaurants"),
    )
    wide = (
        reviews.agg(F.count("*").alias("review_rows"))
        .crossJoin(review_stats)
        .crossJoin(orphans)
        .crossJoin(venue_stats)
        .crossJoin(reviewers.agg(F.count("*").alias("reviewers")))
    )
    names = [
        "review_rows", "reviews", "review_users", "review_businesses", "orphan_reviews",
        "venues", "restaurants", "reviewers", "bad_reviews",
    ]
    return wide.unpivot([], names, "measure", "value").select(
        "measure", F.col("value").cast("bigint").alias("value")
    )


def activity_counts(reviews: DataFrame, at_least: int = 5) -> DataFrame:
    """Reviews per user and per business, keeping ids with at least ``at_least``."""
    d = distinct_reviews(reviews)
    users = d.groupBy(F.col("user_id").alias("id")).agg(F.count("*").alias("n_reviews"))
    businesses = d.groupBy(F.col("business_id").alias("id")).agg(F.count("*").alias("n_reviews"))
    return (
        users.select(F.lit("user").alias("kind"), "id", "n_reviews")
        .unionByName(businesses.select(F.lit("business").alias("kind"), "id", "n_reviews"))
        .filter(F.col("n_reviews") >= at_least)
    )


def rating_histogram(reviews: DataFrame, venues: DataFrame) -> DataFrame:
    """Reviews per star value over all distinct reviews and over restaurant reviews."""
    everything = distinct_reviews(reviews).groupBy("stars").agg(F.count("*").alias("n_reviews"))
    restaurant = restaurant_reviews(reviews, venues).groupBy("stars").agg(
        F.count("*").alias("n_reviews")
    )
    return everything.select(F.lit("all").alias("scope"), "stars", "n_reviews").unionByName(
        restaurant.select(F.lit("restaurant").alias("scope"), "stars", "n_reviews")
    )


def rating_moments(reviews: DataFrame) -> DataFrame:
    """Count, mean and sample standard deviation of stars per business."""
    return (
        distinct_reviews(reviews)
        .filter(F.col("stars").isNotNull())
        .groupBy("business_id")
        .agg(
            F.count("*").alias("n"),
            F.avg("stars").alias("mean_stars"),
            F.stddev_samp("stars").alias("stddev_stars"),
        )
        .withColumn(
            "stddev_stars", F.when(F.col("n") >= 2, F.col("stddev_stars"))
        )
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per numeric column.

    One aggregation pass computes all but the quartiles, which come from sorted value counts.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ]
    long = df.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns))))
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    found = interpolated_percentile(long, "value", list(quartiles.values()), ["column"]).groupBy("column").agg(
        *(F.max(F.when(F.col("share") == q, F.col("percentile"))).alias(name) for name, q in quartiles.items()))
    return wide.select(F.inline(F.array(*rows))).join(found, "column", "left").select(
        "column", "count", "mean", "stddev", "min", *quartiles, "max")


def approx_quantiles(
    df: DataFrame, measures: dict[str, object], qs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketches, rank error about 1/accuracy) of several
    measures in one pass, as (measure, q, value) rows."""
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    wide = df.agg(
        *[
            F.percentile_approx(F.col(name) if expr is None else expr, q_arr, accuracy).alias(name)
            for name, expr in measures.items()
        ]
    )
    rows = [
        F.struct(F.lit(name).alias("measure"), F.lit(float(q)).alias("q"),
                 F.col(name)[i].cast("double").alias("value"))
        for name in measures
        for i, q in enumerate(qs)
    ]
    return wide.select(F.inline(F.array(*rows)))


def approx_distinct_reviewers(reviews: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewers per business; repeats cannot change it."""
    return reviews.groupBy("business_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_users")
    )


def conditional_means(restaurant: DataFrame) -> DataFrame:
    """Mean rating and stars for stars <= 3 and for stars >= 3 (three-star reviews in both)."""
    rated = restaurant.filter(F.col("stars").isNotNull())
    low = F.col("stars") <= 3
    high = F.col("stars") >= 3
    wide = rated.agg(
        F.count_if(low).alias("n_le3"),
        F.avg(F.when(low, F.col("rating"))).alias("r_le3"),
        F.avg(F.when(low, F.col("stars"))).alias("s_le3"),
        F.count_if(high).alias("n_ge3"),
        F.avg(F.when(high, F.col("rating"))).alias("r_ge3"),
        F.avg(F.when(high, F.col("stars"))).alias("s_ge3"),
    )
    rows = [
        F.struct(F.lit(g).alias("group"), F.col(f"n_{g}").alias("n"),
                 F.col(f"r_{g}").alias("mean_rating"), F.col(f"s_{g}").alias("mean_stars"))
        for g in ("le3", "ge3")
    ]
    return wide.select(F.inline(F.array(*rows)))


def category_prevalence(venues: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """Share of venues carrying each label and whether it is frequent enough to keep."""
    total = venues.agg(F.count("*").alias("n_total"))
    labels = venues.select(
        "business_id", F.explode(F.array_distinct(C.split_categories("categories"))).alias("label")
    )
    counts = labels.groupBy("label").agg(F.count("*").alias("n_venues"))
    return counts.crossJoin(total).select(
        "label", "n_venues",
        (F.col("n_venues") / F.col("n_total")).alias("share"),
        (F.col("n_venues") / F.col("n_total") >= min_share).alias("kept"),
    )


def bad_probability_by_business(venues: DataFrame) -> DataFrame:
    return venues.select(
        "business_id", "stars",
        C.bad_probability("stars").alias("p_bad"),
        C.clamp_rating("stars").alias("rating_clamped"),
    )


def contained(texts: DataFrame, parts: DataFrame, q: int = 6) -> DataFrame:
    """The distinct rows of ``parts`` (part) that occur somewhere in ``texts`` (text), exactly.

    Each part is looked up by one of its runs of q characters, the one found in the fewest texts, and
    only texts with that run are searched. Parts shorter than q are looked up whole.
    """
    parts, texts = parts.where("part is not null").distinct(), texts.where("text is not null").distinct()
    size = F.least(F.length("part"), F.lit(q))
    runs = lambda text, size: F.array_distinct(F.transform(
        F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1)), lambda i: F.substr(F.col(text), i, size)))
    sizes = [x.size for x in parts.select(size.alias("size")).distinct().collect()]  # at most q + 1 numbers
    if not sizes:
        return parts
    found = texts.select("text", F.explode(F.array(*map(F.lit, sorted(sizes)))).alias("size")).select(
        "text", F.explode(runs("text", F.col("size"))).alias("run"))
    own = parts.select("part", F.explode(runs("part", size)).alias("run"))
    rarest = own.join(found.groupBy("run").agg(F.count("*").alias("n")), "run", "left").groupBy("part").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)), "run"))["run"].alias("run"))
    return rarest.join(found, "run").where(F.contains("text", "part")).select("part").distinct()
