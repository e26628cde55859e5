"""Parsing stored review-site API responses into collections.

Bodies are parsed with declared schemas by ``from_json``; a body that is not valid JSON lands in
the corrupt-record field and is quarantined instead of failing the job. "First record wins" is
decided by an explicit arrival order (fetched_at, fetch_id, array position), never by file or
partition order, so late rows are placed where they belong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grumble.functions import columns as C

CORRUPT = "_corrupt_record"
_JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}

SEARCH_BODY_SCHEMA = (
    "businesses ARRAY<STRUCT<id: STRING, alias: STRING, name: STRING, image_url: STRING, "
    "is_closed: BOOLEAN, url: STRING, review_count: BIGINT, "
    "categories: ARRAY<STRUCT<alias: STRING, title: STRING>>, rating: DOUBLE, "
    "coordinates: STRUCT<latitude: DOUBLE, longitude: DOUBLE>, transactions: ARRAY<STRING>, "
    "price: STRING, location: STRUCT<address1: STRING, address2: STRING, address3: STRING, "
    "city: STRING, zip_code: STRING, country: STRING, state: STRING, "
    "display_address: ARRAY<STRING>>, phone: STRING, display_phone: STRING, distance: DOUBLE>>, "
    "total BIGINT, region STRUCT<center: STRUCT<latitude: DOUBLE, longitude: DOUBLE>>, "
    f"error STRUCT<code: STRING, description: STRING>, {CORRUPT} STRING"
)

REVIEW_BODY_SCHEMA = (
    "reviews ARRAY<STRUCT<id: STRING, url: STRING, text: STRING, rating: BIGINT, "
    "time_created: STRING, user: STRUCT<id: STRING, profile_url: STRING, image_url: STRING, "
    "name: STRING>>>, total BIGINT, possible_languages ARRAY<STRING>, "
    f"error STRUCT<code: STRING, description: STRING>, {CORRUPT} STRING"
)

QUOTA_CODE = "ACCESS_LIMIT_REACHED"


def parse_bodies(payloads: DataFrame, schema: str) -> DataFrame:
    """Add ``parsed`` (the body under ``schema``) and ``malformed`` (not valid JSON)."""
    parsed = payloads.withColumn("parsed", F.from_json("body", schema, _JSON_OPTIONS))
    return parsed.withColumn(
        "malformed",
        F.col("body").isNull() | F.col("parsed").isNull() | F.col(f"parsed.{CORRUPT}").isNotNull(),
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rows whose body is not valid JSON, kept with their fetch id and raw body."""
    return parsed.filter("malformed").select("fetch_id", "fetched_at", "status", "body")


def _arrival(pos: Column) -> Column:
    return F.struct(F.col("fetched_at"), F.col("fetch_id"), pos.alias("pos"))


def search_candidates(search: DataFrame) -> DataFrame:
    """One row per business element of every good search response, with its arrival order."""
    parsed = parse_bodies(search, SEARCH_BODY_SCHEMA)
    good = parsed.filter(
        (F.col("status") == 200) & ~F.col("malformed") & F.col("parsed.businesses").isNotNull()
    )
    return good.select(
        "fetch_id", "fetched_at", "location",
        F.posexplode("parsed.businesses").alias("pos", "b"),
    ).withColumn("arrival", _arrival(F.col("pos")))


BUSINESS_COLUMNS = [
    "id", "alias", "name", "rating", "review_count", "price", "category_titles", "city",
    "zip_code", "display_address", "latitude", "longitude", "is_closed", "first_fetch_id",
    "first_fetched_at", "search_location",
]


def first_businesses(candidates: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """The first-seen record of each business id, plus url and image_url for display (and the
    winning arrival order when ``keep_arrival``)."""
    extra = [F.col("arrival")] if keep_arrival else []
    record = F.struct(
        F.col("b.alias").alias("alias"),
        F.col("b.name").alias("name"),
        F.col("b.rating").alias("rating"),
        F.col("b.review_count").alias("review_count"),
        F.col("b.price").alias("price"),
        F.col("b.categories.title").alias("category_titles"),
        F.col("b.location.city").alias("city"),
        F.col("b.location.zip_code").alias("zip_code"),
        F.col("b.location.display_address").alias("display_address"),
        F.col("b.coordinates.latitude").alias("latitude"),
        F.col("b.coordinates.longitude").alias("longitude"),
        F.col("b.is_closed").alias("is_closed"),
        F.col("fetch_id").alias("first_fetch_id"),
        F.col("fetched_at").alias("first_fetched_at"),
        F.col("location").alias("search_location"),
        F.col("b.url").alias("url"),
        F.col("b.image_url").alias("image_url"),
        *extra,
    )
    return (
        candidates.filter(F.col("b.id").isNotNull())
        .groupBy(F.col("b.id").alias("id"))
        .agg(F.min_by(record, F.col("arrival")).alias("r"))
        .select("id", "r.*")
    )


DETAIL_FIELDS = ["name", "rating", "review_count", "price", "phone", "is_closed"]


def business_details(candidates: DataFrame) -> DataFrame:
    """One row per detail response of a business that has an id, with its arrival order."""
    return candidates.filter(F.col("b.id").isNotNull()).select(
        F.col("b.id").alias("business_id"), *[F.col(f"b.{x}").alias(x) for x in DETAIL_FIELDS], "arrival")


def latest_details(details: DataFrame) -> DataFrame:
    """The latest response of each business, the number of its responses, and whether its rating,
    review count, price or closing differs from the first one."""
    record = F.struct(*DETAIL_FIELDS)
    found = details.groupBy("business_id").agg(
        F.max_by(record, "arrival").alias("last"), F.min_by(record, "arrival").alias("first"),
        F.count("*").alias("n_responses"))
    same = F.lit(True)
    for field in ("rating", "review_count", "price", "is_closed"):
        same &= F.col(f"last.{field}").eqNullSafe(F.col(f"first.{field}"))
    return found.select("business_id", "last.*", "n_responses", (~same).alias("changed"))


def fetch_errors(search: DataFrame) -> DataFrame:
    """Failed calls: not status 200, not valid JSON, or carrying an error object."""
    parsed = parse_bodies(search, SEARCH_BODY_SCHEMA)
    code = F.when(~F.col("malformed"), F.col("parsed.error.code"))
    failed = parsed.filter(
        (F.col("status") != 200) | F.col("malformed") | F.col("parsed.error").isNotNull()
    )
    return failed.select(
        "fetch_id", "location", "fetched_at", "status",
        code.alias("error_code"),
        F.when(~F.col("malformed"), F.col("parsed.error.description")).alias("description"),
        F.col("malformed"),
        F.coalesce(code == QUOTA_CODE, F.lit(False)).alias("quota_reached"),
    )


def review_candidates(review_payloads: DataFrame) -> DataFrame:
    """One row per review element of every good review response, tagged with the business."""
    parsed = parse_bodies(review_payloads, REVIEW_BODY_SCHEMA)
    good = parsed.filter(
        (F.col("status") == 200) & ~F.col("malformed") & F.col("parsed.reviews").isNotNull()
    )
    return good.select(
        "fetch_id", "fetched_at", "business_id",
        F.posexplode("parsed.reviews").alias("pos", "r"),
    ).withColumn("arrival", _arrival(F.col("pos")))


REVIEW_COLUMNS = [
    "id", "business_id", "user_id", "rating", "text", "time_created", "url", "alias", "fetch_id",
]


def first_reviews(candidates: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """The first-seen record of each review id (with its arrival order when ``keep_arrival``)."""
    extra = [F.col("arrival")] if keep_arrival else []
    record = F.struct(
        F.col("business_id"),
        F.col("r.user.id").alias("user_id"),
        F.col("r.rating").alias("rating"),
        F.col("r.text").alias("text"),
        F.try_to_timestamp(  # the site's times are UTC, whatever the session's zone
            F.concat("r.time_created", F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")).alias("time_created"),
        F.col("r.url").alias("url"),
        C.last_segment(F.col("r.url")).alias("alias"),
        F.col("fetch_id"),
        *extra,
    )
    return (
        candidates.filter(F.col("r.id").isNotNull())
        .groupBy(F.col("r.id").alias("id"))
        .agg(F.min_by(record, F.col("arrival")).alias("x"))
        .select("id", "x.*")
    )


def first_users(candidates: DataFrame) -> DataFrame:
    """The first-seen profile of each nested user, with their number of distinct reviews."""
    users = candidates.filter(F.col("r.user.id").isNotNull())
    return users.groupBy(F.col("r.user.id").alias("user_id")).agg(
        F.min_by(F.struct(F.col("r.user.profile_url").alias("profile_url"),
                          F.col("r.user.name").alias("name")), F.col("arrival")).alias("u"),
        F.count_distinct("r.id").alias("n_reviews"),
    ).select("user_id", "u.profile_url", "u.name", "n_reviews")


def latest_profile_urls(candidates: DataFrame) -> DataFrame:
    """The profile URL last seen for each user id."""
    return (
        candidates.filter(F.col("r.user.id").isNotNull())
        .groupBy(F.col("r.user.id").alias("user_id"))
        .agg(F.max_by(F.col("r.user.profile_url"), F.col("arrival")).alias("profile_url"))
    )


def businesses_with_fetched_reviews(review_payloads: DataFrame) -> DataFrame:
    """Business ids with at least one good review response (an empty list counts)."""
    parsed = parse_bodies(review_payloads, REVIEW_BODY_SCHEMA)
    return parsed.filter(
        (F.col("status") == 200) & ~F.col("malformed") & F.col("parsed.reviews").isNotNull()
    ).select(F.col("business_id").alias("id")).distinct()
