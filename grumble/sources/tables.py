"""Declared schemas and readers for the stored tables.

Every table is one Parquet dataset named after the table inside a data folder. Reading with a
declared schema means a renamed or retyped column fails at the scan instead of silently
producing nulls, and it lets Parquet prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VENUES_SCHEMA = (
    "business_id STRING, name STRING, address STRING, neighborhood STRING, city STRING, "
    "state STRING, postal_code STRING, latitude DOUBLE, longitude DOUBLE, is_open BIGINT, "
    "review_count BIGINT, stars DOUBLE, categories STRING, "
    "attributes STRUCT<RestaurantsPriceRange2: STRING, NoiseLevel: STRING, "
    "RestaurantsTakeOut: STRING, WiFi: STRING>, "
    "hours STRUCT<Monday: STRING, Tuesday: STRING, Wednesday: STRING, Thursday: STRING, "
    "Friday: STRING, Saturday: STRING, Sunday: STRING>"
)

REVIEWS_SCHEMA = (
    "review_id STRING, user_id STRING, business_id STRING, stars BIGINT, text STRING, "
    "date STRING, useful BIGINT, funny BIGINT, cool BIGINT"
)

_COMPLIMENTS = [
    "hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny", "writer", "photos",
]

REVIEWERS_SCHEMA = (
    "user_id STRING, name STRING, review_count BIGINT, member_since STRING, friends STRING, "
    "useful BIGINT, funny BIGINT, cool BIGINT, fans BIGINT, elite STRING, average_stars DOUBLE, "
    + ", ".join(f"compliment_{c} BIGINT" for c in _COMPLIMENTS)
)

SEARCH_PAYLOADS_SCHEMA = (
    "fetch_id BIGINT, location STRING, offset INT, fetched_at TIMESTAMP, status INT, body STRING"
)

REVIEW_PAYLOADS_SCHEMA = (
    "fetch_id BIGINT, business_id STRING, fetched_at TIMESTAMP, status INT, body STRING"
)

PROFILE_PAGES_SCHEMA = "page_id BIGINT, url STRING, fetched_at TIMESTAMP, status INT, html STRING"

SCRAPED_REVIEWS_SCHEMA = (
    "id STRING, rating STRING, text STRING, category STRING, date STRING, alias STRING, "
    "user_id STRING, biz_id STRING, scraped_at TIMESTAMP"
)

LOOKUPS_SCHEMA = (
    "request_id BIGINT, user_id STRING, location STRING, topics STRING, requested_at TIMESTAMP"
)

SCHEMAS = {
    "venues": VENUES_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "reviewers": REVIEWERS_SCHEMA,
    "search_payloads": SEARCH_PAYLOADS_SCHEMA,
    "review_payloads": REVIEW_PAYLOADS_SCHEMA,
    "profile_pages": PROFILE_PAGES_SCHEMA,
    "scraped_reviews": SCRAPED_REVIEWS_SCHEMA,
    "lookups": LOOKUPS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
