"""A crawl handed over as files: reviews as JSON arrays, businesses as JSON lines, users as CSV with a
header, and locations as text lines.

Each record is one line, so that large files can be read by many tasks. Nothing is lost on the way:
line breaks, quotes, backslashes and outer spaces return unchanged, and null differs from empty
text. Lines that can't be read are set aside with their kind.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVIEW = "id string, user_id string, alias string, rating string, text string, category string, date string"
BUSINESS = "id string, alias string, name string, rating double, review_count long, price string, category_titles array<string>, city string, zip_code string"
USER = "user_id string, name string, profile_url string"
#: Backslashes within a text are doubled, so none is taken for null.
_CSV = {"quote": '"', "escape": '"', "emptyValue": "", "nullValue": r"\N", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


class Crawl(NamedTuple):
    reviews: DataFrame
    businesses: DataFrame
    users: DataFrame
    locations: DataFrame  # location
    unreadable: DataFrame  # kind, line


def _names(schema: str) -> list[str]:
    return [x.split()[0] for x in schema.split(", ")]


def _on_one_line(text: Column) -> Column:
    for raw, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(raw), F.lit(written))
    return text


def _as_it_was(text: Column) -> Column:
    """Undo ``_on_one_line``: between doubled backslashes, a single one marks a line break."""
    def line_breaks(x: Column) -> Column:
        return F.replace(F.replace(x, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    return F.array_join(F.transform(F.split(text, r"\\\\"), line_breaks), "\\")


def write_crawl(folder: str, reviews: DataFrame, businesses: DataFrame, users: DataFrame, locations: DataFrame) -> None:
    """Write a crawl to the new ``folder``: each user's reviews are one JSON array. A line break
    within a location becomes a space."""
    options = {"ignoreNullFields": "false"}
    arrays = reviews.groupBy("user_id").agg(F.to_json(F.array_sort(F.collect_list(F.struct(*_names(REVIEW)))), options).alias("value"))
    arrays.select("value").write.text(f"{folder}/reviews")
    businesses.select(F.to_json(F.struct(*_names(BUSINESS)), options).alias("value")).write.text(f"{folder}/businesses")
    users.select(*(_on_one_line(F.col(x)).alias(x) for x in _names(USER))).write.options(
        **_CSV | {"emptyValue": '""'}, header=True).csv(f"{folder}/users")
    locations.select(F.regexp_replace("location", r"\r\n|\r|\n", " ").alias("value")).where("value is not null").write.text(f"{folder}/locations")


def read_crawl(spark: SparkSession, folder: str) -> Crawl:
    """Read the files that ``write_crawl`` describes, with declared columns."""
    def lines(kind: str) -> DataFrame:
        return spark.read.option("lineSep", "\n").text(f"{folder}/{kind}").withColumn("kind", F.lit(kind))

    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unreadable"}
    arrays = lines("reviews").withColumn("x", F.from_json("value", f"array<struct<{REVIEW}>>", options)).withColumn(
        "bad", F.coalesce(F.exists("x", lambda x: x.id.isNull()), F.lit(True)) | ~F.rtrim("value").endswith("]"))
    businesses = lines("businesses").withColumn("x", F.from_json("value", f"{BUSINESS}, _unreadable string", options)).withColumn(
        "bad", F.col("x").isNull() | F.col("x._unreadable").isNotNull() | F.col("x.id").isNull())
    header = F.lit(",".join(_names(USER)))
    users = lines("users").where(F.rtrim("value") != header).withColumn(
        "x", F.from_csv("value", f"{USER}, _unreadable string", {**_CSV, **options})).withColumn(
        "bad", F.col("x._unreadable").isNotNull() | F.col("x.user_id").isNull())
    unreadable = [x.where("bad").select("kind", F.col("value").alias("line")) for x in (arrays, businesses, users)]
    good = lambda x, schema: x.where("not bad").select(*(F.col(f"x.{n}").alias(n) for n in _names(schema)))
    return Crawl(
        arrays.where("not bad").select(F.inline("x")), good(businesses, BUSINESS),
        good(users, USER).select(*(_as_it_was(F.col(x)).alias(x) for x in _names(USER))),
        lines("locations").select(F.col("value").alias("location")), unreadable[0].union(unreadable[1]).union(unreadable[2]))


def crawl_reviews(crawl: Crawl) -> DataFrame:
    """One row per review: with the name of its user, the business of exactly its alias (the smallest
    id if several share it), and whether one of the locations is that business's zip code."""
    users = crawl.users.groupBy("user_id").agg(F.min("name").alias("user_name"))
    places = crawl.businesses.groupBy("alias").agg(F.min(F.struct("id", "name", "zip_code")).alias("b"))
    wanted = crawl.locations.select(F.trim("location").alias("zip_code")).distinct().withColumn("requested", F.lit(True))
    places = places.select("alias", F.col("b.id").alias("business_id"), F.col("b.name").alias("business_name"), F.col("b.zip_code").alias("zip_code"))
    places = places.join(wanted, "zip_code", "left").drop("zip_code")
    return crawl.reviews.join(users, "user_id", "left").join(places, "alias", "left").select(
        "id", "user_id", "user_name", "alias", "business_id", "business_name", "rating", "text",
        F.coalesce("requested", F.lit(False)).alias("requested"))
