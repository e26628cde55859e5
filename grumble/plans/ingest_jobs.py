"""Jobs over collected data: API responses, crawled profile pages, scraped reviews and user
requests, up to the places-to-avoid answer. Each public job takes (spark, data_dir)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grumble import session
from grumble.functions import columns as C
from grumble.operators import evaluate as E
from grumble.operators import relational as R
from grumble.sources import pages as PG
from grumble.sources import payloads as PL
from grumble.sources import store
from grumble.sources.tables import read_table

ACTIVE = C.DEFAULT_ACTIVE_TOPICS


def _search(spark, data_dir):
    return read_table(spark, data_dir, "search_payloads")


def _review_payloads(spark, data_dir):
    return read_table(spark, data_dir, "review_payloads")


def _pages(spark, data_dir):
    return read_table(spark, data_dir, "profile_pages")


def _scraped(spark, data_dir):
    return read_table(spark, data_dir, "scraped_reviews")


# --------------------------------------------------------------------------------------------
# API responses


def api_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen record of every business in good search responses (with url and image_url)."""
    return PL.first_businesses(PL.search_candidates(_search(spark, data_dir)))


def collect_search_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated API business collection; invalid bodies are quarantined and only ids not yet
    in the collection are inserted, so replaying a batch adds nothing."""
    search = _search(spark, data_dir)
    store.write_table(
        PL.quarantine(PL.parse_bodies(search, PL.SEARCH_BODY_SCHEMA)),
        session.data_output_path(spark, data_dir, "quarantine", "search_payloads"),
    )
    batch = api_businesses(spark, data_dir).select(*PL.BUSINESS_COLUMNS)
    path = session.data_output_path(spark, data_dir, "collections", "api_businesses")
    return store.insert_if_absent(spark, batch, "id", path)


def refresh_business_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current details of every collected business and whether they changed since it was first
    seen. Writes the parsed responses, the invalid bodies and a new snapshot of the collection."""
    def path(*parts: str) -> str:
        return session.data_output_path(spark, data_dir, *parts)

    search = _search(spark, data_dir)
    store.write_and_reload(
        spark, PL.quarantine(PL.parse_bodies(search, PL.SEARCH_BODY_SCHEMA)), path("quarantine", "business_details"))
    details = store.write_and_reload(
        spark, PL.business_details(PL.search_candidates(search)), path("business_details"))
    return store.write_and_reload(spark, PL.latest_details(details), path("collections", "current_businesses"))


def search_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed search calls with error code, malformed flag and quota flag."""
    return PL.fetch_errors(_search(spark, data_dir))


def api_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.first_reviews(PL.review_candidates(_review_payloads(spark, data_dir)))


def collect_api_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated API review collection tagged with the requested business."""
    payloads = _review_payloads(spark, data_dir)
    store.write_table(
        PL.quarantine(PL.parse_bodies(payloads, PL.REVIEW_BODY_SCHEMA)),
        session.data_output_path(spark, data_dir, "quarantine", "review_payloads"),
    )
    path = session.data_output_path(spark, data_dir, "collections", "api_reviews")
    return store.insert_if_absent(spark, api_reviews(spark, data_dir), "id", path)


def collect_api_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User collection from users nested in review responses."""
    users = PL.first_users(PL.review_candidates(_review_payloads(spark, data_dir)))
    path = session.data_output_path(spark, data_dir, "collections", "api_users")
    return store.insert_if_absent(spark, users, "user_id", path)


def plan_crawl_batches(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Numbered work lists of ``size`` profile URLs for the users without a fetched page, by user
    id; each list is also written as a text file with one URL per line."""
    fetched = _pages(spark, data_dir).filter((F.col("status") == 200) & F.col("html").isNotNull())
    done = fetched.select(F.substring_index("url", "=", -1).alias("user_id"))
    pending = (
        PL.first_users(PL.review_candidates(_review_payloads(spark, data_dir)))
        .filter(F.col("user_id").isNotNull()).select("user_id", "profile_url")
        .join(done, "user_id", "left_anti")
    )
    numbered = R.with_position(pending, "user_id")
    batches = store.write_and_reload(spark, numbered.select(
        "user_id", "profile_url", F.floor(F.col("position") / size).cast("int").alias("batch"),
        (F.col("position") % size).cast("int").alias("position"),
    ), session.data_output_path(spark, data_dir, "crawl_batches"))
    lists = batches.repartition("batch").sortWithinPartitions("batch", "position")
    lists.select("batch", F.coalesce("profile_url", F.lit("")).alias("value")).write.partitionBy("batch").text(
        session.run_path(spark, session.dataset_key(data_dir), "crawl_lists"))
    return batches


def mark_fetched_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """rev_api '1' for businesses whose reviews were fetched; pending for the rest. Written as
    a new snapshot, never over the collection being read."""
    fetched = PL.businesses_with_fetched_reviews(_review_payloads(spark, data_dir)).withColumn(
        "rev_api", F.lit("1")
    )
    marked = api_businesses(spark, data_dir).select("id").join(fetched, "id", "left").select(
        "id", "rev_api", F.col("rev_api").isNull().alias("pending")
    )
    return store.write_and_reload(
        spark, marked, session.data_output_path(spark, data_dir, "snapshots", "api_businesses_marked")
    )


def user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile URL last seen for each API user."""
    return PL.latest_profile_urls(PL.review_candidates(_review_payloads(spark, data_dir)))


def display_addresses(spark: SparkSession, data_dir: str, sep: str = "") -> DataFrame:
    """Printable address of each API business: display lines joined by ``sep``."""
    b = api_businesses(spark, data_dir)
    return b.select(
        "id",
        F.coalesce(F.array_join("display_address", sep), F.lit("")).alias("address"),
    )


def backfill_done_flag(spark: SparkSession, data_dir: str, anywhere: bool = False) -> DataFrame:
    """Whether each API business has a collected review, matched by the alias of review URLs. With
    ``anywhere``, the business's alias may stand anywhere in the URL instead."""
    reviews, businesses = api_reviews(spark, data_dir), api_businesses(spark, data_dir).select("id", "alias")
    aliases = R.contained(reviews.select(F.col("url").alias("text")), businesses.select(F.col("alias").alias("part"))).select(
        F.col("part").alias("alias")) if anywhere else reviews.select("alias").distinct()
    return businesses.join(aliases.withColumn("hit", F.lit(True)), "alias", "left").select(
        "id", "alias", F.coalesce("hit", F.lit(False)).alias("has_reviews")
    )


def search_requests(spark: SparkSession, data_dir: str, page: int = 50, last: int = 950) -> DataFrame:
    """Search calls to make: each requested location times result offsets, marked if fetched."""
    locations = (
        read_table(spark, data_dir, "lookups")
        .select(F.trim("location").alias("location"))
        .filter(F.col("location") != "")
        .distinct()
    )
    plan = locations.select(
        "location", F.explode(F.sequence(F.lit(0), F.lit(last), F.lit(page))).alias("offset")
    )
    done = (
        _search(spark, data_dir).filter(F.col("status") == 200)
        .select(F.trim("location").alias("location"), "offset").distinct()
        .withColumn("fetched", F.lit(True))
    )
    return plan.join(done, ["location", "offset"], "left").select(
        "location", F.col("offset").cast("int").alias("offset"),
        F.replace(F.col("location"), F.lit(" "), F.lit("+")).alias("query"),
        F.coalesce("fetched", F.lit(False)).alias("fetched"),
    )


# --------------------------------------------------------------------------------------------
# Profile pages


def scrape_profile_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review records from crawled profile pages; blocks without a star rating go to rejects."""
    parsed = PG.parse_blocks(PG.review_blocks(_pages(spark, data_dir)))
    store.write_table(
        parsed.filter(F.col("rating").isNull()),
        session.data_output_path(spark, data_dir, "rejects", "profile_review_blocks"),
    )
    records = PG.first_scraped(parsed.filter(F.col("rating").isNotNull()))
    path = session.data_output_path(spark, data_dir, "collections", "scraped_from_pages")
    return store.insert_if_absent(spark, records, "id", path)


def profile_followup_urls(spark: SparkSession, data_dir: str, cap: int = 50) -> DataFrame:
    """Follow-up profile page URLs still to crawl, from each user's review count."""
    pages = _pages(spark, data_dir)
    return PG.followup_urls(PG.review_counts(pages), pages, cap)


def merge_page_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cached page per URL, written as a new snapshot."""
    cache = PG.page_cache(_pages(spark, data_dir))
    return store.write_and_reload(
        spark, cache, session.data_output_path(spark, data_dir, "snapshots", "page_cache")
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain text of every good profile page."""
    return PG.plain_text(_pages(spark, data_dir))


def page_url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base URL, last path segment, user id and page offset of each crawled URL."""
    return PG.url_parts(_pages(spark, data_dir))


# --------------------------------------------------------------------------------------------
# Scraped reviews


def first_scraped_records(scraped: DataFrame) -> DataFrame:
    """One record per scraped id: earliest scraped_at, ties by text, then the other columns."""
    order = F.struct("scraped_at", "text", "rating", "category", "date", "alias", "user_id", "biz_id")
    return scraped.groupBy("id").agg(F.min(order).alias("r")).select(
        "id", "r.rating", "r.text", "r.category", "r.date", "r.alias", "r.user_id", "r.biz_id",
        "r.scraped_at",
    )


def bad_scraped_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped reviews whose text rating reads as a number below three."""
    return R.bad_scraped_reviews(_scraped(spark, data_dir))


def scraped_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped reviews per numeric rating (one record per id)."""
    records = first_scraped_records(_scraped(spark, data_dir))
    return records.groupBy(F.trim("rating").try_cast("double").alias("rating_value")).agg(
        F.count("*").alias("n_reviews")
    )


def backfill_api_business_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """API business id of each scraped review, by exact alias."""
    by_alias = api_businesses(spark, data_dir).groupBy("alias").agg(
        F.min("id").alias("business_id")
    )
    return _scraped(spark, data_dir).select("id", "user_id", "alias", "scraped_at").join(
        by_alias, "alias", "left"
    ).select("id", "user_id", "alias", "scraped_at", "business_id")


def export_reviews_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON array of reviews per scraped user, written as one JSON line per user."""
    records = first_scraped_records(_scraped(spark, data_dir))
    per_user = records.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("id", "rating", "text", "date", "alias"))).alias("rs")
    )
    out = per_user.select(
        "user_id",
        F.size("rs").cast("bigint").alias("n_reviews"),
        F.to_json("rs", {"ignoreNullFields": "false"}).alias("reviews_json"),
    )
    path = session.data_output_path(spark, data_dir, "exports", "reviews_by_user")
    store.write_json_lines(out, path)
    return spark.read.schema("user_id string, n_reviews bigint, reviews_json string").json(path)


def profile_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in topic profiles of scraped users from their bad scraped reviews."""
    bad = R.bad_scraped_reviews(_scraped(spark, data_dir))
    first = bad.groupBy("id").agg(
        F.min(F.struct("scraped_at", "text", "user_id")).alias("r")
    ).select("id", "r.user_id", "r.text")
    per_user = first.groupBy("user_id").agg(
        F.array_sort(F.collect_set(C.stand_in_topic("text"))).alias("topics"),
        F.count("*").alias("n_reviews"),
    )
    return per_user.select("user_id", "topics", C.topic_labels("topics").alias("labels"), "n_reviews")


def business_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """(business_id, flags): stand-in topics of each API business's low-rated collected reviews."""
    low = api_reviews(spark, data_dir).filter(F.col("rating") < 3)
    return low.groupBy("business_id").agg(
        F.array_sort(F.collect_set(C.stand_in_topic("text"))).alias("flags")
    )


def predict_bad_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad-visit prediction for each scraped review whose business is known: the user's topics
    meet the topics flagged for the business."""
    scraped = _scraped(spark, data_dir)
    by_alias = api_businesses(spark, data_dir).groupBy("alias").agg(F.min("id").alias("business_id"))
    matched = scraped.join(by_alias, "alias")
    first = matched.groupBy("id").agg(
        F.min(F.struct("scraped_at", "text", "rating", "user_id", "business_id")).alias("r")
    ).select("id", "r.rating", "r.user_id", "r.business_id")
    users = profile_new_users(spark, data_dir).select("user_id", "topics")
    flags = business_flags(spark, data_dir)
    joined = first.join(users, "user_id", "left").join(flags, "business_id", "left")
    empty = F.array().cast("array<int>")
    reasons = F.array_sort(F.array_intersect(F.coalesce("topics", empty), F.coalesce("flags", empty)))
    return joined.select(
        "id", "user_id", "business_id",
        reasons.alias("reasons"),
        (F.size(reasons) > 0).alias("predicted_bad"),
        (F.trim("rating").try_cast("double") < 3).alias("actual_bad"),
    )


def validate_on_scraped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, recall and precision of the topic predictor and of 'rating < 4' on
    scraped reviews, with a one-sided test that topics recall more bad visits."""
    pairs = predict_bad_pairs(spark, data_dir).filter(F.col("actual_bad").isNotNull())
    ratings = api_businesses(spark, data_dir).select(F.col("id").alias("business_id"), "rating")
    rows = pairs.join(ratings, "business_id", "left").select(
        "actual_bad", F.col("predicted_bad").alias("topics"),
        F.coalesce(F.col("rating") < 4, F.lit(False)).alias("rating_lt_4"),
    )
    a = F.col("actual_bad")
    aggs = []
    for name in ("topics", "rating_lt_4"):
        p = F.col(name)
        aggs += [
            F.count_if(p & a).alias(f"{name}__tp"), F.count_if(p & ~a).alias(f"{name}__fp"),
            F.count_if(~p & a).alias(f"{name}__fn"), F.count_if(~p & ~a).alias(f"{name}__tn"),
        ]
    wide = rows.agg(*aggs)
    positives = F.col("topics__tp") + F.col("topics__fn")
    r1 = F.try_divide(F.col("topics__tp"), positives)
    r0 = F.try_divide(F.col("rating_lt_4__tp"), positives)
    pooled = F.try_divide(F.col("topics__tp") + F.col("rating_lt_4__tp"), 2 * positives)
    z = E.proportion_z(r0, r1, positives, positives, pooled)
    wide = wide.withColumn("z", z).withColumn("p_value", E.p_value(F.col("z"), "upper"))

    def rate(num, den):
        return F.when(den == 0, F.lit(0.0)).otherwise(num / den)

    structs = []
    for name in ("topics", "rating_lt_4"):
        tp, fp, fn, tn = (F.col(f"{name}__{c}") for c in ("tp", "fp", "fn", "tn"))
        structs.append(F.struct(
            F.lit(name).alias("predictor"), tp.alias("tp"), fp.alias("fp"), fn.alias("fn"),
            tn.alias("tn"), rate(tp, tp + fn).alias("recall"), rate(tp, tp + fp).alias("precision"),
            (F.col("z") if name == "topics" else F.lit(None).cast("double")).alias("z"),
            (F.col("p_value") if name == "topics" else F.lit(None).cast("double")).alias("p_value"),
        ))
    return wide.select(F.inline(F.array(*structs)))


# --------------------------------------------------------------------------------------------
# Requests


def request_topic_sets(
    spark: SparkSession, data_dir: str, active: Sequence[int] = ACTIVE
) -> DataFrame:
    """Active topic ids and canonical labels of the profile each request carries."""
    lookups = read_table(spark, data_dir, "lookups")
    topics = C.parse_topics("topics", active)
    return lookups.select("request_id", topics.alias("topics")).select(
        "request_id", "topics", C.topic_labels("topics").alias("labels")
    )


def candidates_by_zip(businesses: DataFrame, per_zip: int = 100) -> DataFrame:
    """At most ``per_zip`` businesses per zip code, the first by alias then id."""
    w = Window.partitionBy("zip_code").orderBy("alias", "id")
    return (
        businesses.filter(F.col("zip_code").isNotNull())
        .withColumn("n", F.row_number().over(w))
        .filter(F.col("n") <= per_zip)
        .drop("n")
    )


def rank_for_display(scored: DataFrame) -> DataFrame:
    """Rank within (request, bad): bad places by rating descending, others ascending."""
    signed = F.when(F.col("bad"), -F.col("rating")).otherwise(F.col("rating"))
    w = Window.partitionBy("request_id", "bad").orderBy(signed.asc_nulls_last(), F.col("business_id"))
    return scored.withColumn("rank", F.row_number().over(w).cast("int"))


def answer_requests(
    requests: DataFrame, businesses: DataFrame, flags: DataFrame, per_zip: int = 100
) -> DataFrame:
    """Places-to-avoid rows for every request in one plan: candidates of the requested zip, the
    topics shared with the user's profile as reasons, and the display rank."""
    cands = candidates_by_zip(businesses, per_zip).select(
        F.col("id").alias("business_id"), "alias", "name", "rating", "zip_code"
    )
    reqs = requests.select("request_id", F.trim("location").alias("zip_code"), "topics")
    empty = F.array().cast("array<int>")
    joined = reqs.join(cands, "zip_code").join(flags, "business_id", "left")
    reasons = F.array_sort(F.array_intersect(F.coalesce("topics", empty), F.coalesce("flags", empty)))
    scored = joined.select(
        "request_id", "business_id", "alias", "name", "rating",
        (F.size(reasons) > 0).alias("bad"), reasons.alias("reasons"),
    )
    return rank_for_display(scored)


def _requests(spark, data_dir):
    lookups = read_table(spark, data_dir, "lookups")
    return lookups.select("request_id", "location", C.parse_topics("topics", ACTIVE).alias("topics"))


def places_to_avoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked places-to-avoid list of every request, written as one result table."""
    result = answer_requests(
        _requests(spark, data_dir), api_businesses(spark, data_dir), business_flags(spark, data_dir)
    )
    return store.write_and_reload(
        spark, result, session.data_output_path(spark, data_dir, "results", "places_to_avoid")
    )


def result_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escaped link and image markup for each places-to-avoid row."""
    rows = places_to_avoid(spark, data_dir).select("request_id", "business_id", "name")
    display = api_businesses(spark, data_dir).select(
        F.col("id").alias("business_id"), "url", "image_url"
    )
    joined = rows.join(display, "business_id", "left")
    link = F.concat(
        F.lit('<a href="'), C.html_escape(F.coalesce("url", F.lit(""))), F.lit('">'),
        C.html_escape(F.coalesce("name", F.lit(""))), F.lit("</a>"),
    )
    image = F.when(
        F.coalesce(F.col("image_url"), F.lit("")) == "", F.lit("")
    ).otherwise(F.concat(F.lit('<img src="'), C.html_escape("image_url"), F.lit('">')))
    return joined.select("request_id", "business_id", link.alias("link"), image.alias("image"))


# --------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect); tests compare the jobs with it.

SEARCH_REQUESTS_SQL = """
WITH l AS (SELECT DISTINCT trim(location) AS location FROM lookups WHERE trim(location) <> '')
SELECT location, (50 * i)::INTEGER AS "offset", replace(location, ' ', '+') AS query,
       EXISTS (SELECT 1 FROM search_payloads s WHERE s.status = 200 AND trim(s.location) = l.location AND s."offset" = 50 * i) AS fetched
FROM l, range(20) x(i)
"""

PAGE_URL_PARTS_SQL = """
SELECT page_id, string_split(url, '?')[1] AS base_url, string_split(string_split(url, '?')[1], '/')[-1] AS alias_or_path,
       string_split(url, '=')[-1] AS user_id,
       coalesce(try_cast(nullif(regexp_extract(url, '[?&]rec_pagestart=([0-9]+)', 1), '') AS INTEGER), 0) AS page_offset
FROM profile_pages
"""

MERGE_PAGE_CACHE_SQL = """
SELECT url, coalesce(first(html ORDER BY fetched_at, page_id) FILTER (status = 200 AND html IS NOT NULL), 'Error') AS html,
       count(*) FILTER (status = 200 AND html IS NOT NULL) > 0 AS cached, count(*) AS attempts
FROM profile_pages GROUP BY url
"""

BAD_SCRAPED_REVIEWS_SQL = """
SELECT id, user_id, alias, try_cast(trim(rating) AS DOUBLE) AS rating_value, text, scraped_at AT TIME ZONE 'UTC' AS scraped_at
FROM scraped_reviews
WHERE try_cast(trim(rating) AS DOUBLE) < 3
"""

SCRAPED_RATING_HISTOGRAM_SQL = """
WITH f AS (SELECT rating FROM scraped_reviews QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at, text NULLS FIRST, rating NULLS FIRST) = 1)
SELECT try_cast(trim(rating) AS DOUBLE) AS rating_value, count(*) AS n_reviews FROM f GROUP BY 1
"""

PROFILE_NEW_USERS_SQL = f"""
WITH f AS (SELECT user_id, (length(text) % 18)::INTEGER AS topic FROM ({BAD_SCRAPED_REVIEWS_SQL})
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at, text) = 1),
u AS (SELECT user_id, list_sort(list(DISTINCT topic)) AS topics, count(*) AS n_reviews FROM f GROUP BY user_id)
SELECT user_id, topics, array_to_string(list_transform(topics, lambda t: 'cl_t' || t), ' ') AS labels, n_reviews FROM u
"""
