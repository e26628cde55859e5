"""Extracting records from crawled profile pages with column expressions.

The pages follow one known layout, so each field is a regular expression over the page or over
one review block; no general HTML parser runs per row. Patterns avoid lookaround.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grumble.functions import columns as C

_BLOCK_START = "\u0001"
_ATTR_END = "\u0002"
BASE_FOLLOWUP_URL = "https://www.reviews.example/user_details_reviews_self?rec_pagestart="


def _extract(col, pattern: str, group: int = 1):
    return F.regexp_extract(col, pattern, group)


def review_blocks(pages: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at, block_no, attrs, body): one row per div carrying a
    data-review-id attribute, with the text up to the next such div."""
    ok = pages.filter((F.col("status") == 200) & F.col("html").isNotNull())
    marked = F.regexp_replace(
        "html", r"<div\s([^>]*data-review-id=[^>]*)>", _BLOCK_START + "$1" + _ATTR_END
    )
    parts = ok.select(
        "page_id", "url", "fetched_at", F.posexplode(F.split(marked, _BLOCK_START)).alias("block_no", "part")
    ).filter(F.col("block_no") > 0)
    return parts.select(
        "page_id", "url", "fetched_at", "block_no",
        F.substring_index("part", _ATTR_END, 1).alias("attrs"),
        F.substring_index("part", _ATTR_END, -1).alias("body"),
    )


def parse_blocks(blocks: DataFrame) -> DataFrame:
    """Fields of each review block; ``stars_title`` is null when the rating div is missing."""
    classes = F.split(_extract("attrs", r'class="([^"]*)"'), r"\s+")
    title = _extract("body", r'<div\s[^>]*class="i-stars[^"]*"[^>]*title="([^"]*)"')
    text_html = _extract("body", r"(?s)<p[^>]*>(.*?)</p>")
    category = F.when(
        F.col("body").rlike(r'<span\s[^>]*class="category-str-list"'),
        _extract("body", r'(?s)<span\s[^>]*class="category-str-list"[^>]*>(.*?)</span>'),
    )
    date = _extract("body", r'(?s)<span\s[^>]*class="rating-qualifier"[^>]*>(.*?)</span>')
    href = _extract("body", r'<a\s[^>]*class="biz-name[^"]*"[^>]*href="([^"]*)"')
    return blocks.filter(F.array_contains(classes, "review")).select(
        "page_id", "fetched_at", "block_no",
        _extract("attrs", r'data-review-id="([^"]*)"').alias("id"),
        F.when(title != "", F.substring_index(title, " ", 1)).alias("rating"),
        C.html_unescape(C.strip_tags(text_html, "")).alias("text"),
        category.alias("category"),
        F.regexp_replace(date, r"^[ \t\r\n]+|[ \t\r\n]+$", "").alias("date"),
        F.substring_index(href, "/", -1).alias("alias"),
        C.after_last("url", "=").alias("user_id"),
    )


SCRAPED_COLUMNS = ["id", "rating", "text", "category", "date", "alias", "user_id"]


def first_scraped(parsed: DataFrame) -> DataFrame:
    """One record per review id from the earliest page (then page id, then block order)."""
    order = F.struct("fetched_at", "page_id", "block_no")
    record = F.struct(*SCRAPED_COLUMNS[1:])
    return (
        parsed.groupBy("id")
        .agg(F.min_by(record, order).alias("r"))
        .select("id", "r.*")
    )


def review_counts(pages: DataFrame) -> DataFrame:
    """(user_id, review_count) from each user's earliest good first profile page."""
    first_pages = pages.filter(
        (F.col("status") == 200) & F.col("url").contains("user_details?userid=")
    )
    n = _extract("html", r'<li\s[^>]*class="review-count"[^>]*>\s*<strong>\s*(\d+)\s*</strong>')
    counted = first_pages.select(
        C.after_last("url", "=").alias("user_id"), "fetched_at", "page_id",
        F.when(n != "", n.try_cast("int")).alias("n"),
    ).filter(F.col("n").isNotNull())
    return counted.groupBy("user_id").agg(
        F.min_by("n", F.struct("fetched_at", "page_id")).alias("review_count")
    )


def followup_urls(counts: DataFrame, pages: DataFrame, cap: int | None = 50) -> DataFrame:
    """Follow-up page URLs at offsets 10, 20, ... below min(count, cap), with whether a good
    fetch of exactly that URL exists."""
    limit = F.least(F.col("review_count"), F.lit(cap)) if cap else F.col("review_count")
    offsets = counts.filter(limit > 10).select(
        "user_id", "review_count", F.explode(F.sequence(F.lit(10), limit - 1, F.lit(10))).alias("offset")
    )
    urls = offsets.withColumn(
        "url",
        F.concat(F.lit(BASE_FOLLOWUP_URL), F.col("offset").cast("string"), F.lit("&userid="), "user_id"),
    )
    fetched = pages.filter(F.col("status") == 200).select("url").distinct().withColumn(
        "fetched", F.lit(True)
    )
    return urls.join(fetched, "url", "left").select(
        "user_id", "review_count", "offset", "url", F.coalesce("fetched", F.lit(False)).alias("fetched")
    )


def page_cache(pages: DataFrame) -> DataFrame:
    """One row per URL: the earliest good body, else 'Error'; with the number of attempts."""
    good = F.when(
        (F.col("status") == 200) & F.col("html").isNotNull(),
        F.struct("fetched_at", "page_id", "html"),
    )
    agg = pages.groupBy("url").agg(F.min(good).alias("best"), F.count("*").alias("attempts"))
    return agg.select(
        "url",
        F.coalesce(F.col("best.html"), F.lit("Error")).alias("html"),
        F.col("best").isNotNull().alias("cached"),
        "attempts",
    )


def plain_text(pages: DataFrame) -> DataFrame:
    """Page text without tags or common entities, white space collapsed."""
    ok = pages.filter((F.col("status") == 200) & F.col("html").isNotNull())
    text = C.html_unescape(C.strip_tags("html", " "))
    text = F.regexp_replace(text, r"[ \t\r\n]+", " ")
    return ok.select("page_id", "url", F.trim(text).alias("text"))


def url_parts(pages: DataFrame) -> DataFrame:
    offset = _extract("url", r"[?&]rec_pagestart=(\d+)")
    base = C.strip_query("url")
    return pages.select(
        "page_id",
        base.alias("base_url"),
        F.substring_index(base, "/", -1).alias("alias_or_path"),
        C.after_last("url", "=").alias("user_id"),
        F.coalesce(F.when(offset != "", offset.try_cast("int")), F.lit(0)).alias("page_offset"),
    )
