"""Business details, crawl lists and SQL over the cleaned tables, against plain Python."""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from grumble.operators import relational as R
from grumble.plans import ingest_jobs as IJ
from grumble.plans import review_jobs as RJ
from grumble.sources import payloads as PL


def test_details_follow_the_latest_response(spark, small_dir):
    seen = defaultdict(list)
    for row in pq.read_table(f"{small_dir}/search_payloads.parquet").to_pylist():
        try:
            found = json.loads(row["body"]).get("businesses") or []
        except ValueError:
            continue
        if row["status"] == 200:
            for at, item in enumerate(found):
                if item.get("id"):
                    seen[item["id"]].append(((row["fetched_at"], row["fetch_id"], at), item))
    want = {}
    for key, items in seen.items():
        items.sort(key=lambda x: x[0])
        first, last = items[0][1], items[-1][1]
        changed = any(first.get(x) != last.get(x) for x in ("rating", "review_count", "price", "is_closed"))
        want[key] = (*(last.get(x) for x in ("name", "rating", "review_count", "price", "phone", "is_closed")),
                     len(items), changed)
    got = {r[0]: tuple(r)[1:] for r in IJ.refresh_business_details(spark, small_dir).collect()}
    assert got == want


def test_changed_details(spark):
    # Made-up responses: x lost its price later, y only got a new name; they arrive out of order.
    details = spark.createDataFrame([
        ("x", "X", 4.0, 9, None, None, False, 2), ("x", "X", 4.0, 9, "$$", "1", False, 1),
        ("y", "Y", None, 5, None, None, False, 1), ("y", "Why", None, 5, None, None, False, 2),
    ], "business_id string, name string, rating double, review_count long, price string, phone string, "
       "is_closed boolean, arrival int")
    got = {tuple(r) for r in PL.latest_details(details).collect()}
    assert got == {("x", "X", 4.0, 9, None, None, False, 2, True), ("y", "Why", None, 5, None, None, False, 2, False)}


def test_crawl_lists_cover_pending_users_in_order(spark, small_dir):
    users = {r["user_id"] for r in IJ.collect_api_users(spark, small_dir).collect() if r["user_id"]}
    done = {r["url"].rsplit("=", 1)[-1] for r in pq.read_table(f"{small_dir}/profile_pages.parquet").to_pylist()
            if r["status"] == 200 and r["html"] is not None}
    got = {r["user_id"]: (r["batch"], r["position"]) for r in IJ.plan_crawl_batches(spark, small_dir, 7).collect()}
    assert got == {user: divmod(i, 7) for i, user in enumerate(sorted(users - done))}


def test_positions_across_ranges(spark):
    rows = spark.range(0, 5000, 1, 8).selectExpr("(id * 7919) % 5000 AS key").repartition(8)
    assert all(r["key"] == r["position"] for r in R.with_position(rows, "key").collect())


def test_city_report(spark, small_dir):
    reviews = defaultdict(list)
    for r in RJ.restaurant_reviews(spark, small_dir).collect():
        reviews[r["business_id"]].append(r["stars"])
    cities = defaultdict(list)
    for v in pq.read_table(f"{small_dir}/venues.parquet").to_pylist():
        if "Restaurants" in (v["categories"] or "") and v["review_count"] > 10:
            cities[v["city"]].append(v)
    got = {r["city"]: r for r in RJ.report_cities_by_sql(spark, small_dir).collect()}
    assert got.keys() == cities.keys()
    for city, venues in cities.items():
        stars = [x for v in venues for x in reviews[v["business_id"]]]
        rated = [x for x in stars if x is not None]
        row = got[city]
        assert (row["restaurants"], row["reviews"]) == (len(venues), len(stars))
        assert row["mean_rating"] == pytest.approx(sum(v["stars"] for v in venues) / len(venues))
        assert row["bad_share"] == (pytest.approx(sum(x < 3 for x in rated) / len(rated)) if rated else None)
    assert RJ.report_cities_by_sql(spark, small_dir, "SELECT count(*) FROM business").first()[0] > 0
