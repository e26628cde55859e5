"""Jobs over stored API responses and scraped reviews, against plain Python over the same rows."""

from __future__ import annotations

import json
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from grumble.operators import relational as R
from grumble.plans import ingest_jobs as IJ

ACTIVE = [t for t in range(18) if t not in (6, 15)]


class Collected:
    """What the jobs should find, read row by row."""

    def __init__(self, folder: str):
        self.rows = lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        self.businesses, self.reviews, self.profiles, self.fetched = {}, {}, {}, set()
        for _, row, item in sorted(self.items("search_payloads", "businesses"), key=lambda x: x[0]):
            if item.get("id") is not None:
                self.businesses.setdefault(item["id"], (row, item))
        for _, row, item in sorted(self.items("review_payloads", "reviews"), key=lambda x: x[0]):
            if item.get("id") is not None:
                self.reviews.setdefault(item["id"], (row, item))
            if (item.get("user") or {}).get("id") is not None:
                self.profiles[item["user"]["id"]] = item["user"].get("profile_url")
        self.by_alias = {}
        for key, (_, item) in sorted(self.businesses.items()):
            self.by_alias.setdefault(item.get("alias"), key)

    def items(self, table, name):
        for row in self.rows(table):
            try:
                found = json.loads(row["body"])
            except ValueError:
                continue
            if row["status"] == 200 and isinstance(found, dict) and isinstance(found.get(name), list):
                self.fetched.add(row.get("business_id"))
                for at, item in enumerate(found[name]):
                    yield (row["fetched_at"], row["fetch_id"], at), row, item

    def flags(self):
        found = defaultdict(set)
        for row, item in self.reviews.values():
            if item["rating"] < 3:
                found[row["business_id"]].add(len(item["text"]) % 18)
        return found

    def first_scraped(self, wanted):
        """The first record of each id among those wanted."""
        first = {}
        for row in sorted(filter(wanted, self.rows("scraped_reviews")), key=lambda x: (x["scraped_at"], x["text"] or "")):
            first.setdefault(row["id"], row)
        return first.values()

    def pairs(self):
        topics, flags = defaultdict(set), self.flags()
        for row in self.first_scraped(lambda x: (number(x["rating"]) or 9) < 3):
            topics[row["user_id"]].add(len(row["text"]) % 18)
        for row in self.first_scraped(lambda x: x["alias"] in self.by_alias):
            business, rating = self.by_alias[row["alias"]], number(row["rating"])
            reasons = sorted(topics[row["user_id"]] & flags[business])
            yield row["id"], row["user_id"], business, reasons, bool(reasons), None if rating is None else rating < 3


def number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


@pytest.fixture(scope="module")
def known(odd_dir):
    return Collected(odd_dir)


def rows(df, *columns):
    return sorted((tuple(x) for x in (df.select(*columns) if columns else df).collect()), key=repr)


def test_businesses(spark, odd_dir, known):
    want = [(key, x["alias"], x["name"], x["rating"], x["review_count"], x.get("price"), [c["title"] for c in x["categories"]],
             x["location"]["zip_code"], x["location"]["display_address"], row["fetch_id"], row["location"])
            for key, (row, x) in known.businesses.items()]
    got = rows(IJ.collect_search_businesses(spark, odd_dir), "id", "alias", "name", "rating", "review_count", "price", "category_titles",
               "zip_code", "display_address", "first_fetch_id", "search_location")
    assert got == sorted(want, key=repr)
    assert rows(IJ.display_addresses(spark, odd_dir)) == sorted(
        ((x[0], "".join(y for y in x[8] or [] if y is not None)) for x in want), key=repr)


def test_which_businesses_have_reviews(spark, odd_dir, known):
    aliases = {x["url"].split("?")[0].split("/")[-1] for _, x in known.reviews.values() if x.get("url")}
    assert rows(IJ.backfill_done_flag(spark, odd_dir)) == sorted(
        ((key, x["alias"], x["alias"] in aliases) for key, (_, x) in known.businesses.items()), key=repr)
    assert rows(IJ.mark_fetched_businesses(spark, odd_dir)) == sorted(
        ((key, "1" if key in known.fetched else None, key not in known.fetched) for key in known.businesses), key=repr)


def test_aliases_anywhere_in_a_url(spark, odd_dir, known):
    urls = [x["url"] for _, x in known.reviews.values() if x.get("url")]
    assert rows(IJ.backfill_done_flag(spark, odd_dir, anywhere=True)) == sorted(
        ((key, x["alias"], any(x["alias"] in url for url in urls)) for key, (_, x) in known.businesses.items()), key=repr)


@pytest.mark.parametrize("q", [1, 3, 6])
def test_contained_texts_equal_all_pairs(spark, q):
    rng = random.Random(q)
    word = lambda least, most: "".join(rng.choice("abé-") for _ in range(rng.randint(least, most)))
    texts, parts = [None, "", *(word(0, 12) for _ in range(40))], [None, "", "aa", "aa", *(word(1, 8) for _ in range(80))]
    got = R.contained(spark.createDataFrame([(x,) for x in texts], "text string"), spark.createDataFrame([(x,) for x in parts], "part string"), q)
    assert rows(got) == sorted(((p,) for p in set(parts) if p is not None and any(p in t for t in texts if t is not None)), key=repr)


def test_users_and_scraped_businesses(spark, odd_dir, known):
    assert rows(IJ.user_directory(spark, odd_dir)) == sorted(known.profiles.items(), key=repr)
    got = rows(IJ.backfill_api_business_id(spark, odd_dir), "id", "alias", "business_id")
    assert got == sorted(((x["id"], x["alias"], known.by_alias.get(x["alias"])) for x in known.rows("scraped_reviews")), key=repr)


def test_predicted_pairs_and_their_validation(spark, odd_dir, known):
    want = sorted(known.pairs(), key=repr)
    assert want and rows(IJ.predict_bad_pairs(spark, odd_dir)) == want
    judged = [x for x in want if x[5] is not None]
    predictors = {"topics": lambda x: x[4], "rating_lt_4": lambda x: known.businesses[x[2]][1]["rating"] < 4}
    for row in IJ.validate_on_scraped(spark, odd_dir).collect():
        cells = [sum(predictors[row.predictor](x) == p and x[5] == a for x in judged) for p, a in ((1, 1), (1, 0), (0, 1), (0, 0))]
        assert [row.tp, row.fp, row.fn, row.tn] == cells
        assert row.recall == pytest.approx(cells[0] / (cells[0] + cells[2]))
        assert (row.z is None) == (row.predictor != "topics")


def test_places_to_avoid(spark, odd_dir, known):
    flags, want = known.flags(), []
    for request in known.rows("lookups"):
        topics = {int(x) for x in re.findall(r"\d+", request["topics"] or "")} & set(ACTIVE)
        near = sorted((x["alias"], key) for key, (_, x) in known.businesses.items() if x["location"]["zip_code"] == request["location"].strip(" "))
        found = [(key, sorted(topics & flags[key]), known.businesses[key][1]["rating"]) for _, key in near[:100]]
        for bad in (True, False):
            some = sorted((x for x in found if bool(x[1]) == bad), key=lambda x: (-x[2] if bad else x[2], x[0]))
            want += [(request["request_id"], key, bad, reasons, i) for i, (key, reasons, _) in enumerate(some, 1)]
    assert want and rows(IJ.places_to_avoid(spark, odd_dir), "request_id", "business_id", "bad", "reasons", "rank") == sorted(want, key=repr)
