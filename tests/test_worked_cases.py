"""Worked cases of the evaluation, feature and crawl helpers on hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from grumble.operators import evaluate as E
from grumble.operators import features as FE
from grumble.sources import pages as PG


def _outcomes(spark, n0, bad0, n1, bad1):
    rows = [(False, i < bad0) for i in range(n0)] + [(True, i < bad1) for i in range(n1)]
    return spark.createDataFrame(rows, "g boolean, bad boolean")


def test_proportion_test_two_sided_and_upper(spark):
    df = _outcomes(spark, 1000, 100, 1000, 105)
    two = E.proportion_test(df, F.col("g"), F.col("bad")).first()
    assert two["z"] == pytest.approx(0.368617, abs=1e-6)
    assert two["p_value"] == pytest.approx(0.712413, abs=1e-6)
    upper = E.proportion_test(df, F.col("g"), F.col("bad"), tail="upper").first()
    assert upper["p_value"] == pytest.approx(0.356206, abs=1e-6)


def test_proportion_test_with_effect(spark):
    df = _outcomes(spark, 587, 350, 587, 459)
    row = E.proportion_test(df, F.col("g"), F.col("bad"), effect=0.12, tail="upper").first()
    assert row["z"] == pytest.approx(2.431366, abs=1e-6)
    assert row["p_value"] == pytest.approx(0.007521, abs=1e-6)
    assert row["reject"]


def test_confusion_rates(spark):
    # Counts made up to match a published confusion table: TP 1078, FN 334, FP 1812, TN 1224.
    rows = ([(True, 1.0)] * 1078 + [(True, 9.0)] * 334 + [(False, 1.0)] * 1812
            + [(False, 9.0)] * 1224)
    df = spark.createDataFrame(rows, "actual boolean, score double")
    cells = {(r["actual"], r["predicted"]): r for r in
             E.confusion_by_cut(df, F.col("actual"), F.col("score"), [4.0]).collect()}
    tp, fn, fp = cells[(True, True)]["n"], cells[(True, False)]["n"], cells[(False, True)]["n"]
    assert tp / (tp + fn) == pytest.approx(0.763456, abs=1e-6)
    assert tp / (tp + fp) == pytest.approx(0.373010, abs=1e-6)
    assert cells[(True, True)]["share"] == pytest.approx(0.763456, abs=1e-6)


def test_class_weights_examples(spark):
    rows = [(f"b{i}", i < 3, i < 42) for i in range(100)]
    matrix = spark.createDataFrame(rows, "business_id string, cl_t0 boolean, cl_t1 boolean")
    got = {r["topic"]: (r["w1"], r["w0"]) for r in FE.class_weights(matrix, [0, 1]).collect()}
    assert got[0] == pytest.approx((0.1, 0.9))
    assert got[1] == pytest.approx((0.42, 0.58))


def test_rating_per_review_and_price_symbols(spark):
    df = spark.createDataFrame([("a", "$$$", 4.0, 788, ["Bars"]), ("b", None, 3.0, 10, None)],
                               "id string, price string, rating double, review_count bigint, category_titles array<string>")
    got = {r["business_id"]: r for r in FE.api_features(df, ["Bars", "Sushi Bars"]).collect()}
    assert (got["a"]["price"], got["a"]["rest_isna"]) == (3, False)
    assert (got["b"]["price"], got["b"]["rest_isna"]) == (2, True)
    assert got["a"]["st_over_am"] == pytest.approx(4 / 250.001)
    assert got["a"]["category_flags"] == [1, 0]
    assert got["b"]["num_of_categ"] == 0


def test_followup_offsets(spark):
    counts = spark.createDataFrame([("u10", 10), ("u23", 23), ("u200", 200)], "user_id string, review_count int")
    pages = spark.createDataFrame([], "url string, status int")
    got = {}
    for r in PG.followup_urls(counts, pages).collect():
        got.setdefault(r["user_id"], []).append(r["offset"])
    assert "u10" not in got
    assert sorted(got["u23"]) == [10, 20]
    assert sorted(got["u200"]) == [10, 20, 30, 40]


def test_flag_is_strict_by_default(spark):
    scored = spark.createDataFrame([("b", 1, 0.5)], "business_id string, topic int, p double")
    thr = spark.createDataFrame([(1, 0.5)], "topic int, threshold double")
    assert FE.flag_topics(scored, thr).first()["flagged"] == []
    assert FE.flag_topics(scored, thr, inclusive=True).first()["flagged"] == [1]
