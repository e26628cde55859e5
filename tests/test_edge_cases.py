"""Cases in which jobs once returned wrong results or failed. All rows are made up."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from grumble.functions import text
from grumble.operators import evaluate
from grumble.plans import review_jobs, topic_jobs
from grumble.sources import payloads, store


def test_review_times_are_utc_in_any_session(spark):
    body = '{"reviews":[{"id":"r","rating":1,"text":"t","time_created":"2018-01-02 03:04:05","url":"u"}],"total":1}'
    rows = spark.createDataFrame(
        [(1, "b", datetime(2018, 1, 3), 200, body)], "fetch_id long, business_id string, fetched_at timestamp, status int, body string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seen = payloads.first_reviews(payloads.review_candidates(rows)).select(F.unix_timestamp("time_created")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seen == datetime(2018, 1, 2, 3, 4, 5, tzinfo=timezone.utc).timestamp()


def test_error_without_a_code_is_an_error(spark):
    rows = spark.createDataFrame(
        [(1, "10001", datetime(2018, 1, 3), 0, 200, '{"error":{"description":"no code"}}')],
        "fetch_id long, location string, fetched_at timestamp, offset int, status int, body string")
    found = payloads.fetch_errors(rows).first()
    assert (found.error_code, found.description, found.quota_reached) == (None, "no code", False)


def test_proportion_test_with_an_empty_group(spark):
    rows = spark.createDataFrame([(True,), (False,)], "bad boolean")
    found = evaluate.proportion_test(rows, F.lit(True), F.col("bad")).first()
    assert (found.p0, found.p1, found.n0, found.n1, found.z) == (None, 0.5, 0, 2, None)


def test_earlier_results_survive_later_runs(spark, tmp_path):
    first = store.write_and_reload(spark, spark.range(3).toDF("id"), f"{tmp_path}/t")
    store.write_and_reload(spark, spark.range(5).toDF("id"), f"{tmp_path}/t")
    assert first.count() == 3


def test_stars_and_sample_are_tested_before_copies_are_dropped(spark, small_dir):
    plan = topic_jobs.sample_bad_reviews(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    below = plan.partition("Aggregate")[2]
    assert "< 3" in below and "md5(" in below


def test_long_runs_of_y_have_a_stem():
    assert text.porter_stem("y" * 3000 + "ing")
    by_definition = lambda word, i: word[i] not in "aeiou" and (word[i] != "y" or i == 0 or not by_definition(word, i - 1))
    for word in ("yyyay", "byyyy", "ayyy", "syzygy", "toy"):
        assert [text._is_consonant(word, i) for i in range(len(word))] == [by_definition(word, i) for i in range(len(word))]


def test_folding_to_ascii(spark):
    rows = spark.createDataFrame([("plain\n",), ("café ﬁn 日",), ("",), (None,)], "x string")
    assert [x[0] for x in rows.select(text.fold_ascii(F.col("x"))).collect()] == ["plain\n", "cafe fin ", "", ""]


def test_sql_report_leaves_other_views_alone(spark, small_dir):
    spark.range(3).createOrReplaceTempView("business")
    try:
        assert review_jobs.report_cities_by_sql(spark, small_dir).collect()
        assert spark.table("business").count() == 3
    finally:
        spark.catalog.dropTempView("business")
