"""Steps whose data per task must not grow with the tables."""

from pyspark.sql import functions as F

from grumble.operators import classify, topics
from grumble.plans import taste_jobs


def test_rows_of_a_document_come_from_one_task(spark):
    docs = spark.createDataFrame([(f"r{i}", [f"t{k % (i % 7 + 2)}" for k in range(30)]) for i in range(60)], "review_id string, tokens array<string>")
    terms = topics.document_terms(docs.repartition(6)).withColumn("task", F.spark_partition_id()).collect()
    assert len({(x.review_id, x.task) for x in terms}) == 60
    assert sum(x["count"] for x in terms) == 1800


def test_more_tasks_count_the_same_words(spark, small_dir, monkeypatch):
    words = lambda: sorted(map(tuple, taste_jobs.learn_user_words(spark, small_dir).collect()))
    expected = words()
    monkeypatch.setattr(taste_jobs, "REVIEWS_IN_A_TASK", 100)
    assert words() == expected and expected


def test_fitted_sentiment_reads_tokens_once_and_scores_texts(spark, monkeypatch):
    written = []
    monkeypatch.setattr(classify.store, "snapshot", lambda df, name: written.append(df.columns) or df)
    # Reviews made up for this test.
    train = spark.createDataFrame([("The soup was awful", 1.0), ("A lovely soup", 0.0)] * 5, "text string, label_d double")
    model = classify.fit_sentiment(train)
    p = [x.p_bad for x in classify.score_sentiment(model, spark.createDataFrame([("AWFUL <b>the</b>",), ("lovely",), (None,)], "text string")).collect()]
    assert written == [["label_d", "tokens"]]
    assert p[0] > 0.5 > p[1] and abs(p[2] - 0.5) < 1e-9
