"""Topics without terms, rankings of sparse topics, and words reduced to stems."""

from __future__ import annotations

from pyspark.sql import functions as F

from grumble.functions import text as X
from grumble.operators import topics as TP
from grumble.plans import topic_jobs as TJ


def _sparse(spark):
    # Topic 1 uses two terms; the only document of topic 2 has none.
    weights = spark.createDataFrame(
        [("a", "soup", 1.0), ("a", "rice", 3.0), ("b", "soup", 1.0)], "review_id string, term string, weight double")
    assigned = spark.createDataFrame([("a", 1), ("b", 1), ("empty", 2)], "review_id string, topic int")
    return weights, assigned, TP.topic_centroids(weights, assigned)


def test_a_centroid_of_zeros_is_the_nearest_to_an_empty_text(spark):
    weights, assigned, centroids = _sparse(spark)
    got = {r["review_id"]: (r["topic"], r["distance"]) for r in TP.nearest_centroid(assigned, weights, centroids).collect()}
    assert got["empty"] == (2, 0.0)
    assert got["a"][0] == 1 and got["b"] == (2, 1.0)


def test_sparse_topics_are_filled_up_with_unused_terms(spark):
    weights, _, centroids = _sparse(spark)
    vocabulary = weights.select("term").union(spark.createDataFrame([("beer",), ("wine",)], "term string"))
    got = [tuple(r) for r in TP.top_terms(centroids, vocabulary, 3).orderBy("topic", "rank").collect()]
    assert got == [(1, 1, "rice", 1.5), (1, 2, "soup", 1.0), (1, 3, "beer", 0.0),
                   (2, 1, "beer", 0.0), (2, 2, "rice", 0.0), (2, 3, "soup", 0.0)]


def test_no_centroids_or_points(spark):
    weights, assigned, centroids = _sparse(spark)
    assert TP.nearest_centroid(assigned, weights, centroids.limit(0)).collect() == []
    assert tuple(TP.squared_euclidean_silhouette(weights, assigned.limit(0)).first()) == (None, 0)


def test_stems_and_content_words(spark):
    texts = spark.createDataFrame([("The waiters rudely ignored the ORDERS!",), (None,), ("",)], "text string")
    stems = texts.select(X.stem_tokens(X.tokens(F.col("text"), ["the"]))).collect()
    assert [r[0] for r in stems] == [["waiter", "rude", "ignor", "order"], [], []]
    content = texts.select(X.content_tokens(X.tokens(F.col("text"), None))).first()[0]
    assert content == ["waiters", "orders"]
    assert X.verb_forms("try") == {"try", "tries", "tried", "trying"}
    assert {"arrived", "arriving"} < X.verb_forms("arrive") and "spilling" in X.verb_forms("spill")


def test_stemmed_reviews_keep_every_token(spark, odd_dir):
    tokens = {r[0]: r[1] for r in TJ.tokenize_reviews(spark, odd_dir).collect()}
    stems = {r[0]: r[1] for r in TJ.stem_reviews(spark, odd_dir).collect()}
    assert stems == {key: [X.porter_stem(word) for word in words] for key, words in tokens.items()}


def test_content_words_need_no_join(spark, odd_dir):
    plan = TJ.content_words(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
