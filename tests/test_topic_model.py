"""The fitted complaint-topic model: saving and reloading, exported tables and quality."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from grumble.functions import text as X
from grumble.operators import topic_models as TM
from grumble.operators import topics as TP
from grumble.plans import topic_jobs as TJ
from grumble.plans.review_jobs import restaurant_reviews


def test_model_round_trip_and_tables_agree(spark, small_dir):
    model = TJ.fit_and_save_topics(spark, small_dir)
    path = TJ.model_path(spark, small_dir)
    reloaded = PipelineModel.load(path)
    docs = restaurant_reviews(spark, small_dir).select(
        "review_id", X.tokens(F.col("text")).alias("tokens"))
    a = {r[0]: r[1] for r in TM.assign_topics(model, docs).collect()}
    b = {r[0]: r[1] for r in TM.assign_topics(reloaded, docs).collect()}
    assert a == b

    idf = spark.read.parquet(f"{path}_tables/idf")
    centroids = spark.read.parquet(f"{path}_tables/centroids")
    weights = TM.table_weights(TP.document_terms(docs), idf)
    from_tables = {r["review_id"]: r["topic"] for r in
                   TP.nearest_centroid(docs, weights, centroids).collect()}
    assert from_tables == a


def test_kmeans_beats_stand_in_topics(spark, small_dir):
    model = TJ.fit_and_save_topics(spark, small_dir)
    docs = TJ._training_docs(spark, small_dir)
    tables = TM.model_tables(spark, model)
    weights = TM.table_weights(TP.document_terms(docs), tables["idf"])
    fitted = TM.assign_topics(model, docs)
    texts = TP.training_reviews(restaurant_reviews(spark, small_dir)).select("review_id", "text")
    stand_in = TP.stand_in_assigned(texts).select("review_id", "topic")

    def sse(assigned):
        """Sum over documents of the squared distance to their own topic's centroid."""
        cents = TP.topic_centroids(weights, assigned)
        xn = weights.groupBy("review_id").agg(F.sum(F.col("weight") ** 2).alias("xn"))
        dot = (weights.join(assigned, "review_id")
               .join(cents.withColumnRenamed("weight", "c"), ["topic", "term"])
               .groupBy("review_id").agg(F.sum(F.col("weight") * F.col("c")).alias("dot")))
        cn = cents.groupBy("topic").agg(F.sum(F.col("weight") ** 2).alias("cn"))
        per = (assigned.join(xn, "review_id", "left").join(dot, "review_id", "left")
               .join(cn, "topic", "left").fillna(0.0, ["xn", "dot", "cn"]))
        return per.agg(F.sum(F.col("xn") - 2 * F.col("dot") + F.col("cn"))).first()[0]

    assert sse(fitted) <= sse(stand_in) + 1e-6
