"""Attribute classifiers per complaint topic and the review sentiment model. Each public job
takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grumble import session
from grumble.functions import columns as C
from grumble.operators import classify as CL
from grumble.operators import features as FE
from grumble.operators import relational as R
from grumble.operators import trees as T
from grumble.plans import feature_jobs as FJ
from grumble.plans import ingest_jobs as IJ
from grumble.plans import topic_jobs as TJ
from grumble.sources import store
from grumble.sources.tables import read_table

ACTIVE = C.DEFAULT_ACTIVE_TOPICS


# --------------------------------------------------------------------------------------------
# Sentiment


def _sentiment_path(spark, data_dir):
    return session.data_output_path(spark, data_dir, "models", "sentiment")


def _labelled_reviews(spark, data_dir):
    reviews = R.distinct_reviews(read_table(spark, data_dir, "reviews")).filter(
        F.col("stars").isNotNull()
    )
    rows = reviews.select(
        "review_id", "text", (F.col("stars") < 4).cast("int").alias("label"),
        (F.col("stars") < 4).cast("double").alias("label_d"),
    )
    return TJ.split_labels(rows, (0.7, 0.3), ("train", "test"), seed="sentiment")


def fit_sentiment(spark: SparkSession, data_dir: str) -> PipelineModel:
    train = _labelled_reviews(spark, data_dir).filter(F.col("split") == "train")
    model = CL.fit_sentiment(train)
    model.write().overwrite().save(_sentiment_path(spark, data_dir))
    return model


def fit_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes on TF-IDF of review text, fitted on a 70% split (text statistics included);
    probability of 'under four stars' for every test review."""
    model = fit_sentiment(spark, data_dir)
    test = _labelled_reviews(spark, data_dir).filter(F.col("split") == "test")
    return CL.score_sentiment(model, test).select(
        "review_id", "label", "p_bad", (F.col("p_bad") > 0.5).cast("int").alias("prediction")
    )


def score_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of 'under four stars' for each scraped review under the saved model."""
    path = _sentiment_path(spark, data_dir)
    model = PipelineModel.load(path) if store.path_exists(spark, f"{path}/metadata") \
        else fit_sentiment(spark, data_dir)
    scraped = IJ.first_scraped_records(read_table(spark, data_dir, "scraped_reviews"))
    return CL.score_sentiment(model, scraped.select("id", "text")).select("id", "p_bad")


# --------------------------------------------------------------------------------------------
# Topic classifiers

#: Settings that cross-validation tries: tree depths, features drawn at a split, learning rates.
FOREST_DEPTHS, FOREST_DRAWS = (5, 8, 12), (5, 10, 20, 25)
BOOSTED_DEPTHS, BOOSTED_RATES = (3, 6, 8), (0.05, 0.1)
FOLDS = 5


def _models_path(spark, data_dir, name):
    return session.data_output_path(spark, data_dir, "models", "topic_classifiers", name)


def _restaurants(spark, data_dir):
    """Attribute features of restaurants, the label order, and the attributes' cut points."""
    venues, labels = read_table(spark, data_dir, "venues"), FJ.kept_labels(spark, data_dir)
    features = FE.venue_features(R.clean_venues(venues), venues, labels)
    return features, labels, CL.cut_points(features)


def _cut_numbers(labels, cuts):
    return np.array([*map(len, cuts), *[1] * len(labels)])


def learning_rows(
    spark: SparkSession, matrix: DataFrame, features: DataFrame, cuts: Sequence[Sequence[float]],
    active: Sequence[int], weighted: bool,
) -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out rows): one row per restaurant and active topic, with the label from
    the topic matrix and the class weight, if ``weighted``. A third of the restaurants is held out."""
    weights = FE.class_weights(matrix, active).select("topic", "w1", "w0")
    own = F.when(F.col("label"), F.col("w1")).otherwise(F.col("w0")) if weighted else F.lit(1.0)
    rows = FE.topic_labels_long(matrix, active).join(F.broadcast(weights), "topic").join(
        features.select("business_id", CL.bins(cuts).alias("bins")), "business_id").select(
        F.col("topic").cast("int").alias("target"), "business_id", F.xxhash64("business_id").alias("key"),
        F.col("label").cast("double").alias("label"), own.cast("double").alias("weight"), "bins",
        (C.hash_bucket("classifier", "business_id") >= 670).alias("held_out"))
    rows = store.snapshot(rows, "classifier_rows")
    train = CL.stratified_folds(rows.where("not held_out"), FOLDS).select("target", "key", "fold", "label", "weight", "bins")
    tasks = 2 * spark.sparkContext.defaultParallelism
    return store.snapshot(train.repartition(tasks, "target", F.pmod("key", F.lit(tasks))), "training_rows"), rows.where("held_out")


def _chosen(losses: DataFrame) -> DataFrame:
    """Mark the grid point with the lowest loss per topic and model, the first among equals."""
    best = Window.partitionBy("topic", "model").orderBy(F.round("mean_log_loss", 9), "depth", "setting")
    return losses.withColumn("chosen", F.row_number().over(best) == 1)


def cross_validate_classifiers(
    spark: SparkSession, data_dir: str, active: Sequence[int] = ACTIVE, trees: int = 20, rounds: int = 10,
) -> DataFrame:
    """Mean 5-fold log loss of every grid point of forests and boosted trees for each topic, and
    which is the best. All topics, folds and grid points are grown together; forests have ``trees``
    trees here and boosted models ``rounds``."""
    features, labels, cuts = _restaurants(spark, data_dir)
    train, _ = learning_rows(spark, FJ._matrix(spark, data_dir), features, cuts, active, True)
    numbers = _cut_numbers(labels, cuts)
    forests = T.cross_validate_forest(train, numbers, active, FOLDS, FOREST_DEPTHS, FOREST_DRAWS, trees)
    boosted = T.cross_validate_boosted(train.withColumn("weight", F.lit(1.0)), numbers, active, FOLDS, BOOSTED_DEPTHS, BOOSTED_RATES, rounds)
    both = forests.withColumn("model", F.lit("forest")).unionByName(boosted.withColumn("model", F.lit("boosted")))
    return _chosen(store.snapshot(both.withColumnRenamed("target", "topic"), "validation")).select(
        "topic", "model", "depth", "setting", "mean_log_loss", "chosen")


def train_classifiers(
    spark: SparkSession, data_dir: str, matrix: DataFrame, name: str, active: Sequence[int] = ACTIVE,
    weighted: bool = True, trees: int = 400, trial_trees: int = 20,
) -> DataFrame:
    """Learn to tell a restaurant's topics from its attributes, and save all that scoring needs.

    Each topic gets a forest of ``trees`` trees. Their depth and the features drawn at a split are
    those with the lowest cross-validated log loss of forests of ``trial_trees``, among those that
    beat bare roots by more than twice the standard error. If none does, attributes tell nothing and
    p is the topic's share. Saved under ``name``: one folder of trees per topic, the feature order
    with its cut points, and each topic's threshold (see ``calibrate_thresholds``). Returns
    (business_id, topic, p, label, weight) of the held-out third.
    """
    features, labels, cuts = _restaurants(spark, data_dir)
    train, held_out = learning_rows(spark, matrix, features, cuts, active, weighted)
    numbers, path = _cut_numbers(labels, cuts), _models_path(spark, data_dir, name)
    losses = T.cross_validate_forest(train, numbers, active, FOLDS, (0, *FOREST_DEPTHS), FOREST_DRAWS, trial_trees, weighted=True).where(
        "depth = 0 or gain > 2 * doubt")
    chosen = {x.topic: x for x in _chosen(losses.withColumnRenamed("target", "topic").withColumn("model", F.lit("forest"))).where("chosen").collect()}
    own = np.repeat(sorted(chosen), trees)
    plan = T.Trees(own, np.full(len(own), -1), np.array([int(chosen[x].setting) for x in own]), np.array([chosen[x].depth for x in own]))
    grown = T.grow_forest(train, plan, numbers)
    T.save(spark, grown, path)
    order = [(i, x, [float(c) for c in own]) for i, (x, own) in enumerate(zip([*CL.NUMBERS, *labels], [*cuts, *[[0.0]] * len(labels)], strict=True))]
    store.write_table(spark.createDataFrame(order, "position int, name string, cuts array<double>"), f"{path}/features")
    one_each = held_out.groupBy(F.col("business_id").alias("id")).agg(F.first("bins").alias("bins"))
    p = T.predict(one_each, grown).withColumnRenamed("id", "business_id")
    scored = store.snapshot(held_out.join(p, ["business_id", "target"]).select(
        "business_id", F.col("target").alias("topic"), "p", (F.col("label") > 0.5).alias("label"), "weight"), "held_out")
    store.write_table(FE.calibrate_thresholds(scored), f"{path}/thresholds")
    return scored


def fit_topic_classifiers(spark: SparkSession, data_dir: str, active: Sequence[int] = ACTIVE, trees: int = 400) -> DataFrame:
    """A class-weighted forest per topic over restaurant attributes; probabilities and labels of
    the held-out third."""
    scored = train_classifiers(spark, data_dir, FJ._matrix(spark, data_dir), "stand_in", active, trees=trees)
    return scored.select("business_id", "topic", "p", "label")


def score_businesses(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """(business_id, topic, p) of every collected API business, under the classifiers saved as
    ``name``. Its features alone decide p."""
    path = _models_path(spark, data_dir, name)
    known = spark.read.parquet(f"{path}/features").orderBy("position").collect()
    labels, cuts = [x.name for x in known[len(CL.NUMBERS):]], [x.cuts for x in known[:len(CL.NUMBERS)]]
    features = FE.api_features(IJ.api_businesses(spark, data_dir), labels)
    rows = features.select(F.col("business_id").alias("id"), CL.bins(cuts).alias("bins"))
    return T.predict(rows, T.load(spark, path)).select(F.col("id").alias("business_id"), F.col("target").alias("topic"), "p")


def _ensure_trained(spark, data_dir):
    """Classifiers that an earlier run has saved are used again; their thresholds are written last."""
    if not store.table_exists(spark, f"{_models_path(spark, data_dir, 'stand_in')}/thresholds"):
        fit_topic_classifiers(spark, data_dir)


def topic_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each topic for each collected API business, from the saved classifiers."""
    _ensure_trained(spark, data_dir)
    return score_businesses(spark, data_dir, "stand_in")


def flags_by_attributes(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """(business_id, flags): the topics whose probability exceeds the saved threshold."""
    thresholds = spark.read.parquet(f"{_models_path(spark, data_dir, name)}/thresholds")
    return FE.flag_topics(score_businesses(spark, data_dir, name), thresholds).withColumnRenamed("flagged", "flags")


def places_to_avoid_by_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places to avoid for every request, where a business's topics come from its attributes, so
    that places without reviews are judged too. Written as one result table."""
    _ensure_trained(spark, data_dir)
    result = IJ.answer_requests(
        IJ._requests(spark, data_dir), IJ.api_businesses(spark, data_dir), flags_by_attributes(spark, data_dir, "stand_in"))
    return store.write_and_reload(
        spark, result, session.data_output_path(spark, data_dir, "results", "places_to_avoid_by_attributes"))
