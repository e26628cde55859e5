"""The warning service from end to end: topics learnt from review texts, businesses judged by their
attributes alone. Each public job takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grumble import session
from grumble.functions import columns as C
from grumble.functions import text as X
from grumble.operators import evaluate as E
from grumble.operators import features as FE
from grumble.operators import relational as R
from grumble.operators import topic_models as TM
from grumble.operators import topics as TP
from grumble.plans import classify_jobs as CJ
from grumble.plans import ingest_jobs as IJ
from grumble.plans import topic_jobs as TJ
from grumble.sources import store
from grumble.sources.tables import read_table

ACTIVE = C.DEFAULT_ACTIVE_TOPICS
#: Name under which the classifiers of text-learnt topics are saved.
CLASSIFIERS = "learnt_topics"


def _trained_path(spark, data_dir, *parts):
    return session.data_output_path(spark, data_dir, "models", "topic_classifiers", CLASSIFIERS, *parts)


def train_warnings(spark: SparkSession, data_dir: str, active: Sequence[int] = ACTIVE, trees: int = 400) -> None:
    """Fit and save the complaint topics, the classifiers that tell them from attributes, and the
    thresholds; write the held-out log loss of each topic beside that of its training share."""
    docs = TJ.profile_docs(spark, data_dir)
    model = TJ.fit_and_save_topics(spark, data_dir, docs=docs)
    profiles = TP.topic_profiles(TM.assign_topics(model, docs, ["user_id", "business_id"])).where("kind = 'business'")
    matrix = store.snapshot(FE.topic_matrix(R.clean_venues(read_table(spark, data_dir, "venues")), profiles), "topic_matrix")
    scored = CJ.train_classifiers(spark, data_dir, matrix, CLASSIFIERS, active, weighted=False, trees=trees)
    held_out = scored.select("business_id").distinct()
    share = FE.topic_labels_long(matrix, active).join(held_out, "business_id", "left_anti").groupBy("topic").agg(
        F.avg(F.col("label").cast("double")).alias("share"))
    losses = scored.join(F.broadcast(share), "topic").groupBy("topic").agg(
        F.avg(E.log_loss_term(F.col("label"), F.col("p"))).alias("log_loss"),
        F.avg(E.log_loss_term(F.col("label"), F.col("share"))).alias("log_loss_of_share"), F.count("*").alias("n"))
    store.write_table(losses, _trained_path(spark, data_dir, "held_out_losses"))


def _ensure_trained(spark, data_dir):
    """What an earlier run has saved is used again; the losses are written last."""
    if not store.table_exists(spark, _trained_path(spark, data_dir, "held_out_losses")):
        train_warnings(spark, data_dir)


def _user_topics(reviews: DataFrame, model, active: Sequence[int]) -> DataFrame:
    """(user_id, topics): the active topics of each user's ``reviews`` (user_id, text), ascending."""
    docs = reviews.select("user_id", X.tokens(F.col("text")).alias("tokens"))
    found = TM.assign_topics(model, docs, ["user_id"]).where(F.col("topic").isin(*active))
    return found.groupBy("user_id").agg(F.array_sort(F.collect_set("topic")).alias("topics"))


def _shared(a: str, b: str) -> Column:
    empty = F.array().cast("array<int>")
    return F.array_sort(F.array_intersect(F.coalesce(a, empty), F.coalesce(b, empty)))


def validate_trained_warnings(spark: SparkSession, data_dir: str, active: Sequence[int] = ACTIVE) -> DataFrame:
    """Train everything anew, then test the warnings on the ratings of scraped users, beside warnings
    by the business rating alone: counts, recall and precision of each predictor."""
    train_warnings(spark, data_dir, active)
    store.write_table(CJ.score_businesses(spark, data_dir, CLASSIFIERS),
                      session.data_output_path(spark, data_dir, "results", "topic_probabilities"))
    bad = R.bad_scraped_reviews(read_table(spark, data_dir, "scraped_reviews"))
    first = bad.groupBy("id").agg(F.min(F.struct("scraped_at", "text", "user_id")).alias("r")).select("r.user_id", "r.text")
    users = _user_topics(first, TJ.load_topics(spark, data_dir), active)
    pairs = IJ.predict_bad_pairs(spark, data_dir).where("actual_bad is not null").select("user_id", "business_id", "actual_bad")
    ratings = IJ.api_businesses(spark, data_dir).select(F.col("id").alias("business_id"), "rating")
    rows = pairs.join(users, "user_id", "left").join(
        CJ.flags_by_attributes(spark, data_dir, CLASSIFIERS), "business_id", "left").join(ratings, "business_id", "left")
    below = lambda cut: F.coalesce(F.col("rating") < cut, F.lit(False))
    card = E.confusion_counts(rows, F.col("actual_bad"), {
        "topics": F.size(_shared("topics", "flags")) > 0,
        "rating_lt_3_5": below(3.5), "rating_lt_4": below(4), "rating_lt_4_5": below(4.5)})
    return store.write_and_reload(spark, card, session.data_output_path(spark, data_dir, "scorecards", "trained_warnings"))


def warn_from_profiles(spark: SparkSession, data_dir: str, active: Sequence[int] = ACTIVE) -> DataFrame:
    """For every request, all places at its location, marked bad if their attributes suggest a topic
    that the user complains about. Users with crawled profile pages are judged by their reviews
    there, others by the topics that the request carries. Written as one result table."""
    _ensure_trained(spark, data_dir)
    pages = IJ.scrape_profile_reviews(spark, data_dir).select("user_id", "text", F.trim("rating").try_cast("double").alias("rating"))
    crawled = pages.select("user_id").distinct().join(
        _user_topics(pages.where("rating < 3"), TJ.load_topics(spark, data_dir), active), "user_id", "left").select(
        "user_id", F.coalesce("topics", F.array().cast("array<int>")).alias("own"))
    lookups = read_table(spark, data_dir, "lookups").select(
        "request_id", "user_id", F.trim("location").alias("zip_code"), C.parse_topics("topics", active).alias("sent"))
    requests = lookups.join(crawled, "user_id", "left").select(
        "request_id", "zip_code", F.when(F.col("own").isNull(), "request").otherwise("pages").alias("source"),
        F.coalesce("own", "sent").alias("topics"))
    places = IJ.api_businesses(spark, data_dir).select(F.col("id").alias("business_id"), "name", "rating", "zip_code")
    reasons = _shared("topics", "flags")
    warned = requests.join(places, "zip_code").join(
        CJ.flags_by_attributes(spark, data_dir, CLASSIFIERS), "business_id", "left").select(
        "request_id", "business_id", "name", "rating", "source", (F.size(reasons) > 0).alias("bad"), reasons.alias("reasons"))
    return store.write_and_reload(
        spark, IJ.rank_for_display(warned), session.data_output_path(spark, data_dir, "results", "profile_warnings"))
