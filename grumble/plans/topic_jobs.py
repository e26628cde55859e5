"""Complaint-topic jobs: text preparation, vocabularies, topic models, profiles and the overlap
evaluation. Each public job takes (spark, data_dir) and returns a DataFrame.

Jobs marked *stand-in* use the model-free topic (text length modulo 18) so that the relational
logic can be checked exactly; the model jobs swap in fitted k-means topics.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grumble import session
from grumble.functions import columns as C
from grumble.functions import text as X
from grumble.operators import relational as R
from grumble.operators import topic_models as TM
from grumble.operators import topics as TP
from grumble.plans import ingest_jobs as IJ
from grumble.plans.review_jobs import restaurant_reviews
from grumble.sources import store
from grumble.sources.tables import read_table

ACTIVE = C.DEFAULT_ACTIVE_TOPICS


def _bad_restaurant(spark, data_dir):
    return restaurant_reviews(spark, data_dir, only_bad=True)


# --------------------------------------------------------------------------------------------
# Sampling and splitting


def _bucket_rule(fraction: float) -> int:
    """Number of hash buckets that represents ``fraction`` exactly (1,000 or 1,000,000)."""
    return 1000 if abs(fraction * 1000 - round(fraction * 1000)) < 1e-9 else 1_000_000


def sample_bad_reviews(
    spark: SparkSession, data_dir: str, fraction: float = 0.127, seed: str = TP.SAMPLE_SALT
) -> DataFrame:
    """Repeatable Bernoulli sample of bad restaurant reviews: each review is kept when the hash
    bucket of (seed, review_id) falls under the fraction, independent of content and of
    partitioning."""
    buckets = _bucket_rule(fraction)
    keep = C.hash_bucket(seed, "review_id", buckets) < round(fraction * buckets)
    return _bad_restaurant(spark, data_dir).filter(keep).select(
        "review_id", "user_id", "business_id", "stars", "rating", "text"
    )


def split_labels(df: DataFrame, weights: Sequence[float], names: Sequence[str],
                 seed: str = TP.SPLIT_SALT) -> DataFrame:
    """Label each row with one split by hash-bucket ranges proportional to the weights."""
    total = float(sum(weights))
    buckets = 1000 if all(_bucket_rule(w / total) == 1000 for w in weights) else 1_000_000
    bucket = C.hash_bucket(seed, "review_id", buckets)
    bounds, acc = [], 0.0
    for w in weights:
        acc += w / total
        bounds.append(round(acc * buckets))
    label = F.when(bucket < bounds[0], F.lit(names[0]))
    for b, n in zip(bounds[1:-1], names[1:-1]):
        label = label.when(bucket < b, F.lit(n))
    label = label.otherwise(F.lit(names[-1]))
    return df.withColumn("split", label)


def split_reviews(
    spark: SparkSession, data_dir: str,
    weights: Sequence[float] = (0.8, 0.1, 0.1), names: Sequence[str] = ("train", "add", "test"),
) -> DataFrame:
    """Disjoint, repeatable train/add/test labels for restaurant reviews."""
    return split_labels(restaurant_reviews(spark, data_dir), weights, names).select(
        "review_id", "split"
    )


# --------------------------------------------------------------------------------------------
# Text


def tokenize_reviews(
    spark: SparkSession, data_dir: str, stop: Iterable[str] | None = X.ENGLISH_STOP_WORDS
) -> DataFrame:
    """Lower-case word tokens of every distinct review, without markup or stop words."""
    reviews = R.distinct_reviews(read_table(spark, data_dir, "reviews"))
    return reviews.select("review_id", X.tokens(F.col("text"), stop).alias("tokens"))


def fold_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text folded to ASCII (NFKD, non-ASCII dropped); null text gives ''."""
    reviews = R.distinct_reviews(read_table(spark, data_dir, "reviews"))
    return reviews.select("review_id", X.fold_ascii(F.col("text")).alias("text_ascii"))


def stem_table(docs: DataFrame) -> DataFrame:
    """(token, stem, n_reviews) over the distinct tokens of ``docs`` (review_id, tokens).

    The stemmer runs once per distinct token in an Arrow-batched UDF; the vocabulary of a corpus
    grows far slower than its text.
    """
    per_token = (
        docs.select("review_id", F.explode(F.array_distinct("tokens")).alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("n_reviews"))
    )
    return per_token.select("token", X.porter_stem_udf(F.col("token")).alias("stem"), "n_reviews")


def stem_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Porter stem of every distinct review token, with the number of reviews using it."""
    return stem_table(tokenize_reviews(spark, data_dir, stop=None))


def stem_reviews(
    spark: SparkSession, data_dir: str, stop: Iterable[str] | None = X.ENGLISH_STOP_WORDS
) -> DataFrame:
    """Every review's tokens as stems, order and repeats kept, so that models count inflected
    forms as one term; written as a table."""
    stemmed = tokenize_reviews(spark, data_dir, stop).select("review_id", X.stem_tokens("tokens").alias("stems"))
    return store.write_and_reload(spark, stemmed, session.data_output_path(spark, data_dir, "stemmed_reviews"))


def content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nouns and adjectives of each review, lower-cased and stemmed, in text order."""
    reviews = R.distinct_reviews(read_table(spark, data_dir, "reviews"))
    words = X.content_tokens(X.tokens(X.fold_ascii(F.col("text")), stop=None))
    return reviews.select("review_id", X.stem_tokens(words).alias("words"))


def _bad_docs(spark, data_dir, stop=X.ENGLISH_STOP_WORDS):
    bad = _bad_restaurant(spark, data_dir)
    return bad.select(
        "review_id", "user_id", "business_id", "text", X.tokens(F.col("text"), stop).alias("tokens")
    )


def build_vocabulary(
    spark: SparkSession, data_dir: str, min_df: int = 5, size: int = 5000,
    stop: Iterable[str] | None = X.ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Most frequent terms of bad restaurant reviews among terms in at least min_df reviews."""
    return TP.most_frequent(TP.term_totals(_bad_docs(spark, data_dir, stop)), min_df, size)


def _weights(spark, data_dir, min_df=5, size=5000, min_doc_freq=7):
    """Documents and their term weights. The tokenized documents and term counts are written
    once to the work folder and read back, so the several consumers below share one pass over
    the text and a short lineage."""
    work = session.data_output_path(spark, data_dir, "work")
    docs = store.write_and_reload(
        spark, _bad_docs(spark, data_dir).drop("tokens").withColumn(
            "tokens", X.tokens(F.col("text"))), f"{work}/bad_review_docs"
    )
    terms = store.write_and_reload(spark, TP.document_terms(docs), f"{work}/bad_review_terms")
    vocab = TP.build_vocabulary(terms, min_df, size)
    n_docs = docs.agg(F.count("*").alias("n_docs"))
    return docs, TP.term_weights(terms, vocab, n_docs, min_doc_freq)


def term_weights(
    spark: SparkSession, data_dir: str, min_df: int = 5, size: int = 5000, min_doc_freq: int = 7
) -> DataFrame:
    """Counts and TF-IDF weights of vocabulary terms in each bad restaurant review."""
    return _weights(spark, data_dir, min_df, size, min_doc_freq)[1]


# --------------------------------------------------------------------------------------------
# Stand-in topics and profiles


def _stand_in(spark, data_dir):
    return TP.stand_in_assigned(_bad_restaurant(spark, data_dir))


def topic_examples(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first n bad reviews (by review_id) of each stand-in topic."""
    ranked = TP.first_per_group(_stand_in(spark, data_dir), "topic", [F.asc("review_id")], n)
    return ranked.select("topic", "rank", "review_id", "text")


def _centroids(spark, data_dir):
    docs, weights = _weights(spark, data_dir)
    assigned = TP.stand_in_assigned(docs)
    return docs, weights, store.snapshot(TP.topic_centroids(weights, assigned), "centroids")


def topic_top_terms(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n heaviest centroid terms of each stand-in topic."""
    _, weights, centroids = _centroids(spark, data_dir)
    return TP.top_terms(centroids, weights, n)


def assign_nearest_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest stored centroid of every bad restaurant review, null text as the zero vector."""
    docs, weights, centroids = _centroids(spark, data_dir)
    return TP.nearest_centroid(docs, weights, centroids)


def topic_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad restaurant reviews per stand-in topic and their share."""
    counts = _stand_in(spark, data_dir).groupBy("topic").agg(F.count("*").alias("n_reviews"))
    total = counts.agg(F.sum("n_reviews").alias("total"))
    return counts.crossJoin(total).select(
        "topic", "n_reviews", (F.col("n_reviews") / F.col("total")).alias("share")
    )


def leave_pair_out_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted stars from topics the business got from others and the user gave elsewhere."""
    restaurant = restaurant_reviews(spark, data_dir)
    assigned = TP.stand_in_assigned(restaurant.filter(F.col("bad")))
    return TP.leave_pair_out(restaurant, assigned)


def _profile_set(spark, data_dir):
    return TP.profile_reviews(restaurant_reviews(spark, data_dir, only_bad=True))


def user_business_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in topic profiles of users and businesses from the profile set."""
    return TP.topic_profiles(TP.stand_in_assigned(_profile_set(spark, data_dir)))


def topic_overlap_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared stand-in topics of user and business for each held-out restaurant review."""
    restaurant = restaurant_reviews(spark, data_dir)
    return TP.overlap_scores(restaurant, None, user_business_topics(spark, data_dir))


def topic_overlap_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, recall and precision of topic overlap and rating baselines; written as a table."""
    card = TP.scorecard(topic_overlap_scores(spark, data_dir))
    return store.write_and_reload(spark, card, session.data_output_path(spark, data_dir, "scorecards", "stand_in"))


def user_topic_flags(
    spark: SparkSession, data_dir: str, active: Sequence[int] = ACTIVE
) -> DataFrame:
    """0/1 flag of each active topic for each profiled user."""
    users = user_business_topics(spark, data_dir).filter(F.col("kind") == "user")
    act = F.array(*[F.lit(int(t)) for t in active])
    return users.select(F.col("id").alias("user_id"), "topics", F.explode(act).alias("topic")).select(
        "user_id", "topic", F.array_contains("topics", F.col("topic")).cast("int").alias("flag")
    )


def topic_correlation(
    spark: SparkSession, data_dir: str, active: Sequence[int] = ACTIVE
) -> DataFrame:
    """Pearson correlation of users' topic indicators for each pair of active topics.

    Sums of indicators and co-occurrence counts come from each user's own topic set (at most
    k(k-1)/2 pairs per user), so no users x topics matrix is built.
    """
    act = F.array(*[F.lit(int(t)) for t in active])
    users = user_business_topics(spark, data_dir).filter(F.col("kind") == "user").select(
        F.array_intersect("topics", act).alias("s")
    )
    n = users.agg(F.count("*").alias("n"))
    singles = users.select(F.explode("s").alias("t")).groupBy("t").agg(F.count("*").alias("c"))
    pairs = (
        users.select(F.explode("s").alias("a"), "s")
        .select("a", F.explode("s").alias("b"))
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b").agg(F.count("*").alias("ab"))
    )
    spark_ = users.sparkSession
    all_pairs = spark_.createDataFrame(
        [(a, b) for a in active for b in active if a < b], "a int, b int"
    )
    ca = singles.select(F.col("t").alias("a"), F.col("c").alias("ca"))
    cb = singles.select(F.col("t").alias("b"), F.col("c").alias("cb"))
    joined = (
        all_pairs.join(pairs, ["a", "b"], "left").join(ca, "a", "left").join(cb, "b", "left")
        .crossJoin(n).fillna(0, ["ab", "ca", "cb"])
    )
    num = F.col("n") * F.col("ab") - F.col("ca") * F.col("cb")
    var_a = F.col("n") * F.col("ca") - F.col("ca") ** 2
    var_b = F.col("n") * F.col("cb") - F.col("cb") ** 2
    corr = F.when((var_a > 0) & (var_b > 0), num / F.sqrt(var_a * var_b))
    return joined.select(
        F.col("a").alias("topic_a"), F.col("b").alias("topic_b"), corr.alias("corr")
    )


def topic_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-Euclidean silhouette of the stand-in topics on TF-IDF vectors."""
    docs, weights = _weights(spark, data_dir)
    assigned = TP.stand_in_assigned(docs)
    return TP.squared_euclidean_silhouette(weights.select("review_id", "term", "weight"), assigned)


# --------------------------------------------------------------------------------------------
# Fitted topic models


def model_path(spark: SparkSession, data_dir: str,
               config: TM.TopicConfig = TM.TFIDF_TOPICS) -> str:
    return session.data_output_path(spark, data_dir, "models", f"topics_{config.name}")


def _training_docs(spark, data_dir):
    train = TP.training_reviews(restaurant_reviews(spark, data_dir, only_bad=True))
    return train.select("review_id", X.tokens(F.col("text")).alias("tokens"))


def profile_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokenized profile set, written once: it holds the training reviews, and profiles users and
    businesses."""
    docs = _profile_set(spark, data_dir).select("review_id", "user_id", "business_id", X.tokens(F.col("text")).alias("tokens"))
    return store.snapshot(docs, "profile_docs")


def fit_and_save_topics(
    spark: SparkSession, data_dir: str, config: TM.TopicConfig = TM.TFIDF_TOPICS, docs: DataFrame | None = None
) -> PipelineModel:
    """Fit a topic model on the training part, save it and export its tables. ``docs`` are
    ``profile_docs``, if the caller has them."""
    train = _training_docs(spark, data_dir) if docs is None else docs.where(TP.in_training_part())
    model = TM.fit_topic_model(train, config)
    path = model_path(spark, data_dir, config)
    model.write().overwrite().save(path)
    for name, table in TM.model_tables(spark, model).items():
        store.write_table(table, f"{path}_tables/{name}")
    return model


def load_topics(spark: SparkSession, data_dir: str,
                config: TM.TopicConfig = TM.TFIDF_TOPICS) -> PipelineModel:
    """The saved topic model, fitted first when none has been saved yet."""
    path = model_path(spark, data_dir, config)
    if store.path_exists(spark, f"{path}/metadata"):
        return PipelineModel.load(path)
    return fit_and_save_topics(spark, data_dir, config)


def fit_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit TF-IDF k-means (k = 18) on the training part; topic of each training review."""
    model = fit_and_save_topics(spark, data_dir, TM.TFIDF_TOPICS)
    return TM.assign_topics(model, _training_docs(spark, data_dir))


def fit_count_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit count-based k-means (k = 20); topic of each training review."""
    model = fit_and_save_topics(spark, data_dir, TM.COUNT_TOPICS)
    return TM.assign_topics(model, _training_docs(spark, data_dir))


def model_scorecard(
    spark: SparkSession, data_dir: str, model: PipelineModel, docs: DataFrame
) -> DataFrame:
    """Scorecard of the overlap predictor when profiles come from a fitted model."""
    restaurant = restaurant_reviews(spark, data_dir)
    # Written once: users and businesses are both profiled from these rows.
    assigned = store.snapshot(TM.assign_topics(model, docs, ["user_id", "business_id"]), "assigned_topics")
    return TP.scorecard(TP.overlap_scores(restaurant, None, TP.topic_profiles(assigned)))


def evaluate_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship job: fit topics, profile users and businesses, score held-out reviews and
    compare with rating baselines. Saves the model and writes the scorecard table."""
    docs = profile_docs(spark, data_dir)
    model = fit_and_save_topics(spark, data_dir, TM.TFIDF_TOPICS, docs)
    card = model_scorecard(spark, data_dir, model, docs)
    return store.write_and_reload(spark, card, session.data_output_path(spark, data_dir, "scorecards", "tfidf"))


def compare_topic_models(
    spark: SparkSession, data_dir: str,
    configs: Sequence[TM.TopicConfig] = (TM.COUNT_TOPICS, TM.TFIDF_TOPICS),
) -> DataFrame:
    """One overlap scorecard per topic-model configuration."""
    docs = profile_docs(spark, data_dir)
    cards = [
        model_scorecard(spark, data_dir, fit_and_save_topics(spark, data_dir, cfg, docs), docs)
        .select(F.lit(cfg.name).alias("config"), "*")
        for cfg in configs
    ]
    out = cards[0]
    for c in cards[1:]:
        out = out.unionByName(c)
    return store.write_and_reload(spark, out, session.data_output_path(spark, data_dir, "scorecards", "compare"))


def assign_topics_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic of every restaurant review and every scraped review under the saved model."""
    model = load_topics(spark, data_dir)
    reviews = restaurant_reviews(spark, data_dir).select(
        F.lit("review").alias("kind"), F.col("review_id").alias("id"), "text"
    )
    scraped = IJ.first_scraped_records(read_table(spark, data_dir, "scraped_reviews")).select(
        F.lit("scraped").alias("kind"), "id", "text"
    )
    docs = reviews.unionByName(scraped).select("kind", "id", X.tokens(F.col("text")).alias("tokens"))
    return TM.assign_topics(model, docs, ["kind", "id"])


# --------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the stand-in topic jobs; tests compare the jobs with it.


def _bucket_sql(salt: str) -> str:
    return f"(CAST('0x' || substr(md5('{salt}:' || review_id), 1, 8) AS BIGINT) % 1000)"


PROFILE_SET_SQL = f"""
SELECT * FROM ({{restaurant}}) rr
WHERE bad AND {_bucket_sql('sample')} < 127 AND {_bucket_sql('split')} < 900
"""


def _profiles_sql(restaurant_sql: str) -> str:
    profile = PROFILE_SET_SQL.format(restaurant=restaurant_sql)
    return f"""
    WITH p AS ({profile}),
    t AS (SELECT user_id, business_id, CAST(length(text) % 18 AS INTEGER) AS topic
          FROM p WHERE text IS NOT NULL)
    SELECT 'user' AS kind, user_id AS id, list_sort(list_distinct(list(topic))) AS topics
    FROM t GROUP BY user_id
    UNION ALL
    SELECT 'business', business_id, list_sort(list_distinct(list(topic))) FROM t GROUP BY business_id
    """


def _user_business_topics_sql() -> str:
    from grumble.plans.review_jobs import RESTAURANT_REVIEWS_SQL

    return _profiles_sql(RESTAURANT_REVIEWS_SQL)


USER_BUSINESS_TOPICS_SQL = _user_business_topics_sql()


def _overlap_sql() -> str:
    from grumble.plans.review_jobs import RESTAURANT_REVIEWS_SQL as rr_sql

    profile = PROFILE_SET_SQL.format(restaurant=rr_sql)
    return f"""
    WITH rr AS ({rr_sql}), prof AS ({USER_BUSINESS_TOPICS_SQL}), p AS ({profile})
    SELECT rr.review_id, rr.stars, rr.rating,
           CAST(len(list_intersect(u.topics, b.topics)) AS INTEGER) AS similar,
           len(list_intersect(u.topics, b.topics)) > 0 AS pred,
           rr.stars < 3 AS act, rr.rating < 3 AS base, rr.rating < 3.5 AS base_35
    FROM rr
    JOIN prof u ON u.kind = 'user' AND u.id = rr.user_id
    JOIN prof b ON b.kind = 'business' AND b.id = rr.business_id
    WHERE rr.stars IS NOT NULL AND rr.review_id NOT IN (SELECT review_id FROM p)
    """


TOPIC_OVERLAP_SCORES_SQL = _overlap_sql()

TOPIC_OVERLAP_SCORECARD_SQL = f"""
WITH s AS ({TOPIC_OVERLAP_SCORES_SQL}),
preds AS (
  SELECT 'pred' AS predictor, pred AS p, act FROM s
  UNION ALL SELECT 'base', base, act FROM s
  UNION ALL SELECT 'base_35', base_35, act FROM s
  UNION ALL SELECT 'combo_base', pred OR base, act FROM s
  UNION ALL SELECT 'combo_35', pred OR base_35, act FROM s)
SELECT predictor,
  coalesce(count(*) FILTER (WHERE p = act) / nullif(count(*), 0)::DOUBLE, 0) AS accuracy,
  coalesce(count(*) FILTER (WHERE p AND act) / nullif(count(*) FILTER (WHERE act), 0)::DOUBLE, 0)
    AS recall,
  coalesce(count(*) FILTER (WHERE p AND act) / nullif(count(*) FILTER (WHERE p), 0)::DOUBLE, 0)
    AS precision
FROM preds GROUP BY predictor
"""


def _topic_sizes_sql() -> str:
    from grumble.plans.review_jobs import RESTAURANT_REVIEWS_SQL as rr_sql

    return f"""
    WITH t AS (SELECT CAST(length(text) % 18 AS INTEGER) AS topic FROM ({rr_sql}) rr
               WHERE bad AND text IS NOT NULL)
    SELECT topic, count(*) AS n_reviews, count(*) / (SELECT count(*) FROM t)::DOUBLE AS share
    FROM t GROUP BY topic
    """


TOPIC_SIZES_SQL = _topic_sizes_sql()


def _split_sql() -> tuple[str, str]:
    from grumble.plans.review_jobs import RESTAURANT_REVIEWS_SQL as rr_sql

    bucket = _bucket_sql("split")
    return f"""
    SELECT review_id, CASE WHEN {bucket} < 800 THEN 'train' WHEN {bucket} < 900 THEN 'add' ELSE 'test' END AS split FROM ({rr_sql})
    """, f"SELECT * EXCLUDE (bad) FROM ({rr_sql}) WHERE bad AND {_bucket_sql('sample')} < 127"


SPLIT_REVIEWS_SQL, SAMPLE_BAD_REVIEWS_SQL = _split_sql()

USER_TOPIC_FLAGS_SQL = f"""
SELECT id AS user_id, t::INTEGER AS topic, list_contains(topics, t)::INTEGER AS flag
FROM ({USER_BUSINESS_TOPICS_SQL}), range(18) x(t) WHERE kind = 'user' AND t NOT IN (6, 15)
"""

TOPIC_CORRELATION_SQL = f"""
WITH f AS ({USER_TOPIC_FLAGS_SQL})
SELECT a.topic AS topic_a, b.topic AS topic_b, corr(a.flag, b.flag) AS corr
FROM f a JOIN f b ON a.user_id = b.user_id AND a.topic < b.topic GROUP BY a.topic, b.topic
"""
