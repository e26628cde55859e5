"""Complaint topics: profile sets, vocabularies, TF-IDF, nearest centroids, topic profiles and
the overlap predictor.

Documents stay in long form, one ``(review_id, term, ...)`` row per distinct term, so work grows
with the text and never with the vocabulary size. Tables bounded by the model (vocabulary,
centroids: at most k x vocabulary-size rows) are the only ones that are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grumble.functions import columns as C
from grumble.operators import evaluate as E

SAMPLE_SALT = "sample"
SPLIT_SALT = "split"


def in_profile_set(sample_below: int = 127, split_below: int = 900):
    """Whether a restaurant review belongs to the profile set: bad, in the repeatable sample and
    in the profile part of the split. A row-level predicate, so membership needs no join."""
    return F.coalesce(
        F.col("bad")
        & (C.hash_bucket(SAMPLE_SALT, "review_id") < sample_below)
        & (C.hash_bucket(SPLIT_SALT, "review_id") < split_below),
        F.lit(False),
    )


def profile_reviews(
    restaurant: DataFrame, sample_below: int = 127, split_below: int = 900
) -> DataFrame:
    """Bad restaurant reviews in the repeatable sample and in the profile part of the split."""
    # Separate conditions, so that those on the review id are tested before any shuffle.
    return restaurant.filter(F.col("bad")).filter(
        C.hash_bucket(SAMPLE_SALT, "review_id") < sample_below
    ).filter(C.hash_bucket(SPLIT_SALT, "review_id") < split_below)


def in_training_part() -> Column:
    """Whether a review of the profile set also fits topic models."""
    return C.hash_bucket(SPLIT_SALT, "review_id") < 800


def training_reviews(restaurant: DataFrame) -> DataFrame:
    """The part of the profile set that fits topic models."""
    return profile_reviews(restaurant).where(in_training_part())


def stand_in_assigned(reviews: DataFrame, k: int = 18) -> DataFrame:
    """Reviews with the model-free stand-in topic; null text has no topic and is dropped."""
    return reviews.withColumn("topic", C.stand_in_topic("text", k)).filter(
        F.col("topic").isNotNull()
    )


def topic_profiles(assigned: DataFrame) -> DataFrame:
    """(kind, id, topics): distinct topics per user and per business, ascending.

    ``collect_set`` aggregates partially on the map side and each set holds at most k topics,
    so a business with a tenth of all reviews still ships only k values per task.
    """
    a = assigned.filter(F.col("topic").isNotNull())
    users = a.groupBy(F.col("user_id").alias("id")).agg(
        F.array_sort(F.collect_set("topic")).alias("topics")
    )
    businesses = a.groupBy(F.col("business_id").alias("id")).agg(
        F.array_sort(F.collect_set("topic")).alias("topics")
    )
    return users.select(F.lit("user").alias("kind"), "id", "topics").unionByName(
        businesses.select(F.lit("business").alias("kind"), "id", "topics")
    )


def overlap_scores(
    restaurant: DataFrame, profile_ids: DataFrame | None, profiles: DataFrame, below: float = 3
) -> DataFrame:
    """For each rated restaurant review outside the profile set whose user and business both
    have a profile: shared topics and the predictor flags.

    Profiles are one row per id with a topic array, so matching is two equi-joins and an array
    intersection instead of a users x businesses fan-out and regrouping. With ``profile_ids``
    None, the profile set is the row predicate :func:`in_profile_set`, which replaces an
    anti-join (and a second pass over the reviews) by a filter.
    """
    users = profiles.filter(F.col("kind") == "user").select(
        F.col("id").alias("user_id"), F.col("topics").alias("user_topics")
    )
    businesses = profiles.filter(F.col("kind") == "business").select(
        F.col("id").alias("business_id"), F.col("topics").alias("business_topics")
    )
    rated = restaurant.filter(F.col("stars").isNotNull())
    outside = (
        rated.filter(~in_profile_set())
        if profile_ids is None
        else rated.join(profile_ids.select("review_id"), "review_id", "left_anti")
    )
    evaluated = (
        outside
        .join(users, "user_id")
        .join(businesses, "business_id")
    )
    similar = F.size(F.array_intersect("user_topics", "business_topics")).cast("int")
    return evaluated.select(
        "review_id", "stars", "rating",
        similar.alias("similar"),
        (similar > 0).alias("pred"),
        (F.col("stars") < below).alias("act"),
        (F.col("rating") < 3).alias("base"),
        (F.col("rating") < 3.5).alias("base_35"),
    )


SCORECARD_PREDICTORS = ("pred", "base", "base_35", "combo_base", "combo_35")


def scorecard(scores: DataFrame) -> DataFrame:
    """Accuracy, recall and precision of the five predictors against ``act``."""
    return E.flag_scores(scores, F.col("act"), {
        "pred": F.col("pred"),
        "base": F.col("base"),
        "base_35": F.col("base_35"),
        "combo_base": F.col("pred") | F.col("base"),
        "combo_35": F.col("pred") | F.col("base_35"),
    })


def leave_pair_out(restaurant: DataFrame, assigned: DataFrame) -> DataFrame:
    """Topics a business got from other users, met with topics its reviewer gave other
    businesses, for every restaurant review.

    A topic of business b counts for user u when b's count for it exceeds the count from u's own
    reviews of b (and the same for u's topics), so no per-pair subquery is needed. Every map holds
    at most k topics.
    """
    counts = assigned.groupBy("user_id", "business_id", "topic").agg(F.count("*").alias("n"))

    def topic_map(keys: Sequence[str], name: str) -> DataFrame:
        per = counts.groupBy(*keys, "topic").agg(F.sum("n").alias("n"))
        return per.groupBy(*keys).agg(
            F.map_from_entries(F.collect_list(F.struct("topic", "n"))).alias(name)
        )

    b_map = topic_map(["business_id"], "b_counts")
    u_map = topic_map(["user_id"], "u_counts")
    pair_map = topic_map(["user_id", "business_id"], "pair_counts")
    joined = (
        restaurant.select("review_id", "user_id", "business_id", "rating")
        .join(b_map, "business_id", "left")
        .join(u_map, "user_id", "left")
        .join(pair_map, ["user_id", "business_id"], "left")
    )

    def own(t):
        return F.coalesce(F.col("pair_counts")[t], F.lit(0))

    shared = F.filter(
        F.coalesce(F.map_keys("b_counts"), F.array().cast("array<int>")),
        lambda t: (F.col("b_counts")[t] > own(t))
        & (F.coalesce(F.col("u_counts")[t], F.lit(0)) > own(t)),
    )
    n_shared = F.size(shared).cast("int")
    return joined.select(
        "review_id",
        n_shared.alias("shared"),
        F.when(n_shared > 0, F.lit(2.0)).otherwise(F.col("rating")).alias("predicted_stars"),
    )


# --------------------------------------------------------------------------------------------
# Vocabulary and term weights


def document_terms(docs: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """(review_id, term, count): occurrences of each term in each document. All rows of a document
    come from one task, so later sums over its terms exchange one row for each document."""
    return (
        docs.select("review_id", tokens_col).repartition("review_id")
        .select("review_id", F.explode(tokens_col).alias("term"))
        .groupBy("review_id", "term")
        .agg(F.count("*").alias("count"))
    )


def term_totals(docs: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """(term, df, total) over documents, each in one row. Every token is counted as it comes, so only
    the distinct terms are held, not those of each document."""
    counted = lambda tokens, df, total: F.transform(tokens, lambda x: F.struct(
        x.alias("term"), F.lit(df).cast("long").alias("df"), F.lit(total).cast("long").alias("total")))
    tokens = F.col(tokens_col)
    return docs.select(F.inline(F.concat(counted(tokens, 0, 1), counted(F.array_distinct(tokens), 1, 0)))).groupBy("term").agg(
        F.sum("df").alias("df"), F.sum("total").alias("total"))


def most_frequent(totals: DataFrame, min_df: int = 5, size: int = 5000) -> DataFrame:
    """(term, index, df, total): the ``size`` most frequent terms among those in at least
    ``min_df`` documents, ties broken by term so the result is deterministic.

    ``orderBy(...).limit(size)`` runs as a per-partition top-k merged once, so nothing but
    ``size`` rows per partition reaches the final ordering.
    """
    top = totals.filter(F.col("df") >= min_df).orderBy(F.desc("total"), F.asc("term")).limit(size)
    w = Window.orderBy(F.desc("total"), F.asc("term"))
    return top.select(
        "term", (F.row_number().over(w) - 1).cast("int").alias("index"), "df", "total"
    )


def build_vocabulary(terms: DataFrame, min_df: int = 5, size: int = 5000) -> DataFrame:
    """The vocabulary (see ``most_frequent``) of documents whose terms are counted already."""
    return most_frequent(terms.groupBy("term").agg(
        F.count("*").alias("df"), F.sum("count").alias("total")), min_df, size)


def term_weights(
    terms: DataFrame, vocabulary: DataFrame, n_docs: DataFrame, min_doc_freq: int = 7
) -> DataFrame:
    """(review_id, term, count, idf, weight) for vocabulary terms; idf = ln((N+1)/(df+1)), 0 when
    df < min_doc_freq; no normalisation. ``n_docs`` is a one-row table holding N."""
    idf = vocabulary.crossJoin(n_docs).select(
        "term",
        F.when(F.col("df") < min_doc_freq, F.lit(0.0))
        .otherwise(F.log((F.col("n_docs") + 1) / (F.col("df") + 1)))
        .alias("idf"),
    )
    return terms.join(F.broadcast(idf), "term").select(
        "review_id", "term", "count", "idf", (F.col("count") * F.col("idf")).alias("weight")
    )


def topic_centroids(weights: DataFrame, assigned: DataFrame) -> DataFrame:
    """(topic, term, weight): mean weight of each term over the documents of each topic,
    documents without the term counting as 0. A topic whose documents hold no term keeps one row
    with a null term and weight 0."""
    sizes = assigned.groupBy("topic").agg(F.count("*").alias("n_docs"))
    sums = (
        weights.join(assigned.select("review_id", "topic"), "review_id")
        .groupBy("topic", "term")
        .agg(F.sum("weight").alias("sum_w"))
    )
    return sizes.join(sums, "topic", "left").select(
        "topic", "term", (F.coalesce("sum_w", F.lit(0.0)) / F.col("n_docs")).alias("weight")
    )


def top_terms(centroids: DataFrame, vocabulary: DataFrame, n: int = 10) -> DataFrame:
    """The n heaviest vocabulary terms of each centroid, ties by term; terms that a topic never
    uses weigh 0.

    Among twice n terms, a topic with fewer than n terms of its own lacks at least n, so only the
    first terms of the vocabulary can be needed to fill it up.
    """
    first = vocabulary.select("term").distinct().orderBy("term").limit(2 * n).agg(
        F.collect_list("term").alias("terms"))
    fill = centroids.select("topic").distinct().crossJoin(first).select(
        "topic", F.explode("terms").alias("term"), F.lit(0.0).alias("weight"))
    full = centroids.filter(F.col("term").isNotNull()).unionByName(fill)
    w = Window.partitionBy("topic").orderBy(F.desc("weight"), F.asc("term"))
    return (
        full.groupBy("topic", "term").agg(F.max("weight").alias("weight"))
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("topic", F.col("rank").cast("int").alias("rank"), "term", "weight")
    )


def first_per_group(df: DataFrame, group: str, order: Sequence, n: int) -> DataFrame:
    """The first n rows of each group in the given order, with their rank."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


def _dot_products(weights: DataFrame, centroids: DataFrame, topics: Sequence[int]) -> DataFrame:
    """(review_id, x_norm, dots): each document's squared norm, and its dot product with every
    centroid in the order of ``topics``.

    Each term carries its weights in all centroids as one array, so a document's terms are summed
    in a single aggregation with one row per term, however many topics there are.
    """
    own = F.map_from_entries(F.collect_list(F.struct("topic", "weight")))
    by_term = centroids.filter(F.col("term").isNotNull()).groupBy("term").agg(own.alias("own")).select(
        "term", F.array(*[F.coalesce(F.col("own")[t], F.lit(0.0)) for t in topics]).alias("c"))
    joined = weights.select("review_id", "term", "weight").join(F.broadcast(by_term), "term", "left")
    x = F.col("weight")
    sums = joined.groupBy("review_id").agg(
        F.sum(x * x).alias("x_norm"),
        *[F.sum(x * F.coalesce(F.col("c")[i], F.lit(0.0))).alias(f"d{i}") for i in range(len(topics))],
    )
    return sums.select("review_id", "x_norm", F.array(*[f"d{i}" for i in range(len(topics))]).alias("dots"))


def nearest_centroid(
    docs: DataFrame, weights: DataFrame, centroids: DataFrame
) -> DataFrame:
    """(review_id, topic, distance): the nearest centroid by Euclidean distance, ties to the
    smaller topic; documents without weights are the zero vector. Without centroids there are no
    rows.

    ||x - c||^2 = ||x||^2 + ||c||^2 - 2 x.c. The centroids' norms, one number per topic, are part
    of the plan, so each document is compared with all centroids within its own row.
    """
    norms = centroids.groupBy("topic").agg(F.sum(F.col("weight") ** 2)).orderBy("topic").collect()
    if not norms:
        return docs.limit(0).selectExpr("review_id", "0 as topic", "0D as distance")
    found = docs.select("review_id").join(
        _dot_products(weights, centroids, [t for t, _ in norms]), "review_id", "left")
    best = F.array_min(F.array(*[
        F.struct((F.lit(norm) - 2 * F.coalesce(F.col("dots")[i], F.lit(0.0))).alias("v"),
                 F.lit(topic).cast("int").alias("topic"))
        for i, (topic, norm) in enumerate(norms)
    ]))
    square = F.col("best.v") + F.coalesce("x_norm", F.lit(0.0))
    return found.withColumn("best", best).select(
        "review_id", "best.topic", F.sqrt(F.greatest(square, F.lit(0.0))).alias("distance"))


def squared_euclidean_silhouette(weights: DataFrame, assigned: DataFrame) -> DataFrame:
    """Mean silhouette under squared Euclidean distance, in O(points x topics).

    The mean squared distance from x to the points of topic C is ||x||^2 - 2 x.mu_C + Psi_C, with
    mu_C the mean vector and Psi_C the mean squared norm of C. Own-topic means exclude x itself.
    """
    topics = [t for t, in assigned.select("topic").distinct().orderBy("topic").collect()]
    if not topics:
        return assigned.agg(F.lit(None).cast("double").alias("silhouette"), F.count("*").alias("n_points"))
    points = assigned.select("review_id", "topic").join(
        _dot_products(weights, topic_centroids(weights, assigned), topics), "review_id", "left"
    ).withColumn("x_norm", F.coalesce("x_norm", F.lit(0.0)))
    stats = points.groupBy("topic").agg(F.count("*").alias("n"), F.avg("x_norm").alias("psi")).agg(
        F.map_from_entries(F.collect_list(F.struct("topic", F.struct("n", "psi")))).alias("stats"))

    def mean_distance(i: int) -> Column:
        return F.greatest(F.lit(0.0), F.col("x_norm") - 2 * F.coalesce(F.col("dots")[i], F.lit(0.0))
                          + F.col("stats")[topics[i]]["psi"])

    every = F.array(*[F.struct(F.lit(t).alias("topic"), mean_distance(i).alias("d")) for i, t in enumerate(topics)])
    others = F.filter("every", lambda e: e["topic"] != F.col("topic"))
    own = F.filter("every", lambda e: e["topic"] == F.col("topic"))[0]["d"]
    n = F.col("stats")[F.col("topic")]["n"]
    rows = points.crossJoin(F.broadcast(stats)).withColumn("every", every).select(
        n.alias("n"),
        F.when(n > 1, n * own / (n - 1)).alias("a"),
        F.array_min(F.transform(others, lambda e: e["d"])).alias("b"),
    )
    score = F.when((F.col("n") <= 1) | F.col("b").isNull() | (F.greatest("a", "b") == 0), F.lit(0.0)).otherwise(
        (F.col("b") - F.col("a")) / F.greatest("a", "b"))
    return rows.agg(F.avg(score).alias("silhouette"), F.count("*").alias("n_points"))
