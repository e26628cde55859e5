"""Rows for the topic classifiers, and the review sentiment model with Spark ML."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, CountVectorizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grumble.functions import columns as C
from grumble.functions import text as X
from grumble.operators.running import running_sums
from grumble.sources import store

#: Attributes other than category flags, in the order in which models know them.
NUMBERS = ["price", "rest_isna", "stars", "num_of_categ", "st_over_am"]


def cut_points(features: DataFrame, cuts: int = 31) -> list[list[float]]:
    """For each of ``NUMBERS``, at most ``cuts`` values that divide the rows about evenly."""
    shares = [i / (cuts + 1) for i in range(1, cuts + 1)]
    found = features.agg(*(F.percentile_approx(F.col(x).cast("double"), shares).alias(x) for x in NUMBERS)).first()
    return [sorted(set(found[x] or [])) for x in NUMBERS]


def bins(cuts: Sequence[Sequence[float]]) -> Column:
    """The features as small whole numbers: how many cut points each attribute exceeds, then the
    category flags. A missing attribute exceeds none."""
    def exceeded(name: str, points: Sequence[float]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, points)).cast("array<double>"), lambda x: F.col(name).cast("double") > x))

    return F.concat(F.array(*map(exceeded, NUMBERS, cuts)), F.col("category_flags")).cast("array<int>")


def stratified_folds(rows: DataFrame, folds: int = 5) -> DataFrame:
    """Deal the rows of each (target, label) out to ``fold`` 0, 1, ... in turn, in a fixed random
    order, so that all folds hold the same share of each label."""
    dealt = rows.withColumn("one", F.lit(1)).withColumn("place", C.hash_bucket("fold", "business_id", 1 << 30))
    dealt = running_sums(dealt, ["one"], ["place", "business_id"], ["target", "label"])
    return dealt.withColumn("fold", (F.col("one_before") % folds).cast("int")).drop("one", "place", "one_before")


# --------------------------------------------------------------------------------------------
# Sentiment


def tokens_sql(text_col: str = "text", stop: Sequence[str] = X.ENGLISH_STOP_WORDS) -> str:
    """The tokenizer of :func:`grumble.functions.text.tokens` as a Spark SQL expression, so a
    saved pipeline carries its own text preparation."""
    words = [w for w in stop if w.isalpha()]
    listed = ", ".join(f"'{w}'" for w in words)
    cleaned = (
        f"lower(regexp_replace(regexp_replace(coalesce({text_col}, ''), '<[^>]*>', ' '), "
        f"'[^A-Za-z]+', ' '))"
    )
    return (
        f"filter(split(trim({cleaned}), ' '), w -> w != '' AND w NOT IN ({listed}))"
    )


def fit_sentiment(train: DataFrame, most_terms: int = 1 << 18, least_reviews: int = 1) -> PipelineModel:
    """Tokens, counts over a vocabulary, IDF and multinomial naive Bayes, fitted on ``train`` (text,
    label_d). The vocabulary has the ``most_terms`` most frequent terms among those in at least
    ``least_reviews`` reviews. Texts are cut into tokens once, not for each step that is fitted."""
    prepare = SQLTransformer(statement=f"SELECT *, {tokens_sql()} AS tokens FROM __THIS__")
    tokens = store.snapshot(prepare.transform(train).select("label_d", "tokens"), "sentiment_tokens")
    fitted = Pipeline(stages=[
        CountVectorizer(inputCol="tokens", outputCol="counts", vocabSize=most_terms, minDF=least_reviews),
        IDF(inputCol="counts", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label_d", modelType="multinomial", smoothing=1.0),
    ]).fit(tokens)
    return PipelineModel([prepare, *fitted.stages])


def score_sentiment(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("p_bad", vector_to_array("probability")[1])
