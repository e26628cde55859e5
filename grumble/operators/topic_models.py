"""Fitting and applying complaint-topic models with Spark ML.

A model is a ``PipelineModel`` of a fixed-vocabulary ``CountVectorizerModel``, an optional
``IDF`` and ``KMeans``. The vocabulary is built with a deterministic tie-break (see
:func:`grumble.operators.topics.most_frequent`) and handed to ``from_vocabulary``, so two
fits on the same data agree term for term.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IDF, CountVectorizerModel, IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from grumble.operators import topics as TP


@dataclass(frozen=True)
class TopicConfig:
    """Settings of one topic model."""

    name: str = "tfidf"
    k: int = 18
    min_df: int = 5
    vocab_size: int = 5000
    use_idf: bool = True
    min_doc_freq: int = 7
    max_iter: int = 30
    seed: int = 179


TFIDF_TOPICS = TopicConfig()
COUNT_TOPICS = TopicConfig(name="count", k=20, min_df=10, use_idf=False)


class NoVocabularyError(ValueError):
    """The documents are too few or too short for a topic model."""


def fit_topic_model(docs: DataFrame, config: TopicConfig = TFIDF_TOPICS) -> PipelineModel:
    """Fit vocabulary, optional IDF and k-means on ``docs`` (review_id, tokens).

    The documents are persisted for the iterative k-means passes and released afterwards. Only
    the vocabulary (at most ``vocab_size`` terms) comes back to the driver.
    """
    docs = docs.select("review_id", "tokens").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vocab = TP.most_frequent(TP.term_totals(docs), config.min_df, config.vocab_size)
        terms = [r["term"] for r in vocab.orderBy("index").select("term").collect()]
        if not terms:
            raise NoVocabularyError("no term reaches the minimum document frequency")
        counter = CountVectorizerModel.from_vocabulary(
            terms, inputCol="tokens", outputCol="counts"
        )
        stages = [counter]
        features = "counts"
        if config.use_idf:
            stages.append(IDF(inputCol="counts", outputCol="tfidf", minDocFreq=config.min_doc_freq))
            features = "tfidf"
        stages.append(
            KMeans(featuresCol=features, predictionCol="topic", k=config.k,
                   maxIter=config.max_iter, seed=config.seed, distanceMeasure="euclidean")
        )
        return Pipeline(stages=stages).fit(docs)
    finally:
        docs.unpersist()


def assign_topics(model: PipelineModel, docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Nearest topic of every document; empty token lists are the zero vector."""
    keep = keep or ["review_id"]
    return model.transform(docs).select(*keep, F.col("topic").cast("int").alias("topic"))


def _kmeans(model: PipelineModel) -> KMeansModel:
    return next(s for s in model.stages if isinstance(s, KMeansModel))


def model_tables(spark: SparkSession, model: PipelineModel) -> dict[str, DataFrame]:
    """Vocabulary (term, index), IDF (term, idf) and centroids (topic, term, weight) of a model,
    non-zero centroid weights only. A centroid without any keeps one row with a null term and
    weight 0. All are bounded by k x vocabulary size."""
    counter = next(s for s in model.stages if isinstance(s, CountVectorizerModel))
    vocab = list(counter.vocabulary)
    idf_stage = next((s for s in model.stages if isinstance(s, IDFModel)), None)
    idf_values = idf_stage.idf.toArray().tolist() if idf_stage else [1.0] * len(vocab)
    centers = _kmeans(model).clusterCenters()
    vocab_df = spark.createDataFrame(
        [(t, i) for i, t in enumerate(vocab)], "term string, index int"
    )
    idf_df = spark.createDataFrame(
        [(t, float(v)) for t, v in zip(vocab, idf_values)], "term string, idf double"
    )
    cent_rows = [
        (int(k), vocab[int(j)], float(c[j]))
        for k, c in enumerate(centers)
        for j in c.nonzero()[0]
    ] + [(int(k), None, 0.0) for k, c in enumerate(centers) if not c.any()]
    cent_df = spark.createDataFrame(cent_rows, "topic int, term string, weight double")
    return {"vocabulary": vocab_df, "idf": idf_df, "centroids": cent_df}


def table_weights(terms: DataFrame, idf: DataFrame) -> DataFrame:
    """(review_id, term, weight) from document term counts and an exported IDF table."""
    return terms.join(F.broadcast(idf), "term").select(
        "review_id", "term", (F.col("count") * F.col("idf")).alias("weight")
    )
