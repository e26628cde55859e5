"""Tell prose from junk without labelled texts.

Several simple labellers look at each text and object to it or not. They overlap and err, so
expectation-maximisation estimates how often each objects to good and to bad texts;
all it needs is the number of texts with each combination of votes. The resulting probability
that a text is good trains a linear scorer on hashed features, which also judges texts on which
the labellers disagree.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grumble.llm import words as W

#: Hashed features of a text.
FEATURES = 1024
#: Texts that train the scorer, at most. The votes of all texts count for the labellers.
TRAINING_TEXTS = 8000
#: Added to a text's length when features are turned into shares, so that a few signs in a very
#: short text weigh little.
SHORT = 40
#: An objection is at least this many times likelier on a bad text than on a good one. Without
#: that bound, a labeller that often objects alone would be taken for one that errs.
TRUST = 100
#: Insults and words of contempt.
ABUSIVE_WORDS = (
    "arsehole asshole bastard bitch bullshit clown cretin cunt degenerate despicable dickhead dimwit disgusting dumbass fool "
    "freak fuck fucking garbage halfwit idiot idiotic idiots imbecile jerk loser losers lowlife lunatic moron moronic morons "
    "motherfucker nitwit pathetic prick psycho repulsive scum scumbag shit shithead slut stupid subhuman swine thug trash twat "
    "vermin whore wimp worthless").split()
#: Words of an abusive text for each abusive one, at most.
ABUSE_EVERY = 500
LABELLERS = ("upper_case", "signs", "marked_words", "lone_signs", "repeated_words", "letters")

# Byte classes: 0 space, 1 line break, 2 lower case or not ASCII, 3 upper case, 4 digit,
# 5 sentence signs, 6 and above: each other sign on its own.
_CLASS = np.full(256, 6, np.int64)
_CLASS[33:127] = np.arange(33, 127) - 27
_CLASS[[9, 32]] = 0
_CLASS[[10, 13]] = 1
_CLASS[97:123] = _CLASS[128:] = 2
_CLASS[65:91] = 3
_CLASS[48:58] = 4
_CLASS[[ord(x) for x in ".,;:'\"()-?"]] = 5


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _vote(value: np.ndarray, limit: float, judged: np.ndarray) -> np.ndarray:
    """-1 (bad) from the limit on, else 0: no objection, or too little to judge."""
    return -(judged & (value >= limit)).astype(np.int8)


def examine(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The labellers' votes and the hashed features of each text."""
    data, rows = W.utf8(texts)
    n = len(rows) - 1
    row = np.repeat(np.arange(n), np.diff(rows))
    kind = _CLASS[data]

    def count(mask: np.ndarray) -> np.ndarray:
        return np.bincount(row[mask], minlength=n)

    words, word_rows = W.hash_words(texts)
    n_words = np.diff(word_rows)
    word_row = np.repeat(np.arange(n), n_words)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (word_row[1:] == word_row[:-1])
    upper, lower, sign = count(kind == 3), count(kind == 2), count(kind >= 6)
    solid = (np.diff(rows) - count(kind <= 1)).astype(np.int64)
    lone = np.zeros(len(kind), bool)
    lone[1:-1] = (kind[1:-1] >= 6) & (kind[:-2] == 0) & (kind[2:] == 0)
    ending = np.zeros(len(kind), bool)
    ending[1:-1] = (kind[1:-1] >= 6) & (kind[:-2] >= 5) & (kind[2:] <= 1)
    some = n_words > 0
    votes = np.stack([
        _vote(_share(upper, upper + lower), 0.6, upper + lower >= 20),
        _vote(_share(sign, solid), 0.1, some),
        _vote(_share(count(ending), n_words), 0.3, some),
        _vote(_share(count(lone), n_words), 0.25, n_words >= 4),
        _vote(_share(np.bincount(word_row[again], minlength=n), n_words), 0.3, n_words >= 8),
        _vote(1 - _share(upper + lower, solid), 0.35, solid >= 20),
    ], axis=1).astype(np.int8)

    # Features: neighbouring triples of byte classes, and repeated words, as shares of the text.
    triple = (kind[:-2] * 101 + kind[1:-1]) * 101 + kind[2:] if len(kind) > 2 else np.empty(0, np.int64)
    inside = row[:-2] == row[2:] if len(kind) > 2 else np.empty(0, bool)
    slot = triple * 40503 % (FEATURES - 1)
    table = np.bincount(row[:-2][inside] * FEATURES + slot[inside], minlength=n * FEATURES) if len(kind) > 2 else np.zeros(n * FEATURES)
    table = np.sqrt(table.reshape(n, FEATURES) / (np.diff(rows) + SHORT)[:, None])
    table[:, -1] = np.sqrt(_share(np.bincount(word_row[again], minlength=n), n_words))
    return votes, table.astype(np.float32)


@functools.cache
def _abuse_hashes() -> np.ndarray:
    """Hashes of the abusive words, alone and before a sentence sign."""
    words = [word + sign for word in ABUSIVE_WORDS for sign in ("", *".,;:!?")]
    return np.sort(W.hash_words(pa.array(words))[0])


def label_model(votes: np.ndarray, times: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that texts with each combination of votes are good, by
    expectation-maximisation over all combinations and their frequencies.

    It starts from the guess that texts with any objection are bad. A labeller knows one sort of
    junk only, so its silence says nothing; the silence of all together is a vote for good."""
    cast = np.column_stack([votes < 0, ~(votes < 0).any(axis=1)])
    good = np.where(cast[:, -1], 0.99, 0.01)
    for _ in range(rounds):
        yes, no = good * times, (1 - good) * times
        rate_yes, rate_no = (yes @ cast + 1) / (yes.sum() + 2), (no @ cast + 1) / (no.sum() + 2)
        rate_yes[:-1] = np.minimum(rate_yes[:-1], rate_no[:-1] / TRUST)
        score = np.log((yes.sum() + 1) / (no.sum() + 1)) + cast @ np.log(rate_yes / rate_no)
        good = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return good


class QualityModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability that a text is good."""
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30)))


def _train(features: np.ndarray, good: np.ndarray, rounds: int = 400, decay: float = 1e-4) -> QualityModel:
    """Logistic regression on probabilities as labels, by gradient descent with momentum."""
    weights, bias, speed, speed_b = np.zeros(features.shape[1], np.float32), 0.0, np.float32(0), 0.0
    step = 4.0 / max(float((features**2).sum(axis=1).mean()) + 1, 1e-9)
    for _ in range(rounds):
        error = (QualityModel(weights, bias).score(features) - good).astype(np.float32)
        speed = 0.9 * speed - step * (error @ features / len(good) + decay * weights)
        speed_b = 0.9 * speed_b - step * error.mean()
        weights, bias = (weights + speed).astype(np.float32), bias + float(speed_b)
    return QualityModel(weights, bias)


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            yield batch.slice(start, 500)


def _votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        votes, _ = examine(batch["text"])
        found, times = np.unique(votes, axis=0, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.tolist(), pa.list_(pa.int32())), pa.array(times)], ["votes", "times"])


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        votes, table = examine(batch["text"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(votes.tolist(), pa.list_(pa.int32())), pa.array([x.tobytes() for x in table])], ["votes", "features"])


def fit_quality(docs: DataFrame, training_texts: int = TRAINING_TEXTS) -> QualityModel | None:
    """Fit the scorer to the texts of ``docs`` (text string).

    The label model uses the votes on every text. The scorer learns from at most about
    ``training_texts`` texts, chosen by a hash of the text so that reruns and copies change
    nothing. Without texts there is no model.
    """
    docs = docs.select("text").where("text is not null")
    counted = docs.mapInArrow(_votes, "votes array<int>, times long").groupBy("votes").agg(F.sum("times")).collect()
    if not counted:
        return None
    votes, times = np.array([x[0] for x in counted]), np.array([x[1] for x in counted], float)
    good = dict(zip(map(tuple, votes.tolist()), label_model(votes, times), strict=True))
    share = min(1.0, training_texts / times.sum())
    last = min((1 << 63) - 1, round(share * (1 << 64)) - (1 << 63))  # of the hashes, which run from -2^63
    chosen = docs.where(F.xxhash64("text") <= last).limit(2 * training_texts)
    rows = chosen.mapInArrow(_features, "votes array<int>, features binary").collect() or docs.limit(100).mapInArrow(
        _features, "votes array<int>, features binary").collect()
    features = np.stack([np.frombuffer(x[1], np.float32) for x in rows])
    return _train(features, np.array([good.get(tuple(x[0]), 0.5) for x in rows]))


@F.pandas_udf(T.BooleanType())
def _abusive(texts: pd.Series) -> pd.Series:
    words, rows = W.hash_words(pa.array(texts, pa.large_string(), from_pandas=True))
    found = np.concatenate([[0], np.cumsum(np.isin(words, _abuse_hashes()))])
    times = found[rows[1:]] - found[rows[:-1]]
    return pd.Series((times >= 2) & (times * ABUSE_EVERY >= np.diff(rows)))


def is_abusive(text: str | Column) -> Column:
    """Whether a text insults: it has two or more of ``ABUSIVE_WORDS``, and at least one in
    ``ABUSE_EVERY`` words. This verdict is apart from quality, as insults may be well written. Null
    and empty texts don't insult."""
    return _abusive(text)


def quality_of(text: str | Column, model: QualityModel | None) -> Column:
    """The probability that a text is good. Null and empty texts score as far as the bias goes;
    without a model all score 1."""
    if model is None:
        return F.lit(1.0)

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        column = pa.array(texts, pa.large_string(), from_pandas=True)
        parts = [model.score(examine(column.slice(i, 500))[1]) for i in range(0, len(column), 500)]
        return pd.Series(np.concatenate(parts).astype(np.float64) if parts else [], dtype="float64")

    return score(text)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """(id, score, abusive) for every row of ``docs`` (id long, text string); see ``quality_of`` and
    ``is_abusive``."""
    return docs.select(F.col("id").cast("long"), quality_of("text", model).alias("score"), is_abusive("text").alias("abusive"))
