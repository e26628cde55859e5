"""Score texts with a smoothed two-word language model learnt from the same corpus.

The model is a weighted backoff automaton. Its states are histories: the empty one, and one for
each word seen in training. A state has an arc for each word seen after it, weighted with the
smoothed log probability, and a failure arc to the empty history, weighted with the probability
left for all other words. One pass from left to right carries the state and adds up the weights.

The automaton of a whole corpus fits in no single worker, so each worker gets the part its texts
can reach. Texts are dealt into blocks of bounded size. A block asks for the corpus counts of the
word sequences it holds; questions are exchanged as sorted key arrays, one row per block and range
of keys, and each key range sums the training counts of all blocks and answers every question.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grumble.llm import words as W

#: Text bytes in one block; bounds a worker's memory together with BLOCKS_PER_RANGE.
BLOCK_BYTES = 12_000_000
#: A key range answers about as many questions as this number of blocks asks.
BLOCKS_PER_RANGE = 3
#: How many observations the single-word probability counts for after a history.
PRIOR = 100.0
_END = np.uint64(0xD1B54A32D192ED03)
_ONE, _LEFT, _RIGHT = np.uint64(1), np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)


class Block:
    """The tokens of a table of texts: words, then one end per text."""

    def __init__(self, texts: pa.Table):
        words, rows = W.hash_words(texts["text"])
        self.rows = rows + np.arange(len(rows))  # one end more for each text before
        tokens = np.full(len(words) + len(rows) - 1, _END)
        is_word = np.ones(len(tokens), bool)
        is_word[self.rows[1:] - 1] = False
        tokens[is_word] = words
        first = np.zeros(len(tokens), bool)
        first[self.rows[:-1]] = True
        self.later = np.flatnonzero(~first)  # tokens with a word before them
        pairs = W.mix(tokens[self.later - 1] * _LEFT + tokens[self.later] * _RIGHT)
        # The last bit of a key tells pairs from single tokens.
        self.tokens, self.pairs = tokens & ~_ONE, pairs | _ONE


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and how often each occurs."""
    keys = np.sort(keys)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[starts], np.diff(np.append(starts, len(keys)))


def _cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of the equal ranges of the key space begins in a sorted array."""
    bounds = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])


def _ask(block_id: int, texts: pa.Table, held_out: Callable[[int | None], bool], ranges: int) -> pa.Table:
    """A block's keys with their counts in its training texts, one row for each key range."""
    block = Block(texts)
    train = np.array([not held_out(x) for x in texts["id"].to_pylist()])
    taught = np.repeat(train, np.diff(block.rows))
    keys, _ = _counted(np.concatenate([block.tokens, block.pairs]))
    own, times = _counted(np.concatenate([block.tokens[taught], block.pairs[taught[block.later]]]))
    counts = np.zeros(len(keys), np.uint32)
    counts[np.searchsorted(keys, own)] = times
    cuts = _cuts(keys, ranges)
    part = list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
    return pa.table({
        "block": pa.array([block_id] * ranges, pa.int64()),
        "range": pa.array(range(ranges), pa.int64()),
        "keys": pa.array([keys[a:b].tobytes() for a, b in part], pa.binary()),
        "counts": pa.array([counts[a:b].tobytes() for a, b in part], pa.binary())})


def _answer(asked: pa.Table) -> pa.Table:
    """Total counts for every question of one key range, and the range's training tokens and
    distinct training tokens."""
    keys = [np.frombuffer(x, np.uint64) for x in asked["keys"].to_pylist()]
    known, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([np.frombuffer(x, np.uint32) for x in asked["counts"].to_pylist()])
    total = np.bincount(place, weights=counts, minlength=len(known)).astype(np.uint64)
    single = total[(known & _ONE) == 0]
    ends = np.cumsum([len(x) for x in keys])
    return pa.table({
        "block": asked["block"], "range": asked["range"],
        "totals": pa.array([total[place[b - len(x) : b]].tobytes() for x, b in zip(keys, ends, strict=True)], pa.binary()),
        "tokens": pa.array([int(single.sum())] * len(keys), pa.int64()),
        "vocabulary": pa.array([int((single > 0).sum())] * len(keys), pa.int64())})


class BackoffAutomaton:
    """States are 0 (empty history) and 1 + token for each token seen in training.

    ``unigram`` has the log probability of each token after the empty history. ``arcs`` are sorted
    values of state * len(unigram) + token with their log probabilities in ``weights``. ``failure``
    has the weight of each state's arc to state 0, and ``history`` the state after each token.
    """

    def __init__(self, unigram: np.ndarray, arcs: np.ndarray, weights: np.ndarray, failure: np.ndarray, history: np.ndarray):
        self.unigram, self.arcs, self.weights, self.failure, self.history = unigram, arcs, weights, failure, history

    def score(self, tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Log probability of each row of tokens. All rows are read together, one token a step."""
        order = np.argsort(-np.diff(rows), kind="stable")
        start, length = rows[:-1][order], np.diff(rows)[order]
        state, total = np.zeros(len(order), np.int64), np.zeros(len(order))
        going = np.searchsorted(-length, -np.arange(length.max(initial=0)), "left")
        for step, n in enumerate(going.tolist()):
            token = tokens[start[:n] + step]
            arc = state[:n] * len(self.unigram) + token
            at = np.searchsorted(self.arcs, arc)
            at[at == len(self.arcs)] = 0
            seen = self.arcs[at] == arc if len(self.arcs) else np.zeros(n, bool)
            total[:n] += np.where(seen, self.weights[at] if len(self.arcs) else 0, self.failure[state[:n]] + self.unigram[token])
            state[:n] = self.history[token]
        out = np.empty(len(order))
        out[order] = total
        return out


def _score(texts: pa.Table, answers: pa.Table, held_out: Callable[[int | None], bool], prior: float) -> pa.Table:
    answers = answers.sort_by("range")
    block = Block(texts)
    total = np.concatenate([np.frombuffer(x, np.uint64) for x in answers["totals"].to_pylist()]).astype(np.float64)
    tokens, vocabulary = sum(answers["tokens"].to_pylist()), sum(answers["vocabulary"].to_pylist())
    keys, place = np.unique(np.concatenate([block.tokens, block.pairs]), return_inverse=True)
    pair = place[len(block.tokens) :]
    # Number the block's distinct tokens from 0.
    single = np.flatnonzero((keys & _ONE) == 0)
    number = np.zeros(len(keys), np.int64)
    number[single] = np.arange(len(single))
    token, count = number[place[: len(block.tokens)]], total[single]
    chance = (count + 1) / (tokens + vocabulary + 1)
    # One arc for each pair of tokens seen in training.
    first = np.full(len(keys), -1)
    first[pair] = np.arange(len(pair))
    first = first[(first >= 0) & (total > 0)]
    before, after = token[block.later[first] - 1], token[block.later[first]]
    weight = np.log10((total[pair[first]] + prior * chance[after]) / (count[before] + prior))
    arcs = (before + 1) * len(single) + after
    order = np.argsort(arcs)
    automaton = BackoffAutomaton(
        np.log10(chance), arcs[order], weight[order],
        np.concatenate([[0.0], np.log10(prior / (count + prior))]),
        np.where(count > 0, np.arange(len(single)) + 1, 0))
    ids, starts = texts["id"], block.rows[:-1]
    return pa.table({
        "id": ids, "held_out": pa.array([held_out(x) for x in ids.to_pylist()], pa.bool_()),
        "n_tokens": pa.array(np.diff(block.rows), pa.int64()),
        "n_known": pa.array(np.add.reduceat((count > 0)[token].astype(np.int64), starts), pa.int64()),
        "train_tokens": pa.array([tokens] * len(ids), pa.int64()),
        "base_score": pa.array(np.add.reduceat(automaton.unigram[token], starts)),
        "score": pa.array(automaton.score(token, block.rows))})


def every_seventh(doc_id: int | None) -> bool:
    """A fixed seventh of all ids, by checksum; a null id counts as an empty text."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % 7 == 2


def score_texts(docs: DataFrame, held_out: Callable[[int | None], bool] = every_seventh, prior: float = PRIOR) -> DataFrame:
    """Score every text of ``docs`` (id long, text string); learn from those not ``held_out``.

    Tokens are words with A-Z lower-cased, then one end per text; a null or empty text is one end.
    Returns id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (sum of log10 of the add-one probability of each token) and score (log10 probability of the
    text by the automaton). Without training texts every probability is 1 / 1 and the scores are 0.
    """
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    ranges = -(-blocks // BLOCKS_PER_RANGE)
    dealt = docs.select(F.col("id").cast("long"), "text").withColumn(
        "block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))

    def ask(key, texts):
        return _ask(key[0].as_py(), texts, held_out, ranges)

    def score(key, texts, answers):
        return _score(texts, answers, held_out, prior)

    asked = dealt.groupBy("block").applyInArrow(ask, "block long, range long, keys binary, counts binary")
    answered = asked.groupBy("range").applyInArrow(
        lambda asked: _answer(asked), "block long, range long, totals binary, tokens long, vocabulary long")
    return dealt.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(
        score, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
