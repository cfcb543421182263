"""Score documents by masked pseudo-likelihood.

A small network predicts every word from the two words before it and the two after it, never
from the word itself. A document's score is the sum of its words' log-probabilities under
that network, and their mean.

The words that are most frequent in the whole corpus have places of their own; all others
share hashed places. A word's place is predicted in two parts, first its group and then its
place in the group, so no sum runs over the whole vocabulary. The probability of a word that
shares its place is that of the place times the word's part of all that was counted there.
The counts of all words are a table that grows with the corpus and is joined to the words
that are scored. In each shared place, all words that were never counted have together the
part of one word counted `UNSEEN` times.

Training passes over the whole corpus: in each round every task continues from the common weights over its share of the
documents, and the weights are averaged by words read.

Defined cases: a null or empty text has no words, a log-likelihood of 0 and no mean. Places
beyond a text's ends count as one special word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterion.llm.blocks import Block, mix, span_hashes, text_blocks, words_of
from asterion.session import materialize

GROUPS = IN_GROUP = 64
FREQUENT = 3072
UNSEEN = 1
WIDTH = 16
OFFSETS = (-2, -1, 1, 2)
ROUNDS = 2
BATCH = 4096
RATE = 0.5
_OUTSIDE = GROUPS * IN_GROUP

#: So many words are worked on at once, so that their numbers stay in the processor's cache.
IN_CACHE = 512
_ONES = np.ones(GROUPS, np.float32)

Weights = dict[str, np.ndarray]


def _hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    words = words_of(block)
    return span_hashes(block.data, words.starts, words.ends, fold_case=True).astype(np.int64), words.bounds


def word_counts(docs: DataFrame) -> DataFrame:
    """How many times each word, by its hash, stands in all documents; written once."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_hashes(block)[0] for block in text_blocks(batch.column("text"))]
            words, times = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_counts=True)
            yield pa.record_batch([pa.array(words, pa.int64()), pa.array(times, pa.int64())], ["word", "times"])

    rows = docs.select("text").mapInArrow(counted, "word bigint, times bigint").groupBy("word").agg(F.sum("times").alias("times"))
    return materialize(rows, "word-counts")


def frequent_words(counts: DataFrame, count: int = FREQUENT) -> np.ndarray:
    """Hashes of the most frequent words; the most frequent first."""
    return np.array([row.word for row in counts.orderBy(F.desc("times"), "word").limit(count).collect()], np.int64)


class Vocabulary:
    def __init__(self, frequent: np.ndarray):
        self.places = np.argsort(frequent)
        self.known = frequent[self.places]

    def ranks(self, words: np.ndarray) -> np.ndarray:
        """A frequent word's own number, below FREQUENT, or the number of the place that a rare one shares."""
        rare = FREQUENT + (mix(words.astype(np.uint64)) % np.uint64(_OUTSIDE - FREQUENT)).astype(np.int64)
        if not len(self.known):
            return rare
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        return np.where(self.known[at] == words, self.places[at], rare)

    def ids(self, words: np.ndarray) -> np.ndarray:
        """A place for each word, spread over the groups so that each has frequent and rare ones."""
        return _spread(self.ranks(words))


def _spread(ranks: np.ndarray) -> np.ndarray:
    return ranks % GROUPS * IN_GROUP + ranks // GROUPS


def shared_counts(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How many words were counted in each shared place."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_OUTSIDE, np.int64)
        for batch in batches:
            np.add.at(total, vocabulary.ranks(batch.column("word").to_numpy()), batch.column("times").to_numpy())
        yield pa.record_batch([pa.array(np.arange(FREQUENT, _OUTSIDE)), pa.array(total[FREQUENT:])], ["place", "times"])

    totals = np.zeros(_OUTSIDE - FREQUENT, np.int64)
    for place, times in counts.mapInArrow(summed, "place bigint, times bigint").groupBy("place").agg(F.sum("times")).collect():
        totals[place - FREQUENT] = times
    return totals


def contexts(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word the words at OFFSETS in the same text."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    places = np.arange(len(ids))[:, None] + np.array(OFFSETS)
    inside = (places >= bounds[row][:, None]) & (places < bounds[row + 1][:, None])
    return np.where(inside, ids[places.clip(0, max(len(ids) - 1, 0))], _OUTSIDE)


def fresh_weights(seed: int = 11) -> Weights:
    draw = np.random.default_rng(seed)
    sizes = {f"e{i}": (_OUTSIDE + 1, WIDTH) for i in range(len(OFFSETS))} | {"w": (WIDTH, GROUPS + IN_GROUP)}
    weights = {name: draw.normal(0, 0.1, size).astype(np.float32) for name, size in sizes.items()}
    return weights | {"b": np.zeros(GROUPS + IN_GROUP, np.float32), "given": np.zeros((GROUPS, IN_GROUP), np.float32)}


def _raised(weights: Weights, around: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hidden layer, and for each group and for each place in the word's group a number in proportion to its probability."""
    hidden = weights["e0"].take(around[:, 0], 0)
    for i in range(1, len(OFFSETS)):
        hidden += weights[f"e{i}"].take(around[:, i], 0)
    np.tanh(hidden, out=hidden)
    first = hidden @ weights["w"][:, :GROUPS]
    first += weights["b"][:GROUPS]
    second = hidden @ weights["w"][:, GROUPS:]
    second += (weights["given"] + weights["b"][GROUPS:]).take(group, 0)
    for raw in (first, second):
        if max(raw.max(), -raw.min()) > 30:
            np.clip(raw, -30, 30, out=raw)
        np.exp(raw, out=raw)
    return hidden, first, second


def log_probabilities(weights: Weights, around: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The logarithm of each word's probability, given the words around it."""
    found = [np.zeros(0, np.float32)]
    for start in range(0, len(ids), IN_CACHE):
        own = ids[start : start + IN_CACHE]
        group, every = own // IN_GROUP, np.arange(len(own))
        _, first, second = _raised(weights, around[start : start + IN_CACHE], group)
        found.append(np.log(first[every, group] / (first @ _ONES)) + np.log(second[every, own % IN_GROUP] / (second @ _ONES)))
    return np.concatenate(found)


def descend(weights: Weights, squares: Weights, around: np.ndarray, ids: np.ndarray) -> None:
    """One step of Adagrad on the mean negative log-probability of some words."""
    slopes = {name: np.zeros_like(weights[name]) for name in ("w", "b", "given")}
    inner = np.empty((WIDTH, len(ids)))
    for start in range(0, len(ids), IN_CACHE):
        own = ids[start : start + IN_CACHE]
        group, every = own // IN_GROUP, np.arange(len(own))
        hidden, first, second = _raised(weights, around[start : start + IN_CACHE], group)
        for off, right in ((first, group), (second, own % IN_GROUP)):
            off *= (1 / (len(ids) * (off @ _ONES)))[:, None]
            off[every, right] -= np.float32(1 / len(ids))
        chosen = np.zeros((GROUPS, len(own)), np.float32)
        chosen[group, every] = 1
        of_places = chosen @ second
        slopes["w"][:, :GROUPS] += hidden.T @ first
        slopes["w"][:, GROUPS:] += hidden.T @ second
        slopes["b"][:GROUPS] += _ONES[:1].repeat(len(own)) @ first
        slopes["b"][GROUPS:] += of_places.sum(0)
        slopes["given"] += of_places
        back = first @ weights["w"][:, :GROUPS].T + second @ weights["w"][:, GROUPS:].T
        inner[:, start : start + IN_CACHE] = (back * (1 - hidden * hidden)).T
    for i in range(len(OFFSETS)):
        places = np.ascontiguousarray(around[:, i])
        slopes[f"e{i}"] = np.stack([np.bincount(places, row, _OUTSIDE + 1) for row in inner], 1).astype(np.float32)
    for name, slope in slopes.items():
        squares[name] += slope * slope
        weights[name] -= np.float32(RATE) * slope / (np.sqrt(squares[name]) + np.float32(1e-3))


def _pack(weights: Weights) -> np.ndarray:
    return np.concatenate([weights[name].ravel() for name in sorted(weights)])


def _unpack(flat: np.ndarray) -> Weights:
    out, at = {}, 0
    for name, like in sorted(fresh_weights().items()):
        out[name] = flat[at : at + like.size].reshape(like.shape).astype(np.float32)
        at += like.size
    return out


def learn(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Weights:
    """The network after one pass over all documents, dealt over the rounds by a hash of the text."""
    spark, weights = docs.sparkSession, fresh_weights()
    for turn in range(rounds):
        shared = spark.sparkContext.broadcast((vocabulary, _pack(weights)))  # about one megabyte, whatever the corpus

        def trained(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known, flat = shared.value
            own, seen = _unpack(flat.copy()), 0
            squares = {name: np.zeros_like(value) for name, value in own.items()}
            for batch in batches:
                for block in text_blocks(batch.column("text")):
                    words, bounds = _hashes(block)
                    ids = known.ids(words)
                    around = contexts(ids, bounds)
                    order = np.random.default_rng(len(ids)).permutation(len(ids))
                    for start in range(0, len(ids), BATCH):
                        some = order[start : start + BATCH]
                        descend(own, squares, around[some], ids[some])
                    seen += len(ids)
            if seen:
                yield pa.record_batch([pa.array([seen], pa.int64()), pa.array([_pack(own).tobytes()], pa.binary())], ["seen", "weights"])

        share = docs.select("text").filter(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn)
        results = share.mapInArrow(trained, "seen bigint, weights binary").rdd.map(
            lambda row: (row[0], row[0] * np.frombuffer(row[1], np.float32).astype(np.float64)))
        seen, total = results.treeAggregate((0, 0.0), _add, _add, depth=2)
        if seen:
            weights = _unpack(total / seen)
    return weights


def _add(one: tuple, other: tuple) -> tuple:
    return one[0] + other[0], one[1] + other[1]


def score(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, weights: Weights) -> DataFrame:
    """Per document its id, number of words, summed log-probability, and the mean over its words."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights, np.log(shared_counts(counts, vocabulary) + UNSEEN)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, network, log_totals = shared.value
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words, bounds = _hashes(block)
                ranks = known.ranks(words)
                ids = _spread(ranks)
                around = contexts(ids, bounds)
                logs = log_probabilities(network, around, ids).astype(np.float64)
                rare = np.flatnonzero(ranks >= FREQUENT)
                logs[rare] -= log_totals[ranks[rare] - FREQUENT]
                total = np.concatenate(([0.0], np.cumsum(logs)))
                rare_words = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds), pa.int32()), pa.array(words[rare], pa.int64()))
                yield pa.record_batch([batch.column("doc_id").slice(block.first, block.rows), pa.array(np.diff(bounds), pa.int64()),
                                       pa.array(total[bounds[1:]] - total[bounds[:-1]]), rare_words],
                                      ["doc_id", "n_words", "of_places", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = materialize(docs.select("doc_id", "text").mapInArrow(
        scored, f"doc_id {kind}, n_words bigint, of_places double, rare array<bigint>").withColumn(
        "row", F.monotonically_increasing_id()), "place-scores")  # ids may repeat, rows do not
    # No rare word makes up more than one in FREQUENT of the counted ones, so none crowds a task.
    of_words = rows.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log(F.coalesce("times", F.lit(UNSEEN)))).alias("of_words"))
    log_likelihood = F.col("of_places") + F.coalesce("of_words", F.lit(0.0))
    return rows.drop("rare").join(of_words, "row", "left").select(
        "doc_id", "n_words", log_likelihood.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, log_likelihood / F.col("n_words")).alias("mean_log_likelihood"))
