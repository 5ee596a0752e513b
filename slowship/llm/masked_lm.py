"""Scores of documents by masked pseudo-likelihood (Salazar et al., 2020).

A small network predicts every word from the words on both sides of it.  The sum of
the log-probabilities scores a document: running text scores high for its
length, junk low.

Every word of the corpus is counted.  The most frequent words get an id of their
own, the others share some.  The network predicts the id, and the word's share of the
counts under its id does the rest: log P(id | context) + log P(word | id).
Training runs in rounds: each task trains on its own documents from the same
weights, and the tasks' weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowship.llm.storage import written
from slowship.llm.text_bytes import LETTERS, hash_words, pieces, word_bounds
from slowship.sources.tables import table_path

#: Tasks hold the counts of words above this share of all words, a million words at most; the others' are joined.
HELD_SHARE = 1e-6


class Settings(NamedTuple):
    """Size and training of the network."""

    own_ids: int = 384  # for the most frequent words
    shared_ids: int = 128  # for all others
    side: int = 2  # words on either side
    hidden: int = 40
    rounds: int = 1  # times that every word is trained on
    stride: int = 2  # parts of such a round, each with every so-manieth word of each document; weights are averaged after each
    batch: int = 1024
    rate: float = 0.2


class Network:
    """Context words -> tanh -> adaptive softmax over word ids (Grave et al., 2017).  ``values`` holds all weights.

    The most frequent ids are predicted directly; the rest of the words' own ids and the
    shared ids form two groups, of which the group is predicted first and then the id in it.
    """

    def __init__(self, settings: Settings, values: np.ndarray | None = None):
        ids, width, hidden = settings.own_ids + settings.shared_ids, 2 * settings.side, settings.hidden
        self.settings, self.ids = settings, ids
        self.direct = settings.own_ids // 4
        self.sizes = [self.direct + 2, settings.own_ids - self.direct, settings.shared_ids]  # outputs of each softmax
        self.inner = width * (ids + 1) * hidden  # the last id stands for places outside the text
        if values is None:
            values = np.random.default_rng(1).normal(0, 0.1, self.inner + sum(self.sizes) * (hidden + 1))
            values[self.inner:].reshape(-1, hidden + 1)[:, -1] = 0
        self.values = values.astype(np.float32)
        self.context, self.outputs = self._parts(self.values)
        self.first = np.arange(width) * (ids + 1)  # row of ``context`` where each place begins
        self.ones = np.ones(max(self.sizes), np.float32)

    def _parts(self, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Views of the weights of context words, one row for each place and id, and of each softmax, one row for each output with its bias last."""
        outputs = values[self.inner:].reshape(-1, self.settings.hidden + 1)
        return values[:self.inner].reshape(-1, self.settings.hidden), np.split(outputs, np.cumsum(self.sizes[:-1]))

    def _hidden(self, rows: np.ndarray) -> np.ndarray:
        total = self.context.take(rows[:, 0], 0)
        for place in range(1, rows.shape[1]):
            total += self.context.take(rows[:, place], 0)
        hidden = np.ones((len(rows), total.shape[1] + 1), np.float32)  # the last column meets the bias
        np.tanh(total, out=hidden[:, :-1])
        return hidden

    def _targets(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each softmax: its number, the words that it helps to predict, and their outputs in it."""
        group = (words >= self.direct).astype(np.int64) + (words >= self.settings.own_ids)
        yield 0, np.arange(len(words)), np.where(group > 0, self.direct + group - 1, words)
        for number, begin in ((1, self.direct), (2, self.settings.own_ids)):
            some = np.flatnonzero(group == number)
            if len(some):
                yield number, some, words[some] - begin

    def log_probabilities(self, around: np.ndarray, words: np.ndarray) -> np.ndarray:
        out, rows = np.zeros(len(words)), around + self.first
        for i in range(0, len(words), 1024):  # few enough to stay in the processor's cache
            hidden = self._hidden(rows[i:i + 1024])
            for number, some, target in self._targets(words[i:i + 1024]):
                scores = hidden[some] @ self.outputs[number].T
                chosen = scores[np.arange(len(some)), target]
                out[i + some] += chosen - np.log(np.exp(scores, out=scores) @ self.ones[:scores.shape[1]])
        return out

    def train(self, around: np.ndarray, words: np.ndarray, squares: np.ndarray) -> None:
        """One Adagrad step for each batch; ``squares`` keeps the sums of squared gradients."""
        context_squares, output_squares = self._parts(squares)
        all_rows = (around + self.first).astype(np.int16 if len(self.context) < 2 ** 15 else np.int64)  # short numbers sort faster
        for i in range(0, len(words), self.settings.batch):
            rows = all_rows[i:i + self.settings.batch]
            hidden, back = self._hidden(rows), np.zeros((len(rows), self.settings.hidden), np.float32)
            for number, some, target in self._targets(words[i:i + self.settings.batch]):
                output, seen = self.outputs[number], hidden[some]
                error = seen @ output.T
                total = np.exp(error, out=error) @ self.ones[:len(output)]
                error[np.arange(len(some)), target] -= total
                scale = (1 / (total * len(rows)))[:, None]  # applied to the smaller factor of each product
                back[some] += (error @ output[:, :-1]) * scale
                self._descend(output, output_squares[number], error.T @ (seen * scale))
            back *= 1 - hidden[:, :-1] ** 2
            # Only the rows of words in this batch have a gradient.
            order = np.argsort(rows, axis=None, kind="stable")
            sorted_rows = rows.ravel()[order]
            begin = np.flatnonzero(np.diff(sorted_rows, prepend=-1))
            used = sorted_rows[begin]
            weights, sums = self.context.take(used, 0), context_squares.take(used, 0)
            self._descend(weights, sums, np.add.reduceat(back.take(order // rows.shape[1], 0), begin))
            self.context[used], context_squares[used] = weights, sums

    def _descend(self, weights: np.ndarray, squares: np.ndarray, gradient: np.ndarray) -> None:
        squares += gradient * gradient
        gradient *= self.settings.rate
        gradient /= np.sqrt(squares + 1e-8)
        weights -= gradient


class HeldWords:
    """The frequent words as a hash table, for tasks: ids of all words, and the held words' share of their id."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, totals: np.ndarray, settings: Settings):
        """``words`` are hashes, most frequent first; ``totals`` counts the words under each shared id."""
        self.words, self.settings = np.append(words, np.uint64(0)), settings
        bits = max(4, len(words).bit_length() + 1)
        self.shift, slots = np.uint64(64 - bits), [-1] * (1 << bits)
        for i, slot in enumerate((words >> self.shift).tolist()):
            while slots[slot] >= 0:
                slot = (slot + 1) % len(slots)
            slots[slot] = i
        self.slots = np.array(slots, np.int32)
        self.log_counts = np.append(np.log(counts), 0.0)  # the last is for words that aren't held
        self.log_counts[:settings.own_ids][:len(words)] = 0
        # One more than was counted: words that the corpus lacks share the rest.
        self.log_totals = np.append(np.zeros(settings.own_ids), np.log(totals + 1))

    def find(self, words: np.ndarray) -> np.ndarray:
        """Place of each word among the held ones, or -1."""
        slot = (words >> self.shift).astype(np.int64)
        found = self.slots[slot]
        other = np.flatnonzero((found >= 0) & (self.words[found] != words))
        while len(other):
            slot[other] = (slot[other] + 1) % len(self.slots)
            found[other] = self.slots[slot[other]]
            other = other[(found[other] >= 0) & (self.words[found[other]] != words[other])]
        return found

    def ids(self, words: np.ndarray, found: np.ndarray) -> np.ndarray:
        shared = self.settings.own_ids + (words >> np.uint64(48)).astype(np.int64) % self.settings.shared_ids
        return np.where((found >= 0) & (found < self.settings.own_ids), found, shared)


class Vocabulary(NamedTuple):
    """All words of a corpus: ``counts`` has a row (word, n) for each."""

    held: HeldWords
    counts: DataFrame


def _hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts, all words' hashes, and where each text's words begin."""
    for data, bounds in pieces(texts):
        start, end = word_bounds(data, bounds, LETTERS)
        yield hash_words(data, start, end), np.searchsorted(start, bounds)


def _contexts(words: np.ndarray, first: np.ndarray, side: int, outside: int) -> np.ndarray:
    """Ids on both sides of every word; places beyond its text are ``outside``."""
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    left = np.repeat(np.diff(first), np.diff(first)) - place - 1
    out = np.full((len(words), 2 * side), outside, np.int64)
    for i in range(side):
        back, ahead = np.flatnonzero(place > i), np.flatnonzero(left > i)
        out[back, i] = words[back - i - 1]
        out[ahead, side + i] = words[ahead + i + 1]
    return out


def word_ids(docs: DataFrame, settings: Settings, held_share: float = HELD_SHARE) -> Vocabulary:
    """Count all words of ``docs`` and give them ids."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, _ in _hashes(batch["text"]):
                found, n = np.unique(words, return_counts=True)
                yield pa.record_batch({"word": pa.array(found.view(np.int64)), "n": pa.array(n)})

    counts = written(docs.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    under = np.zeros(settings.shared_ids, np.int64)
    # One row for each shared id.
    for row in counts.groupBy((F.shiftrightunsigned("word", 48) % settings.shared_ids).alias("id")).agg(F.sum("n").alias("n")).collect():
        under[row.id] = row.n
    # At most 1 / held_share rows come to the driver.
    held = counts.where(F.col("n") >= held_share * int(under.sum())).toArrow()
    words, n = held["word"].to_numpy().view(np.uint64), held["n"].to_numpy()
    order = np.lexsort((words, -n))
    words, n = words[order], n[order]
    own = slice(settings.own_ids)
    np.subtract.at(under, (words[own] >> np.uint64(48)).astype(np.int64) % settings.shared_ids, n[own])
    return Vocabulary(HeldWords(words, n, under, settings), counts)


def train(docs: DataFrame, ids: Vocabulary, settings: Settings) -> Network:
    """Train on every word of ``docs``; the driver holds one set of weights."""
    network = Network(settings)
    for turn in range(settings.rounds * settings.stride):
        begun = docs.sparkSession.sparkContext.broadcast((ids.held, network.values))

        def trained(batches: Iterator[pa.RecordBatch], turn: int = turn, begun=begun) -> Iterator[pa.RecordBatch]:
            held, values = begun.value
            own, total = Network(settings, values.copy()), 0
            squares = np.zeros_like(values)
            for batch in batches:
                for hashes, first in _hashes(batch["text"]):
                    words = held.ids(hashes, held.find(hashes))
                    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
                    some = np.flatnonzero((place + turn) % settings.stride == 0)
                    own.train(_contexts(words, first, settings.side, own.ids)[some], words[some], squares)
                    total += len(some)
            if total:
                yield pa.record_batch({"place": pa.array(np.arange(len(own.values))), "value": pa.array(own.values * float(total), pa.float64()),
                                       "n": pa.array(np.full(len(own.values), total))})

        # One row for each weight comes to the driver, however many documents there are.
        mean = (docs.select("text").mapInArrow(trained, "place long, value double, n long")
                .groupBy("place").agg((F.sum("value") / F.sum("n")).alias("value")).toArrow())
        values = network.values.copy()
        values[mean["place"].to_numpy()] = mean["value"].to_numpy()
        network = Network(settings, values)
    return network


def score(docs: DataFrame, ids: Vocabulary, network: Network) -> DataFrame:
    """(doc_id, n_words, log_likelihood, mean_log_probability) of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast((ids.held, network.settings, network.values))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, settings, values = shared.value
        own = Network(settings, values)
        for batch in batches:
            row = 0
            for hashes, first in _hashes(batch["text"]):
                found = held.find(hashes)
                words = held.ids(hashes, found)
                chances = own.log_probabilities(_contexts(words, first, settings.side, own.ids), words)
                chances += held.log_counts[found] - held.log_totals[words]
                sums, rare = np.append(0, np.cumsum(chances)), np.flatnonzero(found < 0)
                size = np.diff(first)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(row, len(size)), "n_words": pa.array(size), "held": pa.array(sums[first[1:]] - sums[first[:-1]]),
                    "rare": pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first), pa.int32()), pa.array(hashes[rare].view(np.int64)))})
                row += len(size)

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = written(docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, n_words long, held double, rare array<long>")
                   .withColumn("row", F.monotonically_increasing_id()), "held-word-scores")
    # The counts of rare words are missing so far; a word that the corpus lacks counts once, which adds nothing.
    rest = (rows.select("row", F.explode("rare").alias("word")).join(ids.counts.hint("merge"), "word")
            .groupBy("row").agg(F.sum(F.log("n")).alias("rest")))
    total = F.col("held") + F.coalesce("rest", F.lit(0.0))
    return rows.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_probability"))


def score_documents(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Train on ``docs`` (doc_id, text) and score each of its rows.

    Returns doc_id, n_words, log_likelihood (the sum over all words, each with its
    own probability) and mean_log_probability.  Null and empty texts have no words, a sum of 0 and a null
    mean.  Repeated rows score alike; other columns are ignored.
    """
    ids = word_ids(docs, settings)
    return score(docs, ids, train(docs, ids, settings))


def score_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Pseudo-likelihood of every document of the ``documents`` table under ``root``."""
    return score_documents(spark.read.parquet(table_path(root, "documents")))
