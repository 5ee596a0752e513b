"""Pseudo-likelihood scores: gradients, held-out prediction, odd rows."""

import random
from math import log

import numpy as np

from slowship.llm.masked_lm import Network, Settings, _contexts, score, score_documents, train, word_ids

SCHEMA = "doc_id long, text string, n_words string"
SMALL = Settings(own_ids=12, shared_ids=4, hidden=8, stride=1, batch=32, rounds=2)


def test_contexts_stay_in_their_text():
    found = _contexts(np.array([1, 2, 3, 4]), np.array([0, 0, 3, 4]), 2, 9)
    assert found.tolist() == [[9, 9, 2, 3], [1, 9, 3, 9], [2, 1, 9, 9], [9, 9, 9, 9]]


def test_a_small_step_lowers_the_loss_as_its_gradient_says():
    rng = np.random.default_rng(0)
    around, words = rng.integers(0, 17, (32, 4)), rng.integers(0, 16, 32)
    net = Network(SMALL._replace(rate=1e-3))
    before, old = net.log_probabilities(around, words).mean(), net.values.copy()
    squares = np.ones_like(net.values)  # so that a step is close to rate times gradient
    net.train(around, words, squares)
    gradient = (old - net.values).astype(float) / 1e-3
    assert np.isclose(net.log_probabilities(around, words).mean() - before, 1e-3 * (gradient ** 2).sum(), rtol=0.05)


def made_up_chain(n, seed):
    """A cycle of words with a little noise: the neighbours tell the word."""
    rng = random.Random(seed)
    names = "ant bee cat dog elk fox gnu hen".split()
    start = rng.randrange(8)
    return " ".join(names[(start + i) % 8] if rng.random() > 0.05 else rng.choice(names) for i in range(n))


def test_predicts_held_out_text(spark):
    docs = spark.createDataFrame([(i, made_up_chain(120, i), "") for i in range(120)], SCHEMA).repartition(4)
    ids = word_ids(docs, SMALL)
    net = train(docs, ids, SMALL)
    shuffled = made_up_chain(400, 1000).split()
    random.Random(1).shuffle(shuffled)
    unseen = spark.createDataFrame([(0, made_up_chain(400, 1000), ""), (1, " ".join(shuffled), "")], SCHEMA)
    means = {r.doc_id: r.mean_log_probability for r in score(unseen, ids, net).collect()}
    assert means[0] > -1.0 > log(1 / 8) > means[1]


def test_odd_rows(spark):
    texts = [None, "", "...", "one", "a b " * 40_000, "same text here", "same text here"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "x", "")], SCHEMA)
    rows = {r.doc_id: r for r in score_documents(docs, SMALL).collect()}
    assert [rows[i].n_words for i in range(7)] == [0, 0, 0, 1, 80_000, 3, 3]
    assert all(rows[i].mean_log_probability is None and rows[i].log_likelihood == 0 for i in range(3))
    assert rows[5][1:] == rows[6][1:] and rows[None].n_words == 1
    assert score_documents(docs.limit(0), SMALL).count() == 0


def test_words_under_one_id_score_by_their_counts(spark):
    texts = ["most"] * 20 + ["often"] * 8 + ["seldom"]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    one = SMALL._replace(own_ids=1, shared_ids=1)
    for held_share in (0, 0.5, 1):  # all counts, one or none held by the tasks
        ids = word_ids(docs, one, held_share)
        unseen = spark.createDataFrame([(0, "often", ""), (1, "seldom", ""), (2, "never", "")], SCHEMA)
        rows = {r.doc_id: r.log_likelihood for r in score(unseen, ids, Network(one)).collect()}
        assert np.isclose(rows[0] - rows[1], log(8)) and np.isclose(rows[1], rows[2])


def test_every_place_of_a_text_is_trained_on(spark):
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(i, text, "") for i in range(4000)], SCHEMA).coalesce(1)
    assert score_documents(docs).first().mean_log_probability > -0.5
