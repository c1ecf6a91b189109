import math
import random
import zlib

import numpy as np
import pytest

from trailstar.llm import toxicity

# Made-up texts: neutral words, with a made-up insult in those that count as toxic.
NEUTRAL = "river stone cloud window paper garden music letter winter table road bread".split()
INSULTS = ["blorker", "zwibbly fool", "grum"]


def corpus(n, seed=3):
    rng = random.Random(seed)
    rows, labels = [], []
    for i in range(n):
        words = rng.choices(NEUTRAL, k=rng.randrange(5, 60))
        toxic = int(i % 4 == 0)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS).upper() + "!")
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    return rows, labels


@pytest.fixture
def make_labels(spark):
    return lambda rows: spark.createDataFrame(rows, "doc_id long, toxic int")


def test_held_out_documents_are_judged_well(make_docs, make_labels):
    rows, labels = corpus(2500)
    found = toxicity.score_toxicity(make_docs(rows), make_labels(labels)).collect()
    assert len(found) == len(rows)
    toxic = dict(labels)
    for row in found:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    right = [row.predicted == toxic[row.doc_id] for row in found if row.held_out]
    assert len(right) > 400 and np.mean(right) > 0.98


def test_labels_of_held_out_documents_change_nothing(make_docs, make_labels):
    rows, labels = corpus(600)
    turned = [(i, 1 - t if zlib.crc32(str(i).encode()) % 5 == 0 else t) for i, t in labels]
    scores = [sorted(toxicity.score_toxicity(make_docs(rows), make_labels(x)).collect())
              for x in (labels, turned)]
    assert scores[0] == scores[1]


def test_one_step_equals_the_written_out_rule():
    model, at = toxicity.SparseLogistic(), np.array([3, 8])
    for label in (1, 1, 0, 1):
        z, n = model.z.copy(), model.n.copy()
        w = [0.0 if abs(z[i]) <= toxicity.L1 else
             -(z[i] - math.copysign(toxicity.L1, z[i]))
             / ((toxicity.BETA + n[i] ** 0.5) / toxicity.ALPHA + toxicity.L2) for i in at]
        error = 1 / (1 + math.exp(-(sum(w) + model.intercept()))) - label
        model.learn(at, label)
        for i, weight in zip(at, w):
            rate = ((n[i] + error ** 2) ** 0.5 - n[i] ** 0.5) / toxicity.ALPHA
            assert model.z[i] == pytest.approx(z[i] + error - rate * weight)
            assert model.n[i] == pytest.approx(n[i] + error ** 2)
    assert not model.z[0] and not model.n[0]


def test_odd_rows(make_docs, make_labels):
    rows, labels = corpus(400)
    odd = [(1000, None), (1001, ""), (1002, "?! 12"), (1003, "table " * 200_000), (None, "grum"),
           (1004, "grum"), (1004, "grum")]
    labels += [(None, 1), (1000, 1), (1001, None), (1002, 7), (5000, 1), (3, 0), (3, 0)]
    found = toxicity.score_toxicity(make_docs(rows + odd), make_labels(labels)).collect()
    assert len(found) == len(rows) + len(odd)
    scores = {r.doc_id: r.score for r in found}
    assert scores[1000] == scores[1001] == scores[1002] < 0.5
    assert [r.held_out for r in found if r.doc_id is None] == [True]


def test_no_labels_and_no_documents(make_docs, make_labels):
    docs = make_docs([(1, "table road")])
    assert toxicity.score_toxicity(docs, make_labels([])).first().score == 0.5
    assert toxicity.score_toxicity(docs.filter("false"), make_labels([(1, 1)])).count() == 0
