"""Toxicity scores of documents by a sparse linear model over hashed word patterns.

Features are the words of a text, its pairs of neighbouring words and its pairs of words with one
between them, each hashed to one of 2**20 places.  The model is a logistic regression fitted by
follow-the-regularized-leader: every place has a learning rate of its own, which falls with the
gradients it has seen, and places whose evidence stays below a threshold keep a weight of exactly
zero.  So the fitted model is a short list of weights that every task can hold.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailstar.llm.storage import slices, to_batch

PLACES = 1 << 20
#: The model is fitted on this many labelled documents at most, drawn by a hash of their doc_id.
EXAMPLES = 20_000
#: Examples are learnt in groups, each gone through twice.
GROUP, PASSES = 1024, 2

ALPHA, BETA, L1, L2 = 0.3, 1.0, 8.0, 1.0

# ASCII letters in lower case; other ASCII characters part words, all others belong to them.
_WORD_BYTES = bytes(c | 32 if chr(c).isalpha() and c < 128 else 32 if c < 128 else c
                    for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(64 - 20)


def features(text: str | None) -> np.ndarray:
    """Places of all words, neighbouring pairs and pairs around one word, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    names = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    left = (names ^ (names >> np.uint64(31))) * _MIX
    pairs = (left[:-1] + names[1:]) * _MIX
    around = ((left[:-2] ^ _MIX) + names[2:]) * _MIX
    return (np.concatenate([left, pairs, around]) >> _SHIFT).astype(np.int64)


class SparseLogistic:
    """Logistic regression over sets of places, learnt one example at a time."""

    def __init__(self):
        # The last place is the intercept, which has no threshold.
        self.z = np.zeros(PLACES + 1)
        self.n = np.zeros(PLACES + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    def intercept(self) -> float:
        return -self.z[-1] / ((BETA + math.sqrt(self.n[-1])) / ALPHA)

    def learn(self, at: np.ndarray, label: int) -> None:
        """One step for an example with the distinct places ``at``."""
        weights, intercept = self.weights(at), self.intercept()
        error = probability(weights.sum() + intercept) - label
        for place, weight in ((at, weights), (PLACES, intercept)):
            n = self.n[place]
            rate = (np.sqrt(n + error * error) - np.sqrt(n)) / ALPHA
            self.z[place] += error - rate * weight
            self.n[place] = n + error * error


def probability(score: float) -> float:
    return 1 / (1 + math.exp(-max(-50.0, min(50.0, score))))


def fit(examples: DataFrame) -> dict[int, float]:
    """Weights of all places that matter, from rows of (text, label, draw), learnt by ``draw``.

    Place 2**20 is the intercept.  One task learns, so ``examples`` must be bounded.  Without
    examples the model has no weights.
    """
    schema = pa.schema([("place", pa.int64()), ("weight", pa.float64())])

    def learn(batches):
        model, seen = SparseLogistic(), 0
        for batch in slices(batches, GROUP):
            group = [(np.unique(features(text)), label)
                     for text, label in zip(*(c.to_pylist() for c in batch.columns[:2]))]
            seen += len(group)
            for _ in range(PASSES):
                for at, label in group:
                    model.learn(at, label)
        if seen:
            weights = model.weights(slice(0, PLACES))
            used = np.flatnonzero(weights)
            yield to_batch([*zip(used.tolist(), weights[used].tolist()),
                            (PLACES, model.intercept())], schema)

    found = (examples.select("text", F.col("label").cast("int"), F.col("draw").cast("long"))
             .repartition(1).sortWithinPartitions("draw", "label", "text")
             .mapInArrow(learn, "place long, weight double"))
    return dict(map(tuple, found.collect()))


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = EXAMPLES) -> DataFrame:
    """At most ``limit`` labels (doc_id, toxic) with the texts of their documents."""
    draw = F.xxhash64("doc_id", F.lit("toxicity"))
    drawn = (labels.filter("toxic in (0, 1)")
             .select(F.col("doc_id").cast("long"), F.col("toxic").alias("label"), draw.alias("draw"))
             .orderBy("draw", "doc_id", "label").limit(limit))
    return docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(drawn), "doc_id")


def score(docs: DataFrame, model: dict[int, float]) -> DataFrame:
    """doc_id and score (0 to 1) of every document; a pattern counts once however often it occurs.

    Null and empty texts, and all texts under a model without weights, get the score of no words.
    """
    model = dict(model)
    intercept = model.pop(PLACES, 0.0)
    places = np.fromiter(model.keys(), np.int64, len(model))
    sent = docs.sparkSession.sparkContext.broadcast(
        (places, np.fromiter(model.values(), np.float64, len(model))))
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def judge(batches):
        weights = np.zeros(PLACES)
        weights[sent.value[0]] = sent.value[1]
        weighty = weights != 0
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                at = features(text)
                at = np.unique(at[weighty[at]])
                rows.append((doc_id, probability(float(weights[at].sum()) + intercept)))
            yield to_batch(rows, schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judge, "doc_id long, score double")


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted.

    The model learns from the documents that ``labels`` (doc_id, toxic) covers, but for one fold of
    them: documents whose CRC-32 of the doc_id is divisible by ``folds`` are held out, to measure
    the model on them.  Labels other than 0 and 1 are left out; repeated labels count each.  A null
    doc_id is held out, a null text has no words, and repeated rows give repeated rows.
    """
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds))
    model = fit(labelled_sample(docs, labels.filter(fold != 0)))
    return score(docs, model).select(
        "doc_id", (fold == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
