"""Ordinal quality grades from text, by cumulative-link regression.

Graded ratings have an order but no distances. The model gives a text one
score, the sum of weights of its hashed text features, and places ordered thresholds on
that scale: P(grade >= k) = sigmoid(score - threshold k). All grades share the
weights, so a few ratings of one grade also teach the others. Selection uses
the tail probability; the expected grade ranks texts.

The weights are fitted on a bounded sample of the labelled rows (``max_rows``)
and then sent to the executors, which score every text in full.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.llm.storage import beside, read_table
from dbpulse.llm.workers import share_package

FEATURES = 1 << 18
WORDS_HELD = 1 << 18
# Letters and digits (with all characters outside ASCII), or a run of signs.
RUNS = re.compile(rb"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff]+")
# First bytes of a longer run that stand for all its endings.
STEMS = (4, 6)
TOP_GRADE = 2


class Model(NamedTuple):
    weights: np.ndarray  # one per feature
    thresholds: np.ndarray  # ascending, one per grade above 0


def feature(name: bytes) -> int:
    return zlib.crc32(name) % FEATURES


class WordFeatures(dict):
    """Features of a word: its runs of letters and of signs, in lower case, and their first bytes."""

    def __init__(self, useful: np.ndarray | None = None):
        super().__init__()
        self.useful = useful

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        runs = RUNS.findall(word.lower())
        features = {feature(run[:64]) for run in runs} | {feature(run[:size] + b"*") for run in runs for size in STEMS if len(run) > size}
        if self.useful is not None:
            features = {place for place in features if self.useful[place]}
        if len(self) >= WORDS_HELD:
            self.clear()
        self[word] = tuple(features)
        return self[word]

    def of(self, text: bytes | None) -> set[int]:
        """Features present in a whole text, with its shares of repeated and of capital words in fifths."""
        words = (text or b"").split()
        if not words:
            return set()
        repeated = 5 * sum(map(eq, words, words[1:])) // len(words)
        capitals = 5 * sum(map(bytes.isupper, words)) // len(words)
        found = {feature(b" repeated %d" % repeated), feature(b" capitals %d" % capitals)}
        return found.union(*map(self.__getitem__, set(words)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(features: list[np.ndarray], grades: np.ndarray, min_deviation: float = 4.0, penalty: float = 0.001, steps: int = 150) -> Model:
    """Penalised maximum likelihood by full-batch gradient steps (Adam).

    A feature keeps the weight 0 unless the mean grade of the rows that have it
    lies ``min_deviation`` standard errors off the mean of all rows. That leaves
    out the rare words by which a model could learn its sample by heart. Without rows, or with the top
    grade only, there is nothing to tell apart and every text gets the top grade.
    """
    levels = TOP_GRADE
    if not len(grades) or grades.min() == levels:
        return Model(np.zeros(FEATURES), np.full(levels, -40.0))
    ids, lengths = np.concatenate(features), np.array([len(x) for x in features])
    rows, total = np.bincount(ids, minlength=FEATURES), np.bincount(ids, np.repeat(grades, lengths), minlength=FEATURES)
    deviation = np.abs(total - rows * grades.mean()) / np.sqrt(np.maximum(rows, 1)) / max(grades.std(), 1e-9)
    used = np.flatnonzero(deviation >= min_deviation)
    place = np.full(FEATURES, -1)
    place[used] = np.arange(len(used))
    row = np.repeat(np.arange(len(grades)), lengths)[place[ids] >= 0]
    column = place[ids][place[ids] >= 0]

    # Parameters: weights, the first threshold, and the logarithms of the steps between thresholds.
    parameters = np.zeros(len(used) + levels)
    parameters[len(used)] = -1.0
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, first, gaps = parameters[: len(used)], parameters[len(used)], np.exp(parameters[len(used) + 1 :])
        thresholds = first + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(row, weights[column], minlength=len(grades))
        tail = np.column_stack([np.ones(len(grades)), sigmoid(score[:, None] - thresholds), np.zeros(len(grades))])
        at_least, above = np.take_along_axis(tail, grades[:, None], 1)[:, 0], np.take_along_axis(tail, grades[:, None] + 1, 1)[:, 0]
        chance = np.maximum(at_least - above, 1e-9)
        rise, fall = at_least * (1 - at_least) / chance, above * (1 - above) / chance
        by_score = (fall - rise) / len(grades)
        by_threshold = np.array([(rise[grades == k].sum() - fall[grades == k - 1].sum()) / len(grades) for k in range(1, levels + 1)])
        by_gap = np.array([by_threshold[k:].sum() for k in range(1, levels)]) * gaps
        gradient = np.concatenate([np.bincount(column, by_score[row], minlength=len(used)) + penalty * weights, [by_threshold.sum()], by_gap])
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        parameters -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    all_weights = np.zeros(FEATURES)
    all_weights[used] = parameters[: len(used)]
    return Model(all_weights, parameters[len(used)] + np.concatenate([[0], np.cumsum(np.exp(parameters[len(used) + 1 :]))]))


def text_features(texts: pa.Array) -> pa.Array:
    words = WordFeatures()
    return pa.array([sorted(words.of(text.as_py())) for text in texts], pa.list_(pa.int32()))


def train(docs: DataFrame, ratings: DataFrame, max_rows: int = 20_000) -> Model:
    """Fit on at most ``max_rows`` of ``ratings`` (doc_id, grade), picked by the hash of doc_id.

    Rows with a null id, or a grade outside 0 to 2, are left out.
    """
    share_package(docs.sparkSession)
    known = ratings.where(F.col("grade").between(0, TOP_GRADE) & F.col("doc_id").isNotNull())
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_rows)
    rated = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(sample), "doc_id")
    rows = rated.select("grade", F.arrow_udf(text_features, "array<int>")("text").alias("features")).toArrow()
    return fit([np.asarray(x.values) for x in rows["features"]], rows["grade"].to_numpy().astype(int))


@lru_cache(maxsize=1)
def scorer(shared: Broadcast) -> tuple[Model, WordFeatures]:
    """One table of words per Python worker, kept for its next tasks."""
    return shared.value, WordFeatures(shared.value.weights != 0)


def tail_probabilities(text: Column, model: Model) -> Column:
    """P(grade >= k) for k = 1, 2 of each whole text, as an array. Null and empty texts have no features."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        fitted, words = scorer(shared)
        scores = np.array([fitted.weights[sorted(words.of(text.as_py()))].sum() for text in texts])
        return pa.array(list(sigmoid(scores[:, None] - fitted.thresholds)), pa.list_(pa.float64()))

    return score(text.cast("binary"))


def grade_documents(docs: DataFrame, model: Model, min_chance: float = 0.5) -> DataFrame:
    """``docs`` with ``top_chance``, ``expected_grade`` and ``accepted`` (top grade at least as likely as ``min_chance``).

    A column of ``docs`` that has the name of one of these is kept as ``own_<name>``.
    """
    share_package(docs.sparkSession)

    def grade(texts: DataFrame) -> DataFrame:
        graded = texts.withColumn("_tail", tail_probabilities(F.col("text"), model))
        return graded.withColumns(
            {
                "top_chance": F.col("_tail")[TOP_GRADE - 1],
                "expected_grade": F.aggregate("_tail", F.lit(0.0), lambda total, chance: total + chance),
                "accepted": F.col("_tail")[TOP_GRADE - 1] >= min_chance,
            }
        ).drop("_tail")

    return beside(docs, ["text"], grade)


def label_grades(labels: DataFrame) -> DataFrame:
    """A rating from two judgements: one point for quality, one for not being toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).cast("int").alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grades of all documents, by a model of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, label_grades(read_table(spark, folder, "labels")))
    return grade_documents(docs, model).drop("text")
