"""Toxicity grades by ordinal regression on sparse text features.

A document's words and word beginnings are hashed features. One weight per
feature gives the document a position on a line, and ordered thresholds divide
the line into severity grades: the chance of a grade above k is the logistic function
of position minus threshold k. All thresholds share the weights, so every
grade's examples help to place the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.text import WordCache, read_table

FEATURE_BITS = 20
# Lengths of the word beginnings that are features beside the word itself.
BEGINNINGS = (4, 6, 8)
# Bound of the training sample, and the documents a feature must occur in to count.
TRAINING_DOCUMENTS, LEAST_DOCUMENTS = 12_000, 5
# Standard deviations by which a feature's toxic documents must differ from the expected number.
BEYOND_CHANCE = 6.0
GRADES = 4
_MARKS = b".,;:!?\"'()[]*#$%&<>|~_-"


class SeverityModel(NamedTuple):
    """Feature weights, ascending thresholds, and the position from which a document counts as toxic."""

    weights: np.ndarray
    thresholds: np.ndarray
    cut: float


def _word_features(word: bytes) -> tuple[int, ...]:
    plain = word.strip(_MARKS)
    if not plain:
        return ()
    hashed = lambda value: xxhash.xxh3_64_intdigest(value) >> (64 - FEATURE_BITS)
    letters = plain.decode(errors="replace")
    return hashed(plain), *(hashed(f"{n}^{letters[:n]}".encode()) for n in BEGINNINGS if len(letters) >= n)


def features(text: str | None, cache: WordCache) -> np.ndarray:
    """Distinct features of a whole text, in any case of its letters."""
    words = set((text or "").lower().encode(errors="replace").split())
    found: set[int] = set()
    found.update(*map(cache.__getitem__, words))
    return np.fromiter(found, np.int64, len(found))


def weak_grades(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Severity grades 0 to 3 for documents that are only labelled toxic or not.

    A toxic document's grade follows from how many different features it has that
    occur almost only in toxic documents.
    """
    size = 1 << FEATURE_BITS
    count = lambda chosen: np.bincount(np.concatenate(chosen), minlength=size) if chosen else np.zeros(size)
    bad = count([r for r, t in zip(rows, toxic) if t])
    good = count([r for r, t in zip(rows, toxic) if not t])
    marked = (bad >= LEAST_DOCUMENTS) & (bad * max(1, (~toxic).sum()) > 20 * (good + 0.5) * max(1, toxic.sum()))
    signs = np.array([marked[r].sum() for r in rows])
    return np.where(toxic, 1 + (signs > 4) + (signs > 8), 0)


def fit(rows: list[np.ndarray], grades: np.ndarray, rounds: int = 300, penalty: float = 2e-4) -> SeverityModel:
    """Cumulative-link regression by gradient descent with adaptive steps."""
    size = 1 << FEATURE_BITS
    lengths = np.array([len(r) for r in rows])
    if not lengths.sum():
        return SeverityModel(np.zeros(size, np.float32), np.full(GRADES - 1, np.inf), np.inf)
    columns, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), lengths)
    # only features tied to a label beyond chance; others would let the fit memorise its documents
    often = np.bincount(columns, minlength=size)
    toxic = (grades > 0).mean()
    surplus = np.bincount(columns, (grades > 0)[owner], size) - toxic * often
    used = (often >= LEAST_DOCUMENTS) & (np.abs(surplus) > BEYOND_CHANCE * np.sqrt(often * toxic * (1 - toxic)))
    kept = used[columns]
    columns, owner = columns[kept], owner[kept]
    ids, columns = np.unique(columns, return_inverse=True)
    above = grades[:, None] > np.arange(GRADES - 1)
    weights, thresholds = np.zeros(len(ids)), np.linspace(1, 3, GRADES - 1)
    seen_w, seen_t = np.full(len(ids), 1e-12), np.full(GRADES - 1, 1e-12)
    for _ in range(rounds):
        position = np.bincount(owner, weights[columns], len(rows))
        error = above - 1 / (1 + np.exp(np.clip(thresholds - position[:, None], -30, 30)))
        step = np.bincount(columns, error.sum(1)[owner], len(ids)) / len(rows) - penalty * weights
        turn = -error.mean(0)
        seen_w += step ** 2
        seen_t += turn ** 2
        weights += 0.1 * step / np.sqrt(seen_w)
        thresholds = np.sort(thresholds + 0.1 * turn / np.sqrt(seen_t))
    full = np.zeros(size, np.float32)
    full[ids] = weights
    return SeverityModel(full, thresholds, _cut(np.bincount(owner, weights[columns], len(rows)), grades > 0))


def _cut(position: np.ndarray, toxic: np.ndarray) -> float:
    """The position that best separates toxic training documents, by the F1 measure."""
    order = np.argsort(-position)
    position, found = position[order], np.cumsum(toxic[order])
    scores = np.where(np.append(position[1:] < position[:-1], True),
                      2 * found / (np.arange(1, len(position) + 1) + max(1, toxic.sum())), 0)
    best = int(scores.argmax())
    return float((position[best] + position[min(best + 1, len(position) - 1)]) / 2)


def train(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> SeverityModel:
    """Fit the model on about ``training_documents`` random documents with a label.

    ``labels`` has (doc_id, toxic), ``docs`` the texts. Labels are drawn before any text is
    read, so only their ids travel. Labels that are NULL or have no document count for nothing.
    """
    rows = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = rows.sample(min(1.0, training_documents / max(1, rows.count())), seed=5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(_word_features)
        for batch in batches:
            found = [features(text, cache) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)],
                                             names=["features", "toxic"])

    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")
    sample = texts.mapInArrow(run, "features array<int>, toxic int").toArrow()
    found = [np.array(r.values, np.int64) for r in sample.column(0)]
    return fit(found, weak_grades(found, sample.column(1).to_numpy() > 0))


def grade(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """(doc_id, severity, toxic): expected severity from 0 to 3, and whether the text counts as toxic.

    NULL and empty texts, and those without a known feature, don't count as toxic. Repeated rows each get their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, (weights, thresholds, cut) = WordCache(_word_features), shared.value
        for batch in batches:
            position = np.array([weights[features(text, cache)].sum() for text in batch.column(1).to_pylist()])
            above = 1 / (1 + np.exp(np.clip(thresholds - position.reshape(-1, 1), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(above.sum(1)), pa.array((position > cut) & (position != 0))],
                                             names=["doc_id", "severity", "toxic"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, severity double, toxic boolean")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return grade(docs, train(docs, read_table(spark, tables_dir, "labels")))
