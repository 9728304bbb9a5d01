"""Language identification: word frequencies first, shorter character n-grams for unseen words.

Training counts words per language. A known word scores by its log frequency in
each language. An unseen word backs off: the longest character n-grams that
training has seen cover it from left to right, shorter ones where no longer
one is known, each step down at a fixed discount.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.text import keep, read_table

UNDETERMINED = "und"
LONGEST_GRAM = 5
# Bounds of the model: training documents of each language, and the words and n-grams kept.
TRAINING_DOCUMENTS, KNOWN_WORDS, KNOWN_GRAMS = 4_000, 50_000, 50_000
BACKOFF = math.log(0.4)
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """Rows of log frequencies per language for known words and n-grams."""

    languages: list[str]
    words: dict[str, int]
    word_rows: np.ndarray
    grams: dict[str, int]
    gram_rows: np.ndarray

    def word_score(self, word: str) -> np.ndarray:
        if (known := self.words.get(word)) is not None:
            return self.word_rows[known]
        rows, down, at, padded = [], 0, 0, f"<{word}>"
        while at < len(padded):
            for size in range(min(LONGEST_GRAM, len(padded) - at), 0, -1):
                if (known := self.grams.get(padded[at:at + size])) is not None:
                    rows.append(known)
                    down += LONGEST_GRAM - size
                    break
            at += size
        return self.gram_rows[rows].sum(0) + down * BACKOFF

    def stretch_score(self, stretch: str) -> tuple[np.ndarray | float, int]:
        """Scores of the words in a stretch without spaces, and their number."""
        # numerals such as ² count as word characters, but a word needs a letter
        found = [word for word in _LETTERS.findall(stretch.lower()) if any(map(str.isalpha, word))]
        return sum(map(self.word_score, found)), len(found)


def _frequencies(counts: dict[str, np.ndarray], most: int) -> tuple[dict[str, int], np.ndarray]:
    """The terms most frequent in any language, numbered, with smoothed log frequencies per language."""
    totals = np.maximum(1, sum(counts.values()))
    terms = sorted(counts, key=lambda term: (-(counts[term] / totals).max(), term))[:most]
    rows = np.array([counts[term] for term in terms]) + 0.1
    return {term: i for i, term in enumerate(terms)}, np.log(rows / rows.sum(0)).astype(np.float32)


def train(labelled: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit a model on rows (text, lang) with a language.

    About ``training_documents`` rows of each language are drawn at random, so that
    a rare language is learned too. Spark counts their words; the driver gets the
    ``KNOWN_WORDS`` that have the largest share in any language and derives the
    n-grams from these. Without training rows the model knows no language.
    """
    rows = labelled.where("lang is not null and text is not null")
    shares = {row.lang: min(1.0, training_documents / row["count"]) for row in rows.groupBy("lang").count().collect()}
    counted = keep(rows.sampleBy("lang", shares, seed=7).select(
        "lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("word"))
        .groupBy("lang", "word").agg(F.count("*").alias("n")))
    totals = {row.lang: row.n for row in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        none = np.zeros((0, 0), np.float32)
        return LanguageModel([], {}, none, {}, none)
    largest_share = F.max(F.col("n") / F.create_map(*[F.lit(x) for item in totals.items() for x in item])[F.col("lang")])
    words = (counted.groupBy("word").agg(
        *[F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)) for lang in languages],
        largest_share.alias("share")).orderBy(F.desc("share"), "word").limit(KNOWN_WORDS).collect())
    by_word = {row[0]: np.array(row[1:-1], float) for row in words}
    by_gram: dict[str, np.ndarray] = {}
    for word, n in by_word.items():
        padded = f"<{word}>"
        for gram in {padded[i:i + size] for size in range(1, LONGEST_GRAM + 1) for i in range(len(padded) - size + 1)}:
            if (known := by_gram.get(gram)) is None:
                by_gram[gram] = n.copy()
            else:
                known += n
    return LanguageModel(languages, *_frequencies(by_word, KNOWN_WORDS), *_frequencies(by_gram, KNOWN_GRAMS))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, judged by the whole text alone.

    ``score`` is the language's probability among the learned ones, tempered by
    the number of words. Text that is NULL or has no letter, or a model without
    languages, gives ``und`` with score 0. Columns of the same names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(text: str | None, cache: _ScoreTable, names: list[str]) -> tuple[str, float]:
        if not text or not names:
            return UNDETERMINED, 0.0
        cache.trim()
        indices = np.fromiter(map(cache.__getitem__, text.replace("\n", " ").split(" ")), np.int64)
        scores, words = cache.scores[indices].sum(0), int(cache.counts[indices].sum())
        if not words:
            return UNDETERMINED, 0.0
        chance = np.exp((scores - scores.max()) / math.sqrt(words))
        best = int(scores.argmax())
        return names[best], float(chance[best] / chance.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        cache = _ScoreTable(known)
        for batch in batches:
            found = [judge(text, cache, known.languages) for text in batch.column("text").to_pylist()]
            kept = [i for i, name in enumerate(batch.schema.names) if name not in ("lang_pred", "score")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in kept] + [pa.array([f[0] for f in found], pa.string()),
                                                   pa.array([f[1] for f in found], pa.float64())],
                names=[batch.schema.names[i] for i in kept] + ["lang_pred", "score"])

    schema = docs.drop("lang_pred", "score").schema.add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(run, schema)


class _ScoreTable(dict):
    """Row number of every stretch of text met, in arrays of scores and word counts.

    ``trim`` starts afresh once the table holds ``limit`` stretches; within one
    text it grows as needed, because the text's row numbers must stay valid.
    """

    def __init__(self, model: LanguageModel, limit: int = 250_000):
        super().__init__()
        self._model, self._limit = model, limit
        self.scores = np.zeros((limit, max(1, len(model.languages))), np.float32)
        self.counts = np.zeros(limit, np.int32)

    def __missing__(self, stretch: str) -> int:
        row = len(self)
        if row == len(self.counts):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            self.counts = np.concatenate([self.counts, np.zeros_like(self.counts)])
        self.scores[row], self.counts[row] = self._model.stretch_score(stretch)
        self[stretch] = row
        return row

    def trim(self) -> None:
        if len(self) >= self._limit:
            self.clear()


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Documents kept out of training: a quarter of them, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
