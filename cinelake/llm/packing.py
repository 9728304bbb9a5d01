"""Pack tokenized documents into fixed-length training sequences with little padding.

The lengths of all documents form a histogram of at most ``SEQUENCE`` numbers.
From it alone the packing is planned: patterns of a few documents that fill a
sequence are enumerated over coarse length bands, non-negative least squares
fits how often each pattern should repeat, and the rounded counts are carried
out with real lengths. What remains is packed best-fit, longest first, into the
gaps left over and into new sequences. The plan says which ranks among the
documents of one length go where; Spark ranks the documents and looks up their
places, so neither the driver nor any task holds the documents together.
"""

from __future__ import annotations

import itertools
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.text import keep, read_table
from cinelake.llm.tokens import word_encoder

SEQUENCE = 2048
BANDS = 64
PATTERN_DOCUMENTS = 4
END_OF_TEXT = 0

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Slot(NamedTuple):
    """Documents of one length, from one rank on, placed ``per`` to a sequence."""

    length: int
    rank: int
    count: int
    per: int
    sequence_id: int
    offset: int


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """Solve min |ax - b| for x >= 0 by the active-set method."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    scale = max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(3 * a.shape[1]):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        best = int(gain.argmax())
        if gain[best] <= tolerance * scale:
            break
        free[best] = True
        while True:
            s = np.zeros_like(x)
            s[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            bad = free & (s <= 0)
            if not bad.any():
                break
            step = (x[bad] / np.maximum(x[bad] - s[bad], 1e-300)).min()
            x += step * (s - x)
            free &= x > 1e-12 * scale
            x[~free] = 0
        x = s
    return x


def length_patterns(bands: int = BANDS, most: int = PATTERN_DOCUMENTS) -> list[tuple[int, ...]]:
    """Descending bands of two to ``most`` documents whose middle lengths nearly fill a sequence."""
    return [p[::-1] for k in range(2, most + 1)
            for p in itertools.combinations_with_replacement(range(bands), k)
            if bands - 1 <= sum(p) + k / 2 <= bands]


class _Plan:
    """Documents left per length, the sequences opened, and where documents go."""

    def __init__(self, histogram: np.ndarray):
        self.left = histogram.astype(object)
        self.used = [0] * len(histogram)
        self.sequences = 0
        self.gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.slots: list[Slot] = []

    def place(self, length: int, count: int, per: int, first: int, offset: int) -> None:
        self.slots.append(Slot(length, self.used[length], count, per, first, offset))
        self.used[length] += count
        self.left[length] -= count

    def longest(self, low: int, high: int) -> int:
        """The longest length in [low, high] that still has documents, or 0."""
        return next((n for n in range(min(high, SEQUENCE), max(low, 1) - 1, -1) if self.left[n]), 0)

    def repeat(self, pattern: tuple[int, ...], times: int) -> None:
        """Make sequences of the pattern; the last document of each fills it as well as possible."""
        width = SEQUENCE // BANDS
        while times > 0:
            lengths: list[int] = []
            for i, band in enumerate(pattern):
                room = SEQUENCE - sum(lengths)
                last = i == len(pattern) - 1
                low, high = band * width + 1, (band + (2 if last else 1)) * width
                for n in lengths:
                    self.left[n] -= 1
                found = self.longest(max(1, low - width) if last else low, min(high, room))
                for n in lengths:
                    self.left[n] += 1
                if not found:
                    return
                lengths.append(found)
            n = min(times, *(self.left[x] // lengths.count(x) for x in lengths))
            offset = 0
            for length in lengths:
                self.place(length, n, 1, self.sequences, offset)
                offset += length
            self.gaps[SEQUENCE - offset].append((self.sequences, n))
            self.sequences += n
            times -= n

    def best_fit(self) -> None:
        """Place all remaining documents, longest first, each in the smallest gap that holds it."""
        for length in range(SEQUENCE, 0, -1):
            while count := self.left[length]:
                gap = next((g for g in range(length, SEQUENCE) if self.gaps.get(g)), SEQUENCE)
                per = gap // length
                if gap == SEQUENCE:
                    first, n = self.sequences, max(1, count // per)
                    self.sequences += n
                else:
                    first, n = self.gaps[gap].pop()
                per = min(per, count)
                filled = min(n, count // per)
                if filled < n:
                    self.gaps[gap].append((first + filled, n - filled))
                self.place(length, filled * per, per, first, SEQUENCE - gap)
                self.gaps[gap - per * length].append((first, filled))


def plan_packing(histogram: np.ndarray) -> list[Slot]:
    """Where the documents of each length go; ``histogram[n]`` counts those of n tokens.

    The number of slots depends on ``SEQUENCE`` and the patterns, not on the
    number of documents.
    """
    plan = _Plan(histogram)
    width = SEQUENCE // BANDS
    counts = np.bincount((np.arange(1, SEQUENCE) - 1) // width, histogram[1:SEQUENCE].astype(float), BANDS)
    patterns = [p for p in length_patterns() if all(counts[b] for b in p)]
    if patterns:
        matrix = np.zeros((BANDS, len(patterns)))
        for column, pattern in enumerate(patterns):
            np.add.at(matrix[:, column], list(pattern), 1)
        repeats = np.rint(nonnegative_least_squares(matrix, counts)).astype(np.int64)
        for column in np.argsort(-repeats, kind="stable"):
            plan.repeat(patterns[column], int(repeats[column]))
    plan.best_fit()
    return plan.slots


def token_pieces(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Every document's tokens with an end mark, cut into pieces of at most ``SEQUENCE``.

    Only documents longer than a sequence are cut. NULL text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(vocabulary), np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * SEQUENCE)):
                    part = ids[at:at + 4 * SEQUENCE]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def pack(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Every document's pieces with the sequence and the offset where each lies.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset).
    Sequences are gapless from offset 0. Repeated rows are packed as often as
    they occur; an empty text is one end mark; an empty table gives no row.
    """
    spark = docs.sparkSession
    pieces = keep(token_pieces(docs, vocabulary))
    counted = pieces.groupBy("length").count().collect()  # at most SEQUENCE rows
    histogram = np.zeros(SEQUENCE + 1, np.int64)
    for length, count in counted:
        histogram[length] = count
    # ranks are taken within shards, so that a frequent length isn't ranked by one task
    shards = max(64, int(histogram.sum()) // 1_000_000)
    pieces = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards)))
    sizes = pieces.groupBy("length", "shard").agg(F.count("*").alias("n"))
    before = sizes.select("length", "shard", (F.sum("n").over(
        Window.partitionBy("length").orderBy("shard")) - F.col("n")).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "shard").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = (pieces.withColumn("own", own - 1).join(before, ["length", "shard"])
              .withColumn("at", F.col("own") + F.col("before")))
    slots = spark.createDataFrame(
        [tuple(map(int, s)) for s in plan_packing(histogram)],
        "slot_length long, rank long, count long, per long, first_id long, first_offset long")
    step = F.col("at") - F.col("rank")
    placed = ranked.join(F.broadcast(slots), (F.col("length") == F.col("slot_length"))
                         & (step >= 0) & (step < F.col("count")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         (F.col("first_id") + F.floor(step / F.col("per"))).cast("long").alias("sequence_id"),
                         (F.col("first_offset") + step % F.col("per") * F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    return pack(read_table(spark, tables_dir, "documents"))
