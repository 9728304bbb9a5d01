"""Document quality rules with a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so that a policy is a mask of rules, a new version
of a policy needs no new pass over the texts, and the effect of dropping one
rule follows from the bits alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.text import WordCache, read_table

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_shouted", "n_alphabetic"]
_SYMBOLS = b"#*$%&|<>"
_OTHERS = bytes(set(range(256)) - set(_SYMBOLS))
_CONTINUATION = bytes(range(0x80, 0xC0))


def _over(part: str, percent: int, whole: str = "n_words") -> Column:
    return 100 * F.col(part) > percent * F.col(whole)




def rules() -> dict[str, Column]:
    """Name and failure condition of each rule, in the order of their bits."""
    return {
        "too_short": F.col("n_words") < 50,
        "repeated_phrases": _over("n_repeat_words", 50),
        "short_words": F.col("word_chars") < 3 * F.col("n_words"),
        "long_words": F.col("word_chars") > 12 * F.col("n_words"),
        "symbols": _over("n_symbols", 10),
        "repeated_lines": _over("n_dup_lines", 30, "n_lines"),
        "shouting": _over("n_shouted", 50),
        "few_alphabetic_words": 100 * F.col("n_alphabetic") < 70 * F.col("n_words"),
    }


# Policies by version: the rules that reject a document.
POLICIES: Mapping[str, tuple[str, ...]] = {
    "base": ("too_short", "repeated_phrases"),
    "v1": ("too_short", "repeated_phrases", "short_words", "long_words", "symbols", "repeated_lines",
           "shouting", "few_alphabetic_words"),
}


def policy_mask(version: str) -> int:
    """The bits of a policy's rules."""
    names = list(rules())
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def measure_text(text: bytes) -> tuple[int, ...]:
    """The numbers named by ``MEASURES`` for one UTF-8 text."""
    words = text.split()
    n = len(words)
    if not n:
        return (0,) * len(MEASURES)
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if n > 3:
        ids = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
        windows = (ids[:-2] * np.uint64(0x9E3779B97F4A7C15) + ids[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
                   ^ ids[2:] * np.uint64(0x165667B19E3779F9))
        order = np.argsort(windows)
        equal = windows[order][1:] == windows[order][:-1]
        if equal.any():
            found = np.zeros(n, bool)
            at = np.concatenate([order[1:][equal], order[:-1][equal]])
            for i in range(3):
                found[at + i] = True
            repeated = int(found.sum())
    return (n, len(joined.translate(None, _CONTINUATION)), len(joined.translate(None, _OTHERS)),
            len(lines) - len(set(lines)), repeated, len(lines),
            sum(map(bytes.isupper, words)), sum(map(_LETTERED.__getitem__, words)))


def _has_letter(word: bytes) -> bool:
    """Whether a UTF-8 word holds a letter of any script."""
    return any(map(str.isalpha, word.decode(errors="replace")))


_LETTERED = WordCache(_has_letter)


def quality_ledger(docs: DataFrame) -> DataFrame:
    """(doc_id, measurements, failures): one row per document, from its whole text.

    NULL text counts as empty. Repeated rows each get their row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure_text(text or b"") for text in batch.column(1).to_pylist()]
            columns = np.array(rows, np.int64).reshape(len(rows), len(MEASURES)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=["doc_id", *MEASURES])

    measured = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, " + ", ".join(f"{name} long" for name in MEASURES))
    bits = [F.when(failed, F.lit(1 << bit)).otherwise(F.lit(0)) for bit, failed in enumerate(rules().values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]))


def apply_policy(ledger: DataFrame, version: str) -> DataFrame:
    """The ledger with ``kept``: whether no rule of the policy failed."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(policy_mask(version)) == 0)


def ablations(ledger: DataFrame, version: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only it rejects."""
    mask, names = policy_mask(version), list(rules())
    failed = F.col("failures").bitwiseAND(mask)
    counts = ledger.select(failed.alias("failed")).groupBy("failed").agg(F.count("*").alias("n"))
    entries = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).alias("bit"))
                        for rule in POLICIES[version]])
    hit = F.col("r.bit").bitwiseAND(F.col("failed")) != 0
    return (counts.select("failed", "n", F.explode(entries).alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failing"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this_rule")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and verdict of the current policy for every document."""
    ledger = quality_ledger(read_table(spark, tables_dir, "documents"))
    return apply_policy(ledger, "v1").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failures").bitwiseAND(policy_mask("base")) != 0).alias("base_failed"), "kept", "failures")
