"""Group spelling variants: words that one inserted, deleted or replaced letter makes equal.

All words form a trie, and all reversed words another. Their nodes are numbered,
so a pair of numbers (prefix node, suffix node) stands for a beginning and an
end. A word has one pair for every place between two letters, and one for every
letter that is skipped. Words that share a pair differ in at most the one letter
between its parts, and every two words at that distance share one. A pair is shared
by no more words than there are letters, so no group grows with the corpus.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.text import keep

LEAST_LETTERS, LEAST_OCCURRENCES = 5, 3
# A form must occur so many times as often as its variant.
FORM_RATIO = 2
# Runs of Latin letters; the range of accented ones also holds two arithmetic signs.
_RUN = "[a-zÀ-ÿ]+"
# Nodes that a range of words can number on its own.
_NODE_BITS = 36


def words_of(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of letters of every text, A-Z in lower case; none for NULL."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(_RUN), F.lit(0))).alias("word"))


def count_words(words: DataFrame, letters: int = LEAST_LETTERS, occurrences: int = LEAST_OCCURRENCES) -> DataFrame:
    """(word, n) for words of some length that occur often enough."""
    return (words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= occurrences))


class TriePaths:
    """Numbers the nodes of a trie while its words pass by in sorted order.

    Nodes on a ``known`` path (word, numbers) keep their number from there.
    """

    def __init__(self, new_node: Callable[[], int], known: Sequence[tuple[str, list[int]]] = ()):
        self._new_node, self._known = new_node, known
        self._previous, self._path = "", [0]

    def path(self, word: str) -> list[int]:
        """The nodes from the root, which is 0, to ``word``."""
        path = self._path[:_shared(self._previous, word) + 1]
        for other, numbers in self._known:
            path += numbers[len(path):_shared(other, word) + 1]
        path += [self._new_node() for _ in range(len(word) + 1 - len(path))]
        self._previous, self._path = word, path
        return path


def _shared(one: str, other: str) -> int:
    """Length of the common beginning."""
    return next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))


def _with_paths(words: DataFrame, key: Column, name: str) -> DataFrame:
    """``words`` (word, n) with the trie nodes of ``key`` as array column ``name``.

    Words are sorted in ranges. Only nodes on the way to a range's first or last
    word can lie in several ranges; these are numbered beforehand.
    """
    placed = keep(words.withColumn("key", key).repartitionByRange("key").withColumn("range", F.spark_partition_id()))
    ends = placed.groupBy("range").agg(F.array(F.min("key"), F.max("key")).alias("ends")).collect()
    outer = TriePaths(itertools.count(1).__next__)
    numbered = {word: outer.path(word) for word in sorted({word for row in ends for word in row.ends})}
    known = words.sparkSession.sparkContext.broadcast(
        {row["range"]: [(word, numbered[word]) for word in row.ends] for row in ends})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = None
        for batch in batches:
            if trie is None and len(batch):
                at = batch.column("range")[0].as_py()
                trie = TriePaths(itertools.count(at + 1 << _NODE_BITS).__next__, known.value[at])
            paths = pa.array([trie.path(word) for word in batch.column("key").to_pylist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), paths], names=["word", "n", name])

    return placed.sortWithinPartitions("key").mapInArrow(run, f"word string, n long, {name} array<long>")


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n, n_near, best) for distinct ``words`` (word, n).

    ``n_near`` counts the words at distance one. ``best`` is the most frequent of them as
    (less: its count, negated; word), the smallest in code-point order if several
    are, or NULL if there is none.
    """
    ahead = _with_paths(words, F.col("word"), "prefixes")
    back = _with_paths(words, F.reverse("word"), "suffixes").drop("n")
    # the same letter twice in a row leaves the same rest, whichever is skipped; the first of them counts
    pairs = F.expr("""
        concat(
          transform(sequence(0, length(word)), i -> struct(
            prefixes[i] as prefix, suffixes[length(word) - i] as suffix, false as skips, false as again)),
          transform(sequence(1, length(word)), i -> struct(
            prefixes[i - 1] as prefix, suffixes[length(word) - i] as suffix, true as skips,
            i > 1 and substring(word, i, 1) = substring(word, i - 1, 1) as again)))""")
    member = F.struct((-F.col("n")).alias("less"), "word", "pair.skips", "pair.again")
    groups = (ahead.join(back, "word").where(F.length("word") > 0).select("word", "n", F.explode(pairs).alias("pair"))
              .groupBy("pair.prefix", "pair.suffix").agg(F.array_sort(F.collect_list(member)).alias("members")))
    each = groups.select("members", F.posexplode("members").alias("at", "own")).select(
        "own.word", (-F.col("own.less")).alias("n"),
        F.expr("""size(filter(members, m -> m.word != own.word and if(
            m.skips and own.skips, true, not if(m.skips, m.again, own.again))))""").alias("near"),
        F.expr("get(members, if(at = 0, 1, 0))").alias("other"))
    return each.groupBy("word").agg(F.first("n").alias("n"), F.sum("near").cast("long").alias("n_near"),
                                    F.min(F.when(F.col("other").isNotNull(), F.struct("other.less", "other.word"))).alias("best"))


def group_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for distinct ``words`` (word, n).

    A word's form is its most frequent neighbour, if that is ``FORM_RATIO`` times as
    frequent. Its root is where the chain of forms ends. Words without a form have
    NULL there and are their own root. An empty table gives no row.
    """
    form_n = -F.col("best.less")
    judged = keep(neighbours(words).select("word", "n", "n_near", F.when(
        form_n >= FORM_RATIO * F.col("n"), F.struct(F.col("best.word").alias("form"), form_n.alias("form_n"))).alias("found"))
        .select("word", "n", "n_near", "found.form", "found.form_n"))
    # counts at least double along a chain, so it is short, and each round doubles the distance covered
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = keep(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if roots.where("next is not null").isEmpty():
            break
        roots = roots.drop("next")
    return (judged.join(roots.drop("next"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
