"""Document fingerprints from the terms of a middle band of document frequency.

Terms that nearly every document has say little, and rare ones change with every
edit. What remains is the lexicon. It is divided at random into subsets, and each
subset's terms in a document, distinct and sorted, give one hash. An edit changes
the hashes of the subsets it touches and leaves the others. So that long documents keep some
hashes too, the subsets exist at several densities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.text import keep, read_table

# Document frequency of lexicon terms, as parts of all documents.
RAREST, COMMONEST = 0.004, 0.4
# Terms share this many frequency counters; a rare term that shares a counter with a lexicon term joins it.
COUNTER_BITS = 19
SUBSETS = 16
# Each density keeps a quarter of the terms of the one before.
DENSITIES = 4
_MARKS = ".,;:!?\"()|*#$%&\n\t\r"


def _bind(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _terms(text: Column) -> Column:
    """64-bit hashes of a text's distinct words, without case and marks."""
    plain = F.translate(F.lower(text), _MARKS, " " * len(_MARKS))
    return F.array_distinct(F.transform(F.split(plain, " "), lambda word: F.xxhash64(word)))


def _counter(term: Column) -> Column:
    return F.shiftrightunsigned(term, 64 - COUNTER_BITS)


def lexicon(texts: DataFrame) -> DataFrame:
    """One row with a bitmap of the counters whose document frequency lies in the band.

    The bitmap has a fixed size, whatever the corpus.
    """
    counts = (texts.select(F.explode(F.transform(_terms(F.col("text")), _counter)).alias("counter"))
              .groupBy("counter").agg(F.count("*").alias("n")))
    all_texts = texts.count()
    in_band = counts.where((F.col("n") >= RAREST * all_texts) & (F.col("n") <= COMMONEST * all_texts))
    words = (in_band.select(F.shiftright("counter", 6).cast("int").alias("at"),
                            F.expr("shiftleft(1L, cast(counter % 64 as int))").alias("word"))
             .union(texts.sparkSession.range(1 << COUNTER_BITS - 6).select(F.col("id").cast("int"), F.lit(0).cast("long")))
             .groupBy("at").agg(F.bit_or("word").alias("word")))
    return keep(words.agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))),
                                      lambda x: x["word"]).alias("bitmap")))


def subset_hashes(text: Column, bitmap: Column) -> Column:
    """One number per subset of the lexicon, 0 where the text has none of its terms.

    A last number stands for the whole text if it has no lexicon term at all.
    """
    def known(term: Column) -> Column:
        counter = _counter(term)
        return F.getbit(F.get(bitmap, F.shiftright(counter, 6).cast("int")), F.pmod(counter, F.lit(64)).cast("int")) == 1

    # an empty array's hash is the seed 42, which becomes 0
    short = lambda value: F.pmod(value - 42, F.lit(65_536)).cast("int")
    subset = lambda term: F.pmod(term, F.lit(SUBSETS))

    def at_density(terms: Column, density: int) -> Column:
        chosen = F.filter(terms, lambda t: F.pmod(F.shiftright(t, 8), F.lit(4 ** density)) == 0)
        return _bind(chosen, lambda kept: F.transform(
            F.sequence(F.lit(0), F.lit(SUBSETS - 1)),
            lambda i: short(F.xxhash64(F.filter(kept, lambda t: subset(t) == i)))))

    def hashes(terms: Column) -> Column:
        per_density = [at_density(terms, density) for density in range(DENSITIES)]
        rest = F.when(F.size(terms) == 0, F.pmod(F.xxhash64(text), F.lit(65_535)).cast("int") + 1).otherwise(0)
        return F.concat(*per_density, F.array(rest))

    return _bind(F.array_sort(F.filter(_terms(text), known)), hashes)


def with_hashes(docs: DataFrame, text: str, name: str, bitmap: DataFrame) -> DataFrame:
    """``docs`` with the subset hashes of a text column; ``bitmap`` is the one row of ``lexicon``."""
    return (docs.withColumn("_lexicon", bitmap.scalar())
            .withColumn(name, subset_hashes(F.col(text), F.col("_lexicon"))).drop("_lexicon"))


def likeness(one: Column, other: Column) -> Column:
    """Part of the subsets with terms that have equal hashes, from 0 to 1.

    It is taken at the sparsest density at which half of the subsets have terms.
    """
    def at(density: int) -> tuple[Column, Column]:
        part = lambda x: F.slice(x, density * SUBSETS + 1, SUBSETS)
        pairs = F.zip_with(part(one), part(other), lambda x, y: F.when((x == 0) & (y == 0), 0).when(x == y, 101).otherwise(1))
        total = F.aggregate(pairs, F.lit(0), lambda a, b: a + b)
        return total % 100, F.floor(total / 100)

    last = DENSITIES * SUBSETS
    used, equal = at(0)
    out = F.when(used > 0, equal / used).otherwise((F.get(one, F.lit(last)) == F.get(other, F.lit(last))).cast("double"))
    for density in range(1, DENSITIES):
        used, equal = at(density)
        out = F.when(used >= SUBSETS // 2, equal / used).otherwise(out)
    return out


def as_text(hashes: Column) -> Column:
    """A fingerprint as hexadecimal digits, four per subset."""
    return F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), 4, "0")), "")


def following(ids: DataFrame) -> DataFrame:
    """(id, next_id) for distinct rows (id), in descending order; the last is followed by the first.

    Ids are sorted in ranges; only each range's first id is compared across ranges.
    """
    placed = keep(ids.repartitionByRange(F.desc("id")).withColumn("range", F.spark_partition_id()))
    first = placed.groupBy("range").agg(F.max("id").alias("first"))
    across = first.select("range", F.coalesce(
        F.lead("first").over(Window.orderBy("range")), F.max("first").over(Window.partitionBy())).alias("first_of_next"))
    inside = F.lead("id").over(Window.partitionBy("range").orderBy(F.desc("id")))
    return (placed.withColumn("next_id", inside).join(F.broadcast(across), "range")
            .select("id", F.coalesce("next_id", "first_of_next").alias("next_id")))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, and how alike they are.

    The edit replaces the last third of a text by the start of the next document's,
    by descending id. NULL texts count as empty and NULL ids as the smallest. If an
    id is repeated, one of its texts stands for the next document. An empty table
    gives no row.
    """
    no_id = F.lit(-(1 << 63))
    # both joins below use the same columns, so that texts are shuffled once
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), no_id).alias("id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    bitmap = lexicon(docs.select("text"))
    prints = with_hashes(docs, "text", "print", bitmap)
    third = F.floor(F.length("text") / 3).cast("int")
    links = following(docs.select("id").distinct()).join(
        docs.groupBy("id").agg(F.max(third).alias("cut")), "id").select(F.col("id").alias("previous"), "next_id", "cut")
    start = (prints.join(links, F.col("id") == F.col("next_id"))
             .select("previous", F.expr("substring(text, 1, cut)").alias("start"), F.col("print").alias("next_print"))
             .groupBy("previous").agg(F.min(F.struct("start", "next_print")).alias("next")))
    cut = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next.start", F.lit(1), cut))
    both = (prints.join(start, F.col("id") == F.col("previous"))
            .select(F.nullif("id", no_id).alias("doc_id"), F.length("text").cast("long").alias("n_chars"), "print", "next.next_print", edited.alias("edited")))
    both = with_hashes(both, "edited", "edited_print", bitmap)
    return both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited_print")).alias("edited_fingerprint"),
                       likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                       likeness(F.col("print"), F.col("next_print")).alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return edited_fingerprints(read_table(spark, tables_dir, "documents"))
