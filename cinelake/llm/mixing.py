"""Mix sources towards flatter weights within a token budget.

Each source's share of all tokens is raised to an exponent between 0 (all sources
equal) and 1 (as they are) and normalised. The exponent is the one whose weights
reach a wanted entropy, or else the flattest that repeats no source more often than
allowed. The weights then become documents: a source is gone through as many
whole times as its budget allows, each time in another order, and the last pass
ends where the budget does.

No order is ever materialised. A document's place in a pass is a hash, token
counts per block of places show where a pass must end, and that block alone is
divided further.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.text import keep, read_table

# Entropy to reach, as a part of the highest possible one, and the most passes over one source.
TARGET_ENTROPY, MOST_REPEATS = 0.98, 4.0
# Places in a pass are PLACE_BITS wide and are refined by BLOCK_BITS at a time.
PLACE_BITS, BLOCK_BITS = 48, 12
OUTPUT_BLOCKS = 1024
# Sources whose plan travels to every task; beyond them it is joined with salted keys.
MOST_SOURCES, SALTS = 100_000, 64


def count_words(text: Column) -> Column:
    """Words of a text between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_totals(sized: DataFrame) -> DataFrame:
    """(source, tokens, share) of every source with tokens."""
    totals = sized.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    everything = totals.agg(F.sum("tokens").alias("all_tokens"))
    return totals.join(F.broadcast(everything)).select(
        "source", "tokens", (F.col("tokens") / F.col("all_tokens")).alias("share"))


def fit_exponent(totals: DataFrame, budget: float, entropy: float = TARGET_ENTROPY,
                 repeats: float = MOST_REPEATS) -> tuple[float, float]:
    """The exponent and the sum that normalises its weights.

    ``budget`` is relative to the corpus. Entropy falls and the repeats of the
    smallest source shrink as the exponent grows, so both limits are found by
    section search; each step tests many exponents in one aggregation, and only
    its sums reach the driver. If a source must be repeated too often even at
    exponent 1, that exponent is taken.
    """
    low, high, parts = 0.0, 1.0, 32
    for _ in range(4):
        grid = [low + (high - low) * i / parts for i in range(parts + 1)]
        # exponents are rows, so every step has the same short plan and its code is compiled once
        tested = totals.select("share", F.posexplode(F.array(*map(F.lit, grid))).alias("at", "exponent")).select(
            "at", "share", F.pow("share", "exponent").alias("weight"))
        sums = {row["at"]: row for row in tested.groupBy("at").agg(
            F.count("*").alias("sources"), F.sum("weight").alias("total"),
            F.sum(F.col("weight") * F.log("weight")).alias("logs"),
            F.max(F.col("weight") / F.col("share")).alias("most")).collect()}
        if not sums:
            return 1.0, 1.0

        def fits(i: int) -> tuple[bool, bool]:
            total = sums[i].total
            reached = math.log(total) - sums[i].logs / total
            return (reached >= entropy * math.log(sums[i].sources) - 1e-12,
                    budget * sums[i].most / total <= repeats + 1e-9)

        # the largest exponent that is flat enough, unless that repeats a source too often
        flat = max((i for i in range(parts + 1) if fits(i)[0]), default=0)
        allowed = min((i for i in range(parts + 1) if fits(i)[1]), default=parts)
        chosen = max(flat, allowed)
        low, high = (grid[chosen], grid[min(parts, chosen + 1)]) if chosen == flat else (
            grid[max(0, chosen - 1)], grid[chosen])
        best = grid[chosen], sums[chosen].total
    return best


def _place(*keys: str) -> Column:
    """Place of a document in its source's order, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(*keys, F.lit(11)), 64 - PLACE_BITS)


def mix(docs: DataFrame, budget: float = 1.0, entropy: float = TARGET_ENTROPY,
        repeats: float = MOST_REPEATS) -> DataFrame:
    """``docs`` in the wanted mixture, with ``pass`` and ``block`` (the order to read blocks in).

    ``budget`` is the mixture's size relative to the corpus. Documents of a source
    that needs more than its tokens come several times, those of a source with
    too many may be left out. NULL sources form one source. Documents without words
    take no budget and come once. Equal rows share their place.
    """
    names = [f.name for f in docs.schema if f.name not in ("pass", "block")]
    row = docs.select(*names).withColumn("_tokens", count_words(F.col("text"))).withColumn(
        "_place", _place("doc_id", "source", "_tokens"))
    sized = keep(row.select("source", F.col("_tokens").alias("tokens"), F.col("_place").alias("place")))
    plan = keep(_passes(sized, budget, entropy, repeats))
    plan = plan.select(*[F.col(c).alias(f"_{c}") for c in plan.columns])
    same = F.col("source").eqNullSafe(F.col("_source"))
    if plan.count() <= MOST_SOURCES:
        placed = row.join(F.broadcast(plan), same, "left")
    else:  # one source may have a large part of all documents
        salted = plan.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        placed = row.join(salted, same & (F.pmod("_place", F.lit(SALTS)) == F.col("_salt")), "left")
    copies = F.when(F.col("_tokens") == 0, F.lit(1)).otherwise(
        F.col("_whole") + F.when(F.col("_place") < F.col("_until"), 1).otherwise(0))
    out = placed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.coalesce(copies, F.lit(1)).cast("int"))))
    # sequence(0, n) has one entry too many; the last is dropped
    out = out.where(F.col("pass") < F.coalesce(copies, F.lit(1)))
    turn = F.pmod(F.xxhash64("_place", "pass"), F.lit(1 << 30)) / float(1 << 30)
    amount = F.coalesce("_amount", F.lit(1.0))
    # a last, partial pass takes its part of the sequence, so that every block has the mixture's weights
    spread = (F.col("pass") + turn * F.greatest(F.lit(0.0), F.least(F.lit(1.0), amount - F.col("pass")))) / amount
    block = F.least(F.floor(spread * OUTPUT_BLOCKS), F.lit(OUTPUT_BLOCKS - 1)).cast("int")
    return out.select(*names, "pass", block.alias("block"))


def _passes(sized: DataFrame, budget: float, entropy: float, repeats: float) -> DataFrame:
    """Per source: passes (amount), whole ones, and the place where the last one ends."""
    totals = keep(source_totals(sized))
    exponent, total = fit_exponent(totals, budget, entropy, repeats)
    amount = F.lit(budget) * F.pow("share", F.lit(exponent)) / F.lit(total) / F.col("share")
    plan = keep(totals.select("source", amount.alias("amount"), F.floor(amount + 1e-9).alias("whole"),
                              F.round((amount - F.floor(amount + 1e-9)) * F.col("tokens")).alias("left"),
                              F.lit(0).cast("long").alias("until")))
    # the last pass ends in the first block that its remaining tokens don't cover; that block is divided again
    for level in range(1, PLACE_BITS // BLOCK_BITS + 1):
        shift = PLACE_BITS - level * BLOCK_BITS
        inside = sized.join(plan.select(F.col("source").alias("_source"), "until"),
                            F.col("source").eqNullSafe(F.col("_source"))).where(
            F.shiftright("place", shift + BLOCK_BITS) == F.shiftright("until", shift + BLOCK_BITS))
        blocks = inside.groupBy("source", F.shiftright("place", shift).alias("at")).agg(F.sum("tokens").alias("n"))
        before = F.sum("n").over(Window.partitionBy("source").orderBy("at")) - F.col("n")
        cut = (blocks.withColumn("before", before)
               .join(plan.select(F.col("source").alias("_source"), "left"), F.col("source").eqNullSafe(F.col("_source")))
               .where("before <= left").groupBy("source")
               .agg(F.max("at").alias("at"), F.max("before").alias("covered")))
        plan = keep(plan.alias("p").join(cut.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
                    .select("p.source", "amount", "whole", (F.col("left") - F.coalesce("covered", F.lit(0))).alias("left"),
                            F.coalesce(F.shiftleft("at", shift), "until").alias("until")))
    return plan


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table in a flatter mixture of its sources, as large as the corpus."""
    return mix(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
