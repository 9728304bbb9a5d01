"""Find long strings that occur more than once in a corpus, by sorting suffixes.

Suffixes are known by two leading tokens: a shorter beginning and a longer one.
Sampled splitters divide the sorted order into buckets of equal size, each bucket
sorts its suffixes by multikey quicksort, and suffixes are compared with their
neighbours, across buckets too. Equal suffixes may lie in several buckets, so no task
receives all copies of a string.

Most suffixes need no look of their own. A window is one string of the wanted length.
Neighbouring windows whose smallest hash of a few bytes lies at the same byte form a
block; equal windows lie at equal places of such blocks, wherever they occur. The
first token of a block is what all windows at its places have in common, the second
is all of its text. If a neighbour has both, every window of the block is repeated. If none
has the first, no window is. What is left (the surroundings of edits and the ends
of repeated passages) is divided into smaller blocks, and at last into windows.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.text import keep, read_table

WINDOW = 400
# Windows per block at each pass. The first is also the reach of the search for the smallest hash.
WIDTHS = (256, 16, 1)
_GRAM = 8
# Window starts that are looked at together, which bounds the memory of long texts.
_SEGMENT = 1 << 21
# Suffixes that a task sorts.
BUCKET = 1_000_000
# Bits per document, and the most in all, of the filter that spares texts without finds a shuffle.
# It never grows beyond 16 MB; with very many documents it lets more of the other texts pass.
_FILTER_BITS, _MOST_FILTER_BITS = 16, 1 << 27
_BLOCK = ["first", "windows", "anchor"]
_SUFFIX = "shared long, whole long, doc long, first long, windows int, anchor int"


def first_blocks(text: np.ndarray) -> np.ndarray:
    """Blocks (first window, number of windows, anchor) of a text's bytes.

    The anchor is the byte with the smallest hash, counted from the first window.
    """
    found = []
    windows = len(text) - WINDOW + 1
    for begin in range(0, windows, _SEGMENT):
        part = text[begin:min(begin + _SEGMENT, windows) + WINDOW - 1]
        count = len(part) - WINDOW + 1
        grams = np.lib.stride_tricks.sliding_window_view(part[:count + WIDTHS[0] + _GRAM - 2], _GRAM)
        values = np.ascontiguousarray(grams).view(np.uint64).ravel() * np.uint64(0x9E3779B97F4A7C15)
        values ^= values >> np.uint64(29)
        values *= np.uint64(0xBF58476D1CE4E5B9)
        # the lower bits hold the byte's place, so the first of equal hashes is the smallest
        places = np.uint64((1 << 22) - 1)
        values = values & ~places | np.arange(len(values), dtype=np.uint64)
        step = 1
        while step < WIDTHS[0]:
            values = np.minimum(values[:-step], values[step:])
            step *= 2
        anchors = (values & places).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        found.append(np.stack([first + begin, np.diff(first, append=count), anchors[first] - first], 1))
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def divide(blocks: np.ndarray, width: int) -> np.ndarray:
    """Blocks cut where a window's distance to the anchor is a multiple of ``width``."""
    out = []
    for first, count, anchor in blocks.tolist():
        taken = 0
        while taken < count:
            step = min(count - taken, (anchor - taken) % width + 1)
            out.append((first + taken, step, anchor - taken))
            taken += step
    return np.array(out, np.int64).reshape(-1, 3)


def leading_tokens(text: bytes, blocks: np.ndarray, width: int) -> tuple[list[int], list[int]]:
    """Hashes of what the windows at each block's places share, and of the block's text."""
    view, shared, whole = memoryview(text), [], []
    for first, count, anchor in blocks.tolist():
        begin = first + anchor % width
        shared.append(xxhash.xxh3_64_intdigest(view[begin:begin + WINDOW - width + 1]) - (1 << 63))
        whole.append(xxhash.xxh3_64_intdigest(view[first:first + count + WINDOW - 1], 1) - (1 << 63))
    return shared, whole


def multikey_order(tokens: np.ndarray) -> np.ndarray:
    """The order that sorts rows of ``tokens`` by their columns: quicksort in three parts, column by column.

    Only rows that equal the pivot go on to the next column.
    """
    order = np.arange(len(tokens))
    open_parts = [(0, len(tokens), 0)]
    while open_parts:
        low, high, column = open_parts.pop()
        if high - low < 2 or column == tokens.shape[1]:
            continue
        part = order[low:high]
        values = tokens[part, column]
        if high - low <= 4096:
            order[low:high] = part[np.lexsort(tokens[part, column:].T[::-1])]
            continue
        pivot = np.sort(values[::len(values) // 64])[32]
        less, more = values < pivot, values > pivot
        equal = ~(less | more)
        order[low:high] = np.concatenate([part[less], part[equal], part[more]])
        a, b = low + int(less.sum()), high - int(more.sum())
        open_parts += [(low, a, column), (a, b, column + 1), (b, high, column)]
    return order


def _suffixes(texts: DataFrame, width: int, blocks_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> DataFrame:
    """The suffixes of all blocks that ``blocks_of`` finds in a batch of texts (doc, text, ...)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, blocks in zip(batch.column("doc"), batch.column("text"), blocks_of(batch)):
                if len(blocks):
                    shared, whole = leading_tokens(text.as_buffer(), blocks, width)
                    columns = [pa.array(shared), pa.array(whole), pa.repeat(doc, len(blocks)), pa.array(blocks[:, 0]),
                               pa.array(blocks[:, 1].astype(np.int32)), pa.array(blocks[:, 2].astype(np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, names=["shared", "whole", "doc", *_BLOCK])

    return texts.mapInArrow(run, _SUFFIX)


def _whole_texts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (first_blocks(np.frombuffer(text.as_buffer(), np.uint8)) for text in batch.column("text"))


def _smaller_blocks(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    return (divide(np.array([tuple(b.values()) for b in blocks], np.int64).reshape(-1, 3), width)
            for blocks in batch.column("blocks").to_pylist())


def compare(suffixes: DataFrame) -> DataFrame:
    """(doc, first, windows, anchor, repeated, contested) of blocks that share a token with another.

    ``repeated`` blocks have both tokens of a neighbour in the sorted order. ``contested``
    ones share the first token with a neighbour that differs in the second; every
    text that occurs under a first token has such a block, if there are several.
    """
    spark, suffixes = suffixes.sparkSession, keep(suffixes)
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-suffixes.count() // BUCKET))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not table:
            return
        tokens = np.stack([table["shared"].to_numpy(), table["whole"].to_numpy()], 1)
        order = multikey_order(tokens)
        equal = tokens[order[1:]] == tokens[order[:-1]]
        beside = lambda pairs: np.append(pairs, False) | np.insert(pairs, 0, False)
        repeated, contested = beside(equal.all(1)), beside(equal[:, 0] & ~equal[:, 1])
        # a bucket's outer suffixes are still to be compared with those of the buckets beside it
        outer = np.zeros(len(order), bool)
        outer[[0, -1]] = True
        chosen = repeated | contested | outer
        out = table.take(pa.array(order[chosen]))
        bucket = pa.array(np.full(len(out), TaskContext.get().partitionId()), mask=~outer[chosen])
        out = out.append_column("repeated", pa.array(repeated[chosen])).append_column(
            "contested", pa.array(contested[chosen])).append_column("bucket", bucket)
        yield from out.combine_chunks().to_batches()

    placed = keep(suffixes.repartitionByRange(buckets, "shared", "whole", "doc", "first")
                  .mapInArrow(run, _SUFFIX + ", repeated boolean, contested boolean, bucket long"))
    # two suffixes a bucket
    along = Window.orderBy("bucket", "shared", "whole", "doc", "first")
    near = lambda step: F.coalesce(F.lag("shared", step).over(along) == F.col("shared"), F.lit(False))
    same = lambda step: F.coalesce(F.lag("whole", step).over(along) == F.col("whole"), F.lit(False))
    outer = placed.where("bucket is not null").select(
        "doc", *_BLOCK, (F.col("repeated") | near(1) & same(1) | near(-1) & same(-1)).alias("repeated"),
        (F.col("contested") | near(1) & ~same(1) | near(-1) & ~same(-1)).alias("contested"))
    return placed.where("bucket is null").select(outer.columns).union(outer).where("repeated or contested")


def repeated_strings(texts: DataFrame) -> DataFrame:
    """(doc, first, windows) of all windows that start anywhere else too, for texts (doc, text as bytes).

    Windows are the strings of ``WINDOW`` bytes from ``first`` on. Texts under one ``doc`` must be equal.
    """
    suffixes, found = _suffixes(texts, WIDTHS[0], _whole_texts), []
    for i, width in enumerate(WIDTHS):
        compared = compare(suffixes)
        found.append(compared.where("repeated").select("doc", "first", "windows"))
        if i + 1 < len(WIDTHS):
            open_blocks = with_places(texts, compared.where("contested"), _BLOCK, "blocks").where("blocks is not null")
            suffixes = _suffixes(open_blocks, WIDTHS[i + 1], functools.partial(_smaller_blocks, width=WIDTHS[i + 1]))
    return functools.reduce(DataFrame.union, found)


def with_places(texts: DataFrame, places: DataFrame, columns: list[str], name: str) -> DataFrame:
    """``texts`` with their ``places`` as an array of structs, NULL where there are none.

    Only texts that a filter lets pass are shuffled to meet their places.
    """
    listed = keep(places.groupBy("doc").agg(F.collect_set(F.struct(*columns)).alias(name)))
    passes = _filter(listed)

    def select(wanted: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (batch.filter(pa.array(passes(batch.column("doc").to_numpy()) == wanted)) for batch in batches)

        return texts.mapInArrow(run, texts.schema)

    others = select(False).withColumn(name, F.lit(None).cast(listed.schema[name].dataType))
    return select(True).join(listed, "doc", "left").select(others.columns).union(others)


def _filter(docs: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test that all of ``docs`` (doc: a hash) pass, and few others."""
    bits = min(_MOST_FILTER_BITS, 1 << (64 + _FILTER_BITS * docs.count()).bit_length())
    slot = F.col("doc").bitwiseAND(F.lit(bits - 1))
    words = (docs.select(F.shiftright(slot, 6).alias("at"), F.expr("shiftleft(1L, cast(doc & 63 as int))").alias("word"))
             .groupBy("at").agg(F.bit_or("word").alias("word")).toArrow())
    table = np.zeros(bits // 64, np.int64)
    table[words["at"].to_numpy()] = words["word"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(table)
    return lambda doc: shared.value[(doc & bits - 1) >> 6] >> (doc & 63) & 1 == 1


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, removed, kept): every text without the strings that also start anywhere else.

    Texts are UTF-8 bytes. Each byte that a repeated string of ``WINDOW`` bytes covers goes, in
    every place where it occurs. ``removed`` lists the maximal runs (begin, end).
    NULL texts are empty. Repeated rows repeat each other's text. An empty table gives no row.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.xxhash64("doc_id", F.col("doc_id").isNull(), "text").alias("doc"), "doc_id", text.alias("text"))
    found = with_places(texts, repeated_strings(texts.select("doc", "text")), ["first", "windows"], "places")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist()):
                runs: list[list[int]] = []
                for place in sorted(places or (), key=lambda p: p["first"]):
                    end = place["first"] + place["windows"] + WINDOW - 1
                    if runs and place["first"] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], end)
                    else:
                        runs.append([place["first"], end])
                edges = [0, *(edge for run in runs for edge in run), len(text)]
                sizes.append(len(text))
                removed.append(runs)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.list_(pa.int64()))),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    return found.select("doc_id", "text", "places").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, removed array<array<long>>, kept binary")


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much repeated text each document has, and a digest of the rest."""
    rest = remove_repeats(read_table(spark, tables_dir, "documents"))
    return rest.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
