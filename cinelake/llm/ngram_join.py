"""Exact Jaccard self-join of documents on their word n-grams, and its connected components.

Two documents link when their sets of distinct word 5-grams have a Jaccard
similarity of at least 0.75. Documents with equal sets are one node. A pair of
similar sets must share an n-gram within the first quarter of both, under any
common order of n-grams (the prefix filter). The order here puts n-grams that
many documents share last, so the shared prefix n-grams are few. Sets meet only
in tiles: one shared n-gram and one band of set sizes. In a tile, hashed bitmap
signatures bound the overlap from above; the pairs that pass are decided by an
exact intersection of sorted arrays.

An n-gram shared by many sets doesn't expand into all its pairs: each set is
first compared with two of the random members that lead its n-grams, and only
sets that still lie in different components are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.bloom import MOST_KEYS, bloom_filter
from cinelake.llm.text import keep, read_table

N_WORDS = 5
# Two sets link when PART * intersection >= SHARE * union.
SHARE, PART = 75, 100
SIGNATURE_WORDS = 16
# Bytes of text that are split into words at once.
SPLIT_BYTES = 4 << 20
# Frequency levels of n-grams are kept in a table of this fixed number of slots.
LEVEL_BITS = 22
# A chunk of this many n-grams is counted at once; repeats within a chunk are reported from MIN_REPEATS on.
CHUNK, MIN_REPEATS = 3_000_000, 2
# N-grams shared by at most this many sets are paired in full at once.
SMALL_TILE = 12
# Wider ones are first compared with one set each, picked by one of this many random orders.
LEADS = 16
# Members of one component that one task compares with the sets outside it.
BLOCK = 500
# N-grams of the sets that an exact comparison holds at once (8 bytes each).
BLOCK_MEMBERS = 2_000_000
# Up to this many pairs, the places of their sets travel to every task (at most 100 bytes a pair).
MOST_PAIRS = 500_000
# N-grams at or above this frequency level (a power of two) are dealt over SALTS tasks.
HOT_LEVEL, SALTS = 9, 64

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                     0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def _mix(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words, from the hashes of the words."""
    n = len(words) - width + 1
    mixed = words[:n] * _FACTORS[0]
    for i in range(1, width):
        mixed += words[i:n + i] * _FACTORS[i]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per UTF-8 text, the sorted distinct 64-bit hashes of its word 5-grams.

    Words are separated by ASCII white space, and only A-Z are lower-cased. One to
    four words count as one n-gram; no word gives an empty set. Texts are split
    together, some megabytes at a time, and each of their distinct words is hashed once.
    """
    texts = texts.view(pa.string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        most = SPLIT_BYTES + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, most, "right")))
        trimmed = pc.ascii_trim_whitespace(texts.slice(start, stop - start))
        split = pc.ascii_split_whitespace(pc.ascii_lower(trimmed))
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.view(pa.binary()).to_pylist()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
        words = hashes[coded.indices.to_numpy()]
        grams = _mix(words, N_WORDS) if len(words) >= N_WORDS else words
        places = split.offsets.to_pylist()
        for first, last, length in zip(places, places[1:], pc.binary_length(trimmed).to_pylist()):
            if not length:
                yield np.empty(0, np.uint64)
            elif last - first < N_WORDS:
                yield _mix(words[first:last], last - first)
            else:
                own = np.sort(grams[first:last - N_WORDS + 1])
                new = np.ones(len(own), bool)
                np.not_equal(own[1:], own[:-1], out=new[1:])
                yield own[new]
        start = stop


def _node(shingles: np.ndarray) -> int:
    """Identity of a set: a 63-bit hash of its sorted members."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) >> 1


def _signature(shingles: np.ndarray) -> np.ndarray:
    """Bitmap in which each member flips one hashed bit."""
    size = SIGNATURE_WORDS * 64
    flips = np.bincount(((shingles >> np.uint64(8)) % np.uint64(size)).astype(np.int64), minlength=size)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _repeats(chunk: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    values, counts = np.unique(np.concatenate(chunk), return_counts=True)
    often = counts >= MIN_REPEATS
    return values[often].view(np.int64), counts[often]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, identity and signature of each document's set; also the n-grams that repeat in a chunk.

    Repeated n-grams travel on rows of their own, with no document.
    """
    chunk: list[np.ndarray] = []
    seen: set[int] = set()
    held = 0

    def repeated() -> pa.RecordBatch:
        grams, counts = _repeats(chunk)
        none = [None]
        return _described(none, [0], none, none, [grams], [counts], [False])

    for batch in batches:
        ids, sizes, nodes, signatures = batch.column(0).to_pylist(), [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            if not len(shingles):
                nodes.append(None)
                signatures.append(None)
                continue
            node = _node(shingles)
            nodes.append(node)
            signatures.append(_signature(shingles))
            if node not in seen:
                seen.add(node)
                chunk.append(shingles)
                held += len(shingles)
                if held >= CHUNK:
                    yield repeated()
                    chunk.clear()
                    seen.clear()
                    held = 0
        n = len(ids)
        yield _described(ids, sizes, nodes, signatures, [None] * n, [None] * n, [True] * n)
    if chunk:
        yield repeated()


_DESCRIBED = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()),
                        ("signature", pa.list_(pa.int64())), ("grams", pa.list_(pa.int64())),
                        ("counts", pa.list_(pa.int64())), ("is_document", pa.bool_())])


def _described(*columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _DESCRIBED)],
                                      schema=_DESCRIBED)


def _levels(described: DataFrame) -> np.ndarray:
    """Frequency level (log2 of the count) per hashed slot of n-grams, for the common order.

    The slots are fixed in number, so the table stays small at any scale. Two
    n-grams sharing a slot share its level; that changes the order of n-grams,
    never the result.
    """
    slot = F.shiftrightunsigned("gram", 64 - LEVEL_BITS)
    rows = (described.where(~F.col("is_document"))
            .select(F.explode(F.arrays_zip("grams", "counts")).alias("x"))
            .groupBy(F.col("x.grams").alias("gram")).agg(F.sum("x.counts").alias("n"))
            .groupBy(slot.cast("int").alias("slot"))
            .agg(F.floor(F.log2(F.max("n"))).cast("int").alias("level")))
    table = np.zeros(1 << LEVEL_BITS, np.uint8)
    found = rows.toArrow()
    table[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return table


def _prefixes(levels) -> callable:
    """Rows (gram, salt, node) of every set's prefix; a task sends each set once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, table = set(), levels.value
        for batch in batches:
            grams, salts, nodes, held = [], [], [], 0
            for shingles in shingle_sets(batch.column(0)):
                n = len(shingles)
                if not n or (node := _node(shingles)) in seen:
                    continue
                if len(seen) >= 1_000_000:
                    seen.clear()
                seen.add(node)
                level = table[shingles >> np.uint64(64 - LEVEL_BITS)]
                length = n - -(-SHARE * n // PART) + 1
                first = np.argsort(level, kind="stable")[:length]
                grams.append(shingles[first].view(np.int64))
                salts.append(np.where(level[first] >= HOT_LEVEL, 1 + node % SALTS, 0).astype(np.int16))
                nodes.append(np.full(length, node, np.int64))
                held += length
                if held >= 500_000:
                    yield _rows(grams, salts, nodes)
                    grams, salts, nodes, held = [], [], [], 0
            if grams:
                yield _rows(grams, salts, nodes)

    return run


def _rows(grams, salts, nodes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (grams, salts, nodes)],
                                      names=["gram", "salt", "node"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by (gram, salt, node), those whose n-gram has several sets, each set once.

    Rows stream through; only the last row is held back between batches. Hot
    n-grams, dealt over several tasks by their salt, are all kept.
    """
    last, last_sent = None, False
    for batch in batches:
        gram, salt, node = (batch.column(i).to_numpy() for i in range(3))
        if last is not None:
            gram, salt, node = (np.concatenate([[a], b]) for a, b in zip(last, (gram, salt, node)))
        new = np.ones(len(gram), bool)
        new[1:] = (gram[1:] != gram[:-1]) | (node[1:] != node[:-1])
        at = np.flatnonzero(new)
        gram, salt, node = gram[at], salt[at], node[at]
        same = gram[1:] == gram[:-1]
        sent = salt > 0
        sent[1:] |= same
        sent[:-1] |= same
        carried = last_sent
        last, last_sent = (gram[-1], salt[-1], node[-1]), bool(sent[-1]) or (carried and len(gram) == 1)
        if carried:
            sent[0] = False
        if sent.any():
            yield pa.RecordBatch.from_arrays([pa.array(gram[sent]), pa.array(node[sent])], names=["gram", "node"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, members) of every text with words; a task sends equal sets that follow each other once."""
    last = None
    for batch in batches:
        sets = []
        for shingles in shingle_sets(batch.column(1)):
            if len(shingles) and (last is None or not np.array_equal(last, shingles)):
                sets.append(shingles)
                last = shingles
        yield pa.RecordBatch.from_arrays([pa.array([_node(s) for s in sets], pa.int64()),
                                          pa.array([s.tobytes() for s in sets], pa.binary())],
                                         names=["node", "members"])


def _overlap_enough(x: np.ndarray, y: np.ndarray) -> bool:
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    overlap = int((both[1:] == both[:-1]).sum())
    return PART * overlap >= SHARE * (len(x) + len(y) - overlap)


def _exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose sorted member arrays overlap enough.

    Rows (place, node, stays, partners, members) come sorted by place, those that
    stay first. Each set is compared with its partners, which came before it; only
    one place's staying sets are held.
    """
    here, sets = None, {}
    for batch in batches:
        linked = []
        for place, node, stays, partners, members in zip(*(column.to_pylist() for column in batch.columns)):
            if place != here:
                here, sets = place, {}
            own = np.frombuffer(members, np.uint64)
            linked += [sorted((node, partner)) for partner in partners if _overlap_enough(own, sets[partner])]
            if stays:
                sets[node] = own
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in linked], pa.int64()) for i in range(2)],
                                         names=["a", "b"])


def _differing(a: str, b: str) -> Column:
    """In how many bits two signatures differ."""
    return sum(F.bit_count(F.get(f"{a}.signature", F.lit(i)).bitwiseXOR(F.get(f"{b}.signature", F.lit(i))))
               for i in range(SIGNATURE_WORDS))


def _may_link(a: str, b: str) -> Column:
    """Whether sizes and signatures allow a link.

    Common members flip the same bits of both signatures. So each bit that
    differs stands for at least one member that only one of the sets has, and
    the count of such bits bounds the overlap from above. The bound depends on
    how much two sets differ, not on their sizes, so large sets don't fill it.
    """
    differing = _differing(a, b)
    sizes = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    # overlap <= (sizes - differing) / 2 and union = sizes - overlap
    return PART * (sizes - differing) >= SHARE * (sizes + differing)


def components(links: DataFrame) -> DataFrame:
    """(node, label): the smallest node reachable from each end of the links (a, b).

    Every round takes the smallest label among neighbours and then the label's
    own label, so long chains shorten quickly.
    """
    both = keep(links.select("a", "b").union(links.select("b", "a")).distinct())
    state = keep(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
                 .withColumn("label", F.least("node", "label")))
    while True:
        near = (both.join(state.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        moved = (state.join(near, "node", "left")
                 .select("node", F.col("label").alias("old"), F.least("label", "near").alias("label")))
        up = state.select(F.col("node").alias("label"), F.col("label").alias("up"))
        after = keep(moved.join(up, "label", "left")
                     .select("node", "old", F.least("label", "up").alias("label")))
        state = after.select("node", "label")
        if after.where(F.col("old") != F.col("label")).isEmpty():
            return state


def _between(links: DataFrame, labels: DataFrame) -> DataFrame:
    """The components (a, b) that further links join, each pair once, by their ``labels`` (node, label).

    A node without a label stands for itself.
    """
    for end in ("a", "b"):
        links = (links.join(labels.select(F.col("node").alias(end), "label"), end, "left")
                 .withColumn(end, F.coalesce("label", end)).drop("label"))
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _meetings(pairs: DataFrame) -> DataFrame:
    """Where the sets of the pairs (a, b, n_a, n_b) meet: (place, node, stays, partners).

    A set travels once to each of its places instead of once for each pair. Sets
    are grouped by the smallest set that at most two pairs lead to, so near copies
    share a place; large groups are dealt over places of bounded size. Of two sets
    in different places, the one with more pairs travels: few sets have many.
    """
    both = pairs.select("a", "b", "n_a").union(
        pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("n_b").alias("n_a")))
    near = both.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("b"), F.least("a", "least").alias("least"))
    named = keep(both.join(near, "b").groupBy("a").agg(F.min("least").alias("name"), F.min("n_a").alias("n"),
                                                       F.count("*").alias("pairs")))
    sizes = named.groupBy("name").agg(F.greatest(F.ceil(F.sum("n") / BLOCK_MEMBERS),
                                                 F.ceil(F.count("*") / BLOCK)).alias("blocks"))
    place = F.xxhash64("name", F.pmod(F.xxhash64("a"), F.col("blocks")))
    homes = keep(named.join(sizes, "name").select(F.col("a").alias("node"), "pairs", place.alias("place")))
    # within a place, the smaller set comes first
    a_stays = (F.col("x.place") == F.col("y.place")) | (F.col("x.pairs") <= F.col("y.pairs"))
    met = (pairs.join(homes.alias("x"), F.col("a") == F.col("x.node")).join(homes.alias("y"), F.col("b") == F.col("y.node"))
           .select(F.when(a_stays, F.struct("x.place", F.col("a").alias("host"), F.col("b").alias("guest")))
                   .otherwise(F.struct("y.place", F.col("b").alias("host"), F.col("a").alias("guest"))).alias("m"))
           .select("m.*"))
    return (met.select("place", F.col("host").alias("node"), F.lit(True).alias("stays"), F.lit(None).cast("long").alias("partner"))
            .union(met.select("place", "guest", F.lit(False), "host"))
            .groupBy("place", "node").agg(F.max("stays").alias("stays"), F.collect_list("partner").alias("partners")))


def _links(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) that link: first by size and signature, then exactly.

    Only documents of pairs that pass the bounds are read again for their n-grams.
    """
    possible = keep(pairs.join(nodes.alias("x"), F.col("a") == F.col("x.node"))
                    .join(nodes.alias("y"), F.col("b") == F.col("y.node"))
                    .where(_may_link("x", "y"))
                    .select("a", "b", F.col("x.n_shingles").alias("n_a"), F.col("y.n_shingles").alias("n_b"),
                            F.array("x.first_id", "y.first_id").alias("ids")))
    wanted = keep(possible.select(F.explode("ids").alias("key")).distinct())
    if (count := wanted.count()) <= MOST_KEYS:
        key = F.coalesce("doc_id", F.lit(0).cast("long"))
        read = texts.where(bloom_filter(wanted.select(F.coalesce("key", F.lit(0).cast("long")).alias("key")),
                                        count).passes(key))
    else:
        read = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("key")), "left_semi")
    meetings = keep(_meetings(possible))
    # the sets are by far the largest rows here, so they are not shuffled for this join where it can be avoided
    meetings = F.broadcast(meetings) if possible.count() <= MOST_PAIRS else meetings
    met = (read.mapInArrow(_sets, "node long, members binary").join(meetings, "node")
           .select("place", "node", "stays", "partners", "members")
           .repartition("place").sortWithinPartitions("place", F.desc("stays"), "node"))
    return keep(met.mapInArrow(_exact, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Set size and component of every document: (doc_id, n_shingles, component_id).

    A document without words, empty or NULL links with nothing and is its own
    component. Repeated rows stay, each with its result; other columns of
    ``docs`` are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    described = keep(texts.mapInArrow(
        _describe, "doc_id long, n_shingles long, node long, signature array<long>, "
                   "grams array<long>, counts array<long>, is_document boolean"))
    documents = described.where("is_document").select("doc_id", "n_shingles", "node", "signature")
    levels = spark.sparkContext.broadcast(_levels(described))

    # one row per distinct set, with its smallest document
    nodes = keep(documents.where("node is not null")
                 .groupBy("node").agg(F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n_shingles"),
                                      F.min("signature").alias("signature"))
                 .withColumn("band", F.floor(F.log(F.col("n_shingles").cast("double"))
                                             / float(np.log(PART / SHARE))).cast("int")))
    shared = keep(texts.select("text").mapInArrow(_prefixes(levels), "gram long, salt short, node long")
                  .repartition("gram", "salt").sortWithinPartitions("gram", "salt", "node")
                  .mapInArrow(_shared, "gram long, node long"))
    # n-grams with the same sets would make the same pairs, so one of them stands for all
    order = F.xxhash64("node", F.pmod("gram", F.lit(LEADS)))
    width = (shared.groupBy("gram").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("sets"),
                                        F.min_by("node", order).alias("lead"))
             .where("n > 1").groupBy("n", "sets").agg(F.min(F.struct("gram", "lead")).alias("x"))
             .select("x.gram", "n", "x.lead"))
    tiled = keep(shared.join(width, "gram"))
    small = tiled.where(F.col("n") <= SMALL_TILE).select("gram", "node")
    large = tiled.where(F.col("n") > SMALL_TILE)
    first = keep(_narrow_pairs(small, nodes).union(_lead_pairs(large, nodes)).distinct())
    labels = components(_links(first, nodes, texts))
    rest = _pairs_apart(large.select("gram", "node"), labels, nodes)
    more = _links(rest.join(first, ["a", "b"], "left_anti"), nodes, texts)

    merged = components(_between(more, labels)).select(F.col("node").alias("label"), F.col("label").alias("merged"))
    joined = (nodes.select("node", "first_id").join(labels, "node", "left")
              .withColumn("label", F.coalesce("label", "node")).join(merged, "label", "left")
              .withColumn("label", F.coalesce("merged", "label")))
    smallest = joined.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = joined.join(smallest, "label").select("node", "component_id")
    with_words = documents.where("node is not null").join(named, "node")
    without = documents.where("node is null").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return with_words.select(*columns).union(without.select(*columns))


def _lead_pairs(large: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of each set with two leads of its wide n-grams: the one most like it and one that many sets share.

    One link joins a component, so a large group of near copies needs about two pairs a set.
    Sets that these pairs leave apart are compared in full later.
    """
    met = (large.where("node != lead").select(F.col("node").alias("own"), "lead").distinct()
           .join(nodes.alias("x"), F.col("own") == F.col("x.node")).join(nodes.alias("y"), F.col("lead") == F.col("y.node"))
           .where(_may_link("x", "y")))
    unlike = _differing("x", "y") / (F.col("x.n_shingles") + F.col("y.n_shingles"))
    chosen = met.groupBy("own").agg(F.min(F.struct(unlike.alias("by"), "lead"))["lead"].alias("nearest"),
                                    F.min(F.struct(F.xxhash64("lead").alias("by"), "lead"))["lead"].alias("common"))
    return chosen.select("own", F.explode(F.array("nearest", "common")).alias("lead")).select(
        F.least("own", "lead").alias("a"), F.greatest("own", "lead").alias("b"))


def _pairs_apart(large: DataFrame, labels: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of sets that share a wide n-gram but lie in different components.

    Per n-gram, the sets outside its largest component meet all others. Near copies
    share many n-grams and would meet as often. So a set that would meet a
    component's members more often than there are members meets each of them once.
    """
    apart = (large.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    main = (apart.groupBy("gram", "label").agg(F.count("*").alias("n"))
            .groupBy("gram").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.max("n").alias("n_main"),
                                 F.count("*").alias("labels"))
            .where("labels > 1").drop("labels"))
    apart = keep(apart.join(main, "gram"))
    inside = apart.where("label = main").select("main", "node").distinct()
    members = inside.groupBy("main").agg(F.count("*").alias("members"))
    outside = apart.where("label != main")
    meetings = keep(outside.groupBy("node", "main").agg(F.sum("n_main").alias("meetings")).join(members, "main")
                    .select("node", "main", "members", (F.col("meetings") > F.col("members")).alias("once")))

    # members are dealt over blocks, so that a large component isn't met in one task
    blocks = F.ceil(F.col("members") / BLOCK)
    block = F.pmod(F.xxhash64("node"), blocks)
    once = _tile_pairs(
        meetings.where("once").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .join(nodes, "node"),
        inside.join(members, "main").withColumn("block", block).join(nodes, "node"), keys=["main", "block"])
    outside = outside.join(nodes, "node")
    by_gram = _tile_pairs(outside.join(meetings.where("not once").select("node", "main"), ["node", "main"]),
                          apart.where("label = main").join(nodes, "node"))
    others = _tile_pairs(outside, outside, (F.col("l.node") < F.col("r.node")) & (F.col("l.label") != F.col("r.label")))
    return once.union(by_gram).union(others).distinct()


def _narrow_pairs(small: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets that share a narrow n-gram and whose sizes and signatures allow a link.

    So few sets need no bands: the n-gram is one tile. Both sides of the join
    are then the same rows, which are shuffled once.
    """
    tasks = int(small.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = small.join(nodes.select("node", "n_shingles", "signature"), "node").repartition(tasks, "gram")
    met = (F.col("l.gram") == F.col("r.gram")) & (F.col("l.node") < F.col("r.node")) & _sizes_allow("l", "r")
    return placed.alias("l").join(placed.alias("r"), met & _may_link("l", "r")).select(
        F.col("l.node").alias("a"), F.col("r.node").alias("b"))


def _sizes_allow(a: str, b: str) -> Column:
    """Whether the smaller set is large enough to be linked with the other."""
    sizes = f"{a}.n_shingles", f"{b}.n_shingles"
    return PART * F.least(*sizes) >= SHARE * F.greatest(*sizes)


def _tile_pairs(left: DataFrame, right: DataFrame, condition: Column | None = None,
                keys: Sequence[str] = ("gram",)) -> DataFrame:
    """Pairs (a, b) of sets with equal keys whose sizes and signatures allow a link.

    Sizes of linked sets lie in the same or in neighbouring bands, so each right
    row is placed in its band and in the two beside it.
    """
    placed = right.withColumn("tile", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)))
    met = F.col("l.band") == F.col("r.tile")
    for key in keys:
        met &= F.col(f"l.{key}") == F.col(f"r.{key}")
    if condition is not None:
        met &= condition
    met &= _sizes_allow("l", "r")
    # few bytes make many pairs here, so the tasks are fixed in number instead of merged by size
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, placed = left.repartition(tasks, *keys, "band"), placed.repartition(tasks, *keys, "tile")
    return left.alias("l").join(placed.alias("r"), met & _may_link("l", "r")).select(
        F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set size and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
