"""Personal data in text: fixed patterns, and a semi-Markov random field for what they miss.

The patterns find e-mail addresses, IP addresses, card and phone numbers. A
semi-Markov conditional random field then reads the neighbourhood of every
digit, ``@`` or spelled-out address. It scores whole candidate segments of a few words, by features of the
segment as a whole, and dynamic programming picks the best joint choice of
boundaries and types. It learns from the patterns' own finds and from rewritten
forms of them: numbers without ``+`` or with other separators, spelled-out
addresses. Spans of the patterns always stay; the field only adds to them.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.text import read_table


class Span(NamedTuple):
    """Code points [start, end) of a text that hold data of one kind."""

    kind: str
    start: int
    end: int


# A number begins where its digits do, so a long run of digits is read once.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
KINDS = [*PATTERNS, "secret"]
_ORDER = {kind: i for i, kind in enumerate(KINDS)}
_DIGIT = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn checksum."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(part) <= 3 and int(part or "0") <= 255 for part in (p.lstrip("0") for p in found.split(".")))
    digits = "".join(_DIGIT.findall(found))
    return 16 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches of each pattern that pass its check."""
    spans = []
    if "@" in text:
        spans += [Span("email", *m.span()) for m in _emails(text)]
    if _DIGIT.search(text):
        for kind in ("ip", "card", "phone"):
            if kind != "phone" or "+" in text:
                spans += [Span(kind, *m.span()) for m in PATTERNS[kind].finditer(text) if _valid(kind, m[0])]
    return spans


_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _emails(text: str) -> Iterator[re.Match]:
    """The e-mail pattern's matches, found from each ``@``: the text between is never scanned twice."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = PATTERNS["email"].match(text, start) if start < at else None
        if match:
            yield match
            done = match.end()
        at = text.find("@", max(at + 1, done))


# --- segments and their features ------------------------------------------------------------

_WORD = re.compile(r"\S+")
# A digit, an @, or an "at" that a host follows: "at example.com", "[at] example [dot] com".
# No part of a host name is longer than 63 characters.
_TRIGGER = re.compile(
    r"[0-9@Aa](?:(?<=[0-9@])|(?<![^\W_].)(?=([Tt]\W{1,3}[\w-]{1,63}+(?:\.|\s\.\s|\W{1,3}[Dd][Oo][Tt]\W{1,3})[^\W\d_])))")
_DOT = r"(?:\.|\s\.\s|\W{1,3}dot\W{1,3})"
_ADDRESS = re.compile(rf"(?i)(?<![\w%+-])[\w%+-]+(?:{_DOT}[\w%+-]+){{0,3}}(?:@|\W{{1,3}}at\W{{1,3}})[\w-]+(?:{_DOT}[\w-]+)+")
_GOES_ON = re.compile(rf"(?i)[\])}}>]?{_DOT}\w")
# Words before an "at" that tells where a site is.
_SITE = re.compile(r"(?i)\b(available|found|find|look|looking|see|read|more|online|us|it|them|is|are|was|were|here|site|website|"
                   r"page|blog|shop|hosted|published|posted|and|or)\s+at\s")
_EDGE = "\"'!?,;:.*$&%#|<>(){}[]"
LONGEST_SEGMENT = 8
CONTEXT = 40
_CUES = re.compile(r"(?i)\b(phone|tel|call|mobile|fax|mail|contact|card|visa|ip|host|token|key|secret|password)\b\W*$")


def _trim(text: str, start: int, end: int) -> tuple[int, int]:
    """A segment without the marks around it; an opening bracket or plus of a number stays."""
    while start < end and text[start] in _EDGE and not (text[start] == "(" and ")" in text[start:end]):
        start += 1
    while end > start and text[end - 1] in _EDGE:
        end -= 1
    return start, end


def _number_band(n: int) -> str:
    return str(n) if n < 8 else "8-9" if n < 10 else "10-15" if n < 16 else "16-19" if n < 20 else "20+"


def segment_features(text: str, start: int, end: int, words: int) -> list[str]:
    """Features of one whole candidate segment."""
    part = text[start:end]
    digits = "".join(_DIGIT.findall(part))
    letters = sum(map(str.isalpha, part))
    others = "".join(sorted({c for c in part if not c.isalnum() and not c.isspace()}))
    shape = re.sub(r"(?:[.]a)+", ".a", re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", part)))
    features = [f"digits={_number_band(len(digits))}", f"words={words}", f"marks={others[:6]}",
                f"letters={min(letters, 3)}:{_number_band(len(digits))}"]
    if len(shape) <= 16:
        features.append(f"shape={shape}")
    if 16 <= len(digits) <= 19 and not letters:
        features.append(f"luhn={luhn(digits)}")
    if "@" in part or re.search(r"(?i)\bat\b", part):
        whole = _ADDRESS.fullmatch(part) and not _GOES_ON.match(text, end)
        features.append(f"address={'site' if _SITE.search(part) else 'whole' if whole else bool(_ADDRESS.search(part))}")
    if re.fullmatch(r"[0-9]{1,3}([.][0-9]{1,3}){3}", part):
        features.append("octets")
    if re.fullmatch(r"[0-9A-Za-z_+/=-]{20,}", part) and digits and letters:
        features.append("opaque")
    if cue := _CUES.search(text[max(0, start - 12):start]):
        features.append(f"cue={cue[1].lower()}")
    return features


def _zones(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words around digits, ``@`` and spelled-out addresses; text elsewhere can't hold a segment of interest."""
    zone_end, zone_start = -1, 0
    for found in _TRIGGER.finditer(text):
        if found.start() > zone_end:
            if zone_end >= 0:
                yield _words(text, zone_start, zone_end)
            zone_start = max(zone_end, found.start() - CONTEXT, 0)
        zone_end = max(zone_end, min(len(text), max(found.end(), found.end(1)) + CONTEXT))
    if zone_end >= 0:
        yield _words(text, zone_start, zone_end)


def _words(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The zone's words, completed at both ends."""
    while start > 0 and not text[start - 1].isspace():
        start -= 1
    while end < len(text) and not text[end].isspace():
        end += 1
    return [m.span() for m in _WORD.finditer(text, start, end)]


def _segments(text: str, words: list[tuple[int, int]]) -> list[list[tuple[int, int, int, list[str]]]]:
    """For each end word, the candidate segments: (first word, start, end, features)."""
    at = [found.start() for found in _TRIGGER.finditer(text, words[0][0], words[-1][1])] if words else []
    triggered = [bisect_left(at, start) < bisect_left(at, end) for start, end in words]
    out = []
    for last in range(len(words)):
        here = []
        for first in range(last, max(-1, last - LONGEST_SEGMENT), -1):
            if any(triggered[first:last + 1]):
                start, end = _trim(text, words[first][0], words[last][1])
                if start < end:
                    here.append((first, start, end, segment_features(text, start, end, last - first + 1)))
        out.append(here)
    return out


class SpanField:
    """Weights per (kind, feature) of a semi-Markov conditional random field."""

    def __init__(self, weights: dict[tuple[str, str], float] | None = None):
        self.weights: dict[tuple[str, str], float] = defaultdict(float, weights or {})

    def score(self, kind: str, features: Iterable[str]) -> float:
        return self.weights.get((kind, "bias"), 0.0) + sum(self.weights.get((kind, f), 0.0) for f in features)

    def best(self, text: str, words: list[tuple[int, int]]) -> list[Span]:
        """The best joint choice of segments and kinds in a zone (Viterbi over segment ends)."""
        top, back = [0.0], [None]
        for last, candidates in enumerate(_segments(text, words)):
            choice = (top[last], None)
            for first, start, end, features in candidates:
                for kind in KINDS:
                    value = top[first] + self.score(kind, features)
                    if value > choice[0]:
                        choice = (value, (first, Span(kind, start, end)))
            top.append(choice[0])
            back.append(choice[1])
        spans, at = [], len(words)
        while at:
            if back[at]:
                spans.append(back[at][1])
                at = back[at][0]
            else:
                at -= 1
        return spans[::-1]

    def learn(self, zones: list[list], truth: list[Span], rate: float) -> None:
        """One gradient step on the log-likelihood of the true segmentation.

        ``zones`` holds the candidate segments of each zone of the text.
        """
        true = {(s.start, s.end): s.kind for s in truth}
        for candidates in zones:
            n = len(candidates)
            scored = [[(first, start, end, f, [self.score(k, f) for k in KINDS]) for first, start, end, f in c]
                      for c in candidates]
            ahead, behind = [0.0] + [-math.inf] * n, [-math.inf] * n + [0.0]
            for last in range(n):
                ahead[last + 1] = _log_sum([ahead[last]] + [ahead[s[0]] + x for s in scored[last] for x in s[4]])
            for first in range(n - 1, -1, -1):
                behind[first] = _log_sum([behind[first + 1]] + [
                    behind[last + 1] + x for last in range(first, min(n, first + LONGEST_SEGMENT))
                    for s in scored[last] if s[0] == first for x in s[4]])
            seen = set()
            for last in range(n):
                for first, start, end, features, values in scored[last]:
                    for kind, value in zip(KINDS, values):
                        gold = true.get((start, end)) == kind and (start, end) not in seen
                        step = gold - math.exp(min(0.0, ahead[first] + value + behind[last + 1] - ahead[n]))
                        if abs(step) > 1e-3:
                            for feature in ("bias", *features):
                                self.weights[kind, feature] += rate * step
                    if (start, end) in true:
                        seen.add((start, end))


def _log_sum(values: list[float]) -> float:
    most = max(values)
    return most if most == -math.inf else most + math.log(sum(math.exp(v - most) for v in values))


# --- training -------------------------------------------------------------------------------

# Texts drawn for training: those that seem to hold personal data, and others with numbers.
TRAINING_DOCUMENTS, PLAIN_DOCUMENTS = 1_500, 500
# Examples drawn from one text, with and without personal data, and from all texts.
EXAMPLES_EACH, MOST_EXAMPLES = 8, 8_000
_SEEMS_PERSONAL = (
    r"[A-Za-z0-9._%+-]@[A-Za-z0-9-]+[.]|[0-9][.][0-9]+[.][0-9]+[.][0-9]|[0-9](?:[ -]?[0-9]){15}"
    r"|[+][0-9](?:[ ().-]*[0-9]){7}|(?i:token|key|secret|password)\s*[=:]")


def _rewritten(kind: str, found: str, turn: int) -> str:
    """Another usual way to write a find of the patterns."""
    digits = "".join(_DIGIT.findall(found))
    if kind == "email":
        name, host = found.split("@", 1)
        if turn % 2:
            name = re.sub(r"[.]?[0-9]+", "", name) or name
        if turn % 4 > 1 and (plain := re.match(r"[A-Za-z]{2,}", name)):
            name, host = plain[0], re.sub(r"(?<=[a-z])[0-9]+", "", host)
        return (f"{name} at {host}", f"{name} [at] {host.replace('.', ' [dot] ')}",
                f"{name} (at) {host}")[turn % 3]
    if kind == "phone" and len(digits) >= 10:
        a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
        return (f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}")[turn % 3]
    if kind == "card":
        return (".".join, "/".join)[turn % 2]([digits[i:i + 4] for i in range(0, len(digits), 4)])
    return found


_SECRET = re.compile(r"(?i)\b(?:token|key|secret|password)\s*[=:]\s*\"?([0-9A-Za-z_+/=-]{20,})")


def training_examples(text: str) -> Iterator[tuple[str, list[Span]]]:
    """Neighbourhoods of a text's finds, as written and rewritten, each with its true spans."""
    spans = pattern_spans(text) + [Span("secret", *m.span(1)) for m in _SECRET.finditer(text)]
    for kind, start, end in spans:
        before, after = text[max(0, start - 40):start], text[end:end + 40]
        if _TRIGGER.search(before + after):
            continue
        turns = range(start + end, start + end + (3 if kind == "email" else 1))
        for found in sorted({text[start:end], *(_rewritten(kind, text[start:end], turn) for turn in turns)}):
            yield before + found + after, [Span(kind, len(before), len(before) + len(found))]
    # numbers that fail a pattern's check, and plain ones, are no personal data
    for found in re.finditer(r"[0-9](?:[ -]?[0-9])*", text):
        near = text[max(0, found.start() - 40):found.end() + 40]
        if not pattern_spans(near) and not _SECRET.search(near):
            yield near, []


def _drawn_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A bounded random choice of each text's examples, from anywhere in it."""
    for batch in batches:
        rows = []
        for text in batch.column(0).to_pylist():
            examples, draw = list(training_examples(text)), np.random.default_rng(zlib.crc32(text.encode()))
            for personal in (True, False):
                some = [e for e in examples if bool(e[1]) == personal]
                for i in sorted(draw.permutation(len(some))[:EXAMPLES_EACH]):
                    rows.append((some[i][0], *(some[i][1][0] if personal else (None, None, None))))
        yield pa.RecordBatch.from_pylist([dict(zip(_EXAMPLE.names, row)) for row in rows], schema=_EXAMPLE)


_EXAMPLE = pa.schema([("text", pa.string()), ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def train(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS, rounds: int = 3) -> SpanField:
    """Fit the field on neighbourhoods of finds in about ``training_documents`` documents.

    These are drawn at random from all rows that seem to hold personal data, and
    ``PLAIN_DOCUMENTS`` more from the others with numbers. Plain numbers in several
    forms and places of sites are added as counter-examples, since a corpus may
    hold none.
    """
    texts = docs.where(F.col("text").rlike("[0-9@]")).select(
        "text", F.col("text").rlike(_SEEMS_PERSONAL).alias("personal"))
    rows = {row.personal: row["count"] for row in texts.groupBy("personal").count().collect()}
    share = F.when(F.col("personal"), training_documents / rows.get(True, 1)).otherwise(PLAIN_DOCUMENTS / rows.get(False, 1))
    drawn = texts.where(F.rand(seed=7) < share).select("text").mapInArrow(
        _drawn_examples, "text string, kind string, start int, end int").collect()
    order = np.random.default_rng(1)
    examples = [(drawn[i].text, [Span(*drawn[i][1:])] if drawn[i].kind else [])
                for i in sorted(order.permutation(len(drawn))[:MOST_EXAMPLES])]
    contexts = [text[:text.index(text[s[0].start:s[0].end])] for text, s in examples[:200] if s] or ["in the year "]
    numbers = ["1984", "3.14", "12,500", "7", "2024-05-17", "10:30", "1999/2000", "42%", "1.2.3", "100 000", "3 4 5"]
    examples += [(context[-40:] + " " + numbers[i % len(numbers)] + " and so on", [])
                 for i, context in enumerate(contexts)]
    sites = ["more is available at example.com", "see us at www.example.org", "look at example.net", "online at example.co.uk"]
    examples += [(f"{context[-40:]} {sites[i % len(sites)]} and so on", []) for i, context in enumerate(contexts[::4])]
    known: dict[tuple[str, ...], tuple[str, ...]] = {}

    def prepare(text: str) -> list[list]:
        """Candidate segments of each zone; those with equal features share them, which takes far less memory."""
        return [[[(first, start, end, known.setdefault(tuple(features), tuple(features)))
                  for first, start, end, features in candidates] for candidates in _segments(text, words)]
                for words in _zones(text)]

    prepared = [(prepare(text), spans) for text, spans in examples]
    field = SpanField()
    for turn in range(rounds):
        for i in order.permutation(len(prepared)):
            field.learn(*prepared[i], rate=0.3 / (1 + turn))
    return SpanField({k: round(v, 4) for k, v in field.weights.items() if abs(v) > 1e-3})


# --- applying it ----------------------------------------------------------------------------

def find_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """(pattern spans, all spans), each by kind and then by start.

    A span that the field adds never overlaps one of the patterns.
    """
    base = pattern_spans(text)
    extra = []
    if _TRIGGER.search(text):
        for words in _zones(text):
            extra += [s for s in field.best(text, words)
                      if all(s.end <= b.start or s.start >= b.end for b in base)]
    key = lambda s: (_ORDER[s.kind], s.start)
    return sorted(base, key=key), sorted(base + extra, key=key)


def listed(spans: Iterable[Span]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """Per document: spans of the patterns, and all spans (doc_id, base, spans).

    NULL text counts as empty; whole texts are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dict(field.weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = SpanField(shared.value)
        for batch in batches:
            found = [find_spans(text or "", known) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([listed(f[i]) for f in found], pa.string()) for i in (0, 1))],
                names=["doc_id", "base", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, base string, spans string")


def redact(docs: DataFrame, field: SpanField) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as ``<EMAIL>``.

    Other columns, and texts without personal data, stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dict(field.weights))

    def clean(text: str | None, known: SpanField) -> str | None:
        if not text or not _TRIGGER.search(text):
            return text
        parts, at = [], 0
        for kind, start, end in sorted(find_spans(text, known)[1], key=lambda s: (s.start, -s.end)):
            if start >= at:
                parts += [text[at:start], f"<{kind.upper()}>"]
            at = max(at, end)
        return "".join(parts) + text[at:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = SpanField(shared.value)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array([clean(t, known) for t in batch.column(at).to_pylist()],
                                                        pa.string()))

    return docs.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = personal_data(docs, train(docs))
    count = lambda kind: F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2("base", 256).alias("base_sha256"), "spans",
                        F.size(F.filter(F.split("spans", ","), lambda span: span != "")).cast("long").alias("n_spans"))
