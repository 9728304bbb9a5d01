"""Repeated strings against a plain search over small made-up texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from cinelake.llm import repeats

SCHEMA = "doc_id long, text string, doc string, first long, places string"


def _noise(seed: int, letters: int) -> str:
    return "".join(np.random.default_rng(seed).choice(list("abcdefg é"), letters))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: quotes of many lengths, copies, edits, one letter over and over, NULL and repeated rows."""
    passage, long = _noise(1, 900), _noise(2, 60_000)
    edited = list(passage * 3)
    edited[1300] = "X"
    return [None, "", "short", passage, passage, "".join(edited), _noise(3, 50) + passage[100:480] + _noise(4, 70),
            _noise(5, 50) + passage[200:700] + "!" + passage[10:420], long, long[:30_000] + "-" + long[30_000:],
            "a" * 5_000, "ab" * 400, passage[:398] + "ÿ", _noise(6, 399), _noise(7, 2_000)]


def _plain(texts: list[str | None]) -> list[tuple[int, list[list[int]], bytes]]:
    size, raw = repeats.WINDOW, [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + size] for t in raw for i in range(len(t) - size + 1))
    out = []
    for text in raw:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - size + 1):
            if seen[text[i:i + size]] > 1:
                gone[i:i + size] = True
        edges = np.flatnonzero(np.diff(gone, prepend=False))
        out.append((len(text), edges.reshape(-1, 2).tolist(),
                    np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()))
    return out


def test_every_repeated_byte_goes_and_no_other(spark, texts, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET", 40)
    rows = [(i, t, "x", 1, None) for i, t in enumerate(texts)]
    # the last text comes as a repeated row, and once more without an id
    rows += [rows[-1], (None, texts[-1], None, None, None), (None, None, None, None, None)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = [(row[0], *found) for row, found in zip(rows, _plain([row[1] for row in rows]))]
    found = [(r.doc_id, r.n_bytes, r.removed, bytes(r.kept)) for r in got]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_texts_are_looked_at_in_segments(monkeypatch):
    text = np.frombuffer(_noise(8, 5_000).encode(), np.uint8)
    monkeypatch.setattr(repeats, "_SEGMENT", 700)
    blocks = repeats.first_blocks(text)
    starts = [first + i for first, count, _ in blocks.tolist() for i in range(count)]
    assert starts == list(range(len(text) - repeats.WINDOW + 1))
    small = repeats.divide(blocks, 16)
    assert [first + i for first, count, _ in small.tolist() for i in range(count)] == starts


def test_multikey_order_sorts_ties_by_later_columns():
    tokens = np.random.default_rng(9).integers(-3, 3, (20_000, 3))
    tokens[:9_000, 0] = 1
    order = repeats.multikey_order(tokens)
    assert sorted(order.tolist()) == list(range(len(tokens)))
    assert (tokens[order] == tokens[np.lexsort(tokens.T[::-1])]).all()
