"""Word n-grams of texts, which are split and hashed many at a time. The texts are made up."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa
import xxhash

from cinelake.llm import ngram_join

TEXTS = [None, "", " \n\t", "One", " one two\x0bTHREE ", "É é   z", "a b c d e", "A b c d e a b c d e f", "a " * 40]


def _ngrams(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sets_overlap_as_word_ngrams_do():
    # a slice, so that the array doesn't begin with its buffers
    texts = pa.array(["before", *[t and t.encode() for t in TEXTS]], pa.binary()).slice(1)
    found, expected = [set(s.tolist()) for s in ngram_join.shingle_sets(texts)], [_ngrams(t) for t in TEXTS]
    assert [[len(x & y) for y in found] for x in found] == [[len(x & y) for y in expected] for x in expected]


def test_each_distinct_word_is_hashed_once(monkeypatch):
    hashed = []
    monkeypatch.setattr(ngram_join, "xxhash", SimpleNamespace(
        xxh3_64_intdigest=lambda word: hashed.append(word) or xxhash.xxh3_64_intdigest(word)))
    text = " ".join(f"word{i}" for i in range(1000)).encode()
    assert [len(s) for s in ngram_join.shingle_sets(pa.array([text] * 50, pa.binary()))] == [996] * 50
    assert len(hashed) == 1000


def test_near_copies_meet_two_leads_each(spark, monkeypatch):
    # made-up texts of 400 words; every copy has one word of its own
    words = [f"w{i}" for i in range(400)]
    texts = [(i, " ".join([*words[:5 * i], f"own{i}", *words[5 * i + 1:]])) for i in range(60)]
    monkeypatch.setattr(ngram_join, "SMALL_TILE", 1)
    compared, links = [], ngram_join._links
    monkeypatch.setattr(ngram_join, "_links", lambda pairs, *rest: compared.append(pairs.count()) or links(pairs, *rest))
    found = ngram_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {row.component_id for row in found} == {0}
    assert sum(compared) <= 2 * len(texts)
