"""Texts that are long or broken in ways that once took very long, and small odd cases. All texts are made up."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from cinelake.llm import language, mixing, pages, pii, toxicity

LONG = {
    "unclosed elements": "<div>" * 100_000 + "text",
    "unclosed parts": "<div class='sidebar'>" * 50_000 + "text",
    "stray ends": "<div>" * 30_000 + "</p></section>" * 30_000 + "text",
    "tags without an end": "<p>text</p>" + "<a" * 400_000,
    "open comments": "<p>text</p>" + "<!- " * 300_000,
}


@pytest.mark.parametrize("name", LONG)
def test_pages_take_time_in_proportion(name):
    began = time.process_time()
    assert pages.main_text(LONG[name]).startswith("text")
    assert time.process_time() - began < 10


def test_nothing_of_an_article_is_dropped():
    body = "The river runs past the old mill. " * 30
    page = f"<body><ul><li><a>Home</a></li></ul><div><h1>Title</h1><p>Lead.</p><div class='rest'><p>{body}</p></div></div></body>"
    assert pages.main_text(page) == f"Title\nLead.\n{body.strip()}"
    # the host's path holds next to nothing of this page
    other = f"<body><div class='story'>See also</div><section><p>{body}</p></section></body>"
    assert body.strip() in pages.main_text(other, "body>div.story")
    assert pages.main_text("<p>text</p><!-- never > closed <p>x") == "text"
    assert pages.main_text("<p>text</p><script>if (a > b) c") == "text"


def test_extract_keeps_every_row(spark):
    html = "<article><p>One</p></article>"
    rows = [(1, "http://a.com/x", html, "x"), (1, "http://a.com/x", html, "x"), (2, None, None, None), (None, "http://a.com/", "", "y")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, path string")
    found = [tuple(r) for r in pages.extract(frame).collect()]
    assert sorted(found, key=str) == sorted(
        [(1, "http://a.com/x", "One", 3)] * 2 + [(2, None, "", 0), (None, "http://a.com/", "", 0)], key=str)
    assert pages.extract(frame.limit(0)).collect() == []


def test_personal_data_patterns_read_long_runs_once():
    began = time.process_time()
    assert pii.pattern_spans("1.2.3." + "0" * 5_000) == [pii.Span("ip", 0, 5_006)]
    assert pii.pattern_spans("7" * 300_000) == []
    assert pii._ADDRESS.search("a" * 100_000 + " @ ") is None
    assert [s.kind for s in pii.pattern_spans("1.2.3.4.5.6.7.8 and 999.1.1.1")] == ["ip", "ip"]
    assert time.process_time() - began < 5


def test_numerals_are_no_language(spark):
    rows = [("the river runs", "en"), ("der Fluss fließt", "de"), ("½", None), ("² ①", None)]
    frame = spark.createDataFrame(rows, "text string, lang string")
    found = {r.text: r.lang_pred for r in language.identify(frame, language.train(frame)).collect()}
    assert found["½"] == found["² ①"] == "und" and found["the river runs"] == "en"


def test_mixture_ignores_columns_named_like_its_own(spark, monkeypatch):
    frame = spark.range(60).select(F.col("id").alias("doc_id"), F.lit("a few words").alias("text"),
                                   F.when(F.col("id") % 3 > 0, F.lit("s")).alias("source"),
                                   *[F.lit(1).alias(c) for c in ("amount", "whole", "until", "left", "tokens", "place")])
    mixed = sorted(map(tuple, mixing.mix(frame).collect()))
    assert {r[:9] for r in mixed} <= set(map(tuple, frame.collect()))
    monkeypatch.setattr(mixing, "MOST_SOURCES", 0)
    assert sorted(map(tuple, mixing.mix(frame).collect())) == mixed


def test_toxicity_learns_from_labels_alone(spark):
    texts = [(i, f"calm river {i % 7}" if i % 2 else f"vile filth {i % 7}", 5) for i in range(400)]
    docs = spark.createDataFrame([*texts, texts[0], (None, None, None)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([*((i, int(i % 2 == 0)) for i in range(300)), (None, 1), (7_000, 1)], "doc_id long, toxic int")
    found = toxicity.grade(docs, toxicity.train(docs, labels)).collect()
    assert len(found) == 402 and all(r.toxic == (r.doc_id is not None and r.doc_id % 2 == 0) for r in found)
    assert not any(r.toxic for r in toxicity.grade(docs, toxicity.train(docs, labels.limit(0))).collect())
