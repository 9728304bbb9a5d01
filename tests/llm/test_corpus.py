"""Corpus operators against brute-force versions, on small rows that hold odd cases."""

from __future__ import annotations

import itertools
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cinelake.llm import fingerprint, language, mixing, ngram_join, packing, pages, pii, quality, toxicity, urls
from cinelake.llm.tokens import WORD_VOCABULARY, word_encoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, NULLs, blanks, repeated rows and a very long text."""
    words = "the river runs past an old mill where seven boats wait for the morning tide to come".split()
    long = " ".join(words[i * i % len(words)] + str(i % 97) for i in range(30_000))
    base = " ".join(words * 3)
    texts = [base, base, base.replace("seven", "eight", 1), base + " and go", " ".join(words[:4]), " ".join(words[:4]),
             None, "", " \n\t ", long, long + " end", "Die Straße ist nass und der Weg ist weit", "1 2 3", base.upper()]
    rows = [(i, t, "de" if t and "Straße" in t else "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0], (None, "no id here", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_ngram_join_finds_exactly_the_linked_components(docs, empty):
    rows = [(r.doc_id, (r.text or "").encode().lower().split()) for r in docs.collect()]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for _, w in rows]
    label = list(range(len(rows)))
    for _ in rows:
        for a, b in itertools.combinations(range(len(rows)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    smallest = lambda i: min((rows[j][0] for j in range(len(rows)) if label[j] == label[i] and rows[j][0] is not None),
                             default=None)
    expected = sorted(((rows[i][0], len(sets[i]), smallest(i)) for i in range(len(rows))), key=str)
    assert sorted(map(tuple, ngram_join.near_duplicates(docs).collect()), key=str) == expected
    assert ngram_join.near_duplicates(empty).collect() == []


def test_packing_places_every_token_once(docs, empty):
    placed = packing.pack(docs).toPandas().sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id")["length"].sum()
    assert ends.max() <= packing.SEQUENCE
    assert (placed["offset"] == placed.groupby("sequence_id")["length"].cumsum() - placed["length"]).all()
    encode = word_encoder()
    tokens = [len(encode(r.text or "")) // 4 + 1 for r in docs.collect()]
    assert placed["length"].sum() == sum(tokens)
    assert len(ends) <= math.ceil(sum(tokens) / packing.SEQUENCE) + 1
    assert packing.pack(empty).collect() == []


def test_token_ids_equal_the_whole_text_s():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    for text in ["the dogs'. And", "“It is late.”, he said…!", "it's, 'tis' (so-called) x².", "wait—... no’.", "İ. e\u0301. x\u0303. \u0958.",
                 "plain words, and 3.14!"]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(word_encoder()(text), "<u4").tolist() == ids, text


def test_least_squares_matches_a_known_solution():
    a, x = np.array([[1.0, 2, 0], [0, 1, 1], [1, 0, 3], [2, 2, 1]]), np.array([2.0, 0, 1])
    assert np.allclose(packing.nonnegative_least_squares(a, a @ x), x)


def test_quality_measures_equal_plain_counting(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in quality.quality_ledger(docs).collect():
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = {w for w in windows if windows.count(w) > 1} if len(words) < 1000 else None
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        if twice is not None:
            assert row.n_repeat_words == len({i + k for i, w in enumerate(windows) if w in twice for k in range(3)})


def test_alphabetic_words_hold_a_letter_of_any_script(spark):
    texts = [" ".join(str(1000 + i) for i in range(100)), "Straße дом 家 B2 -x- 3.14 … — 77 |"]
    rows = quality.apply_policy(quality.quality_ledger(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "v1").collect()
    numbers, mixed = sorted(rows, key=lambda row: row.doc_id)
    few = 1 << list(quality.rules()).index("few_alphabetic_words")
    assert (numbers.n_alphabetic, numbers.failures, numbers.kept) == (0, few, False)
    assert mixed.n_alphabetic == 5


def test_ablations_count_single_causes(spark):
    bits = {rule: 1 << i for i, rule in enumerate(quality.rules())}
    ledger = spark.createDataFrame([(0,), (bits["symbols"],), (bits["symbols"] | bits["too_short"],)], "failures long")
    found = {r.rule: (r.failing, r.only_this_rule) for r in quality.ablations(ledger, "v1").collect()}
    assert found["symbols"] == (2, 1) and found["too_short"] == (1, 0) and found["shouting"] == (0, 0)


def test_language_of_held_out_texts(spark, small, docs, empty):
    table = spark.read.parquet(f"{small}/documents.parquet")
    judged = language.document_languages(spark, small).where("held_out").join(table, "doc_id")
    assert judged.where("lang = lang_pred").count() >= 0.95 * judged.count()
    model = language.train(docs)
    odd = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()}
    assert [odd[i] for i in (6, 7, 8, 12)] == ["und"] * 4 and odd[11] == "de"
    assert {r.lang_pred for r in language.identify(docs, language.train(empty)).collect()} == {"und"}


def test_a_rare_language_stays_in_the_model(spark):
    common = [(f"the river runs past the old mill and boat {i} waits for the tide", "en") for i in range(3000)]
    rare = [("der Fluss fließt an der alten Mühle vorbei", "de")] * 3
    model = language.train(spark.createDataFrame(common + rare, "text string, lang string"), 20)
    text = spark.createDataFrame([("die alte Mühle an der Straße",)], "text string")
    assert model.languages == ["de", "en"] and language.identify(text, model).first().lang_pred == "de"


def test_clean_documents_without_an_id_of_their_own_survive(spark):
    texts = ["one two three four five six", "red blue green black white grey", "one two three four five six",
             "north south east west up down", "spring summer autumn winter year day"]
    ids = [None, None, 4, 7, 7]
    rows = [(i, t, "en", "s", len(t)) for i, t in zip(ids, texts)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows + rows[3:4], SCHEMA), "")
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(None, texts[1]), (4, texts[0]), (7, texts[3]), (7, texts[4])], key=str)


def test_personal_data_keeps_pattern_spans_and_redacts(spark):
    # made-up addresses and numbers
    text = "mail a.b1@x.example.org or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.256 and 10.0.0.1"
    found = pii.pattern_spans(text)
    assert [(s.kind, text[s.start:s.end]) for s in found] == [
        ("email", "a.b1@x.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in pii.redact(rows, pii.SpanField()).collect()}
    assert clean[1] == "mail <EMAIL> or <PHONE>, card <CARD>, host 10.0.0.256 and <IP>" and clean[2] is None


def test_spelled_out_addresses_are_learned_and_redacted(spark):
    # made-up addresses
    names = "anna bert carl dora emil fred gina hugo".split()
    rows = spark.createDataFrame([(i, f"{'so ' * (i % 7)}please write to {names[i % 8]}.k{i}@mail{i % 5}.example.com about the mill")
                                  for i in range(200)], "doc_id long, text string")
    field = pii.train(rows)
    texts = ["please write to anna at example.com about the mill", "please write to anna [at] example [dot] com about it",
             "we met at home. The page is available at example.com today"]
    found = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in pii.redact(found, field).orderBy("doc_id").collect()] == [
        "please write to <EMAIL> about the mill", "please write to <EMAIL> about it", texts[2]]


def test_training_finds_rare_personal_data_anywhere(spark):
    # made-up addresses, after many rows and far into texts without any
    plain = [("in 1984 the mill made 12 boats " * 3,)] * 3000
    late = [("in 1984 the mill made 12 boats " * 200 + f"{'so ' * (i % 7)}please write to anna.k{i}@mail.example.com now",)
            for i in range(100)]
    field = pii.train(spark.createDataFrame(plain + late, "text string").coalesce(1))
    text = "please write to bert [at] example [dot] com now"
    assert [text[s.start:s.end] for s in pii.find_spans(text, field)[1]] == ["bert [at] example [dot] com"]


@pytest.mark.parametrize("text", ["a@@b.c x@y.z@q.r", "@@@", "a.b@c-d.e.f.", "x@y", "é@a.bc 1@2.3.4"])
def test_email_search_equals_the_pattern(text):
    assert [m.span() for m in pii._emails(text)] == [m.span() for m in pii.PATTERNS["email"].finditer(text)]


def test_mixing_meets_the_budget_and_the_repeat_limit(spark, empty):
    rows = [(i, "w " * 50, None, "big" if i % 10 else f"small{i % 3}", 100) for i in range(3000)]
    frame = spark.createDataFrame(rows, SCHEMA)
    out = mixing.mix(frame, repeats=3.0).groupBy("source").count().collect()
    assert abs(sum(r["count"] for r in out) - 3000) < 30
    assert all(r["count"] <= 3.05 * 100 for r in out if r.source != "big")
    assert mixing.mix(empty).collect() == []


def test_url_rules_and_cascade(spark):
    url = ["https://WWW.example.com/en/a?b", "http://a.example.com/en/", "http://x.net/fr/1", "http://y.casino.org/a",
           "http://plain.org", None, "no scheme", "http://com"]
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(
        spark.createDataFrame(list(enumerate(url)), "page_id int, url string")).collect()}
    assert rows[0] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert rows[1][2:] == ("example.com/en/", "block") and rows[2][2:] == ("net/fr/", "block")
    assert rows[3] == ("y.casino.org", "/a", None, "block") and rows[4] == ("plain.org", "", None, "allow")
    assert rows[5] == rows[6] == ("", "", None, "allow") and rows[7] == ("com", "", None, "allow")
    keys = spark.range(5000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    filters = urls.filter_cascade(keys)
    assert keys.where(urls.is_listed(filters, F.col("key")) != F.col("listed")).isEmpty()


def test_hosts_on_a_given_list_are_blocked_with_their_subdomains(spark):
    listed = spark.createDataFrame([("bad.org",), ("Bad.org",), ("a.good.org",), ("",), (None,)], "host string")
    hosts = ["bad.org", "www.bad.org", "notbad.org", "a.good.org", "good.org", "bad.org.uk", "casino.org", "bad.org"]
    pages = spark.createDataFrame([(i, f"http://{host}/x", "made up") for i, host in enumerate(hosts)] + [(9, None, None)],
                                  "page_id int, url string, listed string")
    blocked = {r.page_id for r in urls.judge(pages, [], blocked_hosts=listed).collect() if r.verdict == "block"}
    assert blocked == {0, 1, 3, 6, 7}
    assert urls.judge(pages.limit(0), [], blocked_hosts=listed).collect() == []


def test_fingerprints_of_equal_and_edited_texts(docs, empty):
    rows = fingerprint.edited_fingerprints(docs).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[0].fingerprint == by_id[1].fingerprint and by_id[4].fingerprint == by_id[5].fingerprint
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    assert fingerprint.edited_fingerprints(empty).collect() == []


def test_main_text_of_a_made_up_page():
    html = ("<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a>Menu</a></nav><div class='ad'>Buy"
            "</div><article><h1>Title &amp; more</h1><p>One<br>two <b>three<p>1 &lt; 2</p><div class=comments>Nice!</div>"
            "</article><footer>F</footer>")
    assert pages.main_text(html) == "Title & more\nOne two three\n1 < 2"
    assert pages.main_text("") == "" and pages.main_text("plain") == "plain"


@pytest.mark.parametrize("name", ["content has-sidebar", "no-sidebar", "share comments"])
def test_main_text_inside_a_wrapper_named_like_a_side_part(name):
    around = "<div class='sidebar'><p>Other news of the week</p></div><div id='comments'><p>" + "Nice! " * 40 + "</p></div>"
    for tag in ("article", "main") if "comments" in name else ("article", "main", "div"):
        html = f"<body><div class='{name}'><{tag} class='post'><p>{'The river runs. ' * 9}</p></{tag}>{around}</div></body>"
        assert pages.main_text(html) == ("The river runs. " * 9).strip()


def test_toxicity_learns_from_labels():
    # made-up features: 1 and 2 occur only in toxic documents
    rng = np.random.default_rng(3)
    noise = lambda: rng.choice(np.arange(10, 400), 30, replace=False)
    rows = [np.append(noise(), [1, 2]) if i % 5 == 0 else noise() for i in range(500)]
    toxic = np.arange(500) % 5 == 0
    model = toxicity.fit(rows[:400], toxicity.weak_grades(rows[:400], toxic[:400]))
    assert [bool(model.weights[r].sum() > model.cut) for r in rows[400:]] == toxic[400:].tolist()


def test_another_mixture_needs_no_new_code(spark):
    shares = [("a", 60, 0.6), ("b", 30, 0.3), ("c", 9, 0.09), ("d", 1, 0.01)]
    totals = spark.createDataFrame(shares, "source string, tokens long, share double")
    compiled = spark.sparkContext._jvm.org.apache.spark.metrics.source.CodegenMetrics.METRIC_COMPILATION_TIME()
    exponent, total = mixing.fit_exponent(totals, 1.0, entropy=0.9, repeats=100.0)
    before = compiled.getCount()
    flatter, _ = mixing.fit_exponent(totals, 1.0, entropy=0.97, repeats=100.0)
    assert compiled.getCount() == before
    assert 0 < flatter < exponent < 1
    assert total == pytest.approx(sum(share ** exponent for _, _, share in shares))
