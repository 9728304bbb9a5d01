"""Spelling variants against comparing all pairs of small made-up word lists."""

from __future__ import annotations

import random
from collections import Counter

from cinelake.llm import spelling

SCHEMA = "word string, n long"


def _near(one: str, other: str) -> bool:
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    short, long = sorted((one, other), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _plain(words: dict[str, int]) -> list[tuple]:
    near = {w: [v for v in words if _near(v, w)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return sorted((w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items())


def test_variants_equal_those_of_all_pairs(spark):
    draw = random.Random(4)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 7))): draw.randint(1, 60) for _ in range(700)}
    # made-up words with letters in a row, a chain of forms, and one very long word beside its variant
    words |= {"hello": 9, "helo": 4, "helllo": 2, "chain": 1, "chains": 2, "chainss": 4, "chainsss": 8,
              "x" * 3_000: 5, "x" * 1_500 + "y" + "x" * 1_499: 2}
    found = spelling.group_variants(spark.createDataFrame(list(words.items()), SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect())) == _plain(words)


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], SCHEMA)).collect() == []


def test_words_are_runs_of_letters_in_lower_case(spark):
    rows = [(1, "Don't STOP, Élan—élan été2été", 1), (1, "Don't STOP, Élan—élan été2été", 1), (None, None, None), (2, "", 3)]
    words = spelling.words_of(spark.createDataFrame(rows, "doc_id long, text string, word long"))
    assert Counter(r.word for r in words.collect()) == {
        w: 2 * n for w, n in Counter(["don", "t", "stop", "Élan", "élan", "été", "été"]).items()}
    counted = spelling.count_words(words, letters=4, occurrences=2)
    assert sorted(map(tuple, counted.collect())) == [("stop", 2), ("Élan", 2), ("élan", 2)]
