"""Spelling groups against all pairs of words."""

import random
import re
from collections import Counter

import pytest

from fareflow.llm import spelling
from fareflow.llm.spelling import count_words, group_spellings, split_grams


def _near(left, right):
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    short, long = sorted((left, right), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long, strict=True)) == 1
    return any(long[:at] + long[at + 1 :] == short for at in range(len(long)))


def _plain(counts):
    found = {}
    for word, n in counts.items():
        near = [other for other in counts if min(len(word), len(other)) >= 4 and _near(word, other)]
        most = min(near, key=lambda other: (-counts[other], other), default=None)
        form = most if most is not None and counts[most] >= 10 * n else None
        found[word] = (form, n, len(near), counts[form] if form else None)
    roots = {}
    for word in found:
        root = word
        while found[root][0]:
            root = found[root][0]
        roots[word] = root
    return {word: (form, roots[word], *rest) for word, (form, *rest) in found.items()}


@pytest.mark.parametrize("frequent", [5, 100, 50_000])
def test_groups_match_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    pick = random.Random(frequent)
    counts = Counter({"": 3, "ab": 1, "abc": 40, "abcd": 400, "aaaaaaaa": 5, "aaaaaaa": 50, "aaaaaaaaa": 5000})
    for _ in range(60):
        word = "".join(pick.choices(["tion", "and", "é", "o", "ñ", "x"], k=pick.randint(2, 6)))
        for _ in range(12):
            counts[word] = pick.choice([1, 2, 30, 30, 400, 9000])
            at = pick.randrange(len(word))
            word = pick.choice([word[:at] + word[at + 1 :], word[:at] + pick.choice("éox") + word[at:], word[:at] + "o" + word[at + 1 :]])
            if not word:
                break
    rows = [(word, n - 1, "x") for word, n in counts.items()] + [(word, 1, "y") for word in counts] + [("ab", None, None), (None, 7, None)]
    found = group_spellings(spark.createDataFrame(rows, "word string, n int, form string")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == _plain(counts)
    assert len(found) == len(counts)
    assert sum(r.form is not None for r in found) > 20 and any(r.form != r.root for r in found if r.form)


def test_grams_grow_while_frequent():
    assert split_grams("station", 4, {"ta": 9, "tat": 9, "on": 9}) == [("st", 0), ("tati", 1), ("at", 2), ("ti", 3), ("io", 4), ("on", 5)]


def test_words_of_long_and_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_PIECE", 50)
    monkeypatch.setattr(spelling, "_DISTINCT", 3)
    texts = ["It's the THE Été́ ÉTÉ x2y " * 40, "a" * 500, None, "", "12 ...", "end"]
    documents = spark.createDataFrame([(text, "w") for text in texts], "text string, word string")
    wanted = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    assert {r.word: r.n for r in count_words(documents).collect()} == wanted


def test_no_words(spark):
    nothing = count_words(spark.createDataFrame([], "text string"))
    assert nothing.collect() == [] and group_spellings(nothing).collect() == []


def test_the_gram_index_is_never_broadcast(spark):
    words = spark.createDataFrame([("letters", 9), ("lettres", 2), ("leters", 1)], "word string, n bigint")
    met = spelling._words_met(words)
    assert {(r.word, r.other) for r in met.collect()} == {("leters", "letters")}
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()
