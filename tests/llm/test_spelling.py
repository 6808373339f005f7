"""Spelling variants against a comparison of all words."""

import collections
import random
import re

import pytest

from tidewater.llm import spelling

SCHEMA = "doc_id long, text string, word string, n string, best string"


def one_apart(a, b):
    """Whether exactly one letter is added, removed or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(counts, min_chars=5, min_times=3):
    """word, form, root, n, n_near and form_n of every word that is counted."""
    counts = {w: n for w, n in counts.items() if len(w) >= min_chars and n >= min_times}
    near = {w: [v for v in counts if one_apart(v, w)] for w in counts}
    best = {w: min(((-counts[v], v) for v in near[w]), default=(0, None)) for w in counts}
    form = {w: v if -n >= 2 * counts[w] else None for w, (n, v) in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return [(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()]


def same(frame, expected):
    assert sorted(map(repr, map(tuple, frame.collect()))) == sorted(map(repr, expected))


@pytest.mark.parametrize("group_words", [spelling.GROUP_WORDS, 6])
def test_variants_equal_those_of_all_pairs(spark, group_words):
    # Invented words over few letters, so that many are one letter apart; repeated rows count again.
    dice = random.Random(9)
    words = ["".join(dice.choice("abÉé") for _ in range(dice.randint(4, 8))) for _ in range(400)]
    texts = [" ".join(dice.choice(words[: dice.randint(1, 400)]) for _ in range(60)) + dice.choice(["", " XAbab1abab_ababa", "\nÀÀÀab,×ab÷b"]) for _ in range(60)]
    texts += [None, "", " ", "aaaaa" * 5000 + " " + "b" * 40_000] + texts[:5]
    documents = spark.createDataFrame([(i, text, "x", "y", "z") for i, text in enumerate(texts)] + [(None, "ababa", None, None, None)], SCHEMA)
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    counts = collections.Counter(word for text in [*texts, "ababa"] for word in re.findall("[a-zÀ-ÿ]+", lower(text)))
    expected = variants(counts)
    assert sum(form is not None for _, form, *_ in expected) > 20
    same(spelling.spelling_variants(documents, group_words=group_words), expected)


def test_forms_are_followed_to_the_last(spark):
    counts = {"aaaaa": 3, "aaaab": 6, "aaabb": 12, "aabbb": 24, "abbbb": 48, "bbbbb": 96, "zzzzz": 3}
    text = " ".join(word for word, n in counts.items() for _ in range(n))
    found = {r.word: r.root for r in spelling.spelling_variants(spark.createDataFrame([(text,)], "text string")).collect()}
    assert found == {word: "zzzzz" if word == "zzzzz" else "bbbbb" for word in counts}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0
