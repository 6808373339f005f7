"""Documents connected by shared shingles, against all pairs of complete sets."""

import random
import re

import pytest

from tidewater.llm import minhash

SCHEMA = "doc_id long, text string, size string, digest string, row string"


def shingles(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def connected(rows):
    """Shingle count and least connected id of every row."""
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and 100 * len(one & other) >= 80 * len(one | other):
                group = [group[j] if g == group[i] else g for g in group]
    least = lambda i: min((rows[j][0] for j, g in enumerate(group) if g == group[i] and rows[j][0] is not None), default=None)
    return [(row[0], len(sets[i]), least(i), least(i) == row[0]) for i, row in enumerate(rows)]


@pytest.fixture(scope="module")
def rows():
    """Invented texts with a few changed words each, so that links form chains; copies, odd rows and repeated ids."""
    dice = random.Random(4)
    texts = []
    for _ in range(12):
        words = [dice.choice("stone river light É paper AND of green window seven".split()) + str(dice.randrange(40)) for _ in range(dice.randint(1, 90))]
        for _ in range(14):
            words = [w if dice.random() > 0.02 else "other" for w in words]
            texts.append("\t ".join(words).upper() if dice.random() < 0.2 else " ".join(words))
    texts += [None, "", " \n", "a b", "A  b", "a b c", "a", "b a", "x " * 30_000, "x " * 20_000] + texts[:9]
    return list(enumerate(texts)) + [(0, texts[0]), (3, "a b"), (None, texts[20]), (None, None), (None, "alone here")]


@pytest.mark.parametrize("block", [minhash.BLOCK_SHINGLES, 200])
def test_components_equal_those_of_all_pairs(spark, rows, block):
    documents = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA).repartition(4)
    found = minhash.shingle_copies(documents, block=block).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, connected(rows)))


def test_no_documents(spark):
    assert minhash.shingle_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [tuple(r) for r in minhash.shingle_copies(spark.createDataFrame([(1, None)], "doc_id long, text string")).collect()] == [(1, 0, 1, True)]


@pytest.mark.parametrize("block, buckets", [(30, {1: [1], 2: [1], 3: [1], 7: [7], 8: [7]}), (29, {1: [50], 2: [50, 51], 3: [51], 7: [7], 8: [7]})])
def test_buckets_that_share_members_are_compared_as_one(spark, block, buckets):
    shared = spark.createDataFrame(
        [(1, 10, 50, 1, 20), (2, 10, 50, 1, 20), (2, 10, 51, 2, 20), (3, 10, 51, 2, 20), (7, 5, 52, 7, 10), (8, 5, 52, 7, 10)],
        "node long, size long, bucket long, least long, weight long",
    )
    found = {}
    for row in minhash._joined_buckets(shared, block).collect():
        found.setdefault(row.node, []).append(row.bucket)
    assert {node: sorted(own) for node, own in found.items()} == buckets
