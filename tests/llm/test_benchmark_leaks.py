"""Benchmark passages against a plain edit distance, and parts of long items."""

import random

from tidewater.llm.benchmark_leaks import EDIT_SHARE, PASSAGE_CHARS, Q, Passages, benchmark_places, clean_documents, passages_of


def least_edits(passage: str, text: str) -> int:
    """Fewest insertions, deletions and replacements that make the passage a part of the text."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(passage, 1):
        before, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(before[j - 1] + (letter != other), before[j] + 1, row[j - 1] + 1))
    return min(row)


def changed(text: str, edits: int, dice: random.Random) -> str:
    for _ in range(edits):
        at = dice.randrange(len(text))
        text = text[:at] + dice.choice(["", "x", text[at] + "y"]) + text[at + 1 :]
    return text


def test_finds_what_a_plain_edit_distance_finds():
    dice = random.Random(11)
    items = [(i, "".join(dice.choice("abcdef ") for _ in range(dice.randint(3, 110)))) for i in range(40)]
    passages = Passages(items, EDIT_SHARE)
    kinds = set()
    for i, item in items:
        for edits in (0, 2, 5, 8, 9, 12):
            text = "one two " + changed(item, edits, dice) + " three"
            allowed = min(int(len(item) * EDIT_SHARE), max(0, len(item) // Q - 1))
            expected = least_edits(item, text) <= allowed
            places = [place for place in passages.search(text) if place[0] == i]
            assert bool(places) == expected, (item, text)
            assert all(least_edits(item, text[start:end]) <= cost <= allowed for _, start, end, cost in places)
            kinds.add((expected, edits > 0))
    assert len(kinds) >= 3


def test_passages_cover_a_text():
    for length in (0, 1, PASSAGE_CHARS, PASSAGE_CHARS + 1, 5 * PASSAGE_CHARS // 2, 1049):
        text = "".join(chr(200 + i) for i in range(length))
        parts = passages_of(text)
        assert set("".join(parts)) == set(text) and all(len(part) == min(length, PASSAGE_CHARS) for part in parts)
        # Whatever stands in a text and a half of a passage's length holds a whole passage.
        assert all(any(part in text[i : i + 3 * PASSAGE_CHARS // 2] for part in parts) for i in range(max(1, length - 3 * PASSAGE_CHARS // 2)))


def test_parts_of_long_items_are_found(spark):
    dice = random.Random(12)
    words = lambda n: " ".join("".join(dice.choice("abcdefghijkl") for _ in range(6)) for _ in range(n))
    item = words(150)
    benchmark = spark.createDataFrame([(1, item), (2, words(20))], "item_id long, text string")
    cut = len(item) * 9 // 10
    texts = [item, f"so: {item[:cut]}", f"so: {item[-650:]} and so on", item[:150], words(300), f"{item} again {item}", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(tuple(r) for r in benchmark_places(documents, benchmark).collect())
    assert [(doc, item_id, start) for doc, item_id, start, *_ in found if doc != 2] == [(0, 1, 0), (1, 1, 4), (5, 1, 0), (5, 1, len(item) + 7)]
    ends = {(doc, start): end for doc, _, start, end, _ in found}
    assert ends[0, 0] == ends[5, 0] == len(item) and 4 + cut - PASSAGE_CHARS // 2 < ends[1, 4] <= 4 + cut
    assert max(ends[key] for key in ends if key[0] == 2) == 4 + 650
    assert {r.doc_id for r in clean_documents(documents, benchmark).collect()} == {3, 4, 6}
