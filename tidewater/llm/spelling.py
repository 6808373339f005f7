"""Spelling variants: words one letter apart, each led to its most frequent neighbour.

The words of a group are numbered, and for each (position, letter) one bitset
tells which of them have that letter there.  A word is then compared with all
of the group at once: letter by letter, bitsets follow the words that agree so
far and those that differ by one replaced, added or missing letter, whose later
letters stand at the same or a shifted position.

Two words one letter apart share their first or their second half, so only
words that share a half are in a group.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common_lines import ascii_lower
from tidewater.llm.tables import groups_in_order, written

LETTERS = r"[a-zÀ-ÿ]+"
GROUP_WORDS = 4096
START, END = 0, 1


def word_counts(documents: DataFrame, text_column: str = "text", min_chars: int = 5, min_times: int = 3) -> DataFrame:
    """``word`` and ``n`` of the runs of Latin letters, A-Z in lower case, that are long and frequent enough."""
    runs = F.regexp_extract_all(ascii_lower(F.col(text_column)), F.lit(LETTERS), F.lit(0))
    words = documents.select(F.explode(runs).alias("word")).where(F.length("word") >= min_chars)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_times)


class Index:
    """Bitsets over numbered words, for each position and letter."""

    def __init__(self, words: list[str]) -> None:
        self.everything = (1 << len(words)) - 1
        self.having: dict[tuple[int, str], int] = defaultdict(int)
        self.of_length: dict[int, int] = defaultdict(int)
        for number, word in enumerate(words):
            self.of_length[len(word)] |= 1 << number
            for place, letter in enumerate(word):
                self.having[place, letter] |= 1 << number

    def near(self, word: str, half: int) -> tuple[int, int]:
        """Words that differ from ``word`` by exactly one letter, and those with the same first ``half`` letters."""
        having = self.having.get
        same, replaced, longer, shorter, start = self.everything, 0, 0, 0, 0
        for place, letter in enumerate(word):
            if place == half:
                start = same
            here = having((place, letter), 0)
            longer = (longer | same) & having((place + 1, letter), 0)
            shorter = shorter & having((place - 1, letter), 0) | same
            replaced = replaced & here | same & ~here
            same &= here
        size = len(word)
        found = replaced & self.of_length.get(size, 0) | (longer | same) & self.of_length.get(size + 1, 0)
        return found | shorter & self.of_length.get(size - 1, 0), start


def near_counts(counts: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """For each ``word`` with near words: ``n_near``, and the most frequent of them as ``best`` (``-n``, ``word``).

    Words of ``size`` and one more letter are compared by halves of ``size``
    letters.  Groups of more than ``group_words`` are dealt into blocks, and
    every two blocks meet, so no task holds a large group.
    """
    length, half = F.length("word"), F.expr("size div 2")
    sized = counts.select("word", "n", F.explode(F.array(length - 1, length)).alias("size"))
    halves = F.array(
        F.struct(F.lit(START).alias("side"), F.xxhash64(F.substring("word", F.lit(1), half)).alias("part")),
        F.struct(F.lit(END).alias("side"), F.xxhash64(F.right("word", F.col("size") - half)).alias("part")),
    )
    keys = ["size", "side", "part"]
    placed = sized.select("*", F.explode(halves).alias("half")).select("word", "n", "size", "half.*")
    groups = placed.groupBy(*keys).agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") * 2 / group_words)
    met = placed.join(groups.withColumn("blocks", F.when(F.col("members") > group_words, blocks).otherwise(1)), keys)
    own = F.pmod(F.xxhash64("word"), F.col("blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cells = met.withColumn("own", own).withColumn("other", every).select(
        *keys, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "word", "n"
    )

    def run(groups: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        for group in groups:
            if len(group) == 1:
                continue
            size, side, low, high = (group.column(name)[0].as_py() for name in ("size", "side", "low", "high"))
            rows = sorted(zip((-n for n in group.column("n").to_pylist()), group.column("word").to_pylist(), group.column("own").to_pylist()))
            index = Index([word for _, word, _ in rows])
            blocks = {low: index.everything, high: index.everything}
            if low != high:  # pairs within a block meet elsewhere
                for block in blocks:
                    blocks[block] = sum(1 << number for number, row in enumerate(rows) if row[2] != block)
            found = []
            for _, word, own in rows:
                near, start = index.near(word, size // 2)
                near &= blocks[own]
                near &= index.of_length[size] if len(word) > size else index.everything
                if side == END:
                    near &= ~start  # found by the first half already
                if near:
                    best = rows[(near & -near).bit_length() - 1]  # the lowest number is the most frequent word
                    found.append((word, near.bit_count(), {"n": best[0], "word": best[1]}))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema)

    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best", pa.struct([("n", pa.int64()), ("word", pa.string())]))])
    near = groups_in_order(cells, [*keys, "low", "high"], run, "word string, n_near long, best struct<n: long, word: string>")
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where a chain of ``form`` ends; each pass doubles the steps taken."""
    steps = written(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = written(steps.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "word-forms")
        if steps.where("further is not null").isEmpty():
            return steps.drop("further")
        steps = steps.drop("further")


def spelling_variants(
    documents: DataFrame, *, text_column: str = "text", min_chars: int = 5, min_times: int = 3, ratio: int = 2,
    group_words: int = GROUP_WORDS,
) -> DataFrame:
    """Every word with its count ``n``, its number of near words ``n_near``, its ``form``, ``form_n`` and ``root``.

    A word's form is its most frequent near word (of equally frequent ones the
    first in code point order) if that is at least ``ratio`` times as frequent;
    the root is where the forms end, the word itself if it has none.  Null and
    empty texts have no words, repeated rows count again, and no other column is
    read.  ``ratio`` must be above 1, or chains of forms may not end.
    """
    counts = written(word_counts(documents, text_column, min_chars, min_times), "word-counts")
    near = counts.join(near_counts(counts, group_words), "word", "left")
    frequent = -F.col("best.n") >= ratio * F.col("n")
    known = written(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, F.col("best.word")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n"),
    ), "near-words")
    roots = last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
