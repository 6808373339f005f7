"""Benchmark passages inside documents, found by the q-gram lemma.

A passage of ``n`` characters changed by ``e`` edits still shares at least
``n + 1 - q * (e + 1)`` of its q-grams with the original, and all of them lie on
diagonals (place in the document less place in the passage) that are at most
``e`` apart.  Shared q-grams are counted in overlapping bands of diagonals; a
band that reaches the bound is verified by alignment within the band.

Long items are searched in overlapping passages, so that a document that holds
only a part of one, word for word or nearly so, is found too.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

Q = 8
EDIT_SHARE = 0.08
PASSAGE_CHARS = 400
BLOCK_CHARS = 8_000_000
FILTER_BITS = 22
PAIRS_AT_ONCE = 1 << 20


def plain(text: Column) -> Column:
    """Lower case, with each run of white space as one space and none at the ends; null counts as empty."""
    return F.lower(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " ")))


def grams(text: str) -> np.ndarray:
    """A 64-bit hash of the q-gram at every place of a text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    count = max(0, len(codes) - Q + 1)
    found = np.zeros(count, np.uint64)
    for i in range(Q):
        found = found * np.uint64(0x100000001B3) + codes[i : i + count]
    return found * np.uint64(0x9E3779B97F4A7C15)


def passages_of(text: str) -> list[str]:
    """A text in passages of `PASSAGE_CHARS` characters, each half covered by the next; shorter ones stay whole."""
    last = max(0, len(text) - PASSAGE_CHARS)
    return [text[start : start + PASSAGE_CHARS] for start in (*range(0, last, PASSAGE_CHARS // 2), last)]


class Passages:
    """The q-grams of a block of items, cut into passages, and the search for them in one text."""

    def __init__(self, items: list[tuple], edit_share: float) -> None:
        self.ids = [i for i, _ in items]
        parts = [(i, part) for i, (_, text) in enumerate(items) for part in passages_of(text)]
        self.owners, self.texts = [i for i, _ in parts], [part for _, part in parts]
        lengths = np.array([len(text) for text in self.texts], np.int64)
        # No more edits than leave at least one shared q-gram to count.
        self.edits = np.clip(np.minimum((lengths * edit_share).astype(np.int64), lengths // Q - 1), 0, None)
        self.bounds = np.maximum(1, lengths + 1 - Q * (self.edits + 1))
        self.width = int(self.edits.max(initial=0)) + 1
        self.short = np.flatnonzero((lengths < Q) & (lengths > 0))
        each = [grams(text) for text in self.texts]
        hashes = np.concatenate([np.zeros(0, np.uint64), *each])
        order = np.argsort(hashes, kind="stable")
        self.items = np.repeat(np.arange(len(parts)), [len(x) for x in each])[order]
        self.places = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(x)) for x in each)])[order]
        self.hashes, self.first, self.counts = np.unique(hashes[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def bands(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Passages with the lowest and highest diagonal of a band that holds enough shared q-grams."""
        found = grams(text)
        at = np.flatnonzero(self.maybe[found >> np.uint64(64 - FILTER_BITS)])
        which = np.searchsorted(self.hashes, found[at])
        same = which < len(self.hashes)
        same[same] = self.hashes[which[same]] == found[at[same]]
        at, which = at[same], which[same]
        span = len(text) // self.width + 3
        offset = int(self.places.max(initial=0)) // self.width + 2
        # A repeated character pairs each of its places with many; they are counted in pieces of bounded size.
        pieces = np.cumsum(self.counts[which]) // PAIRS_AT_ONCE
        cuts = np.flatnonzero(np.diff(pieces)) + 1
        counted = [self._shared(*piece, span, offset) for piece in zip(np.split(at, cuts), np.split(which, cuts))]
        keys, piece = np.unique(np.concatenate([keys for keys, _ in counted]), return_inverse=True)
        shared = np.bincount(piece, np.concatenate([shared for _, shared in counted]), len(keys))
        enough = shared >= self.bounds[keys // (span + offset)]
        for key in keys[enough].tolist():
            low = (key % (span + offset) - offset - 1) * self.width
            yield key // (span + offset), low, low + 2 * self.width - 1

    def _shared(self, at: np.ndarray, which: np.ndarray, span: int, offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Bands, as numbers, and how many of the q-grams at these places of the text they share with a passage."""
        counts = self.counts[which]
        entries = np.repeat(self.first[which] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        band = (np.repeat(at, counts) - self.places[entries]) // self.width + 1
        keys = self.items[entries] * (span + offset) + band + offset
        return np.unique(np.concatenate([keys, keys - 1]), return_counts=True)  # each band covers two widths

    def search(self, text: str) -> list[tuple[int, int, int, int]]:
        """Item, start, end and edits of every place where an item or a passage of it stands.

        Of overlapping places of one passage the best stays; those of an item's
        different passages are one place, with the edits of the most changed.
        """
        found = []
        for item, low, high in self.bands(text):
            passage, edits = self.texts[item], int(self.edits[item])
            begin = max(0, low - edits)
            region = text[begin : max(0, high + len(passage) + edits)]
            if (exact := region.find(passage)) >= 0:
                while exact >= 0:
                    found.append((0, item, begin + exact, begin + exact + len(passage)))
                    exact = region.find(passage, exact + 1)
            elif edits and (place := align(passage, region, edits)):
                found.append((place[2], item, begin + place[0], begin + place[1]))
        for item in self.short.tolist():  # too short for a q-gram: exact places only
            exact = text.find(self.texts[item])
            while exact >= 0:
                found.append((0, item, exact, exact + len(self.texts[item])))
                exact = text.find(self.texts[item], exact + 1)
        kept: dict[int, list] = {}
        for cost, item, start, end in sorted(set(found)):
            places = kept.setdefault(item, [])  # in order, as none overlap
            i = bisect(places, (start,))
            if (i == 0 or places[i - 1][1] <= start) and (i == len(places) or places[i][0] >= end):
                places.insert(i, (start, end, cost))
        joined: list[tuple[int, int, int, int]] = []
        for item, start, end, cost in sorted((self.owners[part], *place) for part, places in kept.items() for place in places):
            if joined and joined[-1][0] == item and start < joined[-1][2]:
                _, start, before, most = joined.pop()
                end, cost = max(end, before), max(cost, most)
            joined.append((item, start, end, cost))
        return joined


@lru_cache(maxsize=1)
def _prepared(block: Broadcast, edit_share: float) -> Passages:
    """The passages of a block, built once in each Python worker."""
    return Passages(block.value, edit_share)


@lru_cache(maxsize=1024)  # repeated characters give equal regions over and over
def align(passage: str, region: str, edits: int) -> tuple[int, int, int] | None:
    """Start, end and edits of the best place of a passage in a region, if within ``edits``.

    The region is a band: it is only a few edits longer than the passage, so the
    whole width of each row belongs to it.
    """
    letters = np.frombuffer(region.encode("utf-32-le", "surrogatepass"), np.uint32)
    steps = np.arange(len(letters) + 1)
    cost, start = np.zeros(len(steps), np.int64), steps.copy()
    for row, letter in enumerate(map(ord, passage), 1):
        replaced = np.concatenate([[row], cost[:-1] + (letters != letter)])
        removed = cost + 1
        above = np.minimum(replaced, removed)
        from_start = np.where(replaced <= removed, np.concatenate([[0], start[:-1]]), start)
        best = np.minimum.accumulate(above - steps)
        source = np.maximum.accumulate(np.where(above - steps == best, steps, 0))
        cost, start = best + steps, from_start[source]
        if cost.min() > edits:
            return None
    end = int(cost.argmin())
    return int(start[end]), end, int(cost[end])


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple]]:
    """The benchmark's ids and plain texts in blocks of about ``block_chars`` characters; at least one block."""
    items = benchmark.select("item_id", plain(F.col("text")).alias("text")).where("text != ''").distinct()
    count = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    for i in range(count):
        yield [tuple(row) for row in items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == i).collect()]


def benchmark_places(
    documents: DataFrame, benchmark: DataFrame, *, edit_share: float = EDIT_SHARE, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``end`` and ``edits`` of every benchmark passage found in a document.

    Both sides are compared by `plain`, and places are characters of the plain
    text.  An item counts as found if at most ``edit_share`` of its characters
    were changed, and so does each passage of `PASSAGE_CHARS` characters of a longer
    item; items shorter than a q-gram must stand there exactly, empty ones are never
    found.  The benchmark is sent to the tasks in blocks of about
    ``block_chars`` characters, each searched in all documents; no document is
    shuffled.  Rows that repeat give repeated results.
    """
    texts = documents.select("doc_id", plain(F.col("text")).alias("text"))
    item = benchmark.schema["item_id"]
    names = ["doc_id", "item_id", "start", "end", "edits"]
    fields = [texts.schema["doc_id"], StructField(item.name, item.dataType), *(StructField(n, LongType()) for n in names[2:])]

    def search(block: list[tuple]) -> DataFrame:
        sent, item_type = texts.sparkSession.sparkContext.broadcast(block), to_arrow_type(item.dataType)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = _prepared(sent, edit_share)
            for batch in batches:
                found = [(i, *place) for i, text in enumerate(batch.column("text")) for place in passages.search(text.as_py())]
                rows, items, *numbers = zip(*found) if found else [()] * 5
                ids = pa.array([passages.ids[i] for i in items], item_type)
                numbers = [pa.array(column, pa.int64()) for column in numbers]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), ids, *numbers], names)

        return texts.mapInArrow(run, StructType(fields))

    return reduce(DataFrame.union, map(search, _blocks(benchmark, block_chars)))


def clean_documents(
    documents: DataFrame, benchmark: DataFrame, *, edit_share: float = EDIT_SHARE, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """The documents in which `benchmark_places` finds nothing, with all their columns."""
    rows = documents.select(F.struct("*").alias("document"), plain(F.col("text")).alias("text"))
    for block in _blocks(benchmark, block_chars):
        rows = rows.mapInArrow(_without(documents.sparkSession.sparkContext.broadcast(block), edit_share), rows.schema)
    return rows.select("document.*")


def _without(block: Broadcast, edit_share: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = _prepared(block, edit_share)
        for batch in batches:
            yield batch.filter(pa.array([not passages.search(text.as_py()) for text in batch.column("text")], pa.bool_()))

    return run
