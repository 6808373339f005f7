"""Near-duplicates by shared word shingles: circulant MinHash, then exact Jaccard similarity.

Two random permutations of the 64-bit numbers make all signature coordinates:
the first places a shingle (its hash), the second is applied after a shift by
0, 1, 2, ... places, and the least result of a set is one coordinate.  Sets that
agree on a whole band of coordinates meet in a bucket, where their complete
shingle sets are compared.  A pair at the least similarity misses all bands with
a chance of less than one in ten million.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import components, groups_in_order, written
from tidewater.operators.matching import KeySet

BANDS, ROWS = 32, 4
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
PIECE = 512
BLOCK_SHINGLES = 1 << 18

#: Odd factors that make one number of the hashes of neighbouring words, or of a band.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def permuted(numbers: np.ndarray) -> np.ndarray:
    """A fixed random permutation of the 64-bit numbers (each step can be undone); works in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        numbers ^= numbers >> np.uint64(shift)
        numbers *= np.uint64(factor)
    numbers ^= numbers >> np.uint64(31)
    return numbers


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of a text; fewer words make one shingle, no word an empty set."""
    data = text.encode().lower()  # of bytes, so only A-Z change
    found = np.fromiter((xxhash.xxh64_intdigest(match[0]) for match in WORD.finditer(data)), np.uint64)
    if not len(found):
        return found
    count = max(1, len(found) - words + 1)
    sums = np.zeros(count, np.uint64)
    for place in range(min(words, len(found))):
        sums = sums * FACTORS[0] + found[place : place + count]
    return np.unique(permuted(sums))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least permuted hash after each shift."""
    shifts = np.arange(BANDS * ROWS, dtype=np.uint64)[:, None]
    least = np.full(BANDS * ROWS, ~np.uint64(0))
    for start in range(0, len(hashes), PIECE):
        np.minimum(least, permuted(hashes[start : start + PIECE] + shifts).min(axis=1), out=least)
    return least


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One signed number for each band of the signature, different from band to band."""
    rows = signature(hashes).reshape(BANDS, ROWS)
    return permuted((rows * FACTORS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _marked(documents: DataFrame, text_column: str, words: int, carried: Column) -> DataFrame:
    """``row``, ``document``, ``text``, size and digest of the shingle set, and its band keys (none for an empty set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py() or "", words) for text in batch.column("text")]
            columns = [
                *batch.columns, pa.array(map(len, sets), pa.int64()), pa.array((xxhash.xxh3_128_digest(s) for s in sets), pa.binary()),
                pa.array([band_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["row", "document", "text", "size", "digest", "bands"])

    rows = documents.select(F.monotonically_increasing_id().alias("row"), carried.alias("document"), F.col(text_column).alias("text"))
    kind = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(run, f"row long, document {kind}, text string, size long, digest binary, bands array<long>")


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between the numbers of ``sets`` that connect whatever pairs of at least ``percent`` similarity connect."""
    sizes = np.array([len(s) for s in sets])
    _, shingles, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingles, kind="stable")]  # of each shingle in turn
    firsts, starts = np.cumsum(times) - times, np.cumsum(sizes) - sizes
    left, links = np.ones(len(sets), bool), []
    while left.any():
        reached = [int(np.argmax(left))]
        left[reached[0]] = False
        while reached and left.any():
            one = reached.pop()
            own = shingles[starts[one] : starts[one] + sizes[one]]
            counts = times[own]
            places = np.arange(counts.sum()) + np.repeat(firsts[own] - np.cumsum(counts) + counts, counts)
            common = np.bincount(holders[places], minlength=len(sets))
            near = np.flatnonzero(left & (100 * common >= percent * (sizes + sizes[one] - common)))
            left[near] = False
            links += [(one, int(other)) for other in near]
            reached += near.tolist()
    return links


def _links(cells: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` among the nodes of each cell (``bucket``, ``low``, ``high``), by their complete sets.

    Texts are moved, not sets, which take about twice the room.
    """

    def run(groups: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        for group in groups:
            nodes = group.column("node").to_numpy()
            found = spanning_links([shingle_set(text.as_py(), words) for text in group.column("text")], percent)
            pairs = nodes[np.array(found, np.int64).reshape(-1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return groups_in_order(cells.join(texts, "node"), ["bucket", "low", "high"], run, "a long, b long")


def _joined_buckets(shared: DataFrame, block: int) -> DataFrame:
    """``node``, ``bucket``, ``least`` and ``weight``, with one bucket for those that share members and have up to ``block`` shingles together."""
    roots = components(shared.select(F.col("node").alias("a"), F.col("least").alias("b")))
    members = shared.groupBy("node").agg(F.first("size").alias("size")).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    small = members.groupBy("root").agg(F.sum("size").alias("weight")).where(F.col("weight") <= block)
    joined = written(members.join(small, "root").select("node", F.col("root").alias("bucket"), F.col("root").alias("least"), "weight"), "joined")
    return joined.union(KeySet(joined, "node").outside(shared).select("node", "bucket", "least", "weight"))


def shingle_links(marked: DataFrame, nodes: DataFrame, words: int, percent: int, block: int = BLOCK_SHINGLES) -> DataFrame:
    """Links that connect the ``nodes`` (a row for each distinct set) exactly as all similar pairs would.

    Buckets with the same members count once.  Buckets that share members, of at
    most ``block`` shingles together, are compared as one, so their texts meet once.
    Of the others, a bucket of more than ``block`` shingles is dealt into blocks,
    each with the bucket's least node.  Only if its members are not all connected
    then, every two blocks meet as well.
    """
    # Copies are told apart by their numbers alone, so that the bands of other rows stay where they are.
    filled = marked.where("size > 0").select("row", "size", "bands")
    copies = filled.select("row").join(nodes.select(F.col("node").alias("row")), "row", "left_anti")
    chosen = KeySet(copies, "row").outside(filled)
    placed = chosen.select(F.col("row").alias("node"), "size", F.explode("bands").alias("bucket"))
    buckets = placed.groupBy("bucket").agg(
        F.count("*").alias("members"), F.sum("size").alias("weight"), F.min("node").alias("least"),
        F.bit_xor(F.xxhash64("node")).alias("content"),
    )
    once = buckets.where("members > 1").groupBy("members", "content", "least", "weight").agg(F.min("bucket").alias("bucket"))
    once = written(once.select("bucket", "least", "weight"), "bucket-list")
    shared = written(KeySet(once, "bucket").within(placed).join(once, "bucket"), "buckets")
    blocks = F.ceil(F.col("weight") / block)
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    met = written(_joined_buckets(shared, block).withColumn("blocks", blocks).withColumn("own", own), "met")

    texts = KeySet(met, "node").in_place(marked.select(F.col("row").alias("node"), "text"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    mine = F.when(F.col("node") == F.col("least"), every).otherwise(F.array("own"))
    links = written(_links(met.select("bucket", "node", F.explode(mine).alias("low"), F.lit(0).alias("high")), texts, words, percent), "links")
    large = met.where("blocks > 1")
    if large.isEmpty():
        return links
    roots = components(links).withColumnRenamed("root", "known")
    rooted = large.join(roots, "node", "left").withColumn("known", F.coalesce("known", "node"))
    split = rooted.groupBy("bucket").agg(F.min("known").alias("one"), F.max("known").alias("other")).where("one != other")
    pairs = large.join(split, "bucket", "left_semi").withColumn("second", F.explode(every)).where("second != own")
    cells = pairs.select("bucket", "node", F.least("own", "second").alias("low"), F.greatest("own", "second").alias("high"))
    return links.union(_links(cells, texts, words, percent))


def shingle_copies(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", words: int = 4, percent: int = 80,
    block: int = BLOCK_SHINGLES,
) -> DataFrame:
    """For every row: ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if they share at least ``percent`` of the distinct
    shingles that either has; ``component_id`` is the smallest id that links
    lead to, and the row with that id is ``kept``.  Null and blank texts have no
    shingle and no link.  Rows that share an id are told apart; a null id is
    larger than any other.  Other columns are left out.
    """
    marked = written(_marked(documents, text_column, words, F.struct(F.col(id_column).alias("id"))), "shingles", "zstd")
    first = F.min(F.struct(F.col("document.id").isNull(), "document.id")).alias("first")
    nodes = written(marked.where("size > 0").groupBy("digest").agg(F.min("row").alias("node"), first), "shingle-nodes")
    roots = components(shingle_links(marked, nodes, words, percent, block))
    rooted = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("first").alias("least"))
    groups = rooted.join(least, "root").select("digest", F.col("least.id").alias("component"), F.lit(True).alias("grouped"))
    component = F.when(F.col("grouped"), F.col("component")).otherwise(F.col("document.id"))
    return marked.join(groups, "digest", "left").select(
        "document.id", F.col("size").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("document.id")).alias("kept")
    )


def minhash_groups(documents: DataFrame) -> DataFrame:
    """Component of every document: four-word shingles, four fifths of them shared."""
    return shingle_copies(documents).withColumnRenamed("id", "doc_id")
