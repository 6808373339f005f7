"""SimHash near-duplicates, found by the pigeonring principle.

A 64-bit fingerprint is a ring of ``distance + 1`` segments.  If two
fingerprints differ in at most ``distance`` bits, then from some segment on the
differences added up over 1, 2, 3, ... consecutive segments stay within their
share of that budget: 0, 1, 2, ...  So the first segment of the chain is equal
and the second differs in one bit at most, hence in one of its four parts.
Fingerprints that agree on the rest meet in a bucket, and only chains within
budget get the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.llm.tables import components, written

BITS = 64
PARTS = 4
BUCKET_ROWS = 4096


def fingerprint(text: str, words: int) -> int:
    """SimHash over the word shingles of a text, as a signed integer; 0 if it has no word."""
    found = text.encode().lower().split()  # of bytes, both only know ASCII
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts, stops = [0, *ends[:-1].tolist()], (ends - 1).tolist()
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, stops[words - 1 :]) if len(found) > words else [(0, len(joined))]
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64)
    votes = np.add.reduce(np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1), axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def fingerprints(documents: DataFrame, text_column: str, words: int, carried: Column) -> DataFrame:
    """``row``, ``document`` (the struct ``carried``) and ``fingerprint`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py() or "", words) for text in batch.column("text")]
            kept = [batch.column("row"), batch.column("document"), pa.array(values, pa.int64())]
            yield pa.RecordBatch.from_arrays(kept, ["row", "document", "fingerprint"])

    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), carried.alias("document"), F.col(text_column).alias("text")
    )
    fields = [rows.schema["row"], rows.schema["document"], StructField("fingerprint", LongType())]
    return rows.mapInArrow(run, StructType(fields))


def segments(distance: int) -> list[int]:
    """Masks of the segments of the ring, lowest bits first."""
    edges = [round(i * BITS / (distance + 1)) for i in range(distance + 2)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]


def bucket_masks(distance: int) -> list[int]:
    """For each start of a chain: its first segment, and the second without one of its parts."""
    masks = segments(distance)
    if distance == 0:
        return []
    found = []
    for first, second in zip(masks, masks[1:] + masks[:1]):
        low, width = (second & -second).bit_length() - 1, second.bit_count()
        edges = [low + round(i * width / PARTS) for i in range(PARTS + 1)]
        found += [first | second & ~((1 << high) - (1 << start)) for start, high in zip(edges, edges[1:])]
    return found


def close(one: np.uint64, others: np.ndarray, distance: int, start: int) -> np.ndarray:
    """Which of ``others`` differ from ``one`` in at most ``distance`` bits, by a chain from segment ``start``."""
    masks = segments(distance)
    differing = others ^ one
    found = np.arange(len(others))
    spent = np.zeros(len(others), np.int64)
    for budget in range(distance + 1):
        spent = spent + np.bitwise_count(differing[found] & np.uint64(masks[(start + budget) % len(masks)]))
        within = spent <= budget
        found, spent = found[within], spent[within]
    return found


def spanning_links(bucket: np.ndarray, distance: int, start: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of a bucket that are connected in it: one fewer than members of a group."""
    links, rest = [], np.sort(bucket)
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            found = close(one, rest, distance, start)
            links += [(one, other) for other in rest[found]]
            reached += list(rest[found])
            rest = np.delete(rest, found)
    return links


def close_links(fingerprint_table: DataFrame, distance: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints exactly as all pairs within ``distance`` bits would.

    A bucket of more than ``bucket_rows`` fingerprints is dealt into blocks;
    every two blocks meet in a group of their own, so no pair is lost and no
    task holds a whole hot bucket.
    """
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    masks = bucket_masks(distance)
    keys = [F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("bits")) for i, m in enumerate(masks)]
    single = fingerprint_table.select("fingerprint").distinct()
    if not keys:
        return single.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    placed = single.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    large = placed.groupBy("mask", "bits").agg(F.count("*").alias("members")).where(F.col("members") > bucket_rows)
    blocks = F.coalesce(F.ceil(F.col("members") * 2 / bucket_rows), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    dealt = (
        placed.join(large, ["mask", "bits"], "left")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("mask", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    )
    names = ["mask", "bits", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            columns = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(5)])
            held = columns if held is None else np.concatenate([held, columns], axis=1)
            edges = np.flatnonzero((held[:4, 1:] != held[:4, :-1]).any(axis=0)) + 1
            if len(edges):
                yield _links(held[:, : edges[-1]], np.concatenate([[0], edges]))
                held = held[:, edges[-1] :]
        if held is not None and held.shape[1]:
            yield _links(held, np.array([0, held.shape[1]]))

    def _links(columns: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
        links = []
        for i in np.flatnonzero(np.diff(edges) > 1):
            bucket = columns[4, edges[i] : edges[i + 1]].view(np.uint64)
            links += spanning_links(bucket, distance, int(columns[0, edges[i]]) // PARTS)
        pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return dealt.repartition(*names).sortWithinPartitions(*names).mapInArrow(run, "a long, b long")


def near_groups(marked: DataFrame, id_column: str, distance: int) -> DataFrame:
    """``fingerprint``, ``component_id`` and ``lead`` (the row of that document) of each distinct fingerprint."""
    roots = components(close_links(marked, distance))
    identifier = F.col(f"document.{id_column}")
    first = F.min(F.struct(identifier.isNull(), identifier.alias("id"), "row")).alias("first")
    each = marked.groupBy("fingerprint").agg(first)
    rooted = each.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    least = rooted.groupBy("root").agg(F.min("first").alias("least"))
    return rooted.join(least, "root").select(
        "fingerprint", F.col("least.id").alias("component_id"), F.col("least.row").alias("lead")
    )


def near_copies(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", words: int = 3, distance: int = 3
) -> DataFrame:
    """For every row: ``id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are connected when a path of fingerprints leads from one to the
    other with at most ``distance`` differing bits a step; ``component_id`` is
    the smallest id connected to the row, null only if all ids are.  Null and
    blank texts have fingerprint zero.  Other columns are left out.
    """
    identifier = F.struct(F.col(id_column).alias("id"))
    marked = written(fingerprints(documents, text_column, words, identifier), "fingerprints")
    groups = near_groups(marked, "id", distance)
    return marked.join(groups, "fingerprint").select(
        "document.id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", words: int = 3, distance: int = 3
) -> DataFrame:
    """The row with the smallest id of each component, with all its columns; of rows that share the id one stays."""
    marked = written(fingerprints(documents, text_column, words, F.struct("*")), "fingerprints")
    groups = near_groups(marked, id_column, distance)
    leads = groups.select(F.col("lead").alias("row")).distinct()
    return marked.join(leads, "row", "left_semi").select("document.*")


def simhash_groups(documents: DataFrame) -> DataFrame:
    """Fingerprint and component of every document: three-word shingles, three bits."""
    return near_copies(documents).withColumnRenamed("id", "doc_id")
