"""Exact deduplication by Grace hashing: complete texts are compared, bucket by bucket.

Each task matches its texts in an open-addressing hash table (a Python dict,
which compares the complete text after the hash).  When the table is full,
texts that are not in it go to spill files by another hash, and each file is
matched in the same way.  That runs twice: inside every input partition first,
so that a text with a billion copies leaves at most one row per partition, and
then after a shuffle that brings equal texts together.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.llm.tables import written

TABLE_BYTES = 96 << 20
ENTRY_BYTES = 150
SPILL_FILES = 16


def one_space(text: Column) -> Column:
    """A text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def match(batches: Iterator[pa.RecordBatch], table_bytes: int, level: int = 0) -> Iterator[pa.RecordBatch]:
    """Every record with ``first``, the ``row`` of the first record that has the same ``text``."""
    table: dict[str, int] = {}
    size, files = 0, {}
    with tempfile.TemporaryDirectory(prefix="equal-texts-") as folder:
        for batch in batches:
            rows, here, first = batch.column("row").to_pylist(), [], []
            spilled: dict[int, list[int]] = {}
            for i, text in enumerate(batch.column("text").to_pylist()):
                row = table.get(text)
                if row is None:
                    if size > table_bytes:
                        spilled.setdefault(hash((level, text)) % SPILL_FILES, []).append(i)
                        continue
                    row = table[text] = rows[i]
                    size += len(text) + ENTRY_BYTES
                here.append(i)
                first.append(row)
            found = batch if len(here) == len(batch) else batch.take(pa.array(here, pa.int64()))
            yield found.append_column("first", pa.array(first, pa.int64()))
            for part, places in spilled.items():
                if part not in files:
                    files[part] = pa.ipc.new_stream(os.path.join(folder, str(part)), batch.schema)
                files[part].write_batch(batch.take(pa.array(places, pa.int64())))
        table.clear()
        for part, file in files.items():
            file.close()
            with pa.OSFile(os.path.join(folder, str(part))) as source:
                yield from match(pa.ipc.open_stream(source), table_bytes, level + 1)


def _matched(rows: DataFrame, table_bytes: int) -> DataFrame:
    """``rows`` (``row``, ``id``, ``text``, ...) with ``first``: the first equal row of the partition in order of id."""
    ordered = rows.sortWithinPartitions(F.col("id").asc_nulls_last(), "row")
    schema = StructType([*rows.schema.fields, StructField("first", LongType())])
    return ordered.mapInArrow(lambda batches: match(batches, table_bytes), schema)


def copy_groups(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """For every row: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after `one_space`; null counts as
    empty.  The row with the smallest id stays; null ids come last, and of rows
    that share the id one stays.  Other columns are left out.
    """
    text = one_space(F.col(text_column))
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), text.alias("text"))
    leads = F.when(F.col("first") == F.col("row"), F.col("text")).alias("text")
    near = written(_matched(rows, table_bytes).select("row", "id", "first", F.sha2("text", 256).alias("sha256"), leads), "equal-texts")
    far = _matched(near.where("text is not null").select("row", "id", "text").repartition("text"), table_bytes)
    sizes = near.groupBy("first").agg(F.count("*").alias("here")).withColumnRenamed("first", "row")
    group = Window.partitionBy("stays")  # one row for each input partition at most
    groups = far.select("row", "id", F.col("first").alias("stays")).join(sizes, "row").select(
        F.col("row").alias("first"),
        "stays",
        F.max(F.when(F.col("row") == F.col("stays"), F.col("id"))).over(group).alias("keep_id"),
        F.sum("here").over(group).alias("group_size"),
    )
    return near.drop("text").join(groups, "first").select(
        "id", "keep_id", "group_size", (F.col("row") == F.col("stays")).alias("kept"), F.col("sha256").alias("text_sha256")
    )


def drop_copies(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """The rows that `copy_groups` keeps, with all their columns."""
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("id"),
        one_space(F.col(text_column)).alias("text"),
        F.struct("*").alias("document"),
    )
    near = _matched(rows, table_bytes).where("first = row").drop("first")
    return _matched(near.repartition("text"), table_bytes).where("first = row").select("document.*")


def exact_copies(documents: DataFrame) -> DataFrame:
    """Every document with the document that stays for its text."""
    return copy_groups(documents).withColumnRenamed("id", "doc_id")
