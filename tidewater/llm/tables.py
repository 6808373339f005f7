"""Intermediate tables in the cluster's shared folder, groups handled in order, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import fresh_dir


def written(frame: DataFrame, purpose: str, codec: str = "snappy") -> DataFrame:
    """The frame as a Parquet table in the shared folder.

    Costly columns are computed once, row numbers stay as they are, and the
    table outlives executors that are lost later.
    """
    path = fresh_dir(frame.sparkSession, purpose)
    frame.write.option("compression", codec).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def groups_in_order(
    rows: DataFrame, keys: list[str], run: Callable[[Iterator[pa.Table]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``run`` to the groups of equal ``keys`` (integers, never null), one after the other in each task.

    Unlike Spark's grouped functions this has no fixed cost for each group, so it suits millions of small ones.
    """

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.Table] = []  # the last group so far
        last = None
        for batch in filter(len, batches):
            values = np.stack([batch.column(key).to_numpy() for key in keys])
            edges = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
            table = pa.Table.from_batches([batch])
            for start, end in zip(edges, edges[1:]):
                key = values[:, start].tolist()
                if held and key != last:
                    yield pa.concat_tables(held)
                    held = []
                held.append(table.slice(start, end - start))
                last = key
        if held:
            yield pa.concat_tables(held)

    ordered = rows.repartition(*keys).sortWithinPartitions(*keys)
    return ordered.mapInArrow(lambda batches: run(groups(batches)), schema)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node connected to it, for every linked node but the roots.

    ``links`` has columns ``a`` and ``b``.  Star contraction: nodes move to the
    smallest neighbour until only stars are left, which takes a number of
    passes that grows with the logarithm of the longest path.  Minima are
    aggregated before they are joined back, so a hub is never one task's work.
    """
    stars = written(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    seen = None
    while True:
        mark = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if mark == seen or not mark[0]:
            return stars
        seen = mark
        both = stars.union(stars.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), "root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        joined = large.join(least, "node")
        small = joined.select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        stars = written(small.where("node != root").distinct(), "links")
