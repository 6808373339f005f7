"""Joins of a large table with the keys of a change, in which only rows that may match are moved.

The keys' hashes set bits in a bitmap of two bytes for each key, which every
task gets.  A row whose bit is not set has none of the keys and stays where it
was read; only the few others are compared with the keys themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import fresh_dir

#: Up to so many keys go to every task as they are.
FEW_KEYS = 100_000

#: Words of 64 bits in one row of the bitmap.
PIECE = 1024


class KeySet:
    """Distinct values of the column ``key``, to tell the rows that have one of them from the others; null matches nothing."""

    def __init__(self, keys: DataFrame, key: str, few: int = FEW_KEYS):
        spark, self.key = keys.sparkSession, key
        wanted = keys.select(key).filter(F.col(key).isNotNull()).distinct().withColumn("_bit", F.lit(1))
        where = fresh_dir(spark, "keys")
        wanted.write.parquet(where)
        self.keys = spark.read.schema(wanted.schema).parquet(where)
        count = self.keys.count()
        self.words = count // 4 + 1
        self.bitmap = None if count <= few else self._bitmap()
        if self.bitmap is None:
            self.keys = F.broadcast(self.keys.drop("_bit"))

    def _slot(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(64 * self.words))

    def _bitmap(self) -> DataFrame:
        bits = self.keys.select(self._slot().alias("slot")).selectExpr("slot div 64 AS word", "shiftleft(1L, int(slot % 64)) AS bits")
        zeros = self.keys.sparkSession.range(self.words).selectExpr("id AS word", "0L AS bits")
        words = bits.unionByName(zeros).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        pieces = words.groupBy(F.expr(f"word div {PIECE}").alias("_piece"))
        return F.broadcast(pieces.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("_bits")))

    def _candidates(self, rows: DataFrame, wanted: bool) -> DataFrame:
        """Rows that may have one of the keys, or those that certainly have none."""
        slots = rows.withColumn("_slot", self._slot()).withColumn("_piece", F.expr(f"_slot div {64 * PIECE}"))
        bit = F.expr(f"getbit(get(_bits, int(_slot div 64 % {PIECE})), int(_slot % 64))")
        # The exact join compares the bit too; else Spark would do it first, on all rows.
        return slots.join(self.bitmap, "_piece").withColumn("_bit", bit.cast("int")).filter(F.col("_bit") == int(wanted)).select(*rows.columns, "_bit")

    def within(self, rows: DataFrame) -> DataFrame:
        """The rows that have one of the keys."""
        if self.bitmap is None:
            return rows.join(self.keys, self.key, "left_semi").select(rows.columns)
        return self._candidates(rows, True).join(self.keys, [self.key, "_bit"], "left_semi").select(rows.columns)

    def in_place(self, rows: DataFrame) -> DataFrame:
        """The rows that have one of the keys and perhaps a few others (a sixteenth at most, on average), none of them moved."""
        return self.within(rows) if self.bitmap is None else self._candidates(rows, True).select(rows.columns)

    def outside(self, rows: DataFrame) -> DataFrame:
        """The rows that have none of the keys."""
        if self.bitmap is None:
            return rows.join(self.keys, self.key, "left_anti").select(rows.columns)
        left = self._candidates(rows, True).join(self.keys, [self.key, "_bit"], "left_anti").select(rows.columns)
        return self._candidates(rows, False).select(rows.columns).unionByName(left)


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Non-null keys of more than one row."""
    return rows.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").select(key)
