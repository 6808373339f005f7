"""Joins with the keys of a change, and partitioned writes, by what they move and sort."""

import pytest
from pyspark.sql import functions as F

from tidewater.operators.matching import KeySet
from tidewater.session import WRITERS_CONF, fresh_dir, open_partitions
from tidewater.sources.table import EventTable
from tests.test_recovery import FIRST, events


@pytest.mark.parametrize("few", [0, 100_000])
def test_rows_with_and_without_a_key_are_told_apart(spark, few):
    key = F.when(F.col("n") % 10 != 0, F.col("n").cast("string")).alias("id")
    rows = spark.range(100_000).select((F.col("id") % 20_000).alias("n")).select("n", key)
    keys = spark.range(0, 30_000, 3).select(F.col("id").cast("string").alias("id")).union(spark.sql("SELECT CAST(NULL AS string)"))
    chosen = KeySet(keys, "id", few)
    wanted = (F.col("n") % 3 == 0) & (F.col("n") % 10 != 0)
    total = lambda frame: frame.agg(F.count("*"), F.sum("n")).first()
    assert total(chosen.within(rows)) == total(rows.filter(wanted))
    assert total(chosen.outside(rows)) == total(rows.filter(~wanted))


def test_few_rows_of_a_large_table_are_moved(spark):
    rows = spark.range(200_000).select(F.col("id").cast("string").alias("id"))
    chosen = KeySet(rows.limit(2_000), "id", few=0)
    assert chosen._candidates(rows, True).count() < 20_000  # 2,000 and about a sixteenth of the others


def test_rows_are_sorted_out_where_they_were_read(spark):
    rows = spark.range(200_000).select(F.col("id").cast("string").alias("id"))
    chosen = KeySet(rows.limit(2_000), "id", few=0)
    found = chosen.in_place(rows)
    assert "hashpartitioning(id#" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() < 20_000 and chosen.within(found).count() == 2_000


def test_merging_files_leaves_one_for_each_small_partition(spark):
    rows = [(str(i), "AB"[i % 2], "2024-03-01T00:00:00Z", "ann") for i in range(40)]
    where = fresh_dir(spark, "merged")
    table = EventTable.create(spark, "merged_" + where[-8:], where, events(spark, rows, FIRST).repartition(4))
    before = spark.conf.get(WRITERS_CONF)
    assert table.compact(every=1) and table.read().count() == 40
    assert len(table.read().inputFiles()) == 2
    with open_partitions(spark, 7):
        assert spark.conf.get(WRITERS_CONF) == "7"
    assert spark.conf.get(WRITERS_CONF) == before
