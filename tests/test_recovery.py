"""Commits that break off, compaction, retention and files that arrive late, on small made-up tables."""

import datetime as dt
import gzip
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import data_dir
from tidewater.plans import ingest
from tidewater.schema import EVENT_SCHEMA
from tidewater.session import fresh_dir
from tidewater.sources import archive
from tidewater.sources.table import EventTable
from tidewater.streaming.ingest import NoNewFiles, ingest_files

FIRST, SECOND = "20240301000000000", "20240302000000000"


def events(spark, rows, commit=None):
    """Events of (id, type, created_at, login)."""
    found = [{"id": i, "type": kind, "created_at": at, "actor": {"login": login}} for i, kind, at, login in rows]
    frame = spark.createDataFrame(found, T.StructType([f for f in EVENT_SCHEMA.fields]))
    return frame if commit is None else frame.withColumn("commit_time", F.lit(commit))


STORED = [("1", "A:b", "2024-03-01T00:00:00Z", "ann"), ("2", "B", "2024-03-01T00:00:00Z", "bo"), (None, "B", "2024-03-01T00:00:00Z", "ann")]
BATCH = [("1", "B", "2024-03-02T00:00:00Z", "ann"), ("3", "A:b", "2024-03-02T00:00:00Z", "cy"), (None, "C", "2024-03-02T00:00:00Z", "bo")]


def new_table(spark, rows=STORED):
    return EventTable.create(spark, "t_" + uuid.uuid4().hex[:8], fresh_dir(spark, "recovery"), events(spark, rows, FIRST))


def content(frame):
    return sorted(map(repr, frame.select("id", "type", "created_at", "actor.login", "commit_time").collect()))


COMMITS = {
    "upsert": lambda spark, table: table.upsert(events(spark, BATCH), SECOND),
    "delete": lambda spark, table: table.delete(spark.createDataFrame([("1",)], "id string"), SECOND),
    "update": lambda spark, table: table.update(spark.createDataFrame([("2",)], "id string"), "2024-03-05T00:00:00Z", SECOND),
    "erase": lambda spark, table: table.erase(spark.createDataFrame([("ann",)], "login string"), SECOND),
}


@pytest.mark.parametrize("name", COMMITS)
@pytest.mark.parametrize("step", [1, 2])
def test_a_commit_that_broke_off_can_run_again(spark, monkeypatch, name, step):
    clean, broken = new_table(spark), new_table(spark)
    COMMITS[name](spark, clean)
    switch, calls = EventTable._repoint, []

    def breaks(self, *args):
        calls.append(args)
        if len(calls) == step:
            raise OSError("made-up loss of the session")
        switch(self, *args)

    with monkeypatch.context() as patch:
        patch.setattr(EventTable, "_repoint", breaks)
        with pytest.raises(OSError):
            COMMITS[name](spark, broken)
    assert COMMITS[name](spark, broken)
    assert content(broken.read()) == content(clean.read())
    assert not COMMITS[name](spark, broken)  # complete: another run changes nothing
    assert content(broken.read()) == content(clean.read())


WIDER = {
    "erase": COMMITS["erase"],
    # The batch brings a new field, so both catalog entries are declared anew.
    "upsert": lambda spark, table: table.upsert(events(spark, BATCH).withColumn("org", F.struct("org.*", F.lit(None).cast("int").alias("size"))), SECOND),
}


@pytest.mark.parametrize("name, every", [("erase", 1), ("upsert", 6)])
def test_a_stop_before_a_catalog_statement_can_be_repeated(spark, monkeypatch, name, every):
    clean, alter, left = new_table(spark), EventTable._alter, []

    def counts(self, statement):
        left.append(statement)
        alter(self, statement)

    with monkeypatch.context() as patch:
        patch.setattr(EventTable, "_alter", counts)
        WIDER[name](spark, clean)
    past = lambda table: sorted(map(repr, table.history().select("id", "actor.login", "commit_time", "op").collect()))
    for step in range(0, len(left), every):
        broken, seen = new_table(spark), []

        def breaks(self, statement):
            seen.append(statement)
            if len(seen) == step + 1:
                raise OSError("made-up loss of the session")
            alter(self, statement)

        with monkeypatch.context() as patch:
            patch.setattr(EventTable, "_alter", breaks)
            with pytest.raises(OSError):
                WIDER[name](spark, broken)
        again = EventTable(spark, broken.name, broken.root)
        WIDER[name](spark, again)
        assert content(again.read()) == content(clean.read()), left[step]
        assert past(again) == past(clean), left[step]


def test_an_erasure_leaves_no_row_in_any_file(spark):
    table = new_table(spark)
    COMMITS["upsert"](spark, table)
    again = EventTable(spark, table.name, table.root)  # another object of the same run
    assert again.erase(spark.createDataFrame([("ann",)], "login string"), "20240303000000000")
    files = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(table.root)
    assert not files.filter("actor.login = 'ann'").count() and files.filter("actor.login = 'bo'").count()
    assert not again.superseded().count()


def test_compaction_keeps_rows_without_a_type(spark):
    table = new_table(spark)
    for day in range(2, 6):
        rows = [(f"{day}{i}", kind, f"2024-03-0{day}T00:00:00Z", "ann") for i, kind in enumerate([None, "B", "A:b"])]
        table.upsert(events(spark, rows), f"2024030{day}000000000")
    before = content(table.read())
    assert table.compact()
    assert content(table.read()) == before


def test_only_whole_objects_are_valid_lines(spark):
    lines = {'{"a":1}': True, ' {"a":[1,{"b":"]"}]}': True, '"{x"': False, '{"a":1}]zz': False, '{"a":1}] [{"b":1}': False,
             '{"a":1},{"b":2}': False, '{"a":1': False, "[1]": False, "": False, '{"a":1},"end of line"]': False}
    found = spark.createDataFrame([(k,) for k in lines], "line string").select("line", archive.is_json_object(F.col("line")).alias("ok"))
    assert {r.line: r.ok for r in found.collect()} == lines


def stage(folder, hour, ids, age_days=0, more=()):
    """An hourly file of made-up events and ``more`` lines, some days old."""
    day = os.path.join(folder, f"archive_file=2024-03-09-{hour}.json.gz")
    os.makedirs(day)
    rows = [{"id": f"{hour}-{i}", "type": "AB"[i % 2], "created_at": f"2024-03-09T{hour:02d}:00:00Z", "actor": {"login": "ann"}} for i in ids]
    with gzip.open(os.path.join(day, "part.txt.gz"), "wt") as file:
        file.write("\n".join([*map(json.dumps, rows), *more]) + "\n")
    written = os.path.getmtime(os.path.join(day, "part.txt.gz")) - 86400 * age_days
    os.utime(os.path.join(day, "part.txt.gz"), (written, written))


def test_streaming_ingest_reads_each_file_once_however_old(spark, tmp_path):
    table, staging = new_table(spark), str(tmp_path / "staged")
    run = lambda: ingest_files(spark, table, staging, str(tmp_path / "progress"), min_bytes=1, max_bytes=1, gate=True)
    for hour in (1, 2, 3):
        stage(staging, hour, range(4))
    assert run()["batches"] == 3  # one gated commit for each file
    stage(staging, 4, range(4), age_days=30)
    table.delete(spark.createDataFrame([("2",)], "id string"), "20240310000000000")  # another commit in between
    assert run()["files"] == 1
    with pytest.raises(NoNewFiles):
        run()
    assert table.read().filter("id like '%-%'").count() == 16
    assert table.commits() == sorted(table.commits()) and len(table.commits()) == 6


def test_consecutive_days_pass_and_repeat_without_change(spark):
    found = ingest.run_pipeline(spark, data_dir("sf0.001"), [dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 20)]).collect()
    assert [(r.outcome, r.rerun_changes) for r in found] == [("passed", 0), ("not staged", 0)]
    assert found[0].committed_rows > 0 and found[1].committed_rows == 0 and found[0].table_rows == found[1].table_rows
