"""Tables kept by day, restores, upkeep, change feeds and the backfill audit, against the plain-Python model."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import simulate
from tests.conftest import data_dir
from tests.test_recovery import COMMITS, FIRST, SECOND, content, events, new_table
from tidewater.plans import history, ingest, mutations
from tidewater.plans.common import commit_sequence, replay, stored_table
from tidewater.schema import EVENT_DATE
from tidewater.session import fresh_dir
from tidewater.sources.archive import backfill_audit
from tidewater.sources.table import EventTable

def keyed(frame):
    rows = frame.filter("id is not null").select("id", "created_at", "commit_time").collect()
    return sorted((tuple(r) for r in rows), key=repr)


def expected(model):
    return sorted(model.snapshot(), key=repr)


def test_a_table_kept_by_day_holds_the_same_rows(spark):
    root = data_dir("odd")
    found, model = mutations.upsert_by_date(spark, root), simulate.replay(root)
    assert keyed(found) == expected(model)
    assert found.filter("id is null").count() == len(model.nulls)
    assert not found.filter(~F.col(EVENT_DATE).eqNullSafe(F.date_format(F.expr("try_cast(created_at as timestamp)"), "yyyy-MM-dd"))).count()


def test_a_row_moves_to_its_new_day_and_the_empty_day_goes(spark):
    rows = [("1", "A", "2024-03-01T00:00:00Z", "ann"), ("2", "A", None, "bo"), ("3", "A", "no time", "bo"), ("4", "B", "2024-03-02T00:00:00Z", "bo")]
    table = EventTable.create(spark, "days_" + fresh_dir(spark, "x")[-8:], fresh_dir(spark, "days"), events(spark, rows, FIRST), EVENT_DATE)
    table.upsert(events(spark, [("1", "A", "2024-03-02T23:30:00-01:00", "ann"), ("2", "A", "2024-03-02T01:00:00Z", "bo")]), SECOND)
    assert {r.id: r.event_date for r in table.read().collect()} == {"1": "2024-03-03", "2": "2024-03-02", "3": None, "4": "2024-03-02"}
    assert spark.sql(f"SHOW PARTITIONS {table.name}").count() == 3
    with pytest.raises(ValueError):
        table.update(spark.createDataFrame([("1",)], "id string"), "2024-03-05T00:00:00Z", "20240303000000000")


def test_restore_rebuilds_the_table_and_undone_commits_apply_again(spark):
    root = data_dir("sf0.001")
    table = replay(stored_table(spark, root, "restored"), spark, root)
    final, undone = content(table.read()), table.commits()[-2]
    model = simulate.replay(root, until=undone)
    for damage in ("", "DROP TABLE {}", "ALTER TABLE {} DROP PARTITION (type = 'PushEvent')"):
        if damage:
            spark.sql(damage.format(table.name))
        table.restore(undone)
        assert keyed(table.read()) == expected(model)
        assert table.read().filter("id is null").count() == len(model.nulls)
        assert table.commits()[-1] == undone
    assert content(replay(table, spark, root).read()) == final


def test_upkeep_keeps_readable_snapshots_and_live_rows(spark):
    root = data_dir("sf0.001")
    report = {r.commit_time: (r.snapshot_rows, r.written_rows) for r in history.maintain_table(spark, root).collect()}
    commits = sorted(c for c, _ in commit_sequence(spark, root))[-5:]
    assert sorted(report) == commits
    for commit in commits:
        model = simulate.replay(root, until=commit)
        written = [c for _, c in model.live.values()] + [c for _, _, c in model.nulls]
        assert report[commit] == (len(written), written.count(commit))


def test_upkeep_again_changes_nothing_and_erased_rows_leave_the_files(spark):
    table = new_table(spark)
    COMMITS["upsert"](spark, table)
    table.erase(spark.createDataFrame([("ann",)], "login string"), "20240303000000000")
    history.maintain(table, retained=1, merge_every=1)
    before, past = content(table.read()), content(table.history())
    files = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(table.root)
    assert not files.filter("actor.login = 'ann'").count()
    history.maintain(table, retained=1, merge_every=1)
    assert table.purge() == (0, 0)
    assert (content(table.read()), content(table.history())) == (before, past)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_lead_from_one_snapshot_to_the_other(spark, folder):
    root = data_dir(folder)
    commits = [c for c, _ in commit_sequence(spark, root)]
    old, new = simulate.replay(root, until=commits[0]), simulate.replay(root, until=commits[-1])
    want = Counter()
    for key in old.live.keys() | new.live.keys():
        a, b = old.live.get(key), new.live.get(key)
        if a is None or b is None or a[1] != b[1]:
            want[key, "insert" if a is None else "delete" if b is None else "update", b and b[1]] += 1
    for _, _, commit in new.nulls:
        want[None, "insert", commit] += commit > commits[0]
    found = history.changes_between_commits(spark, root).collect()
    assert Counter((r.id, r.change, r.commit_time) for r in found) == +want
    assert all(r.previous_type is None for r in found if r.change == "insert")


def test_backfill_audit_sorts_each_event_into_one_state(spark):
    event = lambda i, at: json.dumps({"id": i, "type": "A", "created_at": at})
    # Made-up archive lines, one of them cut off.
    lines = [("a", event("1", "2")), ("a", event("1", "3")), ("a", event("2", "1")), ("a", event("9", None)), ("a", event(None, "1")),
             ("a", '{"id": "8"'), ("b", event("", "1")), ("b", event("3", None)), ("b", event("4", "1"))]
    stored = [("1", "2"), ("1", "1"), ("2", "1"), ("3", None), ("4", None), (None, "9")]
    found = backfill_audit(
        spark.createDataFrame([("a",), ("b",), ("c",)], "file_name string"),
        spark.createDataFrame([(f, i, line) for i, (f, line) in enumerate(lines)], "archive_file string, line_no long, line string"),
        spark.createDataFrame(stored, "id string, created_at string"),
    )
    assert {tuple(r) for r in found.collect()} == {("a", 6, 3, 1, 1, 1), ("b", 3, 3, 1, 1, 1), ("c", 0, 0, 0, 0, 0)}


def test_backfill_audit_covers_every_published_file(spark):
    root = data_dir("sf0.001")
    found = ingest.backfill_audit(spark, root).collect()
    files, lines = (len(simulate.load(root, f"published_{name}")) for name in ("files", "lines"))
    assert len(found) == files and sum(r.lines for r in found) <= lines
    assert all(r.events == r.missing_events + r.outdated_events + r.current_events for r in found)


@pytest.mark.parametrize("by", ["type", EVENT_DATE])
def test_commits_are_merged_into_the_partitions_together(spark, by):
    rows = [("1", "A", "2024-03-01T00:00:00Z", "ann"), ("1", "B", "2024-03-02T00:00:00Z", "ann"), ("2", "A", "2024-03-01T00:00:00Z", "bo"),
            ("3", "C", "2024-03-03T00:00:00Z", "bo"), ("4", "C", None, "bo"), (None, "D", "2024-03-04T00:00:00Z", "cy")]
    batches = [[("2", "B", "2024-03-02T00:00:00Z", "bo"), ("5", "E", "2024-03-05T00:00:00Z", "bo"), (None, "A", None, "bo")], ["1", "3", "5", "9"],
               [("3", "A", "2024-03-01T00:00:00Z", "bo"), ("2", "A", "2024-03-01T00:00:00Z", "late"), ("4", "B", None, "cy")]]
    tables = [EventTable.create(spark, "merged_" + fresh_dir(spark, "x")[-8:], fresh_dir(spark, "merged"), events(spark, rows, FIRST), by) for _ in range(2)]
    written = []
    for at_once, table in zip((True, False), tables):
        for day, batch in enumerate(batches, 2):
            if isinstance(batch[0], str):
                table.delete(spark.createDataFrame([(key,) for key in batch], "id string"), f"2024030{day}000000000", publish=at_once)
            else:
                table.upsert(events(spark, batch), f"2024030{day}000000000", publish=at_once)
            written.append(content(table.read()))
    assert written[:3] == written[3:]
    assert content(spark.table(tables[1].name)) == content(events(spark, rows, FIRST))  # no partition was rewritten
    tables[1].publish()
    assert [content(spark.table(t.name)) for t in tables] == [written[2]] * 2
    assert [content(t.history()) for t in tables][0] == content(tables[1].history())
    folders = {file.split("/data/")[1].split("/")[0].split("-")[0] for file in spark.table(tables[1].name).inputFiles()}
    assert folders <= {"initial", "merged"}
