"""Streaming ingest against a plain-Python newest version per key, and its logs of files and bad lines."""

import json

import pytest

from tests.conftest import data_dir
from tests.simulate import load
from tests.test_recovery import content, new_table, stage
from tidewater.plans import streams
from tidewater.sources.table import EventTable
from tidewater.streaming.ingest import deal, ingest_files


def staged_lines(root):
    """File, line number and parsed object (None if it is no JSON object) of every line in a large enough file."""
    files = load(root, "archive_files")
    names = set(files.loc[files["size_bytes"] >= 1024, "file_name"])
    lines = load(root, "archive_lines")
    for name, number, line in zip(lines["archive_file"], lines["line_no"], lines["line"]):
        if name in names:
            try:
                found = json.loads(line)
            except ValueError:
                found = None
            yield name, number, found if isinstance(found, dict) else None


def newest(events, best=None):
    """Greatest created_at, and the types that have it, of every non-null id; later events win ties."""
    best = dict(best or {})
    for event in events:
        key, rank = event.get("id"), (event.get("created_at") is not None, event.get("created_at") or "")
        if key is not None and (key not in best or rank > best[key][0]):
            best[key] = (rank, {event.get("type")})
        elif key is not None and rank == best[key][0]:
            best[key][1].add(event.get("type"))
    return best


def test_a_restarted_ingest_keeps_every_file_and_bad_line_once(spark):
    root = data_dir("sf0.001")
    table = streams.restarted_table(spark, root)
    lines = list(staged_lines(root))
    activity = load(root, "activity")
    stored = newest({"id": i, "created_at": at} for i, at in zip(activity["id"], activity["created_at"]))
    expected = newest((event for _, _, event in lines if event), stored)
    rows = table.read().collect()
    assert {r.id: r.created_at for r in rows if r.id is not None} == {key: rank[1] or None for key, (rank, _) in expected.items()}
    nulls = sum(i is None for i in activity["id"]) + sum(event is not None and event.get("id") is None for *_, event in lines)
    assert sum(r.id is None for r in rows) == nulls
    files = [r.archive_file for r in table.records("files").collect()]
    assert sorted(files) == sorted({name for name, *_ in lines})
    bad = [(name, line) for name, _, event in lines if event is None for line in [name]]
    assert sorted((r.archive_file, r.archive_file) for r in table.records("rejected").collect()) == sorted(bad)


def test_types_are_counted_by_the_newest_version(spark):
    root = data_dir("sf0.001")
    found = {r.type: r.events for r in streams.live_type_counts_stream(spark, root).collect()}
    types = [kinds for _, kinds in newest(event for *_, event in staged_lines(root) if event).values()]
    assert sum(found.values()) == len(types)
    for kind in set().union(*types, found):  # an id whose newest versions tie counts under either type
        assert sum(kinds == {kind} for kinds in types) <= found.get(kind, 0) <= sum(kind in kinds for kinds in types)


@pytest.mark.parametrize("lost", ["upsert", "_repoint"])
def test_a_repeated_batch_repeats_no_record(spark, tmp_path, monkeypatch, lost):
    table, staging = new_table(spark), str(tmp_path / "staged")
    for hour in (1, 2):
        stage(staging, hour, range(4), more=["{broken"])
    run = lambda: ingest_files(spark, table, staging, str(tmp_path / "progress"), min_bytes=1, max_bytes=1)
    real, calls = getattr(EventTable, lost), []

    def breaks(self, *args):
        calls.append(args)
        if len(calls) == 5:
            raise OSError("made-up loss of the session")
        return real(self, *args)

    with monkeypatch.context() as patch:
        patch.setattr(EventTable, lost, breaks if lost == "_repoint" else lambda *args: 1 / 0)
        with pytest.raises(Exception):
            run()
    run()
    assert sorted((r.archive_file, r.line_no) for r in table.records("rejected").collect()) == [("2024-03-09-1.json.gz", 5), ("2024-03-09-2.json.gz", 5)]
    assert sorted((r.archive_file, r.lines) for r in table.records("files").collect()) == [("2024-03-09-1.json.gz", 5), ("2024-03-09-2.json.gz", 5)]
    assert table.read().filter("id like '%-%'").count() == 8
    assert len(content(table.read())) == 11


def test_files_are_dealt_by_their_sizes():
    files = [("a", 5), ("b", 5), ("c", 6), ("d", 30), ("e", 1), ("f", 9)]
    assert deal(files, 10) == [["a", "b"], ["c"], ["d"], ["e", "f"]]
    assert deal(files, None) == [list("abcdef")]
    assert deal([], 10) == []
