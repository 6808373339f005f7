"""Hand-built rows for the edge cases of each operator (all values are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions.actors import actor_type
from tidewater.operators import charts, flat, merge, quality
from tidewater.operators.approx import approx_top_k
from tidewater.operators.evolution import SchemaChangeRefused, evolve_schema, schema_changes
from tidewater.operators.history import delete_markers, snapshot_as_of, as_versions, combine
from tidewater.plans import ingest
from tidewater.schema import EVENT_SCHEMA, stored_schema
from tidewater.sources import archive


def events(spark, rows, schema="id string, type string, created_at string, commit_time string"):
    return spark.createDataFrame(rows, schema)


def test_time_parts_week_edges(spark):
    df = events(spark, [("1", "A", "2024-01-01T00:00:00Z", "c"), ("2", "A", "2024-01-07T23:59:59Z", "c"),
                        ("3", "A", "2024-01-07T23:30:00+02:00", "c"), ("4", "A", "2024-01-01T00:00:00.250Z", "c"),
                        ("5", "A", "not a time", "c"), ("6", "A", None, "c")])
    got = {r.id: (r.day_name, r.event_hour) for r in flat.time_parts(df).collect()}
    assert got["1"] == ("1. Mon", 0)
    assert got["2"] == ("7. Sun", 23)
    assert got["3"] == ("7. Sun", 21)
    assert got["4"] == ("1. Mon", 0)
    assert got["5"] == (None, None) and got["6"] == (None, None)


def test_bot_rule_is_exact_and_case_sensitive(spark):
    logins = ["x[bot]", "Copilot", "web-flow", "github-actions", "robot", "copilot", "x[BOT]", "Copilot ", None]
    df = spark.createDataFrame([(x,) for x in logins], "login string")
    got = [r[0] for r in df.select(actor_type(F.col("login"))).collect()]
    assert got == ["Automation & Bots"] * 4 + ["Human Developers"] * 5


def test_key_checks_count_blank_and_duplicate_ids(spark):
    # Ids: null, empty, a space, a tab, and a repeated "a".
    df = events(spark, [(None, "A", "t", "c"), ("", "A", "t", "c"), (" ", "B", "t", "c"), ("\t", "B", "t", "c"),
                        ("a", "A", "t", "c"), ("a", "A", "t", "c")])
    assert quality.check_key_present(df).first().observed == 4
    assert quality.check_key_unique(df).first().observed == 1


@pytest.mark.parametrize("newest,passed", [("2024-01-30T03:00:00Z", True), ("2024-01-30T02:59:59Z", False), (None, False)])
def test_freshness_bound_is_inclusive(spark, newest, passed):
    df = events(spark, [("1", "A", newest, "c")])
    row = quality.check_freshness(df, dt.datetime(2024, 1, 31, 3, 0, 0)).first()
    assert row.passed is passed


def test_gate_fails_on_empty_table_and_single_type(spark):
    empty = events(spark, [])
    with pytest.raises(RuntimeError):
        quality.quality_gate(spark, empty, "2024-01-31T00:00:00Z")
    one_type = events(spark, [("1", "A", "2024-01-31T00:00:00Z", "c1"), ("2", "A", "2024-01-31T00:00:00Z", "c1")])
    with pytest.raises(quality.QualityGateFailed, match="partition_diversity"):
        quality.quality_gate(spark, one_type, "2024-01-31T00:00:00Z")


def test_rates_with_zero_denominators_are_null(spark):
    df = spark.createDataFrame([("PushEvent", "action")], "type string, action string")
    pr = {r.action: r for r in charts.pull_request_lifecycle(df).collect()}
    assert set(pr) == {"opened", "merged", "closed"}
    assert all(r.events == 0 and r.share is None and r.merge_rate is None for r in pr.values())
    issues = charts.issue_resolution(df).first()
    assert (issues.opened, issues.closed, issues.close_rate) == (0, 0, None)


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "k string")
    assert [(r.rank, r.k, r.events) for r in charts.top_k(df, "k", 2).collect()] == [(1, "c", 2), (2, "a", 1)]


def test_dedupe_keeps_null_key_rows_and_newest_version(spark):
    df = events(spark, [(None, "A", "1", "c"), (None, "A", "1", "c"), ("k", "A", "1", "c"), ("k", "B", "3", "c"),
                        ("k", "C", None, "c")])
    got = sorted(merge.dedupe_latest(df).collect(), key=lambda r: (r.id is None, r.id or ""))
    assert [(r.id, r.type) for r in got] == [("k", "B"), (None, "A"), (None, "A")]


def test_upsert_moves_a_key_and_prefers_incoming_on_ties(spark):
    stored = events(spark, [("1", "A", "2024-01-01", "c1"), ("2", "A", "2024-01-05", "c1"), ("3", "A", "2024-01-01", "c1")])
    incoming = events(spark, [("1", "B", "2024-01-02", "c2"), ("2", "B", "2024-01-04", "c2"), ("3", "B", "2024-01-01", "c2")])
    got = {r.id: (r.type, r.commit_time) for r in merge.upsert(stored, incoming).collect()}
    assert got == {"1": ("B", "c2"), "2": ("A", "c1"), "3": ("B", "c2")}


def test_delete_then_reinsert_is_absent_in_between(spark):
    rows = as_versions(events(spark, [("1", "A", "2024-01-01", "c1")]))
    again = as_versions(events(spark, [("1", "A", "2023-01-01", "c3")]))
    marker = delete_markers(spark.createDataFrame([("1",)], "id string"), "c2")
    history = combine(rows, marker, again)
    assert snapshot_as_of(history, "c1").count() == 1
    assert snapshot_as_of(history, "c2").count() == 0
    assert [r.created_at for r in snapshot_as_of(history, "c3").collect()] == ["2023-01-01"]


def test_unknown_delete_keys_change_nothing(spark):
    stored = events(spark, [("1", "A", "t", "c"), (None, "A", "t", "c")])
    keys = spark.createDataFrame([("9",), (None,)], "id string")
    assert merge.delete_keys(stored, keys).count() == 2


def test_json_object_validation(spark):
    # Made-up lines: valid, truncated, two objects, array, scalar, single quotes, trailing text.
    lines = ['{"id": "1"}', '{"id": "1"', '{"a":1} {"b":2}', '[{"id":"1"}]', '5', "{'id':'1'}", '{"a":1}xyz', '  {"a": [1, {"b": null}]}  ']
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "archive_file string, line_no long, line string")
    bad = sorted(r.line_no for r in archive.invalid_lines(df).collect())
    assert bad == [1, 2, 3, 4, 5, 6]


def test_parse_drops_undeclared_fields_and_nulls_absent_records(spark):
    line = '{"id": "7", "type": "PushEvent", "extra": 1, "payload": {"size": 3, "push_id": 5}, "actor": {"login": "x", "site_admin": false}}'
    df = spark.createDataFrame([("f", 1, line)], "archive_file string, line_no long, line string")
    row = archive.parse_events(df).first()
    assert row.id == "7" and row.payload.push_id == 5 and row.actor.login == "x"
    assert row.org is None and "extra" not in row.asDict()


def test_staging_coverage_statuses(spark):
    listing = spark.createDataFrame([("2024-01-30-1.json.gz", 1023), ("2024-01-30-2.json.gz", 1024)],
                                    "file_name string, size_bytes long")
    lines = spark.createDataFrame([("2024-01-30-2.json.gz", 1, "{}")], "archive_file string, line_no long, line string")
    report = {r.file_name: (r.status, r.line_count) for r in
              archive.staging_coverage(spark, listing, lines, "2024-01-31T03:00:00Z").collect()}
    assert len(report) == 24
    assert report["2024-01-30-1.json.gz"] == ("too_small", 0)
    assert report["2024-01-30-2.json.gz"] == ("staged", 1)
    assert report["2024-01-31-0.json.gz"] == ("missing", 0)


def test_schema_evolution_accepts_additions_and_widening_only():
    stored = stored_schema(EVENT_SCHEMA)
    verdicts = {p: v for p, _, _, v in schema_changes(stored, stored)}
    assert set(verdicts.values()) == {"same"}
    from pyspark.sql import types as T

    renamed = T.StructType([T.StructField("key", T.StringType())] + EVENT_SCHEMA.fields[1:])
    with pytest.raises(SchemaChangeRefused):
        evolve_schema(EVENT_SCHEMA, renamed)
    narrowed = T.StructType([f if f.name != "payload" else T.StructField("payload", T.StringType()) for f in EVENT_SCHEMA.fields])
    with pytest.raises(SchemaChangeRefused):
        evolve_schema(EVENT_SCHEMA, narrowed)


def test_approx_top_k_error_bound(spark):
    # A hot value with a third of the rows, a long tail of single values.
    values = ["hot"] * 3000 + ["warm"] * 500 + [f"v{i}" for i in range(5500)]
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(7)
    eps = 0.01
    got = {r.v: r.estimate for r in approx_top_k(df, "v", 2, eps).collect()}
    assert set(got) == {"hot", "warm"}
    assert 3000 - eps * len(values) <= got["hot"] <= 3000
    assert 500 - eps * len(values) <= got["warm"] <= 500


def test_changed_rows_are_counted_with_their_repeats(spark):
    state = lambda *rows: spark.createDataFrame([(r,) for r in rows], "row long")
    assert ingest._changed_rows(state(1, 2, 2, -3), state(2, -3, 1, 2)) == 0
    assert ingest._changed_rows(state(1, 1, 2, 2), state(1, 1, 4098, 4098)) == 4
    assert ingest._changed_rows(state(1, 2, 2), state(2, 1, -7)) == 2
