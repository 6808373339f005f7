"""Erasure on request and the backfill after an outage, on the odd tables."""

import json
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.simulate import load
from tests.test_recovery import content
from tidewater.plans import repairs
from tidewater.plans.common import replay, stored_table
from tidewater.sources.dataset import read_table


def test_erasure_reaches_every_file_and_later_ingests(spark):
    root = data_dir("odd")
    found = repairs.erasure_run(spark, root).collect()
    requests = load(root, "erasure_requests")
    assert {r.request_id: r.login for r in found} == {i: login for i, login in zip(requests["request_id"], requests["login"])}
    table = replay(stored_table(spark, root, "expected"), spark, root)
    table.retain()
    logins = lambda frame: Counter(r[0] for r in frame.select("actor.login").collect())
    live, versions = logins(table.read()), logins(table.history().filter("op = 'U'"))
    lines = Counter((json.loads(line).get("actor") or {}).get("login") for line in load(root, "published_lines")["line"])
    count = lambda counts, login: 0 if login is None else counts[login]
    for r in found:
        assert (r.erased_rows, r.erased_versions, r.blocked_lines, r.left_rows) == (*(count(c, r.login) for c in (live, versions, lines)), 0)
    assert sum(r.erased_rows for r in found) and sum(r.blocked_lines for r in found)


def test_a_repeated_erasure_reports_the_same(spark):
    root = data_dir("sf0.001")
    requests, table = read_table(spark, root, "erasure_requests"), stored_table(spark, root, "repeated")
    others = content(table.read().join(requests.filter("login is not null"), F.col("actor.login") == F.col("login"), "left_anti"))
    report = lambda: sorted(map(tuple, repairs.fulfil_erasures(table, requests, "20240401000000000").collect()))
    first = report()
    assert report() == first and sum(r[1] for r in first)
    assert content(table.read()) == others


def test_backfill_leaves_no_gap_and_loads_nothing_twice(spark):
    root = data_dir("odd")
    table = stored_table(spark, root, "backfill")
    listing, lines = read_table(spark, root, "published_files"), read_table(spark, root, "published_lines")
    found = repairs.backfill(table, listing, lines, "20240401000000000").collect()
    sizes = dict(zip(*(load(root, "published_files")[name] for name in ("file_name", "size_bytes"))))
    assert {r.file_name for r in found} == set(sizes)
    for r in found:
        assert r.action == ("too_small" if sizes[r.file_name] < 1024 else "loaded" if r.gap_before else "current")
        assert r.gap_after == 0 or r.action == "too_small"
    assert any(r.action == "loaded" for r in found)
    before = content(table.read())
    again = repairs.backfill(table, listing, lines, "20240402000000000").collect()
    assert not any(r.action == "loaded" for r in again) and content(table.read()) == before
