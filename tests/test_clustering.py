"""Lookups in a table laid out by repository and time: whole results from few files."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewater.plans.common import stored_table
from tidewater.sources.clustering import cluster, find_events
from tidewater.sources.dataset import read_table


def content(rows):
    return sorted(map(str, rows.select(F.xxhash64(F.to_json(F.struct("*")))).collect()))


def test_lookups_find_rows_of_later_commits(spark):
    root = data_dir("odd")
    table = stored_table(spark, root, "clustered")
    cluster(table, 20_000)
    batch = read_table(spark, root, "event_batches").drop("batch_commit").filter("type = 'PushEvent'")
    table.upsert(batch, "20240310041203117")
    name = batch.filter("repo.name IS NOT NULL AND id > ' '").select("repo.name").first()[0]
    wanted = content(table.read().filter(F.col("repo.name") == name))
    assert wanted and content(find_events(table, repo_name=name)) == wanted
    cluster(table)
    assert content(find_events(table, repo_name=name)) == wanted
