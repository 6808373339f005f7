"""The watch over staged files: alerts, restarts and the order of reading."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.session import fresh_dir
from tidewater.streaming.arrivals import raised_alerts, watch_arrivals

SCHEMA = "file_name string, hour_start timestamp, size_bytes long, staged_at timestamp"


def at(hour, minute=0):
    return dt.datetime(2024, 3, 9, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour, minutes=minute)


# Made-up arrivals. Hour 0 comes exactly when it is due, 1 late, 2 too small, 3 never, 4 small and then in time; 5 and 6 are not due.
FILES = [
    ("0", at(0), 5000, at(4)), ("1", at(1, 20), 5000, at(5, 1)), ("2", at(2), 1023, at(4, 30)),
    ("4", at(4), 10, at(5)), ("4 again", at(4), 1024, at(7)), ("5", at(5), 5000, at(9)), ("6", at(6), 5000, at(8, 30)),
]
LATE = {(1, "late", 5), (2, "too_small", None), (3, "missing", None)}


def found(frame):
    hour = F.hour("arrived_at")
    return {tuple(r) for r in frame.select(F.hour("hour_start"), "status", hour).collect()}


def watch(spark, batches):
    staging, folder = fresh_dir(spark, "listing"), fresh_dir(spark, "watch")
    for files in batches:
        spark.createDataFrame(files, SCHEMA).coalesce(1).write.mode("append").parquet(staging)
        result = watch_arrivals(spark.readStream.schema(SCHEMA).parquet(staging), folder)
    return found(result), raised_alerts(spark, folder)


def test_files_read_at_once_or_one_by_one_give_the_same_hours(spark):
    in_order = sorted(FILES, key=lambda f: f[3])
    for batches in ([FILES], [in_order[:4], in_order[4:]], [FILES[4:], FILES[:4]]):
        assert watch(spark, batches)[0] == LATE


def test_a_restart_raises_each_alert_once(spark):
    in_order = sorted(FILES, key=lambda f: f[3])
    _, alerts = watch(spark, [in_order[:3], in_order[3:5], in_order[5:], [("1 again", at(1), 9000, at(9))]])
    assert sorted(r[0] for r in alerts.select(F.hour("hour_start")).collect()) == [1, 2, 3]


def test_an_empty_listing_raises_nothing(spark):
    assert watch(spark, [[]])[0] == set()
