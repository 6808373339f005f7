"""The raw hourly archive: JSON lines as published, and the staging area that holds them.

Lines are handled as a DataFrame ``(archive_file, line_no, line)``.  Staged
gzip files are read with :func:`read_staged_lines`; gzip is not splittable, so
each file is one task, and the line number within a file is derived from the
scan order without a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.time import archive_file_name, event_time, window_hours, ts_lit
from tidewater.schema import EVENT_FIELDS, EVENT_SCHEMA
from tidewater.session import use_utc

#: Pattern of an hourly archive file name (the hour is not zero-padded).
ARCHIVE_NAME = r"(\d{4}-\d{2}-\d{2}-\d{1,2}\.json\.gz)"

#: Files smaller than this many bytes are treated as not staged.
MIN_BYTES = 1024

_STRICT = {"allowSingleQuotes": "false", "allowUnquotedFieldNames": "false", "allowNumericLeadingZeros": "false",
           "allowNonNumericNumbers": "false", "allowBackslashEscapingAnyCharacter": "false",
           "allowUnquotedControlChars": "false", "mode": "PERMISSIVE"}


def is_json_object(line: Column) -> Column:
    """True when the text is exactly one syntactically valid JSON object.

    The line and a marker are parsed as the two elements of a JSON array.  That
    fails for truncated or malformed text, and whatever follows the object, a
    closing bracket included, keeps the marker from being the second of two.
    """
    mark = F.md5(line)  # no line can hold its own digest
    marked = F.concat(F.lit("["), line, F.lit(',"'), mark, F.lit('"]'))
    parsed = F.from_json(marked, T.ArrayType(T.StringType()), _STRICT)
    whole = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1)) == mark) & line.rlike(r"^[ \t\r\n]*\{")
    return F.coalesce(whole, F.lit(False))


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not exactly one JSON object: archive_file, line_no, line_length (characters)."""
    bad = lines.filter(~is_json_object(F.col("line")))
    return bad.select("archive_file", "line_no", F.length("line").cast("int").alias("line_length"))


def parse_events(lines: DataFrame, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Read valid lines under the event contract; undeclared fields are dropped, absent ones are null.

    Keeps ``archive_file`` and ``line_no`` next to the event fields.  Callers
    decide what to do with invalid lines first (see :func:`invalid_lines`).
    """
    parsed = lines.filter(is_json_object(F.col("line"))).select(
        "archive_file", "line_no", F.from_json(F.col("line"), schema, {"mode": "PERMISSIVE"}).alias("_e")
    )
    return parsed.select(*[F.col(f"_e.{f.name}").alias(f.name) for f in schema.fields], "archive_file", "line_no")


def events_only(parsed: DataFrame) -> DataFrame:
    return parsed.select(*EVENT_FIELDS)


class UnreadableLines(RuntimeError):
    """A batch holds lines that are not JSON objects; nothing was committed."""


def require_readable(lines: DataFrame, sample: int = 5) -> None:
    """Raise :class:`UnreadableLines` naming a few bad lines when any line is not one JSON object."""
    refuse(invalid_lines(lines), sample)


def refuse(bad: DataFrame, sample: int = 5) -> None:
    """Raise :class:`UnreadableLines` naming a few of the ``bad`` lines (archive_file, line_no), if there are any."""
    found = bad.orderBy("archive_file", "line_no").limit(sample).collect()
    if found:
        where = ", ".join(f"{r.archive_file}:{r.line_no}" for r in found)
        raise UnreadableLines(f"unparseable archive lines, for example {where}")


def checked_events(lines: DataFrame, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Every line with ``readable`` and, if it is, its ``event`` under the contract: one pass serves checks and ingest."""
    marked = lines.select("archive_file", "line_no", "line", is_json_object(F.col("line")).alias("readable"))
    event = F.when(F.col("readable"), F.from_json(F.col("line"), schema, {"mode": "PERMISSIVE"}))
    return marked.select("archive_file", "line_no", "readable", event.alias("event"))


def read_staged_lines(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Read staged gzip JSON-lines files as (archive_file, line_no, line, file_size).

    ``archive_file`` is the archive name found in the file's path (the file
    itself or its folder); ``line_no`` counts lines from 1 within each file.
    """
    raw = spark.read.format("text").option("recursiveFileLookup", "true").load(staging_dir)
    return number_lines(raw)


def number_lines(raw: DataFrame) -> DataFrame:
    """Number the lines of a text scan per file, in file order.

    A gzip file is read whole by one task in order, so the position of a line
    is its scan id minus the first scan id of its file.  Only one row per file
    is aggregated and joined back (a broadcast of the file list).
    """
    scanned = raw.select(
        F.regexp_extract(F.col("_metadata.file_path"), ARCHIVE_NAME, 1).alias("archive_file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_size").alias("file_size"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    first = scanned.groupBy("_path").agg(F.min("_pos").alias("_first"))
    return scanned.join(first, "_path").select(
        "archive_file", (F.col("_pos") - F.col("_first") + 1).alias("line_no"), "line", "file_size"
    )


def expected_hours(spark: SparkSession, now: dt.datetime | str, lag_hours: int = 3, hours: int = 24) -> DataFrame:
    """The window's hours: hour_start and the archive file name of each."""
    use_utc(spark)
    start, end = window_hours(now, lag_hours, hours)
    seq = F.sequence(ts_lit(start), ts_lit(end - dt.timedelta(hours=1)), F.expr("INTERVAL 1 HOUR"))
    hours_df = spark.range(1).select(F.explode(seq).alias("hour_start"))
    return hours_df.select("hour_start", archive_file_name(F.col("hour_start")).alias("file_name"))


def staging_coverage(
    spark: SparkSession,
    listing: DataFrame,
    lines: DataFrame,
    now: dt.datetime | str,
    min_bytes: int = MIN_BYTES,
    lag_hours: int = 3,
    hours: int = 24,
) -> DataFrame:
    """Per expected hour: its file, size, line count and status ``staged``, ``too_small`` or ``missing``.

    Only lines of the expected files are counted, and they are aggregated
    before the join, so the join sees one row per file.
    """
    expected = expected_hours(spark, now, lag_hours, hours)
    sizes = listing.select("file_name", F.col("size_bytes").cast("bigint").alias("size_bytes"))
    wanted = [r.file_name for r in expected.select("file_name").collect()]
    counts = lines.filter(F.col("archive_file").isin(wanted)).groupBy(F.col("archive_file").alias("file_name")).agg(F.count(F.lit(1)).alias("line_count"))
    joined = expected.join(sizes, "file_name", "left").join(counts, "file_name", "left")
    status = (
        F.when(F.col("size_bytes").isNull(), F.lit("missing"))
        .when(F.col("size_bytes") < min_bytes, F.lit("too_small"))
        .otherwise(F.lit("staged"))
    )
    return joined.select(
        "hour_start", "file_name", "size_bytes",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        status.alias("status"),
    ).orderBy("hour_start")


def backfill_audit(listing: DataFrame, lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Per listed file: its lines and distinct events, and how many events are missing, outdated or current in ``stored``.

    An event is outdated when the file has a greater ``created_at`` than any
    stored row of its id.  Unreadable lines and lines without an id only count
    as lines.  Both sides are reduced to one row per id before they are joined.
    """
    newest = F.max("created_at")
    events = parse_events(lines).filter("id is not null").groupBy("archive_file", "id").agg(newest.alias("published_at"))
    known = stored.filter("id is not null").groupBy("id").agg(newest.alias("stored_at"), F.lit(True).alias("known"))
    newer = F.col("published_at").isNotNull() & (F.col("stored_at").isNull() | (F.col("published_at") > F.col("stored_at")))
    state = F.when(F.col("known").isNull(), "missing").when(newer, "outdated").otherwise("current")
    states = events.join(known, "id", "left").withColumn("state", state)
    names = ["missing", "outdated", "current"]
    counts = states.groupBy("archive_file").agg(
        F.count("*").alias("events"), *(F.count_if(F.col("state") == name).alias(f"{name}_events") for name in names)
    )
    sizes = lines.groupBy("archive_file").agg(F.count("*").alias("lines"))
    per_file = listing.select("file_name", F.col("file_name").alias("archive_file"))
    found = per_file.join(sizes, "archive_file", "left").join(counts, "archive_file", "left")
    return found.select("file_name", *(F.coalesce(n, F.lit(0)).alias(n) for n in ("lines", "events", *(f"{n}_events" for n in names))))


class NothingStaged(RuntimeError):
    """No hour of the window is staged; the run stops before ingesting."""


def window_events(events: DataFrame, now: dt.datetime | str, lag_hours: int = 3, hours: int = 24) -> DataFrame:
    """Events whose ``created_at`` falls in the window, tagged with their hourly ``archive_file`` name."""
    start, end = window_hours(now, lag_hours, hours)
    ts = event_time(F.col("created_at"))
    return (
        events.withColumn("_ts", ts)
        .filter((F.col("_ts") >= ts_lit(start)) & (F.col("_ts") < ts_lit(end)))
        .withColumn("archive_file", archive_file_name(F.col("_ts")))
        .drop("_ts")
    )


def stage_hourly(events: DataFrame, staging_dir: str) -> None:
    """Write events as gzip JSON lines, one folder per archive hour (``archive_file=<name>``).

    ``staging_dir`` must be a new folder: each run stages into its own folder
    instead of clearing an old one.  Rows are gathered by hour, and large
    hours are split, so each hour is written by as few tasks as its size needs.
    """
    cols = [c for c in EVENT_FIELDS if c in events.columns]
    (
        events.select(*cols, "archive_file")
        .hint("rebalance", "archive_file")
        .write.mode("errorifexists")
        .partitionBy("archive_file")
        .option("compression", "gzip")
        .option("ignoreNullFields", "true")
        .json(staging_dir)
    )


def stage_lines(lines: DataFrame, staging_dir: str) -> str:
    """Write raw archive lines as gzip text, one folder per archive file (``archive_file=<name>``), lines in order.

    Files of a later call are added to the staging area, which is returned.
    """
    ordered = lines.repartition("archive_file").sortWithinPartitions("archive_file", "line_no").select("archive_file", "line")
    ordered.write.mode("append").partitionBy("archive_file").option("compression", "gzip").text(staging_dir)
    return staging_dir


def read_staged_events(spark: SparkSession, staging_dir: str, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Read staged JSON-lines events under the contract, failing on a malformed line."""
    df = (
        spark.read.schema(schema).option("mode", "FAILFAST").option("recursiveFileLookup", "true").json(staging_dir)
    )
    return df.withColumn("archive_file", F.regexp_extract(F.col("_metadata.file_path"), ARCHIVE_NAME, 1))


