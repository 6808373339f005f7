"""Removal of lines that many documents share, by levelled sorted runs of line hashes.

The index is a set of tables (runs) sorted by line hash, with the number of
documents that hold the line.  Each new batch of documents is counted, merged
against the runs to leave out lines that are known to be common already, and
added as a run of its own.  When a level has too many runs they are merged into
one run of the next level, so a lookup never reads many runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import written

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUNS_PER_LEVEL = 3
HASHES = ["hash", "second_hash"]


def ascii_lower(text: Column) -> Column:
    """A text with A-Z, and no other letter, in lower case."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def line_keys(text: Column) -> Column:
    """For each line what it is compared by: ASCII lower case, without white space at its ends."""
    return F.transform(F.split(ascii_lower(text), "\n", -1), lambda line: F.btrim(line, F.lit(SPACE)))


def _hashes(value: str) -> list[Column]:
    """128 bits that stand for a string, so that different strings do not meet at any realistic size."""
    return [F.xxhash64(value).alias(HASHES[0]), F.xxhash64(F.lit(1), value).alias(HASHES[1])]


class LineRuns:
    """How many documents hold each line, over all batches added so far."""

    def __init__(self, min_documents: int, min_chars: int = 1) -> None:
        self.min_documents, self.min_chars = min_documents, min_chars
        self.levels: list[list[DataFrame]] = []

    def _run(self, counts: DataFrame) -> DataFrame:
        return written(counts.repartition("hash").sortWithinPartitions(*HASHES), "line-run")

    def add(self, documents: DataFrame, text_column: str = "text") -> None:
        """Count a batch; each of its rows is a document that no other batch holds."""
        keys = F.array_distinct(line_keys(F.coalesce(text_column, F.lit(""))))
        lines = documents.select(F.explode(keys).alias("line")).where(F.length("line") >= self.min_chars)
        counts = lines.select(*_hashes("line")).groupBy(*HASHES).agg(F.count("*").alias("documents"))
        for run in (run for level in self.levels for run in level):
            counts = counts.join(run.where(F.col("documents") >= self.min_documents), HASHES, "left_anti")
        self._place(self._run(counts), 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) > RUNS_PER_LEVEL:
            merged, self.levels[level] = self._merged(self.levels[level]), []
            self._place(self._run(merged), level + 1)

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy(*HASHES).agg(F.sum("documents").alias("documents"))

    def common(self) -> DataFrame:
        """Hashes of the lines that at least ``min_documents`` documents hold."""
        merged = self._merged([run for level in self.levels for run in level])
        return merged.where(F.col("documents") >= self.min_documents).select(*HASHES)


def without_common_lines(
    documents: DataFrame, runs: LineRuns, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id``, ``text`` without the lines that `LineRuns.common` holds, ``n_lines`` before, and ``n_dropped``.

    Null and empty texts are one empty line.  Every input row gives one row;
    other columns are left out.  Texts are matched with their common lines by a
    128-bit hash of the text, so copies share the work.
    """
    whole = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    names = ["text_hash", "second_text_hash"]
    marked = whole.select("*", *(column.alias(name) for column, name in zip(_hashes("text"), names)))
    lines = marked.select(*names, F.posexplode(line_keys(F.col("text"))).alias("place", "line"))
    places = lines.where(F.length("line") >= runs.min_chars).select(*names, "place", *_hashes("line"))
    dropped = places.join(runs.common(), HASHES, "left_semi").groupBy(*names).agg(F.collect_set("place").alias("dropped"))
    parts = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("dropped"))
    rest = F.array_join(F.transform(kept, lambda place: F.get(parts, place)), "\n")
    return marked.join(dropped, names, "left").select(
        "id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rest).alias("text"),
        F.size(parts).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def common_line_report(batches: list[DataFrame], min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """For each document of all batches: lines, dropped lines and a digest of what stays."""
    runs = LineRuns(min_documents, min_chars)
    for batch in batches:
        runs.add(batch)
    cleaned = without_common_lines(reduce(DataFrame.union, batches), runs)
    return cleaned.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
