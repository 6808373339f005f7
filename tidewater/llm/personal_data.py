"""Personal data in texts, by patterns and by bootstrapped contextual extraction.

Well-formed e-mail addresses, IP addresses, card and phone numbers are the
seeds, and so are long hexadecimal strings, the usual form of keys and access
tokens; those are only reported behind a good pattern.  The words that
introduce them become lexical patterns.  Patterns and the values that follow
them form a graph which is scored in rounds: a pattern is as good as the share
of its uses that introduce known values, a value as good as its best pattern.
Other identifier-like strings behind good patterns are reported as kind
``found``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import written

KINDS = ("email", "ip", "card", "phone")
FOUND = len(KINDS)
# A match can only start where a run of its first characters starts or where the last match ended,
# so nothing is tried twice; possessive groups keep no stack, however long the match.
PATTERNS = (
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    r"(?:(?<![0-9])|\G)[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    r"[0-9](?:[\x20-]?[0-9])++",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    # Identifier-like: eight or more letters, digits and hyphens with a digit among them.
    r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9][A-Za-z0-9-]{7,}+",
)
# Keys and access tokens: 128 bits or more in hexadecimal digits, letters and numerals among them.
SECRET = r"^(?=[0-9]*+[A-Fa-f])(?=[A-Fa-f]*+[0-9])[0-9A-Fa-f]{32,}+$"
NEEDED = ("@", ".", None, "+", None)
CONTEXT_CHARS = 40
# What introduces a value is the last word before it, whatever signs stand between; a word is a run of letters.
CONTEXT = r"(\p{L}+)[^\p{L}0-9]*$"
NO_LETTERS = r"\P{L}+"
SIGNS = r"[^\p{L}0-9]*$"


def _matches(text: Column, kind: int) -> Column:
    """For each match in order: the length of the text since the last one, its own text, and what introduces it."""
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    gaps = F.split(text, PATTERNS[kind], -1)
    whole = F.transform(
        found,
        lambda value, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("number"),
            F.length(F.get(gaps, i)).alias("gap"),
            value.alias("value"),
            F.substring(F.get(gaps, i), -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
        ),
    )
    return whole if NEEDED[kind] is None else F.when(F.contains(text, F.lit(NEEDED[kind])), whole)


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match is what its kind promises."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    doubled = lambda digit, i: F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    backwards = F.split(F.reverse(digits), "").cast("array<int>")
    luhn = F.aggregate(F.transform(backwards, doubled), F.lit(0), lambda total, digit: total + digit) % 10 == 0
    return (
        F.when(kind == 1, value.rlike(rf"^{part}\.{part}\.{part}\.{part}$"))
        .when(kind == 2, F.when(F.length(digits).between(12, 19), luhn).otherwise(False))
        .when(kind == 3, F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _spans(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``row``, ``id`` and valid matches of all kinds: ``kind``, ``start``, ``end``, ``value`` (hashed), ``seed``, ``before``.

    A document without matches has one row with nulls.  ``before`` is what
    introduces the value; each place has it once, so it is null where a match
    overlaps a well-formed value that was counted already, and where the word
    before belongs to such a value.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    matches = F.concat(*(F.coalesce(_matches(text, kind), F.array()) for kind in range(len(PATTERNS))))
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), matches.alias("all"))
    each = numbered.select("row", "id", F.explode_outer("all").alias("m")).select("row", "id", "m.*")
    # Everything that needs the texts of a match is worked out before rows move; the rest is numbers and one word.
    narrow = each.select(
        "row", "id", "kind", "number",
        F.length("value").alias("length"),
        (F.col("gap") + F.length("value")).alias("step"),
        _valid(F.col("kind"), F.col("value")).alias("valid"),
        ((F.col("kind") < FOUND) | F.col("value").rlike(SECRET)).alias("seed"),
        F.xxhash64("value").alias("value"),
        F.nullif(F.lower(F.regexp_extract("before", CONTEXT, 1)), F.lit("")).alias("before"),
        F.length(F.regexp_extract("before", SIGNS, 0)).alias("signs"),
    ).repartition("row")  # serves both windows
    order = Window.partitionBy("row", "kind").orderBy("number")
    placed = narrow.withColumn("end", F.sum("step").over(order)).withColumn("start", F.col("end") - F.col("length"))
    only = lambda name: F.when(F.col("valid"), F.col(name)).alias(name)
    spans = placed.select("row", "id", *map(only, ("kind", "start", "end", "value", "before", "seed")), "signs")
    base = Window.partitionBy("row").orderBy("start", "kind")
    known = F.col("kind") < FOUND
    seen = F.max(F.when(known, F.col("end"))).over(base.rowsBetween(Window.unboundedPreceding, -1))
    following = F.min(F.when(known, F.col("start"))).over(base.rowsBetween(0, Window.unboundedFollowing))
    alone = (F.coalesce(seen, F.lit(0)) <= F.col("start") - F.col("signs")) & (known | (F.coalesce(following, F.col("end")) >= F.col("end")))
    return spans.withColumn("before", F.when(alone, F.col("before"))).drop("signs")


def good_patterns(spans: DataFrame, words: DataFrame, *, rounds: int = 3, least_values: int = 5, least_score: float = 0.5) -> DataFrame:
    """``before``: contexts that introduce identifiers.

    ``words`` has a row for each use of a word.  A pattern needs
    ``least_values`` different known values and ``least_score``, the share of the
    word's uses that introduce values, each weighted by its own score.  Values of
    any kind count, as what one round finds leads the next to more patterns.
    """
    links = spans.where("before is not null and kind is not null").groupBy("before", "value").agg(
        F.count("*").alias("times"), F.min("kind").alias("kind")
    )
    seeds = spans.where("seed").select("value").distinct().withColumn("score", F.lit(1.0))
    contexts = links.groupBy("before").agg(F.count("*").alias("n")).where(F.col("n") >= least_values)
    uses = words.groupBy("before").agg(F.count("*").alias("uses")).join(contexts, "before", "left_semi")
    links = written(links.join(uses, "before"), "pattern-links")
    known = seeds
    for _ in range(rounds):
        weight = F.coalesce("score", F.lit(0.0))
        patterns = links.join(known, "value", "left").groupBy("before").agg(
            (F.sum(F.col("times") * weight) / F.first("uses")).alias("pattern_score"), F.count(F.when(weight > 0, 1)).alias("values")
        )
        patterns = patterns.where((F.col("values") >= least_values) & (F.col("pattern_score") >= least_score))
        patterns = written(patterns.select("before", F.least("pattern_score", F.lit(1.0)).alias("pattern_score")), "patterns")
        induced = links.join(patterns, "before").groupBy("value").agg(F.max("pattern_score").alias("score"))
        known = seeds.union(induced).groupBy("value").agg(F.max("score").alias("score"))
    return patterns.select("before")


def personal_data(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **patterns: float) -> DataFrame:
    """``row``, ``id`` and one span per row: ``kind`` (a place in `KINDS`, or `FOUND`), ``start``, ``end``.

    Places are characters, ``end`` exclusive.  Documents without a span, null
    and empty texts included, have one row with nulls; rows that repeat stay
    apart by ``row``.  ``found`` spans never overlap others.  Values are only
    stored as hashes.  Other columns are left out; ``patterns`` goes to `good_patterns`.
    """
    spans = written(_spans(documents, id_column, text_column), "personal-data")
    text = F.col(text_column)
    text = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, PATTERNS[0], " ")).otherwise(text)  # an address introduces nothing
    words = documents.select(F.explode(F.split(F.lower(text), NO_LETTERS)).alias("before"))
    good = good_patterns(spans, words, **patterns).withColumn("good", F.lit(True))
    kept = (F.col("kind") < FOUND) | F.col("good")
    only = lambda name: F.when(kept, F.col(name)).alias(name)
    marked = spans.join(good, "before", "left")
    return marked.select("row", "id", *map(only, ("kind", "start", "end")))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """For each document: spans of each kind, a digest of the well-formed ones, and all spans."""
    names = F.array(*map(F.lit, (*KINDS, "found")))
    written_span = lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)
    listed = lambda spans: F.array_join(F.transform(F.array_sort(spans), written_span), ",")
    span = F.struct("start", "kind", "end")
    spans = F.collect_list(F.when(F.col("kind").isNotNull(), span))
    return (
        personal_data(documents)
        .groupBy("row", F.col("id").alias("doc_id"))
        .agg(*(F.count(F.when(F.col("kind") == i, 1)).alias(f"n_{name}") for i, name in enumerate(KINDS)), spans.alias("all"))
        .select(
            "doc_id",
            *(f"n_{name}" for name in KINDS),
            F.sha2(listed(F.filter("all", lambda s: s.kind < FOUND)), 256).alias("base_sha256"),
            listed(F.col("all")).alias("spans"),
        )
    )
