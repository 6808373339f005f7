"""Prefix tree of conversations: which openings are shared, and what sharing them saves.

A node stands for conversations that begin with the same turns.  Sums over
subtrees come from an Euler tour: each node has an arc that enters it and one
that leaves it, and the arcs form one list around the tree.  The list is ranked
by contraction: in each pass arcs whose number is a local maximum are merged
into the one before, which drops about a third; a short rest is walked, and the
dropped arcs follow in reverse order.  A subtree's sum is the difference between
the sums at its two arcs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import written

SHORT_LIST = 1 << 15
WORD = r"[^\x20\x09-\x0D]+"
PREFIX = ["hash", "second_hash"]


def _earlier(rows: DataFrame, combine, value: str) -> DataFrame:
    """For each conversation and part of the table, ``value`` combined over the parts before; one row for each."""
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn(f"earlier_{value}", combine(value).over(before))


def prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with its ``depth`` and 128 bits that stand for all turns up to it, and for those before it.

    Turns are dealt by conversation and turn, so even one conversation with most
    turns is spread out; what earlier parts of it add up to is one row each.
    """
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    text = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    dealt = turns.select("conv_id", "turn", *text).repartitionByRange(*order).sortWithinPartitions(*order)
    content = [F.xxhash64(F.lit(seed), "role", "text").alias(name) for seed, name in enumerate(PREFIX)]
    words = F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")
    placed = written(dealt.select("conv_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"), *content, words), "turns")
    local = ["conv_id", "part"]
    sizes = _earlier(placed.groupBy(*local).agg(F.count("*").alias("turns"), F.min("at").alias("first")), F.sum, "turns")
    depth = F.col("at") - F.col("first") + 1 + F.coalesce("earlier_turns", F.lit(0))
    deep = placed.join(sizes, local).withColumn("depth", depth)
    for name in PREFIX:
        deep = deep.withColumn(name, F.xxhash64(name, "depth"))
    sums = deep.groupBy(*local).agg(*(F.bit_xor(name).alias(f"all_{name}") for name in PREFIX))
    running = Window.partitionBy(*local).orderBy("at")
    for name in PREFIX:
        sums = _earlier(sums, F.bit_xor, f"all_{name}")
    found = deep.join(sums, local)
    for name in PREFIX:
        upto = F.bit_xor(name).over(running).bitwiseXOR(F.coalesce(f"earlier_all_{name}", F.lit(0)))
        found = found.withColumn(f"upto_{name}", upto)
    return found.select(
        "conv_id", "depth", "words", *(F.col(f"upto_{name}").alias(name) for name in PREFIX),
        *(F.col(f"upto_{name}").bitwiseXOR(F.col(name)).alias(f"parent_{name}") for name in PREFIX),
    )


def sums_to_the_end(arcs: DataFrame, values: list[str], short: int = SHORT_LIST) -> DataFrame:
    """For each ``arc`` of a list (``arc``, ``next``, null for the last) the sums of ``values`` from it to the end."""
    columns = ["arc", "next", *values]
    dropped = []
    now = written(arcs.select(*columns), "arcs")
    while now.count() > short:
        seed = F.lit(len(dropped))
        height = lambda name: F.xxhash64(seed, name)
        rises = F.col("next").isNotNull() & (height("next") > height("arc"))
        lower = now.where(rises).select(*(F.col(name).alias(f"p_{name}") for name in columns))
        falls = now.where(F.col("next").isNull() | (height("next") < height("arc")))
        # Both sides are filled where an arc is a maximum: it is merged into the one before.  The others stay as they are.
        step = written(falls.join(lower, F.col("arc") == F.col("p_next"), "full"), "arcs")
        dropped.append(step.where("arc is not null and p_arc is not null").select(*columns))
        total = [(F.coalesce(v, F.lit(0)) + F.coalesce(f"p_{v}", F.lit(0))).alias(v) for v in values]
        follower = F.when(F.col("arc").isNotNull(), F.col("next")).otherwise(F.col("p_next"))
        now = step.select(F.coalesce("p_arc", "arc").alias("arc"), follower.alias("next"), *total)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not found:
            return
        rest = pa.Table.from_batches(found)
        arcs, amounts = rest.column("arc").to_pylist(), np.stack([rest.column(v).to_numpy() for v in values], axis=1)
        number = {arc: i for i, arc in enumerate(arcs)}
        before = {after: arc for arc, after in zip(arcs, rest.column("next").to_pylist())}
        order, at = [], None
        while at in before:  # from the end to the start
            at = before[at]
            order.append(number[at])
        sums = np.cumsum(amounts[order].reshape(-1, len(values)), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([arcs[i] for i in order]), *(pa.array(column) for column in sums.T)], ["arc", *values])

    schema = "arc long, " + ", ".join(f"{v} long" for v in values)
    sums = written(now.repartition(1).mapInArrow(walk, schema), "arc-sums")
    for step in reversed(dropped):
        known = sums.select(F.col("arc").alias("next"), *(F.col(v).alias(f"after_{v}") for v in values))
        back = step.join(known, "next", "left").select("arc", *((F.col(v) + F.coalesce(f"after_{v}", F.lit(0))).alias(v) for v in values))
        sums = written(sums.union(back), "arc-sums")
    return sums


def tour(nodes: DataFrame) -> DataFrame:
    """The arcs around the tree of ``nodes`` (``node``, ``parent``, ``saved``): ``2 * node`` enters, the next number leaves.

    The children of a node are linked part by part, so a node with most of all children is spread out.
    """
    part = F.shiftright("node", 33).alias("part")
    children = nodes.where("parent is not null").select("parent", "node", part)
    heads = children.groupBy("parent", "part").agg(F.min("node").alias("head"))
    ahead = heads.withColumn("next_head", F.lead("head").over(Window.partitionBy("parent").orderBy("part"))).drop("head")
    sibling = F.lead("node").over(Window.partitionBy("parent", "part").orderBy("node"))
    linked = children.withColumn("sibling", sibling).join(ahead, ["parent", "part"]).select("node", F.coalesce("sibling", "next_head").alias("sibling"))
    first = children.groupBy(F.col("parent").alias("node")).agg(F.min("node").alias("child"), F.count("*").alias("n_children"))
    return nodes.join(linked, "node", "left").join(first, "node", "left")


def digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` over the ids of its ``ends``, ascending and joined by commas.

    The ids are joined in sorted pieces first, so the last step reads few rows even for a node where most conversations end.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            nodes, ids = batch.column("node").to_numpy(), batch.column("conv_id").to_pylist()
            edges = [0, *(np.flatnonzero(nodes[1:] != nodes[:-1]) + 1).tolist(), len(ids)]
            spans = list(zip(edges, edges[1:]))
            columns = [nodes[edges[:-1]], [ids[start] for start, _ in spans], [",".join(map(str, ids[a:b])) for a, b in spans]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "least", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        done = lambda: pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(found, pa.string())], ["node", "ends_sha256"])
        for batch in batches:
            nodes, found = [], []
            for now, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if now == node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    nodes, found = nodes + [node], found + [state.hexdigest()]
                node, state = now, hashlib.sha256(ids.encode())
            yield done()
        if state:
            nodes, found = [node], [state.hexdigest()]
            yield done()

    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(join, "node long, least long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "least").mapInArrow(digest, "node long, ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, *, short_list: int = SHORT_LIST) -> DataFrame:
    """One row for each distinct opening (``depth`` turns) of the conversations, the empty one included.

    ``conv_id`` is the smallest conversation that begins so, ``parent_conv_id``
    that of the opening without the last turn; ``n_convs`` counts conversations,
    ``n_children`` the openings one turn longer, ``n_leaves`` those in the subtree
    that none continues, and ``saved_tokens`` the words that need not be read
    again where conversations share turns.  ``ends_sha256`` digests the ids of
    the conversations that end here.

    Turns (``conv_id``, ``turn``, ``role``, ``text``) are ordered by ``turn``,
    null first, then role and text; null roles and texts are empty ones, and
    repeated rows are turns of their own.  Rows without ``conv_id`` are left out.
    ``conversations`` may name all ids, also of conversations without a turn.
    Without any conversation there is only the empty opening.
    """
    turns = turns.where("conv_id is not null")
    ids = (turns if conversations is None else conversations.where("conv_id is not null")).select("conv_id").distinct()
    placed = written(prefixes(turns), "prefixes")
    parents = [f"parent_{name}" for name in PREFIX]
    found = placed.groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
        *(F.min(name).alias(name) for name in ("words", *parents)),
    )
    zero = F.lit(0).cast("long")
    empty = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    root = empty.select(*(zero.alias(name) for name in PREFIX), "conv_id", zero.alias("depth"), "n_convs", zero.alias("words"), *(F.lit(None).cast("long").alias(name) for name in parents))
    nodes = written(found.union(root).withColumn("node", F.monotonically_increasing_id()), "nodes")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), *(F.col(name).alias(f"parent_{name}") for name in PREFIX))
    saved = F.greatest(F.col("n_convs") - 1, zero) * F.col("words")
    tree = written(tour(nodes.join(above, parents, "left").withColumn("saved", saved)), "tree")

    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    down = tree.select(enter.alias("arc"), F.coalesce(F.col("child") * 2, leave).alias("next"), F.col("child").isNull().cast("long").alias("leaves"), "saved")
    up = tree.select(leave.alias("arc"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("next"), zero.alias("leaves"), zero.alias("saved"))
    sums = sums_to_the_end(down.union(up), ["leaves", "saved"], short_list)
    sign = F.when(F.col("arc") % 2 == 0, 1).otherwise(-1)
    below = sums.groupBy(F.shiftright("arc", 1).alias("node")).agg(F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens"))

    last = placed.groupBy("conv_id").agg(F.max(F.struct("depth", *PREFIX)).alias("last"))
    ended = ids.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(f"last.{name}", zero).alias(name) for name in PREFIX))
    ends = digests(ended.join(nodes.select("node", *PREFIX), PREFIX).select("node", "conv_id"))
    return tree.join(below, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
