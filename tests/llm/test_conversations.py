"""The prefix tree of conversations, against one built in memory."""

import collections
import hashlib
import random
import re

import pytest

from tidewater.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, node long, depth string"


def tree(conversations):
    """The rows of the tree of {conv_id: [(role, text), ...]}."""
    members = collections.defaultdict(list, {(): []})
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = collections.Counter(path[:-1] for path in members if path)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, ids in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(ids) - 1) * words
    for path, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))
        yield (
            min(ids, default=None), len(path), min(members[path[:-1]]) if path else None, len(ids), children[path], leaves[path],
            saved[path], hashlib.sha256(ends.encode()).hexdigest(),
        )


def ordered(rows):
    """Turns of each conversation by turn, role and text, null first."""
    found = collections.defaultdict(list)
    for conv_id, turn, role, text in sorted(rows, key=lambda r: [(v is not None, v or 0) if i < 2 else v or "" for i, v in enumerate(r)]):
        found[conv_id].append((role or "", text or ""))
    return found


def same(frame, expected):
    assert sorted(map(repr, map(tuple, frame.collect()))) == sorted(map(repr, expected))


@pytest.mark.parametrize("short_list", [conversations.SHORT_LIST, 30])
def test_tree_equals_one_in_memory(spark, short_list):
    # Made-up chat turns: few openings that many share, null and repeated turns, one long conversation.
    dice = random.Random(3)
    rows = []
    for conv_id in range(150):
        for turn in range(dice.choice([1, 2, 3, 3, 6])):
            role, text = dice.choice([("user", "hello  there"), ("user", "hello there"), ("assistant", "what is it\n?"), (None, None), ("", "a")][: 2 + turn])
            rows.append((conv_id, turn if dice.random() < 0.95 else dice.choice([None, turn - 1]), role, text))
    rows += rows[:20] + [(500, i, "user", f"word {i % 3}") for i in range(800)]
    turns = spark.createDataFrame([(*row, 1, "x") for row in rows] + [(None, 1, "user", "no id", 1, "x")], SCHEMA).repartition(5)
    same(conversations.conversation_tree(turns, short_list=short_list), tree(ordered(rows)))


def test_conversations_without_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    same(conversations.conversation_tree(nothing), tree({}))
    ids = spark.createDataFrame([(7,), (3,), (7,), (None,)], "conv_id long")
    same(conversations.conversation_tree(nothing, ids), tree({3: [], 7: []}))
