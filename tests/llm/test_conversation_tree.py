"""The tree of conversation beginnings against a plain dictionary of prefixes."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from cartwheel.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, path string"


def plain_tree(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns, _ in conversations:
        line = tuple((role or "", text or "") for role, text in turns or [])
        for d in range(len(line) + 1):
            members[line[:d]].append(conv)
        ends[line].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        leaves, saved = (0 if children[node] else 1), 0
        if node:
            saved = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    return sorted(
        (
            min(of), len(node), min(members[node[:-1]]) if node else -1, len(of), len(children[node]), *below(node),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, of in members.items()
    )


def random_conversations(seed, n, longest):
    # Chat turns are made up for the test.
    rng = random.Random(seed)
    texts = ["hello", "Hello  there\nfriend", "", None, "one two three", "é à"]
    rows = [(i, [(rng.choice(["user", "bot", None]), rng.choice(texts)) for _ in range(rng.randint(0, longest))], "x") for i in range(n)]
    rows += [(n + i, [("user", "hello"), ("bot", "one two")], "x") for i in range(n // 2)]
    rows += [(3 * n, None, "x"), (3 * n + 1, [("user", f"turn {i}") for i in range(500)], None)]
    return rows


@pytest.mark.parametrize("seed, n, longest", [(1, 400, 5), (2, 60, 2), (3, 1, 3)])
def test_tree_equals_all_prefixes(spark, seed, n, longest):
    rows = random_conversations(seed, n, longest)
    got = conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(5)).na.fill(-1, ["parent_conv_id"]).collect()
    assert sorted(map(tuple, got)) == plain_tree(rows)


def test_every_shard_border_is_bridged(spark):
    """One conversation a shard, so that nearly every node is cut."""
    rows = random_conversations(4, 40, 4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        got = conversation_tree(spark.createDataFrame(rows, SCHEMA)).na.fill(-1, ["parent_conv_id"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, got)) == plain_tree(rows)


def test_no_conversations(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0
    assert conversation_tree(spark.createDataFrame([(None, [("user", "hi")], "")], SCHEMA)).count() == 0
