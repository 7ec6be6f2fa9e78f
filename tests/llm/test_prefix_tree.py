"""The prefix tree of branched conversations against one built from whole conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from kiln.llm import prefix_tree


def brute_force(rows, branches):
    """All nodes, from conversations written out in full."""
    turns = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns.setdefault(conv, []).append((role or "", text or ""))
    whole = dict(turns)
    for conv, base, head in branches:
        if conv in turns:
            whole[conv] = turns.get(base, [])[:head] + turns[conv][head:]
    members = {}
    for conv, said in whole.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    result = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        has_child = {n[:-1] for n in members if n}
        ends = ",".join(map(str, sorted(c for c in convs if len(whole[c]) == len(node))))
        result.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in has_child for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(result)


def tree(spark, rows, branches):
    conversations = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING").repartition(4)
    frame = spark.createDataFrame(branches, "conv_id BIGINT, base_id BIGINT, head INT")
    return sorted(tuple(r) for r in prefix_tree.tree_with_ends(conversations, frame).collect())


def made_up_conversations(seed=1):
    """Turns made up for the test: short texts from a small set, so that many conversations begin alike."""
    rng = random.Random(seed)
    rows = [
        (conv, turn if turn else rng.choice([None, 0]), rng.choice(["user", "user", None]), rng.choice(["hello", "héé", "", None]))
        for conv in [*range(0, 60), 1_000_007, -3] for turn in range(rng.randint(1, 12))
    ]
    branches = [(conv, rng.choice([conv, conv - 1, 5, 999]), rng.randint(0, 9)) for conv in range(0, 60, 2)]
    return rows, branches


@pytest.mark.parametrize("part", [1000, 3])
def test_matches_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(prefix_tree, "PART", part)
    rows, branches = made_up_conversations()
    assert tree(spark, rows, branches) == brute_force(rows, branches)


def test_order_of_turns_matters(spark):
    rows = [(c, i, "user", t) for c, said in enumerate(["abc", "acb", "bac", "abc"]) for i, t in enumerate(said)]
    assert tree(spark, rows, []) == brute_force(rows, [])


def test_different_beginnings_with_one_fingerprint_are_an_error(spark):
    columns = "conv_id BIGINT, depth BIGINT, mul BIGINT, add BIGINT, mul_above BIGINT, add_above BIGINT, check1 BIGINT, check2 BIGINT, n_bytes BIGINT"
    prefixes = spark.createDataFrame([(1, 1, 7, 7, 1, 0, 5, 5, 2), (2, 1, 7, 7, 1, 0, 5, 6, 2)], columns)
    with pytest.raises(Exception, match="same fingerprint"):
        prefix_tree._nodes(prefixes).collect()


def test_other_columns_null_ids_and_empty_tables(spark):
    rows = [(1, 0, "user", "a", 3), (1, 0, "user", "a", 3), (None, 0, "user", "a", 3)]
    conversations = spark.createDataFrame(rows, "conv_id BIGINT, turn INT, role STRING, text STRING, depth INT")
    branches = spark.createDataFrame([], "conv_id BIGINT, base_id BIGINT, head INT, depth INT")
    nodes, ends = prefix_tree.prefix_tree(conversations, branches)
    assert sorted(tuple(r)[:4] for r in nodes.collect()) == [(1, 0, None, 1), (1, 1, 1, 1), (1, 2, 1, 1)]
    assert [tuple(r) for r in ends.collect()] == [(1, 2, 1)]
    assert prefix_tree.tree_with_ends(conversations.limit(0), branches).count() == 0
