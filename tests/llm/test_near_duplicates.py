"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from kiln.llm import near_duplicates
from kiln.llm.graph import connected_components


def brute_force(rows):
    """Per document: size of its shingle set and the smallest id it is linked with."""
    sets = {}
    for doc, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {doc: low if g == high else g for doc, g in group.items()}
    return {doc: (len(sets[doc]), group[doc], group[doc] == doc) for doc in sets}


def made_up_documents(copies):
    """Random texts, and changed copies of a few of them with very different numbers of changes."""
    rng = random.Random(3)
    vocabulary = [f"W{i}" for i in range(500)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    rows = [(0, None), (1, ""), (2, "One two"), (3, "one  TWO"), (4, "one two three"), (5, " \n")]
    bases = [text(n) for n in (60, 120, 300)]
    for doc in range(6, 6 + copies):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 1, 2, 3, 5, 9])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((doc, " ".join(words) if doc % 7 else " ".join(text(50))))
    rng.shuffle(rows)
    return rows


def groups(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    return {r[0]: tuple(r)[1:] for r in near_duplicates.near_duplicate_groups(documents).collect()}


def test_matches_all_pairs(spark):
    rows = made_up_documents(200)
    assert groups(spark, rows) == brute_force(rows)


def test_families_of_many_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1500)
    monkeypatch.setattr(near_duplicates, "HUBS", 1)
    rows = made_up_documents(200)
    assert groups(spark, rows) == brute_force(rows)


def test_short_texts_with_a_common_line_are_not_all_compared():
    """Many sets that share half of their shingles are told apart at once, and the few similar ones are found."""
    rng = np.random.default_rng(2)
    common = rng.integers(0, 1 << 62, 8, dtype=np.uint64)
    sets = [np.unique(np.concatenate([common, rng.integers(0, 1 << 62, 8, dtype=np.uint64)])) for _ in range(100_000)]
    sets[70_000] = np.unique(np.concatenate([sets[5][:15], common[:1]]))
    linked = near_duplicates.link_sets(sets, np.ones(len(sets), bool), np.arange(len(sets)))
    assert linked[70_000] == linked[5]
    assert len(np.unique(linked)) == len(sets) - 1


def test_only_texts_that_may_be_similar_are_shuffled(spark, monkeypatch):
    """A filter of a few bits lets more texts through, but the result is the same."""
    rows = made_up_documents(60)
    expected = brute_force(rows)
    monkeypatch.setattr(near_duplicates, "FILTER_BITS", 64)
    assert groups(spark, rows) == expected


def test_sketch_agrees_as_often_as_sets_are_similar():
    rng = np.random.default_rng(1)
    agreed = []
    for size in (3, 40, 3000):
        for _ in range(100):
            items = rng.integers(0, 1 << 62, 4 * size, dtype=np.uint64)
            a, b = near_duplicates.sketch(items[: 3 * size]), near_duplicates.sketch(items[size:])
            agreed.append((a == b).mean())
    assert abs(np.mean(agreed) - 0.5) < 0.02


def test_null_ids_repeated_rows_and_empty_tables(spark):
    text = "a b c d e f g"
    documents = spark.createDataFrame([(4, text, 1), (4, text, 1), (9, text, 2), (None, text, 3)], "doc_id BIGINT, text STRING, kept INT")
    rows = sorted((tuple(r) for r in near_duplicates.near_duplicate_groups(documents).collect()), key=str)
    assert rows == [(4, 3, 4, True), (4, 3, 4, True), (9, 3, 4, False), (None, 3, None, True)]
    assert near_duplicates.near_duplicate_groups(documents.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(40)]
    edges = spark.createDataFrame([*path, (100, 90), (95, 100), (95, 95), (None, 3), (7, 7)], "a BIGINT, b BIGINT")
    got = {r[0]: r[1] for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 90: 90, 95: 90, 100: 90}
