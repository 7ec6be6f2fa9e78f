"""Periodic runs of words against a brute-force version."""

from __future__ import annotations

import hashlib
import random

from kiln.llm import periodic_runs


def brute_force(words):
    """All runs as (start, length, period), found by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def expected(text):
    words = (text or "").split()
    runs = brute_force(words)
    gone = {i for start, period, length in runs for i in range(start + period, start + length)}
    best = min(((-n, s, p) for s, p, n in runs), default=None)
    longest = (best[1], -best[0], best[2], 1000 * -best[0] // best[2]) if best else (None,) * 4
    lines = "".join(f"{s},{n},{p}\n" for s, p, n in runs)
    kept = " ".join(w for i, w in enumerate(words) if i not in gone)
    return (len(runs), *longest, *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, kept)))


def made_up_texts():
    """Random words of small alphabets, with parts that repeat, alone and within one another."""
    rng = random.Random(3)
    word = lambda k: rng.choice("abcdefghij"[:k])
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "a b a b a b a", "a b a b a b a b", "ä " * 1000, "a b c " * 300 + "x " * 7]
    for _ in range(300):
        words = []
        while rng.random() < 0.8:
            block = [word(rng.choice([2, 3, 10])) for _ in range(rng.randint(1, rng.choice([4, 12, 60])))]
            words += block * rng.randint(1, 7) + block[: rng.randint(0, len(block))]
        texts.append("\n ".join(words))
    block = [word(10) for _ in range(700)]
    return texts + [" ".join(block * 5), " ".join((["a", "b"] * 9 + ["c"]) * 12)]


def test_matches_brute_force(spark):
    rows = list(enumerate(made_up_texts()))
    documents = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(5)
    got = {r[0]: tuple(r)[1:] for r in periodic_runs.run_digests(documents).collect()}
    assert got == {doc: expected(text) for doc, text in rows}


def test_few_tiles_at_once_find_the_same(monkeypatch):
    """How many tiles are compared at once makes no difference."""
    words = " ".join(filter(None, made_up_texts())).encode().split()
    hashed = periodic_runs.hash_words(words, len(words))
    at_once = [periodic_runs.tile_pieces(hashed, 1 << k) for k in range(10)]
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 50)
    assert [periodic_runs.tile_pieces(hashed, 1 << k) for k in range(10)] == at_once


def test_repeated_rows_null_ids_other_columns_and_empty_tables(spark):
    rows = [(1, "x y " * 5, 0), (1, "x y " * 5, 0), (None, "x y " * 5, 1), (1, "x y", 2)]
    documents = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, period INT")
    got = sorted(((r.doc_id, r.text, r.n_words, [tuple(x) for x in r.runs]) for r in periodic_runs.without_periodic_runs(documents).collect()), key=str)
    assert got == [(1, "x y", 10, [(0, 2, 10)])] * 2 + [(1, "x y", 2, []), (None, "x y", 10, [(0, 2, 10)])]
    assert periodic_runs.without_periodic_runs(documents.limit(0)).count() == 0


def test_pieces_are_shuffled_once_and_one_copy_tells_all_runs(spark):
    piece = "ARRAY<STRUCT<period: BIGINT, start: BIGINT, end: BIGINT>>"
    whole, short = [(2, 0, 5), (2, 3, 8), (1, 20, 26)], [(3, 0, 2)]
    found = spark.createDataFrame([("a", whole)] * 3 + [("b", short)], f"content STRING, pieces {piece}")
    stitched = periodic_runs._stitched(found)
    assert [(r.content, [tuple(x) for x in r.runs]) for r in stitched.collect()] == [("a", [(0, 2, 10), (20, 1, 7)])]
    assert stitched._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1
