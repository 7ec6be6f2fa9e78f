"""Removal of repeated passages against a brute-force version."""

from __future__ import annotations

import hashlib
import random

from kiln.llm import passages


def brute_force(rows, width):
    """Per document: number of words, of removed words, and the digest of what stays."""
    split = {doc: (text or "").encode().split() for doc, text in rows}
    first = {}
    for doc in sorted(split):
        for start in range(len(split[doc]) - width + 1):
            first.setdefault(tuple(split[doc][start : start + width]), (doc, start))
    result = {}
    for doc, words in split.items():
        gone = set()
        for start in range(len(words) - width + 1):
            if first[tuple(words[start : start + width])] < (doc, start):
                gone.update(range(start, start + width))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        result[doc] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return result


def made_up_documents():
    """Random words with copied documents, copied passages and texts that repeat themselves."""
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "bé", "c", "dd", "e1", "ß", "g", "hh"]) + rng.choice(["x", "y", "\n", " z"]) for _ in range(n))
    passage = text(40)
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "one two"), (4, text(5000))]
    for doc in range(5, 60):
        rows.append((doc, rng.choice([text(80), text(9) + " " + passage + " " + text(12), passage * 2, rows[4][1][:900], rows[-1][1]])))
    return rows


def test_matches_brute_force(spark, tmp_path):
    rows = made_up_documents()
    spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r[0]: tuple(r)[1:] for r in passages.repeated_passages_removed(spark, str(tmp_path)).collect()}
    assert got == brute_force(rows, passages.WIDTH)


def test_small_sketch_and_chunks_lose_nothing(spark, monkeypatch):
    """With a sketch so small that most windows collide, the exact grouping still decides."""
    rows = made_up_documents()
    documents = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(3)
    got = {r.doc_id: (r.n_words, r.n_removed) for r in passages.without_repeats(documents, 7, 10).collect()}
    assert got == {doc: x[:2] for doc, x in brute_force(rows, 7).items()}


def test_other_columns_repeated_rows_and_empty_tables(spark):
    words = " ".join(map(str, range(30)))
    rows = [(1, words, 7), (1, words, 7), (None, words, 8), (2, "new start\n" + words + " and end", 9)]
    documents = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, n_words INT")
    got = sorted((tuple(r) for r in passages.without_repeats(documents).collect()), key=str)
    assert got == [(1, words, 30, 0), (1, words, 30, 0), (2, "new start\nand end", 34, 30), (None, words, 30, 0)]
    assert passages.without_repeats(documents.limit(0)).count() == 0
