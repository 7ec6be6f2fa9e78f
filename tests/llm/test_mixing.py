"""The mix of sources: targets, seats and what is taken of each document."""

from __future__ import annotations

import numpy as np

from kiln.llm import mixing


def brute_force_seats(weights, seats, limits):
    """One seat after the other to the highest quotient."""
    given = [0] * len(weights)
    for _ in range(seats):
        open_ = [i for i in range(len(weights)) if given[i] < limits[i] and weights[i] > 0]
        if not open_:
            break
        given[max(open_, key=lambda i: (weights[i] / (2 * given[i] + 1), -i))] += 1
    return given


def test_seats_go_to_highest_quotients():
    rng = np.random.default_rng(2)
    for _ in range(200):
        weights = rng.integers(0, 1000, 6).astype(float)
        limits, seats = rng.integers(20, 60, 6), int(rng.integers(0, 60))
        fair = weights.sum() == 0 or (weights * seats / weights.sum() <= limits).all()
        if fair:
            assert list(mixing.apportion(weights, seats, limits)) == brute_force_seats(weights, seats, limits)


def test_targets_stop_at_three_times_the_source():
    got = mixing.targets(np.array([10.0, 100.0, 1000.0, 0.0]), np.array([5.0, 2.0, 1.0, 5.0]))
    assert list(got) == [30.0, 300.0, 780.0, 0.0]


def test_taken_words_meet_targets_and_reruns_agree(spark, tmp_path):
    rng = np.random.default_rng(4)
    sizes = [int(n) for n in rng.integers(0, 400, 300)] + [9000]
    rows = [(i, " ".join(["w"] * n), None if i % 9 == 0 else f"s{i % 4 if i % 3 else 0}") for i, n in enumerate(sizes)]
    rows += [(900, None, "s1"), (901, "", "empty")]
    spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING").write.parquet(f"{tmp_path}/documents.parquet")
    got = mixing.source_mix(spark, str(tmp_path)).toPandas()
    assert len(got) == len(rows)
    assert (got["taken"] <= 3 * got["size"]).all()
    for (_, target), source in got.groupby(["source_size", "target"]):
        assert abs(source["taken"].sum() - target) <= 2 * mixing.BLOCK_WORDS
    again = spark.read.parquet(f"{tmp_path}/documents.parquet").repartition(7)
    spans = {r.doc_id: r.spans for r in mixing.mixture(again).collect()}
    taken = {d: sum((s.stop - s.start) * s.times for s in x) for d, x in spans.items()}
    assert taken == dict(zip(got["doc_id"], got["taken"], strict=True))


def test_rows_that_share_an_id_are_mixed_once_each(spark):
    rows = [(i % 3 or None, f"t{i % 5} " + "w " * 99, "s") for i in range(60)]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")).collect()
    assert sum(len(r.text.split()) for r in mixed) == 60 * 100
    assert sorted((r.doc_id or 0, r.text) for r in mixed) == sorted((r[0] or 0, r[1]) for r in rows)


def test_copies_hold_the_words_taken(spark):
    rows = [(i, " ".join(f"w{k}" for k in range(i * 7)), f"s{i % 3}", i) for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING, copy INT")
    words = {}
    for r in mixing.mixed_documents(documents).collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    taken = {r.doc_id: sum((s.stop - s.start) * s.times for s in r.spans) for r in mixing.mixture(documents).collect()}
    assert words == {d: n for d, n in taken.items() if n}
    assert mixing.mixture(documents.limit(0)).count() == 0
