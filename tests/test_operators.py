"""Relational operators, ordering, table maintenance and the ledger replay on
small rows built here, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import decimal
import random

from pyspark.sql import functions as F

from kiln.operators import cleaning, ledger, maintenance, ordering, relational

D = decimal.Decimal


def ts(minute: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 10, 0) + dt.timedelta(minutes=minute)


LEDGER_SCHEMA = "entry_id bigint, account_id bigint, ts timestamp_ntz, kind string, amount decimal(18,2), rate decimal(9,6)"
ACCOUNT_SCHEMA = "account_id bigint, customer_id bigint, kind string, overdraft_limit decimal(18,2), opened_ts timestamp_ntz"


def replay(spark, entries, accounts):
    led = spark.createDataFrame(entries, LEDGER_SCHEMA)
    acc = spark.createDataFrame(accounts, ACCOUNT_SCHEMA)
    return {r.entry_id: (r.accepted, r.balance) for r in ledger.replay(led, acc).collect()}


def test_replay_examples(spark):
    acc = [(1, 1, "checking", D("500"), ts(0)), (2, 2, "checking", None, ts(0)), (3, 3, "savings", None, ts(0))]
    entries = [
        (1, 1, ts(1), "open", D("1000"), None),
        (2, 1, ts(2), "withdraw", D("1500"), None),   # uses the 500 overdraft -> -500
        (3, 1, ts(3), "withdraw", D("1"), None),      # would pass the limit: rejected
        (4, 2, ts(1), "open", D("2000"), None),
        (5, 2, ts(2), "interest", None, D("0.05")),   # 2100
        (6, 2, ts(3), "deposit", D("0"), None),       # not positive: rejected
        (7, 2, ts(4), "Deposit", D("10"), None),      # case matters: rejected
        (8, 3, ts(1), "open", D("1000"), None),
        (9, 3, ts(2), "withdraw", D("995"), None),    # 5
        (9, 3, ts(2), "withdraw", D("995"), None),    # exact repeat counts once
        (10, 3, ts(3), "interest", None, None),       # no rate: rejected
        (11, 4, ts(1), "withdraw", D("5"), None),     # unknown account, no overdraft: rejected
        (12, 3, ts(4), "interest", None, D("0.333333")),  # 5 * 0.333333 = 1.666665 -> 1.67
    ]
    got = replay(spark, entries, acc)
    assert got == {
        1: (True, D("1000.00")), 2: (True, D("-500.00")), 3: (False, D("-500.00")),
        4: (True, D("2000.00")), 5: (True, D("2100.00")), 6: (False, D("2100.00")), 7: (False, D("2100.00")),
        8: (True, D("1000.00")), 9: (True, D("5.00")), 10: (False, D("5.00")), 11: (False, D("0.00")),
        12: (True, D("6.67")),
    }


def _brute_replay(entries, limits):
    out = {}
    seen = set()
    by_acct = {}
    for e in sorted(set(entries), key=lambda e: (e[1], e[2], e[0])):
        if e[0] in seen:
            continue
        seen.add(e[0])
        by_acct.setdefault(e[1], []).append(e)
    for acct, rows in by_acct.items():
        bal = D("0")
        lim = limits.get(acct, D("0"))
        for eid, _, _, kind, amount, rate in rows:
            ok = False
            if kind in ("open", "deposit") and amount is not None and amount > 0:
                bal, ok = bal + amount, True
            elif kind == "withdraw" and amount is not None and amount > 0 and amount <= bal + lim:
                bal, ok = bal - amount, True
            elif kind == "interest" and rate is not None:
                bal, ok = bal + (bal * rate).quantize(D("0.01"), rounding=decimal.ROUND_HALF_UP), True
            out[eid] = (ok, bal)
    return out


def test_replay_matches_brute_force_on_random_ledgers(spark):
    rnd = random.Random(7)
    kinds = ["open", "deposit", "withdraw", "interest", "fee", None, " deposit"]
    entries = []
    for eid in range(1, 400):
        acct = rnd.choice([1, 2, 3, 4, 5])
        amount = None if rnd.random() < 0.05 else D(rnd.randint(-500, 3000)) / 100 * 10
        rate = D(rnd.randint(0, 90000)) / 1000000 if rnd.random() < 0.9 else None
        entries.append((eid, acct, ts(rnd.randint(0, 2000)), rnd.choice(kinds), amount, rate))
    entries += entries[:20]  # exact repeats
    acc = [(1, 1, "checking", D("250"), ts(0)), (2, 2, "savings", None, ts(0)), (3, 3, "checking", None, ts(0)),
           (4, 4, "checking", D("1000"), ts(0))]
    limits = {1: D("250"), 4: D("1000")}
    assert replay(spark, entries, acc) == _brute_replay(entries, limits)


def test_replay_carries_balances_over_long_histories(spark):
    rnd = random.Random(5)
    # Long plain histories over many days; interest and refused withdrawals come late, or never (account 3).
    entries = [(i, i % 3 + 1, ts(60 * i), "withdraw" if i % 4 == 0 else "deposit", D(rnd.randint(1, 900)), None)
               for i in range(1, 500)]
    entries += [(600, 1, ts(60 * 400), "interest", None, D("0.031250")), (601, 2, ts(60 * 450), "withdraw", D("1000000"), None),
                (602, 2, ts(60 * 450), "interest", None, D("-0.010000"))]
    entries = [e if e[1] != 3 else (*e[:3], "deposit", *e[4:]) for e in entries]
    entries += entries[100:130]  # exact repeats
    rnd.shuffle(entries)
    # Without accounts there is no overdraft.
    assert replay(spark, entries, []) == _brute_replay(entries, {})


def test_replay_walks_only_segments_that_reject(spark, monkeypatch):
    """A busy account with monthly interest: few segments are replayed entry by entry, and all chunks count."""
    monkeypatch.setattr(ledger, "CHUNK_ENTRIES", 300)
    monkeypatch.setattr(ledger, "SEGMENT_ENTRIES", 50)
    rnd = random.Random(9)
    entries = [(i, 1, ts(300 * i), "withdraw" if i % 2 else "deposit", D(rnd.randint(100, 200)) + i % 2 * -5, None)
               for i in range(1, 3000)]
    entries += [(5000 + m, 1, ts(43200 * m), "interest", None, D("0.001000")) for m in range(1, 20)]
    entries += [(6000 + k, 1, ts(300 * 700 * k), "withdraw", D("100000000"), None) for k in range(1, 4)]
    entries += [(7000 + i, 2, ts(i), "deposit", D(1), None) for i in range(20)]
    assert replay(spark, entries, [(1, 1, "checking", D("5000"), ts(0))]) == _brute_replay(entries, {1: D("5000")})
    led, acc = spark.createDataFrame(entries, LEDGER_SCHEMA), spark.createDataFrame([(1, 1, "checking", D("5000"), ts(0))], ACCOUNT_SCHEMA)
    chunks = ledger._walked(ledger._segmented(led, acc)).where("account_id = 1").collect()
    segments = [s for c in chunks for s in c.segments]
    assert len(chunks) >= 9 and len(segments) >= 60
    assert sum(s.balances is not None for s in segments) == 3


def test_replay_of_an_empty_ledger_is_empty(spark):
    assert replay(spark, [], []) == {}


def test_running_total_splits_by_day_and_matches_prefix_sums(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([1, 2]), dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 200)),
             D(rnd.randint(-50, 500))) for i in range(300)]
    df = spark.createDataFrame(rows, "entry_id bigint, account_id bigint, ts timestamp_ntz, amount decimal(18,2)")
    credit = F.when(F.col("amount") > 0, F.col("amount")).otherwise(F.lit(0)).cast("decimal(38,2)")
    got = {r.entry_id: r.running for r in ledger.running_total(df.repartition(5), ["account_id"], ["ts", "entry_id"],
                                                              credit, "ts").collect()}
    want, totals = {}, {}
    for eid, acct, t, amount in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        totals[acct] = totals.get(acct, D(0)) + max(amount, D(0))
        want[eid] = totals[acct]
    assert got == want


def test_global_position_is_a_total_numbering(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(0, 50) if rnd.random() > 0.1 else None, i) for i in range(500)]
    df = spark.createDataFrame(rows, "age int, id bigint").repartition(7)
    out = ordering.with_global_position(df, [F.col("age").desc_nulls_last(), F.col("id").asc()]).collect()
    got = sorted((r.position, r.id) for r in out)
    want = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert [p for p, _ in got] == list(range(1, 501))
    assert [i for _, i in got] == [r[1] for r in want]


def test_top_k_and_except_and_max_frequency(spark):
    df = spark.createDataFrame([(5, 1), (None, 2), (9, 3), (9, 4), (1, 5)], "age int, id bigint")
    top = relational.top_k(df, [F.col("age").desc_nulls_last(), F.col("id")], 3).collect()
    assert [(r.position, r.id) for r in top] == [(1, 3), (2, 4), (3, 1)]
    a = spark.createDataFrame([(1, 1), (2, 2), (3, 2), (4, 2), (5, 3), (6, None)], "pos int, v int")
    b = spark.createDataFrame([(2,)], "v int")
    kept = sorted(r.pos for r in relational.anti_join_values(a, "v", b, "v").collect())
    assert kept == [1, 5, 6]
    words = spark.createDataFrame([("a",), ("b",), ("a",), ("b",), ("c",), (None,), (None,), (None,)], "w string")
    assert relational.max_frequency_total(words, "w").first()[0] == 4
    empty = spark.createDataFrame([], "w string")
    assert relational.max_frequency_total(empty, "w").first()[0] is None


def test_global_mean_fails_without_values(spark):
    df = spark.createDataFrame([(None,), (None,)], "q int")
    try:
        relational.global_mean_strict(df, "q", "m").collect()
    except Exception as e:  # the job must fail, not return null
        assert "no value" in str(e)
    else:
        raise AssertionError("expected an error")
    assert relational.global_mean_strict(spark.createDataFrame([(10,), (20,), (30,), (40,), (50,)], "q int"), "q",
                                         "m").first()[0] == 30.0


def test_exact_sum_of_squares_does_not_overflow(spark):
    df = spark.range(1, 100_001).select(F.col("id").cast("int").alias("q"))
    assert int(relational.exact_sum_of_squares(df, "q").first()[0]) == sum(i * i for i in range(1, 100_001))
    big = spark.createDataFrame([(2**31 - 1,)] * 5, "q int")
    assert int(relational.exact_sum_of_squares(big, "q").first()[0]) == 5 * (2**31 - 1) ** 2


def test_fill_nulls_rules(spark):
    df = spark.createDataFrame([(None, None, "x")], "age int, city string, name string")
    r = cleaning.fill_nulls(df, {"age": 0, "city": 7}).first()
    assert (r.age, r.city, r.name) == (0, "7", "x")
    try:
        cleaning.fill_nulls(df, {"nope": 1})
    except ValueError:
        pass
    else:
        raise AssertionError("unknown column must fail")


def test_validate_names_broken_rules_in_order(spark):
    df = spark.createDataFrame([(1, -2, 2000), (2, 0, 5), (3, None, None)], "id int, q int, p int")
    rules = [("q_neg", F.col("q") < 0), ("p_big", F.col("p") > 1000), ("q_null", F.col("q").isNull()),
             ("p_null", F.col("p").isNull())]
    got = {r.id: (r.valid, r.failed) for r in cleaning.validate(df, rules).collect()}
    assert got == {1: (False, ["q_neg", "p_big"]), 2: (True, []), 3: (False, ["q_null", "p_null"])}


REQ_SCHEMA = "request_id bigint, username string, action string, new_email string, requested_ts timestamp_ntz"


def test_delete_first_match_removes_one_copy(spark):
    rows = [(1, "ana", "x", None, ts(5)), (2, "ana", "x", None, ts(1)), (2, "ana", "x", None, ts(1)),
            (3, "bob", "x", None, ts(1)), (4, None, "x", None, ts(0)), (5, "Ana", "x", None, ts(0))]
    t = spark.createDataFrame(rows, REQ_SCHEMA)
    keys = spark.createDataFrame([("ana",), ("ana",), ("zed",), (None,)], "username string")
    out = maintenance.delete_first_match(t, keys, "username", ["requested_ts", "request_id"])
    assert sorted((r.request_id, r.username or "") for r in out.collect()) == [
        (1, "ana"), (2, "ana"), (3, "bob"), (4, ""), (5, "Ana")]


def test_update_and_lookup_and_delete_by_key(spark):
    members = spark.createDataFrame([(1, "ana", "a@x"), (2, "bob", "b@x"), (3, "ana", "c@x")],
                                    "member_id bigint, username string, email string")
    changes = spark.createDataFrame([("ana", "new@x", ts(1), 1), ("ana", "newer@x", ts(2), 2), ("zed", "z@x", ts(1), 3)],
                                    "username string, new_email string, requested_ts timestamp_ntz, request_id bigint")
    latest = maintenance.latest_change_per_key(changes, "username", "new_email", ["requested_ts", "request_id"])
    upd = {r.member_id: r.email for r in maintenance.update_by_key(members, latest, "username", "email",
                                                                      "new_email").collect()}
    assert upd == {1: "newer@x", 2: "b@x", 3: "newer@x"}
    first = maintenance.first_row_per_key(members, changes, "username", "member_id").collect()
    assert [(r.member_id, r.username) for r in first] == [(1, "ana")]
    keys = spark.createDataFrame([("bob",), (None,)], "username string")
    once = maintenance.delete_by_key(members, keys, "username")
    twice = maintenance.delete_by_key(once, keys, "username")
    assert sorted(r.member_id for r in once.collect()) == sorted(r.member_id for r in twice.collect()) == [1, 3]


def test_append_with_ids_continues_the_serial(spark):
    table = spark.createDataFrame([(7, "a"), (3, "b")], "member_id bigint, username string")
    batch = spark.createDataFrame([("z",), ("c",), ("c",)], "username string")
    out = maintenance.append_with_ids(table, batch, "member_id", [F.col("username")]).collect()
    assert sorted((r.member_id, r.username) for r in out) == [(8, "c"), (9, "c"), (10, "z")]
    empty = spark.createDataFrame([], "member_id bigint, username string")
    assert sorted(r.member_id for r in maintenance.append_with_ids(empty, batch, "member_id",
                                                                    [F.col("username")]).collect()) == [1, 2, 3]
