"""Emails over time, and the model of returning shoppers, on small rows made here."""

from __future__ import annotations

import datetime as dt
import random
from kiln.plans import members, returning
from kiln.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 5, 1, 12, 0)


def brute_force(people, requests):
    """Apply the requests to each member one after the other."""
    rows = set()
    for member, username, email in people:
        version, since, open_ = 1, None, True
        for ts, _, action, new in sorted((r[4], r[0], r[2], r[3] or "") for r in set(requests) if username and r[1] == username):
            if action == "delete":
                rows.add((member, version, email, since, ts))
                open_ = False
                break
            if action == "update_email" and new and new != email:
                rows.add((member, version, email, since, ts))
                version, email, since = version + 1, new, ts
        if open_:
            rows.add((member, version, email, since, None))
    return rows


def test_email_history_matches_brute_force(spark):
    rnd = random.Random(8)
    people = [(i, rnd.choice(["ana", "bea", "cy", "dan", None]), rnd.choice(["a@x", "b@x", None])) for i in range(30)]
    requests = [
        (i, rnd.choice(["ana", "ana", "bea", "cy", None]), rnd.choice(["update_email"] * 12 + ["delete", "rename", None]),
         rnd.choice(["a@x", "b@x", "c@x", None]), T0 + dt.timedelta(hours=rnd.randint(0, 30) * 6))
        for i in range(60)
    ]
    requests = [r for r in requests if (r[1], r[2]) != ("ana", "delete")]
    requests += requests[:20]
    rnd.shuffle(requests)
    frame = spark.createDataFrame([(i, u, e, None, None, T0) for i, u, e in people], SCHEMAS["members"])
    feed = spark.createDataFrame(requests, SCHEMAS["member_requests"])
    got = members.email_history(frame, feed).collect()
    assert len(got) > 60 and len(got) == len(set(got))
    assert set(map(tuple, got)) == brute_force(people, requests)
    now = {(r.member_id, r.email) for r in got if r.valid_to is None}
    assert now == {(r.member_id, r.email) for r in members.apply_change_feed(frame, feed).collect()}
    assert members.email_history(frame, feed.limit(0)).count() == len(people)


def test_returning_shoppers_without_history_or_rows(spark, tmp_path):
    buy = lambda order, customer, days: (order, customer, "tea", None, None, None, None, T0 + dt.timedelta(days=days), T0 + dt.timedelta(days=days), None)
    for name, rows, expected in (("few", [buy(1, 1, 0), buy(2, 2, 3), buy(3, 2, 100), buy(4, None, 1)], [(1, 0), (2, 1)]), ("none", [], [])):
        spark.createDataFrame(rows, SCHEMAS["purchases"]).write.parquet(f"{tmp_path}/{name}/purchases.parquet")
        got = returning.shopper_return_model_job(spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}/out")
        assert sorted((r.customer_id, r.label) for r in got.collect()) == expected
