"""Published tables, as-of matches and the reports built on them, on small rows made here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from kiln.operators.asof import with_next_event
from kiln.plans import orders
from kiln.sources.published import current_version, publish, read_published
from kiln.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 5, 1, 12, 0)


def test_a_stopped_write_leaves_the_earlier_table(spark, tmp_path):
    table = str(tmp_path / "facts")
    with pytest.raises(FileNotFoundError):
        read_published(spark, table)
    publish(spark.range(5), table)
    earlier = read_published(spark, table)
    fails = F.when(F.col("id") == 7, F.raise_error(F.lit("stopped half way"))).otherwise(F.col("id"))
    with pytest.raises(Exception, match="half way"):
        publish(spark.range(8).repartition(4).select(fails.alias("id")), table)
    assert read_published(spark, table).count() == 5
    publish(spark.range(3), table)
    assert read_published(spark, table).count() == 3
    assert earlier.count() == 5  # a reader keeps the version it began with
    assert len(list((tmp_path / "facts").glob("version=*/_SUCCESS"))) == 2
    assert current_version(spark, table).endswith(max(p.parent.name for p in (tmp_path / "facts").glob("*/_SUCCESS")))


def test_next_event_matches_brute_force(spark):
    rnd = random.Random(4)
    moment = lambda: T0 + dt.timedelta(hours=rnd.randint(0, 100) * 3)
    rows = [(i, rnd.choice([1, 1, 1, 2, None]), rnd.choice(["a", "b", None]), moment() if i % 9 else None) for i in range(300)]
    events = [(rnd.choice([1, 2, None]), rnd.choice(["a", "b", None]), moment()) for _ in range(40)]
    got = with_next_event(
        spark.createDataFrame(rows, "id int, shopper int, item string, ts timestamp_ntz"),
        spark.createDataFrame(events + events[:9], "shopper int, item string, ts timestamp_ntz"), ["shopper", "item"], "ts", "next",
    )
    later = lambda s, i, t: min((e[2] for e in events if s and i and t and e[:2] == (s, i) and e[2] >= t), default=None)
    assert {r.id: r.next for r in got.collect()} == {i: later(s, x, t) for i, s, x, t in rows}
    assert got.count() == len(rows)


def test_plan_follow_up_counts_repeated_rows_once(spark):
    lists = [(1, 7, T0, [" Milk", "milk ", "TEA", None], None, None), (2, 7, T0, [], None, None), (3, None, T0, ["tea"], None, None),
             (4, 7, T0 + dt.timedelta(days=2), ["tea", "milk"], None, None)]
    buy = lambda order, customer, product, days: (order, customer, product, 1, 1, 0, "web", T0 + dt.timedelta(days=days), T0, None)
    purchases = [buy(1, 7, "Milk", 0), buy(1, 7, "Milk", 0), buy(2, 7, "milk", 5), buy(3, 7, "tea", -1), buy(4, None, "tea", 3), buy(5, 8, "tea", 3)]
    got = orders.plan_follow_up(
        spark.createDataFrame(lists + lists[:1], SCHEMAS["shopping_lists"]), spark.createDataFrame(purchases, SCHEMAS["purchases"])
    )
    assert sorted(map(tuple, got.collect())) == [
        (1, 2, 1, T0), (2, 0, 0, None), (3, 1, 0, None), (4, 2, 1, T0 + dt.timedelta(days=5))]


def test_order_facts_take_the_latest_version_and_the_smallest_product(spark):
    load = lambda order, customer, product, quantity, minute: (
        order, customer, product, quantity, 5, 50, "web", T0, T0 + dt.timedelta(minutes=minute), None)
    purchases = [load(1, 7, " TEA ", 2, 1), load(1, 7, "tea", 3, 9), load(1, 7, "tea", 3, 9), load(2, None, "café", None, 1), load(3, 99, "cafe", 1, 1)]
    shoppers = [(7, "Ana", 30, " Rio ", None, T0, 0)] * 2
    products = [(5, "Tea ", "drinks", 1, T0), (4, "TEA", None, 1, T0), (6, "Café", "food", 1, T0)]
    frame = lambda rows, name: spark.createDataFrame(rows, SCHEMAS[name])
    got = orders.order_facts(frame(purchases, "purchases"), frame(shoppers, "shoppers"), frame(products, "products"))
    assert sorted(map(tuple, got.collect())) == [
        (1, 7, " Rio ", 4, None, T0, 3, 5, 15), (2, None, None, 6, "food", T0, None, 5, None), (3, 99, None, None, None, T0, 1, 5, 5)]
