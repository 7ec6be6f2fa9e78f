"""Sources, sinks and the streaming totals on small inputs built here."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from kiln.sources.tables import SCHEMAS
from kiln.streaming import shopper_totals

T0 = dt.datetime(2024, 3, 1, 12, 0, 0, 123456)

SHOPPERS = [
    (1, " Ana\tSouza ", 30, "São Paulo", "ANA@x.com", T0, -12345),
    (1, " Ana\tSouza ", 30, "São Paulo", "ANA@x.com", T0, -12345),
    (2, None, None, None, None, T0, None),
    (3, 'Quote "Q" Comma, Name', 999, "  ", "q@x", T0, 2**40),
]


def _purchase(order_id, customer, qty, price, loaded_minute):
    return (order_id, customer, "p", qty, price, 0, "web", T0, T0 + dt.timedelta(minutes=loaded_minute), None)


def test_stream_totals_equal_batch_totals_across_restarts(spark, tmp_path):
    feed = [
        [_purchase(1, 10, 2, 100, 1), _purchase(2, 10, 1, 50, 1), _purchase(3, 20, None, 5, 1)],
        [_purchase(1, 10, 5, 100, 5), _purchase(2, 10, 1, 50, 1), _purchase(4, None, 9, 9, 2)],  # correction + repeat
        [_purchase(1, 10, 3, 100, 3), _purchase(5, 20, 4, None, 6)],  # an older version arriving late
        [_purchase(3, 30, 1, 5, 9)],  # the order moves to another shopper
    ]
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    schema = SCHEMAS["purchases"]
    for i, rows in enumerate(feed):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        if i in (1, 3):  # stop and restart from the checkpoint twice
            shopper_totals.run_shopper_totals(spark, src, out, ckpt, files_per_batch=1)
    streamed = sorted(tuple(r) for r in shopper_totals.read_totals(spark, out).collect())
    whole = spark.createDataFrame([r for rows in feed for r in rows], schema)
    batch = sorted(tuple(r) for r in shopper_totals.shopper_totals_batch(whole).collect())
    assert streamed == batch == [(10, 2, 6, 550), (20, 1, 4, None), (30, 1, 1, 5)]


def test_typed_table_enforces_declared_length_and_existence(spark, tmp_path):
    from kiln.plans import members

    ok = spark.createDataFrame([(1, "Ana", 30), (2, None, None)], "id bigint, nome string, idade int")
    table = f"typed_{uuid.uuid4().hex[:8]}"
    got = members.load_typed_table(spark, ok, table, str(tmp_path / "t1"))
    assert sorted(got.collect(), key=str) == sorted(ok.collect(), key=str)
    with pytest.raises(Exception):
        members.load_typed_table(spark, ok, table, str(tmp_path / "t2"))  # exists, no replace
    long_name = spark.createDataFrame([(3, "x" * 51, 1)], "id bigint, nome string, idade int")
    with pytest.raises(Exception):
        members.load_typed_table(spark, long_name, table, str(tmp_path / "t3"), replace=True)


def test_creating_a_table_never_drops_a_managed_one(spark, tables):
    from kiln.plans import members

    name = f"managed_{uuid.uuid4().hex[:8]}"
    spark.range(5).write.saveAsTable(name)
    for replace in (False, True):
        with pytest.raises(Exception):
            members.create_typed_table(spark, tables, name, replace=replace)
        assert spark.table(name).count() == 5
    spark.sql(f"DROP TABLE {name}")


def test_replaying_a_batch_rewrites_the_same_snapshot(spark, tmp_path):
    out = str(tmp_path / "out")
    fold = shopper_totals._fold_batch(out)

    def batch(*rows):
        return spark.createDataFrame(list(rows), SCHEMAS["purchases"])

    fold(batch(_purchase(1, 1, 2, 10, 1), _purchase(2, 2, 5, 10, 1)), 0)
    second = batch(_purchase(1, 1, 3, 10, 2))
    fold(second, 1)
    once = sorted(tuple(r) for r in shopper_totals.read_totals(spark, out).collect())
    fold(second, 1)  # the same batch again, as after a failure before its commit
    assert sorted(tuple(r) for r in shopper_totals.read_totals(spark, out).collect()) == once == [
        (1, 1, 3, 30), (2, 1, 5, 50)]
    fold(batch(_purchase(1, 1, 9, 10, 1)), 2)  # older than what is counted
    assert sorted(tuple(r) for r in shopper_totals.read_totals(spark, out).collect()) == once
    assert sorted(d.name for d in (tmp_path / "out" / "totals").iterdir()) == ["epoch=1", "epoch=2"]


def test_versions_are_merged_and_batches_read_only_their_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shopper_totals, "BUCKET_ORDERS", 10)
    out = tmp_path / "out"
    fold, feed = shopper_totals._fold_batch(str(out)), []
    for i in range(11):
        # New orders in every batch, and a correction of an order from the first one.
        feed += (rows := [_purchase(10 * i + k, k, i, 1, i) for k in range(5)] + [_purchase(3, 3, 100 + i, 1, i)] * (i > 0))
        batch = spark.createDataFrame(rows, SCHEMAS["purchases"])
        if i == 9:
            read = shopper_totals._changes(batch, str(out / "versions"), i)._jdf.queryExecution().executedPlan().toString()
            assert "bucket#" in read and "IN (0,9)" in read.replace(" IN (9,0)", " IN (0,9)")
        fold(batch, i)
        fold(batch, i)  # every batch comes twice, as after a failure before its commit
        whole = shopper_totals.shopper_totals_batch(spark.createDataFrame(feed, SCHEMAS["purchases"]))
        assert sorted(map(tuple, shopper_totals.read_totals(spark, str(out)).collect())) == sorted(map(tuple, whole.collect()))
    assert {f"batches={a}-{b}" for a, b in shopper_totals._pieces(11)} == {"batches=0-7", "batches=8-9", "batches=10-10"}
    assert {"batches=0-7", "batches=8-9", "batches=10-10"} <= {f.name for f in (out / "versions").iterdir()}
    assert len(list((out / "versions").iterdir())) <= 5


def test_profile_lists_columns_with_the_size_of_the_table(spark, tables):
    from kiln.plans import retail

    purchases = spark.read.parquet(f"{tables}/purchases.parquet")
    expected = [(i + 1, c, t.upper(), purchases.count(), 10) for i, (c, t) in enumerate(purchases.dtypes)]
    assert [tuple(r) for r in retail.table_profile(spark, tables).orderBy("position").collect()] == expected


def test_valid_and_rejected_purchases_are_written_apart(spark, tables, tmp_path):
    from kiln.plans import retail

    out = tmp_path / "checked"
    got = retail.validate_purchases(spark, tables, str(out))
    purchases = spark.read.parquet(f"{tables}/purchases.parquet")
    bad = "quantity < 0 OR price < 0 OR price > 1000 OR quantity IS NULL OR price IS NULL"
    parts = {name: spark.read.parquet(str(out / f"valid={name}")) for name in ("true", "false")}
    assert parts["false"].count() == purchases.where(bad).count() > 0
    assert parts["true"].count() == purchases.count() - parts["false"].count()
    assert parts["true"].where("size(failed) > 0").isEmpty() and parts["false"].where("size(failed) = 0").isEmpty()
    assert got.count() == purchases.count() and got.where("valid != (size(failed) = 0)").isEmpty()
