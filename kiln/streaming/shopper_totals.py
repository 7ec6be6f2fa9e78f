"""Per-shopper purchase totals kept up to date as purchase files arrive.

Only the latest version of each order (greatest ``loaded_ts``) counts, and a
correction may arrive in any later file. Each micro-batch joins its orders with
the versions counted before and writes what changes: the new version and the one
it replaces. Taking the replaced versions out of the previous totals and adding
the new ones gives the next snapshot.

Counted versions lie in buckets of order ids, and a batch reads only the buckets
it touches. The versions of 1, 2, 4, 8, ... batches are merged into one piece, so
there are never more pieces than the number of batches has binary digits, and an
order is rewritten as often at most.

All tables are written under the batch id and read only earlier batches, so a
replayed batch rewrites the same rows and nothing is counted twice after a restart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.tables import SCHEMAS

# Order ids that share a bucket. Ids grow with time, so that a batch touches few buckets.
BUCKET_ORDERS = 1_000_000

_VERSION = "STRUCT<loaded_ts: TIMESTAMP_NTZ, customer_id: BIGINT, quantity: BIGINT, price: BIGINT>"
_CHANGES = f"order_id BIGINT, new {_VERSION}, old {_VERSION}"
_SUMS = ("orders", "quantity", "quantity_rows", "spend", "spend_rows")


def _pieces(batches: int) -> list[tuple[int, int]]:
    """The first and last batch of each piece that holds the versions of the first ``batches`` batches."""
    pieces, start = [], 0
    for size in (1 << k for k in reversed(range(batches.bit_length()))):
        if batches & size:
            pieces.append((start, start + size - 1))
            start += size
    return pieces


def _bucket() -> Column:
    return F.floor(F.col("order_id") / BUCKET_ORDERS).alias("bucket")


def _counted(spark: SparkSession, versions: str, pieces: list[tuple[int, int]]) -> DataFrame:
    """The counted versions (``order_id``, ``new``, ``bucket``) in some pieces."""
    read = spark.read.schema(f"order_id BIGINT, new {_VERSION}, bucket BIGINT")
    return reduce(DataFrame.union, (read.parquet(f"{versions}/batches={a}-{b}") for a, b in pieces))


def _changes(purchases: DataFrame, versions: str, batch_id: int) -> DataFrame:
    """Per order of the batch that has a newer version than the counted one:
    that version as ``new`` and the counted one, if any, as ``old``."""
    numbers = [F.col(c).cast("long").alias(c) for c in ("quantity", "price")]
    version = F.struct("loaded_ts", "customer_id", *numbers)
    latest = purchases.groupBy("order_id").agg(F.max_by(version, "loaded_ts").alias("new"))
    if not batch_id:
        return latest.withColumn("old", F.lit(None).cast(_VERSION))
    # One number for each million order ids in the batch.
    touched = [row.bucket for row in purchases.select(_bucket()).distinct().collect()]
    counted = _counted(purchases.sparkSession, versions, _pieces(batch_id)).where(F.col("bucket").isin(touched))
    old = (
        counted.join(latest.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id").agg(F.max_by("new", "new.loaded_ts").alias("old"))
    )
    return latest.join(old, "order_id", "left").where("old IS NULL OR new.loaded_ts > old.loaded_ts")


def _merge_versions(changes: DataFrame, versions: str, batch_id: int) -> list[str]:
    """Write the piece that ends with this batch; return the folders of the pieces it holds too."""
    now, before = _pieces(batch_id + 1), _pieces(batch_id)
    merged = [piece for piece in before if piece not in now]
    latest = changes.select("order_id", "new", _bucket())
    if merged:
        latest = latest.union(_counted(changes.sparkSession, versions, merged)).groupBy("order_id", "bucket").agg(
            F.max_by("new", "new.loaded_ts").alias("new")
        ).select("order_id", "new", "bucket")
    first, last = now[-1]
    latest.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{versions}/batches={first}-{last}")
    return [f"{versions}/batches={a}-{b}" for a, b in merged]


def _contributions(changes: DataFrame, version: str, sign: int) -> DataFrame:
    """What the ``version`` side of the changes adds to (1) or takes from (-1) the totals."""
    quantity, price = F.col("quantity"), F.col("price")

    def signed(value: Column) -> Column:
        return F.coalesce(value, F.lit(0)).cast("long") * sign

    return changes.select(f"{version}.*").where("customer_id IS NOT NULL").select(
        "customer_id",
        F.lit(sign).cast("long").alias("orders"),
        signed(quantity).alias("quantity"),
        signed(quantity.isNotNull().cast("int")).alias("quantity_rows"),
        signed(quantity * price).alias("spend"),
        signed((quantity * price).isNotNull().cast("int")).alias("spend_rows"),
    )


def _fold_batch(output_dir: str):
    # Folders that this run wrote, and what goes once the batch after the next begins: a batch may
    # come again until then, and needs the snapshot and the pieces before it.
    written: set[str] = set()
    outdated: dict[int, list[str]] = {}

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions, totals, changed = (f"{output_dir}/{name}" for name in ("versions", "totals", "changes"))
        _changes(batch, versions, batch_id).write.mode("overwrite").parquet(f"{changed}/epoch={batch_id}")
        changes = spark.read.schema(_CHANGES).parquet(f"{changed}/epoch={batch_id}")
        merged = _merge_versions(changes, versions, batch_id)
        rows = _contributions(changes, "new", 1).unionByName(_contributions(changes, "old", -1))
        if batch_id:
            rows = rows.unionByName(spark.read.parquet(f"{totals}/epoch={batch_id - 1}"))
        snapshot = rows.groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in _SUMS])
        snapshot.write.mode("overwrite").parquet(f"{totals}/epoch={batch_id}")
        first, last = _pieces(batch_id + 1)[-1]
        written.update((f"{changed}/epoch={batch_id}", f"{totals}/epoch={batch_id}", f"{versions}/batches={first}-{last}"))
        outdated[batch_id] = [*merged, f"{changed}/epoch={batch_id}", f"{totals}/epoch={batch_id - 1}"]
        for folder in outdated.pop(batch_id - 1, []):
            if folder in written:
                _remove_folder(spark, folder)
                written.remove(folder)

    return fold


def _remove_folder(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def run_shopper_totals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> None:
    """Process every purchase file now present in ``source_dir`` (in arrival
    order, ``files_per_batch`` files per micro-batch) and stop.

    Progress lives in ``checkpoint_dir``, counted versions and totals in
    ``output_dir``; running again with both resumes from there and reads only
    files that arrived since.
    """
    stream = (
        spark.readStream.schema(SCHEMAS["purchases"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    query = (
        stream.writeStream.foreachBatch(_fold_batch(output_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest totals snapshot: one row per shopper with counted orders."""
    snaps = spark.read.parquet(f"{output_dir}/totals")
    latest = snaps.agg(F.max("epoch")).first()[0]
    cur = snaps.filter(F.col("epoch") == latest)
    return cur.filter(F.col("orders") > 0).select(
        F.col("customer_id").cast("bigint"),
        F.col("orders").cast("bigint").alias("orders"),
        F.when(F.col("quantity_rows") > 0, F.col("quantity")).cast("bigint").alias("total_quantity"),
        F.when(F.col("spend_rows") > 0, F.col("spend")).cast("bigint").alias("total_spend"),
    )


def shopper_totals_batch(purchases: DataFrame) -> DataFrame:
    """The same totals computed on the whole table at once: latest version per
    order (``max_by`` on loaded_ts), then sums per shopper."""
    latest = purchases.groupBy("order_id").agg(
        F.max_by(F.struct("customer_id", "quantity", "price"), "loaded_ts").alias("v")
    )
    rows = latest.select("v.customer_id", "v.quantity", "v.price").filter(F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum(F.col("quantity").cast("bigint") * F.col("price")).cast("bigint").alias("total_spend"),
    )
