"""Set-based table maintenance.

Row-at-a-time inserts, updates and deletes become plans over a table and a
table of changes that return a new snapshot. Nothing is updated in place: a
snapshot is written to a new location and never over the data being read.
Per-key "latest" or "first" choices are aggregates (``max_by``/``min``), which
combine partially on each task before the shuffle, so a key holding a large
share of the changes does not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.ordering import with_global_position


def append_with_ids(
    table: DataFrame,
    batch: DataFrame,
    id_column: str,
    order: Sequence[Column],
) -> DataFrame:
    """Give each ``batch`` row the next serial id after the table's largest.

    With ``m`` the largest id in ``table`` (0 for an empty table), batch rows in
    ``order`` get ``m+1, m+2, ...`` without gaps; rows equal in every column
    still get distinct ids. Returns the batch rows with ids, in the table's
    column order. Numbering is distributed (see :mod:`kiln.operators.ordering`).
    """
    largest = table.agg(F.coalesce(F.max(id_column), F.lit(0)).cast("bigint").alias("m")).first()["m"]
    numbered = with_global_position(batch, order, name=id_column, start=int(largest) + 1)
    return numbered.select(*table.columns)


def latest_change_per_key(
    changes: DataFrame, key: str, value: str, order: Sequence[str]
) -> DataFrame:
    """One row per ``key``: the ``value`` of the change with the greatest ``order``."""
    rank = F.struct(*[F.col(c) for c in order])
    return changes.groupBy(key).agg(F.max_by(F.col(value), rank).alias(value))


def update_by_key(
    table: DataFrame, changes: DataFrame, key: str, column: str, new_value: str
) -> DataFrame:
    """Set ``column`` to the change's ``new_value`` on every row whose ``key``
    matches a change; other rows are unchanged and no row is added or removed.

    ``changes`` must hold at most one row per key (see :func:`latest_change_per_key`);
    the plan is a left join on the key, so it never multiplies rows.
    """
    upd = changes.select(F.col(key).alias("__key"), F.col(new_value).alias("__new"))
    joined = table.join(upd, table[key] == F.col("__key"), "left")
    return joined.select(
        *[
            F.when(F.col("__key").isNotNull(), F.col("__new")).otherwise(table[c]).alias(c)
            if c == column
            else table[c]
            for c in table.columns
        ]
    )


def delete_by_key(table: DataFrame, keys: DataFrame, key: str, keys_column: str | None = None) -> DataFrame:
    """Every row of ``table`` whose ``key`` matches no key value (null keys match
    nothing); repeating the delete on its output changes nothing."""
    kc = keys_column or key
    k = keys.select(F.col(kc).alias("__key")).filter(F.col("__key").isNotNull())
    return table.join(k, table[key] == F.col("__key"), "left_anti")


def delete_first_match(
    table: DataFrame,
    keys: DataFrame,
    key: str,
    order: Sequence[str],
    keys_column: str | None = None,
) -> DataFrame:
    """For each key value, remove only the earliest row (by ``order``) with that
    key. If that row appears twice, one copy goes; absent or null keys remove
    nothing; a key listed twice removes one row.

    ``order`` must identify a row up to exact copies (for example a time plus
    a unique id).
    """
    kc = keys_column or key
    wanted = keys.select(F.col(kc).alias(key)).filter(F.col(key).isNotNull()).distinct()
    firsts = (
        table.join(wanted, key, "left_semi")
        .groupBy(key)
        .agg(F.min(F.struct(*[F.col(c) for c in order])).alias("__first"))
        .select(key, *[F.col(f"__first.{c}").alias(c) for c in order])
        .withColumn("__target", F.lit(True))
    )
    match_cols = [key, *order]
    tagged = table.join(firsts, match_cols, "left")
    # Number the copies of each targeted row; the window's partitioning is the
    # join's, so no further shuffle is needed, and untargeted rows stay unnumbered.
    copy = F.when(
        F.col("__target"), F.row_number().over(Window.partitionBy(*match_cols).orderBy(*match_cols))
    )
    kept = tagged.withColumn("__copy", copy).filter(F.col("__copy").isNull() | (F.col("__copy") > 1))
    return kept.select(*table.columns)


def first_row_per_key(table: DataFrame, keys: DataFrame, key: str, by: str, keys_column: str | None = None) -> DataFrame:
    """For each requested key value matching at least one row, the row with the
    smallest ``by``; keys without a match give nothing."""
    kc = keys_column or key
    wanted = keys.select(F.col(kc).alias(key)).filter(F.col(key).isNotNull()).distinct()
    rows = table.join(wanted, key, "left_semi")
    best = rows.groupBy(key).agg(F.min_by(F.struct(*[F.col(c) for c in table.columns]), F.col(by)).alias("__row"))
    return best.select(*[F.col(f"__row.{c}").alias(c) for c in table.columns])
