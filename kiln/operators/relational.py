"""Relational building blocks: projections, filters, joins, aggregates, sorts
and set operations over whole tables.

All of them are declarative DataFrame plans. Filters and projections reach the
Parquet scan through Catalyst; aggregates run as partial (map-side) plus final
hash aggregates; joins are left to Spark's planner and AQE, except where one
side has a proven size bound and is broadcast explicitly.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.ordering import with_global_position


# --- projections ---------------------------------------------------------------------------


def select_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the named columns in the order named; ``None`` keeps the table.

    A name that is not a column raises an analysis error.
    """
    if columns is None:
        return df
    return df.select(*[F.col(c) for c in columns])


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename ``old`` to ``new``; other columns keep their order. An absent
    ``old`` leaves the table unchanged."""
    return df.withColumnRenamed(old, new)


def derive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add (or replace) one computed column."""
    return df.withColumn(name, expr)


# --- filters -------------------------------------------------------------------------------


def filter_greater(df: DataFrame, column: str, threshold) -> DataFrame:
    """Rows with ``column > threshold``; nulls never qualify."""
    return df.filter(F.col(column) > F.lit(threshold))


def filter_outside_band(df: DataFrame, column: str, at_least, below) -> DataFrame:
    """Rows with ``column >= at_least OR column < below`` (null fails both)."""
    c = F.col(column)
    return df.filter((c >= F.lit(at_least)) | (c < F.lit(below)))


def filter_half_open(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows with ``low <= column < high``: a half-open range, unlike ``between``."""
    c = F.col(column)
    return df.filter((c >= F.lit(low)) & (c < F.lit(high)))


def filter_modulo(df: DataFrame, column: str, modulus: int, remainder: int) -> DataFrame:
    """Rows whose ``column`` leaves ``remainder`` when divided by ``modulus``
    (``pmod``, so negative values are classified like Python's ``%``)."""
    return df.filter(F.pmod(F.col(column), F.lit(modulus)) == F.lit(remainder))


# --- joins ---------------------------------------------------------------------------------


def join_on_key(left: DataFrame, right: DataFrame, key: str | list[str], how: str) -> DataFrame:
    """Equi-join on same-named key column(s); each key appears once.

    For ``right`` joins the key values come from the right side, for ``full``
    joins from whichever side matched (``USING`` semantics).
    """
    return left.join(right, on=key, how=how)


def join_on_columns(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str,
    suffix: str = "_right",
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Equi-join on differently named keys, keeping both key columns.

    Right-side columns whose names clash with left-side ones are renamed, by
    ``renames`` when given, else by appending ``suffix``; the result never holds
    two columns of one name.
    """
    renames = dict(renames or {})
    left_names = set(left.columns)
    right_cols = []
    for c in right.columns:
        new = renames.get(c, c + suffix if c in left_names else c)
        right_cols.append(F.col(c).alias(new))
    right_renamed = right.select(*right_cols)
    rk = renames.get(right_key, right_key + suffix if right_key in left_names else right_key)
    return left.join(right_renamed, left[left_key] == right_renamed[rk], how)


def cross_join_small(left: DataFrame, small: DataFrame) -> DataFrame:
    """Every combination of a row of ``left`` with a row of ``small``.

    ``small`` must have a known size bound (it is broadcast); the output size is
    the product of both sides, which is the point of the operator.
    """
    return left.crossJoin(F.broadcast(small))


def anti_join_values(df: DataFrame, column: str, other: DataFrame, other_column: str,
                     broadcast_other: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals no ``other_column`` value.

    Unlike ``exceptAll``/``subtract`` this keeps the repeated rows of ``df`` and
    compares one column only. A null in ``df`` matches nothing and is kept.
    """
    keys = other.select(F.col(other_column).alias("__k")).filter(F.col("__k").isNotNull())
    if broadcast_other:
        keys = F.broadcast(keys)
    return df.join(keys, F.col(column) == F.col("__k"), "left_anti")


# --- aggregates ----------------------------------------------------------------------------


def count_rows(df: DataFrame, alias: str = "row_count") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_present(df: DataFrame, column: str, alias: str = "non_missing") -> DataFrame:
    """One row: how many values of ``column`` are neither null nor NaN."""
    c = F.col(column)
    present = c.isNotNull() & ~F.isnan(c) if _is_fractional(df, column) else c.isNotNull()
    return df.agg(F.count_if(present).alias(alias))


def group_count(df: DataFrame, key: str | list[str], alias: str = "n") -> DataFrame:
    """Rows per key value; null keys form one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def group_sum(df: DataFrame, key: str | list[str], column: str, alias: str | None = None) -> DataFrame:
    """Sum of ``column`` per key, named ``sum_<column>`` unless aliased."""
    return df.groupBy(key).agg(F.sum(column).alias(alias or f"sum_{column}"))


def group_avg(df: DataFrame, key: str | list[str], column: str, alias: str | None = None) -> DataFrame:
    """Mean of ``column`` per key, named ``avg_<column>`` unless aliased."""
    return df.groupBy(key).agg(F.avg(column).alias(alias or f"avg_{column}"))


def global_sum(df: DataFrame, expr: Column, alias: str = "total") -> DataFrame:
    """One row: the sum of ``expr`` over all rows, as partial sums per task
    combined by a final aggregate."""
    return df.agg(F.sum(expr).alias(alias))


def exact_sum_of_squares(df: DataFrame, column: str, alias: str = "total") -> DataFrame:
    """One row: the exact sum of ``column * column`` in ``DECIMAL(38,0)``, so
    that no partial or final sum can overflow a 64-bit integer."""
    c = F.col(column).cast("decimal(38,0)")
    return df.agg(F.sum(c * c).cast("decimal(38,0)").alias(alias))


def global_mean_strict(df: DataFrame, column: str, alias: str) -> DataFrame:
    """One row: the mean of the non-null values; no value at all fails the job."""
    return df.agg(
        F.when(F.count(column) > 0, F.avg(column))
        .otherwise(F.raise_error(F.lit(f"mean of {column}: the input holds no value")))
        .cast("double")
        .alias(alias)
    )


def max_frequency_total(df: DataFrame, column: str, alias: str = "total") -> DataFrame:
    """Total occurrences of all values tied for the highest frequency.

    Counting per value is a partial + final aggregate; the second step reads one
    row per distinct value and reduces it to one row.
    """
    freq = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("f"))
    # One row per distinct frequency: how many values share it.
    by_freq = freq.groupBy("f").agg(F.count(F.lit(1)).alias("k"))
    return by_freq.agg(F.max_by(F.col("f") * F.col("k"), "f").cast("bigint").alias(alias))


def _is_fractional(df: DataFrame, column: str) -> bool:
    dtype = df.schema[column].dataType.typeName()
    return dtype in ("double", "float")


# --- ordering ------------------------------------------------------------------------------


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort by explicit column orders (direction and null placement spelled out)."""
    return df.orderBy(*order)


def sort_with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Sort and number rows 1, 2, ... in that order, without a single-task window."""
    return with_global_position(df, order, name)


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of a sort, numbered from 1.

    ``limit`` after ``orderBy`` runs as a per-task top-k followed by a merge of
    at most ``k`` rows per task; only those ``k`` rows are numbered.
    """
    first = df.orderBy(*order).limit(k)
    return first.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


# --- set operations ------------------------------------------------------------------------


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column, compared exactly; null once if present."""
    return df.select(column).distinct()


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenate tables matched by column name, keeping every row."""
    frames = list(frames)
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out
