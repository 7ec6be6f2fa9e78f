"""Queries over shopping lists: per-row array edits, searches and plan checks.

Arrays are handled inside each row with built-in higher-order functions, so
none of these queries shuffles; a list of any length stays within its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import arrays
from kiln.sources.tables import read_table


def _lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shopping_lists")


def array_edit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity arrays with 1 appended, 1 added if absent, 6 inserted before
    position 2, the first 2 removed, and the last element popped."""
    q = F.col("quantities")
    return _lists(spark, tables_dir).select(
        "list_id",
        arrays.append(q, 1).alias("appended"),
        arrays.add_if_absent(q, 1).alias("added"),
        arrays.insert_at(q, 2, 6).alias("inserted"),
        arrays.remove_first(q, 2).alias("removed"),
        arrays.pop_last(q).alias("popped"),
    )


ARRAY_EDIT_SQL = """
SELECT list_id,
       list_append(quantities, 1) AS appended,
       CASE WHEN list_contains(quantities, 1) THEN quantities ELSE list_append(quantities, 1) END AS added,
       CASE WHEN len(quantities) >= 2
            THEN list_concat(list_concat(quantities[1:2], [6]), quantities[3:])
            ELSE list_append(quantities, 6) END AS inserted,
       list_filter(quantities, lambda x, i: i != coalesce(list_position(quantities, 2), 0)) AS removed,
       list_filter(quantities, lambda x, i: i < len(quantities)) AS popped
FROM shopping_lists
"""


def array_search(spark: SparkSession, tables_dir: str, value: int = 2, position: int = 3) -> DataFrame:
    """First index and count of ``value`` and the element at ``position`` (0-based)."""
    q = F.col("quantities")
    return _lists(spark, tables_dir).select(
        "list_id",
        arrays.index_of(q, value).alias("index"),
        arrays.count_of(q, value).alias("count"),
        arrays.element_at0(q, position).alias("at"),
    )


ARRAY_SEARCH_SQL = """
SELECT list_id,
       CAST(coalesce(list_position(quantities, 2), 0) - 1 AS INTEGER) AS "index",
       CAST(len(list_filter(quantities, lambda x: x = 2)) AS INTEGER) AS "count",
       quantities[4] AS "at"
FROM shopping_lists
"""


def array_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantities sorted ascending (nulls last) and reversed."""
    q = F.col("quantities")
    return _lists(spark, tables_dir).select(
        "list_id", arrays.sort_nulls_last(q).alias("sorted"), F.reverse(q).alias("reversed")
    )


ARRAY_ORDER_SQL = """
SELECT list_id, list_sort(quantities, 'ASC', 'NULLS LAST') AS sorted, list_reverse(quantities) AS reversed
FROM shopping_lists
"""


def array_map_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantities doubled, filtered to evens, and capped at 10."""
    q = F.col("quantities")
    return _lists(spark, tables_dir).select(
        "list_id", arrays.doubled(q).alias("doubled"), arrays.evens(q).alias("evens"), arrays.capped(q, 10).alias("capped")
    )


ARRAY_MAP_FILTER_SQL = """
SELECT list_id,
       list_transform(quantities, lambda x: x * 2) AS doubled,
       list_filter(quantities, lambda x: x % 2 = 0) AS evens,
       list_transform(quantities, lambda x: CASE WHEN x > 10 THEN 10 ELSE x END) AS capped
FROM shopping_lists
"""


def array_unnest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per planned item with its 0-based position in the list."""
    return _lists(spark, tables_dir).select("list_id", F.posexplode("planned").alias("pos", "item")).select(
        "list_id", F.col("pos").cast("int").alias("pos"), "item"
    )


ARRAY_UNNEST_SQL = """
SELECT list_id, CAST(pos - 1 AS INTEGER) AS pos, planned[pos] AS item
FROM (SELECT list_id, planned, unnest(generate_series(1, len(planned))) AS pos
      FROM shopping_lists WHERE len(planned) > 0)
"""


def picked_within_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every picked item of a list was planned (null picked gives null)."""
    return _lists(spark, tables_dir).select(
        "list_id", arrays.all_within(F.col("picked"), F.col("planned")).alias("within_plan")
    )


PICKED_WITHIN_PLAN_SQL = """
SELECT list_id,
       CASE WHEN picked IS NULL THEN NULL
            ELSE len(list_filter(picked, lambda x: x IS NOT NULL AND NOT list_contains(planned, x))) = 0
       END AS within_plan
FROM shopping_lists
"""


def plan_remainder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list with picked items: whether something outside the plan was
    picked, else the planned items still not picked, sorted (set semantics)."""
    planned = arrays.distinct_present(F.col("planned"))
    picked = arrays.distinct_present(F.col("picked"))
    cheated = F.size(F.array_except(picked, planned)) > 0
    remaining = F.when(~cheated, F.array_sort(F.array_except(planned, picked)))
    return (
        _lists(spark, tables_dir)
        .filter(F.col("picked").isNotNull())
        .select("list_id", cheated.alias("cheated"), remaining.alias("remaining"))
    )


PLAN_REMAINDER_SQL = """
WITH s AS (
  SELECT list_id,
         list_distinct(planned) AS p,
         list_distinct(picked) AS k
  FROM shopping_lists WHERE picked IS NOT NULL)
SELECT list_id,
       len(list_filter(k, lambda x: NOT list_contains(p, x))) > 0 AS cheated,
       CASE WHEN len(list_filter(k, lambda x: NOT list_contains(p, x))) > 0 THEN NULL
            ELSE list_sort(list_filter(p, lambda x: NOT list_contains(k, x))) END AS remaining
FROM s
"""
