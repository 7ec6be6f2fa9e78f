"""Array column expressions with list semantics: 0-based positions, first-match
removal, duplicates kept. All are built-in higher-order functions, evaluated
per row inside the JVM; null elements are ordinary elements unless stated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def append(arr: Column, value) -> Column:
    """``xs + [value]``."""
    return F.array_append(arr, F.lit(value))


def add_if_absent(arr: Column, value) -> Column:
    """Append ``value`` only when no element equals it (a set's ``add``)."""
    present = F.exists(arr, lambda x: x == F.lit(value))
    return F.when(F.coalesce(present, F.lit(False)), arr).otherwise(F.array_append(arr, F.lit(value)))


def insert_at(arr: Column, pos: int, value) -> Column:
    """Place ``value`` before 0-based ``pos``; at the end when the array is shorter."""
    return F.when(F.size(arr) >= F.lit(pos), F.array_insert(arr, F.lit(pos + 1), F.lit(value))).otherwise(
        F.array_append(arr, F.lit(value))
    )


def remove_first(arr: Column, value) -> Column:
    """Drop the first element equal to ``value``; later equal elements stay."""
    first = F.array_position(arr, F.lit(value))  # 1-based, 0 when absent
    return F.filter(arr, lambda x, i: i != first - F.lit(1))


def pop_last(arr: Column) -> Column:
    """Drop the last element; an empty array stays empty."""
    return F.filter(arr, lambda x, i: i < F.size(arr) - F.lit(1))


def index_of(arr: Column, value) -> Column:
    """0-based position of the first element equal to ``value``; -1 if none."""
    return (F.array_position(arr, F.lit(value)) - F.lit(1)).cast("int")


def count_of(arr: Column, value) -> Column:
    """How many elements equal ``value`` (null elements never do)."""
    return F.when(arr.isNotNull(), F.size(F.filter(arr, lambda x: x == F.lit(value)))).cast("int")


def element_at0(arr: Column, pos: int) -> Column:
    """Element at 0-based ``pos``; null when out of range."""
    return F.get(arr, F.lit(pos))


def sort_nulls_last(arr: Column) -> Column:
    """Ascending, repeats kept, null elements last."""
    return F.array_sort(arr)


def doubled(arr: Column) -> Column:
    """Each element times two; nulls stay null."""
    return F.transform(arr, lambda x: x * F.lit(2))


def evens(arr: Column) -> Column:
    """Elements with remainder 0 when divided by 2, in order; nulls dropped."""
    return F.filter(arr, lambda x: x % F.lit(2) == F.lit(0))


def capped(arr: Column, cap) -> Column:
    """Each element, replaced by ``cap`` when above it; nulls stay null."""
    return F.transform(arr, lambda x: F.when(x > F.lit(cap), F.lit(cap)).otherwise(x))


def all_within(items: Column, allowed: Column) -> Column:
    """True when every non-null element of ``items`` equals some element of
    ``allowed``; an empty ``items`` is true, a null ``items`` null."""
    allowed_present = F.array_compact(allowed)
    return F.when(
        items.isNotNull(),
        F.forall(items, lambda x: x.isNull() | F.coalesce(F.array_contains(allowed_present, x), F.lit(False))),
    )


def distinct_present(arr: Column) -> Column:
    """The distinct non-null elements (set semantics)."""
    return F.array_distinct(F.array_compact(arr))
