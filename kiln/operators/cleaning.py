"""Row cleaning: duplicates, nulls and rule checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_duplicates(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct row (nulls equal to nulls), or per distinct ``subset``.

    A hash aggregate with map-side combine: each task drops its local repeats
    before the shuffle, so heavily repeated rows cost little network.
    """
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls per column with constants, by Spark's fill rules.

    Every named column must exist. Columns whose type does not accept the value
    (for example a text column given a number) follow ``DataFrame.fillna``:
    numbers fill numeric columns, text fills text columns, and a number given
    for a text column is filled as its text form.
    """
    missing = [c for c in values if c not in df.columns]
    if missing:
        raise ValueError(f"fill_nulls: no such column(s): {missing}")
    out = df
    for name, value in values.items():
        dtype = df.schema[name].dataType.typeName()
        if dtype == "string" and not isinstance(value, str):
            value = str(value)
        out = out.fillna({name: value})
    return out


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null in any (or any of ``subset``) column."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of broken rules, in the order given; empty when none.

    Each rule is ``(name, broken)`` where ``broken`` is a boolean column; a null
    test counts as not broken.
    """
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.array_compact(F.array(*flags))


def validate(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``failed`` (broken rule names) and ``valid`` (no rule broken)."""
    return df.withColumn("failed", failed_rules(rules)).withColumn("valid", F.size("failed") == 0)
