"""Rule-based labelling and value recoding as column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """Label by the first rule whose condition holds (``if/elif/else``).

    A null condition counts as not matching; no match gives ``default``.
    """
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def recode(col: Column, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Look ``col`` up in a small literal mapping, exact match; values not in it
    get ``default``; a null value stays null."""
    lookup = F.create_map(*[F.lit(v) for v in chain.from_iterable(mapping.items())])
    found = F.try_element_at(lookup, col)
    return F.when(col.isNotNull(), F.coalesce(found, F.lit(default)) if default is not None else found)
