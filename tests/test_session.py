"""Tables that jobs write for themselves."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from kiln.session import scratch, stored


def test_scratch_tables_are_removed_but_those_taken_off_the_list(spark):
    before = stored(spark.range(2), "before")
    with scratch(spark) as made:
        first = stored(spark.range(3), "first")
        result = stored(first.selectExpr("id + 1 AS id"), "result")
        gone, kept = made[0], made.pop()
    exists = lambda folder: Path(urlparse(folder).path).exists()
    assert exists(kept) and not exists(gone)
    assert sorted(r.id for r in result.collect()) == [1, 2, 3] and before.count() == 2

    with pytest.raises(ValueError), scratch(spark) as made:
        stored(spark.range(3), "unused")
        raise ValueError
    assert made and not exists(made[0])
