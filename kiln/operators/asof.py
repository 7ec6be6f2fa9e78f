"""As-of matches: for each row the next event of the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import stored


def with_next_event(rows: DataFrame, events: DataFrame, keys: Sequence[str], ts: str, name: str) -> DataFrame:
    """Add ``name``: the earliest ``ts`` of ``events`` with the same ``keys``, at or after the row's own ``ts``.

    Null where there is none; a null in a key matches nothing. Rows and events of a key are
    sorted together, so a row is never multiplied by the events that it could match. The work
    is split by day: events of the same day are found within it, and of each later day only the
    first event counts.
    """
    keys = list(keys)
    known = " AND ".join(f"`{c}` IS NOT NULL" for c in [*keys, ts])
    events = events.where(known).select(*keys, ts).distinct().withColumn("__day", F.to_date(ts))
    matched = rows.where(known).withColumn("__day", F.to_date(ts))

    days = events.groupBy(*keys, "__day").agg(F.min(ts).alias("__first")).unionByName(
        matched.select(*keys, "__day").distinct().withColumn("__first", F.lit(None).cast(events.schema[ts].dataType))
    ).groupBy(*keys, "__day").agg(F.min("__first").alias("__first"))
    after = Window.partitionBy(*keys).orderBy(F.desc("__day")).rowsBetween(Window.unboundedPreceding, -1)
    later = stored(days.select(*keys, "__day", F.min("__first").over(after).alias("__later")).where("__later IS NOT NULL"), "later-events")

    # Backwards in time, an event before the rows that have the same time.
    backwards = Window.partitionBy(*keys, "__day").orderBy(F.desc(ts), F.desc("__event")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    together = matched.withColumn("__event", F.lit(None).cast(events.schema[ts].dataType)).withColumn("__row", F.lit(True)).unionByName(
        events.withColumn("__event", F.col(ts)).withColumn("__row", F.lit(False)), allowMissingColumns=True
    )
    found = together.withColumn("__same_day", F.last("__event", ignorenulls=True).over(backwards)).where("__row").drop("__event", "__row")
    found = found.join(later, [*keys, "__day"], "left").withColumn(name, F.coalesce("__same_day", "__later"))
    others = rows.where(f"NOT ({known})").withColumn(name, F.lit(None).cast(events.schema[ts].dataType))
    return found.select(*rows.columns, name).unionByName(others)
