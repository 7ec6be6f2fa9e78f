"""Generated integer ranges, split across tasks by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def range_source(spark: SparkSession, start: int, end: int | None = None, partitions: int | None = None) -> DataFrame:
    """Integers ``start .. end - 1`` (or ``0 .. start - 1``) in column ``id``,
    generated inside each task; nothing passes through the driver."""
    if end is None:
        start, end = 0, start
    return spark.range(start, end, 1, partitions)
