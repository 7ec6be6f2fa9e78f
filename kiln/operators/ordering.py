"""Global ordering without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the sort itself is distributed: a range-partitioned ``orderBy`` leaves
partition ``i`` holding keys that all sort before partition ``i + 1``. Each
partition numbers its own rows, and a tiny table of per-partition counts
(one row per partition) supplies the offset to add. The sorted data is
checkpointed first so that both passes see the very same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import checkpoint_root

_PART = "__kiln_part"
_LOCAL = "__kiln_local"


def with_global_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    start: int = 1,
) -> DataFrame:
    """Add ``name``: the place of each row in ``order``, counted from ``start``.

    ``order`` must be a total order for a deterministic result (add a tie-breaker
    column); rows that tie completely get distinct, arbitrary places among them.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order)
    # Materialise the sorted partitions once, in the shared checkpoint folder,
    # so that the count pass and the numbering pass agree row for row.
    ordered = ordered.checkpoint(eager=True)
    tagged = ordered.withColumn(_PART, F.spark_partition_id()).withColumn(
        _LOCAL, F.monotonically_increasing_id()
    )
    # monotonically_increasing_id = (partition id << 33) + index within the partition.
    local_index = F.col(_LOCAL) - F.shiftleft(F.col(_PART).cast("long"), 33)
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: ordering this small table in one task is cheap.
    offsets = counts.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART)) - F.col("__n")).alias("__offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), _PART, "inner")
        .withColumn(name, local_index + F.col("__offset") + F.lit(start))
        .drop(_PART, _LOCAL, "__offset")
    )
