"""Positions within ordered groups, spread over many tasks.

``row_number()`` over ``Window.partitionBy(key)`` sends every row of a key to one
task, so a key holding a third of the table runs on one core. Here the rows are
range-partitioned on (key, order) instead: a large key is cut into contiguous
slices on several partitions. Each row's position is its index inside its
slice plus the number of rows of the same key in earlier slices; those counts
come from a small table with one row per (key, slice).

The numbered rows are checkpointed to the session's shared checkpoint folder
before they are read twice, so both reads see the same numbering whatever
the optimizer does to the shuffle reads, and a lost executor recomputes
nothing upstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from repolens.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id() keeps the row index in its lower 33 bits


def _as_cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its key group.

    ``order`` must be a total order within a group (rows that tie must be
    interchangeable). ``keys`` may be empty for one global numbering. Key
    columns must not be NULL.
    """
    keys = list(keys)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = _as_cols(keys) + _as_cols(order)
    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_slice", F.shiftright(F.col("_rid"), _ROW_BITS))
        .checkpoint(eager=True)
    )
    slices = ranged.groupBy(*keys, "_slice").agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    window = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    earlier = window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    slices = slices.select(*keys, "_slice", "_first", "_before")
    if not keys:
        # One row per slice: bounded by the partition count, safe to broadcast.
        slices = F.broadcast(slices)
    out = ranged.join(slices, [*keys, "_slice"])
    out = out.withColumn(name, F.col("_before") + F.col("_rid") - F.col("_first"))
    return out.drop("_rid", "_slice", "_first", "_before")
