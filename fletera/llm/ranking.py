"""Positions in a global order without sorting a whole table in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slices of the order.  Each is ranked by itself, so a slice holds a 4096th of
# a group's rows however large the group is.
SLICES = 4096


def with_position(df: DataFrame, fraction: Column, order: Sequence[str], by: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Add ``name``: each row's place, from 0, among the rows of its ``by`` group.

    ``fraction`` (0 to 1) must be evenly spread over each group and agree with
    ``order``, which then settles the order inside a slice.  Only the counts of
    the slices are summed over a whole group; the rows themselves are ranked
    slice by slice.  The ``by`` columns must hold no nulls.
    """
    by = list(by)
    sliced = df.withColumn("_slice", F.least(F.lit(SLICES - 1), F.floor(fraction * SLICES)).cast("int"))
    counts = sliced.groupBy(*by, "_slice").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        *[F.col(c).alias(f"_by_{c}") for c in by],
        F.col("_slice").alias("_of"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
    )
    inside = F.row_number().over(Window.partitionBy(*by, "_slice").orderBy(*order))
    same = F.col("_slice") == F.col("_of")
    for c in by:
        same &= F.col(c) == F.col(f"_by_{c}")
    ranked = sliced.withColumn("_inside", inside).join(counts, same)
    return ranked.select(*df.columns, (F.col("_before") + F.col("_inside") - 1).cast("long").alias(name))
