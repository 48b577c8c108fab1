"""Data-quality checks that return the violating rows instead of aborting a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, violations) for each column holding nulls; one pass over ``df``."""
    if not columns:
        spark = df.sparkSession
        return spark.createDataFrame([], "table_name string, column_name string, violations bigint")
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(columns))
    return (
        counts.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, violations)")
        .where(F.col("violations") > 0)
        .select(F.lit(table).alias("table_name"), "column_name", F.col("violations").cast("long").alias("violations"))
    )


def check_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """(table_name, key_value, copies) for each key value on two or more rows."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("key_value"), "copies")
    )


def check_foreign_key(
    child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """(child_table, column_name, orphan_value, rows) for non-null references with no parent row.

    The child is first reduced to one row per referenced value with its row
    count, so the anti join sees distinct values only.
    """
    refs = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_ref")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    keys = parent.select(F.col(parent_key).alias("_ref")).distinct()
    return refs.join(keys, "_ref", "left_anti").select(
        F.lit(child_table).alias("child_table"),
        F.lit(column).alias("column_name"),
        F.col("_ref").cast("long").alias("orphan_value"),
        "rows",
    )
