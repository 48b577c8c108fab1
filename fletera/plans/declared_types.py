"""Values of a raw extract that the normalized model's column types cannot hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fletera.plans.validate import text_limit
from fletera.sources.extract import EXTRACT_COLUMNS


def fits(column: str, stored: T.DataType, declared: T.DataType) -> Column | None:
    """Whether a value converts to the model's type; None where the stored type rules misfits out.

    Numbers that the model keeps without decimals, employee numbers and task
    codes among them, are 32-bit integers there.  Surplus decimals of amounts
    are rounded and fit.
    """
    value = F.col(column)
    if isinstance(declared, T.StringType):
        return F.char_length(value.cast("string")) <= text_limit(column)
    if isinstance(declared, T.DecimalType):
        return None if stored == declared else value.try_cast(declared).isNotNull()
    if isinstance(declared, (T.IntegerType, T.LongType)):
        if isinstance(stored, (T.ByteType, T.ShortType, T.IntegerType)):
            return None
        number = value.try_cast("decimal(38,18)")
        return F.coalesce(number.between(-(2**31), 2**31 - 1) & (number == F.floor(number)), F.lit(False))
    if isinstance(stored, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        return None
    text = value.cast("string")
    return text.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}(?!\d)") & text.try_cast("timestamp_ntz").isNotNull()


def misfits(extract: DataFrame, name: str) -> DataFrame:
    """One row (tabla, columna, valor, filas) per value that doesn't fit, in one scan; nulls fit."""
    found = []
    for column, declared in EXTRACT_COLUMNS:
        good = fits(column, extract.schema[column].dataType, declared)
        if good is not None:
            entry = F.struct(F.lit(column).alias("columna"), F.col(column).cast("string").alias("valor"))
            found.append(F.when(F.col(column).isNotNull() & ~good, entry))
    bad = extract.select(F.explode(F.array_compact(F.array(*found))).alias("v")).select("v.*")
    counted = bad.groupBy("columna", "valor").agg(F.count("*").alias("filas"))
    return counted.select(F.lit(name).alias("tabla"), "columna", "valor", "filas")


def undeclared_values(extracts: dict[str, DataFrame]) -> DataFrame:
    """The misfits of several extracts, each under its name."""
    return reduce(DataFrame.unionByName, [misfits(df, name) for name, df in extracts.items()])
