"""Generic relational operators the warehouse jobs are composed from.

Every operator takes and returns DataFrames (or Columns) and stays inside
Spark's built-in expressions, so Catalyst can push filters and prune columns
through it and whole-stage code generation covers it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fletera.functions.calendar import midnight, term_label



def extract_entity(
    df: DataFrame,
    columns: Mapping[str, Column | str],
    required: Iterable[str] = (),
) -> DataFrame:
    """Rows whose ``required`` columns are all set, projected and deduplicated.

    Deduplication is on the whole projected tuple with null equal to null; the
    partial aggregation Spark plans for ``distinct`` collapses repeats on the
    map side before anything is shuffled.
    """
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    cols = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()]
    return df.where(cond).select(*cols).distinct()


# A key is (hash bucket of the natural columns) << KEY_ROW_BITS | (rank inside
# the bucket).  2^16 buckets of up to 2^40 rows each fit in a positive bigint.
KEY_BUCKET_BITS = 16
KEY_ROW_BITS = 40


def assign_keys(
    df: DataFrame,
    key: str = "id",
    order_by: Sequence[str] | None = None,
    offset: Column | int | None = None,
) -> DataFrame:
    """Give each (distinct) row a bigint key that depends only on the data.

    Rows are spread over 2^16 hash buckets of their natural columns and
    numbered inside each bucket by those columns, so a key is a pure function
    of the row and its bucket-mates: the same on every evaluation of the plan,
    on every rerun, under any shuffle-partition setting and after a lost
    executor recomputes a partition.  There is no global sort and no
    single-partition window; the window shuffles by bucket, so adaptive
    execution may pack a small table into a few tasks without changing any key.
    ``offset`` shifts every key, which lets new rows be numbered above the keys
    already in use.
    """
    cols = list(order_by) if order_by else list(df.columns)
    bucket = F.pmod(F.xxhash64(*cols), F.lit(1 << KEY_BUCKET_BITS))
    w = Window.partitionBy("_key_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    out = df.withColumn("_key_bucket", bucket).withColumn(
        key, F.shiftleft(F.col("_key_bucket"), KEY_ROW_BITS) + F.row_number().over(w) - F.lit(1)
    )
    if offset is not None:
        out = out.withColumn(key, F.col(key) + (offset if isinstance(offset, Column) else F.lit(offset)))
    return out.select(key, *[c for c in df.columns if c != key])


def union_literals(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType) -> DataFrame:
    """A small constant lookup table, deduplicated."""
    return spark.createDataFrame(list(dict.fromkeys(rows)), schema)


def unique_or_fail(df: DataFrame, key: str, table: str, what: str) -> DataFrame:
    """Keep ``df`` as is, but fail the job if ``key`` repeats, naming ``table``.

    One shuffle on ``key`` with partial aggregation; the failure is raised by
    the executors while the result is computed, so nothing is collected.
    """
    others = [c for c in df.columns if c != key]
    grouped = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min(F.struct(*others)).alias("_row"),
    )
    msg = F.concat(F.lit(f"{table}: {what} "), F.col(key).cast("string"), F.lit(" occurs on more than one row"))
    return grouped.select(
        key,
        F.when(F.col("_copies") > 1, F.raise_error(msg)).otherwise(F.col("_row")).alias("_row"),
    ).select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def period_join(df: DataFrame, ts: str, terms: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the calendar term containing timestamp ``ts``.

    ``terms`` has columns id_tiempo, cuatrimestre, anio, first_day, last_day.
    The match is on year and term label, then ``first_day <= ts <= last_day``
    with the bounds read as midnight, so anything after 00:00:00 on a term's
    last day finds no term.  A calendar holds at most three rows per year, so
    it is broadcast.
    """
    t = terms.select(
        F.col("id_tiempo"),
        F.col("cuatrimestre").alias("_t_label"),
        F.col("anio").alias("_t_year"),
        F.col("first_day").alias("_t_first"),
        F.col("last_day").alias("_t_last"),
        F.col("cuatrimestre"),
        F.col("anio"),
    )
    keyed = df.withColumn("_ts_year", F.year(F.col(ts))).withColumn("_ts_label", term_label(ts))
    cond = (
        (keyed["_ts_year"] == t["_t_year"])
        & (keyed["_ts_label"] == t["_t_label"])
        & (keyed[ts] >= midnight(t["_t_first"]))
        & (keyed[ts] <= midnight(t["_t_last"]))
    )
    out = keyed.join(F.broadcast(t), cond, how)
    return out.drop("_ts_year", "_ts_label", "_t_label", "_t_year", "_t_first", "_t_last")


def band_join(df: DataFrame, value: Column, bands: DataFrame, lo: str, hi: str) -> DataFrame:
    """Theta join of ``value`` to the inclusive bands [lo, hi] of a constant-size table.

    A band with a null bound matches nothing, as in SQL.
    """
    return df.join(F.broadcast(bands), value.between(bands[lo], bands[hi]), "inner")


def int_avg(column: str) -> Column:
    """Integer average truncated toward zero, as an integer column's AVG in the legacy warehouse."""
    return F.expr(f"sum(`{column}`) div count(`{column}`)")


def group_span(start: str, end: str) -> Column:
    """Days (midnights crossed) from a group's earliest ``start`` to its latest ``end``."""
    return F.datediff(F.to_date(F.max(end)), F.to_date(F.min(start)))


def ranked(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    rank: str = "n",
    limit: int | None = None,
) -> DataFrame:
    """Number the rows of each group 1, 2, ... by ``order``; keep the first ``limit``.

    The input should already be aggregated to one row per (group, item), so a
    window partition holds one group's items, never raw rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn(rank, F.row_number().over(w))
    if limit is not None:
        out = out.where(F.col(rank) <= limit)
    return out


def widen_ranks(df: DataFrame, group: Sequence[str], rank: str, item: str, n: int, prefix: str) -> DataFrame:
    """One row per group with columns prefix_1..prefix_n holding ranks 1..n, null past the end."""
    aggs = [F.max(F.when(F.col(rank) == k, F.col(item))).alias(f"{prefix}{k}") for k in range(1, n + 1)]
    return df.groupBy(*group).agg(*aggs)


def top_n_wide(
    df: DataFrame, group: Sequence[str], item: str, order: Sequence[Column], n: int, prefix: str
) -> DataFrame:
    """Ranks 1..n of ``item`` per group as n null-padded columns."""
    r = ranked(df, group, order, "_rank", n)
    return widen_ranks(r, group, "_rank", item, n, prefix)


def max_per_key(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """The largest ``value`` per key, for attaching as a correlated maximum."""
    return df.groupBy(*keys).agg(F.max(value).alias(alias))


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    by: str,
    alias: str,
    where: Column | None = None,
    totals: Sequence[Column] = (),
) -> DataFrame:
    """One row per key: ``value`` of the row with the highest non-null ``by``.

    Used where the legacy warehouse updates a column from any of several matching rows;
    choosing by ``by`` makes the choice deterministic.  Only rows that meet
    ``where`` can be chosen; ``totals`` are aggregated over all rows of the key.
    A row without ``by`` is chosen where no other can be.  Single columns are
    compared, not structs, as Spark would sort its input for those.
    """
    allowed = F.lit(True) if where is None else where
    order = F.when(allowed, F.col(by))
    without = F.max(F.when(allowed & F.col(by).isNull(), F.col(value)))
    picked = F.when(F.max(order).isNotNull(), F.max_by(F.col(value), order)).otherwise(without)
    return df.groupBy(*keys).agg(picked.alias(alias), *totals)

