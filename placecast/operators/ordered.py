"""Ordered computations that stay correct and balanced when one group is huge.

A window ``partitionBy(group).orderBy(...)`` sends a whole group to one task;
when one device or one name holds a third of all rows that task holds a third
of the data.  The helpers here range-partition by ``(group, order)`` instead, so
a hot group is split over many partitions, compute the scan inside each
``(partition, group)`` chunk, and carry the running state between chunks through
a small per-chunk summary table (at most one row per partition and group).

The partition number is stored as a column right after the range shuffle and
the result is written, so every branch sees the same numbering, also after the
loss of an executor.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.stages import cut_lineage

_PID = "_chunk_pid"


def _num_partitions(df: DataFrame) -> int:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(n, 1)


def _chunked(df: DataFrame, group_cols, order_cols, num_partitions=None) -> DataFrame:
    n = num_partitions or _num_partitions(df)
    keys = [*group_cols, *order_cols]
    ranged = df.repartitionByRange(n, *keys).withColumn(_PID, F.spark_partition_id())
    return cut_lineage(ranged, "ranged")


def _group_eq(left: DataFrame, right: DataFrame, group_cols) -> Column:
    cond = left[_PID] == right[_PID]
    for g in group_cols:
        cond = cond & left[g].eqNullSafe(right[g])
    return cond


def _carry(chunks: DataFrame, group_cols, value: str, how: str) -> DataFrame:
    """Per chunk, the aggregate of all earlier chunks of the same group."""
    w = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    fn = {"sum": F.sum, "max": F.max}[how]
    carried = fn(F.col(value)).over(w)
    if how == "sum":
        carried = F.coalesce(carried, F.lit(0))
    return chunks.withColumn("_carry", carried)


def _attach_carry(local: DataFrame, chunks: DataFrame, group_cols) -> DataFrame:
    l, r = local.alias("l"), chunks.alias("r")
    return l.join(r, _group_eq(l, r, group_cols), "inner").select("l.*", "r._carry")


def dense_index(df: DataFrame, order_cols, group_cols=(), out: str = "idx", num_partitions=None) -> DataFrame:
    """0-based position of each row within its group in ``order_cols`` order (order values distinct per group)."""
    group_cols, order_cols = list(group_cols), list(order_cols)
    c = _chunked(df, group_cols, order_cols, num_partitions)
    local_w = Window.partitionBy(_PID, *group_cols).orderBy(*order_cols)
    local = c.withColumn("_local", F.row_number().over(local_w) - 1)
    chunks = c.groupBy(_PID, *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    chunks = _carry(chunks, group_cols, "_n", "sum").select(_PID, *group_cols, "_carry")
    joined = _attach_carry(local, chunks, group_cols)
    return joined.withColumn(out, (F.col("_carry") + F.col("_local")).cast("long")).drop("_carry", "_local", _PID)


def max_before(df: DataFrame, group_cols, order_cols, value: str, out: str, num_partitions=None) -> DataFrame:
    """Maximum of ``value`` over the strictly earlier rows of the same group (null if none)."""
    group_cols, order_cols = list(group_cols), list(order_cols)
    c = _chunked(df, group_cols, order_cols, num_partitions)
    local_w = Window.partitionBy(_PID, *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = c.withColumn("_local", F.max(value).over(local_w))
    chunks = c.groupBy(_PID, *group_cols).agg(F.max(value).alias("_m"))
    chunks = _carry(chunks, group_cols, "_m", "max").select(_PID, *group_cols, "_carry")
    joined = _attach_carry(local, chunks, group_cols)
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_carry", "_local", _PID)


def previous_in_group(df: DataFrame, group_cols, order_cols, value: str, out: str, num_partitions=None) -> DataFrame:
    """``value`` of the previous row of the same group in ``order_cols`` order (null for the first row)."""
    group_cols, order_cols = list(group_cols), list(order_cols)
    c = _chunked(df, group_cols, order_cols, num_partitions)
    local_w = Window.partitionBy(_PID, *group_cols).orderBy(*order_cols)
    local = c.withColumn("_local", F.lag(value).over(local_w)).withColumn("_rn", F.row_number().over(local_w))
    order_key = F.struct(*[F.col(o) for o in order_cols])
    chunks = c.groupBy(_PID, *group_cols).agg(F.max_by(F.col(value), order_key).alias("_last"))
    w = Window.partitionBy(*group_cols).orderBy(_PID)
    chunks = chunks.withColumn("_carry", F.lag("_last").over(w)).select(_PID, *group_cols, "_carry")
    joined = _attach_carry(local, chunks, group_cols)
    return (
        joined.withColumn(out, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_local")))
        .drop("_carry", "_local", "_rn", _PID)
    )


def with_sections(
    df: DataFrame, group_cols, order_cols, begins: dict[str, Callable[[Column], Column]], num_partitions=None
) -> DataFrame:
    """Cut each group, taken in order, into sections; each row gets the order values of its section's first row.

    ``begins`` maps an output column to a function that tells from the row before (a struct
    of all columns) whether the current row begins a new section.  The first row of a group always does.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    c = _chunked(df, group_cols, order_cols, num_partitions)
    order, row = F.struct(*order_cols), F.struct(*df.columns)
    local_w = Window.partitionBy(_PID, *group_cols).orderBy(*order_cols)
    over_chunks = Window.partitionBy(*group_cols).orderBy(_PID)
    lasts = c.groupBy(_PID, *group_cols).agg(F.max_by(row, order).alias("_last"))
    lasts = lasts.withColumn("_carry", F.lag("_last").over(over_chunks)).select(_PID, *group_cols, "_carry")
    rows = _attach_carry(c.withColumn("_local", F.lag(row).over(local_w)), lasts, group_cols)
    rows = rows.withColumn("_before", F.coalesce("_local", "_carry")).drop("_carry", "_local")
    for name, begin in begins.items():
        rows = rows.withColumn(name, F.when(F.col("_before").isNull() | begin(F.col("_before")), order))
    rows = rows.drop("_before")

    # A chunk goes on with the section that the chunks before it left open.
    opened = rows.groupBy(_PID, *group_cols).agg(F.struct(*[F.max(name).alias(name) for name in begins]).alias("_open"))
    earlier = over_chunks.rowsBetween(Window.unboundedPreceding, -1)
    carry = F.struct(*[F.max(f"_open.{name}").over(earlier).alias(name) for name in begins])
    joined = _attach_carry(rows, opened.select(_PID, *group_cols, carry.alias("_carry")), group_cols)
    # Rows with equal order values share their section, whichever of them began it.
    so_far = local_w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sections = [F.coalesce(F.max(name).over(so_far), F.col(f"_carry.{name}")).alias(name) for name in begins]
    return joined.select(*df.columns, *sections)
