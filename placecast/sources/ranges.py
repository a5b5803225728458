"""Tables written in key ranges, so that reads by key open only the files of matching ranges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from .stages import write_table

#: Range bounds are off by at most one in this many rows.
QUANTILE_ACCURACY = 100_000
_RANGE = "range_no"


def write_ranges(df: DataFrame, path: str, key: str, n: int = 16) -> DataFrame:
    """Write ``df`` in at most ``n`` ranges of about equal size by ``key``; returns one row per range.

    All rows with one key share a range, null keys are in range 0, and no file
    holds keys of two ranges.  The result (range_no, min_key, max_key, n_rows)
    is also stored beside the table, for ``read_keys``.  ``df`` is read twice:
    pass a stored table.
    """
    spark = df.sparkSession
    steps = F.array(*[F.lit(i / n) for i in range(1, n)])
    # n - 1 numbers, whatever the size of the table.
    bounds = df.agg(F.percentile_approx(key, steps, QUANTILE_ACCURACY)).first()[0] if n > 1 else None
    above = [F.when(F.col(key) > b, 1).otherwise(0) for b in sorted(set(bounds or []))]
    ranged = df.withColumn(_RANGE, reduce(lambda a, b: a + b, above, F.lit(0)))
    # Rows of one key may be very many: a hash of the row lets them share the work of several tasks.
    row = F.xxhash64(*[c for c, kind in df.dtypes if "map<" not in kind])
    write_table(ranged.repartitionByRange(_RANGE, key, row).sortWithinPartitions(_RANGE, key), f"{path}/rows", partition_by=[_RANGE])
    summary = spark.read.schema(f"`{key}` long, {_RANGE} int").parquet(f"{path}/rows").groupBy(_RANGE).agg(
        F.min(key).alias("min_key"), F.max(key).alias("max_key"), F.count(F.lit(1)).alias("n_rows")
    )
    write_table(summary.coalesce(1), f"{path}/ranges")
    # An empty table has no range and so no file to tell its columns.
    write_table(df.limit(0), f"{path}/columns")
    return spark.read.parquet(f"{path}/ranges")


def _rows(spark: SparkSession, path: str) -> DataFrame:
    columns = spark.read.parquet(f"{path}/columns").schema
    return spark.read.schema(columns.add(_RANGE, IntegerType())).parquet(f"{path}/rows")


def read_ranges(spark: SparkSession, path: str) -> DataFrame:
    """The whole table, with the columns it was written with."""
    return _rows(spark, path).drop(_RANGE)


def read_keys(spark: SparkSession, path: str, key: str, low: int, high: int) -> DataFrame:
    """Rows whose key lies between ``low`` and ``high``, reading no file of other ranges."""
    hit = spark.read.parquet(f"{path}/ranges").where((F.col("max_key") >= low) & (F.col("min_key") <= high))
    first, last = hit.agg(F.min(_RANGE), F.max(_RANGE)).first()
    inside = F.col(_RANGE).between(first, last) if first is not None else F.lit(False)
    return _rows(spark, path).where(inside & F.col(key).between(low, high)).drop(_RANGE)
