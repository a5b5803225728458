"""Declared schemas and readers for the raw inputs.

Every reader names its schema instead of inferring it, so a malformed file
fails at read time and column pruning reaches the Parquet scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_TAGS = T.ArrayType(
    T.StructType([T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])
)
RAW_MEMBERS = T.ArrayType(
    T.StructType([T.StructField("index", T.IntegerType()), T.StructField("nodeId", T.LongType())])
)

OSM_NODES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("tags", RAW_TAGS),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("changeset", T.LongType()),
    T.StructField("uid", T.IntegerType()),
    T.StructField("user_sid", T.BinaryType()),
])

OSM_WAYS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("tags", RAW_TAGS),
    T.StructField("nodes", RAW_MEMBERS),
    T.StructField("version", T.IntegerType()),
    T.StructField("changeset", T.LongType()),
    T.StructField("uid", T.IntegerType()),
    T.StructField("user_sid", T.BinaryType()),
])

SCANPOINTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("accuracy", T.StringType()),
    T.StructField("altitude", T.StringType()),
    T.StructField("device_id", T.LongType()),
])

UPLOAD_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

PLACE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("wkt", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

SCHEMAS = {
    "osm_nodes": OSM_NODES,
    "osm_ways": OSM_WAYS,
    "gps_scanpoints": SCANPOINTS,
    "upload_batches": UPLOAD_BATCHES,
    "place_requests": PLACE_REQUESTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


#: Inputs up to this size are spread over at most SPREAD_PARTS tasks; larger ones are read as they are stored.
SPREAD_BYTES, SPREAD_PARTS = 256 << 20, 64


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input that scans as fewer partitions than the cluster has cores.

    A small file with one Parquet row group is read by one task; parsing and
    matching would then run on one core.  An input of more than SPREAD_BYTES is never shuffled for this.
    """
    target = min(df.sparkSession.sparkContext.defaultParallelism, SPREAD_PARTS)
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if size <= SPREAD_BYTES and df._jdf.rdd().getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the raw input tables from ``base_dir`` with its declared schema."""
    return spread(spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name)))


def read_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "osm_nodes")


def read_ways(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "osm_ways")


def read_scanpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "gps_scanpoints")


def read_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "upload_batches")


def read_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "place_requests")
