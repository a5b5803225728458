"""Upload batches: validation, ingest into the fix store, and re-export.

A phone uploads a JSON array of fixes, each an object with five string fields.
The ingest API accepts or rejects a batch as a whole: it must be valid JSON
whose top level is an array, and every element an object holding all five
fields as JSON strings (extra fields are ignored).  Parsing uses Spark's
VARIANT type, so malformed bodies become null instead of failing the job and
every check runs in the JVM.  An object may repeat a field name; its last value
counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import ordered
from .fixes import RAW_FIELDS


def _elements(batches: DataFrame) -> Column:
    """The payload's top-level array as ``array<variant>``, or null if it is not a JSON array.

    The parser stops after the first value, so text after the array is found by
    parsing the payload once more inside an array and inside an object: no text
    completes both.
    """
    batches.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.expr("""
        CASE WHEN try_parse_json('[' || payload || ']') IS NOT NULL AND try_parse_json('{"p":' || payload || '}') IS NOT NULL
             AND size(try_variant_get(try_parse_json('[' || payload || ']'), '$', 'array<variant>')) = 1
        THEN try_variant_get(try_parse_json(payload), '$', 'array<variant>') END
    """)


def _is_fix_object(e: Column) -> Column:
    ok = F.startswith(F.schema_of_variant(e), F.lit("OBJECT"))
    for f in RAW_FIELDS:
        field_type = F.schema_of_variant(F.variant_get(e, f"$.{f}", "variant"))
        ok = ok & F.coalesce(field_type == F.lit("STRING"), F.lit(False))
    return ok


def validate(batches: DataFrame) -> DataFrame:
    """Per batch: accepted or not, and the number of fixes it carries when accepted."""
    elems = _elements(batches)
    accepted = F.coalesce(F.forall(elems, _is_fix_object), F.lit(False))
    return batches.select(
        "batch_id", accepted.alias("accepted"), F.when(accepted, F.size(elems)).cast("int").alias("n_fixes")
    )


def with_acceptance(batches: DataFrame) -> DataFrame:
    elems = _elements(batches)
    return batches.withColumn("accepted", F.coalesce(F.forall(elems, _is_fix_object), F.lit(False)))


def explode_fixes(accepted: DataFrame) -> DataFrame:
    """One row per element of each accepted batch with its exact string fields and 0-based position."""
    rows = accepted.select("batch_id", "device_id", "received_at", F.posexplode(_elements(accepted)).alias("position", "e"))
    return rows.select(
        "batch_id",
        F.col("position").cast("int").alias("position"),
        *[F.variant_get(F.col("e"), f"$.{f}", "string").alias(f) for f in RAW_FIELDS],
        "device_id",
        "received_at",
    )


def ingest(batches: DataFrame, store: DataFrame) -> DataFrame:
    """Fixes of accepted batches with new store keys above every existing id, in arrival order.

    Keys increase with (received_at, batch_id, position); the numbering runs
    over range-partitioned chunks instead of one global window.
    """
    fixes = explode_fixes(with_acceptance(batches).where("accepted"))
    # One number: the largest key already in the store.
    base = store.agg(F.max("id")).first()[0] or 0
    indexed = ordered.dense_index(fixes, ["received_at", "batch_id", "position"], out="_idx")
    return indexed.select(
        (F.lit(int(base)) + F.lit(1) + F.col("_idx")).cast("long").alias("id"),
        "batch_id", "position", *RAW_FIELDS, "device_id", "received_at",
    )


def export_batches(raw: DataFrame, size: int = 50) -> DataFrame:
    """Stored fixes re-packed per device (null devices together) into id-ordered JSON batches of ``size``."""
    indexed = ordered.dense_index(raw, ["id"], group_cols=["device_id"], out="_idx")
    with_seq = indexed.withColumn("seq", F.floor(F.col("_idx") / F.lit(int(size))).cast("long"))
    grouped = with_seq.groupBy("device_id", "seq").agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count(F.lit(1)).cast("int").alias("n_fixes"),
        F.sort_array(F.collect_list(F.struct("id", *RAW_FIELDS))).alias("_rows"),
    )
    objects = F.transform("_rows", lambda r: F.struct(*[r[f].alias(f) for f in RAW_FIELDS]))
    payload = F.to_json(objects, {"ignoreNullFields": "false"})
    return grouped.select("device_id", "seq", "first_id", "last_id", "n_fixes", payload.alias("payload"))
