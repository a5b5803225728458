"""Decoding of OpenStreetMap tag lists and way member lists.

Raw OSM rows carry tags as ``array<struct<key: binary, value: binary>>``.  The
tag rule: drop entries whose key or value is null or not valid UTF-8, decode the
rest without trimming or case change, and let the last entry win when a key
repeats.  A null list gives a null map and an empty list an empty map.

Everything is expressed with higher-order array functions, so no Python runs
per row and the result does not depend on the session's map-key dedup policy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _last_wins(entries: Column, key_field: str) -> Column:
    """Keep, for every key, only its last entry in list order; survivors keep their order."""
    keys = F.transform(entries, lambda e: e[key_field])
    # 0-based entry i survives when the last occurrence of its key is at i; the first hit in the
    # reversed key list is that last occurrence.
    return F.filter(
        entries,
        lambda e, i: F.array_position(F.reverse(keys), e[key_field]) == F.size(keys) - i,
    )


def decode_tags(col="tags") -> Column:
    """``array<struct<key:binary,value:binary>>`` -> ``map<string,string>`` by the tag rule."""
    raw = F.col(col) if isinstance(col, str) else col
    decoded = F.transform(
        raw,
        lambda e: F.struct(
            e["key"].cast("string").alias("key"),
            e["value"].cast("string").alias("value"),
        ),
    )
    valid = F.filter(
        decoded,
        lambda e: e["key"].isNotNull()
        & e["value"].isNotNull()
        & F.is_valid_utf8(e["key"])
        & F.is_valid_utf8(e["value"]),
    )
    return F.when(raw.isNull(), F.lit(None)).otherwise(
        F.map_from_entries(_last_wins(valid, "key"))
    ).cast("map<string,string>")


def index_members(col="nodes") -> Column:
    """``array<struct<index:int,nodeId:bigint>>`` -> ``map<int,bigint>``; a repeated index keeps the last entry."""
    raw = F.col(col) if isinstance(col, str) else col
    entries = F.transform(
        F.filter(raw, lambda e: e["index"].isNotNull()),
        lambda e: F.struct(e["index"].alias("key"), e["nodeId"].alias("value")),
    )
    return F.when(raw.isNull(), F.lit(None)).otherwise(
        F.map_from_entries(_last_wins(entries, "key"))
    ).cast("map<int,bigint>")


def tag(col, key: str) -> Column:
    """Value of one tag, or null when the key is absent (never throws on a missing key)."""
    m = F.col(col) if isinstance(col, str) else col
    return F.try_element_at(m, F.lit(key))
