import math

import duckdb


def duck(data_dir_sf: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["osm_nodes", "osm_ways", "gps_scanpoints", "upload_batches", "place_requests"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir_sf}/{t}.parquet'")
    return con


def _norm(v, digits):
    if v is None:
        return None
    try:
        import pandas as pd
        if v is pd.NA or v is pd.NaT:
            return None
    except ImportError:
        pass
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) or type(v).__module__ == "numpy":
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, digits)
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def same_rows(spark_df, sql: str, con, digits: int = 4):
    """Compare a Spark DataFrame with SQL output as multisets, doubles rounded to ``digits``."""
    cols = spark_df.columns
    a = sorted((tuple(_norm(r[c], digits) for c in cols) for r in spark_df.collect()), key=repr)
    o = con.execute(sql).df()
    assert list(o.columns) == cols, (list(o.columns), cols)
    b = sorted((tuple(_norm(x, digits) for x in rec) for rec in o.itertuples(index=False)), key=repr)
    return a, b
