"""Usable fixes of upload batches that were rejected as a whole."""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .fixes import RAW_FIELDS
from .ingest import with_acceptance

# The function below runs in Python workers; ship this module's code with it so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACE = re.compile(r"[ \t\r\n]*")


def _no_json(name: str):
    raise ValueError(f"{name} is no JSON value")


def complete_elements(payload: str) -> list:
    """Elements of a JSON array up to its end or its first fault; a bare object is an array of one."""
    # Numbers are only told from strings; parsed as floats they may have any length.
    decode = json.JSONDecoder(parse_int=float, parse_constant=_no_json).raw_decode
    found, at = [], _SPACE.match(payload).end()
    bare = payload[at:at + 1] == "{"
    if not bare and payload[at:at + 1] != "[":
        return []
    at -= bare
    while True:
        try:
            value, at = decode(payload, _SPACE.match(payload, at + 1).end())
        except (ValueError, RecursionError):
            return found
        found.append(value)
        at = _SPACE.match(payload, at).end()
        if bare:
            return found if at == len(payload) else []
        if payload[at:at + 1] != ",":
            return found


def recover_fixes(batches: DataFrame) -> DataFrame:
    """One row per usable fix of each rejected batch, with its position among all elements of the batch.

    A usable fix is an object that holds all five fields as strings.  In a body
    that breaks off or turns into broken JSON, the elements completed before
    that count.  Nothing is deduplicated.
    """

    @F.pandas_udf(f"array<struct<position:int,{','.join(f'{f}:string' for f in RAW_FIELDS)}>>")
    def usable(payloads: pd.Series) -> pd.Series:
        def fixes(payload: str) -> list[dict]:
            return [
                # Half of a surrogate pair has no UTF-8 form and becomes a question mark.
                {"position": i} | {f: e[f].encode("utf-8", "replace").decode() for f in RAW_FIELDS}
                for i, e in enumerate(complete_elements(payload or ""))
                if isinstance(e, dict) and all(isinstance(e.get(f), str) for f in RAW_FIELDS)
            ]

        return payloads.map(fixes)

    rejected = with_acceptance(batches).where(~F.col("accepted"))
    rows = rejected.select("batch_id", "device_id", "received_at", F.explode(usable("payload")).alias("fix"))
    return rows.select("batch_id", "fix.*", "device_id", "received_at")
