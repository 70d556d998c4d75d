"""Hashed keys and safe casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchlens.functions.util import col


def surrogate_key(*cols) -> Column:
    """MD5 of the fields' text joined by '-', each NULL replaced by ''.

    NULL and '' give the same key, as do fields whose dashes shift between
    neighbours.  Doubles print differently across engines, so key on text or
    integers.
    """
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    parts = [F.coalesce(col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def bool_to_text(c) -> Column:
    """'true', 'false' or NULL."""
    return col(c).cast("boolean").cast("string")
