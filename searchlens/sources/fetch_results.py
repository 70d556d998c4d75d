"""Shaping raw fetch results into the landing layout.

The fetcher returns, per (term, market, day), an interest-by-country frame and
two related lists per kind: ``top`` and ``rising``, each a list of
(item, value) entries.  These functions turn a DataFrame of such results (one
row per fetch, lists as arrays of structs) into the flat, stacked rows that
land as files, for all markets and days at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Context columns every fetch carries, appended to each shaped row.
FETCH_CONTEXT = ("date", "geo", "search_term", "source_file", "loaded_at")
# Column order of an interest-by-country frame as the fetcher returns it.
REGION_COLUMNS = ("geoName", "geoCode", "value")


def shape_region_interest(regions: DataFrame, context: Sequence[str] = ("date", "hl")) -> DataFrame:
    """Name an interest-by-country frame's first three columns by position; keep ``context``."""
    first = regions.columns[:3]
    named = [F.col(f"`{c}`").alias(n) for c, n in zip(first, REGION_COLUMNS)]
    return regions.select(*named, *[F.col(c) for c in context])


def shape_market_interest(regions: DataFrame, markets: DataFrame) -> DataFrame:
    """Interest of all markets in the landing layout: the first three columns by position, date, hl.

    ``regions`` also names each row's day (``date``) and market (``geo``); a market missing from
    ``markets`` keeps its rows without a host language.
    """
    shaped = shape_region_interest(regions, ("date", "geo"))
    return shaped.join(markets.select("geo", "hl"), "geo", "left").select(*REGION_COLUMNS, "date", "hl")


def shape_related_results(results: DataFrame, item_col: str, rising_label: str = "rising",
                          context: Sequence[str] = FETCH_CONTEXT) -> DataFrame:
    """Stack each fetch's ``top`` and ``rising`` lists into landing rows.

    ``results`` has one row per fetch with ``top`` and ``rising`` arrays of
    ``struct<item, value>`` plus the ``context`` columns.  Output: one row per
    list entry: ``item_col``, value, results_type ('top' or ``rising_label``),
    then the context.  Empty or missing lists give no rows.
    """
    def entries(list_col: str, label: str) -> DataFrame:
        return results.select(F.explode(list_col).alias("__e"), F.lit(label).alias("results_type"),
                              *[F.col(c) for c in context])

    stacked = entries("top", "top").unionByName(entries("rising", rising_label))
    return stacked.select(F.col("__e.item").alias(item_col),
                          F.col("__e.value").cast("long").alias("value"),
                          "results_type", *context)
