"""Text and URL expressions.

URL parts are cut as plain strings, the way the dashboards' source links were
always split: ports and fragments stay, a parameter name also matches inside a
longer name (``geo=`` inside ``xgeo=``), and a bare host is its own path.
``parse_url`` is deliberately not used: it drops ports and finds no host
without a scheme.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchlens.functions.util import col

# Scheme prefixes removed before the host is cut out, in the order they are removed.
HOST_PREFIXES = ("android-app://", "http://", "https://")
# Scheme prefixes removed before the path is cut out, in the order they are removed.
PATH_PREFIXES = ("http://", "https://")

# Unicode white space (Java regex with UNICODE_CHARACTER_CLASS).
_WS = r"(?U)\s"
_WS_OUTER = r"(?U)^\s+|\s+$"


def normalize_text(c) -> Column:
    """Trim outer white space, collapse inner runs to one space, lower-case."""
    collapsed = F.regexp_replace(col(c), _WS + "+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.lower(trimmed)


def trim_lower(c) -> Column:
    """Trim outer white space and lower-case; inner spacing is kept."""
    return F.lower(F.regexp_replace(col(c), _WS_OUTER, ""))


def first_word(c) -> Column:
    """Text before the first space; '' when it starts with one; all of it without spaces."""
    return F.substring_index(col(c), " ", 1)


def _remove_all(c: Column, prefixes) -> Column:
    for prefix in prefixes:
        c = F.replace(c, F.lit(prefix), F.lit(""))
    return c


def url_host(c) -> Column:
    """Host of a URL: schemes removed, then cut before the first '/' and the first '?'."""
    stripped = _remove_all(col(c), HOST_PREFIXES)
    return F.split_part(F.split_part(stripped, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(c) -> Column:
    """Path of a URL without its leading slash and query string.

    With no '/', a URL holding '?' has the empty path and any other is its own path.
    """
    stripped = _remove_all(col(c), PATH_PREFIXES)
    slash = F.instr(stripped, "/")
    after_slash = F.right(stripped, F.length(stripped) - slash)
    return (F.when(slash > 0, F.split_part(after_slash, F.lit("?"), F.lit(1)))
            .when(F.instr(stripped, "?") > 0, F.lit(""))
            .otherwise(stripped))


def url_parameter(c, name: str) -> Column:
    """Text after the first ``name=`` up to the next '&'; NULL when absent or empty."""
    url, key = col(c), f"{name}="
    found = F.instr(url, key)
    rest = F.when(found > 0, F.right(url, F.length(url) - found - len(key) + 1))
    return F.nullif(F.substring_index(rest, "&", 1), F.lit(""))
