"""Column expressions used by the jobs; all are Spark built-ins, no Python UDFs."""

from searchlens.functions.dates import (
    add_units,
    boundaries_crossed,
    month_start,
    parse_day,
    period_end,
    start_of,
    unit_index,
    week_start,
)
from searchlens.functions.keys import bool_to_text, surrogate_key
from searchlens.functions.numeric import haversine, safe_add, width_bucket
from searchlens.functions.text import (
    first_word,
    normalize_text,
    trim_lower,
    url_host,
    url_parameter,
    url_path,
)

__all__ = [
    "add_units", "bool_to_text", "boundaries_crossed", "first_word",
    "haversine", "month_start", "normalize_text", "parse_day", "period_end",
    "safe_add", "start_of", "surrogate_key", "trim_lower", "unit_index",
    "url_host", "url_parameter", "url_path", "week_start", "width_bucket",
]
