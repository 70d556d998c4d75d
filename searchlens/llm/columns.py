"""Names for columns that an operator adds for itself."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until no column of ``frame`` has it, whatever the case."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
