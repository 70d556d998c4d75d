"""Reshaping operators: column selection, empty-string cleanup, unpivot, pivot, grouping.

All are single projections or aggregates over ``df.schema``, so they plan as
one scan.  `unpivot` uses Spark's ``Expand`` (one pass) rather than one scan
per column, and `pivot` computes every conditional aggregate in one
``groupBy`` whose partial half runs before the shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _lower_set(names: Sequence[str]) -> set[str]:
    return {n.lower() for n in names}


def star(df: DataFrame, exclude: Sequence[str] = (), prefix: str = "",
         suffix: str = "") -> DataFrame:
    """All columns except ``exclude`` (matched case-insensitively), renamed prefix + name + suffix."""
    dropped = _lower_set(exclude)
    return df.select(*[F.col(f"`{c}`").alias(f"{prefix}{c}{suffix}")
                       for c in df.columns if c.lower() not in dropped])


def nullcheck_table(df: DataFrame) -> DataFrame:
    """Every string column with '' turned into NULL; nothing is trimmed."""
    return df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name)
                       if isinstance(f.dataType, StringType) else F.col(f.name)
                       for f in df.schema.fields])


def unpivot(df: DataFrame, exclude: Sequence[str] = (), remove: Sequence[str] = (),
            cast_to: str = "string", field_name: str = "field_name",
            value_name: str = "value") -> DataFrame:
    """Wide to long.  ``exclude`` columns are kept as ids, ``remove`` columns dropped.

    Every other column becomes one row per input row, named in ``field_name``
    and cast to ``cast_to`` in ``value_name``.  NULL values are kept.  Names
    match case-insensitively.
    """
    kept, dropped = _lower_set(exclude), _lower_set(remove)
    ids = [c for c in df.columns if c.lower() in kept]
    fields = [c for c in df.columns if c.lower() not in kept and c.lower() not in dropped]
    if not fields:
        raise ValueError("unpivot has no columns left to turn into rows")
    cast = df.select(*ids, *[F.col(c).cast(cast_to).alias(c) for c in fields])
    return cast.unpivot(ids, fields, field_name, value_name)


def slug(name: str) -> str:
    """A name that needs no quotes: lower case, runs of spaces and dashes as one underscore, other signs dropped."""
    return re.sub(r"[^a-z0-9_]", "", re.sub(r"[ -]+", "_", name.lower()))


def pivot(df: DataFrame, group_cols: Sequence[str], column: str | Column, values: Sequence,
          agg: str = "sum", cmp: str = "=", then_value=1, else_value=0, prefix: str = "",
          suffix: str = "", distinct: bool = False, quote_identifiers: bool = True,
          also: Sequence[Column] = ()) -> DataFrame:
    """One conditional aggregate per value: ``agg(CASE WHEN column cmp value THEN then ELSE else)``.

    Columns are named prefix + value + suffix, or by the `slug` of that if ``quote_identifiers`` is
    false.  Names that Spark can't tell apart, as they are equal or differ only in case, or equal a group column's,
    raise ValueError.  Every non-matching row feeds ``else_value`` to the aggregate, so a value absent from a group gives 0 under ``sum``.
    ``also`` are further aggregates, which come first.
    """
    ops = {"=": lambda c, v: c == v, "!=": lambda c, v: c != v, "<>": lambda c, v: c != v,
           "<": lambda c, v: c < v, "<=": lambda c, v: c <= v, ">": lambda c, v: c > v,
           ">=": lambda c, v: c >= v}
    if cmp not in ops:
        raise ValueError(f"unsupported comparison {cmp!r}")
    fn = {"sum": F.sum, "count": F.count, "avg": F.avg, "min": F.min, "max": F.max}[agg]
    names = [f"{prefix}{v}{suffix}" for v in values]
    if not quote_identifiers:
        names = [slug(name) for name in names]
    taken = [name.lower() for name in (*group_cols, *names)]
    if len(set(taken)) != len(taken) or "" in taken:
        raise ValueError(f"pivot column names are empty or collide: {names}")
    c = F.col(column) if isinstance(column, str) else column
    aggs = []
    for v, name in zip(values, names):
        cond = F.when(ops[cmp](c, F.lit(v)), F.lit(then_value)).otherwise(F.lit(else_value))
        aggs.append((F.sum_distinct(cond) if distinct and agg == "sum" else
                     F.count_distinct(cond) if distinct and agg == "count" else fn(cond))
                    .alias(name))
    return df.groupBy(*group_cols).agg(*also, *aggs)


def group_by_ordinal(df: DataFrame, n: int, *aggs: Column) -> DataFrame:
    """Group by the first ``n`` columns of the frame and compute ``aggs``."""
    if not 1 <= n <= len(df.columns):
        raise ValueError("n must lie between 1 and the number of columns")
    return df.groupBy(*df.columns[:n]).agg(*aggs)


def column_values(df: DataFrame, column: str, count_name: str = "rows", max_records: int | None = None,
                  order_by: Column | None = None, order_name: str | None = None, descending: bool = True,
                  default: Sequence | None = None) -> DataFrame:
    """Distinct values (NULL included), most frequent first, or by another aggregate.

    ``order_by`` is any aggregate over a value's rows, such as ``F.max("added_on")``, returned as ``order_name``; without
    it the row count is, as ``count_name``.  Ties go to the value ascending, NULL last.  ``max_records`` keeps only the
    first values of that order.  With a ``default``, an empty table gives these values in their order, with a NULL
    beside them.
    """
    measure = order_name or count_name
    ranked = df.groupBy(column).agg((F.count(F.lit(1)) if order_by is None else order_by).alias(measure))
    if default is not None and df.isEmpty():
        kind = ranked.schema[column].dataType.simpleString()
        given = df.sparkSession.createDataFrame(list(enumerate(default)), f"at int, `{column}` {kind}").orderBy("at")
        ranked = given.select(column, F.lit(None).cast(ranked.schema[measure].dataType).alias(measure))
    else:
        order = F.col(measure).desc_nulls_last() if descending else F.col(measure).asc_nulls_last()
        ranked = ranked.orderBy(order, F.col(column).asc_nulls_last())
    return ranked.limit(max_records) if max_records else ranked
