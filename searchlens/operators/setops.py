"""Set operators: aligned unions, catalog-pattern unions, distinct difference and intersection."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

SOURCE_COLUMN = "_source_relation"


def union_relations(relations: Iterable[tuple[str, DataFrame]],
                    column_override: dict[str, DataType] | None = None,
                    include: Sequence[str] = (), exclude: Sequence[str] = (),
                    source_column_name: str | None = SOURCE_COLUMN) -> DataFrame:
    """Stack frames by column name, filling missing columns with NULL.

    Output: the source label (each relation's name) first, then every column in
    first-seen order across the inputs.  A column's type is the first one seen
    unless ``column_override`` names another; every input is cast to it.
    Names match case-insensitively.  ``include`` and ``exclude`` are exclusive.
    """
    if include and exclude:
        raise ValueError("pass include or exclude, not both")
    relations = list(relations)
    if not relations:
        raise ValueError("union_relations needs at least one relation")
    wanted, unwanted = {c.lower() for c in include}, {c.lower() for c in exclude}
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    columns: dict[str, tuple[str, DataType]] = {}
    for _, df in relations:
        for field in df.schema.fields:
            key = field.name.lower()
            if (wanted and key not in wanted) or key in unwanted or key in columns:
                continue
            columns[key] = (field.name, override.get(key, field.dataType))
    parts = []
    for name, df in relations:
        present = {c.lower(): c for c in df.columns}
        cols = [F.col(f"`{present[key]}`").cast(dtype).alias(out) if key in present
                else F.lit(None).cast(dtype).alias(out)
                for key, (out, dtype) in columns.items()]
        if source_column_name:
            cols.insert(0, F.lit(name).alias(source_column_name))
        parts.append(df.select(*cols))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def like_to_regex(pattern: str) -> str:
    """A SQL LIKE pattern ('%' any run, '_' one character) as an anchored regex."""
    return "^" + "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch)
                         for ch in pattern) + "$"


def relations_by_pattern(spark: SparkSession, schema_pattern: str, table_pattern: str,
                         exclude: str = "") -> list[str]:
    """Qualified names of catalog tables matching LIKE patterns, case-insensitively, in name order."""
    schema_re = re.compile(like_to_regex(schema_pattern), re.IGNORECASE)
    table_re = re.compile(like_to_regex(table_pattern), re.IGNORECASE)
    skip = re.compile(like_to_regex(exclude), re.IGNORECASE) if exclude else None
    found = []
    for db in spark.catalog.listDatabases():
        if not schema_re.match(db.name):
            continue
        for table in spark.catalog.listTables(db.name):
            if table.isTemporary or not table_re.match(table.name):
                continue
            if skip and skip.match(table.name):
                continue
            found.append((db.name, table.name))
    return [f"{db}.{name}" for db, name in sorted(found)]


def union_by_pattern(spark: SparkSession, schema_pattern: str, table_pattern: str,
                     exclude: str = "", source_column_name: str = SOURCE_COLUMN) -> DataFrame:
    """Stack every catalog table matching the patterns, labelled with its table name."""
    names = relations_by_pattern(spark, schema_pattern, table_pattern, exclude)
    if not names:
        raise ValueError(f"no table matches {schema_pattern}.{table_pattern}")
    return union_relations([(n.split(".")[-1], spark.table(n)) for n in names],
                           source_column_name=source_column_name)


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not in ``b``; NULL equals NULL."""
    return a.subtract(b)


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows in both; NULL equals NULL."""
    return a.intersect(b)
