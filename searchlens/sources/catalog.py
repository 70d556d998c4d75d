"""Lasting catalog tables over existing Parquet folders. They own no data: dropping one leaves its files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from searchlens.sources.fs import qualified

# Partitions added by one statement.
BATCH = 200


def _location(spark: SparkSession, table: str) -> str | None:
    if not spark.catalog.tableExists(table):
        return None
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").first().data_type


def offer_folder(spark: SparkSession, table: str, path: str, schema: StructType, partition_col: str | None = None) -> bool:
    """Make ``table`` (with its database) stand over ``path``; False if it already did.

    A table of that name over another folder gives way.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    stands = _location(spark, table)
    if stands == qualified(spark, path):
        return False
    if stands:
        spark.sql(f"DROP TABLE {table}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parted = f"PARTITIONED BY ({partition_col})" if partition_col else ""
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {parted} LOCATION '{path}'")
    return True


def add_partitions(spark: SparkSession, table: str, partition_col: str, values: Iterable[int]) -> None:
    """Serve these partitions of the table's folder too; those served already stay as they are."""
    values = list(values)
    for i in range(0, len(values), BATCH):
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(f"PARTITION ({partition_col} = {v})" for v in values[i:i + BATCH]))
    spark.catalog.refreshTable(table)
