"""Reading the landed and lookup tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
