"""Typed readers for the survey tables stored as Parquet.

Each table is read with its declared schema, so Parquet column pruning and filter
pushdown apply and no type is guessed from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgepanel.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of a table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one survey table (reports, revisions, establishments, countries, areas)."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
