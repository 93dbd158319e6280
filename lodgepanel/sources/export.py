"""Feature tables stored in one folder per country, so per-country jobs read only
their own files (partition pruning on ``country``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def export_by_country(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet partitioned by country; NULL country gets its own folder.

    With ``mode='overwrite'`` the folder at ``path`` is replaced as a whole.
    """
    df.write.mode(mode).partitionBy("country").parquet(path)


def country_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per country folder of an export, read back from the files."""
    return spark.read.parquet(path).groupBy("country").agg(F.count(F.lit(1)).alias("n_rows"))
