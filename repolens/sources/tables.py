"""Loading and storing Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repolens.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    Nothing is selected here: each job projects its own columns, and Catalyst
    prunes the scan to them (nested fields included).
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def store_table(df: DataFrame, name: str, out_path: str | None = None) -> DataFrame:
    """Write ``df`` to ``out_path`` and return the table read back.

    Without a path it goes to a new folder, named after ``name``, below the shared checkpoint folder.
    """
    path = out_path or scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
