"""Continuous ingestion of commit and location files into tables.

New JSON-lines files in a watched folder are validated line by line with the
batch rules; valid records are appended to the table and invalid lines, with
their file name, to a quarantine table. Each output is its own exactly-once
file-sink query with its own checkpoint, so a stop or crash between files
neither loses a line nor writes one twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from repolens.sources.commit_files import flat_commit_table, parse_commit_lines, parse_geo_lines
from repolens.streaming.runner import start_append


def _lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def stream_ingest_commits(
    spark: SparkSession,
    watch_dir: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the commit ingestion: valid lines to ``table_path``, bad ones to quarantine."""
    parsed = parse_commit_lines(_lines(spark, watch_dir, max_files_per_trigger))
    table = start_append(flat_commit_table(parsed.where("valid")), table_path, f"{checkpoint_dir}/table", available_now)
    bad = start_append(
        parsed.where(~F.col("valid")).select("file", "line"), quarantine_path, f"{checkpoint_dir}/quarantine", available_now
    )
    return [table, bad]


def stream_ingest_geo(
    spark: SparkSession,
    watch_dir: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the location ingestion: valid lines to ``table_path``, bad ones to quarantine."""
    parsed = parse_geo_lines(_lines(spark, watch_dir, max_files_per_trigger))
    table = start_append(parsed.where("valid").select("record.*"), table_path, f"{checkpoint_dir}/table", available_now)
    bad = start_append(
        parsed.where(~F.col("valid")).select("file", "line"), quarantine_path, f"{checkpoint_dir}/quarantine", available_now
    )
    return [table, bad]
