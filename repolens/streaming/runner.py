"""Sources and sinks for the commit streams.

Sources watch a folder for new JSON-lines files and type them with the fixed
schema. Sinks are exactly-once across stops and restarts: append-mode
results go to a Parquet file sink (its commit log names the files of every
finished micro-batch); running totals go through ``foreachBatch`` into one
folder per micro-batch, overwritten if that batch is replayed after a crash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from repolens.functions.schemas import commit_schema, geo_schema


def commit_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Commit records from JSON-lines files arriving in ``folder``."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.readStream.schema(commit_schema()).option("mode", "PERMISSIVE")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(folder)


def geo_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Commit-location records from JSON-lines files arriving in ``folder``."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.readStream.schema(geo_schema()).option("mode", "PERMISSIVE")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(folder)


def start_append(
    result: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Append a stream's rows to a Parquet table, exactly once."""
    writer = (
        result.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_updates(
    result: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Write each micro-batch's updated totals to ``<sink>/epoch=<batch id>``.

    A replayed batch overwrites its own folder, so every batch lands once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_path}/epoch={batch_id}")

    writer = (
        result.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_totals(spark: SparkSession, sink_path: str, keys: Sequence[str]) -> DataFrame:
    """Current totals from an update sink: per key, the row of its latest batch."""
    updates = spark.read.parquet(sink_path)
    value_cols = [c for c in updates.columns if c not in (*keys, "epoch")]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("epoch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])


