"""Ingesting commit and location records from JSON files.

Lines (or whole documents) are read as text, so a malformed record can be
quarantined with its file name and raw text instead of failing the job or
silently vanishing. Valid records are typed with the fixed schema, never by
inference, and written as the flat commit table or the location table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from repolens.functions.records import flat_commit_columns, with_repo_columns
from repolens.functions.schemas import commit_schema, geo_schema
from repolens.sources.json_documents import read_json_documents

JSON_OPTIONS = {"mode": "PERMISSIVE"}


def _is_one_value(text: Column, opening: str, closing: str, kind: str) -> Column:
    """True when ``text`` is one well-formed JSON value between two brackets, and nothing else.

    As the only element of an array, a value followed by more text no longer parses or has company. Text that itself
    closes that array and opens another is parsed again inside an object, where it cannot.
    """
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", JSON_OPTIONS)) == 1
    inside = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), f"value {kind}", JSON_OPTIONS)["value"]
    reopens = text.rlike(rf"\{closing}\s*\]\s*,\s*\[\s*\{opening}")
    bounded = text.rlike(rf"\A\s*\{opening}") & text.rlike(rf"\{closing}\s*\z")
    return F.coalesce(bounded & alone & (~reopens | inside.isNotNull()), F.lit(False))


def _is_object(text: Column) -> Column:
    """True when ``text`` is one well-formed JSON object."""
    return _is_one_value(text, "{", "}", "struct<sha: string>")


def read_json_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every line of every file below ``input_dir`` → ``(file, line)``."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(input_dir)
        .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    )


def commit_validity(record: Column) -> Column:
    """A record is valid with a sha, a url of at least six segments and a commit time."""
    return (
        record["sha"].isNotNull()
        & record["url"].isNotNull()
        & (F.size(F.split(record["url"], "/")) >= 6)
        & record["commit"]["committer"]["date"].isNotNull()
    )


def parse_commit_lines(lines: DataFrame) -> DataFrame:
    """Type JSON-lines commit records; adds ``record`` and a boolean ``valid``."""
    schema = commit_schema()
    record = F.from_json(F.col("line"), schema, JSON_OPTIONS)
    parsed = lines.withColumn("record", F.when(_is_object(F.col("line")), record))
    # A filter on ``valid`` runs where the lines are read and parses them anew for every mention of ``record``. Here it has one.
    valid = F.exists(F.array("record"), commit_validity)
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def flat_commit_table(records: DataFrame) -> DataFrame:
    """Valid typed records → the flat commit table with ``owner``, ``name`` and ``ts``."""
    schema = commit_schema()
    nested = records.select("record.*")
    return with_repo_columns(nested.select(*flat_commit_columns(schema)))


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def ingest_commits_jsonl(spark: SparkSession, input_dir: str, out_dir: str) -> DataFrame:
    """Load JSON-lines commit files, quarantine bad lines, write the flat commit table.

    Writes ``<out_dir>/commits`` (Parquet) and ``<out_dir>/quarantine`` (file
    and raw line of every invalid line), and returns the written table.
    While the table is written, the first and the last file with an invalid line
    are noted; only the files between them are read again for the quarantine.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    parsed = parse_commit_lines(read_json_lines(spark, input_dir))
    bad_file = F.when(~F.col("valid"), F.col("file"))
    bad_files = Observation()
    observed = parsed.observe(bad_files, F.min(bad_file).alias("first"), F.max(bad_file).alias("last"))
    _write(flat_commit_table(observed.where("valid")), f"{out_dir}/commits")
    again = parsed.where(F.col("file").between(bad_files.get["first"], bad_files.get["last"]))
    _write(again.where(~F.col("valid")).select("file", "line"), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/commits")


def ingest_commits_json(spark: SparkSession, input_dir: str, out_dir: str) -> DataFrame:
    """Load pretty-printed JSON commit files (one document or an array per file).

    A file that is not valid JSON is quarantined whole, long ones in several rows numbered by ``part``; a record
    without a sha, url or commit time is quarantined alone. Files are read document by document, so their size does not
    matter for memory.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    record = F.from_json(F.col("text"), commit_schema(), JSON_OPTIONS)
    parsed = read_json_documents(spark, input_dir).withColumn("record", F.when(F.col("record_pos").isNotNull(), record))
    parsed = parsed.withColumn("valid", F.coalesce(commit_validity(F.col("record")), F.lit(False)))
    _write(flat_commit_table(parsed.where("valid")), f"{out_dir}/commits")
    _write(parsed.where(~F.col("valid")).select("file", "record_pos", "part", "text"), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/commits")


def parse_geo_lines(lines: DataFrame) -> DataFrame:
    """Type JSON-lines location records; adds ``record`` and ``valid``."""
    record = F.from_json(F.col("line"), geo_schema(), JSON_OPTIONS)
    parsed = lines.withColumn("record", F.when(_is_object(F.col("line")), record))
    valid = F.col("record.sha").isNotNull() & F.col("record.createdAt").isNotNull()
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def ingest_commit_geo(spark: SparkSession, input_dir: str, out_dir: str) -> DataFrame:
    """Load JSON-lines location files; write ``<out_dir>/commit_geo`` and its quarantine."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    parsed = parse_geo_lines(read_json_lines(spark, input_dir))
    _write(parsed.where("valid").select("record.*"), f"{out_dir}/commit_geo")
    _write(parsed.where(~F.col("valid")).select("file", "line"), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/commit_geo")
