"""Reading plain text files: one row per line, or one row per file."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F


def _relative_path(file_uri: Column, root: str) -> Column:
    """Path of a scanned file relative to ``root``, percent-escapes decoded."""
    root_path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/")
    pattern = "^.*?" + re.escape(root_path) + "/(.*)$"
    relative = F.regexp_extract(file_uri, pattern, 1)
    return F.url_decode(F.replace(relative, F.lit("+"), F.lit("%2B")))


def scan_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file below ``root`` → ``(file, block, row, line)``, without a shuffle.

    Sorting by ``(file, block, row)`` gives file order: ``block`` is the byte offset of the line's
    input split, and ``row`` increases along a split. Lines end as in :func:`read_text_lines`.
    """
    line = F.col("value")
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(root)
        .select(
            _relative_path(F.col("_metadata.file_path"), root).alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
            F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line).alias("line"),
        )
    )


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file below ``root`` → ``(file, pos, line)``.

    Lines end at ``\\n``; a carriage return before it is removed; empty lines
    are kept. ``pos`` strictly increases along a file: it is twice the byte offset of
    the line's input split plus the line's index inside that split (a split of
    n bytes has at most n + 1 lines). The per-split numbering is a window over
    one split at a time, so no task ever holds more than one split.
    """
    first = F.min("row").over(Window.partitionBy("file", "block"))
    return scan_text_lines(spark, root).select("file", (2 * F.col("block") + F.col("row") - first).alias("pos"), "line")


def read_text_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` whole → ``(file, text)``, one row per file."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(root, wholetext=True)
        .select(_relative_path(F.col("_metadata.file_path"), root).alias("file"), F.col("value").alias("text"))
    )
