"""End-to-end report jobs over text files: an Apache access log and a book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from repolens.operators import text as text_ops
from repolens.sources.logs import parse_requests_with_method
from repolens.sources.shared_files import open_system, qualified
from repolens.sources.text_files import read_text_files, scan_text_lines


def _field(col: str) -> "F.Column":
    """A listing field, ``-`` when missing."""
    return F.coalesce(F.col(col).cast("string"), F.lit("-"))


def apache_log_report(spark: SparkSession, log_dir: str, out_dir: str) -> DataFrame:
    """Read access-log files, write the POST listing, return the POST summary row.

    The listing (``time,client,path,status,size``, ``-`` for a missing value)
    goes to ``<out_dir>/post_requests`` as text in file order. The returned row
    has the number of POSTs, the client and path of the largest response
    (ties to the greatest line) and the busiest client (ties to the greatest
    name) with its count; all NULL except a count of 0 when there is no POST.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    posts = parse_requests_with_method(scan_text_lines(spark, log_dir), "POST")
    listing = posts.select(
        "file",
        "block",
        "row",
        F.concat_ws(
            ",",
            F.coalesce(F.substring_index("time_raw", " ", 1), F.lit("-")),
            _field("client"),
            _field("path"),
            _field("status"),
            _field("size"),
        ).alias("record"),
    )
    listing.orderBy("file", "block", "row").select("record").write.mode("errorifexists").text(f"{out_dir}/post_requests")
    per_client = posts.groupBy("client").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct(F.coalesce("size", F.lit(0)).alias("size"), "line", "client", "path")).alias("best"),
    )
    summary = per_client.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("post_requests"),
        F.max("best").alias("largest"),
        F.max(F.struct("n", "client")).alias("top"),
    )
    return summary.select(
        "post_requests",
        F.col("largest.client").alias("largest_client"),
        F.col("largest.path").alias("largest_path"),
        F.col("top.client").alias("top_client"),
        F.col("top.n").alias("top_requests"),
    )


def _write_files(root: str):
    """A task function writing each row's text to ``<root>/<file>`` through Arrow's file systems."""

    def write(batches):
        import pandas as pd
        filesystem, base = open_system(root)
        for batch in batches:
            for name, text in zip(batch["file"], batch["text"]):
                target = f"{base.rstrip('/')}/{name}"
                filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                with filesystem.open_output_stream(target) as out:
                    out.write(text.encode("utf-8"))
            yield pd.DataFrame({"file": batch["file"], "bytes": batch["text"].str.len()})

    return write


def book_report(spark: SparkSession, book_dir: str, out_dir: str, n_sentences: int = 7) -> DataFrame:
    """Read the book's files, write its first sentences and a corrected copy, return the top words.

    Chapters are read in file-name order. ``<out_dir>/sentences`` receives the
    first ``n_sentences`` sentences; ``<out_dir>/chapters/<file name>`` receives
    every chapter with the stand-alone ``i`` capitalised. The input files are
    only read.
    """
    chapters = read_text_files(spark, book_dir).select(
        F.col("file").alias("file_name"), "text", F.lit(None).cast("bigint").alias("doc_id")
    )
    first = text_ops.text_sentences(chapters, n_sentences)
    first.coalesce(1).select("sentence").write.mode("errorifexists").text(f"{out_dir}/sentences")
    fixed = chapters.select(F.col("file_name").alias("file"), text_ops.replace_lone_i(F.col("text")).alias("text"))
    target = qualified(spark, f"{out_dir.rstrip('/')}/chapters")
    fixed.mapInPandas(_write_files(target), "file string, bytes long").agg(F.count(F.lit(1))).collect()
    return text_ops.text_top_words(chapters)
