"""Files that keep being changed in the same commits.

Only files with enough commits of their own can be part of a result, so rare files go before any pair is made. The
files of a very large commit are dealt into blocks, and each pair of blocks is worked on by itself, so that
its pairs spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from repolens.functions.columns import full_repo
from repolens.session import ScratchTables

_BLOCK_FILES = 500


def file_co_changes(commits: DataFrame, min_together: int = 2) -> DataFrame:
    """Pairs of files of a repository that at least ``min_together`` commits change together.

    Returns ``(repo, file_a, file_b, together, commits_a, commits_b, strength)``; ``strength`` is the share of
    the commits changing either file that change both.
    """
    tables = ScratchTables()
    listed = commits.select(full_repo().alias("repo"), "sha", F.explode("files.filename").alias("file"))
    listed = tables.save(listed.where("repo IS NOT NULL AND file IS NOT NULL").distinct(), "changed-files")
    often = listed.groupBy("repo", "file").agg(F.count(F.lit(1)).alias("commits")).where(F.col("commits") >= min_together)
    files = tables.save(often.withColumn("id", F.monotonically_increasing_id()), "frequent-files")

    # From here on a row is a few numbers; the commit is known by 128 bits of hash.
    commit = [F.xxhash64("repo", "sha").alias("low"), F.xxhash64(F.lit(1), "repo", "sha").alias("high")]
    kept = tables.save(listed.join(files, ["repo", "file"]).select(*commit, "id"), "changed-file-ids")
    tables.drop(listed)
    sizes = kept.groupBy("low", "high").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / _BLOCK_FILES)
    dealt = kept.join(sizes, ["low", "high"]).select("low", "high", "id", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).alias("block"))
    both = dealt.select("low", "high", "id", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    left = both.select("low", "high", F.col("block").alias("i"), F.col("other").alias("j"), F.col("id").alias("a"))
    right = both.select("low", "high", F.col("other").alias("i"), F.col("block").alias("j"), F.col("id").alias("b"))
    pairs = left.join(right, ["low", "high", "i", "j"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))

    named = lambda end: files.select(F.col("id").alias(end), "repo", F.struct("file", "commits").alias(f"file_{end}"))
    rows = pairs.where(F.col("together") >= min_together).join(named("a"), "a").join(named("b").drop("repo"), "b")
    first, second = F.least("file_a", "file_b"), F.greatest("file_a", "file_b")
    either = first["commits"] + second["commits"] - F.col("together")
    return rows.select(
        "repo", first["file"].alias("file_a"), second["file"].alias("file_b"), "together",
        first["commits"].alias("commits_a"), second["commits"].alias("commits_b"), (F.col("together") / either).alias("strength"),
    )


# A DuckDB statement of the same result over a view named ``commits``.
_REPO = "(string_split(url, '/')[5] || '/' || string_split(url, '/')[6])"

FILE_CO_CHANGES_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM (SELECT {_REPO} AS repo, sha, unnest(files).filename AS file FROM commits)
           WHERE repo IS NOT NULL AND file IS NOT NULL),
f AS (SELECT repo, file, count(*) AS commits FROM t GROUP BY ALL),
p AS (SELECT a.repo, a.file AS file_a, b.file AS file_b, count(*) AS together
      FROM t a JOIN t b ON a.repo = b.repo AND a.sha = b.sha AND a.file < b.file GROUP BY ALL HAVING count(*) >= 2)
SELECT p.repo, file_a, file_b, together, a.commits AS commits_a, b.commits AS commits_b,
       together / (a.commits + b.commits - together) AS strength
FROM p JOIN f a ON a.repo = p.repo AND a.file = file_a JOIN f b ON b.repo = p.repo AND b.file = file_b
"""
