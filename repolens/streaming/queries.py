"""Commit-stream queries as DataFrame transformations.

Every function takes the nested commit table, streaming or not, and returns a
DataFrame; the batch call states what the stream produces once it has
drained. Event time is the commit time. Windowed results use a watermark of
``lateness`` behind the latest event time seen: rows at most that far behind
count, later ones may be dropped, and each window is emitted once, final,
after the watermark passes its end.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from repolens.functions.columns import commit_time, committer_name, day_label, distinct_estimate, full_repo

DEFAULT_LATENESS = "7 days"


def _timed(commits: DataFrame, lateness: str | None) -> DataFrame:
    """Commits with ``ts`` (commit time) and, for a stream, a watermark on it."""
    timed = commits.withColumn("ts", commit_time())
    if lateness is not None and commits.isStreaming:
        timed = timed.withWatermark("ts", lateness)
    return timed


def commit_shas(commits: DataFrame) -> DataFrame:
    """Each record's sha, appended as it arrives."""
    return commits.select("sha")


def large_additions(commits: DataFrame, threshold: int = 20) -> DataFrame:
    """SHAs of commits with at least ``threshold`` added lines."""
    return commits.where(F.col("stats.additions") >= threshold).select("sha")


def heavy_deletions(commits: DataFrame, threshold: int = 30) -> DataFrame:
    """Names of changed files with more than ``threshold`` deleted lines."""
    files = commits.select(F.explode("files").alias("f"))
    return files.where(F.col("f.filename").isNotNull() & (F.col("f.deletions") > threshold)).select(
        F.col("f.filename").alias("filename")
    )


def _suffix_key(filename, suffixes: dict[str, str]):
    key = None
    for suffix, name in suffixes.items():
        cond = filename.endswith(suffix)
        key = F.when(cond, F.lit(name)) if key is None else key.when(cond, F.lit(name))
    return key


def extension_counts(commits: DataFrame) -> DataFrame:
    """Running count of changed ``.java`` and ``.scala`` files (update mode)."""
    files = commits.select(F.explode("files.filename").alias("filename"))
    keyed = files.select(_suffix_key(F.col("filename"), {".java": "java", ".scala": "scala"}).alias("extension"))
    return keyed.where(F.col("extension").isNotNull()).groupBy("extension").agg(F.count(F.lit(1)).alias("count"))


def status_changes(commits: DataFrame) -> DataFrame:
    """Running sum of changed lines per status for ``.js`` and ``.py`` files (update mode)."""
    files = commits.select(F.explode("files").alias("f"))
    keyed = files.select(
        _suffix_key(F.col("f.filename"), {".js": "js", ".py": "py"}).alias("extension"),
        F.col("f.status").alias("status"),
        F.col("f.changes").alias("changes"),
    )
    return (
        keyed.where(F.col("extension").isNotNull())
        .groupBy("extension", "status")
        .agg(F.sum("changes").cast("bigint").alias("changes"))
    )


def daily_commits(commits: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Commits per UTC day, each day emitted once when it closes."""
    counts = _timed(commits, lateness).groupBy(F.window("ts", "1 day")).agg(F.count(F.lit(1)).alias("count"))
    return counts.select(day_label(F.col("window.start")).alias("date"), "count")


def commit_sizes(commits: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Every 12 hours, small (total 0-20) and large commits of the last 48 hours."""
    size = F.when(F.coalesce("stats.total", F.lit(0)) <= 20, "small").otherwise("large")
    counts = (
        _timed(commits, lateness)
        .groupBy(F.window("ts", "48 hours", "12 hours"), size.alias("type"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.select(F.col("window.start").alias("window_start"), "type", "count")


def repo_summaries(
    commits: DataFrame, lateness: str = DEFAULT_LATENESS, min_commits: int = 20, max_committers: int = 2
) -> DataFrame:
    """Daily summaries per ``owner/name``, kept for busy days with few committers.

    Two chained aggregations: per (day, repo, committer), then per (day, repo),
    which gives exact distinct committers on a stream and the tied top
    committers, sorted and joined by ",".
    """
    rows = _timed(commits, lateness).select(
        "ts",
        full_repo().alias("repo"),
        committer_name().alias("committer"),
        F.coalesce("stats.total", F.lit(0)).alias("total"),
    )
    per_committer = rows.groupBy(F.window("ts", "1 day").alias("day"), "repo", "committer").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total").alias("changes")
    )
    per_repo = per_committer.groupBy("day", "repo").agg(
        F.sum("n").cast("bigint").alias("amountOfCommits"),
        F.count("committer").cast("bigint").alias("amountOfCommitters"),
        F.sum("changes").cast("bigint").alias("totalChanges"),
        F.collect_list(F.when(F.col("committer").isNotNull(), F.struct("n", "committer"))).alias("tally"),
    )
    top = F.array_max(F.transform("tally", lambda t: t["n"]))
    winners = F.transform(F.filter("tally", lambda t: t["n"] == top), lambda t: t["committer"])
    return per_repo.where(
        (F.col("amountOfCommits") > min_commits) & (F.col("amountOfCommitters") <= max_committers)
    ).select(
        "repo",
        day_label(F.col("day.start")).alias("date"),
        "amountOfCommits",
        "amountOfCommitters",
        "totalChanges",
        F.array_join(F.array_sort(winners), ",").alias("mostPopularCommitter"),
    )


def continent_changes(
    commits: DataFrame, geo: DataFrame, lateness: str = DEFAULT_LATENESS, suffix: str = ".java"
) -> DataFrame:
    """Weekly changed lines in ``suffix`` files per continent of the commits' locations.

    Commits pair with locations of the same sha reported from one hour before
    to 30 minutes after the commit (inclusive); the time bounds let the join
    drop its state once the watermark passes. Weeks are 7-day windows from the
    epoch, so they start on Thursdays.
    """
    changed = F.aggregate(
        F.filter("files", lambda f: f["filename"].endswith(suffix)),
        F.lit(0).cast("bigint"),
        lambda acc, f: acc + F.coalesce(f["changes"], F.lit(0)),
    )
    has_files = F.coalesce(F.size(F.filter("files", lambda f: f["filename"].endswith(suffix))), F.lit(0)) > 0
    c = _timed(commits, lateness).where(has_files).select(F.col("sha").alias("c_sha"), "ts", changed.alias("java"))
    g = geo.select(F.col("sha").alias("g_sha"), "createdAt", "continent")
    if lateness is not None and geo.isStreaming:
        g = g.withWatermark("createdAt", lateness)
    cond = (
        (F.col("c_sha") == F.col("g_sha"))
        & (F.col("createdAt") >= F.col("ts") - F.expr("INTERVAL 1 HOUR"))
        & (F.col("createdAt") <= F.col("ts") + F.expr("INTERVAL 30 MINUTES"))
    )
    pairs = c.join(g, cond)
    weekly = pairs.groupBy(F.window("ts", "7 days"), "continent").agg(F.sum("java").cast("bigint").alias("changes"))
    return weekly.select(F.col("window.start").alias("window_start"), "continent", "changes")


def added_then_removed(commits: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Files added and then removed in the same ``owner/name`` within one day.

    A semi join: one row per add that has at least one removal strictly after
    it and strictly less than 24 hours later. On a stream both sides take their
    rows from one shuffle, so every commit is read and parsed once.
    """
    files = (
        _timed(commits, lateness)
        .select("ts", full_repo().alias("repository"), F.explode("files").alias("f"))
        .where(F.col("f.filename").isNotNull() & F.col("f.status").isin("added", "removed"))
        .select("ts", "repository", F.col("f.filename").alias("filename"), (F.col("f.status") == "removed").alias("removed"))
    )
    if commits.isStreaming:
        # Filters stay above an observed metric. Below it they would give each side a scan and a shuffle of its own.
        metric = f"added_or_removed_files_{uuid.uuid4().hex[:12]}"
        files = files.repartition("repository", "filename").observe(metric, F.count(F.lit(1)).alias("files"))
    adds = files.where(~F.col("removed")).select("ts", "repository", "filename")
    removes = files.where("removed").select(
        F.col("ts").alias("r_ts"), F.col("repository").alias("r_repo"), F.col("filename").alias("r_file")
    )
    cond = (
        (F.col("repository") == F.col("r_repo"))
        & (F.col("filename") == F.col("r_file"))
        & (F.col("r_ts") > F.col("ts"))
        & (F.col("r_ts") < F.col("ts") + F.expr("INTERVAL 24 HOURS"))
    )
    return adds.join(removes, cond, "left_semi").select("repository", "filename")


def approx_daily_committers(commits: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Per ``owner/name`` and UTC day: commits and an estimate of distinct committers."""
    rows = _timed(commits, lateness).select("ts", full_repo().alias("repo"), committer_name().alias("committer"))
    daily = rows.groupBy("repo", F.window("ts", "1 day").alias("day")).agg(
        F.count(F.lit(1)).alias("commits"),
        distinct_estimate(F.col("committer")).alias("committers_estimate"),
    )
    return daily.select("repo", day_label(F.col("day.start")).alias("date"), "commits", "committers_estimate")


def matching_file_records(commits: DataFrame, suffixes: dict[str, str] | None = None) -> DataFrame:
    """One row per changed file with a counted suffix: ``(key, ts, sha, file_pos)``."""
    suffixes = suffixes or {".java": "java", ".scala": "scala"}
    files = commits.select(commit_time().alias("ts"), "sha", F.posexplode("files.filename").alias("file_pos", "filename"))
    keyed = files.select(_suffix_key(F.col("filename"), suffixes).alias("key"), "ts", "sha", "file_pos")
    return keyed.where(F.col("key").isNotNull())


def _running_counts(key, batches, state):
    """Per key: one running total per record, continuing from the stored total."""
    import pandas as pd

    total = state.get[0] if state.exists else 0
    frames = []
    for pdf in batches:
        frames.append(pdf)
    pdf = pd.concat(frames).sort_values(["ts", "sha", "file_pos"], kind="stable")
    totals = total + pd.RangeIndex(1, len(pdf) + 1).to_numpy()
    state.update((int(totals[-1]),))
    yield pd.DataFrame(
        {"key": key[0], "sha": pdf["sha"].to_numpy(), "file_pos": pdf["file_pos"].to_numpy(), "running_total": totals}
    )


def running_trace(commits: DataFrame) -> DataFrame:
    """One running total per matching file record, as ``(java, 1) (java, 2) ...``.

    The state per key is one long; each micro-batch is ordered by
    (ts, sha, file_pos) before it is numbered. For totals only, use
    :func:`extension_counts`, which aggregates partially in every task.
    """
    records = matching_file_records(commits)
    return records.groupBy("key").applyInPandasWithState(
        _running_counts,
        outputStructType="key string, sha string, file_pos int, running_total long",
        stateStructType="total long",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
