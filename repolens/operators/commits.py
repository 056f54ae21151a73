"""Commit reports: filters, per-commit columns, aggregations and top-k.

Every function takes the commit table (the nested record of a code-hosting
API, one row per delivered record) and returns a lazy DataFrame. Repeated
deliveries of a record count again unless a job says otherwise. Grouped
results use partial (map-side) aggregation, so a repository or committer that
holds a large share of the rows is pre-aggregated in every task before the
shuffle; top-k results use a distributed ``orderBy().limit()``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from repolens.functions.columns import (
    author_name,
    bare_name,
    commit_time,
    committer_name,
    distinct_estimate,
    extension_or_name,
    extension_or_unknown,
    full_repo,
    utc_timestamp,
)
from repolens.functions.ordering import with_position

DAY_PARTS = ("morning", "afternoon", "evening", "night")


def commits_by_committers(commits: DataFrame, names: Sequence[str]) -> DataFrame:
    """Commits whose committer name is one of ``names`` (exact match), oldest first."""
    return (
        commits.where(committer_name().isin(list(names)))
        .select(committer_name().alias("committer"), "sha", commit_time().alias("timestamp"))
        .orderBy("timestamp", "sha")
    )


def commit_age(commits: DataFrame, snapshot: dt.datetime) -> DataFrame:
    """Each commit's age in whole seconds at ``snapshot`` (negative if later)."""
    snap = F.unix_seconds(utc_timestamp(snapshot))
    return commits.select(
        "_id", "sha", commit_time().alias("ts"), (snap - F.unix_seconds(commit_time())).alias("age")
    )


def commit_author_delay(commits: DataFrame) -> DataFrame:
    """Signed seconds between authoring and committing each commit."""
    delay = F.unix_seconds(commit_time()) - F.unix_seconds(F.col("commit.author.date"))
    return commits.select("_id", "sha", delay.alias("commit_time_diff"))


def commit_day_gaps(commits: DataFrame, committer: str | None = None) -> DataFrame:
    """Calendar days since the committer's previous commit, 0 for the first.

    Rows of a committer are ordered by (ts, sha). Only the first row of a
    committer's day can have a gap, and that gap is the distance to the
    committer's previous active day. So the window runs over distinct
    (committer, day) pairs, at most one per calendar day for any committer,
    however many commits they make.
    """
    rows = commits.where(committer_name().isNotNull())
    if committer is not None:
        rows = rows.where(committer_name() == F.lit(committer))
    rows = rows.select(
        committer_name().alias("committer"),
        "sha",
        commit_time().alias("ts"),
        "_id",
    ).withColumn("day", F.to_date("ts"))
    # Identical deliveries collapse to one row with a multiplicity.
    copies = rows.groupBy("committer", "day", "ts", "sha", "_id").agg(F.count(F.lit(1)).alias("copies"))
    days = copies.groupBy("committer", "day").agg(F.min(F.struct("ts", "sha", "_id")).alias("first"))
    prev_day = F.lag("day").over(Window.partitionBy("committer").orderBy("day"))
    days = days.withColumn("gap", F.coalesce(F.datediff("day", prev_day), F.lit(0)))
    days = days.select(F.col("committer").alias("_committer"), F.col("day").alias("_day"), "first", "gap")
    # A commit without a time has no day; it still has its row.
    joined = copies.join(days, (F.col("committer") == F.col("_committer")) & F.col("day").eqNullSafe(F.col("_day")))
    is_first = F.struct("ts", "sha", "_id") == F.col("first")
    gaps = F.when(
        is_first,
        F.concat(F.array(F.col("gap")), F.array_repeat(F.lit(0), (F.col("copies") - 1).cast("int"))),
    ).otherwise(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    exploded = joined.select("committer", "sha", "ts", F.explode(gaps).alias("time_diff"))
    return exploded.withColumn("time_diff", F.col("time_diff").cast("int"))


def author_ranking(commits: DataFrame) -> DataFrame:
    """Authors ranked by commit count (descending), then lower-cased and exact name.

    Ranks are 0..n-1 without ties. The numbering is a distributed range sort
    plus per-slice offsets, not a single-partition window.
    """
    counts = (
        commits.where(author_name().isNotNull())
        .groupBy(author_name().alias("author"))
        .agg(F.count(F.lit(1)).alias("commits"))
    )
    ranked = with_position(
        counts, [], [F.desc("commits"), F.lower("author"), F.col("author")], name="rank"
    )
    return ranked.select("rank", "author", "commits")


def commit_count(commits: DataFrame) -> DataFrame:
    """Number of commit records, repeats included."""
    return commits.agg(F.count(F.lit(1)).alias("commits"))


def avg_additions(commits: DataFrame) -> DataFrame:
    """Integer mean (truncated) of additions over commits that have stats."""
    return commits.agg(
        F.expr("sum(stats.additions) div nullif(count(stats.additions), 0)").cast("bigint").alias("avg_additions")
    )


def _file_names(commits: DataFrame) -> DataFrame:
    """One row per element of ``files`` (only the name is read from the scan)."""
    return commits.select(F.explode("files.filename").alias("filename"))


def extension_counts(commits: DataFrame) -> DataFrame:
    """Changed-file entries per extension; no name or no dot gives ``unknown``."""
    return (
        _file_names(commits)
        .groupBy(extension_or_unknown(F.col("filename")).alias("extension"))
        .agg(F.count(F.lit(1)).alias("files"))
    )


def top_file_formats(commits: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent extensions; a dotless name counts as itself."""
    return (
        _file_names(commits)
        .where(F.col("filename").isNotNull())
        .groupBy(extension_or_name(F.col("filename")).alias("extension"))
        .agg(F.count(F.lit(1)).alias("files"))
        .orderBy(F.desc("files"), F.asc("extension"))
        .limit(k)
    )


def peak_hour_for_extension(commits: DataFrame, suffix: str = ".js") -> DataFrame:
    """UTC hour with the most changed files ending in ``suffix`` (ties: smallest hour)."""
    matching = F.coalesce(
        F.size(F.filter("files", lambda f: f["filename"].endswith(suffix))), F.lit(0)
    )
    return (
        commits.select(F.hour(commit_time()).alias("hour"), matching.alias("n"))
        .where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.sum("n").cast("bigint").alias("files"))
        .orderBy(F.desc("files"), F.asc("hour"))
        .limit(1)
    )


def top_author_in_repo(commits: DataFrame, repo: str) -> DataFrame:
    """Author with most commits in ``owner/name`` (ties: smallest name)."""
    return (
        commits.where((full_repo() == F.lit(repo)) & author_name().isNotNull())
        .groupBy(author_name().alias("author"))
        .agg(F.count(F.lit(1)).alias("commits"))
        .orderBy(F.desc("commits"), F.asc("author"))
        .limit(1)
    )


def repo_commits_in_year(commits: DataFrame, year: int = 2019) -> DataFrame:
    """Commits per ``owner/name`` with commit time in calendar year ``year`` (UTC)."""
    start = dt.datetime(year, 1, 1)
    end = dt.datetime(year + 1, 1, 1)
    ts = commit_time()
    return (
        commits.where((ts >= utc_timestamp(start)) & (ts < utc_timestamp(end)))
        .select(full_repo().alias("repo"))
        .where(F.col("repo").isNotNull())
        .groupBy("repo")
        .agg(F.count(F.lit(1)).alias("commits"))
    )


def day_part(hour) -> "F.Column":
    """Morning [5,12), afternoon [12,17), evening [17,21), night otherwise."""
    return (
        F.when((hour >= 5) & (hour < 12), "morning")
        .when((hour >= 12) & (hour < 17), "afternoon")
        .when((hour >= 17) & (hour < 21), "evening")
        .otherwise("night")
    )


def busiest_day_part(commits: DataFrame) -> DataFrame:
    """The part of the UTC day with the most commits (ties: smallest name)."""
    return (
        commits.select(day_part(F.hour(commit_time())).alias("day_part"))
        .groupBy("day_part")
        .agg(F.count(F.lit(1)).alias("commits"))
        .orderBy(F.desc("commits"), F.asc("day_part"))
        .limit(1)
    )


def weekly_repo_commits(commits: DataFrame) -> DataFrame:
    """Commits per bare repository name, ISO week and calendar year.

    The ISO week is paired with the calendar year, so 2019-12-30 is week 1 of 2019.
    """
    ts = commit_time()
    return commits.groupBy(
        bare_name().alias("repository"), F.weekofyear(ts).alias("week"), F.year(ts).alias("year")
    ).agg(F.count(F.lit(1)).alias("count"))


def commits_per_weekday(commits: DataFrame) -> DataFrame:
    """Commits per day of the week, Sunday = 1 (UTC)."""
    return (
        commits.select(F.dayofweek(commit_time()).alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("commits_per_day"))
    )


def committer_stats(commits: DataFrame, names: Sequence[str]) -> DataFrame:
    """Summed stats of the listed committers; missing stats count as zero."""
    return (
        commits.where(committer_name().isin(list(names)))
        .groupBy(committer_name().alias("committer"))
        .agg(
            F.sum(F.coalesce("stats.total", F.lit(0))).cast("bigint").alias("total"),
            F.sum(F.coalesce("stats.additions", F.lit(0))).cast("bigint").alias("additions"),
            F.sum(F.coalesce("stats.deletions", F.lit(0))).cast("bigint").alias("deletions"),
        )
    )


def committer_repo_stats(commits: DataFrame) -> DataFrame:
    """Summed stats per committer and bare name; NULL when no commit has the value."""
    return (
        commits.where(committer_name().isNotNull())
        .groupBy(committer_name().alias("committer"), bare_name().alias("repository"))
        .agg(
            F.sum("stats.total").cast("bigint").alias("total"),
            F.sum("stats.additions").cast("bigint").alias("additions"),
            F.sum("stats.deletions").cast("bigint").alias("deletions"),
        )
    )


def revert_streaks(commits: DataFrame) -> DataFrame:
    """Per author, the longest revert streak and how many commits have it.

    A message starting with ``Revert`` has a streak equal to the number of
    ``Revert`` substrings in it (case-sensitive, ``Reverted`` included).
    """
    message = F.col("commit.message")
    streaks = commits.where(message.startswith("Revert")).select(
        author_name().alias("author"), F.regexp_count(message, F.lit("Revert")).cast("int").alias("streak")
    )
    per_streak = streaks.groupBy("author", "streak").agg(F.count(F.lit(1)).alias("frequency"))
    best = per_streak.groupBy("author").agg(F.max(F.struct("streak", "frequency")).alias("best"))
    return best.select("author", "best.streak", "best.frequency")


def repo_committers(commits: DataFrame) -> DataFrame:
    """Per bare name: commit count and sorted distinct committer names."""
    return commits.groupBy(bare_name().alias("repository")).agg(
        F.count(F.lit(1)).alias("commits"),
        F.array_sort(F.collect_set(committer_name())).alias("committers"),
    )


FILE_FIELDS = (
    "sha",
    "status",
    "additions",
    "deletions",
    "changes",
    "blob_url",
    "raw_url",
    "contents_url",
    "patch",
)


def repo_latest_files(commits: DataFrame) -> DataFrame:
    """Newest record of every named file per bare repository name.

    Newest means latest commit time, then larger commit sha, then larger
    position in the file list. ``removed`` files are kept. A max over a struct is
    a partial aggregation, so a hot repository is reduced in every task first.
    """
    files = commits.select(
        bare_name().alias("repository"),
        commit_time().alias("ts"),
        F.col("sha").alias("commit_sha"),
        F.posexplode("files").alias("file_pos", "file"),
    ).where(F.col("file.filename").isNotNull())
    latest = files.groupBy("repository", F.col("file.filename").alias("filename")).agg(
        F.max(F.struct("ts", "commit_sha", "file_pos", "file")).alias("latest")
    )
    return latest.select(
        "repository", "filename", *[F.col(f"latest.file.{f}").alias(f) for f in FILE_FIELDS]
    )


def repo_file_history(commits: DataFrame, repository: str) -> DataFrame:
    """Per named file of one bare-name repository: commit and parent SHAs, summed counters."""
    files = commits.where(bare_name() == F.lit(repository)).select(
        "sha",
        F.col("parents.sha").alias("parent_shas"),
        F.explode("files").alias("file"),
    ).where(F.col("file.filename").isNotNull())
    return files.groupBy(F.col("file.filename").alias("filename")).agg(
        F.sort_array(F.collect_list("sha")).alias("commit_shas"),
        F.sort_array(F.flatten(F.collect_list(F.coalesce("parent_shas", F.array().cast("array<string>"))))).alias(
            "parent_shas"
        ),
        F.sum("file.changes").cast("bigint").alias("total"),
        F.sum("file.additions").cast("bigint").alias("additions"),
        F.sum("file.deletions").cast("bigint").alias("deletions"),
    )


def approx_repo_committers(commits: DataFrame) -> DataFrame:
    """Commits and an estimate of distinct committers per ``owner/name``.

    HyperLogLog sketches merge map-side, so memory per group stays bounded
    however many commits a repository has.
    """
    return (
        commits.select(full_repo().alias("repo"), committer_name().alias("committer"))
        .where(F.col("repo").isNotNull())
        .groupBy("repo")
        .agg(
            F.count(F.lit(1)).alias("commits"),
            distinct_estimate(F.col("committer")).alias("committers_estimate"),
        )
    )


def approx_extension_change_quantiles(commits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of changed lines per extension."""
    files = commits.select(
        F.explode("files").alias("file")
    ).where(F.col("file.changes").isNotNull())
    quantiles = F.percentile_approx(F.col("file.changes"), [0.5, 0.9], accuracy)
    return (
        files.groupBy(extension_or_unknown(F.col("file.filename")).alias("extension"))
        .agg(F.count(F.lit(1)).alias("files"), quantiles.alias("q"))
        .select("extension", "files", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))
    )


# DuckDB statements that state the same results over a view named ``commits``;
# the tests compare the Spark jobs with them.
_TS = "(commit.committer.date AT TIME ZONE 'UTC')"
_REPO = "(string_split(url, '/')[5] || '/' || string_split(url, '/')[6])"
_NAME = "string_split(url, '/')[6]"

COMMIT_COUNT_SQL = "SELECT count(*) AS commits FROM commits"

AVG_ADDITIONS_SQL = """
SELECT CAST(CASE WHEN count(stats.additions) = 0 THEN NULL
            ELSE sum(stats.additions) // count(stats.additions) END AS BIGINT) AS avg_additions
FROM commits
"""

EXTENSION_COUNTS_SQL = """
SELECT CASE WHEN f.filename IS NULL OR strpos(f.filename, '.') = 0 THEN 'unknown'
            ELSE string_split(f.filename, '.')[-1] END AS extension,
       count(*) AS files
FROM (SELECT unnest(files) AS f FROM commits)
GROUP BY 1
"""

TOP_FILE_FORMATS_SQL = """
SELECT string_split(f.filename, '.')[-1] AS extension, count(*) AS files
FROM (SELECT unnest(files) AS f FROM commits)
WHERE f.filename IS NOT NULL
GROUP BY 1 ORDER BY files DESC, extension ASC LIMIT 5
"""

PEAK_HOUR_FOR_EXTENSION_SQL = f"""
SELECT hour, CAST(files AS BIGINT) AS files FROM (
  SELECT CAST(hour({_TS}) AS INTEGER) AS hour,
         sum(coalesce(len(list_filter(files, lambda f: ends_with(f.filename, '.js'))), 0)) AS files
  FROM commits WHERE commit.committer.date IS NOT NULL GROUP BY 1)
ORDER BY files DESC, hour ASC LIMIT 1
"""

TOP_AUTHOR_IN_REPO_SQL = f"""
SELECT commit.author.name AS author, count(*) AS commits FROM commits
WHERE {_REPO} = 'corvid-labs/hearth' AND commit.author.name IS NOT NULL
GROUP BY 1 ORDER BY commits DESC, author ASC LIMIT 1
"""

REPO_COMMITS_IN_YEAR_SQL = f"""
SELECT {_REPO} AS repo, count(*) AS commits FROM commits
WHERE {_TS} >= TIMESTAMP '2019-01-01' AND {_TS} < TIMESTAMP '2020-01-01' AND {_REPO} IS NOT NULL
GROUP BY 1
"""

BUSIEST_DAY_PART_SQL = f"""
SELECT CASE WHEN h >= 5 AND h < 12 THEN 'morning' WHEN h >= 12 AND h < 17 THEN 'afternoon'
            WHEN h >= 17 AND h < 21 THEN 'evening' ELSE 'night' END AS day_part,
       count(*) AS commits
FROM (SELECT hour({_TS}) AS h FROM commits)
GROUP BY 1 ORDER BY commits DESC, day_part ASC LIMIT 1
"""

WEEKLY_REPO_COMMITS_SQL = f"""
SELECT {_NAME} AS repository, CAST(weekofyear({_TS}) AS INTEGER) AS week,
       CAST(year({_TS}) AS INTEGER) AS year, count(*) AS count
FROM commits GROUP BY 1, 2, 3
"""

COMMITS_PER_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek({_TS}) + 1 AS INTEGER) AS day, count(*) AS commits_per_day
FROM commits WHERE commit.committer.date IS NOT NULL GROUP BY 1
"""

COMMITTER_STATS_SQL = """
SELECT commit.committer.name AS committer,
       CAST(sum(coalesce(stats.total, 0)) AS BIGINT) AS total,
       CAST(sum(coalesce(stats.additions, 0)) AS BIGINT) AS additions,
       CAST(sum(coalesce(stats.deletions, 0)) AS BIGINT) AS deletions
FROM commits WHERE commit.committer.name IN ('Forge Web', 'autobump[bot]')
GROUP BY 1
"""

COMMITTER_REPO_STATS_SQL = f"""
SELECT commit.committer.name AS committer, {_NAME} AS repository,
       CAST(sum(stats.total) AS BIGINT) AS total,
       CAST(sum(stats.additions) AS BIGINT) AS additions,
       CAST(sum(stats.deletions) AS BIGINT) AS deletions
FROM commits WHERE commit.committer.name IS NOT NULL GROUP BY 1, 2
"""

REVERT_STREAKS_SQL = """
WITH s AS (
  SELECT commit.author.name AS author,
         CAST((length(commit.message) - length(replace(commit.message, 'Revert', ''))) / 6 AS INTEGER) AS streak
  FROM commits WHERE starts_with(commit.message, 'Revert')),
m AS (SELECT author, max(streak) AS streak FROM s GROUP BY author)
SELECT s.author, s.streak, count(*) AS frequency
FROM s JOIN m ON s.author IS NOT DISTINCT FROM m.author AND s.streak = m.streak
GROUP BY 1, 2
"""

REPO_COMMITTERS_SQL = f"""
SELECT {_NAME} AS repository, count(*) AS commits,
       coalesce(list_sort(list_distinct(list(commit.committer.name))), []) AS committers
FROM commits GROUP BY 1
"""

COMMITS_BY_COMMITTERS_SQL = f"""
SELECT commit.committer.name AS committer, sha, {_TS} AS timestamp
FROM commits WHERE commit.committer.name IN ('Forge Web', 'autobump[bot]')
ORDER BY timestamp, sha
"""

COMMIT_AGE_SQL = f"""
SELECT _id, sha, {_TS} AS ts,
       CAST(epoch(TIMESTAMP '2020-07-01 00:00:00') - epoch({_TS}) AS BIGINT) AS age
FROM commits
"""

COMMIT_AUTHOR_DELAY_SQL = """
SELECT _id, sha,
       CAST(epoch(commit.committer.date) - epoch(commit.author.date) AS BIGINT) AS commit_time_diff
FROM commits
"""

COMMIT_DAY_GAPS_SQL = f"""
SELECT committer, sha, ts,
       CAST(coalesce(date_diff('day', CAST(lag(ts) OVER w AS DATE), CAST(ts AS DATE)), 0) AS INTEGER) AS time_diff
FROM (SELECT commit.committer.name AS committer, sha, {_TS} AS ts, _id FROM commits
      WHERE commit.committer.name IS NOT NULL)
WINDOW w AS (PARTITION BY committer ORDER BY ts, sha, _id)
"""

AUTHOR_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY commits DESC, lower(author), author) - 1 AS BIGINT) AS rank,
       author, commits
FROM (SELECT commit.author.name AS author, count(*) AS commits FROM commits
      WHERE commit.author.name IS NOT NULL GROUP BY 1)
"""

REPO_LATEST_FILES_SQL = f"""
WITH f AS (
  SELECT {_NAME} AS repository, {_TS} AS ts, sha AS commit_sha,
         unnest(files) AS file, generate_subscripts(files, 1) AS file_pos
  FROM commits)
SELECT repository, file.filename AS filename, file.sha AS sha, file.status AS status,
       file.additions AS additions, file.deletions AS deletions, file.changes AS changes,
       file.blob_url AS blob_url, file.raw_url AS raw_url, file.contents_url AS contents_url,
       file.patch AS patch
FROM (SELECT *, row_number() OVER (PARTITION BY repository, file.filename
                                   ORDER BY ts DESC, commit_sha DESC, file_pos DESC) AS rn
      FROM f WHERE file.filename IS NOT NULL)
WHERE rn = 1
"""

REPO_FILE_HISTORY_SQL = f"""
WITH c AS (SELECT sha, [p.sha FOR p IN parents] AS parent_shas, unnest(files) AS file
           FROM commits WHERE {_NAME} = 'hearth')
SELECT file.filename AS filename,
       list_sort(list(sha), 'ASC', 'NULLS FIRST') AS commit_shas,
       list_sort(flatten(list(coalesce(parent_shas, []))), 'ASC', 'NULLS FIRST') AS parent_shas,
       CAST(sum(file.changes) AS BIGINT) AS total,
       CAST(sum(file.additions) AS BIGINT) AS additions,
       CAST(sum(file.deletions) AS BIGINT) AS deletions
FROM c WHERE file.filename IS NOT NULL GROUP BY 1
"""
