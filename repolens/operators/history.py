"""What merges brought into a history, and which commits were taken back.

Both jobs first reduce repeated deliveries of a commit to the one with the largest ``_id``,
with a partial aggregate over the few fields they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from repolens.functions.ancestry import brought_in
from repolens.functions.columns import author_name, commit_time, full_repo
from repolens.session import ScratchTables


def latest_copies(commits: DataFrame, keys: dict[str, Column], fields: dict[str, Column]) -> DataFrame:
    """Of all rows with equal ``keys``, the ``fields`` of the one with the largest ``_id``."""
    rows = commits.select(*[c.alias(k) for k, c in keys.items()], F.struct(*[c.alias(f) for f, c in fields.items()]).alias("r"), "_id")
    return rows.groupBy(*keys).agg(F.max_by("r", "_id").alias("r")).select(*keys, "r.*")


def merged_branches(commits: DataFrame) -> DataFrame:
    """For every merge, the commits, authors and changed lines that its first parent's history did not have.

    Returns ``(sha, ts, commits, authors, additions, deletions)``. Parents that are not stored lead nowhere; a merge
    that brought in nothing has zeros. A merge has two parents or more, stored or not.
    """
    tables = ScratchTables()
    shas = F.array_distinct(F.filter(F.col("parents.sha"), lambda sha: sha.isNotNull()))
    stats = {name: F.coalesce(F.col(f"stats.{name}"), F.lit(0)) for name in ("additions", "deletions")}
    fields = {"ts": commit_time(), "author": author_name(), "parents": shas, **stats}
    latest = latest_copies(commits, {"sha": F.col("sha")}, fields)
    # Numbers stand for the long shas: the search for ancestors shuffles every commit many times.
    latest = tables.save(latest.withColumn("id", F.monotonically_increasing_id()), "latest-commits")
    links = latest.select("id", F.posexplode("parents").alias("pos", "parent_sha"))
    stored = latest.select(F.col("sha").alias("parent_sha"), F.col("id").alias("parent"))
    links = tables.save(links.join(stored, "parent_sha").select("id", "pos", "parent"), "stored-parents")
    pairs = brought_in(latest.select("id"), links)
    sums = pairs.join(latest.select("id", "author", "additions", "deletions"), "id").groupBy("merge", "author").agg(
        F.count(F.lit(1)).alias("commits"), F.sum("additions").alias("additions"), F.sum("deletions").alias("deletions")
    )
    totals = sums.groupBy(F.col("merge").alias("id")).agg(
        F.sum("commits").alias("commits"), F.count("author").alias("authors"),
        F.sum("additions").alias("additions"), F.sum("deletions").alias("deletions"),
    )
    merges = latest.where(F.size("parents") > 1).select("id", "sha", "ts").join(totals, "id", "left")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("commits", "authors", "additions", "deletions")]
    return merges.select("sha", "ts", *counts)


def commit_title(message: Column) -> Column:
    """The first line of a message, without a carriage return at its end."""
    line = F.substring_index(message, "\n", 1)
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def reverted_commits(commits: DataFrame) -> DataFrame:
    """Each revert with the commit it undoes: the latest earlier one of its repository with the quoted title.

    Returns ``(repo, revert_sha, revert_ts, reverted_sha, reverted_ts)``, the last two NULL without such a commit.

    Only titles that some revert quotes are looked at. A title may be very frequent, so its commits are cut into days: a
    revert looks among the commits of its own day, and otherwise takes the last one of the days before, of which one
    row a day is left.
    """
    tables = ScratchTables()
    keys = {"repo": full_repo(), "sha": F.col("sha")}
    latest = latest_copies(commits.where(full_repo().isNotNull()), keys, {"ts": commit_time(), "title": commit_title(F.col("commit.message"))})
    latest = tables.save(latest, "commit-titles")
    quoted = F.col("title").startswith('Revert "') & F.col("title").endswith('"') & (F.length("title") > 9)
    reverts = latest.where(quoted).withColumn("title", F.substring("title", F.lit(9), F.length("title") - 9))
    undated = reverts.where("ts IS NULL").select("repo", "sha", "ts", F.lit(None).cast("string"), F.lit(None).cast("timestamp"))
    reverts = reverts.where("ts IS NOT NULL")
    targets = latest.where("ts IS NOT NULL").join(reverts.select("repo", "title").distinct(), ["repo", "title"], "left_semi")
    # A commit offers itself as the one undone; a revert offers nothing.
    offer = F.struct("ts", "sha")
    events = targets.withColumn("offer", offer).withColumn("reverts", F.lit(False)).unionByName(
        reverts.withColumn("offer", F.when(F.lit(False), offer)).withColumn("reverts", F.lit(True))
    )
    events = events.withColumns({"day": F.to_date("ts"), "at": F.unix_micros("ts")})
    title_day = Window.partitionBy("repo", "title", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    same_day = events.withColumn("found", F.max("offer").over(title_day)).where("reverts")
    days = events.groupBy("repo", "title", "day").agg(F.max("offer").alias("last"))
    before = Window.partitionBy("repo", "title").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("last", F.max("last").over(before))
    found = F.coalesce("found", "last")
    dated = same_day.join(days, ["repo", "title", "day"]).select("repo", "sha", "ts", found["sha"], found["ts"])
    return dated.union(undated).toDF("repo", "revert_sha", "revert_ts", "reverted_sha", "reverted_ts")


# DuckDB statements that state the same results over a view named ``commits``.
_REPO = "(string_split(url, '/')[5] || '/' || string_split(url, '/')[6])"

MERGED_BRANCHES_SQL = """
WITH RECURSIVE c AS (
  SELECT sha, commit.committer.date AT TIME ZONE 'UTC' AS ts, commit.author.name AS author,
         coalesce(stats.additions, 0) AS additions, coalesce(stats.deletions, 0) AS deletions,
         list_filter(list_transform(parents, lambda p: p.sha), lambda s: s IS NOT NULL) AS parents
  FROM commits QUALIFY row_number() OVER (PARTITION BY sha ORDER BY _id DESC) = 1),
p AS (
  SELECT sha, parent, row_number() OVER (PARTITION BY sha ORDER BY min(pos)) AS pos
  FROM (SELECT sha, unnest(parents) AS parent, generate_subscripts(parents, 1) AS pos FROM c) GROUP BY sha, parent),
m AS (SELECT DISTINCT sha FROM p WHERE pos > 1),
a AS (
  SELECT sha AS merge, pos = 1 AS first, parent AS sha FROM p SEMI JOIN m USING (sha) SEMI JOIN c ON c.sha = parent
  UNION
  SELECT a.merge, a.first, p.parent FROM a JOIN p ON p.sha = a.sha SEMI JOIN c ON c.sha = p.parent),
b AS (SELECT merge, sha FROM a GROUP BY ALL HAVING NOT bool_or(first))
SELECT m.sha, any_value(t.ts) AS ts, count(b.sha) AS commits, count(DISTINCT c.author) AS authors,
       CAST(coalesce(sum(c.additions), 0) AS BIGINT) AS additions, CAST(coalesce(sum(c.deletions), 0) AS BIGINT) AS deletions
FROM m JOIN c t ON t.sha = m.sha LEFT JOIN b ON b.merge = m.sha LEFT JOIN c ON c.sha = b.sha GROUP BY m.sha
"""

REVERTED_COMMITS_SQL = f"""
WITH c AS (
  SELECT {_REPO} AS repo, sha, commit.committer.date AT TIME ZONE 'UTC' AS ts,
         regexp_replace(split_part(commit.message, chr(10), 1), '\\r$', '') AS title
  FROM commits WHERE {_REPO} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {_REPO}, sha ORDER BY _id DESC) = 1),
r AS (SELECT repo, sha, ts, substr(title, 9, length(title) - 9) AS title FROM c
      WHERE starts_with(title, 'Revert "') AND ends_with(title, '"') AND length(title) > 9)
SELECT r.repo, r.sha AS revert_sha, r.ts AS revert_ts, c.sha AS reverted_sha, c.ts AS reverted_ts
FROM r LEFT JOIN c ON c.repo = r.repo AND c.title = r.title AND c.ts < r.ts
QUALIFY row_number() OVER (PARTITION BY r.repo, r.sha ORDER BY c.ts DESC NULLS LAST, c.sha DESC) = 1
"""
