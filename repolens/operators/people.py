"""People behind commits: spellings of one author, and how far a repository depends on few of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from repolens.functions.columns import author_name, commit_time, full_repo
from repolens.functions.graph import connected_components
from repolens.operators.history import latest_copies
from repolens.session import ScratchTables


def author_identities(commits: DataFrame) -> DataFrame:
    """Each spelling of an author with the person's most used one → ``(name, email, commits, person_name, person_email)``.

    Spellings belong to one person if they share an email, apart from case and outer spaces, or a linked account, through
    any number of steps. They are linked to the email and the account, not to each other, so an
    address that many share costs one link each.
    """
    tables = ScratchTables()
    account = F.col("author.id").alias("account")
    rows = commits.select(author_name().alias("name"), F.col("commit.author.email").alias("email"), "sha", account)
    rows = rows.where("name IS NOT NULL AND email IS NOT NULL")
    counts = rows.groupBy("name", "email").agg(F.countDistinct("sha").alias("commits"))
    # One id per spelling; emails and accounts are vertices of the same graph under ids of their own.
    spelling = F.concat(F.lit("spelling "), F.length("name").cast("string"), F.lit(" "), "name", "email")
    people = tables.save(counts.withColumn("id", F.sha2(spelling, 256)), "author-spellings")
    email = F.lower(F.trim("email"))
    by_email = people.where(email != "").select(F.col("id").alias("src"), F.concat(F.lit("email "), email).alias("dst"))
    used = rows.where("account IS NOT NULL").select(F.sha2(spelling, 256).alias("src"), F.concat(F.lit("account "), "account").alias("dst"))
    links = tables.save(by_email.unionByName(used.distinct()), "author-links")
    groups = connected_components(people.select("id").unionByName(links.select(F.col("dst").alias("id"))), links)
    grouped = tables.save(people.join(groups, "id"), "author-groups")
    tables.drop(people, links)
    most_used = F.struct((-F.col("commits")).alias("rank"), "name", "email")
    persons = grouped.groupBy("component").agg(F.min(most_used).alias("person"))
    return grouped.join(persons, "component").select(
        "name", "email", "commits", F.col("person.name").alias("person_name"), F.col("person.email").alias("person_email")
    )


def core_authors(authors: DataFrame) -> DataFrame:
    """The fewest authors who made at least half of a repository's commits → ``(repo, core_authors)``.

    ``authors`` has ``repo`` and ``n``, one row per author with the number of their commits. Authors with equal numbers are
    counted together first: however many a repository has, few different numbers are left to put in order.
    """
    levels = authors.groupBy("repo", "n").agg(F.count(F.lit(1)).alias("authors"))
    falling = Window.partitionBy("repo").orderBy(F.desc("n"))
    made = F.col("n") * F.col("authors")
    levels = levels.select(
        "repo", "n", F.sum(made).over(falling).alias("upto"), F.sum("authors").over(falling).alias("ranked"),
        F.sum(made).over(Window.partitionBy("repo")).alias("total"),
    )
    # At the first level that reaches half, authors beyond the half are not needed.
    spare = F.floor((F.col("upto") - F.col("total") / 2) / F.col("n"))
    reached = levels.where(F.col("upto") * 2 >= F.col("total"))
    return reached.groupBy("repo").agg(F.min_by(F.col("ranked") - spare, "upto").cast("long").alias("core_authors"))


def repository_report(commits: DataFrame, geo: DataFrame) -> DataFrame:
    """One health report per repository: size, time span, authors, dependence on a few of them, and continents.

    Returns ``(repo, commits, authors, core_authors, first_commit, last_commit, additions, deletions, continents)``. A location
    counts if it was reported from one hour before to 30 minutes after a commit of its sha.
    """
    tables = ScratchTables()
    stats = {name: F.coalesce(F.col(f"stats.{name}"), F.lit(0)) for name in ("additions", "deletions")}
    keys = {"repo": full_repo(), "sha": F.col("sha")}
    latest = latest_copies(commits.where(full_repo().isNotNull()), keys, {"ts": commit_time(), "author": author_name(), **stats})
    latest = tables.save(latest, "repository-commits")
    per_author = latest.groupBy("repo", "author").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"),
        F.sum("additions").alias("additions"), F.sum("deletions").alias("deletions"),
    )
    per_author = tables.save(per_author, "repository-authors")
    totals = per_author.groupBy("repo").agg(
        F.sum("n").alias("commits"), F.count("author").alias("authors"), F.min("first").alias("first_commit"),
        F.max("last").alias("last_commit"), F.sum("additions").alias("additions"), F.sum("deletions").alias("deletions"),
    )
    core = core_authors(per_author.where("author IS NOT NULL").select("repo", "n"))
    places = geo.where("continent IS NOT NULL").select("sha", "createdAt", "continent").distinct()
    near = F.expr("createdAt >= ts - INTERVAL 1 HOUR AND createdAt <= ts + INTERVAL 30 MINUTES")
    places = latest.select("repo", "sha", "ts").join(places, "sha").where(near)
    continents = places.groupBy("repo").agg(F.sort_array(F.collect_set("continent")).alias("continents"))
    report = totals.join(core, "repo", "left").join(continents, "repo", "left")
    nowhere = F.array().cast("array<string>")
    return report.select(
        "repo", "commits", "authors", "core_authors", "first_commit", "last_commit", "additions", "deletions",
        F.coalesce("continents", nowhere).alias("continents"),
    )


# DuckDB statements that state the same results over views named ``commits`` and ``commit_geo``.
_REPO = "(string_split(url, '/')[5] || '/' || string_split(url, '/')[6])"

AUTHOR_IDENTITIES_SQL = """
WITH RECURSIVE r AS (SELECT commit.author.name AS name, commit.author.email AS email, sha, author.id AS account FROM commits
           WHERE commit.author.name IS NOT NULL AND commit.author.email IS NOT NULL),
i AS (SELECT name, email, count(DISTINCT sha) AS commits, row_number() OVER (ORDER BY name, email) AS id FROM r GROUP BY name, email),
k AS (SELECT id, 'e' || lower(trim(email, ' ')) AS key FROM i WHERE trim(email, ' ') <> ''
      UNION SELECT i.id, 'a' || r.account FROM r JOIN i USING (name, email) WHERE r.account IS NOT NULL),
l AS (SELECT DISTINCT a.id AS a, b.id AS b FROM k a JOIN k b USING (key)),
c AS (SELECT id AS start, id FROM i UNION SELECT c.start, l.b FROM c JOIN l ON l.a = c.id)
SELECT s.name, s.email, s.commits, p.name AS person_name, p.email AS person_email
FROM c JOIN i s ON s.id = c.start JOIN i p ON p.id = c.id
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY p.commits DESC, p.name, p.email) = 1
"""

REPOSITORY_REPORT_SQL = f"""
WITH c AS (
  SELECT {_REPO} AS repo, sha, commit.committer.date AT TIME ZONE 'UTC' AS ts, commit.author.name AS author,
         coalesce(stats.additions, 0) AS additions, coalesce(stats.deletions, 0) AS deletions
  FROM commits WHERE {_REPO} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {_REPO}, sha ORDER BY _id DESC) = 1),
a AS (SELECT repo, author, count(*) AS n FROM c WHERE author IS NOT NULL GROUP BY ALL),
o AS (SELECT repo, row_number() OVER w AS k, sum(n) OVER w AS upto, sum(n) OVER (PARTITION BY repo) AS total
      FROM a WINDOW w AS (PARTITION BY repo ORDER BY n DESC, author ROWS UNBOUNDED PRECEDING)),
h AS (SELECT repo, min(k) AS core_authors FROM o WHERE upto * 2 >= total GROUP BY repo),
g AS (SELECT repo, list_sort(list(DISTINCT continent)) AS continents FROM c JOIN commit_geo l USING (sha)
      WHERE continent IS NOT NULL AND (l.createdAt AT TIME ZONE 'UTC') BETWEEN ts - INTERVAL 1 HOUR AND ts + INTERVAL 30 MINUTES GROUP BY repo)
SELECT repo, count(*) AS commits, count(DISTINCT author) AS authors, any_value(core_authors) AS core_authors,
       min(ts) AS first_commit, max(ts) AS last_commit, CAST(sum(additions) AS BIGINT) AS additions,
       CAST(sum(deletions) AS BIGINT) AS deletions, coalesce(any_value(continents), []) AS continents
FROM c LEFT JOIN h USING (repo) LEFT JOIN g USING (repo) GROUP BY repo
"""
