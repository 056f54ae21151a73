"""Commit graph, repository links and the contribution graph.

The commit graph's edges come from ``explode(parents)``; parents may be absent
from the data. The contribution graph links committers to the ``owner/name``
repositories they committed to, with hashed 64-bit vertex ids. Both sides of
every join here grow with the data, so no side is broadcast by hand; adaptive
execution picks the strategy and splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from repolens.functions.columns import (
    author_name,
    commit_time,
    committer_name,
    full_repo,
    owner,
    vertex_id,
)
from repolens.functions.graph import connected_components, longest_ancestor_chains
from repolens.functions.ranking import page_rank
from repolens.functions.records import flat_commit_sql_columns, flatten_commits
from repolens.functions.schemas import commit_schema


def _present_shas(commits: DataFrame) -> DataFrame:
    """Distinct SHAs stored in the table."""
    return commits.select("sha").where(F.col("sha").isNotNull()).distinct()


def commit_parent_edges(commits: DataFrame) -> DataFrame:
    """One row per parent link, marking parents that are themselves stored."""
    edges = commits.select(
        F.col("sha").alias("child_sha"),
        full_repo().alias("child_repo"),
        F.posexplode("parents.sha").alias("parent_pos", "parent_sha"),
    )
    present = _present_shas(commits).select(F.col("sha").alias("parent_sha"), F.lit(True).alias("present"))
    return edges.join(present, "parent_sha", "left").select(
        "child_sha",
        "child_repo",
        F.col("parent_pos").cast("int").alias("parent_pos"),
        "parent_sha",
        F.coalesce("present", F.lit(False)).alias("parent_present"),
    )


def branch_points(commits: DataFrame) -> DataFrame:
    """Stored commits that are named as a parent more than once.

    Parent references are counted before the join, and the join is a semi
    join, so a parent stored twice is not counted twice.
    """
    counts = (
        commits.select(F.explode("parents.sha").alias("sha"))
        .groupBy("sha")
        .agg(F.count(F.lit(1)).alias("times_parent"))
        .where(F.col("times_parent") > 1)
    )
    return counts.join(_present_shas(commits), "sha", "left_semi")


def fork_points(commits: DataFrame) -> DataFrame:
    """Parent-child links whose two commits lie in different ``owner/name`` repositories."""
    children = commits.select(
        F.col("sha").alias("child_sha"),
        full_repo().alias("child_repo_name"),
        F.explode("parents.sha").alias("parent_sha"),
    )
    parents = commits.select(F.col("sha").alias("parent_sha"), full_repo().alias("repo_name"))
    return (
        children.join(parents, "parent_sha")
        .where(F.col("repo_name") != F.col("child_repo_name"))
        .select("repo_name", "child_repo_name", "parent_sha", "child_sha")
    )


def owners_xor_authors(commits: DataFrame) -> DataFrame:
    """Names that are a repository owner or a commit author, but not both.

    One scan tags each name with a bit for its role; names whose bits add up to
    both roles go.
    """
    roles = commits.select(
        F.explode(
            F.array(
                F.struct(owner().alias("name"), F.lit(1).alias("role")),
                F.struct(author_name().alias("name"), F.lit(2).alias("role")),
            )
        ).alias("r")
    ).select("r.name", "r.role").where(F.col("name").isNotNull())
    return (
        roles.groupBy("name")
        .agg(F.bit_or("role").alias("roles"))
        .where(F.col("roles") < 3)
        .select("name")
    )


def graph_vertices(commits: DataFrame) -> DataFrame:
    """One vertex per committer (``developer``) and per ``owner/name`` (``repository``)."""
    developers = commits.select(committer_name().alias("name")).where(F.col("name").isNotNull()).distinct()
    repositories = commits.select(full_repo().alias("name")).where(F.col("name").isNotNull()).distinct()
    return developers.select(
        vertex_id(F.concat("name", F.lit("d"))).alias("id"), F.lit("developer").alias("kind"), "name"
    ).unionByName(
        repositories.select(
            vertex_id(F.concat("name", F.lit("r"))).alias("id"), F.lit("repository").alias("kind"), "name"
        )
    )


def graph_edges(commits: DataFrame) -> DataFrame:
    """One directed edge from each committer to each repository they committed to."""
    pairs = (
        commits.select(committer_name().alias("committer"), full_repo().alias("repo"))
        .where(F.col("committer").isNotNull() & F.col("repo").isNotNull())
        .distinct()
    )
    return pairs.select(
        vertex_id(F.concat("committer", F.lit("d"))).alias("src"),
        vertex_id(F.concat("repo", F.lit("r"))).alias("dst"),
        F.lit("edge").alias("label"),
    )


def contribution_components(commits: DataFrame) -> DataFrame:
    """Connected groups of committers and repositories, labelled by their smallest id."""
    vertices = graph_vertices(commits)
    components = connected_components(vertices.select("id"), graph_edges(commits))
    return vertices.join(components, "id").select("id", "kind", "name", "component")


def contribution_rank(commits: DataFrame) -> DataFrame:
    """PageRank of committers and repositories in the contribution graph, within 0.1 %."""
    vertices = graph_vertices(commits)
    ranks = page_rank(vertices.select("id"), graph_edges(commits))
    return vertices.join(ranks, "id").select("id", "kind", "name", "rank")


def fork_families(commits: DataFrame) -> DataFrame:
    """Repositories grouped into families linked by cross-repository parent links.

    The family is the smallest ``owner/name`` among the linked repositories. All repositories that hold
    a commit or a child of it belong together if there are both, so each is linked to
    the smallest of them instead of to every other: a commit kept in k forks gives k links.
    """
    holders = commits.select("sha", full_repo().alias("repo"), F.lit(True).alias("holds"))
    heirs = commits.select(F.explode("parents.sha").alias("sha"), full_repo().alias("repo"), F.lit(False).alias("holds"))
    involved = holders.unionByName(heirs).where("sha is not null and repo is not null").distinct()
    shared = involved.groupBy("sha").agg(F.min("repo").alias("least"), F.min("holds").alias("all"), F.max("holds").alias("any"))
    shared = shared.where("any and not all").select("sha", "least")
    links = involved.join(shared, "sha").select(F.col("repo").alias("src"), F.col("least").alias("dst")).distinct()
    repos = commits.select(full_repo().alias("id")).where(F.col("id").isNotNull()).distinct()
    families = connected_components(repos, links)
    return families.select(F.col("id").alias("repo"), F.col("component").alias("family"))


def commit_generations(commits: DataFrame) -> DataFrame:
    """Generation of every stored commit: the length of its longest chain of stored ancestors.

    A commit's parents are the union over all its stored copies, restricted
    to stored commits; without any its generation is 0. Computed by path
    doubling, in a number of rounds logarithmic in the chain length.
    """
    shas = _present_shas(commits)
    links = (
        commits.select(F.col("sha").alias("child"), F.explode("parents.sha").alias("parent"))
        .join(shas.withColumnRenamed("sha", "parent"), "parent", "left_semi")
        .distinct()
    )
    depths = longest_ancestor_chains(shas.withColumnRenamed("sha", "id"), links)
    return depths.select(F.col("id").alias("sha"), F.col("depth").alias("generation"))


def locate_commits(commits: DataFrame, geo: DataFrame) -> DataFrame:
    """Locations reported for a commit from one hour before to 30 minutes after it.

    An equi-join on ``sha`` with the time interval as a residual condition;
    repeated rows on either side multiply.
    """
    c = commits.select("sha", full_repo().alias("repo"), commit_time().alias("ts"))
    g = geo.select(F.col("sha").alias("geo_sha"), "createdAt", "continent")
    cond = (
        (c["sha"] == g["geo_sha"])
        & (g["createdAt"] >= c["ts"] - F.expr("INTERVAL 1 HOUR"))
        & (g["createdAt"] <= c["ts"] + F.expr("INTERVAL 30 MINUTES"))
    )
    return c.join(g, cond).select("sha", "repo", "ts", "createdAt", "continent")


def dedupe_commits(commits: DataFrame) -> DataFrame:
    """One record per url: the delivery with the largest ``_id``, in flat form.

    ``max_by`` is a partial aggregate, so many copies of one url are reduced in
    every task before the shuffle.
    """
    fields = [c for c in commits.columns if c != "url"]
    best = commits.groupBy("url").agg(F.max_by(F.struct(*fields), F.col("_id")).alias("r"))
    restored = best.select(*[F.col(f"r.{c}").alias(c) if c != "url" else F.col("url") for c in commits.columns])
    return flatten_commits(restored)


def flatten_file_changes(commits: DataFrame) -> DataFrame:
    """One row per changed file with the commit's sha, repository and time."""
    return commits.select(
        "sha",
        owner().alias("owner"),
        F.col("url").alias("_url"),
        commit_time().alias("ts"),
        F.posexplode("files").alias("file_pos", "file"),
    ).select(
        "sha",
        "owner",
        F.get(F.split("_url", "/"), 5).alias("name"),
        "ts",
        F.col("file_pos").cast("int").alias("file_pos"),
        "file.filename",
        "file.status",
        "file.additions",
        "file.deletions",
        "file.changes",
    )


# DuckDB statements that state the same results over a view named ``commits``
# (and ``commit_geo``); the tests compare the Spark jobs with them.
_REPO = "(string_split(url, '/')[5] || '/' || string_split(url, '/')[6])"
_TS = "(commit.committer.date AT TIME ZONE 'UTC')"

BRANCH_POINTS_SQL = """
SELECT p AS sha, count(*) AS times_parent
FROM (SELECT unnest(parents).sha AS p FROM commits)
GROUP BY 1 HAVING count(*) > 1 AND p IN (SELECT sha FROM commits)
"""

FORK_POINTS_SQL = f"""
WITH c AS (SELECT sha AS child_sha, {_REPO} AS child_repo_name, unnest(parents).sha AS parent_sha FROM commits),
     p AS (SELECT sha AS parent_sha, {_REPO} AS repo_name FROM commits)
SELECT p.repo_name, c.child_repo_name, c.parent_sha, c.child_sha
FROM c JOIN p ON c.parent_sha = p.parent_sha
WHERE p.repo_name <> c.child_repo_name
"""

OWNERS_XOR_AUTHORS_SQL = """
WITH o AS (SELECT DISTINCT string_split(url, '/')[5] AS name FROM commits WHERE string_split(url, '/')[5] IS NOT NULL),
     a AS (SELECT DISTINCT commit.author.name AS name FROM commits WHERE commit.author.name IS NOT NULL)
(SELECT name FROM o EXCEPT SELECT name FROM a) UNION ALL (SELECT name FROM a EXCEPT SELECT name FROM o)
"""

_VERTEX_ID = """CAST(CASE WHEN ('0x' || h)::UBIGINT >= 9223372036854775808
         THEN ('0x' || h)::UBIGINT::HUGEINT - 18446744073709551616
         ELSE ('0x' || h)::UBIGINT::HUGEINT END AS BIGINT)"""


def _vertex_sql(text: str) -> str:
    digest = f"md5(ltrim(md5({text}), '0'))"
    hex16 = f"(substr({digest}, 1, 12) || '3' || substr({digest}, 14, 3))"
    return _VERTEX_ID.replace("h)", f"{hex16})")


GRAPH_VERTICES_SQL = f"""
SELECT {_vertex_sql("name || 'd'")} AS id, 'developer' AS kind, name
FROM (SELECT DISTINCT commit.committer.name AS name FROM commits WHERE commit.committer.name IS NOT NULL)
UNION ALL
SELECT {_vertex_sql("name || 'r'")} AS id, 'repository' AS kind, name
FROM (SELECT DISTINCT {_REPO} AS name FROM commits WHERE {_REPO} IS NOT NULL)
"""

GRAPH_EDGES_SQL = f"""
SELECT {_vertex_sql("committer || 'd'")} AS src, {_vertex_sql("repo || 'r'")} AS dst, 'edge' AS label
FROM (SELECT DISTINCT commit.committer.name AS committer, {_REPO} AS repo FROM commits
      WHERE commit.committer.name IS NOT NULL AND {_REPO} IS NOT NULL)
"""

COMMIT_PARENT_EDGES_SQL = f"""
WITH e AS (SELECT sha AS child_sha, {_REPO} AS child_repo,
                  unnest(range(0, len(parents))) AS parent_pos, unnest(parents).sha AS parent_sha
           FROM commits)
SELECT child_sha, child_repo, CAST(parent_pos AS INTEGER) AS parent_pos, parent_sha,
       coalesce(parent_sha IN (SELECT sha FROM commits WHERE sha IS NOT NULL), false) AS parent_present
FROM e
"""

LOCATE_COMMITS_SQL = f"""
SELECT c.sha, c.repo, c.ts, g.createdAt AT TIME ZONE 'UTC' AS createdAt, g.continent
FROM (SELECT sha, {_REPO} AS repo, {_TS} AS ts FROM commits) c
JOIN commit_geo g ON g.sha = c.sha
 AND (g.createdAt AT TIME ZONE 'UTC') >= c.ts - INTERVAL 1 HOUR
 AND (g.createdAt AT TIME ZONE 'UTC') <= c.ts + INTERVAL 30 MINUTES
"""

FLATTEN_FILE_CHANGES_SQL = f"""
SELECT sha, string_split(url, '/')[5] AS owner, string_split(url, '/')[6] AS name, {_TS} AS ts,
       CAST(file_pos - 1 AS INTEGER) AS file_pos, file.filename AS filename, file.status AS status,
       file.additions AS additions, file.deletions AS deletions, file.changes AS changes
FROM (SELECT sha, url, commit, unnest(files) AS file, generate_subscripts(files, 1) AS file_pos FROM commits)
"""

DEDUPE_COMMITS_SQL = f"""
SELECT {', '.join(flat_commit_sql_columns(commit_schema()))}
FROM (SELECT * FROM commits QUALIFY row_number() OVER (PARTITION BY url ORDER BY _id DESC) = 1)
"""
