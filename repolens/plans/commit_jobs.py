"""Runnable commit jobs: read the stored tables from a folder and run one report.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; the caller
chooses the action (``write``, ``collect``, ``show``). Parameters that a report
needs take documented defaults here and can be passed by keyword.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from repolens.operators import co_changes as co
from repolens.operators import commits as c
from repolens.operators import history as h
from repolens.operators import lineage as g
from repolens.operators import people as p
from repolens.sources.tables import read_table, store_table

# Committers that the per-committer reports look at by default: the web UI
# account and the dependency bot.
DEFAULT_COMMITTERS = ("Forge Web", "autobump[bot]")
DEFAULT_REPO = "corvid-labs/hearth"
DEFAULT_BARE_REPO = "hearth"
DEFAULT_SNAPSHOT = dt.datetime(2020, 7, 1)


def _commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return read_table(spark, tables_dir, "commits")


def commits_by_committers(spark, tables_dir, names: Sequence[str] = DEFAULT_COMMITTERS):
    return c.commits_by_committers(_commits(spark, tables_dir), names)


def commit_age(spark, tables_dir, snapshot: dt.datetime = DEFAULT_SNAPSHOT):
    return c.commit_age(_commits(spark, tables_dir), snapshot)


def commit_author_delay(spark, tables_dir):
    return c.commit_author_delay(_commits(spark, tables_dir))


def commit_day_gaps(spark, tables_dir, committer: str | None = None):
    return c.commit_day_gaps(_commits(spark, tables_dir), committer)


def author_ranking(spark, tables_dir):
    return c.author_ranking(_commits(spark, tables_dir))


def commit_count(spark, tables_dir):
    return c.commit_count(_commits(spark, tables_dir))


def avg_additions(spark, tables_dir):
    return c.avg_additions(_commits(spark, tables_dir))


def extension_counts(spark, tables_dir):
    return c.extension_counts(_commits(spark, tables_dir))


def top_file_formats(spark, tables_dir, k: int = 5):
    return c.top_file_formats(_commits(spark, tables_dir), k)


def peak_hour_for_extension(spark, tables_dir, suffix: str = ".js"):
    return c.peak_hour_for_extension(_commits(spark, tables_dir), suffix)


def top_author_in_repo(spark, tables_dir, repo: str = DEFAULT_REPO):
    return c.top_author_in_repo(_commits(spark, tables_dir), repo)


def repo_commits_in_year(spark, tables_dir, year: int = 2019):
    return c.repo_commits_in_year(_commits(spark, tables_dir), year)


def busiest_day_part(spark, tables_dir):
    return c.busiest_day_part(_commits(spark, tables_dir))


def weekly_repo_commits(spark, tables_dir):
    return c.weekly_repo_commits(_commits(spark, tables_dir))


def commits_per_weekday(spark, tables_dir):
    return c.commits_per_weekday(_commits(spark, tables_dir))


def committer_stats(spark, tables_dir, names: Sequence[str] = DEFAULT_COMMITTERS):
    return c.committer_stats(_commits(spark, tables_dir), names)


def committer_repo_stats(spark, tables_dir):
    return c.committer_repo_stats(_commits(spark, tables_dir))


def revert_streaks(spark, tables_dir):
    return c.revert_streaks(_commits(spark, tables_dir))


def repo_committers(spark, tables_dir):
    return c.repo_committers(_commits(spark, tables_dir))


def repo_latest_files(spark, tables_dir):
    return c.repo_latest_files(_commits(spark, tables_dir))


def repo_file_history(spark, tables_dir, repository: str = DEFAULT_BARE_REPO):
    return c.repo_file_history(_commits(spark, tables_dir), repository)


def approx_repo_committers(spark, tables_dir):
    return c.approx_repo_committers(_commits(spark, tables_dir))


def approx_extension_change_quantiles(spark, tables_dir):
    return c.approx_extension_change_quantiles(_commits(spark, tables_dir))


def commit_parent_edges(spark, tables_dir):
    return g.commit_parent_edges(_commits(spark, tables_dir))


def branch_points(spark, tables_dir):
    return g.branch_points(_commits(spark, tables_dir))


def fork_points(spark, tables_dir):
    return g.fork_points(_commits(spark, tables_dir))


def owners_xor_authors(spark, tables_dir):
    return g.owners_xor_authors(_commits(spark, tables_dir))


def graph_vertices(spark, tables_dir):
    return g.graph_vertices(_commits(spark, tables_dir))


def graph_edges(spark, tables_dir):
    return g.graph_edges(_commits(spark, tables_dir))


def contribution_components(spark, tables_dir):
    return g.contribution_components(_commits(spark, tables_dir))


def fork_families(spark, tables_dir):
    return g.fork_families(_commits(spark, tables_dir))


def commit_generations(spark, tables_dir):
    return g.commit_generations(_commits(spark, tables_dir))


def locate_commits(spark, tables_dir):
    return g.locate_commits(_commits(spark, tables_dir), read_table(spark, tables_dir, "commit_geo"))


def dedupe_commits(spark, tables_dir):
    return g.dedupe_commits(_commits(spark, tables_dir))


def flatten_file_changes(spark, tables_dir):
    return g.flatten_file_changes(_commits(spark, tables_dir))


def merged_branches(spark, tables_dir):
    return h.merged_branches(_commits(spark, tables_dir))


def reverted_commits(spark, tables_dir):
    return h.reverted_commits(_commits(spark, tables_dir))


def contribution_rank(spark, tables_dir):
    return g.contribution_rank(_commits(spark, tables_dir))


def file_co_changes(spark, tables_dir, min_together: int = 2):
    return co.file_co_changes(_commits(spark, tables_dir), min_together)


def author_identities(spark, tables_dir):
    return p.author_identities(_commits(spark, tables_dir))


def repository_report(spark, tables_dir):
    return p.repository_report(_commits(spark, tables_dir), read_table(spark, tables_dir, "commit_geo"))


# Jobs whose product is a table: they write it to ``out_path``, by default a new folder below the shared
# checkpoint folder, and return it as read back.


def write_dedupe_commits(spark, tables_dir, out_path: str | None = None) -> DataFrame:
    """Write the de-duplicated, flat commit table."""
    return store_table(dedupe_commits(spark, tables_dir), "deduplicated-commits", out_path)


def write_file_changes(spark, tables_dir, out_path: str | None = None) -> DataFrame:
    """Write the one-row-per-changed-file table."""
    return store_table(flatten_file_changes(spark, tables_dir), "file-changes", out_path)


def write_commit_parent_edges(spark, tables_dir, out_path: str | None = None) -> DataFrame:
    """Write the commit graph's edge table."""
    return store_table(commit_parent_edges(spark, tables_dir), "parent-edges", out_path)


def write_repository_report(spark, tables_dir, out_path: str | None = None) -> DataFrame:
    """Write one health report per repository."""
    return store_table(repository_report(spark, tables_dir), "repository-report", out_path)
