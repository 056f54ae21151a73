"""Physical plans: no Python in batch jobs, no Cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from repolens.plans import commit_jobs as cj
from repolens.plans import table_jobs as tj

from .conftest import tables_dir

BATCH_JOBS = [
    cj.commit_count, cj.extension_counts, cj.top_file_formats, cj.peak_hour_for_extension, cj.weekly_repo_commits,
    cj.committer_repo_stats, cj.revert_streaks, cj.repo_committers, cj.repo_latest_files, cj.repo_file_history,
    cj.commit_day_gaps, cj.branch_points, cj.fork_points, cj.owners_xor_authors, cj.graph_edges, cj.locate_commits,
    cj.dedupe_commits, cj.approx_repo_committers, tj.parse_access_log, tj.log_post_requests, tj.log_top_client,
    tj.text_top_words, tj.group_first_n, tj.group_totals, tj.group_first_n_above,
    tj.error_log_missing_paths, tj.access_log_daily_status,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_batch_plans_stay_in_the_jvm(spark, data_root, job):
    plan = plan_text(job(spark, tables_dir(data_root, "sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_text(cj.extension_counts(spark, tables_dir(data_root, "sf0.001")))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and "patch" not in " ".join(scan) and "message" not in " ".join(scan)


def test_year_filter_reaches_the_scan(spark, data_root):
    plan = plan_text(cj.repo_commits_in_year(spark, tables_dir(data_root, "sf0.001"), 2019))
    assert "PushedFilters" in plan and "commit.committer.date" in plan.split("PushedFilters")[1][:400]


def test_first_n_limits_each_task_before_the_shuffle(spark, data_root):
    df = tj.group_first_n(spark, tables_dir(data_root, "sf0.001"))
    df._jdf.queryExecution().executedPlan()
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized


SMALL_AGGREGATES = [cj.owners_xor_authors, tj.group_last, tj.group_first_match, tj.group_head_equals_rest]


@pytest.mark.parametrize("job", SMALL_AGGREGATES, ids=lambda j: j.__name__)
def test_small_aggregates_do_not_sort(spark, data_root, job):
    assert "SortAggregate" not in plan_text(job(spark, tables_dir(data_root, "sf0.001")))
