"""Commit and log reports on a few hand-written records with their expected rows."""

from __future__ import annotations

import datetime as dt

import pytest

from repolens.functions.schemas import commit_schema
from repolens.operators import commits as c
from repolens.operators import lineage as lg
from repolens.operators import logs as lo

from .test_edge_cases import commit

A, B, C = dt.datetime(2019, 6, 1, 10), dt.datetime(2018, 12, 31, 23, 59, 59), dt.datetime(2019, 1, 1)


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        commit("a", "up/core", "Ann", ts=str(A), files=[("x.py", "added", 3, 0)]),
        commit("b", "up/core", "Bob", "Ann", ts=str(B), parents=["a", "gone"],
               files=[("x.py", "modified", 1, 2), ("y.md", "added", 5, 0)]),
        commit("c", "fork/core", "Ann", "Cy", ts=str(C), parents=["a"]),
    ]
    return spark.createDataFrame(rows, commit_schema())


def rows(df):
    return [tuple(row) for row in df.collect()]


def test_commit_reports(history):
    assert rows(c.commits_by_committers(history, ["Ann", "ann"])) == [("Ann", "c", C), ("Ann", "a", A)]
    assert rows(c.commit_count(history)) == [(3,)]
    assert rows(c.top_author_in_repo(history, "up/core")) == [("Ann", 2)]
    assert sorted(rows(c.repo_commits_in_year(history, 2019))) == [("fork/core", 1), ("up/core", 1)]
    assert sorted(rows(c.commits_per_weekday(history))) == [(2, 1), (3, 1), (7, 1)]
    assert rows(c.repo_committers(history)) == [("core", 3, ["Ann", "Bob"])]
    assert sorted(rows(c.repo_file_history(history, "core"))) == [
        ("x.py", ["a", "b"], ["a", "gone"], 6, 4, 2), ("y.md", ["b"], ["a", "gone"], 5, 5, 0)]


def test_links_and_file_changes(history):
    assert sorted(rows(lg.commit_parent_edges(history))) == [
        ("b", "up/core", 0, "a", True), ("b", "up/core", 1, "gone", False), ("c", "fork/core", 0, "a", True)]
    assert sorted(rows(lg.flatten_file_changes(history))) == [
        ("a", "up", "core", A, 0, "x.py", "added", 3, 0, 3),
        ("b", "up", "core", B, 0, "x.py", "modified", 1, 2, 3),
        ("b", "up", "core", B, 1, "y.md", "added", 5, 0, 5)]


def test_locations_from_an_hour_before_to_half_an_hour_after(spark, history):
    minutes = {"early": -60.02, "first": -60, "last": 30, "late": 30.02}
    geo = spark.createDataFrame([("a", A + dt.timedelta(minutes=m), name) for name, m in minutes.items()],
                                "sha string, createdAt timestamp, continent string")
    assert sorted(r["continent"] for r in lg.locate_commits(history, geo).collect()) == ["first", "last"]


def test_the_latest_delivery_of_a_url_stays(spark):
    copies = [commit("a", _id="2", message="new"), commit("a", _id="1", message="old"), commit("b", _id="0")]
    once = lg.dedupe_commits(spark.createDataFrame(copies, commit_schema()))
    assert sorted(rows(once.select("sha", "_id", "commit_message"))) == [("a", "2", "new"), ("b", "0", "m")]


def test_log_reports_follow_file_order(spark):
    schema = "line_id long, log_file string, line_no long, line string"
    errors = [(1, "b", 1, "x File does not exist: /p"), (2, "a", 2, "file does not exist"), (3, "a", 3, "File does not exist")]
    assert [r["line_id"] for r in lo.log_search(spark.createDataFrame(errors, schema)).collect()] == [3, 1]
    request = '1.1.1.1 - - [10/Oct/2019:13:55:36 +0000] "{} HTTP/1.1" 200 1'  # a made-up access-log line
    asked = [(1, "b", 1, "GET /3"), (2, "a", 2, "GET /2"), (3, "a", 1, "POST /GET"), (4, "a", 0, "GET /1")]
    lines = spark.createDataFrame([(*r[:3], request.format(r[3])) for r in asked], schema)
    assert [r["request"] for r in lo.log_first_requests(lines, 2).collect()] == ["GET /1 HTTP/1.1", "GET /2 HTTP/1.1"]
