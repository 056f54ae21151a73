"""Streams over hand-made commit files: restarts between files, edges of every interval.

Every stream's drained result must equal the same function run as a batch.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from repolens.functions.schemas import commit_schema, geo_schema
from repolens.streaming import queries as q
from repolens.streaming.ingest import stream_ingest_commits
from repolens.streaming.runner import commit_stream, geo_stream, latest_totals, start_append, start_updates

from .test_edge_cases import commit

BASE = dt.datetime(2019, 6, 5, 12, 0, 0)  # a Wednesday


def at(**delta) -> str:
    return (BASE + dt.timedelta(**delta)).isoformat(sep=" ")


def _json(record: dict) -> str:
    def enc(value):
        if isinstance(value, dt.datetime):
            return value.strftime("%Y-%m-%dT%H:%M:%S.000Z")
        raise TypeError(value)

    return json.dumps(record, default=enc)


class Feed:
    """Writes one JSON-lines file per batch and runs the query to completion after each."""

    def __init__(self):
        self.root = tempfile.mkdtemp(prefix="repolens-stream-")
        self.n = 0

    def add(self, folder: str, records: list[dict]) -> None:
        os.makedirs(f"{self.root}/{folder}", exist_ok=True)
        with open(f"{self.root}/{folder}/{self.n:04d}.json", "w") as out:
            out.write("\n".join(_json(r) for r in records) + "\n")
        self.n += 1


def far_future(sha="f" * 40):
    # Moves the watermark past every real window; its own windows stay open.
    return commit(sha, repo="far/away", ts="2100-01-01 00:00:00", files=[("Far.java", "added", 1, 0)])


def run_append(spark, batches, build, sentinel=True, geo_batches=None):
    feed = Feed()
    out, ckpt = f"{feed.root}/out", f"{feed.root}/ckpt"
    steps = list(batches) + ([[far_future()], [far_future()]] if sentinel else [])
    geo_steps = list(geo_batches or []) + ([[{"sha": "f" * 40, "createdAt": dt.datetime(2100, 1, 1),
                                             "continent": "Far"}]] * 2 if sentinel and geo_batches else [])
    for i, batch in enumerate(steps):
        feed.add("commits", batch)
        if geo_batches is not None:
            feed.add("geo", geo_steps[i] if i < len(geo_steps) else [])
        commits = commit_stream(spark, f"{feed.root}/commits")
        result = build(commits, geo_stream(spark, f"{feed.root}/geo")) if geo_batches is not None else build(commits)
        query = start_append(result, out, ckpt)
        query.awaitTermination()
    return spark.read.parquet(out)


def batch_of(spark, batches, build, geo_batches=None):
    commits = spark.createDataFrame([r for b in batches for r in b], commit_schema())
    if geo_batches is None:
        return build(commits)
    geo = spark.createDataFrame([r for b in geo_batches for r in b], geo_schema())
    return build(commits, geo)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_added_then_removed_edges(spark):
    def f(name, status):
        return [(name, status, 1, 0)]

    batches = [
        [commit("a1", ts=at(), files=f("x.py", "added")),
         commit("a2", ts=at(hours=1), files=f("y.py", "added")),
         commit("a3", ts=at(hours=2), files=f("z.py", "added"))],
        [commit("r1", ts=at(hours=5), files=f("x.py", "removed")),
         commit("r1b", ts=at(hours=6), files=f("x.py", "removed")),
         commit("r2", ts=at(hours=25), files=f("y.py", "removed")),
         commit("r3", ts=at(hours=2), files=f("z.py", "removed")),
         commit("r4", ts=at(hours=1), files=f("w.py", "removed"))],
        [commit("a4", ts=at(hours=2), files=f("w.py", "added")),
         commit("o1", repo="other/r", ts=at(hours=3), files=f("x.py", "removed"))],
    ]
    got = rows(run_append(spark, batches, q.added_then_removed))
    assert got == [("o/r", "x.py")]
    assert got == rows(batch_of(spark, batches, q.added_then_removed))


def test_added_then_removed_reads_each_commit_once(spark):
    batches = [
        [commit("a", ts=at(), files=[("x.py", "added", 1, 0), (None, "added", 1, 0), ("y.py", None, 1, 0)])] * 2,
        [commit("r", ts=at(hours=1), files=[("x.py", "removed", 0, 1), (None, "removed", 0, 1)]),
         commit("n", ts=at()) | {"files": None},
         commit("s", repo=None, ts=at(), files=[("z.py", "added", 1, 0)]),
         commit("t", repo=None, ts=at(hours=1), files=[("z.py", "removed", 0, 1)])],
    ]
    feed, read = Feed(), []
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for batch, number in zip(batches, (partitions, "3")):  # a checkpoint keeps the number it began with
            feed.add("commits", batch)
            spark.conf.set("spark.sql.shuffle.partitions", number)
            result = q.added_then_removed(commit_stream(spark, f"{feed.root}/commits"))
            query = start_append(result, f"{feed.root}/out", f"{feed.root}/ckpt")
            query.awaitTermination()
            read.append(sum(p["numInputRows"] for p in query.recentProgress))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert read == [2, 3]  # the reader leaves out the commit without a list of files
    assert rows(spark.read.parquet(f"{feed.root}/out")) == [("o/r", "x.py")] * 2
    assert rows(batch_of(spark, batches, q.added_then_removed)) == [("o/r", "x.py")] * 2


def test_continent_join_bounds_and_thursday_weeks(spark):
    java = [("A.java", "modified", 4, 1)]
    batches = [[commit("c1", ts=at(), files=java), commit("c2", ts=at(days=1), files=java),
                commit("c3", ts=at(hours=3), files=[("a.py", "added", 9, 0)])]]
    geo = [[
        {"sha": "c1", "createdAt": BASE - dt.timedelta(hours=1), "continent": "Europe"},
        {"sha": "c1", "createdAt": BASE + dt.timedelta(minutes=30), "continent": "Asia"},
        {"sha": "c1", "createdAt": BASE + dt.timedelta(minutes=30, seconds=1), "continent": "Africa"},
        {"sha": "c1", "createdAt": BASE - dt.timedelta(hours=1, seconds=1), "continent": "Oceania"},
        {"sha": "c2", "createdAt": BASE + dt.timedelta(days=1), "continent": "Europe"},
        {"sha": "c3", "createdAt": BASE + dt.timedelta(hours=3), "continent": "Europe"},
    ]]
    got = rows(run_append(spark, batches, q.continent_changes, geo_batches=geo))
    wed, thu = dt.datetime(2019, 5, 30), dt.datetime(2019, 6, 6)
    assert got == [(wed, "Asia", 5), (wed, "Europe", 5), (thu, "Europe", 5)]
    assert got == rows(batch_of(spark, batches, q.continent_changes, geo_batches=geo))


def test_repo_summary_thresholds_and_ties(spark):
    def day(repo, n, names):
        return [commit(f"{repo}{i}", repo=repo, committer=names[i % len(names)], ts=at(minutes=i), stats=(2, 1, 1))
                for i in range(n)]

    batches = [day("a/twenty", 20, ["Ann"]), day("b/busy", 21, ["Ann", "Bob"]), day("c/three", 30, ["A", "B", "C"])]
    got = rows(run_append(spark, batches, q.repo_summaries))
    assert got == [("b/busy", "05-06-2019", 21, 2, 42, "Ann")]
    tie = [day("d/tie", 22, ["Zed", "Amy"])]
    got = rows(run_append(spark, tie, q.repo_summaries))
    assert got == [("d/tie", "05-06-2019", 22, 2, 44, "Amy,Zed")]


def test_daily_and_sliding_windows_equal_batch(spark):
    batches = [
        [commit("a", ts=at(), stats=(20, 10, 10)), commit("b", ts=at(hours=13), stats=(21, 20, 1))],
        [commit("c", ts=at(days=2), stats=None), commit("late", ts=at(hours=-30), stats=(0, 0, 0))],
    ]
    for build in (q.daily_commits, q.commit_sizes, q.approx_daily_committers):
        assert rows(run_append(spark, batches, build)) == rows(batch_of(spark, batches, build))
    sizes = rows(run_append(spark, batches, q.commit_sizes))
    assert sum(r[2] for r in sizes) == 4 * 4


def test_filters_and_running_totals_survive_restarts(spark):
    files = [("A.java", "added", 1, 31), ("B.scala", "removed", 0, 30), ("c.JAVA", "added", 1, 0),
             ("d.js", None, 3, 4), ("e.py", "modified", 1, 1)]
    batches = [[commit("a", stats=(19, 19, 0), files=files)], [commit("b", stats=(20, 20, 0), files=files)],
               [commit("b", stats=(20, 20, 0), files=files), commit("c", stats=None)]]
    for build in (q.large_additions, q.heavy_deletions, q.commit_shas):
        assert rows(run_append(spark, batches, build, sentinel=False)) == rows(batch_of(spark, batches, build))
    assert rows(run_append(spark, batches, q.large_additions, sentinel=False)) == [("b",), ("b",)]

    for build, keys in ((q.extension_counts, ["extension"]), (q.status_changes, ["extension", "status"])):
        feed = Feed()
        for batch in batches:
            feed.add("commits", batch)
            start_updates(build(commit_stream(spark, f"{feed.root}/commits")), f"{feed.root}/out",
                          f"{feed.root}/ckpt").awaitTermination()
        final = latest_totals(spark, f"{feed.root}/out", keys)
        assert rows(final) == rows(batch_of(spark, batches, build))
    assert rows(batch_of(spark, batches, q.extension_counts)) == [("java", 3), ("scala", 3)]

    trace = run_append(spark, batches, q.running_trace, sentinel=False)
    assert sorted(r.running_total for r in trace.where("key = 'java'").collect()) == [1, 2, 3]


def test_stream_ingest_restarts_without_loss(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    src = spark.read.parquet(f"{folder}/commits.parquet")
    feed = Feed()
    parts = src.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts):
        part.write.json(f"{feed.root}/staged/{i}")
    import glob
    import shutil

    os.makedirs(f"{feed.root}/watch")
    for i in range(len(parts)):
        for j, path in enumerate(sorted(glob.glob(f"{feed.root}/staged/{i}/part-*.json"))):
            shutil.copy(path, f"{feed.root}/watch/{i:02d}-{j:03d}.json")
        if i == 0:
            with open(f"{feed.root}/watch/bad.json", "w") as out:
                out.write("not a record\n")  # made up for the test
        for query in stream_ingest_commits(spark, f"{feed.root}/watch", f"{feed.root}/table",
                                           f"{feed.root}/quarantine", f"{feed.root}/ckpt"):
            query.awaitTermination()
    table = spark.read.parquet(f"{feed.root}/table")
    assert table.count() == src.count()
    assert table.select("_id").exceptAll(src.select("_id")).count() == 0
    assert spark.read.parquet(f"{feed.root}/quarantine").count() == 1


@pytest.mark.parametrize("threshold", [20])
def test_batch_and_stream_plans_share_code(spark, threshold):
    stream = commit_stream(spark, tempfile.mkdtemp(prefix="repolens-empty-"))
    assert q.large_additions(stream, threshold).isStreaming
