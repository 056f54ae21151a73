"""Graph labels, ancestor chains and row numbering, checked against plain Python."""

from __future__ import annotations

import collections

import duckdb
import pytest
from pyspark.sql import Window, functions as F

from repolens.functions.graph import connected_components, longest_ancestor_chains
from repolens.functions.ordering import with_position
from repolens.operators import lineage as lg
from repolens.plans import commit_jobs as cj

from .conftest import tables_dir


def union_find_labels(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(0, 200)]
    star = [(1000, 1000 + k) for k in range(1, 50)]
    vertices = sorted({v for e in path + star for v in e} | {5000})
    v = spark.createDataFrame([(x,) for x in vertices], "id long")
    e = spark.createDataFrame(path + star, "src long, dst long")
    got = {r.id: r.component for r in connected_components(v, e).collect()}
    assert got == union_find_labels(vertices, path + star)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_contribution_components_and_families(spark, data_root, scale):
    folder = tables_dir(data_root, scale)
    verts = {(r.kind, r.name): r.id for r in cj.graph_vertices(spark, folder).collect()}
    edges = [(r.src, r.dst) for r in cj.graph_edges(spark, folder).collect()]
    expected = union_find_labels(sorted(verts.values()), edges)
    got = {(r.kind, r.name): r.component for r in cj.contribution_components(spark, folder).collect()}
    assert got == {k: expected[i] for k, i in verts.items()}

    links = [(r.repo_name, r.child_repo_name) for r in cj.fork_points(spark, folder).collect()]
    repos = sorted({r.repo for r in cj.repo_commits_in_year(spark, folder, 2019).collect()} |
                   {r.repo for r in cj.fork_families(spark, folder).collect()})
    families = {r.repo: r.family for r in cj.fork_families(spark, folder).collect()}
    assert families == union_find_labels(repos, links)


def brute_generations(rows):
    present = {sha for sha, _ in rows}
    parents = collections.defaultdict(set)
    for sha, ps in rows:
        parents[sha] |= {p for p in ps if p in present}
    memo = {}

    def gen(x, seen=()):
        if x in memo:
            return memo[x]
        if x in seen:
            return None
        best = 0
        for p in parents[x]:
            g = gen(p, seen + (x,))
            if g is None:
                memo[x] = None
                return None
            best = max(best, g + 1)
        memo[x] = best
        return best

    out = {}
    for sha in present:
        g = gen(sha)
        if g is not None:
            out[sha] = g
    return out


def test_generations_with_merges_and_a_cycle(spark):
    edges = [("b", "a"), ("c", "b"), ("d", "c"), ("e", "a"), ("f", "e"), ("g", "d"), ("g", "f"), ("h", "g"),
             ("x", "y"), ("y", "x"), ("z", "y"), ("k", "missing")]
    nodes = sorted({n for e in edges for n in e} - {"missing"} | {"lone"})
    present = [(n,) for n in nodes]
    got = {
        r.id: r.depth
        for r in longest_ancestor_chains(
            spark.createDataFrame(present, "id string"),
            spark.createDataFrame([e for e in edges if e[1] != "missing"], "child string, parent string"),
        ).collect()
    }
    assert got == {"a": 0, "b": 1, "c": 2, "d": 3, "e": 1, "f": 2, "g": 4, "h": 5, "k": 0, "lone": 0}


def test_generations_of_long_chains_merges_and_loops(spark):
    # A made-up history: long single-parent runs, branches merged back, a loop
    # of single-parent nodes with a tail below it, and a merge whose parent
    # chain leads back to the merge itself.
    import random

    rng = random.Random(7)
    rows = [("n0", [])]
    for i in range(1, 1500):
        ps = [f"n{i - 1}"]
        if i % 40 == 0:
            ps.append(f"n{rng.randrange(max(0, i - 300), i - 1)}")
        rows.append((f"n{i}", ps))
    rows += [(f"b{i}", [f"n{i * 7}"]) for i in range(50)]
    rows += [("m", ["b3", "b9", "n1499"])]
    rows += [("c0", ["c2"]), ("c1", ["c0"]), ("c2", ["c1"]), ("tail", ["c2"]), ("tail2", ["tail"])]
    rows += [("mm", ["tail", "n3"]), ("after_mm", ["mm"])]
    rows += [("q", ["r1", "n5"]), ("r1", ["r0"]), ("r0", ["q"]), ("below_q", ["r1"])]
    rows += [("orphan", ["not-stored"])]
    expected = brute_generations(rows)
    nodes = spark.createDataFrame([(r[0],) for r in rows], "id string")
    present = {r[0] for r in rows}
    edges = spark.createDataFrame(
        [(c, p) for c, ps in rows for p in ps if p in present], "child string, parent string"
    )
    got = {r.id: r.depth for r in longest_ancestor_chains(nodes, edges).collect()}
    assert got == expected
    assert "tail" not in got and "q" not in got and "after_mm" not in got and got["n1499"] >= 1499


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_commit_generations_match_recursion(spark, data_root, scale):
    folder = tables_dir(data_root, scale)
    rows = duckdb.sql(f"SELECT sha, [p.sha FOR p IN parents] FROM '{folder}/commits.parquet'").fetchall()
    expected = brute_generations(rows)
    got = {r.sha: r.generation for r in cj.commit_generations(spark, folder).collect()}
    assert got == expected
    assert max(expected.values()) > 50



def test_written_rounds_keep_size_estimates_flat(spark):
    # Each round joins the previous round's table with itself, as the graph
    # iterations do; the estimate read back must not compound.
    from repolens.session import materialize

    df = materialize(spark.range(100).select(F.col("id").alias("v"), (F.col("id") + 1).alias("t")), "test-rounds")
    for _ in range(12):
        ahead = df.select(F.col("v").alias("t"), F.col("t").alias("t2"))
        df = materialize(df.join(ahead, "t", "left").select("v", F.coalesce("t2", "t").alias("t")), "test-rounds")
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    assert size < 10**9
    assert sorted(r.t for r in df.collect()) == [min(v + 4096, 100) for v in range(100)]

def test_positions_spread_one_hot_key(spark):
    # One key holds most rows; the numbering must match a plain window exactly.
    rows = [(1, p) for p in range(0, 5000, 3)] + [(k, p) for k in range(2, 60) for p in range(k % 7)]
    df = spark.createDataFrame(rows, "key long, pos long")
    got = with_position(df, ["key"], ["pos"], name="n", partitions=7)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy("pos")) - 1)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    hot = with_position(df.where("key = 1"), [], ["pos"], name="n", partitions=5)
    assert sorted(r.n for r in hot.collect()) == list(range(df.where("key = 1").count()))


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = tables_dir(data_root, "odd")
    commits = spark.read.parquet(f"{folder}/commits.parquet")
    for job in (lg.branch_points, lg.fork_points):
        one = job(commits.coalesce(1)).collect()
        many = job(commits.repartition(7)).collect()
        assert sorted(map(tuple, one)) == sorted(map(tuple, many))
