"""Merges, reverts, visits, ranks, co-changed files and the search index on made-up rows, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from repolens.functions.ancestry import brought_in
from repolens.functions.ranking import page_rank
from repolens.operators import co_changes, history
from repolens.operators.history import reverted_commits
from repolens.operators.search_index import book_search_index, search_books
from repolens.operators.visits import client_visits


def _brought_in(parents: dict[int, list[int]]) -> set[tuple[int, int]]:
    ancestors: dict[int, set[int]] = {}
    for node in sorted(parents):  # parents have smaller ids
        ancestors[node] = {node}.union(*(ancestors[p] for p in parents[node]))
    return {
        (node, merge)
        for merge, above in parents.items() if len(above) > 1
        for node in set().union(*(ancestors[p] for p in above[1:])) - ancestors[above[0]]
    }


def _random_history(seed: int, size: int) -> dict[int, list[int]]:
    """Branches that are merged into each other in both directions, some long, some with three parents."""
    rng = random.Random(seed)
    parents, tips = {0: [], 1: []}, [0, 1]
    for node in range(2, size):
        at = rng.randrange(len(tips))
        above = [tips[at]]
        if rng.random() < 0.25:
            above += [p for p in rng.sample(tips, min(len(tips), rng.choice([1, 1, 2]))) if p not in above]
        if rng.random() < 0.05:
            above.append(rng.randrange(node))
        parents[node] = list(dict.fromkeys(above))
        if rng.random() < 0.12 and len(tips) < 8:
            tips.append(node)
        else:
            tips[at] = node
    return parents


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_merges_bring_in_what_the_first_parent_lacks(spark, seed):
    parents = _random_history(seed, 150)
    links = [(node, pos, parent) for node, above in parents.items() for pos, parent in enumerate(above)]
    nodes = spark.createDataFrame([(n,) for n in parents], "id long")
    got = {(r["id"], r["merge"]) for r in brought_in(nodes, spark.createDataFrame(links, "id long, pos int, parent long")).collect()}
    assert got == _brought_in(parents) and len(got) > 50


def test_ancestors_are_searched_by_number(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(history, "brought_in", lambda nodes, parents: seen.extend([nodes, parents]) or brought_in(nodes, parents))
    # Made-up commits: m merges b, which comes from a, into a; x is not stored.
    links = {"a": [], "b": ["a"], "m": ["a", "b", "x"]}
    rows = ", ".join(
        f"""named_struct('_id', '{sha}', 'sha', '{sha}', 'parents', transform(array({', '.join(repr(p) for p in up)}), p -> named_struct('sha', string(p))),
            'stats', named_struct('additions', 2L, 'deletions', 1L), 'commit', named_struct('author', named_struct('name', 'n'),
            'committer', named_struct('date', timestamp'2020-01-01')))"""
        for sha, up in links.items()
    )
    found = history.merged_branches(spark.sql(f"SELECT inline(array({rows}))")).drop("ts").collect()
    assert [tuple(r) for r in found] == [("m", 1, 1, 2, 1)]
    assert {kind for df in seen for name, kind in df.dtypes if name in ("id", "parent")} == {"bigint"}


def test_a_cycle_of_first_parents_is_an_error(spark):
    links = spark.createDataFrame([(1, 0, 2), (2, 0, 1)], "id long, pos int, parent long")
    with pytest.raises(ValueError, match="cycle"):
        brought_in(spark.createDataFrame([(1,), (2,)], "id long"), links)


def _visits(requests, idle):
    """Visits of each client by walking through its sorted times."""
    found, last = {}, {}
    for client, at in sorted(requests):
        if client not in last or at - last[client] > idle:
            found.setdefault(client, []).append([at, at, 0])
        found[client][-1][1:] = at, found[client][-1][2] + 1
        last[client] = at
    return {(client, *visit) for client, visits in found.items() for visit in visits}


@pytest.mark.parametrize("seconds", [1, 60, 1800])
def test_visits_end_after_more_than_the_idle_time(spark, seconds):
    rng, start = random.Random(7), dt.datetime(2020, 1, 1)
    requests = [("busy", rng.randrange(4000) // 60 * 60) for _ in range(200)] + [("rare", k * seconds) for k in (0, 1, 2, 4)]
    lines = [
        (i, f'{client} - - [{start + dt.timedelta(seconds=at):%d/%b/%Y:%H:%M:%S} +0000] "GET /{i} HTTP/1.1" 200 5')
        for i, (client, at) in enumerate(requests)
    ]
    got = client_visits(spark.createDataFrame(lines, "line_id long, line string"), dt.timedelta(seconds=seconds)).collect()
    at = lambda ts: int((ts - start).total_seconds())
    assert {(r["client"], at(r["start_ts"]), at(r["end_ts"]), r["requests"]) for r in got} == _visits(requests, dt.timedelta(seconds=seconds).seconds)
    assert sum(r["bytes"] for r in got) == 5 * len(requests)


def test_a_revert_takes_the_latest_commit_strictly_before_it(spark):
    rows = [  # sha, day, second, title
        ("a", 1, 0, "Fix"), ("b", 3, 5, "Fix"), ("c", 3, 5, "Fix"), ("d", 3, 9, "Fix"), ("r1", 3, 9, 'Revert "Fix"'), ("r2", 3, 5, 'Revert "Fix"'),
        ("r3", 9, 0, 'Revert "Fix"'), ("r4", 9, 1, 'Revert "Revert "Fix""\r\nmore'), ("r5", 1, 0, 'Revert "Fix"'), ("n", 9, 0, 'Revert ""'),
        ("r6", None, 0, 'Revert "Fix"'),
    ]
    made = [
        (f"{sha}{copy}", sha, "https://x/y/repos/o/n/commits/z", ((dt.datetime(2020, 1, day, 0, 0, second) if day else None,), title))
        for sha, day, second, title in rows for copy in (1, 2)
    ]
    schema = "_id string, sha string, url string, commit struct<committer: struct<date: timestamp>, message: string>"
    got = reverted_commits(spark.createDataFrame(made, schema)).collect()
    assert {r["revert_sha"]: r["reverted_sha"] for r in got} == {"r1": "c", "r2": "a", "r3": "d", "r4": "r3", "r5": None, "r6": None}


def _ranks(ids, links):
    """PageRank by many plain rounds."""
    near = {i: {b for a, b in links if a == i} | {a for a, b in links if b == i} for i in ids}
    ranks = {i: 1 / len(ids) for i in ids}
    for _ in range(300):
        lost = sum(ranks[i] for i in ids if not near[i])
        ranks = {i: (0.15 + 0.85 * lost) / len(ids) + 0.85 * sum(ranks[j] / len(near[j]) for j in near[i]) for i in ids}
    return ranks


def test_page_rank_is_within_its_error_bound(spark):
    rng = random.Random(8)
    chain = [(i, i + 1) for i in range(40)]  # ranks on a chain settle slowly
    star = [(100, i) for i in range(101, 130)]
    mixed = [(rng.randrange(200, 230), rng.randrange(230, 260)) for _ in range(80)]
    links, ids = chain + star + mixed + mixed[:9], [*range(41), *range(100, 130), *range(200, 270)]
    vertices, edges = spark.createDataFrame([(i,) for i in ids], "id long"), spark.createDataFrame(links, "src long, dst long")
    got = {r["id"]: r["rank"] for r in page_rank(vertices, edges, tolerance=0.001).collect()}
    expected = _ranks(ids, set(links))
    assert got.keys() == expected.keys() and all(abs(got[i] / expected[i] - 1) <= 0.001 for i in ids)
    alone = page_rank(vertices.limit(4), edges.limit(0)).collect()
    assert [r["rank"] for r in alone] == pytest.approx([0.25] * 4)
    assert page_rank(vertices.limit(0), edges.limit(0)).count() == 0


def test_a_large_commit_counts_in_full(spark, monkeypatch):
    monkeypatch.setattr(co_changes, "_BLOCK_FILES", 7)
    names = [f"f{i:02}" for i in range(40)]
    made = [(sha, "https://x/y/repos/o/n/commits/z", [(f,) for f in files]) for sha, files in (("a", names), ("b", names[:30] + [None]), ("c", ["f00", "g"]))]
    commits = spark.createDataFrame(made, "sha string, url string, files array<struct<filename: string>>")
    got = co_changes.file_co_changes(commits).collect()
    assert len(got) == 30 * 29 // 2 and {r["together"] for r in got} == {2}
    assert {r["strength"] for r in got if r["file_a"] == "f00"} == {2 / 3}


def test_search_puts_books_with_all_words_first(spark):
    chapters = [(1, "a/1.txt", "The red FOX"), (2, "a/2.txt", "a fox"), (3, "b/1.txt", "the red hen"), (4, "c", "the end"), (5, "d/1.txt", "")]
    index = book_search_index(spark.createDataFrame(chapters, "doc_id long, file_name string, text string"))
    rows = {(r["word"], r["book"]): r for r in index.collect()}
    assert rows["fox", "a"]["occurrences"] == 2 and rows["fox", "a"]["score"] == pytest.approx(2 * math.log(4))
    assert [r["book"] for r in search_books(index, ["Fox", "red"]).collect()] == ["a", "b"]
