"""Small hand-built inputs for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from repolens.functions.columns import vertex_id
from repolens.functions.schemas import commit_schema
from repolens.operators import commits as c
from repolens.operators import groups as g
from repolens.operators import lineage as lg
from repolens.sources.logs import parse_access_log, parse_error_log

URL = "https://api.gitforge.example/repos/{}/commits/{}"


def commit(sha, repo="o/r", committer="Ann", author=None, ts="2019-06-01 10:00:00", message="m",
           parents=(), stats=(3, 2, 1), files=(), _id=None, author_ts=None):
    """A commit record in the stored nested shape; all values are made up for the test."""
    when = dt.datetime.fromisoformat(ts)
    return {
        "_id": _id or f"id-{sha}",
        "node_id": f"n-{sha}",
        "sha": sha,
        "url": URL.format(repo, sha) if repo else "https://short/x",
        "commit": {
            "author": {"name": author or committer, "email": "a@example.invalid",
                       "date": dt.datetime.fromisoformat(author_ts) if author_ts else when},
            "committer": {"name": committer, "email": "c@example.invalid", "date": when},
            "message": message, "tree": {"sha": "t"}, "comment_count": 0,
            "verification": {"verified": False, "reason": "unsigned", "signature": None, "payload": None},
        },
        "author": None,
        "committer": None,
        "parents": [{"sha": p} for p in parents],
        "stats": None if stats is None else {"total": stats[0], "additions": stats[1], "deletions": stats[2]},
        "files": [
            {"sha": "f", "filename": name, "status": status, "additions": a, "deletions": d, "changes": a + d,
             "blob_url": None, "raw_url": None, "contents_url": None, "patch": None}
            for name, status, a, d in files
        ],
    }


@pytest.fixture
def make(spark):
    def build(rows):
        return spark.createDataFrame(rows, commit_schema())

    return build


def test_revert_streak_counts_longest_and_its_frequency(make):
    rows = [
        commit("a", author="x", message='Revert "Revert "a""'),
        commit("b", author="x", message='Revert "b"'),
        commit("c", author="y", message='Revert "c"'),
        commit("d", author="y", message='Revert "Revert "d""'),
        commit("e", author="y", message='Revert "Reverted e"'),
        commit("f", author="z", message="revert lower case"),
        commit("g", author="z", message='Oops, Revert "g"'),
    ]
    got = {r.author: (r.streak, r.frequency) for r in c.revert_streaks(make(rows)).collect()}
    assert got == {"x": (2, 1), "y": (2, 2)}


def test_extension_rules(make):
    names = ["a.d/Makefile", "notes.", ".gitignore", "Makefile", "x.JS", "y.js", "z.tar.gz", None]
    rows = [commit("a", files=[(n, "added", 1, 0) for n in names])]
    got = {r.extension: r.files for r in c.extension_counts(make(rows)).collect()}
    assert got == {"d/Makefile": 1, "": 1, "gitignore": 1, "unknown": 2, "JS": 1, "js": 1, "gz": 1}
    top = [(r.extension, r.files) for r in c.top_file_formats(make(rows), 10).collect()]
    assert ("Makefile", 1) in top and len(top) == 7


@pytest.mark.parametrize(
    "hour,part", [(4, "night"), (5, "morning"), (11, "morning"), (12, "afternoon"), (17, "evening"), (21, "night")]
)
def test_day_parts(make, hour, part):
    rows = [commit("a", ts=f"2019-06-01 {hour:02d}:30:00")]
    assert c.busiest_day_part(make(rows)).collect()[0].day_part == part


def test_iso_week_pairs_with_calendar_year(make):
    rows = [commit("a", ts="2019-12-30 12:00:00"), commit("b", ts="2019-01-01 00:00:00")]
    got = {(r.week, r.year) for r in c.weekly_repo_commits(make(rows)).collect()}
    assert got == {(1, 2019)}


def test_day_gaps_cross_midnight_and_repeats(make):
    rows = [
        commit("a", ts="2019-06-01 23:59:00"),
        commit("b", ts="2019-06-02 00:01:00"),
        commit("b", ts="2019-06-02 00:01:00"),
        commit("c", ts="2019-06-05 08:00:00"),
        commit("d", committer="Bob", ts="2019-06-03 08:00:00"),
    ]
    got = sorted((r.committer, r.sha, r.time_diff) for r in c.commit_day_gaps(make(rows)).collect())
    assert got == [("Ann", "a", 0), ("Ann", "b", 0), ("Ann", "b", 1), ("Ann", "c", 3), ("Bob", "d", 0)]


def test_commit_delay_and_age_are_signed(make):
    rows = [commit("a", ts="2019-06-01 10:00:00", author_ts="2019-06-01 10:00:30")]
    assert c.commit_author_delay(make(rows)).collect()[0].commit_time_diff == -30
    age = c.commit_age(make(rows), dt.datetime(2019, 6, 1, 9, 0, 0)).collect()[0].age
    assert age == -3600


def test_stats_sums_null_rules(make):
    rows = [
        commit("a", committer="Ann", stats=None),
        commit("b", committer="Ann", stats=(5, 3, 2)),
        commit("c", committer="Cy", stats=None),
    ]
    per_repo = {r.committer: (r.total, r.additions) for r in c.committer_repo_stats(make(rows)).collect()}
    assert per_repo == {"Ann": (5, 3), "Cy": (None, None)}
    listed = {r.committer: r.total for r in c.committer_stats(make(rows), ["Cy", "Nobody"]).collect()}
    assert listed == {"Cy": 0}
    assert c.avg_additions(make(rows[:1])).collect()[0].avg_additions is None


def test_author_ranking_ties_on_lower_case_name(make):
    rows = [commit("a", author="ann"), commit("b", author="Ann"), commit("c", author="bob"), commit("d", author="bob")]
    got = [(r.rank, r.author) for r in c.author_ranking(make(rows)).orderBy("rank").collect()]
    assert got == [(0, "bob"), (1, "Ann"), (2, "ann")]


def test_branch_points_count_references_not_copies(make):
    rows = [
        commit("p"), commit("p", _id="copy"),
        commit("x", parents=["p"]), commit("y", parents=["p"]), commit("z", parents=["absent", "absent2"]),
        commit("w", parents=["absent"]),
    ]
    got = {(r.sha, r.times_parent) for r in lg.branch_points(make(rows)).collect()}
    assert got == {("p", 2)}


def test_fork_points_cross_repositories(make):
    rows = [commit("p", repo="up/r"), commit("q", repo="fork/r", parents=["p"]), commit("s", repo="up/r", parents=["p"])]
    got = [(r.repo_name, r.child_repo_name, r.parent_sha, r.child_sha) for r in lg.fork_points(make(rows)).collect()]
    assert got == [("up/r", "fork/r", "p", "q")]


def test_latest_file_keeps_removed_and_breaks_ties(make):
    rows = [
        commit("a", ts="2019-06-01 10:00:00", files=[("f.py", "added", 1, 0)]),
        commit("b", ts="2019-06-02 10:00:00", files=[("f.py", "removed", 0, 1)]),
        commit("c", ts="2019-06-02 10:00:00", files=[("g.py", "added", 1, 0), ("g.py", "modified", 2, 0)]),
    ]
    got = {(r.filename, r.sha, r.status, r.additions) for r in c.repo_latest_files(make(rows)).collect()}
    assert got == {("f.py", "f", "removed", 0), ("g.py", "f", "modified", 2)}


def _python_vertex_id(text: str) -> int:
    first = hashlib.md5(text.encode("utf-8")).hexdigest().lstrip("0")
    return int.from_bytes(bytes.fromhex(_uuid3_bytes(first)), "big", signed=True)


def _uuid3_bytes(text: str) -> str:
    digest = bytearray(hashlib.md5(text.encode("utf-8")).digest())
    digest[6] = (digest[6] & 0x0F) | 0x30
    digest[8] = (digest[8] & 0x3F) | 0x80
    return digest[:8].hex()


@pytest.mark.parametrize("text", ["Ann d", "corvid-labs/hearthr", "Zoë Ødegårdd", "", "x" * 300])
def test_vertex_id_matches_name_based_uuid(spark, text):
    got = spark.range(1).select(vertex_id(F.lit(text)).alias("id")).collect()[0].id
    assert got == _python_vertex_id(text)


def test_owners_xor_authors(make):
    rows = [commit("a", repo="ann/r", author="ann"), commit("b", repo="bob/r", author="cy")]
    got = {r.name for r in lg.owners_xor_authors(make(rows)).collect()}
    assert got == {"bob", "cy"}


ACCESS_LINES = [
    # Made-up log lines covering the awkward shapes.
    '1.2.3.4 - - [10/Oct/2019:13:55:36 -0700] "GET /a?x=POST+y HTTP/1.1" 200 2326',
    'host.example - - [10/Oct/2019:13:55:37 +0000] "POST /wiki/a,b[1] HTTP/1.0" 404 -',
    'host.example - - [10/Oct/2019:13:55:38 +0000] "-" 408 -',
    'host.example - - [10/Oct/2019:13:55:39 +0000] "GET /cut/off HTTP/1.1',
    'host.example - - [10/Oct/2019:13:55:40 +0000] "\\x16\\x03\\x01" 400 226',
]


def test_access_log_parse(spark):
    lines = spark.createDataFrame([(i, l) for i, l in enumerate(ACCESS_LINES)], "line_id long, line string")
    got = {r.line_id: r for r in parse_access_log(lines).collect()}
    assert (got[0].method, got[0].path, got[0].status, got[0].size) == ("GET", "/a?x=POST+y", 200, 2326)
    assert got[0].ts == dt.datetime(2019, 10, 10, 20, 55, 36)
    assert (got[1].method, got[1].path, got[1].size) == ("POST", "/wiki/a,b[1]", None)
    assert (got[2].request, got[2].method, got[2].status) == ("-", None, 408)
    assert (got[3].request, got[3].method, got[3].status) == (None, None, None)
    assert (got[4].method, got[4].status, got[4].size) == (None, 400, 226)


def test_error_log_parse(spark):
    lines = [
        # Made-up error-log lines.
        "[Mon Jul  2 05:50:02 2018] [error] [client 1.2.3.4] File does not exist: /x",
        "[Tue Jul 10 04:40:33 2018] [notice] resuming normal operations",
        "",
        "   ",
        "no time here",
    ]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")
    got = {r.line_id: r for r in parse_error_log(df).collect()}
    assert set(got) == {0, 1, 4}
    assert (got[0].ts, got[0].level, got[0].client, got[0].message) == (
        dt.datetime(2018, 7, 2, 5, 50, 2), "error", "1.2.3.4", "File does not exist: /x")
    assert (got[1].level, got[1].client, got[1].message) == ("notice", None, "resuming normal operations")
    assert (got[4].ts, got[4].level, got[4].message) == (None, None, "no time here")




def test_daily_status_classes_keep_every_line(spark):
    from repolens.operators import logs as lo

    lines = [
        # Made-up access-log lines.
        '1.1.1.1 - - [10/Oct/2019:23:55:36 -0200] "GET /a HTTP/1.1" 200 100',
        '1.1.1.2 - - [11/Oct/2019:01:00:00 +0000] "GET /b HTTP/1.1" 204 -',
        '1.1.1.3 - - [11/Oct/2019:02:00:00 +0000] "GET /c HTTP/1.1" 404 7',
        '1.1.1.4 - - [11/Oct/2019:03:00:00 +0000] "GET /d HTTP/1.1" 999 5',
        '1.1.1.5 - - [not a time] "GET /e HTTP/1.1" 500 3',
        "garbage",
    ]
    df = spark.createDataFrame(
        [(i, "f", i + 1, l) for i, l in enumerate(lines)], "line_id long, log_file string, line_no long, line string"
    )
    got = {(r.day, r.status_class): (r.requests, r.bytes) for r in lo.access_log_daily_status(df).collect()}
    day = dt.date(2019, 10, 11)
    assert got == {
        (day, "2xx"): (2, 100), (day, "4xx"): (1, 7), (day, None): (1, 5), (None, "5xx"): (1, 3), (None, None): (1, 0)
    }

def test_missing_paths_from_error_messages(spark):
    from repolens.operators import logs as lo

    lines = [
        # Made-up error-log lines.
        "[Mon Jul  2 05:50:02 2018] [error] [client 1.2.3.4] File does not exist: /srv/a.png",
        "[Mon Jul  2 06:00:00 2018] [error] [client 1.2.3.5] File does not exist: /srv/a.png",
        "[Tue Jul  3 07:00:00 2018] [info] [client 1.2.3.4] File does not exist: /srv/a.png",
        "[Tue Jul  3 08:00:00 2018] [info] [client 9.9.9.9] script not found or unable to stat: /cgi/x "
        "(File does not exist: /cgi)",
        "[Tue Jul  3 09:00:00 2018] [error] File does not exist: /srv/odd(1)",
        "[Tue Jul  3 10:00:00 2018] [error] [client 1.2.3.4] file does not exist: /srv/lower",
        "[Tue Jul  3 11:00:00 2018] [error] [client 1.2.3.4] File does not exist: ",
        "no time here File does not exist: /srv/untimed",
        "",
    ]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")
    got = {r.path: r for r in lo.error_log_missing_paths(parse_error_log(df)).collect()}
    assert set(got) == {"/srv/a.png", "/cgi", "/srv/odd(1)", "/srv/untimed"}
    a = got["/srv/a.png"]
    assert (a.reports, a.clients) == (3, 2)
    assert (a.first_seen, a.last_seen) == (dt.datetime(2018, 7, 2, 5, 50, 2), dt.datetime(2018, 7, 3, 7, 0))
    assert (got["/cgi"].reports, got["/cgi"].clients) == (1, 1)
    assert (got["/srv/odd(1)"].clients, got["/srv/untimed"].first_seen) == (0, None)


def grades(spark, lists):
    rows = [(k, p * 10, v) for k, values in lists.items() for p, v in enumerate(values)]
    return spark.createDataFrame(rows, "student_id long, pos long, grade long")


def test_lists_match_plain_python(spark):
    rng = random.Random(8)
    draw = lambda k: [rng.randint(4 if k % 3 else -3, 12) for _ in range(rng.randint(1, 15))]
    first, second = ({k: draw(k) for k in range(start, 40)} for start in (0, 5))
    first[17] = [sum(first[17]), *first[17]]
    one, two = grades(spark, first), grades(spark, second)
    rows = lambda df: sorted(map(tuple, df.collect()))

    above = {k: [v for v in values if v > 2][:5] for k, values in first.items()}
    assert rows(g.group_first_n_above(one)) == [(k, sum(v), sum(v) // len(v) if v else None) for k, v in above.items()]
    passing = [k for k, v in first.items() if min(v) >= 4 and 4 * sum(v) >= 23 * len(v)]
    assert rows(g.group_pass_count(one)) == [(len(passing),)] and passing
    heads = [(k, len(v)) for k, v in first.items() if 2 * v[0] == sum(v)]
    assert rows(g.group_head_equals_rest(one)) == heads[:1] and heads
    assert rows(g.group_first_match(one)) == [(k, next((x for x in v if x % 4 == 0), None)) for k, v in first.items()]
    assert rows(g.group_last(one)) == [(k, v[-1]) for k, v in first.items()]
    assert rows(g.group_first_n(one, 3)) == [(k, 10 * i, x) for k, v in first.items() for i, x in enumerate(v[:3])]
    even = {k: [(10 * i, x) for i, x in enumerate(v) if x % 2 == 0] for k, v in first.items()}
    assert rows(g.group_alternate_matches(one)) == [(k, *x) for k, v in even.items() for x in v[::2]]
    right = {k: functools.reduce(lambda total, x: x - total, reversed(v), -8) for k, v in first.items()}
    assert rows(g.group_fold(one)) == [(k, -8 - sum(v), right[k]) for k, v in first.items()]
    assert rows(g.group_zip(one, two)) == [(k, n + 1, *x) for k in second for n, x in enumerate(zip(first[k], second[k]))]
    assert rows(g.group_append(one, two)) == [(k, n, x) for k in first for n, x in enumerate(first[k] + second.get(k, []))]


def test_list_null_rules(spark):
    df = spark.createDataFrame(
        [(1, 1, 2), (1, 2, None), (1, 3, 5), (2, 1, None), (3, 1, 4), (3, 2, None)],
        "student_id long, pos long, grade long",
    )
    totals = {(r.student_id, r.total, r.maximum) for r in g.group_totals(df).collect()}
    assert totals == {(1, 7, 5), (2, 0, None), (3, 4, 4)}
    assert {(r.student_id, r.grade) for r in g.group_last(df).collect()} == {(1, 5), (2, None), (3, None)}
    assert {(r.student_id, r.holds) for r in g.group_forall(df).collect()} == {(1, False), (2, False), (3, False)}
    folds = {(r.student_id, r.left, r.right) for r in g.group_fold(df, -8).collect()}
    assert (2, -8, -8) in folds


def test_lines_hold_exactly_one_json_object(spark):
    from repolens.sources.commit_files import parse_geo_lines

    good = '{"sha":"a","createdAt":"2020-01-01T00:00:00Z","continent":"Asia"}'
    lines = {  # made up for the test: lines with text before, between or after records
        good: True, f"  {good}  ": True, good[:-1] + ',"sha":"b"}': True, '{"x":[[{"a":1}],[{"b":2}]],' + good[1:]: True,
        good + " junk": False, good + "}": False, good + good: False, f"{good},{good}": False, f"{good}],[{good}": False,
        f'{good},"x":{good}': False, f"[{good}]": False, "": False, "{": False,
    }
    df = spark.createDataFrame([(k,) for k in lines], "line string")
    assert {r["line"]: r["valid"] for r in parse_geo_lines(df).collect()} == lines


def test_a_commit_without_a_time_keeps_its_row_in_the_gaps(spark):
    from repolens.operators.commits import commit_day_gaps

    schema = "_id string, sha string, commit struct<committer: struct<name: string, date: timestamp>>"
    rows = [("1", "a", (("Ada", None),)), ("2", "b", (("Ada", dt.datetime(2020, 1, 1)),)), ("3", "c", (("Ada", dt.datetime(2020, 1, 4)),))]
    got = {r["sha"]: r["time_diff"] for r in commit_day_gaps(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"a": 0, "b": 0, "c": 3}


def test_error_messages_keep_line_ends(spark):
    from repolens.sources.logs import parse_error_log

    line = "[Mon Jan 06 10:00:00 2020] [error] [client 1.2.3.4] a\rb\r"
    row = parse_error_log(spark.createDataFrame([(line,)], "line string")).first()
    assert (row["client"], row["message"]) == ("1.2.3.4", "a\rb\r")


def test_a_commit_kept_in_many_forks_makes_one_family(spark):
    from repolens.operators.lineage import fork_families

    url = "https://api.gitforge.example/repos/{}/x/commits/{}"
    schema = "sha string, url string, parents array<struct<sha: string>>"
    rows = [("p", url.format(f"o{i}", "p"), []) for i in range(40)] + [("c", url.format("z", "c"), [("p",)]), ("q", url.format("y", "q"), [])]
    got = {r["repo"]: r["family"] for r in fork_families(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 42 and got["y/x"] == "y/x" and {f for r, f in got.items() if r != "y/x"} == {"o0/x"}
