"""Round trips through files, and error bounds of the approximate reports."""

from __future__ import annotations

import io
import json
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from repolens.functions.records import flatten_commits
from repolens.plans import commit_jobs as cj
from repolens.plans import reports
from repolens.plans import table_jobs as tj
from repolens.sources import commit_files
from repolens.sources.json_documents import json_documents
from repolens.sources.logs import parse_requests_with_method, write_access_csv
from repolens.sources.text_files import read_text_lines, scan_text_lines

from .conftest import spark_rows, tables_dir


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="repolens-test-")


def test_jsonl_ingest_round_trip_with_bad_lines(spark, data_root):
    folder = tables_dir(data_root, "odd")
    commits = spark.read.parquet(f"{folder}/commits.parquet")
    root = fresh_dir()
    commits.write.json(f"{root}/in/part")
    with open(f"{root}/in/bad.json", "w") as out:
        # Malformed lines made up for the test.
        out.write('not json\n{"sha": "x"}\n[1]\n{"sha":"y","url":"https://a/b","commit":{"committer":{"date":"2019-01-01T00:00:00Z"}}}\n')
    table = commit_files.ingest_commits_jsonl(spark, f"{root}/in", f"{root}/out")
    expected = flatten_commits(commits)
    assert spark_rows(table.drop("owner", "name", "ts")) == spark_rows(expected)
    quarantine = spark.read.parquet(f"{root}/out/quarantine")
    assert quarantine.count() == 4
    assert table.where(F.col("ts") != F.col("commit_committer_date")).count() == 0


def test_a_filter_on_valid_lines_parses_each_record_once(spark):
    parsed = commit_files.parse_commit_lines(spark.createDataFrame([("f", "x")], "file string, line string"))
    rejected, accepted = parsed.where(~F.col("valid")).select("line"), parsed.where("valid").select("record.*")
    for df, parses in ((rejected, 1), (accepted, 2)):  # once to judge a line, once more to type those that are kept
        assert df._jdf.queryExecution().optimizedPlan().toString().count("StructField(patch,") == parses


def test_incomplete_and_repeated_lines_keep_their_verdict(spark):
    # Records made up for the test.
    good = '{"sha": "a", "url": "https://x/repos/a/b/commits/1", "commit": {"committer": {"date": "2019-01-01T00:00:00Z"}}}'
    verdicts = [
        (good, True), (good, True), (good.replace('"a",', '"",', 1), True), (good.replace('"a",', "null,", 1), False),
        (good.replace("/commits/1", ""), True), (good.replace("/b/commits/1", ""), False),
        (good.replace('"2019-01-01T00:00:00Z"', "null"), False), (good.replace('{"committer"', '{"author"'), False),
        (good[:-1] + ', "files": 7}', True), (good + good, False), (f"[{good}]", False), ("{}", False), ("", False), (None, False),
    ]
    lines = spark.createDataFrame([("f", line, valid) for line, valid in verdicts], "file string, line string, expected boolean")
    parsed = commit_files.parse_commit_lines(lines)
    assert parsed.where("valid = expected").count() == len(verdicts)
    assert parsed.where("valid").count() == sum(valid for _, valid in verdicts)


@pytest.mark.parametrize("bad", ["", "b", "bc", "ac"])
def test_only_files_between_those_with_invalid_lines_are_read_again(spark, monkeypatch, bad):
    # Records made up for the test.
    good = '{"sha": "a", "url": "https://x/repos/a/b/commits/1", "commit": {"committer": {"date": "2019-01-01T00:00:00Z"}}}'
    root, write, written = fresh_dir(), commit_files._write, []
    monkeypatch.setattr(commit_files, "_write", lambda df, path: (written.append(df), write(df, path)))
    os.makedirs(f"{root}/in")
    for name in "abcd":
        with open(f"{root}/in/{name} é%.json", "w") as out:
            out.write(f"{good}\n{'broken' if name in bad else good}\n")
    assert commit_files.ingest_commits_jsonl(spark, f"{root}/in", f"{root}/out").count() == 8 - len(bad)
    assert [r.line for r in spark.read.parquet(f"{root}/out/quarantine").collect()] == ["broken"] * len(bad)
    assert written[-1].count() == len(written[-1].collect()) == len(bad)
    scan = written[-1]._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == {"": 0, "b": 2, "bc": 4, "ac": 6}[bad]


def test_pretty_json_ingest_rejects_broken_files(spark, data_root):
    folder = tables_dir(data_root, "sf0.001")
    commits = spark.read.parquet(f"{folder}/commits.parquet")
    docs = [json.loads(r.j) for r in commits.select(F.to_json(F.struct(*commits.columns)).alias("j")).collect()]
    root = fresh_dir()
    os.makedirs(f"{root}/in")
    with open(f"{root}/in/one.json", "w") as out:
        json.dump(docs[0], out, indent=2)
    with open(f"{root}/in/many.json", "w") as out:
        json.dump(docs[1:], out, indent=4)
    with open(f"{root}/in/broken.json", "w") as out:
        out.write('{\n  "sha": "made-up",\n')
    table = commit_files.ingest_commits_json(spark, f"{root}/in", f"{root}/out")
    assert spark_rows(table.drop("owner", "name", "ts")) == spark_rows(flatten_commits(commits))
    assert spark.read.parquet(f"{root}/out/quarantine").count() == 1


def test_json_documents_are_read_one_at_a_time():
    docs = [json.dumps({"sha": str(i), "text": 'é "[{,' * 40}, indent=2, ensure_ascii=False) for i in range(200)]
    source = io.StringIO("[\n" + ",\n".join(docs) + "\n]\n")
    for i, text in enumerate(json_documents(source, piece=64)):
        assert text == docs[i]
        assert source.tell() <= sum(len(d) + 2 for d in docs[: i + 1]) + 2 * len(text)
    assert i == len(docs) - 1


def test_json_files_count_only_as_a_whole(spark):
    root = fresh_dir()
    os.makedirs(f"{root}/in")
    # Records made up for the test; in most files something is wrong after the first one.
    good = '{"sha": "%s", "url": "https://x/repos/a/b/commits/1", "commit": {"committer": {"date": "2019-01-01T00:00:00Z"}}}'
    files = {
        "array": f"[{good % 'a'},\n{good % 'b'}]", "object": good % "c", "null": f"[null, {good % 'd'}]", "empty": "[]",
        "comma": f"[{good % 'x'},]", "number": f"[{good % 'x'}, 1]", "two": good % "x" + good % "x", "open": f"[{good % 'x'}",
        "closed": f"[{good % 'x'}][{good % 'x'}]", "long": f"[{good % 'x'}, " + "y" * (17 << 20),
    }
    for name, text in files.items():
        with open(f"{root}/in/{name}.json", "w") as out:
            out.write(text)
    table = commit_files.ingest_commits_json(spark, f"{root}/in", f"{root}/out")
    assert sorted(r.sha for r in table.collect()) == ["a", "b", "c", "d"]
    rejected: dict[str, str] = {}
    for row in spark.read.parquet(f"{root}/out/quarantine").orderBy("file", "part").collect():
        name = os.path.basename(row.file).removesuffix(".json")
        rejected[name] = rejected.get(name, "") + row.text
    assert rejected == {name: files[name] for name in ("comma", "number", "two", "open", "closed", "long")} | {"null": "null"}


def test_geo_ingest_round_trip(spark, data_root):
    folder = tables_dir(data_root, "odd")
    geo = spark.read.parquet(f"{folder}/commit_geo.parquet")
    root = fresh_dir()
    geo.write.json(f"{root}/in/part")
    with open(f"{root}/in/bad.json", "w") as out:
        # Malformed lines made up for the test.
        out.write('{"sha": "a"}\n{"sha": "b", "createdAt": "someday"}\n7\n')
    table = commit_files.ingest_commit_geo(spark, f"{root}/in", f"{root}/out")
    assert spark_rows(table) == spark_rows(geo)
    assert spark.read.parquet(f"{root}/out/quarantine").count() == 3


def test_text_lines_rebuild_files(spark):
    root = fresh_dir()
    files = {
        "a/one.txt": "first\r\nsecond\n\nfourth ünïcode\n",
        "b.txt": "no final newline",
        "c.txt": "x\n" * 5000,
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    lines = read_text_lines(spark, root)
    rebuilt = {}
    for r in lines.orderBy("file", "pos").collect():
        rebuilt.setdefault(r.file, []).append(r.line)
    for name, text in files.items():
        body = text[:-1] if text.endswith("\n") else text
        assert "\n".join(rebuilt[name]) == body.replace("\r\n", "\n")


def test_csv_export_reads_back(spark, data_root):
    folder = tables_dir(data_root, "sf0.01")
    access = spark.read.parquet(f"{folder}/access_log.parquet")
    out = f"{fresh_dir()}/csv"
    write_access_csv(access, out)
    back = spark.read.csv(out, schema="client string, time string, method string, path string, status string, size string")
    parsed = tj.parse_access_log(spark, folder)
    assert back.count() == access.count()
    posts = back.where("method = 'POST'").count()
    assert posts == parsed.where("method = 'POST'").count()
    assert back.where("path LIKE '%,%'").count() == parsed.where("path LIKE '%,%'").count()


def test_apache_report_writes_listing_in_file_order(spark, data_root):
    folder = tables_dir(data_root, "sf0.01")
    access = spark.read.parquet(f"{folder}/access_log.parquet").orderBy("log_file", "line_no").collect()
    root = fresh_dir()
    by_file = {}
    for r in access:
        by_file.setdefault(r.log_file, []).append(r.line)
    for name, lines in by_file.items():
        os.makedirs(os.path.dirname(f"{root}/logs/{name}"), exist_ok=True)
        with open(f"{root}/logs/{name}", "w") as out:
            out.write("\n".join(lines) + "\n")
    row = reports.apache_log_report(spark, f"{root}/logs", f"{root}/out").collect()[0]
    top = tj.log_top_client(spark, folder).collect()[0]
    big = tj.log_largest_response(spark, folder).collect()[0]
    posts = tj.log_post_requests(spark, folder)
    assert (row.top_client, row.top_requests) == (top.client, top.requests)
    assert (row.largest_client, row.largest_path) == (big.client, big.path)
    listing = spark.read.text(f"{root}/out/post_requests").collect()
    assert row.post_requests == posts.count() == len(listing)
    stored = spark.read.parquet(f"{folder}/access_log.parquet").select("line_id", "log_file", "line_no")
    expected = [
        ",".join("-" if r[c] is None else str(r[c]) for c in ("time", "client", "path", "status", "size"))
        for r in posts.join(stored, "line_id").orderBy("log_file", "line_no").collect()
    ]
    assert [r.value for r in listing] == expected


def test_the_apache_report_keeps_posts_before_any_shuffle(spark):
    root = fresh_dir()
    with open(f"{root}/a.log", "w") as out:
        out.write("x\n")
    plan = parse_requests_with_method(scan_text_lines(spark, root), "POST")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Filter" in plan


def test_book_report_leaves_input_and_copies_files(spark, data_root):
    folder = tables_dir(data_root, "sf0.001")
    chapters = spark.read.parquet(f"{folder}/chapters.parquet").collect()
    root = fresh_dir()
    for r in chapters:
        os.makedirs(os.path.dirname(f"{root}/book/{r.file_name}"), exist_ok=True)
        with open(f"{root}/book/{r.file_name}", "w", encoding="utf-8", newline="") as out:
            out.write(r.text)
    top = reports.book_report(spark, f"{root}/book", f"{root}/out").collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in tj.text_top_words(spark, folder).collect()]
    fixed = {r.doc_id: r.text for r in tj.text_replace_word(spark, folder).collect()}
    for r in chapters:
        with open(f"{root}/book/{r.file_name}", encoding="utf-8", newline="") as f:
            assert f.read() == r.text
        with open(f"{root}/out/chapters/{r.file_name}", encoding="utf-8", newline="") as f:
            assert f.read() == fixed[r.doc_id]
    sentences = spark.read.text(f"{root}/out/sentences").count()
    assert sentences == 7


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_estimates_within_bounds(spark, data_root, scale):
    folder = tables_dir(data_root, scale)
    con = duckdb.connect()
    exact = dict(con.sql(
        f"SELECT string_split(url,'/')[5] || '/' || string_split(url,'/')[6], count(DISTINCT commit.committer.name) "
        f"FROM '{folder}/commits.parquet' GROUP BY 1").fetchall())
    for r in cj.approx_repo_committers(spark, folder).collect():
        true = exact[r.repo]
        assert abs(r.committers_estimate - true) <= (1 if true < 20 else 0.05 * true)
    parsed = tj.parse_access_log(spark, folder).where("ts IS NOT NULL")
    truth = {r.day: r.n for r in parsed.groupBy(F.to_date("ts").alias("day")).agg(
        F.countDistinct("client").alias("n")).collect()}
    for r in tj.approx_daily_clients(spark, folder).collect():
        assert abs(r.clients_estimate - truth[r.day]) <= (1 if truth[r.day] < 20 else 0.05 * truth[r.day])


def test_quantiles_within_rank_bounds(spark, data_root):
    folder = tables_dir(data_root, "sf0.01")
    files = spark.read.parquet(f"{folder}/commits.parquet").select(F.explode("files").alias("f"))
    values = {}
    for r in files.where("f.changes IS NOT NULL").select("f.filename", "f.changes").collect():
        name = r.filename
        ext = name.rsplit(".", 1)[1] if name is not None and "." in name else "unknown"
        values.setdefault(ext, []).append(r.changes)
    for r in cj.approx_extension_change_quantiles(spark, folder).collect():
        xs = values[r.extension]
        assert r.files == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert sum(x <= v for x in xs) >= (q - 0.01) * len(xs)
            assert sum(x >= v for x in xs) >= (1 - q - 0.01) * len(xs)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_status_groups_add_up_to_every_line(spark, data_root, scale):
    folder = tables_dir(data_root, scale)
    report = tj.access_log_daily_status(spark, folder).agg(F.sum("requests"), F.sum("bytes")).first()
    parsed = tj.parse_access_log(spark, folder).agg(F.count(F.lit(1)), F.sum(F.coalesce("size", F.lit(0)))).first()
    assert tuple(report) == tuple(parsed)
    assert report[0] == spark.read.parquet(f"{folder}/access_log.parquet").count()
