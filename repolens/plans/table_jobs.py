"""Runnable log, text and grade-list jobs over the stored tables in a folder.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from repolens.operators import groups as g
from repolens.operators import logs as lg
from repolens.operators import search_index as si
from repolens.operators import text as tx
from repolens.operators import visits as v
from repolens.session import scratch_path
from repolens.sources import logs as parse
from repolens.sources.tables import read_table


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return read_table(spark, tables_dir, name)


def parse_access_log(spark, tables_dir):
    return parse.parse_access_table(_table(spark, tables_dir, "access_log"))


def parse_error_log(spark, tables_dir):
    return parse.parse_error_table(_table(spark, tables_dir, "error_log"))


def access_log_to_csv(spark, tables_dir):
    return parse.access_log_to_csv(_table(spark, tables_dir, "access_log"))


def write_access_log_csv(spark, tables_dir, out_path: str | None = None) -> DataFrame:
    """Write the headerless CSV export of the access log in file order and return its records.

    The files go to ``out_path``, by default a new folder below the shared checkpoint folder.
    """
    access_log = _table(spark, tables_dir, "access_log")
    parse.write_access_csv(access_log, out_path or scratch_path(spark, "access-csv"))
    return parse.access_log_to_csv(access_log)


def client_visits(spark, tables_dir, idle: dt.timedelta = v.IDLE_TIME):
    return v.client_visits(_table(spark, tables_dir, "access_log"), idle)


def book_search_index(spark, tables_dir):
    return si.book_search_index(_table(spark, tables_dir, "chapters"))


def write_book_search_index(spark, tables_dir, out_path: str | None = None) -> DataFrame:
    """Write the search index of all books and return it as read back.

    It goes to ``out_path``, by default a new folder below the shared checkpoint folder.
    """
    path = out_path or scratch_path(spark, "search-index")
    si.write_search_index(book_search_index(spark, tables_dir), path)
    return spark.read.parquet(path)


def log_search(spark, tables_dir, needle: str = lg.DEFAULT_NEEDLE):
    return lg.log_search(_table(spark, tables_dir, "error_log"), needle)


def log_first_requests(spark, tables_dir, n: int = 3):
    return lg.log_first_requests(_table(spark, tables_dir, "access_log"), n)


def log_post_requests(spark, tables_dir):
    return lg.log_post_requests(_table(spark, tables_dir, "access_log"))


def log_largest_response(spark, tables_dir):
    return lg.log_largest_response(_table(spark, tables_dir, "access_log"))


def log_top_client(spark, tables_dir):
    return lg.log_top_client(_table(spark, tables_dir, "access_log"))


def access_log_daily_status(spark, tables_dir):
    return lg.access_log_daily_status(_table(spark, tables_dir, "access_log"))

def error_log_missing_paths(spark, tables_dir):
    # A message holds the phrase only if its line does; this substring test
    # runs before the parse's regular expression and drops most lines.
    lines = _table(spark, tables_dir, "error_log").where(F.col("line").contains(lg.MISSING_FILE_PHRASE))
    return lg.error_log_missing_paths(parse.parse_error_table(lines))

def approx_daily_clients(spark, tables_dir):
    return lg.approx_daily_clients(_table(spark, tables_dir, "access_log"))


def text_top_words(spark, tables_dir, k: int = 10):
    return tx.text_top_words(_table(spark, tables_dir, "chapters"), k)


def text_sentences(spark, tables_dir, n: int = 7):
    return tx.text_sentences(_table(spark, tables_dir, "chapters"), n)


def text_replace_word(spark, tables_dir):
    return tx.text_replace_word(_table(spark, tables_dir, "chapters"))


def _exam(spark, tables_dir):
    return _table(spark, tables_dir, "exam_grades")


def group_first_n_above(spark, tables_dir, x: int = 2, n: int = 5):
    return g.group_first_n_above(_exam(spark, tables_dir), x, n)


def group_pass_count(spark, tables_dir):
    return g.group_pass_count(_exam(spark, tables_dir))


def group_head_equals_rest(spark, tables_dir):
    return g.group_head_equals_rest(_exam(spark, tables_dir))


def group_first_match(spark, tables_dir, divisor: int = 4):
    return g.group_first_match(_exam(spark, tables_dir), divisor)


def group_first_n(spark, tables_dir, n: int = 10):
    return g.group_first_n(_exam(spark, tables_dir), n)


def group_last(spark, tables_dir):
    return g.group_last(_exam(spark, tables_dir))


def group_alternate_matches(spark, tables_dir):
    return g.group_alternate_matches(_exam(spark, tables_dir))


def group_totals(spark, tables_dir):
    return g.group_totals(_exam(spark, tables_dir))


def group_forall(spark, tables_dir):
    return g.group_forall(_exam(spark, tables_dir))


def group_fold(spark, tables_dir, init: int = -8):
    return g.group_fold(_exam(spark, tables_dir), init)


def group_zip(spark, tables_dir):
    return g.group_zip(_exam(spark, tables_dir), _table(spark, tables_dir, "resit_grades"))


def group_append(spark, tables_dir):
    return g.group_append(_exam(spark, tables_dir), _table(spark, tables_dir, "resit_grades"))
